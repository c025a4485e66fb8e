"""Table contracts, typed loading and stored-table helpers."""
