"""Multi-step jobs that read exports and store tables: ingest, audit,
publish, report refresh, batch upserts and incremental post counts."""
