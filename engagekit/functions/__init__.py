"""Column helpers shared by the analyses: exact ratios, ranks and bands."""
