"""Storage for results: the shared scratch directory and the published tables."""
