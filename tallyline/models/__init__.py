"""Machine learning models for customers and demand, with their backtests."""
