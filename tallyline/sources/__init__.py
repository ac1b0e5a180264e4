"""Readers that parse each raw sales data format into order lines."""
