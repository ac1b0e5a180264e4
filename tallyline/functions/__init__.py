"""Shared column expressions for calendar fields and numerically safe arithmetic."""
