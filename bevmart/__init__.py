"""Spark jobs for a beverage company's sales data mart, audits and analytics."""

__version__ = "0.1.0"
