"""Analytical queries on the data mart for sales, marketing and HR."""
