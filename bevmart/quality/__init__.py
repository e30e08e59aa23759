"""Data quality checks on the sources, and jobs that measure the impact of bad data on the mart."""
