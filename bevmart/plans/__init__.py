"""The sales mart: extracts, dimensions, facts, reports and maintenance jobs."""
