"""End-to-end batch jobs; each takes (spark, folder) and returns a DataFrame."""
