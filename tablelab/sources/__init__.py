"""Input table definitions and job output locations."""
