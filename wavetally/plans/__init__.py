"""End-to-end jobs, from sources to published tables: build, refresh, merge, export and validate."""
