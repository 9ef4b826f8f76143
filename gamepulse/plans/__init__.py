"""End-to-end builds: stored pages and raw posts to the typed tables and reports."""
