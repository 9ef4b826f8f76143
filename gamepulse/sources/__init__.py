"""Scans, sources and sinks: raw tables, URL lists, the catalog export and table writers."""
