"""Readers and writers: typed table scans, captured pages, sitemaps, listing snapshots."""
