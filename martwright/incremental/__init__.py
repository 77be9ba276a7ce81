"""Incremental loads that update stored tables from change feeds and extracts without a full reload."""
