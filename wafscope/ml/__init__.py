"""Learned scores: non-browser user agents and scraper-like sessions (Spark ML)."""
