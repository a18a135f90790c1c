"""Jobs that store results: daily reports, backfill, ingest and merge."""
