"""Jobs over a folder of raw tables: dashboard, ingest, feed health, members."""
