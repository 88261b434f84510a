"""Jobs that write tables: ingestion, marts, the nightly run, and maintenance between runs."""
