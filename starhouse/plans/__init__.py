"""End-to-end jobs: the warehouse build, incremental loads and the query catalogue."""
