"""Query plans over the star: load, profiling, checks, reports, file ingestion."""
