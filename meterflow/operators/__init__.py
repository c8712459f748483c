"""DataFrame operators: ingestion, catalog, profiling, resampling, store, energy."""
