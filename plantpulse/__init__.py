"""Plant-floor OEE analytics on Spark: profiling, enrichment, warehouse loading, reports, dashboard datasets and streaming ingestion."""
