"""The queries as DataFrame functions: ingestion, company table, mediated
views, change feed, reports, approximate aggregates and models."""
