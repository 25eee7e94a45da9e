"""DataFrame operators: joins, deduplication, aggregations, time series,
quality audits, regression and clustering."""
