"""Data-quality rules, suites and key tests evaluated as Spark aggregates."""
