"""tracemill: process mining on Spark DataFrames (event logs, models, conformance, organizational mining)."""
