"""Models trained on historical data. Training uses all rows, via Spark ML or DataFrame aggregations."""
