"""Machine learning models. All data scans run in Spark; model size does not grow with row count."""
