"""Data sources and sinks: declared schemas, the raw store and the warehouse."""
