"""Star growth over time."""
