"""Search yield, coverage and overlap."""
