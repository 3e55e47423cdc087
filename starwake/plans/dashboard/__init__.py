"""Dashboard reports and the job that refreshes them."""
