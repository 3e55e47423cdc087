"""Models trained on manual reviews, text and star time series."""
