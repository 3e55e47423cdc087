"""Evaluate and refine the keyword classifier."""
