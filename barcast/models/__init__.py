"""Boosted-tree forecasts of forward returns: one model per symbol and date, or a pooled model."""
