"""Forecasting, classification and clustering models, trained on sums or counts aggregated in Spark."""
