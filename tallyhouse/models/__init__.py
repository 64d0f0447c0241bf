"""Conversion, churn, segmentation and forecasting models trained on the session tables."""
