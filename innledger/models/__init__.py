"""Forecasting, scoring and segmentation models built with Spark ML."""
