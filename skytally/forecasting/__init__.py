"""Forecasting models trained on the fact table."""
