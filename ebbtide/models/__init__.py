"""Spark ML models trained on the billing tables."""
