"""Spark ML models trained on the media library."""
