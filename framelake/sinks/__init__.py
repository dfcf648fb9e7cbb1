"""Sinks: media file writers that return a manifest, and incrementally updated tables."""
