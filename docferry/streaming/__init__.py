"""Sinks, sources and incrementally maintained indexes for streaming loads."""
