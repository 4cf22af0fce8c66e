"""Data sources and sinks for documents."""
