"""Jobs that load streams into indexes."""
