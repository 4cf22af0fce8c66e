"""Jobs that load views into indexes."""
