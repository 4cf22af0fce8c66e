"""Jobs that update, clean up and back up existing indexes."""
