"""Jobs that extract indexes and dumps into views."""
