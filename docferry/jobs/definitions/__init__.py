"""Jobs that run or audit JSON job definitions."""
