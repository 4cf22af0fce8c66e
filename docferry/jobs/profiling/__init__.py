"""Jobs that profile data before or after a load using low-cost approximations."""
