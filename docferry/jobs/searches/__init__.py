"""Jobs that analyze logged search responses to monitor index behavior after a load."""
