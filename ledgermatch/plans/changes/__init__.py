"""Jobs that incrementally update stored tables and derive history from the change feeds."""
