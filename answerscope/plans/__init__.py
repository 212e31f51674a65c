"""Jobs that compose operators into published tables."""
