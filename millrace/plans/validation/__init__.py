"""Jobs that validate, score, profile and monitor the shop's data."""
