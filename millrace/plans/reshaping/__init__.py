"""Jobs that derive, aggregate and reshape columns for analysis."""
