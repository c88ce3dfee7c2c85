"""Jobs that load the warehouse: dimensions, facts and the end-to-end daily pipeline."""
