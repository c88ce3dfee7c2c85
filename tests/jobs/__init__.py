"""End-to-end tests for the shop's jobs, from source tables to returned and written outputs."""
