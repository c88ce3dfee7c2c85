"""Validate, measure, profile and repair tables. Reports are small DataFrames."""
