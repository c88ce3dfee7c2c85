"""Tests for data quality checks, metrics and triage."""
