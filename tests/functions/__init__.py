"""Tests for the column functions. All names, addresses and numbers are synthetic."""
