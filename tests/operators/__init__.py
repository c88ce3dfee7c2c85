"""Tests for the DataFrame operators, mostly using pandas and NumPy as references."""
