"""Tests for the data sinks."""
