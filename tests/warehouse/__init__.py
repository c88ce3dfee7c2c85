"""Tests for the warehouse dimensions, fact tables and data mart."""
