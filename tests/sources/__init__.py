"""Tests for the source readers. All inputs are synthetic, and many are deliberately corrupted."""
