"""Shared test utilities: synthetic inputs, reference job models and table comparison helpers."""
