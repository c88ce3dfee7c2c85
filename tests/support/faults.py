"""Fault injection helpers that fail a job just before or after a load commits."""

from collections.abc import Iterator
from contextlib import contextmanager
from unittest.mock import patch

import pytest

from millrace import storage


@contextmanager
def stopped_before_commit(store: str = "") -> Iterator[None]:
    """Inject and expect a failure after a load writes its files but before it commits.

    Applies to the named store, or to any store by default.
    """
    create_marker = storage.create_marker

    def fail(spark, path):
        if f"{store}/_loads/" in path:
            raise OSError("stopped by the test")
        create_marker(spark, path)

    with patch.object(storage, "create_marker", fail), pytest.raises(
        Exception, match="stopped by"
    ):
        yield


@contextmanager
def stopped_after_commit() -> Iterator[None]:
    """Inject and expect a failure immediately after the next load commits."""
    create_marker = storage.create_marker

    def fail(spark, path):
        create_marker(spark, path)
        if "/_loads/" in path:
            raise OSError("stopped by the test")

    with patch.object(storage, "create_marker", fail), pytest.raises(
        Exception, match="stopped by"
    ):
        yield
