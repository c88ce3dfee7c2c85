"""Structured Streaming jobs that incrementally ingest new data with exactly-once semantics.

Each job reads an ``inbox`` directory, stores its tables and checkpoint under ``output_dir``, and
stops once all available data is processed. Late and duplicate rows can arrive after any delay, so
the jobs look up processed rows in their tables instead of using event-time watermarks or executor
state.
"""

from millrace.streaming.customers import stream_customer_dimension
from millrace.streaming.deliveries import stream_delivery_files
from millrace.streaming.events import stream_daily_event_counts
from millrace.streaming.orders import stream_order_quarantine, stream_orders_upsert

__all__ = [
    "stream_customer_dimension",
    "stream_daily_event_counts",
    "stream_delivery_files",
    "stream_order_quarantine",
    "stream_orders_upsert",
]
