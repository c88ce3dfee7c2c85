"""Table operators: each takes DataFrames and returns a DataFrame.

Any key may be heavily skewed, so no operator collects all rows for a key in one task. Aggregations
use partial aggregation before the shuffle, joins distribute hot keys as described in
:func:`millrace.operators.joins.lookup_join`, and order-dependent operations run on the range
partitions from :mod:`millrace.operators.ordering`.

Most operators are lazy. Those that depend on a statistic, a list of hot keys or a checkpoint
compute it eagerly when called.
"""
