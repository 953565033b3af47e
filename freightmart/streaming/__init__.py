"""Incrementally maintain tables with Structured Streaming.

Rows can arrive weeks late and must still be processed, so no stream sets a watermark. Spark's
state store would then grow with every event, so it is used only for low-cardinality aggregations.
The other streams keep their state in Parquet tables, committed atomically with their results.
All results are independent of arrival order and micro-batch boundaries.
"""
