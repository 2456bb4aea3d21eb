"""Structured Streaming jobs that incrementally update tables as files arrive in an inbox.

Rows can arrive weeks late and be redelivered at any time, yet most of these jobs must count each
exactly once. No watermark can bound a state store under that requirement, so they keep their state
in Parquet partitioned by day, and each micro-batch reads only the station-days it affects.
Spark's state store is used where the state has a fixed size per instrument.
"""
