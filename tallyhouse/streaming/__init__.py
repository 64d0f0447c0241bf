"""Streaming jobs that incrementally update tables as files arrive.

Each run processes the available files and exits, so it can be scheduled as often as needed. Late
data is always accepted, so state never expires. State is therefore kept in published Parquet
tables: a state store would have to be fully loaded onto the executors on every run, and would
disable adaptive query execution (AQE) skew join handling.
"""
