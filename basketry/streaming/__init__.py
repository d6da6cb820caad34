"""Structured Streaming jobs that incrementally update tables as Parquet files arrive.

Late data is always processed, so there are no watermarks. State is kept in the target table.
"""
