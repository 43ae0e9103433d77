"""Structured Streaming jobs that incrementally update tables as files arrive in a landing directory.

The jobs never drop late rows, so they use no watermarks. State that grows with the data is kept in Parquet tables
instead of the state store, and each micro-batch is applied exactly once. A batch shuffles and writes only the
stored rows for the bikes, riders or accounts that it references.
"""
