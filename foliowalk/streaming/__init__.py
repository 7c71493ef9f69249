"""Structured Streaming jobs that incrementally maintain stored tables.

Each ``keep_...`` function takes a streaming DataFrame and a root directory, and returns the started query. The
directory holds both Spark's checkpoint and the output :class:`~foliowalk.storage.store.Store`, so restarting with the
same directory resumes the query. Late data is never dropped, and results are independent of arrival order and batch
size.
"""
