"""Structured Streaming jobs.

Each ``start_*`` function returns the running query. By default it processes the available input
and stops; with ``follow=True`` it keeps waiting for more. When restarted with the same ``progress``
checkpoint directory, a job resumes where it stopped with exactly-once semantics.

No job uses a watermark, so input may arrive arbitrarily late. Historical state is kept in
partitioned tables rather than Spark's state store, so memory usage doesn't grow with history.
"""
