"""Restartable Structured Streaming jobs.

Each ``run_*`` function takes a :class:`~tillstream.streaming.job.StreamJob` and an input source,
runs the job and returns its main output table. Functions with the signature ``(spark, data_dir)``
replay an entire table through one of these jobs.
"""
