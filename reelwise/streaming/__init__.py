"""Streaming jobs.

Each job processes all available input in micro-batches and returns the table it maintains. When rerun with
the same ``output_dir``, it resumes where it stopped without losing or duplicating rows. If the Spark setting
``spark.reelwise.streamInterval`` is set (for example, to ``1 minute``), the job keeps running instead.
"""
