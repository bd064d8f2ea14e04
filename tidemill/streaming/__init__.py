"""Streaming versions of the batch jobs, built from the same transformations.

No stream uses a watermark, because delivery data can arrive months late and no row may be dropped. Each stream stores
its checkpoint alongside its tables and writes batches idempotently. Apart from floating-point rounding in sums,
results are therefore independent of arrival order, batch sizes and restarts.
"""
