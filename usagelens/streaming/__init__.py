"""Structured Streaming jobs that keep the stored models current.

Each stream is a ``readStream`` over arriving files, handed batch by batch
(``foreachBatch``) to an incremental store from ``usagelens.plans.incremental``.
The stream's checkpoint records which input files each epoch covers and the
store's batch log records which epochs were applied, so a restarted query
replays an unfinished epoch with the same id and neither skips nor double
counts rows. Late rows simply update the period they belong to.
"""

__all__ = []
