"""Structured Streaming versions of the main counters.

Every job reads new files from a folder, keeps its state in a checkpoint
folder (which must be on shared storage), and publishes the current result
to a table with an idempotent ``foreachBatch`` write, so a batch replayed
after a failure rewrites the same result instead of adding to it.
``Trigger.AvailableNow`` processes what has arrived and stops; a scheduler
can start the same job again later with the same checkpoint.
"""
