"""Structured Streaming jobs that keep snapshots, reports and fetch lists current.

Each job reads a table folder as a file stream, processes every micro-batch
with ``foreachBatch`` and commits the new state as a new version of a
``VersionedTable``. State merges are idempotent (keep-first by a total order),
so a micro-batch replayed after a restart from the checkpoint changes
nothing, and the final state does not depend on how rows were split into
micro-batches.
"""
