"""Structured Streaming jobs built from the batch operators.

Every stream reads with a schema, keeps its progress in a checkpoint folder
and writes each micro-batch through ``foreachBatch`` to outputs named by the
batch id, so a batch replayed after a failure overwrites its own output and
the result stays the same (effectively exactly once).
"""
