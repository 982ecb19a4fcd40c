"""Structured Streaming jobs over the change feed and the rating polls.

Every stream keeps its per-key state in Spark's state store, checkpoints to a folder the
caller names (so a restarted job resumes where it stopped), and writes what each
micro-batch changed to an append-only changelog through `foreachBatch`. A batch is written
to its own `batch_id=<n>` folder with overwrite, so a batch replayed after a failure
replaces its own output instead of adding to it. Readers fold the changelog into the
current result.
"""
