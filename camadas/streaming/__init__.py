"""Structured Streaming jobs: landed bronze files are read as streams and
applied to tables micro-batch by micro-batch with ``foreachBatch``.

Every batch function is idempotent (an upsert, an anti-joined append or a
replace of the rows one batch produced), so when a micro-batch is replayed
after a failure the tables end up as if it ran once; the checkpoint records
which files each batch consumed, so a restart resumes where it stopped.
"""
