"""Structured Streaming jobs over landing folders of feed files.

Each job reads a landing folder as a file stream (files are taken in
arrival order) and processes micro-batches in ``foreachBatch``.  Results go
to tables partitioned by micro-batch id and written with dynamic partition
overwrite, so a micro-batch replayed after a failure replaces its own
output instead of adding to it; together with the query's checkpoint this
gives exactly-once results across restarts.
"""
