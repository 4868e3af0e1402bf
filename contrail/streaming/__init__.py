"""Structured Streaming jobs over the booking feed and the flight feed.

Per-batch results are written by ``foreachBatch`` to one folder per batch id
(``<sink>/batch_id=N``) with overwrite, so a batch replayed after a restart
replaces its own output instead of adding to it; together with the query's
checkpoint this gives each batch exactly once. Readers merge the folders.
"""
