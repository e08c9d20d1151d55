"""Structured Streaming jobs over landed listing files.

Sources read a folder of parquet files with a declared schema. Stateless jobs
(cleaning, scoring) append through Spark's file sink, whose commit log makes
every batch land exactly once. Jobs with custom state (repeated loads, late
rows, the current-state table) use ``foreachBatch`` and write each batch's
output and state under its batch id, so a batch replayed after a failure
replaces its own output instead of adding to it. Running counts and metrics use
Spark's streaming aggregation, whose state lives in the checkpoint.
"""
