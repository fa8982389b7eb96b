"""Structured Streaming jobs over order and customer files landing in a folder.

Streams read Parquet files with a declared schema and keep their progress in
a checkpoint folder, so a stopped job resumes where it left off. Outputs are
written per micro-batch into a folder named by the batch id, replacing any
earlier attempt of the same batch, so a replayed batch never adds rows twice.
"""
