"""Streaming jobs that update stored tables as Parquet files arrive in an input table's directory.

Each call processes the files added since the last call with the same ``output_dir`` and returns
the stored table. With ``poll_seconds`` it runs continuously instead. Late data is never dropped,
so the result matches the batch result regardless of arrival order, batching or restarts.
"""
