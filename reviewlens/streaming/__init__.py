"""Structured Streaming versions of the loaders and analyses.

Each job reads an exported table as a stream of arriving Parquet files,
keeps its running state in Spark's checkpointed state store and publishes
results to a batch-keyed output table; see `jobs` and `tables`.
"""
