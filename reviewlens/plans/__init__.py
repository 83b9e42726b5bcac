"""Registered analyses: each takes (spark, base_dir) and returns a DataFrame.

`base_dir` is a folder holding the exported tables as `<name>.parquet`. Each
module also keeps, as string constants, a DuckDB SQL statement of what its
analyses return; the test suite runs both and compares.
"""
