"""Tasks run where only the driver can import the library."""

import os
import subprocess
import sys
from pathlib import Path

SCRIPT = """
import sys
sys.path.insert(0, sys.argv[1])
from pyspark.sql import SparkSession
from reviewlens.llm import exact_dedup, packing, periodic, token_matrices
spark = SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").config("spark.checkpoint.dir", "ck").getOrCreate()
docs = spark.createDataFrame([(1, "some words"), (2, None)], "doc_id long, text string")
print("rows", packing.pack_documents(docs).count(), token_matrices.token_matrices(docs).count() > 0, periodic.run_summary(docs).count(),
      exact_dedup.mark_exact_copies(docs).count())
"""


def test_workers_without_the_package(tmp_path):
    root = str(Path(__file__).parents[2])
    paths = [p for p in os.environ.get("PYTHONPATH", "").split(os.pathsep) if p and os.path.realpath(p) != root]
    done = subprocess.run([sys.executable, "-c", SCRIPT, root], cwd=tmp_path, capture_output=True, text=True, timeout=300,
                          env={**os.environ, "PYTHONPATH": os.pathsep.join(paths)})
    assert "rows 2 True 2 2" in done.stdout, done.stderr[-3000:]
