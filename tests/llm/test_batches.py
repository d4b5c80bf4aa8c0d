"""Tests for task code serialization and batch size limits."""

import subprocess
import sys

from pyspark import cloudpickle
from pyspark.sql import functions as F

from devtide.llm.batches import with_columns_from_text
from devtide.llm.dom import parse


def test_pickled_task_code_runs_without_package_installed():
    script = "import pickle, sys; sys.modules['devtide'] = None; print(pickle.load(sys.stdin.buffer)('<p>a')[2].text)"
    assert (
        subprocess.check_output(
            [sys.executable, "-c", script], input=cloudpickle.dumps(parse)
        ).strip()
        == b"a"
    )


def test_text_batch_size_is_bounded(spark):
    texts_df = spark.range(0, 300, 1, 1).select(
        F.repeat(F.lit("x"), (100_000 + F.col("id")).cast("int")).alias("text")
    )
    batch_sizes_df = with_columns_from_text(
        texts_df, "held long", lambda batch: [(sum(map(len, batch)),)] * len(batch)
    )
    assert batch_sizes_df.agg(F.max("held")).first()[0] < 3_000_000
