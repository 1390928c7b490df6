"""Prepare a training corpus from raw documents, one stored table per stage.

Run it under spark-submit or call :func:`run` with a session and a folder that
holds ``documents``, ``labels`` and ``benchmark`` tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlift.catalog import read_table
from ledgerlift.llm import jobs
from ledgerlift.llm.staging import stage

STAGES = [
    ("quality classifier", jobs.keep_good_documents),
    ("line dedup", jobs.drop_shared_lines),
    ("near duplicates", jobs.keep_one_of_each_class),
    ("benchmark decontamination", jobs.drop_leaked_documents),
    ("source mixing", jobs.take_mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to the documents under ``sf_dir``; each result is written and read by the next."""
    docs = read_table(spark, sf_dir, "documents")
    for name, step in STAGES:
        docs = stage(step(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs
