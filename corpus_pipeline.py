"""From raw documents to packed training sequences.

Each stage takes the documents that the one before kept. Its result is written
below the shared checkpoint folder and read again, so that a stage is never computed twice and a lost
executor costs no more than the stage it was working on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ladle.llm.common import read
from ladle.llm.decontaminate import drop_contaminated
from ladle.llm.language import keep_identified
from ladle.llm.packing import pack_documents
from ladle.llm.personal_data import redact_personal_data
from ladle.llm.simhash import drop_near_duplicates
from ladle.session import run_folder

STAGES = [
    ("language", keep_identified),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark", drop_contaminated),
    ("personal_data", redact_personal_data),
    ("packing", pack_documents),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The packed pieces of the documents of ``data_dir`` that pass every stage."""
    docs, folder = read(spark, data_dir, "documents"), run_folder(spark, "corpus")
    for name, stage in STAGES:
        path = f"{folder}/{name}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
