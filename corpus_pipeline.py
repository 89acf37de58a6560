"""From raw documents to token files: the stages of the corpus pipeline, in order.

Each stage takes ``(spark, docs, source_dir)`` and returns a DataFrame; all but the last return the
columns of ``documents``. ``run`` writes each stage's rows as Parquet, beside the checkpoints, and
hands them to the next, so a stage that fails can be repeated from its predecessor's rows.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from depotline.llm.columns import read_documents
from depotline.llm.decontamination import remove_contaminated
from depotline.llm.line_cleaning import clean_documents
from depotline.llm.simhash import keep_one_of_each_group
from depotline.llm.source_mixing import mix_documents
from depotline.llm.token_files import store_tokens
from depotline.session import checkpoint_dir


def clean(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Remove bad lines, and documents that fail the quality rules."""
    return clean_documents(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep the first document of each group whose fingerprints are linked."""
    return keep_one_of_each_group(docs, shingle=4, distance=4)


def decontaminate(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Remove documents that hold a benchmark item."""
    return remove_contaminated(docs, spark.read.parquet(f"{source_dir}/benchmark.parquet"))


def mix_sources(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Repeat or leave out documents so that each source reaches its share."""
    return mix_documents(docs)


def write_tokens(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Write the documents as token files; each one's place, token count and checksum."""
    return store_tokens(docs)


STAGES = [
    ("clean", clean),
    ("drop_near_duplicates", drop_near_duplicates),
    ("decontaminate", decontaminate),
    ("mix_sources", mix_sources),
    ("write_tokens", write_tokens),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """All stages over the documents in ``source_dir``; the result of the last."""
    folder = f"{checkpoint_dir(spark)}/corpus/{uuid.uuid4().hex}"
    docs = read_documents(spark, source_dir)
    for name, stage in STAGES:
        stage(spark, docs, source_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
