"""Cleans a corpus for training: quality, repeated lines, near-duplicates, benchmark leaks, then the mix.

``STAGES`` lists the steps in order. Each takes (spark, docs, root), where docs is
what the step before kept and root is the folder of the tables. All but the last
return the columns of the documents table; the last repeats or leaves out documents
to meet the target weights, and adds ``mix`` with each document's rate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sensorcast.llm import decontaminate, jobs, line_dedup, mixing, quality, simhash
from sensorcast.session import run_dir


def good_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop texts that shout, repeat themselves, insult or are full of symbols."""
    return quality.keep_good(docs, lang_col="lang", labelled=jobs.toxic_examples(docs, jobs.read(spark, root, "labels")))


def without_repeated_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Take lines out that a document with a smaller id has as well."""
    return line_dedup.drop_repeated_lines(docs)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return simhash.keep_one_of_each(docs)


def without_benchmark_text(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that hold passages of the benchmark."""
    return decontaminate.drop_contaminated(docs, jobs.read(spark, root, "benchmark"))


def mixed_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Write each document as often as a mix with the target weights needs it."""
    return mixing.repeat_by_copies(jobs.mix_languages(docs, jobs.read(spark, root, "labels")))


STAGES = [
    ("quality", good_documents),
    ("line_dedup", without_repeated_lines),
    ("near_duplicates", without_near_duplicates),
    ("decontamination", without_benchmark_text),
    ("mixing", mixed_languages),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the documents table. Each result is written to the shared folder and read again."""
    docs = jobs.read(spark, root, "documents")
    out = run_dir(spark, "corpus")
    for name, stage in STAGES:
        path = f"{out}/{name}"
        stage(spark, docs, root).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
