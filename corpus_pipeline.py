"""Pipeline that turns raw documents into a tokenised training mix.

Each stage takes ``(spark, docs, sf_dir)``. All but the last preserve the input columns, regardless
of their names. Every stage handles nulls in any column, duplicate rows and empty input. Texts are
never truncated; the only size limit is that each text must fit in a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import size

from partcast.llm import (
    bpe,
    personal_data,
    quality_rules,
    queries,
    secret_scan,
    simhash,
)
from partcast.session import scratch_folder
from partcast.sources.folders import Folder


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the weighted quality rules, including null and empty texts."""
    return quality_rules.filter_by_quality(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and SimHash near duplicates, keeping one row with the lowest id per group.

    Null texts and texts with no words are treated as a single group.
    """
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars``, without dropping any rows.

    Credentials are redacted in the same pass. Null and empty texts are left unchanged.
    """
    # The hex key pattern matches any long number, so leave those strings to the entropy check.
    detectors = [
        detector
        for detector in secret_scan.secret_detectors()
        if detector.kind != "hex"
    ]
    return personal_data.redact_personal_data(
        docs, length_column="n_chars", also=detectors
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample each row 0 to 3 times so that every source, including null, meets its target."""
    return queries.standard_mix().apply(docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add each text's token ``ids`` and token count ``n_tokens``; null texts have no tokens.

    Existing columns with these names are overwritten.
    """
    encoded = bpe.encode(docs, bpe.Vocabulary.load())
    return encoded.withColumn("n_tokens", size("ids").cast("bigint"))


STAGES = [
    ("quality_rules", filter_quality),
    ("simhash_near_dedup", drop_near_duplicates),
    ("pii", redact_personal_data),
    ("source_mixing", mix_sources),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each output under ``spark.checkpoint.dir``.

    Each stage's output is deleted once the next is written, so only the final output remains.
    """
    folder = Folder(spark, scratch_folder(spark, "corpus"))
    previous_stage = None
    docs = queries.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder.path}/{name}")
        if previous_stage:
            folder.discard(previous_stage)
        docs = spark.read.parquet(f"{folder.path}/{name}")
        previous_stage = name
    return docs
