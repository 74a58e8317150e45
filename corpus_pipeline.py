"""Build a training mix from raw documents: filter, deduplicate, decontaminate and weight by source.

Each stage takes the Spark session, the previous stage's output, and the folder containing the
``labels`` and ``benchmark`` tables. Each stage's output is written before the next stage starts,
so losing an executor recomputes at most one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm import (
    decontamination,
    jaccard_join,
    mixing,
    quality,
    substring_dedup,
)
from tallyhouse.llm.corpus import read_table, unpack_rows
from tallyhouse.llm.queries import MIX_VOLUME, SOURCE_WEIGHTS
from tallyhouse.session import new_scratch_dir


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents rejected by the quality classifier, including toxic and empty ones."""
    labels = read_table(spark, folder, "labels")
    classifier = quality.fit_classifier(docs, labels, toxic_label="toxic")
    return quality.drop_low_quality(docs, classifier)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, folder: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the smallest id in each group.

    Near duplicates are matched at a Jaccard similarity threshold of 0.8 on five-word shingles.
    """
    return jaccard_join.drop_near_duplicates(
        docs, jaccard_join.SimilarityConfig(width=5, threshold=0.8)
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, folder: str
) -> DataFrame:
    """Remove duplicate substrings, update ``n_chars`` and drop documents that lose every word."""
    packed = docs.select(
        "doc_id", "text", F.struct("*").withField("text", F.lit("")).alias("row")
    )
    deduped = substring_dedup.remove_duplicate_substrings(packed)
    is_unchanged = F.col("n_removed") == 0
    n_chars = F.when(is_unchanged, F.col("row.n_chars")).otherwise(F.length("text"))
    filtered = deduped.filter(is_unchanged | (F.col("n_removed") < F.col("n_words")))
    return unpack_rows(filtered, {"text": F.col("text"), "n_chars": n_chars})


def drop_benchmark_overlaps(
    spark: SparkSession, docs: DataFrame, folder: str
) -> DataFrame:
    """Drop documents that contain a benchmark passage."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, folder, "benchmark")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Resample documents by source weight, returning one row per ``copy``."""
    plan = mixing.plan_mix(
        docs, mixing.cyclic_weights(SOURCE_WEIGHTS), MIX_VOLUME, max_copies=2
    )
    return mixing.materialize_mix(plan).drop("taken")


STAGES = [
    ("quality", keep_good_documents),
    ("near_duplicates", keep_one_of_each_group),
    ("repeated_passages", cut_repeated_passages),
    ("decontamination", drop_benchmark_overlaps),
    ("source_mix", mix_sources),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Run the stages on ``documents``, writing each output as Parquet to shared scratch storage."""
    docs = read_table(spark, folder, "documents")
    output_dir = new_scratch_dir(spark)
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{output_dir}/{name}.parquet")
        docs = read_table(spark, output_dir, name)
    return docs
