"""Queries that run each corpus operator on a full table in a folder, with production settings."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm import (
    decontamination,
    html_text,
    jaccard_join,
    licenses,
    mixing,
    quality,
    revisits,
    substring_dedup,
    token_counts,
    top_k,
    warc,
)
from tallyhouse.llm.corpus import WORD_PATTERN, read_table
from tallyhouse.session import new_scratch_dir

SOURCE_WEIGHTS = (3, 1, 2)
MIX_VOLUME = 1.5


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Plan how many words to take from each document for a mix 1.5 times the corpus size."""
    docs = read_table(spark, folder, "documents").select("doc_id", "source", "text")
    plan = mixing.plan_mix(
        docs, mixing.cyclic_weights(SOURCE_WEIGHTS), MIX_VOLUME, max_copies=2
    )
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove duplicate 35-word spans and return word counts and a hash of the remaining text."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    deduplicated = substring_dedup.remove_duplicate_substrings(docs, window=35)
    normalised_text = F.concat_ws(
        " ", F.regexp_extract_all("text", F.lit(WORD_PATTERN), 0)
    )
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalised_text, 256).alias("kept_sha256"),
    )


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Detect the licences declared in each document."""
    scanned = licenses.scan_licenses(read_table(spark, folder, "documents"))
    return scanned.select("doc_id", "license", "dice", "license_matches")


def token_length_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Count documents by token length and report how much each context length would retain."""
    with_counts = token_counts.with_token_counts(read_table(spark, folder, "documents"))
    return token_counts.length_histogram(with_counts)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each page."""
    pages = html_text.extract_main_text(read_table(spark, folder, "pages"))
    return pages.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def near_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster near-duplicate documents using four-word shingles and a 0.85 Jaccard threshold."""
    config = jaccard_join.SimilarityConfig(width=4, threshold=0.85)
    return jaccard_join.find_near_duplicate_components(
        read_table(spark, folder, "documents"), config
    )


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Find the top 10 matches by inner product for each vector whose id is divisible by 100."""
    vectors = top_k.quantise_embeddings(read_table(spark, folder, "embeddings"))
    return top_k.search(
        top_k.build_index(vectors), vectors.filter(F.col("vec_id") % 100 == 0), k=10
    )


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write pages to WARC archives with deduplicated payloads and read back the record metadata."""
    now = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    responses = warc.build_response_records(read_table(spark, folder, "pages"), now)
    archive_dir = new_scratch_dir(spark)
    warc.write_archives(revisits.deduplicate_responses(responses), archive_dir)
    return revisits.resolve_headers(warc.read_archives(spark, archive_dir)).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def benchmark_overlaps(spark: SparkSession, folder: str) -> DataFrame:
    """Flag documents that contain a benchmark passage."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    flagged = decontamination.flag_contaminated(
        docs, read_table(spark, folder, "benchmark")
    )
    return flagged.drop("text")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's quality, using source and language as the site hierarchy."""
    docs, labels = (read_table(spark, folder, name) for name in ("documents", "labels"))
    classifier = quality.fit_classifier(docs, labels, toxic_label="toxic")
    return quality.score_quality(docs, classifier)
