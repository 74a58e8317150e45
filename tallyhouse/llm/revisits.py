"""WARC payload deduplication and revisit record resolution.

The original capture of each payload is selected by shuffling only the headers by payload digest.
Only duplicated payloads are shuffled, with at most one copy per digest from each task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.groups import with_group_totals
from tallyhouse.llm.warc import new_record_id, read_archives, write_archives
from tallyhouse.operators.joins import broadcast_if_small, spread_join
from tallyhouse.session import reliable_checkpoint

MIN_PAYLOAD_BYTES = 100

_HEADER_COLUMNS = ["page_id", "date", "url", "http_head", "payload_digest"]


def deduplicate_responses(
    responses: DataFrame, min_bytes: int = MIN_PAYLOAD_BYTES
) -> DataFrame:
    """Return a new record for each response, replacing duplicate payloads with revisit records.

    For each payload of at least ``min_bytes``, exactly one response is retained: the first by
    ``page_id`` (nulls last), then date, then URL. The rest, including exact duplicate rows, become
    revisits that refer to it and have no payload. Smaller payloads are not deduplicated.

    Args:
        responses: ``page_id``, ``date``, ``url``, ``http_head`` and ``payload``, as returned by
            ``build_response_records`` and ``read_archives``. Other columns are ignored.
        min_bytes: The size below which a reference would cost more than it saves.
    """
    responses = responses.withColumn("payload_digest", F.sha2("payload", 256))
    headers = responses.filter(F.octet_length("payload") >= min_bytes).select(
        *_HEADER_COLUMNS
    )
    sort_key = F.struct(F.isnull("page_id"), "page_id", "date", "url", "record_id")
    duplicates = with_group_totals(
        reliable_checkpoint(headers.withColumn("record_id", new_record_id())),
        ["payload_digest"],
        {"captures": F.count("*"), "original": F.min(sort_key)},
        spread_by=["record_id"],
        having=F.col("captures") > 1,
    )
    duplicates = reliable_checkpoint(duplicates)
    is_original = F.col("record_id") == F.col("original.record_id")
    originals = duplicates.filter(is_original).select(*_HEADER_COLUMNS, "record_id")
    duplicate_digests = broadcast_if_small(originals.select("payload_digest"))

    passthrough = responses.join(duplicate_digests, "payload_digest", "left_anti")
    payloads = responses.join(duplicate_digests, "payload_digest", "left_semi")
    payloads = payloads.select("payload_digest", "payload").distinct()
    full_responses = passthrough.select(
        *_HEADER_COLUMNS, "payload", new_record_id().alias("record_id")
    ).unionByName(originals.join(payloads, "payload_digest"))
    revisits = duplicates.filter(~is_original).select(
        *_HEADER_COLUMNS,
        "record_id",
        F.lit("revisit").alias("record_type"),
        F.col("original.record_id").alias("refers_to_id"),
        F.col("original.url").alias("refers_to_url"),
        F.col("original.date").alias("refers_to_date"),
    )
    return full_responses.withColumn("record_type", F.lit("response")).unionByName(
        revisits, allowMissingColumns=True
    )


def resolve_headers(records: DataFrame) -> DataFrame:
    """Return response and revisit metadata, resolving each revisit to its original response.

    Returns:
        ``page_id``, ``url``, ``record_id``, ``record_type``, ``payload_digest``, ``payload_bytes``
        and, for a revisit, the response's ``page_id`` as ``refers_to``. The last two are null for
        a revisit whose response is missing from ``records``.
    """
    header_cols = ["page_id", "url", "record_id", "record_type", "payload_digest"]
    payload_bytes = F.octet_length("payload").cast("long").alias("payload_bytes")
    headers = reliable_checkpoint(
        records.select(*header_cols, "stated_digest", payload_bytes)
    )
    responses, revisits = _split_responses_and_revisits(headers)
    originals = responses.groupBy("payload_digest").agg(
        F.min("payload_bytes").alias("payload_bytes"),
        F.min("page_id").alias("refers_to"),
    )
    resolved = spread_join(revisits.select(*header_cols), originals, "payload_digest")
    return responses.unionByName(resolved, allowMissingColumns=True)


def resolve_payloads(records: DataFrame) -> DataFrame:
    """Return responses and revisits, restoring each revisit's ``payload`` (null if unmatched)."""
    responses, revisits = _split_responses_and_revisits(records)
    payloads = responses.select("payload_digest", "payload").distinct()
    return responses.unionByName(
        spread_join(revisits.drop("payload"), payloads, "payload_digest")
    )


def deduplicate_archives(
    spark: SparkSession, source: str, target: str, min_bytes: int = MIN_PAYLOAD_BYTES
) -> None:
    """Rewrite the archives in ``source`` to ``target`` with deduplicated payloads.

    Existing revisits are resolved first so that they refer to the retained response. Revisits whose
    response is in another collection are copied unchanged. Other record types are dropped.
    """
    captures = resolve_payloads(read_archives(spark, source))
    deduplicated = deduplicate_responses(
        captures.filter(F.isnotnull("payload")), min_bytes
    )
    write_archives(
        deduplicated.unionByName(captures.filter(F.isnull("payload"))), target
    )


def _split_responses_and_revisits(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split records into responses and revisits, normalising ``payload_digest`` as a join key.

    Most crawlers declare SHA-1 digests. Such a revisit is mapped to the SHA-256 of the response
    that declares the same digest, or to the smallest SHA-256 if several payloads match.
    """
    responses = records.filter(F.col("record_type") == "response")
    digest_mismatches = responses.filter(
        F.col("stated_digest") != F.col("payload_digest")
    )
    digest_lookup = digest_mismatches.groupBy("stated_digest").agg(
        F.min("payload_digest").alias("_sha256")
    )
    revisits = spread_join(
        records.filter(F.col("record_type") == "revisit"),
        digest_lookup,
        "stated_digest",
    )
    revisits = revisits.withColumn(
        "payload_digest", F.coalesce("_sha256", "payload_digest")
    )
    return responses.drop("stated_digest"), revisits.drop("stated_digest", "_sha256")
