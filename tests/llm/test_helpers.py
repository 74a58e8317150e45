"""Tests for the tokenization helpers and salted group totals."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from tallyhouse.llm.groups import with_group_totals
from tallyhouse.llm.words import TokenizedTexts, hash_ngrams, split_batches
from tests.llm.corpora import collect_row_counts

TEXTS_STRATEGY = st.lists(
    st.none() | st.text("ab\0é\xa0 \t\n\v\f\r\x1c") | st.text("ab", min_size=30)
)


@given(TEXTS_STRATEGY)
@settings(database=None, deadline=None)
def test_tokenizes_on_ascii_whitespace_and_hashes_one_to_one(texts):
    tokenized = TokenizedTexts.of(pa.array(texts, pa.string()))
    expected = [(text or "").encode().split() for text in texts]
    actual = [
        tokenized.data[start:end]
        for start, end in zip(tokenized.starts, tokenized.ends, strict=True)
    ]
    assert actual == sum(expected, [])
    assert tokenized.counts().tolist() == [len(tokens) for tokens in expected]
    pairs = set(zip(actual, tokenized.hashes().tolist(), strict=True))
    assert (
        len(pairs) == len(set(actual)) == len({token_hash for _, token_hash in pairs})
    )


def test_ngram_hashes_match_only_for_identical_ngrams():
    words = np.random.default_rng(0).integers(0, 2, 400).astype(np.uint64)
    pairs = {
        (tuple(words[start : start + length]), ngram_hash)
        for length in range(1, 12)
        for start, ngram_hash in enumerate(
            hash_ngrams(words * np.uint64(0x1234567890ABCDEF), length)
        )
    }
    assert (
        len(pairs)
        == len({ngram for ngram, _ in pairs})
        == len({ngram_hash for _, ngram_hash in pairs})
    )


def test_split_batches_preserves_rows_and_order():
    texts = ["x" * 30, None, "", "x" * 500, "x" * 30, "x" * 80]
    batches = [
        pa.record_batch({"text": pa.array(values, pa.string())})
        for values in (texts, [])
    ]
    chunks = [batch["text"].to_pylist() for batch in split_batches(batches, limit=100)]
    assert sum(chunks, []) == texts
    assert len(chunks) == 3


def test_group_totals_match_window_aggregate_without_partition_skew(spark, conf):
    conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    conf("spark.sql.adaptive.enabled", "false")
    df = spark.range(6000).withColumn(
        "name", F.when(F.col("id") % 3 == 0, F.col("id") % 500)
    )
    totals_df = with_group_totals(df, ["name"], {"total": F.sum("id")}, ["id"])
    expected_df = df.withColumn("total", F.sum("id").over(Window.partitionBy("name")))
    assert collect_row_counts(totals_df) == collect_row_counts(expected_df)
    assert (
        max(collect_row_counts(totals_df.select(F.spark_partition_id())).values())
        < 2000
    )
