"""Tests for token counts against reference tokenizers, and the histogram against direct sums."""

import os
import random
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from tallyhouse.llm.token_counts import (
    length_histogram,
    length_quantiles,
    truncated_totals,
    with_token_counts,
)
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    collect_row_counts,
    table,
    with_conflicting_columns,
)

TEXTS = [
    None,
    "",
    " ",
    "Hello, world!",
    "Hello, world!",
    "naïve 日本語 🙂\n\n",
    "<|endoftext|>",
]


def get_vocabulary_path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.mark.parametrize("name", [None, "byte_bpe_50k.json"])
def test_token_counts_match_across_vocabulary_formats(spark, name):
    tokenizer = Tokenizer.from_file(get_vocabulary_path("byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    texts = [*TEXTS, "It's a" + " " * 1_100_000 + "long\n\n way."]
    docs = with_conflicting_columns(table(spark, [(None, text) for text in texts]))
    docs_with_counts = with_token_counts(
        docs, name and get_vocabulary_path(name)
    ).cache()
    expected = Counter((len(tokenizer.encode(text or "")),) for text in texts)
    assert collect_row_counts(docs_with_counts, "n_tokens") == expected
    assert_conflicting_columns_preserved(docs_with_counts)


def test_token_counts_match_sentencepiece(spark):
    path = get_vocabulary_path("piece_bpe_32k.model")
    processor = sentencepiece.SentencePieceProcessor(model_file=path)
    docs_with_counts = with_token_counts(table(spark, list(enumerate(TEXTS))), path)
    assert collect_row_counts(docs_with_counts, "n_tokens") == Counter(
        (len(processor.encode(text or "")),) for text in TEXTS
    )


def test_rejects_unsupported_vocabulary_file(spark):
    with pytest.raises(ValueError, match="vocabulary"):
        with_token_counts(table(spark, []), __file__)


def test_histogram_suffix_sums_give_totals_quantiles_and_truncated_totals(spark):
    rng = random.Random(3)
    lengths = [rng.choice([0, 7, rng.randrange(60)]) for _ in range(200)] + [5000]
    histogram = length_histogram(
        table(spark, [(n,) for n in lengths], "n_tokens BIGINT")
    ).cache()
    for row in histogram.collect():
        assert row.n_documents == lengths.count(row.n_tokens)
        assert (row.total_documents, row.total_tokens) == (len(lengths), sum(lengths))
        assert row.truncated_tokens == sum(min(n, row.n_tokens) for n in lengths)

    limits = [*range(70), 4999, 5000, 10**6]
    assert set(collect_row_counts(truncated_totals(histogram, limits))) == {
        (limit, sum(n > limit for n in lengths), sum(min(n, limit) for n in lengths))
        for limit in limits
    }
    probabilities = [0, 0.25, 0.5, 0.9, 1]
    expected = np.quantile(lengths, probabilities, method="inverted_cdf")
    assert set(collect_row_counts(length_quantiles(histogram, probabilities))) == set(
        zip(probabilities, expected, strict=True)
    )


def test_empty_input_produces_empty_histogram(spark):
    assert length_histogram(with_token_counts(table(spark, []))).collect() == []
