"""Corpus token statistics, computed from an exact histogram of document lengths.

Texts are tokenized once and aggregated into a document count per length. Suffix sums over that
histogram then give totals, quantiles and truncated token counts for any context limit, without
rescanning the corpus.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
import regex
import sentencepiece
import tiktoken
import tokenizers
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.running import running_sum, with_running_aggregates
from tallyhouse.session import reliable_checkpoint

DEFAULT_VOCABULARY = "byte_bpe_50k.tiktoken"
MAX_VOCABULARY_BYTES = 64 * 1024**2

# Pre-tokenization pattern for byte-level BPE; rank files do not include it.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# tiktoken's pre-tokenizer overflows its stack on about a million consecutive spaces.
_SAFE_SPLIT_CHARS = 500_000

_TokenCounter = Callable[[str], int]


def with_token_counts(docs: DataFrame, vocabulary_path: str | None = None) -> DataFrame:
    """Add or overwrite ``n_tokens``, the untruncated token count of each ``text``.

    No special tokens are added, and special-token strings in the input are encoded as ordinary
    text. A null text has zero tokens.

    Args:
        docs: DataFrame with a ``text`` column.
        vocabulary_path: A ``.tiktoken``, ``.json`` or ``.model`` file on the driver. Defaults to
            ``DEFAULT_VOCABULARY`` in the directory set by ``TOKENIZER_DIR``.
    """
    path = vocabulary_path or os.path.join(
        os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY
    )
    loaders = {
        ".tiktoken": _load_tiktoken_counter,
        ".json": _load_huggingface_counter,
        ".model": _load_sentencepiece_counter,
    }
    load_counter = loaders.get(os.path.splitext(path)[1])
    if load_counter is None or os.path.getsize(path) > MAX_VOCABULARY_BYTES:
        raise ValueError(
            f"{path} is not a {', '.join(loaders)} vocabulary of a usual size"
        )
    with open(path, "rb") as file:
        broadcast_vocabulary = docs.sparkSession.sparkContext.broadcast(file.read())

    @F.arrow_udf("long")
    def count_tokens_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        count_tokens = load_counter(broadcast_vocabulary.value)
        for texts in batches:
            encoded = (text.as_py() or b"" for text in texts.cast(pa.large_binary()))
            yield pa.array(
                [count_tokens(text.decode(errors="replace")) for text in encoded],
                pa.int64(),
            )

    return docs.withColumn("n_tokens", count_tokens_udf("text"))


def length_histogram(token_counts: DataFrame) -> DataFrame:
    """Return one row per distinct ``n_tokens``, treated as both a length and a context limit.

    Duplicate rows are each counted, and an empty input produces an empty result.

    Returns:
        ``n_tokens`` and its ``n_documents``; the suffix sums ``documents_from`` and
        ``tokens_from`` over documents of at least this length; ``total_documents`` and
        ``total_tokens``; ``quantile``, the fraction of documents of at most this length; and
        ``truncated_tokens``, the token total after truncating every document to this length.
    """
    length = F.col("n_tokens")
    counts = reliable_checkpoint(
        token_counts.groupBy("n_tokens").agg(F.count("*").alias("n_documents"))
    )
    tokens = length * F.col("n_documents")
    totals = counts.agg(F.sum("n_documents"), F.sum(tokens)).first()
    total_documents, total_tokens = (F.lit(total).cast("long") for total in totals)
    suffix_sums = {
        "documents_from": running_sum(F.col("n_documents")),
        "tokens_from": running_sum(tokens),
    }
    cumulative_df = with_running_aggregates(
        counts.withColumn("_descending", -length), [], ["_descending"], suffix_sums
    )
    longer_documents = F.col("documents_from") - F.col("n_documents")
    dropped_tokens = F.col("tokens_from") - length * F.col("documents_from")
    return cumulative_df.drop("_descending").withColumns(
        {
            "total_documents": total_documents,
            "total_tokens": total_tokens,
            "quantile": (total_documents - longer_documents) / total_documents,
            "truncated_tokens": total_tokens - dropped_tokens,
        }
    )


def truncated_totals(histogram: DataFrame, limits: Sequence[int]) -> DataFrame:
    """Return ``documents_cut`` and ``truncated_tokens`` (tokens retained) per ``context_limit``."""
    limit = F.col("context_limit")
    exceeds_limit = F.col("n_tokens") > limit
    long_doc_count, long_doc_tokens = (
        F.max(F.when(exceeds_limit, F.col(name)).otherwise(0))
        for name in ("documents_from", "tokens_from")
    )
    retained_tokens = F.max("total_tokens") - long_doc_tokens + limit * long_doc_count
    return (
        histogram.withColumn("context_limit", F.explode(F.lit(sorted(set(limits)))))
        .groupBy("context_limit")
        .agg(
            long_doc_count.alias("documents_cut"),
            retained_tokens.alias("truncated_tokens"),
        )
    )


def length_quantiles(histogram: DataFrame, levels: Sequence[float]) -> DataFrame:
    """For each ``level``, return the smallest ``n_tokens`` whose quantile is at least that level."""
    return (
        histogram.withColumn(
            "level", F.explode(F.lit([float(level) for level in levels]))
        )
        .filter(F.col("quantile") >= F.col("level"))
        .groupBy("level")
        .agg(F.min("n_tokens").alias("n_tokens"))
    )


def _load_tiktoken_counter(content: bytes) -> _TokenCounter:
    pairs = map(bytes.split, content.splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in pairs}

    def build_encoding(pattern: str) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "bpe", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
        )

    default_encoding = build_encoding(SPLIT_PATTERN)
    pretokenized_encoding = build_encoding("(?s).+")

    def count_tokens(text: str) -> int:
        if len(text) <= _SAFE_SPLIT_CHARS:
            return len(default_encoding.encode_ordinary(text))
        matches = regex.finditer(SPLIT_PATTERN, text)
        return sum(
            len(pretokenized_encoding.encode_ordinary(match[0])) for match in matches
        )

    return count_tokens


def _load_huggingface_counter(content: bytes) -> _TokenCounter:
    tokenizer = tokenizers.Tokenizer.from_buffer(content)
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return lambda text: len(tokenizer.encode(text, add_special_tokens=False))


def _load_sentencepiece_counter(content: bytes) -> _TokenCounter:
    processor = sentencepiece.SentencePieceProcessor(model_proto=content)
    return lambda text: len(processor.encode(text))
