"""Mix sources to target weights by pivotal sampling (dependent rounding) of whole documents.

A source's target divided by its size gives the expected number of copies of each of its documents.
The integer part is assigned directly, and the fractional parts are rounded by pivotal sampling
(Deville and Tillé, 1998). Each step pools the fractional allocations of two documents, in words,
and assigns them to one of the two at random, up to a full copy; the other keeps any remainder. A
step preserves the total word count and each document's expectation, and leaves at most one of the
two with a fractional allocation.

The steps run as a tree reduction. Each node resolves a few dozen documents and passes one residual
to its parent, so no task has to hold an entire source. The final residual is rounded to the nearest
whole copy, which puts each source within half a document of its target. Only built-in Spark SQL
functions are used.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.corpus import unpack_rows, word_count
from tallyhouse.operators.joins import broadcast_if_small, null_safe_join, union_all
from tallyhouse.operators.running import with_row_number
from tallyhouse.session import reliable_checkpoint

FAN_IN = 64

# Adds a ``weight`` column to a DataFrame of ``source`` and ``source_size``.
WeightFunction = Callable[[DataFrame], DataFrame]

_SAMPLING_UNIT_COLUMNS = ["source", "ticket", "size"]


def named_weights(
    weights: Mapping[str | None, float], default: float = 0.0
) -> WeightFunction:
    """Return a function that weights sources by name. The key ``None`` matches the null source."""
    weight = F.lit(default)
    for name, value in weights.items():
        weight = F.when(F.col("source").eqNullSafe(name), value).otherwise(weight)
    return lambda sources: sources.withColumn("weight", weight)


def cyclic_weights(weights: Sequence[float]) -> WeightFunction:
    """Return a function that assigns weights round-robin to sources sorted by name, nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        flagged = sources.withColumn("is_null", F.isnull("source"))
        numbered = with_row_number(flagged, "number", [], ["is_null", "source"])
        index = ((F.col("number") - 1) % len(weights)).cast("int")
        return numbered.select(
            *sources.columns, F.get(F.lit(list(weights)), index).alias("weight")
        )

    return assign_weights


def plan_mix(
    docs: DataFrame,
    weight_fn: WeightFunction,
    volume: float = 1.0,
    max_copies: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Compute how many copies of each document to include in the mix.

    A budget of ``volume`` times the corpus word count is split across sources by weight. Each
    source is capped at ``max_copies`` times its size, and the excess is redistributed to the others
    by weight. The plan is deterministic for the same rows and seed, regardless of partitioning.

    Null is treated as a separate source, and null ids get no special handling. A text with no words
    has size 0 and is never sampled. Duplicate rows count as separate documents.

    Returns:
        Every row of ``docs`` with its ``size`` in words, its source's ``source_size`` and
        ``target``, its number of ``copies`` and its sampled word count (``taken``). Existing
        columns with these names are replaced.
    """
    sampling_hash = F.xxhash64(F.lit(seed), "doc_id", "text").alias("ticket")
    rows = docs.select("source", sampling_hash, F.struct("*").alias("row"))
    units = reliable_checkpoint(
        rows.groupBy("source", "ticket", word_count("row.text").alias("size")).agg(
            F.count("*").alias("repeats")
        )
    )
    sources = reliable_checkpoint(
        units.groupBy("source").agg(
            F.sum(F.col("size") * F.col("repeats")).alias("source_size"),
            F.count("*").alias("units"),
            F.max("repeats").alias("repeats"),
        )
    )
    max_units, max_repeats = sources.agg(F.max("units"), F.max("repeats")).first()
    weighted = weight_fn(sources.select("source", "source_size"))
    targets = broadcast_if_small(compute_source_targets(weighted, volume, max_copies))
    planned_units = _round_copy_counts(
        null_safe_join(units, targets, ["source"], "inner"), max_units or 1
    )

    planned_rows = null_safe_join(rows, planned_units, ["source", "ticket"], "inner")
    numbered = planned_rows.filter(F.col("repeats") == 1).withColumn(
        "repeat", F.lit(1).cast("long")
    )
    if max_repeats and max_repeats > 1:
        numbered = numbered.unionByName(
            _number_duplicates(planned_rows.filter(F.col("repeats") > 1))
        )
    copies = F.expr("(unit_copies + repeats - repeat) div repeats")
    size_columns = {name: F.col(name) for name in ("size", "source_size", "target")}
    sample_columns = {"copies": copies.cast("int"), "taken": copies * F.col("size")}
    return unpack_rows(numbered, size_columns | sample_columns)


def materialize_mix(plan: DataFrame) -> DataFrame:
    """Explode the plan into one row per document copy, numbered from 1 in the ``copy`` column."""
    sampled = plan.filter(F.col("copies") > 0)
    return sampled.withColumn("copy", F.explode(F.sequence(F.lit(1), "copies")))


def compute_source_targets(
    sources: DataFrame, volume: float, max_copies: int
) -> DataFrame:
    """Replace each source's ``weight`` with its ``target`` word count.

    Each iteration caps the sources that reach their limit at the current words-per-weight rate and
    redistributes the remaining budget to the others. The rate only increases, so the loop ends.
    """
    weight = F.greatest(F.col("weight").cast("double"), F.lit(0.0))
    cap = F.col("source_size") * max_copies
    sources = reliable_checkpoint(sources)
    words_per_weight = 0.0
    while True:
        is_capped = weight * words_per_weight >= cap
        remaining = F.sum("source_size") * volume - F.sum(
            F.when(is_capped, cap).otherwise(0)
        )
        next_rate = sources.agg(
            F.try_divide(remaining, F.sum(F.when(~is_capped, weight)))
        ).first()[0]
        if next_rate is None or next_rate <= words_per_weight:
            target = F.least(weight * words_per_weight, cap.cast("double"))
            return sources.select("source", "source_size", target.alias("target"))
        words_per_weight = next_rate


def _round_copy_counts(units: DataFrame, max_units: int) -> DataFrame:
    """Add ``unit_copies``, the integer copy count of each distinct row across its duplicates."""
    rate = F.when(F.col("size") > 0, F.col("target") / F.col("source_size")).otherwise(
        0.0
    )
    expected_copies = rate * F.col("repeats")
    residual_words = (expected_copies - F.floor(expected_copies)) * F.col("size")
    candidates = units.select(
        *_SAMPLING_UNIT_COLUMNS, residual_words.alias("words")
    ).filter(F.col("words") > 0)
    selected = _run_pivotal_sampling(candidates, max_units).withColumn("won", F.lit(1))
    copies = F.floor(expected_copies) + F.coalesce("won", F.lit(0))
    return null_safe_join(units, selected, _SAMPLING_UNIT_COLUMNS, "left").withColumn(
        "unit_copies", copies
    )


def _run_pivotal_sampling(candidates: DataFrame, max_units: int) -> DataFrame:
    """Return the candidates whose fractional allocation (``words``) rounds up to a full copy."""
    selected_dfs = []
    for height in reversed(range(max(math.ceil(math.log(max_units, FAN_IN)), 1))):
        node = F.pmod("ticket", F.lit(FAN_IN**height)).alias("node")
        node_candidates = F.sort_array(
            F.collect_list(F.struct("ticket", "size", "words"))
        )
        nodes = candidates.groupBy("source", node).agg(node_candidates.alias("field"))
        results = reliable_checkpoint(
            nodes.select("source", _run_pivotal_round(F.col("field")).alias("result"))
        )
        selected_dfs.append(results.select("source", F.inline("result.won")))
        candidates = results.select("source", "result.residual.*")
    selected_dfs.append(candidates.filter(2 * F.col("words") >= F.col("size")))
    return union_all(selected_dfs).select(*_SAMPLING_UNIT_COLUMNS)


def _run_pivotal_round(candidates: Column) -> Column:
    """Reduce an array of candidates by pairing each one with the running residual.

    Returns a struct of the selected candidates (``won``) and the final ``residual``.
    """

    def apply_pivotal_step(acc: Column, candidate: Column) -> Column:
        current = acc["residual"]
        total_words = current["words"] + candidate["words"]
        upper = F.least(total_words, current["size"])
        lower = F.greatest(total_words - candidate["size"], F.lit(0))
        uniform_draw = (
            F.pmod(F.xxhash64(current["ticket"], candidate["ticket"]), F.lit(2**53))
            / 2**53
        )
        # Choosing the upper bound with this probability preserves the residual's expected words.
        favours_current = uniform_draw * (upper - lower) < current["words"] - lower

        def transfer_words(recipient: Column, donor: Column) -> Column:
            is_full_copy = total_words >= recipient["size"]
            selected = F.when(
                is_full_copy, F.array_append(acc["won"], recipient)
            ).otherwise(acc["won"])
            residual = F.when(
                is_full_copy, donor.withField("words", total_words - recipient["size"])
            ).otherwise(recipient.withField("words", total_words))
            return F.struct(selected.alias("won"), residual.alias("residual"))

        return F.when(favours_current, transfer_words(current, candidate)).otherwise(
            transfer_words(candidate, current)
        )

    initial_state = F.struct(
        F.slice(candidates, 1, 0).alias("won"), F.get(candidates, 0).alias("residual")
    )
    return F.aggregate(
        F.slice(candidates, 2, F.size(candidates)), initial_state, apply_pivotal_step
    )


def _number_duplicates(duplicates: DataFrame) -> DataFrame:
    """Add ``repeat``, a 1-based row number among rows with the same id, source and text."""
    with_tiebreakers = duplicates.withColumns(
        {
            "other_columns": F.xxhash64(F.to_json("row")),
            "place": F.monotonically_increasing_id(),
        }
    )
    order_by = ["other_columns", "place"]
    return with_row_number(
        reliable_checkpoint(with_tiebreakers),
        "repeat",
        _SAMPLING_UNIT_COLUMNS,
        order_by,
    ).drop(*order_by)
