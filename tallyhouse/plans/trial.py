"""Trial builds: test model changes in isolation and diff them against production before release."""

from __future__ import annotations

import operator
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.audit import AUDIT_COLUMNS
from tallyhouse.models.facts import SESSION_CONTEXT, SESSION_KEY
from tallyhouse.operators.history import VERSION_COLUMNS, get_current_versions
from tallyhouse.plans.build import check_models, publish_models, store_check_results
from tallyhouse.plans.catalog import GOLD, SNAPSHOTS, Model, select_models
from tallyhouse.plans.warehouse import Source, Warehouse
from tallyhouse.quality.checks import CheckReport
from tallyhouse.quality.freshness import check_freshness
from tallyhouse.session import run_concurrently
from tallyhouse.settings import Settings
from tallyhouse.sources.literal import create_local_dataframe
from tallyhouse.sources.tables import Table

TOLERANCE = 1e-6

_DIFF_SCHEMA = """
    model STRING, rows_added BIGINT, rows_removed BIGINT, rows_changed BIGINT, rows_same BIGINT,
    changed_columns STRING
"""

# Join keys for diffing two versions of a model. Unlisted models are joined on their first column.
_COMPARISON_KEYS = {
    "brz_order_items": ("order_item_id", "arrived_at"),
    "slv_order_items": ("order_item_id", "arrived_at"),
    "dim_users": ("user_id",),
    "fct_orders": ("order_id",),
    "fct_order_items": ("order_item_id",),
    "fct_user_sessions": SESSION_KEY,
    "rpt_mrr": ("revenue_month", "user_id"),
    "rpt_churn": ("cohort_month", "customer_segment"),
    "rpt_cohort_retention": ("cohort_month", "customer_segment", "period_number"),
    "rpt_cac_and_payback": ("cohort_month", "acquisition_channel", "customer_segment"),
    "rpt_revenue_by_segment": (
        *(
            "billing_month",
            "customer_segment",
            "acquisition_channel",
            "age_band",
            "country",
        ),
        *("category", "department"),
    ),
}


class TrialWarehouse(Warehouse):
    """A warehouse that stores only the ``rebuilt`` models and reads the rest from production."""

    expects_merges = False

    def __init__(
        self,
        production: Warehouse,
        root: str | None,
        rebuilt: Sequence[Model],
        settings: Settings,
    ) -> None:
        super().__init__(production.spark, root, production.source, settings)
        if self.root.rstrip("/") == production.root.rstrip("/"):
            raise FileExistsError(
                f"{self.root} is production; a trial needs a folder of its own"
            )
        self.production = production
        self._rebuilt = {model.name for model in rebuilt}

    def table(self, name: str) -> Table:
        return (
            super().table(name)
            if name in self._rebuilt
            else self.production.table(name)
        )


@dataclass(frozen=True)
class TrialResult:
    """The result of a trial build, including its source freshness and data quality reports."""

    warehouse: TrialWarehouse
    models: Sequence[Model]
    freshness: CheckReport
    checks: CheckReport

    def differences(self) -> DataFrame:
        """Return the added, removed, changed and unchanged row counts for each rebuilt model."""
        trial = self.warehouse
        spark = self.warehouse.spark

        def compute_diff(model: Model) -> tuple:
            return model.name, *_diff_model(
                model, trial.production[model.name], trial[model.name]
            )

        return create_local_dataframe(
            spark, run_concurrently(spark, compute_diff, self.models), _DIFF_SCHEMA
        )


def run_trial_build(
    spark: SparkSession,
    source: Source,
    changed: Collection[str],
    production: str,
    target: str | None,
    settings: Settings,
) -> TrialResult:
    """Build and check the ``changed`` models and their downstream dependents at ``target``.

    The change under test is any difference between the current code and ``settings`` and those
    that built ``production``. The production warehouse is never written to.
    """
    models = select_models(changed, downstream=True)
    trial = TrialWarehouse(
        Warehouse(spark, production, source, settings), target, models, settings
    )
    freshness = check_freshness(trial.source, settings.run_time)
    publish_models(trial, models, full_refresh=True, refresh_lookups=False)
    checks = check_models(trial, models)
    store_check_results(trial, checks.results)
    return TrialResult(trial, models, freshness, checks)


def _diff_model(model: Model, old_df: DataFrame, new_df: DataFrame) -> Row:
    """Return a row of diff counts, ignoring run metadata and arbitrarily chosen session context.

    A change usually affects few columns. Checksums of both versions identify them, so only those
    columns are shuffled and compared row by row.
    """
    join_keys = list(_COMPARISON_KEYS.get(model.name, old_df.columns[:1]))
    ignored_columns = {*join_keys, *AUDIT_COLUMNS, *VERSION_COLUMNS}
    if model.name == "fct_user_sessions":
        ignored_columns.update(SESSION_CONTEXT)
    value_columns = sorted({*old_df.columns, *new_df.columns} - ignored_columns)
    if model.layer == SNAPSHOTS:
        old_df, new_df = get_current_versions(old_df), get_current_versions(new_df)

    common_columns = sorted(
        {name for name, _ in set(old_df.dtypes) & set(new_df.dtypes)} - ignored_columns
    )
    (row_count, old_checksums), (_, new_checksums) = (
        _compute_column_checksums(df, join_keys, common_columns)
        for df in (old_df, new_df)
    )
    changed_columns = [
        name
        for name in value_columns
        if name not in common_columns or old_checksums[name] != new_checksums[name]
    ]
    if model.layer != GOLD:
        old_df, new_df = old_df.dropDuplicates(join_keys), new_df.dropDuplicates(
            join_keys
        )
    counts = _count_row_differences(old_df, new_df, join_keys, changed_columns)
    # Duplicate keys fan out in the join, so matched rows can differ even where checksums agree.
    if (
        changed_columns != value_columns
        and counts.rows_changed + counts.rows_same > row_count
    ):
        return _count_row_differences(old_df, new_df, join_keys, value_columns)
    return counts


def _compute_column_checksums(
    df: DataFrame, key: Sequence[str], names: Sequence[str]
) -> tuple[int, dict[str, Row]]:
    """Return the row count and, for each column, a checksum of its (key, value) pairs."""

    def build_checksum(name: str) -> Column:
        # xxhash64 skips nulls, so hash the null flags too to capture their positions.
        row_hash = F.xxhash64(*key, name, *map(F.isnull, (*key, name)))
        # Duplicate rows cancel out in the XOR, but not in the sum.
        return F.struct(
            F.bit_xor(row_hash).alias("bits"), F.sum(F.shiftright(row_hash, 32))
        )

    row_count, *checksums = df.agg(F.count("*"), *map(build_checksum, names)).first()
    return row_count, dict(zip(names, checksums, strict=True))


def _count_row_differences(
    old_df: DataFrame, new_df: DataFrame, key: Sequence[str], names: Sequence[str]
) -> Row:
    """Full outer join both versions on ``key`` and count row differences in the named columns."""
    old_types = dict(old_df.dtypes)
    new_types = dict(new_df.dtypes)

    def pack_structs(df: DataFrame, side: str) -> DataFrame:
        values = F.struct(*(name for name in names if name in df.columns))
        return df.select(F.struct(*key).alias("key"), values.alias(side))

    is_match = F.isnotnull("old") & F.isnotnull("new")
    diff_conditions = {
        name: is_match & _differs(name, old_types, new_types) for name in names
    }
    is_changed = reduce(operator.or_, diff_conditions.values(), F.lit(False))
    changed_columns = [F.when(F.bool_or(diff_conditions[name]), name) for name in names]
    return (
        pack_structs(old_df, "old")
        .join(pack_structs(new_df, "new"), "key", "full")
        .agg(
            F.count_if(F.isnull("old")).alias("rows_added"),
            F.count_if(F.isnull("new")).alias("rows_removed"),
            F.count_if(is_changed).alias("rows_changed"),
            F.count_if(is_match & ~is_changed).alias("rows_same"),
            F.concat_ws(",", *changed_columns).alias("changed_columns"),
        )
        .first()
    )


def _differs(name: str, old_types: dict[str, str], new_types: dict[str, str]) -> Column:
    if old_types.get(name) != new_types.get(name):
        return F.lit(True)
    old, new = F.col("old")[name], F.col("new")[name]
    if old_types[name] != "double":
        return ~old.eqNullSafe(new)
    exceeds_tolerance = F.abs(old - new) > TOLERANCE * F.greatest(
        F.abs(old), F.abs(new), F.lit(1)
    )
    return F.coalesce(exceeds_tolerance, ~old.eqNullSafe(new))
