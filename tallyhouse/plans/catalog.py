"""Catalog of the thirty warehouse models: layer, table layout and incremental strategy."""

from __future__ import annotations

import inspect
from collections.abc import Collection
from dataclasses import dataclass

from tallyhouse.functions.audit import AUDIT_COLUMNS
from tallyhouse.models import (
    bronze,
    customer_reports,
    dimensions,
    facts,
    revenue_reports,
    sales_reports,
    silver,
    snapshots,
)
from tallyhouse.plans.increments import (
    MergeScdHistory,
    Increment,
    MergeRecent,
    MergeSessions,
    ModelFunction,
    ReloadRecentDays,
)
from tallyhouse.sources.tables import Layout

BRONZE, SILVER, SNAPSHOTS, GOLD = LAYERS = ("bronze", "silver", "snapshots", "gold")

# Gold model groups that can be selected like a layer, mapped to their model name prefix.
GOLD_GROUPS = {"dimensions": "dim_", "facts": "fct_", "reports": "rpt_"}


@dataclass(frozen=True)
class Model:
    """A model's transformation function and storage configuration.

    Attributes:
        increment: The strategy for updating an existing table. If unset, each run overwrites it.
        is_costly: Marks an expensive view that a build computes once for all its consumers.
        unshared: Columns of an expensive view that no model or check reads; a build prunes them.
        lean: A cheaper variant of a view, for consumers that use only a subset of its columns.
    """

    function: ModelFunction
    layer: str
    layout: Layout = Layout()
    increment: Increment | None = None
    is_costly: bool = False
    unshared: tuple[str, ...] = ()
    lean: ModelFunction | None = None

    @property
    def name(self) -> str:
        """The model name, taken from its function."""
        return self.function.__name__

    @property
    def inputs(self) -> list[str]:
        """The raw tables and models it reads, inferred from its function's parameter names."""
        parameters = inspect.getfullargspec(self.function).args
        return [name for name in parameters if name not in ("spark", "settings")]

    @property
    def prerequisites(self) -> set[str]:
        """The model's direct inputs plus, recursively, the inputs of any views among them."""
        views = [
            MODELS[name]
            for name in self.inputs
            if name in MODELS and MODELS[name].is_view
        ]
        return set(self.inputs).union(*(view.prerequisites for view in views))

    @property
    def is_view(self) -> bool:
        """Whether the model is computed on read rather than materialized."""
        return self.layer == SILVER

    @property
    def selectors(self) -> set[str]:
        """The selectors that match this model: its name, its layer and any gold group."""
        groups = {
            group
            for group, prefix in GOLD_GROUPS.items()
            if self.name.startswith(prefix)
        }
        return {self.name, self.layer, *groups}


# Models are listed in topological order. Facts are merged on their natural keys, which match the
# same rows as the surrogate keys and are cheaper to scan.
_MODELS_IN_BUILD_ORDER = (
    Model(
        bronze.brz_orders,
        BRONZE,
        Layout("created_date", ("user_id", "status"), counts_days=True),
        ReloadRecentDays(),
    ),
    Model(
        bronze.brz_order_items,
        BRONZE,
        Layout("created_date", ("order_id", "user_id", "status"), counts_days=True),
        ReloadRecentDays(),
    ),
    Model(
        bronze.brz_inventory_items,
        BRONZE,
        Layout("created_date", ("product_id", "product_category"), counts_days=True),
        ReloadRecentDays(),
    ),
    Model(
        bronze.brz_events,
        BRONZE,
        Layout("event_date", ("user_id", "event_type", "session_id"), counts_days=True),
        ReloadRecentDays(),
    ),
    Model(bronze.brz_users, BRONZE, Layout(cluster_by=("country", "traffic_source"))),
    Model(
        bronze.brz_products,
        BRONZE,
        Layout(cluster_by=("category", "department", "brand")),
    ),
    Model(bronze.brz_distribution_centers, BRONZE),
    Model(silver.slv_users, SILVER),
    Model(silver.slv_products, SILVER),
    Model(silver.slv_orders, SILVER),
    Model(
        silver.slv_order_items,
        SILVER,
        is_costly=True,
        unshared=(
            "inventory_item_id",
            "shipped_at",
            "delivered_at",
            "returned_at",
            *AUDIT_COLUMNS,
        ),
        lean=silver.prunable_order_items,
    ),
    Model(silver.slv_inventory_items, SILVER),
    Model(silver.slv_events, SILVER, lean=silver.unranked_events),
    Model(
        snapshots.snap_users,
        SNAPSHOTS,
        Layout(snapshots.CLOSED_ON, ("user_id",)),
        MergeScdHistory(snapshots.USER_TRACKING),
    ),
    Model(
        snapshots.snap_products,
        SNAPSHOTS,
        Layout(snapshots.CLOSED_ON, ("product_id",)),
        MergeScdHistory(snapshots.PRODUCT_TRACKING),
    ),
    Model(
        dimensions.dim_users,
        GOLD,
        Layout(cluster_by=("country", "acquisition_channel", "customer_segment")),
    ),
    Model(dimensions.dim_products, GOLD, Layout(cluster_by=("category", "department"))),
    Model(dimensions.dim_distribution_centers, GOLD),
    Model(dimensions.dim_date, GOLD),
    Model(
        facts.fct_orders,
        GOLD,
        Layout("order_date", ("user_sk", "billing_month"), ("order_sk", "user_sk")),
        MergeRecent(facts.recent_orders, ("order_id",)),
    ),
    Model(
        facts.fct_order_items,
        GOLD,
        Layout(
            "order_date",
            ("product_id", "category"),
            ("order_item_sk", "user_sk", "product_sk"),
        ),
        MergeRecent(facts.recent_order_items, ("order_item_id",)),
    ),
    Model(
        facts.fct_user_sessions,
        GOLD,
        Layout(
            "session_date",
            ("user_id", "acquisition_channel"),
            ("session_sk", "user_sk"),
        ),
        MergeSessions(),
    ),
    Model(revenue_reports.rpt_mrr, GOLD, Layout("revenue_month")),
    Model(sales_reports.rpt_product_analytics, GOLD),
    Model(sales_reports.rpt_revenue_by_segment, GOLD),
    Model(customer_reports.rpt_cohort_retention, GOLD),
    Model(revenue_reports.rpt_churn, GOLD, Layout("cohort_month")),
    Model(revenue_reports.rpt_subscription_health, GOLD),
    Model(customer_reports.rpt_customer_ltv, GOLD),
    Model(customer_reports.rpt_cac_and_payback, GOLD),
)

MODELS = {model.name: model for model in _MODELS_IN_BUILD_ORDER}
DAILY_BRONZE = [
    model
    for model in _MODELS_IN_BUILD_ORDER
    if model.layer == BRONZE and model.increment
]
SELECTORS = sorted(
    {selector for model in _MODELS_IN_BUILD_ORDER for selector in model.selectors}
)


def select_models(
    selectors: Collection[str] = LAYERS,
    downstream: bool = False,
    upstream: bool = False,
) -> list[Model]:
    """Return the models matching the given model, layer or group names, in build order.

    ``downstream`` adds every model that depends on a selected one, and ``upstream`` adds every
    model that a selected one depends on.
    """
    requested = set(selectors)
    if unknown := requested.difference(SELECTORS):
        raise ValueError(f"no such model or layer: {', '.join(sorted(unknown))}")
    selected = {model.name for model in MODELS.values() if model.selectors & requested}
    with_downstream = set(selected)
    with_upstream = set(selected)
    for model in MODELS.values():
        if downstream and with_downstream.intersection(model.inputs):
            with_downstream.add(model.name)
    for model in reversed(MODELS.values()):
        if upstream and model.name in with_upstream:
            with_upstream.update(model.inputs)
    return [
        model
        for model in MODELS.values()
        if model.name in with_downstream | with_upstream
    ]


def get_raw_inputs(models: Collection[Model]) -> list[str]:
    """Return the names of the raw tables and lookups that the models read directly."""
    return sorted(
        {name for model in models for name in model.inputs if name not in MODELS}
    )
