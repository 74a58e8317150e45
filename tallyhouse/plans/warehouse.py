"""Access models by name, either from a warehouse or computed from the raw tables."""

from __future__ import annotations

import inspect
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from os import PathLike

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans.catalog import GOLD, MODELS, Model
from tallyhouse.plans.increments import ModelFunction
from tallyhouse.quality.contracts import CONTRACTS
from tallyhouse.session import (
    reliable_checkpoint,
    new_scratch_dir,
    get_checkpoint_dir,
    apply_session_defaults,
)
from tallyhouse.settings import Settings
from tallyhouse.sources.files import Location
from tallyhouse.sources.lookups import default_churn_thresholds, read_lookup_csv
from tallyhouse.sources.raw import RawTables
from tallyhouse.sources.schemas import LOOKUP_SCHEMAS
from tallyhouse.sources.tables import MissingTableError, Table

# A source of raw tables: a directory path, a reader, or a mapping of table name to DataFrame.
Source = str | PathLike | RawTables | Mapping[str, DataFrame]


class _LazyDataFrames(dict):
    """A mapping of name to DataFrame that creates each entry on first access."""

    def __init__(self, factory: Callable[[str], DataFrame]) -> None:
        super().__init__()
        self._make = factory

    def __missing__(self, name: str) -> DataFrame:
        return self.setdefault(name, self._make(name))


class Models(ABC):
    """Provides any model, lookup or raw table by name: ``models["rpt_mrr"]``.

    ``models.lean[name]`` returns the same rows, with a plan optimized for column pruning.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: Source | None,
        settings: Settings | None = None,
    ) -> None:
        self.spark = apply_session_defaults(spark)
        self.source = (
            RawTables(spark, source) if isinstance(source, str | PathLike) else source
        )
        self.settings = settings or Settings()
        self._frames = _LazyDataFrames(
            lambda name: (
                self._model(MODELS[name]) if name in MODELS else self._input(name)
            )
        )
        self.lean = _LazyDataFrames(
            lambda name: (
                self._lean_model(MODELS[name]) if name in MODELS else self[name]
            )
        )

    def __getitem__(self, name: str) -> DataFrame:
        return self._frames[name]

    def compute(self, function: ModelFunction, **options: object) -> DataFrame:
        """Call a function, resolving its positional parameters by name to ``lean`` tables."""
        return function(
            *map(self._argument, inspect.getfullargspec(function).args), **options
        )

    def compute_whole(self, function: ModelFunction) -> DataFrame:
        """Like ``compute``, but for callers that read every column of the result."""
        costly_models = {name for name, model in MODELS.items() if model.is_costly}
        arg_names = inspect.getfullargspec(function).args
        return function(
            *[
                self[name] if name in costly_models else self._argument(name)
                for name in arg_names
            ]
        )

    def _argument(self, name: str) -> DataFrame | SparkSession | Settings:
        context = {"spark": self.spark, "settings": self.settings}
        return context[name] if name in context else self.lean[name]

    @abstractmethod
    def _model(self, model: Model) -> DataFrame:
        """Return the model's DataFrame."""

    @abstractmethod
    def _lean_model(self, model: Model) -> DataFrame:
        """Return the model's DataFrame, with a plan that skips work for unused columns."""

    def _input(self, name: str) -> DataFrame:
        if name == "churn_thresholds":
            return default_churn_thresholds(self.spark)
        if self.source is None:
            raise MissingTableError(f"{name} is a raw table, and no source was given")
        return self.source[name]


class LiveModels(Models):
    """Computes each model as a single query plan over the raw tables, without storing it.

    DataFrames in ``given`` override the models of the same name and feed downstream models.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: Source | None,
        settings: Settings | None = None,
        given: Mapping[str, DataFrame] | None = None,
    ) -> None:
        super().__init__(spark, source, settings)
        self._frames.update(given or {})
        self.lean.update(given or {})

    def _model(self, model: Model) -> DataFrame:
        return self.compute_whole(model.function)

    def _lean_model(self, model: Model) -> DataFrame:
        return self.compute(model.lean or model.function)


class Warehouse(Models):
    """Models stored under ``root``, with one directory per layer and table.

    ``root`` defaults to a new scratch directory. ``source`` is only required for loading data.
    """

    # Whether a full refresh also writes the auxiliary tables used by later incremental merges.
    expects_merges = True

    def __init__(
        self,
        spark: SparkSession,
        root: str | None = None,
        source: Source | None = None,
        settings: Settings | None = None,
    ) -> None:
        super().__init__(spark, source, settings)
        self.root = str(root) if root else new_scratch_dir(spark)

    @property
    def operations_folder(self) -> str:
        """The directory containing the run log and check results."""
        return f"{self.root}/ops"

    def table(self, name: str) -> Table:
        """Return the table backing a materialized model or lookup."""
        if name in LOOKUP_SCHEMAS:
            return Table(self.spark, f"{self.root}/lookups/{name}")
        model = MODELS[name]
        return Table(self.spark, f"{self.root}/{model.layer}/{name}", model.layout)

    def has(self, name: str) -> bool:
        """Return whether a model or lookup is readable. A view is if all its inputs are."""
        if name in MODELS and MODELS[name].is_view:
            return all(map(self.has, MODELS[name].inputs))
        return self.table(name).exists()

    def publish(
        self, name: str, full_refresh: bool = False, upstream: Models | None = None
    ) -> DataFrame:
        """Refresh one model and return its updated DataFrame.

        An existing table is updated incrementally if the model supports it, unless
        ``full_refresh`` is set. History tables cannot be rebuilt, so they are always updated
        incrementally. Inputs come from ``upstream`` if provided, otherwise from this warehouse.
        """
        model, upstream = MODELS[name], upstream or self
        if model.is_view:
            upstream[name].createOrReplaceTempView(name)
            return self.spark.table(name)

        table = self.table(name)
        strategy = model.increment
        function = model.function
        should_rebuild = (
            full_refresh and strategy is not None and strategy.can_be_rebuilt
        )
        if strategy is None or (should_rebuild and not self.expects_merges):
            table.replace(_enforce_contract(name, upstream.compute_whole(function)))
        elif table.exists() and not should_rebuild:
            batch_df = strategy.batch(table, upstream, function)
            strategy.apply(table, _enforce_contract(name, batch_df), self.settings)
        else:
            table.replace(
                _enforce_contract(name, strategy.all_rows(table, upstream, function))
            )
        self._forget(name)
        return self[name]

    def store(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a lookup or model table with ``df`` and read it back."""
        self.table(name).replace(_enforce_contract(name, df))
        self._forget(name)
        return self[name]

    def load_lookup(self, name: str, csv_path: str) -> DataFrame:
        """Overwrite a lookup table from a CSV file, unless the file is malformed.

        Later builds will no longer overwrite the lookup with the raw source's version.
        """
        lookup_df = reliable_checkpoint(read_lookup_csv(self.spark, name, csv_path))
        if not self.is_loaded_by_hand(name):
            self._hand_mark(name).create()
        return self.store(name, lookup_df)

    def is_loaded_by_hand(self, name: str) -> bool:
        """Return whether this lookup was ever loaded manually with ``load_lookup``."""
        return self._hand_mark(name).exists()

    @contextmanager
    def computed_once(self, name: str) -> Iterator[None]:
        """Materialize a view for the duration of the context to avoid recomputing it.

        The view's ``unshared`` columns are dropped, so they are pruned from its joins.
        """
        with Location(
            self.spark, get_checkpoint_dir(self.spark)
        ).new_subfolder() as scratch_dir:
            temp_table = Table(self.spark, f"{scratch_dir}/{name}")
            temp_table.replace(self[name].drop(*MODELS[name].unshared))
            self._frames[name] = self.lean[name] = temp_table.read()
            try:
                yield
            finally:
                self._forget(name)

    def register_views(self) -> list[str]:
        """Register every published model as a temp view for ``spark.sql`` and return the names."""
        names = [name for name in MODELS if self.has(name)]
        for name in names:
            self[name].createOrReplaceTempView(name)
        return names

    def _model(self, model: Model) -> DataFrame:
        return (
            self.compute(model.function)
            if model.is_view
            else self.table(model.name).read()
        )

    def _lean_model(self, model: Model) -> DataFrame:
        return self.compute(model.lean) if model.lean else self[model.name]

    def _hand_mark(self, name: str) -> Location:
        return Location(self.spark, f"{self.table(name).path}.loaded_by_hand")

    def _input(self, name: str) -> DataFrame:
        is_stored = name in LOOKUP_SCHEMAS and self.has(name)
        return self.table(name).read() if is_stored else super()._input(name)

    def _forget(self, name: str) -> None:
        """Invalidate memoized DataFrames whose file listings are stale after a table write."""
        views = [
            model.name
            for model in MODELS.values()
            if model.is_view and name in model.inputs
        ]
        for stale_name in (name, *views):
            self._frames.pop(stale_name, None)
            self.lean.pop(stale_name, None)


def open_models(
    spark: SparkSession, folder: str, settings: Settings | None = None
) -> Models:
    """Open ``folder`` as a warehouse if it has a gold layer, otherwise as a raw data source."""
    if (Location(spark, folder) / GOLD).exists():
        return Warehouse(spark, folder, settings=settings)
    return LiveModels(spark, folder, settings)


def _enforce_contract(name: str, df: DataFrame) -> DataFrame:
    if name in CONTRACTS:
        CONTRACTS[name].enforce(name, df)
    return df
