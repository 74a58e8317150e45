"""Audit columns for tracing a stored row to the run that wrote it."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.settings import Settings

LOADED_AT = "_loaded_at"
AUDIT_COLUMNS = (LOADED_AT, "_run_id", "_source_model")


def build_audit_columns(model: str, settings: Settings) -> dict[str, Column]:
    """Return the load time, run ID and model name as a mapping for ``withColumns``."""
    values = (settings.run_time, settings.run_id, model)
    return {
        name: F.lit(value) for name, value in zip(AUDIT_COLUMNS, values, strict=True)
    }


def build_run_context(settings: Settings, target_name: str, project_id: str) -> Column:
    """Build a struct that identifies a run and its environment."""
    return F.struct(
        F.lit(settings.run_id).alias("run_id"),
        F.lit(settings.run_time).alias("run_started_at"),
        F.lit(target_name).alias("target_name"),
        F.lit(project_id).alias("project_id"),
    )
