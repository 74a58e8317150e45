"""Tests for data quality checks, schema contracts, freshness statuses and business rules."""

from collections import Counter
from datetime import date

import pytest
from pyspark.sql import functions as F

from tallyhouse.plain_sql import prepend_ctes
from tallyhouse.plans.catalog import MODELS
from tallyhouse.plans.warehouse import LiveModels, Warehouse
from tallyhouse.quality import checks as checks_module
from tallyhouse.quality import queries, suites
from tallyhouse.quality.business_rules import check_business_rules
from tallyhouse.quality.checks import (
    WARN,
    CheckReport,
    accepted_values,
    between,
    not_null,
    run_checks,
    unique,
    find_violations,
)
from tallyhouse.quality.contracts import (
    CONTRACTS,
    Contract,
    ContractError,
    build_contract_report,
)
from tallyhouse.quality.freshness import check_freshness
from tallyhouse.settings import Settings
from tallyhouse.sources.literal import create_local_dataframe
from tallyhouse.sources.raw import RawTables
from tallyhouse.sources.schemas import RAW_SCHEMAS
from tests.comparing import collect_sorted_rows, run_sql
from tests.shops import parse_utc

ACCEPTED_VALUES = {
    "status": "complete cancelled returned shipped processing",
    "age_band": "gen_z millennial gen_x boomer_plus",
    "subscriber_status": "active churned never_ordered",
    "customer_segment": "high_value standard low_value",
    "mrr_movement_type": "new retained expansion contraction churned",
}
UPPER_BOUNDS = {"sale_price": 10_000, "subscriber_churn_rate": 1, "retention_rate": 1}

FLAWED_DATA_CHECKS = [
    unique("t", "id"),
    unique("t", "kind", WARN),
    not_null("t", "kind", WARN),
    not_null("t", "id"),
    accepted_values("t", "kind", ["a"]),
    between("t", "price", 0, 10),
    between("t", "id", 2, where="kind = 'a'"),
]


@pytest.fixture(scope="module")
def flawed(spark):
    rows = [
        (1, "a", 0.0),
        (2, "A", 10.0),
        (3, "A", -1.0),
        (4, "", None),
        *[(5, None, 10.5)] * 3,
    ]
    return {
        "t": create_local_dataframe(spark, rows, "id BIGINT, kind STRING, price DOUBLE")
    }


def count_expected_failures(check_name, column, values):
    value_counts = Counter(value for value in values if value is not None)
    if check_name == "not_null":
        return values.count(None)
    if check_name == "unique":
        return sum(count > 1 for count in value_counts.values())
    if check_name == "accepted_values":
        return len(set(value_counts) - set(ACCEPTED_VALUES[column].split()))
    return sum(
        not 0 <= value <= UPPER_BOUNDS.get(column, value)
        for value in value_counts.elements()
    )


def test_failure_count_and_status_per_check_type(flawed):
    outcomes = [
        (result.failures, result.status)
        for result in run_checks(flawed, FLAWED_DATA_CHECKS)
    ]
    assert outcomes == [
        (1, "error"),
        (1, "warn"),
        (3, "warn"),
        (0, "pass"),
        (2, "error"),
        (4, "error"),
        (1, "error"),
    ]


@pytest.mark.parametrize(
    ("first", "status"), [(0, "error"), (1, "warn"), (3, "pass"), (4, "pass")]
)
def test_report_uses_most_severe_status(spark, flawed, first, status):
    results = run_checks(flawed, FLAWED_DATA_CHECKS[first:4])
    assert CheckReport.of_results(spark, results).status == status


def test_unique_checks_run_per_table_and_hash_string_keys(spark, monkeypatch):
    original_union_all = checks_module.union_all
    captured_dfs = []

    def spy_union_all(dfs):
        captured_dfs.append(union_df := original_union_all(dfs))
        return union_df

    monkeypatch.setattr(checks_module, "union_all", spy_union_all)
    keys_df = spark.range(50).select(F.md5(F.hex("id")).alias("key"))
    results = run_checks(
        {"a": keys_df, "b": keys_df}, [unique("a", "key"), unique("b", "key")]
    )
    assert [result.failures for result in results] == [0, 0]
    assert [
        collect_sorted_rows(df.agg(F.count("number"), F.count("text")))
        for df in captured_dfs
    ] == [[(50, 0)]] * 2


def test_hash_collisions_are_not_counted_as_duplicates(spark, monkeypatch):
    monkeypatch.setattr(F, "xxhash64", lambda column: F.length(column).cast("long"))
    keys_df = create_local_dataframe(
        spark, [("a",), ("b",), ("cc",), ("cc",)], "key STRING"
    )
    assert run_checks({"t": keys_df}, [unique("t", "key")])[0].failures == 1


def test_violations_report_offending_values_or_row_ids(flawed):
    violations_df = find_violations(flawed, FLAWED_DATA_CHECKS[:5])
    assert collect_sorted_rows(
        violations_df, "check_name", "column_name", "offender", "row_count"
    ) == [
        ("accepted_values", "kind", "", 1),
        ("accepted_values", "kind", "A", 2),
        ("not_null", "kind", "5", 3),
        ("unique", "id", "5", 3),
        ("unique", "kind", "A", 2),
    ]


def test_declared_checks_are_unique():
    checks = suites.get_checks_for_tables([*RAW_SCHEMAS, *MODELS], Settings())
    assert len({check.labels[:3] for check in checks}) == len(checks) == 158
    assert sum(check.severity == WARN for check in checks) == 12


@pytest.mark.parametrize(
    ("query", "size"),
    [
        (queries.source_checks, 30),
        (queries.bronze_checks, 32),
        (queries.silver_checks, 29),
        (queries.star_checks, 42),
        (queries.report_checks, 22),
    ],
)
def test_suite_failure_counts_match_reference_implementation(
    spark, messy_folder, query, size
):
    results = collect_sorted_rows(query(spark, messy_folder))
    tables = {
        name: run_sql(messy_folder, prepend_ctes(f"SELECT * FROM {name}"))
        for name in {row[0] for row in results}
    }
    assert len(results) == size
    for table, column, check_name, severity, failures, status in results:
        assert failures == count_expected_failures(
            check_name, column, tables[table][column].to_pylist()
        )
        assert status == (severity if failures else "pass")


def test_source_violations_match_failure_counts(spark, messy_folder):
    violation_counts = Counter()
    for *labels, _, row_count in collect_sorted_rows(
        queries.source_violations(spark, messy_folder)
    ):
        violation_counts[tuple(labels)] += row_count if labels[2] == "not_null" else 1
    results = collect_sorted_rows(queries.source_checks(spark, messy_folder))
    assert violation_counts == {row[:4]: row[4] for row in results if row[4]}


@pytest.mark.parametrize(
    "damage",
    [
        lambda df: df.withColumn("extra", F.lit(1)),
        lambda df: df.drop("brand"),
        lambda df: df.withColumn("cost", F.col("cost").cast("string")),
        lambda df: df.withColumn("category", F.nullif("category", F.lit("Hats"))),
    ],
)
def test_contract_violation_prevents_write(spark, tidy_folder, tmp_path, damage):
    warehouse = Warehouse(spark, tmp_path)
    with pytest.raises(ContractError):
        warehouse.store(
            "brz_products", damage(LiveModels(spark, tidy_folder)["brz_products"])
        )
    assert not list(tmp_path.iterdir())


def test_contract_report_shows_each_failed_column(flawed):
    contract = Contract(
        "id BIGINT, kind STRING, price STRING, gone DATE", required=("id", "kind")
    )
    report_df = build_contract_report(flawed, {"t": contract})
    assert collect_sorted_rows(report_df, "column_name", "null_rows", "passed") == [
        ("gone", 7, False),
        ("id", 0, True),
        ("kind", 3, False),
        ("price", 1, False),
    ]


def test_built_models_meet_their_contracts(spark, messy_folder):
    report_df = queries.model_contract_check(spark, messy_folder)
    rows = collect_sorted_rows(report_df, "model", "column_name", "null_rows", "passed")
    models = {
        name: run_sql(messy_folder, prepend_ctes(f"FROM {name}")) for name in CONTRACTS
    }
    assert len(rows) == 18 + 12 + 29 + 24
    for model, column, null_rows, passed in rows:
        assert passed
        assert null_rows == (
            0 if column.startswith("_") else models[model][column].null_count
        )


@pytest.mark.parametrize(
    ("checked_at", "status"),
    [
        ("2024-01-10T14:05", "pass"),
        ("2024-01-11T08:05", "warn"),
        ("2024-01-11T08:06", "error"),
    ],
)
def test_freshness_status_changes_only_when_threshold_is_exceeded(
    spark, tidy_folder, checked_at, status
):
    report = check_freshness(
        RawTables(spark, tidy_folder), parse_utc(checked_at), {"web_events": (6, 24)}
    )
    assert report.status == status


def test_future_dated_order_is_only_a_warning(spark, tidy_folder):
    settings = Settings(parse_utc("2024-03-05"))
    report = check_business_rules(LiveModels(spark, tidy_folder, settings), settings)
    assert collect_sorted_rows(report.results, "row_date", "order_id") == [
        (date(2024, 3, 20), 3)
    ]
    assert report.status == "warn"
