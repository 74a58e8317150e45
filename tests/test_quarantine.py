"""Tests for quarantining invalid source rows and the exit codes for data quality failures."""

import pytest

from tallyhouse.cli import DATA_IS_FLAWED, main
from tallyhouse.quality import quarantine, reports
from tallyhouse.quality.quarantine import REQUIRED_COLUMNS, screen_sources
from tallyhouse.sources.literal import create_local_dataframe
from tallyhouse.sources.raw import RawTables
from tests.comparing import assert_same_rows, collect_sorted_rows
from tests.shops import parse_utc


def test_quarantine_preserves_all_rows_and_accepted_rows_pass_checks(
    spark, messy_folder, tmp_path
):
    command = ["screen", "--source", messy_folder, str(tmp_path), "--strict"]
    assert main(command) == DATA_IS_FLAWED
    screening = screen_sources(spark, messy_folder, str(tmp_path))
    assert (screening.raw_checks.status, screening.accepted_checks.status) == (
        "error",
        "warn",
    )
    assert reports.silver_checks(spark, screening.accepted.folder).status == "warn"
    for name in REQUIRED_COLUMNS:
        combined_df = screening.accepted[name].union(
            screening.quarantined(name).drop("outcome")
        )
        assert_same_rows(combined_df, RawTables(spark, messy_folder)[name])

    second_pass = screen_sources(spark, screening.accepted.folder)
    assert collect_sorted_rows(
        second_pass.outcomes().select("outcome", "row_count").distinct()
    ) == [("accepted", 1)]


def test_source_errors_fail_a_job_without_a_build(spark, messy_folder, tidy_folder):
    assert main(["check", "--source", messy_folder]) == DATA_IS_FLAWED
    assert main(["query", "source_checks", messy_folder]) == DATA_IS_FLAWED
    assert main(["query", "source_checks", tidy_folder]) == 0


@pytest.mark.parametrize(
    ("limit", "sorted_ids"), [(1000, {None, 2}), (0, {None, 1, 2})]
)
def test_only_duplicate_ids_are_ranked_unless_limit_is_exceeded(
    spark, monkeypatch, limit, sorted_ids
):
    original_with_row_number = quarantine.with_row_number
    ranked_ids = set()

    def spy_with_row_number(df, *args):
        ranked_ids.update(row_id for (row_id,) in collect_sorted_rows(df, "id"))
        return original_with_row_number(df, *args)

    monkeypatch.setattr(quarantine, "with_row_number", spy_with_row_number)
    old = parse_utc("2025-01-01")
    new = parse_utc("2025-01-02")
    expected = [
        (None, old, 2),
        (None, new, 1),
        (1, old, 1),
        (2, old, 3),
        (2, new, 1),
        (2, new, 2),
    ]
    source_df = create_local_dataframe(
        spark, [row[:2] for row in expected], "id BIGINT, created_at TIMESTAMP"
    )
    assert collect_sorted_rows(quarantine._with_version(source_df, limit)) == expected
    assert ranked_ids == sorted_ids
