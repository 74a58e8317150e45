"""Tests for the query entry points on the sample tables, against reference SQL where available."""

import html
import re
from collections import Counter

import pytest

from tallyhouse.llm import queries
from tallyhouse.llm.corpus import read_table
from tallyhouse.plain_sql import build_standalone_query
from tests.comparing import assert_matches_sql, get_sample_folder


@pytest.fixture(scope="module")
def folder():
    return get_sample_folder("sf0.01")


@pytest.fixture(scope="module")
def texts(spark, folder):
    return dict(
        read_table(spark, folder, "documents").select("doc_id", "text").collect()
    )


@pytest.mark.parametrize(
    "name",
    ["repeated_passages", "near_copy_groups", "nearest_vectors", "archived_pages"],
)
def test_query_matches_reference_sql(spark, folder, name):
    assert_matches_sql(
        getattr(queries, name)(spark, folder), folder, build_standalone_query(name)
    )


def test_source_mix_allocates_150_percent_of_corpus_size(spark, folder, texts):
    plan = queries.source_mix(spark, folder).collect()
    assert {row.doc_id: row.size for row in plan} == {
        doc_id: len(text.split()) for doc_id, text in texts.items()
    }
    targets = {row.source: row.target for row in plan}
    assert sum(targets.values()) == pytest.approx(1.5 * sum(row.size for row in plan))
    assert sum(row.taken for row in plan) == pytest.approx(
        sum(targets.values()), rel=0.02
    )


def test_detects_every_license_notice(spark, folder, texts):
    expected_ids = {
        doc_id
        for doc_id, text in texts.items()
        if re.search("(?i)licensed? |License|rights", text)
    }
    scanned = queries.document_licenses(spark, folder).collect()
    assert {row.doc_id for row in scanned if row.license} == expected_ids != set()


def test_histogram_counts_every_document(spark, folder, texts):
    histogram = queries.token_length_histogram(spark, folder).collect()
    assert sum(row.n_documents for row in histogram) == len(texts)


def test_page_texts_match_article_content(spark, folder):
    def extract_expected_text(page):
        article = page.partition("<article>")[2].partition("</article>")[0]
        parts = re.split("</?(?:p|h1|br)>", re.sub("</?b>", "", article))
        return "\n".join(
            filter(None, (" ".join(html.unescape(part).split()) for part in parts))
        )

    expected = Counter(
        extract_expected_text(row.html)
        for row in read_table(spark, folder, "pages").collect()
    )
    pages = queries.page_texts(spark, folder).collect()
    assert Counter(row.text for row in pages) == expected
    assert all(row.n_chars == len(row.text) for row in pages)


def test_flags_documents_containing_benchmark_items(spark, folder, texts):
    benchmark_items = [
        row.text[:-1] for row in read_table(spark, folder, "benchmark").collect()
    ]
    exact_match_ids = {
        doc_id
        for doc_id, text in texts.items()
        if any(item in text for item in benchmark_items)
    }
    overlaps = queries.benchmark_overlaps(spark, folder).collect()
    flagged_ids = {row.doc_id for row in overlaps if row.contaminated}
    assert (
        exact_match_ids
        and exact_match_ids <= flagged_ids
        and len(flagged_ids) < 1.5 * len(exact_match_ids)
    )


def test_every_document_gets_a_quality_score(spark, folder, texts):
    scores = queries.document_quality(spark, folder).collect()
    assert sorted(row.doc_id for row in scores) == sorted(texts)
    assert all(0 <= row.quality_score <= 1 for row in scores)
