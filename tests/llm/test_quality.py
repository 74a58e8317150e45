"""Tests for the quality classifier on held-out documents and the effect of site-level priors."""

import random
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tallyhouse.llm.corpus import read_table
from tallyhouse.llm.quality import (
    QualityClassifier,
    drop_low_quality,
    fit_classifier,
    score_quality,
    add_url_levels,
)
from tallyhouse.llm.stems import compute_stem_rates, select_predictive_stems
from tallyhouse.llm.text_features import FEATURES, with_features
from tests.comparing import get_sample_folder
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    collect_row_counts,
    generate_toxic_text,
    generate_low_quality_text,
    generate_prose,
    table,
    with_conflicting_columns,
)

SITE_DOCS_SCHEMA = "doc_id BIGINT, source STRING, lang STRING, text STRING"
LABELS_SCHEMA = "doc_id BIGINT, quality INT"
TOXIC_LABELS_SCHEMA = f"{LABELS_SCHEMA}, toxic INT"

# Confidently accepts lowercase text and rejects uppercase text; "Ab" is on the decision boundary.
UPPERCASE_CLASSIFIER = QualityClassifier(
    tuple(-16.0 * (name == "upper_case") for name in FEATURES), 8.0, 0.5
)


def make_site_rows(host, path, n_good, n_bad):
    """Build one borderline document, plus good and bad documents with null IDs at the same URL."""
    url = f"https://{host}.example/{path}/page"
    return (
        [(None, url, "ab")] * n_good
        + [(None, url, "AB")] * n_bad
        + [(f"{host}/{path}", url, "Ab")]
    )


def score_undecided_docs(spark, rows):
    docs = add_url_levels(table(spark, rows, "doc_id STRING, url STRING, text STRING"))
    scores = score_quality(docs, UPPERCASE_CLASSIFIER, levels=("host", "path")).dropna(
        subset="doc_id"
    )
    return dict(scores.select("doc_id", "quality_score").collect())


def test_computes_features_for_short_text(spark):
    (row,) = with_features(table(spark, [(1, "Éa 1$ x x x\nx.")])).collect()
    ratios = dict(zip(FEATURES[2:], row.features[2:], strict=True))
    expected_word_ratios = {
        "short_words": 1,
        "repeated_words": 2 / 6,
        "repeated_phrases": 0,
        "top_word": 2 / 6,
    }
    assert ratios == pytest.approx(
        expected_word_ratios | dict.fromkeys(FEATURES[6:], 1 / 14)
    )


def test_classifies_held_out_documents_correctly(spark):
    docs, labels = (
        read_table(spark, get_sample_folder("sf0.01"), name)
        for name in ("documents", "labels")
    )
    classifier = fit_classifier(docs, labels.filter("doc_id % 2 = 0"), max_rows=150)
    held_out = score_quality(docs, classifier).join(
        labels.filter("doc_id % 2 = 1"), "doc_id"
    )
    keep_rates = dict(
        held_out.groupBy("quality").agg(F.avg(F.col("keep").cast("int"))).collect()
    )
    assert keep_rates[1] > 0.98 and keep_rates[0] < 0.1


def test_site_priors_score_borderline_documents_and_sparse_sites_shrink_to_parent(
    spark,
):
    rows = (
        make_site_rows("good", "news", 95, 5)
        + make_site_rows("good", "blog", 85, 15)
        + make_site_rows("good", "spam", 10, 30)
    )
    rows += make_site_rows("bad", "a", 10, 90) + make_site_rows("bad", "b", 20, 80)
    rows += (
        make_site_rows("good", "new", 0, 0)
        + make_site_rows("bad", "new", 0, 0)
        + make_site_rows("tiny", "x", 0, 1)
    )
    scores = score_undecided_docs(spark, rows)
    assert scores["good/news"] == pytest.approx(0.95, abs=0.02)
    assert scores["good/spam"] < 0.4
    assert scores["good/new"] > 0.7 and scores["bad/new"] < 0.25
    assert scores["bad/a"] < scores["tiny/x"] < 0.5


def test_site_differences_within_sampling_noise_do_not_affect_scores(spark):
    rows = (
        make_site_rows("a", "x", 6, 4)
        + make_site_rows("b", "x", 4, 6)
        + make_site_rows("c", "x", 5, 5)
    )
    assert list(score_undecided_docs(spark, rows).values()) == pytest.approx(
        [0.5] * 3, abs=1e-6
    )


def test_quality_filter_handles_edge_case_rows_and_labels(spark):
    rng = random.Random(4)
    good_rows = [
        (n, rng.choice(["a", None]), None, generate_prose(rng, 30 + n))
        for n in range(60)
    ]
    bad_rows = [
        (100 + n, "a", rng.choice(["en", None]), generate_low_quality_text(rng, 30 + n))
        for n in range(30)
    ]
    labels = [(row[0], 1) for row in good_rows] * 2 + [(row[0], 0) for row in bad_rows]
    labels += [(None, 0), (1, None), (2, 0), (999, 0)]
    good_rows += [
        good_rows[0],
        (None, None, None, generate_prose(rng, 50)),
        (100, "b", "en", generate_prose(rng, 150_000)),
    ]
    bad_rows += [
        (200, "a", "en", None),
        (201, "void", None, " \n"),
        (None, "a", "en", generate_low_quality_text(rng, 40)),
    ]
    docs = with_conflicting_columns(
        table(spark, good_rows + bad_rows, SITE_DOCS_SCHEMA)
    )

    filtered = drop_low_quality(
        docs, fit_classifier(docs, table(spark, labels, LABELS_SCHEMA))
    )
    assert collect_row_counts(filtered, "doc_id", "source", "lang", "text") == Counter(
        good_rows
    )
    assert_conflicting_columns_preserved(filtered)


@pytest.mark.parametrize("labels", [[], [(1, 1)]])
def test_drops_only_empty_texts_when_trained_without_negative_examples(spark, labels):
    docs = table(
        spark,
        [(1, "a", "en", "Fine."), (2, "b", "en", "$$$"), (3, "a", "en", "")],
        SITE_DOCS_SCHEMA,
    )
    scores = score_quality(
        docs, fit_classifier(docs, table(spark, labels, LABELS_SCHEMA))
    )
    assert set(collect_row_counts(scores, "doc_id", "keep")) == {
        (1, True),
        (2, True),
        (3, False),
    }


def test_empty_input_returns_no_rows(spark):
    docs = table(spark, [], SITE_DOCS_SCHEMA)
    assert (
        score_quality(
            docs, fit_classifier(docs, table(spark, [(1, 1)], LABELS_SCHEMA))
        ).collect()
        == []
    )


def test_stems_match_word_prefixes_ignoring_case_and_punctuation():
    rates = compute_stem_rates(
        pa.array(["Cat, (cats) bobcat ca catalogues", None]), [b"cat", b"catalogu"]
    )
    assert (rates**2).ravel() == pytest.approx([3 / 35, 1 / 35, 0, 0])


def test_stem_shared_by_all_word_forms_is_most_predictive(spark):
    rng = random.Random(5)
    rows = [(0, generate_prose(rng, 90)) for _ in range(60)] + [
        (1, generate_toxic_text(rng, 90)) for _ in range(20)
    ]
    texts = table(
        spark, [*rows, (None, "grölk"), (0, None), (1, "")], "flag INT, text STRING"
    )
    assert select_predictive_stems(texts, "flag", limit=1) == ("grölk".encode(),)
    assert select_predictive_stems(
        texts.repartition(7), "flag"
    ) == select_predictive_stems(texts, "flag")


def test_drops_toxic_and_keeps_clean_held_out_documents(spark):
    docs, labels = (
        read_table(spark, get_sample_folder("sf0.1"), name)
        for name in ("documents", "labels")
    )
    classifier = fit_classifier(
        docs, labels.filter("doc_id % 2 = 0"), toxic_label="toxic"
    )
    held_out = score_quality(docs, classifier).join(
        labels.filter("doc_id % 2 = 1"), "doc_id"
    )
    high_quality_by_toxicity = held_out.filter("quality = 1").groupBy("toxic")
    keep_rates = dict(
        high_quality_by_toxicity.agg(F.avg(F.col("keep").cast("int"))).collect()
    )
    assert keep_rates[0] > 0.99 and keep_rates[1] < 0.1


def test_toxicity_filter_handles_edge_case_rows_and_labels(spark):
    rng = random.Random(6)
    good_rows = [(n, "a", None, generate_prose(rng, 60 + n)) for n in range(60)]
    toxic_rows = [
        (100 + n, "a", None, generate_toxic_text(rng, 60 + n)) for n in range(20)
    ]
    labels = [(row[0], 1, 0) for row in good_rows] * 2 + [
        (row[0], None, 1) for row in toxic_rows
    ]
    labels += [(None, 1, 1), (1, None, None), (200, 1, None), (999, 1, 1)]
    good_rows += [
        good_rows[0],
        (None, None, None, "Ok."),
        (200, "b", "en", generate_prose(rng, 150_000)),
    ]
    toxic_rows += [toxic_rows[0], (None, None, None, generate_toxic_text(rng, 150_000))]
    docs = with_conflicting_columns(
        table(
            spark, [*good_rows, *toxic_rows, (300, "a", "en", None)], SITE_DOCS_SCHEMA
        )
    )

    classifier = fit_classifier(
        docs, table(spark, labels, TOXIC_LABELS_SCHEMA), toxic_label="toxic"
    )
    filtered = drop_low_quality(docs, classifier)
    assert collect_row_counts(filtered, "doc_id", "source", "lang", "text") == Counter(
        good_rows
    )
    assert_conflicting_columns_preserved(filtered)


@pytest.mark.parametrize("labels", [[], [(1, 1, 1), (2, 1, 1)], [(1, 1, 0), (2, 1, 1)]])
def test_toxic_score_is_zero_with_too_few_training_examples(spark, labels):
    docs = table(
        spark, [(1, "a", "en", "Fine."), (2, "b", "en", "Also fine.")], SITE_DOCS_SCHEMA
    )
    classifier = fit_classifier(
        docs, table(spark, labels, TOXIC_LABELS_SCHEMA), toxic_label="toxic"
    )
    assert collect_row_counts(
        score_quality(docs, classifier), "toxic_score", "keep"
    ) == {(0.0, True): 2}
