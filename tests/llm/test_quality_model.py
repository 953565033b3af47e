"""Test that the quality classifier learns its labels and site priors adjust ambiguous documents."""

from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from freightmart.llm import jobs
from freightmart.llm.corpus import read_table
from freightmart.llm.quality_model import (
    Classifier,
    classify_quality,
    extract_site,
    with_site_priors,
)
from freightmart.sources.literals import create_literal_df
from tests.llm import support
from tests.support import collect_sorted_rows

SITE_COLUMNS = ("source", "lang")
LABEL_SCHEMA = "doc_id bigint, quality int"


def test_predicts_held_out_labels(spark, sample_data):
    corpus_dir = str(sample_data / "sf0.1")
    labels_df = read_table(spark, corpus_dir, "labels")
    is_held_out = F.col("doc_id") % 2 == 0
    docs_df = read_table(spark, corpus_dir, "documents")
    classified_df = classify_quality(
        docs_df, labels_df.filter(~is_held_out), *SITE_COLUMNS, max_training_rows=1000
    )
    assert classified_df.count() == docs_df.count()
    held_out_df = classified_df.join(labels_df.filter(is_held_out), "doc_id")
    keep_rates = dict(
        held_out_df.groupBy("quality").agg(F.avg(F.col("kept").cast("int"))).collect()
    )
    assert keep_rates[1] > 0.99 and keep_rates[0] < 0.1


def test_newton_method_recovers_known_coefficients():
    rng = np.random.default_rng(0)
    features = rng.normal(3, 2, (20_000, 2))
    labels = rng.random(20_000) < 1 / (1 + np.exp(-(features @ [1.0, -0.5] - 1)))
    model = Classifier.fit(features, labels.astype(float))
    assert [*model.weights, model.intercept] == pytest.approx([1, -0.5, -1], abs=0.1)


def test_sparse_site_priors_shrink_towards_parent_prior(spark):
    scores = (
        [("good", "a", 1.0)] * 200
        + [("bad", "a", 0.0)] * 200
        + [("bad", "fine", 1.0)] * 30
    )
    scores += [("good", "new", 0.0), ("alone", "a", 1.0), *[("small", "a", 0.0)] * 3]
    scores_df = create_literal_df(
        spark, scores, "host string, path string, text_score double"
    )
    prior_rows = collect_sorted_rows(
        with_site_priors(scores_df), "host", "path", "host_prior", "path_prior"
    )
    priors = {(host, path): site_priors for host, path, *site_priors in prior_rows}
    global_prior = (231 + 1) / (len(scores) + 2)

    assert priors["alone", "a"] == pytest.approx([global_prior, global_prior])
    assert priors["good", "new"][1] == pytest.approx(priors["good", "new"][0])
    assert (
        priors["bad", "a"][0]
        < priors["small", "a"][0]
        < global_prior
        < priors["good", "a"][0]
    )
    assert priors["bad", "a"][1] < 0.05 and priors["bad", "fine"][1] > 0.8


def test_site_prior_determines_prediction_for_ambiguous_text(spark):
    rng = Random(1)
    # Deliberately garbled synthetic text that simulates spam.
    spam_texts = ("$$$ ".join(support.random_words(rng, 40)) for _ in range(60))
    rows = [{"source": "spam", "text": text} for text in spam_texts]
    rows += [
        {"source": "press", "text": support.random_text(rng, 40)} for _ in range(60)
    ]
    rows += [{"source": source, "text": "page 7"} for source in ("spam", "press") * 5]
    labels = [
        (doc_id, int(row["source"] == "press"))
        for doc_id, row in enumerate(rows, start=1)
    ]
    docs_df = support.documents(spark, rows)
    url = F.expr("'http://' || source || '/a/b'")
    classified_df = classify_quality(
        docs_df, create_literal_df(spark, labels, LABEL_SCHEMA), *extract_site(url)
    )
    ambiguous_df = classified_df.filter("doc_id > 120")
    assert len(set(collect_sorted_rows(ambiguous_df, "text_score"))) == 1
    predictions = set(collect_sorted_rows(ambiguous_df, "host", "path", "kept"))
    assert predictions == {("press", "a", True), ("spam", "a", False)}


@pytest.mark.parametrize(
    "labels", [[], [(4, None), (None, 0), (100, 1), (100, 1), (999, 0)]]
)
def test_drops_only_blank_texts_without_negative_examples(spark, labels):
    rows = (
        support.make_edge_case_rows()
        + support.make_document_table([None] * 40).to_pylist()
    )
    docs_df = support.with_conflicting_columns(support.documents(spark, rows))
    labels_df = create_literal_df(spark, labels, LABEL_SCHEMA)
    classified_rows = support.listed(
        classify_quality(docs_df, labels_df, *SITE_COLUMNS)
    )
    assert len(classified_rows) == len(rows) and all(
        0 <= row["score"] <= 1 for row in classified_rows
    )
    non_blank_rows = [row for row in rows if support.split_words(row["text"])]
    assert sum(row["kept"] for row in classified_rows) == len(non_blank_rows)


def test_empty_corpus_returns_no_scores(spark, tmp_path):
    assert jobs.score_quality(spark, support.write_corpus(tmp_path, [])).count() == 0
