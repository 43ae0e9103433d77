"""Tests for the quality, language and toxicity classifiers: holdout accuracy and edge-case handling."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from spokeworks.llm import additive, convnet, language, quality, queries, toxicity
from spokeworks.llm.corpus import read_table
from spokeworks.llm.texts import Texts, lengths_to_offsets
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_corpus,
    generate_text,
    make_texts,
    with_conflicting_columns,
)
from tests.support import assert_rows

SCHEMA = "doc_id long, text string, lang string"
LABELS = "doc_id long, label int"
# Two synthetic languages, each with a synthetic insult.
LANGUAGES = {"aa": ("abcdefgh", "ba da"), "oo": ("nöpqrstü", "on üp")}
INSULTS = {"aa": "grubwit", "oo": "snörtling"}
EDGE_CASE_ROWS = [
    *((1_000 + n, text, None) for n, text in enumerate(EDGE_CASE_TEXTS)),
    (None, "no id", "aa"),
    (1_003, "one", None),
]


def spoken(seed, lang, num_words=60):
    return generate_text(seed, num_words, *LANGUAGES[lang])


def with_edge_case_labels(spark, labels):
    return create_corpus(
        spark, [*labels, labels[0], (None, 1), (1_000, None), (9_999, 1)], LABELS
    )


def held_out(report, spark, sample, table):
    return (
        report(spark, sample)
        .where("held_out")
        .join(read_table(spark, sample, table), "doc_id")
        .toPandas()
    )


def test_pairwise_terms_learn_feature_interactions():
    features = np.random.default_rng(0).uniform(-1, 1, (4_000, 4))
    labels = (features[:, 1] * features[:, 3] > 0).astype(float)
    baseline, pairwise = (
        additive.fit(features[:3_000], labels[:3_000], cycles=60, pairs=pairs)
        for pairs in (0, 1)
    )
    assert pairwise.terms[-1].features == (1, 3)
    assert ((baseline.log_odds(features[3_000:]) > 0) == labels[3_000:]).mean() < 0.6
    assert ((pairwise.log_odds(features[3_000:]) > 0) == labels[3_000:]).mean() > 0.95


def test_quality_features_match_hand_computed_values():
    features = quality.extract_features(make_texts([None, "Go on\nGo on 1234!"]))
    null_features, text_features = (
        dict(zip(quality.FEATURES, row)) for row in features
    )
    assert not any(null_features.values())
    expected = {
        "upper_case": 2 / 17,
        "digits": 4 / 17,
        "symbols": 1 / 17,
        "short_words": 4 / 5,
        "top_word": 1 / 5,
    }
    expected |= {
        "repeated_words": 2 / 5,
        "repeated_word_pairs": 1 / 5,
        "repeated_five_words": 0,
    }
    assert {name: text_features[name] for name in expected} == pytest.approx(expected)


def test_quality_classifier_handles_edge_cases(spark):
    def make_document(n, num_words=80):
        return (
            generate_text(n, num_words)
            if n % 3
            else [
                generate_text(n, num_words).upper(),
                f"{generate_text(n, 4)} " * (num_words // 4),
            ][n % 2]
        )

    rows = [(n, make_document(n), None) for n in range(300)] + [
        (303, generate_text(0, 80) + make_document(303, 150_000), None)
    ]
    docs = with_conflicting_columns(create_corpus(spark, rows + EDGE_CASE_ROWS, SCHEMA))
    model = quality.fit(
        docs,
        with_edge_case_labels(spark, [(n, int(n % 3 > 0)) for n in range(200)]),
        max_rows=150,
    )
    scored = quality.score(model, docs).collect()
    assert_rows([row[:3] for row in scored], rows + EDGE_CASE_ROWS)
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in scored
    )
    assert all(
        row.predicted == (row.doc_id % 3 > 0)
        for row in scored
        if row.doc_id in range(400)
    )
    assert len({row.score for row in scored if not row.text}) == 1
    assert_rows(
        quality.drop_rejected(model, docs).select("doc_id"),
        [row[:1] for row in scored if row.predicted],
    )


def test_language_identification_handles_edge_cases_and_unseen_language(spark):
    rows = [(n, spoken(n, lang), lang) for n, lang in enumerate(list(LANGUAGES) * 100)]
    train_docs = with_conflicting_columns(
        create_corpus(
            spark, [*rows, *EDGE_CASE_ROWS, (2_000, "жук и ёж", "rare")], SCHEMA
        )
    )
    model = language.fit_rejection_thresholds(
        language.fit(train_docs, sample_per_language=50), train_docs
    )
    assert model.languages == ("aa", "oo", "rare") and len(model.centroids) > 3
    cases = {
        spoken(901, "aa"): "aa",
        spoken(902, "oo").upper(): "oo",
        "ёж": "rare",
        generate_text(0, 90, "αβγδ", "ε"): "und",
    }
    cases |= {
        spoken(903, "aa") + spoken(904, "oo", 120_000): "oo",
        None: "und",
        "": "und",
        "12 ... 🙂": "und",
    }
    predictions = language.identify_language(
        model,
        with_conflicting_columns(create_corpus(spark, [*enumerate(cases), (None, "")])),
    ).collect()
    assert_rows(
        [(row.text, row.lang_pred) for row in predictions],
        [*cases.items(), ("", "und")],
    )
    for row in predictions:
        assert 0 <= row.score <= 1 and row.rejected == (row.lang_pred == "und")
        assert (row.nearest_lang != "und") == any(map(str.isalpha, row.text or ""))


def test_gradients_match_finite_differences():
    word_hashes = convnet.hash_words(
        make_texts(spoken(n % 5, "aa", 9 + n) for n in range(8))
    )
    labels = np.arange(8) % 2.0
    network = convnet.fit(word_hashes, labels, epochs=1)
    network.output[:] = np.random.default_rng(0).normal(0, 0.1, len(network.output))
    dense_gradients, *_ = network.gradients(word_hashes, labels)

    def compute_perturbed_loss(layer, delta):
        layer += delta
        log_odds = network.log_odds(word_hashes)
        layer -= delta
        return (np.logaddexp(0, log_odds) - labels * log_odds).sum()

    for layer, gradient in zip(
        [network.filters, network.filter_bias, network.output, network.output_bias],
        dense_gradients,
    ):
        step = 1e-4 * gradient / np.linalg.norm(gradient)
        loss_diff = compute_perturbed_loss(layer, step) - compute_perturbed_loss(
            layer, -step
        )
        assert loss_diff == pytest.approx(2 * (gradient * step).sum(), rel=0.05)


def test_learns_rare_toxic_word_in_large_vocabulary():
    # Synthetic word hashes: 140,000 in four non-toxic texts each, two for an insult in three texts, and two seen once.
    word_hashes = np.arange(140_004, dtype=np.uint32).view(np.uint64)
    common, insult, singleton = np.split(word_hashes, [70_000, 70_001])
    texts = [*np.split(common, 70) * 4, singleton, insult, insult, insult]
    labels = np.array([text is insult for text in texts], float)
    network = convnet.fit(
        Texts(np.concatenate(texts), lengths_to_offsets([len(text) for text in texts])),
        labels,
        epochs=1,
    )
    non_toxic_log_odds, toxic_log_odds = network.log_odds(
        Texts(np.append(common[0], insult), lengths_to_offsets([1, 1]))
    )
    assert non_toxic_log_odds < 0 < toxic_log_odds
    assert len(network.hashes) == 140_004


def test_toxicity_classifier_handles_edge_cases(spark):
    def make_document(n, lang, num_words=60):
        return f"{spoken(n, lang, num_words)} {'' if n % 5 else INSULTS[lang].title()}! {spoken(-n, lang, n % 9)}"

    rows = [
        (n, make_document(n, lang), lang)
        for n, lang in enumerate(list(LANGUAGES) * 200)
    ]
    rows += [(400, make_document(400, "oo", 120_000), None)]
    docs = with_conflicting_columns(create_corpus(spark, rows + EDGE_CASE_ROWS, SCHEMA))
    labels = with_edge_case_labels(spark, [(n, int(n % 5 == 0)) for n in range(300)])
    model = toxicity.fit(docs, labels, max_words=16_000)
    scored = toxicity.predict_log_odds(model, docs)
    thresholds = toxicity.calibrate(scored, labels)
    predictions = toxicity.apply_thresholds(scored, thresholds).collect()
    assert thresholds.keys() == LANGUAGES.keys()
    assert_rows([row[:3] for row in predictions], rows + EDGE_CASE_ROWS)
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3)
        for row in predictions
    )
    assert {row.doc_id for row in predictions if row.predicted} == set(range(0, 401, 5))
    unbatched_log_odds = [
        model.network.log_odds(convnet.hash_words(make_texts([row.text])))[0]
        for row in predictions
    ]
    assert [row.log_odds for row in predictions] == pytest.approx(
        unbatched_log_odds, abs=1e-4
    )


def test_calibrates_threshold_per_language(spark):
    rng = np.random.default_rng(0)
    shifts = {"aa": 2.0, "oo": -1.0}
    rows = [(n, rng.normal(0, 3), lang) for n, lang in enumerate(list(shifts) * 3_000)]
    labels = [
        (n, int(rng.random() < additive.sigmoid(log_odds + shifts[lang])))
        for n, log_odds, lang in rows
    ]
    scored = create_corpus(spark, rows, "doc_id long, log_odds double, language string")
    expected = {lang: np.log(0.3 / 0.7) - shift for lang, shift in shifts.items()}
    assert toxicity.calibrate(
        scored, create_corpus(spark, labels, LABELS)
    ) == pytest.approx(expected, abs=0.2)


@pytest.mark.parametrize("rows", [[], [(1, "some text", None)]])
def test_classifiers_return_defaults_without_training_data(spark, rows):
    docs = create_corpus(spark, rows, SCHEMA)
    labels = create_corpus(spark, [], LABELS)
    assert_rows(
        quality.score(quality.fit(docs, labels), docs).select("score"),
        [(0.5,)] * len(rows),
    )
    predictions = language.identify_language(
        language.fit_rejection_thresholds(language.fit(docs), docs), docs
    )
    assert_rows(predictions.select("lang_pred", "score"), [("und", 0.0)] * len(rows))
    scored = toxicity.predict_log_odds(toxicity.fit(docs, labels), docs)
    assert_rows(
        toxicity.apply_thresholds(scored, toxicity.calibrate(scored, labels)).select(
            "predicted"
        ),
        [(0,)] * len(rows),
    )


def test_holdout_accuracy_on_sample_data(spark, sample):
    quality_results = held_out(queries.quality_scores, spark, sample, "labels")
    assert (quality_results["predicted"] == quality_results["quality"]).mean() >= 0.95
    language_results = held_out(queries.document_languages, spark, sample, "documents")
    assert (language_results["lang_pred"] == language_results["lang"]).mean() >= 0.97
    toxicity_results = held_out(queries.toxicity_scores, spark, sample, "labels")
    assert (toxicity_results["predicted"] == toxicity_results["toxic"]).mean() >= 0.9


@pytest.mark.parametrize(
    "report",
    [queries.quality_scores, queries.document_languages, queries.toxicity_scores],
)
def test_holdout_labels_do_not_leak_into_training(spark, sample, tmp_path, report):
    before = report(spark, sample).toPandas().sort_values("doc_id")
    is_holdout = F.col("doc_id").isin(before["doc_id"][before["held_out"]].tolist())
    overrides = {
        "documents": {"lang": F.lit("xx")},
        "labels": {name: 1 - F.col(name) for name in ("quality", "toxic")},
    }
    for table, columns in overrides.items():
        assignments = {
            name: F.when(is_holdout, value).otherwise(F.col(name))
            for name, value in columns.items()
        }
        relabeled = read_table(spark, sample, table).withColumns(assignments)
        relabeled.repartition(3).write.parquet(f"{tmp_path}/{table}.parquet")
    after = report(spark, str(tmp_path)).toPandas().sort_values("doc_id")
    assert after["score"].tolist() == pytest.approx(before["score"].tolist(), abs=1e-6)
