import re
from collections import Counter
from itertools import cycle

import pytest

from spokeworks.llm import mixing, queries
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_corpus,
    corpus_database,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_rows, physical_plan

SCHEMA = "doc_id long, text string, source string"


def redistributed_targets(rows):
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len(split_words(text))
    weights = dict(
        zip(
            sorted(sizes, key=lambda source: (source is None, source)), cycle([1, 2, 3])
        )
    )
    capped_targets = {}
    while True:
        remaining_budget = sizes.total() - sum(capped_targets.values())
        allocations = {
            source: remaining_budget * weight / sum(weights.values())
            for source, weight in weights.items()
        }
        if not (
            over_cap := [
                source
                for source in allocations
                if allocations[source] > 3 * sizes[source]
            ]
        ):
            return sizes, capped_targets | allocations
        for source in over_cap:
            capped_targets[source] = 3 * sizes[source]
            del weights[source]


@pytest.mark.usefixtures("as_on_a_cluster")
def test_edge_case_rows_are_resampled_at_source_rate(spark):
    rows = [
        (n, text, source)
        for n, text in enumerate(EDGE_CASE_TEXTS)
        for source in (None, "", "🙂", "ﬁ")
    ]
    rows += [
        (100 + n, "three more words", "hot" if n % 4 else "Warm") for n in range(8_000)
    ]
    rows += [(None, "no id", "hot"), (50, None, "silent"), *[(51, "twice", "hot")] * 2]
    docs = with_conflicting_columns(create_corpus(spark, rows, SCHEMA))
    targets, (sizes, expected), sampled_sizes = (
        queries.compute_source_targets(docs),
        redistributed_targets(rows),
        Counter(),
    )
    sampled_rows = mixing.sample_copy_counts(docs, targets).collect()
    assert_rows([row[:3] for row in sampled_rows], rows)
    for row in sampled_rows:
        assert (row.size, row.source_size) == (
            len(split_words(row.text)),
            sizes[row.source],
        )
        assert row.target == pytest.approx(expected[row.source])
        assert abs(row.copies - row.target / max(row.source_size, 1)) < 1
        sampled_sizes[row.source] += row.size * row.copies
    assert sampled_sizes == pytest.approx(expected, rel=0.03)
    mixed = mixing.mix(docs.repartition(5), targets)
    assert mixed.columns == docs.columns
    assert_rows(
        mixed.select(*docs.columns[:3]),
        [row[:3] for row in sampled_rows for _ in range(row.copies)],
    )
    assert not re.search("Python|Pandas|Arrow", physical_plan(mixed))


def test_named_weights_respect_max_rate_when_budget_exceeds_available_data(spark):
    docs = create_corpus(
        spark,
        [(1, "word " * 300_000, "books"), (2, "a b", None), (3, "c", "unnamed")],
        SCHEMA,
    )
    sources = mixing.assign_weights_by_name(
        mixing.compute_source_sizes(docs), {"books": 1, None: 5}
    )
    mixed = mixing.mix(docs, mixing.allocate_targets(sources, share=10, max_rate=2))
    assert_rows(mixed.select("doc_id"), [(1,), (1,), (2,), (2,)])


@pytest.mark.parametrize("rows", [[], [(1, None, "a")]])
def test_mix_is_empty_when_corpus_has_no_words(spark, rows):
    docs = create_corpus(spark, rows, SCHEMA)
    assert mixing.mix(docs, queries.compute_source_targets(docs)).collect() == []


def test_source_mix_matches_reference_on_sample_data(spark, sample):
    rows = (
        corpus_database(sample)
        .sql("SELECT doc_id, text, source FROM documents ORDER BY doc_id")
        .fetchall()
    )
    sizes, targets = redistributed_targets(rows)
    for (doc_id, text, source), row in zip(
        rows, sorted(queries.source_mix(spark, sample).collect()), strict=True
    ):
        assert row[:4] == (
            doc_id,
            len(split_words(text)),
            sizes[source],
            pytest.approx(targets[source]),
        )
        assert row.taken == row.size * row.copies <= 3 * row.size
