"""Tests for source mixing, using hand-computed targets and a reference loop for truncation."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from sondeline.llm import mixing
from tests.llm.support import (
    NON_SPACE,
    text_of,
    with_conflicting_columns,
    extract_words,
)
from tests.support import get_physical_plan, collect_sorted_rows, table

SCHEMA = "doc_id long, source string, text string"


def make_weights_df(spark, **weights):
    return table(spark, "source string, weight double", weights.items())


@pytest.fixture(scope="module")
def docs(spark):
    sources = ["hot", "hot", "hot", "b", "É", None, "Z"]
    rows = [(i, sources[i % 7], text_of(i, 1 + i % 23)) for i in range(300)]
    edge_cases = [
        (300, "b", None),
        (301, "b", ""),
        (302, "mute", " \t\n"),
        (None, "Z", "no\x0bid here"),
        (7, "b", "same id"),
    ]
    return with_conflicting_columns(
        table(
            spark, SCHEMA, [*rows, *edge_cases, (303, "hot", text_of(0, 200_000))]
        ).repartition(5)
    )


def test_weights_cycle_over_sources_in_code_point_order_with_nulls_last(docs):
    weights = dict(collect_sorted_rows(mixing.assign_cyclic_weights(docs, (3, 1, 2))))
    assert weights == {"Z": 3, "b": 1, "hot": 2, "mute": 3, "É": 1, None: 2}


def test_excess_budget_is_redistributed_until_no_source_exceeds_its_cap(spark):
    sizes = {"a": 10, "b": 40, "c": 150, "d": 100, "unweighted": 20}
    docs = table(
        spark,
        SCHEMA,
        [(i, source, "w " * size) for i, (source, size) in enumerate(sizes.items())],
    )
    # Of 320 words, a's share of 160 is capped at 20. Then b's share of 100 is capped at 80, leaving 220 for c and d.
    plan = mixing.allocate_word_budget(
        docs, make_weights_df(spark, a=3.0, b=1.0, c=1.0, d=1.0), volume=1, max_epochs=2
    )
    expected = [
        ("a", 20, 20),
        ("b", 80, 80),
        ("c", 110, 110),
        ("d", 110, 110),
        ("unweighted", 0, 0),
    ]
    assert collect_sorted_rows(plan, "source", "target", "taken") == expected
    capped_plan = mixing.allocate_word_budget(
        docs, make_weights_df(spark, a=1.0, b=1.0), volume=5, max_epochs=1.5
    )
    assert [
        taken for _, taken in collect_sorted_rows(capped_plan, "source", "taken")
    ] == [15, 60, 0, 0, 0]


def test_each_source_fills_its_exact_budget_in_sampling_order(docs):
    plan = mixing.allocate_word_budget(
        docs, mixing.assign_cyclic_weights(docs, (3, 1, 2)), 0.015, 2
    )
    assert "Python" not in get_physical_plan(plan) and "Arrow" not in get_physical_plan(
        plan
    )
    rows = plan.collect()
    assert sorted(row.size for row in rows) == sorted(
        len(extract_words(row.text, NON_SPACE)) for row in docs.collect()
    )
    for source in {row.source for row in rows}:
        ordered = sorted(
            (row for row in rows if row.source == source), key=lambda row: row.lot
        )
        remaining, taken = int(ordered[0].target + 0.5), Counter()
        for row in ordered * 2:
            taken[row.lot] += (allocated := min(remaining, row.size))
            remaining -= allocated
        assert remaining == 0 and [row.taken for row in ordered] == [
            taken[row.lot] for row in ordered
        ]


def test_allocation_depends_on_seed_but_not_on_partitioning(spark, docs):
    def allocate(df, seed):
        return collect_sorted_rows(
            mixing.allocate_word_budget(
                df, make_weights_df(spark, hot=1.0, b=1.0), 0.003, 2, seed
            ),
            "doc_id",
            "taken",
        )

    assert allocate(docs, 0) == allocate(docs.coalesce(1), 0) != allocate(docs, 1)


def test_mix_matches_allocated_word_count_per_document(docs):
    weights = mixing.assign_cyclic_weights(docs, (3, 1, 2))
    mixed = mixing.mix(docs.withColumn("epoch", F.lit("old")), weights, 1.5, 2)
    assert mixed.columns == [*docs.columns, "epoch"]
    planned_counts = Counter()
    actual_counts = Counter()
    originals = collect_sorted_rows(docs, "doc_id", "text")
    for doc_id, taken in collect_sorted_rows(
        mixing.allocate_word_budget(docs, weights, 1.5, 2), "doc_id", "taken"
    ):
        planned_counts[doc_id] += taken
    for doc_id, text, epoch, extra in collect_sorted_rows(
        mixed, "doc_id", "text", "epoch", "lot"
    ):
        actual_counts[doc_id] += len(extract_words(text, NON_SPACE))
        assert epoch in (0, 1) and extra == "extra"
        assert any(
            original_text.startswith(text)
            for original_id, original_text in originals
            if original_id == doc_id
        )
    assert actual_counts == +planned_counts


def test_duplicate_rows_split_the_budget_evenly(spark):
    docs = table(spark, SCHEMA, [(1, "a", "one two three four")] * 3)
    assert (
        collect_sorted_rows(
            mixing.allocate_word_budget(docs, make_weights_df(spark, a=1.0), 1.6, 2),
            "taken",
        )
        == [(6,)] * 3
    )
    assert (
        collect_sorted_rows(
            mixing.mix(docs, make_weights_df(spark, a=1.0), 0.5, 2), "text"
        )
        == [("one two",)] * 3
    )


def test_empty_input_returns_empty_mix(spark):
    docs = table(spark, SCHEMA, [])
    assert mixing.mix(docs, mixing.assign_cyclic_weights(docs, (1,)), 1.5, 2).isEmpty()
