"""Tests for near-duplicate grouping against a brute-force pairwise comparison."""

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from sondeline.llm import minmax_hash, prefix_filter
from sondeline.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from sondeline.primitives.components import TASK_EDGES_SETTING
from tests.llm.support import (
    NON_SPACE,
    documents,
    generate_words,
    text_of,
    extract_words,
)
from tests.support import collect_sorted_rows, table


def extract_shingles(text):
    words = extract_words(text, NON_SPACE)
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}


def brute_force_groups(texts, threshold_percent):
    sets = [extract_shingles(text) for text in texts]
    group_ids = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        overlap = len(sets[a] & sets[b])
        if (
            overlap
            and 100 * overlap
            >= threshold_percent * (len(sets[a]) + len(sets[b]) - overlap)
            and group_ids[a] != group_ids[b]
        ):
            low, high = sorted((group_ids[a], group_ids[b]))
            group_ids = [
                low if group_id == high else group_id for group_id in group_ids
            ]
    return [
        (i, len(sets[i]), group_ids[i], group_ids[i] == i) for i in range(len(texts))
    ]


def replace_words(words, positions, suffix):
    return " ".join(
        f"edit{suffix}" if position in positions else word
        for position, word in enumerate(words)
    )


def make_edge_case_texts():
    rng = random.Random(1)
    original = generate_words(1, 140)
    chain_base = generate_words(2, 200)
    footer = text_of(3, 120)
    texts = [
        replace_words(original, rng.sample(range(140), rng.randint(1, 4)), i)
        for i in range(260)
    ]
    texts += [
        replace_words(chain_base, range(0, 20 * step, 10), 0) for step in range(10)
    ]
    texts += [f"{text_of(100 + i, 4 + i % 40)} {footer}" for i in range(200)]
    texts += [text_of(4, 30)] * 150 + [
        text_of(4, 30).replace(" ", "\n\t").replace("k", "K")
    ]
    # Threshold boundary: the shorter texts contain 85 and 84 of the longer texts' 100 shingles.
    texts += [text_of(5, 104), text_of(5, 89), text_of(6, 104), text_of(6, 88)]
    texts += [
        None,
        None,
        "",
        "",
        " \n",
        "two words",
        "Two  words",
        "two words more",
        "É",
        "é",
    ]
    texts += [text_of(7, 120_000), text_of(7, 119_000)]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize("percent, task_edges", [(85, 250_000), (80, 40)])
def test_groups_match_brute_force(spark, percent, task_edges):
    session = spark.newSession()
    session.conf.set(TASK_EDGES_SETTING, task_edges)
    texts = make_edge_case_texts()
    groups = find_near_duplicate_groups(
        documents(session, enumerate(texts)), percent / 100
    )
    assert collect_sorted_rows(groups.drop("row")) == brute_force_groups(texts, percent)


def test_prefix_filter_finds_all_cross_component_edges_with_few_false_positives(spark):
    texts = [
        text.encode()
        for text in set(make_edge_case_texts()) - {None}
        if 20 < len(text) < 5_000
    ]
    shingle_arrays = minmax_hash.compute_shingle_sets(sorted(texts), 5)
    component_ids = [0 if node % 3 else node for node in range(len(shingle_arrays))]
    rows = [
        (
            i,
            component_ids[i],
            shingles.view(np.int64),
            prefix_filter.parity_bitmap(shingles),
        )
        for i, shingles in enumerate(shingle_arrays)
    ]
    nodes = table(
        spark,
        "node long, component long, shingles array<long>, parity array<long>",
        rows,
    )
    candidates = set(
        collect_sorted_rows(prefix_filter.find_candidate_pairs(nodes, Fraction(17, 20)))
    )
    sets = [set(shingles.tolist()) for shingles in shingle_arrays]
    cross_pairs = [
        (a, b)
        for a, b in combinations(range(len(shingle_arrays)), 2)
        if component_ids[a] != component_ids[b]
    ]
    edges = {
        (a, b)
        for a, b in cross_pairs
        if 20 * len(sets[a] & sets[b]) >= 17 * len(sets[a] | sets[b])
    }
    assert edges and edges <= candidates and len(candidates) < 1.5 * len(edges)


def test_keeps_one_row_per_group_with_null_or_duplicate_ids(spark):
    text_a, text_b, text_c = (text_of(seed, 60) for seed in (1, 2, 3))
    rows = [
        (5, text_a),
        (5, text_a),
        (None, text_a),
        (9, text_a + " x"),
        (5, text_b),
        (None, text_c),
        (None, text_c),
    ]
    docs = documents(spark, [*rows, (1, None), (2, None)])
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert set(collect_sorted_rows(deduplicated, "doc_id", "text")) == {
        (5, text_a),
        (5, text_b),
        (None, text_c),
        (1, None),
        (2, None),
    }
    assert deduplicated.count() == 5


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).isEmpty()


def test_minmax_hash_is_unbiased_with_lower_variance_than_minhash():
    shingles = np.random.default_rng(0).integers(0, 2**63, (3_000, 6), dtype=np.uint64)
    a, b = (
        minmax_hash.compute_signatures(list(subsets), 16)
        for subsets in (shingles[:, :4], shingles[:, 1:])
    )
    estimates = (a == b).mean(axis=(0, 1))
    assert estimates.mean() == pytest.approx(0.5, abs=0.01)
    assert estimates.var() < 0.95 * 0.5 * 0.5 / 32
