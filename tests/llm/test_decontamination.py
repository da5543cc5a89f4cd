"""Tests that compare benchmark overlap detection with a brute-force n-gram search."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sondeline.llm.decontamination import (
    BenchmarkIndex,
    drop_contaminated,
    find_overlap,
)
from tests.llm.support import (
    ALPHANUMERIC,
    documents,
    generate_words,
    text_of,
    with_conflicting_columns,
    extract_words,
)
from tests.support import get_physical_plan, collect_sorted_rows, table


def reference_search(text, items, ngram_size):
    words = extract_words(text, ALPHANUMERIC)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_text in items:
        item_words = extract_words(item_text, ALPHANUMERIC)
        length = min(ngram_size, len(item_words))
        ngrams = {
            tuple(item_words[i : i + length])
            for i in range(len(item_words) - length + 1)
        } - {()}
        for i in range(len(words)):
            if tuple(words[i : i + length]) in ngrams:
                hit_positions.update(range(i, i + length))
                matched_ids.add(item_id)
    return (
        len(words),
        sorted(hit_positions),
        sorted(str(item_id) for item_id in matched_ids - {None}),
    )


def texts(max_words):
    return st.lists(
        st.sampled_from(["a", "B", "b", "é", "longerthaneight", "-"]),
        max_size=max_words,
    ).map(" ".join)


@settings(deadline=None, max_examples=200)
@given(
    st.lists(texts(300), max_size=4), st.lists(texts(12), max_size=5), st.integers(1, 6)
)
def test_index_scan_matches_brute_force_search(docs, items, ngram_size):
    index = BenchmarkIndex(
        [str(i) for i in range(len(items))],
        [item.encode() for item in items],
        ngram_size,
    )
    actual = [
        (count, hit_positions.tolist(), ids)
        for count, hit_positions, ids in index.scan([doc.encode() for doc in docs])
    ]
    assert actual == [
        reference_search(doc, enumerate(items), ngram_size) for doc in docs
    ]


ITEM = generate_words(1, 30)
ITEMS = [
    (9, " ".join(ITEM)),
    (10, " ".join(ITEM[5:15])),
    (3, "Short ITEM!"),
    (3, "twin of three"),
    (4, None),
    (5, "?"),
]
ITEMS += [(None, "nameless item"), (3, "Short ITEM!")]
DOCS = [
    (1, text_of(2, 300)),
    (2, f"{text_of(3, 40)}\n{', '.join(ITEM[3:17])}. {text_of(4, 9)}"),
    (3, " ".join(ITEM[:9])),
    (4, " ".join(ITEM[9:12])),
    (5, "a short-item, a twin of three"),
    (5, "a short-item, a twin of three"),
    (None, "nameless item"),
    (6, None),
    (7, ""),
    (8, f"{text_of(5, 150_000)} {' '.join(ITEM[20:])}"),
]


@pytest.mark.parametrize("shard_bytes", [1 << 20, 100])
def test_overlap_is_independent_of_shard_count(spark, shard_bytes):
    benchmark = with_conflicting_columns(
        table(spark, "item_id long, text string", ITEMS)
    )
    actual = collect_sorted_rows(
        find_overlap(documents(spark, DOCS), benchmark, shard_bytes=shard_bytes)
    )
    expected = [(doc_id, *reference_search(text, ITEMS, 10)) for doc_id, text in DOCS]
    assert sorted(actual, key=str) == sorted(expected, key=str)
    assert expected[1][2:] == (list(range(40, 54)), ["10", "9"])


def test_drops_only_contaminated_rows_in_single_scan(spark):
    docs = documents(spark, DOCS)
    clean_docs = drop_contaminated(
        docs, table(spark, "item_id long, text string", ITEMS)
    )
    assert get_physical_plan(clean_docs).count("ArrowEvalPython") == 1
    assert clean_docs.columns == docs.columns and collect_sorted_rows(
        clean_docs, "doc_id"
    ) == [(1,), (3,), (4,), (6,), (7,)]


def test_empty_tables(spark):
    empty_benchmark = table(spark, "item_id long, text string", [])
    assert drop_contaminated(documents(spark, DOCS), empty_benchmark).count() == len(
        DOCS
    )
    assert find_overlap(
        documents(spark, []), table(spark, empty_benchmark.schema, ITEMS)
    ).isEmpty()
