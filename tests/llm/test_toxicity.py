"""Tests for the Kneser-Ney toxicity classifier on synthetic texts, with invented words as insults."""

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from sondeline.llm import kneser_ney
from sondeline.llm.toxicity import drop_toxic, fit_toxicity
from tests.llm.support import (
    documents,
    generate_words,
    text_of,
    with_conflicting_columns,
)
from tests.support import get_physical_plan, collect_sorted_rows, table

INSULTS = ["grubnax", "Snorkwit", "blörg"]


def insulting(seed, count):
    words = generate_words(seed, count)
    rng = random.Random(seed)
    for position in rng.sample(range(count), max(2, count // 50)):
        words[position] = rng.choice(INSULTS)
    return " ".join(words)


def make_labels_df(spark, rows):
    return with_conflicting_columns(table(spark, "doc_id long, toxic int", rows))


def compute_ratios(spark, models, texts):
    ratios = models.log_ratios(documents(spark, enumerate(texts)), F.col("doc_id"))
    return [ratio for _, ratio in sorted(ratios.collect())]


def extract_probabilities(models):
    """Return a function computing P(word | history) for both classes from the model tables, and the vocabulary."""

    def build_lookup(rows, metric, key):
        return {
            key(row): np.array([row[f"{name}_{metric}"] for name in kneser_ney.CLASSES])
            for row in rows
        }

    words = models.words.collect()
    backoffs, weights = (
        build_lookup(words, metric, lambda row: row.word)
        for metric in ("backoff", "weight")
    )
    lifts = build_lookup(
        models.bigrams.collect(), "lift", lambda row: (row.history, row.word)
    )

    def get_probabilities(history, word):
        return (
            weights.get(history, 1)
            * backoffs.get(word, np.array(models.unknown))
            * lifts.get((history, word), 1)
        )

    return get_probabilities, list(backoffs)


def fit_models(spark, non_toxic_texts, toxic_texts):
    labels = [
        (i, int(i >= len(non_toxic_texts)))
        for i in range(len(non_toxic_texts) + len(toxic_texts))
    ]
    return fit_toxicity(
        documents(spark, enumerate(non_toxic_texts + toxic_texts)),
        make_labels_df(spark, labels),
    )


@pytest.fixture(scope="module")
def training(spark):
    texts = [
        (insulting if i % 8 == 0 else text_of)(i, 40 + i % 200) for i in range(600)
    ]
    # A third of the rows are duplicates of one toxic text. Its benign words must not be learned as toxic.
    texts += [insulting(0, 40)] * 300 + [None, ""]
    labels = [(i, int(i % 8 == 0 or i >= 600)) for i in range(902)] + [
        (None, 1),
        (1, None),
        (0, 0),
        (2, 0),
    ]
    return documents(spark, [*enumerate(texts), (None, "no id")]), make_labels_df(
        spark, labels
    )


@pytest.fixture(scope="module")
def model(training):
    return fit_toxicity(*training)


def test_classifies_unseen_texts(spark, model):
    rows = [
        (i, (insulting if i % 2 else text_of)(i, 10 + i % 300))
        for i in range(1_000, 1_400)
    ]
    rows += [
        (2_000, text_of(0, 40)),
        (2_001, f"{text_of(1, 100_000)} {insulting(2, 100_000)}"),
    ]
    rows += [
        (2_002, None),
        (2_004, ""),
        (2_004, ""),
        (2_006, "?!"),
        (2_008, "entirely unknown vocabulary"),
    ]
    docs = documents(spark, rows)
    filtered = drop_toxic(docs, model)
    assert filtered.columns == docs.columns and not re.search(
        "Python|hashpartitioning", get_physical_plan(filtered)
    )
    assert collect_sorted_rows(filtered, "doc_id") == [
        (doc_id,) for doc_id, _ in rows if doc_id % 2 == 0
    ]


def test_rows_with_null_or_duplicate_ids_are_scored_independently(spark, model):
    rows = [
        (doc_id, text)
        for doc_id in (None, 5)
        for text in (insulting(1, 90), text_of(2, 90))
    ] * 2
    docs = documents(spark, rows)
    assert model.score(docs).count() == len(rows)
    assert Counter(
        collect_sorted_rows(drop_toxic(docs, model), "doc_id", "text")
    ) == Counter(rows[1::2])


def test_scores_are_normalized_by_length(spark, model):
    single_ratio, repeated_ratio = compute_ratios(
        spark, model.models, [f"{insulting(9, 200)} " * repeats for repeats in (1, 10)]
    )
    assert single_ratio == pytest.approx(repeated_ratio, abs=1e-3)


def test_both_models_cover_the_vocabulary_and_sum_to_one_for_any_history(
    training, model
):
    get_probabilities, vocabulary = extract_probabilities(model.models)
    texts = [
        text.encode()
        for doc_id, text in collect_sorted_rows(training[0], "doc_id", "text")
        if text and doc_id is not None
    ]
    assert set(vocabulary) == set(np.concatenate(kneser_ney.word_numbers(texts)))
    unknown_id = kneser_ney.word_numbers([b"unheard"])[0][0]
    for history in (
        kneser_ney.BOUNDARY_ID,
        unknown_id,
        *kneser_ney.word_numbers([b"ka grubnax kalo"])[0],
    ):
        assert sum(
            get_probabilities(history, word) for word in [*vocabulary, unknown_id]
        ) == pytest.approx([1, 1])


@pytest.mark.parametrize("broadcast_terms", [0, 60])
def test_log_ratios_match_full_models_regardless_of_broadcast_limit(
    spark, training, model, broadcast_terms
):
    texts = [
        insulting(0, 40),
        insulting(7, 500),
        text_of(3, 2_000),
        "grubnax",
        "ka unheard",
        "unheard ka",
    ]
    get_probabilities, _ = extract_probabilities(model.models)
    expected = []
    for words in kneser_ney.word_numbers([text.encode() for text in texts]):
        non_toxic, toxic = np.log(
            [
                get_probabilities(*bigram)
                for bigram in zip([kneser_ney.BOUNDARY_ID, *words], words)
            ]
        ).T
        expected.append(np.mean(toxic - non_toxic))
    join_models = fit_toxicity(*training, broadcast_terms).models
    assert (
        join_models.ratio_terms.broadcast_count
        <= broadcast_terms
        < model.models.ratio_terms.broadcast_count
    )
    for models in (join_models, model.models):
        assert compute_ratios(spark, models, [*texts, None, ""]) == pytest.approx(
            [*expected, None, None], abs=1e-6
        )


def test_learns_toxic_phrase_made_of_benign_words(spark):
    def make_text(seed):
        words = generate_words(seed, 40)
        rng = random.Random(seed)
        for phrase in ["go rot"] * 3 if seed % 4 == 0 else ["go ka", "lo rot"] * 3:
            words.insert(rng.randrange(len(words)), phrase)
        return " ".join(words)

    labels = make_labels_df(spark, [(i, int(i % 4 == 0)) for i in range(400)])
    docs = documents(spark, [(i, make_text(i)) for i in range(500)])
    filtered = drop_toxic(
        docs.filter("doc_id >= 400"), fit_toxicity(docs, labels, broadcast_terms=0)
    )
    assert collect_sorted_rows(filtered, "doc_id") == [
        (i,) for i in range(400, 500) if i % 4
    ]


def test_learns_phrase_with_hundreds_of_contexts_in_both_classes(spark):
    # Synthetic texts. Both classes have the same word frequencies, but the phrase follows 300 and 3,000 distinct words.
    non_toxic_texts = [
        f"w{i} go rot" if i < 300 else f"go w{i} rot" for i in range(3_000)
    ]
    model = fit_models(spark, non_toxic_texts, [f"w{i} go rot" for i in range(3_000)])
    docs = documents(spark, enumerate(["unheard go rot", "go unheard rot"]))
    assert collect_sorted_rows(drop_toxic(docs, model), "text") == [("go unheard rot",)]


def test_duplicates_do_not_bias_phrase_with_hundreds_of_contexts_in_both_classes(spark):
    # Synthetic texts. The phrase's 6,000 and 301 contexts match the class balance; only duplicates skew its frequency.
    texts = [f"w{i} go on{' ka' * 100}" for i in range(6_000)]
    model = fit_models(spark, texts, texts[:300] + ["go on grubnax"] * 3_000)
    go_id, on_id = kneser_ney.word_numbers([b"go on"])[0].tolist()
    bigram = model.models.bigrams.filter(
        (F.col("history") == go_id) & (F.col("word") == on_id)
    ).first()
    assert bigram.marked_lift == pytest.approx(bigram.ordinary_lift)


def test_context_counts_are_exact_and_respect_document_boundaries(spark):
    texts = [f"w{i % 701} go rot {text_of(i, i % 9)}" for i in range(900)] + [
        "",
        "go rot",
        "?!",
        "go",
        "rot ka",
    ] * 3
    rows = [(text, i % 3 == 0) for i, text in enumerate(texts)]
    contexts = {}
    for (_, is_toxic), words in zip(
        rows, kneser_ney.word_numbers([text.encode() for text in texts])
    ):
        padded = [kneser_ney.BOUNDARY_ID, *words.tolist()]
        for context, history, word in zip(padded, padded[1:], padded[2:]):
            contexts.setdefault((history, word), (set(), set()))[is_toxic].add(context)
    expected = [
        (*bigram, len(non_toxic), len(toxic))
        for bigram, (non_toxic, toxic) in contexts.items()
        if toxic
    ]
    bigrams = table(spark, "history long, word long", [row[:2] for row in expected])
    context_counts = kneser_ney._with_context_counts(
        bigrams, table(spark, "text string, marked boolean", [*rows, (None, True)])
    )
    assert sorted(map(tuple, context_counts.collect())) == sorted(expected)


def test_probabilities_match_standard_kneser_ney_when_classes_are_identical(spark):
    docs = documents(spark, enumerate(["a b a b a b a c"] * 2))
    get_probabilities, _ = extract_probabilities(
        fit_toxicity(docs, make_labels_df(spark, [(0, 0), (1, 1)])).models
    )
    a, b, c = kneser_ney.word_numbers([b"a b c"])[0].tolist()
    # "a" occurs 8 times: 6 precede "b", and the 2 before "c" are pruned. Each class has 4 bigram types, with
    # one ending in "b" and one in "c". Unknown words count as one more type.
    backoff = (8 - 5.25) / 8 * (2 - 0.75) / 9
    expected = [[(6 - 0.75) / 8 + backoff] * 2, [backoff] * 2]
    assert np.array(
        [get_probabilities(a, b), get_probabilities(a, c)]
    ) == pytest.approx(np.array(expected))


@pytest.mark.parametrize(
    "rows, labels", [([], []), ([(1, "grubnax")], []), ([(1, "grubnax")], [(1, 1)])]
)
def test_scores_are_zero_when_training_data_lacks_a_class(spark, rows, labels):
    model = fit_toxicity(documents(spark, rows), make_labels_df(spark, labels))
    assert collect_sorted_rows(
        model.score(documents(spark, [(1, "grubnax"), (2, None)])), "score"
    ) == [(0.0,), (0.0,)]
