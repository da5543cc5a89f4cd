"""Tests for report queries on the sample corpus, against reference SQL where possible and plain Python otherwise."""

import hashlib
import os
import re
import subprocess
import sys
from importlib import resources

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark import cloudpickle

from sondeline.llm import chat, licenses, pii, queries, secret_scan
from tests.llm.support import ALPHANUMERIC, extract_words
from tests.llm.test_repeats import brute_force_repeats
from tests.support import assert_same_rows, collect_sorted_rows


def read_column_by_id(data_dir, table_name, column):
    arrow_table = pq.read_table(f"{data_dir}/{table_name}.parquet").sort_by("doc_id")
    return dict(zip(arrow_table["doc_id"].to_pylist(), arrow_table[column].to_pylist()))


@pytest.mark.parametrize(
    "query",
    [queries.duplicate_groups, queries.benchmark_overlap, queries.nearest_vectors],
)
def test_query_matches_reference_sql(spark, sample_dir, query):
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark", "embeddings"):
            connection.read_parquet(f"{sample_dir}/{name}.parquet").create_view(name)
        expected = connection.sql(
            resources.read_text("sondeline.llm", f"{query.__name__}.sql")
        ).to_arrow_table()
    actual = query(spark, sample_dir)
    assert actual.columns == expected.column_names
    assert_same_rows(collect_sorted_rows(actual), collect_sorted_rows(expected))


def test_every_source_meets_its_target(spark, sample_dir):
    rows = queries.source_mix(spark, sample_dir).toPandas()
    sources = rows.groupby("source").agg({"target": "max", "taken": "sum"})
    assert sources.target.sum() == pytest.approx(1.5 * rows["size"].sum())
    assert ((sources.taken - sources.target).abs() <= 0.5).all() and (
        rows.taken <= 2 * rows["size"]
    ).all()


def test_toxicity_is_accurate_on_held_out_labels(spark, large_sample_dir):
    labels = read_column_by_id(large_sample_dir, "labels", "toxic")
    predictions = collect_sorted_rows(
        queries.toxicity_scores(spark, large_sample_dir).where("held_out"),
        "doc_id",
        "predicted",
    )
    # Label noise: 5% of the texts labelled toxic are junk with no insults, so no model can detect them.
    for label, min_recall in ((0, 0.99), (1, 0.9)):
        correct = [
            predicted == label
            for doc_id, predicted in predictions
            if labels.get(doc_id) == label
        ]
        assert sum(correct) >= min_recall * len(correct) > 50


def test_repeated_passages_match_brute_force(spark, sample_dir):
    data_dir = os.path.join(os.path.dirname(sample_dir), "sf0.001")
    reference = brute_force_repeats(
        read_column_by_id(data_dir, "documents", "text").values(), 400, keep_first=False
    )
    expected = [
        (
            i,
            n_bytes,
            n_bytes - len(retained),
            n_spans,
            hashlib.sha256(retained).hexdigest(),
        )
        for i, n_bytes, n_spans, retained in reference
    ]
    assert collect_sorted_rows(queries.repeated_passages(spark, data_dir)) == expected


@pytest.mark.parametrize(
    "query, kind, pattern",
    [
        (queries.personal_data, "email", r"(?<![\w.])[\w.]++@\w+(\.\w+)+"),
        (queries.secrets, "hex", r"[0-9a-f]{16,}"),
    ],
)
def test_span_reports_count_and_hash_base_spans(
    spark, large_sample_dir, query, kind, pattern
):
    texts = read_column_by_id(large_sample_dir, "documents", "text")
    rows = query(spark, large_sample_dir).collect()
    assert len(rows) == len(texts) and any(row[f"n_{kind}"] for row in rows)
    for row in rows:
        expected = [
            f"{kind}:{match.start()}:{match.end()}"
            for match in re.finditer(pattern, texts[row.doc_id])
        ]
        base_spans = [
            span
            for span in row.spans.split(",")
            if f"n_{span.partition(':')[0]}" in row
        ]
        assert [
            span for span in base_spans if span.startswith(kind)
        ] == expected and row[f"n_{kind}"] == len(expected)
        assert (
            row.base_sha256 == hashlib.sha256(",".join(base_spans).encode()).hexdigest()
        )


def test_license_labels_include_every_license_name_match(spark, sample_dir):
    phrases = {
        "gnu general public license": "gpl",
        "apache license": "apache",
        "cc by": "cc-by",
        "mit license": "mit",
    }
    texts = read_column_by_id(sample_dir, "documents", "text")
    rows = queries.license_labels(spark, sample_dir).collect()
    for row in rows:
        words = extract_words(texts[row.doc_id], ALPHANUMERIC)
        ngrams = (
            (i, " ".join(words[i : i + length]))
            for i in range(len(words))
            for length in (2, 4)
        )
        matches = {i: phrases[ngram] for i, ngram in ngrams if ngram in phrases}
        expected = (
            len(matches),
            min(matches, default=None),
            max(matches, default=None),
            ",".join(sorted({*matches.values()})),
        )
        assert row[1:6] == (len(words), *expected)
        assert {*matches.values()} <= {*row.labels.split(",")} and (
            0 < row.score <= 1
        ) == bool(row.labels)
    assert any(row.labels == "cc-by,cc-by-nc" for row in rows)


def test_task_code_unpickles_without_the_library_installed(tmp_path):
    tasks = (
        secret_scan.SecretScanner(),
        licenses.LicenseDetector(licenses.standard_signatures()),
        pii.candidates,
        chat.encode,
    )
    tasks += (chat.load_tokenizer(),)
    command = [
        sys.executable,
        "-I",
        "-c",
        "import pickle, sys; pickle.load(sys.stdin.buffer)",
    ]
    subprocess.run(command, input=cloudpickle.dumps(tasks), cwd=tmp_path, check=True)
