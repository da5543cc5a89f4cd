"""Fuzz tests: malformed text must not fail a job. Inputs are synthesized from fragments of scanner patterns."""

import random

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from sondeline.llm import pii, queries, secret_scan
from sondeline.llm.tasks import decode_utf8
from tests.llm.support import with_conflicting_columns
from tests.support import collect_sorted_rows, table

TEXT_FRAGMENTS = "é İ ß ǅ ² ٣ _ 1 12 4111 . - : :: @ + ( ) [at] (dot) com DE89 ABCD Dr. Anna straße eyJ token= =".split()
INVALID_UTF8 = [b"\xff", b"\xed\xa0\x80"]
BYTE_FRAGMENTS = [
    *(fragment.encode() for fragment in [*TEXT_FRAGMENTS, " ", "\n", "\0", "a" * 18]),
    *INVALID_UTF8,
]
TEXTS = st.lists(st.sampled_from(BYTE_FRAGMENTS), max_size=16).map(b"".join)

SCANNER = secret_scan.SecretScanner()


@settings(max_examples=500, deadline=None)
@given(TEXTS)
def test_pii_candidates_have_one_vote_per_labeler_and_valid_offsets(text):
    [candidates] = pii.candidates([text])
    for candidate in candidates:
        assert len(candidate.evidence()[0]) == len(
            pii.LABELERS
        ) and 0 <= candidate.start < candidate.end <= len(decode_utf8(text))


@pytest.mark.parametrize(
    "address, vote", [(b"12345@163.com", 1), (b"admin@10.0.0.300", -1), (b"1@2.3", -1)]
)
def test_gazetteer_votes_on_numeric_email_addresses(address, vote):
    [[candidate]] = pii.candidates([address])
    assert (
        candidate.is_certain
        and candidate.evidence()[0][pii.LABELERS.index("gazetteer")] == vote
    )


@settings(max_examples=500, deadline=None)
@given(TEXTS, st.sampled_from([b"", b"=abcd", "=abcé".encode()]))
@example("é".encode(), b"=abcd")
def test_malformed_key_block_is_never_verified(body, checksum):
    block = (
        b"-----BEGIN PGP PRIVATE KEY BLOCK-----\n%b\n%b\n-----END PGP PRIVATE KEY BLOCK-----"
        % (body, checksum)
    )
    assert not any(verified for *_, verified in SCANNER.scan(decode_utf8(block)))


@pytest.fixture(scope="module")
def garbled_dir(spark, tmp_path_factory):
    """Path to a dataset of 300 malformed documents, reused as the labels and benchmark tables."""
    data_dir = tmp_path_factory.mktemp("garbled")
    rng = random.Random(0)
    texts = [
        None,
        b"12345@163.com",
        *(b"".join(rng.choices(BYTE_FRAGMENTS, k=2 * length)) for length in range(148)),
    ]
    rows = [
        (doc_id, text, rng.choice(BYTE_FRAGMENTS), rng.choice((0, 1, None)))
        for doc_id, text in enumerate(texts * 2)
    ]
    docs = table(
        spark, "doc_id long, text binary, source binary, toxic int", rows
    ).selectExpr(
        "doc_id",
        "doc_id AS item_id",
        "string(text) AS text",
        "string(source) AS source",
        "toxic",
    )
    for name in ("documents", "labels", "benchmark"):
        with_conflicting_columns(docs).write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


@pytest.mark.parametrize(
    "report",
    [
        queries.source_mix,
        queries.personal_data,
        queries.duplicate_groups,
        queries.benchmark_overlap,
        queries.secrets,
        queries.toxicity_scores,
        queries.repeated_passages,
        queries.license_labels,
    ],
)
def test_report_returns_one_row_per_malformed_document(spark, garbled_dir, report):
    report_df = report(spark, garbled_dir).drop("source")
    assert [row[0] for row in collect_sorted_rows(report_df)] == list(range(300))
