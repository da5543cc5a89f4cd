"""Queries that run each operator over the tables in a corpus directory, with signature ``query(spark, data_dir)``.

Each report has one row per document (or per neighbor) and summarizes long lists as counts and digests.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sondeline.llm import (
    decontamination,
    licenses,
    mixing,
    near_duplicates,
    neighbors,
    pii,
    repeats,
    secret_scan,
)
from sondeline.llm.corpus import read_table
from sondeline.llm.pii_kinds import PII_KINDS
from sondeline.llm.toxicity import ToxicityModel, fit_toxicity

# Default mix: weights cycled over the sorted sources, a word budget of 1.5x the corpus, and at most two epochs.
MIX_WEIGHTS = (3, 1, 2)
MIX_VOLUME = 1.5
MIX_MAX_EPOCHS = 2


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words the default mix takes from each document, with its source's size and target."""
    docs = read_table(spark, data_dir, "documents")
    plan = mixing.allocate_word_budget(
        docs,
        mixing.assign_cyclic_weights(docs, MIX_WEIGHTS),
        MIX_VOLUME,
        MIX_MAX_EPOCHS,
    )
    return plan.select("doc_id", "size", "source_size", "target", "taken", "source")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all PII ``spans`` per document, with counts and a digest for the kinds flagged as ``certain``."""
    docs = read_table(spark, data_dir, "documents")
    pii_spans = pii.fit_span_classifier(docs).find("text")
    return _build_span_report(
        docs, pii_spans, [kind.name for kind in PII_KINDS if kind.certain]
    )


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group at a similarity threshold of 0.85, and whether to keep it."""
    return near_duplicates.find_near_duplicate_groups(
        read_table(spark, data_dir, "documents"), threshold=0.85
    ).drop("row")


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words per document covered by benchmark 10-grams, and a digest of the matched items."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.find_overlap(docs, benchmark, window_words=10).select(
        "doc_id",
        "n_words",
        _count("hit_words").alias("n_hit"),
        _count("item_ids").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.size("hit_words") > 0).alias("contaminated"),
    )


def secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all secret ``spans`` per document, with counts and a digest for matches of the generic rules."""
    docs = read_table(spark, data_dir, "documents")
    return _build_span_report(
        docs,
        secret_scan.find_secrets("text"),
        [rule.kind for rule in secret_scan.GENERIC_RULES],
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 other embeddings by inner product for each embedding whose id is divisible by 20."""
    vectors = read_table(spark, data_dir, "embeddings")
    return neighbors.find_nearest_neighbors(
        vectors.filter(F.col("vec_id") % 20 == 0), vectors, k=20
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity ``score`` and prediction, and whether it was ``held_out`` from training."""
    scored = train_toxicity_model(spark, data_dir).score(
        read_table(spark, data_dir, "documents")
    )
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return scored.select("doc_id", _is_held_out().alias("held_out"), "score", predicted)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing repeated 400-byte substrings, including their first occurrence."""
    return repeats.remove_repeats(
        read_table(spark, data_dir, "documents"), min_bytes=400, keep_first=False
    ).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        _count("removed").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's license ``labels``, with the highest detection confidence as ``score``.

    The base columns cover bare mentions of the four most common license families, including suppressed ones.
    """
    scan = licenses.detect_licenses("text").alias("scan")
    scanned = (
        read_table(spark, data_dir, "documents")
        .select("doc_id", scan)
        .select("doc_id", "scan.*")
    )
    mentions = F.filter("detections", lambda d: d.tier == "mention")
    reported = F.filter(
        "detections",
        lambda d: (d.tier == "mention") | (~d.suppressed & d.label.isNotNull()),
    )
    base_labels, labels = (
        F.array_join(F.sort_array(F.array_distinct(arr.label)), ",")
        for arr in (mentions, reported)
    )
    return scanned.select(
        "doc_id",
        "n_words",
        _count(mentions).alias("n_base"),
        F.array_min(mentions.first_word).alias("first_word"),
        F.array_max(mentions.first_word).alias("last_word"),
        base_labels.alias("base_labels"),
        labels.alias("labels"),
        F.coalesce(F.array_max(reported.priority) / 100, F.lit(0.0)).alias("score"),
    )


def train_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on the corpus's labelled documents, holding out 20% of the labels for evaluation."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return fit_toxicity(docs, labels.filter(~_is_held_out()))


def _is_held_out() -> Column:
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(True))


def _build_span_report(
    docs: DataFrame, detected_spans: Column, base_kinds: Sequence[str]
) -> DataFrame:
    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("found", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column | str) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return docs.select("doc_id", detected_spans.alias("found")).select(
        "doc_id",
        *(_count(filter_by_kind(kind)).alias(f"n_{kind}") for kind in base_kinds),
        F.sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans("found").alias("spans"),
    )


def _count(array: Column | str) -> Column:
    return F.size(array).cast("long")
