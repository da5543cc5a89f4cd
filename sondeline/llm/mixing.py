"""Mix data sources according to target weights, using only DataFrame operations.

Each source gets a word budget. Its documents are repeated for as many full epochs as fit, and the remainder is
sampled in pseudorandom hash order and truncated at the exact word. Running totals are computed per hash range,
so a source of any size is distributed across all tasks.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from sondeline.llm.corpus import settle
from sondeline.primitives.joins import LookupTable
from sondeline.session import get_shuffle_partitions

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_WORD_END_PATTERN = r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])"
_RANGES_PER_TASK = 4


def assign_cyclic_weights(docs: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` by cycling through ``pattern``. Sources sort by code point, nulls last."""
    order = F.asc_nulls_last("source")
    sources = docs.select(F.col("source").cast("string")).distinct()
    partitioned_df = settle(
        sources.repartitionByRange(order).withColumn("part", F.spark_partition_id())
    )
    # The global window is safe because its input has only one row per partition.
    partition_offsets = (
        partitioned_df.groupBy("part")
        .count()
        .select("part", _exclusive_running_sum("count", Window.orderBy("part")))
    )
    position = (
        F.col("before")
        + F.row_number().over(Window.partitionBy("part").orderBy(order))
        - 1
    )
    weight = F.get(
        F.lit([float(value) for value in pattern]),
        (position % len(pattern)).cast("int"),
    )
    return partitioned_df.join(F.broadcast(partition_offsets), "part").select(
        "source", weight.alias("weight")
    )


def allocate_word_budget(
    docs: DataFrame, weights: DataFrame, volume: float, max_epochs: float, seed: int = 0
) -> DataFrame:
    """Compute how many words to sample from each document.

    The total budget is ``volume`` times the corpus word count, split across sources by ``weights`` (``source``,
    ``weight``). Each source is capped at ``max_epochs`` times its own word count, and any excess is redistributed.

    Returns one row per input row: ``doc_id``, ``source``, its ``size`` in words, ``source_size``, the source's
    ``target``, the words ``taken`` including repeats, the source's full ``epochs``, and the sampling key ``lot`` that
    orders documents. A source's sampled words sum to its rounded target and depend only on the rows and the seed.

    Null texts have no words, and null is treated as its own source. Sources without a positive weight get no budget.
    Rows with the same id and text share a sampling key; at the cutoff they split the remainder evenly, rounded down.
    """
    word_count = F.coalesce(
        F.regexp_count(F.col("text").cast("string"), F.lit(_WORD_PATTERN)), F.lit(0)
    ).cast("long")
    doc_sizes = settle(
        docs.select(
            "doc_id", _source_join_key(), _sampling_key(seed), word_count.alias("size")
        )
    )
    source_sizes = doc_sizes.groupBy("origin").agg(F.sum("size").alias("source_size"))
    source_weights = weights.groupBy(_source_join_key()).agg(
        F.sum("weight").alias("weight")
    )
    targets = _compute_source_targets(
        settle(source_sizes.join(source_weights, "origin", "left")), volume, max_epochs
    )

    range_count = _RANGES_PER_TASK * get_shuffle_partitions(docs.sparkSession)
    bucketed_df = doc_sizes.withColumn(
        "range", F.shiftright("lot", 64 - range_count.bit_length())
    )
    # Each source has a fixed number of hash ranges, so the window partition size is bounded.
    range_offsets = (
        bucketed_df.groupBy("origin", "range")
        .agg(F.sum("size").alias("words"))
        .select(
            "origin",
            "range",
            _exclusive_running_sum(
                "words", Window.partitionBy("origin").orderBy("range")
            ),
        )
        .join(targets, "origin")
    )
    range_window = Window.partitionBy("origin", "range").orderBy("lot")
    tied_words = F.sum("size").over(
        range_window.rangeBetween(Window.currentRow, Window.currentRow)
    )
    doc_offsets = bucketed_df.join(range_offsets, ["origin", "range"]).withColumns(
        {
            "tied": tied_words,
            "before": F.col("before") + F.sum("size").over(range_window) - tied_words,
        }
    )

    budget = F.round("target").cast("long")
    epochs = _safe_int_divide(budget, F.col("source_size"))
    remaining_budget = F.greatest(
        budget - epochs * F.col("source_size") - F.col("before"), F.lit(0)
    )
    extra_words = F.least(
        "size",
        _safe_int_divide(
            remaining_budget, _safe_int_divide(F.col("tied"), F.col("size"))
        ),
    )
    sampled_words = (epochs * F.col("size") + extra_words).alias("taken")
    columns = ("doc_id", "origin.source", "size", "source_size", "target")
    return doc_offsets.select(*columns, sampled_words, epochs.alias("epochs"), "lot")


def mix(
    docs: DataFrame, weights: DataFrame, volume: float, max_epochs: float, seed: int = 0
) -> DataFrame:
    """Build the mix planned by :func:`allocate_word_budget`, with one row per sampled document and epoch.

    Rows keep their columns and gain a zero-based ``epoch``, which replaces any existing column of that name. The text
    that exhausts a source's budget is truncated after its last sampled word. Documents with no words are dropped.
    Texts are not shuffled, because one cutoff per source determines which are selected.
    """
    extra_words = F.col("taken") - F.col("epochs") * F.col("size")
    cutoff_candidate = F.when(
        extra_words > 0,
        F.struct(
            "lot",
            extra_words.alias("words"),
            (extra_words < F.col("size")).alias("is_cut"),
        ),
    )
    cutoffs = (
        allocate_word_budget(docs, weights, volume, max_epochs, seed)
        .groupBy(_source_join_key())
        .agg(F.max("epochs").alias("epochs"), F.max(cutoff_candidate).alias("last"))
    )
    keyed_docs = docs.filter(F.col("text").rlike(_WORD_PATTERN)).select(
        F.struct("*").alias("doc"), _source_join_key(), _sampling_key(seed)
    )
    n_copies = F.col("epochs") + F.when(F.col("lot") <= F.col("last.lot"), 1).otherwise(
        0
    )
    is_truncated = (
        F.col("last.is_cut")
        & (F.col("lot") == F.col("last.lot"))
        & (F.col("epoch") == F.col("epochs"))
    )
    truncated_text = F.array_join(
        F.slice(
            F.split("doc.text", _WORD_END_PATTERN), 1, F.col("last.words").cast("int")
        ),
        "",
    )
    text = F.when(is_truncated, truncated_text).otherwise(F.col("doc.text"))
    return (
        LookupTable(settle(cutoffs), ["origin"])
        .join(keyed_docs)
        .filter(n_copies > 0)
        .withColumn("epoch", F.explode(F.sequence(F.lit(0), n_copies.cast("int") - 1)))
        .select(
            F.col("doc")
            .withField("text", text)
            .withField("epoch", F.col("epoch"))
            .alias("doc")
        )
        .select("doc.*")
    )


def _compute_source_targets(
    sources: DataFrame, volume: float, max_epochs: float
) -> DataFrame:
    """Compute source targets by water-filling: raise the words per unit weight until no more sources hit their cap."""
    weight = F.greatest(F.nanvl(F.col("weight").cast("double"), F.lit(0.0)), F.lit(0.0))
    cap = F.col("source_size") * float(max_epochs)
    words_per_weight, prev_n_uncapped = 0.0, None
    while True:
        is_uncapped = (weight > 0) & (weight * words_per_weight < cap)
        remaining_budget, uncapped_weight, n_uncapped = sources.agg(
            F.sum(
                F.col("source_size") * float(volume)
                - F.when(is_uncapped | (weight == 0), 0.0).otherwise(cap)
            ),
            F.sum(F.when(is_uncapped, weight)),
            F.count_if(is_uncapped),
        ).first()
        if n_uncapped in (0, prev_n_uncapped):
            return sources.select(
                "origin",
                "source_size",
                F.least(weight * words_per_weight, cap).alias("target"),
            )
        words_per_weight = max(words_per_weight, remaining_budget / uncapped_weight)
        prev_n_uncapped = n_uncapped


def _source_join_key() -> Column:
    """Wrap ``source`` in a struct to make a null-safe join key."""
    return F.struct(F.col("source").cast("string").alias("source")).alias("origin")


def _sampling_key(seed: int) -> Column:
    return F.xxhash64(F.lit(seed), "doc_id", "text").alias("lot")


def _exclusive_running_sum(col_name: str, window: WindowSpec) -> Column:
    return (F.sum(col_name).over(window) - F.col(col_name)).alias("before")


def _safe_int_divide(dividend: Column, divisor: Column) -> Column:
    """Return the integer quotient, or 0 if the divisor is 0."""
    return F.when(divisor > 0, F.call_function("div", dividend, divisor)).otherwise(0)
