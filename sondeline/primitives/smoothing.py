"""Exponential smoothing using running sums, so that a long series is not processed by a single task."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sondeline.primitives.ordered import with_running_aggregates, row_number
from sondeline.session import materialize

# Weights decay by at most this factor within a block, which keeps them far from underflow.
_BLOCK_DECAY = 1e-100
_MAX_BLOCK_ROWS = 1_000_000


def exponential_smoothing(
    df: DataFrame, by: Sequence[str], order: Sequence[str], value_col: str, alpha: float
) -> DataFrame:
    """Add a ``smoothed`` column, defined as ``alpha * value + (1 - alpha) * previous smoothed value``.

    A group's first row keeps its value; ``by`` and ``value_col`` must not contain nulls. The recurrence expands
    to a running sum with geometrically decaying weights. Each block of consecutive rows computes its own
    sum, which is carried over to later blocks until its weight underflows to zero in double precision.
    """
    if not 0 < alpha < 1:
        raise ValueError("alpha must lie between 0 and 1")
    decay = 1 - alpha
    block_size = min(math.floor(math.log(_BLOCK_DECAY, decay)), _MAX_BLOCK_ROWS)
    num_carryover_blocks = math.ceil(math.log(math.ulp(0.0), decay) / block_size)

    row_index = F.col("_row") - 1
    weight = F.pow(F.lit(decay), block_size - 1 - row_index % block_size)
    effective_alpha = F.when(row_index == 0, 1.0).otherwise(alpha)
    block_key = [*by, "_block"]
    weighted_df = materialize(
        with_running_aggregates(df, by, order, _row=row_number())
    ).withColumns(
        {
            "_block": F.floor(row_index / block_size),
            "_at_block_end": weight * effective_alpha * F.col(value_col),
        }
    )
    carryover_df = (
        weighted_df.groupBy(block_key)
        .agg(F.sum("_at_block_end").alias("_total"), F.count("*").alias("_rows"))
        .filter(F.col("_rows") == block_size)
        .withColumn(
            "_step", F.explode(F.sequence(F.lit(1), F.lit(num_carryover_blocks)))
        )
        .groupBy(*by, (F.col("_block") + F.col("_step")).alias("_block"))
        .agg(
            F.sum(
                F.col("_total") * F.pow(F.lit(decay**block_size), F.col("_step") - 1)
            ).alias("_inherited")
        )
    )
    running_window = (
        Window.partitionBy(block_key)
        .orderBy("_row")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    block_sum = F.sum("_at_block_end").over(running_window) / weight
    carryover = F.coalesce("_inherited", F.lit(0.0)) * F.pow(
        F.lit(decay), row_index % block_size + 1
    )
    return weighted_df.join(carryover_df, block_key, "left").select(
        *df.columns, (block_sum + carryover).alias("smoothed")
    )
