"""Synthetic documents for testing the corpus operators."""

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import table

# Names of the output and intermediate columns used by the operators.
CONFLICTING_COLUMNS = """row doc count size lot origin range weight node component digest base data spans start end toxic word
    score found scan n_words hit_words item_ids kept block vector section conversation _salt _salts""".split()

NON_SPACE = r"[^\x20\x09-\x0D]+"
ALPHANUMERIC = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def generate_words(seed: int, count: int) -> list[str]:
    """Generate ``count`` synthetic words. Different seeds produce different sequences."""
    rng = random.Random(seed)
    syllables = [
        "ka",
        "lo",
        "mi",
        "ren",
        "tu",
        "só",
        "vel",
        "ñu",
        "dor",
        "phi",
        "gä",
        "wen",
    ]
    return ["".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(count)]


def text_of(seed: int, count: int) -> str:
    """Return the output of :func:`generate_words` as a space-separated string."""
    return " ".join(generate_words(seed, count))


def extract_words(text: str | None, pattern: str) -> list[str]:
    """Return all matches of ``pattern`` in the text after lowercasing its ASCII letters."""
    return re.findall(pattern, (text or "").encode().lower().decode())


def with_conflicting_columns(rows: DataFrame) -> DataFrame:
    """Add columns that could cause name collisions or type errors in an operator."""
    rows = rows.withColumn("metadata", F.create_map(F.lit("key"), F.lit("value")))
    return rows.withColumns(
        {
            name: F.lit("extra")
            for name in [*CONFLICTING_COLUMNS, "dotted.name"]
            if name not in rows.columns
        }
    )


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Build a multi-partition DataFrame from ``(doc_id, text)`` rows, with conflicting columns added."""
    return with_conflicting_columns(
        table(spark, "doc_id long, text string", rows).repartition(3)
    )
