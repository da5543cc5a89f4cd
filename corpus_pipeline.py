"""Build a training mix: filter toxicity, remove near duplicates, decontaminate, redact secrets and mix sources.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the corpus directory with the labels and benchmark.
It processes the previous stage's full output and preserves every column. Only the last stage adds one, ``epoch``.

Null and empty texts pass through the first four stages and contribute nothing to the mix. A null id or source is
treated as a regular value. Rows with the same id and text are deduplicated. Empty input produces empty output.

Run it with ``spark-submit corpus_pipeline.py CORPUS OUTPUT``.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sondeline.llm import (
    decontamination,
    mixing,
    near_duplicates,
    queries,
    secret_scan,
    toxicity,
)
from sondeline.llm.corpus import read_table
from sondeline.session import get_cluster_session, new_run_dir
from sondeline.sources.folders import Folder


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the corpus's labelled documents."""
    return toxicity.drop_toxic(docs, queries.train_toxicity_model(spark, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate cluster (five-word shingles, similarity threshold 0.8)."""
    return near_duplicates.drop_near_duplicates(docs, threshold=0.8, shingle_words=5)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item, or contain a shorter item in full."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark"), window_words=10
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with placeholders without dropping any documents."""
    return _recompute_n_chars(secret_scan.redact_secrets(docs))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its standard mix weight, with one row per document and ``epoch``."""
    weights = mixing.assign_cyclic_weights(docs, queries.MIX_WEIGHTS)
    return _recompute_n_chars(
        mixing.mix(docs, weights, queries.MIX_VOLUME, queries.MIX_MAX_EPOCHS)
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("secrets", redact_secrets),
    ("mixing", mix_sources),
]


def run(
    spark: SparkSession, sf_dir: str, output: str | None = None, resume: bool = False
) -> DataFrame:
    """Run all stages on the corpus's ``documents`` table and return the training mix.

    Each stage writes Parquet to its own subdirectory of ``output``, which becomes visible only once complete and
    is read back as the next stage's input. ``output`` defaults to a new directory under ``spark.checkpoint.dir``.

    With ``resume``, an interrupted run on the same corpus continues after its last completed stage. Otherwise,
    existing stage output raises an error, so it is neither overwritten nor mistaken for new results.
    """
    output_dir = Folder(spark, output or new_run_dir(spark))
    completed = [name for name, _ in STAGES if output_dir.has(name)]
    if completed and not resume:
        raise FileExistsError(
            f"{output_dir.path} already holds {', '.join(completed)}; resume, or choose a new folder"
        )
    if completed != [name for name, _ in STAGES[: len(completed)]]:
        raise FileExistsError(
            f"{output_dir / completed[-1]} would not follow from the missing stages before it"
        )
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        if name not in completed:
            output_dir.add(name, stage(spark, docs, sf_dir))
        docs = spark.read.parquet(output_dir / name)
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline and print each stage's output row count."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "corpus", help="the folder with the documents, labels and benchmark"
    )
    parser.add_argument("output", help="the folder for the stages' results")
    parser.add_argument(
        "--resume", action="store_true", help="go on after the last complete stage"
    )
    options = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or get_cluster_session()
    run(spark, options.corpus, options.output, options.resume)
    for name, _ in STAGES:
        print(name, spark.read.parquet(f"{options.output}/{name}").count(), sep="\t")


def _recompute_n_chars(docs: DataFrame) -> DataFrame:
    """Recompute ``n_chars`` from the current text, if the column exists."""
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn("n_chars", F.length("text").cast("long"))


if __name__ == "__main__":
    main()
