"""End-to-end pipeline tests on a corpus with a test case for each stage. All insults and credentials are synthetic."""

from itertools import cycle

import pytest

import corpus_pipeline
from sondeline.primitives.joins import BROADCAST_BYTES_SETTING, DEFAULT_BROADCAST_BYTES
from tests.llm.support import text_of, with_conflicting_columns
from tests.llm.test_toxicity import insulting
from tests.support import collect_sorted_rows, table

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, toxic int",
    "benchmark": "item_id long, text string",
}


def write_corpus(spark, directory, **tables):
    for name, schema in SCHEMAS.items():
        with_conflicting_columns(
            table(spark, schema, tables.get(name, []))
        ).write.parquet(f"{directory}/{name}.parquet")
    return str(directory)


@pytest.mark.parametrize(
    "limit", [DEFAULT_BROADCAST_BYTES, 0], ids=["lookups_broadcast", "lookups_shuffled"]
)
def test_each_stage_changes_only_its_target_rows(spark, tmp_path, limit):
    spark = spark.newSession()
    spark.conf.set(BROADCAST_BYTES_SETTING, limit)
    texts = {i: (insulting if i % 5 == 0 else text_of)(i, 120) for i in range(300)}
    texts |= {
        300: texts[1] + " and a few more words",
        301: f"{text_of(301, 50)} {text_of(999, 12)}",
        302: f"{text_of(302, 50)} api_key: made-up-for-the-test",
        303: None,
        304: "",
        305: text_of(305, 30_000),
        None: text_of(306, 40),
    }
    sources = cycle(["a", "b", None])
    rows = [
        (i, text, None, next(sources), len(text) if text else None)
        for i, text in texts.items()
    ]
    labels = [(i, int(i % 5 == 0)) for i in range(250)]
    corpus_dir = write_corpus(
        spark,
        tmp_path,
        documents=[*rows, rows[2]],
        labels=labels,
        benchmark=[(1, text_of(999, 30))],
    )
    mixed = corpus_pipeline.run(spark, corpus_dir, f"{tmp_path}/out")

    columns = spark.read.parquet(f"{corpus_dir}/documents.parquet").columns
    remaining_ids = [2, *texts]
    for (name, _), dropped_ids in zip(
        corpus_pipeline.STAGES, [range(0, 300, 5), [2, 300], [301], []]
    ):
        stage_output = spark.read.parquet(f"{tmp_path}/out/{name}")
        for doc_id in dropped_ids:
            remaining_ids.remove(doc_id)
        if name == "secrets":
            texts[302] = f"{text_of(302, 50)} [SECRET]"
        assert stage_output.columns == columns
        assert sorted(
            collect_sorted_rows(stage_output, "doc_id", "text"), key=str
        ) == sorted(((i, texts[i]) for i in remaining_ids), key=str)

    assert (
        mixed.columns == [*columns, "epoch"]
        and mixed.filter("n_chars != length(text)").isEmpty()
    )
    word_count = sum(
        len(text.split()) for (text,) in collect_sorted_rows(mixed, "text")
    )
    assert word_count == pytest.approx(
        1.5 * sum(len((texts[i] or "").split()) for i in remaining_ids), abs=2
    )


def test_empty_corpus_returns_empty_mix(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path)).isEmpty()


def test_resume_flag_continues_after_last_completed_stage(
    spark, tmp_path, monkeypatch, capsys
):
    def set_stages(**conditions):
        stages = [
            (
                name,
                lambda spark, docs, sf_dir, condition=condition: docs.filter(condition),
            )
            for name, condition in conditions.items()
        ]
        monkeypatch.setattr(corpus_pipeline, "STAGES", stages)

    failing_condition = "isnull(raise_error('lost'))"
    corpus_dir = write_corpus(
        spark, tmp_path, documents=[{"doc_id": doc_id} for doc_id in range(10)]
    )
    arguments = [corpus_dir, f"{tmp_path}/out"]
    set_stages(first="doc_id < 8", second=failing_condition)
    with pytest.raises(Exception, match="lost"):
        corpus_pipeline.main(arguments)

    set_stages(first=failing_condition, second="doc_id > 2")
    with pytest.raises(FileExistsError, match="already holds first;"):
        corpus_pipeline.main(arguments)
    corpus_pipeline.main([*arguments, "--resume"])
    assert capsys.readouterr().out == "first\t8\nsecond\t5\n"

    set_stages(first="true", inserted="true", second="true")
    with pytest.raises(FileExistsError, match="missing stages"):
        corpus_pipeline.main([*arguments, "--resume"])
