import pytest
from pyspark.sql.functions import length, reverse

import corpus_pipeline
from lexmill.llm import bpe
from tests.frames import make_df, rows_of
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    generate_words,
    text_of,
    with_extra_columns,
)

ITEM = generate_words(0, 20)
PASSAGE = generate_words(1, 60)


@pytest.fixture
def folder(spark, tmp_path):
    """Create a data directory with a benchmark and an empty labels table, but no documents."""
    benchmark = make_df(spark, [(1, text_of(ITEM))], "item_id long, text string")
    benchmark.write.parquet(f"{tmp_path}/benchmark.parquet")
    make_df(spark, [], "doc_id long, toxic int").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    return str(tmp_path)


def test_each_stage_writes_expected_output(spark, folder):
    # The insult is synthetic test data.
    texts = {
        0: text_of(["You stupid idiot."], generate_words(2, 200)),
        1: text_of(generate_words(2, 200)),
        2: text_of(generate_words(2, 199)),
        3: text_of(PASSAGE, generate_words(3, 100)),
        4: text_of(generate_words(4, 100), PASSAGE, ["end"]),
        5: text_of(PASSAGE),
        6: text_of(ITEM, generate_words(5, 100)),
        7: text_of(generate_words(6, 50_000), ITEM, ["end"]),
        8: None,
        9: "",
        None: "no id",
    }
    documents = make_df(spark, [*texts.items(), (3, texts[3])], DOCUMENTS_SCHEMA)
    documents = documents.withColumn("n_chars", length("text"))
    documents = with_extra_columns(documents, "n_words", "score", "row")
    documents.write.parquet(f"{folder}/documents.parquet")
    tokens = collect_by_id(corpus_pipeline.run(spark, folder, f"{folder}/out"))

    remaining_ids = set(texts)
    for (name, _), dropped_id in zip(corpus_pipeline.STAGES, [0, 2, 5, 6]):
        stage_df = spark.read.parquet(f"{folder}/out/{name}")
        remaining_ids.remove(dropped_id)
        assert (
            stage_df.dtypes == documents.dtypes
            and set(collect_by_id(stage_df)) == remaining_ids
        )
    texts |= {
        4: text_of(generate_words(4, 100), ["end"]),
        7: text_of(generate_words(6, 50_000), ["end"]),
    }
    assert stage_df.count() == len(remaining_ids)
    for doc_id, row in collect_by_id(stage_df).items():
        n_chars = None if row.text is None else len(row.text)
        assert row[1:] == (texts[doc_id], n_chars, "n_words", "score", "row")
        assert tokens[doc_id].lossless and bool(tokens[doc_id].ids) == bool(row.text)


def test_tokenize_uses_one_python_worker_per_task(spark, folder):
    tokens = corpus_pipeline.tokenize(
        spark, make_documents_df(spark, EDGE_CASE_TEXTS), folder
    )
    assert (
        tokens._jdf.queryExecution().sparkPlan().toString().count("ArrowEvalPython")
        == 1
    )
    assert rows_of(tokens, "doc_id", "lossless") == [
        (n, True) for n in range(len(EDGE_CASE_TEXTS))
    ]


def test_lossless_is_false_on_round_trip_mismatch(spark, folder, monkeypatch):
    def encode_reversed(*args, encode=bpe.encode):
        return encode(*args).withColumn("ids", reverse("ids"))

    monkeypatch.setattr(bpe, "encode", encode_reversed)
    tokens = corpus_pipeline.tokenize(
        spark, make_documents_df(spark, ["a", "a b"]), folder
    )
    assert rows_of(tokens, "doc_id", "lossless") == [(0, True), (1, False)]


def test_deduplicates_passages_when_blocks_span_arrow_batches(spark, folder):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", "100")
    documents = make_documents_df(
        session, [text_of(PASSAGE, generate_words(n, 9)) for n in range(2, 62)]
    )
    expected = [
        text_of(PASSAGE, generate_words(2, 9)),
        *(text_of(generate_words(n, 9)) for n in range(3, 62)),
    ]
    deduped_df = corpus_pipeline.dedupe_passages(session, documents, folder)
    assert rows_of(deduped_df) == list(enumerate(expected))


def test_empty_input_produces_empty_output(spark, folder):
    make_df(spark, [], DOCUMENTS_SCHEMA).write.parquet(f"{folder}/documents.parquet")
    assert rows_of(corpus_pipeline.run(spark, folder)) == []
