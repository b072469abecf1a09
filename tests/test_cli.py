"""End-to-end tests that run the jobs through the CLI on synthetic input files."""

from datetime import datetime

import pytest

from lexmill.cli import main
from lexmill.jobs import chains
from lexmill.jobs.topics import WordTopics
from lexmill.operators.topics.model import TopicModel
from lexmill.sources.models import load_topic_model, save_topic_model
from lexmill.sources.tables import SCHEMAS
from tests.frames import PROFILE_LINES, make_df, rows_of, read_text_lines

FILES = {
    "records": "Elle, le ballet\tDescription@endline\n" * 2
    + "La\nville\tsalaire@endline\n",
    "lines": "le\n1234\nthe\nle\n",
    "labeled": "java java\ta\nno label\njava web\tb\nde\tc\n",
    "tagged": "fr\tle dev du web\ta\nfr\ttoo short\nfr\tweb web\tb\n",
    "corpus": "7\t0;0;1\nbroken\n7\t2;3\n",
    "profiles": "\n".join(PROFILE_LINES),
    "replacements": "dev codeur\n",
    "stopwords": "le\ndu\n",
}
STREAM_INPUT_ROWS = {
    "advert_records": (1, None, None, datetime(2024, 1, 1), "Poste\tdescription"),
    "labeled_lines": (1, "elle\tlabel"),
    "id_lines": (1, "7\t0;1"),
    "model_updates": (1, 1, 0, 0, 1),
}
TRAINING_ARGS = "--topics 2 --sweeps 2 --burn-in 1"


@pytest.fixture
def lexmill(spark, tmp_path):
    """Write the input files and return a CLI runner that expands ``@name`` to ``tmp_path/name``."""
    for name, content in FILES.items():
        (tmp_path / name).write_text(content, "utf-8")
    return lambda command: main(
        [arg.replace("@", f"{tmp_path}/") for arg in command.split()]
    )


def stop(*_, **__):
    raise InterruptedError


def test_clean_fails_if_output_exists(lexmill, tmp_path, capsys):
    assert lexmill("clean @records @out") == 0
    assert lexmill("clean @records @out --dedupe") == 1
    assert "already exists" in capsys.readouterr().err
    assert lexmill("clean @records @once --dedupe") == 0
    assert read_text_lines(tmp_path / "out") == read_text_lines(tmp_path / "once") * 2
    assert read_text_lines(tmp_path / "once") == ["elle le ballet\tdescription"]


@pytest.mark.parametrize(
    "command, complaint",
    [
        ("clean @missing @out", "does not exist"),
        ("separate @lines @out @lines", "malformed language profile"),
        (
            "stream-separate @lines @out @lines @checkpoint",
            "malformed language profile",
        ),
        (
            "train @corpus @out --topics 2 --sweeps 5 --burn-in 5",
            "sweeps > burn-in > 0",
        ),
        ("embed @labeled @out --rank 0", "must be positive"),
        ("infer @corpus @missing @out", "no such file"),
        (f"resume @out {TRAINING_ARGS}", "nothing has been saved"),
    ],
)
def test_failures_return_nonzero_exit_code(
    lexmill, tmp_path, capsys, command, complaint
):
    assert lexmill(command) == 1
    assert complaint in capsys.readouterr().err
    assert not list(tmp_path.glob("out*"))


def test_separate_orders_by_tag(lexmill, tmp_path):
    assert lexmill("separate @lines @out @profiles") == 0
    assert lexmill("separate @lines @out @profiles") == 1
    assert lexmill("separate @lines @out @profiles en") == 0
    assert read_text_lines(tmp_path / "out_fr") == [
        "DetectorException\t1234",
        "fr\tle",
        "fr\tle",
    ]
    assert read_text_lines(tmp_path / "out_en") == [
        "DetectorException\t1234",
        "en\tthe",
    ]


def test_split_languages_uses_trained_profiles(lexmill, spark, tmp_path):
    samples_df = make_df(spark, [(0, "xx", "the")], SCHEMAS["language_samples"])
    samples_df.write.parquet(str(tmp_path / "samples"))
    assert lexmill("train-profiles @samples @trained --extend @profiles") == 0
    assert lexmill("split-languages @lines @out @trained") == 0
    assert read_text_lines(tmp_path / "out/languages/tag=xx") == ["xx\tthe"]


def test_embed_writes_five_outputs_that_fold_in_reads(lexmill, tmp_path):
    assert lexmill("embed @labeled @out --rank 2 --iterations 2 --df-above 1") == 0
    assert read_text_lines(tmp_path / "out/vocabulary") == [
        "ava\t2",
        "jav\t2",
        "java\t2",
    ]
    assert read_text_lines(tmp_path / "out/labels") == ["(0,a)", "(1,b)", "(2,c)"]
    expected_entries = [
        f"(({row},{term}),{2 - row})" for row in (0, 1) for term in range(3)
    ]
    assert sorted(read_text_lines(tmp_path / "out/matrix")) == expected_entries
    assert lexmill("fold-in @labeled @out @out/folded") == 0
    for subdir, ids in {
        "document_vectors": "01",
        "term_vectors": "012",
        "folded": "02",
    }.items():
        vectors = sorted(
            line.split(";") for line in read_text_lines(tmp_path / "out" / subdir)
        )
        assert [(vector[0], len(vector)) for vector in vectors] == [(i, 3) for i in ids]


def test_extended_factors_embed_previously_out_of_vocabulary_documents(
    lexmill, spark, tmp_path
):
    (tmp_path / "later").write_text("web\ta\n", "utf-8")
    assert lexmill("embed @labeled @out --rank 2 --iterations 2 --df-above 1") == 0
    assert lexmill("extend-factors @labeled @out @extended --df-above 0") == 0
    assert lexmill("extend-factors @labeled @extended @extended") == 1
    terms_df = spark.read.parquet(str(tmp_path / "extended"))
    assert rows_of(terms_df, "term") == [("ava",), ("jav",), ("java",), ("web",)]
    assert lexmill("fold-in @later @extended @folded") == 0
    assert len(read_text_lines(tmp_path / "folded")) == 1


def test_infer_raw_assigns_topics_without_modifying_fused_model(
    lexmill, spark, tmp_path
):
    def read_model_files():
        return {
            path: path.read_bytes()
            for path in tmp_path.glob("fused/**/*")
            if path.is_file()
        }

    texts = "Le dev, le web: elle", "Le le", "The the"
    records = "".join(f"{text}\tDescription@endline\n" for text in texts)
    (tmp_path / "adverts").write_text(records, "utf-8")
    assert (
        lexmill(f"train-text @tagged @replacements @stopwords @trained {TRAINING_ARGS}")
        == 0
    )
    assert lexmill("fuse @trained/model @fused --topics 1") == 0
    files_before = read_model_files()
    assert (
        lexmill("infer-raw @adverts @replacements @stopwords @fused @out @profiles")
        == 0
    )
    assert read_model_files() == files_before
    inferred = rows_of(spark.read.parquet(str(tmp_path / "out")))
    assert inferred == [(0, 0, "description", 2, 1, 2), (1, 0, "description", 0, 0, 0)]


def test_infer_raw_requires_model_with_vocabulary(lexmill, spark, tmp_path, capsys):
    counts_df = make_df(spark, [(0, 0, 1.0)], SCHEMAS["saved_model"])
    save_topic_model(TopicModel.from_counts(counts_df, 1), str(tmp_path / "model"))
    assert (
        lexmill("infer-raw @records @replacements @stopwords @model @out @profiles")
        == 1
    )
    assert "has no vocabulary" in capsys.readouterr().err


def test_encoded_corpus_passes_validation(lexmill, spark, tmp_path):
    assert lexmill("encode @tagged @replacements @stopwords @out") == 0
    assert read_text_lines(tmp_path / "out/vocabulary") == ["codeur\t1", "web\t2"]
    assert sorted(read_text_lines(tmp_path / "out/corpus")) == ["0\t0;1", "2\t1;1"]
    assert lexmill("validate @out/corpus @checked") == 0
    validated_df = spark.read.parquet(str(tmp_path / "checked/corpus"))
    assert rows_of(validated_df, "doc_id", "terms") == [(0, [0, 1]), (2, [1, 1])]


def test_trained_model_works_with_downstream_commands(lexmill, spark, tmp_path, capsys):
    assert lexmill(f"train @corpus @out {TRAINING_ARGS}") == 0
    model = load_topic_model(spark, str(tmp_path / "out/model"))
    assert (model.num_topics, model.num_terms, model.alpha, model.beta) == (
        2,
        4,
        0.01,
        0.01,
    )
    assignments_df = spark.read.parquet(str(tmp_path / "out/model/assignments"))
    assert rows_of(assignments_df.selectExpr("doc_id", "size(topics) n")) == [
        (7, 2),
        (7, 3),
    ]
    rejected_df = spark.read.parquet(str(tmp_path / "out/rejected"))
    assert rows_of(rejected_df) == [(1, "broken", "no_terms")]
    assert lexmill("retrain @corpus @out/model @again --sweeps 2 --burn-in 1") == 0
    assert lexmill("infer @corpus @again/model @inferred") == 0
    assert spark.read.parquet(str(tmp_path / "inferred/topics")).count() == 4
    assert lexmill("perplexity @corpus @out/model") == 0
    assert "uniform_perplexity" in capsys.readouterr().out


def test_resume_completes_interrupted_training(lexmill, spark, tmp_path, monkeypatch):
    training_args = "--topics 2 --sweeps 6 --burn-in 1"
    with monkeypatch.context() as patch:
        patch.setattr("lexmill.jobs.topics.save_topic_model", stop)
        assert lexmill(f"train @corpus @out {training_args} --resumable") == 1
    assert lexmill(f"resume @out {training_args} --seed 1") == 1
    assert lexmill(f"resume @out {training_args}") == 0
    assert load_topic_model(
        spark, str(tmp_path / "out/model")
    ).totals.sum() == pytest.approx(5)


def test_cluster_text_saves_model_with_vocabulary(lexmill, spark, tmp_path):
    assert (
        lexmill(f"cluster-text @tagged @replacements @stopwords @out {TRAINING_ARGS}")
        == 0
    )
    word_counts_df = WordTopics.load(spark, str(tmp_path / "out/model")).word_counts()
    assert dict(word_counts_df.groupBy("term").sum("n").collect()) == {
        "codeur": 1,
        "web": 3,
    }
    assert list((tmp_path / "out/clusters").glob("topic=*"))
    assert rows_of(spark.read.parquet(str(tmp_path / "out/clusters")), "label") == [
        ("a",),
        ("b",),
    ]


@pytest.mark.parametrize(
    "command, last_step, result",
    [
        (
            "embed-raw @records @out @profiles fr --iterations 1",
            "embed_rows",
            "embedding/labels",
        ),
        (
            f"train-raw @records @replacements @stopwords @out @profiles fr {TRAINING_ARGS}",
            "train_lda",
            "model/counts",
        ),
    ],
)
def test_pipelines_resume_from_first_incomplete_stage(
    lexmill, tmp_path, monkeypatch, command, last_step, result
):
    with monkeypatch.context() as patch:
        patch.setattr(chains, last_step, stop)
        assert lexmill(command) == 1
    for completed_step in ("clean_records", "tag_records", "content_tokens"):
        monkeypatch.setattr(chains, completed_step, stop)
    assert lexmill(command.replace(" fr ", " en ")) == 1
    assert not (tmp_path / "out" / result).exists()
    assert lexmill(command) == 0
    assert (tmp_path / "out" / result / "_SUCCESS").exists()


@pytest.mark.parametrize(
    "command, table, result",
    [
        ("merge-deliveries @in @out", "advert_records", "v00000001/sections"),
        ("extend-vocabulary @labeled @out", "labeled_lines", "v00000001/vocabulary"),
        ("stream-dedupe @in @out @state", "advert_records", ""),
        ("stream-daily-counts @in @out @state", "advert_records", "v00000001/days"),
        ("stream-separate @in @out @profiles @state", "labeled_lines", "fr"),
        (
            "stream-frequencies @in @out @state",
            "labeled_lines",
            "v00000001/frequencies",
        ),
        ("stream-infer @in @model @out @state", "id_lines", "topics"),
        ("stream-updates @in @model @out @state", "model_updates", "v00000002/cells"),
        (
            "stream-retrain @in @model @out @state --sweeps 6",
            "id_lines",
            "v00000001/model/counts",
        ),
    ],
)
def test_incremental_commands_process_available_input_and_exit(
    lexmill, spark, tmp_path, command, table, result
):
    make_df(spark, [STREAM_INPUT_ROWS[table]], SCHEMAS[table]).write.parquet(
        str(tmp_path / "in")
    )
    if "@model" in command:
        counts_df = make_df(spark, [(0, 0, 1.0), (1, 1, 1.0)], SCHEMAS["saved_model"])
        save_topic_model(TopicModel.from_counts(counts_df, 2), str(tmp_path / "model"))
    assert lexmill(command) == 0
    assert not spark.read.parquet(str(tmp_path / "out" / result)).isEmpty()


def test_streamed_records_are_cleaned(lexmill, spark, tmp_path):
    records_df = make_df(
        spark, [STREAM_INPUT_ROWS["advert_records"]], SCHEMAS["advert_records"]
    )
    records_df.write.parquet(str(tmp_path / "in"))
    assert lexmill("stream-clean @in @out @state --files-per-batch 1") == 0
    cleaned_df = spark.read.parquet(str(tmp_path / "out"))
    assert rows_of(cleaned_df) == [(1, "poste\tdescription", "description")]
