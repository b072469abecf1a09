"""End-to-end pipelines from raw adverts to embeddings or topics. Training runs are resumable."""

from collections.abc import Callable
from dataclasses import asdict
from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import monotonically_increasing_id, posexplode

from lexmill.jobs.embedding import Embedding, embed_rows
from lexmill.jobs.preparation import get_distinct_sections, tag_records
from lexmill.jobs.topics import WordTopics
from lexmill.operators.cleaning import clean_records
from lexmill.operators.factorization import DEFAULT_FACTOR_SETTINGS, FactorSettings
from lexmill.operators.language import (
    DEFAULT_LANGUAGE,
    LanguageDetector,
    filter_language,
)
from lexmill.operators.matrix import index_rows
from lexmill.operators.topics.counts import validate_schedule
from lexmill.operators.topics.sampling import infer_topics
from lexmill.operators.topics.training import TrainingSettings, train_lda
from lexmill.operators.vocabulary import DEFAULT_BAND, FrequencyBand
from lexmill.operators.words import (
    WordLists,
    content_tokens,
    encode_corpus,
    encode_new_text,
    word_vocabulary,
)
from lexmill.plans.workspace import materialize_and_clean_shuffle
from lexmill.sources import files
from lexmill.sources.models import load_topic_model, load_vocabulary


class StageStore:
    """Persisted stage outputs for one run. A stage's directory exists only once it completes.

    A resumed run must use the same input. Mismatched settings raise ``ValueError``.
    """

    def __init__(self, spark: SparkSession, output: str, settings: dict):
        self.spark, self.output = spark, output
        settings_path = f"{output}/settings.json"
        if not files.exists(spark, settings_path):
            files.write_json(spark, settings_path, settings)
        elif (saved_settings := files.read_json(spark, settings_path)) != settings:
            raise ValueError(
                f"{output} was started with other settings: {saved_settings}"
            )

    def folder(self, name: str, write_fn: Callable[[str], object]) -> str:
        """Return a stage's output path, calling ``write_fn`` unless the stage is complete."""
        path = f"{self.output}/{name}"
        files.write_if_absent(self.spark, path, write_fn)
        return path

    def table(self, name: str, build_fn: Callable[[], DataFrame]) -> DataFrame:
        """Read a stage's Parquet table, building it first if needed.

        Stage outputs are retained after the run, so they use zstd compression to save space.
        """
        path = self.folder(
            name, lambda path: build_fn().write.parquet(path, compression="zstd")
        )
        return self.spark.read.parquet(path)


def embed_raw_adverts(
    records: DataFrame,
    profiles: DataFrame,
    output: str,
    settings: FactorSettings = DEFAULT_FACTOR_SETTINGS,
    band: FrequencyBand = DEFAULT_BAND,
    language: str = DEFAULT_LANGUAGE,
    *,
    gzip_matrix: bool = True,
) -> Embedding:
    """Clean raw adverts, filter by language and compute embeddings.

    The stages are ``cleaned``, ``sections`` and ``embedding``.
    """
    spark = records.sparkSession
    stages = StageStore(
        spark, output, {"language": language, **asdict(settings), **asdict(band)}
    )
    sections = _prepare_sections(stages, records, profiles, language)
    embed = partial(
        embed_rows, sections, settings=settings, band=band, gzip_matrix=gzip_matrix
    )
    return Embedding.load(spark, stages.folder("embedding", embed))


def model_raw_advert_topics(
    records: DataFrame,
    profiles: DataFrame,
    word_lists: WordLists,
    output: str,
    settings: TrainingSettings,
    language: str = DEFAULT_LANGUAGE,
) -> WordTopics:
    """Clean raw adverts, filter by language, encode the words and train an LDA model.

    The stages are ``cleaned``, ``sections``, ``vocabulary``, ``corpus`` and ``model``.
    """
    spark, key_col = records.sparkSession, "row_id"
    stages = StageStore(spark, output, {"language": language, **asdict(settings)})
    sections = _prepare_sections(stages, records, profiles, language)
    get_tokens = cache(lambda: content_tokens(sections, word_lists, key_col))
    vocabulary = stages.table(
        "vocabulary", lambda: word_vocabulary(get_tokens(), key_col)
    )
    corpus = stages.table(
        "corpus", lambda: encode_corpus(get_tokens(), vocabulary, key_col)
    )

    def train_and_save(path: str) -> None:
        result = train_lda(corpus, settings, key_col)
        WordTopics(result.model, vocabulary, result.states).save(path)

    return WordTopics.load(spark, stages.folder("model", train_and_save))


def infer_raw_advert_topics(
    records: DataFrame,
    profiles: DataFrame,
    word_lists: WordLists,
    model_path: str,
    output: str,
    language: str = DEFAULT_LANGUAGE,
    iterations: int = 10,
    burn_in: int = 5,
) -> DataFrame:
    """Infer topics for new adverts in one language, without modifying the saved model.

    Writes a Parquet table to ``output`` and returns it. For each ``record_id`` and ``topic``, it
    contains the section's ``label``, its ``n_known`` and ``n_unknown`` word counts, and the
    ``mean_count`` of known words assigned to the topic. Duplicate records are counted once.
    ``word_lists`` should match the lists used to train the model.
    """
    spark, key_col = records.sparkSession, "record_id"
    validate_schedule(iterations, burn_in)
    files.require_path_absent(spark, output)
    model = load_topic_model(spark, model_path)
    vocabulary = load_vocabulary(spark, model_path)
    if vocabulary is None:
        raise ValueError(
            f"{model_path} has no vocabulary, as it was not trained on text"
        )
    detector = LanguageDetector.from_profiles(profiles)
    sections = get_distinct_sections(
        records.select(key_col, "raw_text"), detector, language
    )
    corpus = encode_new_text(sections, word_lists, vocabulary, model.num_terms, key_col)
    inferred = infer_topics(
        corpus, model, key_col, iterations, burn_in, carried=["label"]
    )
    by_topic = inferred.select(
        "*", posexplode("mean_counts").alias("topic", "mean_count")
    )
    counts = by_topic.select(
        key_col, "topic", "label", "n_known", "n_unknown", "mean_count"
    )
    counts.write.parquet(output)
    return spark.read.schema(counts.schema).parquet(output)


def _prepare_sections(
    stages: StageStore, records: DataFrame, profiles: DataFrame, language: str
) -> DataFrame:
    """Return the cleaned sections in ``language``, with a ``row_id`` ordered by ``record_id``."""
    raw = records.select("record_id", "raw_text")
    # Persisting the id with the stage keeps it stable across reads without copying the text again.
    id_expr = monotonically_increasing_id()
    cleaned = stages.table(
        "cleaned", lambda: clean_records(raw).withColumn("section_id", id_expr)
    )

    def build_sections() -> DataFrame:
        tagged = tag_records(cleaned, LanguageDetector.from_profiles(profiles))
        filtered = materialize_and_clean_shuffle(
            filter_language(tagged, language).drop("line", "tag")
        )
        return index_rows(filtered, "record_id", "section_id").drop("section_id")

    return stages.table("sections", build_sections)
