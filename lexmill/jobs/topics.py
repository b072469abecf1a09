"""Jobs that train and apply topic models.

A training job writes the model to ``<output>/model``, along with each document's final topic
assignments in ``assignments``. Malformed input lines are quarantined in ``<output>/rejected``.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from lexmill.operators.topics import sampling
from lexmill.operators.topics.fusion import MergedTopics, merge_similar_topics
from lexmill.operators.topics.model import TopicModel, TopicVectors
from lexmill.operators.topics.reports import decode_terms
from lexmill.operators.topics.states import dominant_topics
from lexmill.operators.topics.training import (
    TrainedTopics,
    Training,
    TrainingSettings,
    train_lda,
)
from lexmill.operators.words import (
    WordLists,
    content_tokens,
    encode_corpus,
    word_vocabulary,
)
from lexmill.plans.concurrency import run_concurrently
from lexmill.plans.workspace import materialize
from lexmill.sources import layouts
from lexmill.sources.exports import quarantine_rows, write_id_corpus, write_vocabulary
from lexmill.sources.files import require_path_absent
from lexmill.sources.models import load_topic_model, save_topic_model

# The topic jobs expect few topics per document, so their prior is lower than the library default.
CLUSTERING_ALPHA = 0.01


@dataclass(frozen=True)
class WordTopics:
    """A topic ``model`` with its ``vocabulary`` and the final per-document sampler ``states``."""

    model: TopicModel
    vocabulary: DataFrame
    states: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "WordTopics":
        """Load a model that was trained on text."""
        table_names = ("vocabulary", "assignments")
        tables = (spark.read.parquet(f"{path}/{name}") for name in table_names)
        return cls(load_topic_model(spark, path), *tables)

    def save(self, path: str) -> None:
        """Save the model, vocabulary and topic assignments to a new directory."""
        save_topic_model(
            self.model, path, vocabulary=self.vocabulary, assignments=self.states
        )

    def word_counts(self) -> DataFrame:
        """Return the model's topic-term counts as ``topic``, ``term`` and ``n``."""
        return decode_terms(self.model, self.vocabulary)


def model_topics(
    lines: DataFrame,
    output: str,
    settings: TrainingSettings,
    *,
    initial: TopicModel | None = None,
    resumable: bool = False,
) -> TrainedTopics:
    """Train on ``doc_id TAB n;n;...`` lines, from scratch or from an ``initial`` model.

    A ``resumable`` run writes checkpoints so that :func:`resume_topics` can finish it.
    """
    require_path_absent(lines.sparkSession, output)
    quarantine_rows(layouts.get_malformed_id_lines(lines), f"{output}/rejected")
    corpus = layouts.parse_id_corpus(lines)
    checkpoint_dir = f"{output}/progress" if resumable else None
    trained = train_lda(
        corpus, settings, "line_id", initial=initial, progress=checkpoint_dir
    )
    save_topic_model(trained.model, f"{output}/model", assignments=trained.states)
    return trained


def resume_topics(
    spark: SparkSession, output: str, settings: TrainingSettings
) -> tuple[TrainedTopics, int]:
    """Finish an interrupted run using only its checkpoint.

    Returns the training result and the number of sweeps completed before resuming.
    """
    require_path_absent(spark, f"{output}/model")
    training = Training.resume(spark, f"{output}/progress", settings)
    completed_sweeps = training.sweeps_done
    trained = training.finish()
    save_topic_model(trained.model, f"{output}/model", assignments=trained.states)
    return trained, completed_sweeps


def model_text_topics(
    lines: DataFrame, word_lists: WordLists, output: str, settings: TrainingSettings
) -> WordTopics:
    """Train on the words of ``lang TAB text TAB label`` lines and save the model and vocabulary."""
    require_path_absent(lines.sparkSession, output)
    quarantine_rows(layouts.get_malformed_tagged_lines(lines), f"{output}/rejected")
    topics = train_on_words(
        layouts.parse_tagged_text(lines), word_lists, settings, "line_id"
    )
    topics.save(f"{output}/model")
    return topics


def cluster_text(
    lines: DataFrame, word_lists: WordLists, output: str, settings: TrainingSettings
) -> DataFrame:
    """Train with :func:`model_text_topics`, then write the documents to ``<output>/clusters``,
    partitioned by dominant topic. Return the clustered documents."""
    topics = model_text_topics(lines, word_lists, output, settings)
    doc_topics = dominant_topics(topics.states, settings.num_topics, settings.alpha)
    documents = layouts.parse_tagged_text(lines).join(doc_topics, "line_id")
    return write_by_topic(documents, f"{output}/clusters")


def write_by_topic(documents: DataFrame, path: str) -> DataFrame:
    """Write documents to a new Parquet dataset partitioned by ``topic``, and read them back."""
    documents.write.partitionBy("topic").parquet(path)
    stored = documents.sparkSession.read.schema(documents.schema).parquet(path)
    return stored.select(*documents.columns)


def train_on_words(
    documents: DataFrame, word_lists: WordLists, settings: TrainingSettings, key: str
) -> WordTopics:
    """Filter the words in the ``text`` column, encode them as term IDs, and train an LDA model."""
    tokens = content_tokens(documents, word_lists, key)
    vocabulary = word_vocabulary(tokens, key)
    trained = train_lda(encode_corpus(tokens, vocabulary, key), settings, key)
    return WordTopics(trained.model, vocabulary, trained.states)


def encode_id_corpus(lines: DataFrame, word_lists: WordLists, output: str) -> DataFrame:
    """Encode tagged lines as term IDs for :func:`model_topics`.

    Writes ``<output>/corpus`` and ``<output>/vocabulary``. Returns the corpus, with ``line_id``
    renamed to ``doc_id``.
    """
    spark = lines.sparkSession
    require_path_absent(spark, output)
    tokens = content_tokens(layouts.parse_tagged_text(lines), word_lists)
    vocabulary = word_vocabulary(tokens)
    corpus = materialize(
        encode_corpus(tokens, vocabulary).withColumnRenamed("line_id", "doc_id")
    )
    run_concurrently(
        spark,
        lambda: write_id_corpus(corpus, f"{output}/corpus"),
        lambda: write_vocabulary(vocabulary, f"{output}/vocabulary"),
    )
    return corpus


def validate_id_corpus(lines: DataFrame, output: str) -> DataFrame:
    """Write parsed lines to ``<output>/corpus`` and malformed lines to ``<output>/rejected``.

    Returns every line with its ``status``. Valid lines also have ``doc_id`` and ``terms``.
    """
    spark = lines.sparkSession
    require_path_absent(spark, output)
    valid = layouts.parse_id_corpus(lines)
    malformed = layouts.get_malformed_id_lines(lines)
    run_concurrently(
        spark,
        lambda: valid.write.parquet(f"{output}/corpus"),
        lambda: quarantine_rows(malformed, f"{output}/rejected"),
    )
    return layouts.validate_id_lines(lines)


def infer_topics(
    lines: DataFrame,
    model: TopicModel,
    output: str,
    iterations: int = 10,
    burn_in: int = 5,
) -> DataFrame:
    """Write the mean topic counts of each valid line to ``<output>/topics`` and return them."""
    spark = lines.sparkSession
    require_path_absent(spark, output)
    corpus = layouts.parse_id_corpus(lines)
    inferred = sampling.infer_topics(corpus, model, "line_id", iterations, burn_in)
    counts = sampling.explode_inferred(inferred, "line_id")
    run_concurrently(
        spark,
        lambda: counts.write.parquet(f"{output}/topics"),
        lambda: quarantine_rows(
            layouts.get_malformed_id_lines(lines), f"{output}/rejected"
        ),
    )
    return spark.read.schema(counts.schema).parquet(f"{output}/topics")


def merge_model_topics(
    model: TopicModel, num_topics: int, output: str, vocabulary: DataFrame | None = None
) -> MergedTopics:
    """Merge the most similar topics until ``num_topics`` remain, and save the model to ``output``.

    The priors and ``vocabulary`` are preserved. A ``renumbering`` table saved with the model maps
    old topic IDs to new ones.
    """
    require_path_absent(model.counts.sparkSession, output)
    merged = merge_similar_topics(
        TopicVectors.of(model), num_topics, model.alpha, model.beta
    )
    extra_tables = {} if vocabulary is None else {"vocabulary": vocabulary}
    save_topic_model(
        merged.model, output, renumbering=merged.renumbering(), **extra_tables
    )
    return merged
