"""Topic model training: run Gibbs sweeps and average the counts after burn-in."""

from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, size, spark_partition_id

from lexmill.operators.topics.counts import (
    validate_schedule,
    count_topics,
    merge_topic_counts,
)
from lexmill.operators.topics.inspection import vocabulary_size
from lexmill.operators.topics.model import DEFAULT_ALPHA, DEFAULT_BETA, TopicModel
from lexmill.operators.topics.sampling import (
    DEFAULT_SEED,
    init_topics,
    warm_start_topics,
)
from lexmill.operators.topics.sweeps import (
    BroadcastCounts,
    SweepParams,
    TableCounts,
    pack_states,
    packed_sweep,
    sweep_output_schema,
    sweep_with_stats,
    unpack_states,
)
from lexmill.plans.partitioning import round_up_to_cores
from lexmill.plans.term_vectors import Blocks, vectors_fit_broadcast
from lexmill.plans.workspace import materialize
from lexmill.sources.versions import VersionedFolder

# Tasks must be large enough to amortize startup cost, but small enough to cache and retry cheaply.
MIN_TOKENS_PER_TASK = 80_000
MAX_TOKENS_PER_TASK = 8_000_000
# Partition size or count may exceed its target by this factor before a shuffle is worthwhile.
MAX_SKEW_RATIO = 1.5
# Maximum number of sweeps Spark has to recompute after losing an executor.
SWEEPS_PER_CHECKPOINT = 10
SWEEPS_PER_SAVE = 5


@dataclass(frozen=True)
class TrainingSettings:
    """Settings that fully determine the result of a training run on a given corpus.

    ``num_terms`` defaults to the largest term ID plus one.
    """

    num_topics: int
    sweeps: int = 150
    burn_in: int = 5
    alpha: float = DEFAULT_ALPHA
    beta: float = DEFAULT_BETA
    seed: int = DEFAULT_SEED
    num_terms: int | None = None

    def __post_init__(self):
        validate_schedule(self.sweeps, self.burn_in)
        if self.num_topics < 1 or self.alpha <= 0 or self.beta <= 0:
            raise ValueError("the number of topics, alpha and beta must be positive")

    @classmethod
    def following(
        cls, model: TopicModel, sweeps: int, burn_in: int = 5
    ) -> "TrainingSettings":
        """Create settings that reuse an existing model's number of topics and priors."""
        return cls(model.num_topics, sweeps, burn_in, model.alpha, model.beta)


@dataclass(frozen=True)
class TrainedTopics:
    """The averaged ``model``, and the documents with their ``topics`` after the last sweep."""

    model: TopicModel
    states: DataFrame


class Training:
    """An in-progress training run.

    If a ``progress`` directory is given, state is saved there every five sweeps. :meth:`resume`
    continues from the saved state and produces the same model as an uninterrupted run.
    """

    def __init__(
        self,
        states: DataFrame,
        settings: TrainingSettings,
        key: str = "doc_id",
        progress: str | None = None,
        num_terms: int | None = None,
    ):
        """Initialize from documents with a unique numeric key, ``terms`` and initial ``topics``.

        ``num_terms`` is the vocabulary size inherited from a previous model or run.
        """
        spark = states.sparkSession
        states = materialize(states)
        token_count = F.sum(size("terms")).alias("tokens")
        partition_stats = (
            states.groupBy(spark_partition_id())
            .agg(token_count, vocabulary_size())
            .collect()
        )
        partition_sizes = [row.tokens or 0 for row in partition_stats]
        min_vocab_size = max(
            (row.vocabulary_size for row in partition_stats), default=0
        )
        self.settings, self.key = settings, key
        self.tokens = sum(partition_sizes)
        self.num_terms = settings.num_terms or num_terms or min_vocab_size
        if min_vocab_size > self.num_terms:
            raise ValueError(
                f"term {min_vocab_size - 1} lies beyond the {self.num_terms} terms set"
            )
        self.sweeps_done = 0
        self._documents = _rebalance_partitions(states, key, partition_sizes)
        self._blocks = None
        self._counts = self._shared_counts(min_vocab_size)
        self._progress = VersionedFolder(spark, progress) if progress else None
        self._saved_sum = None
        self._cached = None

    @classmethod
    def resume(
        cls, spark: SparkSession, progress: str, settings: TrainingSettings
    ) -> "Training":
        """Resume from the latest complete save. ``settings`` must match the saved settings."""
        state_store = VersionedFolder(spark, progress)
        metadata = state_store.require_current().facts
        if metadata["settings"] != asdict(settings):
            raise ValueError(
                f"{progress} was saved with other settings: {metadata['settings']}"
            )
        training = cls(
            state_store.read("states"),
            settings,
            metadata["key"],
            progress,
            metadata["num_terms"],
        )
        training.sweeps_done = metadata["sweeps_done"]
        training._saved_sum = state_store.read("summed_counts")
        return training

    @property
    def states(self) -> DataFrame:
        """The documents with their current ``topics``."""
        if self._blocks is None:
            return self._documents
        return unpack_states(self._blocks, sweep_output_schema(self._documents))

    def sweep(self, *, score: bool = False) -> Row | None:
        """Resample every token's topic once.

        If ``score`` is set, return the ``changed`` token count and pre-sweep ``log_likelihood``.
        """
        settings = self.settings
        sweep_number = self.sweeps_done + 1
        if sweep_number > settings.sweeps:
            raise ValueError(f"all {settings.sweeps} sweeps are done")
        totals = self._counts.totals + self.num_terms * settings.beta
        params = SweepParams(
            totals, settings.alpha, settings.beta, settings.seed, sweep_number, score
        )
        vectors = self._counts.vectors()
        use_join = isinstance(self._counts, TableCounts)
        if use_join:
            sweep_df = sweep_with_stats(self._documents, self.key, vectors, params)
        else:
            blocks = (
                pack_states(self._documents, vectors)
                if self._blocks is None
                else self._blocks
            )
            sweep_df = packed_sweep(blocks, self.key, vectors, params)
        # Join-based sweeps shuffle, so recovering one lost partition could recompute all of them.
        should_checkpoint = (
            use_join
            or sweep_number % SWEEPS_PER_CHECKPOINT == 0
            or sweep_number == settings.sweeps
        )
        sweep_df = materialize(sweep_df) if should_checkpoint else sweep_df.persist()
        self._counts.recount(sweep_df)
        if use_join:
            self._documents = sweep_df.drop("tally")
        else:
            self._blocks = sweep_df.filter("documents IS NOT NULL").drop("tally")
            vectors.release()
        self.release()
        self._cached = None if should_checkpoint else sweep_df
        self.sweeps_done = sweep_number
        if sweep_number > settings.burn_in:
            self._counts.accumulate()
        if self._progress and sweep_number % SWEEPS_PER_SAVE == 0:
            self._save()
        if not score:
            return None
        metrics = ("changed", "log_likelihood")
        return sweep_df.selectExpr(
            *(f"coalesce(sum(tally.{name}), 0) AS {name}" for name in metrics)
        ).first()

    def advance(self, target_sweep: int) -> "Training":
        """Run sweeps up to and including ``target_sweep``."""
        while self.sweeps_done < target_sweep:
            self.sweep()
        return self

    def finish(self) -> TrainedTopics:
        """Run the remaining sweeps and return the averaged model and final states."""
        settings = self.settings
        self.advance(settings.sweeps)
        mean_counts_df = self._summed().withColumn(
            "n", col("n") / (settings.sweeps - settings.burn_in)
        )
        model = TopicModel.from_counts(
            mean_counts_df,
            settings.num_topics,
            self.num_terms,
            settings.alpha,
            settings.beta,
        )
        return TrainedTopics(model, self.states)

    def release(self) -> None:
        """Unpersist the cached state. Call this when abandoning an unfinished run."""
        if self._cached is not None:
            self._cached.unpersist()

    def _shared_counts(self, min_vocab_size: int) -> BroadcastCounts | TableCounts:
        spark = self.states.sparkSession
        num_topics = self.settings.num_topics
        counts = count_topics(self.states)
        if not vectors_fit_broadcast(spark, min_vocab_size, num_topics):
            counts = materialize(counts)
            if not vectors_fit_broadcast(
                spark, counts.select("term_no").distinct().count(), num_topics
            ):
                return TableCounts(
                    counts, num_topics, Blocks.of(self.states, self.key, num_topics)
                )
        return BroadcastCounts(counts, num_topics, self.tokens)

    def _summed(self) -> DataFrame:
        summed_df = self._counts.summed()
        return (
            summed_df
            if self._saved_sum is None
            else merge_topic_counts(self._saved_sum, summed_df)
        )

    def _save(self) -> None:
        metadata = {
            "settings": asdict(self.settings),
            "key": self.key,
            "num_terms": self.num_terms,
            "sweeps_done": self.sweeps_done,
        }
        self._progress.add_tables(
            {"states": self.states, "summed_counts": self._summed()}, metadata
        )


def start_training(
    corpus: DataFrame,
    settings: TrainingSettings,
    key: str = "doc_id",
    *,
    initial: TopicModel | None = None,
    progress: str | None = None,
) -> Training:
    """Start a run with uniformly random topics, or warm-start from a non-empty ``initial`` model.

    The initial model is only used for initialization. Tokens outside its vocabulary are dropped,
    unless ``settings`` specifies a larger vocabulary.
    """
    corpus = corpus.filter(col("terms").isNotNull())
    if initial is None or not initial.totals.any():
        states = init_topics(corpus, settings.num_topics, key, settings.seed)
        return Training(states, settings, key, progress)
    if initial.num_topics != settings.num_topics:
        raise ValueError(f"the initial model has {initial.num_topics} topics")
    initial = replace(initial, num_terms=settings.num_terms or initial.num_terms)
    states = warm_start_topics(corpus, initial, key, settings.seed).drop("positions")
    return Training(states, settings, key, progress, initial.num_terms)


def train_lda(
    corpus: DataFrame,
    settings: TrainingSettings,
    key: str = "doc_id",
    *,
    initial: TopicModel | None = None,
    progress: str | None = None,
) -> TrainedTopics:
    """Train a topic model on documents with a unique numeric key and ``terms``."""
    return start_training(
        corpus, settings, key, initial=initial, progress=progress
    ).finish()


def _rebalance_partitions(
    states: DataFrame, key: str, partition_sizes: Sequence[int]
) -> DataFrame:
    """Repartition documents if any partition has too many tokens or there are too many partitions.

    Partitions that require an extra wave of tasks would leave cores idle in every sweep.
    """
    spark = states.sparkSession
    num_tasks = _task_count(spark, sum(partition_sizes))
    is_balanced = max(partition_sizes, default=0) <= max(
        MAX_SKEW_RATIO * sum(partition_sizes) / num_tasks, MIN_TOKENS_PER_TASK
    )
    if is_balanced and len(partition_sizes) <= min(
        MAX_SKEW_RATIO * num_tasks, round_up_to_cores(spark, num_tasks)
    ):
        return states
    return materialize(states.repartition(num_tasks, key))


def _task_count(spark: SparkSession, num_tokens: int) -> int:
    target_tasks = round_up_to_cores(spark, num_tokens / MAX_TOKENS_PER_TASK)
    return max(2, min(target_tasks, num_tokens // MIN_TOKENS_PER_TASK))
