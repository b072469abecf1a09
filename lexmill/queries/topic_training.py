"""Queries for corpus validation and topic model training."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    arrays_zip,
    broadcast,
    coalesce,
    col,
    lit,
    posexplode,
    to_date,
    trunc,
)

from lexmill.jobs import chains
from lexmill.jobs import topics as jobs
from lexmill.jobs.preparation import get_distinct_sections
from lexmill.operators.topics import (
    evaluation,
    inspection,
    reports,
    sampling,
    states,
    sweeps,
    training,
)
from lexmill.operators.topics.counts import count_topics, merge_topic_counts
from lexmill.operators.topics.model import TopicModel
from lexmill.operators.topics.training import TrainingSettings
from lexmill.operators.words import WordLists
from lexmill.plans.concurrency import run_concurrently
from lexmill.plans.workspace import materialize, scratch_path
from lexmill.queries import inputs
from lexmill.queries.inputs import NUM_TOPICS
from lexmill.queries.shared_sql import FIELDS_SQL, ID_CORPUS_CTE
from lexmill.sources import layouts
from lexmill.sources.models import save_topic_model
from lexmill.sources.tables import load_table

CLUSTERING_SETTINGS = TrainingSettings(
    NUM_TOPICS, sweeps=40, burn_in=30, alpha=jobs.CLUSTERING_ALPHA
)


def validate_id_corpus(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Split the term ID corpus into valid and invalid lines and return each line's status."""
    output = output or scratch_path(spark, "validated")
    lines = load_table(spark, data_dir, "id_lines")
    validated = jobs.validate_id_corpus(lines, output)
    report = validated.selectExpr(
        "line_id", "status", "doc_id", "array_size(terms) AS n_tokens"
    )
    return inspection.with_doc_id_count(report)


LINE_STATUS_SQL = rf"""
    WITH {ID_CORPUS_CTE}
    SELECT line_id,
        CASE WHEN doc_id IS NOT NULL THEN 'ok'
            WHEN coalesce(rtrim(raw_text, chr(9)), '') = '' THEN 'empty'
            WHEN len({FIELDS_SQL}) = 1 THEN 'no_terms'
            WHEN NOT regexp_matches(raw_text, '^\d{{1,18}}\t') THEN 'bad_doc_id'
            ELSE 'bad_term' END AS status,
        doc_id, len(terms)::INT AS n_tokens,
        nullif(count(doc_id) OVER (PARTITION BY doc_id), 0) AS same_id
    FROM id_lines LEFT JOIN corpus USING (line_id)"""


def id_corpus_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count documents, tokens, document-term pairs and terms to size a model before training."""
    return inspection.corpus_size(
        layouts.validate_id_lines(load_table(spark, data_dir, "id_lines"))
    )


CORPUS_SIZE_SQL = f"""
    WITH {ID_CORPUS_CTE}
    SELECT count(*) AS documents, (SELECT count(*) FROM id_lines) - count(*) AS rejected,
        coalesce(sum(len(terms)), 0)::BIGINT AS tokens,
        coalesce(sum(list_unique(terms)), 0)::BIGINT AS cells,
        coalesce(max(len(terms)), 0)::INT AS longest,
        coalesce(max(list_max(terms)) + 1, 0) AS vocabulary_size,
        (SELECT count(DISTINCT term) FROM (SELECT unnest(terms) AS term FROM corpus))
        AS distinct_terms
    FROM corpus"""


def vocabulary_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the vocabulary size needed to cover every term ID in the corpus."""
    return inputs.load_id_corpus(spark, data_dir).agg(inspection.vocabulary_size())


VOCABULARY_SIZE_SQL = f"SELECT vocabulary_size FROM ({CORPUS_SIZE_SQL})"


def init_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each token in the corpus an initial topic uniformly at random."""
    return states.explode_assignments(_init_uniform_topics(spark, data_dir), "line_id")


def gibbs_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each token's topic after one Gibbs sweep from a uniform initialization."""
    initial_states = materialize(_init_uniform_topics(spark, data_dir))
    model = TopicModel.from_counts(
        materialize(count_topics(initial_states)), NUM_TOPICS
    )
    return states.explode_assignments(
        sweeps.gibbs_sweep(initial_states, model, "line_id"), "line_id"
    )


def advance_topic_sampling(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Advance the saved training state by one Gibbs sweep and write the new state."""
    output = output or scratch_path(spark, "states")
    previous = inputs.load_sampled_states(spark, data_dir).withColumn(
        "old_topics", col("topics")
    )
    updated = materialize(
        sweeps.gibbs_sweep(previous, inputs.load_state_model(spark, data_dir))
    )
    updated.drop("old_topics").write.parquet(output)
    tokens = updated.select(
        "doc_id", posexplode(arrays_zip("terms", "old_topics", "topics"))
    )
    column_names = ("doc_id", "pos", "term_no", "old_topic", "topic")
    return tokens.select("doc_id", "pos", "col.*").toDF(*column_names)


def train_lda(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train an LDA model without saving it and return the 20 most probable terms per topic."""
    trained = training.train_lda(
        inputs.load_id_corpus(spark, data_dir), CLUSTERING_SETTINGS, "line_id"
    )
    return reports.top_terms(trained.model)


def model_topics(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the topic job on text files of term IDs and return the saved model's counts."""
    output = output or scratch_path(spark, "topics")
    lines = inputs.lines_from_files(spark, data_dir, "id_lines", keep_nulls=True)
    return jobs.model_topics(lines, output, CLUSTERING_SETTINGS).model.counts


def train_topic_assignments(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train and save a model with the default 150 sweeps, and return the topic of every token."""
    output = output or scratch_path(spark, "topics")
    lines = load_table(spark, data_dir, "id_lines")
    trained = jobs.model_topics(lines, output, TrainingSettings(NUM_TOPICS))
    return states.explode_assignments(trained.states, "line_id")


def retrain_topics(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Warm-start training from the saved model so that topics keep their IDs and meaning."""
    output = output or scratch_path(spark, "topics")
    lines = load_table(spark, data_dir, "id_lines")
    settings = TrainingSettings(NUM_TOPICS, sweeps=10)
    initial = inputs.saved_model(spark, data_dir)
    return jobs.model_topics(lines, output, settings, initial=initial).model.counts


def resume_topic_training(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Check recovery: stop after sweep 12 of 15, resume, and compare with an uninterrupted run."""
    output = output or scratch_path(spark, "topics")
    documents = inputs.load_id_corpus(spark, data_dir)
    settings = TrainingSettings(NUM_TOPICS, sweeps=15, alpha=jobs.CLUSTERING_ALPHA)

    def stop_and_resume() -> tuple[training.TrainedTopics, int]:
        checkpoint_dir = f"{output}/progress"
        run = training.start_training(
            documents, settings, "line_id", progress=checkpoint_dir
        )
        run.advance(12).release()
        return jobs.resume_topics(spark, output, settings)

    (resumed, resumed_after), uninterrupted = run_concurrently(
        spark,
        stop_and_resume,
        lambda: training.train_lda(documents, settings, "line_id"),
    )
    expected = uninterrupted.model.counts.withColumnRenamed("n", "n_unbroken")
    comparison = merge_topic_counts(resumed.model.counts, expected)
    return comparison.withColumn("resumed_after", lit(resumed_after))


def model_topics_from_text(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the topic job on text files of tagged text, replacements and stop words."""
    output = output or scratch_path(spark, "topics")
    lines, replacements, stopwords = run_concurrently(
        spark,
        lambda: inputs.lines_from_files(
            spark, data_dir, "tagged_lines", keep_nulls=True
        ),
        lambda: inputs.lines_from_files(spark, data_dir, "replacement_lines"),
        lambda: inputs.lines_from_files(spark, data_dir, "stopword_lines"),
    )
    word_lists = WordLists(
        layouts.parse_replacements(replacements), layouts.parse_stopwords(stopwords)
    )
    topics = jobs.model_text_topics(lines, word_lists, output, CLUSTERING_SETTINGS)
    return topics.word_counts()


def model_raw_advert_topics(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train a topic model on the French adverts, starting from raw records."""
    output = output or scratch_path(spark, "topics")
    topics = chains.model_raw_advert_topics(
        inputs.adverts(spark, data_dir),
        inputs.profiles(spark, data_dir),
        inputs.load_word_lists(spark, data_dir),
        output,
        CLUSTERING_SETTINGS,
    )
    return topics.word_counts()


def infer_raw_advert_topics(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train on the tagged text, then use the stored model to infer topics for raw French adverts.

    Writes the model under ``<output>/training`` and the topic counts to ``<output>/adverts``.
    """
    output = output or scratch_path(spark, "topics")
    lines = load_table(spark, data_dir, "tagged_lines")
    word_lists = inputs.load_word_lists(spark, data_dir)
    jobs.model_text_topics(lines, word_lists, f"{output}/training", CLUSTERING_SETTINGS)
    records = inputs.adverts(spark, data_dir)
    profiles = inputs.profiles(spark, data_dir)
    return chains.infer_raw_advert_topics(
        records, profiles, word_lists, f"{output}/training/model", f"{output}/adverts"
    )


def cluster_text_by_topic(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train on the tagged text and write the sections partitioned by dominant topic."""
    output = output or scratch_path(spark, "clusters")
    lines = load_table(spark, data_dir, "tagged_lines")
    word_lists = inputs.load_word_lists(spark, data_dir)
    clusters = jobs.cluster_text(lines, word_lists, output, CLUSTERING_SETTINGS)
    return clusters.select("line_id", "label", "n_tokens", "topic", "theta")


def weekly_topic_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each learned topic's share of the tokens in French adverts, by week and section.

    Each record is counted once, in the week it was posted, falling back to the week it was
    exported. ``week`` is the Monday of that week, and ``top_terms`` labels the topic.
    """
    week = trunc(to_date(coalesce("posted_at", "exported_at")), "week").alias("week")
    records = inputs.adverts(spark, data_dir).select("record_id", week, "raw_text")
    sections = get_distinct_sections(records, inputs.load_detector(spark, data_dir))
    word_lists = inputs.load_word_lists(spark, data_dir)
    topics = jobs.train_on_words(sections, word_lists, CLUSTERING_SETTINGS, "record_id")
    states_with_week = topics.states.join(sections, "record_id")
    shares = reports.topic_shares(states_with_week, NUM_TOPICS, ["week", "label"])
    topic_summaries = broadcast(
        reports.summarize_topics(topics.model, topics.vocabulary)
    )
    trends = shares.join(topic_summaries, "topic", "left")
    return trends.select("week", "label", "topic", "top_terms", "tokens", "share")


def topic_training_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track perplexity and topic changes over 30 sweeps, to tune burn-in and the sweep count."""
    settings = TrainingSettings(NUM_TOPICS, sweeps=30)
    return evaluation.training_curve(
        inputs.load_id_corpus(spark, data_dir), settings, "line_id"
    )


def choose_topic_count(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compare models with 5, 10 and 20 topics on a 20% held-out set and save the best one."""
    output = output or scratch_path(spark, "model")
    candidates = [
        TrainingSettings(num_topics, sweeps=30, burn_in=25)
        for num_topics in (5, 10, 20)
    ]
    documents = inputs.load_id_corpus(spark, data_dir)
    is_held_out = col("line_id") % 5 == 0
    report, best_model = evaluation.compare_topic_counts(
        documents, is_held_out, candidates, "line_id"
    )
    save_topic_model(best_model, output)
    return report


def _init_uniform_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    return sampling.init_topics(
        inputs.load_id_corpus(spark, data_dir), NUM_TOPICS, "line_id"
    )
