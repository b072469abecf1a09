"""Queries that build, merge, update, export and summarize topic models."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    collect_list,
    flatten,
    size,
    sort_array,
    sqrt,
)

from lexmill.functions.vectors import dot
from lexmill.jobs import topics as jobs
from lexmill.jobs.model_store import ModelStore, split_update_batches
from lexmill.operators.topics import counts, model, reports
from lexmill.operators.topics.model import TopicModel
from lexmill.operators.topics.states import count_documents_by_status
from lexmill.plans.workspace import materialize, scratch_path
from lexmill.queries import inputs
from lexmill.queries.inputs import NUM_TOPICS
from lexmill.queries.shared_sql import (
    ID_CORPUS_CTE,
    SAVED_PHI_CTE,
    TOPIC_STATES_CTE,
    UPDATED_MODEL_CTE,
)
from lexmill.sources.models import (
    load_topic_model,
    save_topic_model,
    save_topic_vectors,
)
from lexmill.sources.tables import load_table

log = logging.getLogger(__name__)


def count_topics(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Rebuild and save a model from the saved assignments, logging the number of skipped rows."""
    output = output or scratch_path(spark, "model")
    stats = count_documents_by_status(
        load_table(spark, data_dir, "topic_states"), NUM_TOPICS
    ).first()
    log.warning(
        "left out %d unsampled and %d damaged rows", stats.unsampled, stats.damaged
    )
    rebuilt = inputs.load_state_model(spark, data_dir)
    save_topic_model(rebuilt, output)
    return rebuilt.counts.withColumn("topic_total", rebuilt.topic_total().cast("long"))


TOPIC_COUNTS_SQL = f"""
    WITH {TOPIC_STATES_CTE} SELECT *, (sum(n) OVER (PARTITION BY topic))::BIGINT AS topic_total FROM counts"""


def merge_topic_counts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Add the saved assignments' counts to the saved model and save the result as a new model."""
    output = output or scratch_path(spark, "model")
    saved = load_table(spark, data_dir, "saved_model").withColumnRenamed("n", "n_saved")
    added = counts.count_topics(inputs.load_sampled_states(spark, data_dir))
    combined = materialize(
        counts.merge_topic_counts(saved, added.withColumnRenamed("n", "n_added"))
    )
    merged = TopicModel.from_counts(
        combined.selectExpr("*", "n_saved + n_added AS n"), NUM_TOPICS
    )
    save_topic_model(merged, output)
    return merged.counts.withColumn("topic_total", merged.topic_total())


MERGED_COUNTS_SQL = f"""
    WITH {TOPIC_STATES_CTE}
    SELECT *, sum(n) OVER (PARTITION BY topic) AS topic_total FROM (
        SELECT topic, term_no, coalesce(saved_model.n, 0) AS n_saved,
            coalesce(counts.n, 0) AS n_added, n_saved + n_added AS n
        FROM saved_model FULL JOIN counts USING (topic, term_no))"""


def apply_model_updates(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Apply the change log to a stored copy of the saved model, in three batches."""
    output = output or scratch_path(spark, "model")
    store = ModelStore(spark, output)
    store.initialize(load_table(spark, data_dir, "saved_model"))
    for batch in split_update_batches(load_table(spark, data_dir, "model_updates"), 3):
        store.apply(batch)
    return counts.with_topic_totals(store.counts())


UPDATED_COUNTS_SQL = f"""
    WITH {UPDATED_MODEL_CTE}
    SELECT *, sum(n) OVER (PARTITION BY topic) AS topic_total FROM updated WHERE n != 0"""


def average_topic_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average the saved model's counts over sweeps 6 to 10 of its change log."""
    initial_counts = load_table(spark, data_dir, "saved_model")
    updates = load_table(spark, data_dir, "model_updates")
    return counts.average_topic_counts(initial_counts, updates, sweeps=10, burn_in=5)


AVERAGED_COUNTS_SQL = f"""
    WITH {UPDATED_MODEL_CTE},
    by_sweep AS (
        SELECT *, unnest(range(6, 11)) AS after FROM (
            SELECT topic, term_no, n, 0 AS sweep FROM saved_model
            UNION ALL SELECT topic, term_no, inc, sweep FROM updates))
    SELECT topic, term_no, sum(n) / 5 AS n FROM by_sweep WHERE sweep <= after
    GROUP BY ALL HAVING sum(n) != 0"""


def topic_term_probs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the smoothed probability of each term in each topic of the saved model."""
    return model.topic_term_probs(inputs.saved_model(spark, data_dir))


TERM_PROBABILITIES_SQL = f"WITH {SAVED_PHI_CTE} SELECT * FROM saved_phi"


def export_topic_vectors(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the saved model as one sparse vector per topic, then reload and summarize it."""
    output = output or scratch_path(spark, "model")
    save_topic_vectors(inputs.saved_model(spark, data_dir), output)
    indices = sort_array(flatten(collect_list("indices")))
    return (
        model.topic_vectors(load_topic_model(spark, output))
        .groupBy("topic", "size", "total")
        .agg(
            size(indices).alias("n_terms"),
            array_join(indices.cast("array<string>"), ";").alias("indices"),
            sqrt(F.sum(dot("values", "values"))).alias("norm"),
        )
    )


SAVED_VECTORS_SQL = """
    SELECT topic, (SELECT coalesce(max(term_no) + 1, 0) FROM saved_model) AS size,
        coalesce(sum(n), 0) AS total, count(n)::INT AS n_terms,
        coalesce(string_agg(term_no, ';' ORDER BY term_no), '') AS indices,
        sqrt(coalesce(sum(n * n), 0)) AS norm
    FROM (SELECT unnest(range(10))::INT AS topic) LEFT JOIN saved_model USING (topic)
    GROUP BY topic"""


def topic_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the counts of the saved training state through topic vectors."""
    return model.counts_from_vectors(
        model.topic_vectors(inputs.load_state_model(spark, data_dir))
    )


STATE_VECTORS_SQL = (
    f"WITH {TOPIC_STATES_CTE} SELECT topic, term_no, n::DOUBLE AS n FROM counts"
)


def fuse_similar_topics(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge the saved training state's topics down to eight and save the model for inference.

    In each row, ``members`` lists the original topics merged into that topic, separated by ``;``.
    """
    output = output or scratch_path(spark, "model")
    merged = jobs.merge_model_topics(
        inputs.load_state_model(spark, data_dir), 8, output
    )
    return merged.cells().selectExpr(
        "topic",
        "term_no",
        "bigint(n) AS n",
        "bigint(topic_total) AS topic_total",
        "array_join(cast(members AS array<string>), ';') AS members",
    )


def _build_topic_merge_sql(source: str, target: str) -> str:
    """Build CTEs that merge the two most similar groups in a ``topic``-to-``leader`` mapping."""
    return f"""
    {target}_cells AS (
        SELECT leader, term_no, sum(n)::DOUBLE AS n
        FROM {source} LEFT JOIN counts USING (topic) GROUP BY ALL),
    {target}_units AS (
        SELECT leader, term_no, n / sqrt(sum(n * n) OVER (PARTITION BY leader)) AS x
        FROM {target}_cells),
    {target}_pair AS (
        SELECT a.leader AS low, other.leader AS high
        FROM {target}_units AS a
        JOIN (SELECT DISTINCT leader FROM {source}) AS other ON a.leader < other.leader
        LEFT JOIN {target}_units AS b ON b.leader = other.leader AND b.term_no = a.term_no
        GROUP BY low, high ORDER BY round(coalesce(sum(a.x * b.x), 0), 9) DESC, low, high LIMIT 1),
    {target} AS (
        SELECT topic, coalesce(low, leader) AS leader
        FROM {source} LEFT JOIN {target}_pair ON leader = high)"""


MERGED_TOPIC_COUNTS_SQL = f"""
    WITH {TOPIC_STATES_CTE},
    ten AS (SELECT range::INT AS topic, topic AS leader FROM range(10)),
    {_build_topic_merge_sql("ten", "nine")}, {_build_topic_merge_sql("nine", "eight")},
    groups AS (
        SELECT (row_number() OVER (ORDER BY leader) - 1)::INT AS number, leader,
            string_agg(topic, ';' ORDER BY topic) AS members
        FROM eight GROUP BY leader)
    SELECT number AS topic, term_no, sum(n)::BIGINT AS n,
        (sum(sum(n)) OVER (PARTITION BY number))::BIGINT AS topic_total, members
    FROM counts JOIN eight USING (topic) JOIN groups USING (leader)
    GROUP BY number, term_no, members"""


def top_terms_per_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most probable terms for each topic of the saved training state."""
    return reports.top_terms(inputs.load_state_model(spark, data_dir))


TOP_TERMS_SQL = f"""
    WITH {TOPIC_STATES_CTE}
    SELECT topic, (row_number() OVER (PARTITION BY topic ORDER BY n DESC, term_no))::INT AS place,
        term_no, n,
        (n + 0.01) / (sum(n) OVER (PARTITION BY topic) + 0.01 * (max(term_no) OVER () + 1)) AS phi,
        n / sum(n) OVER (PARTITION BY term_no) AS term_share
    FROM counts QUALIFY place <= 20"""


def topic_coherence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each saved topic's coherence from top-term co-occurrence in the current corpus."""
    saved = inputs.saved_model(spark, data_dir)
    documents = inputs.load_id_corpus(spark, data_dir)
    return reports.topic_coherence(saved, documents, "line_id")


COHERENCE_SQL = f"""
    WITH {ID_CORPUS_CTE},
    leaders AS (
        SELECT *, row_number() OVER (PARTITION BY topic ORDER BY n DESC, term_no) AS place
        FROM saved_model QUALIFY place <= 10),
    holders AS (SELECT terms, unnest(list_distinct(terms)) AS term_no FROM corpus),
    scored AS (
        SELECT a.topic,
            ln((count(*) FILTER (list_contains(terms, b.term_no)) + 1) / count(*)) AS score
        FROM leaders AS a JOIN holders USING (term_no)
        JOIN leaders AS b ON a.topic = b.topic AND a.place < b.place
        GROUP BY a.topic, a.place, b.place)
    SELECT topic, count(score)::INT AS pairs, coalesce(sum(score), 0) AS coherence
    FROM (SELECT DISTINCT topic FROM saved_model) LEFT JOIN scored USING (topic) GROUP BY topic"""


def topic_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise Hellinger distances between saved-model and training-state topics."""
    old = inputs.saved_model(spark, data_dir)
    new = inputs.load_state_model(spark, data_dir)
    return reports.topic_drift(old, new)


TOPIC_DISTANCES_SQL = f"""
    WITH {TOPIC_STATES_CTE},
    both_models AS (SELECT 'old' AS age, * FROM saved_model UNION ALL SELECT 'new', * FROM counts),
    grid AS (
        SELECT *, unnest(range(size)) AS term_no FROM (
            SELECT *, unnest(range(10))::INT AS topic FROM (
                SELECT unnest(['old', 'new']) AS age, max(term_no) + 1 AS size FROM both_models))),
    roots AS (
        SELECT age, topic, term_no, sqrt((coalesce(n, 0) + 0.01)
            / (coalesce(sum(n) OVER (PARTITION BY age, topic), 0) + 0.01 * size)) AS root
        FROM grid LEFT JOIN both_models USING (age, topic, term_no))
    SELECT *, row_number() OVER (PARTITION BY old_topic ORDER BY round(distance, 9), new_topic) = 1
        AS nearest
    FROM (
        SELECT a.topic AS old_topic, b.topic AS new_topic,
            sqrt(sum(pow(a.root - b.root, 2)) / 2) AS distance
        FROM roots AS a JOIN roots AS b USING (term_no)
        WHERE a.age = 'old' AND b.age = 'new' GROUP BY ALL)"""
