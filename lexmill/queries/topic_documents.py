"""Document-level topic model queries: topic assignments, topic distributions and perplexity."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, count

from lexmill.jobs import topics as jobs
from lexmill.operators.topics import evaluation, reports, sampling, states
from lexmill.plans.workspace import scratch_path
from lexmill.queries import inputs
from lexmill.queries.inputs import NUM_TOPICS
from lexmill.queries.shared_sql import SAVED_PHI_CTE, TOPIC_STATES_CTE
from lexmill.sources.tables import load_table

TOKEN_PROBABILITIES_CTE = f"""{TOPIC_STATES_CTE}, {SAVED_PHI_CTE},
    known AS (SELECT * FROM assignments WHERE term_no < (SELECT size FROM saved_size)),
    scored AS (
        SELECT doc_id, tf, sum(phi * (coalesce(m, 0) + 0.1) / (length + 1)) AS p
        FROM (SELECT doc_id, term_no, count(*) AS tf FROM known GROUP BY ALL)
        JOIN (SELECT doc_id, count(*) AS length FROM known GROUP BY ALL) USING (doc_id)
        JOIN saved_phi USING (term_no)
        LEFT JOIN (SELECT doc_id, topic, count(*) AS m FROM known GROUP BY ALL)
        USING (doc_id, topic)
        GROUP BY doc_id, term_no, tf)"""


def warm_start_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample an initial topic for each token from the saved model, for incremental training."""
    documents = load_table(spark, data_dir, "topic_states")
    initialized = sampling.warm_start_topics(
        documents, inputs.saved_model(spark, data_dir)
    )
    return states.explode_assignments(initialized, "doc_id")


def resample_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample stored assignments with the saved model, initializing documents that have none."""
    documents = load_table(spark, data_dir, "topic_states")
    resampled = sampling.resample_documents(
        documents, inputs.saved_model(spark, data_dir)
    )
    tokens = states.explode_assignments(resampled, "doc_id", "had_state")
    return tokens.select("doc_id", "pos", "term_no", "had_state", "topic")


def infer_topics(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Infer and write the topic counts of unseen documents, with the saved model frozen."""
    output = output or scratch_path(spark, "inferred")
    lines = load_table(spark, data_dir, "id_lines")
    model = inputs.saved_model(spark, data_dir)
    return jobs.infer_topics(lines, model, output)


def token_topic_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-topic weights for each saved token, to explain or verify its assignment."""
    documents = inputs.load_sampled_states(spark, data_dir)
    model = inputs.load_state_model(spark, data_dir)
    return states.token_topic_weights(documents, model)


TOKEN_WEIGHTS_SQL = f"""
    WITH {TOPIC_STATES_CTE},
    parts AS (
        SELECT doc_id, pos, topic, term_no, (topic = assigned)::INT AS own,
            coalesce(counts.n, 0) + 0.01::DOUBLE AS in_term,
            mixtures.n + 0.1::DOUBLE AS in_document,
            coalesce(total, 0) + 0.01 * (SELECT max(term_no) + 1 FROM counts) AS in_topic
        FROM (SELECT doc_id, pos, term_no, topic AS assigned FROM assignments)
        JOIN mixtures USING (doc_id) LEFT JOIN counts USING (topic, term_no)
        LEFT JOIN (SELECT topic, sum(n)::DOUBLE AS total FROM counts GROUP BY topic) USING (topic))
    SELECT doc_id, pos, topic, term_no,
        (in_term - own) / (in_topic - own) * (in_document - own) AS train_weight,
        in_term / in_topic * in_document AS infer_weight
    FROM parts"""


def document_topic_probs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the smoothed topic distribution of each sampled document."""
    documents = inputs.load_sampled_states(spark, data_dir)
    return states.document_topic_probs(documents, NUM_TOPICS).drop("n_tokens")


TOPIC_MIXTURES_SQL = (
    f"WITH {TOPIC_STATES_CTE} SELECT doc_id, topic, n, theta FROM mixtures"
)


def dominant_topics(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Cluster the sampled documents by dominant topic and write them partitioned by topic."""
    output = output or scratch_path(spark, "clusters")
    dominant = states.dominant_topics(
        inputs.load_sampled_states(spark, data_dir), NUM_TOPICS
    )
    clusters = jobs.write_by_topic(dominant, output)
    cluster_sizes = broadcast(
        clusters.groupBy("topic").agg(count("*").alias("cluster_size"))
    )
    return clusters.join(cluster_sizes, "topic").select(
        "doc_id", "topic", "theta", "cluster_size"
    )


DOMINANT_TOPICS_SQL = f"""
    WITH {TOPIC_STATES_CTE}
    SELECT *, count(*) OVER (PARTITION BY topic) AS cluster_size FROM (
        SELECT doc_id, topic, theta FROM mixtures WHERE n_tokens > 0
        QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY n DESC, topic) = 1)"""


def top_documents_per_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 documents for each topic, ranked by topic probability."""
    return reports.top_documents(
        inputs.load_sampled_states(spark, data_dir), NUM_TOPICS
    )


TOP_DOCUMENTS_SQL = f"""
    WITH {TOPIC_STATES_CTE}
    SELECT topic, (row_number() OVER (
        PARTITION BY topic ORDER BY round(theta, 9) DESC, doc_id))::INT AS place,
        doc_id, n_tokens, theta
    FROM mixtures WHERE n > 0 QUALIFY place <= 20"""


def topic_perplexity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the saved model's perplexity on sampled documents, using their stored assignments."""
    documents = inputs.load_sampled_states(spark, data_dir)
    model = inputs.saved_model(spark, data_dir)
    return evaluation.total_perplexity(
        evaluation.document_likelihoods(documents, model)
    )


PERPLEXITY_SQL = f"""
    WITH {TOKEN_PROBABILITIES_CTE}
    SELECT count(DISTINCT doc_id) AS documents, coalesce(sum(tf), 0)::BIGINT AS tokens,
        exp(-sum(tf * ln(p)) / sum(tf)) AS perplexity,
        exp(-sum(tf * ln(tf * p)) / sum(tf)) AS repeat_weighted
    FROM scored"""


def perplexity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute saved-model perplexity on all saved documents, resampling or inferring topics."""
    documents = load_table(spark, data_dir, "topic_states")
    return evaluation.perplexity(
        documents, inputs.saved_model(spark, data_dir), resample=True
    )


def heldout_perplexity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer topic distributions for held-out documents and compute the saved model's perplexity."""
    documents = inputs.load_id_corpus(spark, data_dir)
    model = inputs.saved_model(spark, data_dir)
    return evaluation.heldout_perplexity(documents, model, "line_id")


def worst_fitting_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 documents by saved-model perplexity, to detect noise and new topics."""
    documents = inputs.load_sampled_states(spark, data_dir)
    model = inputs.saved_model(spark, data_dir)
    return evaluation.highest_perplexity_documents(documents, model)


WORST_DOCUMENTS_SQL = f"""
    WITH {TOKEN_PROBABILITIES_CTE}
    SELECT (row_number() OVER (ORDER BY round(perplexity, 4) DESC, doc_id))::INT AS place, * FROM (
        SELECT doc_id, sum(tf)::INT AS n_tokens, exp(-sum(tf * ln(p)) / sum(tf)) AS perplexity
        FROM scored GROUP BY doc_id)
    QUALIFY place <= 100"""
