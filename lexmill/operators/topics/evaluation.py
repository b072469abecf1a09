"""Log-likelihood and perplexity metrics for evaluating topic models."""

import math
from collections.abc import Sequence
from dataclasses import replace
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    exp,
    explode,
    expr,
    lit,
    log,
    size,
    transform,
    try_divide,
)

from lexmill.functions.vectors import dot
from lexmill.operators.topics.inspection import vocabulary_size
from lexmill.operators.topics.model import TopicModel
from lexmill.operators.topics.sampling import infer_topics, resample_documents
from lexmill.operators.topics.states import (
    filter_by_known_terms,
    is_sampled,
    known_terms,
    theta,
    document_topic_counts,
)
from lexmill.operators.topics.training import (
    TrainingSettings,
    start_training,
    train_lda,
)
from lexmill.plans.concurrency import run_concurrently
from lexmill.plans.groups import top_overall
from lexmill.plans.partitioning import repartition_by_key
from lexmill.plans.projections import with_column_no_pushdown
from lexmill.plans.workspace import materialize


def document_likelihoods(
    states: DataFrame, model: TopicModel, key: str = "doc_id"
) -> DataFrame:
    """Score sampled documents on their in-vocabulary tokens, dropping documents with none.

    Returns ``n_tokens``, ``log_likelihood`` and ``repeat_bonus``, the increase in log-likelihood
    when each token's probability is multiplied by its term frequency in the document.
    """
    docs = repartition_by_key(states, key).select(
        key,
        known_terms(model.num_terms).alias("terms"),
        filter_by_known_terms("topics", model.num_terms).alias("topics"),
    )
    return _compute_likelihoods(
        docs, document_topic_counts(model.num_topics), model, key
    )


def inferred_likelihoods(
    corpus: DataFrame, model: TopicModel, key: str = "doc_id"
) -> DataFrame:
    """Infer each document's topics, then score it as in :func:`document_likelihoods`."""
    inferred = infer_topics(corpus, model, key).select(key, "mean_counts")
    docs = corpus.select(key, known_terms(model.num_terms).alias("terms")).join(
        inferred, key
    )
    return _compute_likelihoods(docs, col("mean_counts"), model, key)


def _compute_likelihoods(
    docs: DataFrame, counts: Column, model: TopicModel, key: str
) -> DataFrame:
    mixture = transform(
        counts, lambda n: theta(n, size("terms"), model.num_topics, model.alpha)
    )
    tokens = with_column_no_pushdown(docs, "theta", mixture).select(
        key, "theta", explode("terms").alias("term_no")
    )
    term_scores = (
        model.with_phi(tokens)
        .select(
            key, "term_no", log(dot("phi", "theta", model.num_topics)).alias("log_p")
        )
        .groupBy(key, "term_no")
        .agg(count("*").alias("tf"), F.sum("log_p").alias("log_p"))
    )
    return term_scores.groupBy(key).agg(
        F.sum("tf").cast("int").alias("n_tokens"),
        F.sum("log_p").alias("log_likelihood"),
        F.sum(col("tf") * log("tf")).alias("repeat_bonus"),
    )


def perplexity(
    states: DataFrame, model: TopicModel, key: str = "doc_id", *, resample: bool = False
) -> DataFrame:
    """Return one row of ``documents``, ``tokens``, standard ``perplexity`` and ``repeat_weighted``.

    Topics are inferred for documents without valid assignments. With ``resample``, existing
    assignments are resampled once under the model before scoring.
    """
    sampled = states.filter(is_sampled(model.num_topics))
    if resample:
        sampled = resample_documents(sampled, model, key)
    inferred = inferred_likelihoods(
        states.filter(~is_sampled(model.num_topics)), model, key
    )
    return total_perplexity(document_likelihoods(sampled, model, key).union(inferred))


def total_perplexity(likelihoods: DataFrame) -> DataFrame:
    """Aggregate per-document likelihoods into the summary row returned by :func:`perplexity`."""
    num_tokens = F.sum("n_tokens")
    log_likelihood = F.sum("log_likelihood")
    return likelihoods.agg(
        count("*").alias("documents"),
        coalesce(num_tokens, lit(0)).alias("tokens"),
        _perplexity(log_likelihood, num_tokens).alias("perplexity"),
        _perplexity(log_likelihood + F.sum("repeat_bonus"), num_tokens).alias(
            "repeat_weighted"
        ),
    )


def highest_perplexity_documents(
    states: DataFrame, model: TopicModel, key: str = "doc_id", limit: int = 100
) -> DataFrame:
    """Return the documents with the highest ``perplexity``, with their rank in ``place``."""
    doc_perplexity = _perplexity(col("log_likelihood"), col("n_tokens")).alias(
        "perplexity"
    )
    scored = document_likelihoods(states, model, key).select(
        key, "n_tokens", doc_perplexity
    )
    ranked = top_overall(scored, [F.round("perplexity", 4).desc(), key], limit)
    return ranked.select("place", *scored.columns)


def heldout_perplexity(
    corpus: DataFrame, model: TopicModel, key: str = "doc_id"
) -> DataFrame:
    """Compute ``perplexity`` under inferred mixtures and ``uniform_perplexity`` under uniform ones.

    Returns one row, which also counts scored ``tokens`` and out-of-vocabulary ``unknown_tokens``.
    """
    num_tokens = F.sum("n_known")
    return infer_topics(corpus, model, key).agg(
        coalesce(num_tokens, lit(0)).alias("tokens"),
        coalesce(F.sum("n_unknown"), lit(0)).alias("unknown_tokens"),
        _perplexity(F.sum("fitted"), num_tokens).alias("perplexity"),
        _perplexity(F.sum("even"), num_tokens).alias("uniform_perplexity"),
    )


def training_curve(
    corpus: DataFrame, settings: TrainingSettings, key: str = "doc_id"
) -> DataFrame:
    """Train a model and report ``tokens``, ``changed`` and corpus ``perplexity`` per ``sweep``.

    Sweep 0 is the initial state. ``changed`` counts the tokens reassigned to another topic, and
    ``baseline`` is the perplexity of a unigram model.
    """
    # Each sweep scores its input state, so one extra sweep avoids a scoring pass per sweep.
    training = start_training(
        corpus, replace(settings, sweeps=settings.sweeps + 1), key
    )
    num_tokens = training.tokens
    frequencies = (
        training.states.select(explode("terms").alias("term")).groupBy("term").count()
    )
    log_likelihood = F.sum(col("count") * log(col("count") / num_tokens))
    baseline = frequencies.agg(_perplexity(log_likelihood, lit(num_tokens))).first()[0]
    scores = [training.sweep(score=True) for _ in range(settings.sweeps + 1)]
    curve = {
        "sweep": range(len(scores)),
        "tokens": [num_tokens] * len(scores),
        "changed": [0] + [score.changed for score in scores[:-1]],
        "perplexity": [
            math.exp(-s.log_likelihood / num_tokens) if num_tokens else None
            for s in scores
        ],
        "baseline": [baseline] * len(scores),
    }
    return corpus.sparkSession.createDataFrame(
        pa.table(curve),
        "sweep int, tokens long, changed long, perplexity double, baseline double",
    )


def compare_topic_counts(
    corpus: DataFrame,
    held_out: Column,
    candidates: Sequence[TrainingSettings],
    key: str = "doc_id",
) -> tuple[DataFrame, TopicModel]:
    """Fit each candidate on the training split and evaluate it on the ``held_out`` documents.

    Returns a report with one row per candidate, and the best model. ``baseline`` is the held-out
    perplexity of a smoothed unigram model fitted on the training split.
    """
    spark = corpus.sparkSession
    corpus = materialize(corpus.select(key, "terms", held_out.alias("held_out")))
    train, test = (
        corpus.filter(split).drop("held_out") for split in ("NOT held_out", "held_out")
    )
    num_terms, train_tokens, test_tokens = corpus.agg(
        vocabulary_size(),
        expr("coalesce(sum(size(terms)) FILTER (WHERE NOT held_out), 0)"),
        expr("coalesce(sum(size(terms)) FILTER (WHERE held_out), 0)"),
    ).first()
    frequencies = (
        corpus.select("held_out", explode("terms").alias("term"))
        .groupBy("term")
        .agg(
            expr("count_if(NOT held_out) AS seen"), expr("count_if(held_out) AS asked")
        )
    )

    def train_and_evaluate(settings: TrainingSettings) -> tuple[dict, TopicModel]:
        model = train_lda(train, replace(settings, num_terms=num_terms), key).model
        unigram_prob = (col("seen") + settings.beta) / (
            train_tokens + settings.beta * num_terms
        )
        baseline = _perplexity(F.sum(col("asked") * log(unigram_prob)), F.sum("asked"))
        row = {
            "n_topics": settings.num_topics,
            "train_tokens": train_tokens,
            "test_tokens": test_tokens,
            "baseline": frequencies.agg(baseline).first()[0],
            "perplexity": heldout_perplexity(test, model, key).first().perplexity,
        }
        return row, model

    results = run_concurrently(
        spark, *(partial(train_and_evaluate, settings) for settings in candidates)
    )
    best, model = min(
        results, key=lambda r: (r[0]["perplexity"] or math.inf, r[0]["n_topics"])
    )
    report = spark.createDataFrame(
        pa.Table.from_pylist([{**row, "best": row is best} for row, _ in results]),
        "n_topics int, train_tokens long, test_tokens long, baseline double, perplexity double,"
        " best boolean",
    )
    return report, model


def _perplexity(log_likelihood: Column, num_tokens: Column) -> Column:
    return exp(-try_divide(log_likelihood, num_tokens))
