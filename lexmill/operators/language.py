"""Naive Bayes language detection over character n-grams, using a join and an aggregation."""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_remove,
    arrays_zip,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    expr,
    get,
    lit,
    log1p,
    pmod,
    sequence,
    sort_array,
    when,
)

from lexmill.functions.text import hash_long_token
from lexmill.operators.profiles import (
    count_grams,
    explode_grams,
    explode_raw_tokens,
    profile_grams,
    filter_valid_samples,
    with_length_totals,
)
from lexmill.plans.joins import (
    fits_broadcast,
    join_lookup,
    materialize_sized,
    select_hot_rows,
)
from lexmill.plans.partitioning import (
    repartition_by_key,
    repartition_evenly,
    ensure_min_parallelism,
)
from lexmill.plans.projections import with_column_no_pushdown
from lexmill.plans.workspace import materialize

# Tag for text whose n-grams match no language profile.
UNDETECTED = "DetectorException"
DEFAULT_LANGUAGE = "fr"
# Additive smoothing applied to the probability of every n-gram, seen or unseen.
SMOOTHING = 0.00005
# Each language becomes a column. Exceeding this limit indicates that the labels are not languages.
MAX_LANGUAGES = 1_000


@dataclass(frozen=True)
class LanguageDetector:
    """N-gram weights pivoted to one column per language, so one lookup scores all languages.

    An n-gram's weight is ``ln(1 + p / SMOOTHING)``. This ranks languages in the same order as the
    smoothed log-likelihood, but gives unseen n-grams a weight of zero.
    """

    languages: tuple[str, ...]
    weights: DataFrame
    size: int
    scope: tuple[str, ...] = ()

    @classmethod
    def from_profiles(cls, profiles: DataFrame) -> "LanguageDetector":
        """Build a detector from profiles loaded by :mod:`lexmill.sources.profiles`."""
        gram_counts = dict(profiles.selectExpr("name", "size(freq)").collect())
        return cls._pivot(profile_grams(profiles), gram_counts, ())

    @classmethod
    def from_grams(cls, grams: DataFrame, *scope: str) -> "LanguageDetector":
        """Build a detector from a table of ``lang``, ``gram`` and ``prob``.

        ``scope`` columns are extra join keys: documents are scored only by n-grams that match them.
        """
        gram_counts = dict(
            grams.groupBy("lang").count().limit(MAX_LANGUAGES + 1).collect()
        )
        if len(gram_counts) > MAX_LANGUAGES:
            raise ValueError(f"the grams name more than {MAX_LANGUAGES} languages")
        return cls._pivot(grams, gram_counts, scope)

    @classmethod
    def _pivot(
        cls, grams: DataFrame, gram_counts: dict[str, int], scope: tuple
    ) -> "LanguageDetector":
        languages = tuple(sorted(gram_counts)) or (UNDETECTED,)
        weighted_grams = grams.select(
            *scope,
            "gram",
            (array_position(lit(list(languages)), col("lang")) - 1).alias("number"),
            log1p(col("prob") / SMOOTHING).alias("weight"),
        )
        score_exprs = [
            f"sum(if(number = {i}, weight, 0)) AS score{i}"
            for i in range(len(languages))
        ]
        weights = weighted_grams.groupBy(*scope, "gram").agg(*map(expr, score_exprs))
        return cls(
            languages,
            weights,
            sum(gram_counts.values()) * 16 * len(weights.columns),
            scope,
        )

    def stored(self) -> "LanguageDetector":
        """Return a copy with materialized weights, for reuse across batches."""
        return replace(self, weights=materialize(self.weights))

    def rank(self, documents: DataFrame, text_col: str, keys: list[str]) -> DataFrame:
        """Rank the languages for each document. The first column in ``keys`` must be unique.

        Returns the keys, ``n_grams``, the ``ranking`` of all languages with their scores, and the
        predicted ``tag``. Ties at six decimal places are broken by language name.
        """
        score_cols = [f"score{i}" for i in range(len(self.languages))]
        entries = arrays_zip(
            expr(
                f"array({', '.join(f'-round({name}, 6)' for name in score_cols)}) AS order"
            ),
            lit(list(self.languages)).alias("lang"),
            array(*score_cols).alias("score"),
        )
        totals = self._sum_by_document(
            documents, text_col, keys, ["n_grams", *score_cols]
        )
        ranked_df = with_column_no_pushdown(totals, "ranking", sort_array(entries))
        tag_expr = (
            f"if(array_max(ranking.score) > 0, ranking[0].lang, '{UNDETECTED}') AS tag"
        )
        return ranked_df.select(*keys, "n_grams", "ranking", expr(tag_expr))

    def _sum_by_document(
        self,
        documents: DataFrame,
        text_col: str,
        keys: list[str],
        value_cols: list[str],
    ) -> DataFrame:
        """Score each distinct token once and sum per document, as n-grams never span tokens."""
        sums = [expr(f"coalesce(sum({name}), 0) AS {name}") for name in value_cols]
        token = explode_raw_tokens(text_col)
        token_key = hash_long_token("piece").alias("piece_key")
        gram_join_keys = [*self.scope, "gram"]
        token_join_keys = [*self.scope, "piece_key"]
        distinct_tokens = (
            ensure_min_parallelism(documents)
            .select(*self.scope, token)
            .groupBy(*self.scope, "piece")
        )
        distinct_tokens = repartition_evenly(
            distinct_tokens.agg(count("*").alias("uses")).select("*", token_key)
        )
        grams = explode_grams(distinct_tokens).withColumn("n_grams", lit(1))
        weighted_grams = join_lookup(
            grams, self.weights, gram_join_keys, "left", size=self.size
        )
        token_scores, size = materialize_sized(
            weighted_grams.groupBy(*token_join_keys, "uses").agg(*sums)
        )
        tokens = (
            repartition_by_key(documents, keys[0])
            .select(*keys, token)
            .select("*", token_key)
        )
        spark = documents.sparkSession
        if fits_broadcast(spark, size) or not fits_broadcast(spark, self.size):
            tokens = tokens.drop("piece")
            tokens = join_lookup(
                tokens,
                token_scores,
                token_join_keys,
                "left",
                size=size,
                uses=token_scores,
            )
        else:
            tokens = self._score_missed(
                tokens.join(select_hot_rows(token_scores), token_join_keys, "left")
            )
        return tokens.groupBy(*keys).agg(*sums)

    def _score_missed(self, tokens: DataFrame) -> DataFrame:
        """Score tokens too rare for the hot-key lookup by broadcast-joining the n-gram weights."""
        join_keys = [*self.scope, "gram"]
        score_aliases = {
            name: f"gram_{name}"
            for name in self.weights.columns
            if name not in join_keys
        }
        weights = broadcast(self.weights.withColumnsRenamed(score_aliases))
        fallback_tokens = tokens.withColumn(
            "piece", when(col("n_grams").isNull(), col("piece"))
        )
        grams = explode_grams(fallback_tokens, outer=True).join(
            weights, join_keys, "left"
        )
        score_exprs = {
            name: coalesce(name, alias) for name, alias in score_aliases.items()
        }
        gram_count = coalesce("n_grams", col("gram").isNotNull().cast("long"))
        return grams.withColumns({**score_exprs, "n_grams": gram_count})


def detect_language(
    documents: DataFrame,
    detector: LanguageDetector,
    text_col: str = "line",
    key: str = "line_id",
) -> DataFrame:
    """Add the most likely language, or ``UNDETECTED``, as ``tag``. Null texts are dropped."""
    documents = documents.filter(col(text_col).isNotNull())
    tags = detector.rank(documents, text_col, [key]).select(key, "tag")
    # Both sides are already partitioned by key, and a sort-merge join can spill to disk.
    return repartition_by_key(documents, key).join(tags.hint("merge"), key)


def filter_language(
    tagged_df: DataFrame,
    language: str = DEFAULT_LANGUAGE,
    *,
    keep_undetected: bool = False,
) -> DataFrame:
    """Keep the lines tagged with ``language`` and, optionally, those with no detected language."""
    return tagged_df.filter(
        col("tag").isin([language, UNDETECTED] if keep_undetected else language)
    )


def filter_undetected(tagged_df: DataFrame) -> DataFrame:
    """Keep the lines with no detected language."""
    return tagged_df.filter(col("tag") == UNDETECTED)


def group_by_language(tagged_df: DataFrame, key: str = "line_id") -> DataFrame:
    """Sort lines by tag, then by key. Including the key lets a frequent tag span partitions."""
    return materialize(tagged_df).orderBy("tag", key)


def language_margins(
    documents: DataFrame,
    detector: LanguageDetector,
    text_col: str = "line",
    key: str = "line_id",
    ambiguity_ratio: float = 0.98,
) -> DataFrame:
    """Return the top two languages for each detectable line and flag ambiguous predictions."""
    best = get("ranking", 0)
    runner_up = get("ranking", 1)
    return (
        detector.rank(documents, text_col, [key])
        .filter(col("tag") != UNDETECTED)
        .select(
            key,
            best["lang"].alias("lang"),
            best["score"].alias("score"),
            runner_up["lang"].alias("runner_up"),
            runner_up["score"].alias("runner_up_score"),
            "n_grams",
            (runner_up["score"] > best["score"] * ambiguity_ratio)
            .eqNullSafe(True)
            .alias("doubtful"),
        )
    )


def confusion_matrix(samples: DataFrame, detector: LanguageDetector) -> DataFrame:
    """Count ``samples`` by true ``lang`` and ``detected`` tag, with their ``share`` of ``lang``."""
    counts = _count_detections(filter_valid_samples(samples), detector)
    total = F.sum("samples").over(Window.partitionBy("lang"))
    return counts.withColumn("share", col("samples") / total)


def cross_validate(samples: DataFrame, num_folds: int = 5) -> DataFrame:
    """Return a confusion matrix per ``fold``, using profiles trained on the other folds.

    All folds are counted and scored together, so adding folds adds no passes over the data.
    """
    if num_folds < 2:
        raise ValueError(f"cross-validation needs at least two folds, got {num_folds}")
    samples = filter_valid_samples(samples).withColumn(
        "fold", pmod("sample_id", num_folds).cast("int")
    )
    other_folds = array_remove(sequence(lit(0), lit(num_folds - 1)), col("fold"))
    training_counts = (
        count_grams(samples, ["fold", "lang"])
        .withColumn("fold", explode(other_folds))
        .groupBy("fold", "lang", "gram")
        .agg(F.sum("freq").alias("freq"))
    )
    grams = with_length_totals(training_counts, ["fold", "lang"])
    return _count_detections(samples, LanguageDetector.from_grams(grams, "fold"))


def _count_detections(samples: DataFrame, detector: LanguageDetector) -> DataFrame:
    ranked_df = detector.rank(
        samples, "raw_text", ["sample_id", *detector.scope, "lang"]
    )
    groups = ranked_df.groupBy(*detector.scope, "lang", col("tag").alias("detected"))
    return groups.agg(count("*").alias("samples"))
