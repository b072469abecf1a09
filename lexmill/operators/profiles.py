"""Unpack, train and merge language profiles as tables of character n-gram counts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    element_at,
    explode_outer,
    expr,
    left,
    map_from_entries,
    posexplode,
    sort_array,
    split,
    struct,
    when,
)

from lexmill.functions.text import extract_words
from lexmill.plans.groups import with_group_total
from lexmill.plans.partitioning import repartition_evenly, ensure_min_parallelism

GRAM_LENGTHS = (1, 2, 3)


def explode_raw_tokens(text_col: str) -> Column:
    """Split raw text on spaces and explode the tokens into a ``piece`` column.

    Normalization is much more expensive than splitting, so it is deferred until the tokens have
    been deduplicated.
    """
    return explode_outer(split(text_col, " ")).alias("piece")


def explode_grams(tokens: DataFrame, outer: bool = False) -> DataFrame:
    """Explode the words in the ``piece`` column into one row per ``gram`` occurrence.

    N-grams are the one- to three-character substrings of a space-padded word, excluding a single
    space. With ``outer``, a token with no n-grams still produces one row.
    """
    windows = "regexp_extract_all(concat(' ', _word, ' '), '(?=(.{2,3})).', 1)"
    lengths = "sequence(if(startswith(_window, ' '), 2, 1), length(_window))"
    explode = explode_outer if outer else F.explode
    return (
        tokens.withColumn("_word", explode(extract_words("piece")))
        .withColumn("_window", explode(expr(windows)))
        .withColumn("_length", explode(expr(lengths)))
        .select(*tokens.columns, left("_window", "_length").alias("gram"))
    )


def profile_grams(profiles: DataFrame) -> DataFrame:
    """Return ``freq`` and ``prob`` per ``lang`` and ``gram``, normalizing per n-gram length."""
    grams = profiles.select("name", "n_words", F.explode("freq").alias("gram", "freq"))
    prob = col("freq") / element_at("n_words", F.length("gram"))
    return grams.select(col("name").alias("lang"), "gram", "freq", prob.alias("prob"))


def filter_valid_samples(samples: DataFrame) -> DataFrame:
    """Drop samples with a null ``lang`` or ``raw_text``."""
    return samples.dropna(subset=["lang", "raw_text"])


def count_grams(samples: DataFrame, keys: list[str]) -> DataFrame:
    """Compute the ``freq`` of each ``gram``, grouped by ``keys``.

    Tokens are pre-aggregated so that n-grams are extracted once per distinct token in a group.
    """
    tokens = ensure_min_parallelism(samples).select(
        *keys, explode_raw_tokens("raw_text")
    )
    grams = explode_grams(repartition_evenly(tokens.groupBy(*keys, "piece").count()))
    return grams.groupBy(*keys, "gram").agg(F.sum("count").alias("freq"))


def with_length_totals(grams: DataFrame, keys: list[str]) -> DataFrame:
    """Add the ``total`` of ``freq`` per group and n-gram length, and the proportion ``prob``."""
    with_length = grams.withColumn("_length", F.length("gram"))
    with_total = with_group_total(
        with_length, [*keys, "_length"], "freq", "total"
    ).drop("_length")
    return with_total.withColumn("prob", col("freq") / col("total"))


def train_profiles(samples: DataFrame) -> DataFrame:
    """Compute ``freq``, ``total`` and ``prob`` per ``lang`` and ``gram`` from labelled samples."""
    return with_length_totals(
        count_grams(filter_valid_samples(samples), ["lang"]), ["lang"]
    )


def update_profiles(profiles: DataFrame, samples: DataFrame) -> DataFrame:
    """Merge the n-gram counts of new samples into existing profiles.

    Returns ``lang``, ``gram``, ``length``, ``added``, ``freq`` and ``total``. A profile's totals
    include rare n-grams that were pruned from it. Each total is stored on a row with a null
    ``gram``, so it is preserved even if the profile has no n-grams of that length.
    """
    new_counts = count_grams(filter_valid_samples(samples), ["lang"]).selectExpr(
        "lang",
        "gram",
        "length(gram) AS length",
        "freq AS added",
        "freq",
        "freq AS mass",
    )
    stored_counts = profile_grams(profiles).selectExpr(
        "lang", "gram", "length(gram) AS length", "0L AS added", "freq", "0L AS mass"
    )
    stored_totals = profiles.select("name", posexplode("n_words")).selectExpr(
        "name lang", "NULL gram", "pos + 1 length", "0 added", "0 freq", "col mass"
    )
    merged = (
        new_counts.unionByName(stored_counts)
        .unionByName(stored_totals)
        .groupBy("lang", "gram", "length")
        .agg(*(F.sum(name).alias(name) for name in ("added", "freq", "mass")))
    )
    return with_group_total(merged, ["lang", "length"], "mass", "total").drop("mass")


def pack_profiles(grams: DataFrame) -> DataFrame:
    """Aggregate trained or updated n-gram counts into one profile per language.

    A profile is one line of the profile file. Its size is bounded by the language's alphabet.
    """
    length = col("length") if "length" in grams.columns else F.length("gram")
    entry = when(col("gram").isNotNull(), struct("gram", "freq"))
    totals = [F.max(when(length == n, col("total")).otherwise(0)) for n in GRAM_LENGTHS]
    return grams.groupBy(col("lang").alias("name")).agg(
        map_from_entries(sort_array(collect_list(entry))).alias("freq"),
        array(*totals).alias("n_words"),
    )
