"""Language profile files in JSON Lines format, with one object per language.

``name`` is the language, ``freq`` maps n-grams of one to three characters to their counts, and
``n_words`` holds the totals for each of the three lengths.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    desc,
    expr,
    from_json,
    left,
    lit,
    struct,
    to_json,
    trim,
    when,
)

from lexmill.plans.projections import with_column_no_pushdown
from lexmill.sources.text import read_lines, write_lines

PROFILE_SCHEMA = "name string, freq map<string, bigint>, n_words array<bigint>"
VALID_PROFILE_CONDITION = """
    name != '' AND size(n_words) = 3 AND forall(n_words, total -> total >= 0)
    AND size(array_distinct(map_keys(freq))) = size(freq)
    AND forall(
        map_entries(freq), gram -> gram.value >= 0 AND get(n_words, length(gram.key) - 1) > 0
    )
"""


class ProfileError(ValueError):
    """Raised when language profiles are missing, malformed or duplicated."""


def read_language_profiles(spark: SparkSession, path: str) -> DataFrame:
    """Read and validate a profile file."""
    return parse_language_profiles(read_lines(spark, path))


def parse_language_profiles(lines_df: DataFrame) -> DataFrame:
    """Parse the JSON in ``raw_text`` into ``name``, ``freq`` and ``n_words``.

    Validates eagerly and raises :class:`ProfileError`, so jobs fail fast on invalid profiles.
    """
    non_blank_df = lines_df.filter(trim("raw_text") != "")
    parsed_df = with_column_no_pushdown(
        non_blank_df, "profile", from_json("raw_text", PROFILE_SCHEMA)
    )
    profiles_df = parsed_df.select("raw_text", "profile.*")
    malformed_text = when(
        ~expr(VALID_PROFILE_CONDITION).eqNullSafe(True), left("raw_text", lit(80))
    )
    validation_row = (
        profiles_df.groupBy("name")
        .agg(F.max(malformed_text).alias("damaged"), count("*").alias("copies"))
        .orderBy(desc("damaged"), desc("copies"))
        .first()
    )
    if validation_row is None:
        raise ProfileError("no language profiles were given")
    if validation_row.damaged is not None:
        raise ProfileError(f"malformed language profile: {validation_row.damaged}")
    if validation_row.copies > 1:
        raise ProfileError(f"repeated language profile: {validation_row.name}")
    return profiles_df.drop("raw_text")


def write_language_profiles(profiles_df: DataFrame, path: str) -> None:
    """Write profiles as JSON Lines to a new directory."""
    write_lines(profiles_df, to_json(struct("name", "freq", "n_words")), path)
