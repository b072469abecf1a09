"""Queries for splitting text by language and for training and evaluating language profiles."""

from pyspark.sql import DataFrame, SparkSession

from lexmill.jobs import preparation
from lexmill.operators import language
from lexmill.operators.cleaning import clean_records, shares_by_employer
from lexmill.operators.profiles import (
    pack_profiles,
    profile_grams,
    train_profiles,
    update_profiles,
)
from lexmill.plans.concurrency import run_concurrently
from lexmill.plans.workspace import materialize, scratch_path
from lexmill.queries import inputs
from lexmill.queries.shared_sql import (
    DETECTED_CTE,
    DETECTED_LINES_CTE,
    DETECTED_RECORDS_CTE,
    PROFILE_GRAMS_CTE,
    padded_grams_sql,
)
from lexmill.sources import exports
from lexmill.sources import profiles as profile_files
from lexmill.sources.tables import load_table

SAMPLE_GRAMS_CTE = f"""
    samples AS (
        SELECT *, ((sample_id % 5 + 5) % 5)::INT AS fold FROM language_samples
        WHERE lang IS NOT NULL AND raw_text IS NOT NULL),
    sample_grams AS ({padded_grams_sql("samples")})"""


def separate_language(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the separation job on text files, and return the French and undetected lines it wrote."""
    output = output or scratch_path(spark, "separated")
    lines, profiles = run_concurrently(
        spark,
        lambda: inputs.lines_from_files(spark, data_dir, "labeled_lines"),
        lambda: inputs.profiles_from_file(spark, data_dir),
    )
    split_dir = preparation.separate_language(lines, profiles, output)
    return exports.read_language_split(spark, split_dir)


SEPARATED_LINES_SQL = f"""
    WITH {DETECTED_LINES_CTE}
    SELECT tag, raw_text AS line FROM detected WHERE tag IN ('fr', 'DetectorException')"""


def split_all_languages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the labeled lines partitioned by language, and return them with their tags."""
    output = output or scratch_path(spark, "languages")
    lines = load_table(spark, data_dir, "labeled_lines")
    profiles = inputs.profiles(spark, data_dir)
    return preparation.split_languages(lines, profiles, output)


TAGGED_LINES_SQL = f"""
    WITH {DETECTED_LINES_CTE} SELECT id AS line_id, tag, raw_text AS line FROM detected"""


def detect_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the most likely language of each labeled line."""
    lines = load_table(spark, data_dir, "labeled_lines").dropna()
    ranked = inputs.load_detector(spark, data_dir).rank(lines, "raw_text", ["line_id"])
    return ranked.select("line_id", "tag")


LINE_LANGUAGES_SQL = (
    f"WITH {DETECTED_LINES_CTE} SELECT id AS line_id, tag FROM detected"
)


def filter_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the labeled lines detected as French."""
    return language.filter_language(_load_tagged_lines(spark, data_dir))


FRENCH_LINES_SQL = f"{TAGGED_LINES_SQL} WHERE tag = 'fr'"


def route_undetected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the labeled lines that share no n-grams with any language profile."""
    return language.filter_undetected(_load_tagged_lines(spark, data_dir))


UNDETECTED_LINES_SQL = f"{TAGGED_LINES_SQL} WHERE tag = 'DetectorException'"


def group_by_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all labeled lines sorted by language tag, then by input order."""
    return language.group_by_language(_load_tagged_lines(spark, data_dir))


LINES_BY_LANGUAGE_SQL = f"{TAGGED_LINES_SQL} ORDER BY tag, line_id"


def write_language_split(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write ``tag TAB line`` records to one directory per tag, and read them back."""
    output = output or scratch_path(spark, "languages")
    exports.write_language_split(
        _load_tagged_lines(spark, data_dir), output, folder_per_tag=True
    )
    return exports.read_language_split(spark, output)


LANGUAGE_SPLIT_SQL = (
    f"WITH {DETECTED_LINES_CTE} SELECT tag, raw_text AS line FROM detected"
)


def language_margins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top two languages per line, for reviewing ambiguous or mixed-language lines."""
    lines = load_table(spark, data_dir, "labeled_lines")
    return language.language_margins(
        lines, inputs.load_detector(spark, data_dir), "raw_text"
    )


LANGUAGE_MARGINS_SQL = f"""
    WITH {DETECTED_LINES_CTE}
    SELECT best.id AS line_id, best.lang, best.score, next.lang AS runner_up,
        next.score AS runner_up_score, n_grams,
        coalesce(next.score > 0.98 * best.score, false) AS doubtful
    FROM scores AS best
    JOIN (SELECT id, count(*) AS n_grams FROM text_grams GROUP BY id) USING (id)
    LEFT JOIN scores AS next ON next.id = best.id AND next.place = 2
    WHERE best.place = 1 AND best.score > 0"""


def prepare_french_corpus(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Clean the raw records and keep the French sections for vectorization or topic modeling."""
    output = output or scratch_path(spark, "french")
    records = inputs.adverts(spark, data_dir).select("record_id", "raw_text")
    profiles = inputs.profiles(spark, data_dir)
    sections = preparation.prepare_corpus(records, profiles, output)
    return sections.select("record_id", "text", "label")


FRENCH_SECTIONS_SQL = f"""
    WITH {DETECTED_RECORDS_CTE}
    SELECT record_id, text, label FROM cleaned JOIN detected ON id = record_id WHERE tag = 'fr'"""


def language_mix_by_employer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the language distribution of each employer's cleaned, deduplicated sections."""
    cleaned = clean_records(inputs.adverts(spark, data_dir))
    records = materialize(cleaned.select("record_id", "employer_id", "line").distinct())
    ranked = inputs.load_detector(spark, data_dir).rank(
        records, "line", ["record_id", "employer_id"]
    )
    return shares_by_employer(ranked, "tag")


EMPLOYER_LANGUAGES_SQL = f"""
    WITH {DETECTED_RECORDS_CTE}
    SELECT *, records / sum(records) OVER (PARTITION BY employer_id) AS share FROM (
        SELECT employer_id, tag, count(DISTINCT record_id) AS records
        FROM cleaned JOIN detected ON id = record_id GROUP BY ALL)"""


def load_language_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the profile file as a table of n-gram probabilities."""
    return profile_grams(inputs.profiles_from_file(spark, data_dir))


GRAM_PROBABILITIES_SQL = f"WITH {PROFILE_GRAMS_CTE} SELECT * FROM profile_grams"


def train_language_profiles(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train profiles on the labeled language samples, write them, and return their n-grams."""
    output = output or scratch_path(spark, "profiles")
    grams = train_profiles(_load_samples(spark, data_dir))
    profile_files.write_language_profiles(pack_profiles(grams), output)
    return grams


TRAINED_GRAMS_SQL = f"""
    WITH {SAMPLE_GRAMS_CTE}
    SELECT *, freq / total AS prob FROM (
        SELECT lang, gram, count(*) AS freq,
            (sum(count(*)) OVER (PARTITION BY lang, length(gram)))::BIGINT AS total
        FROM sample_grams GROUP BY lang, gram)"""


def read_language_profiles(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write trained profiles, and read their n-grams back as the separation job does."""
    output = output or scratch_path(spark, "profiles")
    trained_profiles = pack_profiles(train_profiles(_load_samples(spark, data_dir)))
    profile_files.write_language_profiles(trained_profiles, output)
    return profile_grams(profile_files.read_language_profiles(spark, output))


TRAINED_PROBABILITIES_SQL = f"SELECT lang, gram, freq, prob FROM ({TRAINED_GRAMS_SQL})"


def update_language_profiles(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge the labeled language samples into the profiles, and write the result to a new file."""
    output = output or scratch_path(spark, "profiles")
    grams = update_profiles(
        inputs.profiles(spark, data_dir), _load_samples(spark, data_dir)
    )
    profile_files.write_language_profiles(pack_profiles(grams), output)
    return grams.dropna(subset="gram").drop("length")


UPDATED_GRAMS_SQL = f"""
    WITH {SAMPLE_GRAMS_CTE}, {PROFILE_GRAMS_CTE},
    merged AS (
        SELECT lang, gram, coalesce(seen, 0) AS added, coalesce(freq, 0) + added AS freq
        FROM (SELECT lang, gram, count(*) AS seen FROM sample_grams GROUP BY ALL)
        FULL JOIN profile_grams USING (lang, gram))
    SELECT merged.*, (coalesce(n_words[length(gram)], 0)
        + sum(added) OVER (PARTITION BY lang, length(gram)))::BIGINT AS total
    FROM merged LEFT JOIN profiles ON name = lang"""


def evaluate_language_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix for the supplied profiles on the labeled language samples."""
    return language.confusion_matrix(
        _load_samples(spark, data_dir), inputs.load_detector(spark, data_dir)
    )


LANGUAGE_CONFUSION_SQL = f"""
    WITH {SAMPLE_GRAMS_CTE}, texts AS (SELECT sample_id AS id, raw_text FROM samples), {DETECTED_CTE}
    SELECT lang, tag AS detected, count(*) AS samples,
        count(*) / sum(count(*)) OVER (PARTITION BY lang) AS share
    FROM samples JOIN detected ON id = sample_id GROUP BY lang, tag"""


def cross_validate_language_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate profiles trained on the language samples using five-fold cross-validation."""
    return language.cross_validate(_load_samples(spark, data_dir))


FOLD_CONFUSION_SQL = f"""
    WITH {SAMPLE_GRAMS_CTE},
    trained AS (
        SELECT judged AS fold, lang AS candidate, gram,
            count(*) / sum(count(*)) OVER (PARTITION BY judged, lang, length(gram)) AS prob
        FROM (SELECT *, unnest(range(5)) AS judged FROM sample_grams)
        WHERE judged != fold GROUP BY judged, lang, gram),
    winners AS (
        SELECT sample_id, candidate FROM sample_grams JOIN trained USING (fold, gram)
        GROUP BY sample_id, candidate
        QUALIFY row_number() OVER (
            PARTITION BY sample_id ORDER BY round(sum(ln(1 + prob / 0.00005)), 6) DESC, candidate
        ) = 1)
    SELECT fold, lang, coalesce(candidate, 'DetectorException') AS detected, count(*) AS samples
    FROM samples LEFT JOIN winners USING (sample_id) GROUP BY ALL"""


def _load_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "language_samples")


def _load_tagged_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = load_table(spark, data_dir, "labeled_lines")
    return preparation.tag_lines(lines, inputs.load_detector(spark, data_dir))
