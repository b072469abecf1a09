"""Word-level queries on tagged text: term replacement, stop word removal, encoding and TF-IDF."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, count, count_if, posexplode, size

from lexmill.functions import text
from lexmill.jobs import topics as topic_jobs
from lexmill.operators import words
from lexmill.plans.workspace import scratch_path
from lexmill.queries import inputs
from lexmill.queries.shared_sql import (
    LABELED_CTE,
    REPLACEMENTS_CTE,
    TAGGED_CTE,
    WORDS_CTE,
)
from lexmill.sources import exports, layouts
from lexmill.sources.tables import load_table


def tokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each token of the labeled text with its position."""
    tokens = posexplode(text.tokenize("text")).alias("pos", "term")
    return inputs.load_labeled_documents(spark, data_dir).select("line_id", tokens)


LABELED_TOKENS_SQL = f"""
    WITH {LABELED_CTE}
    SELECT line_id, unnest(range(len(words)))::INT AS pos, unnest(words) AS term
    FROM (SELECT line_id, regexp_extract_all(text, '[^ ]+') AS words FROM labeled)"""


def filter_short_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tagged text's tokens of at least two characters, with positions reindexed."""
    tokens = posexplode(words.word_tokens()).alias("pos", "term")
    return inputs.load_tagged_documents(spark, data_dir).select("line_id", tokens)


TAGGED_TOKENS_SQL = f"WITH {TAGGED_CTE} SELECT * FROM tokens"


def read_tagged_text(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Parse tagged lines into language, label and tokens, quarantining any with too few fields."""
    output = output or scratch_path(spark, "rejected")
    lines = load_table(spark, data_dir, "tagged_lines")
    exports.quarantine_rows(layouts.get_malformed_tagged_lines(lines), output)
    tokens = words.word_tokens()
    return layouts.parse_tagged_text(lines).select(
        "line_id",
        "lang",
        "label",
        array_join(tokens, " ").alias("tokens"),
        size(tokens).alias("n_tokens"),
    )


TAGGED_DOCUMENTS_SQL = f"""
    WITH {TAGGED_CTE}
    SELECT line_id, lang, label, coalesce(array_to_string(words, ' '), '') AS tokens,
        len(words)::INT AS n_tokens
    FROM tagged"""


def load_replacements(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load one replacement rule per term with its hit count, quarantining malformed lines."""
    output = output or scratch_path(spark, "rejected")
    lines = load_table(spark, data_dir, "replacement_lines")
    exports.quarantine_rows(layouts.get_malformed_replacement_lines(lines), output)
    rules = layouts.parse_replacements(lines)
    return words.with_hit_counts(rules, inputs.load_tagged_documents(spark, data_dir))


REPLACEMENT_HITS_SQL = f"""
    WITH {TAGGED_CTE}, {REPLACEMENTS_CTE}
    SELECT term, replacement, entries, count(pos) AS hits
    FROM replacements LEFT JOIN tokens USING (term) GROUP BY ALL"""


def read_replacements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read replacement rules from a text file and return those with no match in the tagged text."""
    lines = inputs.lines_from_files(spark, data_dir, "replacement_lines")
    rules = layouts.parse_replacements(lines)
    rule_hits = words.with_hit_counts(
        rules, inputs.load_tagged_documents(spark, data_dir)
    )
    return rule_hits.filter("hits = 0").select("term", "replacement")


UNUSED_REPLACEMENTS_SQL = (
    f"SELECT term, replacement FROM ({REPLACEMENT_HITS_SQL}) WHERE hits = 0"
)


def read_stopwords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read stop words from a text file and count the tokens that each one removes."""
    stopwords = layouts.parse_stopwords(
        inputs.lines_from_files(spark, data_dir, "stopword_lines")
    )
    return words.with_hit_counts(
        stopwords, inputs.load_tagged_documents(spark, data_dir)
    )


STOPWORD_HITS_SQL = f"""
    WITH {TAGGED_CTE}
    SELECT term, count(pos) AS hits
    FROM (SELECT DISTINCT raw_text AS term FROM stopword_lines WHERE raw_text IS NOT NULL)
    LEFT JOIN tokens USING (term) GROUP BY term"""


def replace_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize word variants in the tagged text using the replacement rules."""
    documents = inputs.load_tagged_documents(spark, data_dir)
    word_lists = inputs.load_word_lists(spark, data_dir)
    tokens = words.replace_terms(
        words.explode_tokens(documents), word_lists.replacements
    )
    rebuilt = _rebuild_documents(documents, tokens, count_if("changed").alias("n"))
    return rebuilt.selectExpr("line_id", "tokens", "int(n) AS n_changed")


REPLACED_TEXT_SQL = f"""
    WITH {TAGGED_CTE}, {REPLACEMENTS_CTE}
    SELECT line_id,
        coalesce(string_agg(coalesce(replacement, term), ' ' ORDER BY pos), '') AS tokens,
        (count(*) FILTER (replacement != term))::INT AS n_changed
    FROM tagged LEFT JOIN tokens USING (line_id) LEFT JOIN replacements USING (term)
    GROUP BY line_id"""


def remove_stopwords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove stop words from the tagged text."""
    documents = inputs.load_tagged_documents(spark, data_dir)
    word_lists = inputs.load_word_lists(spark, data_dir)
    tokens = words.remove_stopwords(
        words.explode_tokens(documents), word_lists.stopwords
    )
    with_token_counts = documents.withColumn("n_tokens", size(words.word_tokens()))
    rebuilt = _rebuild_documents(with_token_counts, tokens, count("*").alias("n"))
    return rebuilt.selectExpr(
        "line_id", "tokens", "int(n) AS n_kept", "int(n_tokens - n) AS n_removed"
    )


TEXT_WITHOUT_STOPWORDS_SQL = f"""
    WITH {TAGGED_CTE}
    SELECT line_id, coalesce(string_agg(term, ' ' ORDER BY pos), '') AS tokens,
        count(term)::INT AS n_kept, (len(any_value(words)) - count(term))::INT AS n_removed
    FROM tagged LEFT JOIN (SELECT * FROM tokens ANTI JOIN stopword_lines ON term = raw_text)
    USING (line_id) GROUP BY line_id"""


def word_vocabulary(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build and write the vocabulary that maps words to term IDs for topic models."""
    output = output or scratch_path(spark, "vocabulary")
    vocabulary = words.word_vocabulary(_load_content_tokens(spark, data_dir))
    exports.write_vocabulary(vocabulary, output)
    return vocabulary


WORD_VOCABULARY_SQL = f"WITH {WORDS_CTE} SELECT * FROM word_vocabulary"


def encode_id_corpus(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Encode the tagged text as term IDs and write the corpus for topic model training."""
    output = output or scratch_path(spark, "encoded")
    lines = load_table(spark, data_dir, "tagged_lines")
    word_lists = inputs.load_word_lists(spark, data_dir)
    corpus = topic_jobs.encode_id_corpus(lines, word_lists, output)
    terms_expr = "array_join(cast(terms AS array<string>), ';') AS terms"
    return corpus.selectExpr("doc_id", terms_expr, "size(terms) AS n_tokens")


ENCODED_CORPUS_SQL = f"""
    WITH {WORDS_CTE}
    SELECT line_id AS doc_id, string_agg(term_id, ';' ORDER BY pos) AS terms,
        count(*)::INT AS n_tokens
    FROM content JOIN word_vocabulary USING (term) GROUP BY line_id"""


def document_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five keywords of each advert section, ranked by TF-IDF."""
    num_documents = inputs.load_tagged_documents(spark, data_dir).count()
    return words.extract_keywords(_load_content_tokens(spark, data_dir), num_documents)


KEYWORDS_SQL = f"""
    WITH {WORDS_CTE}
    SELECT line_id,
        (row_number() OVER (PARTITION BY line_id ORDER BY round(weight, 9) DESC, term))::INT
        AS place, term, tf, weight
    FROM (
        SELECT line_id, term, count(*) AS tf,
            count(*) * ln((SELECT count(*) FROM tagged) / any_value(df)) AS weight
        FROM content JOIN word_vocabulary USING (term) GROUP BY line_id, term)
    QUALIFY place <= 5"""


def _load_content_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    documents = inputs.load_tagged_documents(spark, data_dir)
    word_lists = inputs.load_word_lists(spark, data_dir)
    return words.content_tokens(documents, word_lists)


def _rebuild_documents(
    documents: DataFrame, tokens: DataFrame, count_expr: Column
) -> DataFrame:
    """Add each document's remaining ``tokens`` as text, plus the ``count_expr`` aggregate."""
    joined_text = array_join(words.collect_in_text_order("term"), " ").alias("tokens")
    rebuilt = tokens.groupBy("line_id").agg(joined_text, count_expr)
    return documents.join(rebuilt.hint("merge"), "line_id", "left").fillna(
        {"tokens": "", "n": 0}
    )
