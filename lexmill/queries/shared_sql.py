"""Common table expressions (CTEs) shared by the DuckDB queries."""


def normalize_sql(text: str) -> str:
    """Build SQL to normalize text.

    Dotted I and final sigma are special-cased because DuckDB's ``lower`` maps them differently.
    """
    letters = rf"regexp_replace(regexp_replace({text}, '\\[nt]', ' ', 'g'), '[^\pL\t]+', ' ', 'g')"
    dotted_i_lowered = f"replace({letters}, 'İ', 'i' || chr(775))"
    return rf"lower(regexp_replace({dotted_i_lowered}, '(\pL)Σ(\PL|$)', '\1ς\2', 'g'))"


def padded_grams_sql(source: str) -> str:
    """Build SQL to explode ``raw_text`` in ``source`` into one row per padded language ``gram``."""
    return rf"""
        SELECT * EXCLUDE (padded, size, start), substr(padded, start, size) AS gram FROM (
            SELECT *, unnest(range(1, length(padded) - size + 2)) AS start FROM (
                SELECT *, unnest([1, 2, 3]) AS size FROM (
                    SELECT * EXCLUDE (raw_text),
                        ' ' || unnest(regexp_extract_all({normalize_sql("raw_text")}, '[^ \t]+'))
                        || ' ' AS padded
                    FROM {source})))
        WHERE gram != ' '"""


def ngrams_sql(source: str) -> str:
    """Build SQL to explode ``text`` in ``source`` into one row per n-gram ``term``."""
    return f"""
        SELECT * EXCLUDE (word, size, start), substr(word, start, size) AS term FROM (
            SELECT *, unnest(range(1, length(word) - size + 2)) AS start FROM (
                SELECT *, unnest(range(3, 11)) AS size FROM (
                    SELECT * EXCLUDE (text), unnest(string_split(text, ' ')) AS word
                    FROM {source})))"""


FIELDS_SQL = "string_split(rtrim(raw_text, chr(9)), chr(9))"
SECTION_LABELS_SQL = "('societe descriptif', 'description', 'profil recherche')"

CLEANED_CTE = f"""
    normalized AS (
        SELECT *, fields[1] AS text, fields[-1] AS label FROM (
            SELECT *, string_split(rtrim(line, chr(9)), chr(9)) AS fields
            FROM (SELECT *, {normalize_sql("raw_text")} AS line FROM advert_records))),
    cleaned AS (SELECT * FROM normalized WHERE trim(text) != '' AND label IN {SECTION_LABELS_SQL})"""

PROFILE_GRAMS_CTE = """
    profiles AS (
        SELECT unnest(from_json(profile_json,
            '{"name": "VARCHAR", "freq": "MAP(VARCHAR, BIGINT)", "n_words": "BIGINT[]"}'))
        FROM language_profiles),
    profile_grams AS (
        SELECT name AS lang, entry.key AS gram, entry.value AS freq,
            entry.value / n_words[length(entry.key)] AS prob
        FROM (SELECT name, n_words, unnest(map_entries(freq)) AS entry FROM profiles))"""

# Requires a preceding "texts" CTE with columns id (unique) and raw_text.
DETECTED_CTE = f"""{PROFILE_GRAMS_CTE},
    text_grams AS ({padded_grams_sql("texts")}),
    matches AS (
        SELECT id, lang, sum(ln(1 + prob / 0.00005)) AS score
        FROM text_grams JOIN profile_grams USING (gram) GROUP BY ALL),
    scores AS (
        SELECT id, lang, coalesce(matches.score, 0) AS score, row_number() OVER (
            PARTITION BY id ORDER BY round(coalesce(matches.score, 0), 6) DESC, lang) AS place
        FROM (SELECT id, unnest((SELECT list(name) FROM profiles)) AS lang FROM texts)
        LEFT JOIN matches USING (id, lang)),
    detected AS (
        SELECT id, raw_text, if(score > 0, lang, 'DetectorException') AS tag
        FROM scores JOIN texts USING (id) WHERE place = 1)"""

DETECTED_LINES_CTE = f"""
    texts AS (SELECT line_id AS id, raw_text FROM labeled_lines WHERE raw_text IS NOT NULL),
    {DETECTED_CTE}"""

DETECTED_RECORDS_CTE = f"""{CLEANED_CTE},
    texts AS (SELECT DISTINCT record_id AS id, line AS raw_text FROM cleaned),
    {DETECTED_CTE}"""

LABELED_CTE = f"""
    labeled AS (
        SELECT row_number() OVER (ORDER BY line_id) - 1 AS row_id, line_id,
            fields[1] AS text, fields[2] AS label
        FROM (SELECT line_id, {FIELDS_SQL} AS fields FROM labeled_lines) WHERE len(fields) = 2)"""

VOCABULARY_CTE = f"""{LABELED_CTE},
    grams AS ({ngrams_sql("labeled")}),
    frequencies AS (
        SELECT term, count(DISTINCT line_id) AS df, count(*) AS occurrences
        FROM grams GROUP BY term),
    vocabulary AS (
        SELECT (row_number() OVER (ORDER BY df, term) - 1)::INT AS term_id, term, df
        FROM frequencies
        WHERE df > (SELECT least(1000, count(*) / 20) FROM labeled) AND df < 1000000),
    cells AS (
        SELECT row_id, line_id, term_id, count(*) AS tf
        FROM grams JOIN vocabulary USING (term) GROUP BY ALL)"""

TAGGED_CTE = f"""
    tagged AS (
        SELECT line_id, fields[1] AS lang, fields[2] AS text, fields[3] AS label,
            [word FOR word IN string_split(fields[2], ' ') IF length(word) > 1] AS words
        FROM (SELECT line_id, {FIELDS_SQL} AS fields FROM tagged_lines) WHERE len(fields) >= 3),
    tokens AS (
        SELECT line_id, unnest(range(len(words)))::INT AS pos, unnest(words) AS term FROM tagged)"""

REPLACEMENTS_CTE = """
    replacements AS (
        SELECT parts[1] AS term, arg_max(parts[2], line_no) AS replacement, count(*) AS entries
        FROM (SELECT line_no, regexp_split_to_array(raw_text, ' +') AS parts FROM replacement_lines)
        WHERE parts[1] != '' AND parts[2] != '' GROUP BY ALL)"""

WORDS_CTE = f"""{TAGGED_CTE}, {REPLACEMENTS_CTE},
    content AS (
        SELECT * FROM (
            SELECT line_id, pos, coalesce(replacement, term) AS term
            FROM tokens LEFT JOIN replacements USING (term))
        ANTI JOIN stopword_lines ON term = raw_text),
    word_vocabulary AS (
        SELECT (row_number() OVER (ORDER BY df, term) - 1)::INT AS term_id, * FROM (
            SELECT term, count(DISTINCT line_id) AS df, count(*) AS occurrences
            FROM content GROUP BY term))"""

ID_CORPUS_CTE = r"""
    corpus AS (
        SELECT line_id, try_cast(split_part(raw_text, chr(9), 1) AS BIGINT) AS doc_id,
            try_cast(regexp_extract_all(split_part(raw_text, chr(9), 2), '\d+') AS INT[]) AS terms
        FROM id_lines
        WHERE regexp_full_match(raw_text, '\d{1,18}\t\d{1,9}(;\d{1,9})*;*(\t.*)?'))"""

TOPIC_STATES_CTE = """
    states AS (
        SELECT * FROM topic_states
        WHERE len(terms) = len(topics) AND len([t FOR t IN terms IF t IS NULL]) = 0
            AND len([k FOR k IN topics IF k BETWEEN 0 AND 9]) = len(topics)),
    assignments AS (
        SELECT doc_id, unnest(range(len(terms)))::INT AS pos, unnest(terms) AS term_no,
            unnest(topics) AS topic
        FROM states),
    counts AS (SELECT topic, term_no, count(*) AS n FROM assignments GROUP BY ALL),
    mixtures AS (
        SELECT *, (n + 0.1::DOUBLE) / (n_tokens + 1) AS theta FROM (
            SELECT doc_id, topic, len(topics)::INT AS n_tokens,
                len([k FOR k IN topics IF k = topic])::INT AS n
            FROM (SELECT *, unnest(range(10))::INT AS topic FROM states)))"""

SAVED_PHI_CTE = """
    saved_size AS (SELECT coalesce(max(term_no) + 1, 0) AS size FROM saved_model),
    saved_phi AS (
        SELECT topic, term_no, coalesce(n, 0) AS n, (coalesce(n, 0) + 0.01)
            / (coalesce(sum(n) OVER (PARTITION BY topic), 0) + 0.01 * size) AS phi
        FROM (
            SELECT *, unnest(range(size))::INT AS term_no
            FROM (SELECT size, unnest(range(10))::INT AS topic FROM saved_size))
        LEFT JOIN saved_model USING (topic, term_no))"""

UPDATED_MODEL_CTE = """
    updates AS (SELECT DISTINCT * FROM model_updates WHERE COLUMNS(*) IS NOT NULL),
    updated AS (
        SELECT topic, term_no, coalesce(n, 0) + coalesce(change, 0) AS n
        FROM saved_model FULL JOIN (
            SELECT topic, term_no, sum(inc) AS change FROM updates GROUP BY ALL)
        USING (topic, term_no))"""
