"""Recognizing licences by their sentences, with built-in expressions only and without a shuffle."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    coalesce,
    col,
    get,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    split,
    transform,
    when,
)

from lexmill.llm import license_catalog as catalog
from lexmill.plans.partitioning import ensure_min_parallelism
from lexmill.plans.projections import with_column_no_pushdown

# Notices are often wrapped, so a single line break ends no sentence. Nor does the dot of "v. 2".
SENTENCE_END = r"(?<!\bv)[.!?;](?=\s)|\n[ \t\r#*/]*\n"
# Stands for a sentence that is not about rights. A rule does not reach across one.
PROSE = "<PROSE>"
UNKNOWN = "<UNKNOWN>"
SENTENCE_GAP_PATTERN = f"(?:{UNKNOWN}){{0,2}}"
WORD_SEPARATOR_PATTERN = r"(?:[^\p{L}\d]++)"


def scan_licenses(documents: DataFrame) -> DataFrame:
    """Add what the whole ``text`` says about its licence.

    - ``sentence_ids``: its sentences about rights in order, as identifiers or ``UNKNOWN``;
    - ``licenses``: the licences that they state, each once, in order;
    - ``license``: the first of these, or null;
    - ``terms``: the strictest kind among them, or ``unstated``.

    A null or empty text has no sentences and no licence. Merely naming a licence states nothing,
    and a reservation of all rights counts only where no licence is granted.
    """
    found = with_column_no_pushdown(
        ensure_min_parallelism(documents),
        "sentence_ids",
        _sentence_sequence(col("text")),
    )
    sequence = col("sentence_ids")
    found = with_column_no_pushdown(found, "licenses", _match_licenses(sequence))
    reserved = when(
        sequence.contains("<RESERVED>"), array(lit(catalog.ALL_RIGHTS_RESERVED))
    )
    granted = when(size("licenses") > 0, col("licenses"))
    identifiers = regexp_extract_all(replace(sequence, lit(PROSE)), lit("<([^>]+)>"))
    found = found.withColumns(
        {
            "sentence_ids": coalesce(identifiers, array()),
            "licenses": coalesce(granted, reserved, array()),
        }
    )
    names = array_join("licenses", " ")
    kinds = (
        when(names.rlike(pattern), kind) for kind, pattern in catalog.LICENSE_CATEGORIES
    )
    return found.withColumns(
        {"license": get("licenses", 0), "terms": coalesce(*kinds, lit("unstated"))}
    )


def _sentence_sequence(text: Column) -> Column:
    """The identifiers of a text's sentences as ``<A><B>...``; null if none is about rights."""
    # One look at the first letter spares most places in a text from trying every word.
    initials = "".join(sorted({word[0] for word in catalog.LEGAL_KEYWORD_PATTERNS}))
    legal = f"(?i:(?=[{initials}])(?:{'|'.join(catalog.LEGAL_KEYWORD_PATTERNS)}))"
    known = _combine_patterns(
        [p for name, p in catalog.SENTENCE_PATTERNS if name not in catalog.QUALIFIERS]
    )
    qualifier = _combine_patterns(
        [p for name, p in catalog.SENTENCE_PATTERNS if name in catalog.QUALIFIERS]
    )
    legal_sentence = rf"{legal}|\b{known}|^ ?{qualifier}"
    legal_text = f"{legal}|(?<![A-Za-z]){_to_raw_text_pattern(known)}"

    def normalized(sentence: Column) -> Column:
        words = regexp_replace(
            lower(sentence), rf"(?!(?<=\d)\.\d){WORD_SEPARATOR_PATTERN}", " "
        )
        spelled = replace(words, lit("licence"), lit("license"))
        return when(spelled.rlike(legal_sentence), spelled).when(
            words.rlike(r"\p{L}{2}"), PROSE
        )

    lines = array_join(transform(split(text, SENTENCE_END), normalized), "\n")
    lines = when(
        text.rlike(legal_text), regexp_replace(lines, f"{PROSE}\n(?={PROSE})", "")
    )
    for identifier, pattern in catalog.SENTENCE_PATTERNS:
        lines = regexp_replace(lines, rf"\b(?:{pattern})", f"<{identifier}>")
    lines = regexp_replace(lines, r"(?m)^[^<\n]+$", UNKNOWN)
    return array_join(regexp_extract_all(lines, lit("<[^>]+>"), 0), "")


def _combine_patterns(patterns: list[str]) -> str:
    """One pattern for several sentences, which tries the lead-in of licence names only once."""
    names = [
        p.removeprefix(catalog.LICENSE_PREFIX_PATTERN)
        for p in patterns
        if p.startswith(catalog.LICENSE_PREFIX_PATTERN)
    ]
    others = [p for p in patterns if not p.startswith(catalog.LICENSE_PREFIX_PATTERN)]
    named = [f"{catalog.LICENSE_PREFIX_PATTERN}(?:{'|'.join(names)})"] if names else []
    return f"(?:{'|'.join(named + others)})"


def _to_raw_text_pattern(pattern: str) -> str:
    """Widen a sentence pattern, so that it finds in raw text whatever it would once normalized."""
    pattern = pattern.replace(r"\b", "").replace("license", "licen[cs]e")
    pattern = pattern.replace(".{", r"(?:[\p{L}\d]| ){")
    return f"(?iu:{pattern.replace(' ', WORD_SEPARATOR_PATTERN)})"


def _match_licenses(sequence: Column) -> Column:
    """Rewrite the sequence by each rule in turn, and collect the names that this leaves."""
    for name, identifiers in catalog.RULES:
        pattern = SENTENCE_GAP_PATTERN.join(
            f"<{identifier}>" for identifier in identifiers
        )
        sequence = regexp_replace(sequence, pattern, f"[{name}]")
    # Version 2 is written 2.0, but the digit of MIT-0 is no version.
    sequence = regexp_replace(sequence, r"(?<!MIT)(-\d)(?=]|-only|-or-later)", "$1.0")
    return array_distinct(regexp_extract_all(sequence, lit(r"\[([^]]+)]")))
