"""Column expressions for text normalization, tokenization and n-gram extraction."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_remove,
    concat,
    expr,
    greatest,
    least,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    replace,
    shiftright,
    split,
    transform,
)

# Exports encode newlines and tabs within a field as backslash escape sequences.
ESCAPED_WHITESPACE = r"\\[nt]"
# Lengths of the character n-grams used as terms.
NGRAM_SIZES = range(3, 11)
MIN_WORD_LENGTH = 2


def normalize_text(text: Column | str) -> Column:
    """Replace each run of escape sequences and non-letters with one space, then lowercase.

    Tabs are preserved because they delimit fields. The result is not trimmed.
    """
    unescaped = regexp_replace(text, ESCAPED_WHITESPACE, " ")
    return lower(regexp_replace(unescaped, r"[^\p{L}\t]+", " "))


def split_fields(line: str) -> Column:
    """Split a line on tabs, dropping trailing empty fields. A blank line returns ``[""]``."""
    return split(expr(f"trim(TRAILING '\t' FROM `{line}`)"), "\t")


def tokenize(text: Column | str) -> Column:
    """Split text on spaces into non-empty tokens, preserving order and duplicates."""
    return array_remove(split(text, " "), "")


def filter_short_tokens(
    tokens: Column | str, min_length: int = MIN_WORD_LENGTH
) -> Column:
    """Drop tokens shorter than ``min_length`` characters."""
    return F.filter(tokens, lambda token: F.length(token) >= min_length)


def keep_letters_only(text: Column | str) -> Column:
    """Normalize raw text so that it contains only lowercase letters and spaces."""
    return replace(normalize_text(text), lit("\t"), lit(" "))


def extract_words(text: Column | str) -> Column:
    """Extract an array of lowercase, letters-only words from raw text."""
    return tokenize(keep_letters_only(text))


def hash_long_token(token: str) -> Column:
    """Return a bounded-length key: the token or, above 64 bytes, its space-prefixed SHA-256.

    Text in a script without spaces forms one long token. Using the full token as the grouping key
    for each of its n-grams would take quadratic time.
    """
    return expr(
        f"if(octet_length({token}) <= 64, {token}, concat(' ', sha2({token}, 256)))"
    )


def token_windows(text: Column | str, min_length: int, max_length: int) -> Column:
    """Extract sliding windows of ``max_length`` characters, truncated at the end of each token.

    Windows shorter than ``min_length`` are skipped. A regex lookahead keeps the cost linear in
    text length; ``substring`` would rescan a very long token from the start for each window.
    """
    return regexp_extract_all(
        text, lit(f"(?=([^ ]{{{min_length},{max_length}}}))[^ ]"), 1
    )


def char_ngrams(text: Column | str, sizes: range = NGRAM_SIZES) -> Column:
    """Extract within-token character n-grams of the given sizes, ordered by size then position."""
    return concat(*(token_windows(text, size, size) for size in sizes))


def ngram_count(text: Column | str, sizes: range = NGRAM_SIZES) -> Column:
    """Count the n-grams :func:`char_ngrams` would produce, using only token lengths."""

    # A token has one fewer n-gram at each larger size, so the counts form an arithmetic series.
    # Accumulate twice the series sum and halve the total at the end.
    def add_doubled_count(acc: Column, length: Column) -> Column:
        num_sizes = least(greatest(length - sizes[0] + 1, lit(0)), lit(len(sizes)))
        return acc + num_sizes * (2 * (length - sizes[0]) + 3 - num_sizes)

    token_lengths = transform(tokenize(text), F.length)
    return shiftright(
        aggregate(token_lengths, lit(0).cast("long"), add_doubled_count), 1
    )
