"""Map-side detection and removal of benchmark text in training documents."""

import functools
import itertools
import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat_ws,
    flatten,
    lit,
    octet_length,
    pmod,
    sha2,
    struct,
    xxhash64,
)

from lexmill.kernels.arrays import unflatten
from lexmill.llm.batches import other_columns, text_or_empty, with_arrow_columns
from lexmill.llm.suffix_automaton import SuffixAutomaton
from lexmill.llm.words import ALPHANUMERIC, Words, spans_to_mask, find_runs
from lexmill.plans.joins import join_lookup, materialize_sized
from lexmill.plans.partitioning import ensure_min_parallelism
from lexmill.plans.workspace import materialize

SPANS_TYPE = "array<struct<start: long, stop: long>>"
MATCHES_SCHEMA = (
    f"n_words long, n_hit long, longest_match long, spans {SPANS_TYPE}, item_ids array<string>,"
    " clean_text string"
)


@dataclass(frozen=True)
class OverlapThresholds:
    """Thresholds for treating n-gram overlap as benchmark contamination.

    ``window`` is the n-gram length in words. ``coverage`` is the minimum fraction of matched words
    that marks a document as contaminated. Each automaton is built from about ``automaton_bytes``
    of items and uses roughly 100 times that in memory. Larger benchmarks are split into shards of
    that size, with one scan per shard.
    """

    window: int = 13
    coverage: Fraction = Fraction(1, 20)
    automaton_bytes: int = 4 * 2**20

    def __post_init__(self) -> None:
        if min(self.window, self.automaton_bytes) < 1:
            raise ValueError("window and automaton_bytes must be positive")


def find_benchmark_text(
    documents: DataFrame,
    benchmark: DataFrame,
    thresholds: OverlapThresholds = OverlapThresholds(),
) -> DataFrame:
    """Match each document's full ``text`` against a benchmark of ``item_id`` and ``text``.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased. A
    window is any ``window`` consecutive words of an item, or the entire item if shorter. Adds:

    - ``n_words``: the total word count;
    - ``n_hit`` and ``spans``: the count and positions of words covered by a matching window;
    - ``longest_match``: the longest run of words that ends in a window and is shared with an item;
    - ``item_ids``: the distinct non-null IDs of the matched items, as sorted strings;
    - ``clean_text``: the text with spans of at least ``window`` words removed;
    - ``contaminated``: whether there are matches and they reach the coverage threshold.

    Null and empty texts have no words and are left unchanged. An empty benchmark matches nothing.
    """
    items_df = benchmark.select(
        col("item_id").cast("string"), text_or_empty("text").alias("text")
    )
    items_df = items_df.distinct()
    n_bytes = items_df.agg(
        F.sum(octet_length(concat_ws(" ", "item_id", "text")))
    ).first()[0]
    n_shards = math.ceil((n_bytes or 1) / thresholds.automaton_bytes)
    shard_id = pmod(xxhash64("item_id", "text"), lit(n_shards))
    *earlier_shards, last_shard = (
        items_df.filter(shard_id == i) for i in range(n_shards)
    )
    matches_df = _with_matches(
        ensure_min_parallelism(documents), earlier_shards, thresholds.window
    )
    matches_df = _match(matches_df, last_shard, thresholds.window)
    min_coverage = Fraction(thresholds.coverage).limit_denominator()
    n_hit = col("n_hit")
    meets_coverage = min_coverage.denominator * n_hit >= min_coverage.numerator * col(
        "n_words"
    )
    return matches_df.withColumns(
        {
            "clean_text": coalesce("clean_text", "text"),
            "contaminated": (n_hit > 0) & meets_coverage,
        }
    )


def decontaminate(
    documents: DataFrame,
    benchmark: DataFrame,
    thresholds: OverlapThresholds = OverlapThresholds(),
) -> DataFrame:
    """Drop contaminated documents and remove long matching spans from the ``text`` of the rest."""
    rows = documents.select("text", struct(*other_columns(documents, [])).alias("row"))
    clean_df = find_benchmark_text(rows, benchmark, thresholds).filter(
        ~col("contaminated")
    )
    clean_row = col("row").withField("text", col("clean_text"))
    return clean_df.select(clean_row.alias("row")).select("row.*")


def _match(rows: DataFrame, items_df: DataFrame, window: int) -> DataFrame:
    """Add the ``MATCHES_SCHEMA`` columns for these items, merged with any existing matches."""
    matcher = _Matcher(items_df.toArrow(), window)
    inputs = text_or_empty("text"), *map(col, _empty_match_columns())
    return with_arrow_columns(rows, matcher.add_findings, MATCHES_SCHEMA, *inputs)


def _with_matches(
    documents: DataFrame, shards: list[DataFrame], window: int
) -> DataFrame:
    """Add matches from benchmark shards. Only hits are materialized, deduplicated by text hash."""
    defaults = _empty_match_columns()
    if not shards:
        return documents.withColumns(defaults)
    digest = sha2(text_or_empty("text"), 256).alias("digest")
    texts_df = documents.select("text").withColumns(defaults)
    matched_dfs = (
        _match(texts_df, shard, window).filter("n_hit > 0") for shard in shards
    )
    hit_dfs = [
        materialize(df.select(digest, *defaults).distinct()) for df in matched_dfs
    ]
    hits_by_digest = functools.reduce(DataFrame.union, hit_dfs).groupBy("digest")
    merged_df, size = materialize_sized(
        hits_by_digest.agg(
            F.max("longest_match").alias("longest_match"),
            flatten(collect_list("spans")).alias("spans"),
            flatten(collect_list("item_ids")).alias("item_ids"),
        )
    )
    rows = documents.select(
        digest, struct(*other_columns(documents, defaults)).alias("row")
    )
    match_cols = (
        coalesce(name, default).alias(name) for name, default in defaults.items()
    )
    return join_lookup(rows, merged_df, "digest", "left", size=size).select(
        "row.*", *match_cols
    )


def _empty_match_columns() -> dict[str, Column]:
    """Return no-match defaults for the columns accumulated across benchmark shards."""
    return {
        "longest_match": lit(0).cast("long"),
        "spans": array().cast(SPANS_TYPE),
        "item_ids": array().cast("array<string>"),
    }


class _Matcher:
    """A suffix automaton over benchmark items, with the windows that can end in each state."""

    def __init__(self, items: pa.Table, window: int):
        words = Words.split(items["text"].combine_chunks(), ALPHANUMERIC)
        encoded = _lowercase_words(words).dictionary_encode()
        tokens = encoded.indices.to_numpy().tolist()
        sequences = [
            tokens[start:stop] for start, stop in itertools.pairwise(words.offsets)
        ]
        self.window = window
        self.vocabulary = encoded.dictionary
        self.shortest = min([window, *filter(None, map(len, sequences))])
        self.automaton = SuffixAutomaton(sequences)
        self.windows = self._windows_by_state(
            zip(items["item_id"].to_pylist(), sequences)
        )

    def add_findings(
        self,
        texts: pa.Array,
        longest_match: pa.Array,
        spans: pa.Array,
        item_ids: pa.Array,
    ) -> list:
        """Compute the ``MATCHES_SCHEMA`` columns, merging in the matches from other shards."""
        words = Words.split(texts, ALPHANUMERIC)
        hit_mask = _build_span_mask(words, spans)
        longest_match = longest_match.to_numpy().copy()
        matched_ids = [set(ids) for ids in item_ids.to_pylist()]
        for text_idx, stop, match_len, window_len, window_item_ids in self._occurrences(
            words
        ):
            hit_mask[stop - window_len : stop] = True
            longest_match[text_idx] = max(longest_match[text_idx], match_len)
            matched_ids[text_idx] |= window_item_ids

        starts, stops = find_runs(hit_mask, words.offsets)
        span_counts = np.diff(np.searchsorted(starts, words.offsets))
        offsets = np.repeat(words.offsets[:-1], span_counts)
        spans = pa.StructArray.from_arrays(
            [starts - offsets, stops - offsets], ["start", "stop"]
        )
        is_long = stops - starts >= self.window
        drop_mask = spans_to_mask(len(hit_mask), starts[is_long], stops[is_long])
        return [
            words.counts(),
            words.count_marked(hit_mask),
            longest_match,
            unflatten(spans, span_counts),
            [sorted(ids - {None}) for ids in matched_ids],
            pc.if_else(
                words.count_marked(drop_mask) > 0, words.without(drop_mask), None
            ),
        ]

    def _occurrences(self, words: Words) -> Iterator[tuple[int, int, int, int, set]]:
        """Yield ``(text_idx, end, match_len, window_len, item_ids)`` for every matching window.

        An out-of-vocabulary word resets the automaton to its root, so only the runs between such
        words are scanned, and only if they are long enough to contain a window.
        """
        tokens = (
            pc.index_in(_lowercase_words(words), self.vocabulary)
            .fill_null(-1)
            .to_numpy()
        )
        starts, stops = find_runs(tokens >= 0, words.offsets)
        is_long = stops - starts >= self.shortest
        text_indices = np.searchsorted(words.offsets, starts[is_long], "right") - 1
        for text_idx, start, stop in zip(
            text_indices.tolist(), starts[is_long].tolist(), stops[is_long].tolist()
        ):
            matches = self.automaton.scan(tokens[start:stop].tolist())
            for end, (state, match_len) in enumerate(matches, start + 1):
                for window_len, item_ids in self.windows[state]:
                    if window_len <= match_len:
                        yield text_idx, end, match_len, window_len, item_ids

    def _windows_by_state(self, items: Iterator[tuple[str, list[int]]]) -> list[tuple]:
        """Map each state to the windows that are suffixes of its longest sequence.

        Each window is a ``(window_len, item_ids)`` pair.
        """
        links = self.automaton.links
        lengths = self.automaton.lengths
        topological_order = sorted(range(1, len(links)), key=lengths.__getitem__)
        window_states = list(range(len(links)))
        for state in topological_order:
            if lengths[links[state]] >= self.window:
                window_states[state] = window_states[links[state]]
        direct_windows = defaultdict(lambda: defaultdict(set))
        for item_id, sequence in items:
            window_len = min(len(sequence), self.window)
            for state, match_len in self.automaton.scan(sequence):
                if match_len >= window_len:
                    direct_windows[window_states[state]][window_len].add(item_id)
        windows = [()] * len(links)
        for state in topological_order:
            windows[state] = windows[links[state]] + tuple(
                direct_windows.pop(state, {}).items()
            )
        return windows


def _lowercase_words(words: Words) -> pa.Array:
    return pc.ascii_lower(words.values.view(pa.large_string()))


def _build_span_mask(words: Words, spans: pa.ListArray) -> np.ndarray:
    """Return a mask of the words covered by each text's spans."""
    offsets = np.repeat(words.offsets[:-1], pc.list_value_length(spans).to_numpy())
    starts, stops = (offsets + field.to_numpy() for field in spans.flatten().flatten())
    return spans_to_mask(len(words.starts), starts, stops)
