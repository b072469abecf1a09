"""Word roles for the abuse grammar: a built-in lexicon plus insults learned from labeled data."""

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit
from pyspark.sql.pandas.types import from_arrow_schema

from lexmill.llm import abuse_grammar as roles
from lexmill.llm.batches import to_record_batches, iter_slices
from lexmill.plans.workspace import materialize

TOKEN_PATTERN = re.compile(r"""\w+(?:['’](?:t|ll)\b)?|[.!?,;:()"“”„«»]""")

# Common English, French, German and Spanish words and punctuation, grouped by role.
BUILT_IN_WORDS = {
    roles.INSULT: """
        asshole assholes bastard bastards bitch clown clowns coward cretin creep disgusting dumb
        dumbass filth fool fools freak idiot idiotic idiots imbecile jerk liar loser losers moron
        moronic morons parasite pathetic pig scum scumbag stupid trash ugly useless vermin vile
        worthless abruti connard crétin imbécile ordure salaud arschloch dumm dummkopf
        trottel versager estúpido gilipollas idiota imbécil""",
    roles.VIOLENCE: """
        beat burn destroy die hang hurt kill murder punch shoot stab strangle torture crever
        frapper tuer töten umbringen golpear matar matarte""",
    roles.INTENT: """
        deserve deserves going gonna hope i'll ought shall should wanna want we'll will you'll vais
        vas werde voy""",
    roles.TARGET: "he her him she them they u ur you your toi tu vous dich dir du eres tú usted",
    roles.SELF: "urself yourself yourselves",
    roles.SPEAKER: "i we je ich wir yo",
    roles.NEGATION: """
        ain't aren't can't cannot didn't doesn't don't hardly isn't neither never no nobody nor not
        shouldn't wasn't weren't won't wouldn't jamais pas kein keine nicht nie nunca""",
    roles.REPORTING: """
        according accused alleged called claimed claims quoted reported said says shouted testified
        told tweeted wrote yelled dit selon nannte sagte dijo según""",
    roles.QUOTE: '" “ ” „ « »',
    roles.PAUSE: ", ; : ( ) but however mais aber pero",
    roles.STOP: ". ! ?",
}
BUILT_IN_STRENGTH = 1.0

# A stem is a prefix followed by "*". It matches any longer word with that prefix.
STEM_LENGTHS = range(4, 9)
# Priors: the odds that an entry is abusive, and the fraction of documents containing an abusive
# entry that are toxic.
PRIOR_ODDS = 3e-4
ABUSIVE_PRECISION = 0.95
MIN_LOG_ODDS = -3.0


@dataclass(frozen=True)
class Lexicon:
    """Maps words to grammar roles, and abusive words and stems to strengths."""

    roles: dict[str, str]
    strengths: dict[str, float]

    @classmethod
    def built_in(cls) -> "Lexicon":
        """Return the default lexicon, which requires no training."""
        role_map = {
            word: role
            for role, words in BUILT_IN_WORDS.items()
            for word in words.split()
        }
        role_map |= {word.replace("'", "’"): role for word, role in role_map.items()}
        abusive_words = (
            word
            for word, role in role_map.items()
            if role in (roles.INSULT, roles.VIOLENCE)
        )
        return cls(role_map, dict.fromkeys(abusive_words, BUILT_IN_STRENGTH))

    def look_up(self, token: str) -> tuple[str, float]:
        """Return the role and strength of a lowercase token. Learned entries count as insults."""
        strength = max(self.strengths.get(entry, 0.0) for entry in entries_of(token))
        return self.roles.get(token, roles.INSULT if strength else roles.WORD), strength


@dataclass(frozen=True)
class EntryCounts:
    """Toxic and clean document frequencies per entry, plus the overall toxic fraction."""

    documents: dict[str, tuple[int, int]]
    toxic_share: float

    def lexicon(self, *, less_toxic: int = 0, less_clean: int = 0) -> Lexicon:
        """Extend the built-in lexicon with learned insults, optionally leaving one document out.

        An entry's strength is its probability of being abusive times the surprisal of a clean use.
        """
        built_in = Lexicon.built_in()
        strengths = dict(built_in.strengths)
        for entry, (n_toxic, n_clean) in self.documents.items():
            n_toxic = n_toxic - less_toxic
            n_clean = max(n_clean - less_clean, 0)
            log_odds = _log_odds(n_toxic, n_clean, self.toxic_share)
            if log_odds >= MIN_LOG_ODDS:
                surprisal = math.log((n_toxic + n_clean + 2) / (n_clean + 1))
                learned_strength = surprisal / (1 + math.exp(-log_odds))
                strengths[entry] = max(learned_strength, strengths.get(entry, 0))
        return Lexicon(built_in.roles, strengths)


def entries_of(token: str) -> list[str]:
    """Return the token followed by its stems."""
    return [
        token,
        *(token[:length] + "*" for length in STEM_LENGTHS if length < len(token)),
    ]


def count_entries(sample_df: DataFrame, limit: int) -> EntryCounts:
    """Count entries in ``text`` by boolean ``label`` and keep the ``limit`` most abusive."""
    schema = pa.schema({"entry": pa.string(), "toxic": pa.int64(), "clean": pa.int64()})

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch[rows] for batch in batches for rows in iter_slices(batch["text"])
        ):
            toxic_counts, clean_counts = Counter(), Counter()
            for text, label in zip(
                chunk["text"].to_pylist(), chunk["label"].to_pylist()
            ):
                tokens = set(TOKEN_PATTERN.findall(text.lower()))
                (toxic_counts if label else clean_counts).update(
                    set().union(*map(entries_of, tokens))
                )
            entries = toxic_counts.keys() | clean_counts.keys()
            yield from to_record_batches(
                ((e, toxic_counts[e], clean_counts[e]) for e in entries), schema
            )

    agg_exprs = F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
    partial_counts_df = sample_df.mapInArrow(count_partition, from_arrow_schema(schema))
    totals_df = materialize(partial_counts_df.groupBy("entry").agg(*agg_exprs))
    total_toxic, total_clean = (
        total or 0 for total in totals_df.agg(*agg_exprs).first()
    )
    toxic_share = (total_toxic + 1) / (total_toxic + total_clean + 2)
    if not total_clean or toxic_share >= ABUSIVE_PRECISION:
        return EntryCounts({}, toxic_share)
    max_log_odds = _log_odds(
        col("toxic"), greatest(col("clean") - 1, lit(0)), toxic_share
    )
    ranked_df = totals_df.where(max_log_odds >= MIN_LOG_ODDS).orderBy(
        max_log_odds.desc(), "entry"
    )
    return EntryCounts(
        {row.entry: row[1:] for row in ranked_df.limit(limit).collect()}, toxic_share
    )


def _log_odds(
    n_toxic: int | Column, n_clean: int | Column, toxic_share: float
) -> float | Column:
    """Return the log odds that an entry is abusive versus following the label base rate."""
    toxic_log_ratio = math.log(ABUSIVE_PRECISION / toxic_share)
    clean_log_ratio = math.log((1 - ABUSIVE_PRECISION) / (1 - toxic_share))
    return n_toxic * toxic_log_ratio + n_clean * clean_log_ratio + math.log(PRIOR_ODDS)
