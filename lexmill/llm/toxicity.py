"""Score documents for toxicity based on the clauses matched by the abuse grammar."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from lexmill.llm.abuse_grammar import (
    ABUSE,
    CLAUSE_ENDS,
    QUOTE,
    SELF,
    STOP,
    WORD,
    abuse_grammar,
)
from lexmill.llm.abuse_lexicon import TOKEN_PATTERN, Lexicon, count_entries
from lexmill.llm.batches import (
    other_columns,
    to_python_objects,
    text_or_empty,
    with_arrow_columns,
)
from lexmill.llm.prob_minhash import build_shingle_bags
from lexmill.llm.samples import labelled_sample
from lexmill.llm.transducers import Transducer
from lexmill.plans.partitioning import repartition_evenly, ensure_min_parallelism
from lexmill.plans.workspace import materialize

# Log-odds coefficients for the intercept, maximum clause weight, total clause weight, and total per
# 100 words. With these defaults, one targeted insult makes a text toxic; an untargeted one does not.
DEFAULT_COEFFICIENTS = (-4.0, 2.0, 1.0, 0.3)
REGULARIZATION_STRENGTH = 1.0
FITTING_STEPS = 500
DEDUP_SHINGLE_WORDS = 5


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon, grammar and scoring coefficients. The defaults work without training."""

    lexicon: Lexicon = field(default_factory=Lexicon.built_in)
    coefficients: tuple[float, ...] = DEFAULT_COEFFICIENTS
    grammar: Transducer = field(default_factory=abuse_grammar)

    def clauses(self, texts: Iterable[str]) -> Iterator[list[tuple[float, str]]]:
        """Yield each text's abusive clauses as a list of ``(weight, clause)`` pairs.

        The grammar restarts on each line. Lines with no abusive lexicon entry are skipped.
        """
        prefilter = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        for entry in self.lexicon.strengths:
            prefilter.add_word(entry.rstrip("*"))
        prefilter.make_automaton()
        token_cache = {}
        for text in texts:
            lines = (
                line
                for line in text.lower().splitlines()
                if next(prefilter.iter(line), None)
            )
            yield [
                clause for line in lines for clause in self._match(line, token_cache)
            ]

    def _match(
        self, line: str, token_cache: dict[str, tuple[str, float]]
    ) -> Iterator[tuple[float, str]]:
        """Yield abusive clauses, weighted by summed word strength times grammar path weight."""
        tokens = TOKEN_PATTERN.findall(line)
        token_cache.update(
            (token, self.lexicon.look_up(token))
            for token in tokens
            if token not in token_cache
        )
        roles, strengths = zip(*map(token_cache.get, tokens), (STOP, 0.0))
        start, strength, path_weight = 0, 0.0, 1.0
        for i, (output, arc_weight) in enumerate(
            self.grammar.run(_ignore_unpaired_quotes(roles))
        ):
            path_weight *= arc_weight
            if output in ABUSE:
                # A self-harm command is recognized one token after its verb.
                strength += strengths[i - 1 if roles[i] == SELF else i]
            elif output in CLAUSE_ENDS:
                if strength:
                    yield strength * path_weight, " ".join(tokens[start:i])
                start, strength, path_weight = i + 1, 0.0, 1.0


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    *,
    sample_size: int = 20_000,
    entries: int = 20_000,
) -> ToxicityModel:
    """Learn additional insults and fit the coefficients from labels with ``doc_id`` and ``toxic``.

    Uses at most ``sample_size`` documents and learns at most ``entries`` words and stems. The
    coefficients are fit leave-one-out: each document's own words are excluded from lexicon counts.
    Returns the untrained model unless both classes are present.
    """
    sample = labelled_sample(documents, labels, "toxic", sample_size)
    sample = materialize(repartition_evenly(_deduplicate_sample(sample)))
    counts = count_entries(sample, entries)
    toxic_features = _collect_features(
        sample.filter("label"), counts.lexicon(less_toxic=1)
    )
    clean_features = _collect_features(
        sample.filter("NOT label"), counts.lexicon(less_clean=1)
    )
    if not len(toxic_features) or not len(clean_features):
        return ToxicityModel()
    return ToxicityModel(
        counts.lexicon(), _fit_coefficients(toxic_features, clean_features)
    )


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score`` (0 to 1), ``predicted``, ``n_clauses`` and ``worst_clause`` without a shuffle.

    Only ``text`` is used, and it is not truncated. Null or empty text has no abusive clauses, and
    gets the same low score as any other text without them.
    """

    def score_batch(texts: pa.Array) -> tuple:
        texts = to_python_objects(texts)
        clauses_per_text = list(model.clauses(texts))
        scores = _sigmoid(
            _build_feature_matrix(texts, clauses_per_text) @ model.coefficients
        )
        worst_clauses = [
            max(clauses)[1] if clauses else None for clauses in clauses_per_text
        ]
        return (
            scores,
            (scores >= 0.5).astype(np.int32),
            list(map(len, clauses_per_text)),
            worst_clauses,
        )

    schema = "score double, predicted int, n_clauses long, worst_clause string"
    return with_arrow_columns(
        ensure_min_parallelism(documents), score_batch, schema, text_or_empty("text")
    )


def drop_toxic(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Drop rows that :func:`score_toxicity` predicts to be toxic, leaving the rest unchanged."""
    rows = documents.select("text", struct(*other_columns(documents, [])).alias("row"))
    return score_toxicity(rows, model).filter("predicted = 0").select("row.*")


def _ignore_unpaired_quotes(roles: tuple[str, ...]) -> tuple[str, ...]:
    """Treat an unclosed quotation mark, such as an inch symbol, as an ordinary word."""
    if roles.count(QUOTE) % 2 == 0:
        return roles
    last_quote = len(roles) - 1 - roles[::-1].index(QUOTE)
    return *roles[:last_quote], WORD, *roles[last_quote + 1 :]


def _deduplicate_sample(sample: DataFrame) -> DataFrame:
    """Keep one text per MinHash and label, or all words of a widely copied text would look toxic."""

    def compute_min_hash(texts: pa.Array) -> list[np.ndarray]:
        bags = build_shingle_bags(texts, DEDUP_SHINGLE_WORDS)
        return [np.array([bag.shingles[0] for bag in bags]).view(np.int64)]

    hashed = with_arrow_columns(
        sample, compute_min_hash, "least long", text_or_empty("text")
    )
    return hashed.groupBy("least", "label").agg(
        F.min(text_or_empty("text")).alias("text")
    )


def _collect_features(sample: DataFrame, lexicon: Lexicon) -> np.ndarray:
    model = ToxicityModel(lexicon)

    def extract_features(texts: pa.Array) -> np.ndarray:
        texts = to_python_objects(texts)
        return _build_feature_matrix(texts, model.clauses(texts)).T

    schema = "one double, worst double, total double, rate double"
    features = with_arrow_columns(
        sample.select("text"), extract_features, schema, col("text")
    ).drop("text")
    return np.column_stack(features.toArrow().columns)


def _build_feature_matrix(
    texts: Iterable[str], clauses_per_text: Iterable[list[tuple[float, str]]]
) -> np.ndarray:
    """Build a matrix with one row per text and one column per coefficient."""
    rows = []
    for text, clauses in zip(texts, clauses_per_text):
        total = sum(weight for weight, _ in clauses)
        rows.append(
            (max(clauses)[0], total, 100 * total / len(text.split()))
            if clauses
            else (0, 0, 0)
        )
    return np.column_stack([np.ones(len(rows)), np.log1p(rows)])


def _fit_coefficients(
    toxic_features: np.ndarray, clean_features: np.ndarray
) -> tuple[float, ...]:
    """Fit a logistic regression, using a fixed Hessian bound so that steps cannot overshoot."""
    features = np.vstack([toxic_features, clean_features])
    labels = np.repeat([1, 0], [len(toxic_features), len(clean_features)])
    prior = coefficients = np.array(DEFAULT_COEFFICIENTS)
    inverse_hessian_bound = np.linalg.inv(
        features.T @ features / 4 + REGULARIZATION_STRENGTH * np.eye(len(prior))
    )
    for _ in range(FITTING_STEPS):
        likelihood_gradient = features.T @ (labels - _sigmoid(features @ coefficients))
        prior_gradient = REGULARIZATION_STRENGTH * (prior - coefficients)
        coefficients = coefficients + inverse_hessian_bound @ (
            likelihood_gradient + prior_gradient
        )
    return tuple(coefficients.round(6).tolist())


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2
