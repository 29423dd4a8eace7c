"""Score toxicity using clauses matched by a weighted grammar rather than isolated words.

Labels are used to extend the lexicon with corpus-specific insults and to calibrate how much matched
weight makes a document toxic. Without labels, the built-in lexicon and calibration are used as is.
"""

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field, replace
from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    col,
    concat,
    count,
    exp,
    explode,
    greatest,
    length,
    lit,
    log1p,
    substring,
    when,
    zeroifnull,
)

from regilink.llm.batches import apply_text_udf, iter_text_slices
from regilink.llm.boosting import logistic
from regilink.llm.folds import sample_labelled_texts
from regilink.llm.grammar import (
    Symbol,
    build_clause_grammar,
    match_clauses,
    mask_unmatched_quotes,
)
from regilink.sources.scratch import materialize

MAX_TRAINING_ROWS = 20_000
TOXICITY_THRESHOLD = 0.5

# The word classes of the grammar and their weights, in English, French, German and Spanish.
WORD_CLASSES = {
    (
        Symbol.INSULT,
        1.0,
    ): """asshole bastard cretin dumbass idiot idiots imbecile jerk loser losers
        moron morons scum scumbag stupid abruti connard crétin imbécile salaud arschloch dummkopf
        trottel vollidiot estúpido gilipollas idiota imbécil""",
    (
        Symbol.INSULT,
        0.5,
    ): """clown disgusting dumb fool garbage pathetic pig trash ugly useless
        vermin worthless minable ordure abschaum dumm basura inútil tonto""",
    (
        Symbol.INTENSIFIER,
        1.0,
    ): """absolute bloody complete damn filthy fucking total utter sale
        verdammter maldito""",
    (
        Symbol.VIOLENCE,
        1.0,
    ): """hurt kill lynch murder punch shoot stab strangle torture frapper tuer
        erschießen töten umbringen golpear matar""",
    (
        Symbol.INTENT,
        1.0,
    ): """going gonna ll shall should want will allons vais werde werden vamos
        voy""",
    (
        Symbol.TARGET,
        1.0,
    ): """you your yourself yourselves te toi tu vous dein dich dir du euch eres
        tú usted vosotros""",
    (
        Symbol.NEGATION,
        1.0,
    ): """cannot neither never no nobody nor not jamais pas kein keine nicht
        niemals nunca""",
    (
        Symbol.REPORT,
        1.0,
    ): """called claimed quoted reported said says shouted told wrote déclaré dit
        nannte sagte schrieb dijo escribió llamó""",
    (Symbol.QUOTE, 1.0): '" “ ” „ « »',
    (Symbol.COMMA, 1.0): ",",
    (Symbol.CLAUSE_END, 1.0): ". ! ? ; but however mais aber pero",
}

_TOKEN_PATTERN = re.compile(r"\w+(?:['’]t\b)?|[.!?;,\n\"“”„«»]")
_NEGATION_SUFFIXES = ("n't", "n’t")
_DEFAULT_WORD_CLASS = (int(Symbol.OTHER), 1.0)

# A learned term is either a whole word with a trailing space or a stem (a prefix of longer words).
_STEM_LENGTHS = range(4, 11)

# Minimum fraction of a learned term's occurrences that must be in toxic documents. The term's
# weight is its smoothed precision squared.
_MIN_PRECISION = 0.6

_MATCHES_SCHEMA = (
    "n_tokens long, clauses array<struct<kind: string, weight: double, text: string>>"
)
_CLAUSE_ARROW_TYPE = pa.struct(
    {"kind": pa.string(), "weight": pa.float64(), "text": pa.string()}
)


@dataclass(frozen=True)
class ToxicityModel:
    """Learned insult terms with their weights, and the coefficients of the document score.

    The coefficients are the intercept, followed by those for the log of the matched weight and the
    log of the matched weight per 100 tokens.
    """

    terms: dict[str, float] = field(default_factory=dict)
    coefficients: tuple[float, ...] = (-5.0, 2.5, 2.0)


def _tokens(text: bytes) -> list[str]:
    return _TOKEN_PATTERN.findall(text.decode(errors="replace").lower() + "\n")


def _match_grammar(terms: dict[str, float]) -> Column:
    """Return a struct column with the token count and matched clauses of ``text``."""
    grammar = build_clause_grammar()
    lexicon = {
        word: (int(symbol), weight)
        for (symbol, weight), words in WORD_CLASSES.items()
        for word in words.split()
    } | {"\n": (int(Symbol.LINE_END), 1.0)}
    prefixes = {term[: _STEM_LENGTHS[0]].strip() for term in terms}

    def classify(token: str) -> tuple[int, float]:
        symbol, weight = entry = lexicon.get(token, _DEFAULT_WORD_CLASS)
        if token[: _STEM_LENGTHS[0]] in prefixes and symbol in (
            Symbol.OTHER,
            Symbol.INSULT,
        ):
            stems = (token[:n] for n in _STEM_LENGTHS if n < len(token))
            learned_weight = max(terms.get(term, 0) for term in (f"{token} ", *stems))
            if learned_weight > (weight if symbol else 0):
                return int(Symbol.INSULT), learned_weight
        return (
            (int(Symbol.NEGATION), 1.0) if token.endswith(_NEGATION_SUFFIXES) else entry
        )

    def match_batch(texts: list[bytes]) -> pa.Array:
        documents = list(map(_tokens, texts))
        classes = {token: classify(token) for token in set().union(*documents)}
        triggers = (Symbol.INSULT, Symbol.VIOLENCE)
        trigger_tokens = {
            token for token, (symbol, _) in classes.items() if symbol in triggers
        }
        clauses = [
            (
                [
                    (
                        clause.kind,
                        clause.weight,
                        " ".join(tokens[clause.start : clause.end]),
                    )
                    for clause in match_clauses(
                        grammar, mask_unmatched_quotes(map(classes.get, tokens))
                    )
                ]
                if not trigger_tokens.isdisjoint(tokens)
                else []
            )
            for tokens in documents
        ]
        columns = pa.array(map(len, documents), pa.int64()), pa.array(
            clauses, pa.list_(_CLAUSE_ARROW_TYPE)
        )
        return pa.StructArray.from_arrays(columns, ["n_tokens", "clauses"])

    return apply_text_udf(match_batch, _MATCHES_SCHEMA, "text")


def _build_features(matches: Column) -> list[Column]:
    weight = aggregate(matches["clauses"]["weight"], lit(0.0), lambda acc, x: acc + x)
    # Floor the length at 100 tokens so a single offensive word does not flag a short text as toxic.
    density = 100 * weight / greatest(matches["n_tokens"], lit(100))
    return [lit(1.0), log1p(weight), log1p(density)]


def _learn_terms(labelled: DataFrame) -> dict[str, float]:
    """Learn weights for words and stems that are significantly associated with toxic documents.

    The log-likelihood ratio threshold grows with vocabulary size to correct for multiple testing.
    """

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in iter_text_slices(batches):
            counts_by_label = Counter(), Counter()
            for text, label in zip(texts, rows["label"].to_pylist()):
                counts_by_label[label].update(set(_tokens(text)))
            for label, counts in enumerate(counts_by_label):
                doc_freq = np.array(list(counts.values()), np.int64)
                words = pa.array(counts.keys(), pa.string())
                yield pa.record_batch(
                    {"word": words, "uses": doc_freq, "toxic": label * doc_freq}
                )

    sums = F.sum("uses").alias("uses"), F.sum("toxic").alias("toxic")
    words = labelled.distinct().mapInArrow(
        count_words, "word string, uses long, toxic long"
    )
    words = materialize(words.groupBy("word").agg(*sums), "words")
    total_uses, total_toxic, vocab_size = words.agg(*sums, count("*")).first()
    if not total_toxic or total_toxic >= _MIN_PRECISION * total_uses:
        return {}

    stems = (when(length("word") > n, substring("word", 1, n)) for n in _STEM_LENGTHS)
    candidate_terms = array_compact(array(concat("word", lit(" ")), *stems))
    base_rate = total_toxic / total_uses
    precision = col("toxic") / col("uses")
    log_likelihood_ratio = col("toxic") * F.log(precision / base_rate) + zeroifnull(
        (col("uses") - col("toxic")) * F.log((1 - precision) / (1 - base_rate))
    )
    terms = (
        words.select(explode(candidate_terms).alias("term"), "uses", "toxic")
        .groupBy("term")
        .agg(*sums, F.max("toxic").alias("by_one_word"))
        .filter(
            (precision >= _MIN_PRECISION) & (log_likelihood_ratio >= log(vocab_size))
        )
        # Reject stems dominated by one word; otherwise "pathetic" would mark "paths" as an insult.
        .filter(col("term").endswith(" ") | (2 * col("by_one_word") <= col("toxic")))
        .select("term", (col("toxic") / (col("uses") + 1)) ** 2)
    )
    return dict(terms.collect())


def _fit_calibration(
    features: np.ndarray, labels: np.ndarray, prior: np.ndarray
) -> np.ndarray:
    """Fit a logistic regression with L2 regularization towards ``prior``.

    Updates use a fixed upper bound on the Hessian, so they cannot overshoot.
    """
    inv_hessian_bound = np.linalg.inv(features.T @ features / 4 + np.eye(len(prior)))
    coefficients = prior.copy()
    for _ in range(1_000):
        errors = logistic(features @ coefficients) - labels
        coefficients -= inv_hessian_bound @ (errors @ features + coefficients - prior)
    return coefficients


def train_toxicity_model(
    documents: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS
) -> ToxicityModel:
    """Train a model to predict ``labels.toxic`` on up to ``max_rows`` hash-sampled documents."""
    labelled = sample_labelled_texts(documents, labels, "toxic", max_rows)
    model = ToxicityModel(_learn_terms(labelled))
    matched = labelled.select("label", _match_grammar(model.terms).alias("matches"))
    table = matched.select(*_build_features(col("matches")), "label").toArrow()
    rows = np.column_stack([column.to_numpy() for column in table.columns])
    rows = rows[np.lexsort(rows.T)]
    fitted = _fit_calibration(rows[:, :-1], rows[:, -1], np.array(model.coefficients))
    return replace(model, coefficients=tuple(fitted.tolist()))


def score_toxicity(
    documents: DataFrame,
    model: ToxicityModel = ToxicityModel(),
    threshold: float = TOXICITY_THRESHOLD,
) -> DataFrame:
    """Add the ``clauses`` matched in the full ``text``, a ``score`` (0 to 1) and ``predicted``.

    Each clause has a ``kind``, a ``weight`` and its tokens as ``text``. All rows are preserved and
    no shuffle is needed. Null or empty text has no clauses and gets the baseline score. Identical
    texts get identical scores. Existing columns with any of the three names are overwritten.
    """
    matched = documents.withColumn("clauses", _match_grammar(model.terms))
    logit = sum(
        c * feature
        for c, feature in zip(model.coefficients, _build_features(col("clauses")))
    )
    return (
        matched.withColumn("score", 1 / (1 + exp(-logit)))
        .withColumn("predicted", (col("score") >= threshold).cast("int"))
        .withColumn("clauses", col("clauses")["clauses"])
    )
