"""Toxicity scores from a weighted grammar over clauses.

A first transducer turns words into classes: insult, threat, person addressed, negation,
reported speech, end of a clause.  Further transducers rewrite a clause's string of classes: an
insult under a negation or in reported speech weakens, one with a target in the same clause
strengthens.  What a text's clauses come out as, not its single words, is weighted into a score.
The small closed classes and common insults are given; further insults and the weights are learned
from labelled texts.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logsleuth.llm.segments import SegmentCache

#: Labelled texts used for learning at most, taken in an order that does not depend on their content.
SAMPLE_ROWS = 20_000
#: Labelled toxic texts that an insult must occur in, and the share of its texts that must be toxic.
LEAST_TEXTS, PURITY = 4, 0.9
#: Terms that each toxic text should be explained by; texts often hold several insults.
TERMS_PER_TEXT = 4
#: Lengths of word beginnings that can stand for all words that start so.
STEMS = (4, 5, 6)

#: Words of the closed classes in English, German, French and Spanish.
INSULTS = (
    "idiot idiots stupid moron morons dumb fool fools loser losers scum trash garbage worthless pathetic disgusting clown jerk "
    "dumm dummkopf trottel depp versager abschaum wertlos erbärmlich widerlich imbécile crétin débile minable abruti ordure "
    "idiota estúpido estúpida imbécil tonto tonta basura patético asqueroso inútil"
)
THREATS = "kill hurt destroy punish burn attack töten schlagen vernichten tuer frapper détruire matar golpear destruir"
TARGETS = "you your they them du dich dein ihr euch sie tu toi ton vous votre ils tú usted ustedes ellos vosotros"
NEGATIONS = "not no never isn't aren't don't nicht kein keine nie pas jamais ne nunca jamás"
REPORTS = "said says quoted called wrote sagte schrieb nannte dit écrit appelé dijo escribió llamó"

EDGES = " \t\"'«»„“”‚‘’()[]{}*_-|.,;:!?…\\/"
CLAUSE_END = tuple(".,;:!?…")
OUTCOMES = ("insult", "targeted insult", "weakened insult", "threat", "targeted threat", "weakened threat")


class Transducer:
    """A finite-state rewriter: arcs map (state, symbol) to (next state, output); others copy the symbol."""

    def __init__(self, arcs: dict[tuple[int, str], tuple[int, str]]):
        self.arcs = arcs

    def __call__(self, symbols: str) -> str:
        state, out = 0, []
        for symbol in symbols:
            state, written = self.arcs.get((state, symbol), (state, symbol))
            out.append(written)
        return "".join(out)


# Classes: i insult, k threat, t target, n negation, r reported speech.  Outcomes: capital with a target, w and v weakened.
WEAKEN = Transducer({(0, "n"): (1, ""), (0, "r"): (1, ""), (1, "n"): (1, ""), (1, "r"): (1, ""), (1, "i"): (1, "w"), (1, "k"): (1, "v")})
AIM = Transducer({(0, "t"): (1, "t"), (1, "i"): (1, "I"), (1, "k"): (1, "K")})
OUTPUT = "iIwkKv"


def clause_outcomes(clause: str) -> tuple[int, ...]:
    """How often each outcome occurs in a clause, given as its string of classes."""
    # A target counts wherever it stands in the clause, so the clause is read in both directions.
    read = AIM(AIM(WEAKEN(clause))[::-1]) if "t" in clause else WEAKEN(clause)
    return tuple(read.count(symbol) for symbol in OUTPUT)


@dataclass
class Grammar:
    """Learned insults (whole words, and word beginnings marked by ``*``) and the weights of the outcomes."""

    insults: frozenset[str] = frozenset()
    weights: list[float] = field(default_factory=lambda: [0.0] * (len(OUTCOMES) + 1))
    bias: float = -20.0

    def __post_init__(self):
        self.classes = {w: c for c, words in (("t", TARGETS), ("n", NEGATIONS), ("r", REPORTS), ("k", THREATS)) for w in words.split()}
        self.words = SegmentCache(self._class_of, 300_000)
        self.clauses = SegmentCache(clause_outcomes, 100_000)

    def __reduce__(self):
        return Grammar, (self.insults, self.weights, self.bias)

    def _class_of(self, token: str) -> str:
        word = token.strip(EDGES)
        insult = word in self.insults or any(word[:n] + "*" in self.insults for n in STEMS)
        return ("i" if insult else self.classes.get(word, "")) + ("." if token.endswith(CLAUSE_END) else "")

    def features(self, text: str) -> list[float]:
        """Damped counts of the outcomes, and their density."""
        words = text.lower().split()
        symbols = "".join(map(self.words.__getitem__, words))
        if "i" not in symbols and "k" not in symbols:
            return [0.0] * (len(OUTCOMES) + 1)
        counts = [sum(c) for c in zip(*(self.clauses[clause] for clause in symbols.split(".")))]
        return [*map(math.log1p, counts), math.log1p(100.0 * sum(counts) / len(words))]

    def score(self, text: str) -> float:
        total = self.bias + sum(w * x for w, x in zip(self.weights, self.features(text)))
        return 1.0 / (1.0 + math.exp(-max(-500.0, min(500.0, total))))


def _terms(text: Column) -> Column:
    """The distinct words and word beginnings of a text."""
    words = F.array_distinct(F.transform(F.split(F.lower(text), r"\s+"), lambda w: F.btrim(w, F.lit(EDGES))))
    words = F.filter(words, lambda w: F.length(w) > 2)

    def beginnings(length: int) -> Column:
        return F.transform(F.filter(words, lambda w: F.length(w) >= length), lambda w: F.concat(F.substring(w, 1, length), F.lit("*")))

    stems = [beginnings(length) for length in STEMS]
    return F.array_distinct(F.concat(words, *stems))


def _lexicon(sample: DataFrame) -> list[str]:
    """Terms that between them explain the toxic texts: each next one occurs in the most texts that still lack some."""
    terms = sample.select("row", "toxic", F.explode(_terms(F.col("text"))).alias("term"))
    pure = (
        terms.groupBy("term").agg(F.sum("toxic").alias("toxic_texts"), F.count("*").alias("texts"))
        .where((F.col("toxic_texts") >= LEAST_TEXTS) & (F.col("toxic_texts") >= PURITY * F.col("texts")))
    )
    holders = terms.where("toxic = 1").join(pure, "term").groupBy("term").agg(F.collect_set("row").alias("rows")).collect()
    left = {r["term"]: set(r["rows"]) for r in holders}
    found: Counter = Counter()
    chosen: list[str] = []
    while left:
        term = min(left, key=lambda t: (-len(left[t]), -len(t), t))
        texts = left.pop(term)
        chosen.append(term)
        found.update(texts)
        done = {row for row in texts if found[row] >= TERMS_PER_TEXT}
        if done:
            left = {t: lacking for t, rows in left.items() if len(lacking := rows - done) >= LEAST_TEXTS}
    return chosen


def _fit(features: np.ndarray, toxic: np.ndarray, penalty: float = 1.0) -> np.ndarray:
    """Weights of a logistic regression by Newton steps; the last one is the bias."""
    x = np.hstack([features, np.ones((len(features), 1))])
    weights = np.zeros(x.shape[1])
    ridge = np.diag([penalty] * features.shape[1] + [1e-3])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        step = np.linalg.solve((x.T * (p * (1 - p) + 1e-9)) @ x + ridge, x.T @ (toxic - p) - ridge @ weights)
        weights = weights + step
        if np.abs(step).max() < 1e-6:
            break
    return weights


def learn_grammar(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "toxic", sample_rows: int = SAMPLE_ROWS) -> Grammar:
    """Learn from the texts of ``docs`` that ``labels`` marks with 0 or 1.

    At most ``sample_rows`` labels are used, so they are small enough to send to every task.  Rows with a
    null key, text or label are left out.  Without any toxic text every text scores near 0.
    """
    spark = docs.sparkSession
    row = F.xxhash64("key").alias("row")
    chosen = labels.select(F.col(key).alias("key"), F.col(label).cast("int").alias("toxic")).where(F.col("toxic").isin(0, 1))
    chosen = chosen.orderBy(row, "toxic").limit(sample_rows)
    texts = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).where(F.col("text").isNotNull())
    sample = texts.join(F.broadcast(chosen), "key").select("text", "toxic", row)
    sample = sample.repartition(spark.sparkContext.defaultParallelism, "row").checkpoint()
    insults = [*INSULTS.split(), *_lexicon(sample)]
    grammar = Grammar(frozenset(insults))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column("toxic"), pa.array([grammar.features(t.as_py()) for t in batch.column("text")], pa.list_(pa.float64()))], ["toxic", "features"])

    seen = sample.mapInArrow(rows, "toxic int, features array<double>").toPandas()
    if not seen["toxic"].any():
        return Grammar()
    *weights, bias = _fit(np.vstack(seen["features"]), seen["toxic"].to_numpy(float)).tolist()
    return Grammar(frozenset(insults), weights, bias)


def score_texts(docs: DataFrame, grammar: Grammar, text: str = "text", score: str = "score") -> DataFrame:
    """Add the toxicity (0 to 1) of each whole text as a column; null texts score like empty ones.

    A column that already has the name of ``score`` is replaced.
    """
    docs = docs.drop(score)
    at = docs.columns.index(text)
    schema = T.StructType([*docs.schema.fields, T.StructField(score, T.DoubleType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = pa.array([grammar.score(t.as_py() or "") for t in batch.column(at)], pa.float64())
            yield pa.RecordBatch.from_arrays([*batch.columns, scores], schema=pa.schema([*batch.schema, pa.field(score, pa.float64())]))

    return docs.mapInArrow(run, schema)
