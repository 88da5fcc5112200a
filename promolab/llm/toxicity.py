"""Toxic passages by maximum-scoring segment search.

Every word has a log-odds score between toxic and clean documents, smoothed by a
Dirichlet prior with the corpus' own word shares. One linear scan finds all
maximal segments of a text (Ruzzo and Tompa, "A linear time algorithm for finding
all maximal scoring subsequences", 1999). The best segment is put on a common
scale for texts of all lengths with the extreme-value law of such maxima
(Karlin and Altschul, 1990) and then turned into a probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from promolab.functions import ship_with_tasks
from promolab.llm.common import table
from promolab.session import materialize

ship_with_tasks(__name__)

#: Labelled documents the word scores are learned from, at most.
LABELLED_SAMPLE = 30_000
#: Words with a score of their own, at most; all others share one small penalty.
SCORED_WORDS = 20_000
#: Inflected words share the score of their stem: their first bytes, longest known first.
STEMS = (8, 7, 6, 5, 4)
PRIOR_WORDS = 500.0
#: A stem is scored if a likelihood-ratio test finds it this unevenly spread, and
#: its log-odds are this far from zero.
MIN_SURPRISE = 15.0
MIN_SCORE = 1.5
MAX_SCORE = 8.0
PENALTY = 0.05
TOXIC_FROM = 0.7
SIGNIFICANT = 0.01

_PLAIN = bytes(32 if chr(i) in "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~0123456789" or i < 32
               else i + 32 if 65 <= i < 91 else i for i in range(256))


def plain_words(raw: bytes) -> list[bytes]:
    """Lower-case words of a UTF-8 text without digits and punctuation."""
    return raw.translate(_PLAIN).split()


def maximal_segments(events: list[tuple[int, float, float]]) -> list[tuple[int, int, float]]:
    """All maximal scoring segments as ``(first, last, score)``.

    ``events`` holds the words with a positive score: position, running total
    before the word, running total after it.
    """
    found: list[tuple[float, float, int, int, int]] = []
    for position, low, high in events:
        first = position
        while True:
            j = len(found) - 1
            while j >= 0 and found[j][0] >= low:
                j = found[j][4]
            if j < 0 or found[j][1] >= high:
                found.append((low, high, first, position, j))
                break
            low, first = found[j][0], found[j][2]
            del found[j:]
    return [(first, last, high - low) for low, high, first, last, _ in found]


class WordScores(dict):
    """Scores of words, found by their longest scored stem and remembered."""

    def __init__(self, stems: dict[bytes, float], remember: int = 500_000) -> None:
        super().__init__()
        self.stems, self.remember = stems, remember

    def __missing__(self, word: bytes) -> float:
        if len(self) >= self.remember:
            self.clear()
        score = next((self.stems[s] for s in (word, *(word[:k] for k in STEMS)) if s in self.stems), -PENALTY)
        self[word] = score
        return score

    def __reduce__(self):
        return WordScores, (self.stems, self.remember)


@dataclass
class ToxicityModel:
    """``scores`` of word stems; ``decay`` and ``rate`` of the extreme-value
    law; ``slope`` and ``offset`` of the final probability."""

    scores: dict[bytes, float]
    decay: float = 1.0
    rate: float = 1.0
    slope: float = 1.0
    offset: float = -5.0

    def __post_init__(self) -> None:
        self.words = WordScores(self.scores)

    def segments(self, raw: bytes) -> tuple[int, list[tuple[int, int, float]]]:
        words = plain_words(raw)
        if not words:
            return 0, []
        score = np.fromiter(map(self.words.__getitem__, words), float, len(words))
        gains = np.flatnonzero(score > 0)
        if not len(gains):
            return len(words), []
        total = np.cumsum(score)
        return len(words), maximal_segments(
            [(int(i), float(total[i] - score[i]), float(total[i])) for i in gains])

    def evidence(self, best: float, n_words: int) -> float:
        """Log of 1 / expected number of equally good segments in clean text of
        this length; beyond 20 more evidence makes no difference."""
        return float(np.clip(self.decay * best - np.log(self.rate * max(n_words, 1)), -10, 20))

    def judge(self, raw: bytes) -> tuple[float, int, str]:
        """Probability, number of significant passages and their word ranges."""
        n, found = self.segments(raw)
        best = max((s for _, _, s in found), default=0.0)
        strong = [(a, b) for a, b, s in found if self.evidence(s, n) > -np.log(SIGNIFICANT)]
        p = 1 / (1 + np.exp(-np.clip(self.slope * self.evidence(best, n) + self.offset, -30, 30)))
        return float(p), len(strong), ",".join(f"{a}:{b + 1}" for a, b in strong)


def held_out(doc_id: Column) -> Column:
    """True for the third of documents whose labels are never learned from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1


def word_scores(rows: DataFrame) -> dict[bytes, float]:
    """Log-odds of the word stems of labelled texts (``text, toxic``).

    A word counts once per text, so one text that repeats it proves little.
    """
    @F.pandas_udf("array<binary>")
    def split(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield batch.map(lambda x: list(set(plain_words(bytes(x)))) if x is not None else [])

    words = (rows.select("toxic", F.explode(split(F.col("text").cast("binary"))).alias("word"))
             .groupBy("word").agg(F.count_if(F.col("toxic") == 1).alias("toxic"),
                                  F.count_if(F.col("toxic") == 0).alias("clean")))
    words = materialize(words)
    n = words.agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")).first()
    if not n["toxic"] or not n["clean"]:
        return {}
    total = n["toxic"] + n["clean"]
    stems = F.array_distinct(F.array("word", *[F.substring("word", 1, k) for k in STEMS]))
    counts = (words.select(F.explode(stems).alias("stem"), "toxic", "clean")
              .groupBy("stem").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")))
    both = F.col("toxic") + F.col("clean")
    prior = both * F.lit(PRIOR_WORDS / total)

    def log_odds(count: str) -> Column:
        return F.log((F.col(count) + prior) / (F.lit(n[count] + PRIOR_WORDS) - F.col(count) - prior))

    def surprise(count: str) -> Column:
        expected = both * F.lit(n[count] / total)
        return F.when(F.col(count) > 0, 2 * F.col(count) * F.log(F.col(count) / expected)).otherwise(0.0)

    scored = (counts.withColumn("score", log_odds("toxic") - log_odds("clean"))
              .withColumn("surprise", surprise("toxic") + surprise("clean"))
              .where((F.col("surprise") > MIN_SURPRISE) & (F.abs("score") > MIN_SCORE))
              .orderBy(F.col("surprise").desc(), "stem").limit(SCORED_WORDS).select("stem", "score"))
    return {bytes(r["stem"]): min(r["score"], MAX_SCORE) for r in scored.toLocalIterator()}


def fit_toxicity(docs: DataFrame, labels: DataFrame, sample: int = LABELLED_SAMPLE) -> ToxicityModel:
    """Learn from at most ``sample`` labelled documents outside the held-out third.

    Only the text is looked at. Without toxic or without clean examples no word
    has a score and every document gets the same low probability.
    """
    chosen = (labels.where(~held_out(F.col("doc_id")) & F.col("toxic").isNotNull()).select("doc_id", "toxic")
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample))
    # At most ``sample`` rows of two numbers, so this side is small at any corpus size.
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    model = ToxicityModel(word_scores(rows))
    if not model.scores:
        return model

    @F.pandas_udf("best double, n_words long")
    def best_segment(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in texts:
            found = [model.segments(bytes(x) if x is not None else b"") for x in batch]
            yield pd.DataFrame({"best": [max((s for _, _, s in x), default=0.0) for _, x in found],
                                "n_words": [n for n, _ in found]})

    seen = (rows.select("doc_id", "toxic", best_segment(F.col("text").cast("binary")).alias("b"))
            .select("doc_id", "toxic", "b.*").toPandas().sort_values("doc_id"))
    return calibrate(model, seen)


def calibrate(model: ToxicityModel, seen: pd.DataFrame) -> ToxicityModel:
    """Fit the extreme-value law on clean texts, then the probability on all."""
    clean = seen[seen["toxic"] == 0]
    tops = np.sort(clean["best"].to_numpy())
    high = tops[tops > 0]
    if len(high):
        # Excesses over a level are exponential with the law's decay.
        level = np.quantile(high, 0.5)
        model.decay = float(np.clip(1 / max((high[high >= level] - level).mean(), 1e-3), 0.05, 5))
        words = max(clean["n_words"].sum(), 1)
        model.rate = float((high >= level).sum() * np.exp(model.decay * level) / words)
    x = np.array([model.evidence(b, n) for b, n in zip(seen["best"], seen["n_words"], strict=True)])
    y, w = seen["toxic"].to_numpy(float), np.array([0.0, 1.0])
    centre, scale = x.mean(), max(x.std(), 1e-6)
    z = np.column_stack([np.ones(len(x)), (x - centre) / scale])
    w = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(z @ w, -30, 30)))
        gradient = z.T @ (y - p) - 0.1 * w
        curvature = (z * (p * (1 - p) + 1e-6)[:, None]).T @ z + 0.1 * np.eye(2)
        w += np.clip(np.linalg.solve(curvature, gradient), -2, 2)
    model.slope, model.offset = float(w[1] / scale), float(w[0] - w[1] * centre / scale)
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel, into: str = "toxicity") -> DataFrame:
    """Add a struct of ``score``, ``n_passages`` and ``passages`` (word ranges
    ``first:end``). Null and empty texts score like a text without toxic words."""
    @F.pandas_udf("score double, n_passages int, passages string")
    def judge(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in texts:
            yield pd.DataFrame([model.judge(bytes(x) if x is not None else b"") for x in batch],
                               columns=["score", "n_passages", "passages"])

    return docs.withColumn(into, judge(F.col("text").cast("binary")))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document in ``documents``."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    model = fit_toxicity(docs, table(spark, data_dir, "labels"))
    return (score_toxicity(docs, model)
            .select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "toxicity.*")
            .withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int"))
            .select("doc_id", "held_out", "score", "predicted", "n_passages", "passages"))
