"""Quality rules with an isolation forest on rule statistics.

Fixed rules reject very short and very repetitive texts. Everything else is
judged by an isolation forest (Liu, Ting and Zhou, "Isolation forest", 2008): a
document whose rule statistics are separated from those of good documents after
few random splits is an anomaly. The forest is grown on labelled good documents,
and the score that divides good from bad is calibrated on other labelled rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from promolab.functions import ship_with_tasks
from promolab.llm.common import mix64, table

ship_with_tasks(__name__)

SYMBOLS = b"#*$%&|<>"
MIN_WORDS = 20
WINDOW = 8
MAX_REPEAT_PERCENT = 30
#: Labelled documents the forest and its threshold are fitted on, at most.
LABELLED_SAMPLE = 20_000
TREES = 128
TREE_ROWS = 256

STATS_TYPE = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
              "n_upper long, n_marks long")


def repeated_words(words: list[bytes], window: int = WINDOW) -> int:
    """Words inside runs of ``window`` words that occur twice or more in the text."""
    n = len(words) - window + 1
    if n < 2:
        return 0
    numbers: dict[bytes, int] = {}
    ids = np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.uint64, len(words))
    if len(numbers) == len(words):
        return 0
    keys = np.zeros(n, np.uint64)
    for i in range(window):
        keys = mix64(keys + ids[i:i + n] + np.uint64(1))
    order = np.argsort(keys, kind="stable")
    same = keys[order[1:]] == keys[order[:-1]]
    if not same.any():
        return 0
    found = np.zeros(n, bool)
    found[order[1:][same]] = True
    found[order[:-1][same]] = True
    edges = np.zeros(len(words) + 1, np.int64)
    starts = np.flatnonzero(found)
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + window, -1)
    return int((np.cumsum(edges[:-1]) > 0).sum())


def text_statistics(raw: bytes) -> tuple[int, ...]:
    """The statistics of one UTF-8 text, in the order of ``STATS_TYPE``."""
    words = raw.split()
    # Every byte but a continuation byte starts a code point.
    joined = b"".join(words)
    chars = len(joined) - len(joined.translate(None, bytes(range(0x00, 0x80)) + bytes(range(0xC0, 0x100))))
    lines = [x for x in raw.split(b"\n") if x and not x.isspace()]
    return (len(words), chars, len(raw) - len(raw.translate(None, SYMBOLS)), len(lines) - len(set(lines)),
            repeated_words(words), len(raw) - len(raw.translate(None, bytes(range(65, 91)))),
            len(raw) - len(raw.translate(None, b"!?")))


def with_statistics(docs: DataFrame, into: str = "rules") -> DataFrame:
    """Add a struct of rule statistics of ``text`` (a null text counts as empty)."""
    names = [x.split()[0] for x in STATS_TYPE.split(", ")]

    @F.pandas_udf(STATS_TYPE)
    def statistics(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in texts:
            yield pd.DataFrame([text_statistics(bytes(x) if x is not None else b"") for x in batch], columns=names)

    return docs.withColumn(into, statistics(F.col("text").cast("binary")))


def features(stats: pd.DataFrame) -> np.ndarray:
    """Word length and the shares of symbols, repeated words, capitals and marks.

    Repeated lines are left to the fixed rules: their words count as repeated
    already, and good documents do repeat a line now and then.
    """
    words = np.maximum(stats["n_words"].to_numpy(float), 1)
    chars = np.maximum(stats["word_chars"].to_numpy(float), 1)
    return np.column_stack([
        np.log(chars / words), stats["n_symbols"] / words, stats["n_repeat_words"] / words,
        stats["n_upper"] / chars, stats["n_marks"] / words])


@dataclass
class Forest:
    """Random splits as arrays: ``feature`` is -1 at a leaf, ``length`` the path length there."""

    feature: np.ndarray
    split: np.ndarray
    length: np.ndarray
    depth: int
    threshold: float = np.inf

    def score(self, x: np.ndarray) -> np.ndarray:
        """Anomaly score in (0, 1); near 1 for rows that few splits isolate."""
        total = np.zeros(len(x))
        rows = np.arange(len(x))
        for feature, split, length in zip(self.feature, self.split, self.length, strict=True):
            node = np.zeros(len(x), np.int64)
            for _ in range(self.depth):
                f = feature[node]
                right = x[rows, np.maximum(f, 0)] >= split[node]
                node = np.where(f < 0, node, 2 * node + 1 + right)
            total += length[node]
        return 2.0 ** (-total / len(self.feature) / average_path(TREE_ROWS))


def average_path(n: int) -> float:
    """Mean depth of an unsuccessful search among ``n`` rows."""
    return 0.0 if n < 2 else 2 * (np.log(n - 1) + 0.5772156649) - 2 * (n - 1) / n if n > 2 else 1.0


def grow_forest(x: np.ndarray, spread: np.ndarray, trees: int = TREES, rows: int = TREE_ROWS,
                seed: int = 5) -> Forest:
    """Isolation trees over samples of ``x``.

    Splits are drawn over the range of the node's rows widened by ``spread``
    per feature, so values outside the range of good documents are cut off
    early even where all good documents are alike.
    """
    rng = np.random.default_rng(seed)
    depth = int(np.ceil(np.log2(rows)))
    size = 2 ** (depth + 1) - 1
    feature, split, length = np.full((trees, size), -1), np.zeros((trees, size)), np.zeros((trees, size))
    for t in range(trees):
        nodes = [(0, x[rng.choice(len(x), min(rows, len(x)), replace=False)], 0)]
        while nodes:
            node, part, level = nodes.pop()
            if level == depth or len(part) <= 1:
                length[t, node] = level + average_path(len(part))
                continue
            f = rng.integers(x.shape[1])
            low, high = part[:, f].min() - spread[f], part[:, f].max() + spread[f]
            cut = rng.uniform(low, high)
            feature[t, node], split[t, node] = f, cut
            right = part[:, f] >= cut
            nodes += [(2 * node + 1, part[~right], level + 1), (2 * node + 2, part[right], level + 1)]
    return Forest(feature, split, length, depth)


def best_threshold(scores: np.ndarray, good: np.ndarray) -> float:
    """The score that misjudges the fewest rows, halfway to the next score."""
    order = np.argsort(scores, kind="stable")
    s, g = scores[order], good[order]
    wrong = np.concatenate([[0], np.cumsum(~g)]) + (g.sum() - np.concatenate([[0], np.cumsum(g)]))
    wrong[1:-1][s[1:] == s[:-1]] = len(s) + 1
    best = int(len(wrong) - 1 - np.argmin(wrong[::-1]))
    return float(np.inf if best == len(s) else s[0] - 1e-9 if best == 0 else (s[best - 1] + s[best]) / 2)


def fit_forest(docs: DataFrame, labels: DataFrame, sample: int = LABELLED_SAMPLE) -> Forest | None:
    """Fit on at most ``sample`` labelled documents, chosen by a hash of their id.

    Half of the good ones grow the forest, the rest and the bad ones set the
    threshold. Without good labelled documents there is no forest, and only
    the fixed rules decide; without bad ones nothing is an anomaly.
    """
    chosen = (labels.where("quality is not null and doc_id is not null").select("doc_id", "quality")
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample))
    # At most ``sample`` rows of two numbers, so this side is small at any corpus size.
    known = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    rows = with_statistics(known).select("doc_id", "quality", "rules.*").toPandas().sort_values("doc_id")
    rows = rows[~base_failed(rows)]
    x, good = features(rows), (rows["quality"] == 1).to_numpy()
    if good.sum() < 2:
        return None
    grows = good & (np.cumsum(good) % 2 == 0)
    spread = np.maximum(x[good].std(axis=0), 0.01)
    forest = grow_forest(x[grows], spread)
    forest.threshold = best_threshold(forest.score(x[~grows]), good[~grows])
    return forest


def base_failed(stats: pd.DataFrame) -> pd.Series:
    return ((stats["n_words"] < MIN_WORDS)
            | (100 * stats["n_repeat_words"] > MAX_REPEAT_PERCENT * stats["n_words"]))


def judge_quality(docs: DataFrame, forest: Forest | None, into: str = "rules") -> DataFrame:
    """Add a struct of statistics, ``base_failed``, ``anomaly`` and ``kept``.

    Every row is judged on its whole text; a null or empty text has no words and
    fails the fixed rules. A column already named ``into`` is replaced.
    """
    @F.pandas_udf(STATS_TYPE + ", base_failed boolean, anomaly double, kept boolean")
    def verdict(stats: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in stats:
            failed = base_failed(batch)
            anomaly = forest.score(features(batch)) if forest else np.zeros(len(batch))
            limit = forest.threshold if forest else np.inf
            yield batch.assign(base_failed=failed, anomaly=anomaly, kept=~failed & (anomaly <= limit))

    return with_statistics(docs, into).withColumn(into, verdict(F.col(into)))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule statistics and verdict of every document in ``documents``."""
    docs = table(spark, data_dir, "documents")
    forest = fit_forest(docs, table(spark, data_dir, "labels"))
    return judge_quality(docs.select("doc_id", "text"), forest).select("doc_id", "rules.*")
