"""Stretches of text that repeat themselves over and over, and texts without them.

A suffix automaton grows by one word at a time. Its states hang together by suffix
links, and every state remembers where its strings ended last. A new word gives all
suffixes of the text so far a new last end: one path from the newest state to the
root. That path falls into segments of equal last end, and a segment whose longest
string is longer than the distance between its last and its new end is a repetition
with that distance as period. Link-cut trees keep each segment in a splay tree, so a
path costs as much as it has segments, also for a text of one word repeated.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from promolab.functions import ship_with_tasks

ship_with_tasks(__name__)

#: Words that a run has at least.
MIN_WORDS = 24
#: Times that a run holds its period at least; below 2 a repetition need not be found.
MIN_EXPONENT = 3

_RESULT = "struct<runs:array<struct<start:bigint,length:bigint,period:bigint>>,text:string>"


class SegmentForest:
    """Suffix links of an automaton, cut into path segments of equal last end.

    Each segment is a splay tree ordered by string length, whose root knows the
    segment's last end. Node 0, the root of the automaton, belongs to no segment.
    """

    def __init__(self, nodes: int):
        self.left = [0] * nodes
        self.right = [0] * nodes
        self.up = [0] * nodes
        self.last_end = [-1] * nodes

    def lift(self, x: int) -> None:
        """Make ``x`` the root of its segment's splay tree."""
        left, right, up, last_end = self.left, self.right, self.up, self.last_end
        while True:
            y = up[x]
            on_left = left[y] == x
            if not y or not (on_left or right[y] == x):
                return
            z = up[y]
            y_on_left = left[z] == y
            if z and (y_on_left or right[z] == y):
                if on_left == y_on_left:
                    self._rotate(y, z, y_on_left)
                    self._rotate(x, y, on_left)
                else:
                    self._rotate(x, y, on_left)
                    self._rotate(x, z, y_on_left)
            else:
                last_end[x] = last_end[y]
                self._rotate(x, y, on_left)
                return
            last_end[x] = last_end[z]

    def _rotate(self, x: int, y: int, on_left: bool) -> None:
        """Swap ``x`` with its parent ``y``."""
        left, right, up = self.left, self.right, self.up
        z = up[y]
        if on_left:
            inner = left[y] = right[x]
            right[x] = y
        else:
            inner = right[y] = left[x]
            left[x] = y
        if inner:
            up[inner] = y
        if z:
            if left[z] == y:
                left[z] = x
            elif right[z] == y:
                right[z] = x
        up[x], up[y] = z, x

    def insert_above(self, new: int, node: int) -> None:
        """Put ``new`` between ``node`` and its suffix link, into the same segment."""
        self.lift(node)
        above = self.left[new] = self.left[node]
        if above:
            self.up[above] = new
        self.left[node] = new
        self.up[new] = node

    def recolour(self, leaf: int, link: int, end: int) -> Iterator[tuple[int, int]]:
        """Hang a new ``leaf`` below ``link`` and give its whole path the last end ``end``.

        Yields the deepest node on the path of every former segment and its last end.
        """
        below, x = leaf, link
        self.up[leaf] = link
        while x:
            self.lift(x)
            before = self.last_end[x]
            yield x, before
            deeper = self.right[x]
            if deeper:
                self.last_end[deeper] = before
            self.right[x] = below
            below, x = x, self.up[x]
        self.last_end[below] = end


def find_runs(words: list, min_words: int = MIN_WORDS, min_exponent: int = MIN_EXPONENT) -> list[tuple[int, int, int]]:
    """``(start, length, period)`` of every run, by start and then period.

    A run has words ``period`` apart equal, no smaller period, at least
    ``min_words`` words and ``min_exponent`` periods, and cannot be extended.
    """
    n = len(words)
    codes: dict = {}
    text = [codes.setdefault(w, len(codes)) for w in words]
    forest = SegmentForest(2 * n + 2)
    following: list[dict[int, int]] = [{}]
    link, length = [-1], [0]
    runs = []
    last = 0
    for end, word in enumerate(text):
        new = len(link)
        following.append({})
        length.append(end + 1)
        link.append(0)
        state = last
        while state >= 0 and word not in following[state]:
            following[state][word] = new
            state = link[state]
        if state >= 0:
            known = following[state][word]
            if length[known] > length[state] + 1:
                # Only the shorter strings of this state end here too, so they get their own.
                short = len(link)
                following.append(following[known].copy())
                length.append(length[state] + 1)
                link.append(link[known])
                forest.insert_above(short, known)
                link[known] = short
                while state >= 0 and following[state].get(word) == known:
                    following[state][word] = short
                    state = link[state]
                known = short
            link[new] = known
        for node, before in forest.recolour(new, link[new], end):
            period, repeated = end - before, length[node]
            if (repeated >= (min_exponent - 1) * period and repeated + period >= min_words
                    and (end + 1 == n or text[end + 1] != text[end + 1 - period])):
                runs.append((end + 1 - repeated - period, repeated + period, period))
        last = new
    return sorted(runs, key=lambda run: (run[0], run[2]))


def drop_repeats(words: list, runs: list[tuple[int, int, int]]) -> list:
    """The words without those that any run holds after its first period."""
    kept, done = [], 0
    for start, stop in sorted((start + period, start + length) for start, length, period in runs):
        kept += words[done:start]
        done = max(done, stop)
    return kept + words[done:]


def collapse_runs(docs: DataFrame, text: str = "text", into: str = "collapsed", min_words: int = MIN_WORDS,
                  min_exponent: int = MIN_EXPONENT) -> DataFrame:
    """Add the struct ``into`` with the ``runs`` of each text and the ``text`` left without their repeats.

    Words are what white space (space, tab, LF, VT, FF, CR) separates; the text left
    joins them by single spaces. A null or empty text has no runs and an empty text
    left. Every row is treated by itself, so repeated rows stay; other columns stay
    too, except one named like ``into``, which is replaced. One task holds one text's
    automaton at a time, some 700 bytes per word.
    """
    @F.pandas_udf(_RESULT)
    def collapse(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in texts:
            found, left = [], []
            for raw in batch:
                words = bytes(raw).split() if raw is not None else []
                runs = find_runs(words, min_words, min_exponent)
                found.append([{"start": s, "length": n, "period": p} for s, n, p in runs])
                left.append(b" ".join(drop_repeats(words, runs)).decode("utf-8", "replace"))
            yield pd.DataFrame({"runs": found, "text": left})

    return docs.withColumn(into, collapse(F.col(text).cast("binary")))


def summarize_runs(docs: DataFrame) -> DataFrame:
    """One row per document: how many runs it has, the most repetitive one, and digests.

    The most repetitive run has the greatest length / period; among equals the first
    start and then the smallest period wins. ``runs_sha256`` covers a line
    ``start,length,period`` per run, ``collapsed_sha256`` the text without repeats.
    """
    found = collapse_runs(docs.select("doc_id", "text"), into="_found").select("doc_id", "_found.*")
    # Two different ratios of word counts are different doubles up to 90 million words.
    best = F.array_max(F.transform("runs", lambda r: F.struct(
        (r["length"] / r["period"]).alias("exponent"), (-r["start"]).alias("start"), (-r["period"]).alias("period"),
        r["length"].alias("length"))))
    lines = F.array_join(F.transform("runs", lambda r: F.format_string(
        "%d,%d,%d\n", r["start"], r["length"], r["period"])), "")
    return (found.withColumn("_best", best)
            .select("doc_id", F.size("runs").cast("long").alias("n_runs"),
                    (-F.col("_best.start")).alias("start"), F.col("_best.length").alias("length"),
                    (-F.col("_best.period")).alias("period"),
                    F.expr("1000 * _best.length div -_best.period").alias("exponent_milli"),
                    F.sha2(lines.cast("binary"), 256).alias("runs_sha256"),
                    F.sha2(F.col("text").cast("binary"), 256).alias("collapsed_sha256")))
