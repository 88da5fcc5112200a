"""Find benchmark passages in documents by q-gram filtering.

A passage with at most k edits keeps at least n - q + 1 - k * q of its q-grams
(the q-gram lemma, Jokinen and Ukkonen, 1991), all close to one diagonal. Shared
q-grams are counted in overlapping diagonal bands, regions that reach the bound
are kept, and a banded alignment then counts their edits exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from promolab.functions import ship_with_tasks
from promolab.llm.common import slices, table

ship_with_tasks(__name__)

Q = 12
#: Edits allowed, as a share of the passage.
EDIT_SHARE = 0.05
#: Items are searched in pieces of this many bytes, each starting half a piece
#: after the last, so an excerpt of one and a half pieces is always found.
PIECE = 120
#: Shorter items do not identify a passage and are not searched.
MIN_BYTES = 40
#: Bytes of benchmark text one search holds in memory; a larger benchmark is searched in blocks.
BLOCK_BYTES = 4_000_000
#: Bytes of document text looked at together.
SLICE_BYTES = 2_000_000
TABLE_BITS = 21

_PLAIN = bytes(32 if i in (9, 10, 11, 12, 13) else i + 32 if 65 <= i < 91 else i for i in range(256))
_FOUND = "array<struct<item_id:bigint,start:int,stop:int,edits:int>>"


def _without_case(text: str) -> str:
    """Case folding; the dotted capital and the dotless small i of Turkish are i as well."""
    return text.replace("\u0130", "i").replace("\u0131", "i").casefold()


def plain(raw: bytes) -> bytes:
    """UTF-8 text without case, and with a space for each white-space character."""
    if not raw.isascii():
        raw = _without_case(raw.decode("utf-8", "surrogateescape")).encode("utf-8", "surrogateescape")
    return raw.translate(_PLAIN)


def original_places(raw: bytes, places: np.ndarray) -> np.ndarray:
    """The byte positions in ``raw`` of byte positions in its plain form.

    Some characters take more or fewer bytes without case.
    """
    if raw.isascii():
        return places
    text = raw.decode("utf-8", "surrogateescape")
    sizes = {c: (len(c.encode("utf-8", "surrogateescape")), len(_without_case(c).encode("utf-8", "surrogateescape")))
             for c in set(text)}
    if all(before == after for before, after in sizes.values()):
        return places
    before, after = np.cumsum([(0, 0), *map(sizes.__getitem__, text)], axis=0).T
    at = np.searchsorted(after, places, "right") - 1
    return np.minimum(before[at] + places - after[at], np.append(before[1:], len(raw))[at])


def grams(text: np.ndarray) -> np.ndarray:
    """A number for each q-gram of a byte array."""
    if len(text) < Q:
        return np.zeros(0, np.uint64)
    eight = np.ndarray((len(text) - 7,), "<u8", text.tobytes() if not text.flags.c_contiguous else text, strides=(1,))
    n = len(text) - Q + 1
    return eight[:n] * np.uint64(0x9E3779B97F4A7C15) ^ eight[Q - 8:Q - 8 + n]


def table_slots(keys: np.ndarray) -> np.ndarray:
    return (keys * np.uint64(0xD6E8FEB86659FD93)) >> np.uint64(64 - TABLE_BITS)


@dataclass
class PassageIndex:
    """Pieces of the benchmark with all their q-grams."""

    items: np.ndarray
    texts: np.ndarray
    lengths: np.ndarray
    budgets: np.ndarray
    offsets: np.ndarray
    keys: np.ndarray
    pieces: np.ndarray
    places: np.ndarray

    @staticmethod
    def build(items: list[tuple[int, bytes]]) -> PassageIndex:
        ids, texts, offsets = [], [], []
        for item, raw in items:
            text = plain(raw).strip()
            if len(text) < MIN_BYTES:
                continue
            last = max(0, len(text) - PIECE)
            for start in sorted({*range(0, last, PIECE // 2), last}):
                ids.append(item)
                offsets.append(start)
                texts.append(np.frombuffer(text[start:start + PIECE], np.uint8))
        lengths = np.array([len(t) for t in texts], np.int64)
        keys = [grams(t) for t in texts]
        joined = np.concatenate([np.zeros(0, np.uint64), *keys])
        order = np.argsort(joined, kind="stable")
        padded = np.zeros((len(texts), PIECE), np.uint8)
        for row, t in zip(padded, texts, strict=True):
            row[:len(t)] = t
        return PassageIndex(
            np.array(ids, np.int64), padded, lengths, (lengths * EDIT_SHARE).astype(np.int64),
            np.array(offsets, np.int64), joined[order], np.repeat(np.arange(len(texts)), [len(k) for k in keys])[order],
            np.concatenate([np.zeros(0, np.int64), *[np.arange(len(k)) for k in keys]])[order])

    def __post_init__(self) -> None:
        self.table = np.zeros(1 << TABLE_BITS, bool)
        self.table[table_slots(self.keys)] = True

    def regions(self, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pieces and first diagonals of the bands that hold enough shared q-grams."""
        found = grams(text)
        spots = np.flatnonzero(self.table[table_slots(found)])
        low = np.searchsorted(self.keys, found[spots], "left")
        n = np.searchsorted(self.keys, found[spots], "right") - low
        at = np.repeat(low - np.concatenate([[0], np.cumsum(n)[:-1]]) if len(n) else low, n) + np.arange(n.sum())
        piece, diagonal = self.pieces[at], np.repeat(spots, n) - self.places[at] + PIECE
        step = int(self.budgets.max(initial=0)) + 1
        # Band b spans diagonals b * step up to (b + 2) * step, so any run of ``step`` diagonals lies in one.
        band = np.concatenate([diagonal // step, diagonal // step - 1])
        bands = (len(text) + 2 * PIECE) // step + 3
        keys, counts = np.unique(np.tile(piece, 2) * bands + band + 1, return_counts=True)
        piece, band = keys // bands, keys % bands - 1
        enough = counts >= np.maximum(1, self.lengths[piece] - Q + 1 - Q * self.budgets[piece])
        return piece[enough], band[enough] * step - PIECE

    def align(self, text: np.ndarray, piece: np.ndarray, diagonal: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Fewest edits that turn each piece into text near its band, and where that text ends."""
        step = int(self.budgets.max(initial=0)) + 1
        margin = PIECE + 4 * step
        padded = np.concatenate([np.zeros(margin, np.uint8), text, np.zeros(margin + PIECE, np.uint8)])
        width = 4 * step
        first = diagonal - step + margin
        shift = np.arange(width)
        cost = np.zeros((len(piece), width), np.int64)
        best, end = np.full(len(piece), PIECE), np.zeros(len(piece), np.int64)
        for i in range(PIECE):
            here = padded[first[:, None] + i + shift]
            new = cost + (here != self.texts[piece, i][:, None])
            new[:, :-1] = np.minimum(new[:, :-1], cost[:, 1:] + 1)
            cost = np.minimum.accumulate(new - shift, axis=1) + shift
            done = self.lengths[piece] == i + 1
            if done.any():
                at = cost[done].argmin(axis=1)
                best[done], end[done] = cost[done].min(axis=1), first[done] + i + 1 + at - margin
        return best, end

    def search(self, texts: list[bytes]) -> list[list[dict]]:
        """For each text the benchmark items in it, with byte ranges and edits."""
        out: list[list[dict]] = [[] for _ in texts]
        if not len(self.items):
            return out
        gap = b"\0" * Q
        plain_texts = [plain(t) for t in texts]
        starts = np.cumsum([0] + [len(t) + Q for t in plain_texts])
        joined = np.frombuffer(gap.join(plain_texts) + gap, np.uint8)
        piece, diagonal = self.regions(joined)
        if not len(piece):
            return out
        edits, end = self.align(joined, piece, diagonal)
        good = edits <= self.budgets[piece]
        doc = np.searchsorted(starts, end[good] - 1, "right") - 1
        hits = pd.DataFrame({"doc": doc, "item_id": self.items[piece[good]], "edits": edits[good],
                             "start": end[good] - self.lengths[piece[good]] - starts[doc], "stop": end[good] - starts[doc],
                             "from": end[good] - self.lengths[piece[good]] - self.offsets[piece[good]]})
        # Pieces of one copy of an item lie on about the same diagonal.
        hits = hits.sort_values(["doc", "item_id", "from", "start"])
        new = (hits[["doc", "item_id"]].diff().ne(0).any(axis=1)) | (hits["from"].diff() > PIECE // 2)
        for r in (hits.assign(copy=new.cumsum()).groupby(["doc", "item_id", "copy"])
                  .agg(start=("start", "min"), stop=("stop", "max"), edits=("edits", "max")).reset_index().itertuples()):
            out[r.doc].append({"item_id": int(r.item_id), "start": max(0, int(r.start)), "stop": int(r.stop),
                               "edits": int(r.edits)})
        for text, found in zip(texts, out, strict=True):
            if found:
                places = original_places(text, np.array([(x["start"], x["stop"]) for x in found]))
                for x, (start, stop) in zip(found, places.tolist(), strict=True):
                    x["start"], x["stop"] = start, stop
        return out


def find_passages(docs: DataFrame, benchmark: DataFrame, into: str = "passages") -> DataFrame:
    """Add an array of benchmark passages (``item_id``, byte range, edits of the
    worst piece) to each document; empty where there is none.

    Case and the kind of white space make no difference. Null texts hold no
    passage, and items that are null or shorter than 40 bytes are not searched.
    The benchmark is read in blocks of bounded size, one search for each.
    """
    items = benchmark.where("item_id is not null and text is not null").select("item_id", "text")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-size // BLOCK_BYTES) or 1
    found = F.array().cast(_FOUND)
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        index = PassageIndex.build(sorted((r["item_id"], r["text"].encode()) for r in part.toLocalIterator()))
        found = F.concat(found, _search(index)(F.col("text").cast("binary")))
    return docs.withColumn(into, found)


def _search(index: PassageIndex):
    @F.pandas_udf(_FOUND)
    def search(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series([x for part in slices(batch, SLICE_BYTES) for x in index.search(part)], dtype=object)

    return search


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark passage in ``documents``, one row for each."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    found = find_passages(docs, table(spark, data_dir, "benchmark"))
    return found.select("doc_id", F.explode("passages").alias("passage")).select("doc_id", "passage.*")
