"""Remove repeated passages with merged Burrows-Wheeler transforms.

Every byte that lies in a 100-byte string seen earlier in the corpus is removed.
Two steps find those strings without sorting all suffixes of the corpus:

1. Anchors split the work. In each 100-byte string the 32-byte piece with the
   smallest hash is its anchor, so equal strings have equal anchors at the same
   place. Strings next to each other share an anchor and travel as one excerpt of
   at most 168 bytes. Excerpts equal to an earlier one are repeats as a whole.
2. Excerpts that share an anchor but differ go through suffix order. Small shards
   of them get a Burrows-Wheeler transform each. The transforms are merged by
   refining the interleave of their suffixes one character at a time (Holt and
   McMillan, "Merging of multi-string BWTs with applications", 2014); blocks that
   are still together after 100 characters are the repeated intervals.

An anchor with more excerpts than one task should hold is dealt over many tasks.
Each finds the repeats within its shard and passes on the first place of every
distinct string, and a grouping by string finds the repeats between shards.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from promolab.functions import ship_with_tasks
from promolab.llm.common import mix64, running_hash, slices, stored, table

ship_with_tasks(__name__)

LENGTH = 100
ANCHOR = 32
SLICE_BYTES = 1_000_000
#: Bytes of excerpts in one shard, and in all shards that are merged together. A merge
#: takes some 60 bytes of memory per byte.
SHARD_BYTES = 500_000
MERGE_BYTES = 4_000_000

#: Step by which the reach of a common string to the left of its anchor is cut.
GRID = 10
#: Never part of UTF-8 text.
END = b"\xff"

#: Largest position that fits beside an anchor's hash.
_PLACE = np.uint64((1 << 24) - 1)
_BASE = 0x2545F4914F6CDD1D


def anchor_rows(texts: list[bytes]) -> pd.DataFrame:
    """``text, key, body, start, strings, place``: the excerpts of each text.

    ``strings`` 100-byte strings start at ``start`` and after it; ``key`` is the
    hash of their anchor, ``place`` where it begins in the excerpt, and ``body``
    the hash of the whole excerpt.
    """
    raw = np.frombuffer(b"".join(texts) + b"\0" * 8, np.uint8)
    n = len(raw) - 8
    if n < LENGTH:
        return pd.DataFrame({"text": [], "key": [], "body": [], "start": [], "strings": [], "place": []},
                            dtype="int64")
    eight = np.ndarray((n,), "<u8", raw, strides=(1,))
    m = n - ANCHOR + 1
    key = eight[:m] * np.uint64(0x9E3779B97F4A7C15)
    for i in range(8, ANCHOR, 8):
        key = (key ^ (key >> np.uint64(29)) ^ eight[i:i + m]) * np.uint64(0xD6E8FEB86659FD93)
    key ^= key >> np.uint64(32)
    # Hash above, place below: the smallest value is the leftmost smallest hash.
    least = (key * np.uint64(_BASE) & ~_PLACE) | np.arange(m, dtype=np.uint64)
    window, width = LENGTH - ANCHOR + 1, 1
    while width * 2 <= window:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    least = np.minimum(least[:len(least) - window + width], least[window - width:])
    anchor = (least & _PLACE).astype(np.int64)

    ends = np.cumsum([len(t) for t in texts])
    text = np.repeat(np.arange(len(texts)), [len(t) for t in texts])[:len(anchor)]
    whole = np.arange(len(anchor)) + LENGTH <= ends[text]
    new = np.ones(len(anchor), bool)
    new[1:] = (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1])
    first = np.flatnonzero(new & whole)
    stop = np.minimum(np.append(np.flatnonzero(new), len(anchor))[np.cumsum(new)[first]],
                      ends[text[first]] - LENGTH + 1)
    sums, scales = running_hash(raw[:n])
    last = stop + LENGTH - 1
    body = mix64((sums[last] - sums[first]) * scales[first] + (last - first).astype(np.uint64))
    return pd.DataFrame({"text": text[first], "key": key[anchor[first]].view(np.int64), "body": body.view(np.int64),
                         "start": first - (ends - [len(t) for t in texts])[text[first]], "strings": stop - first,
                         "place": anchor[first] - first})


def may_repeat(excerpts: list[bytes], key: np.ndarray, place: np.ndarray) -> np.ndarray:
    """Excerpts that have 91 bytes around the anchor in common with another.

    A common 100-byte string reaches from the anchor some way to the left and the
    rest to the right. Cutting that way into steps of ten bytes leaves seven
    pieces of 91 bytes, one of which any common string must contain.
    """
    sums, scales = running_hash(np.frombuffer(b"".join(excerpts), np.uint8))
    lengths = np.array([len(x) for x in excerpts])
    begins = np.cumsum(lengths) - lengths
    maybe = np.zeros(len(excerpts), bool)
    for left in range(0, LENGTH - ANCHOR + 1, GRID):
        low, high = place - left, place - left + LENGTH - GRID + 1
        rows = np.flatnonzero((low >= 0) & (high <= lengths))
        a = begins[rows] + low[rows]
        piece = mix64((sums[a + LENGTH - GRID + 1] - sums[a]) * scales[a]) ^ key[rows].view(np.uint64)
        order = np.argsort(piece)
        same = piece[order[1:]] == piece[order[:-1]]
        maybe[rows[order[1:][same]]] = True
        maybe[rows[order[:-1][same]]] = True
    return maybe


def suffix_ranks(raw: np.ndarray) -> np.ndarray:
    """Rank of every suffix by its first 100 characters; equal ones share a rank."""
    def ranked(keys: np.ndarray) -> np.ndarray:
        order = np.argsort(keys)
        new = np.zeros(len(keys), np.int64)
        new[1:] = keys[order[1:]] != keys[order[:-1]]
        rank = np.empty(len(keys), np.int64)
        rank[order] = np.cumsum(new)
        return rank

    # Seven characters fit into one number; then known ranks are put side by side.
    keys, depth = np.zeros(len(raw), np.int64), 7
    for i in range(depth):
        keys = keys * 257 + np.roll(raw, -i)
    rank = ranked(keys)
    while depth < LENGTH:
        step = min(depth, LENGTH - depth)
        rank = ranked(rank * len(raw) + np.roll(rank, -step))
        depth += step
    return rank


def shard_transform(excerpts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The Burrows-Wheeler transform of a shard: text positions in suffix order,
    the character before each, and the rank of each suffix."""
    raw = np.frombuffer(END.join([*excerpts, b""]), np.uint8)
    rank = suffix_ranks(raw.astype(np.int64))
    order = np.argsort(rank, kind="stable")
    return order, raw[order - 1], rank


def merged_blocks(shards: list[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Merge shards: positions (over all shards in turn) of suffixes that share
    their first 100 characters with another, and the block each belongs to.

    The interleave starts with all suffixes in one block. One step puts every
    suffix behind the character before it, which refines the order by one
    character. Blocks of a single suffix stay single and are let go. One shard
    alone has its blocks in its own ranks.
    """
    if len(shards) == 1:
        order, _, rank = shards[0]
        block = rank[order]
        new = np.ones(len(order) + 1, bool)
        new[1:-1] = block[1:] != block[:-1]
        shared = ~(new[:-1] & new[1:])
        return order[shared], block[shared]
    base = np.cumsum([0] + [len(order) for order, _, _ in shards])
    position = np.concatenate([order + b for (order, _, _), b in zip(shards, base[:-1], strict=True)]).astype(np.int32)
    before = np.concatenate([x for _, x, _ in shards])
    slot_of = np.empty(len(position), np.int32)
    for low, high in zip(base[:-1], base[1:], strict=True):
        slot_of[low + np.argsort(before[low:high], kind="stable")] = np.arange(low, high)
    slot, block = np.arange(len(position), dtype=np.int32), np.zeros(len(position), np.int32)
    for _ in range(LENGTH):
        order = np.argsort(before[slot], kind="stable")
        slot, block = slot[order], block[order]
        symbol, slot = before[slot], slot_of[slot]
        new = np.ones(len(slot) + 1, bool)
        new[1:-1] = (symbol[1:] != symbol[:-1]) | (block[1:] != block[:-1])
        shared = ~(new[:-1] & new[1:])
        block, slot = np.cumsum(new[:-1], dtype=np.int32)[shared], slot[shared]
        if not len(slot):
            break
    return position[slot], block


def later_strings(rows: pd.DataFrame, merge_bytes: int, shard_bytes: int) -> pd.DataFrame:
    """``doc_id, start, stop`` of the strings in ``rows`` that also start earlier.

    ``rows`` holds ``key, doc_id, start, strings, place, excerpt``, sorted by key.
    Shards of about ``shard_bytes`` are merged until ``merge_bytes`` are together.
    Equal strings have equal keys, so a merge ends where the key changes.
    """
    rows = rows[may_repeat(list(rows["excerpt"]), rows["key"].to_numpy(), rows["place"].to_numpy())]
    if not len(rows):
        return pd.DataFrame({"doc_id": [], "start": [], "stop": []}, dtype="int64")
    key, excerpts = rows["key"].to_numpy(), list(rows["excerpt"])
    lengths = np.array([len(x) + 1 for x in excerpts])
    size = np.cumsum(lengths)
    found = []
    first = 0
    while first < len(rows):
        # As many whole keys as fit, one at least.
        full = np.searchsorted(size, size[first] - lengths[first] + merge_bytes, "right")
        stop = full if full == len(rows) else np.searchsorted(key, key[full], "left")
        if stop <= first:
            stop = np.searchsorted(key, key[first], "right")
        parts = np.split(np.arange(first, stop),
                         np.flatnonzero(np.diff((size[first:stop] - size[first]) // shard_bytes)) + 1)
        position, block = merged_blocks([shard_transform(excerpts[p[0]:p[-1] + 1]) for p in parts])
        begins = size[first:stop] - lengths[first:stop] - size[first] + lengths[first]
        row = np.searchsorted(begins, position, "right") - 1
        offset = position - begins[row]
        inside = offset < rows["strings"].to_numpy()[first:stop][row]
        row, offset, block = row[inside], offset[inside], block[inside]
        doc = rows["doc_id"].to_numpy()[first:stop][row]
        start = rows["start"].to_numpy()[first:stop][row] + offset
        order = np.lexsort((start, doc, block))
        doc, start, block = doc[order], start[order], block[order]
        later = np.flatnonzero(block[1:] == block[:-1]) + 1
        found.append((doc[later], start[later]))
        first = stop
    doc, start = (np.concatenate(x) for x in zip(*found, strict=True))
    return joined_spans(doc, start)


def joined_spans(doc: np.ndarray, start: np.ndarray) -> pd.DataFrame:
    """``doc_id, start, stop`` of the stretches that the given strings cover."""
    order = np.lexsort((start, doc))
    doc, start = doc[order], start[order]
    new = np.ones(len(doc) + 1, bool)
    new[1:-1] = (doc[1:] != doc[:-1]) | (start[1:] > start[:-1] + LENGTH)
    return pd.DataFrame({"doc_id": doc[new[:-1]], "start": start[new[:-1]], "stop": start[new[1:]] + LENGTH})


def shard_strings(rows: pd.DataFrame) -> pd.DataFrame:
    """Repeats within one shard of a large anchor, and its distinct strings.

    Rows without ``string`` are spans that start earlier in the shard too. The
    others give the hash of each distinct string and its first place.
    """
    excerpts, strings = list(rows["excerpt"]), rows["strings"].to_numpy(np.int64)
    _, _, rank = shard_transform(excerpts)
    lengths = np.array([len(x) + 1 for x in excerpts])
    row = np.repeat(np.arange(len(rows)), strings)
    offset = np.arange(len(row)) - (np.cumsum(strings) - strings)[row]
    position = (np.cumsum(lengths) - lengths)[row] + offset
    doc, start, block = rows["doc_id"].to_numpy()[row], rows["start"].to_numpy()[row] + offset, rank[position]
    order = np.lexsort((start, doc, block))
    doc, start, block, position = doc[order], start[order], block[order], position[order]
    first = np.ones(len(block), bool)
    first[1:] = block[1:] != block[:-1]
    sums, scales = running_hash(np.frombuffer(END.join([*excerpts, b""]), np.uint8))
    at = position[first]
    string = mix64((sums[at + LENGTH] - sums[at]) * scales[at]).view(np.int64)
    distinct = pd.DataFrame({"doc_id": doc[first], "start": start[first], "stop": start[first] + LENGTH,
                             "key": rows["key"].iloc[0], "string": pd.array(string, "Int64")})
    return pd.concat([distinct, joined_spans(doc[~first], start[~first])]) if not first.all() else distinct


def repeated_spans(docs: DataFrame) -> DataFrame:
    """``doc_id, start, stop`` (bytes) covering all repeated strings of ``doc_id, text``."""
    def anchors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            # A long text is looked at in pieces that share 99 bytes, so each string lies in one of them.
            longest = int(_PLACE) - SLICE_BYTES
            pieces = [(doc, begin, text[begin:begin + longest]) for doc, text in zip(batch["doc_id"], batch["text"], strict=True)
                      for begin in range(0, len(text) - LENGTH + 1, longest - LENGTH + 1)]
            ids, begins = (np.array([p[i] for p in pieces], np.int64) for i in (0, 1))
            done = 0
            for part in slices((text for _, _, text in pieces), SLICE_BYTES):
                rows = anchor_rows(part)
                piece = done + rows["text"].to_numpy(np.int64)
                rows.insert(0, "doc_id", ids[piece])
                rows["start"] += begins[piece]
                done += len(part)
                yield rows.drop(columns="text")

    found = stored(docs.where("octet_length(text) >= 100").select("doc_id", F.col("text").cast("binary").alias("text"))
                    .mapInPandas(anchors, "doc_id bigint, key bigint, body bigint, start int, strings int, place int"), "anchors")
    shared = found.groupBy("key").count().where("count > 1").select("key")
    rows = stored(found.join(shared, "key"), "shared-anchors")
    firsts = stored(rows.groupBy("key", "body").agg(F.min(F.struct("doc_id", "start", "strings", "place")).alias("first"),
                                                     F.count(F.lit(1)).alias("n")), "excerpts")
    repeats = firsts.where("n > 1").select("key", "body", "first")
    again = (rows.join(repeats, ["key", "body"])
             .where("doc_id > first.doc_id or (doc_id = first.doc_id and start > first.start)")
             .select("doc_id", "start", (F.col("start") + F.col("strings") + LENGTH - 1).alias("stop")))

    n_bytes = F.sum(F.col("first.strings") + F.lit(LENGTH - 1))
    differing = (firsts.groupBy("key").agg(F.count(F.lit(1)).alias("count"), n_bytes.alias("bytes")).where("count > 1")
                 .select("key", F.when(F.col("bytes") > MERGE_BYTES, F.ceil(F.col("bytes") / MERGE_BYTES)).alias("shards")))
    # Shard 0 is an anchor that one task can hold.
    shard = F.coalesce(F.pmod(F.xxhash64("first.doc_id", "first.start"), F.col("shards")) + 1, F.lit(0)).cast("int")
    wanted = firsts.join(differing, "key").select("key", shard.alias("shard"), "first.*")

    @F.pandas_udf("array<binary>")
    def cut(text: pd.Series, places: pd.Series) -> pd.Series:
        return pd.Series([[bytes(t[p["start"]:p["start"] + p["strings"] + LENGTH - 1]) for p in ps]
                          for t, ps in zip(text, places, strict=True)], dtype=object)

    by_doc = wanted.groupBy("doc_id").agg(F.collect_list(F.struct("start", "strings", "place", "key", "shard")).alias("places"))
    excerpts = (docs.select("doc_id", F.col("text").cast("binary").alias("text")).join(by_doc, "doc_id")
                .select("doc_id", F.explode(F.arrays_zip("places", cut("text", "places").alias("excerpt"))).alias("x"))
                .select("doc_id", "x.places.*", "x.excerpt"))

    def repeats_in(rows: pd.DataFrame) -> Iterator[pd.DataFrame]:
        whole = rows[rows["shard"] == 0]
        if len(whole):
            yield later_strings(whole, MERGE_BYTES, SHARD_BYTES)
        for _, part in rows[rows["shard"] > 0].groupby(["key", "shard"]):
            yield shard_strings(part)

    def merge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, size = [], 0
        for batch in batches:
            held.append(batch)
            size += int(batch["excerpt"].map(len).sum())
            if size >= MERGE_BYTES:
                # Rows come sorted by key and shard; the last shard may go on in the next batch.
                rows = pd.concat(held)
                last = (rows["key"] == rows["key"].iloc[-1]) & (rows["shard"] == rows["shard"].iloc[-1])
                yield from map(complete, repeats_in(rows[~last]))
                held = [rows[last]]
                size = int(held[0]["excerpt"].map(len).sum())
        if held:
            yield from map(complete, repeats_in(pd.concat(held)))

    def complete(spans: pd.DataFrame) -> pd.DataFrame:
        return spans.reindex(columns=["doc_id", "start", "stop", "key", "string"]).astype({"key": "Int64", "string": "Int64"})

    within = stored(excerpts.repartition("key", "shard").sortWithinPartitions("key", "shard")
                    .select("key", "shard", "doc_id", "start", "strings", "place", "excerpt")
                    .mapInPandas(merge, "doc_id bigint, start int, stop int, key bigint, string bigint"), "spans")
    # A string has at most one place for each shard of its anchor.
    places = F.array_sort(F.collect_list(F.struct("doc_id", "start", "stop")))
    between = (within.where("string is not null").groupBy("key", "string").agg(places.alias("places"))
               .select(F.explode(F.slice("places", 2, F.size("places"))).alias("later")).select("later.*"))
    return (stored(again, "spans").union(within.where("string is null").select("doc_id", "start", "stop"))
            .union(between))


def remove_repeats(docs: DataFrame) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept_text`` for every document.

    Takes ``doc_id, text`` with unique ids. Texts are UTF-8 bytes (null: empty),
    and strings are compared inside documents only. The kept text is binary, as a
    passage may start or end inside a character.

    Documents without an id come after all others, in an order given by their
    texts. Equal texts without ids count as one document.
    """
    last = F.shiftrightunsigned(F.xxhash64("text"), 2) + F.lit(1 << 62)
    docs = docs.select(F.col("doc_id").alias("given_id"), F.coalesce("doc_id", last).alias("doc_id"), "text")
    spans = repeated_spans(docs).groupBy("doc_id").agg(F.collect_set(F.struct("start", "stop")).alias("spans"))

    @F.pandas_udf("n_bytes bigint, n_removed bigint, n_spans bigint, kept_text binary")
    def keep(parts: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for texts, found in parts:
            out = []
            for text, places in zip(texts, found, strict=True):
                raw = bytes(text) if text is not None else b""
                kept, at, runs = [], 0, 0
                for start, stop in sorted((p["start"], p["stop"]) for p in (places if places is not None else [])):
                    if start > at or runs == 0:
                        kept.append(raw[at:start])
                        runs += 1
                    at = max(at, stop)
                kept = b"".join([*kept, raw[at:]])
                out.append((len(raw), len(raw) - len(kept), runs, kept))
            yield pd.DataFrame(out, columns=["n_bytes", "n_removed", "n_spans", "kept_text"])

    return (docs.select("given_id", "doc_id", F.col("text").cast("binary").alias("text")).join(spans, "doc_id", "left")
            .select(F.col("given_id").alias("doc_id"), keep("text", "spans").alias("r")).select("doc_id", "r.*"))


def unrepeated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """What remains of every document in ``documents``, with a digest of the kept bytes."""
    kept = remove_repeats(table(spark, data_dir, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept_text", 256).alias("kept_sha256"))
