"""Align the tokens that two tokenizers make of the same text.

Both tokenizers cut the same bytes. Where a token of each ends at the same byte, the
text falls into groups that hold whole tokens of both, and the two tokens that end
there are linked. How often two ids are linked over a corpus tells which id of one
vocabulary stands for which of the other.

Tokenizers are read from files: a byte-level BPE (``tiktoken`` ranks) and a
SentencePiece model with byte fallback. Every executor must find them under the path.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import StructField, StructType

from promolab.functions import ship_with_tasks
from promolab.llm.common import stored, table

ship_with_tasks(__name__)

BYTE_LEVEL_FILE = "byte_bpe_50k.tiktoken"
PIECE_FILE = "piece_bpe_32k.model"

#: How the byte-level tokenizer splits a text before it joins bytes to tokens.
BYTE_LEVEL_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Characters after which a long text may be cut for encoding.
PART = 1 << 16
#: Neither tokenizer joins what lies on both sides of a single space.
_BETWEEN_WORDS = re.compile(r"(?<=\S) (?=\S)")
#: Characters of text whose results one batch holds, unless a single text is longer.
BATCH = 1 << 20


class Vocabulary(NamedTuple):
    """How a tokenizer encodes a text with a space put before it, and what each id stands for."""
    encode: Callable[[str], list[int]]
    raw: list[bytes]
    sizes: np.ndarray


def _vocabulary(encode: Callable[[str], list[int]], raw: list[bytes]) -> Vocabulary:
    return Vocabulary(encode, raw, np.fromiter(map(len, raw), np.int64, len(raw)))


def byte_level_vocabulary(path: str) -> Vocabulary:
    from tiktoken import Encoding

    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    model = Encoding(path, pat_str=BYTE_LEVEL_PATTERN, mergeable_ranks=ranks, special_tokens={})
    return _vocabulary(lambda text: model.encode_ordinary(" " + text), sorted(ranks, key=ranks.get))


def piece_vocabulary(path: str) -> Vocabulary:
    """The model puts the space before a text by itself."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    pieces = map(model.id_to_piece, range(model.get_piece_size()))
    return _vocabulary(lambda text: model.encode(text, num_threads=1),
                       [bytes([int(piece[3:5], 16)]) if model.is_byte(i) else piece.replace("▁", " ").encode()
                        for i, piece in enumerate(pieces)])


class Alignment(NamedTuple):
    """Groups as text, like ``17,4|9;3|12,5``, numbers of tokens, and the linked ids of both sides as 32-bit integers."""
    groups: str
    n_a: int
    n_b: int
    a_links: bytes
    b_links: bytes


NOT_ALIGNED = Alignment("", 0, 0, b"", b"")
_TYPE = pa.struct([("groups", pa.string()), ("n_a", pa.int64()), ("n_b", pa.int64()),
                   ("a_links", pa.list_(pa.int32())), ("b_links", pa.list_(pa.int32()))])


def parts(text: str, size: int = PART) -> Iterator[str]:
    """A text cut at single spaces, in parts of at least ``size`` characters.

    The spaces are left out, as every part gets one put before it.
    """
    start = 0
    while len(text) - start > size and (cut := _BETWEEN_WORDS.search(text, start + size)):
        yield text[start:cut.start()]
        start = cut.end()
    yield text[start:]


def _written(ids: tuple[np.ndarray, np.ndarray], stops: tuple[np.ndarray, np.ndarray]) -> str:
    """The ids of both sides, group by group; ``stops`` tells how many of each lie up to each group's end."""
    sizes = [np.diff(to, prepend=0) for to in stops]
    # A group's ids of the first side follow those of the second side before it, and the other way round.
    places = [np.arange(len(ids[0])) + np.repeat(stops[1] - sizes[1], sizes[0]),
              np.arange(len(ids[1])) + np.repeat(stops[0], sizes[1])]
    ordered = np.empty(len(ids[0]) + len(ids[1]), np.int64)
    after = np.full(len(ordered), ord(","), np.uint8)
    for own, place, to, mark in zip(ids, places, stops, "|;", strict=True):
        ordered[place] = own
        after[place[to - 1]] = ord(mark)
    # One row of characters for each id; what is left of its first digit stays 0 and is dropped.
    n_digits = len(str(ordered.max()))
    rows = np.zeros((len(ordered), n_digits + 1), np.uint8)
    rows[:, n_digits] = after
    rows[:, n_digits - 1] = ordered % 10 + ord("0")
    for column in range(n_digits - 2, -1, -1):
        ordered //= 10
        rows[:, column] = np.where(ordered > 0, ordered % 10 + ord("0"), 0)
    return rows[rows > 0][:-1].tobytes().decode("ascii")


def align_part(part: str, vocabulary_a: Vocabulary, vocabulary_b: Vocabulary) -> Alignment | None:
    """Align what both tokenizers make of a space and ``part``; None if either changes its bytes."""
    text = (" " + part).encode()
    ids, ends = [], []
    for encode, raw, sizes in (vocabulary_a, vocabulary_b):
        found = encode(part)
        if b"".join(map(raw.__getitem__, found)) != text:
            return None
        ids.append(np.array(found, np.int32))
        ends.append(np.cumsum(sizes[ids[-1]]))
    ends_at = np.zeros((2, len(text) + 1), bool)
    for side, own in enumerate(ends):
        ends_at[side, own] = True
    # No token is empty, so only the last of each side end together.
    stops = [np.flatnonzero(ends_at[1 - side, own]) + 1 for side, own in enumerate(ends)]
    links = [own[to - 1].tobytes() for own, to in zip(ids, stops, strict=True)]
    return Alignment(_written(ids, stops), *map(len, ids), *links)


def align(text: str | None, vocabulary_a: Vocabulary, vocabulary_b: Vocabulary, size: int = PART) -> Alignment:
    """Align a whole text, a long one in parts, as both tokenizers end a token where it is cut."""
    found = [align_part(part, vocabulary_a, vocabulary_b) for part in parts(text, size)] if text else []
    if not found or None in found:
        return NOT_ALIGNED
    groups, n_a, n_b, a_links, b_links = zip(*found, strict=True)
    return Alignment(";".join(groups), sum(n_a), sum(n_b), b"".join(a_links), b"".join(b_links))


def as_arrow(found: list[Alignment]) -> pa.Array:
    def lists(links: list[bytes]) -> pa.Array:
        offsets = np.cumsum([0, *map(len, links)], dtype=np.int32) // 4
        return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(b"".join(links), np.int32)))

    groups, n_a, n_b, a_links, b_links = zip(*found, strict=True)
    return pa.StructArray.from_arrays([pa.array(groups, pa.string()), pa.array(n_a, pa.int64()), pa.array(n_b, pa.int64()),
                                       lists(a_links), lists(b_links)], fields=list(_TYPE))


def align_tokens(docs: DataFrame, byte_level_path: str, piece_path: str, text: str = "text",
                 into: str = "alignment") -> DataFrame:
    """Add the struct ``into``, an ``Alignment`` of the tokens of each text.

    ``a`` is the byte-level tokenizer, ``b`` the SentencePiece model; names of special
    tokens inside a text are plain text. A null or empty text, and one that a
    tokenizer does not keep byte for byte, has no tokens. Other columns and repeated
    rows stay; a column named like ``into`` is replaced.
    """
    docs = docs.drop(into)
    at = docs.columns.index(text)

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabularies = byte_level_vocabulary(byte_level_path), piece_vocabulary(piece_path)
        for batch in batches:
            start, held, found = 0, 0, []
            for row, value in enumerate(batch.column(at), 1):
                raw = value.as_py()
                found.append(align(raw, *vocabularies))
                held += len(raw or "")
                if held >= BATCH or row == batch.num_rows:
                    columns = [*batch.slice(start, row - start).columns, as_arrow(found)]
                    yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names, into])
                    start, held, found = row, 0, []

    return docs.mapInArrow(aligned, StructType([*docs.schema.fields, StructField(into, from_arrow_type(_TYPE))]))


def count_links(linked: DataFrame) -> DataFrame:
    """``a, b, n, best``: how often each pair of ids is linked, and whether no ``a`` is linked to ``b`` more often.

    Takes ``a_links, b_links``, the linked ids of each text. Of two tokens that end
    together one is a suffix of the other, so the result has at most as many rows as
    both vocabularies have bytes, however large the corpus.
    """
    pairs = (linked.select(F.explode(F.arrays_zip("a_links", "b_links")).alias("pair"))
             .groupBy(F.col("pair.a_links").alias("a"), F.col("pair.b_links").alias("b")).agg(F.count("*").alias("n")))
    return pairs.select("a", "b", "n", (F.col("n") == F.max("n").over(Window.partitionBy("b"))).alias("best"))


def score_links(linked: DataFrame, counts: DataFrame) -> DataFrame:
    """``row, n_best, count_sum``: a text's links with the best count of their ``b``, and the sum of all their counts.

    Takes ``row, a_links, b_links``, where ``row`` differs for every text. Texts without links are left out.
    """
    # The bound of ``count_links`` lets the counts travel with the tasks, so only sums per text are shuffled.
    known = F.broadcast(counts.select("a", "b", "n", "best"))
    pairs = (linked.select("row", F.explode(F.arrays_zip("a_links", "b_links")).alias("pair"))
             .select("row", F.col("pair.a_links").alias("a"), F.col("pair.b_links").alias("b")))
    return pairs.join(known, ["a", "b"]).groupBy("row").agg(F.count_if("best").alias("n_best"), F.sum("n").alias("count_sum"))


def tokenizer_agreement(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """How two tokenizers agree on every document; ``tokenizers`` is their folder (default ``TOKENIZER_DIR``).

    Aligned ids are written once to the shared folder, as link counts need all
    documents before any of them can be scored.
    """
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    aligned = align_tokens(docs, f"{folder}/{BYTE_LEVEL_FILE}", f"{folder}/{PIECE_FILE}").select("doc_id", "alignment.*")
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2(F.col("groups").cast("binary"), 256))
    linked = stored(aligned.select("doc_id", "n_a", "n_b", F.size("a_links").cast("long").alias("n_groups"), "a_links", "b_links",
                                   digest.alias("groups_sha256"), F.monotonically_increasing_id().alias("row")), "links")
    none = F.lit(0).cast("long")
    return (linked.drop("a_links", "b_links").join(score_links(linked, count_links(linked)), "row", "left")
            .select("doc_id", "n_a", "n_b", "n_groups", F.col("n_groups").alias("n_links"),
                    F.coalesce("n_best", none).alias("n_best"), F.coalesce("count_sum", none).alias("count_sum"), "groups_sha256"))
