"""Small helpers the text operators share."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from promolab.functions import ship_with_tasks
from promolab.session import new_work_dir

ship_with_tasks(__name__)

#: A word is a run of characters other than space, tab, LF, VT, FF and CR.
WORD = r"[^\x20\x09-\x0D]+"

_CLEAN_UP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

ASCII_LOWER = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))

_MIX = np.uint64(0xD6E8FEB86659FD93)
_HALF = np.uint64(32)


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write a table once to the shared folder and read it from there.

    Cuts the lineage, so a lost executor costs no recomputation. Shuffle files
    that only served the write are removed at its end.
    """
    spark, path = df.sparkSession, new_work_dir(df.sparkSession, purpose)
    before = spark.conf.get(_CLEAN_UP, "false")
    spark.conf.set(_CLEAN_UP, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(_CLEAN_UP, before)
    return spark.read.schema(df.schema).parquet(path)


def small(stored_table: DataFrame, rows: int = 2_000_000) -> DataFrame:
    """Mark a stored table of narrow rows for broadcast if it has at most ``rows``;
    larger ones are joined by a shuffle."""
    return F.broadcast(stored_table) if stored_table.count() <= rows else stored_table


def word_count(text: Column) -> Column:
    """Number of words of a text, 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def mix64(values: np.ndarray) -> np.ndarray:
    """A 64-bit finaliser: similar inputs give unrelated outputs."""
    values = (values ^ (values >> _HALF)) * _MIX
    values = (values ^ (values >> _HALF)) * _MIX
    return values ^ (values >> _HALF)


_BYTE_CODES = mix64(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
_BASE = 0x2545F4914F6CDD1D
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def running_hash(raw: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sums and scales that give the hash of any stretch of a byte array.

    ``(sums[b] - sums[a]) * scales[a]`` depends on the bytes from a to b alone.
    """
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_BYTE_CODES[raw] * _powers(_BASE, len(raw)))])
    return sums, _powers(pow(_BASE, -1, 1 << 64), len(raw) + 1)


def hashed_words(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash for every word of the texts, and the text it belongs to.

    The hash depends on the word's bytes alone, so it is the same in every task.
    """
    raw = np.frombuffer(b" ".join([b"", *texts, b""]), np.uint8)
    space = _SPACE[raw]
    starts = np.flatnonzero(space[:-1] & ~space[1:]) + 1
    ends = np.flatnonzero(~space[:-1] & space[1:]) + 1
    sums, scales = running_hash(raw)
    hashes = mix64((sums[ends] - sums[starts]) * scales[starts] + (ends - starts).astype(np.uint64))
    firsts = np.cumsum([1] + [len(t) + 1 for t in texts])
    return hashes, np.searchsorted(firsts, starts, "right") - 1


def slices(batch: Iterable[bytes | None], size: int) -> Iterator[list[bytes]]:
    """The texts of a batch in lists of about ``size`` bytes; a null text is empty."""
    part, held = [], 0
    for text in batch:
        part.append(bytes(text) if text is not None else b"")
        held += len(part[-1])
        if held >= size:
            yield part
            part, held = [], 0
    if part:
        yield part


def uniform(*columns: Column) -> Column:
    """A number in (0, 1) that depends on the given values alone, so reruns agree."""
    bits = F.shiftrightunsigned(F.xxhash64(*columns), 11).cast("double")
    return (bits + F.lit(0.5)) / F.lit(float(2 ** 53))
