"""Find secrets: fixed patterns, and random-looking strings by a battery of tests.

A long token that mixes character kinds is read in the encoding its characters
suggest. Three tests ask whether its symbols look drawn at random: a chi-squared
test of alphabet uniformity, a runs test and a serial-correlation test. Ordinary
long words of the same corpus show how often plain language looks as random at
each length, which sets, per length, how random a token must look for the
expected share of false finds to stay low (Benjamini and Hochberg, 1995).
"""

from __future__ import annotations

import hashlib
import math
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from promolab.functions import ship_with_tasks
from promolab.llm.common import table

ship_with_tasks(__name__)

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"[0-9a-f]{32,}")
MIN_VALUE = 8
KINDS = ("assign", "access", "hex", "random")

TOKEN = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
FALSE_SHARE = 0.01
#: Length classes start at these lengths; the last is open.
LENGTHS = (20, 24, 28, 32, 40, 64)
GRADES = 20

_CODES = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"
_BASE64 = {c: i for i, c in enumerate(_CODES)} | {"-": 62, "_": 63, "=": 63}
_HEX = {c: i for i, c in enumerate("0123456789abcdef")}
_UPPER = {c: i for i, c in enumerate("ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789")}


def fixed_spans(text: str) -> list[tuple[int, int, int]]:
    """``(start, kind, end)`` of the fixed patterns, in code points."""
    found = []
    if ":" in text or "=" in text:
        found += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= MIN_VALUE]
    found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    return sorted(found)


def encoded(token: str) -> tuple[list[int], int]:
    """Symbol numbers of a token and the size of the encoding it suggests."""
    for codes, size in ((_HEX, 16), (_UPPER, 36)):
        if all(c in codes for c in token):
            return [codes[c] for c in token], size
    return [_BASE64[c] for c in token], 64


def randomness(token: str) -> float:
    """Combined probability that a random string fails the three tests as badly.

    Spread over (0, 1) for random strings, close to 0 for plain language.
    """
    symbols, size = encoded(token)
    x, n = np.asarray(symbols, float), len(symbols)
    parts = np.bincount((x * 4 // size).astype(int), minlength=4)
    edges = np.ceil(np.arange(5) * size / 4)
    expected = n * np.diff(edges) / size
    chi = float(((parts - expected) ** 2 / expected).sum())
    p_uniform = math.erfc(math.sqrt(chi / 2)) + math.sqrt(2 * chi / math.pi) * math.exp(-chi / 2)

    high = x >= size / 2
    a, b = int(high.sum()), int(n - high.sum())
    if a and b:
        mean = 1 + 2 * a * b / n
        variance = max((mean - 1) * (mean - 2) / (n - 1), 1e-9)
        runs = 1 + int((high[1:] != high[:-1]).sum())
        p_runs = math.erfc(abs(runs - mean) / math.sqrt(2 * variance))
    else:
        p_runs = 2.0 ** (1 - n)
    centred = x - (size - 1) / 2
    serial = float((centred[1:] * centred[:-1]).sum()) / ((size * size - 1) / 12 * math.sqrt(n - 1))
    p_serial = math.erfc(abs(serial) / math.sqrt(2))
    # Fisher's method for three tests: chi-squared with six degrees of freedom.
    half = -sum(math.log(max(p, 1e-300)) for p in (p_uniform, p_runs, p_serial))
    return math.exp(-half) * (1 + half + half * half / 2)


def length_class(n: int) -> int:
    return sum(n >= x for x in LENGTHS) - 1


def grade(token: str) -> int:
    """Randomness in steps of a factor of e, from 0 (plain) to ``GRADES`` (random)."""
    return max(0, GRADES + math.floor(math.log(max(randomness(token), 1e-300))))


def is_plain(token: str) -> bool:
    """Letters in one case, at most with a capital: an ordinary long word."""
    return token.isalpha() and (token[1:].islower() or token.isupper())


def is_mixed(token: str) -> bool:
    """At least two of digits, capitals and small letters, and not just a capitalised word."""
    kinds = any(c.isdigit() for c in token) + any(c.isupper() for c in token) + any(c.islower() for c in token)
    return kinds >= 2 and not token[1:].islower()


def grade_limits(docs: DataFrame, false_share: float = FALSE_SHARE) -> dict[int, int]:
    """The lowest grade that counts as random, per length class.

    Counts all long tokens of all documents by length class and grade, which
    gives one small table at any corpus size.
    """
    @F.pandas_udf("array<int>")
    def codes(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        def of(text: str | None) -> list[int]:
            tokens = TOKEN.findall(text) if text else []
            return [(length_class(len(t)) * (GRADES + 1) + grade(t)) * 2 + is_mixed(t)
                    for t in tokens if is_plain(t) or is_mixed(t)]
        for batch in texts:
            yield batch.map(of)

    rows = docs.select(F.explode(codes("text")).alias("code")).groupBy("code").count().collect()
    seen = np.zeros((len(LENGTHS), GRADES + 1, 2))
    for code, n in rows:
        seen[code // 2 // (GRADES + 1), code // 2 % (GRADES + 1), code % 2] = n
    return limits_from_counts(seen, false_share)


def limits_from_counts(seen: np.ndarray, false_share: float) -> dict[int, int]:
    """``seen[length class, grade, mixed]``. Each class borrows the plain words of
    shorter classes, which look random more easily, so the limit errs upwards."""
    at_least = seen[:, ::-1].cumsum(axis=1)[:, ::-1]
    plain = at_least[:, :, 0].cumsum(axis=0)
    chance = (plain + 1) / (plain[:, :1] + 1)
    limits = {}
    for k in range(len(seen)):
        mixed = at_least[k, :, 1]
        expected = mixed[0] * chance[k]
        passed = np.flatnonzero((mixed > 0) & (expected <= false_share * mixed))
        limits[k] = int(max(passed[0], 1)) if len(passed) else GRADES - 3
    return limits


def find_secrets(docs: DataFrame, limits: dict[int, int], into: str = "secrets") -> DataFrame:
    """Add a struct of counts and spans of ``text``.

    Spans are ``kind:start:end`` in code points, end exclusive, by start and then
    kind. A random token is reported unless a fixed pattern overlaps it. Null and
    empty texts have no spans.
    """
    def judge(text: str | None) -> tuple:
        fixed = fixed_spans(text) if text else []
        extra = []
        for m in TOKEN.finditer(text or ""):
            token = m[0]
            if (is_mixed(token) and not any(a < m.end() and m.start() < b for a, _, b in fixed)
                    and grade(token) >= limits[length_class(len(token))]):
                extra.append((m.start(), 3, m.end()))
        joined = [",".join(f"{KINDS[k]}:{a}:{b}" for a, k, b in x) for x in (fixed, sorted(fixed + extra))]
        kinds = [k for _, k, _ in fixed]
        return (kinds.count(0), kinds.count(1), kinds.count(2), len(extra),
                hashlib.sha256(joined[0].encode()).hexdigest(), joined[1])

    @F.pandas_udf("n_assign long, n_access long, n_hex long, n_random long, base_sha256 string, spans string")
    def secrets(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in texts:
            yield pd.DataFrame([judge(x) for x in batch], columns=[
                "n_assign", "n_access", "n_hex", "n_random", "base_sha256", "spans"])

    return docs.withColumn(into, secrets(F.col("text")))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document of ``documents``."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    return find_secrets(docs, grade_limits(docs)).select("doc_id", "secrets.*")
