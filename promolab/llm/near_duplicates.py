"""Near-duplicate documents with SetSketch registers.

A text is the set of its word shingles. Its sketch (Ertl, "SetSketch: filling the
gap between MinHash and HyperLogLog", 2021) holds, for each register, the smallest
of exponentially distributed values of all shingles on a logarithmic scale cut to
16 bits. Sketches of parts merge by a maximum, and equal registers become likelier
the more two sets overlap.

1. Texts with equal sets collapse to one representative.
2. Bands of registers put similar sets into common buckets. Each member is
   compared with the bucket member of the smallest id that the registers find
   likeliest to be similar.
3. Where a bucket still holds unlinked parts, registers and sizes tell which of its
   members may yet be similar; pages that only share a template fall out here.
4. Those that remain are compared with each other, in blocks. No pair that shares a
   bucket and looks similar is left open.

All links are confirmed on full sets.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType

from promolab.functions import ship_with_tasks
from promolab.llm.common import ASCII_LOWER, hashed_words, mix64, slices, small, stored, table
from promolab.llm.graph import components

ship_with_tasks(__name__)

SHINGLE_WORDS = 5
#: Two sets are linked from this similarity on, in percent.
MIN_PERCENT = 80
#: Eight equal registers make a bucket. Of the pairs just at the limit 99.9 % share one of the 40,
#: of those with a similarity of 1/3 under 1 %.
REGISTERS = 320
BAND_ROWS = 8
#: Registers kept to estimate similarities, and the share of equal ones below which a pair is not compared:
#: five standard errors below the limit.
KEPT_REGISTERS = 128
LIKELY_SHARE = 0.62
#: Ratio between neighbouring register values.
STEP = 1.001
SLICE_BYTES = 1_000_000
#: Members compared together: rows of the smaller parts, and rows they are compared with.
BLOCK = (256, 4096)
#: Pairs whose registers are compared at once.
PAIRS = 100_000

_SKETCH = "n_shingles bigint, set_key binary, registers binary, bands array<bigint>"


def shingle_sets(texts: list[bytes], words: int) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text; a shorter text is one shingle."""
    hashes, text = hashed_words([t.translate(ASCII_LOWER) for t in texts])
    counts = np.bincount(text, minlength=len(texts))
    n = max(0, len(hashes) - words + 1)
    keys = np.zeros(n, np.uint64)
    for i in range(words):
        keys = mix64(keys + hashes[i:i + n])
    inside = text[:n] == text[words - 1:][:n]
    keys, owner = keys[inside], text[:n][inside]
    ends = np.cumsum(np.bincount(owner, minlength=len(texts)))
    first = np.cumsum(counts) - counts
    out = []
    for i, c in enumerate(counts):
        if c >= words:
            out.append(np.unique(keys[ends[i] - (c - words + 1):ends[i]]))
        elif c:
            key = np.full(1, c, np.uint64)
            for h in hashes[first[i]:first[i] + c]:
                key = mix64(key + h)
            out.append(key)
        else:
            out.append(np.zeros(0, np.uint64))
    return out


def sketches(sets: list[np.ndarray]) -> np.ndarray:
    """SetSketch registers, one row per set.

    Each shingle sends points to random registers at exponential intervals. Once
    a shingle's next point lies beyond every minimum of its set it cannot lower
    any, so a large set costs little more than one point per shingle.
    """
    best = np.full((len(sets), REGISTERS), np.inf)
    state = np.concatenate([np.zeros(0, np.uint64), *sets])
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    point = np.zeros(len(state))
    while len(state):
        state = mix64(state + np.uint64(0x9E3779B97F4A7C15))
        point = point - np.log(((state >> np.uint64(11)).astype(float) + 0.5) / 2.0 ** 53) / REGISTERS
        register = (state % np.uint64(REGISTERS)).astype(np.int64)
        np.minimum.at(best.reshape(-1), owner * REGISTERS + register, point)
        open_points = point < best.max(axis=1)[owner]
        state, owner, point = state[open_points], owner[open_points], point[open_points]
    with np.errstate(divide="ignore"):
        level = np.floor(4000 - np.log(best) / np.log(STEP))
    return np.clip(level, 0, 65535).astype(np.uint16)


def band_keys(registers: np.ndarray) -> np.ndarray:
    """One bucket key per band of registers."""
    keys = np.broadcast_to(np.arange(REGISTERS // BAND_ROWS, dtype=np.uint64), (len(registers), REGISTERS // BAND_ROWS))
    bands = registers.reshape(len(registers), -1, BAND_ROWS).astype(np.uint64)
    for i in range(BAND_ROWS):
        keys = mix64(keys * np.uint64(65537) + bands[:, :, i] + np.uint64(1))
    return keys.view(np.int64)


def likely_similarity(a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray) -> np.ndarray:
    """Maximum-likelihood Jaccard similarity from registers and set sizes jointly.

    Registers are equal with the probability of the similarity, and one is the
    larger with the share of elements that only its set has.
    """
    same, above = (a == b).sum(axis=1), (a > b).sum(axis=1)
    below = a.shape[1] - same - above
    best, found = np.full(len(a), -np.inf), np.zeros(len(a))
    for j in np.linspace(0.01, 0.99, 50):
        shared = np.minimum(j * (size_a + size_b) / (1 + j), np.minimum(size_a, size_b) - 1e-3)
        union = size_a + size_b - shared
        score = (same * np.log(shared / union) + above * np.log((size_a - shared) / union)
                 + below * np.log((size_b - shared) / union))
        found[score > best] = j
        best = np.maximum(best, score)
    return found


def sketch_documents(docs: DataFrame, words: int) -> DataFrame:
    """``doc_id``, size and key of the shingle set, registers and bands."""
    @F.pandas_udf(_SKETCH)
    def sketch(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in texts:
            rows = []
            for part in slices(batch, SLICE_BYTES):
                sets = shingle_sets(part, words)
                registers = sketches(sets)
                rows += zip([len(s) for s in sets], [hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets],
                            [r[:KEPT_REGISTERS].tobytes() for r in registers], list(band_keys(registers)), strict=True)
            yield pd.DataFrame(rows, columns=["n_shingles", "set_key", "registers", "bands"])

    return docs.select("doc_id", sketch(F.col("text").cast("binary")).alias("s")).select("doc_id", "s.*")


@F.pandas_udf(DoubleType())
def _similarity(a: pd.Series, b: pd.Series, size_a: pd.Series, size_b: pd.Series) -> pd.Series:
    if not len(a):
        return pd.Series([], dtype=float)
    x, y = (np.frombuffer(b"".join(c), np.uint16).reshape(len(c), -1) for c in (a, b))
    return pd.Series(likely_similarity(x, y, size_a.to_numpy(float), size_b.to_numpy(float)))


@F.pandas_udf(BooleanType())
def _linked(a: pd.Series, b: pd.Series) -> pd.Series:
    def similar(x: bytes, y: bytes) -> bool:
        x, y = np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)
        small, large = (x, y) if len(x) < len(y) else (y, x)
        at = np.minimum(np.searchsorted(large, small), len(large) - 1)
        shared = int((large[at] == small).sum())
        return 100 * shared >= MIN_PERCENT * (len(x) + len(y) - shared)

    return pd.Series([similar(x, y) for x, y in zip(a, b, strict=True)], dtype=bool)


def compare_block(rows: pd.DataFrame) -> pd.DataFrame:
    """Links between the ``open`` rows of a block and the others with another label;
    one link for each row and label is enough to join their parts."""
    members = rows[~rows["open"]].reset_index(drop=True)
    sets = [np.frombuffer(s, np.uint64) for s in members["set"]]
    sizes = np.array([len(s) for s in sets])
    keys, owner = np.concatenate(sets or [np.zeros(0, np.uint64)]), np.repeat(np.arange(len(sets)), sizes)
    order = np.argsort(keys, kind="stable")
    keys, owner, labels = keys[order], owner[order], members["label"].to_numpy()
    links = []
    for node, label, raw in rows.loc[rows["open"], ["node", "label", "set"]].itertuples(index=False):
        own = np.frombuffer(raw, np.uint64)
        low = np.searchsorted(keys, own, "left")
        n = np.searchsorted(keys, own, "right") - low
        at = np.repeat(low - np.cumsum(n) + n, n) + np.arange(n.sum())
        shared = np.bincount(owner[at], minlength=len(sets))
        good = np.flatnonzero((100 * shared >= MIN_PERCENT * (sizes + len(own) - shared)) & (labels != label))
        good = good[np.unique(labels[good], return_index=True)[1]]
        links += [(node, other) for other in members["node"].to_numpy()[good]]
    return pd.DataFrame(links, columns=["a", "b"], dtype="int64")


def likely_partners(rows: pd.DataFrame) -> pd.DataFrame:
    """Labels ``a, b`` of parts with members that look similar, and each such member as ``a`` without ``b``.

    Compares the ``open`` rows of a block with the others of the same bucket.
    """
    members = rows[~rows["open"]].sort_values("bucket", ignore_index=True)
    asking = rows[rows["open"]]
    bucket, label, size, node = (members[c].to_numpy() for c in ("bucket", "label", "n_shingles", "node"))
    registers = np.frombuffer(b"".join(members["registers"]), np.uint16).reshape(len(members), -1)
    low = np.searchsorted(bucket, asking["bucket"].to_numpy(), "left")
    n = np.searchsorted(bucket, asking["bucket"].to_numpy(), "right") - low
    labels, nodes = set(), set()
    for part in np.array_split(np.arange(len(asking)), 1 + int(n.sum()) // PAIRS):
        own, m = asking.iloc[part], n[part]
        mine = np.repeat(np.arange(len(part)), m)
        other = np.repeat(low[part] - np.cumsum(m) + m, m) + np.arange(m.sum())
        own_label, own_size = own["label"].to_numpy()[mine], own["n_shingles"].to_numpy()[mine]
        near = ((own_label != label[other]) & (100 * np.minimum(own_size, size[other]) >= MIN_PERCENT * np.maximum(own_size, size[other])))
        mine, other = mine[near], other[near]
        own_registers = np.frombuffer(b"".join(own["registers"]), np.uint16).reshape(len(own), -1)
        likely = (own_registers[mine] == registers[other]).mean(axis=1) >= LIKELY_SHARE
        mine, other = mine[likely], other[likely]
        labels.update(zip(own["label"].to_numpy()[mine].tolist(), label[other].tolist(), strict=True))
        nodes.update(own["node"].to_numpy()[mine].tolist(), node[other].tolist())
    return pd.DataFrame([*labels, *((x, None) for x in nodes)], columns=["a", "b"]).astype("Int64")


def in_blocks(members: DataFrame, sizes: DataFrame, group: str) -> DataFrame:
    """Every row of each group beside the rows outside its largest part, as blocks ``row, column``.

    ``sizes`` holds per group how many rows there are (``_all``), the ``_largest`` part
    and how many are outside it (``_rest``). Rows to compare are marked ``open``; no
    block has more than ``BLOCK`` of a group.
    """
    placed = members.join(sizes, group).withColumn("_rows", F.ceil(F.col("_rest") / BLOCK[0]).cast("int")).withColumn(
        "_columns", F.ceil(F.col("_all") / BLOCK[1]).cast("int"))
    place = F.xxhash64("node")
    everyone = placed.withColumn("row", F.explode(F.sequence(F.lit(0), F.col("_rows") - 1))).select(
        *members.columns, "row", F.pmod(place, F.col("_columns")).cast("int").alias("column"), F.lit(False).alias("open"))
    rest = placed.where("label <> _largest").withColumn(
        "column", F.explode(F.sequence(F.lit(0), F.col("_columns") - 1))).select(
        *members.columns, F.pmod(place, F.col("_rows")).cast("int").alias("row"), "column", F.lit(True).alias("open"))
    return everyone.unionByName(rest)


def part_sizes(members: DataFrame, group: str) -> DataFrame:
    """Sizes for ``in_blocks`` of the groups with more than one part."""
    return (members.groupBy(group, "label").count().groupBy(group)
            .agg(F.max(F.struct("count", "label")).alias("_top"), F.sum("count").alias("_all"))
            .select(group, "_all", F.col("_top.label").alias("_largest"), (F.col("_all") - F.col("_top.count")).alias("_rest"))
            .where("_rest > 0"))


def open_links(shared: DataFrame, distinct: DataFrame, sets: DataFrame, labels: DataFrame) -> DataFrame:
    """Links between parts that share a bucket but are not connected yet.

    ``shared`` holds ``bucket, node``. Members of a bucket that look similar to one of
    another part are compared on their full sets, together with all that they or
    their parts look similar to.
    """
    def label(df: DataFrame) -> DataFrame:
        own = small(labels).select("node", "component")
        return df.join(own, "node", "left").withColumn("label", F.coalesce("component", "node")).drop("component")

    members = label(shared)
    sizes = stored(part_sizes(members, "bucket"), "mixed-buckets")
    groups = 1 + (sizes.agg(F.sum("_all")).first()[0] or 0) // BLOCK[1]
    # Small buckets share a task; a large one is dealt over several.
    together = F.when(F.col("_all") > BLOCK[1], F.col("bucket")).otherwise(F.pmod("bucket", F.lit(groups)))
    sizes = small(sizes.withColumn("_group", together))
    known = distinct.select("node", "n_shingles", "registers")
    mixed = members.join(sizes.select("bucket", "_group"), "bucket").join(known, "node")
    likely = stored(in_blocks(mixed, sizes.drop("_group"), "bucket").groupBy("_group", "row", "column")
                    .applyInPandas(likely_partners, "a bigint, b bigint").distinct(), "likely")
    clusters = components(likely.where("b is not null"))
    involved = small(stored(likely.where("b is null").select(F.col("a").alias("node")), "likely-nodes"))
    members = stored(label(sets.join(involved, "node")).join(
        small(clusters).select(F.col("node").alias("label"), F.col("component").alias("cluster")), "label"), "members")
    return (in_blocks(members, small(stored(part_sizes(members, "cluster"), "clusters")), "cluster")
            .groupBy("cluster", "row", "column").applyInPandas(compare_block, "a bigint, b bigint"))


def group_near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every row of ``doc_id, text``.

    Documents are linked when the Jaccard similarity of their sets of word
    shingles is at least 80 percent; ``component_id`` is the smallest id that links
    lead to, and that document is kept. A-Z are lower-cased. Null, empty and
    blank texts have an empty set and are linked with nothing. Rows that repeat
    an id get the same result. Rows without an id are kept, with a null component.
    """
    sketched = stored(sketch_documents(docs, words), "sketches")
    distinct = stored(
        sketched.where("n_shingles > 0 and doc_id is not null").groupBy("set_key")
        .agg(F.min(F.struct("doc_id", "n_shingles", "registers", "bands")).alias("s"))
        .select("set_key", F.col("s.doc_id").alias("node"), "s.n_shingles", "s.registers", "s.bands"),
        "distinct-sets")

    buckets = distinct.select("node", F.explode("bands").alias("bucket"))
    leads = buckets.groupBy("bucket").agg(F.min("node").alias("b"), F.max("node").alias("_max")).where("b < _max")
    shared = stored(buckets.join(leads.drop("_max"), "bucket"), "buckets")
    pairs = stored(shared.where("node <> b").select(F.col("node").alias("a"), "b").distinct(), "pairs")

    nodes = pairs.select(F.col("a").alias("node")).union(pairs.select("b")).distinct()
    nodes = small(stored(nodes, "candidates"))

    @F.pandas_udf("binary")
    def full_set(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series([s.tobytes() for part in slices(batch, SLICE_BYTES) for s in shingle_sets(part, words)],
                            dtype=object)

    texts = docs.select(F.col("doc_id").alias("node"), "text").join(nodes, "node")
    sets = stored(texts.select("node", full_set(F.col("text").cast("binary")).alias("set")).dropDuplicates(["node"]),
                  "sets")

    own = distinct.select(F.col("node").alias("a"), F.col("registers").alias("_ra"), F.col("n_shingles").alias("_na"))
    other = distinct.select(F.col("node").alias("b"), F.col("registers").alias("_rb"), F.col("n_shingles").alias("_nb"))
    best = (small(pairs).join(own, "a").join(other, "b").withColumn("likely", _similarity("_ra", "_rb", "_na", "_nb"))
            .groupBy("a").agg(F.max_by("b", F.struct("likely", -F.col("b"))).alias("b")))
    links = stored(small(stored(best, "best")).join(sets.select(F.col("node").alias("a"), F.col("set").alias("_sa")), "a")
                   .join(sets.select(F.col("node").alias("b"), F.col("set").alias("_sb")), "b")
                   .where(_linked("_sa", "_sb")).select("a", "b"), "confirmed")
    rest = stored(open_links(shared.select("bucket", "node"), distinct, sets, components(links)), "confirmed")
    joined = components(links.union(rest))

    classes = distinct.join(joined, "node", "left").select(
        "set_key", F.coalesce("component", "node").alias("_component"))
    return (sketched.select("doc_id", "n_shingles", "set_key").join(classes, "set_key", "left")
            .select("doc_id", "n_shingles",
                    F.when(F.col("n_shingles") > 0, F.when(F.col("doc_id").isNotNull(), F.col("_component")))
                    .otherwise(F.col("doc_id")).alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-duplicate documents in ``documents``, on four-word shingles."""
    return group_near_duplicates(table(spark, data_dir, "documents"), words=4)
