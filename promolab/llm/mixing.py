"""Mix sources to target weights by Pareto order sampling.

Every source gets a target number of words. A document's expected number of
copies follows from its source's target and its own preference; the whole part
is given to each document and the rest is an inclusion probability. Documents
are ranked by their random odds divided by their inclusion odds, and each source
takes them in that order until its words are reached (Rosen, "On sampling with
probability proportional to size", 1997).

A source may hold most of the corpus, so ranks are not computed by sorting a
source in one task: ranking values fall into fixed bins whose sizes are summed
before they are shuffled, and only the bin that contains the cut is sorted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from promolab.llm.common import table, uniform, word_count
from promolab.session import materialize

#: Source weights in code-point order of the source names, repeating.
SOURCE_WEIGHTS = (5.0, 2.0, 1.0)
#: The mix holds this many times the words of all documents.
TOTAL_SHARE = 1.5
#: No source and no document is repeated more often than this.
MAX_COPIES = 2.0
BINS = 4096


def fill_by_weight(shares: DataFrame, by: Sequence[str], weight: str, cap: str, total: str,
                   into: str) -> DataFrame:
    """Split ``total`` over the rows of each group by ``weight``, none above its ``cap``.

    What a capped row cannot take goes to the others by weight, until no row is
    above its cap. Rows are visited from the lowest cap per unit of weight; the
    share per unit of weight is the largest that any prefix of capped rows leaves.
    """
    order = Window.partitionBy(*by).orderBy(F.col(cap) / F.col(weight), cap, weight)
    capped_before = F.coalesce(F.sum(cap).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum(weight).over(order.rowsBetween(0, Window.unboundedFollowing))
    return (shares.withColumn("_level", (F.col(total) - capped_before) / open_weight)
            .withColumn("_level", F.max("_level").over(Window.partitionBy(*by)))
            .withColumn(into, F.greatest(F.lit(0.0), F.least(F.col(cap), F.col("_level") * F.col(weight))))
            .drop("_level"))


def source_targets(sizes: DataFrame, weights: Sequence[float] = SOURCE_WEIGHTS,
                   total_share: float = TOTAL_SHARE, max_copies: float = MAX_COPIES) -> DataFrame:
    """``source, source_size, target`` for rows of ``source, size`` (null source last)."""
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    position = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (position % len(weights) + 1).cast("int"))
    planned = (sources.withColumn("_weight", weight)
               .withColumn("_cap", F.col("source_size") * F.lit(max_copies))
               .withColumn("_total", F.sum("source_size").over(Window.partitionBy()) * F.lit(total_share)))
    return fill_by_weight(planned, [], "_weight", "_cap", "_total", "target").select(
        "source", "source_size", "target")


def _ranked(sized: DataFrame, copies: DataFrame, seed: int) -> DataFrame:
    """Add whole copies, and the ranking value of the rest mapped into (0, 1)."""
    u = uniform(F.col("doc_id"), F.lit(seed))
    p = F.col("_copies") - F.floor("_copies")
    ranking = (u / (1 - u)) / (p / (1 - p))
    return (sized.join(copies, sized["source"].eqNullSafe(copies["_source"])
                       & (sized["preference"] == copies["_preference"]), "left")
            .withColumn("_whole", F.coalesce(F.floor("_copies"), F.lit(0)).cast("long"))
            .withColumn("_value", F.when(p > 0, ranking / (1 + ranking)))
            .drop("_source", "_preference"))


def mix_sources(sized: DataFrame, weights: Sequence[float] = SOURCE_WEIGHTS,
                total_share: float = TOTAL_SHARE, max_copies: float = MAX_COPIES,
                seed: int = 17) -> DataFrame:
    """Add ``source_size``, ``target`` and ``copies`` to rows of
    ``doc_id, source, size, preference``.

    ``size`` counts words and ``preference`` is a positive relative weight with
    few distinct values. Sources that are null form one source. Documents
    without words get no copies. Equal rows (a repeated ``doc_id``) are taken or
    left together. Each source's words miss its target by less than its
    smallest step: the last document taken is the one whose size fits best.
    Extra columns pass through. An empty table gives an empty result.
    """
    targets = source_targets(sized, weights, total_share, max_copies)
    by_preference = (sized.where("size > 0").groupBy("source", "preference")
                     .agg(F.sum("size").cast("double").alias("_size")))
    shares = (by_preference.withColumnRenamed("source", "_source")
              .join(targets, F.col("_source").eqNullSafe(F.col("source")))
              .withColumn("_weight", F.col("_size") * F.col("preference"))
              .withColumn("_cap", F.col("_size") * F.lit(max_copies)))
    copies = materialize(
        fill_by_weight(shares, ["_source"], "_weight", "_cap", "target", "_words")
        .select("_source", F.col("preference").alias("_preference"),
                (F.col("_words") / F.col("_size")).alias("_copies"), "_size", "target"))
    ranked = _ranked(sized, copies.select("_source", "_preference", "_copies"), seed)

    missing = (copies.groupBy(F.col("_source").alias("_gap_source"))
               .agg((F.first("target") - F.sum(F.floor("_copies") * F.col("_size"))).alias("_gap")))
    open_rows = ranked.where("size > 0 and _value is not null").withColumn(
        "_bin", F.floor(F.col("_value") * BINS).cast("int"))
    bins = open_rows.groupBy("source", "_bin").agg(F.sum("size").alias("_bin_size"))
    so_far = Window.partitionBy("source").orderBy("_bin")
    bins = (bins.withColumn("_until", F.sum("_bin_size").over(so_far))
            .join(missing, F.col("source").eqNullSafe(F.col("_gap_source")))
            .withColumn("_before", F.col("_until") - F.col("_bin_size")))
    cut_bins = (bins.where("_until > _gap and _before <= _gap")
                .select(F.col("source").alias("_cut_source"), F.col("_bin").alias("_cut_bin"), "_before", "_gap"))
    inside = Window.partitionBy("source").orderBy("_value", "doc_id")
    cuts = (open_rows.join(cut_bins, F.col("source").eqNullSafe(F.col("_cut_source"))
                           & (F.col("_bin") == F.col("_cut_bin")))
            .withColumn("_until", F.col("_before") + F.sum("size").over(inside))
            .groupBy("_cut_source", "_cut_bin", "_gap", "_before")
            .agg(F.max(F.when(F.col("_until") <= F.col("_gap"), F.struct("_value", "doc_id"))).alias("_cut"),
                 F.max(F.when(F.col("_until") <= F.col("_gap"), F.col("_until"))).alias("_reached"))
            .withColumn("_rest", F.col("_gap") - F.coalesce("_reached", "_before"))
            .select("_cut_source", "_cut_bin", "_cut", "_rest"))
    cuts = materialize(cuts)

    def taken_by_rank(df: DataFrame) -> Column:
        rank_bin = F.floor(F.col("_value") * BINS)
        in_cut = (rank_bin == F.col("_cut_bin")) & (F.struct("_value", "doc_id") <= F.col("_cut"))
        return F.coalesce(F.col("_value").isNotNull() & (F.col("_cut_bin").isNull() | (rank_bin < F.col("_cut_bin"))
                                                         | in_cut), F.lit(False))

    with_cut = ranked.join(cuts, F.col("source").eqNullSafe(F.col("_cut_source")), "left")
    with_cut = with_cut.withColumn("_taken", taken_by_rank(with_cut))
    miss = F.abs(F.col("size") - F.col("_rest"))
    last = (with_cut.where("not _taken and size > 0 and _value is not null")
            .where(miss < F.col("_rest"))
            .groupBy("_cut_source").agg(F.min(F.struct(miss, F.col("_value"), F.col("doc_id"))).alias("_best"))
            .select(F.col("_cut_source").alias("_last_source"), F.col("_best.doc_id").alias("_last_id")))
    targets = targets.withColumnRenamed("source", "_target_source")
    extra = F.col("_taken") | F.coalesce(F.col("doc_id") == F.col("_last_id"), F.lit(False))
    return (with_cut.join(last, F.col("source").eqNullSafe(F.col("_last_source")), "left")
            .join(targets, F.col("source").eqNullSafe(F.col("_target_source")))
            .withColumn("copies", F.when(F.col("size") > 0, F.col("_whole") + extra.cast("long")).otherwise(F.lit(0)))
            .select(*sized.columns, "source_size", "target", "copies"))


def size_documents(docs: DataFrame) -> DataFrame:
    """``doc_id, source, size, preference``: longer documents are preferred,
    by one step for each doubling of their length up to 1,024 words."""
    size = word_count(F.col("text"))
    return (docs.select("doc_id", "source", size.alias("size"))
            .withColumn("preference", F.least(F.lit(10.0), F.floor(F.log2(F.col("size") + 1.0)) + 1.0).cast("double")))


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words taken from every document of ``documents`` for the training mix."""
    sized = materialize(size_documents(table(spark, data_dir, "documents")))
    return mix_sources(sized).select("doc_id", "source", "size", "source_size", "target",
                                     (F.col("copies") * F.col("size")).alias("taken"))
