"""Distribution jobs: customer-ticket histograms, boxplots, deciles and the
chart-ready tables of the study."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from promolab.operators import distributions, metrics, panel
from promolab.plans.context import PANEL_SQL, POST, Study, open_study
from promolab.plans.headline import COMPARISON_SERIES_SQL
from promolab.session import materialize, new_work_dir
from promolab.sources.calendar import Calendar

BIN_WIDTH = 10.0


def tickets(study: Study, period: str | None = None) -> DataFrame:
    """Customer tickets per month, or of one month, computed once for the passes that follow."""
    calendar = Calendar((study.period(period),)) if period else study.calendar
    sparse = panel.customer_period_totals(study.counted(), study.roster, calendar)
    return materialize(distributions.customer_tickets(sparse))


def ticket_distribution(spark: SparkSession, data_dir: str, period: str = POST,
                        bin_width: float = BIN_WIDTH) -> DataFrame:
    """Histogram of customer ticket in one month on bins shared by both arms."""
    values = tickets(open_study(spark, data_dir), period)
    return distributions.histogram(values, "ticket", bin_width)


def boxplot_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact boxplot summary of customer ticket per arm and month."""
    values = tickets(open_study(spark, data_dir))
    return distributions.boxplot_stats(values, "ticket", ["arm", "period"]).select(
        "arm", "period", "n", "q1", "median", "q3", "lower_fence", "upper_fence",
        "lower_whisker", "upper_whisker", "n_outliers")


def approx_boxplot_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Boxplot summary with approximate quartiles, for inputs too large for exact ones."""
    values = tickets(open_study(spark, data_dir))
    return distributions.boxplot_stats(values, "ticket", ["arm", "period"], exact=False).select(
        "arm", "period", "n", "q1", "median", "q3", "lower_whisker", "upper_whisker", "n_outliers")


def boxplot_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers whose ticket lies outside their arm and month's fences."""
    values = tickets(open_study(spark, data_dir))
    return distributions.boxplot_outliers(values, "ticket", ["arm", "period"]).select(
        "customer_id", "arm", "period", "ticket", "side")


def approx_ticket_deciles(spark: SparkSession, data_dir: str, period: str = POST) -> DataFrame:
    """Approximate deciles of customer ticket per arm in one month."""
    values = tickets(open_study(spark, data_dir), period)
    return distributions.approx_deciles(values, "ticket", ["arm"])


def ticket_ks_test(spark: SparkSession, data_dir: str, period: str = POST) -> DataFrame:
    """Kolmogorov-Smirnov distance between the arms' customer-ticket distributions."""
    values = tickets(open_study(spark, data_dir), period)
    return distributions.ks_statistic(values, "ticket", spark.sparkContext.defaultParallelism)


def approx_distinct_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact orders and approximately counted distinct buyers per month and arm.

    Buyers come from a HyperLogLog++ sketch over the arm-tagged orders, so
    no per-customer grouping is needed; relative error is set to 1%.
    """
    study = open_study(spark, data_dir)
    labelled = panel.label_periods(study.counted(), study.calendar)
    tagged = panel.attach_arm(labelled, study.roster)
    return (tagged.groupBy("period", "arm")
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.approx_count_distinct("customer_id", 0.01).alias("buyers")))


def distribution_chart_tables(spark: SparkSession, data_dir: str, period: str = POST,
                              bin_width: float = BIN_WIDTH, output_dir: str | None = None) -> DataFrame:
    """Write the ticket histogram, boxplot summaries and outlier rows; return
    the monthly comparison series by arm."""
    study = open_study(spark, data_dir)
    out = output_dir.rstrip("/") if output_dir else new_work_dir(spark, "distribution_chart_tables")
    values = tickets(study)
    idx = study.period(period).idx
    distributions.histogram(values.where(F.col("period_idx") == idx), "ticket", bin_width) \
        .write.mode("overwrite").parquet(f"{out}/ticket_histogram")
    distributions.boxplot_stats(values, "ticket", ["arm", "period"]) \
        .write.mode("overwrite").parquet(f"{out}/boxplot_stats")
    distributions.boxplot_outliers(values, "ticket", ["arm", "period"]) \
        .select("customer_id", "arm", "period", "ticket", "side") \
        .write.mode("overwrite").parquet(f"{out}/boxplot_outliers")
    totals = panel.period_arm_totals(study.counted(), study.roster, study.calendar)
    return metrics.comparison_series(totals)


# Equivalent DuckDB SQL for the jobs above; tests compare the jobs with it.
_TICKETS = PANEL_SQL + """,
tickets AS (
  SELECT customer_id, arm, period, period_idx, gmv::DOUBLE / n_orders::DOUBLE AS ticket
  FROM panel WHERE n_orders > 0
)"""

TICKET_DISTRIBUTION_SQL = _TICKETS + """,
binned AS (SELECT arm, floor(ticket / 10.0)::BIGINT AS bin FROM tickets WHERE period = '2024-01'),
bins AS (SELECT DISTINCT bin FROM binned),
arms AS (SELECT arm, count(*) AS total FROM binned GROUP BY arm),
cells AS (
  SELECT a.arm, b.bin, a.total, count(x.bin)::BIGINT AS customers
  FROM arms a CROSS JOIN bins b LEFT JOIN binned x ON x.arm = a.arm AND x.bin = b.bin
  GROUP BY a.arm, b.bin, a.total
)
SELECT arm, bin, customers, customers::DOUBLE / total AS share,
       (sum(customers) OVER (PARTITION BY arm ORDER BY bin))::DOUBLE / total AS cum_share
FROM cells"""

_FENCES = _TICKETS + """,
quarts AS (
  SELECT arm, period, count(*)::BIGINT AS n,
         quantile_cont(ticket, 0.25) AS q1, quantile_cont(ticket, 0.5) AS median, quantile_cont(ticket, 0.75) AS q3
  FROM tickets GROUP BY arm, period
), fences AS (
  SELECT *, q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence FROM quarts
)"""

BOXPLOT_STATS_SQL = _FENCES + """
SELECT f.arm, f.period, f.n, f.q1, f.median, f.q3, f.lower_fence, f.upper_fence,
       min(t.ticket) FILTER (WHERE t.ticket >= f.lower_fence AND t.ticket <= f.upper_fence) AS lower_whisker,
       max(t.ticket) FILTER (WHERE t.ticket >= f.lower_fence AND t.ticket <= f.upper_fence) AS upper_whisker,
       (count(*) FILTER (WHERE t.ticket < f.lower_fence OR t.ticket > f.upper_fence))::BIGINT AS n_outliers
FROM fences f JOIN tickets t ON t.arm = f.arm AND t.period = f.period
GROUP BY f.arm, f.period, f.n, f.q1, f.median, f.q3, f.lower_fence, f.upper_fence"""

BOXPLOT_OUTLIERS_SQL = _FENCES + """
SELECT t.customer_id, t.arm, t.period, t.ticket,
       CASE WHEN t.ticket < f.lower_fence THEN 'low' ELSE 'high' END AS side
FROM tickets t JOIN fences f ON t.arm = f.arm AND t.period = f.period
WHERE t.ticket < f.lower_fence OR t.ticket > f.upper_fence"""

TICKET_KS_TEST_SQL = _TICKETS + """,
post AS (SELECT arm, ticket FROM tickets WHERE period = '2024-01'),
sizes AS (SELECT count(*) FILTER (WHERE arm = 'test') AS nt, count(*) FILTER (WHERE arm = 'control') AS nc FROM post),
vals AS (SELECT ticket AS v, count(*) FILTER (WHERE arm = 'test') AS ct, count(*) FILTER (WHERE arm = 'control') AS cc
         FROM post GROUP BY ticket),
cdf AS (SELECT v, sum(ct) OVER (ORDER BY v) AS rt, sum(cc) OVER (ORDER BY v) AS rc FROM vals)
SELECT nt::BIGINT AS n_test, nc::BIGINT AS n_control,
       CASE WHEN nt > 0 AND nc > 0 THEN (SELECT max(abs(rt::DOUBLE / nt - rc::DOUBLE / nc)) FROM cdf) END AS ks_d
FROM sizes"""

DISTRIBUTION_CHART_TABLES_SQL = COMPARISON_SERIES_SQL
