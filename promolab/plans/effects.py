"""Jobs that measure the campaign's effect beyond the plain gap between the arms."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from promolab.operators import influence, merchant_sets, sketches, survival, synthetic_control
from promolab.operators.panel import customer_windows
from promolab.operators.redemptions import coupon_key
from promolab.plans.context import COUNTED_AND_ASSIGNED_SQL, POST, PRE, PRE_POST_SUMMARY_SQL, open_study
from promolab.session import materialize, new_work_dir
from promolab.sources.calendar import in_period, in_range
from promolab.sources.customers import customer_cities

STUDY_END = dt.date(2024, 6, 30)
#: The months around the send, the holidays and the whole study.
TICKET_RANGES = (
    (dt.date(2023, 12, 1), dt.date(2024, 1, 1)),
    (dt.date(2024, 1, 1), dt.date(2024, 2, 1)),
    (dt.date(2023, 12, 24), dt.date(2024, 1, 7)),
    (dt.date(2023, 1, 1), dt.date(2024, 7, 1)),
)


def synthetic_control_report(spark: SparkSession, data_dir: str, post: str = POST, output_dir: str | None = None) -> DataFrame:
    """Monthly orders per customer of the test arm beside a mix of control cities that moved like it before.

    Also writes each city's weight, below ``output_dir`` or the shared folder.
    """
    study = open_study(spark, data_dir)
    out = output_dir.rstrip("/") if output_dir else new_work_dir(spark, "synthetic_control")
    roster = (study.roster.join(customer_cities(study.tables.shoppers), "customer_id", "left")
              .withColumn("city", F.coalesce("city", F.lit("unknown"))))
    series = materialize(synthetic_control.monthly_series(study.counted(), roster, study.calendar))
    (synthetic_control.city_weights(series, len(study.calendar.before(post)))
     .write.mode("overwrite").parquet(f"{out}/weights"))
    weights = spark.read.parquet(f"{out}/weights")
    return synthetic_control.synthetic_control(series, weights, study.calendar, study.period(post))


def retention_survival(spark: SparkSession, data_dir: str, post: str = POST, end: dt.date = STUDY_END,
                       output_dir: str | None = None) -> DataFrame:
    """Share of the campaign month's buyers still active, per arm and day since their first order.

    Also writes a log-rank test of whether the arms' curves differ.
    """
    study = open_study(spark, data_dir)
    out = output_dir.rstrip("/") if output_dir else new_work_dir(spark, "retention_survival")
    lifetimes = survival.observed_lifetimes(study.counted(), study.roster, study.period(post), end)
    risks = materialize(survival.risk_sets(lifetimes))
    survival.log_rank_test(risks).write.mode("overwrite").parquet(f"{out}/log_rank")
    return survival.survival_curves(risks)


def effect_on_redeemers(spark: SparkSession, data_dir: str, pre: str = PRE, post: str = POST) -> DataFrame:
    """What the coupon does for customers who use one, per change in orders, GMV and frequency."""
    study = open_study(spark, data_dir)
    orders = materialize(study.counted(("coupon_code",)).where(
        in_period(F.col("order_ts"), study.period(pre)) | in_period(F.col("order_ts"), study.period(post))))
    sent = study.tables.coupon_sends.select(coupon_key().alias("_code")).distinct()
    # Each customer's codes once, so that a popular code is no hot key of the join.
    used = (orders.where(in_period(F.col("order_ts"), study.period(post))).select("customer_id", coupon_key().alias("_code"))
            .where("_code is not null").distinct().join(sent, "_code", "left_semi").select("customer_id").distinct())
    summary = customer_windows(orders, study.roster, {"pre": study.period(pre), "post": study.period(post)})
    changes = (summary.join(used.withColumn("_used", F.lit(1)), "customer_id", "left")
               .select("arm", F.coalesce("_used", F.lit(0)).alias("use"), (F.col("n_post") - F.col("n_pre")).alias("orders"),
                       (F.col("gmv_post") - F.col("gmv_pre")).alias("gmv"), (F.col("n_post") > F.col("n_pre")).cast("int").alias("increased")))
    return influence.effect_of_use(changes)


def influential_customers(spark: SparkSession, data_dir: str, pre: str = PRE, post: str = POST) -> DataFrame:
    """The growth gaps between the arms, with and without each single customer."""
    study = open_study(spark, data_dir)
    summary = customer_windows(study.counted(), study.roster, {"pre": study.period(pre), "post": study.period(post)})
    return influence.gaps_without_each(materialize(summary))


def ticket_sketch_store(spark: SparkSession, data_dir: str, ranges: Sequence[tuple[dt.date, dt.date]] = TICKET_RANGES,
                        percents: Sequence[int] = (10, 25, 50, 75, 90), output_dir: str | None = None) -> DataFrame:
    """Write a small summary of order values per day and arm, and answer percentiles of date ranges from it.

    ``sketches.range_percentiles`` answers later questions from the stored table.
    """
    study = open_study(spark, data_dir)
    out = output_dir.rstrip("/") if output_dir else new_work_dir(spark, "ticket_sketches")
    sketches.daily_sketches(study.counted(), study.roster).write.mode("overwrite").parquet(f"{out}/days")
    return sketches.range_percentiles(spark.read.parquet(f"{out}/days"), ranges, percents)


def merchant_switching_patterns(spark: SparkSession, data_dir: str, post: str = POST, months: int = 3) -> DataFrame:
    """Merchants that customers of each arm order from together, in the months before the campaign and from it on."""
    study = open_study(spark, data_dir)
    before, after = study.calendar.before(post)[-months:], study.calendar.following(post, months)
    ts = F.col("order_ts")
    window = (F.when(in_range(ts, before[0].start, before[-1].end), "before").when(in_range(ts, after[0].start, after[-1].end), "after"))
    visits = (study.counted(("merchant_id",)).select("customer_id", "merchant_id", window.alias("window")).where("window is not null")
              .distinct().join(study.roster, "customer_id"))
    return merchant_sets.compare_merchant_sets(materialize(visits))


# Equivalent DuckDB SQL for the jobs above that it can state; tests compare the jobs with it.
RETENTION_SURVIVAL_SQL = COUNTED_AND_ASSIGNED_SQL + """,
bought AS (
  SELECT DISTINCT o.customer_id, a.arm, CAST(o.order_ts AS DATE) AS bought_on
  FROM counted o JOIN assigned a ON a.customer_id = o.customer_id
  WHERE o.order_ts >= TIMESTAMP '2024-01-01' AND o.order_ts < TIMESTAMP '2024-07-01'
), quiet AS (
  SELECT b.customer_id, b.arm, b.bought_on + 60 AS lapse FROM bought b
  WHERE b.bought_on + 60 <= DATE '2024-06-30' AND NOT EXISTS (
    SELECT 1 FROM bought n WHERE n.customer_id = b.customer_id AND n.bought_on > b.bought_on AND n.bought_on <= b.bought_on + 60)
), lives AS (
  SELECT b.customer_id, b.arm, min(b.bought_on) AS entered, (SELECT min(q.lapse) FROM quiet q WHERE q.customer_id = b.customer_id) AS lapse
  FROM bought b GROUP BY b.customer_id, b.arm HAVING min(b.bought_on) < DATE '2024-02-01'
), spans AS (
  SELECT arm, coalesce(lapse, DATE '2024-06-30') - entered AS day, lapse IS NOT NULL AS lapsed FROM lives
), days AS (
  SELECT d.arm, d.day::INT AS day, count(*)::BIGINT AS at_risk, count(*) FILTER (WHERE s.day = d.day AND s.lapsed)::BIGINT AS lapsed
  FROM (SELECT DISTINCT arm, day FROM spans WHERE lapsed) d JOIN spans s ON s.arm = d.arm AND s.day >= d.day GROUP BY d.arm, d.day
)
SELECT *, product(1 - lapsed::DOUBLE / at_risk) OVER (PARTITION BY arm ORDER BY day) AS active_share FROM days"""


EFFECT_ON_REDEEMERS_SQL = PRE_POST_SUMMARY_SQL + """,
users AS (
  SELECT DISTINCT customer_id FROM counted
  WHERE order_ts >= TIMESTAMP '2024-01-01' AND order_ts < TIMESTAMP '2024-02-01'
    AND upper(trim(coupon_code)) IN (SELECT upper(trim(coupon_code)) FROM coupon_sends)
), long AS (
  SELECT s.arm, (u.customer_id IS NOT NULL)::INT::DOUBLE AS used, unnest(['orders', 'gmv', 'increased']) AS metric,
         unnest([(n_post - n_pre)::DOUBLE, (gmv_post - gmv_pre)::DOUBLE, (n_post > n_pre)::INT::DOUBLE]) AS outcome
  FROM summary s LEFT JOIN users u ON u.customer_id = s.customer_id
), gaps AS (
  SELECT metric, avg(outcome) FILTER (WHERE arm = 'test') - avg(outcome) FILTER (WHERE arm = 'control') AS outcome_gap,
         avg(used) FILTER (WHERE arm = 'test') - avg(used) FILTER (WHERE arm = 'control') AS use_gap FROM long GROUP BY metric
), spread AS (
  SELECT g.metric, g.outcome_gap, g.use_gap, l.arm, var_samp(l.outcome - g.outcome_gap / g.use_gap * l.used) / count(*) AS v
  FROM gaps g JOIN long l ON l.metric = g.metric GROUP BY g.metric, g.outcome_gap, g.use_gap, l.arm
), effects AS (
  SELECT metric, outcome_gap, use_gap, outcome_gap / use_gap AS effect, sqrt(sum(v)) / abs(use_gap) AS std_error
  FROM spread GROUP BY metric, outcome_gap, use_gap
)
SELECT *, effect - 1.959964 * std_error AS lower, effect + 1.959964 * std_error AS upper FROM effects"""

INFLUENTIAL_CUSTOMERS_SQL = PRE_POST_SUMMARY_SQL + """,
arms AS (SELECT arm, sum(n_pre) AS n_pre, sum(n_post) AS n_post, sum(gmv_pre) AS gmv_pre, sum(gmv_post) AS gmv_post FROM summary GROUP BY arm),
growths AS (
  SELECT s.customer_id, s.arm AS own, a.arm,
    (a.n_post - a.n_pre)::DOUBLE / nullif(a.n_pre, 0) AS o, (a.gmv_post - a.gmv_pre)::DOUBLE / nullif(a.gmv_pre, 0)::DOUBLE AS g,
    (a.n_post - a.n_pre - CASE WHEN a.arm = s.arm THEN s.n_post - s.n_pre ELSE 0 END)::DOUBLE
      / nullif(a.n_pre - CASE WHEN a.arm = s.arm THEN s.n_pre ELSE 0 END, 0) AS o_without,
    (a.gmv_post - a.gmv_pre - CASE WHEN a.arm = s.arm THEN s.gmv_post - s.gmv_pre ELSE 0 END)::DOUBLE
      / nullif(a.gmv_pre - CASE WHEN a.arm = s.arm THEN s.gmv_pre ELSE 0 END, 0)::DOUBLE AS g_without
  FROM summary s CROSS JOIN arms a
)
SELECT t.customer_id, t.own AS arm, (t.o - c.o) * 100 AS order_gap_pp, (t.o_without - c.o_without) * 100 AS order_gap_without_pp,
       (t.g - c.g) * 100 AS gmv_gap_pp, (t.g_without - c.g_without) * 100 AS gmv_gap_without_pp
FROM growths t JOIN growths c ON c.customer_id = t.customer_id AND c.arm = 'control' WHERE t.arm = 'test'"""
