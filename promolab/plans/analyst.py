"""Run an analyst's own SQL over the study tables.

Tables are passed to ``spark.sql`` as named DataFrame arguments, so the SQL
refers to them as ``{purchases}``, ``{counted_orders}``, ``{roster}`` and
so on, and Catalyst optimises the analyst's query together with the
cleaning rules underneath it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from promolab.plans.context import COUNTED_AND_ASSIGNED_SQL, open_study

# An example analysis: delivered orders, buyers and GMV per month and
# channel for the valid roster's arms. Orders are added up per customer before
# they meet the roster, so a customer with very many of them is no burden to the join.
MONTHLY_CHANNEL_SQL = """
SELECT b.period, r.arm, b.channel, sum(b.orders) AS orders, count(*) AS buyers, CAST(sum(b.gmv) AS DECIMAL(28,2)) AS gmv
FROM (
  SELECT customer_id, date_format(order_ts, 'yyyy-MM') AS period, lower(trim(channel)) AS channel,
         count(*) AS orders, sum(amount) AS gmv
  FROM {counted_orders}
  GROUP BY 1, 2, 3
) b
JOIN {roster} r ON r.customer_id = b.customer_id
GROUP BY 1, 2, 3
"""


def study_sql(spark: SparkSession, data_dir: str, query: str = MONTHLY_CHANNEL_SQL, **extra: DataFrame) -> DataFrame:
    """Run ``query`` with the raw and cleaned study tables bound as arguments."""
    study = open_study(spark, data_dir)
    tables = {
        "purchases": study.tables.purchases,
        "assignments": study.tables.assignments,
        "coupon_sends": study.tables.coupon_sends,
        "shoppers": study.tables.shoppers,
        "study_periods": study.tables.study_periods,
        "counted_orders": study.counted(("channel", "coupon_code", "discount_amount")),
        "roster": study.roster,
        **extra,
    }
    return spark.sql(query, **tables)


# Equivalent DuckDB SQL for the example analysis; tests compare the job with it.
STUDY_SQL_SQL = COUNTED_AND_ASSIGNED_SQL.replace(
    "SELECT order_id, customer_id, order_ts, amount, discount_amount, coupon_code",
    "SELECT order_id, customer_id, order_ts, amount, discount_amount, coupon_code, channel") + """
SELECT strftime(o.order_ts, '%Y-%m') AS period, a.arm, lower(trim(o.channel)) AS channel,
       count(*)::BIGINT AS orders, count(DISTINCT o.customer_id)::BIGINT AS buyers, sum(o.amount)::DECIMAL(28,2) AS gmv
FROM counted o JOIN assigned a ON a.customer_id = o.customer_id
GROUP BY 1, 2, 3"""
