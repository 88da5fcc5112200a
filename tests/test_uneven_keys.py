"""Frequent cities and customers must not gather their rows in one task; the rows are made up for these tests."""

from promolab.plans import analyst
from promolab.sources import order_log, schemas
from tests import builders


def test_orders_are_cleaned_without_a_shuffle_by_city(spark):
    log = spark.createDataFrame([builders.purchase(1, 1, "2024-01-07 10:00:00", "2.00", "delivered")], schemas.PURCHASES)
    plan = order_log.clean_and_quarantine(log)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("hashpartitioning(order_id") == plan.count("Exchange") == 1


def test_orders_are_added_up_per_customer_before_they_meet_the_roster(spark, data_root):
    plan = analyst.study_sql(spark, f"{data_root}/sf0.001")._jdf.queryExecution().optimizedPlan().toString()
    assert plan[plan.index("Join"):].count("Aggregate [customer_id") == 2
