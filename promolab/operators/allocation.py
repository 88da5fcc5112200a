"""Which customer gets which offer, so that a budget brings the most extra GMV.

Customers of like history form cells. What an offer brings and costs in a cell is
learned by comparing its recipients with control customers there. Customers fall into
five parts, and each part is judged by the other four, so nobody's own coupon or orders
shape their own figures. There are few cells and parts however many customers there
are, so the choice itself works on one row per cell and part.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from promolab.operators.ordered import number_in_order
from promolab.operators.prediction import FOLDS, magnitude

#: A cell's own comparison outweighs that of all cells from this many customers on.
STEADYING_CUSTOMERS = 50
CELL = ["last", "earlier"]
CONTROL = "control"


class Offer(NamedTuple):
    coupon_type: str
    coupon_value: int

    @property
    def name(self) -> str:
        return f"{self.coupon_type} {self.coupon_value}"


def in_cells(customers: DataFrame) -> DataFrame:
    """Add ``last, earlier`` (magnitudes of ``n_last`` and ``n_earlier`` orders) and ``part``."""
    return (customers.withColumn("last", magnitude(F.col("n_last"))).withColumn("earlier", magnitude(F.col("n_earlier")))
            .withColumn("part", F.pmod(F.xxhash64("customer_id"), F.lit(FOLDS)).cast("int")))


def cell_sums(customers: DataFrame) -> pd.DataFrame:
    """Customers, GMV and discounts per cell, part and ``received`` offer (or control).

    Cells count orders by powers of two, so this stays a small table.
    """
    return (customers.groupBy(*CELL, "part", "received")
            .agg(F.count(F.lit(1)).alias("n"), F.sum("gmv").cast("double").alias("gmv"), F.sum("discount").cast("double").alias("discount"))
            .toPandas().sort_values([*CELL, "part", "received"], ignore_index=True))


def expected_effects(sums: pd.DataFrame, offers: Sequence[Offer]) -> pd.DataFrame:
    """``last, earlier, part, customers, offer, gain, cost`` for every cell and part with customers."""
    kinds = sums.groupby([*CELL, "part"], as_index=False)["n"].sum().rename(columns={"n": "customers"})
    found = []
    for part, own in kinds.groupby("part"):
        seen = sums[sums["part"] != part].groupby([*CELL, "received"])[["n", "gmv", "discount"]].sum()

        def of(received: str, seen=seen, own=own) -> pd.DataFrame:
            # Every cell seen elsewhere counts for the overall figures, also those this part lacks.
            cells = pd.MultiIndex.from_frame(own[CELL]).union(seen.index.droplevel("received").unique())
            rows = seen[seen.index.get_level_values("received") == received].droplevel("received")
            return rows.reindex(cells, fill_value=0.0)

        control = of(CONTROL)
        for offer in offers:
            sent = of(offer.name)
            weight = (sent["n"] * control["n"] / (sent["n"] + control["n"]).clip(lower=1))
            lift = (sent["gmv"] / sent["n"].clip(lower=1) - control["gmv"] / control["n"].clip(lower=1)).where(weight > 0, 0.0)
            overall = (weight * lift).sum() / max(weight.sum(), 1e-9)
            cost = sent["discount"].sum() / max(sent["n"].sum(), 1)
            steady = STEADYING_CUSTOMERS
            figures = pd.DataFrame({"gain": (steady * overall + weight * lift) / (steady + weight),
                                    "cost": ((steady * cost + sent["discount"]) / (steady + sent["n"])).clip(lower=0)})
            found.append(own.merge(figures, left_on=CELL, right_index=True).assign(offer=offer.name))
    columns = [*CELL, "part", "customers", "offer", "gain", "cost"]
    return pd.concat(found, ignore_index=True)[columns] if found else pd.DataFrame(columns=columns)


def spend(effects: pd.DataFrame, budget: float) -> pd.DataFrame:
    """``last, earlier, part, offer, upgraded, n_upgraded``: what each kind of customer gets.

    Steps from no offer to a better and dearer one are taken by GMV per unit of cost,
    each for all customers of a kind, until the budget ends. The last step is taken for
    the ``n_upgraded`` customers it still pays for, who get ``upgraded``. What is lost
    against the best choice is less than one customer's gain.
    """
    kinds, steps = {}, []
    for kind, rows in effects.groupby([*CELL, "part"]):
        kinds[kind] = [None, None, 0]
        gain = cost = 0.0
        rest = rows.sort_values(["cost", "offer"])
        while len(rest := rest[(rest["gain"] > gain) & ((rest["cost"] > cost) | (cost == 0.0))]):
            slope = (rest["gain"] - gain) / (rest["cost"] - cost).clip(lower=1e-12)
            best = rest.loc[slope.idxmax()]
            steps.append((-slope.max(), kind, len(steps), best["offer"], best["cost"] - cost, int(best["customers"])))
            gain, cost = best["gain"], best["cost"]
    left = budget
    for _, kind, _, offer, more, customers in sorted(steps):
        if more * customers <= left:
            left -= more * customers
            kinds[kind][0] = offer
        else:
            kinds[kind][1:] = [offer, int(left / more * (1 - 1e-12))]
            break
    return pd.DataFrame([(*kind, *given) for kind, given in kinds.items()], columns=[*CELL, "part", "offer", "upgraded", "n_upgraded"])


def allocate(customers: DataFrame, offers: Sequence[Offer], budget: float) -> DataFrame:
    """``customer_id, coupon_type, coupon_value, expected_gain, expected_cost, chosen`` per customer and offer.

    ``customers`` holds ``n_last, n_earlier`` orders, the ``received`` offer's name
    (``control`` for those to compare with, null for others), ``gmv`` and ``discount``.
    """
    spark, placed = customers.sparkSession, in_cells(customers)
    effects = expected_effects(cell_sums(placed), offers)
    given = spend(effects, budget)
    key = "last int, earlier int, part int"
    # One row per kind of customer and offer.
    figures = F.broadcast(spark.createDataFrame(
        list(effects.drop(columns="customers").itertuples(index=False, name=None)), f"{key}, offer string, gain double, cost double"))
    plan = F.broadcast(spark.createDataFrame(
        list(given.itertuples(index=False, name=None)), f"{key}, given string, upgraded string, n_upgraded bigint"))
    people = placed.select("customer_id", *CELL, "part").join(plan, [*CELL, "part"])
    # At most one kind of customer is upgraded in part.
    first = (number_in_order(people.where("n_upgraded > 0").select("customer_id", "n_upgraded"), F.xxhash64("customer_id"), "customer_id")
             .where("position <= n_upgraded").select("customer_id", F.lit(True).alias("_first")))
    terms = F.broadcast(spark.createDataFrame([(o.name, o.coupon_type, o.coupon_value) for o in offers],
                                              "offer string, coupon_type string, coupon_value int"))
    got = F.when(F.col("_first"), F.col("upgraded")).otherwise(F.col("given"))
    return (people.join(first, "customer_id", "left").join(figures, [*CELL, "part"]).join(terms, "offer")
            .select("customer_id", "coupon_type", F.col("coupon_value").cast("decimal(18,2)").alias("coupon_value"),
                    F.col("gain").alias("expected_gain"), F.col("cost").alias("expected_cost"),
                    F.coalesce(got == F.col("offer"), F.lit(False)).alias("chosen")))
