"""The campaign roster: label normalisation and one valid arm per customer.

Labels are trimmed and case-folded; ``test``/``teste`` mean test and
``control``/``controle`` mean control (the roster files mix English and
Portuguese). A customer is assigned only when every one of their roster
lines maps to the same arm; a null, empty or unknown label, or lines in both
arms, sets the customer aside.

All per-customer checks are one hash aggregation keyed by ``customer_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from promolab.functions import text
from promolab.functions.numeric import count_where

# Accepted roster labels after trimming and lower-casing, per arm.
TEST_LABELS = ("test", "teste")
CONTROL_LABELS = ("control", "controle")
ARMS = ("test", "control")


DEFAULT_LABELS = {"test": TEST_LABELS, "control": CONTROL_LABELS}


def arm_of(label: F.Column | str, labels: dict[str, tuple[str, ...]] | None = None) -> F.Column:
    """Map a raw label to 'test', 'control' or null (unknown or missing).

    ``labels`` lists, per arm, the accepted spellings after trimming and
    lower-casing; the default accepts English and Portuguese.
    """
    accepted = labels or DEFAULT_LABELS
    key = text.folded(label)
    return (F.when(key.isin(*accepted["test"]), "test")
            .when(key.isin(*accepted["control"]), "control"))


def roster_status(assignments: DataFrame, labels: dict[str, tuple[str, ...]] | None = None) -> DataFrame:
    """One row per roster customer with the facts that decide validity.

    Columns: customer_id, n_rows, n_test, n_control, n_null, n_unknown,
    assigned_at (earliest), labels (distinct raw non-null labels, sorted),
    arm (the valid arm or null) and reason (null when valid).
    """
    mapped = assignments.withColumn("_arm", arm_of("arm", labels))
    status = (mapped.where(F.col("customer_id").isNotNull())
              .groupBy("customer_id")
              .agg(F.count(F.lit(1)).alias("n_rows"),
                   count_where(F.col("_arm") == "test").alias("n_test"),
                   count_where(F.col("_arm") == "control").alias("n_control"),
                   count_where(F.col("arm").isNull()).alias("n_null"),
                   count_where(F.col("arm").isNotNull() & F.col("_arm").isNull()).alias("n_unknown"),
                   F.min("assigned_at").alias("assigned_at"),
                   F.array_sort(F.collect_set("arm")).alias("labels")))
    reason = (F.when((F.col("n_test") > 0) & (F.col("n_control") > 0), "both_arms")
              .when(F.col("n_null") > 0, "null_label")
              .when(F.col("n_unknown") > 0, "unknown_label"))
    arm = (F.when(reason.isNotNull(), F.lit(None).cast("string"))
           .when(F.col("n_test") > 0, "test").otherwise("control"))
    return status.withColumn("reason", reason).withColumn("arm", arm)


def assigned_customers(assignments: DataFrame, labels: dict[str, tuple[str, ...]] | None = None) -> DataFrame:
    """Validly assigned customers: customer_id, arm."""
    return (roster_status(assignments, labels).where(F.col("reason").isNull())
            .select("customer_id", "arm"))


def roster_with_dates(assignments: DataFrame) -> DataFrame:
    """Validly assigned customers with their earliest assigned_at."""
    return (roster_status(assignments).where(F.col("reason").isNull())
            .select("customer_id", "arm", "assigned_at"))


def roster_conflicts(assignments: DataFrame) -> DataFrame:
    """Customers set aside, with reason, n_rows and their distinct raw labels."""
    return (roster_status(assignments).where(F.col("reason").isNotNull())
            .select("customer_id", "reason", "n_rows", "labels"))


def customer_arms(assignments: DataFrame) -> DataFrame:
    """Every roster customer with their valid arm, null when not validly assigned."""
    return roster_status(assignments).select("customer_id", "arm")


class RosterError(ValueError):
    """The roster cannot support a comparison."""


def validate_roster(assignments: DataFrame) -> dict[str, int]:
    """Check the roster before metrics are computed; return customers per outcome.

    Errors: the roster lacks its columns, or no customer is validly
    assigned. A missing arm is not an error (its metrics come out null).
    The result counts valid customers per arm and set-aside customers per
    reason, from one aggregation.
    """
    missing = [c for c in ("customer_id", "arm") if c not in assignments.columns]
    if missing:
        raise RosterError(f"the roster lacks columns {missing}")
    status = roster_status(assignments)
    outcome = F.coalesce(F.col("arm"), F.col("reason"))
    counts = {r.outcome: int(r.n) for r in status.groupBy(outcome.alias("outcome"))
              .agg(F.count(F.lit(1)).alias("n")).collect()}
    if not any(counts.get(arm, 0) for arm in ARMS):
        raise RosterError("no customer is validly assigned to an arm")
    return counts
