"""Exact sums of monetary amounts.

Amounts are stored as doubles, whose sums depend on row order. Summing integer cents gives
the same total under any partitioning, which thresholds and ranks rely on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, signum

# The components of a metered trip's total amount.
_CHARGE_COLUMNS = (
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "ehail_fee",
    "improvement_surcharge",
    "congestion_surcharge",
)


def to_cents(amount: Column | str) -> Column:
    """Convert an amount to integer cents, rounding half away from zero."""
    amount = col(amount) if isinstance(amount, str) else amount
    # Use primitive arithmetic: round() and decimal casts allocate a BigDecimal for every row.
    return (amount * 100 + signum(amount) * 0.5).cast("bigint")


def to_dollars(cents: Column | str) -> Column:
    return (col(cents) if isinstance(cents, str) else cents) / 100


def total_charge_cents(trips_df: DataFrame) -> Column:
    """Sum a trip's charges in cents, treating nulls and columns that the service lacks as zero."""
    return to_cents(
        expr(
            " + ".join(
                f"coalesce({name}, 0)"
                for name in _CHARGE_COLUMNS
                if name in trips_df.columns
            )
        )
    )


def money_sum(amount: Column | str) -> Column:
    """Sum the non-null amounts, each rounded to the cent. Return null if there are none."""
    return to_dollars(F.sum(to_cents(amount)))


def revenue() -> Column:
    """Sum ``total_amount`` over a group of trips, aliased as ``revenue``."""
    return money_sum("total_amount").alias("revenue")
