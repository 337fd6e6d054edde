"""The two meanings of "delivered".

By name: the order was not cancelled with one of the two named reasons, so
unknown reasons count as delivered. By pickup: the runner picked it up.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# The cancellation reasons that mean an order was not delivered.
NAMED_CANCELLATIONS = ("Restaurant Cancellation", "Customer Cancellation")


def cancelled_by_name(cancellation: Column,
                      reasons: tuple[str, ...] = NAMED_CANCELLATIONS) -> Column:
    """Exactly one of the named reasons; NULL gives false."""
    return F.coalesce(cancellation.isin(*reasons), F.lit(False))


def delivered_by_name(cancellation: Column,
                      reasons: tuple[str, ...] = NAMED_CANCELLATIONS) -> Column:
    """NULL, or any text other than the named reasons (case and spaces matter)."""
    return ~cancelled_by_name(cancellation, reasons)


def picked_up(pickup_time: Column) -> Column:
    """The runner picked the order up (a pickup time is present)."""
    return pickup_time.isNotNull()
