"""Point-in-time snapshots: the history window for features and the repurchase horizon for labels."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

HORIZON_DAYS = 30


@dataclass(frozen=True)
class Snapshot:
    """Orders up to ``day`` are history; an order in the next ``horizon_days`` is a repurchase.

    By default history has no lower bound, and an order on ``day`` itself counts as both history and
    a repurchase, as in the released models. ``lookback_days`` limits history to that many days, and
    ``rebuy_on_day=False`` excludes the snapshot day's orders from the label.
    """

    day: date
    horizon_days: int = HORIZON_DAYS
    lookback_days: int | None = None
    rebuy_on_day: bool = True

    def __post_init__(self):
        if self.horizon_days < 0:
            raise ValueError("The horizon cannot be negative.")
        if self.lookback_days is not None and self.lookback_days < 1:
            raise ValueError("The lookback must cover at least the snapshot day.")

    @property
    def horizon_end(self) -> date:
        return self.day + timedelta(self.horizon_days)

    def _history_through(self, end_date: date) -> Column:
        order_date = col("order_date")
        if self.lookback_days is None:
            return order_date <= end_date
        return order_date.between(
            self.day - timedelta(self.lookback_days - 1), end_date
        )

    def in_history(self) -> Column:
        return self._history_through(self.day)

    def in_horizon(self) -> Column:
        start_date = self.day if self.rebuy_on_day else self.day + timedelta(1)
        return col("order_date").between(start_date, self.horizon_end)

    def in_history_or_horizon(self) -> Column:
        return self._history_through(self.horizon_end)


def filter_history_orders(orders: DataFrame, snapshot: Snapshot) -> DataFrame:
    """Return the orders with a non-null ``user_id`` in the snapshot's feature history window."""
    return orders.filter(col("user_id").isNotNull() & snapshot.in_history())


def horizon_orders(orders: DataFrame, snapshot: Snapshot) -> DataFrame:
    """Return the orders with a non-null ``user_id`` that count as a repurchase."""
    return orders.filter(col("user_id").isNotNull() & snapshot.in_horizon())
