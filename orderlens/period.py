"""Reporting period dates, which keep results independent of the wall clock."""

from __future__ import annotations

from dataclasses import asdict, dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_add, trunc

ROLLING_WINDOW_DAYS = 90


@dataclass(frozen=True)
class Period:
    """The date range that the warehouse reports on.

    Attributes:
        history_start: first day of the seller history; earlier purchases have no item facts.
        last_day: last day for which the sources are complete.
        first_snapshot: first month end with a complete rolling repurchase window.
    """

    history_start: date
    last_day: date
    first_snapshot: date

    @property
    def anchor(self) -> date:
        """The day after ``last_day``, used as the recency reference date and the default batch date."""
        return self.last_day + timedelta(days=1)

    @classmethod
    def covering(cls, orders: DataFrame) -> Period:
        """Derive the period from the purchase dates of typed ``orders``."""
        purchase_date = col("order_purchase_timestamp").cast("date")
        bounds = orders.agg(
            trunc(F.min(purchase_date), "month").alias("history_start"),
            F.max(purchase_date).alias("last_day"),
            F.last_day(date_add(F.min(purchase_date), ROLLING_WINDOW_DAYS - 1)).alias(
                "first_snapshot"
            ),
        ).first()
        if bounds.last_day is None:
            raise ValueError(
                "no order has a purchase time, so the period cannot be derived"
            )
        return cls(**bounds.asDict())

    def purchases_outside(self, orders: DataFrame) -> int:
        """Count the typed ``orders`` purchased outside the period."""
        purchase_date = col("order_purchase_timestamp").cast("date")
        return orders.filter(
            ~purchase_date.between(self.history_start, self.last_day)
        ).count()

    def to_dict(self) -> dict[str, str]:
        """Serialize the period as ISO date strings keyed by field name."""
        return {name: value.isoformat() for name, value in asdict(self).items()}

    @classmethod
    def from_dict(cls, dates: dict[str, str]) -> Period:
        """Deserialize a period from the output of ``to_dict``."""
        return cls(**{name: date.fromisoformat(value) for name, value in dates.items()})
