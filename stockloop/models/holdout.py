"""Time-based train/holdout splits of the transaction log for out-of-sample evaluation."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockloop.functions.times import days_literal
from stockloop.operators.calendar import with_business_day, list_days


@dataclass(frozen=True)
class Period:
    """Transactions for a range of consecutive log ``days``, with a ``business_day`` column."""

    log: DataFrame
    days: list[date]

    @classmethod
    def whole(cls, log: DataFrame) -> Period:
        """Create a period covering all dated transactions in ``log``."""
        return cls(with_business_day(log), list_days(log, "ts"))

    def split(self, holdout_days: int) -> tuple[Period, Period]:
        """Split into a training period and a holdout period of the last ``holdout_days`` days."""
        split_index = max(len(self.days) - holdout_days, 0)
        return self._of(self.days[:split_index]), self._of(self.days[split_index:])

    def _of(self, days: list[date]) -> Period:
        days_array = days_literal(days)
        in_range = F.col("business_day").between(
            F.array_min(days_array), F.array_max(days_array)
        )
        return Period(self.log.filter(in_range), days)
