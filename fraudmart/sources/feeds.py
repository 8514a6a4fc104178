"""Typed containers for feed batches and master data, independent of the source format."""

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame

from fraudmart.functions.clock import is_in_dates
from fraudmart.session import run_in_parallel

# Sort columns that put a feed's rows in delivery order.
DELIVERY_ORDER = ("batch_date", "row_id")


def distinct_days(df: DataFrame, column: str = "batch_date") -> list[date]:
    """Collect a column's distinct non-null dates, sorted. The result scales with days, not rows."""
    return sorted(day for (day,) in df.select(column).distinct().collect() if day)


@dataclass(frozen=True)
class Feed:
    """A feed's rows and its delivered batch dates. A delivered batch may be empty."""

    rows: DataFrame
    dates: list[date]

    @classmethod
    def of(cls, df: DataFrame) -> "Feed":
        """Create a feed whose batch dates are exactly those present in ``df``."""
        return cls(df, distinct_days(df))

    def during(self, days: Iterable[date]) -> "Feed":
        """Filter to the batches between the earliest and latest of ``days``, inclusive."""
        days = list(days)
        return self.on(
            day for day in self.dates if days and min(days) <= day <= max(days)
        )

    def on(self, days: Iterable[date]) -> "Feed":
        """Filter to the batches whose date is in ``days``."""
        batch_dates = sorted(set(days).intersection(self.dates))
        return Feed(
            self.rows.filter(is_in_dates("batch_date", batch_dates)), batch_dates
        )

    def without(self, days: Iterable[date]) -> "Feed":
        return self.on(set(self.dates).difference(days))

    def latest(self) -> "Feed":
        return self.during(self.dates[-1:])

    def before_latest(self) -> "Feed":
        return self.during(self.dates[:-1])


@dataclass(frozen=True)
class Deliveries:
    """The three daily feeds."""

    transactions: Feed
    terminals: Feed
    blacklist: Feed

    @classmethod
    def of(cls, *feeds: DataFrame) -> "Deliveries":
        """Build from the transactions, terminals and blacklist DataFrames, in that order."""
        return cls(
            *run_in_parallel(
                feeds[0].sparkSession, *(partial(Feed.of, df) for df in feeds)
            )
        )

    @property
    def dates(self) -> list[date]:
        return sorted(
            {*self.transactions.dates, *self.terminals.dates, *self.blacklist.dates}
        )

    @property
    def feeds(self) -> dict[str, Feed]:
        return vars(self)

    def during(self, days: list[date]) -> "Deliveries":
        return Deliveries(*(feed.during(days) for feed in self.feeds.values()))

    def without(self, days: list[date]) -> "Deliveries":
        return Deliveries(*(feed.without(days) for feed in self.feeds.values()))

    def missing_on(self, day: date) -> list[str]:
        """Return the names of the feeds that have no batch for ``day``."""
        return [name for name, feed in self.feeds.items() if day not in feed.dates]


@dataclass(frozen=True)
class MasterData:
    """The bank's cards, accounts and clients. Primary and foreign keys are not enforced."""

    cards: DataFrame
    accounts: DataFrame
    clients: DataFrame
