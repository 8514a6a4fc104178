"""Combined reader for the landing files of all three feeds."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from fraudmart.session import run_in_parallel
from fraudmart.sources import landing
from fraudmart.sources.landing import FeedFile, LandingArea
from fraudmart.sources.transaction_files import TransactionFiles, read_transactions
from fraudmart.sources.workbooks import Workbooks, read_blacklist, read_terminals


@dataclass(frozen=True)
class FeedContents:
    """The parsed contents of a set of feed files."""

    transactions: TransactionFiles
    terminals: Workbooks
    blacklist: Workbooks

    @property
    def unreadable(self) -> DataFrame:
        unreadable_workbooks = self.terminals.unreadable.unionByName(
            self.blacklist.unreadable
        )
        return self.transactions.unreadable.unionByName(unreadable_workbooks)


def read_contents(landing_area: LandingArea, files: Sequence[FeedFile]) -> FeedContents:
    """Read each file with its feed's reader, processing the three feeds in parallel."""

    def get_feed_files(feed: str) -> list[FeedFile]:
        return [file for file in files if file.feed == feed]

    with landing.many_files_per_task(landing_area.spark):
        contents = run_in_parallel(
            landing_area.spark,
            lambda: read_transactions(
                landing_area, get_feed_files(landing.TRANSACTIONS)
            ),
            lambda: read_terminals(landing_area, get_feed_files(landing.TERMINALS)),
            lambda: read_blacklist(landing_area, get_feed_files(landing.BLACKLIST)),
        )
    return FeedContents(*contents)
