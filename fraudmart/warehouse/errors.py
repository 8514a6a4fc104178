"""Exceptions for rejected loads. A rejected load leaves the warehouse unchanged."""


class LoadRejected(Exception):
    """The delivered data cannot be loaded as is."""


class MissingMasterData(LoadRejected):
    """Cards, accounts or clients are missing from both the warehouse and the source folder."""


class MissingFeed(LoadRejected):
    """One of a day's three feeds is missing."""


class DuplicateTransactionId(LoadRejected):
    """A transaction id was delivered more than once."""


class OutOfOrderDelivery(LoadRejected):
    """A delivery is older than one that has already been applied."""
