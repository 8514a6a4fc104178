"""Transaction aggregates. Amounts are summed as exact decimals, and an empty sum is 0."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

# The two ``oper_result`` values the rules recognise. Any other value matches neither predicate.
DECLINED = "oper_result = 'REJECT'"
SUCCEEDED = "oper_result = 'SUCCESS'"


def total(amount: str = "amount", where: str = "true") -> Column:
    """Sum the non-null amounts of the rows that match the ``where`` predicate."""
    return expr(f"CAST(coalesce(sum(if({where}, {amount}, NULL)), 0) AS DECIMAL(28,2))")


def success_amount() -> Column:
    return total(where=SUCCEEDED).alias("success_amount")


def reject_count() -> Column:
    return expr(f"count_if({DECLINED}) AS reject_count")
