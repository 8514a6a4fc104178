"""The report row schema and the event type label of each rule."""

from pyspark.sql import DataFrame

# Report consumers match on these exact strings. The Cyrillic short i is stored decomposed, as
# U+0438 U+0306; the precomposed U+0439 looks the same but compares unequal.
BAD_PASSPORT = "Совершение операции при просроченном или заблокированном паспорте"
BAD_ACCOUNT = "Совершение операции при недействующем договоре"
DIFFERENT_CITIES = "Совершение операций в разных городах в течение одного часа"
AMOUNT_PROBING = "Попытка подбора суммы"


def report_rows(hits: DataFrame, *leading_cols: str) -> DataFrame:
    """Select ``leading_cols``, then the report columns, from hits with owner and ``event_type``."""
    return hits.selectExpr(
        *leading_cols,
        "transaction_date AS event_dt",
        "passport_num AS passport",
        "fio",
        "phone",
        "event_type",
        "transaction_day AS report_dt",
    )
