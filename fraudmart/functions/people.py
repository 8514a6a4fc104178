"""Column expressions for personal names and identity documents."""

from pyspark.sql import Column
from pyspark.sql.functions import expr


def full_name() -> Column:
    """Join first name, patronymic and last name with spaces; return null if any part is null."""
    return expr("concat(first_name, ' ', patronymic, ' ', last_name)")


def passport_digits(passport: str) -> Column:
    """Strip non-digit characters from a passport number; return null if no digits remain."""
    return expr(f"nullif(regexp_replace({passport}, '[^0-9]', ''), '')")
