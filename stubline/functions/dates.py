"""Column expressions for date parsing and age calculations."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import add_months, col, lit, when

# yyyy-MM-dd from year 0001. Anchored with ``\z`` because ``$`` would accept a trailing newline.
_DAY_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def parse_day(col_name: str) -> Column:
    """Parse a strict yyyy-MM-dd column, returning null for malformed or nonexistent dates."""
    return when(col(col_name).rlike(_DAY_PATTERN), col(col_name).try_cast("date"))


def birthday_at_age(birth_date: Column | str, age: int) -> Column:
    """Return the date a person turns ``age``. 29 February maps to the 28th in non-leap years."""
    return add_months(birth_date, 12 * age)


def is_under_age(birth_date: Column | str, age: int, as_of: Column | date) -> Column:
    """Check whether a person is younger than ``age`` on ``as_of``; null if either date is null.

    The years are added to the birth date because subtracting them from ``as_of`` would give the
    wrong result for leap-day birthdays.
    """
    return birthday_at_age(birth_date, age) > lit(as_of)
