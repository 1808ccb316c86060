"""Column cleansing expressions for raw delimited text.

Every function returns a native Spark ``Column``: the work stays inside
whole-stage code generation, with no Python per row.  Rules that must fail
a load on bad input use ``raise_error`` explicitly, so they do not depend on
the session's ANSI setting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text forms accepted by the parsers below.
INTEGER_TEXT = r"^-?[0-9]+(\.0)?$"              # 12, -3, 12.0
DAY_FIRST_TEXT = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"  # 5/1/2019, 05/01/2019
ISO_DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"  # 2019-01-05
DAY_FIRST_TIME_TEXT = r"^[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2}$"
PRICE_TEXT = r"^[0-9]+(,[0-9]{1,2})?$"          # 20,11  10  10,5
QUANTITY_NUMBER = r"^([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def _fail(message: str, value: Column) -> Column:
    return F.raise_error(F.concat(F.lit(message + ": "), F.coalesce(value.cast("string"), F.lit("NULL"))))


def blank_to_null(col) -> Column:
    """An empty field is NULL, as delimited files cannot tell them apart."""
    return F.nullif(_c(col), F.lit(""))


def integer_code(col, name: str = "code") -> Column:
    """Integer value of a code written as digits, optionally with ``.0``.

    A NULL or any other text fails the job."""
    c = _c(col)
    return F.when(c.rlike(INTEGER_TEXT), F.substring_index(c, ".", 1).cast("long")) \
        .otherwise(_fail(f"{name} is not an integer code", c))


def is_integer_text(col) -> Column:
    return _c(col).rlike(INTEGER_TEXT)


def day_first_date(col, name: str = "date") -> Column:
    """Parse ``d/M/yyyy`` (zero padding optional); anything else fails."""
    c = _c(col)
    return F.coalesce(try_day_first_date(c), _fail(f"{name} is not a day-first date", c))


def try_day_first_date(col) -> Column:
    """Like :func:`day_first_date` but NULL instead of failing."""
    c = _c(col)
    return F.when(c.rlike(DAY_FIRST_TEXT), F.try_to_date(c, "d/M/yyyy"))


def try_iso_date(col) -> Column:
    c = _c(col)
    return F.when(c.rlike(ISO_DATE_TEXT), F.try_to_date(c, "yyyy-MM-dd"))


def try_day_first_time_date(col) -> Column:
    c = _c(col)
    return F.when(c.rlike(DAY_FIRST_TIME_TEXT),
                  F.to_date(F.try_to_timestamp(c, F.lit("dd/MM/yyyy HH:mm:ss"))))


def mixed_date(col, name: str = "date") -> Column:
    """Parse a date written day first, ISO, or day first with a time part.

    Day-first text is never read month first; a time part is dropped.
    Unreadable text fails the job."""
    c = _c(col)
    parsed = F.coalesce(try_day_first_date(c), try_iso_date(c), try_day_first_time_date(c))
    return F.when(parsed.isNotNull(), parsed).otherwise(_fail(f"{name} is not a readable date", c))


def decimal_comma(col, precision: int = 12, scale: int = 2, name: str = "price") -> Column:
    """``3,49`` -> 3.49 as an exact decimal; NULL stays NULL.

    Thousands separators are not accepted and fail the job."""
    c = _c(col)
    return F.when(c.isNull(), F.lit(None).cast(f"decimal({precision},{scale})")) \
        .when(c.rlike(PRICE_TEXT), F.translate(c, ",", ".").cast(f"decimal({precision},{scale})")) \
        .otherwise(_fail(f"{name} is not a decimal-comma number", c))


def is_price_text(col) -> Column:
    return _c(col).rlike(PRICE_TEXT)


def clean_spacing(col, run: int = 6) -> Column:
    """Replace each block of exactly ``run`` spaces, left to right, by one.

    Seven spaces become two and twelve become two; nothing is trimmed."""
    return F.replace(_c(col), F.lit(" " * run), F.lit(" "))


def fill_default(col, default: str) -> Column:
    return F.coalesce(_c(col), F.lit(default))


def pad_code(col, width: int) -> Column:
    """Left-pad the text of an integer with zeros to at least ``width``.

    Longer values are kept whole (``lpad`` alone would truncate them)."""
    s = _c(col).cast("string")
    return F.when(F.length(s) >= width, s).otherwise(F.lpad(s, width, "0"))


def clean_phone(col) -> Column:
    """Remove one trailing ``.0`` left by a float export; nothing else."""
    return F.regexp_replace(_c(col), r"\.0$", "")


def strip_whitespace(col) -> Column:
    """Trim spaces, tabs and line breaks at both ends (``trim`` keeps tabs)."""
    return F.regexp_replace(_c(col), r"^\s+|\s+$", "")


def pack_quantity(col, name: str = "pack size") -> Column:
    """``500GR`` -> 500.0, `` 1KG `` -> 1.0: strip, drop the 2-letter unit.

    Units are not converted.  Text without a number fails the job."""
    s = strip_whitespace(col)
    number = F.left(s, F.length(s) - 2)
    return F.when(number.rlike(QUANTITY_NUMBER), number.cast("double")) \
        .otherwise(_fail(f"{name} has no number", _c(col)))


def label_when_priced(price, label) -> Column:
    """The label when the price is present, else an empty string."""
    return F.when(_c(price).isNotNull(), _c(label)).otherwise(F.lit(""))
