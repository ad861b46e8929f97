"""Parsing of the text fields of a sale line."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from immostat.config import DISTRICT_16_EXTRA_CODE

# A plain decimal number once commas are dots: optional blanks, optional sign,
# digits with at most one dot (or a dot and digits), optional exponent, blanks.
# Grouped digits ('118 223.00', '206.017.00'), 'NaN', 'inf', '-' and '' fail it.
DECIMAL_PATTERN = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"

# Sale dates are day/month/four-digit year.
SALE_DATE_PATTERN = r"^\d{1,2}/\d{1,2}/\d{4}$"

# Largest finite double; parsed values beyond it (such as 1e999) are unreadable.
_MAX_DOUBLE = 1.7976931348623157e308

# A text of nothing but what a plain decimal number can hold, with the comma as decimal mark, and white space.
_NUMBER_CHARS = r"\A[-+0-9.,eE \t\n\x0B\f\r]*\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _only_number_chars(raw: Column) -> Column:
    # Every character is a digit, sign, mark, exponent letter or blank.
    return raw.rlike(_NUMBER_CHARS)


def _with_point(raw: Column) -> Column:
    return F.replace(raw, F.lit(","), F.lit("."))


def plain_decimal_text(c: Column | str) -> Column:
    """The text with ',' made '.' when it holds only characters of a plain
    decimal number (digits, sign, '.', 'e'/'E') and blanks; otherwise NULL.

    Casting the result accepts exactly ``DECIMAL_PATTERN``: the cast trims
    surrounding blanks and parses optional sign, digits with at most one dot
    and an optional exponent, rejecting everything else, while the character
    check excludes what a bare cast would also take ('NaN', 'Infinity', '1d',
    '1f', hexadecimal). Each check reads the source column directly, which
    keeps the generated code small enough to be compiled by the JIT.
    """
    raw = _col(c)
    return F.when(_only_number_chars(raw), _with_point(raw))


def parse_decimal_comma(c: Column | str) -> Column:
    """French decimal text to DOUBLE: ',' becomes '.', anything unreadable is NULL.

    'NaN', grouped digits ('118 223,00', '206.017,00'), '-' and '' are NULL, and
    so is a value too large for a double. A bare cast is not enough: NaN
    compares greater than every number in Spark.
    """
    raw = _col(c)
    value = _with_point(raw).try_cast("double")
    return F.when(_only_number_chars(raw) & (F.abs(value) <= F.lit(_MAX_DOUBLE)), value)


def parse_integer(c: Column | str) -> Column:
    """Integer text (optional blanks and sign) to INT; anything else is NULL."""
    text = _col(c)
    return F.when(text.rlike(r"^\s*[+-]?\d+\s*$"), F.regexp_replace(text, r"^\s+|\s+$", "").try_cast("int"))


def extract_postal(c: Column | str) -> Column:
    """First run of five consecutive ASCII digits, or NULL.

    '75001.0' and '750012' give '75001'; ' 75011' gives '75011'; '1000' gives NULL.
    """
    return F.regexp_substr(_col(c), F.lit(r"[0-9]{5}"))


def district_from_postal(code: Column | str) -> Column:
    """Paris district number: 16 for 75116, otherwise the last two digits."""
    code = _col(code)
    return (
        F.when(code == F.lit(DISTRICT_16_EXTRA_CODE), F.lit(16))
        .otherwise(F.substring(code, -2, 2).try_cast("int"))
        .cast("int")
    )


def year_from_title(title: Column | str) -> Column:
    """Year written in a catalogue title: the last four of all its digits, else 0.

    'Ventes 2025 S1' gives 251 and 'Ventes 2015-2026' gives 2026; a NULL title gives 0.
    """
    digits = F.regexp_replace(F.coalesce(_col(title), F.lit("")), r"[^0-9]", "")
    return F.when(F.length(digits) >= 4, F.right(digits, F.lit(4)).cast("int")).otherwise(F.lit(0))


def parse_sale_date(c: Column | str) -> Column:
    """Sale date written day/month/four-digit year to DATE; other forms give NULL."""
    text = _col(c)
    return F.when(text.rlike(SALE_DATE_PATTERN), F.try_to_date(text, "d/M/yyyy"))
