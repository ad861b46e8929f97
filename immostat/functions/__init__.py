"""Column expressions: parsing, repairing, rounding and formatting values.

Every function here returns a ``pyspark.sql.Column`` built from built-in
Spark functions, so it runs inside whole-stage code generation.
"""

from immostat.functions.parsing import (
    district_from_postal,
    extract_postal,
    parse_decimal_comma,
    parse_sale_date,
    parse_integer,
    year_from_title,
)
from immostat.functions.rounding import (
    mean_of_hundredths,
    percent_change,
    percent_change_hundredths,
    round_measure,
)
from immostat.functions.headers import normalize_name_col
from immostat.functions.periods import previous_period

__all__ = [
    "district_from_postal",
    "extract_postal",
    "parse_decimal_comma",
    "parse_sale_date",
    "parse_integer",
    "year_from_title",
    "mean_of_hundredths",
    "percent_change",
    "percent_change_hundredths",
    "round_measure",
    "normalize_name_col",
    "previous_period",
]
