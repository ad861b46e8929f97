"""Delimited sale files: '|'-separated (or ','-separated) text with a header.

Every column is read as text, exactly as written: no type inference (which
would turn postal codes into floats and drop leading zeros), no trimming.
An empty field reads as NULL. Fields holding the separator or a quote are
quoted, with inner quotes doubled.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from immostat.functions import normalize_name_col


# Holds the whole line where it has more fields than the header, else NULL.
SURPLUS_LINE = "_surplus_line"


def detect_separator(spark: SparkSession, path: str) -> str:
    """'|' when the first line of the file holds one, else ','."""
    first = spark.read.text(path).limit(1).collect()
    header = first[0][0] if first else ""
    return "|" if "|" in (header or "") else ","


def _format(sep: str) -> dict[str, str]:
    """How readers are to take a file apart: quotes are doubled inside quoted fields, and blanks are kept."""
    return {"sep": sep, "quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def scan_delimited(
    spark: SparkSession,
    path: str,
    sep: str | None = None,
    *,
    mode: str = "PERMISSIVE",
    multi_line: bool = False,
) -> DataFrame:
    """Reads a delimited file (or folder of files) with a header, all columns as text.

    ``sep=None`` chooses the separator from the header line.
    """
    return (
        spark.read.options(**_format(sep or detect_separator(spark, path)))
        .option("header", True)
        .option("encoding", "UTF-8")
        .option("inferSchema", False)
        .option("mode", mode)
        .option("multiLine", multi_line)
        .csv(path)
    )


def scan_lines_with(spark: SparkSession, path: str, values: tuple[str, ...]) -> DataFrame:
    """Lines of a delimited file that may have one of ``values`` as a field, or more fields than the header.

    No such line is missing, but others, headers included, can be among them. All columns are text; a further one,
    ``_surplus_line``, shows each line that has more fields than the header. Only these lines are
    taken apart, which is what reading a file mostly costs.
    """
    sep = detect_separator(spark, path)
    columns = scan_delimited(spark, path, sep).columns
    line = F.col("value")
    closed = F.concat(F.lit(sep), line, F.lit(sep))
    wanted = line.contains('"') | (F.octet_length(line) - F.octet_length(F.replace(line, F.lit(sep), F.lit(""))) >= len(columns))
    for v in values:
        wanted = wanted | closed.contains(f"{sep}{v}{sep}")
    # Header names may hold any character, so they are given afterwards.
    schema = ", ".join([f"c{i} string" for i in range(len(columns))] + [f"{SURPLUS_LINE} string"])
    fields = F.from_csv(line, schema, _format(sep) | {"columnNameOfCorruptRecord": SURPLUS_LINE})
    lines = spark.read.text(path).where(wanted).select(fields.alias("f")).select("f.*").toDF(*columns, SURPLUS_LINE)
    # The parser shows lines with too few fields as well.
    return lines.withColumn(SURPLUS_LINE, F.when(field_count(SURPLUS_LINE, sep) > len(columns), F.col(SURPLUS_LINE)))


def field_count(line: str, sep: str) -> Column:
    """Number of fields of a delimited line; separators inside quoted fields do not count."""
    s = re.escape(sep)
    unquoted = F.regexp_replace(line, f'(^|{s})"(?:[^"]|"")*+"', "$1")
    return F.length(unquoted) - F.length(F.translate(unquoted, sep, "")) + 1


def malformed_lines(spark: SparkSession, path: str) -> DataFrame:
    """``line`` and ``nb_champs`` (its number of fields) of every line with more fields than the header."""
    sep = detect_separator(spark, path)
    n_columns = len(scan_delimited(spark, path, sep).columns)
    lines = spark.read.text(path).select(F.col("value").alias("line"), field_count("value", sep).cast("int").alias("nb_champs"))
    return lines.where(F.col("nb_champs") > n_columns)


def normalize_headers(df: DataFrame) -> DataFrame:
    """Renames columns to plain names: trimmed, lower case, no accents, '_' for spaces."""
    names = [normalize_name_col(F.lit(c)).alias(str(i)) for i, c in enumerate(df.columns)]
    return df.toDF(*df.sparkSession.range(1).select(*names).first())


# A compressed file is read by one task, so none gets more lines than this.
COMPRESSED_LINES = 1_000_000


def write_delimited(df: DataFrame, path: str, sep: str = "|", quote_all: bool = False, compression: str | None = None) -> None:
    """Writes sale lines as UTF-8 delimited text with a header; NULL and '' as empty fields.

    ``compression`` names a codec of Spark's text files, such as ``lz4``; readers know it by the file names.
    """
    (
        df.write.mode("overwrite")
        .option("compression", compression or "none")
        .option("maxRecordsPerFile", COMPRESSED_LINES if compression else 0)
        .option("header", True)
        .option("sep", sep)
        .option("quote", '"')
        .option("escape", '"')
        .option("quoteAll", quote_all)
        .option("nullValue", "")
        .option("emptyValue", "")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("encoding", "UTF-8")
        .csv(path)
    )


def as_text(df: DataFrame, columns: tuple[str, ...] | list[str]) -> DataFrame:
    """The given columns as strings, absent ones as NULL, empty strings as NULL."""
    present = set(df.columns)
    return df.select(
        *[
            (F.nullif(F.col(c).cast("string"), F.lit("")) if c in present else F.lit(None).cast("string")).alias(c)
            for c in columns
        ]
    )
