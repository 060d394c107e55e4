"""The organization spreadsheet as exported to CSV.

Header names carry spaces and capitals ("Street Address"); they become lower
snake case. Every value is read as text, and the markers that mean "no value"
become null only in the columns named, never in others (an area called "NA"
is a value).
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geoscore.functions.text import MISSING_TOKENS


def snake_case(name: str) -> str:
    return re.sub(r"[^0-9a-z]+", "_", name.strip().lower()).strip("_")


def read_sheet_csv(spark: SparkSession, path: str, null_columns: tuple[str, ...] | None = None,
                   null_tokens: tuple[str, ...] = MISSING_TOKENS, multi_line: bool = False) -> DataFrame:
    """Read the sheet: all columns as text, names in snake case, markers to null in ``null_columns``.

    ``null_columns`` defaults to every column. ``multi_line`` allows quoted
    line breaks, at the price of reading each file in one task.
    """
    raw = (spark.read.option("header", True).option("escape", '"').option("multiLine", multi_line)
           .option("inferSchema", False).csv(path))
    named = raw.toDF(*[snake_case(c) for c in raw.columns])
    targets = set(named.columns if null_columns is None else null_columns)
    return named.select(*[F.when(~F.col(c).isin(*null_tokens), F.col(c)).alias(c) if c in targets else F.col(c)
                          for c in named.columns])
