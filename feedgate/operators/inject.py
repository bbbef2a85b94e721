"""Seeding known defects into a copy of a table, to test rules with known answers.

Each injector changes the rows a Column predicate selects, so defects can be
placed by row-number range, by hash bucket or by any other condition, on a
table of any size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedgate.schema import KEY_COLUMNS, SOURCE_COLUMNS
from feedgate.sources.staging import number_rows

# The standard test feed: (first row, last row) of each defect, 1-based, and
# the value written, as in the retail feed generator.
UNKNOWN_STORE_ROWS = (1, 25)
UNKNOWN_STORE_ID = "S999"
UNMAPPED_PRODUCT_ROWS = (26, 65)
UNMAPPED_PRODUCT_ID = "P9999"
MISSING_PRODUCT_ROWS = (66, 80)
NEGATIVE_INVENTORY_ROWS = (81, 100)
NEGATIVE_INVENTORY_LEVEL = -10
DUPLICATED_ROWS = (101, 130)


def inject_value(df: DataFrame, where: Column, column: str, value) -> DataFrame:
    """Set ``column`` to ``value`` on the rows ``where`` selects; other rows unchanged."""
    dtype = dict(df.dtypes)[column]
    return df.withColumn(column, F.when(where, F.lit(value).cast(dtype)).otherwise(F.col(column)))


def inject_null(df: DataFrame, where: Column, column: str) -> DataFrame:
    """Blank out ``column`` on the rows ``where`` selects."""
    dtype = dict(df.dtypes)[column]
    return df.withColumn(column, F.when(where, F.lit(None).cast(dtype)).otherwise(F.col(column)))


def inject_duplicates(df: DataFrame, where: Column, id_col: str, id_shift: Column) -> DataFrame:
    """Append copies of the rows ``where`` selects; each copy's id becomes ``id + id_shift``."""
    copies = df.where(where).withColumn(id_col, (F.col(id_col) + id_shift).cast("long"))
    return df.unionByName(copies)


def _rows(first_last) -> Column:
    first, last = first_last
    return F.col("source_row_id").between(first, last)


def make_defective_feed(source: DataFrame) -> DataFrame:
    """A copy of the source, numbered in key order, with the standard defects seeded.

    Rows 1-25 get an unknown store, 26-65 an unmapped product, 66-80 a missing
    product and 81-100 negative inventory; copies of rows 101-130 are appended
    as rows N+1 onward. Numbers beyond N change nothing.
    """
    numbered = number_rows(source.select(*SOURCE_COLUMNS), KEY_COLUMNS, "source_row_id")
    n = numbered.count()
    df = inject_value(numbered, _rows(UNKNOWN_STORE_ROWS), "store_id", UNKNOWN_STORE_ID)
    df = inject_value(df, _rows(UNMAPPED_PRODUCT_ROWS), "product_id", UNMAPPED_PRODUCT_ID)
    df = inject_null(df, _rows(MISSING_PRODUCT_ROWS), "product_id")
    df = inject_value(df, _rows(NEGATIVE_INVENTORY_ROWS), "inventory_level", NEGATIVE_INVENTORY_LEVEL)
    first_copy = DUPLICATED_ROWS[0]
    df = inject_duplicates(df, _rows(DUPLICATED_ROWS), "source_row_id", F.lit(n - first_copy + 1))
    return df.select("source_row_id", *SOURCE_COLUMNS)
