"""feedgate: check retail operations feeds with Spark before they reach analytics.

The library profiles a clean source panel, models it into dimension and fact
tables, stages a landed customer feed, flags every feed row against declarative
rules, routes rows to ACCEPT / QUARANTINE / REJECT and reconciles the stored
outputs with the number of rows received. Every step is a DataFrame operation,
so the same code runs on a laptop and on a large cluster.
"""

from feedgate.schema import FEED_COLUMNS, KEY_COLUMNS, NUMERIC_COLUMNS, SOURCE_COLUMNS

__all__ = ["FEED_COLUMNS", "KEY_COLUMNS", "NUMERIC_COLUMNS", "SOURCE_COLUMNS"]
