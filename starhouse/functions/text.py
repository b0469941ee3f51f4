"""Text rules of the warehouse: header normalization, names and zip codes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def normalize_title(col: Column | str) -> Column:
    """Raw CSV header title to column name.

    In order: trim surrounding blanks, lower-case, each space to ``_``, delete
    every ``(``, ``)`` and ``/``. 'order date (DateOrders)' gives
    'order_date_dateorders' and ' Price/Unit ' gives 'priceunit'.
    """
    return F.regexp_replace(F.replace(F.lower(F.trim(_c(col))), F.lit(" "), F.lit("_")),
                            r"[()/]", "")


def full_name(first: Column | str, last: Column | str) -> Column:
    """First and last name joined by one blank; NULL when either part is NULL."""
    return F.concat(_c(first), F.lit(" "), _c(last))


def zip_text(col: Column | str) -> Column:
    """A numeric zip code as integer digit text: 725.0 gives '725', NULL stays NULL."""
    c = _c(col)
    return F.when(c.isNotNull(), c.cast("bigint").cast("string"))
