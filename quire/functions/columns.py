"""Column expressions shared by several operators.

All of them are built from Spark SQL built-ins, so they stay inside whole-stage
code generation.  ``fold_text`` is the exception: Unicode decomposition has no
built-in, so it is an Arrow-batched pandas UDF, and callers apply it to distinct
values only.
"""

from __future__ import annotations

import sys
import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Functions of this module run inside Python workers; ship them by value so the
# workers need not have the package on their path.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Characters removed by "trim outer white space": space, tab, newline, carriage
# return, vertical tab and form feed.
WHITESPACE = " \t\n\r\x0b\x0c"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_outer(c: str | Column) -> Column:
    """``c`` without leading and trailing white space; inner spaces and case kept."""
    return F.btrim(_col(c), F.lit(WHITESPACE))


def lead_year(c: str | Column) -> Column:
    """Year as the integer of the leading run of up to four ASCII digits.

    ``'2011-05-03'`` gives 2011, ``'19??'`` gives 19, a value starting with no
    digit (``'NA'``, ``'c1998'``) gives 0 and NULL stays NULL.  This is how a
    date string compares with a number in the catalogue's established definitions.
    """
    c = _col(c)
    digits = F.regexp_extract(c, r"^([0-9]{1,4})", 1)
    return (
        F.when(c.isNull(), F.lit(None).cast("bigint"))
        .when(digits == "", F.lit(0).cast("bigint"))
        .otherwise(digits.cast("bigint"))
    )


def _name_list(c: Column) -> Column:
    pieces = F.transform(F.split(c, ","), lambda x: F.btrim(x, F.lit(WHITESPACE)))
    return F.array_distinct(F.filter(pieces, lambda x: x != ""))


def author_names(c: str | Column = "book_authors") -> Column:
    """Individual author names of a stored author string.

    The stored form joins names with ``','``, so a name holding a comma
    (``'Gus, Jr.'``) splits in two; that is a limit of the stored form.  Pieces
    are trimmed, empty ones dropped and each name kept once per row.  NULL gives
    NULL, which explodes to no rows.
    """
    return _name_list(_col(c))


def category_names(c: str | Column = "categories") -> Column:
    """Individual categories of a stored category string; ``'NA'`` and ``''`` list none."""
    c = _col(c)
    return F.when(c.isNull() | (c == "NA") | (c == ""), F.array().cast("array<string>")).otherwise(
        _name_list(c)
    )


def book_type(ebook_label: str = "ebook", physical_label: str = "physical book") -> Column:
    """Format label: ebook when ``isEbook`` is true, physical when false or NULL."""
    return F.when(F.col("isEbook"), F.lit(ebook_label)).otherwise(F.lit(physical_label))


def fold_one(s: str | None) -> str | None:
    """Case-, accent- and padding-insensitive form of one string."""
    if s is None:
        return None
    decomposed = unicodedata.normalize("NFKD", s.strip(WHITESPACE))
    return "".join(ch for ch in decomposed if not unicodedata.combining(ch)).lower()


@F.pandas_udf(T.StringType())
def fold_text(values: pd.Series) -> pd.Series:
    """Vectorised ``fold_one``: trim, NFKD-decompose, drop combining marks, lower-case."""
    return values.map(fold_one, na_action="ignore")
