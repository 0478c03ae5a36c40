"""Symbol normalisation and labels.

A symbol is the pair (root, suffix).  Raw feeds spell "no suffix" both as
null and as an empty string, and a few roots arrive in lower case; every
symbol join and grouping goes through :func:`normalize_symbols` first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def normalized_root(root: Column | str = "SYM_ROOT") -> Column:
    """Root cast to text and upper-cased; surrounding spaces are kept."""
    return F.upper(F.col(root).cast("string") if isinstance(root, str) else root.cast("string"))


def normalized_suffix(suffix: Column | str = "SYM_SUFFIX") -> Column:
    """Suffix cast to text with null read as ""; its case is kept."""
    c = F.col(suffix) if isinstance(suffix, str) else suffix
    return F.coalesce(c.cast("string"), F.lit(""))


def normalize_symbols(df: DataFrame, root: str = "SYM_ROOT", suffix: str = "SYM_SUFFIX") -> DataFrame:
    """Replace both symbol columns by their normalised form, in place."""
    return df.withColumns({root: normalized_root(root), suffix: normalized_suffix(suffix)})


def census_symbols(df: DataFrame) -> DataFrame:
    """A looser form for counting: both parts without white space at their ends and upper-cased, null suffix as ""."""
    white = F.lit(" \t\n\x0b\x0c\r")
    return df.withColumns({
        "SYM_ROOT": F.upper(F.btrim(F.col("SYM_ROOT").cast("string"), white)),
        "SYM_SUFFIX": F.coalesce(F.upper(F.btrim(F.col("SYM_SUFFIX").cast("string"), white)), F.lit("")),
    })


def symbol_label(root: Column | str = "SYM_ROOT", suffix: Column | str = "SYM_SUFFIX") -> Column:
    """``ROOT`` when the suffix is empty or null, else ``ROOT_SUFFIX``."""
    r = F.col(root) if isinstance(root, str) else root
    s = F.col(suffix) if isinstance(suffix, str) else suffix
    return F.concat_ws("_", r, F.nullif(s, F.lit("")))


def symbol_equals(root: str, suffix: str = "") -> Column:
    """Rows of one symbol: the root compared exactly, a null suffix read as ""."""
    return (F.col("SYM_ROOT") == F.lit(root)) & (normalized_suffix("SYM_SUFFIX") == F.lit(suffix))


def ticker_of(root: Column | str = "SYM_ROOT") -> Column:
    """The ticker of a row: its upper-cased root, all share classes together."""
    return normalized_root(root)
