"""Number lists written as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_number_list(text: Column, sep: str = ",") -> Column:
    """Split ``text`` on ``sep`` into doubles; null, blank or any bad token gives [].

    A token is bad when it is empty or not a number, so a doubled separator
    or a trailing one empties the whole list.
    """
    tokens = F.split(text, sep, -1)
    # the cast alone would also take suffixes such as '1d', and words such as 'NaN'
    number = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"
    values = F.transform(tokens, lambda t: F.when(t.rlike(number), t.try_cast("double")))
    bad = text.isNull() | (F.trim(text) == "") | F.exists(values, lambda v: v.isNull())
    return F.when(bad, F.array().cast("array<double>")).otherwise(values)


def split_codes(text: Column) -> Column:
    """Split on runs of white space, dropping empty pieces; codes stay text."""
    return F.filter(F.split(F.trim(text), r"\s+"), lambda x: x != "")
