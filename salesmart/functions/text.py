"""Column functions for labels typed by hand."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def label_normal_form(col: Column | str) -> Column:
    """Lower case, trimmed of white space, inner runs of white space made one space.

    Two category labels with the same normal form are spellings of one label.
    """
    c = F.col(col) if isinstance(col, str) else col
    collapsed = F.regexp_replace(c, r"\s+", " ")
    return F.lower(F.regexp_replace(collapsed, r"^ | $", ""))
