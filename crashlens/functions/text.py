"""Text normal forms for folding label and location spellings.

The normal form of a value is its Unicode NFC form with every run of white
space (spaces, tabs, no-break spaces and other Unicode spaces) replaced by one
space, outer white space removed, then upper-cased by full Unicode case
mapping. Spark has no built-in NFC, so this one step is a vectorised pandas
UDF; callers apply it to distinct values after counting, never per crash row.
"""

from __future__ import annotations

import sys
import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark import cloudpickle

# Executors run this module's Python functions; ship their code with them
# so the package need not be installed where the tasks run.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def normal_form_text(value: str | None) -> str | None:
    """The normal form of one value; None stays None."""
    if value is None:
        return None
    return " ".join(unicodedata.normalize("NFC", value).split()).upper()


@F.pandas_udf(T.StringType())
def normal_form(values: pd.Series) -> pd.Series:
    """Vectorised normal form of a string column."""
    return values.map(normal_form_text, na_action="ignore")


def strip_outer_space(col: Column) -> Column:
    """Remove leading and trailing Unicode white space (tabs included)."""
    return F.regexp_replace(col, r"(?U)^\s+|\s+$", "")


def is_blank(col: Column) -> Column:
    """True when the value is null or only white space."""
    return F.coalesce(col.rlike(r"(?U)^\s*$"), F.lit(True))
