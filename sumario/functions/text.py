"""Label normal forms, used to match spellings of the same unit, type or status.

The normal form of a label trims it, turns every inner run of white space into
one space, removes accents (canonical decomposition, then combining marks
dropped) and lower-cases it.  Spark has no Unicode normalization function, so
the form is computed by a vectorized pandas UDF; callers apply it to the
distinct labels of a lookup, never per fact row.
"""

from __future__ import annotations

import sys
import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


# The UDF below is shipped to the Python workers by value, so they need not
# be able to import this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def normal_label(text: str | None) -> str | None:
    if text is None:
        return None
    spaced = " ".join(text.split())
    decomposed = unicodedata.normalize("NFD", spaced)
    stripped = "".join(ch for ch in decomposed if not unicodedata.combining(ch))
    return stripped.lower()


@F.pandas_udf(T.StringType())
def _normal_form_udf(labels: pd.Series) -> pd.Series:
    return labels.map(normal_label, na_action="ignore")


def normal_form(col) -> Column:
    """Normal form of a label column; NULL stays NULL."""
    c = F.col(col) if isinstance(col, str) else col
    return _normal_form_udf(c)
