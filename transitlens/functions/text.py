"""Text normalisation of destination signs.

Spark SQL has no Unicode NFKC normalisation, so signs are normalised by an
Arrow-batched pandas UDF.  Callers apply it to the distinct spellings only
(after a grouped count), never to every poll.
"""

from __future__ import annotations

import sys
import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Ship this module's Python code with the tasks that run it, so executors need no install.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def normalize_sign(text: str | None) -> str | None:
    """NFKC, trim, collapse inner white space to one blank, full Unicode lower case."""
    if text is None:
        return None
    return " ".join(unicodedata.normalize("NFKC", text).split()).lower()


@F.pandas_udf(T.StringType())
def _normalize_batch(s: pd.Series) -> pd.Series:
    return s.map(normalize_sign, na_action="ignore")


def normalized_sign(col: Column | str) -> Column:
    """Column form of `normalize_sign`."""
    return _normalize_batch(F.col(col) if isinstance(col, str) else col)
