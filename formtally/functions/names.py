"""Unicode name folding.  Spark has no NFKC normalisation, so this one step runs as a
vectorised (Arrow-batched) pandas UDF; everything else about names is built in."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


@F.pandas_udf(T.StringType())
def _nfkc_casefold(names: pd.Series) -> pd.Series:
    return names.map(lambda s: None if s is None else unicodedata.normalize("NFKC", s).casefold())


def fold_case_nfkc(col: Column) -> Column:
    """NFKC-normalised, case-folded text; NULL stays NULL."""
    return _nfkc_casefold(col)
