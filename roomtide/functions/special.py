"""Special mathematical functions with no Spark built-in."""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F


def log_gamma(value: Column) -> Column:
    """Return the log-gamma of a positive column, computed once per distinct value in each batch."""

    @F.pandas_udf("double")
    def lgamma_udf(values: pd.Series) -> pd.Series:
        return values.map({x: math.lgamma(x) for x in values.dropna().unique()})

    return lgamma_udf(value)
