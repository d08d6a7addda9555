"""Text forms of values for map layers and CSV exports."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType


@pandas_udf(StringType())
def shortest_decimal(values: pd.Series) -> pd.Series:
    """Each double in the shortest positional decimal that reads back to the same value."""
    return values.map(
        lambda x: None if pd.isna(x) else np.format_float_positional(float(x), unique=True, trim="0")
    )


def wkt_point(lon: Column, lat: Column) -> Column:
    """``POINT(lon lat)``; NULL when either coordinate is NULL."""
    return F.when(
        lon.isNotNull() & lat.isNotNull(),
        F.concat(F.lit("POINT("), shortest_decimal(lon), F.lit(" "), shortest_decimal(lat), F.lit(")")),
    )
