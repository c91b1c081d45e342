"""Visitors behind the names that were typed for them."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

#: Control characters and the space, which do not count at either end of a name.
BLANKS = "".join(map(chr, range(0x21)))


def folded(name: str) -> str:
    """Equal for names that are canonical caseless matches in Unicode's sense, blanks at the ends aside."""
    return unicodedata.normalize("NFD", unicodedata.normalize("NFD", name.strip(BLANKS)).casefold())


@F.pandas_udf(StringType())
def _folded(names: pd.Series) -> pd.Series:
    return names.map(folded)


def visitor_directory(df: DataFrame) -> DataFrame:
    """The visitor of each spelling: ``user_name, visitor, clicks, visitor_clicks``.

    A visitor goes by the spelling with most clicks; of equal ones, by the first in binary order.  Clicks are
    counted first, so each spelling is folded once however busy it is.
    """
    names = df.where(F.col("user_name").isNotNull()).groupBy("user_name").agg(F.count("*").alias("clicks"))
    names = names.withColumn("_folded", _folded("user_name"))
    best = F.min(F.struct(-F.col("clicks"), F.col("user_name").alias("name")))["name"]
    visitors = names.groupBy("_folded").agg(best.alias("visitor"), F.sum("clicks").alias("visitor_clicks"))
    return names.join(visitors, "_folded").select("user_name", "visitor", "clicks", "visitor_clicks")
