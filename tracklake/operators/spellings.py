"""Names written in several ways, which split their groups in every report."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def folded(text: str) -> str:
    """``text`` without outer white space, letter case and diacritics."""
    letters = unicodedata.normalize("NFD", unicodedata.normalize("NFD", text).casefold())
    return "".join(c for c in letters if unicodedata.category(c) != "Mn").strip()


def spelling_variants(staged: DataFrame, columns: tuple[str, ...] = ("area", "vehicle_type")) -> DataFrame:
    """The spellings of each column that have another one with the same :func:`folded` text.

    Returns ``column_name``, ``spelling``, ``record_count`` and ``suggested``: of
    the matching spellings the one with the most records, then the least in
    binary order.  NULLs are ignored.  Records are counted before anything is
    compared, so only distinct spellings are folded and grouped.
    """
    counts = staged.groupBy(*columns).agg(F.count(F.lit(1)).alias("n"))
    values = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("spelling")) for c in columns])
    spellings = (
        counts.select(F.explode(values).alias("v"), "n")
        .where("v.spelling is not null")
        .groupBy("v.column_name", "v.spelling")
        .agg(F.sum("n").alias("record_count"))
    )

    @F.pandas_udf("string")
    def fold(texts: pd.Series) -> pd.Series:
        return texts.map(folded)

    same = Window.partitionBy("column_name", "name")
    best = F.min(F.struct(-F.col("record_count"), "spelling")).over(same)
    return (
        spellings.withColumn("name", fold("spelling"))
        .select("*", best["spelling"].alias("suggested"), F.count(F.lit(1)).over(same).alias("ways"))
        .where("ways > 1")
        .select("column_name", "spelling", "record_count", "suggested")
    )
