"""Single-file exports (submissions) and their read-back."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BOM = "﻿"


def write_single_csv(df: DataFrame, path: str, order_by: list[str], bom: bool = False) -> str:
    """Write ``df`` as one CSV file with a header, rows in ``order_by`` order.

    A submission is one file by definition, so the rows meet in one writer task
    after a distributed sort; its size is the number of scored rows. With
    ``bom`` the header starts with U+FEFF, which UTF-8 encodes as the byte
    order mark, so no rewrite of the file is needed.
    """
    ordered = df.orderBy(*order_by)
    if bom:
        first = df.columns[0]
        ordered = ordered.withColumnRenamed(first, BOM + first)
    ordered.coalesce(1).write.mode("overwrite").option("header", True).option("encoding", "UTF-8").csv(path)
    return path


def read_single_csv(spark, path: str, schema: str, bom: bool = False) -> DataFrame:
    """Read back a file written by :func:`write_single_csv` with an explicit schema."""
    df = spark.read.option("header", True).schema(schema).csv(path)
    return df.select(*[F.col(c) for c in df.columns])
