"""Run a caller-supplied model over a table in batches (``mapInPandas``).

The model factory is called once per partition (loading a model or opening a
client is paid once per task, not per row).  Rows are passed in batches of
``batch_size``; a batch that fails is retried row by row so one bad row does
not fail its neighbours, and each failure is recorded in ``error`` with a
NULL result.  Every input row yields exactly one output row.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import types as T


def enrich_batches(
    df: DataFrame,
    make_fn: Callable[[], Callable[[pd.Series], pd.Series]],
    input_col: str,
    result_ddl: str = "result string",
    batch_size: int = 20,
) -> DataFrame:
    """Add the model's result column(s) and an ``error`` column to every row of ``df``."""
    spark = df.sparkSession
    result_schema = spark.createDataFrame([], result_ddl).schema
    if len(result_schema.fields) != 1:
        raise ValueError("result_ddl must declare exactly one column")
    result_name = result_schema.fields[0].name
    out_schema = T.StructType(df.schema.fields + [result_schema.fields[0], T.StructField("error", T.StringType())])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        fn = make_fn()
        for pdf in batches:
            for start in range(0, len(pdf), batch_size):
                chunk = pdf.iloc[start : start + batch_size].copy()
                try:
                    values = list(fn(chunk[input_col]))
                    if len(values) != len(chunk):
                        raise ValueError(f"model returned {len(values)} results for {len(chunk)} rows")
                    errors = [None] * len(chunk)
                except Exception:
                    values, errors = [], []
                    for i in range(len(chunk)):
                        try:
                            values.append(list(fn(chunk[input_col].iloc[i : i + 1]))[0])
                            errors.append(None)
                        except Exception as exc:
                            values.append(None)
                            errors.append(f"{type(exc).__name__}: {exc}")
                chunk[result_name] = values
                chunk["error"] = errors
                yield chunk

    return df.mapInPandas(run, out_schema)
