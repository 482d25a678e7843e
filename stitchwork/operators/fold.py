"""Ordered per-key folds: replay commands whose acceptance depends on earlier acceptances.

Rows are hash-partitioned by key and sorted within each partition by (key, order), then streamed
through a small state machine in Arrow batches. State is one small value per key at a time, so a
key with millions of rows is streamed through its task, never collected in memory; callers
filter out rows that are rejected without state first, so only contested rows reach the fold.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import types as T

_PANDAS_DTYPES = {T.IntegerType: "Int32", T.LongType: "Int64", T.BooleanType: "boolean"}


def _frame(records: list[tuple], schema: T.StructType) -> pd.DataFrame:
    pdf = pd.DataFrame.from_records(records, columns=schema.fieldNames())
    for f in schema.fields:
        dtype = _PANDAS_DTYPES.get(type(f.dataType))
        if dtype:
            pdf[f.name] = pdf[f.name].astype(dtype)
        elif isinstance(f.dataType, T.TimestampType):
            pdf[f.name] = pd.to_datetime(pdf[f.name])
    return pdf


def ordered_fold(df: DataFrame, key: str, order: list[str], schema: T.StructType,
                 start: Callable, step: Callable) -> DataFrame:
    """Run ``step`` over each key's rows in ``order``.

    Column names must not start with an underscore (rows are named tuples).
    ``start(row) -> state`` is called on the first row of a key; ``step(state, row) ->
    (state, out)`` returns the new state and one output tuple matching ``schema``.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current = object()
        state = None
        for pdf in batches:
            out = []
            for row in pdf.itertuples(index=False):
                k = getattr(row, key)
                if k != current:
                    current = k
                    state = start(row)
                state, rec = step(state, row)
                out.append(rec)
            if out:
                yield _frame(out, schema)

    return (df.repartition(key).sortWithinPartitions(key, *order)
            .mapInPandas(run, schema))
