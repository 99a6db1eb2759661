"""Small DataFrame helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def add_columns(
    df: DataFrame, inputs: list[str], make: Callable[[pa.RecordBatch], Mapping[str, object]], added: str
) -> DataFrame:
    """Append the columns ``added`` (a DDL string), made from the ``inputs`` of each Arrow batch.

    Columns of ``df`` whose names clash with an added one are replaced; all others pass through unchanged.
    """
    new = T.StructType.fromDDL(added)
    names = {f.name.lower() for f in new}
    kept = [f for f in df.schema if f.name.lower() not in names]
    place = {f.name.lower(): i for i, f in enumerate(kept)}
    replaced = [name for name in inputs if name.lower() not in place]
    place |= {name.lower(): len(kept) + i for i, name in enumerate(replaced)}
    source = df.select(*(F.col(f"`{name}`").alias(f"_c{i}") for i, name in enumerate([*(f.name for f in kept), *replaced])))
    carried = len(kept)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = make(pa.RecordBatch.from_arrays([batch.column(place[name.lower()]) for name in inputs], names=inputs))
            arrays = [*batch.columns[:carried], *(pa.array(made[f.name]) for f in new)]
            yield pa.RecordBatch.from_arrays(arrays, names=[f"_c{i}" for i in range(len(arrays))])

    fields = [*kept, *new]
    schema = T.StructType([T.StructField(f"_c{i}", f.dataType) for i, f in enumerate(fields)])
    out = source.mapInArrow(run, schema)
    return out.select(*(F.col(f"_c{i}").alias(f.name) for i, f in enumerate(fields)))
