"""Row-wise text work in Arrow batches, and readers for the document tables."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from zonecache.sources.storage import read_table

#: Bytes of text handed to a row function at once; bounds the memory of a Python worker.
SLICE_BYTES = 4 << 20


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")


def fold(column: str, folds: int) -> Column:
    """Which of ``folds`` equal parts a row belongs to, by the CRC-32 of its id as text."""
    return F.crc32(F.col(column).cast("string").cast("binary")) % folds


def slices(column: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """(start, length) of consecutive row runs holding at most ``max_bytes``, or one row."""
    start = size = 0
    for row, length in enumerate(pc.binary_length(column).to_pylist()):
        if size and size + (length or 0) > max_bytes:
            yield start, row - start
            start, size = row, 0
        size += length or 0
    if start < len(column):
        yield start, len(column) - start


def map_texts(
    df: DataFrame, column: str, fields: list[StructField], make: Callable[[], Callable[[list], list]]
) -> DataFrame:
    """Add ``fields``, computed from one column, to every row of ``df``.

    ``make`` runs once per task and returns a function from a list of values (nulls included)
    to one list or Arrow array per field. Input columns named like a new field, in any
    letter case, are replaced; every other column passes through unchanged.
    """
    new = {field.name.lower() for field in fields}
    kept = [field for field in df.schema.fields if field.name.lower() not in new]
    schema = StructType([*kept, *fields])
    names = [field.name for field in kept]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_type

        work = make()
        types = [to_arrow_type(field.dataType) for field in fields]
        for batch in batches:
            for start, length in slices(batch.column(column)):
                part = batch.slice(start, length)
                made = work(part.column(column).to_pylist())
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(name) for name in names),
                     *(x if isinstance(x, pa.Array) else pa.array(x, t) for x, t in zip(made, types))],
                    names=[field.name for field in schema.fields],
                )

    return df.mapInArrow(run, schema)
