"""Shared DataFrame steps of the language-data operators."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vejrlake.llm.textarrays import SLICE_BYTES, slices
from vejrlake.session import new_run_dir


def read_documents(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """The named columns of a folder's ``documents`` table."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet").select(*columns)


def map_texts(docs: DataFrame, work: Callable[[pa.Array], Sequence[np.ndarray | pa.Array | list]], results: str,
              keep: Sequence[str] | None = None, text: str = "text", also: str | None = None,
              slice_bytes: int = SLICE_BYTES) -> DataFrame:
    """Rows of ``docs`` with result columns computed from their texts, slice by slice.

    ``work`` gets the texts of a slice and returns one array for each column
    of ``results`` (a DDL schema). ``keep`` names the input columns to pass on
    (all by default); one with the name of a result gives way to the result.
    With an empty ``keep`` the arrays may have any length. ``also`` names a
    column that ``work`` gets besides the texts. A slice has about
    ``slice_bytes`` of text.
    """
    fields = T._parse_datatype_string(results).fields
    names = [f.name for f in fields]
    kept = [c for c in (docs.columns if keep is None else keep) if c not in names]
    schema = T.StructType([docs.schema[c] for c in kept] + fields)

    read = [text, *([also] if also else [])]

    def run(batches):
        for batch in slices(batches, text, slice_bytes):
            made = [a if isinstance(a, (pa.Array, pa.ChunkedArray)) else pa.array(a) for a in work(*map(batch.column, read))]
            yield pa.RecordBatch.from_arrays([batch.column(c) for c in kept] + made, names=[*kept, *names])

    return docs.select(*dict.fromkeys([*kept, *read])).mapInArrow(run, schema)


def numbered(docs: DataFrame, name: str = "row") -> DataFrame:
    """``docs`` with a number for each row that stays the same however often, and by however many tasks, it is read.

    The number is made of a row's file and its place there, so ``docs`` must be
    a stored table, of which columns and rows may have been selected. Rows that
    don't come from files are stored first. The list of files is sorted on the
    driver and broadcast.
    """
    try:
        placed = docs.withColumns({"_file": F.col("_metadata.file_path"), name: F.col("_metadata.row_index")})
    except AnalysisException:
        return numbered(stored(docs, "rows"), name)
    files = sorted(r[0] for r in placed.select("_file").distinct().collect())
    offsets = docs.sparkSession.createDataFrame([(f, i << 40) for i, f in enumerate(files)], "_file string, _before long")
    return placed.join(F.broadcast(offsets), "_file").withColumn(name, F.col(name) + F.col("_before")).drop("_file", "_before")


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a new folder under the shared work root and read back.

    Later steps read the files, so neither a lost executor nor a second use
    repeats the work behind them.
    """
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def doc_hash_remainder(doc_id, divisor: int):
    """``crc32`` of the id's decimal text modulo ``divisor``: a split that doesn't depend on row order."""
    return F.pmod(F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")), F.lit(divisor)).cast("int")


def part_sums(df: DataFrame, value: str, part: str, before: str,
              changed: Mapping[str, tuple[str, Callable[[pa.Array], pa.Array]]] | None = None) -> DataFrame:
    """Adds each row's partition and the sum of ``value`` over the rows before it there.

    ``changed`` gives the new type of a column and what makes it, for work to be done in the same pass.
    """
    changed = changed or {}
    kept = [T.StructField(f.name, T._parse_datatype_string(changed[f.name][0])) if f.name in changed else f for f in df.schema.fields]
    schema = T.StructType([*kept, T.StructField(part, T.IntegerType()), T.StructField(before, T.LongType())])
    makers = {name: make for name, (_, make) in changed.items()}

    def add(batches):
        number, total = TaskContext.get().partitionId(), 0
        for batch in batches:
            values = batch.column(value).to_numpy(zero_copy_only=False)
            ends = total + np.cumsum(values, dtype=np.int64)
            columns = [makers[n](c) if n in makers else c for n, c in zip(batch.schema.names, batch.columns)]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(np.full(len(values), number, np.int32)), pa.array(ends - values)],
                                             names=schema.names)
            total = int(ends[-1]) if len(ends) else total

    return df.mapInArrow(add, schema)


def add_offsets(df: DataFrame, summed: DataFrame, value: str, part: str, before: str) -> DataFrame:
    """Turns the sums of ``part_sums`` within each partition into sums over all partitions before, too.

    ``summed`` holds the same partitions' values. Only one row per partition is
    sorted and broadcast.
    """
    offsets = (summed.groupBy(part).agg(F.sum(value).alias("_size"))
               .selectExpr(part, f"sum(_size) OVER (ORDER BY {part}) - _size AS _offset"))
    return df.join(F.broadcast(offsets), part).withColumn(before, F.col(before) + F.col("_offset")).drop("_offset", part)


def running_sum(df: DataFrame, order: Sequence[str], value: str, before: str) -> DataFrame:
    """Adds the sum of ``value`` over all rows that come before in ``order``, without a global window."""
    ordered = df.repartitionByRange(*order).sortWithinPartitions(*order)
    summed = stored(part_sums(ordered, value, "_part", before), "running-sum")
    return add_offsets(summed, summed, value, "_part", before)
