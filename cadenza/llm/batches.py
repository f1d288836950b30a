"""Helpers shared by the text operators: stored intermediate tables and Arrow batches."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadenza.session import checkpoint_root

#: Bytes of a stored table up to which it is broadcast.
SMALL = 16 << 20
#: Bits that tell which keys a table can have.
PLACES = 1 << 26


def stored(df: DataFrame) -> DataFrame:
    """Write a table to the cluster's shared checkpoint folder and read it back.

    The written files survive lost executors, cut the lineage, and let later
    steps read single columns. They stay there like other checkpoints until
    the folder is cleaned by its owner.
    """
    path = f"{checkpoint_root(df.sparkSession)}/cadenza-text/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row for an expression that reads it many times.

    A plain column can be copied into the lambda of a higher-order function and
    then be worked out again for every element.
    """
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _is_small(few: DataFrame, most: int) -> bool:
    """Whether the files of a stored table have at most ``most`` bytes."""
    spark = few.sparkSession
    size = 0
    for file in few.inputFiles():
        path = spark._jvm.org.apache.hadoop.fs.Path(file)
        size += path.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(path).getLen()
        if size > most:
            return False
    return True


def with_small(rows: DataFrame, few: DataFrame, keys: list[str], most: int = SMALL) -> DataFrame:
    """Left join of a stored table, broadcast only if its files are small.

    ``few`` must come from ``stored``. Beyond ``most`` bytes both sides are
    shuffled, and Spark splits keys that many rows share.
    """
    return rows.join(F.broadcast(few) if _is_small(few, most) else few, keys, "left")


def divided(rows: DataFrame, few: DataFrame, keys: list[str]) -> tuple[DataFrame, DataFrame]:
    """The rows that can have a partner in a stored table, and those that surely have none.

    A bitmap of the hashed keys of ``few`` decides, whose size is fixed. ``rows`` are read twice.
    """
    place = F.pmod(F.xxhash64(*(F.col(k).cast(few.schema[k].dataType) for k in keys)), F.lit(PLACES))
    words = (few.select(place.alias("place")).groupBy(F.expr("place div 64").alias("word"))
             .agg(F.expr("bit_or(shiftleft(1L, cast(place % 64 as int)))").alias("bits")).toArrow())
    bitmap = np.zeros(PLACES // 64, np.int64)
    bitmap[words["word"].to_numpy()] = words["bits"].to_numpy()
    known = rows.sparkSession.sparkContext.broadcast(bitmap)
    names = rows.columns

    def part(partner: bool) -> DataFrame:
        def chosen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                place = batch.column("_place").to_numpy()
                found = (known.value[place >> 6] >> (place & 63)) & 1
                yield batch.select(names).filter(pa.array(found == partner))

        return rows.withColumn("_place", place).mapInArrow(chosen, rows.schema)

    return part(True), part(False)


def with_some(rows: DataFrame, few: DataFrame, keys: list[str], most: int = SMALL) -> DataFrame:
    """Left join of wide rows with a stored table in which only some of them have a partner.

    Like ``with_small``, but beyond ``most`` bytes only rows that can have a partner are shuffled.
    """
    if _is_small(few, most):
        return rows.join(F.broadcast(few), keys, "left")
    some, others = divided(rows, few, keys)
    nothing = {f.name: F.lit(None).cast(f.dataType) for f in few.schema if f.name not in keys}
    return some.join(few, keys, "left").unionByName(others.withColumns(nothing))


def cut(batches: Iterator[pa.RecordBatch], column: str, limit: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches into runs of rows with about ``limit`` bytes of text.

    This bounds the size of the arrays made from a batch; one text is never
    divided, so a longer one stands alone.
    """
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes, dtype=np.int64)
        row = 0
        while row < batch.num_rows:
            before = ends[row - 1] if row else 0
            upto = max(row + 1, int(np.searchsorted(ends, before + limit, side="right")))
            yield batch.slice(row, upto - row)
            row = upto
