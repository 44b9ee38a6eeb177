"""Small helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from tickvault.session import fresh_dir


#: Rows that are turned into Python objects together.
AT_ONCE = 128


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def map_rows(df: DataFrame, rows: Callable[[Iterator[tuple]], Iterator[tuple]], schema: T.StructType, batch: int = 4096) -> DataFrame:
    """Run a generator over each partition's rows, as tuples in column order.

    The generator sees a partition as one stream, so it may keep bounded state
    from row to row. Output goes back in Arrow batches of ``batch`` rows.
    """
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def stream():
            for b in batches:
                for at in range(0, b.num_rows, AT_ONCE):  # few texts at a time become Python strings
                    yield from zip(*(c.to_pylist() for c in b.slice(at, AT_ONCE).columns), strict=True)

        held: list[tuple] = []
        for row in rows(stream()):
            held.append(row)
            if len(held) == batch:
                yield _batch(held, arrow)
                held = []
        if held:
            yield _batch(held, arrow)
        del held
        pa.default_memory_pool().release_unused()  # workers are reused, so they give back what a partition took

    return df.mapInArrow(run, schema)


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows, strict=True)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)


def struct(df: DataFrame, id_col: str, fields: str) -> T.StructType:
    """Schema holding the input's id column, then the given ``name type`` fields."""
    return T.StructType([T.StructField(id_col, df.schema[id_col].dataType), *T.StructType.fromDDL(fields)])


#: Frees a query's shuffle files as soon as the query has ended.
FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stage(df: DataFrame, label: str, instead_of: Sequence[DataFrame] = ()) -> DataFrame:
    """Write a table to the cluster's shared folder and read it back.

    Later steps then start from files that every executor sees: a lost executor
    costs a re-read, never a second run of what came before. So the shuffle files
    behind the table are freed, and the staged tables named by ``instead_of``,
    which nothing needs any more, are deleted.
    """
    spark = df.sparkSession
    path = fresh_dir(spark, label)
    before = spark.conf.get(FREE_SHUFFLES, None)
    spark.conf.set(FREE_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.unset(FREE_SHUFFLES) if before is None else spark.conf.set(FREE_SHUFFLES, before)
    for old in instead_of:
        target = spark._jvm.org.apache.hadoop.fs.Path(old.staged_at)
        target.getFileSystem(spark._jsc.hadoopConfiguration()).delete(target, True)
    out = spark.read.schema(df.schema).parquet(path)
    out.staged_at = path
    return out


def text_bytes(column: str = "text"):
    """UTF-8 length of a text column; null counts as empty."""
    return F.coalesce(F.octet_length(F.col(column)), F.lit(0)).cast("long")
