"""Helpers shared by the text operators: staged tables, row keys and Arrow output."""

from __future__ import annotations

import ctypes
import glob
import os
import pickle
from collections.abc import Callable, Sequence
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.session import new_work_dir


def documents(spark: SparkSession, tables_root: str) -> DataFrame:
    return spark.read.parquet(f"{tables_root}/documents.parquet")


def staged(df: DataFrame, name: str, **options: str) -> DataFrame:
    """Write the rows as Parquet into a fresh folder of the cluster's shared folder and read them back.

    This cuts the lineage with files that outlive any executor; the folder is never reused.
    """
    spark = df.sparkSession
    path = f"{new_work_dir(spark, name)}/table"
    df.write.options(**options).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def row_key(id_column: Column, text: Column) -> list[Column]:
    """Two 64-bit hashes that together name a row by its id and text; equal rows, nulls included, share them."""
    name = F.coalesce(id_column.cast("string"), F.lit("\x00null"))
    return [F.xxhash64(name, text).alias("key_a"), F.xxhash64(text, F.lit(1), name).alias("key_b")]


def packed(df: DataFrame) -> Column:
    """All columns of a row as one struct, so that working columns beside it cannot clash with their names."""
    return F.struct(*[F.col(f"`{c.replace('`', '``')}`") for c in df.columns]).alias("row")


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value worked out once, also where ``use`` names it inside further functions."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def crc32_remainder(id_column: str | Column, modulus: int) -> Column:
    """crc32 of the id written as text, modulo ``modulus``: a fixed way to hold rows out. Null ids count as empty."""
    column = F.col(id_column) if isinstance(id_column, str) else id_column
    return F.crc32(F.coalesce(column.cast("string"), F.lit("")).cast("binary")) % modulus


def batch(names: Sequence[str], columns: Sequence) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c) for c in columns], list(names))


def one_core_products() -> None:
    """Let matrix products of this process use one core: a task has no more, and idle helper threads burn its time."""
    for path in glob.glob(os.path.join(os.path.dirname(np.__file__), "..", "numpy.libs", "*openblas*")):
        library = ctypes.CDLL(path)
        for name in ("scipy_openblas_set_num_threads64_", "openblas_set_num_threads64_", "openblas_set_num_threads"):
            if hasattr(library, name):
                getattr(library, name)(1)


def broadcast_bytes(spark: SparkSession, pieces: list[bytes], read: Callable[[bytes], Any]) -> Callable[[], Any]:
    """Send bytes of bounded size to the tasks once per executor; the result returns what ``read`` makes of them.

    A worker process keeps its broadcasts from task to task, and what was read from them with them.
    """
    sent = spark.sparkContext.broadcast(pieces)

    def get() -> Any:
        if not hasattr(sent, "opened"):
            sent.opened = read(b"".join(sent.value))
        return sent.opened

    return get


def broadcast_value(spark: SparkSession, value: Any) -> Callable[[], Any]:
    """Send a value of bounded size to the tasks; it travels with its classes, so workers need not have this package."""
    return broadcast_bytes(spark, [cloudpickle.dumps(value)], pickle.loads)
