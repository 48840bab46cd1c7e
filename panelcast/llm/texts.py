"""Helpers shared by the text operators: batches of rows, words and learning folds."""

from __future__ import annotations

import os
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

#: Texts are taken from an Arrow batch in pieces of about this many bytes.
PIECE_BYTES = 2_000_000


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def map_arrow(
    df: DataFrame, columns: list[Column], func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: str | StructType,
) -> DataFrame:
    """Run func over Arrow batches of just these columns."""
    return df.select(*columns).mapInArrow(func, schema)


def unnamed(df: DataFrame) -> tuple[DataFrame, StructType]:
    """The rows with columns called c0, c1, ..., so that added columns never clash, and the old schema."""
    return df.toDF(*[f"c{i}" for i in range(len(df.columns))]), df.schema


def renamed_schema(schema: StructType, *more: StructField) -> StructType:
    return StructType([StructField(f"c{i}", f.dataType, True) for i, f in enumerate(schema)] + list(more))


def pieces(batch: pa.RecordBatch, text_at: int, size: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that the texts of each piece hold about `size` bytes; a longer text stands alone."""
    lengths = pc.fill_null(pc.binary_length(batch.column(text_at)), 0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(lengths, dtype=np.int64)
    start = 0
    while start < batch.num_rows:
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + size, side="right")))
        yield batch.slice(start, stop - start)
        start = stop


def utf8(column: pa.Array) -> list[bytes]:
    """The texts as UTF-8 bytes; null becomes the empty text."""
    return [x or b"" for x in column.cast(pa.binary()).to_pylist()]


def words(text: bytes) -> list[bytes]:
    """Runs of bytes other than space and the control characters 9 to 13."""
    return text.split()


def fold(doc_id: Column, folds: int) -> Column:
    """A document's fold: the CRC-32 of its id written as text, modulo the number of folds."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % F.lit(folds)


def fold_of(doc_id: int | None, folds: int) -> int:
    return zlib.crc32(b"" if doc_id is None else str(doc_id).encode()) % folds


def tokenizer_dir() -> str:
    """The folder of vocabulary files named by TOKENIZER_DIR."""
    return os.environ["TOKENIZER_DIR"]
