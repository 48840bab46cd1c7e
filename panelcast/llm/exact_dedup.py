"""Exact deduplication by Grace hashing.

Every task first drops the copies it sees itself, so a text that fills a third
of the corpus leaves each task at most once. The rest is shuffled by a hash of
the text; each shuffle partition is a first-level bucket. A task that cannot
hold its bucket splits it into spill files by further digits of the hash, and
those again, until a bucket fits. What fits goes into a Python dict: an
open-addressing table that compares complete contents, so a hash collision
never joins two texts.

Spill files live in the task's own temporary folder and go when the task ends.
A task that is lost starts again from its shuffled input.

Texts are equal when they are identical after lower-casing A-Z. A null text
counts as empty. Of equal texts the row with the largest id stays; a null id
comes last, and of rows that also share the id one stays.
"""

from __future__ import annotations

import hashlib
import tempfile
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField

from panelcast.llm.texts import map_arrow, pieces, renamed_schema, unnamed, utf8

#: Bytes of rows that a task holds before it splits its bucket.
BUCKET_BYTES = 48_000_000
FAN_OUT = 16


def _lowest_if_null(ids: pa.Array) -> list[int]:
    return [-(1 << 63) if x is None else x for x in ids.to_pylist()]


def _collapse(table: pa.Table, text_at: int, id_at: int) -> pa.Table:
    """One row per text: the one with the largest id, with the copies added up in the last column."""
    place: dict[bytes, int] = {}
    best, best_id, copies = [], [], []
    row = 0
    for batch in table.to_batches():
        counts = batch.column(batch.num_columns - 1).to_pylist()
        for text, doc_id, n in zip(utf8(batch.column(text_at)), _lowest_if_null(batch.column(id_at)), counts):
            at = place.setdefault(text.lower(), len(best))
            if at == len(best):
                best.append(row)
                best_id.append(doc_id)
                copies.append(n)
            else:
                copies[at] += n
                if doc_id > best_id[at]:
                    best[at], best_id[at] = row, doc_id
            row += 1
    kept = table.take(pa.array(best, pa.int64()))
    return kept.set_column(table.num_columns - 1, table.schema.names[-1], pa.array(copies, pa.int64()))


def _digits(table: pa.Table, text_at: int, level: int) -> np.ndarray:
    return np.array(
        [xxhash.xxh3_64_intdigest(t.lower(), seed=level + 1) % FAN_OUT for b in table.to_batches() for t in utf8(b.column(text_at))],
        dtype=np.int64,
    )


def distinct_rows(
    batches: Iterator[pa.RecordBatch], text_at: int, id_at: int, budget: int = BUCKET_BYTES, level: int = 0
) -> Iterator[pa.Table]:
    """One row per distinct text; the last column counts copies. Never holds much more than `budget` bytes."""
    held: list[pa.RecordBatch] = []
    size, files, folder = 0, [], None
    try:
        for batch in batches:
            held.append(batch)
            size += batch.nbytes
            if size <= budget:
                continue
            table = _collapse(pa.Table.from_batches(held), text_at, id_at)
            held, size = table.to_batches(), table.nbytes
            if size <= budget // 2 or table.num_rows == 1:
                continue
            if folder is None:
                folder = tempfile.TemporaryDirectory(prefix="grace-")
                files = [pa.OSFile(f"{folder.name}/{i}", "wb") for i in range(FAN_OUT)]
                writers = [pa.ipc.new_stream(f, table.schema) for f in files]
            digits = _digits(table, text_at, level)
            for i, writer in enumerate(writers):
                writer.write_table(table.take(pa.array(np.flatnonzero(digits == i))))
            held, size = [], 0
        if held:
            table = _collapse(pa.Table.from_batches(held), text_at, id_at)
            if folder is None:
                yield table
                return
            digits = _digits(table, text_at, level)
            for i, writer in enumerate(writers):
                writer.write_table(table.take(pa.array(np.flatnonzero(digits == i))))
        if folder is not None:
            for writer, file in zip(writers, files):
                writer.close()
                file.close()
            for i in range(FAN_OUT):
                with pa.OSFile(f"{folder.name}/{i}") as source:
                    yield from distinct_rows(iter(pa.ipc.open_stream(source)), text_at, id_at, budget, level + 1)
    finally:
        if folder is not None:
            folder.cleanup()


def _one_per_text(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """The row that stays of each text, columns c0, c1, ..., and `copies`."""
    columns = [c.lower() for c in docs.columns]
    text_at, id_at = columns.index(text_col.lower()), columns.index(id_col.lower())
    plain, old = unnamed(docs)
    schema = renamed_schema(old, StructField("copies", LongType()))
    keyed = renamed_schema(old, StructField("copies", LongType()), StructField("bucket", LongType()))

    def drop_own(batches):
        for table in distinct_rows((p for b in batches for p in pieces(b, text_at, BUCKET_BYTES // 4)), text_at, id_at):
            for b in table.to_batches(max_chunksize=2000):
                keys = [xxhash.xxh3_64_intdigest(t.lower()) for t in utf8(b.column(text_at))]
                bucket = pa.array(np.array(keys, dtype=np.uint64).view(np.int64))
                yield pa.RecordBatch.from_arrays([*b.columns, bucket], names=[*b.schema.names, "bucket"])

    def merge(batches):
        for table in distinct_rows(batches, text_at, id_at):
            yield from table.to_batches(max_chunksize=2000)

    partial = plain.withColumn("copies", F.lit(1).cast("long")).mapInArrow(drop_own, keyed)
    return partial.repartition("bucket").drop("bucket").mapInArrow(merge, schema)


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows that stay, with all their columns."""
    return _one_per_text(docs, id_col, text_col).drop("copies").toDF(*docs.columns)


def copy_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: the id that stays for its text, the number of equal texts and the text's SHA-256.

    Repeated rows with one id and one text stay separate rows, of which one has kept true.
    """
    source = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))

    def digests(texts: list[bytes]) -> pa.Array:
        return pa.array([hashlib.sha256(t.lower()).digest() for t in texts], pa.binary())

    def fingerprint(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([digests(utf8(batch.column(1))), batch.column(0)], names=["sha", "doc_id"])

    def fingerprint_group(batches):
        for b in batches:
            yield pa.RecordBatch.from_arrays([digests(utf8(b.column(1))), b.column(0), b.column(2)], names=["sha", "keep_id", "group_size"])

    groups = _one_per_text(source, "doc_id", "text").mapInArrow(fingerprint_group, "sha binary, keep_id long, group_size long")
    members = source.mapInArrow(fingerprint, "sha binary, doc_id long")
    repeated = members.groupBy("sha", "doc_id").agg(F.count("*").alias("rows"))
    return (
        repeated.join(groups, "sha")
        .withColumn("row", F.explode(F.sequence(F.lit(1).cast("long"), F.col("rows"))))
        .select(
            "doc_id",
            "keep_id",
            "group_size",
            (F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("row") == 1)).alias("kept"),
            F.lower(F.hex("sha")).alias("text_sha256"),
        )
    )
