"""SimHash near-duplicates, found through Golay-code keys.

A document's 64-bit fingerprint has a bit set when more than half of its
shingle hashes have it set. Two documents are linked when their fingerprints
differ in at most three bits; a component holds all documents that links reach.

Comparing all fingerprints is out of the question, so each is cut into three
segments of 22, 21 and 21 bits. Three differing bits leave

* one segment equal and another with at most one difference, or
* exactly one difference in each segment.

A segment with one difference is matched through the perfect (23, 12) Golay
code. Every 23-bit word decodes to one of 4,096 codewords. If two words differ
in one bit, the codeword of the first is among the codewords that the second
reaches by flipping at most one bit (six at most). Keys made of an exact
segment and a codeword, or of three codewords, therefore bring every such pair
together in some bucket, where the fingerprints themselves are compared.

Equal fingerprints are merged before keys are made. Within a bucket a search
follows links from one fingerprint to those not reached yet and writes one link
for each newly reached one, so a bucket of n fingerprints gives fewer than n
links, yet joins all that belong together.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.llm.components import connected_components
from panelcast.llm.texts import map_arrow, pieces, unnamed, utf8, words

SEGMENT_BITS = (22, 21, 21)
#: The keys cover up to this many differing bits.
MOST_BITS = 3
#: Generator polynomial of the (23, 12) Golay code.
GOLAY_POLYNOMIAL = 0b101011100011
#: Buckets up to this size are compared by shifting the sorted rows; larger ones by a search.
SMALL_BUCKET = 12


def fingerprint(text: bytes, shingle: int = 3) -> int:
    """The SimHash of a lower-cased text; 0 for a text without words."""
    tokens = words(text.lower())
    if not tokens:
        return 0
    if len(tokens) < shingle:
        hashes = [xxhash.xxh64_intdigest(b" ".join(tokens), 42)]
    else:
        line = b" ".join(tokens)
        lengths = np.fromiter(map(len, tokens), np.int64, len(tokens)) + 1
        ends = np.cumsum(lengths) - 1
        starts = ends - lengths + 1
        digest = xxhash.xxh64_intdigest
        hashes = [digest(line[a:b], 42) for a, b in zip(starts[: len(tokens) - shingle + 1].tolist(), ends[shingle - 1 :].tolist())]
    total = np.zeros(64, np.int64)
    values = np.array(hashes, dtype="<u8")
    for at in range(0, len(values), 1 << 16):
        part = values[at : at + (1 << 16)]
        total += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    bits = np.packbits(2 * total > len(values), bitorder="little")
    return int.from_bytes(bits.tobytes(), "little")


@cache
def codeword_index() -> np.ndarray:
    """The index of the nearest Golay codeword for each of the 2**23 words."""
    message = np.arange(1 << 12, dtype=np.uint32)
    codewords = np.zeros(1 << 12, np.uint32)
    for bit in range(12):
        codewords ^= np.where(message >> bit & 1, np.uint32(GOLAY_POLYNOMIAL << bit), np.uint32(0))
    one = np.uint32(1) << np.arange(23, dtype=np.uint32)
    errors = {0, *map(int, one)}
    errors |= {int(a | b) for a in one for b in one}
    errors |= {int(a | b | c) for a in one for b in one for c in one}
    nearest = np.empty(1 << 23, np.uint16)
    for error in sorted(errors):
        nearest[codewords ^ np.uint32(error)] = message
    return nearest


def _reachable(segment: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The codewords within one flipped bit of each segment: (row, codeword) without repeats."""
    flips = np.concatenate([[0], 1 << np.arange(bits)]).astype(np.uint32)
    near = np.sort(codeword_index()[segment[:, None] ^ flips], axis=1)
    new = np.ones(near.shape, bool)
    new[:, 1:] = near[:, 1:] != near[:, :-1]
    row = np.nonzero(new)[0]
    return row, near[new].astype(np.uint64)


def bucket_keys(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys such that any two of the fingerprints within three bits share one: (row, key)."""
    low = np.cumsum((0, *SEGMENT_BITS[:-1]))
    parts = [(values >> np.uint64(s) & np.uint64((1 << b) - 1)).astype(np.uint32) for s, b in zip(low, SEGMENT_BITS)]
    reached = [_reachable(p, b) for p, b in zip(parts, SEGMENT_BITS)]
    own = [codeword_index()[p].astype(np.uint64) for p in parts]
    rows, keys = [], []

    def add(row: np.ndarray, kind: int, key: np.ndarray) -> None:
        rows.append(row)
        keys.append(key << np.uint64(3) | np.uint64(kind))

    kind = 0
    for i in range(3):
        for j in range(3):
            if i != j:
                row, code = reached[j]
                add(row, kind, parts[i][row].astype(np.uint64) << np.uint64(12) | code)
                kind += 1
    row, code = reached[0]
    add(row, kind, (code << np.uint64(24)) | (own[1][row] << np.uint64(12)) | own[2][row])
    (row1, code1), (row2, code2) = reached[1], reached[2]
    starts, counts = np.searchsorted(row2, row1), np.bincount(row2, minlength=len(values))[row1]
    first = np.repeat(np.arange(len(row1)), counts)
    second = np.arange(len(first)) - np.repeat(np.cumsum(counts) - counts, counts) + np.repeat(starts, counts)
    row = row1[first]
    add(row, kind, (own[0][row] << np.uint64(24)) | (code1[first] << np.uint64(12)) | code2[second])
    return np.concatenate(rows), np.concatenate(keys)


def _search(values: np.ndarray, most: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links that join every fingerprint to those it reaches, each reached once."""
    left = values
    while len(left) > 1:
        front, left = [left[0]], left[1:]
        while front and len(left):
            at = front.pop()
            near = np.bitwise_count(left ^ at) <= most
            if near.any():
                found, left = left[near], left[~near]
                yield np.full(len(found), at), found
                front.extend(found)


def links_in_buckets(keys: np.ndarray, values: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Links within each run of equal keys; rows are sorted by key."""
    edges = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1], [True]]))
    sizes = np.diff(edges)
    a, b = [], []
    small = np.repeat(sizes <= SMALL_BUCKET, sizes)
    for shift in range(1, min(SMALL_BUCKET, len(keys))):
        same = (keys[shift:] == keys[:-shift]) & small[shift:]
        x, y = values[shift:][same], values[:-shift][same]
        near = np.bitwise_count(x ^ y) <= most
        a.append(x[near])
        b.append(y[near])
        if not same.any():
            break
    for start, size in zip(edges[:-1][sizes > SMALL_BUCKET], sizes[sizes > SMALL_BUCKET]):
        for x, y in _search(np.unique(values[start : start + size]), most):
            a.append(x)
            b.append(y)
    if not a:
        return np.empty(0, np.uint64), np.empty(0, np.uint64)
    a, b = np.concatenate(a), np.concatenate(b)
    return a[a != b], b[a != b]


def _signed(values: np.ndarray) -> pa.Array:
    return pa.array(np.ascontiguousarray(values, np.uint64).view(np.int64))


def _text_hash(text_col: str) -> Column:
    return F.xxhash64(F.col(text_col).cast("string"))


def fingerprints(docs: DataFrame, shingle: int = 3, id_col: str = "doc_id", text_col: str = "text", text_hash: bool = False) -> DataFrame:
    """Per document: id and fingerprint, and a hash of the whole text if asked for."""
    columns = [F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")]
    names, schema = ["doc_id", "fp"], "doc_id long, fp long"
    if text_hash:
        columns.append(_text_hash(text_col).alias("text_hash"))
        names, schema = [*names, "text_hash"], f"{schema}, text_hash long"

    def run(batches):
        for batch in batches:
            for piece in pieces(batch, 1):
                values = np.array([fingerprint(t, shingle) for t in utf8(piece.column(1))], np.uint64)
                yield pa.RecordBatch.from_arrays([piece.column(0), _signed(values), *piece.columns[2:]], names=names)

    return map_arrow(docs, columns, run, schema)


def fingerprint_links(distinct: DataFrame, most_bits: int = MOST_BITS) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints `fp` within `most_bits` of each other."""
    if not 0 <= most_bits <= MOST_BITS:
        raise ValueError(f"the keys cover 0 to {MOST_BITS} differing bits")

    def make_keys(batches):
        for batch in batches:
            values = batch.column(0).to_numpy().view(np.uint64)
            for at in range(0, len(values), 4000):
                part = values[at : at + 4000]
                row, key = bucket_keys(part)
                yield pa.RecordBatch.from_arrays([_signed(key), _signed(part[row])], names=["key", "fp"])

    def link(batches):
        held_keys, held = np.empty(0, np.uint64), np.empty(0, np.uint64)
        for batch in batches:
            keys = np.concatenate([held_keys, batch.column(0).to_numpy().view(np.uint64)])
            values = np.concatenate([held, batch.column(1).to_numpy().view(np.uint64)])
            whole = int(np.flatnonzero(keys != keys[-1])[-1]) + 1 if keys[0] != keys[-1] else 0
            held_keys, held = keys[whole:], values[whole:]
            if whole:
                a, b = links_in_buckets(keys[:whole], values[:whole], most_bits)
                yield pa.RecordBatch.from_arrays([_signed(a), _signed(b)], names=["a", "b"])
        if len(held):
            a, b = links_in_buckets(held_keys, held, most_bits)
            yield pa.RecordBatch.from_arrays([_signed(a), _signed(b)], names=["a", "b"])

    keyed = distinct.select("fp").mapInArrow(make_keys, "key long, fp long")
    return keyed.repartition("key").sortWithinPartitions("key").mapInArrow(link, "a long, b long")


def near_duplicate_components(
    docs: DataFrame, shingle: int = 3, most_bits: int = MOST_BITS, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Per document: id, fingerprint in hexadecimal, and the smallest id that links reach from it.

    A null text counts as empty. Texts without words have fingerprint 0 and are
    linked like any other. Repeated rows stay rows of their own.
    """
    return _components(fingerprints(docs, shingle, id_col, text_col).checkpoint(), most_bits).select(
        "doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id"
    )


def _components(marked: DataFrame, most_bits: int) -> DataFrame:
    """Rows with ids and fingerprints, and the smallest id of each one's component."""
    distinct = marked.groupBy("fp").agg(F.min("doc_id").alias("first_id"))
    roots = connected_components(fingerprint_links(distinct, most_bits))
    placed = distinct.join(roots, distinct["fp"] == roots["node"], "left").select(
        "fp", "first_id", F.coalesce("root", "fp").alias("root")
    )
    smallest = placed.groupBy("root").agg(F.min("first_id").alias("component_id"))
    classes = placed.join(smallest, "root").select("fp", "component_id")
    return marked.join(classes, "fp")


def drop_near_copies(docs: DataFrame, shingle: int = 3, most_bits: int = MOST_BITS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The document with the smallest id of each component, with all its columns.

    Rows without an id can't be told apart and stay. Of different texts with one
    id, only those that are near copies go.
    """
    found = _components(fingerprints(docs, shingle, id_col, text_col, text_hash=True).checkpoint(), most_bits)
    dropped = found.where("doc_id <> component_id").select(F.col("doc_id").alias("dropped_id"), F.col("text_hash").alias("dropped_text")).distinct()
    rows, _ = unnamed(docs)
    id_at, text_at = (f"c{docs.columns.index(c)}" for c in (id_col, text_col))
    same = (F.col(id_at) == F.col("dropped_id")) & (_text_hash(text_at) == F.col("dropped_text"))
    return rows.join(dropped, same, "left_anti").toDF(*docs.columns)
