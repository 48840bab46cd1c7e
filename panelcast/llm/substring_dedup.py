"""Removing passages that an earlier document, or an earlier place, already has.

A byte goes if it lies in a string of `length` bytes that also starts earlier.
Finding such strings over a whole corpus takes four steps.

1. Every string is represented by the smallest hash among its 16-byte parts.
   Neighbouring strings mostly share it, so a text becomes a sequence of runs of
   starts, each with one key. Equal strings always have equal keys.
2. Runs whose key is found once are dropped; most of a corpus ends here.
3. The others are cut out of their texts and meet by key. Equal cut-outs are
   combined: all but the earliest are repeats from end to end. A task does this
   before the shuffle too, so a passage in a third of all documents is sent a
   few times by each task.
4. Different cut-outs with one key, which may share a part, are compared through
   their Burrows-Wheeler transforms. Shards of them are sorted on their own.
   The transforms are merged by refining the interleaving of the shards: reading
   it in order and dealing the rows out by the symbols before them sorts it by
   a few more symbols. Rows that are never parted have a common prefix, and the
   intervals of rows with `length` symbols in common are the repeated strings.

A short phrase that many texts share can give one key to as many different
cut-outs. Such crowded keys are found in a sample of the texts. Their cut-outs are
divided by the smallest hash among longer parts, and again by still longer ones,
until few meet. Equal strings are divided equally, so they still meet.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.llm.texts import pieces, utf8

#: Bytes of the parts that are hashed.
PART = 16
#: A crowded key is found in one of so many texts, where it has more than so many different cut-outs.
SAMPLED = 64
CROWD = 64
#: Bytes of cut-outs that a task holds, of those that are merged at once, and of one shard.
HELD_BYTES = 3_000_000
MERGE_BYTES = 60_000
SHARD_BYTES = 8_000
#: Symbols by which a merge step sorts.
STEP = 20
#: Stands for a null id.
NO_ID = -(1 << 63)
#: Cut-outs that a task remembers having sent.
REMEMBERED = 300_000


def part_hashes(text: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the 16 bytes from each position on."""
    n = len(text) - PART + 1
    word = np.empty(n + 8, np.uint64)
    for shift in range(8):
        count = (len(text) - shift) // 8
        word[shift::8] = text[shift : shift + 8 * count].view("<u8")[: len(word[shift::8])]
    mixed = word[:n] * np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(32)
    mixed += word[8 : n + 8]
    mixed *= np.uint64(0xD6E8FEB86659FD93)
    mixed ^= mixed >> np.uint64(32)
    mixed *= np.uint64(0xD6E8FEB86659FD93)
    mixed ^= mixed >> np.uint64(32)
    return mixed


def smallest_in_windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """The smallest of the `width` hashes from each position on."""
    smallest, reach = hashes, 1
    while 2 * reach <= width:
        smallest = np.minimum(smallest[:-reach], smallest[reach:])
        reach *= 2
    if reach < width:
        smallest = np.minimum(smallest[: len(hashes) - width + 1], smallest[width - reach :])
    return smallest


def part_sizes(length: int) -> list[int]:
    """Bytes of the parts by which cut-outs are divided in turn; the last part is the whole string."""
    sizes = [PART]
    while length - sizes[-1] > 10:
        sizes.append((sizes[-1] + length + 1) // 2)
    return [*sizes[1:], length]


def divide(string: bytes, key: int, length: int, crowded: set[int], sizes: list[int]) -> Iterator[tuple[int, int, int, bool]]:
    """Runs of starts in a cut-out whose keys are not crowded: first start, starts, key, and whether the start before has the same string."""
    if key not in crowded or not sizes:
        yield 0, len(string) - length + 1, key, False
        return
    size, *longer = sizes
    hashes, reach = part_hashes(np.frombuffer(string, np.uint8)), PART
    while reach < size:
        step = min(reach, size - reach)
        hashes = (hashes[:-step] ^ hashes[:-step] >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9) + hashes[step:]
        reach += step
    hashes ^= hashes >> np.uint64(32)
    hashes *= np.uint64(0x94D049BB133111EB)
    hashes ^= hashes >> np.uint64(29)
    smallest = smallest_in_windows(hashes, length - size + 1)
    edges = [0, *(np.flatnonzero(smallest[1:] != smallest[:-1]) + 1).tolist(), len(smallest)]
    for first, end, own in zip(edges, edges[1:], smallest[edges[:-1]].view(np.int64).tolist()):
        if size < length:
            for start, *rest in divide(string[first : end + length - 1], own, length, crowded, longer):
                yield first + start, *rest
        else:
            yield first, 1, own, False
            if end - first > 1:
                yield first + 1, end - first - 1, own, True


def runs_of_starts(text: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of neighbouring strings with one key: first start, starts, key, and whether a run may repeat itself."""
    if len(text) < length:
        return (np.empty(0, np.int64),) * 2 + (np.empty(0, np.uint64), np.empty(0, bool))
    hashes = part_hashes(text)
    width = length - PART + 1
    smallest = smallest_in_windows(hashes, width)
    change = np.flatnonzero(smallest[1:] != smallest[:-1]) + 1
    first = np.concatenate([[0], change])
    starts = np.diff(np.append(first, len(smallest)))
    again = starts > width
    # A string that recurs less than `width` further on repeats `width` hashes in a row, one of which is tested here.
    blocks = (len(hashes) - 1) // width
    tested = np.arange(blocks + 1) * width
    same = np.append(
        (hashes[1 : 1 + blocks * width].reshape(blocks, width) == hashes[tested[:-1], None]).any(axis=1),
        (hashes[tested[-1] + 1 :] == hashes[tested[-1]]).any(),
    )
    for at in tested[same]:
        again[max(0, np.searchsorted(first, at - width, side="right") - 1) : np.searchsorted(first, at, side="right")] = True
    return first, starts, smallest[first], again


def merge_transforms(strings: list[bytes], length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All starts with at least `length` bytes after them that share these with another: (string, offset, interval)."""
    sizes = np.fromiter(map(len, strings), np.int64, len(strings)) + 1
    ends = np.cumsum(sizes)
    text = np.zeros(ends[-1], np.uint16)  # 0 ends a string
    inside = np.ones(len(text), bool)
    inside[ends - 1] = False
    text[inside] = np.frombuffer(b"".join(strings), np.uint8).astype(np.uint16) + 1
    # Each shard's rows in the order of their suffixes.
    shards = np.flatnonzero(np.diff(ends // SHARD_BYTES, prepend=-1, append=-1))
    order, start = [], 0
    padded = np.concatenate([text, np.zeros(length, np.uint16)]).astype(">u2")
    for stop in np.unique(np.append(ends[shards[shards < len(ends)]], ends[-1])):
        windows = np.lib.stride_tricks.sliding_window_view(padded[start : stop + length], length)[: stop - start]
        order.append(start + np.argsort(np.ascontiguousarray(windows).view(f"V{2 * length}").ravel(), kind="stable"))
        start = stop
    suffixes = np.concatenate(order)
    row = np.empty(len(text), np.int32)
    row[suffixes] = np.arange(len(text), dtype=np.int32)
    # For each row, the symbols before its suffix, and the row of the suffix that begins with them.
    back = np.arange(-1, len(text) - 1)
    back[np.concatenate([[0], ends[:-1]])] = ends - 1
    codes, moved = text, back
    for more in f"{STEP:b}"[1:]:
        codes = np.unique(codes[moved].astype(np.int64) << 32 | codes, return_inverse=True)[1]
        moved = moved[moved]
        if more == "1":
            codes = np.unique(text[moved].astype(np.int64) << 32 | codes, return_inverse=True)[1]
            moved = back[moved]
    # codes[p] now stands for the STEP symbols that end at p, moved[p] for the place STEP before p.
    before = codes.astype(np.uint16 if codes.max() < 1 << 16 else np.uint32)[back[suffixes]]
    moved = row[moved[suffixes]]
    merged = np.arange(len(text), dtype=np.int32)
    interval = np.zeros(len(text), np.int32)
    for _ in range(length // STEP):
        symbols = before[merged]
        dealt = np.argsort(symbols, kind="stable")
        symbols, interval = symbols[dealt], interval[dealt]
        parted = (symbols[1:] != symbols[:-1]) | (interval[1:] != interval[:-1])
        interval = np.concatenate([[0], np.cumsum(parted, dtype=np.int32)])
        merged = moved[merged[dealt]]
    place = suffixes[merged]
    owner = np.searchsorted(ends, place, side="right")
    offset = place - (ends - sizes)[owner]
    whole = offset + length < sizes[owner]
    owner, offset, interval = owner[whole], offset[whole], interval[whole]
    shared = np.bincount(interval, minlength=1)[interval] > 1 if len(interval) else np.empty(0, bool)
    return owner[shared], offset[shared], interval[shared]


def compare(rows: list[tuple[int, bytes, int, int, int]], length: int) -> Iterator[tuple[int, int, int]]:
    """Repeated starts (text, first start, starts) among cut-outs (key, string, document, text, first start) with whole keys."""
    by_key: dict[int, dict[bytes, tuple[int, int, int]]] = {}
    for key, string, *place in rows:
        own, place = by_key.setdefault(key, {}), tuple(place)
        earliest = own.setdefault(string, place)
        if place != earliest:
            later = max(place, earliest)
            own[string] = min(place, earliest)
            yield later[1], later[2], len(string) - length + 1
    strings, places, size = [], [], 0
    for own in by_key.values():
        for string, place in own.items():
            last = len(string) - length
            if len(own) > 1 or last > length - PART or string.find(string[last : last + PART]) < last:
                strings.append(string)
                places.append(place)
                size += len(string) + 1
        if size > MERGE_BYTES:
            yield from _later_starts(strings, places, length)
            strings, places, size = [], [], 0
    if strings:
        yield from _later_starts(strings, places, length)


def _later_starts(strings: list[bytes], places: list[tuple[int, int, int]], length: int) -> Iterator[tuple[int, int, int]]:
    """Of the starts in each repeated interval, all but the earliest."""
    owner, offset, interval = merge_transforms(strings, length)
    if not len(owner):
        return
    document, text, first = (np.array(x, np.int64)[owner] for x in zip(*places))
    start = first + offset
    order = np.lexsort((start, text, document, interval))
    text, start, interval = text[order], start[order], interval[order]
    repeats = np.flatnonzero(interval[1:] == interval[:-1]) + 1
    order = np.lexsort((start[repeats], text[repeats]))
    text, start = text[repeats][order], start[repeats][order]
    new = np.flatnonzero((np.diff(text, prepend=text[:1]) != 0) | (np.diff(start, prepend=start[:1] - 1) > 1))
    cuts = np.append(new if len(new) and new[0] == 0 else np.insert(new, 0, 0), len(text))
    for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist()):
        if b > a:
            yield int(text[a]), int(start[a]), int(start[b - 1] - start[a]) + 1


def _find_runs(texts: DataFrame, length: int) -> DataFrame:
    """Runs whose key is found more than once, by their number in the text: text_id, run."""
    names = ["key", "text_id", "mark"]

    def run(batches):
        held: list[tuple[np.ndarray, ...]] = []

        def combined():
            """Of runs with one key only the first must meet those of other tasks; the rest are marked and dealt out evenly."""
            text_id, number, key, again = (np.concatenate(x) for x in zip(*held))
            _, first, which, count = np.unique(key, return_index=True, return_inverse=True, return_counts=True)
            later = first[which] != np.arange(len(key))
            mark = number << 2 | later.astype(np.int64) << 1 | (again | (count[which] > 1))
            columns = key.view(np.int64), text_id, mark
            for at in range(0, len(key), 100_000):
                yield pa.RecordBatch.from_arrays([pa.array(c[at : at + 100_000]) for c in columns], names=names)

        for batch in batches:
            for piece in pieces(batch, 1):
                for text_id, text in zip(piece.column(0).to_pylist(), utf8(piece.column(1))):
                    first, _, key, again = runs_of_starts(np.frombuffer(text, np.uint8), length)
                    held.append((np.full(len(first), text_id, np.int64), np.arange(len(first)), key, again))
                if sum(len(x[0]) for x in held) > 300_000:
                    yield from combined()
                    held.clear()
        if held:
            yield from combined()

    def repeated(batches):
        """Of sorted rows, those marked as repeated and those with a neighbour of the same key."""
        held, before = None, None
        for batch in batches:
            columns = [c.to_numpy() for c in batch.columns]
            if held:
                columns = [np.concatenate(pair) for pair in zip(held, columns)]
            key = columns[0]
            same = key[1:] == key[:-1]
            kept = (columns[2] & 1 == 1) | np.append(same, False) | np.insert(same, 0, key[0] == before if before is not None else False)
            if len(key) > 1:
                before = key[-2]
            held = [c[-1:] for c in columns]
            yield rows(columns, kept[:-1])
        if held:
            yield rows(held, (held[2] & 1 == 1) | (held[0] == before if before is not None else False))

    def rows(columns, kept):
        _, text_id, mark = (c[: len(kept)][kept] for c in columns)
        return pa.RecordBatch.from_arrays([pa.array(text_id), pa.array(mark >> 2)], names=["text_id", "run"])

    found = texts.select("text_id", "text").mapInArrow(run, "key long, text_id long, mark long")
    place = F.when(F.col("mark").bitwiseAND(2) == 2, F.xxhash64("text_id", "mark")).otherwise(F.col("key"))
    return found.repartition(place).sortWithinPartitions("key").mapInArrow(repeated, "text_id long, run long")


def crowded_keys(texts: DataFrame, length: int) -> set[int]:
    """Keys with many different cut-outs, also among those that divide other crowded keys.

    They only decide which cut-outs meet in a task, so a sample of the texts is enough.
    """
    sample = texts.where(F.pmod(F.xxhash64("text_id"), F.lit(SAMPLED)) == 0).select("text").checkpoint()
    crowded: set[int] = set()
    sizes = part_sizes(length)
    for depth in range(len(sizes)):

        def keys(batches, known=frozenset(crowded), sizes=sizes[:depth]):
            for batch in batches:
                for piece in pieces(batch, 0):
                    found = []
                    for text in utf8(piece.column(0)):
                        first, starts, key, _ = runs_of_starts(np.frombuffer(text, np.uint8), length)
                        for a, n, k in zip(first.tolist(), starts.tolist(), key.view(np.int64).tolist()):
                            if not known:
                                found.append((k, hash_of(text[a : a + n + length - 1])))
                            elif k in known:
                                string = text[a : a + n + length - 1]
                                parts = divide(string, k, length, known, sizes)
                                found.extend((own, hash_of(string[b : b + m + length - 1])) for b, m, own, _ in parts)
                    columns = list(zip(*found)) or [(), ()]
                    yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["key", "string"])

        different = sample.mapInArrow(keys, "key long, string long").distinct().groupBy("key").count()
        new = {r["key"] for r in different.where(F.col("count") > CROWD).select("key").collect()} - crowded
        if not new:
            break
        crowded |= new
    return crowded


def hash_of(string: bytes) -> int:
    return xxhash.xxh3_64_intdigest(string) - (1 << 63)


def _cut_out(texts: DataFrame, runs: DataFrame, length: int) -> DataFrame:
    """The bytes of each run; those that the task has sent before are only marked as repeats, with a null string."""
    crowded, sizes = texts.sparkSession.sparkContext.broadcast(crowded_keys(texts, length)), part_sizes(length)
    names = ["bucket", "string", "doc_id", "text_id", "first", "starts"]

    def divided(text, runs):
        for first, starts, key in runs:
            if key in crowded.value:
                for start, *rest in divide(text[first : first + starts + length - 1], key, length, crowded.value, sizes):
                    yield first + start, *rest
            else:
                yield first, starts, key, False

    def cut(batches):
        sent: dict[bytes, tuple[int, int, int]] = {}
        for batch in batches:
            for piece in pieces(batch, 2):
                out = []
                for text_id, doc_id, text, runs in zip(
                    piece.column(0).to_pylist(), piece.column(1).to_pylist(), utf8(piece.column(2)), piece.column(3)
                ):
                    chosen = np.sort(runs.values.to_numpy())
                    all_first, all_starts, all_keys, _ = runs_of_starts(np.frombuffer(text, np.uint8), length)
                    columns = all_first[chosen].tolist(), all_starts[chosen].tolist(), all_keys[chosen].view(np.int64).tolist()
                    for first, starts, bucket, again in divided(text, zip(*columns)):
                        string, own = text[first : first + starts + length - 1], (doc_id, text_id, first)
                        if again or sent.setdefault(string, own) < own:
                            if out and out[-1][1] is None and out[-1][3] == text_id and out[-1][4] + out[-1][5] == first:
                                first, starts = out[-1][4], out.pop()[5] + starts
                            out.append((text_id ^ first, None, doc_id, text_id, first, starts))
                        else:
                            sent[string] = own
                            out.append((bucket, string, doc_id, text_id, first, starts))
                if len(sent) > REMEMBERED:
                    sent.clear()
                columns = list(zip(*out)) or [()] * len(names)
                types = [pa.binary() if name == "string" else pa.int64() for name in names]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=names)

    lists = runs.groupBy("text_id").agg(F.collect_list("run").alias("runs"))
    joined = texts.join(lists.hint("shuffle_hash"), "text_id").select("text_id", "doc_id", "text", "runs")
    return joined.mapInArrow(cut, "bucket long, string binary, doc_id long, text_id long, first long, starts long")


def _repeated_starts(cut_outs: DataFrame, length: int) -> DataFrame:
    """Ranges of starts whose string has an earlier copy: text_id, first, starts."""

    def batch_of(found):
        columns = list(zip(*found)) or [()] * 3
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["text_id", "first", "starts"])

    def merge(batches):
        held, size, last = [], 0, None
        for batch in batches:
            found = []
            for bucket, string, doc_id, text_id, first, starts in zip(*(c.to_pylist() for c in batch.columns)):
                if string is None:
                    found.append((text_id, first, starts))
                    continue
                if size > HELD_BYTES and bucket != last:
                    found.extend(compare(held, length))
                    held, size = [], 0
                held.append((bucket, string, doc_id, text_id, first))
                size, last = size + len(string), bucket
            yield batch_of(found)
        yield batch_of(list(compare(held, length)))

    return cut_outs.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(merge, "text_id long, first long, starts long")


def cut_repeats(docs: DataFrame, length: int = 100, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: its bytes, the spans that are removed, and the bytes that stay.

    "Earlier" means a smaller id, or a smaller start in one document; a null id
    comes first, and rows with one id are ordered by a hash of their texts. Rows
    that share both id and text count as one document and get the same result. A
    null text counts as empty. `length` is a multiple of STEP, and at least twice PART.
    """
    if length % STEP or length < 2 * PART:
        raise ValueError(f"length must be a multiple of {STEP} and at least {2 * PART}")
    doc_id, text = F.col(id_col).cast("long"), F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    texts = docs.select(doc_id.alias("id"), text.alias("text")).select(
        F.xxhash64("id", "text").alias("text_id"), F.coalesce("id", F.lit(NO_ID)).alias("doc_id"), "text"
    )
    found = _repeated_starts(_cut_out(texts, _find_runs(texts, length), length), length)
    lists = found.groupBy("text_id").agg(F.collect_list(F.struct("first", "starts")).alias("ranges"))
    joined = texts.join(lists.hint("shuffle_hash"), "text_id", "left").select("text_id", "doc_id", "text", "ranges")

    def remove(batches):
        for batch in batches:
            for piece in pieces(batch, 2):
                spans, kept, sizes = [], [], []
                for text, ranges in zip(utf8(piece.column(2)), piece.column(3).to_pylist()):
                    own: list[list[int]] = []
                    for first, starts in sorted((r["first"], r["starts"]) for r in ranges or ()):
                        end = first + starts - 1 + length
                        if own and first <= own[-1][1]:
                            own[-1][1] = max(own[-1][1], end)
                        else:
                            own.append([first, end])
                    edges = [0, *(x for span in own for x in span), len(text)]
                    kept.append(b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2])))
                    spans.append([{"start": a, "end": b} for a, b in own])
                    sizes.append(len(text))
                ids = [None if i == NO_ID else i for i in piece.column(1).to_pylist()]
                span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids, pa.int64()), pa.array(sizes, pa.int64()), pa.array(spans, span), pa.array(kept, pa.binary())],
                    names=["doc_id", "n_bytes", "spans", "kept"],
                )

    return joined.mapInArrow(remove, "doc_id long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary")
