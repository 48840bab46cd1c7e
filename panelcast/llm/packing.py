"""Packing tokenised documents into fixed windows by non-negative least squares.

A document longer than the window fills whole windows first. The rest of each
document is rounded up to a multiple of a small unit, which gives a histogram
with few bins. All combinations of up to three lengths that fill a window are
listed, and non-negative least squares finds how often to use each so that the
combinations use up the histogram. The counts are rounded down and filled with
documents; what rounding leaves over goes greedily into further windows and is
cut at their ends.

Every task packs its own documents in blocks of bounded size, so nothing is
shuffled and no task sees the whole corpus. Left-over documents move on to the
task's next block, so only the last window of a task is filled badly.
"""

from __future__ import annotations

import os
import zlib
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.llm.texts import map_arrow, pieces

#: Lengths are rounded up to a multiple of the window divided by this.
BINS = 128
#: Tokens that a task packs at once.
BLOCK_TOKENS = 6_000_000
#: Words whose tokens a Python worker remembers, and their characters: without spaces, a word can be a whole text.
REMEMBERED_WORDS = 800_000
REMEMBERED_CHARACTERS = 32_000_000

SCHEMA = (
    "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
)


@cache
def fillings(bins: int = BINS) -> np.ndarray:
    """One row for each set of up to three lengths that add up to `bins`; 0 stands for no document."""
    return np.array([(a, b, bins - a - b) for a in range(bins // 3 + 1) for b in range(a, (bins - a) // 2 + 1)])


def solve_nnls(matrix: np.ndarray, target: np.ndarray) -> np.ndarray:
    """The x >= 0 with the least squared error of matrix @ x, by the active-set method."""
    gram, right = matrix.T @ matrix, matrix.T @ target
    x, free = np.zeros(matrix.shape[1]), np.zeros(matrix.shape[1], bool)
    tolerance = 1e-9 * max(1.0, float(np.abs(right).max(initial=0)))
    for _ in range(3 * matrix.shape[0] + 10):
        slope = np.where(free, -np.inf, right - gram @ x)
        best = int(slope.argmax())
        if slope[best] <= tolerance:
            break
        free[best] = True
        while True:
            own = np.flatnonzero(free)
            trial = np.zeros_like(x)
            trial[own] = np.linalg.lstsq(gram[np.ix_(own, own)], right[own], rcond=None)[0]
            low = own[trial[own] <= 0]
            if not len(low):
                x = trial
                break
            step = np.min(x[low] / np.maximum(x[low] - trial[low], 1e-300))
            x = x + step * (trial - x)
            free[own[x[own] <= 1e-12]] = False
            x[~free] = 0
            if not free.any():
                break
    return x


def plan_windows(lengths: np.ndarray, window: int) -> tuple[list[tuple[int, ...]], list[int]]:
    """Which rests share a window, and which are left over; every length is below the window."""
    unit = max(1, window // BINS)
    bins = -(-window // unit)
    size = -(-lengths // unit)
    order = np.argsort(size, kind="stable")
    by_size = np.split(order, np.cumsum(np.bincount(size, minlength=bins + 1))[:-1])
    stock = [part.tolist() for part in by_size]
    histogram = np.array([len(part) for part in stock], float)[1:]
    if not histogram.any():
        return [], []
    options = fillings(bins)
    matrix = np.zeros((bins, len(options)))
    for part in options.T:
        used = part > 0
        np.add.at(matrix, (part[used] - 1, np.flatnonzero(used)), 1)
    counts = np.floor(solve_nnls(matrix, histogram) + 1e-6).astype(int)
    shared = []
    for option, count in zip(options[counts > 0], counts[counts > 0]):
        sizes = [s for s in option.tolist() if s]
        for _ in range(count):
            if any(len(stock[s]) < sizes.count(s) for s in sizes):
                break
            shared.append(tuple(stock[s].pop() for s in sizes))
    return shared, [i for part in stock[:0:-1] for i in part]


class WordTokens:
    """Token ids of texts, remembering the ids of words: no token of the vocabulary spans a space or line end."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer, self.known, self.held = Tokenizer.from_file(path), {}, 0

    def ids(self, texts: list[str], end: int) -> list[np.ndarray]:
        split = [text.replace("\n", " ").split(" ") for text in texts]
        known = self.known
        new = list({w for line in split for w in line if w not in known})
        if len(known) + len(new) > REMEMBERED_WORDS or self.held > REMEMBERED_CHARACTERS:
            known.clear()
            self.held = 0
            new = list({w for line in split for w in line})
        self.held += sum(map(len, new))
        for at in range(0, len(new), 20_000):
            part = new[at : at + 20_000]
            for word, coded in zip(part, self.tokenizer.encode_batch_fast(part, add_special_tokens=False)):
                known[word] = np.array(coded.ids, "<u4").tobytes()
        tail = int(end).to_bytes(4, "little")
        return [np.frombuffer(b"".join(map(known.__getitem__, line)) + tail, "<u4") for line in split]


@cache
def _word_tokens(path: str) -> WordTokens:
    return WordTokens(path)


def _columns(rows: list[tuple]) -> pa.RecordBatch:
    names = [c.split()[0] for c in SCHEMA.split(", ")]
    columns = list(zip(*rows)) if rows else [()] * len(names)
    return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=names)


class _Packer:
    """Packs one task's documents, block by block."""

    def __init__(self, window: int, first_sequence: int):
        self.window, self.sequence = window, first_sequence
        self.rests: list[tuple[int | None, int, np.ndarray, int]] = []
        self.tokens = 0
        self.rows: list[tuple] = []

    def put(self, doc_id: int | None, start: int, ids: np.ndarray, total: int, offset: int) -> None:
        self.rows.append((doc_id, start, len(ids), zlib.crc32(ids), total, self.sequence, offset))

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        whole = len(ids) // self.window * self.window
        for start in range(0, whole, self.window):
            self.put(doc_id, start, ids[start : start + self.window], len(ids), 0)
            self.sequence += 1
        if whole < len(ids):
            self.rests.append((doc_id, whole, ids[whole:], len(ids)))
            self.tokens += len(ids) - whole

    def pack(self, last: bool) -> None:
        shared, left = plan_windows(np.array([len(r[2]) for r in self.rests], np.int64), self.window)
        for members in shared:
            offset = 0
            for i in members:
                doc_id, start, ids, total = self.rests[i]
                self.put(doc_id, start, ids, total, offset)
                offset += len(ids)
            self.sequence += 1
        self.rests = [self.rests[i] for i in left]
        self.tokens = sum(len(r[2]) for r in self.rests)
        if last or self.tokens > BLOCK_TOKENS // 2:
            self.fill()

    def fill(self) -> None:
        """Put the left-over rests into windows one after another, cut where a window ends."""
        offset = 0
        for doc_id, start, ids, total in self.rests:
            while len(ids):
                part, ids = ids[: self.window - offset], ids[self.window - offset :]
                self.put(doc_id, start, part, total, offset)
                start, offset = start + len(part), offset + len(part)
                if offset == self.window:
                    self.sequence, offset = self.sequence + 1, 0
        self.sequence += offset > 0
        self.rests, self.tokens = [], 0


def pack_documents(
    docs: DataFrame, vocabulary: str, window: int = 2048, end_id: int = 1, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per piece of a document: where it starts there, and its sequence and place in it.

    Each document's ids are followed by `end_id`, so an empty or null text is
    one token long. Repeated rows are packed as documents of their own.
    `vocabulary` is the path of a tokenizer file that every executor can read.
    """

    def run(batches):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokens = _word_tokens(vocabulary)
        packer = _Packer(window, TaskContext.get().partitionId() << 33)
        for batch in batches:
            for piece in pieces(batch, 1):
                texts = [t or "" for t in piece.column(1).to_pylist()]
                for doc_id, ids in zip(piece.column(0).to_pylist(), tokens.ids(texts, end_id)):
                    packer.add(doc_id, ids)
                if packer.tokens > BLOCK_TOKENS:
                    packer.pack(last=False)
                if len(packer.rows) > 20_000:
                    yield _columns(packer.rows)
                    packer.rows = []
        packer.pack(last=True)
        yield _columns(packer.rows)

    return map_arrow(docs, [F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")], run, SCHEMA)
