"""A learned quality score: random-indexing word vectors and a small neural network.

Every word has a fixed random index vector with one 1 and one -1. A word's own
vector sums the index vectors of its neighbours over the whole corpus, less what
its frequency alone would give. Words that keep the same company get similar
vectors, without any label. A document is pooled to the mean of its words' vectors
and the mean product of neighbouring ones, which is large where words repeat.

A network with one hidden layer turns these means into a score. It learns from at
most TRAINING_ROWS labelled documents; a fifth of them is set aside to find the
temperature that makes its scores probabilities.

Words are runs of letters and digits or runs of other signs, with their case. They
are hashed to SLOTS vectors, so that every word has one however large the corpus
is, and rare words may share theirs. This also bounds what a task holds and sends.

A null or empty text has means of zero and is scored like any other. Repeated
rows are scored alike. Without labels every score is 0.5.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.llm.texts import map_arrow, utf8

SLOTS = 1 << 16
DIMENSIONS = 32
#: Numbers that a document is pooled to.
POOLED = 2 * DIMENSIONS
#: Neighbours on each side that count as a word's company.
WINDOW = 2
#: A word seen this often has half of its vector; rarer words have less.
HALF_TRUSTED = 20
#: Labelled documents that the network learns from, at most; drawn by a hash of their ids.
TRAINING_ROWS = 40_000
HIDDEN = 32
EPOCHS = 40
#: Bytes of text that are cut into words at a time. Longer texts are cut there, too.
CHUNK = 1 << 21
#: Slots whose sums travel as one row.
SLOT_RUN = 256

_FACTOR = 0x9E3779B97F4A7C15
#: Kinds of bytes: 0 for white space, 1 for letters and digits, 2 for other signs.
_KINDS = np.array([0 if chr(b).isspace() else 1 if b > 127 or chr(b).isalnum() else 2 for b in range(256)], np.uint8)
_KINDS[128:] = 1


class Words:
    """Cuts texts into words, many at a time: a word's hash is a difference of running sums over the bytes."""

    def __init__(self):
        size = CHUNK + 2
        self.powers = np.cumprod(np.full(size, _FACTOR, np.uint64))
        self.inverses = np.cumprod(np.full(size, pow(_FACTOR, -1, 1 << 64), np.uint64))

    def hashes(self, text: bytes) -> tuple[np.ndarray, np.ndarray]:
        """The hash and the first byte's place of every word."""
        signs = np.frombuffer(text, np.uint8)
        kinds = np.concatenate([[0], _KINDS[signs], [0]]).astype(np.uint8)
        edges = kinds[1:] != kinds[:-1]
        starts = np.flatnonzero(edges[:-1] & (kinds[1:-1] > 0))
        ends = np.flatnonzero(edges[1:] & (kinds[1:-1] > 0)) + 1
        sums = np.zeros(len(signs) + 1, np.uint64)
        np.cumsum((signs + np.uint64(1)) * self.powers[: len(signs)], out=sums[1:])
        hashes = (sums[ends] - sums[starts]) * self.inverses[starts]
        hashes ^= hashes >> np.uint64(29)
        return hashes * np.uint64(0xBF58476D1CE4E5B9), starts

    def chunks(self, texts: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Per chunk of the texts: the words' hashes, and which text each is from. Chunks end between texts where they can."""
        held, owners, size = [], [], 0
        for row, text in enumerate(texts):
            for at in range(0, len(text), CHUNK):
                part = text[at : at + CHUNK]
                if held and size + len(part) + 1 > CHUNK:
                    yield self._cut(held, owners)
                    held, owners, size = [], [], 0
                held.append(part)
                owners.append(row)
                size += len(part) + 1
        if held:
            yield self._cut(held, owners)

    def _cut(self, parts: list[bytes], owners: list[int]) -> tuple[np.ndarray, np.ndarray]:
        hashes, starts = self.hashes(b"\n".join(parts))
        firsts = np.cumsum([0] + [len(p) + 1 for p in parts[:-1]])
        return hashes, np.array(owners)[np.searchsorted(firsts, starts, side="right") - 1]


def _slots(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(48)).astype(np.int64) % SLOTS


def _add_company(sums: np.ndarray, hashes: np.ndarray, rows: np.ndarray) -> None:
    """Add the index vectors of neighbours to each word's sums, and 1 to its count in the last column."""
    slots, width = _slots(hashes), DIMENSIONS + 1
    plus = (hashes & np.uint64(0xFFFF)).astype(np.int64) % DIMENSIONS
    minus = (plus + 1 + ((hashes >> np.uint64(16)) & np.uint64(0xFFFF)).astype(np.int64) % (DIMENSIONS - 1)) % DIMENSIONS
    ups, downs = [slots * width + DIMENSIONS], []
    for step in range(1, WINDOW + 1):
        near = np.flatnonzero(rows[step:] == rows[:-step])
        for word, other in ((near, near + step), (near + step, near)):
            ups.append(slots[word] * width + plus[other])
            downs.append(slots[word] * width + minus[other])
    sums += np.bincount(np.concatenate(ups), minlength=sums.size) - np.bincount(np.concatenate(downs), minlength=sums.size)


def fit_word_vectors(texts: DataFrame) -> np.ndarray:
    """A vector for each slot, from all texts (one column)."""

    def count(batches):
        words, sums = Words(), np.zeros(SLOTS * (DIMENSIONS + 1), np.int64)
        for batch in batches:
            for hashes, rows in words.chunks(utf8(batch.column(0))):
                _add_company(sums, hashes, rows)
        runs = sums.reshape(SLOTS // SLOT_RUN, -1)
        used = np.flatnonzero(runs.any(axis=1))
        yield _runs(used.tolist(), runs[used])

    def add_up(batches):
        run, sums = None, None
        for batch in batches:
            for number, part in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if number != run:
                    if run is not None:
                        yield _runs([run], [sums])
                    run, sums = number, np.zeros(SLOT_RUN * (DIMENSIONS + 1), np.int64)
                sums += np.frombuffer(part, np.int64)
        if run is not None:
            yield _runs([run], [sums])

    schema = "run int, sums binary"
    counted = map_arrow(texts, [F.col(texts.columns[0]).cast("string")], count, schema)
    total = np.zeros((SLOTS // SLOT_RUN, SLOT_RUN * (DIMENSIONS + 1)), np.float64)
    for run, sums in counted.repartition("run").sortWithinPartitions("run").mapInArrow(add_up, schema).toLocalIterator():
        total[run] = np.frombuffer(sums, np.int64)
    company, counts = np.split(total.reshape(SLOTS, DIMENSIONS + 1), [DIMENSIONS], axis=1)
    usual = company.sum(axis=0) / max(1.0, counts.sum())
    return ((company - counts * usual) / (counts + HALF_TRUSTED)).astype(np.float32)


def _runs(numbers: list[int], sums) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(numbers, pa.int32()), pa.array([s.tobytes() for s in sums], pa.binary())], names=["run", "sums"])


def pool_texts(texts: list[bytes], vectors: np.ndarray, words: Words) -> np.ndarray:
    """The mean vector of each text's words, then the mean product of neighbours."""
    sums, counts = np.zeros((len(texts), POOLED)), np.zeros(len(texts))
    for hashes, rows in words.chunks(texts):
        if len(rows):
            firsts = np.flatnonzero(np.concatenate([[True], rows[1:] != rows[:-1]]))
            found = vectors[_slots(hashes)]
            sums[rows[firsts], :DIMENSIONS] += np.add.reduceat(found, firsts, axis=0)
            found[:-1] *= found[1:]
            found[np.append(firsts[1:], len(rows)) - 1] = 0
            sums[rows[firsts], DIMENSIONS:] += np.add.reduceat(found, firsts, axis=0)
            counts += np.bincount(rows, minlength=len(texts))
    return (sums / np.maximum(counts, 1)[:, None]).astype(np.float32)


class Network:
    """One hidden layer and one output, whose logit is divided by a temperature."""

    def __init__(self, means: np.ndarray, labels: np.ndarray, seed: int = 0):
        """Learn from rows of means; every fifth row serves the temperature alone."""
        random = np.random.default_rng(seed)
        self.centre, self.spread = (means.mean(axis=0), means.std(axis=0) + 1e-9) if len(means) else (0.0, 1.0)
        self.weights = [
            random.normal(0, POOLED**-0.5, (POOLED, HIDDEN)), np.zeros(HIDDEN), np.zeros(HIDDEN), np.zeros(1),
        ]
        self.temperature = 1.0
        aside = np.arange(len(means)) % 5 == 4
        self._learn(means[~aside], labels[~aside], random)
        if aside.any():
            logits, truth = self._logits(means[aside]), labels[aside]
            tried = np.geomspace(0.25, 8, 61)
            losses = [np.mean(np.logaddexp(0, logits / t) - truth * logits / t) for t in tried]
            self.temperature = float(tried[np.argmin(losses)])

    def _learn(self, means: np.ndarray, labels: np.ndarray, random: np.random.Generator) -> None:
        """Adam over batches of 256 rows."""
        inputs = (means - self.centre) / self.spread
        first, second, step = [np.zeros_like(w) for w in self.weights], [np.zeros_like(w) for w in self.weights], 0
        for _ in range(EPOCHS):
            order = random.permutation(len(inputs))
            for at in range(0, len(order), 256):
                rows, step = order[at : at + 256], step + 1
                hidden = np.tanh(inputs[rows] @ self.weights[0] + self.weights[1])
                error = (_sigmoid(hidden @ self.weights[2] + self.weights[3]) - labels[rows]) / len(rows)
                back = np.outer(error, self.weights[2]) * (1 - hidden**2)
                slopes = [inputs[rows].T @ back + 1e-4 * self.weights[0], back.sum(axis=0), hidden.T @ error, error.sum(keepdims=True)]
                for i, slope in enumerate(slopes):
                    first[i] += 0.1 * (slope - first[i])
                    second[i] += 0.001 * (slope**2 - second[i])
                    self.weights[i] -= 0.003 * (first[i] / (1 - 0.9**step)) / (np.sqrt(second[i] / (1 - 0.999**step)) + 1e-8)

    def _logits(self, means: np.ndarray) -> np.ndarray:
        hidden = np.tanh((means - self.centre) / self.spread @ self.weights[0] + self.weights[1])
        return hidden @ self.weights[2] + self.weights[3]

    def probabilities(self, means: np.ndarray) -> np.ndarray:
        return _sigmoid(self._logits(means) / self.temperature)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(x / 2))


def _training_rows(pooled: DataFrame, labels: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    known = pooled.join(labels, pooled["doc_id"] == labels["label_id"])
    share = TRAINING_ROWS / max(1, labels.count())
    drawn = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < F.lit(share * (1 << 20))).select("mean", "label").limit(TRAINING_ROWS)
    rows = sorted((bytes(mean), label) for mean, label in drawn.collect())
    order = np.random.default_rng(0).permutation(len(rows))
    means = np.frombuffer(b"".join(rows[i][0] for i in order), np.float32).reshape(-1, POOLED)
    return means.astype(np.float64), np.array([rows[i][1] for i in order], np.float64)


def score_quality(docs: DataFrame, labels: DataFrame, held_out: Column) -> DataFrame:
    """The probability that a document (doc_id, text) is good, as labels (doc_id, quality 0 or 1) mark it.

    Labels of documents that are held out, missing or null teach nothing. Per row of
    docs: doc_id, held_out, score.
    """
    context = docs.sparkSession.sparkContext
    vectors = context.broadcast(fit_word_vectors(docs.select("text")))

    def pool(batches):
        words = Words()
        for batch in batches:
            means = pool_texts(utf8(batch.column(0)), vectors.value, words)
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], pa.array([m.tobytes() for m in means], pa.binary())], names=["doc_id", "held_out", "mean"])

    columns = [F.col("text").cast("string"), F.col("doc_id").cast("long").alias("doc_id"), held_out.alias("held_out")]
    pooled = map_arrow(docs, columns, pool, "doc_id long, held_out boolean, mean binary").checkpoint()
    known = labels.where("quality is not null and doc_id is not null").select(F.col("doc_id").cast("long").alias("label_id"), F.col("quality").cast("double").alias("label"))
    network = context.broadcast(Network(*_training_rows(pooled.where(~F.col("held_out")), known)))

    def score(batches):
        for batch in batches:
            means = np.frombuffer(b"".join(batch.column(2).to_pylist()), np.float32).reshape(-1, POOLED)
            scores = pa.array(network.value.probabilities(means.astype(np.float64)), pa.float64())
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], scores], names=["doc_id", "held_out", "score"])

    return pooled.mapInArrow(score, "doc_id long, held_out boolean, score double")
