"""Scoring texts with a log-bilinear neural language model.

The model predicts the next word from the two words before it: the score of a
word is the product of its vector with the sum of two context vectors, plus its
own bias. So that normalising stays affordable with a vocabulary that grows with
the corpus, this happens in two steps. The first predicts a symbol: the end of a
text, one of the most frequent words, or a class of other words by their last
letters. The second predicts the word within its class from the symbol before it;
every class has a model of its own, with a vector for each of its words. Words
beyond the shared table, also those never seen, have their smoothed share of the
class, so every word has a probability, and all add up to one.

* Words are counted by Spark over all training texts.
* Every task trains on its own texts with noise-contrastive estimation; Spark
  averages the parameters, and the next round starts from the average. All
  training texts take part, and only parameters travel.
* The models within the classes learn from counts of neighbours, which Spark adds
  up over all training texts. With the counts known, noise-contrastive estimation
  can use the expected number of noise words in place of drawn ones.
* The scores of all symbol pairs, and the normaliser of every context, come
  from batched matrix products made once. Scoring looks them up.
* Counts of frequent words go to every task. The words beyond them are looked
  up by a join, so the table of all words is never in one place.

Words are identified by a 64-bit hash.
"""

from __future__ import annotations

from functools import cache, cached_property

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.llm.texts import map_arrow, pieces, utf8

#: Symbol 0 ends a text; then frequent words, then classes of other words.
SYMBOLS = 1024
CLASSES = 128
OWN_WORDS = SYMBOLS - CLASSES - 1
#: Words whose counts and vectors every task holds: 84 bytes each.
SHARED_WORDS = 250_000
VECTOR = 16
#: Noise words that a batch of words is told apart from.
NOISE = 64
BATCH = 1024
ROUNDS = 2
RATE = 0.1
#: Different words that a task counts, or a worker remembers, before it starts afresh, and their bytes: without spaces, a word can be a whole text.
HELD_WORDS = 600_000
HELD_BYTES = 32_000_000
#: The models within the classes: steps, their size, and how strongly vectors are held near zero.
CLASS_STEPS = 20
CLASS_RATE = 0.2
CLASS_PRIOR = 3.0
#: A word seen less often shares its vector with the other rare words of its class.
OWN_VECTOR = 5
#: Pairs of a symbol and a word that a class model looks at together.
CLASS_CELLS = 1_000_000
LN10 = float(np.log(10))


def word_hash(word: bytes) -> int:
    return xxhash.xxh3_64_intdigest(word) - (1 << 63)


@cache
def _ending_class(ending: bytes) -> int:
    return 1 + OWN_WORDS + xxhash.xxh32_intdigest(ending) % CLASSES


def word_class(word: bytes) -> int:
    """The class of a word outside the frequent ones: a hash of its last two bytes."""
    return _ending_class(word[-2:])


def count_words(texts: DataFrame) -> DataFrame:
    """Per word of the lower-cased texts: hash, class and count. texts has one text column."""

    def run(batches):
        counts: dict[bytes, int] = {}

        def flush():
            words = list(counts)
            hashes = pa.array([word_hash(w) for w in words], pa.int64())
            classes = pa.array([word_class(w) for w in words], pa.int32())
            return pa.RecordBatch.from_arrays([hashes, classes, pa.array(counts.values(), pa.int64())], names=["word", "class", "n"])

        for batch in batches:
            for piece in pieces(batch, 0):
                for text in utf8(piece.column(0)):
                    for word in text.lower().split():
                        counts[word] = counts.get(word, 0) + 1
                if len(counts) > HELD_WORDS:
                    yield flush()
                    counts.clear()
        yield flush()

    counted = map_arrow(texts, [F.col(texts.columns[0])], run, "word long, class int, n long")
    return counted.groupBy("word").agg(F.min("class").alias("class"), F.sum("n").alias("n"))


class WordTable:
    """Counts of the frequent words, the totals of the classes, and sizes of the training text."""

    def __init__(self, words: np.ndarray, counts: np.ndarray, class_totals: np.ndarray, texts: int, tokens: int, types: int):
        """words: hashes in order of falling counts. class_totals: by symbol, the smoothed counts of its words."""
        order = np.argsort(words)
        self.words, self.counts, self.places = words[order], counts[order], order.astype(np.int32)
        self.class_totals, self.texts, self.tokens, self.types = class_totals, texts, tokens, types
        self.known: dict[bytes, int] = {}
        self.held_bytes = 0

    def __getstate__(self) -> dict:
        return self.__dict__ | {"known": {}, "held_bytes": 0}

    def _codes(self, words: list[bytes]) -> list[int]:
        """Per word, its symbol and, from bit 10 on, its place in the table plus 1, or 0."""
        hashes = np.array([word_hash(w) for w in words], np.int64)
        if not len(self.words):
            return [word_class(w) for w in words]
        at = np.minimum(np.searchsorted(self.words, hashes), len(self.words) - 1)
        hit = self.words[at] == hashes
        own = hit & (self.places[at] < OWN_WORDS)
        classes = np.fromiter(map(word_class, words), np.int64, len(words))
        return (np.where(own, 1 + self.places[at], classes) | np.where(hit, at + 1, 0) << 10).tolist()

    def encode(self, texts: list[bytes]) -> tuple[list[list[bytes]], list[np.ndarray]]:
        """The words of each lower-cased text and their codes."""
        lines = [t.lower().split() for t in texts]
        known = self.known
        if len(known) > HELD_WORDS or self.held_bytes > HELD_BYTES:
            known.clear()
            self.held_bytes = 0
        new = list({w for line in lines for w in line if w not in known})
        self.held_bytes += sum(map(len, new))
        if new:
            known.update(zip(new, self._codes(new)))
        return lines, [np.fromiter(map(known.__getitem__, line), np.int64, len(line)) for line in lines]


def code_stream(codes: np.ndarray) -> bytes:
    """The codes of a text with an end before and after it; the first word sees two ends."""
    return np.concatenate([[0, 0], codes, [0]]).astype("<u4").tobytes()


def read_codes(stream: bytes) -> np.ndarray:
    return np.frombuffer(stream, "<u4").astype(np.int64)


def classed_words(codes: np.ndarray) -> np.ndarray:
    """Where the words stand that have a vector within a class."""
    return np.flatnonzero((codes & 1023 > OWN_WORDS) & (codes >> 10 > 0))


def _groups(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """An order that puts equal symbols together, the symbols in it, and where each begins."""
    order = np.argsort(symbols.astype(np.uint16), kind="stable")
    ordered = symbols[order]
    starts = np.flatnonzero(np.diff(ordered, prepend=-1))
    return order, ordered[starts], starts


class BilinearModel:
    """Vectors of target symbols and of symbols one and two places back, and a bias."""

    def __init__(self, frequency: np.ndarray, seed: int = 0):
        random = np.random.default_rng(seed)
        self.noise = frequency / frequency.sum()
        shape = (SYMBOLS, VECTOR)
        self.target, self.one_back, self.two_back = (random.normal(0, 0.1, shape).astype(np.float32) for _ in range(3))
        self.bias = np.log(self.noise).astype(np.float32)

    def parameters(self) -> np.ndarray:
        return np.concatenate([self.target.ravel(), self.one_back.ravel(), self.two_back.ravel(), self.bias])

    def with_parameters(self, values: np.ndarray) -> BilinearModel:
        model = object.__new__(BilinearModel)
        model.noise = self.noise
        *vectors, model.bias = np.split(values.astype(np.float32), np.arange(1, 4) * SYMBOLS * VECTOR)
        model.target, model.one_back, model.two_back = (v.reshape(SYMBOLS, VECTOR).copy() for v in vectors)
        model.bias = model.bias.copy()
        return model

    def start(self, seed: int) -> None:
        self.random = np.random.default_rng(seed)
        self.squares = [np.full(SYMBOLS, 1e-2, np.float32) for _ in range(4)]
        self.log_noise = np.log(self.noise).astype(np.float32)
        self.sums = np.cumsum(self.noise)

    def learn(self, two: np.ndarray, one: np.ndarray, word: np.ndarray) -> None:
        """One step of noise-contrastive estimation; all words of the batch share its noise words."""
        noise = np.minimum(np.searchsorted(self.sums, self.random.random(NOISE)), SYMBOLS - 1)
        context = self.one_back.take(one, 0) + self.two_back.take(two, 0)
        targets, noise_targets = self.target.take(word, 0), self.target[noise]
        offset = self.bias - self.log_noise - np.float32(np.log(NOISE))
        true = np.einsum("ij,ij->i", context, targets) + offset[word]
        false = context @ noise_targets.T + offset[noise]
        push = 1 / (1 + np.exp(np.minimum(true, 30)))
        pull = np.maximum(false, -30, out=false)
        np.negative(pull, out=pull)
        np.exp(pull, out=pull)
        pull += 1
        np.divide(np.float32(-1), pull, out=pull)
        back = push[:, None] * targets + pull @ noise_targets
        rows = np.concatenate([word, noise])
        order, used, starts = _groups(rows)
        steps = np.concatenate([push[:, None] * context, pull.T @ context])
        self._move(0, self.target, used, np.add.reduceat(steps.take(order, 0), starts), len(rows))
        steps = np.concatenate([push, pull.sum(axis=0)])[:, None]
        self._move(3, self.bias[:, None], used, np.add.reduceat(steps.take(order, 0), starts), len(rows))
        for k, vectors, symbols in ((1, self.one_back, one), (2, self.two_back, two)):
            order, used, starts = _groups(symbols)
            self._move(k, vectors, used, np.add.reduceat(back.take(order, 0), starts), len(symbols))

    def _move(self, k: int, values: np.ndarray, used: np.ndarray, sums: np.ndarray, n: int) -> None:
        """Adagrad with one rate for each symbol."""
        change = sums / np.float32(n**0.5)
        self.squares[k][used] += np.einsum("ij,ij->i", change, change) / np.float32(change.shape[1])
        values[used] += np.float32(RATE) * change / np.sqrt(self.squares[k][used])[:, None]

    @cached_property
    def tables(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Scores of (symbol before, symbol), of (symbol two before, symbol), and the normaliser of (two before, one before)."""
        near = self.one_back @ self.target.T + self.bias
        far = self.two_back @ self.target.T
        near_weights, far_weights = np.exp(near - near.max()), np.exp(far - far.max())
        normaliser = np.log(far_weights @ near_weights.T) + near.max() + far.max()
        return near, far, normaliser.astype(np.float32)

    def log_probabilities(self, symbols: np.ndarray) -> np.ndarray:
        """Natural log probability of each symbol from the third on."""
        near, far, normaliser = self.tables
        two, one, word = symbols[:-2], symbols[1:-1], symbols[2:]
        return near[one, word] + far[two, word] - normaliser[two, one]


def count_neighbours(streams: DataFrame) -> DataFrame:
    """How often each word of a class (its code) follows each symbol, over all code streams (one column)."""

    def run(batches):
        for batch in batches:
            for piece in pieces(batch, 0):
                codes = read_codes(b"".join(piece.column(0).to_pylist()))
                at = classed_words(codes)
                pairs, n = np.unique(codes[at] << 10 | codes[at - 1] & 1023, return_counts=True)
                columns = [pa.array(pairs >> 10), pa.array((pairs & 1023).astype(np.int32)), pa.array(n.astype(np.int64))]
                yield pa.RecordBatch.from_arrays(columns, names=["code", "before", "n"])

    return streams.mapInArrow(run, "code long, before int, n long").groupBy("code", "before").agg(F.sum("n").alias("n"))


def fit_class(word: np.ndarray, before: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The model within one class, from counts n of (word, symbol before); words are numbered from 0.

    Returns word vectors, context vectors of all symbols and their normalisers. A
    word's smoothed share of the class, times exp(product of vectors - normaliser),
    is its probability after the symbol. Rare words share one vector. Symbols never
    seen before the class leave the shares as they are. Memory is bounded by the
    words of the class.
    """
    counts = np.bincount(word, n)
    _, member = np.unique(np.where(counts < OWN_VECTOR, -1, np.arange(len(counts))), return_inverse=True)
    share = np.bincount(member, counts + 1)
    share = (share / share.sum()).astype(np.float32)
    order = np.argsort(before, kind="stable")
    word, before, n = member[word[order]], before[order], n[order]
    total = np.bincount(before, n, SYMBOLS).astype(np.float32)
    vectors = np.random.default_rng(0).normal(0, 0.1, (len(share), VECTOR)).astype(np.float32)
    contexts = np.zeros((SYMBOLS, VECTOR), np.float32)
    vectors[:, 0], contexts[:, 0] = 0, 1
    seen = np.flatnonzero(total)
    blocks = []
    for rows in np.array_split(seen, min(len(seen), 1 + len(seen) * len(share) // CLASS_CELLS)):
        part = slice(*np.searchsorted(before, [rows[0], rows[-1] + 1]))
        cells, at = np.unique(np.searchsorted(rows, before[part]) * len(share) + word[part], return_inverse=True)
        expected = np.outer(total[rows], share).ravel()[cells]
        blocks.append((rows, cells, (np.bincount(at, n[part]) / expected).astype(np.float32)))
    values = [vectors, contexts]
    means, squares = ([np.zeros_like(v) for v in values] for _ in range(2))
    for step in range(1, CLASS_STEPS + 1):
        slopes = [np.zeros_like(v) for v in values]
        for rows, cells, ratio in blocks:
            push = contexts[rows] @ -vectors.T
            np.exp(push, out=push)
            push *= NOISE
            push += 1
            np.divide(np.float32(-NOISE), push, out=push)
            push.ravel()[cells] += ratio * (1 + push.ravel()[cells] / NOISE)
            slopes[0] += push.T @ (contexts[rows] * total[rows, None])
            slopes[1][rows] = total[rows, None] * (push @ (vectors * share[:, None]))
        slopes[0] *= share[:, None]
        slopes[1][:, 0] = 0
        for value, slope, mean, square in zip(values, slopes, means, squares):
            slope -= CLASS_PRIOR * value
            mean += 0.1 * (slope - mean)
            square += 0.01 * (slope * slope - square)
            value += CLASS_RATE * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-6)
        contexts[:, 0] = 1
    contexts[total == 0] = 0
    parts = np.array_split(contexts, len(blocks) + 1)
    return vectors[member], contexts, np.concatenate([np.log(np.exp(part @ vectors.T) @ share) for part in parts])


class ClassModels:
    """Vectors of all words of the shared table, and of the symbols before each class."""

    def __init__(self, words: int):
        self.vectors = np.zeros((words + 1, VECTOR), np.float32)
        self.contexts = np.zeros((CLASSES, SYMBOLS, VECTOR), np.float32)
        self.normalisers = np.zeros((CLASSES, SYMBOLS), np.float32)

    def gains(self, codes: np.ndarray) -> np.ndarray:
        """Per word of a class, how much the symbol before it changes the natural log of its share."""
        at = classed_words(codes)
        group, before = (codes[at] & 1023) - OWN_WORDS - 1, codes[at - 1] & 1023
        return np.einsum("ij,ij->i", self.vectors[codes[at] >> 10], self.contexts[group, before]) - self.normalisers[group, before]


def fit_classes(streams: DataFrame, words: int) -> ClassModels:
    """Train the model of every class, one class a task. words: the size of the shared table."""

    def run(pairs: pa.Table) -> pa.Table:
        codes, word = np.unique(pairs["code"].to_numpy(), return_inverse=True)
        vectors, contexts, normalisers = fit_class(word, pairs["before"].to_numpy(), pairs["n"].to_numpy())
        group = [int(codes[0] & 1023) - OWN_WORDS - 1]
        parts = [(codes >> 10).astype("<i4"), vectors, contexts, normalisers.astype("<f4")]
        return pa.table([group, *[[p.tobytes()] for p in parts]], names=["class", "places", "vectors", "contexts", "normalisers"])

    schema = "class long, places binary, vectors binary, contexts binary, normalisers binary"
    models = ClassModels(words)
    pairs = count_neighbours(streams)
    for row in pairs.groupBy((F.col("code") % SYMBOLS).alias("class")).applyInArrow(run, schema).toLocalIterator():
        models.vectors[np.frombuffer(row["places"], "<i4")] = np.frombuffer(row["vectors"], "<f4").reshape(-1, VECTOR)
        models.contexts[row["class"]] = np.frombuffer(row["contexts"], "<f4").reshape(SYMBOLS, VECTOR)
        models.normalisers[row["class"]] = np.frombuffer(row["normalisers"], "<f4")
    return models


def fit_words(counts: DataFrame, texts: int) -> WordTable:
    """The word table from all counts; counts is read several times, so it should be stored."""
    sizes = counts.agg(F.count("*").alias("types"), F.sum("n").alias("tokens")).first()
    top = counts.orderBy(F.desc("n"), "word").limit(SHARED_WORDS).select("word", "n").toArrow()
    words, numbers = top["word"].to_numpy(), top["n"].to_numpy()
    totals = np.ones(SYMBOLS)
    for row in counts.groupBy("class").agg(F.sum(F.col("n") + 1).alias("n"), F.count("*")).collect():
        totals[row["class"]] += row["n"]
    if len(words):
        own = F.broadcast(counts.sparkSession.createDataFrame([(int(w),) for w in words[:OWN_WORDS]], "word long"))
        for row in counts.join(own, "word").groupBy("class").agg(F.sum(F.col("n") + 1).alias("n")).collect():
            totals[row["class"]] -= row["n"]
    totals[1 : 1 + min(OWN_WORDS, len(words))] = numbers[:OWN_WORDS] + 1
    totals[0] = texts + 1
    return WordTable(words, numbers, totals, texts, (sizes["tokens"] or 0) + texts, sizes["types"] + (texts > 0))


def fit_model(streams: DataFrame, frequency: np.ndarray, rounds: int = ROUNDS, seed: int = 0) -> BilinearModel:
    """Train on the symbols of all code streams (one column): each task on its own, averaging the parameters after each round.

    Every round reads the streams, so they should be stored.
    """
    model = BilinearModel(frequency, seed)
    context = streams.sparkSession.sparkContext
    for turn in range(rounds):
        shared = context.broadcast(model)

        def run(batches, shared=shared, turn=turn):
            own = shared.value.with_parameters(shared.value.parameters())
            own.start(seed + turn)
            seen = 0
            for batch in batches:
                for piece in pieces(batch, 0):
                    streams = [read_codes(s) & 1023 for s in piece.column(0).to_pylist()]
                    two, one, word = (np.concatenate([s[i : len(s) - 2 + i] for s in streams]) for i in range(3))
                    order = own.random.permutation(len(word))
                    for at in range(0, len(order), BATCH):
                        rows = order[at : at + BATCH]
                        own.learn(two[rows], one[rows], word[rows])
                    seen += len(word)
            if seen:
                values = own.parameters().astype(np.float64) * seen
                columns = [pa.array(np.arange(len(values))), pa.array(values), pa.array(np.full(len(values), float(seen)))]
                yield pa.RecordBatch.from_arrays(columns, names=["place", "value", "weight"])

        trained = streams.mapInArrow(run, "place long, value double, weight double")
        mean = trained.groupBy("place").agg((F.sum("value") / F.sum("weight")).alias("value")).toArrow()
        if mean.num_rows:
            values = np.empty(mean.num_rows)
            values[mean["place"].to_numpy()] = mean["value"].to_numpy()
            model = model.with_parameters(values)
    return model


def score_texts(docs: DataFrame, held_out: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Learn from the documents that are not held out and score all.

    Per document: tokens (words and the end), those seen in training, the
    training tokens, the log10 probability under single-word counts with 1
    added, and the model's. A null text counts as empty: one token, the end.
    Repeated rows are scored alike. Each text is cut into words once to count them
    and once to look them up.
    """
    training = docs.where(~held_out).select(text_col)
    counts = count_words(training).checkpoint()
    table = fit_words(counts, training.count())
    context = docs.sparkSession.sparkContext
    words = context.broadcast(table)

    def encode(batches):
        table = words.value
        class_logs, end_log = np.log10(table.class_totals), np.log10(table.texts + 1)
        own_logs = np.log10(np.concatenate([[1], table.counts + 1]))
        for batch in batches:
            for piece in pieces(batch, 0):
                rows = []
                for line, codes in zip(*table.encode(utf8(piece.column(0)))):
                    places, symbols = codes >> 10, codes & 1023
                    logs, classed = own_logs[places], symbols > OWN_WORDS
                    shares = logs[classed].sum() - class_logs[symbols[classed]].sum()
                    rare = [word_hash(line[i]) for i in np.flatnonzero(places == 0).tolist()]
                    known = int((places > 0).sum()) + (table.texts > 0)
                    rows.append((len(line) + 1, known, float(logs.sum() + end_log), float(shares), rare, code_stream(codes)))
                types = pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.list_(pa.int64()), pa.binary()
                columns = [pa.array(c, t) for c, t in zip(zip(*rows), types)]
                yield pa.RecordBatch.from_arrays([*piece.columns[1:], *columns], names=names)

    names = ["doc_id", "held_out", "n_tokens", "n_known", "base", "shares", "rare", "codes"]
    schema = "doc_id long, held_out boolean, n_tokens long, n_known long, base double, shares double, rare array<long>, codes binary"
    columns = [F.col(text_col), F.col(id_col).cast("long").alias("doc_id"), held_out.alias("held_out")]
    encoded = map_arrow(docs, columns, encode, schema).withColumn("row", F.monotonically_increasing_id()).checkpoint()
    streams = encoded.where(~F.col("held_out")).select("codes")
    shared = context.broadcast((fit_model(streams, table.class_totals), fit_classes(streams, len(table.words))))

    def score(batches):
        symbols, classes = shared.value
        for batch in batches:
            streams = map(read_codes, batch.column(0).to_pylist())
            sums = [float(symbols.log_probabilities(s & 1023).sum(dtype=np.float64) + classes.gains(s).sum(dtype=np.float64)) / LN10 for s in streams]
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], pa.array(sums, pa.float64())], names=kept + ["model"])

    kept = ["row", "doc_id", "held_out", "n_tokens", "n_known", "base", "shares"]
    scored = encoded.select("codes", *kept).mapInArrow(
        score, "row long, doc_id long, held_out boolean, n_tokens long, n_known long, base double, shares double, model double"
    )
    rare = encoded.select("row", F.explode("rare").alias("word"))
    found = rare.join(counts.select("word", "n"), "word").groupBy("row").agg(F.sum(F.log10(F.col("n") + 1)).alias("logs"), F.count("*").alias("found"))
    logs = F.coalesce("logs", F.lit(0.0))
    all_tokens = float(np.log10(table.tokens + table.types + 1))
    return scored.join(found, "row", "left").select(
        "doc_id",
        "held_out",
        "n_tokens",
        (F.col("n_known") + F.coalesce("found", F.lit(0))).alias("n_known"),
        F.lit(table.tokens).cast("long").alias("train_tokens"),
        (F.col("base") + logs - F.col("n_tokens") * F.lit(all_tokens)).alias("base_score"),
        (F.col("model") + F.col("shares") + logs).alias("score"),
    )
