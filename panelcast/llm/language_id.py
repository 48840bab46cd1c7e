"""Language identification with a small convolutional network over bytes.

A text is cut into windows of fixed length. Filters of several widths slide
over the bytes of a window; the highest response of each filter in the window
goes through one dense layer and a softmax. A filter over bytes is a sum of one
weight per position and byte value, so two neighbouring positions are looked up
at once in a table of all byte pairs. A document's probabilities are the mean
over its windows, weighted by their length, so the whole text counts.

The network is trained in numpy on a bounded sample of labelled documents.
"""

from __future__ import annotations

from functools import cached_property

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcast.llm.texts import map_arrow, pieces

WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 12
#: Labelled documents to learn from: the most of one language and of all together.
DOCS_PER_LANGUAGE = 500
DOCS_TO_LEARN = 20_000
#: Windows of a document to learn from, spread over its text.
WINDOWS_TO_LEARN = 4
#: The answer for texts without a letter.
UNDETERMINED = "und"
LETTER = regex.compile(r"\p{L}")


def cut_windows(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """All windows of a text, the last padded with spaces, and their lengths."""
    n = max(1, -(-len(text) // WINDOW))
    lengths = np.full(n, WINDOW)
    lengths[-1] = len(text) - (n - 1) * WINDOW
    return np.frombuffer(text.ljust(n * WINDOW), np.uint8).reshape(n, WINDOW), lengths


class ByteNetwork:
    """Filters: for each width, an array (position, byte, filter)."""

    def __init__(self, languages: list[str], seed: int = 0):
        random = np.random.default_rng(seed)
        self.languages = languages
        self.filters = [random.normal(0, 0.3, (w, 256, FILTERS)).astype(np.float32) for w in WIDTHS]
        self.dense = random.normal(0, 0.1, (len(WIDTHS) * FILTERS, len(languages))).astype(np.float32)
        self.bias = np.zeros(len(languages), np.float32)

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k != "pair_tables"}

    def responses(self, windows: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
        """The highest response of each filter in each window, and where it is."""
        highest, places = [], []
        for filters in self.filters:
            n = WINDOW - len(filters) + 1
            sums = sum(filters[i][windows[:, i : i + n]] for i in range(len(filters)))
            places.append(sums.argmax(axis=1))
            highest.append(np.take_along_axis(sums, places[-1][:, None], axis=1)[:, 0])
        return np.concatenate(highest, axis=1), places

    @cached_property
    def pair_tables(self) -> list[list[np.ndarray]]:
        """Per width, the summed weights of two positions for every byte pair; an odd last position pairs with nothing."""
        tables = []
        for filters in self.filters:
            pairs = [(filters[i][:, None] + filters[i + 1][None]).reshape(65536, FILTERS) for i in range(0, len(filters) - 1, 2)]
            tables.append(pairs + ([filters[-1]] if len(filters) % 2 else []))
        return tables

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        pairs = windows[:, :-1].astype(np.int32) * 256 + windows[:, 1:]
        highest = []
        for filters, tables in zip(self.filters, self.pair_tables):
            n = WINDOW - len(filters) + 1
            sums = tables[0][pairs[:, :n]]
            for i, table in enumerate(tables[1:], 1):
                sums += table[(pairs if len(table) > 256 else windows)[:, 2 * i : 2 * i + n]]
            highest.append(sums.max(axis=1))
        return _softmax(np.maximum(np.concatenate(highest, axis=1), 0) @ self.dense + self.bias)

    def train(self, windows: np.ndarray, labels: np.ndarray, epochs: int = 6, rate: float = 0.05, batch: int = 64, seed: int = 0) -> None:
        """Adagrad on the cross-entropy; only the bytes under a filter's highest response move it."""
        random = np.random.default_rng(seed)
        parameters = [*self.filters, self.dense, self.bias]
        squares = [np.full_like(p, 1e-3) for p in parameters]
        for _ in range(epochs):
            order = random.permutation(len(windows))
            for at in range(0, len(order), batch):
                rows = order[at : at + batch]
                part = windows[rows]
                raw, places = self.responses(part)
                hidden = np.maximum(raw, 0)
                error = _softmax(hidden @ self.dense + self.bias)
                error[np.arange(len(rows)), labels[rows]] -= 1
                error /= len(rows)
                back = (error @ self.dense.T) * (raw > 0)
                gradients = []
                for k, (filters, place) in enumerate(zip(self.filters, places)):
                    gradient = np.zeros_like(filters)
                    share = back[:, k * FILTERS : (k + 1) * FILTERS]
                    for i in range(len(filters)):
                        seen = np.take_along_axis(part, place + i, axis=1)
                        np.add.at(gradient[i], (seen, np.arange(FILTERS)), share)
                    gradients.append(gradient)
                gradients += [hidden.T @ error, error.sum(axis=0)]
                for parameter, square, gradient in zip(parameters, squares, gradients):
                    square += gradient * gradient
                    parameter -= rate * gradient / np.sqrt(square)

    def predict(self, texts: list[str | None]) -> list[tuple[str, float]]:
        """A language and its probability for each text."""
        results = [(UNDETERMINED, 0.0)] * len(texts)
        known = [i for i, t in enumerate(texts) if t and LETTER.search(t)] if self.languages else []
        if known:
            cut = [cut_windows(texts[i].encode()) for i in known]
            windows, lengths = np.concatenate([c[0] for c in cut]), np.concatenate([c[1] for c in cut])
            chances = np.concatenate([self.probabilities(windows[i : i + 256]) for i in range(0, len(windows), 256)])
            starts = np.cumsum([0, *(len(c[1]) for c in cut[:-1])])
            means = np.add.reduceat(chances * lengths[:, None], starts) / np.add.reduceat(lengths, starts)[:, None]
            for i, mean in zip(known, means):
                results[i] = self.languages[int(mean.argmax())], float(min(1.0, mean.max()))
        return results


def _softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(axis=1, keepdims=True))
    return x / x.sum(axis=1, keepdims=True)


def fit_network(labelled: DataFrame, id_col: str = "doc_id", lang_col: str = "lang", text_col: str = "text", seed: int = 0) -> ByteNetwork:
    """A network for the languages of the labelled documents; rows without text or language teach nothing."""
    labelled = labelled.select(F.col(id_col).alias("doc_id"), F.col(lang_col).cast("string").alias("lang"), F.col(text_col).alias("text"))
    ids = labelled.where("lang IS NOT NULL AND text IS NOT NULL").select(F.col("doc_id").alias("sample_id"), F.col("lang").alias("sample_lang"))
    order = F.xxhash64(F.lit(seed), "sample_id")
    place = F.row_number().over(Window.partitionBy("sample_lang").orderBy(order, "sample_id"))
    sample = ids.withColumn("place", place).where(F.col("place") <= DOCS_PER_LANGUAGE).orderBy("place", "sample_lang").limit(DOCS_TO_LEARN)
    chosen = F.broadcast(sample.select("sample_id").distinct())  # DOCS_TO_LEARN rows at most
    # Enough bytes for the windows, spread over the text, so that long documents don't fill the sample.
    step = F.greatest(F.lit(1), F.ceil(F.length("text") / WINDOWS_TO_LEARN)).cast("int")
    parts = F.transform(F.sequence(F.lit(0), F.lit(WINDOWS_TO_LEARN - 1)), lambda i: F.substring(F.col("text"), i * step + 1, F.lit(WINDOW)))
    rows = labelled.join(chosen, F.col("doc_id").eqNullSafe(F.col("sample_id"))).where("lang IS NOT NULL").select("lang", parts).limit(DOCS_TO_LEARN).collect()
    rows = sorted((name, tuple(p or "" for p in texts)) for name, texts in rows)
    languages = sorted({name for name, _ in rows})
    network = ByteNetwork(languages, seed)
    examples = [(cut_windows(text.encode())[0][0], languages.index(name)) for name, texts in rows for text in texts if LETTER.search(text)]
    if examples:
        network.train(np.stack([e[0] for e in examples]), np.array([e[1] for e in examples]), seed=seed)
    return network


def identify_languages(docs: DataFrame, network: ByteNetwork, keep: list[Column], text_col: str = "text") -> DataFrame:
    """The columns of `keep`, then lang_pred and score. Texts that are null or have no letter get "und" and 0."""
    shared = docs.sparkSession.sparkContext.broadcast(network)
    kept = docs.select(*keep).schema

    def run(batches):
        for batch in batches:
            for piece in pieces(batch, 0):
                found = shared.value.predict(piece.column(0).to_pylist())
                names, scores = zip(*found)
                yield pa.RecordBatch.from_arrays(
                    [*piece.columns[1:], pa.array(names, pa.string()), pa.array(scores, pa.float64())],
                    names=[*kept.names, "lang_pred", "score"],
                )

    schema = type(kept)(list(kept.fields)).add("lang_pred", "string").add("score", "double")
    return map_arrow(docs, [F.col(text_col).cast("string"), *keep], run, schema)
