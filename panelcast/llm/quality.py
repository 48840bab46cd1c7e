"""Quality rules: word statistics and language-specific perplexity bands.

A character 4-gram model with modified Kneser-Ney smoothing is counted by
Spark over all texts of a language. Documents whose log perplexity lies far
below the language's usual values (repetition, symbol spam) or far above
(noise, word lists) are rejected.

A document in one language may quote another. Its text is therefore read in
short segments, each compared with what is usual for the language that fits it
best, and the mean of these differences is the document's surprise. Short texts
vary more, so their surprise is shrunk towards 0.

Texts are read as 32 symbols. White space, digits, ASCII marks and controls have
one each. The 25 most frequent other characters of a language, in whatever script,
have their own; the remaining ones fall into three classes by how frequent they
are, so that random letters stand out in an alphabet of thousands, too. A language
therefore has at most 32**4 different 4-grams, which bounds what is shuffled and
estimated for it. Every language has a model and a band of its own; texts without a
language share one. A model is stored as sorted arrays of packed n-grams with their
log probabilities and back-off weights.
"""

from __future__ import annotations

from functools import cache, cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from panelcast.llm.texts import map_arrow, pieces, utf8

ORDER = 4
SYMBOLS = 32
#: The first symbol that stands for one character; those before it stand for the classes of _symbols_of_ascii and RARE on.
OWN_CHARACTERS = 7
RARE, SELDOM, COMMON = 4, 5, 6
#: The classes' shares of a language's characters: the rare ones make up the last hundredth, the common ones the first three quarters.
RARE_SHARE, COMMON_SHARE = 0.01, 0.75
#: The largest languages, which texts in others may quote.
QUOTED_LANGUAGES = 8
#: Characters from this code point on count as rare.
CODES = 1 << 16
#: Characters of text that are compared with one language.
SEGMENT = 64
#: A text of this many segments has its surprise shrunk by the square root of two.
SHRINKING = 32
#: A document is rejected this many interquartile ranges beyond the quartiles of its language's surprise.
BAND_WIDTH = 2.25
#: The narrowest interquartile range, in bits per character: small or uniform corpora have hardly any spread.
LEAST_RANGE = 0.03
#: Documents with fewer words fail, as do those in which repeated three-word windows cover over half the words.
LEAST_WORDS = 50
REPEATED_SHARE = 0.5

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@cache
def _symbols_of_ascii() -> np.ndarray:
    """The symbol of each code point before a language is known: 0 white space, 1 digits, 2 marks, 3 controls, or RARE."""
    symbols = np.full(CODES, RARE, np.int32)
    symbols[:128] = [2 if 32 < c < 127 and not chr(c).isalpha() else RARE if chr(c).isalpha() else 3 for c in range(128)]
    symbols[48:58] = 1
    symbols[[9, 10, 11, 12, 13, 32]] = 0
    return symbols


def code_points(text: str) -> np.ndarray:
    """The lower-cased characters."""
    return np.minimum(np.frombuffer(text.lower().encode("utf-32-le"), np.uint32), CODES - 1)


def packed_ngrams(codes: np.ndarray, alphabet: np.ndarray) -> np.ndarray:
    """The 4-gram that ends at each character, as one number; the text begins after a word break."""
    symbols = alphabet[codes]
    padded = np.concatenate([np.zeros(ORDER - 1, np.int32), symbols])
    packed = np.zeros(len(symbols), np.int32)
    for i in range(ORDER):
        packed = packed * SYMBOLS + padded[i : i + len(symbols)]
    return packed


class NgramModel:
    """Sorted n-grams of each order with log2 probabilities, the back-off weight of each context, and the usual bits per symbol."""

    def __init__(self, orders: list[tuple[np.ndarray, np.ndarray]], backoffs: list[tuple[np.ndarray, np.ndarray]], usual: float):
        self.orders, self.backoffs, self.usual = orders, backoffs, usual

    @classmethod
    def estimate(cls, counts: np.ndarray) -> NgramModel:
        """From the counts of all 4-grams, by modified Kneser-Ney smoothing."""
        tables = [counts.reshape((SYMBOLS,) * ORDER).astype(float)]
        while tables[0].ndim > 1:
            tables.insert(0, (tables[0] > 0).sum(axis=0).astype(float))
        lower = np.full(SYMBOLS, 1 / SYMBOLS)
        orders, backoffs = [], []
        for table in tables:
            n = [float((table == k).sum()) for k in (1, 2, 3, 4)]
            base = n[0] / (n[0] + 2 * n[1]) if n[0] else 0.5
            cut = [min(k, max(0.1, k - (k + 1) * base * n[k] / n[k - 1])) if n[k - 1] else 0.5 for k in (1, 2, 3)]
            discount = np.select([table == 0, table == 1, table == 2], [0.0, cut[0], cut[1]], cut[2])
            total = table.sum(axis=-1, keepdims=True)
            seen = total > 0
            weight = np.where(seen, discount.sum(axis=-1, keepdims=True) / np.where(seen, total, 1), 1.0)
            lower = np.where(seen, (table - discount) / np.where(seen, total, 1), 0.0) + weight * lower
            keys = np.flatnonzero(table)
            orders.append((keys.astype(np.int32), np.log2(lower.ravel()[keys]).astype(np.float32)))
            contexts = np.flatnonzero(seen)
            backoffs.append((contexts.astype(np.int32), np.log2(weight.ravel()[contexts]).astype(np.float32)))
        seen = np.flatnonzero(counts)
        usual = -float((counts[seen] * orders[-1][1]).sum() / max(1, counts.sum()))
        return cls(orders, backoffs, usual)

    def log_probabilities(self, packed: np.ndarray) -> np.ndarray:
        """log2 of the last symbol's probability after the symbols before it, for packed 4-grams."""
        result = np.zeros(len(packed), np.float32)
        open_rows = np.arange(len(packed))
        for order in range(ORDER, 0, -1):
            part = packed[open_rows] % SYMBOLS**order
            hit, at = _find(self.orders[order - 1][0], part)
            result[open_rows[hit]] += self.orders[order - 1][1][at[hit]]
            open_rows, part = open_rows[~hit], part[~hit]
            known, at = _find(self.backoffs[order - 1][0], part // SYMBOLS)
            result[open_rows[known]] += self.backoffs[order - 1][1][at[known]]
        result[open_rows] -= np.log2(SYMBOLS)
        return result

    @cached_property
    def table(self) -> np.ndarray:
        """For every possible 4-gram, its bits beyond what is usual."""
        return -self.log_probabilities(np.arange(SYMBOLS**ORDER)) - np.float32(self.usual)

    def surprises(self, packed: np.ndarray, from_table: bool) -> np.ndarray:
        """The bits of each 4-gram beyond what is usual; a table costs 4 MB and pays for languages that are used all the time."""
        return self.table[packed] if from_table else -self.log_probabilities(packed) - np.float32(self.usual)


def _find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    if not len(keys):
        return np.zeros(len(wanted), bool), np.zeros(len(wanted), np.int64)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return keys[at] == wanted, at


class Languages:
    """A model and an alphabet for each language; None names the one of texts without a language."""

    def __init__(self, models: dict[str | None, NgramModel], letters: dict[str | None, tuple[np.ndarray, np.ndarray]], largest: list[str | None]):
        """letters: code points and their symbols."""
        self.models, self.letters, self.largest, self.alphabets = models, letters, largest, {}

    def alphabet(self, name: str | None) -> np.ndarray:
        if name not in self.alphabets:
            alphabet = _symbols_of_ascii().copy()
            codes, symbols = self.letters.get(name, ([], []))
            alphabet[codes] = symbols
            self.alphabets[name] = alphabet
        return self.alphabets[name]

    def surprise(self, text: str, lang: str | None) -> float:
        """Bits per character beyond what is usual, each segment in the text's language or the large one that fits it best."""
        codes = code_points(text)
        names = [name for name in dict.fromkeys([lang, *self.largest]) if name in self.models]
        if not len(codes) or not names:
            return 0.0
        n = max(1, len(codes) // SEGMENT)
        edges = np.linspace(0, len(codes), n + 1).astype(np.int64)
        bits = [self.models[name].surprises(packed_ngrams(codes, self.alphabet(name)), name in self.largest) for name in names]
        best = np.min([np.add.reduceat(b, edges[:-1]) for b in bits], axis=0) / np.diff(edges)
        return float(best.mean(dtype=np.float64)) * (n / (n + SHRINKING)) ** 0.5


def word_statistics(text: bytes) -> tuple[int, int, int, int, int]:
    """The numbers named in COUNTS."""
    tokens = text.split()
    n = len(tokens)
    characters = len(text) - sum(map(text.count, (b" ", b"\t", b"\n", b"\x0b", b"\x0c", b"\r")))
    if not text.isascii():
        characters -= int(np.count_nonzero((np.frombuffer(text, np.uint8) & 0xC0) == 0x80))
    symbols = sum(map(text.count, (b"#", b"*", b"$", b"%", b"&", b"|", b"<", b">")))
    lines = [line for line in text.split(b"\n") if line.strip(b" \t\n\x0b\x0c\r")]
    repeated = 0
    windows = list(zip(tokens, tokens[1:], tokens[2:]))
    if len(set(windows)) < len(windows):
        number: dict[tuple, int] = {}
        ids = np.fromiter((number.setdefault(w, len(number)) for w in windows), np.int64, len(windows))
        again = np.bincount(ids)[ids] > 1
        covered = np.zeros(n, bool)
        for shift in range(3):
            covered[shift : shift + len(again)] |= again
        repeated = int(covered.sum())
    return n, characters, symbols, len(lines) - len(set(lines)), repeated


def _by_language(piece: pa.RecordBatch) -> dict[str | None, str]:
    """The texts of each language, put together with a word break between them."""
    texts: dict[str | None, list[str]] = {}
    for name, text in zip(piece.column(0).to_pylist(), piece.column(1).to_pylist()):
        texts.setdefault(name, []).append(text or "")
    return {name: " ".join(parts) for name, parts in texts.items()}


def fit_alphabets(docs: DataFrame, lang_col: str = "lang", text_col: str = "text") -> dict[str | None, tuple[np.ndarray, np.ndarray]]:
    """Per language, the characters that are not rare, and their symbols; from the counts of all its characters."""

    def count(batches):
        for batch in batches:
            for piece in pieces(batch, 1):
                for name, text in _by_language(piece).items():
                    totals = np.bincount(code_points(text), minlength=128)
                    codes = np.flatnonzero((totals > 0) & (_symbols_of_ascii()[: len(totals)] == RARE))
                    columns = [pa.array([name] * len(codes), pa.string()), pa.array(codes), pa.array(totals[codes])]
                    yield pa.RecordBatch.from_arrays(columns, names=["lang", "code", "n"])

    columns = [F.col(lang_col).cast("string"), F.col(text_col).cast("string")]
    totals = map_arrow(docs, columns, count, "lang string, code long, n long").groupBy("lang", "code").agg(F.sum("n").alias("n"))
    # At most CODES rows a language.
    order = Window.partitionBy("lang").orderBy(F.desc("n"), "code")
    share = F.sum("n").over(order) / F.sum("n").over(Window.partitionBy("lang"))
    place = F.row_number().over(order) - 1
    symbol = (
        F.when(place < SYMBOLS - OWN_CHARACTERS, place + OWN_CHARACTERS)
        .when(share <= COMMON_SHARE, COMMON).when(share <= 1 - RARE_SHARE, SELDOM).otherwise(RARE)
    )
    ranked = totals.select("lang", "code", symbol.alias("symbol")).where(F.col("symbol") != RARE)
    grouped = ranked.groupBy("lang").agg(F.collect_list("code").alias("codes"), F.collect_list("symbol").alias("symbols"))
    return {r["lang"]: (np.array(r["codes"], np.int64), np.array(r["symbols"], np.int32)) for r in grouped.collect()}


def fit_languages(docs: DataFrame, lang_col: str = "lang", text_col: str = "text") -> Languages:
    """An alphabet and a model per language, from all its texts."""
    lang = F.col(lang_col).cast("string")
    letters = fit_alphabets(docs, lang_col, text_col)
    names = [r["lang"] for r in docs.groupBy(lang.alias("lang")).count().orderBy(F.desc("count"), "lang").collect()]
    place = {name: i for i, name in enumerate(names)}
    shared = docs.sparkSession.sparkContext.broadcast(Languages({}, letters, []))

    def count(batches):
        for batch in batches:
            for piece in pieces(batch, 1):
                for name, text in _by_language(piece).items():
                    keys, n = np.unique(packed_ngrams(code_points(text), shared.value.alphabet(name)), return_counts=True)
                    columns = [pa.array(np.full(len(keys), place[name])), pa.array(keys.astype(np.int64)), pa.array(n)]
                    yield pa.RecordBatch.from_arrays(columns, names=["model", "ngram", "n"])

    def estimate(table: pa.Table) -> pa.Table:
        counts = np.zeros(SYMBOLS**ORDER, np.int64)
        counts[table["ngram"].to_numpy()] = table["n"].to_numpy()
        model = NgramModel.estimate(counts)
        arrays = [x.tobytes() for pair in model.orders + model.backoffs for x in pair]
        return pa.table({"model": table["model"][:1], "usual": [model.usual], "arrays": pa.array([arrays], pa.list_(pa.binary()))})

    counted = map_arrow(docs, [lang, F.col(text_col).cast("string")], count, "model long, ngram long, n long")
    totals = counted.groupBy("model", "ngram").agg(F.sum("n").alias("n"))
    fitted = totals.groupBy("model").applyInArrow(estimate, "model long, usual double, arrays array<binary>")
    models = {}
    for row in fitted.collect():
        pairs = [
            (np.frombuffer(row["arrays"][i], np.int32), np.frombuffer(row["arrays"][i + 1], np.float32))
            for i in range(0, 4 * ORDER, 2)
        ]
        models[names[row["model"]]] = NgramModel(pairs[:ORDER], pairs[ORDER:], row["usual"])
    return Languages(models, letters, names[:QUOTED_LANGUAGES])


def text_statistics(
    docs: DataFrame, languages: Languages, lang_col: str = "lang", text_col: str = "text", keep: tuple[str, ...] = ()
) -> DataFrame:
    """The columns of `keep`, the statistics of each text, its surprise and its language."""
    shared = docs.sparkSession.sparkContext.broadcast(languages)
    types = [docs.schema[c].dataType for c in keep]
    schema = StructType(
        [StructField(f"c{i}", t) for i, t in enumerate(types)]
        + [StructField(c, LongType()) for c in COUNTS]
        + [StructField("surprise", DoubleType()), StructField("model", StringType())]
    )

    def run(batches):
        for batch in batches:
            for piece in pieces(batch, 1):
                rows = [word_statistics(text) for text in utf8(piece.column(1))]
                bits = [shared.value.surprise(text or "", name) for name, text in zip(*(c.to_pylist() for c in piece.columns[:2]))]
                columns = [pa.array(c, pa.int64()) for c in zip(*rows)]
                arrays = [*piece.columns[2:], *columns, pa.array(bits), piece.column(0)]
                yield pa.RecordBatch.from_arrays(arrays, names=schema.names)

    columns = [F.col(lang_col).cast("string").alias("lang"), F.col(text_col).cast("string").alias("text"), *[F.col(f"`{c}`").alias(f"k{i}") for i, c in enumerate(keep)]]
    return map_arrow(docs, columns, run, schema)


def fails_base_rules() -> Column:
    return (F.col("n_words") < LEAST_WORDS) | (F.col("n_repeat_words") > REPEATED_SHARE * F.col("n_words"))


def perplexity_bands(statistics: DataFrame) -> DataFrame:
    """Per language, the lowest and highest surprise that a document may have."""
    quartiles = F.percentile_approx("surprise", [0.25, 0.5, 0.75], 10_000)
    measured = statistics.where(~fails_base_rules()).groupBy("model").agg(quartiles.alias("q"))
    spread = F.greatest(F.col("q")[2] - F.col("q")[0], F.lit(LEAST_RANGE)) * BAND_WIDTH
    return measured.select(F.col("model").alias("band"), (F.col("q")[0] - spread).alias("low"), (F.col("q")[2] + spread).alias("high"))


def _judged(statistics: DataFrame) -> DataFrame:
    bands = F.broadcast(perplexity_bands(statistics))  # a row per language
    inside = F.coalesce(F.col("surprise").between(F.col("low"), F.col("high")), F.lit(False))
    return (
        statistics.join(bands, F.col("model").eqNullSafe(F.col("band")), "left")
        .withColumn("base_failed", fails_base_rules())
        .withColumn("kept", ~F.col("base_failed") & inside)
    )


def quality_verdicts(docs: DataFrame, id_col: str = "doc_id", lang_col: str = "lang", text_col: str = "text") -> DataFrame:
    """One row per document: its word statistics, whether it fails the base rules, and whether it is kept.

    A null text has no words and fails. Texts without a language are compared with
    each other. Repeated rows are judged alike.
    """
    statistics = text_statistics(docs, fit_languages(docs, lang_col, text_col), lang_col, text_col, (id_col,)).checkpoint()
    return _judged(statistics).select(F.col("c0").alias("doc_id"), *COUNTS, "base_failed", "kept", "surprise")


def drop_low_quality(docs: DataFrame, lang_col: str = "lang", text_col: str = "text") -> DataFrame:
    """The documents that are kept, with their columns. They are stored with their statistics, so each text is measured once."""
    languages = fit_languages(docs, lang_col, text_col)
    judged = _judged(text_statistics(docs, languages, lang_col, text_col, tuple(docs.columns)).checkpoint())
    return judged.where("kept").select(*[f"c{i}" for i in range(len(docs.columns))]).toDF(*docs.columns)
