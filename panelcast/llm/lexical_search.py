"""Ranked lexical search: the documents that match a query's terms best.

Queries are read in blocks of bounded size. A block's terms are counted in every
document once; what a document shares with them is stored as a short list of
(term, count), and the statistics of the corpus come from these lists.

Documents are then scored where they lie. For each query, a task sets one bit per
term and document, and reads the bits of a document as a mask: the terms that it
holds. Documents with equal masks form a group, which cannot score more than the
best parts of its terms together. Groups are scored from the highest such bound
down, until the next bound is below the scores already found. Every task passes
on its best documents alone, so what is shuffled does not grow with matches.

Terms are runs of ASCII letters and digits and of all other characters from 128
on; only A-Z are lower-cased. A term found in `df` of `N` documents weighs
``floor(1000 * ln((2N + 2) / (2df + 1)))``. Scores are whole numbers: the sum over
the query's terms, repeats included, of the weight times ``10**9 tf // (1000 tf + 8 m)``,
where `m` grows from 25 with the document's length against the mean.

A null text has no terms. Equal rows of queries count as one query, equal
documents are ranked one by one. Equal scores are ordered by id, null ids last.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from panelcast.llm.texts import map_arrow, utf8

#: Queries are searched together until their texts hold this many characters.
BLOCK_CHARS = 4_000_000
#: Groups of documents that are scored between two looks at the next bound.
STEP = 32
#: Percent of a document's length penalty that grows with its length.
LENGTH_SHARE = 75
#: The best documents of all tasks are first ranked in this many parts.
PARTS = 64

_DELIMITERS = bytes(b for b in range(128) if not chr(b).isalnum())
_TO_TERMS = bytes.maketrans(_DELIMITERS, b" " * len(_DELIMITERS))


def terms(text: bytes) -> list[bytes]:
    """The terms of a UTF-8 text, in order."""
    return text.lower().translate(_TO_TERMS).split()


def _query_blocks(queries: DataFrame) -> Iterator[list[tuple]]:
    """Rows of (id, text), some at a time."""
    block, size = [], 0
    for query_id, text in queries.distinct().toLocalIterator():
        if block and size + len(text or "") > BLOCK_CHARS:
            yield block
            block, size = [], 0
        block.append((query_id, text or ""))
        size += len(text or "")
    if block:
        yield block


def _lists(values: list[list[int]], kind: pa.DataType) -> pa.Array:
    return pa.array(values, pa.list_(kind))


def count_terms(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """Per document: doc_id, its number of terms, and how often it holds which term of the vocabulary."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches):
        known = shared.value
        for batch in batches:
            lengths, found, counts = [], [], []
            for text in utf8(batch.column(1)):
                seen = Counter(terms(text))
                lengths.append(seen.total())
                hits = seen.keys() & known.keys()
                found.append([known[t] for t in hits])
                counts.append([seen[t] for t in hits])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).cast(pa.int64()), pa.array(lengths, pa.int64()), _lists(found, pa.int32()), _lists(counts, pa.int64())],
                names=["doc_id", "n_terms", "terms", "counts"],
            )

    columns = [F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")]
    return map_arrow(docs, columns, run, "doc_id long, n_terms long, terms array<int>, counts array<long>")


class _Postings:
    """What each document of a batch scores for each term, by document and by term."""

    def __init__(self, batch: pa.RecordBatch, weights: np.ndarray, n_docs: int, n_terms: int):
        held = batch.column(2)
        self.ids = batch.column(0).to_pylist()
        self.starts = np.asarray(held.offsets, np.int64) - held.offsets[0].as_py()
        self.terms = np.asarray(held.flatten(), np.int64)
        counts = np.asarray(batch.column(3).flatten(), np.int64)
        self.docs = np.repeat(np.arange(len(self.ids)), np.diff(self.starts))
        # Python's integers: the product may pass 64 bits in very large corpora.
        length = np.array([100 - LENGTH_SHARE + LENGTH_SHARE * n * n_docs // n_terms for n in batch.column(1).to_pylist()], np.int64)
        self.parts = weights[self.terms] * (10**9 * counts // (1000 * counts + 8 * length[self.docs]))
        self.by_term = np.argsort(self.terms, kind="stable")
        self.term_starts = np.searchsorted(self.terms[self.by_term], np.arange(len(weights) + 1))
        self.highest = np.zeros(len(weights), np.int64)
        np.maximum.at(self.highest, self.terms, self.parts)

    def holding(self, term: int) -> np.ndarray:
        return self.docs[self.by_term[self.term_starts[term] : self.term_starts[term + 1]]]

    def scores(self, docs: np.ndarray, times: np.ndarray) -> np.ndarray:
        """Scores of documents that hold at least one term each; times: how often the query names each term."""
        sizes = self.starts[docs + 1] - self.starts[docs]
        firsts = np.cumsum(sizes) - sizes
        places = np.arange(sizes.sum()) + np.repeat(self.starts[docs] - firsts, sizes)
        return np.add.reduceat(times[self.terms[places]] * self.parts[places], firsts)


def _mask_groups(present: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Documents ordered by mask, and where each mask begins. present: a row of bits for each term."""
    bits = np.packbits(present, axis=0)
    padded = np.zeros((-(-len(bits) // 8) * 8, bits.shape[1]), np.uint8)
    padded[: len(bits)] = bits
    masks = np.ascontiguousarray(padded.T).view(np.uint64)
    order = np.lexsort(masks.T)
    changes = (masks[order[1:]] != masks[order[:-1]]).any(axis=1)
    return order, np.flatnonzero(np.concatenate([[True], changes]))


def _improve(best: list[tuple], postings: _Postings, wanted: np.ndarray, times: np.ndarray, k: int) -> list[tuple]:
    """The k best of `best` and a batch's documents, as (-score, id is null, id)."""
    present = np.zeros((len(wanted), len(postings.ids)), bool)
    for row, term in zip(present, wanted):
        row[postings.holding(term)] = True
    order, starts = _mask_groups(present)
    ends = np.append(starts[1:], len(order))
    bounds = (times[wanted] * postings.highest[wanted]) @ present[:, order[starts]]
    ranked = np.argsort(-bounds, kind="stable")
    for at in range(0, len(ranked), STEP):
        least = -best[-1][0] if len(best) == k else 1
        groups = ranked[at : at + STEP]
        groups = groups[bounds[groups] >= least]
        if not len(groups):
            break
        docs = np.concatenate([order[starts[g] : ends[g]] for g in groups])
        scores = postings.scores(docs, times)
        good = scores >= least
        found = [(-s, postings.ids[d] is None, postings.ids[d] or 0) for d, s in zip(docs[good].tolist(), scores[good].tolist())]
        best = sorted(best + found)[:k]
    return best


def _search_block(docs: DataFrame, block: list[tuple], k: int) -> DataFrame:
    """Rows (query, doc_id, score) with the k best documents of every task; query is the place in the block."""
    spark = docs.sparkSession
    counted = [Counter(terms(text.encode())) for _, text in block]
    vocabulary = {term: i for i, term in enumerate(dict.fromkeys(t for c in counted for t in c))}
    stored = count_terms(docs, vocabulary).checkpoint()
    n_docs, n_terms = stored.where("n_terms > 0").agg(F.count("*"), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    weights = np.zeros(len(vocabulary), np.int64)
    for term, df in stored.select(F.explode("terms").alias("term")).groupBy("term").count().toLocalIterator():
        weights[term] = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1)))
    asked = [(np.array([vocabulary[t] for t in c], np.int64), np.array(list(c.values()), np.int64)) for c in counted]
    shared = spark.sparkContext.broadcast((weights, asked))

    def run(batches):
        weights, asked = shared.value
        best = [[] for _ in asked]
        times = np.zeros(len(weights), np.int64)
        for batch in batches:
            if not batch.num_rows:
                continue
            postings = _Postings(batch, weights, n_docs, n_terms)
            for query, (wanted, repeats) in enumerate(asked):
                if len(wanted):
                    times[wanted] = repeats
                    best[query] = _improve(best[query], postings, wanted, times, k)
                    times[wanted] = 0
        rows = [(query, None if null else doc_id, -score) for query, found in enumerate(best) for score, null, doc_id in found]
        columns = list(zip(*rows)) or [(), (), ()]
        types = (pa.int32(), pa.int64(), pa.int64())
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=["query", "doc_id", "score"])

    return stored.where("size(terms) > 0").mapInArrow(run, "query int, doc_id long, score long")


def search(docs: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The k best documents (doc_id, text) of every query (item_id, text): item_id, rank from 1, doc_id, score.

    Documents without a scoring term are left out, so a query may have fewer than k rows, or none.
    """
    spark = docs.sparkSession
    id_field = StructField("item_id", queries.schema["item_id"].dataType)
    result = spark.createDataFrame([], StructType([id_field, StructField("rank", IntegerType()), StructField("doc_id", LongType()), StructField("score", LongType())]))
    order = [F.desc("score"), F.asc_nulls_last("doc_id")]
    part = F.pmod(F.xxhash64("doc_id"), F.lit(PARTS))
    for block in _query_blocks(queries.select("item_id", F.col("text").cast("string"))):
        names = spark.createDataFrame([(i, query_id) for i, (query_id, _) in enumerate(block)], StructType([StructField("query", IntegerType()), id_field]))
        ranked = (
            _search_block(docs, block, k)
            .withColumn("rank", F.row_number().over(Window.partitionBy("query", part).orderBy(*order))).where(F.col("rank") <= k)
            .withColumn("rank", F.row_number().over(Window.partitionBy("query").orderBy(*order))).where(F.col("rank") <= k)
        )
        result = result.union(ranked.join(F.broadcast(names), "query").select("item_id", "rank", "doc_id", "score"))
    return result
