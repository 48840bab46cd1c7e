"""Chat transcripts as canonical turns: who speaks is found by a hidden Markov model.

Transcripts name speakers in many ways, or not at all. Every row is cut where a
line looks like a speaker marker ("User:", "### Assistant", "<|system|>"). Such a
line may be ordinary text, as in "Model: Golf", so each part is in one of two
kinds of states: it begins a turn of some role, or it goes on with the turn before
it. Rows with a clear label of their own rarely hold further turns. A part gives the
model an observation: the marker, or else the row's label, and features of its
text (a question, its length). Transitions and text features are counted by Spark
over turns whose label is clear; the Viterbi path gives the kind and role of every
part, so missing or odd labels are filled in from the turns around them. Only
markers that begin a turn are left out of its text; all other text is kept.

A long conversation is decoded in blocks of rows, numbered by a distributed sort,
so missing or repeated turn numbers do not make a block larger. Each block also
reads some rows of its neighbours, far more than it takes for paths to meet, and
keeps its own.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ROLES = ("system", "user", "assistant")
#: Names that speakers go by.
SPEAKERS = {
    "system": ("system", "developer", "instructions"),
    "user": ("user", "human", "customer", "client", "question", "q", "prompter", "me"),
    "assistant": ("assistant", "ai", "bot", "chatbot", "agent", "model", "answer", "a", "gpt"),
}
ROLE_OF = {name: role for role, (_, names) in enumerate(SPEAKERS.items()) for name in names}
_NAMES = "|".join(sorted(ROLE_OF, key=len, reverse=True))
#: A marker at the start of a line: a name with a colon, a heading, or a tag.
MARKER = re.compile(
    rf"^[ \t]*(?:\[?({_NAMES})\]?[ \t]*:|#{{2,}}[ \t]*({_NAMES})[ \t]*:?[ \t]*$|<\|({_NAMES})\|>)[ \t]*\n?", re.IGNORECASE | re.MULTILINE
)
#: How often a marker names the true speaker.
MARKER_TRUST = 0.98
#: How often a line that looks like a marker begins a turn: in rows with a clear label, and in others.
BEGINS_TURN = (0.02, 0.9)
#: Rows of a block, and those that it reads beyond each end.
BLOCK_ROWS = 1024
OVERLAP_ROWS = 64
#: Text features: question or not, times four lengths.
FEATURES = 8


@dataclass
class Part:
    """A stretch of a row: where it begins, where its text begins after a marker, and the role that the marker names or -1."""

    start: int
    text: int
    end: int
    marker: int = -1


def split_row(text: str, label: int = -1) -> list[Part]:
    """The parts of a row. The first begins a turn, with a marker only if the row's label does not name another role."""
    marks = [(m.start(), m.end(), ROLE_OF[next(g for g in m.groups() if g).lower()]) for m in MARKER.finditer(text)]
    if not marks or text[: marks[0][0]].strip() or label not in (-1, marks[0][2]):
        marks = [(0, 0, -1), *[m for m in marks if m[0] > 0]]
    ends = [start for start, _, _ in marks[1:]] + [len(text)]
    return [Part(start, after, end, role) for (start, after, role), end in zip(marks, ends)]


def text_feature(text: str) -> int:
    length = len(text)
    return 4 * ("?" in text[-3:]) + (length > 80) + (length > 300) + (length > 1000)


def _role_of_label(label: str | None) -> int:
    return ROLE_OF.get((label or "").strip().lower(), -1)


class TurnModel:
    """Log probabilities: roles of first turns, transitions, text features by role."""

    def __init__(self, first: np.ndarray, moves: np.ndarray, features: np.ndarray):
        self.first, self.moves, self.features = (np.log((x + 1) / (x + 1).sum(axis=-1, keepdims=True)) for x in (first, moves, features))

    def path(self, named: np.ndarray, features: np.ndarray, begins: np.ndarray, from_start: bool) -> tuple[np.ndarray, np.ndarray]:
        """The Viterbi path over the parts of a conversation: each one's role, and whether it begins a turn.

        named: the role that a marker or label names, or -1. begins: the probability that a part begins a turn.
        """
        n = len(ROLES)
        seen = self.features[:, features].T.copy()
        known = named >= 0
        seen[known] += np.log((1 - MARKER_TRUST) / (n - 1))
        seen[known, named[known]] += np.log(MARKER_TRUST) - np.log((1 - MARKER_TRUST) / (n - 1))
        # States 0 to 2 begin a turn; 3 to 5 go on with one, where the text says nothing about the role.
        usual = np.log(np.exp(self.features).mean(axis=0))[features][:, None]
        with np.errstate(divide="ignore"):
            seen = np.hstack([seen + np.log(begins)[:, None], np.repeat(usual + np.log(1 - begins)[:, None], n, axis=1)])
        stay = np.where(np.eye(n) > 0, 0.0, -np.inf)
        moves = np.hstack([np.tile(self.moves, (2, 1)), np.tile(stay, (2, 1))])
        best = seen[0] + (np.tile(self.first, 2) if from_start else 0)
        came = np.zeros((len(seen), 2 * n), np.int64)
        for t in range(1, len(seen)):
            paths = best[:, None] + moves
            came[t] = paths.argmax(axis=0)
            best = paths.max(axis=0) + seen[t]
        states = np.empty(len(seen), np.int64)
        states[-1] = best.argmax()
        for t in range(len(seen) - 1, 0, -1):
            states[t - 1] = came[t, states[t]]
        return states % n, states < n

    def turns(self, rows: list[tuple[str, str | None]], from_start: bool) -> list[list[tuple[int, str]]]:
        """The turns (role, text) of each row (text, label) of a conversation."""
        labels = [_role_of_label(label) for _, label in rows]
        parts = [(i, part, at == 0) for i, (text, _) in enumerate(rows) for at, part in enumerate(split_row(text, labels[i]))]
        named = np.array([part.marker if part.marker >= 0 else labels[i] for i, part, _ in parts])
        features = np.array([text_feature(rows[i][0][part.text : part.end].strip()) for i, part, _ in parts])
        begins = np.array([1.0 if first else BEGINS_TURN[labels[i] < 0] for i, _, first in parts])
        found: list[list[tuple[int, int, int]]] = [[] for _ in rows]
        for (i, part, _), role, begin in zip(parts, *self.path(named, features, begins, from_start)):
            if begin:
                found[i].append((role, part.text, part.end))
            else:
                role, start, _ = found[i][-1]
                found[i][-1] = role, start, part.end
        return [[(role, rows[i][0][start:end].strip()) for role, start, end in turns] for i, turns in enumerate(found)]


def _rows(turns: DataFrame) -> DataFrame:
    """Turns under fixed names. Rows without a conversation are conversations of their own."""
    alone = F.xxhash64(F.lit(1), "turn", "role", "text")
    return turns.select(
        F.col("conv_id").cast("long").alias("conv_id"),
        F.col("turn").cast("long").alias("turn"),
        F.col("role").cast("string").alias("role"),
        F.col("text").cast("string").alias("text"),
    ).withColumn("alone", F.when(F.col("conv_id").isNull(), alone))


def fit_turn_model(turns: DataFrame) -> TurnModel:
    """Counts over neighbouring turns with known labels: a join on the next turn number, no sorting of conversations."""
    labels = [F.when(F.lower(F.trim("role")).isin(*names), F.lit(i)) for i, names in enumerate(SPEAKERS.values())]
    known = _rows(turns).withColumn("state", F.coalesce(*labels)).where("state is not null and conv_id is not null")
    length = F.length("text")
    feature = (
        F.when(F.substring(F.trim("text"), -3, 3).contains("?"), 4).otherwise(0)
        + sum(F.when(length > n, 1).otherwise(0) for n in (80, 300, 1000))
    )
    features = np.zeros((len(ROLES), FEATURES))
    for row in known.groupBy("state", F.coalesce(feature, F.lit(0)).alias("f")).count().collect():
        features[row["state"], row["f"]] = row["count"]
    places = known.groupBy("conv_id", "turn").agg(F.min("state").alias("state"))
    after = places.select("conv_id", (F.col("turn") - 1).alias("turn"), F.col("state").alias("next"))
    first, moves = np.zeros(len(ROLES)), np.zeros((len(ROLES), len(ROLES)))
    for row in places.join(after, ["conv_id", "turn"]).groupBy("state", "next").count().collect():
        moves[row["state"], row["next"]] = row["count"]
    for row in places.where("turn = 0").groupBy("state").count().collect():
        first[row["state"]] = row["count"]
    return TurnModel(first, moves, features)


def _numbered(rows: DataFrame) -> DataFrame:
    """The rows with their number in the conversation; it stays 0 in those that fit in one block."""
    conversation = ["conv_id", "alone"]

    def same(other: DataFrame) -> Column:
        return F.col("conv_id").eqNullSafe(other["large_id"]) & F.col("alone").eqNullSafe(other["large_alone"])

    sizes = rows.groupBy(*conversation).count().where(F.col("count") > BLOCK_ROWS)
    large = sizes.select(F.col("conv_id").alias("large_id"), F.col("alone").alias("large_alone")).checkpoint()
    small = rows.join(F.broadcast(large), same(large), "left_anti").withColumn("number", F.lit(0).cast("long"))
    if large.isEmpty():
        return small
    order = [*conversation, "turn", "text", "role", "tie"]
    ordered = (
        rows.join(F.broadcast(large), same(large), "left_semi").withColumn("tie", F.monotonically_increasing_id())
        .repartitionByRange(*order).sortWithinPartitions(*order).drop("tie")
        .withColumn("part", F.spark_partition_id()).withColumn("place", F.monotonically_increasing_id())
        .checkpoint()
    )
    # One row for each conversation and partition: what to add to a place to get the number.
    earlier = Window.partitionBy(*conversation).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    shifts = (
        ordered.groupBy(*conversation, "part").agg(F.min("place").alias("first"), F.count("*").alias("n"))
        .select(
            F.col("conv_id").alias("large_id"), F.col("alone").alias("large_alone"), F.col("part").alias("large_part"),
            (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first")).alias("shift"),
        )
    )
    numbered = ordered.join(F.broadcast(shifts), same(shifts) & (F.col("part") == F.col("large_part")))
    return small.unionByName(numbered.select(*rows.columns, (F.col("place") + F.col("shift")).alias("number")))


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[list[dict]]:
    """Runs of rows with one conversation and block, from sorted rows."""
    held, key = [], None
    for batch in batches:
        for row in batch.to_pylist():
            if held and (row["conv_id"], row["alone"], row["block"]) != key:
                yield held
                held = []
            key = row["conv_id"], row["alone"], row["block"]
            held.append(row)
    if held:
        yield held


def render(role: str, text: str) -> str:
    return f"<|{role}|>\n{text}\n<|end|>\n"


def format_turns(turns: DataFrame, model: TurnModel) -> DataFrame:
    """One row per recovered turn: conv_id, turn and part (a row may hold several), role, and the canonical text.

    A conversation's canonical form is its rendered turns in order of turn and
    part. Equal turn numbers are ordered by their text, and repeated rows are
    turns of their own. A null text is empty.
    """
    shared = turns.sparkSession.sparkContext.broadcast(model)
    block, within = F.floor(F.col("number") / BLOCK_ROWS), F.col("number") % BLOCK_ROWS
    blocks = F.array_compact(F.array(
        block,
        F.when((within < OVERLAP_ROWS) & (block > 0), block - 1),
        F.when(within >= BLOCK_ROWS - OVERLAP_ROWS, block + 1),
    ))
    dealt = (
        _numbered(_rows(turns)).withColumn("own", block).withColumn("block", F.explode(blocks))
        .repartition("conv_id", "alone", "block")
        .sortWithinPartitions("conv_id", "alone", "block", "turn", "text", "role", "number")
    )

    def run(batches):
        out = []
        for rows in _groups(batches):
            from_start = rows[0]["number"] == 0 and rows[0]["turn"] in (None, 0)
            found = shared.value.turns([(row["text"] or "", row["role"]) for row in rows], from_start)
            for row, turns in zip(rows, found):
                if row["own"] == row["block"]:
                    out += [(row["conv_id"], row["turn"], i, ROLES[role], render(ROLES[role], text)) for i, (role, text) in enumerate(turns)]
            if len(out) > 2000:
                yield _batch(out)
                out = []
        yield _batch(out)

    return dealt.mapInArrow(run, "conv_id long, turn long, part long, role string, rendered string")


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    types = {"conv_id": pa.int64(), "turn": pa.int64(), "part": pa.int64(), "role": pa.string(), "rendered": pa.string()}
    columns = list(zip(*rows)) or [()] * len(types)
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types.values())], names=list(types))
