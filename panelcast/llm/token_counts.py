"""Exact token counts of texts and of all their prefixes.

A byte-pair encoding is a chain of tokens in which every neighbouring pair is
stable: encoding the two tokens' bytes gives the same two tokens again. The
encoding of a prefix is the only such chain that ends there. One pass over a
word therefore finds the last token, and the token count, at every prefix from
the counts at shorter prefixes; no prefix is encoded on its own.

A text is read in units of white space followed by other characters. A token
never spans two units, so the count at a prefix is the count of the whole units
before it plus the count inside its own unit. Truncating to a token budget looks
up the last unit that still begins within the budget, then the place inside it.
Each Python worker remembers the totals of frequent units.
"""

from __future__ import annotations

import json
import re
from functools import cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.llm.texts import map_arrow, pieces

#: How a byte-level vocabulary splits a text before merging bytes.
WORD_PATTERN = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
#: White space as Unicode defines it.
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
UNIT = re.compile(rf"[{SPACE}]*[^{SPACE}]+|[{SPACE}]+")
LEADING_SPACE = re.compile(rf"[{SPACE}]*")
#: Characters of the units whose totals a Python worker remembers; where words are not spaced, a unit can be a whole text.
REMEMBERED_CHARS = 16_000_000


def _byte_of_symbol() -> dict[str, int]:
    """Vocabulary files write printable bytes as themselves and the others, in order, from U+0100 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class PrefixCounter:
    """Token counts under one byte-level vocabulary file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            stored = json.load(file)
        plain = _byte_of_symbol()
        specials = {t["content"] for t in stored["added_tokens"]}

        def as_bytes(symbols: str) -> bytes:
            return bytes(plain[c] for c in symbols)

        pairs = (m.split(" ") if isinstance(m, str) else m for m in stored["model"]["merges"])
        self.rank = {(as_bytes(a), as_bytes(b)): i for i, (a, b) in enumerate(pairs)}
        self.tokens = {as_bytes(t) for t in stored["model"]["vocab"] if t not in specials}
        self.endings = {t[i:] for t in self.tokens for i in range(len(t))}
        self.special = re.compile("|".join(map(re.escape, sorted(specials, key=len, reverse=True))) or "(?!)")
        self.stable: dict[tuple[bytes, bytes], bool] = {}
        self.totals: dict[str, int] = {}
        self.remembered = 0
        self.previous, self.last, self.counts = b"", [b""], [0]

    def merge(self, word: bytes) -> list[bytes]:
        """The tokens of a word, by applying the merges in the order of their rank."""
        parts = [word[i : i + 1] for i in range(len(word))]
        while len(parts) > 1:
            ranks = [self.rank.get(pair, 1 << 60) for pair in zip(parts, parts[1:])]
            lowest = min(ranks)
            if lowest == 1 << 60:
                break
            at = ranks.index(lowest)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def is_stable(self, before: bytes, token: bytes) -> bool:
        pair = before, token
        if pair not in self.stable:
            if len(self.stable) > 2_000_000:
                self.stable.clear()
            self.stable[pair] = self.merge(before + token) == ([before, token] if before else [token])
        return self.stable[pair]

    def word_counts(self, word: bytes) -> list[int]:
        """The token count at each prefix of a word, from one byte to the whole.

        What the word shares with the one before it is not worked out again, so sorted words cost little.
        """
        if len(word) == 1:
            return [1]
        shared, last, counts = 0, self.last, self.counts
        for a, b in zip(word, self.previous):
            if a != b:
                break
            shared += 1
        del last[shared + 1 :], counts[shared + 1 :]
        self.previous = word
        tokens, stable = self.tokens, self.stable
        for end in range(shared + 1, len(word) + 1):
            for start in range(end - 1, -1, -1):
                token = word[start:end]
                if token in tokens:
                    fits = stable.get((last[start], token))
                    if fits is None:
                        fits = self.is_stable(last[start], token)
                    if fits:
                        last.append(token)
                        counts.append(counts[start] + 1)
                        break
                elif token not in self.endings:
                    self.previous = word[: end - 1]
                    raise ValueError("the vocabulary lacks a byte")
        return counts[1:]

    def unit_counts(self, unit: str) -> list[int]:
        """The token count at each prefix of a unit, in bytes."""
        lead = LEADING_SPACE.match(unit)[0]
        counts = self.word_counts(lead.encode()) if lead else []
        before, seen, at = 0, 0, 0

        def add(inside: list[int]) -> None:
            nonlocal seen
            for count in inside:
                seen += 1
                if seen > len(counts):
                    counts.append(count)

        for special in [*self.special.finditer(unit), None]:
            words, last = WORD_PATTERN.findall(unit[at : special.start() if special else len(unit)]), 0
            for word in words:
                inside = self._growing_word(word)
                add([before + count for count in inside])
                last = inside[-1]
                before += last
            if special:
                # Until it is complete, a special token is plain text that may lengthen the word before it.
                word, name = words[-1] if words else "", special[0]
                for end in range(1, len(name)):
                    grown = sum(self.word_counts(w.encode())[-1] for w in WORD_PATTERN.findall(word + name[:end]))
                    add([before - last + grown] * len(name[end - 1].encode()))
                before += 1
                add([before] * len(name[-1].encode()))
                at = special.end()
        return counts

    def _growing_word(self, word: str) -> list[int]:
        """The token count at each prefix of a word; a contraction such as 're is two words until it is complete."""
        if word[0] != "'" or not word[1:].isalpha():
            return self.word_counts(word.encode())
        return [sum(self.word_counts(w.encode())[-1] for w in WORD_PATTERN.findall(word[:end])) for end in range(1, len(word) + 1)]

    def _direct(self, text: str) -> int:
        """The count of a text whose words may change as it grows: contractions and special tokens."""
        plain = self.special.split(text)
        return len(plain) - 1 + sum(self.word_counts(w.encode())[-1] for part in plain for w in WORD_PATTERN.findall(part))

    def total(self, unit: str) -> int:
        if "'" in unit or self.special.search(unit):
            return self._direct(unit)
        return sum(self.word_counts(w.encode())[-1] for w in WORD_PATTERN.findall(unit))

    def learn(self, texts: list[str]) -> list[list[str]]:
        """The units of each text; the totals of all of them are known afterwards."""
        units = [UNIT.findall(text) for text in texts]
        known = self.totals
        if self.remembered > REMEMBERED_CHARS:
            known.clear()
            self.remembered = 0
        for unit in sorted({u for line in units for u in line if u not in known}):
            known[unit] = self.total(unit)
            self.remembered += len(unit)
        return units

    def unit_totals(self, units: list[str]) -> np.ndarray:
        return np.fromiter(map(self.totals.__getitem__, units), np.int64, len(units))

    def prefix_counts(self, text: str) -> np.ndarray:
        """The token count at each prefix of a text, in bytes; inside a character it is that of the bytes so far."""
        (units,) = self.learn([text])
        totals = self.unit_totals(units)
        before = np.cumsum(totals) - totals
        return np.concatenate([np.array(self.unit_counts(u)) + b for u, b in zip(units, before)] or [np.empty(0, np.int64)])

    def cut(self, units: list[str], totals: np.ndarray, limit: int) -> int:
        """The bytes of the longest prefix, in whole characters, that has at most `limit` tokens."""
        ends = np.cumsum(totals)
        if not len(ends) or ends[-1] <= limit:
            return sum(len(u.encode()) for u in units)
        at = int(np.searchsorted(ends, limit, side="right"))
        whole = sum(len(u.encode()) for u in units[:at])
        before, place, best = int(ends[at] - totals[at]), 0, 0
        counts = self.unit_counts(units[at])
        for character in units[at]:
            place += len(character.encode())
            if before + counts[place - 1] <= limit:
                best = place
        return whole + best


@cache
def prefix_counter(path: str) -> PrefixCounter:
    return PrefixCounter(path)


def count_tokens(docs: DataFrame, vocabulary: str, limit: int = 1024, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: bytes, tokens, whether it has more than `limit` tokens, and the bytes that fit within `limit`.

    A null text counts as empty, and repeated rows are counted alike. `vocabulary` is the path of a byte-level
    tokenizer file that every executor can read.
    """

    def run(batches):
        counter = prefix_counter(vocabulary)
        for batch in batches:
            for piece in pieces(batch, 1):
                rows = []
                texts = [text or "" for text in piece.column(1).to_pylist()]
                for text, units in zip(texts, counter.learn(texts)):
                    totals = counter.unit_totals(units)
                    n, size = int(totals.sum()), len(text.encode())
                    rows.append((size, n, n > limit, counter.cut(units, totals, limit) if n > limit else size))
                columns = [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int64(), pa.bool_(), pa.int64()))]
                yield pa.RecordBatch.from_arrays(
                    [piece.column(0), *columns], names=["doc_id", "n_bytes", "n_tokens", "over_limit", "bytes_within_limit"]
                )

    columns = [F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")]
    return map_arrow(docs, columns, run, "doc_id long, n_bytes long, n_tokens long, over_limit boolean, bytes_within_limit long")


def prefix_counts(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document, the token count at every prefix: element i is the count of the first i + 1 bytes."""

    def run(batches):
        counter = prefix_counter(vocabulary)
        for batch in batches:
            for piece in pieces(batch, 1):
                counts = [counter.prefix_counts(t or "") for t in piece.column(1).to_pylist()]
                yield pa.RecordBatch.from_arrays([piece.column(0), pa.array(counts, pa.list_(pa.int64()))], names=["doc_id", "counts"])

    return map_arrow(docs, [F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")], run, "doc_id long, counts array<long>")
