"""Encode texts as tokens of a byte-level BPE vocabulary, and decode them again.

A text is cut into words, and each word starts as single bytes. Of all
neighbouring parts, the pair that stands first in the vocabulary's list of
merges is joined, until no neighbours can be. For a short word the parts
and the ranks at the boundaries between them lie side by side in arrays: the
smallest rank is found by a scan, its boundary is deleted, and the ranks at the
two neighbouring boundaries are looked up anew, for many words at once. A scan costs time with the square of the
length, so words above ``SHORT`` bytes keep their ranks in a heap instead, with
the same result.

Common words are encoded once per worker and remembered.

Null texts are empty, an empty text has no tokens, and an empty table stays
empty. Bytes that are no valid text decode to the replacement character.
"""

from __future__ import annotations

import heapq
import json
import os
import re
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

#: How byte-level vocabularies cut a text into words.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
_WORDS = regex.compile(WORDS)
#: The same for texts of ASCII characters alone, which most texts are.
_ASCII_WORDS = re.compile(WORDS.replace(r"^\s\p{L}\p{N}", r"^\sA-Za-z0-9").replace(r"\p{L}", "[A-Za-z]").replace(r"\p{N}", "[0-9]"), re.ASCII)
SHORT = 64
#: Words that a worker remembers before it starts afresh.
REMEMBERED = 600_000
#: Texts of about this many characters leave Arrow memory together, and their new words are encoded side by side.
TOGETHER = 1 << 20
_NEVER = (1 << 31) - 1


def byte_of_char() -> dict[str, int]:
    """The byte behind each character of a vocabulary file: printable ones stand for themselves, the others for 256 and up."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(rest)}


class BytePairs:
    """A vocabulary, read from the JSON text of a tokenizer file."""

    def __init__(self, description: str):
        told = json.loads(description)
        model, cut = told["model"], told["pre_tokenizer"] or {}
        usual = model["type"] == "BPE" and cut.get("type") == "ByteLevel" and cut.get("use_regex", True) and not cut.get("add_prefix_space") and not told["normalizer"]
        if not usual or any(model.get(k) for k in ("dropout", "unk_token", "continuing_subword_prefix", "end_of_word_suffix", "byte_fallback", "ignore_merges")):
            raise ValueError("only plain byte-level BPE vocabularies can be read")
        added = told["added_tokens"]
        if any(t["single_word"] or t["lstrip"] or t["rstrip"] for t in added):
            raise ValueError("added tokens that take in the characters around them can't be read")
        back = byte_of_char()
        raw = lambda token: bytes(back[c] for c in token)
        vocab = {raw(token): number for token, number in model["vocab"].items()}
        pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        #: The token of every byte, the rank of every pair of tokens that can be joined, and what each rank makes.
        self.single = [vocab[bytes([b])] for b in range(256)]
        self.ranks = {vocab[raw(a)] << 32 | vocab[raw(b)]: rank for rank, (a, b) in enumerate(pairs)}
        self.made = [vocab[raw(a) + raw(b)] for a, b in pairs]
        self.keys = np.array(sorted(self.ranks), np.int64)
        self.key_ranks = np.array([self.ranks[k] for k in self.keys.tolist()], np.int32)
        self.marks = {t["content"]: np.int32(t["id"]).tobytes() for t in added}
        self.bytes_of = {number: token for token, number in vocab.items()} | {t["id"]: t["content"].encode() for t in added}
        self.known: dict[str, bytes] = dict(self.marks)

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Ranks of pairs of tokens; a missing neighbour is -1."""
        key = left.astype(np.int64) << 32 | right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where((self.keys[at] == key) & (right >= 0), self.key_ranks[at], _NEVER)

    def merged(self, words: list[bytes]) -> list[bytes]:
        """Tokens of short words, as 32-bit numbers.

        Row by row lie the parts of each word and the ranks at the boundaries between them.
        """
        size = np.array([len(w) for w in words])
        rows, column = np.arange(len(words)), np.arange(size.max() + 1)
        parts = np.full((len(words), len(column)), -1, np.int32)
        parts[column < size[:, None]] = np.array(self.single, np.int32)[np.frombuffer(b"".join(words), np.uint8)]
        ranks = self._rank(parts[:, :-1], parts[:, 1:])
        made, out = np.array(self.made, np.int32), [b""] * len(words)
        while len(rows):
            at = ranks.argmin(axis=1)
            least = ranks[np.arange(len(rows)), at]
            done = least == _NEVER
            if done.any():
                for row, tokens in zip(rows[done].tolist(), parts[done]):
                    out[row] = tokens[tokens >= 0].tobytes()
                rows, parts, ranks, at, least = (x[~done] for x in (rows, parts, ranks, at, least))
            # The boundary goes from both lists; behind it everything moves up.
            here, later = np.arange(len(rows)), column[:-1] >= at[:, None]
            parts[here, at + 1] = made[least]
            parts[:, :-1] = np.where(later, parts[:, 1:], parts[:, :-1])
            parts[:, -1] = -1
            ranks[:, :-1] = np.where(later[:, :-1], ranks[:, 1:], ranks[:, :-1])
            ranks[:, -1] = _NEVER
            ranks[here, at] = self._rank(parts[here, at], parts[here, at + 1])
            before = np.flatnonzero(at)
            ranks[before, at[before] - 1] = self._rank(parts[before, at[before] - 1], parts[before, at[before]])
        return out

    def merged_long(self, word: bytes) -> bytes:
        """The same for one word of any length: the pairs wait in a heap, and those that have changed since are passed over."""
        size, parts = len(word), [self.single[b] for b in word]
        ends, before = list(range(1, size + 1)), list(range(-1, size - 1))
        waiting = []

        def push(start: int) -> None:
            if (middle := ends[start]) < size and (rank := self.ranks.get(parts[start] << 32 | parts[middle])) is not None:
                heapq.heappush(waiting, (rank, start, middle, ends[middle]))

        for start in range(size):
            push(start)
        while waiting:
            rank, start, middle, end = heapq.heappop(waiting)
            if ends[start] != middle or ends[middle] != end:
                continue
            ends[start], ends[middle], parts[start] = end, 0, self.made[rank]
            if end < size:
                before[end] = start
            if before[start] >= 0:
                push(before[start])
            push(start)
        out, at = [], 0
        while at < size:
            out.append(parts[at])
            at = ends[at]
        return np.array(out, np.int32).tobytes()

    def words(self, text: str) -> list[str]:
        """The words of a text; added tokens are words of their own."""
        find = (_ASCII_WORDS if text.isascii() else _WORDS).findall
        if not any(mark in text for mark in self.marks):
            return find(text)
        marks = re.compile("(" + "|".join(map(re.escape, sorted(self.marks, key=len, reverse=True))) + ")")
        return [w for i, part in enumerate(marks.split(text)) for w in ([part] if i % 2 else find(part))]

    def learn(self, words: set[str]) -> None:
        """Encode and remember what isn't known yet."""
        new = words.difference(self.known)
        if len(self.known) + len(new) > REMEMBERED:
            self.known = dict(self.marks)
            new = words.difference(self.known)
        by_width = {}
        for word in new:
            raw = word.encode()
            if len(raw) > SHORT:
                self.known[word] = self.merged_long(raw)
            else:
                by_width.setdefault((len(raw) + 3) // 4, []).append((word, raw))
        for same in by_width.values():
            self.known.update(zip((word for word, _ in same), self.merged([raw for _, raw in same])))

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Token numbers of each text."""
        words = [self.words(t) for t in texts]
        self.learn(set(chain.from_iterable(words)))
        return [np.frombuffer(b"".join(map(self.known.__getitem__, w)), np.int32) for w in words]

    def decode(self, ids: np.ndarray) -> str:
        return b"".join(map(self.bytes_of.__getitem__, ids.tolist())).decode(errors="replace")


class Tokenizer:
    """Encodes and decodes columns with the vocabulary in the file at ``path``, which the driver alone must see."""

    def __init__(self, spark: SparkSession, path: str):
        with open(path, encoding="utf-8") as file:
            # Workers keep it between tasks, with the words that it remembers.
            self._shared = spark.sparkContext.broadcast(BytePairs(file.read()))

    def encode(self, text: Column) -> Column:
        """Token numbers, as an array of int."""
        shared = self._shared

        @F.arrow_udf("array<int>")
        def encoded(texts: pa.Array) -> pa.Array:
            found, group, held = [], [], 0
            for text in texts:
                group.append(text.as_py())
                held += len(group[-1])
                if held >= TOGETHER:
                    found += shared.value.encode(group)
                    group, held = [], 0
            found += shared.value.encode(group)
            ends = np.cumsum([0, *map(len, found)], dtype=np.int32)
            return pa.ListArray.from_arrays(ends, np.concatenate([np.zeros(0, np.int32), *found]))

        return encoded(F.coalesce(text, F.lit("")))

    def decode(self, ids: Column) -> Column:
        """The text of token numbers; null for null."""
        shared = self._shared

        @F.arrow_udf("string")
        def decoded(numbers: pa.Array) -> pa.Array:
            return pa.array((shared.value.decode(n.values.to_numpy()) if n.is_valid else None for n in numbers), pa.string())

        return decoded(ids)


def tokenizer_file(name: str = "byte_bpe_50k.json") -> str:
    """A vocabulary file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
