"""Turn documents into examples that teach a model to fill in the middle.

A text is cut at two token boundaries into prefix, middle and suffix, and the
middle is moved to the end behind markers. Where the cuts fall depends on how
many tokens the text has, so tokens must be counted before anything is cut. To
count repeated passages once, a rolling hash over the last ``WINDOW`` bytes cuts texts into
chunks wherever its low bits are zero. Equal passages then fall into equal
chunks, whatever stands around them. Each task remembers a summary of every
chunk it has seen, found by the chunk's whole content: the number of words, and whether
it begins and ends inside one. Summaries of neighbours combine to the count of
the text and tell which chunk holds a cut, so only there words are looked for.

A token is a word with the white space before it; white space at the end is a
token of its own. White space is the ASCII kind. Null texts are empty and stay
plain, as do texts that hold a marker. Repeated rows are cut alike, and an
empty table stays empty.
"""

from __future__ import annotations

import re
from itertools import islice

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: Of a hundred texts, so many are cut; of a hundred cut ones, so many put the suffix first.
CUT_SHARE, SUFFIX_FIRST_SHARE = 50, 80
SEED = 42
#: Bytes that the rolling hash covers, a power of two; so long are chunks at least. On average they have 2 ** CHUNK_BITS bytes more.
WINDOW, CHUNK_BITS = 32, 9
_BLOCK = 1 << 20
REMEMBERED_BYTES = 1 << 26
_WORD, _SPACE = re.compile(rb"[^\x20\x09-\x0D]+"), re.compile(rb"[\x20\x09-\x0D]")
_SPACES = frozenset(b" \t\n\x0b\x0c\r")
_BASE = 0x9E3779B1
#: A fixed random number for every byte.
_GEAR = np.random.default_rng(1).integers(0, 1 << 32, 256, dtype=np.uint32)


def chunk_ends(text: bytes) -> list[int]:
    """Where chunks of ``text`` end, the end of the text included."""
    ends, last = [], 0
    for at in range(0, len(text), _BLOCK):
        start = max(at - WINDOW + 1, 0)
        rolled = _GEAR[np.frombuffer(text, np.uint8, min(at + _BLOCK, len(text)) - start, start)]
        # Each step doubles the bytes that a hash covers.
        for step in (1 << i for i in range(WINDOW.bit_length() - 1)):
            rolled[step:] += rolled[:-step] * np.uint32(pow(_BASE, step, 1 << 32))
        cuts = np.flatnonzero(rolled >> np.uint32(32 - CHUNK_BITS) == 0) + start + 1
        for cut in cuts[cuts > at].tolist():
            if cut - last >= WINDOW:
                ends.append(cut)
                last = cut
    return ends if last == len(text) else [*ends, len(text)]


class TokenCounter:
    """Counts tokens and finds where they end, with a memory of chunks."""

    def __init__(self):
        self.known: dict[bytes, tuple[int, bool, bool]] = {}
        self.held = 0

    def summary(self, chunk: bytes) -> tuple[int, bool, bool]:
        """Words in the chunk, and whether its first and last byte belong to one."""
        found = self.known.get(chunk)
        if found is None:
            found = len(chunk.split()), chunk[0] not in _SPACES, chunk[-1] not in _SPACES
            self.held += len(chunk)
            if self.held > REMEMBERED_BYTES:
                self.known.clear()
                self.held = len(chunk)
            self.known[chunk] = found
        return found

    def cuts(self, text: bytes, draws: tuple[int, int] | None) -> tuple[int, int | None, int | None]:
        """The number of tokens, and the two cuts that ``draws`` choose among their ends, in code points."""
        if not text:
            return 0, None, None
        starts, begun, words, inside = [0], [0], 0, False
        for end in chunk_ends(text):
            count, opens, closes = self.summary(text[starts[-1]:end])
            words += count - (inside and opens)
            inside = closes
            starts.append(end)
            begun.append(words)
        total = words + (not inside)
        if draws is None:
            return total, None, None
        first, second = sorted(self._end(text, draw % (total + 1), total, starts, begun) for draw in draws)
        before = len(text[:first].decode(errors="replace"))
        return total, before, before + len(text[first:second].decode(errors="replace"))

    @staticmethod
    def _end(text: bytes, token: int, total: int, starts: list[int], begun: list[int]) -> int:
        """Where token number ``token`` ends; ``begun`` says how many words begin before each chunk."""
        if token in (0, total):
            return len(text) if token else 0
        chunk = int(np.searchsorted(begun, token)) - 1
        start = starts[chunk]
        # A word that comes in from the chunk before isn't one that begins here.
        skip = token - begun[chunk] - 1 + (start > 0 and text[start - 1] not in _SPACES and text[start] not in _SPACES)
        word = next(islice(_WORD.finditer(text, start), skip, None))
        return word.end()


def _draw(key: Column, number: int) -> Column:
    """The given one of the 32-bit numbers in the hash ``key``, counted from zero."""
    return F.conv(F.substr(key, F.lit(8 * number + 1), F.lit(8)), 16, 10).cast("long")


def fill_in_middle(docs: DataFrame, seed: int = SEED) -> DataFrame:
    """``docs`` (doc_id, text and more) as ``doc``, with ``n`` tokens, ``form``, ``prefix_chars``, ``middle_chars`` and ``output``.

    ``form`` is ``plain``, ``psm`` (prefix, suffix, middle) or ``spm`` (suffix first). A hash of ``seed`` and doc_id
    decides everything, so reruns and retried tasks agree.
    """
    memory = TokenCounter()

    @F.pandas_udf("n long, first long, second long")
    def cut(texts: pd.Series, one: pd.Series, two: pd.Series) -> pd.DataFrame:
        rows = [memory.cuts(t, None if pd.isna(a) else (int(a), int(b))) for t, a, b in zip(texts, one, two)]
        return pd.DataFrame(rows, columns=["n", "first", "second"]).astype("Int64")

    key = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    marked = F.col("text").contains(PREFIX) | F.col("text").contains(SUFFIX) | F.col("text").contains(MIDDLE)
    form = (F.when((F.col("text") == "") | marked | (_draw(F.col("key"), 2) % 100 >= CUT_SHARE), "plain")
            .when(_draw(F.col("key"), 3) % 100 < SUFFIX_FIRST_SHARE, "spm").otherwise("psm"))
    drawn = lambda i: F.when(F.col("form") != "plain", _draw(F.col("key"), i))
    rows = docs.select(F.struct("*").alias("doc"), F.coalesce("text", F.lit("")).alias("text"), key.alias("key")).withColumn("form", form)
    rows = rows.withColumn("cut", cut(F.col("text").cast("binary"), drawn(0), drawn(1)))
    first, second = F.col("cut.first").cast("int"), F.col("cut.second").cast("int")
    prefix, middle = F.substr("text", F.lit(1), first), F.substr("text", first + 1, second - first)
    suffix = F.substr("text", second + 1)
    output = (F.when(F.col("form") == "psm", F.concat(F.lit(PREFIX), prefix, F.lit(SUFFIX), suffix, F.lit(MIDDLE), middle))
              .when(F.col("form") == "spm", F.concat(F.lit(SUFFIX), suffix, F.lit(PREFIX), prefix, F.lit(MIDDLE), middle)).otherwise(F.col("text")))
    return rows.select("doc", F.col("cut.n").alias("n"), "form", F.col("cut.first").alias("prefix_chars"),
                       (F.col("cut.second") - F.col("cut.first")).alias("middle_chars"), output.alias("output"))


def restore(output: Column, form: Column) -> Column:
    """The text behind an example, from the example alone."""
    def between(start: str, end: str | None) -> Column:
        begin = F.instr(output, start) + len(start)
        return F.substr(output, begin) if end is None else F.substr(output, begin, F.instr(output, end) - begin)

    whole = lambda second, third: F.concat(between(PREFIX, second), between(MIDDLE, None), between(SUFFIX, third))
    return F.when(form == "psm", whole(SUFFIX, MIDDLE)).when(form == "spm", whole(MIDDLE, PREFIX)).otherwise(output)
