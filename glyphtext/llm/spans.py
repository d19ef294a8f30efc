"""Positions of pattern matches, as column expressions.

Spark returns the text of all matches but not where they lie. Here every match
is fenced with a control character, the text is split there, and the running
lengths of the pieces give each match its start and end in code points.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

_FENCE = "\u0001"
_STAND_IN = "\u0002"
_BLOCK = 256
_SPACE_CHARS = " \t\n\u000b\f\r"
SPACES = r"[\x20\x09-\x0D]+"

#: One found span; ``before`` is the text between the previous match of the same pattern and this one.
SPAN_TYPE = "array<struct<kind:string,start:int,end:int,value:string,before:string>>"


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often it is referred to."""
    return F.transform(F.array(value), use)[0]


def space_words(text: Column) -> Column:
    """The words between ASCII white space; none for null, empty and blank texts."""
    trimmed = F.btrim(text, F.lit(_SPACE_CHARS))
    return F.when(F.length(trimmed) > 0, F.split(trimmed, SPACES)).otherwise(F.array().cast("array<string>"))


def running(values: Column, first: Column, merge: Callable[[Column, Column], Column]) -> Column:
    """For each entry, ``merge`` folded over ``first`` and all entries before it; ``merge`` is associative.

    Folds run inside blocks of 256 entries and over the blocks, so that an array
    of a million entries costs some hundred million copied numbers rather than
    the square of its size.
    """
    fold = lambda block, start: F.aggregate(block, F.array(start), lambda acc, x: F.concat(acc, F.array(merge(F.element_at(acc, -1), x))))
    before = lambda block, start: let(fold(block, start), lambda s: F.slice(s, 1, F.size(block)))
    blocks = lambda all_: F.transform(
        F.sequence(F.lit(0), F.floor((F.size(all_) - 1) / _BLOCK).cast("int")), lambda b: F.slice(all_, b * _BLOCK + 1, _BLOCK))
    whole = lambda block: F.aggregate(F.slice(block, 2, _BLOCK), block[0], merge)
    filled = let(let(values, blocks), lambda bs: let(
        before(F.transform(bs, whole), first), lambda firsts: F.flatten(F.transform(bs, lambda b, i: before(b, firsts[i])))))
    return F.when(F.size(values) > 0, filled).otherwise(F.slice(F.array(first), 1, 0))


def running_starts(lengths: Column) -> Column:
    """The sum of all lengths before each entry."""
    return let(lengths, lambda x: running(x, F.lit(0), lambda a, b: a + b))


def find_spans(text: Column, kind: str, pattern: str) -> Column:
    """All leftmost non-overlapping matches of ``pattern``, in order, as ``SPAN_TYPE``.

    Starts and ends count code points, ends are exclusive. A pattern must not
    match the control characters U+0001 and U+0002 or tell them apart. Null
    text has no spans.
    """
    fenced = F.regexp_replace(F.replace(text, F.lit(_FENCE), F.lit(_STAND_IN)), f"(?:{pattern})", f"{_FENCE}$0{_FENCE}")

    def spans(pieces: Column) -> Column:
        found = lambda starts: F.transform(
            F.sequence(F.lit(1), F.size(pieces) - 2, F.lit(2)),
            lambda i: F.struct(
                F.lit(kind).alias("kind"), starts[i].alias("start"), (starts[i] + F.length(pieces[i])).alias("end"),
                pieces[i].alias("value"), pieces[i - 1].alias("before"),
            ),
        )
        return F.when(F.size(pieces) > 1, let(running_starts(F.transform(pieces, F.length)), found))

    return F.coalesce(let(F.split(fenced, _FENCE, -1), spans), F.array().cast(SPAN_TYPE))


def span_list(spans: Column) -> Column:
    """``kind:start:end`` of each span, comma-joined in the order of the array."""
    label = lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))
    return F.array_join(F.transform(spans, label), ",")


def by_position(spans: Column, kinds: list[str]) -> Column:
    """Spans by start, then in the order of ``kinds``, then by end."""
    keyed = F.transform(spans, lambda s: F.struct(
        s["start"].alias("start"), F.array_position(F.lit(kinds), s["kind"]).alias("rank"), s["end"].alias("end"), s.alias("span")))
    return F.transform(F.array_sort(keyed), lambda k: k["span"])


def replace_spans(text: Column, spans: Column, mark: Callable[[Column], Column]) -> Column:
    """``text`` with ``mark(span)`` in place of each span; ``spans`` are sorted by start and may overlap.

    Of overlapping spans, each covers what the earlier ones left, and one that
    lies inside them leaves no mark.
    """

    def rebuilt(chars: Column) -> Column:
        covered = running(F.transform(spans, lambda s: s["end"]), F.lit(0), lambda a, b: F.greatest(a, b))
        part = lambda start, end: F.array_join(F.slice(chars, start + 1, F.greatest(end - start, F.lit(0))), "")
        marked = lambda upto: F.concat(
            F.array_join(F.transform(spans, lambda s, i: F.concat(
                part(upto[i], s["start"]), F.when(s["end"] > upto[i], mark(s)).otherwise(F.lit("")))), ""),
            part(F.array_max(F.transform(spans, lambda s: s["end"])), F.size(chars)))
        return let(covered, marked)

    return F.when(F.size(spans) > 0, let(F.split(text, ""), rebuilt)).otherwise(text)
