"""Format conversations for training, with typed content and a loss mask.

A turn holds parts: text, images, audio and documents. Each part is visited in
order. Text is escaped and copied; any other part becomes a numbered
placeholder, its reference is recorded as an attachment, and the number of
tokens it will expand to is estimated from its size. Turns are joined under one
template::

    <|turn|>assistant<|text|>Here it is: <|image:1|><|end|>

A text that holds ``<|`` would forge a marker, so a backslash is put after its
``<`` (and one more where backslashes stand there already); ``read_turns`` takes
it away again. Everything else, including the control strings of other
templates, is plain text here.

The loss mask lists the stretches of the formatted text that a model is trained
on: what assistants say, without markers.

Turns are ordered by turn number, then role and content, null first. Null text
is empty, a null role is an empty name, and rows without a conversation id form
one conversation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from glyphtext.llm.spans import let, running_starts

TRAINED_ROLE = "assistant"
PART_TYPE = "array<struct<type:string,text:string,ref:string,size:bigint>>"
#: Tokens that a part expands to for each unit of its size, and at least: pixels of an image, milliseconds of sound, pages of a document.
TOKENS = {"image": (1 / 784, 64), "audio": (1 / 40, 1), "document": (600.0, 600)}
_TURN, _TEXT, _END = "<|turn|>", "<|text|>", "<|end|>"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*+)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\\\|", r"<$1|")


def text_part(text: Column) -> Column:
    """The content of a turn that is plain text."""
    return F.array(F.struct(F.lit("text").alias("type"), text.alias("text"), F.lit(None).cast("string").alias("ref"), F.lit(None).cast("long").alias("size"))).cast(PART_TYPE)


def _numbered(parts: Column) -> Column:
    """Parts that aren't text, in order, with an ordinal over the whole conversation."""
    attached = F.filter(parts, lambda p: ~p["type"].eqNullSafe("text"))
    expands = lambda p: F.coalesce(*[
        F.when(p["type"] == kind, F.greatest(F.ceil(F.coalesce(p["size"], F.lit(0)) * each), F.lit(least))) for kind, (each, least) in TOKENS.items()], F.lit(1))
    return F.transform(attached, lambda p, i: F.struct(
        (i + 1).alias("ordinal"), p["type"].alias("type"), p["ref"].alias("ref"), expands(p).cast("long").alias("tokens")))


def format_chats(turns: DataFrame) -> DataFrame:
    """One row per conversation from rows of (conv_id, turn, role, parts).

    Returns conv_id, ``formatted``, ``loss`` (array of start and end in code
    points, one for each trained turn), ``attachments`` (ordinal, type, ref,
    tokens) and their ``attached_tokens``.
    """
    said = turns.select("conv_id", F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("parts", F.array().cast(PART_TYPE)).alias("parts")).alias("t"))
    chats = said.groupBy("conv_id").agg(F.array_sort(F.collect_list("t")).alias("turns"))
    other = lambda parts: F.size(F.filter(parts, lambda p: ~p["type"].eqNullSafe("text")))
    first = running_starts(F.transform("turns", lambda t: other(t["parts"])))

    def content(parts: Column, before: Column) -> Column:
        place = lambda i: before + other(F.slice(parts, 1, i + 1))
        return F.array_join(F.transform(parts, lambda p, i: F.when(p["type"].eqNullSafe("text"), F.coalesce(escape(p["text"]), F.lit("")))
                                        .otherwise(F.concat(F.lit("<|"), escape(F.coalesce(p["type"], F.lit("part"))), F.lit(":"), place(i).cast("string"), F.lit("|>")))), "")

    shown = let(first, lambda starts: F.transform("turns", lambda t, i: F.struct(
        F.concat(F.lit(_TURN), escape(t["role"]), F.lit(_TEXT)).alias("head"), content(t["parts"], starts[i]).alias("content"), (t["role"] == TRAINED_ROLE).alias("trained"))))
    length = lambda s: F.length(s["head"]) + F.length(s["content"]) + len(_END)
    mask = let(running_starts(F.transform("shown", length)), lambda starts: F.transform("shown", lambda s, i: F.struct(
        (starts[i] + F.length(s["head"])).alias("start"), (starts[i] + F.length(s["head"]) + F.length(s["content"])).alias("end"), s["trained"].alias("trained"))))
    return (
        chats.withColumn("shown", shown)
        .withColumn("attachments", _numbered(F.flatten(F.transform("turns", lambda t: t["parts"]))))
        .select(
            "conv_id", F.array_join(F.transform("shown", lambda s: F.concat(s["head"], s["content"], F.lit(_END))), "").alias("formatted"),
            F.transform(F.filter(mask, lambda m: m["trained"]), lambda m: F.struct(m["start"].alias("start"), m["end"].alias("end"))).alias("loss"),
            "attachments", F.aggregate("attachments", F.lit(0).cast("long"), lambda n, a: n + a["tokens"]).alias("attached_tokens"))
    )


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation: array of (role, text, start), where ``start`` is where the raw content begins."""
    pieces = F.filter(F.split(formatted, r"<\|turn\|>", -1), lambda p, i: i > 0)
    head = lambda p: F.substring_index(p, _TEXT, 1)
    body = lambda p: F.substr(p, F.length(head(p)) + len(_TEXT) + 1, F.length(p) - F.length(head(p)) - len(_TEXT) - len(_END))
    return let(pieces, lambda ps: let(running_starts(F.transform(ps, lambda p: F.length(p) + len(_TURN))), lambda starts: F.transform(
        ps, lambda p, i: F.struct(unescape(head(p)).alias("role"), unescape(body(p)).alias("text"), (starts[i] + len(_TURN) + F.length(head(p)) + len(_TEXT)).alias("start")))))


def masked_text(formatted: Column, loss: Column) -> Column:
    """The unescaped text under the loss mask, stretch after stretch.

    The formatted text is cut into characters once, so long conversations with many turns stay linear.
    """
    cut = lambda chars: F.array_join(F.transform(loss, lambda m: unescape(F.array_join(F.slice(chars, m["start"] + 1, m["end"] - m["start"]), ""))), "")
    return let(F.split(formatted, ""), cut)
