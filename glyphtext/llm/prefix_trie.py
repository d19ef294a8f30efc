"""The prefix trie of conversations: what they share from their first turn on.

Every distinct sequence of first turns is a node. A model that has read a node
once needs not read it again for the other conversations that begin alike, so the trie
tells how much a shared cache saves and in which order to visit conversations.

Every turn is named by a 128-bit hash of role and text. Conversations are dealt
out in the order of their turn names, so those that begin alike lie together. Each
shard lays the names out as a matrix, padded where conversations are shorter,
and sorts its rows. A node begins where a column differs from the row above, or an
earlier column did: one running OR over the columns gives the nodes of every depth, and sums over
stretches of rows give their figures. Only the nodes of a shard's first and last
row can go on in another shard. These few are put together at the end.

Turns are ordered by turn number, null first; turns of one number by role and then by name. Null roles and texts
are empty, and rows without a conversation id form one conversation. A repeated
conversation row counts as a conversation of its own. An empty table has no
nodes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from glyphtext.operators.joins import join_bounded
from glyphtext.session import land

TURNS_PER_SHARD = 1_000_000
#: Columns of a matrix; longer conversations go on in the next one.
WIDTH = 32
#: Stands below all names, where a conversation has ended, and for a missing conversation id.
_NONE = -(1 << 63)
_NODE = "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long"
#: Open nodes may go on in other shards, and ``node`` names them; ``parent`` names an open parent.
_PART = f"{_NODE}, size long, ends string, node binary, parent binary"


def turn_sequences(turns: DataFrame) -> DataFrame:
    """One row per conversation from rows of (conv_id, turn, role, text): conv_id and ``turns``, the name (a, b) and length of each."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    name = lambda seed: F.greatest(F.xxhash64(F.lit(seed), role, text), F.lit(_NONE + 1))
    said = turns.select("conv_id", F.struct("turn", role.alias("role"), name(1).alias("a"), name(2).alias("b"), F.length(text).alias("size")).alias("t"))
    ordered = F.transform(F.array_sort(F.collect_list("t")), lambda t: F.struct(t["a"].alias("a"), t["b"].alias("b"), t["size"].alias("size")))
    return said.groupBy("conv_id").agg(ordered.alias("turns"))


class _Shard:
    """Conversations of one shard, sorted by their turn names and then by id."""

    def __init__(self, batches: list[pa.RecordBatch]):
        table = pa.Table.from_batches(batches).combine_chunks()
        turns = table["turns"].combine_chunks()
        self.a, self.b, self.size = (turns.flatten().field(i).to_numpy(zero_copy_only=False) for i in range(3))
        conv, count = table["conv_id"].to_numpy(), np.diff(turns.offsets.to_numpy())
        start = np.cumsum(count) - count
        order = np.argsort(conv, kind="stable")
        # Later columns first: every sort keeps the order of rows that are equal so far.
        for left in range((max(count.max(), 1) - 1) // WIDTH * WIDTH, -1, -WIDTH):
            longer = count[order] > left
            rows = order[longer]
            a, b = self._matrices(start[rows] + left, count[rows] - left)
            order = np.concatenate([order[~longer], rows[np.lexsort([m[:, i] for i in reversed(range(WIDTH)) for m in (b, a)])]])
        self.conv, self.count, self.start = conv[order], count[order], start[order]

    def _matrices(self, start: np.ndarray, count: np.ndarray) -> list[np.ndarray]:
        """Both halves of the names of up to ``WIDTH`` turns of every row, padded."""
        column = np.arange(WIDTH)
        held = column < count[:, None]
        place = np.where(held, start[:, None] + column, 0)
        return [np.where(held, x[place] if len(x) else _NONE, _NONE) for x in (self.a, self.b)]

    def first_new(self) -> np.ndarray:
        """The smallest depth at which each row begins a node of its own; above its length if it repeats the row before."""
        first = self.count + 1
        first[0] = 0
        same, left = np.arange(1, len(first)), 0
        while len(same := same[self.count[same] > left]):
            here, above = (self._matrices(self.start[r] + left, self.count[r] - left) for r in (same, same - 1))
            new = np.logical_or.accumulate((here[0] != above[0]) | (here[1] != above[1]), axis=1)
            told = new[:, -1]
            first[same[told]] = np.minimum(left + 1 + new[told].argmax(axis=1), first[same[told]])
            same, left = same[~told], left + WIDTH
        return first

    def path(self, row: int) -> list[bytes]:
        """A name for the node at every depth of one row."""
        digest, names = hashlib.sha256(), []
        turns = slice(self.start[row], self.start[row] + self.count[row])
        for pair in [b"", *np.stack([self.a[turns], self.b[turns]], axis=1)]:
            digest.update(bytes(pair))
            names.append(digest.digest())
        return names

    def nodes(self) -> Iterator[pd.DataFrame]:
        """Nodes of every depth, deepest first, as ``_PART``."""
        rows, first, last = [np.arange(len(self.conv))], self.first_new(), len(self.conv) - 1
        while len(deeper := rows[-1][self.count[rows[-1]] >= len(rows)]):
            rows.append(deeper)
        names = ["" if c == _NONE else str(c) for c in self.conv.tolist()]
        ends = [self.path(0), self.path(last)]
        leaves, saved, children = (np.zeros(last + 1, np.int64) for _ in range(3))
        below = None
        for depth in range(len(rows) - 1, -1, -1):
            here = rows[depth]
            begin = np.flatnonzero(first[here] <= depth)
            top = here[begin]
            total = lambda x: np.add.reduceat(x[here], begin)
            open_ = np.zeros(len(top), bool)
            node = np.full(len(top), None)
            for at, row, path in ((0, 0, ends[0]), (-1, last, ends[1])):
                if here[at] == row:
                    open_[at], node[at] = True, path[depth]
            n, low, size = total(np.ones(last + 1, np.int64)), np.minimum.reduceat(self.conv[here], begin), self.size[self.start[top] + depth - 1] if depth else np.zeros(1, np.int64)
            inner, ended = total(children), total((self.count == depth).astype(np.int64))
            leaves[top[~open_ & (inner == 0)]] += 1
            saved[top[~open_]] += ((n - 1) * size)[~open_]
            if below is not None:
                parent = np.searchsorted(top, below.pop("top"), side="right") - 1
                yield pd.DataFrame(below | {"parent_conv_id": low[parent], "parent": node[parent]})
            below = {
                "top": top, "conv_id": low, "depth": depth, "n_convs": n, "n_children": inner, "n_leaves": total(leaves), "saved_tokens": total(saved), "size": size,
                "ends": [",".join(names[t:t + e]) if e else None for t, e in zip(top.tolist(), ended.tolist())], "node": node}
            children[:] = 0
            children[top[~open_]] = 1
        del below["top"]
        yield pd.DataFrame(below | {"parent_conv_id": _NONE, "parent": None})


def _parts(batches: Iterator[pa.RecordBatch], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    if held := [b for b in batches if len(b)]:
        for nodes in _Shard(held).nodes():
            yield pa.RecordBatch.from_pandas(nodes, schema, preserve_index=False)


def _joined(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Figures of the open nodes, each summed over its shards, with what open nodes below them add."""
    if not (held := list(frames)):
        return
    nodes = pd.concat(held).sort_values("depth", ascending=False, ignore_index=True)
    place = {name: i for i, name in enumerate(nodes["node"])}
    above = [place.get(p) for p in nodes["parent"]]
    n, size, conv, children = (nodes[c].tolist() for c in ("n_convs", "size", "conv_id", "n_children"))
    leaves, saved = [0] * len(n), [0] * len(n)
    for i, up in enumerate(above):
        leaves[i] += children[i] == 0
        saved[i] += (n[i] - 1) * size[i]
        if up is not None:
            children[up] += 1
            leaves[up] += leaves[i]
            saved[up] += saved[i]
    yield nodes.assign(n_children=children, n_leaves=nodes["n_leaves"] + leaves, saved_tokens=nodes["saved_tokens"] + saved,
                       parent_conv_id=[_NONE if up is None else conv[up] for up in above])


def _digests(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """SHA-256 of all ``ends`` of a node, comma-joined, from rows sorted by node; a node may cross batches."""
    name, digest = None, None
    for frame in frames:
        for node, ends in zip(frame["node"], frame["ends"]):
            if node == name:
                digest.update(b",")
            elif name is not None:
                yield pd.DataFrame({"node": [name], "ends_sha256": [digest.hexdigest()]})
            if node != name:
                name, digest = node, hashlib.sha256()
            digest.update(ends.encode())
    if name is not None:
        yield pd.DataFrame({"node": [name], "ends_sha256": [digest.hexdigest()]})


def prefix_trie(sequences: DataFrame, turns_per_shard: int = TURNS_PER_SHARD) -> DataFrame:
    """One row per node of the trie over ``sequences`` (conv_id, turns), as ``turn_sequences`` gives them.

    Returns conv_id (the smallest of the conversations that begin with the node), depth, parent_conv_id (null above the root), n_convs,
    n_children, n_leaves below it, saved_tokens (characters that need no second reading in the node and all below it),
    and ends_sha256, a digest of the ids of all conversations that end at the node.
    """
    spark = sequences.sparkSession
    sequences = land(sequences.select(F.coalesce("conv_id", F.lit(_NONE)).alias("conv_id"), "turns"), "trie_sequences")
    turns = sequences.agg(F.sum(F.size("turns"))).first()[0] or 0
    shards = max(int(spark.conf.get("spark.sql.shuffle.partitions")), 1 + turns // turns_per_shard)
    schema = pa.schema([(name, {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}[kind]) for name, kind in (c.split() for c in _PART.split(", "))])
    parts = land(sequences.repartitionByRange(shards, "turns", "conv_id").mapInArrow(lambda batches: _parts(batches, schema), _PART), "trie_parts")

    open_ = parts.where(F.col("node").isNotNull())
    summed = open_.groupBy("node", "parent", "depth", "size").agg(
        F.min("conv_id").alias("conv_id"), *[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")])
    # Two rows of every shard: few enough for one task at any size.
    names = ", ".join([_NODE, "node binary"])
    whole = land(summed.coalesce(1).mapInPandas(lambda frames: (f[[c.split()[0] for c in names.split(", ")]] for f in _joined(frames)), names), "trie_open_nodes")
    # Shards hold the ids of equal conversations in ascending order, one stretch each.
    pieces = open_.where(F.col("ends").isNotNull()).select("node", "conv_id", "depth", "ends", F.substring_index("ends", ",", 1).try_cast("long").alias("from"))
    digests = pieces.repartition("node").sortWithinPartitions("node", "from").select("node", "ends").mapInPandas(_digests, "node binary, ends_sha256 string")

    columns = [c.split()[0] for c in _NODE.split(", ")]
    nothing = F.sha2(F.lit(""), 256)
    tops = whole.select(F.col("node").alias("parent"), F.col("conv_id").alias("top"))
    inner = join_bounded(parts.where(F.col("node").isNull()), tops, "parent", "left", max_rows=whole.count())
    inner = inner.withColumn("parent_conv_id", F.coalesce("top", "parent_conv_id")).select(*columns, F.coalesce(F.sha2("ends", 256), nothing).alias("ends_sha256"))
    outer = whole.join(digests, "node", "left").select(*columns, F.coalesce("ends_sha256", nothing).alias("ends_sha256"))
    known = lambda c: F.nullif(F.col(c), F.lit(_NONE)).alias(c)
    return inner.unionAll(outer).select(*[known(c) if c.endswith("conv_id") else c for c in columns], "ends_sha256")
