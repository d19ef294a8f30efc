"""L-BFGS over distributed rows.

Every objective evaluation is one Spark job in which each task sums the loss and
gradient of its rows. Several searches advance in lockstep, so one pass over the
data serves all of them. Only the parameter vectors live on the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

# Numbers in one shuffled part of a summed vector: 32 KB.
SLICE = 4096


def summed(rows: DataFrame, length: int, members: list[int],
           partial: Callable[[Iterator[pa.RecordBatch]], dict[int, np.ndarray]]) -> dict[int, np.ndarray]:
    """One vector of ``length`` per member, added up over all tasks; ``partial`` makes those of one task.

    Vectors are shuffled in slices, so many tasks share the adding. The parts of
    a slice are added in the order of their tasks: equal input gives equal sums.
    """
    def slices(batches):
        task = TaskContext.get().partitionId()
        for m, vector in partial(batches).items():
            held = [at for at in range(0, length, SLICE) if vector[at:at + SLICE].any()]
            yield pa.RecordBatch.from_pydict({
                "member": pa.array([m] * len(held), pa.int32()), "at": pa.array(held, pa.int32()), "task": pa.array([task] * len(held), pa.int32()),
                "part": pa.array([vector[at:at + SLICE].tobytes() for at in held], pa.binary())})

    def add(batches):
        sums = {}
        for batch in batches:
            for m, at, part in zip(*(batch.column(c).to_pylist() for c in ("member", "at", "part"))):
                piece = np.frombuffer(part)
                sums[m, at] = sums[m, at] + piece if (m, at) in sums else piece
        for (m, at), total in sums.items():
            yield pa.RecordBatch.from_pydict({"member": pa.array([m], pa.int32()), "at": pa.array([at], pa.int32()),
                                              "part": [total.tobytes()]})

    added = (rows.mapInArrow(slices, "member int, at int, task int, part binary").repartition("member", "at")
             .sortWithinPartitions("task").mapInArrow(add, "member int, at int, part binary"))
    out = {m: np.zeros(length) for m in members}
    for r in added.collect():
        out[r["member"]][r["at"]:r["at"] + SLICE] = np.frombuffer(r["part"])
    return out


@dataclass
class Search:
    """One member's L-BFGS state."""

    params: np.ndarray
    value: float
    grad: np.ndarray
    s_hist: list = field(default_factory=list)
    y_hist: list = field(default_factory=list)
    rounds: int = 0
    done: bool = False


def _direction(st: Search) -> tuple[np.ndarray, float]:
    q = st.grad.copy()
    alphas = []
    for s, yv in zip(reversed(st.s_hist), reversed(st.y_hist)):
        a = np.dot(s, q) / np.dot(yv, s)
        alphas.append(a)
        q -= a * yv
    if st.y_hist:
        q *= np.dot(st.s_hist[-1], st.y_hist[-1]) / np.dot(st.y_hist[-1], st.y_hist[-1])
    else:
        q /= max(np.linalg.norm(q), 1e-12)
    for (s, yv), a in zip(zip(st.s_hist, st.y_hist), reversed(alphas)):
        q += (a - np.dot(yv, q) / np.dot(yv, s)) * s
    slope = -float(np.dot(st.grad, q))
    if slope >= 0:
        st.s_hist, st.y_hist = [], []
        return -st.grad, -float(np.dot(st.grad, st.grad))
    return -q, slope


def minimise(evaluate: Callable[[dict[int, np.ndarray]], dict[int, tuple[float, np.ndarray]]], starts: dict[int, np.ndarray],
             max_rounds: int = 200, rel_tol: float = 1e-6, memory: int = 10) -> dict[int, Search]:
    """Search from ``starts``; ``evaluate`` gives the objective and its gradient at one point per member.

    A member stops when its objective changes by less than ``rel_tol`` relative
    between rounds, or after ``max_rounds`` rounds.
    """
    first = evaluate(starts)
    states = {m: Search(starts[m], v, g) for m, (v, g) in first.items()}
    while any(not st.done for st in states.values()):
        active = [m for m, st in states.items() if not st.done]
        pending = {m: (*_direction(states[m]), 1.0) for m in active}
        accepted = {}
        while pending:
            trials = {m: states[m].params + step * d for m, (d, _, step) in pending.items()}
            results = evaluate(trials)
            nxt = {}
            for m, (d, slope, step) in pending.items():
                value, grad = results[m]
                if value <= states[m].value + 1e-4 * step * slope or step < 1e-10:
                    accepted[m] = (trials[m], value, grad)
                else:
                    nxt[m] = (d, slope, step * 0.5)
            pending = nxt
        for m, (point, value, grad) in accepted.items():
            st = states[m]
            s, yv = point - st.params, grad - st.grad
            if np.dot(s, yv) > 1e-12:
                st.s_hist.append(s)
                st.y_hist.append(yv)
                if len(st.s_hist) > memory:
                    st.s_hist.pop(0)
                    st.y_hist.pop(0)
            change = abs(st.value - value) / max(abs(st.value), 1e-12)
            st.params, st.value, st.grad = point, value, grad
            st.rounds += 1
            st.done = change < rel_tol or st.rounds >= max_rounds
    return states
