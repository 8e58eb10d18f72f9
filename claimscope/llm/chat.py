"""Chat formatting: repair the order of roles at the least cost, then render the turns.

A legal conversation is a path through an automaton: an optional system turn,
then user and assistant in turn, the user first. A turn out of order can be
merged with the one before, given another role, or preceded by an empty turn.
Dynamic programming finds the cheapest repair.

A turn's costs are a small matrix from state to state, and a stretch of turns is
the min-plus product of its matrices. So stretches of long conversations are
summed up on their own, their entry and exit states follow from these sums, and
then each stretch is repaired on its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

STATES = ("start", "system", "user", "assistant")
ROLES = STATES[1:]
LEGAL = {("start", "system"), ("start", "user"), ("system", "user"), ("user", "assistant"), ("assistant", "user")}
MERGE, INSERT, RELABEL = 1, 2, 3
STRETCH = 1000

TURNS = "conv_id long, turn long, role string, given_role string, action string, inserted array<string>, rendered string"
_TURNS = pa.schema(
    [("conv_id", pa.int64()), ("turn", pa.int64()), ("role", pa.string()), ("given_role", pa.string()),
     ("action", pa.string()), ("inserted", pa.list_(pa.string())), ("rendered", pa.string())]
)


@cache
def _way(before: str, role: str) -> tuple[int, tuple[str, ...] | None]:
    """Cost of going from a state to a turn of `role`, with the empty turns put in; None for a merge."""
    if before == role:
        return MERGE, None
    if (before, role) in LEGAL:
        return 0, ()
    between = [(x,) for x in ROLES if (before, x) in LEGAL and (x, role) in LEGAL]
    return (INSERT, between[0]) if between else (10**6, ())


@cache
def costs(role: str | None) -> np.ndarray:
    """Least cost from each state (row) to each state (column) over one turn. A role that isn't known must be relabelled."""
    matrix = np.full((len(STATES), len(STATES)), 10**6, np.int64)
    for i, before in enumerate(STATES):
        for new in ROLES:
            matrix[i, STATES.index(new)] = _way(before, new)[0] + RELABEL * (new != role)
    return matrix


def repair(roles: list[str | None], entry: int = 0, final: int | None = None) -> list[int]:
    """The state of each turn on the cheapest path from state `entry` to `final` (None: any). The first of equal ones counts."""
    cost = np.full(len(STATES), 10**9, np.int64)
    cost[entry] = 0
    steps = []
    for role in roles:
        total = cost[:, None] + costs(role)
        steps.append(total.argmin(axis=0))
        cost = total.min(axis=0)
    state = int(cost.argmin()) if final is None else final
    path = []
    for step in reversed(steps):
        path.append(state)
        state = int(step[state])
    return path[::-1]


def _groups(batches, *keys: int) -> Iterator[tuple]:
    """Runs of rows with equal values in the columns `keys`."""
    rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
    return groupby(rows, key=lambda row: tuple(row[k] for k in keys))


def _sum_up(batches):
    """(`conv_id`, `stretch`, `costs`) for each stretch of turns."""
    found = []
    for (conv, stretch), rows in _groups(batches, 0, 1):
        total = None
        for row in rows:
            step = costs(row[2])
            total = step if total is None else (total[:, :, None] + step[None]).min(axis=1)
        found.append((conv, stretch, total.ravel().tolist()))
    if found:
        conv, stretch, total = zip(*found)
        kinds = pa.int64(), pa.int64(), pa.list_(pa.int64())
        yield pa.RecordBatch.from_arrays([pa.array(*x) for x in zip((conv, stretch, total), kinds)], names=["conv_id", "stretch", "costs"])


def _pass_on(batches):
    """(`conv_id`, `stretch`, `entry`, `final`): the states at both ends of each stretch on the cheapest path."""
    for batch in batches:
        out = []
        for conv, stretches in zip(*(c.to_pylist() for c in batch.columns)):
            cost, steps = np.array([0, 10**9, 10**9, 10**9]), []
            for part in stretches:
                total = cost[:, None] + np.array(part["costs"]).reshape(len(STATES), -1)
                steps.append(total.argmin(axis=0))
                cost = total.min(axis=0)
            final = int(cost.argmin())
            for part, step in zip(reversed(stretches), reversed(steps)):
                out.append((conv, part["stretch"], int(step[final]), final))
                final = int(step[final])
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*out)], names=["conv_id", "stretch", "entry", "final"])


def _render(batches):
    """The rows of `TURNS` for each stretch."""
    for _, rows in _groups(batches, 0, 1):
        rows = list(rows)
        entry, final = rows[0][5:7]
        before, out = STATES[entry], []
        for (conv, _, role, turn, text, *_), state in zip(rows, repair([r[2] for r in rows], entry, final)):
            new = STATES[state]
            inserted = _way(before, new)[1]
            action = "merged" if inserted is None else "kept"
            action = "relabelled" if new != role and inserted is not None else action
            opened = "" if inserted is None else "".join(f"<|{x}|>\n\n" for x in inserted) + f"<|{new}|>\n"
            out.append((conv, turn, new, role, action, list(inserted or ()), f"{opened}{text or ''}\n"))
            before = new
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out), _TURNS)], schema=_TURNS)


def format_conversations(turns: DataFrame) -> DataFrame:
    """Each turn with its repaired role and its piece of the rendered conversation.

    `turns` has `conv_id`, `turn`, `role` and `text`. Exactly repeated rows count
    once. Turns are taken by number, then role and text; a null number comes
    first. Conversations with a null id are one conversation, and a null text is
    an empty one. Returns `conv_id`, `turn`, the new `role`, `given_role`,
    `action` (kept, merged with the turn before, relabelled), the roles of empty
    turns `inserted` before it, and `rendered`. The pieces of a conversation in
    order are its text, so a long one never has to be in one place.
    """
    turns = turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), "role", "text").distinct()
    turns = turns.withColumn("stretch", F.coalesce(F.floor(F.col("turn") / STRETCH), F.lit(-(2**62))))
    order = ["conv_id", "stretch", "turn", "role", "text"]
    lines = turns.repartition("conv_id", "stretch").sortWithinPartitions(*order)
    summed = lines.select("conv_id", "stretch", "role").mapInArrow(_sum_up, "conv_id long, stretch long, costs array<long>")
    whole = summed.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("stretch", "costs"))).alias("stretches"))
    ends = whole.mapInArrow(_pass_on, "conv_id long, stretch long, entry long, final long")
    ends = ends.select(F.col("conv_id").alias("_conv"), F.col("stretch").alias("_stretch"), "entry", "final")
    same = F.col("conv_id").eqNullSafe(F.col("_conv")) & (F.col("stretch") == F.col("_stretch"))
    joined = turns.join(ends, same).select("conv_id", "stretch", "role", "turn", "text", "entry", "final")
    return joined.repartition("conv_id", "stretch").sortWithinPartitions(*order).mapInArrow(_render, TURNS)


def formatted_conversations(spark: SparkSession, folder: str) -> DataFrame:
    """All turns of the table `conversations`, repaired and rendered."""
    return format_conversations(spark.read.parquet(f"{folder}/conversations.parquet"))
