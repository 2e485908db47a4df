"""Repairing the structure of conversations with the fewest and lightest edits.

A sound conversation is empty, or an optional system turn followed by user and assistant
turns in alternation, ending with the assistant. Its turns are kept, given another role,
deleted or inserted, each at a cost. Blank and repeated turns must go.

The least cost from every place and state to the end is worked out backwards, for many
conversations at once. Of all cheapest ways the one whose audit (the initials of its edits)
comes first in the alphabet is taken, by prefix doubling: nodes are ranked by their first
edit, then by two, four and so on, since twice as many edits are those of the node and those
of the node to which they lead. The same doubled pointers then spell the chosen audits,
and conversations whose starts have the same rank share one.

A conversation is one row while it is repaired, as a document is.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F
from pyspark.sql import types as T

from variantlab.llm.columns import BLANKS
from variantlab.session import ship_package

#: Costs of the edits, and of leaving a turn that breaks off.
REROLE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5
#: Faults of a turn; 0 is none.
BLANK, DUPLICATE, BROKEN = 1, 2, 3
#: Turns of all conversations that are repaired together.
TURNS = 100_000

#: States: nothing yet, after a system turn, after a user turn, after an assistant turn.
EMPTY, SYSTEM, USER, ASSISTANT = range(4)
#: The state after a user or assistant turn is added in each state.
NEXT = np.array([USER, USER, ASSISTANT, USER])
EDITS = np.frombuffer(b"\0DIKR", np.uint8)  # in the order of the alphabet, after the end
END, DROP, ADD, KEEP, CHANGE = range(5)
NEVER = 1 << 40


def find_faults(turns: DataFrame) -> DataFrame:
    """One row for each conv_id, with its turns in order and counts of what is wrong with them.

    Turns are taken by number, nulls first, then by role and text; a null role or text counts
    as one space. A turn has one fault at most: it is blank, has the role and text of an
    earlier one (duplicate), or doesn't end in a full stop, exclamation or question mark
    (truncated). gaps counts the missing numbers between the first and the last turn, illegal
    the neighbours whose roles don't follow each other. Other columns are left out.
    """
    filled = turns.select("conv_id", "turn", *(F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")))
    talk = W.partitionBy("conv_id")
    in_order = talk.orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    said = F.btrim("text", F.lit(BLANKS))
    initial = F.left("role", F.lit(1))
    placed = filled.select(
        "*", F.row_number().over(in_order).alias("position"), F.concat(F.lag(initial).over(in_order), initial).alias("pair")
    ).withColumn("copy", F.row_number().over(W.partitionBy("conv_id", "role", "text").orderBy("position")) > 1)
    fault = F.when(said == "", BLANK).when(F.col("copy"), DUPLICATE).when(~F.right(said, F.lit(1)).isin(".", "!", "?"), BROKEN)
    return (
        placed.withColumn("fault", F.coalesce(fault, F.lit(0)))
        .groupBy("conv_id")
        .agg(
            F.coalesce(F.max("turn") - F.min("turn") + 1 - F.size(F.collect_set("turn")), F.lit(0)).cast("long").alias("gaps"),
            *(F.count_if(F.col("fault") == code).alias(name) for name, code in (("blank", BLANK), ("duplicate", DUPLICATE), ("truncated", BROKEN))),
            F.count_if(~F.col("pair").isin("su", "ua", "au")).alias("illegal"),
            F.array_sort(F.collect_list(F.struct("position", "role", "text", "fault"))).alias("turns"),
        )
    )


class Plans:
    """The cheapest edits of several conversations, from the initials and faults of their turns.

    Node (position, state) stands for what is left to do once the turns before ``position`` are
    dealt with. Nodes of a conversation lie together, four to a position.
    """

    def __init__(self, initials: np.ndarray, faults: np.ndarray, counts: np.ndarray):
        self.counts = counts
        self.first = 4 * np.concatenate(([0], np.cumsum(counts + 1)))  # each conversation's first node
        self.turns = np.full(self.first[-1] // 4, -1)  # the turn at each position; none at the end
        places = np.arange(len(initials)) + np.repeat(np.arange(len(counts)), counts)
        self.turns[places] = np.arange(len(initials))
        self._costs(initials, faults)
        self._rank()

    def _costs(self, initials: np.ndarray, faults: np.ndarray) -> None:
        """The least cost from each node to the end, and the first edit in the alphabet that achieves it."""
        bad, broken = (faults == BLANK) | (faults == DUPLICATE), np.where(faults == BROKEN, TRUNCATED, 0)
        self.cost = np.full((len(self.turns), 4), NEVER)
        self.edit, self.next = np.zeros((len(self.turns), 4), np.int64), np.arange(4 * len(self.turns)).reshape(-1, 4)
        ends = self.first[1:] // 4 - 1
        longest_first = np.argsort(-self.counts, kind="stable")
        reach = np.searchsorted(-self.counts[longest_first], -np.arange(self.counts.max(initial=0) + 1), "right")
        for back in range(self.counts.max(initial=-1) + 1):
            at = ends[longest_first[: reach[back]]] - back
            ways = np.full((5, len(at), 4), NEVER)
            to = np.zeros((5, len(at), 4), np.int64)
            if back:
                turn = self.turns[at]
                later = self.cost[at + 1]
                ways[DROP], to[DROP] = later + DELETE, 4 * (at[:, None] + 1) + np.arange(4)
                stay = np.where(bad[turn], NEVER, broken[turn])[:, None]
                ways[CHANGE], to[CHANGE] = later[:, NEXT] + REROLE + stay, 4 * (at[:, None] + 1) + NEXT
                fits = np.where(NEXT == USER, initials[turn][:, None] == "u", initials[turn][:, None] == "a")
                ways[KEEP], to[KEEP] = np.where(fits, later[:, NEXT] + stay, NEVER), to[CHANGE]
                system = initials[turn] == "s"
                ways[KEEP, system, EMPTY] = later[system, SYSTEM] + stay[system, 0]
                to[KEEP, system, EMPTY] = 4 * (at[system] + 1) + SYSTEM
            else:
                ways[END][:, [EMPTY, ASSISTANT]] = 0
                to[END] = 4 * at[:, None] + np.arange(4)
            # An inserted turn leads to another state of the same position; two in a row are enough.
            to[ADD] = 4 * at[:, None] + NEXT
            for _ in range(2):
                ways[ADD] = ways.min(axis=0)[:, NEXT] + INSERT
            best = ways.argmin(axis=0)  # the first of equal ways
            self.cost[at] = np.take_along_axis(ways, best[None], 0)[0]
            self.edit[at], self.next[at] = best, np.take_along_axis(to, best[None], 0)[0]

    def _rank(self) -> None:
        """Rank the nodes by ever longer audits and double their pointers, until every audit has ended."""
        rank, self.jumps = self.edit.ravel(), [self.next.ravel()]
        while True:
            to = self.jumps[-1]
            rank = np.unique(rank * (rank.max(initial=0) + 1) + rank[to], return_inverse=True)[1]
            if not self.edit.ravel()[to].any():
                break
            self.jumps.append(to[to])
        self.rank = rank

    def spelled(self, start: int) -> np.ndarray:
        """The edits from a node to the end."""
        nodes = np.array([start])
        for jump in reversed(self.jumps):  # fill in the nodes between those known, half as far apart each time
            nodes = np.stack((nodes, jump[nodes]), axis=1).ravel()
        edits = self.edit.ravel()[nodes]
        return edits[edits > 0]

    def audits(self) -> Iterator[tuple[int, str, np.ndarray, np.ndarray]]:
        """Cost and audit of each conversation, with the turn behind each repaired one and its new role.

        Turns are numbered within the conversation, -1 is an inserted one; roles are 0 for the
        old one, USER or ASSISTANT.
        """
        known = {}
        for start in self.first[:-1].tolist():
            name = self.rank[start]
            if name not in known:
                edits = self.spelled(start)
                left = edits != DROP
                behind = np.where(edits == ADD, -1, np.cumsum(edits != ADD) - 1)[left]
                role = np.where(np.arange(left.sum())[::-1] % 2, USER, ASSISTANT)  # the assistant ends it
                known[name] = EDITS[edits].tobytes().decode(), behind, np.where(edits[left] == KEEP, 0, role)
            yield self.cost[start // 4, EMPTY].item(), *known[name]


def _repaired(talks: pa.ListArray) -> tuple[pa.Array, pa.Array, pa.Array]:
    """Costs, audits and repaired turns of conversations, given as lists of turns."""
    counts, turns = np.diff(np.asarray(talks.offsets)), talks.flatten()
    role, text = turns.field("role"), turns.field("text")
    initials = np.array(pc.utf8_slice_codeunits(role, 0, 1).to_pylist(), "U1")
    plans = list(Plans(initials, np.asarray(turns.field("fault")), counts).audits())
    starts = np.cumsum(counts) - counts
    behind = np.concatenate([np.empty(0, np.int64), *(np.where(at < 0, -1, at + start) for start, (_, _, at, _) in zip(starts, plans))])
    roles = np.concatenate([np.empty(0, np.int64), *(new for *_, new in plans)])
    taken = pa.array(behind, mask=behind < 0)
    new_role = pa.array([None, None, "user", "assistant"]).take(pa.array(roles))
    new = pa.StructArray.from_arrays([pc.coalesce(new_role, role.take(taken)), pc.fill_null(text.take(taken), "")], ["role", "text"])
    ends = pa.array(np.cumsum([0, *(len(at) for _, _, at, _ in plans)]), pa.int32())
    return pa.array([cost for cost, *_ in plans], pa.int64()), pa.array([audit for _, audit, *_ in plans], pa.string()), pa.ListArray.from_arrays(ends, new)


def repair(turns: DataFrame) -> DataFrame:
    """The faults of each conversation, and the conversation repaired at the least cost.

    ``turns`` has conv_id, turn, role and text. The result has the columns of ``find_faults``,
    with the repaired turns (role, text) instead of the old ones, and cost and audit: the
    initials of Keep, Rerole, Delete and Insert in the order of the edits. Deleted turns are
    gone, inserted ones have an empty text. A null conv_id names a conversation of its own.
    """
    ship_package(turns.sparkSession)
    found = find_faults(turns)
    names = [c for c in found.columns if c != "turns"]
    new = T._parse_datatype_string("cost long, audit string, turns array<struct<role:string,text:string>>")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ends = np.cumsum(np.asarray(pc.list_value_length(batch.column("turns"))))
            cuts = [0, *np.flatnonzero(np.diff(ends // TURNS)) + 1, len(batch)] if len(batch) else [0]
            for start, end in zip(cuts, cuts[1:]):
                part = batch.slice(start, end - start)
                talks = pa.concat_arrays([part.column("turns")])
                yield pa.RecordBatch.from_arrays([*(part.column(n) for n in names), *_repaired(talks)], [*names, *new.names])

    return found.select(*names, "turns").mapInArrow(run, T.StructType([*found.select(*names).schema.fields, *new.fields]))
