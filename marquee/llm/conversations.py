"""Cheapest repair of damaged conversations.

A sound conversation has role initials of the form ``(s?(ua)+)?``: perhaps a
system turn, then user and assistant in turn. Rows may be kept, given another
role, deleted or inserted, each at a cost.

The least cost and, among equal costs, the first list of edits in ASCII order
come from one shortest-path search over plain integers: the high digits of a
path's weight are its cost, and each edit letter adds a digit at its own place
below them, the first letter highest, with zeros after the last. The smaller
integer is then the better path, and no other rule is needed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.llm.storage import Scratch

_SPACE = r"\x20\x09-\x0D"
_LETTERS = "DIKR"  # ascending, so digits 1 to 4 sort as the letters do
_DIGIT_BITS = 3
_START, _SYSTEM, _USER, _ASSISTANT = range(4)
#: Role before a user or assistant turn, and the turn; also the order that finds all runs of insertions.
_STEPS = ((_START, _USER), (_SYSTEM, _USER), (_ASSISTANT, _USER), (_USER, _ASSISTANT))
_KEPT = {"s": ((_START, _SYSTEM),), "u": _STEPS[:3], "a": _STEPS[3:]}


@dataclass(frozen=True)
class Costs:
    """Cost of each edit; keeping a row is free. ``truncated`` is added for each such row that stays."""

    rerole: int = 1
    delete: int = 2
    insert: int = 5
    truncated: int = 5


def cheapest_edits(rows: str, costs: Costs = Costs()) -> tuple[int, str]:
    """Cost and edit letters of the best repair.

    ``rows`` has two characters a row: its role initial ('-' if not s, u or a)
    and its fault: 'b' blank, 'd' duplicate, 't' truncated or '-'. Edits are
    K(eep), R(erole), D(elete) and I(nsert).
    """
    most_letters = 3 * (len(rows) // 2) + 2  # at most two insertions before each row and at the end
    cost_shift = most_letters * _DIGIT_BITS
    best = {_START: (0, 0)}  # role reached -> weight, letters so far

    def extend(into: dict, source: tuple[int, int], state: int, letter: str, cost: int) -> None:
        weight, used = source
        digit = (_LETTERS.index(letter) + 1) << (most_letters - 1 - used) * _DIGIT_BITS
        into[state] = min(into.get(state, (1 << 2 * cost_shift + 64, 0)), (weight + (cost << cost_shift) + digit, used + 1))

    for at in range(0, len(rows) + 1, 2):
        for before, after in _STEPS:
            if before in best:
                extend(best, best[before], after, "I", costs.insert)
        if at == len(rows):
            break
        role, fault = rows[at], rows[at + 1]
        after_row: dict = {}
        for state, path in best.items():
            extend(after_row, path, state, "D", costs.delete)
        if fault not in "bd":
            extra = costs.truncated if fault == "t" else 0
            for letter, steps, cost in (("K", _KEPT.get(role, ()), 0), ("R", _STEPS, costs.rerole)):
                for before, after in steps:
                    if before in best:
                        extend(after_row, best[before], after, letter, cost + extra)
        best = after_row
    weight, used = min(best[state] for state in (_START, _ASSISTANT) if state in best)
    digits = [weight >> (most_letters - 1 - i) * _DIGIT_BITS & 7 for i in range(used)]
    return weight >> cost_shift, "".join(_LETTERS[d - 1] for d in digits)


def _surviving(rows: str, audit: str) -> list[dict]:
    """Row number (null if inserted) and new role (null if kept) of each turn after the edits."""
    out, row, last = [], 0, ""
    for letter in audit:
        row += letter != "I"
        if letter == "D":
            continue
        last = rows[2 * row - 2] if letter == "K" else "a" if last == "u" else "u"
        out.append({"row": None if letter == "I" else row,
                    "role": None if letter == "K" else {"u": "user", "a": "assistant"}[last]})
    return out


def number_turns(turns: DataFrame) -> DataFrame:
    """Rows of (conv_id, turn, role, text) with their place in the conversation, from 1, and their fault.

    Rows follow their turn, nulls first; rows of equal turn follow role and
    text. A null role or text counts as one space. The first fault that fits
    counts: blank 'b', duplicate 'd' (same role and text before), truncated
    't' (the last visible character is none of ``. ! ?``), else '-'.
    """
    space = F.lit(" ")
    rows = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), F.coalesce("role", space).alias("role"),
                        F.coalesce("text", space).alias("text"))
    placed = rows.withColumn("row", F.row_number().over(
        Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "role", "text")))
    copies = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("row"))
    fault = (F.when(~F.col("text").rlike(f"[^{_SPACE}]"), "b").when(copies > 1, "d")
             .when(~F.col("text").rlike(rf"[.!?][{_SPACE}]*\z"), "t").otherwise("-"))
    return placed.withColumn("fault", fault)


def plan_repairs(numbered: DataFrame, costs: Costs = Costs()) -> DataFrame:
    """Faults and cheapest edits of every conversation in ``number_turns`` rows.

    Returns conv_id, gaps (turn numbers missing between the least and the
    greatest), blank, duplicate, truncated, illegal (neighbours whose roles
    may not follow each other), cost, audit (the edit letters) and ``steps``,
    the turns after repair. Two characters a row are all that a task gathers
    of a conversation.
    """
    initial = F.substring("role", 1, 1)
    code = F.concat(F.when(initial.isin("s", "u", "a"), initial).otherwise("-"), "fault")
    turn = F.col("turn")
    before = F.lag("turn").over(Window.partitionBy("conv_id").orderBy("row"))
    coded = numbered.select("conv_id", "row", "turn", code.alias("code"),
                            (turn.isNotNull() & ~turn.eqNullSafe(before)).alias("new_turn"))
    gaps = F.max("turn") - F.min("turn") + 1 - F.count_if("new_turn")
    gathered = coded.groupBy("conv_id").agg(
        F.coalesce(gaps, F.lit(0)).alias("gaps"),
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("row", "code"))), lambda x: x["code"]), "").alias("rows"))

    def plan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for rows in batch.column("rows").to_pylist():
                roles, faults = rows[::2], rows[1::2]
                cost, audit = cheapest_edits(rows, costs)
                found.append({"blank": faults.count("b"), "duplicate": faults.count("d"), "truncated": faults.count("t"),
                              "illegal": sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:])),
                              "cost": cost, "audit": audit, "steps": _surviving(rows, audit)})
            new = pa.RecordBatch.from_pylist(found, fields)
            yield pa.RecordBatch.from_arrays([batch.column("conv_id"), batch.column("gaps"), *new.columns],
                                             ["conv_id", "gaps", *fields.names])

    counts = ["blank", "duplicate", "truncated", "illegal", "cost"]
    step = pa.struct([("row", pa.int32()), ("role", pa.string())])
    fields = pa.schema([*((name, pa.int64()) for name in counts), ("audit", pa.string()), ("steps", pa.list_(step))])
    kind = numbered.schema["conv_id"].dataType.simpleString()
    return gathered.mapInArrow(plan, f"conv_id {kind}, gaps long, {', '.join(f'{name} long' for name in counts)}, "
                                     "audit string, steps array<struct<row: int, role: string>>")


def repaired_turns(numbered: DataFrame, plans: DataFrame) -> DataFrame:
    """The turns after repair: conv_id, position from 0, role and text (empty if inserted)."""
    steps = plans.select("conv_id", F.posexplode("steps").alias("position", "step")).select(
        "conv_id", "position", F.col("step.row").alias("row"), F.col("step.role").alias("new_role"))
    return steps.join(numbered.select("conv_id", "row", "role", "text"), ["conv_id", "row"], "left").select(
        "conv_id", "position", F.coalesce("new_role", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text"))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """SHA-256 of each conversation's ``role:text`` lines, read as a stream in order of position."""
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state = None, None
        for batch in batches:
            done: dict = {"conv_id": [], "repaired_sha256": []}
            for conv, line in zip(batch.column("conv_id").to_pylist(), batch.column("line").to_pylist()):
                if state is None or conv != current:
                    if state is not None:
                        done["conv_id"].append(current)
                        done["repaired_sha256"].append(state.hexdigest())
                    current, state = conv, hashlib.sha256(line.encode())
                else:
                    state.update(b"\n" + line.encode())
            yield pa.RecordBatch.from_pydict(done, schema(batch))
        if state is not None:
            yield pa.RecordBatch.from_pydict({"conv_id": [current], "repaired_sha256": [state.hexdigest()]}, schema(batch))

    def schema(batch: pa.RecordBatch) -> pa.Schema:
        return pa.schema([batch.schema.field("conv_id"), ("repaired_sha256", pa.string())])

    kind = turns.schema["conv_id"].dataType.simpleString()
    return (turns.select("conv_id", "position", F.concat_ws(":", "role", "text").alias("line"))
            .repartition("conv_id").sortWithinPartitions("conv_id", "position")
            .select("conv_id", "line").mapInArrow(digest, f"conv_id {kind}, repaired_sha256 string"))


def repair_conversations(turns: DataFrame, costs: Costs = Costs()) -> tuple[DataFrame, DataFrame]:
    """Report and repaired turns of all conversations (conv_id, turn, role, text).

    See ``number_turns`` for nulls and ties and ``plan_repairs`` for the
    report. A conversation of which nothing is worth keeping has a report but
    no turns. Further columns are ignored.
    """
    scratch = Scratch(turns.sparkSession, "conversations")
    numbered = scratch.save(number_turns(turns), "numbered")
    plans = scratch.save(plan_repairs(numbered, costs), "plans")
    return plans.drop("steps"), repaired_turns(numbered, plans)
