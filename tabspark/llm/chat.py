"""Repairing the roles of conversations at least cost, and rendering them for training.

A legal chat may start with a system turn; then user and assistant take turns.
Turns that break this are merged into the one before, given another role, or
preceded by an empty turn.  A small automaton knows the legal orders, and
dynamic programming over its states finds the cheapest repair.

Long conversations are cut into blocks of turns.  What a block does is a table
of costs from each state before it to each state after it; such tables are
chained per conversation, and then every block is repaired on its own between
the states chosen for it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabspark.session import ship_package

START, SYSTEM, USER, ASSISTANT = range(4)
ROLES = {"system": SYSTEM, "user": USER, "assistant": ASSISTANT}
NAMES = {v: k for k, v in ROLES.items()}
LEGAL = {(START, SYSTEM), (START, USER), (SYSTEM, USER), (USER, ASSISTANT), (ASSISTANT, USER)}
MERGE_COST, INSERT_COST, RELABEL_COST, UNKNOWN_COST = 1, 2, 3, 1
BLOCK_TURNS = 512
NEVER = 10**12


def _moves(role: str | None) -> list[tuple[int, int, int, str, int | None]]:
    """(state before, state after, cost, action, inserted role) that a turn of this role allows."""
    own, out = ROLES.get((role or "").strip().lower()), []
    for before in range(4):
        for after in (SYSTEM, USER, ASSISTANT):
            label = 0 if own == after else UNKNOWN_COST if own is None else RELABEL_COST
            name = "keep" if own == after else "relabel"
            if (before, after) in LEGAL:
                out.append((before, after, label, name, None))
            if before == after:
                out.append((before, after, label + MERGE_COST, "merge", None))
            for between in (SYSTEM, USER, ASSISTANT):
                if (before, between) in LEGAL and (between, after) in LEGAL:
                    out.append((before, after, label + INSERT_COST, name, between))
    return out


def repair(roles: list[str | None], start: int = START, end: int | None = None) -> tuple[list[int], list[tuple[int, str, int | None]]]:
    """Costs of ending in each state, and (role, action, inserted role) of each turn on the cheapest way.

    Without ``end`` a conversation ends after an assistant turn, or after
    another at the cost of an empty one to follow.
    """
    cost, back = [0 if s == start else NEVER for s in range(4)], []
    for role in roles:
        best: list[tuple] = [(NEVER, 0, "", None)] * 4
        for before, after, price, action, between in _moves(role):
            if cost[before] + price < best[after][0]:
                best[after] = (cost[before] + price, before, action, between)
        cost = [b[0] for b in best]
        back.append(best)
    state = end if end is not None else min(range(4), key=lambda s: (cost[s] + (0 if s == ASSISTANT else INSERT_COST * (2 if s == SYSTEM else 1)), -s))
    steps = []
    for best in reversed(back):
        steps.append((state, best[state][2], best[state][3]))
        state = best[state][1]
    return cost, steps[::-1]


def chain(tables: list[list[list[int]]]) -> list[int]:
    """States between consecutive blocks, first START, on the cheapest way through their cost tables."""
    cost, back = [0, NEVER, NEVER, NEVER], []
    for table in tables:
        choice = [min(range(4), key=lambda s: cost[s] + table[s][t]) for t in range(4)]
        cost = [cost[choice[t]] + table[choice[t]][t] for t in range(4)]
        back.append(choice)
    state = min(range(4), key=lambda s: (cost[s] + (0 if s == ASSISTANT else INSERT_COST * (2 if s == SYSTEM else 1)), -s))
    out = [state]
    for choice in reversed(back):
        out.append(choice[out[-1]])
    return out[::-1]


def _message(role: int, text: str = "") -> str:
    return f"<|im_start|>{NAMES[role]}\n{text}"


def render(texts: list[str | None], steps: list[tuple[int, str, int | None]], start: int, last: bool) -> list[str]:
    """A piece of text for each turn; joined in order they are the chat in ChatML form."""
    out, opened = [], start != START
    for text, (role, action, between) in zip(texts, steps):
        close = "<|im_end|>\n" if opened else ""
        if action == "merge":
            out.append("\n" + (text or ""))
        else:
            out.append(close + (_message(between) + "<|im_end|>\n" if between else "") + _message(role, text or ""))
        opened = True
    if last and out:
        missing = {SYSTEM: [USER, ASSISTANT], USER: [ASSISTANT]}.get(steps[-1][0], [])
        out[-1] += "<|im_end|>\n" + "".join(_message(r) + "<|im_end|>\n" for r in missing)
    return out


def _by_block(batches: Iterator[pa.RecordBatch], work: Callable[[list[dict]], list[dict]], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Call ``work`` with the rows of each (conversation, block); they lie next to each other."""
    rows = (row for batch in batches for row in batch.to_pylist())
    made: list[dict] = []
    for _, block in groupby(rows, lambda r: (r["conversation"], r["block"])):
        made += work(list(block))
        if len(made) >= 5000:
            yield pa.RecordBatch.from_pylist(made, schema)
            made = []
    if made:
        yield pa.RecordBatch.from_pylist(made, schema)


def repaired_chats(df: DataFrame, key: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """Repair and render conversations: a row (key, turn, place, role, action, inserted, rendered) for each turn.

    Turns are taken in order of ``turn`` (nulls last), ties by role and text.
    Roles other than system, user and assistant, null ones too, get the role
    that fits.  Null texts are empty, repeated rows are turns of their own, and
    rows with a null key form one conversation.  Other columns are left out.
    ``place`` orders the turns of a conversation.
    """
    ship_package(df.sparkSession)
    block = F.coalesce(F.floor(F.col(turn) / BLOCK_TURNS), F.lit(2**62)).cast("long")
    rows = df.select(F.col(key).cast("long").alias("conversation"), block.alias("block"), F.col(turn).cast("long").alias("turn"), F.col(role).alias("role"), F.col(text).alias("text"))
    order = ["conversation", "block", F.col("turn").asc_nulls_last(), "role", "text"]
    dealt = lambda frame: frame.repartition("conversation", "block").sortWithinPartitions(*order)

    ends = rows.groupBy("conversation").agg(F.min("block").alias("low"), F.max("block").alias("high")).where("low < high")
    long = rows.join(ends, "conversation", "left_semi")

    table_schema = pa.schema([("conversation", pa.int64()), ("block", pa.int64()), ("costs", pa.list_(pa.list_(pa.int64())))])
    tables = dealt(long).mapInArrow(lambda it: _by_block(it, lambda b: [{"conversation": b[0]["conversation"], "block": b[0]["block"], "costs": [repair([r["role"] for r in b], s)[0] for s in range(4)]}], table_schema),
                                    "conversation long, block long, costs array<array<long>>")

    def states(frame: pa.Table) -> pa.Table:
        blocks = sorted(frame.to_pylist(), key=lambda r: r["block"])
        way = chain([b["costs"] for b in blocks])
        return pa.Table.from_pylist([{"conversation": b["conversation"], "block": b["block"], "start": way[i], "end": way[i + 1], "last": i + 1 == len(blocks)} for i, b in enumerate(blocks)], state_schema)

    state_schema = pa.schema([("conversation", pa.int64()), ("block", pa.int64()), ("start", pa.int32()), ("end", pa.int32()), ("last", pa.bool_())])
    between = tables.groupBy("conversation").applyInArrow(states, "conversation long, block long, start int, end int, last boolean")

    out_schema = pa.schema([("conversation", pa.int64()), ("turn", pa.int64()), ("place", pa.int64()), ("role", pa.string()), ("action", pa.string()), ("inserted", pa.string()), ("rendered", pa.string())])

    def finish(b: list[dict]) -> list[dict]:
        start = b[0]["start"] if b[0]["start"] is not None else START
        _, steps = repair([r["role"] for r in b], start, b[0]["end"])
        pieces = render([r["text"] for r in b], steps, start, b[0]["last"] is not False)
        return [{"conversation": r["conversation"], "turn": r["turn"], "place": max(-(2**40), min(r["block"], 2**40)) * 2**20 + i, "role": NAMES[s[0]], "action": s[1], "inserted": NAMES.get(s[2]), "rendered": p}
                for i, (r, s, p) in enumerate(zip(b, steps, pieces))]

    done = dealt(rows.join(between, ["conversation", "block"], "left")).mapInArrow(
        lambda it: _by_block(it, finish, out_schema), "conversation long, turn long, place long, role string, action string, inserted string, rendered string")
    return done.select(F.col("conversation").alias(key), F.col("turn").alias(turn), "place", "role", "action", "inserted", "rendered")


def rendered_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair and render all conversations of the table."""
    return repaired_chats(spark.read.parquet(f"{data_dir}/conversations.parquet"))
