"""Conversations whose turns follow no order, repaired with the fewest changes.

A good conversation is an optional system turn and then pairs of a user and an
assistant turn.  Each turn becomes a symbol for its role and fault, and the cheapest
edits are found by dynamic programming over four states: which role came last.
Frequent pairs of symbols are replaced by new ones over and over (Re-Pair).  Each
symbol has one matrix with the cheapest way between every two states, made from those
of its pair, so that stretches which many conversations share are solved once.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence
from functools import lru_cache
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .columns import named, schema_of
from .storage import written

#: Times that frequent pairs are replaced; the last symbols stand for up to 2^ROUNDS turns.  Results do not depend on it.
ROUNDS = 6
RELABEL, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5
_SPACE = " \t\n\x0b\x0c\r"

#: The state after a turn of each role, by the state before: 0 nothing, 1 system, 2 user, 3 assistant.
FOLLOWS = {"s": {0: 1}, "u": {0: 2, 1: 2, 3: 2}, "a": {2: 3}}
ROLES = {"u": "user", "a": "assistant"}
#: States in which a conversation may end.
COMPLETE = (0, 3)

#: From each state to each other one: the cost and the edits of the cheapest way, the first in ASCII order of several.
Matrix = dict[int, dict[int, tuple[int, str]]]


def due(state: int) -> str:
    """The role that a new or relabelled turn gets."""
    return "a" if state == 2 else "u"


def product(first: Matrix, second: Matrix) -> Matrix:
    """The cheapest ways through ``first`` and then ``second``."""
    result: Matrix = {}
    for start, ways in first.items():
        row = result[start] = {}
        for middle, (cost, edits) in ways.items():
            for end, (more, after) in second[middle].items():
                way = (cost + more, edits + after)
                row[end] = min(row.get(end, way), way)
    return result


def _insertions() -> Matrix:
    result: Matrix = {}
    for start in range(4):
        row, state, cost, edits = {}, start, 0, ""
        while state not in row:
            row[state] = (cost, edits)
            state, cost, edits = FOLLOWS[due(state)][state], cost + INSERT, edits + "I"
        result[start] = row
    return result


INSERTIONS = _insertions()


def turn_matrix(symbol: str) -> Matrix:
    """Ways past one turn: ``s``, ``u``, ``a`` or ``o`` for its role, in upper case if truncated, or ``x`` if it must go."""
    role, extra = symbol.lower(), TRUNCATED if symbol.isupper() else 0
    turn: Matrix = {}
    for state in range(4):
        turn[state] = {state: (DELETE, "D")}
        if symbol != "x":
            turn[state][FOLLOWS[due(state)][state]] = (RELABEL + extra, "R")
        if state in FOLLOWS.get(role, {}):
            turn[state][FOLLOWS[role][state]] = (extra, "K")
    return product(INSERTIONS, turn)


class Grammar(NamedTuple):
    """Pairs of symbols in the order in which each was replaced by a new one, and the matrices of all symbols."""

    pairs: list[str]
    matrices: dict[str, Matrix]

    def add(self, pair: str) -> None:
        self.matrices[chr(0x100 + len(self.pairs))] = product(*(self.matrices[s] for s in pair))
        self.pairs.append(pair)

    def shorten(self, turns: str) -> str:
        for number, pair in enumerate(self.pairs):
            turns = turns.replace(pair, chr(0x100 + number))
        return turns

    def repair(self, turns: str) -> tuple[int, str]:
        """Cost and edits of the cheapest repair.

        The edits up to each state form a rope, which only grows by links.  States are
        kept in the order of their edits, so that equal costs are told apart without reading the ropes.
        """
        best = {0: (0, None)}
        for symbol in self.shorten(turns):
            ways = {}
            for rank, (state, (cost, rope)) in enumerate(best.items()):
                for end, (more, edits) in self.matrices[symbol][state].items():
                    way = (cost + more, rank, edits, rope)
                    if end not in ways or way[:3] < ways[end][:3]:
                        ways[end] = way
            best = {end: (cost, (rope, edits)) for end, (cost, _, edits, rope) in sorted(ways.items(), key=lambda w: w[1][1:3])}
        ends = ((cost + INSERTIONS[state][end][0], rank, INSERTIONS[state][end][1], rope) for rank, (state, (cost, rope)) in enumerate(best.items()) for end in COMPLETE if end in INSERTIONS[state])
        cost, _, edits, rope = min(ends, key=lambda w: w[:3])
        pieces = [edits]
        while rope:
            rope, edits = rope
            pieces.append(edits)
        return cost, "".join(reversed(pieces))


def new_grammar() -> Grammar:
    return Grammar([], {s: turn_matrix(s) for s in "suaoSUAOx"})


def learn_grammar(sequences: DataFrame, rounds: int = ROUNDS) -> Grammar:
    """Replace the most frequent pairs in the ``turns`` of all conversations, several at a time that share no symbol."""
    grammar = new_grammar()
    for _ in range(rounds):

        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            found: Counter[str] = Counter()
            for batch in batches:
                for turns in map(grammar.shorten, batch.column("turns").to_pylist()):
                    found.update(map(str.__add__, turns, turns[1:]))
            yield pa.RecordBatch.from_arrays([pa.array(list(found), pa.string()), pa.array(list(found.values()), pa.int64())], names=["pair", "n"])

        # One row for each two symbols, of which every round adds a few.
        pairs = sequences.select("turns").mapInArrow(count, "pair string, n long").groupBy("pair").agg(F.sum("n").alias("n")).where("n > 1").orderBy(F.desc("n"), "pair").collect()
        taken: set[str] = set()
        for row in pairs:
            if not taken & set(row["pair"]):
                taken |= set(row["pair"])
                grammar.add(row["pair"])
        if not taken:
            break
    return grammar


def mark_turns(rows: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """Number the rows of each conversation by turn (nulls first, then by role and text) and name each one's first fault.

    ``fault`` is blank (nothing but white space), duplicate (role and text seen
    earlier), truncated (does not end in a full stop, question or exclamation mark) or null.
    """
    rows = rows.select(named(conversation).alias("conversation"), named(turn).alias("turn"), *(F.coalesce(named(c).cast("string"), F.lit("")).alias(n) for c, n in ((role, "role"), (text, "text"))))
    in_order = Window.partitionBy("conversation").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    same = Window.partitionBy("conversation", "role", "text").orderBy(F.col("turn").asc_nulls_first())
    before = F.lag(F.struct("turn", F.left("role", F.lit(1)).alias("initial"))).over(in_order)
    rows = rows.withColumn("seen", F.row_number().over(same) > 1).withColumn("place", F.row_number().over(in_order)).withColumn("before", before)
    shown = F.rtrim("text", F.lit(_SPACE))
    fault = F.when(shown == "", "blank").when(F.col("seen"), "duplicate").when(~F.right(shown, F.lit(1)).isin(*".!?"), "truncated")
    return rows.withColumn("fault", fault)


def _count(which: Column, name: str) -> Column:
    return F.count_if(which).alias(name)


class Repaired(NamedTuple):
    """``report``: what was wrong with each conversation, and the edits; ``rows``: the repaired conversations."""

    report: DataFrame
    rows: DataFrame


def repair_conversations(rows: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> Repaired:
    """Give every conversation the form of an optional system turn and pairs of user and assistant turns.

    Turns may be kept, relabelled as user or assistant, deleted (blank and duplicate
    ones always are) or inserted with an empty text.  ``report`` has a row for each
    conversation: ``gaps`` (missing turn numbers), ``blank``, ``duplicate``,
    ``truncated``, ``illegal`` (neighbours in the wrong order), ``cost`` and ``audit``, the edits' initials
    in order (K, R, D, I).  Of equally cheap repairs the first audit in ASCII order is taken.
    ``rows`` has the conversation, ``turn`` numbered from 0, ``role`` and ``text``.

    Rows without a conversation's key form one conversation; other columns are
    ignored.  The symbols of one conversation, a few bytes a turn, must fit in a task; its texts need not.
    """
    marked = written(mark_turns(rows, conversation, turn, role, text), "marked-turns")
    initial = F.left("role", F.lit(1))
    kind = F.when(initial.isin("s", "u", "a"), initial).otherwise("o")
    symbol = F.when(F.col("fault").isin("blank", "duplicate"), "x").when(F.col("fault") == "truncated", F.upper(kind)).otherwise(kind)
    first_of_turn = F.col("turn").isNotNull() & ~F.col("turn").eqNullSafe(F.col("before.turn"))
    sequences = marked.withColumn("symbol", F.struct("place", symbol.alias("symbol"))).groupBy("conversation").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list("symbol")), lambda x: x["symbol"]), "").alias("turns"),
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_if(first_of_turn), F.lit(0)).cast("long").alias("gaps"),
        *(_count(F.col("fault") == name, name) for name in ("blank", "duplicate", "truncated")),
        _count(~F.concat("before.initial", initial).isin("su", "ua", "au"), "illegal"),
    )
    sequences = written(sequences, "turn-sequences")
    grammar = learn_grammar(sequences)
    kept = [c for c in sequences.columns if c != "turns"]

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        solve = lru_cache(10_000)(lambda turns: (*(found := grammar.repair(turns)), list(edited(turns, found[1]))))
        for batch in batches:
            found = [solve(turns) for turns in batch.column("turns").to_pylist()]
            costs, audits, turns = zip(*found) if found else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in kept), pa.array(costs, pa.int64()), pa.array(audits, pa.string()), pa.array(turns, _TURNS)], names=[*kept, "cost", "audit", "turns"])

    added = [("cost", "long"), ("audit", "string"), ("turns", "array<struct<place:int,role:string>>")]
    repairs = written(sequences.mapInArrow(repair, schema_of(sequences, kept, added)), "repairs")
    turns = repairs.select(F.col("conversation").alias("repaired"), F.posexplode("turns").alias("number", "new"))
    both = turns.join(marked, F.col("repaired").eqNullSafe(F.col("conversation")) & (F.col("new.place") == F.col("place")), "left")
    key = F.col("repaired").alias(conversation)
    return Repaired(
        repairs.drop("turns").withColumnRenamed("conversation", conversation),
        both.select(key, F.col("number").alias("turn"), F.coalesce("new.role", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text")),
    )


_TURNS = pa.list_(pa.struct([("place", pa.int32()), ("role", pa.string())]))


def edited(turns: Sequence[str], audit: str) -> Iterator[dict]:
    """The turns that the edits leave: place of the old one (none if inserted) and new role (none if kept)."""
    state = place = 0
    for edit in audit:
        place += edit != "I"
        if edit != "D":
            role = turns[place - 1].lower() if edit == "K" else due(state)
            state = FOLLOWS[role][state]
            yield {"place": None if edit == "I" else place, "role": None if edit == "K" else ROLES[role]}
