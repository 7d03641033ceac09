"""Structure repair of conversations by the cheapest edits.

A conversation is sound when it is empty, or an optional system turn followed
by user and assistant turns in alternation, ending with the assistant.  Turns
are kept (cost 0), given another role (1), deleted (2) or inserted without text
(5); one that breaks off in mid-sentence adds 5 unless it is deleted.  Blank
turns and turns that repeat an earlier one have to be deleted.  Of several
cheapest repairs the one counts whose edit letters, in order, come first in the
alphabet: Delete, Insert, Keep, Rerole.

What the rest of a conversation costs depends only on where in the pattern it
starts: four numbers, of which only the differences matter.  Few such vectors
exist, so a table holds what each of them becomes over every possible block of
``BLOCK`` turns.  Conversations are read from their end, a lookup per block.
Then each block is expanded again from the vector at its end, turn by turn, and
traced forward; knowing the cost of all that follows makes the choice between
equally cheap edits safe.

A conversation's turns meet in one task, sorted, and stream through it: at most
one block is held, besides the edit letters.  No task needs memory for a whole
conversation, however long.

Turns are taken in order of ``turn`` (null first), then role and text.  Null
roles and texts are empty; a null ``conv_id`` is a conversation of its own.
Other columns are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Turns that one lookup covers.
BLOCK = 4
DELETE, INSERT, RELABEL, CUT_SHORT = 2, 5, 1, 5
SPACE = " \t\n\x0b\f\r"
ROLES = {"u": "user", "a": "assistant"}

#: Places in the pattern: nothing yet, after the system, a user and an assistant turn.
_START, _SYSTEM, _USER, _ASSISTANT = range(4)
#: What may follow each place: the role's initial and the place after it.
_NEXT = {_START: ("u", _USER), _SYSTEM: ("u", _USER), _USER: ("a", _ASSISTANT), _ASSISTANT: ("u", _USER)}
#: A turn's symbol: 0 if it must go, else 1 + 2 * initial + whether it is cut short.
_INITIALS = "sua"
_SYMBOLS = 1 + 2 * (len(_INITIALS) + 1)
#: Cost of ending at each place: the pattern is completed by insertions.
_END = (0, 2 * INSERT, INSERT, 0)


class Step(NamedTuple):
    letters: str
    place: int
    cost: int


def _options(symbol: int, place: int) -> Iterator[Step]:
    """Edits that use up a turn at a place, in order of their letters."""
    yield Step("D", place, DELETE)
    if symbol:
        initial, short = (_INITIALS + "?")[(symbol - 1) // 2], CUT_SHORT * ((symbol - 1) % 2)
        wanted, after = _NEXT[place]
        if initial == wanted:
            yield Step("K", after, short)
        elif initial == "s" and place == _START:
            yield Step("K", _SYSTEM, short)
        yield Step("R", after, RELABEL + short)


def _before(symbol: int, after: tuple[int, ...]) -> tuple[int, ...]:
    """Cost from each place before a turn, given the costs after it."""
    costs = [min(s.cost + after[s.place] for s in _options(symbol, place)) for place in range(4)]
    for _ in range(2):  # up to two insertions before the turn
        costs = [min(c, INSERT + costs[_NEXT[place][1]]) for place, c in enumerate(costs)]
    return tuple(costs)


def _choice(symbol: int, place: int, after: tuple[int, ...]) -> Step:
    """The cheapest edits up to and with this turn, first in the alphabet."""
    best, letters, cost = _before(symbol, after), "", 0
    while True:
        for step in sorted([*_options(symbol, place), Step("I", _NEXT[place][1], INSERT)]):
            rest = best if step.letters == "I" else after
            if step.cost + rest[step.place] == best[place]:
                letters, cost, place = letters + step.letters, cost + step.cost, step.place
                break
        if letters[-1] != "I":
            return Step(letters, place, cost)


class _Tables(NamedTuple):
    one: np.ndarray  # vector, symbol -> vector before that turn
    block: np.ndarray  # vector, block of symbols -> vector before that block
    choices: dict[tuple[int, int, int], Step]  # vector after the turn, symbol, place


@lru_cache(maxsize=1)
def tables() -> _Tables:
    """Transitions of all vectors that can occur; the first is a conversation's end."""
    vectors, one = {_END: 0}, []
    for vector in (known := [_END]):  # grows while new vectors turn up
        row = []
        for symbol in range(_SYMBOLS):
            costs = _before(symbol, vector)
            costs = tuple(c - min(costs) for c in costs)
            if costs not in vectors:
                vectors[costs] = len(known)
                known.append(costs)
            row.append(vectors[costs])
        one.append(row)
    one = block = np.array(one)
    for _ in range(BLOCK - 1):  # the symbol of an earlier turn is a higher digit
        block = one[block].transpose(0, 2, 1).reshape(len(one), -1)
    choices = {(v, symbol, place): _choice(symbol, place, costs)
               for costs, v in vectors.items() for symbol in range(_SYMBOLS) for place in range(4)}
    return _Tables(one, block, choices)


def _from_the_end(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add each turn's place in its block, counted from the block's end, and the
    vector there.  Turns arrive last first."""
    block, conversation, at, code, vector = tables().block, object(), 0, 0, 0
    for batch in batches:
        places, vectors = [], []
        for conv_id, symbol in zip(batch["conv_id"].to_pylist(), batch["symbol"].to_pylist(), strict=True):
            if conv_id != conversation:
                conversation, at, code, vector = conv_id, 0, 0, 0
            places.append(at)
            vectors.append(vector)
            code += symbol * _SYMBOLS**at
            at += 1
            if at == BLOCK:
                at, code, vector = 0, 0, int(block[vector, code])
        yield (batch.append_column("at", pa.array(places, pa.int32()))
               .append_column("vector", pa.array(vectors, pa.int32())))


class _Turn(NamedTuple):
    conv_id: int | None
    turn: int | None
    role: str
    text: str
    fault: str | None
    symbol: int
    at: int
    vector: int


def _traced(turns: Iterator[_Turn]) -> Iterator[tuple[_Turn | None, Step]]:
    """A conversation's turns with their edits; last, the insertions at its end."""
    one, choices, place, held = tables().one, tables().choices, _START, []
    for turn in turns:
        held.append(turn)
        if turn.at:
            continue
        after = [turn.vector]  # backward through the block
        for later in held[:0:-1]:
            after.append(int(one[after[-1], later.symbol]))
        for t, vector in zip(held, reversed(after), strict=True):
            step = choices[vector, t.symbol, place]
            place = step.place
            yield t, step
        held = []
    n = _END[place] // INSERT
    yield None, Step("I" * n, _ASSISTANT if n else place, n * INSERT)


def _repaired(traced: Iterator[tuple[_Turn | None, Step]]) -> Iterator[tuple[_Turn | None, str, str | None, str | None]]:
    """Edits one by one: turn, letter, and the role and text that the repaired
    conversation has there (null where a turn is deleted)."""
    place = _START
    for turn, step in traced:
        for letter in step.letters:
            if letter == "D":
                yield turn, letter, None, None
                continue
            initial, after = _NEXT[place]
            if letter == "K":
                place = _SYSTEM if place == _START and turn.role[:1] == "s" else after
                yield turn, letter, turn.role, turn.text
            else:
                place = after
                yield (turn if letter == "R" else None), letter, ROLES[initial], turn.text if letter == "R" else ""


def _conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int | None, Iterator[_Turn]]]:
    rows = (_Turn(*row) for b in batches for row in zip(*(b[c].to_pylist() for c in _Turn._fields), strict=True))
    return groupby(rows, key=lambda r: r.conv_id)


def _in_batches(rows: Iterator[tuple], schema: pa.Schema, size: int = 2048) -> Iterator[pa.RecordBatch]:
    held = []
    for row in rows:
        held.append(row)
        if len(held) == size:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)
            held = []
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)


_EDITS = pa.schema({"conv_id": pa.int64(), "place": pa.int64(), "turn": pa.int64(), "edit": pa.string(),
                    "fault": pa.string(), "role": pa.string(), "text": pa.string()})
_REPORT = pa.schema({"conv_id": pa.int64(), "gaps": pa.int64(), "blank": pa.int64(), "duplicate": pa.int64(),
                     "truncated": pa.int64(), "illegal": pa.int64(), "cost": pa.int64(), "audit": pa.string(),
                     "repaired_sha256": pa.string()})


def _edit_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def rows() -> Iterator[tuple]:
        for conv_id, turns in _conversations(batches):
            for place, (turn, letter, role, text) in enumerate(_repaired(_traced(turns))):
                yield conv_id, place, turn and turn.turn, letter, turn and turn.fault, role, text
    return _in_batches(rows(), _EDITS)


class _Counts:
    """What a report says about a conversation as it was, counted as its turns pass."""

    def __init__(self) -> None:
        self.faults = dict.fromkeys(("blank", "duplicate", "truncated"), 0)
        self.illegal = self.distinct = self.cost = 0
        self.first = self.last = self.initial = None

    def passing(self, turns: Iterator[_Turn]) -> Iterator[_Turn]:
        for t in turns:
            if t.fault:
                self.faults[t.fault] += 1
            initial = t.role[:1]
            self.illegal += self.initial is not None and self.initial + initial not in ("su", "ua", "au")
            self.initial = initial
            if t.turn is not None and t.turn != self.last:
                self.first = t.turn if self.first is None else self.first
                self.last, self.distinct = t.turn, self.distinct + 1
            yield t

    def priced(self, traced: Iterator[tuple[_Turn | None, Step]]) -> Iterator[tuple[_Turn | None, Step]]:
        for turn, step in traced:
            self.cost += step.cost
            yield turn, step

    def gaps(self) -> int:
        return 0 if self.first is None else self.last - self.first + 1 - self.distinct


def _report_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def rows() -> Iterator[tuple]:
        for conv_id, turns in _conversations(batches):
            counts, digest, letters, line_break = _Counts(), hashlib.sha256(), [], b""
            for _, letter, role, text in _repaired(counts.priced(_traced(counts.passing(turns)))):
                letters.append(letter)
                if role is not None:
                    digest.update(line_break + f"{role}:{text}".encode())
                    line_break = b"\n"
            yield (conv_id, counts.gaps(), *counts.faults.values(), counts.illegal, counts.cost, "".join(letters),
                   digest.hexdigest())
    return _in_batches(rows(), _REPORT)


def _ddl(schema: pa.Schema) -> str:
    return ", ".join(f"{f.name} {'long' if f.type == pa.int64() else 'string'}" for f in schema)


def _prepared(turns: DataFrame) -> DataFrame:
    """Turns with their first fault and symbol, ready to be traced.  One shuffle
    serves all: the sorts after it stay within its partitions."""
    text = lambda c: F.coalesce(F.col(c).cast("string"), F.lit(""))
    rows = turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), text("role").alias("role"),
                        text("text").alias("text")).repartition("conv_id")
    order = [F.col("turn").asc_nulls_first(), F.col("role"), F.col("text"), F.col("copy")]
    alike = Window.partitionBy("conv_id", "role", "text").orderBy(F.col("turn").asc_nulls_first())
    last = F.right(F.rtrim("text", F.lit(SPACE)), F.lit(1))
    fault = (F.when(last == "", "blank").when(F.col("copy") > 1, "duplicate")
             .when(~last.isin(".", "!", "?"), "truncated"))
    initial = F.coalesce(*[F.when(F.startswith("role", F.lit(c)), i) for i, c in enumerate(_INITIALS)], F.lit(len(_INITIALS)))
    symbol = F.when(F.col("fault").isin("blank", "duplicate"), 0).otherwise(
        1 + 2 * initial + F.col("fault").isNotNull().cast("int"))
    marked = (rows.withColumn("copy", F.row_number().over(alike)).withColumn("fault", fault)
              .withColumn("symbol", symbol.cast("int")))
    backward = [F.col("turn").desc_nulls_last(), F.desc("role"), F.desc("text"), F.desc("copy")]
    columns = "conv_id long, turn long, role string, text string, copy int, fault string, symbol int"
    return (marked.sortWithinPartitions("conv_id", *backward)
            .mapInArrow(_from_the_end, f"{columns}, at int, vector int").sortWithinPartitions("conv_id", *order))


def repair_conversations(turns: DataFrame) -> DataFrame:
    """Every edit that repairs ``turns`` (conv_id, turn, role, text): its place
    in the conversation, the turn it applies to and that one's fault, the letter
    (K, R, D or I), and the role and text it leaves, null where a turn is
    deleted.  The rows with a role are the repaired conversations."""
    return _prepared(turns).mapInArrow(_edit_rows, _ddl(_EDITS))


def repair_report(turns: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """One row per conversation: missing turn numbers (gaps), turns by first
    fault, neighbouring turns whose roles may not follow each other (illegal),
    the cost and letters of the repair, and the SHA-256 of the repaired
    ``role:text`` lines.  ``ids`` (conv_id) names conversations that are to be
    reported even if no turn of theirs is left."""
    report = _prepared(turns).mapInArrow(_report_rows, _ddl(_REPORT))
    if ids is None:
        return report
    wanted = ids.select(F.col("conv_id").cast("long").alias("wanted")).distinct()
    joined = wanted.join(report, F.col("wanted").eqNullSafe(F.col("conv_id")), "left")
    empty = {"audit": F.lit(""), "repaired_sha256": F.lit(hashlib.sha256().hexdigest())}
    return joined.select(F.col("wanted").alias("conv_id"),
                         *[F.coalesce(c, empty.get(c, F.lit(0).cast("long"))).alias(c) for c in _REPORT.names[1:]])
