"""Repair conversations whose turns are missing, repeated, cut off or out of order.

A conversation should read: perhaps a system turn, then user and assistant in
turns, the assistant last; or nothing at all. Every turn is kept, given another
role or deleted, and empty turns can be inserted, at the least total cost.

The choices form a lattice of (turns read, last role written) with whole-number
costs, and the cheapest repair is a shortest path through it. An auction finds
it: nodes have prices, at first 0, and a path grows from the origin. Its last
node looks for the cheapest way on, an arc's cost plus the price at its end. If
that is more than its own price, it raises its price and drops off the path,
else the path grows by that arc. Once the path reaches the end, the prices are
dual: an arc is tight if its cost equals the fall in price, and the cheapest
repairs are exactly the ways of tight arcs to the end. The one whose edits come
first in the alphabet is then traced.

Long conversations are solved in segments from the last to the first, each with
the prices of the next as its end, so the work grows with their length. Turns
are planned without their texts; a second pass streams the texts past the plan.
A task holds one character for each turn of a conversation, never its texts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 1, 2, 5, 5
SEGMENT_TURNS = 64
BATCH_ROWS = 1000
SPACE = "\x20\t\n\x0b\x0c\r"
SENTENCE_ENDS = (".", "!", "?")

# The lattice's states: nothing written, then the role written last.
_NOTHING, _SYSTEM, _USER, _ASSISTANT = range(4)
_NEXT = {_NOTHING: _USER, _SYSTEM: _USER, _USER: _ASSISTANT, _ASSISTANT: _USER}
_ROLES = {_USER: "user", _ASSISTANT: "assistant"}
_STATE_OF = {"s": _SYSTEM, "u": _USER, "a": _ASSISTANT}
#: What must still be inserted when the turns end in each state.
_CLOSING = {_NOTHING: "", _SYSTEM: "II", _USER: "I", _ASSISTANT: ""}
_END_PRICES = tuple(INSERT_COST * len(_CLOSING[state]) for state in range(4))

# A turn's code: the initial of its role, or "?", in lower case if the turn is
# whole, in upper case if it is truncated, or a digit if it must be deleted.
_DELETED = {"s": "0", "u": "1", "a": "2", "?": "3"}
_INITIAL = {code: initial for initial, code in _DELETED.items()} | {"!": "?"}


def _may_follow(state: int, initial: str) -> bool:
    return _NEXT[state] == _STATE_OF.get(initial) or (state, initial) == (_NOTHING, "s")


def _arcs(codes: str, at: int, state: int) -> Iterator[tuple[str, int, int, int]]:
    """Edits possible before the turn ``at``, in alphabetical order: letter, cost, next node."""
    code = codes[at]
    yield "D", DELETE_COST, at + 1, state
    yield "I", INSERT_COST, at, _NEXT[state]
    if not code.isdigit():
        cut = TRUNCATED_COST * (code.isupper() or code == "!")
        if _may_follow(state, code.lower()):
            yield "K", cut, at + 1, _STATE_OF[code.lower()]
        yield "R", cut + REROLE_COST, at + 1, _NEXT[state]


@lru_cache(maxsize=20_000)
def _prices(codes: str, ends: tuple[int, ...]) -> tuple[tuple[int, ...], ...]:
    """Converged prices of a segment's nodes, by turn and state; ``ends`` are those after it."""
    prices = [[0] * 4 for _ in codes] + [list(ends)]
    for origin in range(4):
        path = [(0, origin)]
        while path[-1][0] < len(codes):
            at, state = path[-1]
            price, node = min((cost + prices[i][s], (i, s)) for _, cost, i, s in _arcs(codes, at, state))
            if prices[at][state] < price:
                prices[at][state] = price
                if len(path) > 1:
                    path.pop()
            else:
                path.append(node)
    return tuple(map(tuple, prices))


@lru_cache(maxsize=20_000)
def _trace(codes: str, ends: tuple[int, ...], state: int) -> tuple[str, int]:
    """First in the alphabet of the cheapest edits from ``state``, and the state they lead to."""
    prices = _prices(codes, ends)
    tight = lambda at, s: [(letter, i, to) for letter, cost, i, to in _arcs(codes, at, s)
                           if prices[at][s] == cost + prices[i][to]]
    leads_on = {(len(codes), s) for s in range(4)}
    for at in reversed(range(len(codes))):
        for _ in range(4):  # inserted turns lead from state to state
            leads_on |= {(at, s) for s in range(4) if any((i, to) in leads_on for _, i, to in tight(at, s))}
    edits, at = "", 0
    while at < len(codes):
        letter, at, state = next(arc for arc in tight(at, state) if arc[1:] in leads_on)
        edits += letter
    return edits, state


def cheapest_edits(codes: str) -> tuple[int, str]:
    """Cost and letters of the cheapest repair of the turns with these codes."""
    segments = [codes[k:k + SEGMENT_TURNS] for k in range(0, len(codes), SEGMENT_TURNS)]
    ends, paid = [_END_PRICES], 0
    for segment in reversed(segments):
        found = _prices(segment, ends[-1])[0]
        least = min(found)
        paid += least
        ends.append(tuple(price - least for price in found))
    cost, state, edits = paid + ends[-1][_NOTHING], _NOTHING, []
    for segment, end in zip(segments, reversed(ends[:-1])):
        part, state = _trace(segment, end, state)
        edits.append(part)
    return cost, "".join(edits) + _CLOSING[state]


def _coded(turns: DataFrame) -> DataFrame:
    """The turns with their ``fault``, the ``code`` for the lattice, and ``print``, a hash of role and text."""
    text = F.coalesce("text", F.lit(""))
    role = F.coalesce("role", F.lit(""))
    shown = F.rtrim(text, F.lit(SPACE))
    light = turns.select(
        "conv_id", F.col("turn").cast("long").alias("turn"), role.alias("role"),
        F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text)).alias("print"),
        F.when(shown == "", "blank").when(~F.right(shown, F.lit(1)).isin(*SENTENCE_ENDS), "truncated").alias("fault"))
    seen = F.row_number().over(Window.partitionBy("conv_id", "print").orderBy("turn")) > 1
    initial = F.substring("role", 1, 1)
    initial = F.when(initial.isin(*_STATE_OF), initial).otherwise("?")
    deleted = F.translate(initial, "".join(_DELETED), "".join(_DELETED.values()))
    return (light.withColumn("fault", F.when((F.col("fault") == "blank").eqNullSafe(True) | ~seen, F.col("fault"))
                             .otherwise("duplicate"))
            .withColumn("code", F.when(F.col("fault").isin("blank", "duplicate"), deleted)
                        .when(F.col("fault") == "truncated", F.translate(F.upper(initial), "?", "!"))
                        .otherwise(initial)))


def _batches(rows: Iterable[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    found: list[tuple] = []
    for row in rows:
        found.append(row)
        if len(found) == BATCH_ROWS:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*found), schema)], schema=schema)
            found = []
    if found:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*found), schema)], schema=schema)


def _by_conversation(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[object, Iterator[tuple]]]:
    rows = (row for batch in batches for row in zip(*[column.to_pylist() for column in batch.columns]))
    return groupby(rows, key=lambda row: row[0])


def _streamed(df: DataFrame, rows: Callable, fields: str) -> DataFrame:
    """``rows`` of every conversation, as a table of ``conv_id`` and ``fields``.

    ``df`` is dealt by ``conv_id`` and sorted, so a conversation streams through one task.
    """
    schema = T.StructType([df.schema["conv_id"]] + T.StructType.fromDDL(fields).fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema

        found = ((conv, *row) for conv, turns in _by_conversation(batches) for row in rows(turns))
        return _batches(found, to_arrow_schema(schema))

    return df.mapInArrow(run, schema)


def _plan(turns: Iterator[tuple]) -> Iterator[tuple]:
    """Faults and cheapest edits of one conversation, from its sorted turns."""
    codes, first, last, distinct = [], None, None, 0
    count = {"blank": 0, "duplicate": 0, "truncated": 0}
    for _, turn, fault, code in turns:
        codes.append(code)
        if fault:
            count[fault] += 1
        if turn is not None and turn != last:
            first, last, distinct = turn if first is None else first, turn, distinct + 1
    text = "".join(codes)
    roles = "".join(_INITIAL.get(code, code.lower()) for code in text)
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:]))
    gaps = last - first + 1 - distinct if distinct else 0
    yield gaps, *count.values(), illegal, *cheapest_edits(text)


def repair_plans(turns: DataFrame) -> DataFrame:
    """What is wrong with each conversation, and the cheapest edits that repair it.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are
    ignored. Turns come in order of ``turn``, nulls first, then by role; a null
    role or text counts as empty, and rows without ``conv_id`` make one
    conversation. Returns ``conv_id``; ``gaps``, the numbers missing between the
    first and last turn; turns that are ``blank``, else ``duplicate`` (an earlier
    turn has their role and text), else ``truncated`` (the text ends without
    ``.``, ``!`` or ``?``); ``illegal``, neighbouring roles that can't follow each
    other; and the ``cost`` and ``audit`` of the repair. The audit has a letter
    for each edit: K keeps a turn, R makes it the user's or the assistant's
    (cost 1), D deletes it (2; blank and duplicate turns must go), I inserts an
    empty turn (5). A truncated turn that stays costs 5 more. Of equally cheap
    audits the first in the alphabet is taken. An empty table gives an empty result.
    """
    coded = (_coded(turns).repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "print")
             .select("conv_id", "turn", "fault", "code"))
    return _streamed(coded, _plan, "gaps long, blank long, duplicate long, truncated long, illegal long, "
                                   "cost long, audit string")


def _edited(turns: Iterator[tuple]) -> Iterator[tuple[str, str]]:
    """Role and text of one conversation's turns after the edits, which come as its first row."""
    state = _NOTHING
    for letter in next(turns)[2]:
        _, role, text = next(turns) if letter != "I" else (None, "", "")
        if letter == "D":
            continue
        state = _STATE_OF[role[0]] if letter == "K" else _NEXT[state]
        yield (role if letter == "K" else _ROLES[state]), text


def _beside_plans(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """Role and text of all turns, in order, after a row that holds their conversation's audit."""
    role, text = [F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")]
    rows = turns.select("conv_id", F.lit(1).alias("kind"), F.col("turn").cast("long").alias("turn"), role, text)
    heads = plans.select("conv_id", F.lit(0).alias("kind"), F.lit(None).cast("long").alias("turn"),
                         F.lit("").alias("role"), F.col("audit").alias("text"))
    digest = F.md5(F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text"))
    return (rows.unionByName(heads).withColumn("print", digest).repartition("conv_id")
            .sortWithinPartitions("conv_id", "kind", "turn", "role", "print").select("conv_id", "role", "text"))


def repaired_turns(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """The conversations after the edits of ``repair_plans``: ``conv_id``, ``turn`` from 0, ``role``, ``text``."""
    rows = lambda found: ((i, *turn) for i, turn in enumerate(_edited(found)))
    return _streamed(_beside_plans(turns, plans), rows, "turn long, role string, text string")


def repaired_digests(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """A hash of each repaired conversation: ``role:text`` of its turns, joined by line feeds."""
    def digest(found: Iterator[tuple]) -> Iterator[tuple[str]]:
        total = hashlib.sha256()
        for i, (role, text) in enumerate(_edited(found)):
            total.update(f"{chr(10) if i else ''}{role}:{text}".encode())
        yield (total.hexdigest(),)

    return _streamed(_beside_plans(turns, plans), digest, "repaired_sha256 string")
