"""Repairs against plain dynamic programming, on turns made up for the tests."""

import random
from functools import lru_cache

import pytest
from pyspark.sql import functions as F

from tempest.llm import conversation_repair as cr

SCHEMA = "conv_id long, turn long, role string, text string, audit string, print string, fault string"
SPACE = " \t\n\x0b\x0c\r"
FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}


def _best(turns):
    """(cost, audit) of ``turns``, each an initial and a fault."""
    @lru_cache(None)
    def best(at, last, inserted):
        found = [(0, "")] if at == len(turns) and last in ("", "a") else []
        steps = []
        if inserted < 2:
            steps += [(5, "I", at, role, inserted + 1) for role in FOLLOWS[last] if role != "s"]
        if at < len(turns):
            initial, fault = turns[at]
            steps.append((2, "D", at + 1, last, 0))
            if fault not in ("blank", "duplicate"):
                cut = 5 * (fault == "truncated")
                steps += [(cut, "K", at + 1, initial, 0)] * (initial in FOLLOWS[last] and initial != "")
                steps += [(cut + 1, "R", at + 1, role, 0) for role in FOLLOWS[last] if role != "s"]
        for cost, letter, *node in steps:
            rest = best(*node)
            if rest:
                found.append((cost + rest[0], letter + rest[1]))
        return min(found) if found else None

    return best(0, "", 0)


def _fault(role, text, seen):
    if not text.strip(SPACE):
        return "blank"
    if (role, text) in seen:
        return "duplicate"
    return None if text.rstrip(SPACE)[-1] in ".!?" else "truncated"


def _rows():
    rng = random.Random(11)
    rows = []
    for conv in range(150):
        for turn in range(rng.randint(1, 12)):
            if rng.random() < 0.9:
                role = rng.choice(["user", "assistant"] * 4 + ["system", "tool", None, ""])
                text = rng.choice([None, "", " \n", "Yes.", "No!\n", "cut off", "é?", f"own {turn}.", f"{turn}. \x0b"])
                rows.append((conv, turn if rng.random() < 0.95 else None, role, text))
    rows += [(1000, t, ("user", "assistant")[t % 2], f"t{t}" + "." * (t % 9 > 0)) for t in range(300)]
    return rows + [(None, 5, "assistant", "b."), (None, 2, "user", "a."), (2000, 1, "user", "x."), (2000, 1, "user", "x.")]


def _expected():
    convs = {}
    for conv, turn, role, text in _rows():
        convs.setdefault(conv, []).append((turn, role or "", text or ""))
    out = {}
    for conv, turns in convs.items():
        order = lambda x: (x[0] is not None, x[0] or 0, x[1])
        turns.sort(key=order)
        if len({order(t) for t in turns}) < len({(order(t), t[2]) for t in turns}):
            continue  # equal turn and role: their order is free
        seen, coded = set(), []
        for _, role, text in turns:
            coded.append((role[:1] if role[:1] in ("s", "u", "a") else "?", _fault(role, text, seen)))
            seen.add((role, text))
        cost, audit = _best(tuple(coded))
        numbers = {t for t, _, _ in turns if t is not None}
        repaired, at = [], iter(turns)
        for letter in audit:
            _, role, text = next(at) if letter != "I" else (0, "", "")
            if letter in "IR":
                role = "assistant" if repaired and repaired[-1][0][0] == "u" else "user"
            if letter != "D":
                repaired.append((role, text))
        faults = [f for _, f in coded]
        out[conv] = (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
                     *[faults.count(f) for f in ("blank", "duplicate", "truncated")],
                     sum(a[0] + b[0] not in ("su", "ua", "au") for a, b in zip(coded, coded[1:])),
                     cost, audit, repaired)
    return out


@pytest.mark.parametrize("segment", [1, 3, 64])
def test_cheapest_edits(monkeypatch, segment):
    monkeypatch.setattr(cr, "SEGMENT_TURNS", segment)
    rng = random.Random(segment)
    kinds = {"s": ("s", None), "u": ("u", None), "a": ("a", None), "?": ("?", None), "S": ("s", "truncated"),
             "U": ("u", "truncated"), "A": ("a", "truncated"), "!": ("?", "truncated"), "1": ("u", "blank")}
    for _ in range(1500):
        codes = "".join(rng.choices(list(kinds), k=rng.randint(0, 9)))
        assert cr.cheapest_edits(codes) == _best(tuple(kinds[c] for c in codes)), codes


def test_a_very_long_conversation():
    assert cr.cheapest_edits("ua" * 100_000) == (0, "K" * 200_000)
    # new roles for the middle three of "uuauua" are cheaper than two deletions
    assert cr.cheapest_edits("uua" * 20_000)[0] == 10_000 * 3


def test_plans_and_repaired_turns(spark):
    turns = spark.createDataFrame([(*r, "x", "y", "z") for r in _rows()], SCHEMA).repartition(5)
    plans = cr.repair_plans(turns).cache()
    repaired = {}
    for r in sorted(cr.repaired_turns(turns, plans).collect(), key=lambda r: r.turn):
        repaired.setdefault(r.conv_id, []).append((r.role, r.text))
    expected = _expected()
    got = {r.conv_id: (*r[1:], repaired.get(r.conv_id, [])) for r in plans.collect()}
    assert len(expected) > 100 and {c: got[c] for c in expected} == expected
    assert set(got) == {r[0] for r in _rows()}
    digests = {r.conv_id: r.repaired_sha256 for r in cr.repaired_digests(turns, plans).collect()}
    assert digests == {r.conv_id: r.digest for r in spark.createDataFrame(
        [(c, "\n".join(f"{role}:{text}" for role, text in found[-1])) for c, found in got.items()],
        "conv_id long, text string").select("conv_id", F.sha2("text", 256).alias("digest")).collect()}


def test_empty_table(spark):
    turns = spark.createDataFrame([], SCHEMA)
    assert cr.repaired_digests(turns, cr.repair_plans(turns)).isEmpty()
