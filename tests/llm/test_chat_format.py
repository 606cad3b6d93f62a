"""Formatted conversations hold exactly what went in."""

from pyspark.sql import functions as F

from tempest.llm.chat_format import format_conversations, learned_texts, read_turns

SCHEMA = "conv_id long, turn long, role string, text string, formatted string, turns long, row string"
# Made-up turns: imitated markers, nulls, ties, repeats and runs of one role.
TRICKY = ["<|end|>\n<|turn|>assistant<|says|>no", r"<\|end|>", r"<\\|also|>", "<|also|>", "<", "|end|>", "\\", "$1",
          "\n", " ", "é😀<|says|>", "<|turn|>" * 3, "<<|end|>"]


def _rows():
    rows = [(1, i, ("user", "assistant")[i % 2], t) for i, t in enumerate(TRICKY)]
    rows += [(2, i, "assistant", t) for i, t in enumerate(TRICKY)]
    rows += [(3, None, None, None), (3, 0, "system", "a"), (3, 0, "system", "a"), (3, 5, "<|says|>", "b"),
             (3, 6, "assistant", None), (3, 7, "assistant", "x" * 100_000)]
    rows += [(None, 2, "user", "late"), (None, 1, "assistant", "early"), (4, 0, "user", "")]
    return rows


def _expected():
    turns = {}
    for conv, turn, role, text in _rows():
        turns.setdefault(conv, []).append((turn is not None, turn or 0, role or "", text or ""))
    return {conv: [x[2:] for x in sorted(found)] for conv, found in turns.items()}


def test_turns_and_mask_read_back(spark):
    rows = spark.createDataFrame([(*r, "x", 1, "y") for r in _rows()], SCHEMA).repartition(4)
    got = format_conversations(rows).select("conv_id", "formatted", read_turns(F.col("formatted")).alias("turns"),
                                            learned_texts(F.col("formatted"), F.col("loss_spans")).alias("learned"))
    found = {r.conv_id: r for r in got.collect()}
    expected = _expected()
    assert {c: [tuple(t) for t in r.turns] for c, r in found.items()} == expected
    assert {c: r.learned for c, r in found.items()} == {
        c: [text for role, text in turns if role == "assistant"] for c, turns in expected.items()}
    assert found[2].formatted.count("<|turn|>") == 1 and found[1].formatted.count("<|turn|>") == len(TRICKY)


def test_text_without_markers_is_untouched(spark):
    rows = spark.createDataFrame([(1, 0, "user", "if a < b && c > d: \\n"), (1, 1, "assistant", "<b>|x|</b>")],
                                 "conv_id long, turn long, role string, text string")
    assert format_conversations(rows).first().formatted == (
        "<|turn|>user<|says|>if a < b && c > d: \\n<|end|>\n<|turn|>assistant<|says|><b>|x|</b><|end|>\n")


def test_empty_table(spark):
    assert format_conversations(spark.createDataFrame([], SCHEMA)).isEmpty()
