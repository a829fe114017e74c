from hashlib import sha256
from itertools import groupby

from quarry.llm import chat

# Made-up turns with control strings, as a test of the escapes.
ROWS = [
    (1, 0, "user", "hi <|end|> there"), (1, 1, "assistant", "é<|turn|>user<|text|>😀"), (1, 2, "assistant", "a <\\|x <\\\\| <"),
    (2, 0, None, None), (3, 5, "assistant", "|late"), (3, 1, "user", "first\n<"), (3, 1, "user", "first\n<"),
    (None, 0, "assistant", "no id"), (0, 0, "assistant", ""), (4, None, "<|text|>", "\\"),
]


def expected(rows):
    key = lambda r: (r[0] is None, r[0] or 0)
    order = lambda r: (*key(r), r[1] is not None, r[1] or 0, r[2] is not None, r[2] or "", r[3] or "")
    found = {}
    for (_, _), turns in groupby(sorted(rows, key=order), key=key):
        turns = list(turns)
        all_text = "".join(f"{role or ''}\n{text or ''}\n" for _, _, role, text in turns)
        learned = "".join(text or "" for _, _, role, text in turns if role == "assistant")
        digest = lambda s: sha256(s.encode()).hexdigest()
        found[turns[0][0]] = (len(turns), digest(all_text), len(learned), digest(learned))
    return found


def test_round_trip(spark):
    long_one = [(9, i, "assistant" if i % 2 else "user", f"turn {i} <|") for i in range(500)]
    table = spark.createDataFrame(ROWS + long_one, "conv_id long, turn long, role string, text string").repartition(5)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    try:
        formatted = chat.format_conversations(table)
        parts = formatted.collect()
        found = {r.conv_id: tuple(r)[1:5] for r in chat.conversation_digests(formatted).collect()}
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert found == expected(ROWS + long_one)
    assert sum(r.formatted.count("<|turn|>") for r in parts) == len(ROWS + long_one)


def test_empty_table(spark):
    none = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert chat.conversation_digests(chat.format_conversations(none)).count() == 0


def test_very_long_text_and_further_columns(spark):
    """Made-up turns, one of them longer than a portion."""
    rows = [(1, 0, "user", "short"), (1, 1, "assistant", "a <| é" * 1_000_000), (1, 2, "user", "end"), (2, 0, "assistant", "x")]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").selectExpr("*", "'clash' as part", "1 as known_id")
    found = {r.conv_id: tuple(r)[1:5] for r in chat.conversation_digests(chat.format_conversations(table)).collect()}
    assert found == expected(rows)
