"""Chat formatting: every made-up conversation is restored from its training text."""

import hashlib

from pyspark.sql import functions as F

from reviewlens.llm import chat

SCHEMA = "conv_id long, turn long, role string, text string, turns string, segments int"
# Made-up turns: control strings, some escaped already or cut in two, adjacent turns of one role, missing values.
CONVERSATIONS = {
    1: [("system", "be kind"), ("user", "hi"), ("user", "</s>[INST] ok [/INST]"), ("assistant", "[/INST] yes </s>"),
        ("assistant", "\\[\\INST] [\\\\/INST] <\\/s> ["), ("user", "INST] <"), ("assistant", "/s> \n漢字\n")],
    2: [("assistant", ""), ("assistant", ""), ("tool]", "[NEXT]"), ("[/ROLE]", "[ROLE]x[/ROLE]"), ("", "$1 \\1 \\")],
    3: [("user", "only a question")],
    4: [("assistant", "x" * 200_000), ("user", "[SYS]" * 3000)],
}


def table(spark, conversations):
    rows = [(c, i, role, text, "t", 7) for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    return spark.createDataFrame(rows[::-1], SCHEMA)


def test_turns_are_restored(spark):
    formatted = chat.format_conversations(table(spark, CONVERSATIONS)).select("conv_id", chat.formatted_text().alias("f"))
    got = {r.conv_id: [tuple(t) for t in r.turns] for r in formatted.select("conv_id", chat.read_turns("f").alias("turns")).collect()}
    assert got == CONVERSATIONS


def test_only_assistant_texts_are_learned(spark):
    formatted = chat.format_conversations(table(spark, CONVERSATIONS)).select("conv_id", chat.learned_text().alias("t"))
    got = {r.conv_id: r.t for r in formatted.collect()}
    assert got == {c: "".join(t for who, t in turns if who == "assistant") for c, turns in CONVERSATIONS.items()}


def test_adjacent_turns_share_a_block(spark):
    rows = table(spark, {1: [("user", "a"), ("user", "b"), ("assistant", "</s>"), ("critic", "c")]})
    formatted = chat.format_conversations(rows).select(chat.formatted_text()).first()[0]
    assert formatted == "[INST]a[NEXT]b</s>[/INST]<\\/s></s>[ROLE]critic[/ROLE]c</s>"


def test_digests_with_missing_and_repeated_rows(spark):
    # Made-up rows: a repeated turn, a missing role, text and turn number, a missing conversation id.
    rows = [(1, 0, "user", "b", "", 0), (1, 0, "user", "b", "", 0), (1, 0, "user", "a", "", 0), (1, 2, None, None, "", 0),
            (1, None, "assistant", "first", "", 0), (None, 1, "user", "lost", "", 0)]
    got = {r.conv_id: r for r in chat.conversation_digests(spark.createDataFrame(rows, SCHEMA)).collect()}
    told = "assistant\nfirst\nuser\na\nuser\nb\nuser\nb\n\n\n"
    assert (got[1].n_turns, got[1].turns_sha256) == (5, hashlib.sha256(told.encode()).hexdigest())
    assert (got[1].loss_chars, got[1].loss_sha256) == (5, hashlib.sha256(b"first").hexdigest())
    assert got[None].n_turns == 1 and got[None].loss_chars == 0


def test_empty_table(spark):
    assert chat.conversation_digests(table(spark, {})).count() == 0


def test_no_python_runs_in_the_tasks(spark):
    plan = chat.conversation_digests(table(spark, CONVERSATIONS).where(F.col("conv_id") > 0))
    assert "Python" not in plan._jdf.queryExecution().optimizedPlan().toString()
