"""Training text for chat models from tables of turns, with the parts to learn from marked.

Everything is Spark expressions over one array of turns per conversation.
Adjacent turns of one role share a block: its opening mark names the role,
`[NEXT]` separates the turns and `</s>` closes it. Marks that occur inside a
text get a backslash after their first character, one more if they have some
already, so the original text can always be restored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPENING = {"system": "[SYS]", "user": "[INST]", "assistant": "[/INST]"}
NEXT, END = "[NEXT]", "</s>"
# Any other role is spelled out between these marks.
ROLE, ROLE_END = "[ROLE]", "[/ROLE]"
MARK = r"(?:/s>|SYS\]|/?INST\]|/?ROLE\]|NEXT\])"
LEARNED = "assistant"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])(\\*{MARK})", r"$1\\$2")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])\\(\\*{MARK})", "$1$2")


def opening(role: Column) -> Column:
    mark = F.concat(F.lit(ROLE), escape(role), F.lit(ROLE_END))
    for known, text in OPENING.items():
        mark = F.when(role == known, F.lit(text)).otherwise(mark)
    return mark


def format_conversations(turns: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role",
                         text: str = "text") -> DataFrame:
    """One row per conversation: conv_id, segments (label, text).

    The segments joined together are the training text; those labelled true,
    the assistant's texts, are what a model learns to write. Turns with equal
    numbers are ordered by role, then text, and all stay. NULL roles and texts
    count as empty, NULL turn numbers come first, and rows without a conversation id form one conversation.
    A conversation is one row of the result, so its turns must fit into a task.
    """
    told = F.struct(F.col(turn).alias("turn"), F.coalesce(role, F.lit("")).alias("role"),
                    F.coalesce(text, F.lit("")).alias("text"))
    sorted_turns = turns.groupBy(F.col(conv_id).alias("conv_id")).agg(F.sort_array(F.collect_list(told)).alias("turns"))

    # The first turns of blocks, counted from 1; the one past the end closes the last block.
    changes = F.filter(F.sequence(F.lit(1), F.size("turns")), lambda i: (i == 1) | (
        F.get("turns", i - 1)["role"] != F.get("turns", i - 2)["role"]))
    starts = sorted_turns.withColumn("starts", F.concat(changes, F.array(F.size("turns") + 1)))
    blocks = F.zip_with(
        "starts", F.slice("starts", 2, F.size("starts")),
        lambda start, end: F.when(end.isNotNull(), F.slice("turns", start, F.coalesce(end, start) - start)))

    def segments(block: Column) -> Column:
        who = block[0]["role"]
        texts = F.flatten(F.transform(block, lambda t, i: F.array(
            F.struct(F.lit(False).alias("label"), F.when(i == 0, opening(who)).otherwise(F.lit(NEXT)).alias("text")),
            F.struct((who == LEARNED).alias("label"), escape(t["text"]).alias("text")))))
        return F.concat(texts, F.array(F.struct(F.lit(False).alias("label"), F.lit(END).alias("text"))))

    merged = starts.select("conv_id", F.filter(blocks, lambda b: b.isNotNull()).alias("blocks"))
    return merged.select("conv_id", F.flatten(F.transform("blocks", segments)).alias("segments"))


def formatted_text(segments: str | Column = "segments") -> Column:
    """The training text of a conversation."""
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def learned_text(segments: str | Column = "segments") -> Column:
    """What a model learns to write, restored: the texts of the labelled segments in order."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["label"]), lambda s: unescape(s["text"])), "")


def read_turns(formatted: str | Column) -> Column:
    """The turns (role, text) that a training text was made from."""
    column = F.col(formatted) if isinstance(formatted, str) else formatted
    blocks = F.split(column, END)  # what follows the last end mark is empty

    def turns(block: Column) -> Column:
        spelled = block.startswith(ROLE)
        who = unescape(F.substring_index(F.substr(block, F.lit(len(ROLE) + 1)), ROLE_END, 1))
        # Without a spelled-out role, a block's opening mark is its text up to the first bracket.
        length = F.when(spelled, F.instr(block, F.lit(ROLE_END)) + len(ROLE_END) - 1)
        for known, mark in OPENING.items():
            who = F.when(block.startswith(mark), F.lit(known)).otherwise(who)
            length = F.when(block.startswith(mark), F.lit(len(mark))).otherwise(length)
        texts = F.split(F.substr(block, length + 1), r"\[NEXT\]")
        return F.transform(texts, lambda t: F.struct(who.alias("role"), unescape(t).alias("text")))

    return F.flatten(F.transform(F.slice(blocks, 1, F.size(blocks) - 1), turns))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Formats all conversations and reads them back, as a record to check copies of the training text against.

    conv_id, n_turns, turns_sha256 (role, newline, text, newline of every
    turn), loss_chars and loss_sha256 of the text to learn, formatted_chars.
    """
    texts = format_conversations(turns).select(
        "conv_id", formatted_text().alias("formatted"), learned_text().alias("learned"))
    back = texts.select("*", read_turns("formatted").alias("turns"))
    told = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return back.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(F.array_join(told, ""), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))
