r"""Chat training examples: one for every assistant turn, with all turns before it as context.

A turn is written ``<s>role[INST]text</s>``. Where a role or text holds one of the control
strings ``<s>``, ``</s>``, ``[INST]`` or ``[/INST]``, a backslash goes in after the bracket (one more
where there are some already), so no text can end its turn and every text can be read back.
Only DataFrame functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BEGIN, BODY, END = "<s>", "[INST]", "</s>"
CONTROL = r"(/?(?:s>|INST\]))"


def escape(text: Column) -> Column:
    """Break up control strings with a backslash."""
    return F.regexp_replace(text, rf"([<\[]\\*){CONTROL}", r"$1\\$2")


def unescape(text: Column) -> Column:
    """The inverse of :func:`escape`."""
    return F.regexp_replace(text, rf"([<\[]\\*)\\{CONTROL}", "$1$2")


def reply_examples(conversations: DataFrame) -> DataFrame:
    """Rows ``conv_id, example, text, loss_start, loss_end`` from rows ``conv_id, turn, role, text``.

    ``text[loss_start:loss_end]`` (code points) is the reply to learn; nothing else in the example
    is trainable. Turns after the last reply, or all turns where nobody replies, form a last
    example with an empty trainable part, so that no turn is lost. Turns are ordered by ``turn``
    (null first), equal ones by role and text, and repeated rows are repeated turns. A null
    role or text counts as empty; a null ``conv_id`` is a conversation of its own.
    """
    filled = [F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name) for name in ("role", "text")]
    turns = conversations.select("conv_id", F.struct("turn", *filled).alias("said"))
    grouped = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list("said")).alias("said"))

    def marked(said: Column) -> Column:
        return F.concat(F.lit(BEGIN), escape(said["role"]), F.lit(BODY), escape(said["text"]), F.lit(END))

    places = F.sequence(F.lit(0), F.size("said") - 1)
    taught = F.filter(places, lambda i: (F.get("said", i)["role"] == "assistant") | (i == F.size("said") - 1))
    rows = grouped.select("conv_id", "said", F.transform("said", marked).alias("marked"), taught.alias("taught"))
    rows = rows.select("conv_id", "said", "marked", F.posexplode("taught").alias("example", "at"))
    reply = F.get("said", F.col("at"))
    rows = rows.select(
        "conv_id",
        "example",
        F.array_join(F.slice("marked", 1, F.col("at") + 1), "").alias("text"),
        F.when(reply["role"] == "assistant", F.char_length(escape(reply["text"]))).otherwise(0).alias("length"),
    )
    end = F.char_length("text") - len(END)
    return rows.select("conv_id", "example", "text", (end - F.col("length")).alias("loss_start"), end.alias("loss_end"))


def read_examples(examples: DataFrame) -> DataFrame:
    """Conversations read back from their examples: ``conv_id, turns, replies, formatted_chars``.

    ``turns`` are ``(role, text)`` in order, from the last example, which holds them all; ``replies`` are
    the trainable parts of all examples in order; ``formatted_chars`` is the examples' total length.
    """
    trained = F.substring("text", F.col("loss_start") + 1, F.col("loss_end") - F.col("loss_start"))
    read = examples.groupBy("conv_id").agg(
        F.max_by("text", "example").alias("whole"),
        F.sort_array(F.collect_list(F.struct("example", trained.alias("reply")))).alias("learned"),
        F.sum(F.char_length("text")).alias("formatted_chars"),
    )
    pieces = F.filter(F.split("whole", END), lambda piece: piece != "")

    def turn(piece: Column) -> Column:
        role, text = F.substring_index(piece, BODY, 1), F.substring_index(piece, BODY, -1)
        return F.struct(unescape(F.substring(role, len(BEGIN) + 1, 2**31 - 1)).alias("role"), unescape(text).alias("text"))

    return read.select(
        "conv_id",
        F.transform(pieces, turn).alias("turns"),
        F.transform("learned", lambda x: unescape(x["reply"])).alias("replies"),
        "formatted_chars",
    )


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format every conversation, read the examples back, and digest what they hold.

    ``turns_sha256`` covers role, newline, text and newline of each turn; ``loss_chars`` and
    ``loss_sha256`` cover the replies to learn, one after the other.
    """
    said = F.transform("turns", lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")))
    replies = F.array_join("replies", "")
    return read_examples(reply_examples(conversations)).select(
        "conv_id",
        F.size("turns").cast("bigint").alias("n_turns"),
        F.sha2(F.array_join(said, ""), 256).alias("turns_sha256"),
        F.char_length(replies).cast("bigint").alias("loss_chars"),
        F.sha2(replies, 256).alias("loss_sha256"),
        F.col("formatted_chars").cast("bigint").alias("formatted_chars"),
    )
