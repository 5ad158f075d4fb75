"""Chat transcripts as one training text per conversation, with a loss mask.

Turns are sorted within their conversation, neighbouring turns of one role
merge into a block, and blocks are concatenated:

    <|im_start|>role\\nfirst text<|im_sep|>second text<|im_end|>\\n

Control strings that occur inside a role or text are escaped, so that the
formatted text can be read back exactly (:func:`read_turns`).  Only Spark
expressions are used.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, SEPARATOR, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>\n"


def escaped(text: Column) -> Column:
    """``text`` without any control string: ``<|`` becomes ``<|/`` and NULL empty."""
    return F.replace(F.coalesce(text, F.lit("")), F.lit("<|"), F.lit("<|/"))


def unescaped(text: Column) -> Column:
    """Reverse of :func:`escaped`."""
    return F.replace(text, F.lit("<|/"), F.lit("<|"))


def format_chats(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text", learned: str = "assistant") -> DataFrame:
    """One row per conversation: ``formatted`` text and its ``segments``.

    The segments, in order, make up the formatted text; ``loss`` marks those a
    model should learn, the texts of role ``learned``.  Turns sort by ``turn``
    (NULL first), then role and text, so ties and repeated rows, which all
    stay, have one order.  A NULL role or text is empty.  An empty table gives
    no rows.
    """
    line_free = F.replace(escaped(F.col(role)), F.lit("\n"), F.lit("<|n"))
    ordered = F.sort_array(F.collect_list(F.struct(F.col(turn).alias("turn"), line_free.alias("role"), escaped(F.col(text)).alias("text"))))
    chats = turns.groupBy(F.col(conversation).alias("conversation")).agg(ordered.alias("turns"))
    # A block starts at each turn whose role differs from the one before.
    before = lambda i: F.get("turns", i - 1)["role"]
    starts = F.filter(F.sequence(F.lit(0), F.size("turns") - 1), lambda i: ~before(i).eqNullSafe(F.get("turns", i)["role"]))
    chats = chats.withColumn("starts", starts)
    block = lambda start, n: F.slice("turns", start + 1, F.coalesce(F.get("starts", n + 1), F.size("turns")) - start)
    merged = F.transform("starts", lambda start, n: F.struct(F.get("turns", start)["role"].alias("role"), F.transform(block(start, n), lambda t: t["text"]).alias("texts")))
    chats = chats.select("conversation", merged.alias("blocks"))
    segment = lambda value, loss: F.struct(value.alias("text"), loss.alias("loss"))
    quiet = lambda value: segment(value, F.lit(False))
    texts = lambda b: F.flatten(F.transform(b["texts"], lambda t, i: F.array(
        quiet(F.when(i == 0, F.concat(F.lit(START), b["role"], F.lit("\n"))).otherwise(F.lit(SEPARATOR))), segment(t, b["role"] == learned)
    )))
    segments = F.flatten(F.transform("blocks", lambda b: F.concat(texts(b), F.array(quiet(F.lit(END))))))
    chats = chats.select("conversation", segments.alias("segments"))
    return chats.select(F.col("conversation").alias(conversation), F.array_join(F.transform("segments", lambda s: s["text"]), "").alias("formatted"), "segments")


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted text as an array of (role, text) structs."""
    blocks = F.filter(F.split(formatted, r"\Q" + START + r"\E"), lambda _, i: i > 0)

    def turns(block: Column) -> Column:
        role = F.replace(F.substring_index(block, "\n", 1), F.lit("<|n"), F.lit("\n"))
        body = F.substring(block, F.instr(block, "\n") + 1, F.length(block))
        texts = F.split(F.substring(body, F.lit(1), F.length(body) - len(END)), r"\Q" + SEPARATOR + r"\E")
        return F.transform(texts, lambda t: F.struct(unescaped(role).alias("role"), unescaped(t).alias("text")))

    return F.flatten(F.transform(blocks, turns))


def learned_text(segments: Column) -> Column:
    """Everything under the loss mask, as written by its speaker."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescaped(s["text"])), "")
