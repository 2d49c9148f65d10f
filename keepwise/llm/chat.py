"""Chat transcripts for training, rebuilt from a log of message events.

A chat client logs what happens: messages arrive whole or as streamed deltas, are
edited, and replies are generated again.  The log of each conversation is folded
into the messages that remain, which are rendered as one training text with the
spans that count for the loss.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"
LOSS_ROLE = "assistant"

#: Strings that chat models read as control tokens.  Inside texts a backslash goes after their first character.
CONTROL_STRINGS = ("<|im_start|>", "<|im_end|>", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")

_firsts = r"(<|\[)"
_rests = "(" + "|".join(s[1:].replace("|", r"\|").replace("[", r"\[").replace("]", r"\]") for s in CONTROL_STRINGS) + ")"


def escape(text: Column) -> Column:
    """``text`` without control strings; ``unescape`` gives it back exactly."""
    return F.regexp_replace(text, _firsts + r"(\\*)" + _rests, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, _firsts + r"\\(\\*)" + _rests, "$1$2$3")


def _escape_role(role: Column) -> Column:
    """A role on one line."""
    return escape(F.replace(F.replace(role, F.lit("\\"), F.lit("\\b")), F.lit("\n"), F.lit("\\n")))


def _unescape_role(role: Column) -> Column:
    return F.replace(F.replace(unescape(role), F.lit("\\n"), F.lit("\n")), F.lit("\\b"), F.lit("\\"))


def fold_events(events: DataFrame) -> DataFrame:
    """The messages that a log of events leaves, in order.

    ``events`` has ``conv_id, seq, kind, target, role, text``.  A ``message`` is new
    at its ``seq``; the other kinds name the message's seq as ``target``: a ``delta``
    is appended to it, an ``edit`` replaces its text, and a ``regenerate`` empties it
    for the deltas that follow.  An edit and a regeneration also take back the
    messages after their target that were logged before them.

    Returns ``conv_id, place`` (from 1), ``role, text``.  Null roles and texts count
    as empty; rows that repeat a message are messages of their own, ordered by role
    and text; events whose message is missing are left out.  A null ``conv_id`` is a
    conversation of its own.
    """
    log = events.select(
        "conv_id", "seq", "kind", F.when(F.col("kind") == "message", F.col("seq")).otherwise(F.col("target")).alias("message"),
        F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    later = (Window.partitionBy("conv_id").orderBy(F.desc_nulls_last("seq"))
             .rowsBetween(Window.unboundedPreceding, -1))
    resets = F.when(F.col("kind").isin("edit", "regenerate"), F.col("message"))
    is_new = F.col("kind") == "message"
    first_new = F.when(is_new, 0).otherwise(1)
    order = Window.partitionBy("conv_id").orderBy("message", first_new, "seq", "role", "text")
    kept = (log.withColumn("reset", F.min(resets).over(later))
            .where("reset is null or message is null or reset >= message")
            .withColumn("text", F.when(F.col("reset") == F.col("message"), F.lit("")).otherwise(F.col("text")))
            .withColumn("place", F.count_if(is_new).over(order.rowsBetween(Window.unboundedPreceding, 0)))
            .withColumn("own", F.last(F.when(is_new, F.struct("message")), ignorenulls=True).over(
                order.rowsBetween(Window.unboundedPreceding, 0))))
    parts = F.array_sort(F.collect_list(F.struct(first_new.alias("later"), "seq", "text")))
    return (kept.where(F.col("own.message").eqNullSafe(F.col("message"))).groupBy("conv_id", "place")
            .agg(F.max(F.when(is_new, F.col("role"))).alias("role"), parts.alias("parts"))
            .select("conv_id", "place", "role", F.array_join("parts.text", "").alias("text")))


def format_conversations(messages: DataFrame) -> DataFrame:
    """Render each conversation's messages as one text.

    ``messages`` has ``conv_id, place, role, text``.  Returns ``conv_id, formatted``
    and ``loss_spans``, the start (from 0) and length in code points of every
    assistant text within ``formatted``.  Control strings inside roles and texts are
    escaped, so only the template's own markers end a turn.
    """
    body = escape(F.col("text"))
    head = F.concat(F.lit(TURN_START), _escape_role(F.col("role")), F.lit("\n"))
    turns = messages.select("conv_id", "place", "role", head.alias("head"), body.alias("body"))
    before = Window.partitionBy("conv_id").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    length = F.char_length("head") + F.char_length("body") + len(TURN_END)
    turns = turns.withColumn("start", F.coalesce(F.sum(length).over(before), F.lit(0)) + F.char_length("head"))
    turn = F.struct(
        "place", F.concat("head", "body", F.lit(TURN_END)).alias("turn"),
        F.when(F.col("role") == LOSS_ROLE, F.struct("start", F.char_length("body").cast("long").alias("length"))).alias("span"))
    whole = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("turns"))
    return whole.select(
        "conv_id", F.array_join("turns.turn", "").alias("formatted"), F.array_compact("turns.span").alias("loss_spans"))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation: an array of ``role, text`` as they were before."""
    turns = F.split(formatted, TURN_END.replace("|", r"\|"), -1)
    turns = F.slice(turns, 1, F.size(turns) - 1)
    start = len(TURN_START) + 1

    return F.transform(turns, lambda turn: F.struct(
        _unescape_role(F.substring_index(F.substr(turn, F.lit(start)), "\n", 1)).alias("role"),
        unescape(F.substr(turn, F.position(F.lit("\n"), turn) + 1)).alias("text")))


def loss_texts(formatted: Column, loss_spans: Column) -> Column:
    """The texts that count for the loss, read from the spans and unescaped."""
    return F.transform(loss_spans, lambda span: unescape(
        F.substr(formatted, (span["start"] + 1).cast("int"), span["length"].cast("int"))))


def conversation_digests(events: DataFrame) -> DataFrame:
    """Format all conversations of a log and return what reads back from the formatted texts.

    One row per conversation: ``conv_id, n_turns, turns_sha256`` (over role, line
    end, text, line end of every turn), ``loss_chars, loss_sha256`` (of the texts
    under the loss spans, joined) and ``formatted_chars``.
    """
    read = format_conversations(fold_events(events)).select(
        "conv_id", "formatted", read_turns(F.col("formatted")).alias("turns"),
        F.array_join(loss_texts(F.col("formatted"), F.col("loss_spans")), "").alias("loss"))
    lines = F.transform("turns", lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")))
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.char_length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"))


def message_events(conversations: DataFrame) -> DataFrame:
    """A table ``conv_id, turn, role, text`` of whole messages as a log of events."""
    return conversations.select(
        "conv_id", F.col("turn").alias("seq"), F.lit("message").alias("kind"), F.lit(None).cast("long").alias("target"), "role", "text")
