"""Chat transcripts for training, rebuilt from an event log.

A conversation's log holds messages as they were written, streamed, edited and
regenerated. It is partitioned by conversation, sorted by sequence and folded
into final messages, which are then rendered with a mask of what a model should
learn to write.

Each turn is rendered as `<turn ROLE>TEXT</turn>` and a line feed. Inside roles
and texts a backslash is written as `\\-`, `<` as `\\l` and `>` as `\\g`, so no
text can imitate a mark and every text can be read back exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ASSISTANT = "assistant"
_OPEN, _CLOSE = "<turn ", "</turn>\n"
_CODES = (("\\", "\\-"), ("<", "\\l"), (">", "\\g"))  # the backslash comes first


def escape(text: Column) -> Column:
    for plain, code in _CODES:
        text = F.replace(text, F.lit(plain), F.lit(code))
    return text


def unescape(text: Column) -> Column:
    for plain, code in reversed(_CODES):
        text = F.replace(text, F.lit(code), F.lit(plain))
    return text


def fold_events(events: DataFrame) -> DataFrame:
    """Final messages (conv_id, turn, message, role, text) of a log with columns
    conv_id, turn, seq, kind, role and text.

    Kinds: `message` opens a message of its turn, `delta` adds to it, `edit`
    replaces its text, `regenerate` does so with a text that later deltas may
    complete. Events apply in order of `seq` within their turn. A turn with two
    `message` events has two messages, so repeated rows stay. Null texts are
    empty; a message has the first role that its events name, or an empty one.
    """
    log = events.select("conv_id", "turn", "seq", "kind", "role", F.coalesce("text", F.lit("")).alias("text"))
    in_turn = Window.partitionBy("conv_id", "turn").orderBy("seq", "role", "text", "kind")
    so_far = in_turn.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    log = (log.repartition("conv_id")  # serves every step below
           .withColumn("event", F.row_number().over(in_turn))
           .withColumn("message", F.count_if(F.col("kind") == "message").over(so_far))
           .withColumn("version", F.count_if(F.col("kind") != "delta").over(so_far)))
    whole = Window.partitionBy("conv_id", "turn", "message")
    log = log.withColumn("last", F.max("version").over(whole))
    parts = F.collect_list(F.when(F.col("version") == F.col("last"), F.struct("event", "text")))
    return (log.groupBy("conv_id", "turn", "message")
            .agg(F.coalesce(F.min_by("role", F.when(F.col("role").isNotNull(), F.col("event"))), F.lit("")).alias("role"),
                 F.array_join(F.transform(F.sort_array(parts), lambda e: e["text"]), "").alias("text")))


def render(messages: DataFrame) -> DataFrame:
    """One row per conversation: `formatted`, and `loss`, the stretches of it
    (first character from 1, length) that hold the assistant's texts.

    Messages come in order of turn, those without a turn last.
    """
    order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_last("turn"), "message")
    opened = F.concat(F.lit(_OPEN), escape(F.col("role")), F.lit(">"))
    turns = (messages.withColumn("opened", opened).withColumn("body", escape(F.col("text")))
             .withColumn("position", F.row_number().over(order))
             .withColumn("length", F.length("opened") + F.length("body") + len(_CLOSE))
             .withColumn("end", F.sum("length").over(order)))
    stretch = F.struct((F.col("end") - F.length("body") - len(_CLOSE) + 1).cast("int").alias("start"),
                       F.length("body").alias("length"))
    text = F.struct("position", F.concat("opened", "body", F.lit(_CLOSE)).alias("turn"))
    return turns.groupBy("conv_id").agg(
        F.array_join(F.transform(F.sort_array(F.collect_list(text)), lambda t: t["turn"]), "").alias("formatted"),
        F.sort_array(F.collect_list(F.when(F.col("role") == ASSISTANT, stretch))).alias("loss"))


def read_turns(formatted: Column) -> Column:
    """The turns (role, text) of a rendered conversation."""
    parts = F.split(formatted, _CLOSE)
    return F.transform(F.slice(parts, 1, F.greatest(F.size(parts) - 1, F.lit(0))), lambda part: F.struct(
        unescape(F.substring(F.substring_index(part, ">", 1), F.lit(len(_OPEN) + 1), F.length(part))).alias("role"),
        unescape(F.substring(part, F.length(F.substring_index(part, ">", 1)) + 2, F.length(part))).alias("text")))


def format_conversations(events: DataFrame) -> DataFrame:
    """Rendered conversations (conv_id, formatted, loss) of an event log."""
    return render(fold_events(events))


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format conversations stored as one row per turn (conv_id, turn, role,
    text) and describe each by what is read back from its rendered form: turns
    and learned texts with their SHA-256, for comparing corpora without their texts."""
    events = conversations.select("conv_id", "turn", F.col("turn").alias("seq"), F.lit("message").alias("kind"),
                                  "role", "text")
    learned = F.transform("loss", lambda s: unescape(F.substring(F.col("formatted"), s["start"], s["length"])))
    read = format_conversations(events).select(
        "conv_id", "formatted", read_turns(F.col("formatted")).alias("turns"),
        F.array_join(learned, "").alias("learned"))
    written = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        F.sha2(written, 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"), F.sha2(F.col("learned"), 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))
