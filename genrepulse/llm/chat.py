"""Format reply trees as training conversations.

Messages name the message they reply to, so a conversation is a tree and every
path from its first message to a leaf is one dialogue.  Pointers to ancestors
are doubled by self-joins (parent, grandparent, ...), so that a path of n
messages takes about log2(n) joins.  Paths are ranked by the mean score of
their messages and the best become texts with a mask for the loss.

Turns look like ``### role: text</turn>``.  ``###`` and ``</turn>`` inside a
text are broken up by a backslash, and backslashes are doubled, so the markers
stay unique and the text can be read back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from genrepulse.llm.common import ScratchTables, named

TURN_START, TURN_END = "### ", "</turn>\n"


def escape(text: Column) -> Column:
    """Text without the template's control strings, nor a colon in a role."""
    doubled = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    return F.replace(F.replace(doubled, F.lit("##"), F.lit("#\\#")), F.lit("</turn>"), F.lit("<\\/turn>"))


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def turns_as_replies(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn") -> DataFrame:
    """Linear conversations as reply trees: each turn replies to the one before.

    Adds ``message`` (0, 1, ... by ``turn``, null first, ties in a fixed order)
    and ``parent``.
    """
    rest = F.xxhash64(*[named(c) for c in turns.columns])
    ordered = turns.select(
        "*", named(conversation).alias("_c"), named(turn).alias("_t"), rest.alias("_r")
    ).withColumn("message", F.expr("row_number() OVER (PARTITION BY _c ORDER BY _t, _r) - 1").cast("long"))
    return ordered.drop("_c", "_t", "_r").withColumn("parent", F.when(F.col("message") > 0, F.col("message") - 1))


def reply_paths(messages: DataFrame, scratch: ScratchTables) -> DataFrame:
    """(``tree``, ``leaf``, ``message``, ``height``) of every root-to-leaf path.

    ``messages`` has (``tree``, ``message``, ``parent``).  ``height`` counts
    from the leaf.  Replies to a missing message start a path of their own;
    messages that reply to each other in a circle are on no path.
    """
    up = messages.join(
        messages.select("tree", F.col("message").alias("parent"), F.lit(True).alias("known")), ["tree", "parent"], "left"
    ).select("tree", "message", F.when(F.col("known"), F.col("parent")).alias("up"))
    links = scratch.write(up)
    levels, open_links = [links], links.where("up IS NOT NULL").count()
    while open_links:
        last = levels[-1]
        further = last.select("tree", F.col("message").alias("up"), F.col("up").alias("next"))
        doubled = scratch.write(
            last.where("up IS NOT NULL").join(further, ["tree", "up"]).select("tree", "message", F.col("next").alias("up")).where("up IS NOT NULL")
        )
        still_open = doubled.count()
        if still_open == open_links:  # only circles, and what hangs on them, never end
            circular = doubled.select("tree", "message")
            levels = [level.join(circular, ["tree", "message"], "left_anti") for level in levels]
            break
        levels.append(doubled)
        open_links = still_open

    replied = links.where("up IS NOT NULL").select("tree", F.col("up").alias("message")).distinct()
    paths = levels[0].join(replied, ["tree", "message"], "left_anti").select(
        "tree", F.col("message").alias("leaf"), "message", F.lit(0).cast("long").alias("height")
    )
    # Every ancestor is reached once, by the binary digits of its distance.
    for power in reversed(range(len(levels))):
        jumps = levels[power].where("up IS NOT NULL")
        reached = paths.join(jumps, ["tree", "message"]).select(
            "tree", "leaf", F.col("up").alias("message"), (F.col("height") + 2**power).alias("height")
        )
        paths = scratch.write(paths.union(reached))
    return paths


def format_replies(
    messages: DataFrame,
    conversation: str = "conv_id",
    message: str = "message",
    parent: str = "parent",
    role: str = "role",
    text: str = "text",
    score: str | None = None,
    best: int = 1,
    learned: str = "assistant",
) -> DataFrame:
    """The ``best`` paths of each conversation as formatted texts.

    Returns ``conversation``, ``branch`` (from 1, by mean score, then by the
    smaller leaf), ``leaf``, ``n_turns``, ``formatted`` and ``loss_spans``:
    start and length, in characters of ``formatted``, of every text of the role
    ``learned``.  Null texts and roles are empty and null scores 0.  Messages
    without a conversation form one.  Of rows that repeat a message, the one
    that sorts last counts; rows without a message id are left out.
    """
    scratch = ScratchTables(messages.sparkSession, "replies")
    tree = F.coalesce(F.concat(F.lit("="), named(conversation).cast("string")), F.lit("null"))
    nodes = scratch.write(
        messages.where(named(message).isNotNull())
        .groupBy(tree.alias("tree"), named(message).alias("message"))
        .agg(
            F.max(
                F.struct(
                    named(parent).alias("parent"),
                    F.coalesce(named(score) if score else F.lit(0), F.lit(0)).cast("double").alias("score"),
                    F.coalesce(named(role), F.lit("")).alias("role"),
                    F.coalesce(named(text), F.lit("")).alias("text"),
                    named(conversation).alias("conversation"),
                )
            ).alias("m")
        )
        .select("tree", "message", "m.*")
    )
    paths = reply_paths(nodes.select("tree", "message", "parent"), scratch)
    ranked = (
        paths.join(nodes.select("tree", "message", "score"), ["tree", "message"])
        .groupBy("tree", "leaf")
        .agg(F.avg("score").alias("score"))
        .withColumn("branch", F.expr("row_number() OVER (PARTITION BY tree ORDER BY score DESC, leaf)"))
        .where(F.col("branch") <= best)
        .select("tree", "leaf", "branch")
    )
    head = F.concat(F.lit(TURN_START), F.replace(escape(F.col("role")), F.lit(":"), F.lit("\\:")), F.lit(": "))
    turns = (
        paths.join(ranked, ["tree", "leaf"])
        .join(nodes.select("tree", "message", "conversation", "role", "text"), ["tree", "message"])
        .select("*", head.alias("head"), escape(F.col("text")).alias("body"))
        .withColumn("piece", F.concat("head", "body", F.lit(TURN_END)))
        .withColumn(
            "end",
            F.expr("sum(length(piece)) OVER (PARTITION BY tree, leaf ORDER BY height DESC)"),
        )
    )
    start = F.col("end") - F.length("piece") + F.length("head")
    span = F.when(F.col("role") == learned, F.struct(start.alias("start"), F.length("body").cast("long").alias("length")))
    collected = turns.groupBy("tree", "leaf").agg(
        F.first("conversation").alias("conversation"),
        F.first("branch").alias("branch"),
        F.array_sort(F.collect_list(F.struct((-F.col("height")).alias("place"), "piece", span.alias("span")))).alias("turns"),
    )
    return collected.select(
        F.col("conversation").alias(conversation),
        "branch",
        "leaf",
        F.size("turns").cast("long").alias("n_turns"),
        F.array_join("turns.piece", "").alias("formatted"),
        F.filter("turns.span", lambda s: s.isNotNull()).alias("loss_spans"),
    )


def parse_turns(formatted: Column) -> Column:
    """Roles and texts of a formatted conversation, as they were before."""
    pieces = F.filter(F.split(formatted, TURN_END), lambda piece: piece != "")
    # A role ends at the first colon without a backslash before it.
    colon = r"(?s)^### (.*?)(?<!\\): (.*)$"
    return F.transform(
        pieces,
        lambda piece: F.struct(
            unescape(F.regexp_extract(piece, colon, 1)).alias("role"),
            unescape(F.regexp_extract(piece, colon, 2)).alias("text"),
        ),
    )


def learned_text(formatted: Column, spans: Column) -> Column:
    """All text under the loss mask, as it was before escaping."""
    pieces = F.transform(
        spans, lambda s: unescape(F.substring(formatted, (s["start"] + 1).cast("int"), s["length"].cast("int")))
    )
    return F.array_join(pieces, "")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format linear conversations and describe what is read back from them.

    ``turns`` has (``conv_id``, ``turn``, ``role``, ``text``).
    """
    formatted = format_replies(turns_as_replies(turns))
    lines = F.transform(
        parse_turns(F.col("formatted")), lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))
    )
    loss = learned_text(F.col("formatted"), F.col("loss_spans"))
    return formatted.select(
        "conv_id",
        F.size(lines).cast("long").alias("n_turns"),
        F.sha2(F.encode(F.array_join(lines, ""), "UTF-8"), 256).alias("turns_sha256"),
        F.length(loss).cast("long").alias("loss_chars"),
        F.sha2(F.encode(loss, "UTF-8"), 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
