"""Render dialogues once for each speaker, with that speaker as the assistant."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: The role that gives instructions; it is never a speaker.
SYSTEM = "system"
#: Name of speakers without one. They are heard, but never the assistant.
UNNAMED = "unknown"
#: Turn numbers are cut into parts of this many, so that no example grows without bound.
PART_TURNS = 256


def _unmarked(column: str) -> F.Column:
    """The text with a space inside anything that would read as the start or end of a mark."""
    return F.replace(F.replace(column, F.lit("<|"), F.lit("< |")), F.lit("|>"), F.lit("| >"))


def speaker_perspectives(conversations: DataFrame, part_turns: int = PART_TURNS) -> DataFrame:
    """One training text per conversation and speaker from rows (conv_id, turn, role, text).

    Each turn is written as ``<|assistant|>``, ``<|user:NAME|>`` or
    ``<|system|>``, a newline, the text, ``<|end|>`` and a newline. The speaker
    whose perspective it is becomes the assistant; the others are named users.
    Only the assistant's texts and their end marks are to be learned: ``learn``
    lists them as (start, end) character positions of ``text``. Texts and names
    can't forge a turn: their own ``<|`` and ``|>`` get a space in between.

    Returns conv_id, perspective, part, n_turns, text, learn. Turns come in the
    order of ``turn``, those without a number last, ties in the order of role
    and text; repeated rows are rendered as often as they occur. A conversation
    with turn numbers from ``part_turns`` on continues in further parts, and a
    part without a turn of the speaker has nothing to learn. A null text is
    empty. A conversation without any named speaker gives no row. Turns without
    a conversation id form one conversation.
    """
    turns = conversations.select(
        "conv_id",
        "turn",
        F.coalesce("role", F.lit(UNNAMED)).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
        F.coalesce(F.floor(F.col("turn") / part_turns), F.lit(0)).cast("long").alias("part"),
    )
    speakers = (
        turns.filter(~F.col("role").isin(SYSTEM, UNNAMED))
        .select(F.col("conv_id").alias("_conv"), F.col("role").alias("perspective"))
        .distinct()
    )
    own = F.col("role") == F.col("perspective")
    head = (
        F.when(own, F.lit("<|assistant|>\n"))
        .when(F.col("role") == SYSTEM, F.lit("<|system|>\n"))
        .otherwise(F.concat(F.lit("<|user:"), _unmarked("role"), F.lit("|>\n")))
    )
    body = F.concat(_unmarked("text"), F.lit("<|end|>"))
    rendered = turns.join(speakers, F.col("conv_id").eqNullSafe(F.col("_conv"))).select(
        "conv_id",
        "perspective",
        "part",
        F.struct(
            F.col("turn").isNull().alias("last"),
            "turn",
            "role",
            "text",
            own.alias("own"),
            head.alias("head"),
            body.alias("body"),
        ).alias("line"),
    )
    examples = rendered.groupBy("conv_id", "perspective", "part").agg(
        F.sort_array(F.collect_list("line")).alias("lines")
    )
    spans = F.expr(
        """aggregate(lines, named_struct('at', 0, 'spans', CAST(array() AS array<struct<start:int,end:int>>)),
               (s, x) -> named_struct(
                   'at', s.at + char_length(x.head) + char_length(x.body) + 1,
                   'spans', IF(x.own, array_append(s.spans, named_struct(
                       'start', s.at + char_length(x.head),
                       'end', s.at + char_length(x.head) + char_length(x.body))), s.spans)),
               s -> s.spans)"""
    )
    return examples.select(
        "conv_id",
        "perspective",
        "part",
        F.size("lines").alias("n_turns"),
        F.expr("array_join(transform(lines, x -> concat(x.head, x.body, '\n')), '')").alias("text"),
        spans.alias("learn"),
    )
