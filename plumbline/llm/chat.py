"""Turn each conversation into one training example per participant, with built-in functions only."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plumbline.functions.columns import with_pushdown_barrier
from plumbline.operators.groups import SkewJoinLookup
from plumbline.operators.ordering import with_position

MAX_TURNS = 512
SYSTEM, UNKNOWN_SPEAKER = "system", "unknown"


@dataclass(frozen=True)
class ChatTemplate:
    """The marks around a message; by default those of ChatML."""

    opening: str = "<|im_start|>"
    closing: str = "<|im_end|>"

    def defused(self, text: Column) -> Column:
        """The text with a space put into each of the marks, so that no message can forge a turn."""
        for mark in (self.opening, self.closing):
            text = F.replace(text, F.lit(mark), F.lit(f"{mark[0]} {mark[1:]}"))
        return text

    def header(self, speaker: Column, assistant: Column) -> Column:
        """The line that opens a message of ``speaker`` when ``assistant`` plays the assistant."""
        named_user = F.concat(F.lit("user name="), self.defused(speaker))
        role = (
            F.when(speaker == SYSTEM, SYSTEM)
            .when(speaker == assistant, "assistant")
            .otherwise(named_user)
        )
        return F.concat(F.lit(self.opening), role, F.lit("\n"))


def render_per_participant(
    turns: DataFrame,
    *,
    speaker: str = "role",
    template: ChatTemplate = ChatTemplate(),
    max_turns: int = MAX_TURNS,
) -> DataFrame:
    """Render every conversation once for each participant as the assistant, with the others as named users.

    Takes ``conv_id``, ``turn``, ``text`` and the column ``speaker``. Returns ``conv_id``, ``part``,
    ``perspective``, ``n_turns``, the rendered ``text`` and ``loss_mask``: the ``start`` and exclusive ``end``,
    in code points, of each of that participant's messages with its closing mark.

    A conversation of more than ``max_turns`` turns continues in further parts, so none is too large for a
    task and no turn is lost. A part is rendered for those who speak in it. ``system`` is no participant: its
    messages appear in every perspective, and a part with no others gives no row.

    Repeated rows count once. Turns are ordered by number, null last, then by speaker and text. A null text is
    empty, a null or blank speaker is ``unknown``, and rows without ``conv_id`` form one conversation. White
    space within a name becomes ``_``. Other columns are ignored.
    """
    name = F.regexp_replace(
        F.regexp_replace(F.col(speaker), r"^\s+|\s+$", ""), r"\s+", "_"
    )
    messages = turns.select(
        "conv_id",
        "turn",
        F.coalesce(F.nullif(name, F.lit("")), F.lit(UNKNOWN_SPEAKER)).alias("speaker"),
        F.concat(
            template.defused(F.coalesce("text", F.lit(""))), F.lit(template.closing)
        ).alias("body"),
    )
    parts = _split_conversations(messages, max_turns)
    participants = F.array_remove(F.array_distinct("messages.speaker"), SYSTEM)

    def framed(message: Column) -> Column:
        header = template.header(message["speaker"], F.col("perspective"))
        is_own = message["speaker"] == F.col("perspective")
        return F.struct(
            header.alias("header"),
            message["body"].alias("body"),
            is_own.alias("is_own"),
        )

    views = parts.withColumn("perspective", F.explode(participants))
    rendered = F.transform(
        "framed",
        lambda message: F.concat(message["header"], message["body"], F.lit("\n")),
    )
    return views.withColumn(
        "framed", with_pushdown_barrier(F.transform("messages", framed))
    ).select(
        "conv_id",
        "part",
        "perspective",
        F.size("framed").alias("n_turns"),
        F.array_join(rendered, "").alias("text"),
        _get_assistant_spans(F.col("framed")).alias("loss_mask"),
    )


def _split_conversations(messages: DataFrame, max_turns: int) -> DataFrame:
    """``conv_id``, ``part`` and its ordered ``messages``. Only the turns of long conversations need to be ranked."""
    long_ones = SkewJoinLookup(
        messages.groupBy("conv_id").count().filter(F.col("count") > max_turns)
    )
    short, long = (
        long_ones.join(messages, ["conv_id"], how) for how in ("left_anti", "left_semi")
    )
    ranked = with_position(
        long.distinct(), ["conv_id"], [F.asc_nulls_last("turn"), "speaker", "body"]
    )
    numbered = ranked.select(
        *messages.columns, F.expr(f"(position - 1) DIV {max_turns} AS part")
    )
    in_order = F.sort_array(
        F.collect_set(
            F.struct(F.isnull("turn").alias("unnumbered"), "turn", "speaker", "body")
        )
    )
    return (
        numbered.union(short.withColumn("part", F.lit(0)))
        .groupBy("conv_id", "part")
        .agg(in_order.alias("messages"))
    )


def _get_assistant_spans(framed: Column) -> Column:
    def advance(state: Column, message: Column) -> Column:
        start = state["length"] + F.length(message["header"])
        end = start + F.length(message["body"])
        with_span = F.array_append(
            state["spans"], F.struct(start.alias("start"), end.alias("end"))
        )
        spans = F.when(message["is_own"], with_span).otherwise(state["spans"])
        return F.struct((end + 1).alias("length"), spans.alias("spans"))

    nothing = F.expr(
        "named_struct('length', 0L, 'spans', CAST(array() AS array<struct<start: long, end: long>>))"
    )
    return F.aggregate(framed, nothing, advance)["spans"]
