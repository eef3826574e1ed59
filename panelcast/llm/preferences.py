"""Format preference pairs for training as a shared prompt, chosen and rejected completions, and loss masks."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcast.functions.sql import quoted
from panelcast.llm.tables import CONV_ID, ROLE, TEXT, TURN

SIDE, SIDES = "side", ("chosen", "rejected")


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders a turn as ``opening``, role, ``separator``, text and ``closing``. Defaults to ChatML.

    Attributes:
        trained_roles: Roles whose text and closing delimiter contribute to the loss.
        default_role: Role assigned to turns with a null role.
    """

    opening: str = "<|im_start|>"
    separator: str = "\n"
    closing: str = "<|im_end|>\n"
    trained_roles: tuple[str, ...] = ("assistant",)
    default_role: str = "unknown"

    def render(self, turns: Column) -> Column:
        """Render an array of turns as a single string."""
        return F.array_join(
            F.transform(
                turns, lambda turn: F.concat(self._header(turn), self._body(turn))
            ),
            "",
        )

    def loss_mask(self, turns: Column) -> Column:
        """Return the trainable spans of the rendered turns as zero-based, end-exclusive code point offsets."""

        def accumulate_spans(acc: Column, turn: Column) -> Column:
            start = acc["length"] + F.length(self._header(turn))
            end = start + F.length(self._body(turn))
            extended_spans = F.array_append(
                acc["spans"], F.struct(start.alias("start"), end.alias("end"))
            )
            spans = F.when(
                turn[ROLE].isin(*self.trained_roles), extended_spans
            ).otherwise(acc["spans"])
            return F.struct(end.alias("length"), spans.alias("spans"))

        initial_state = F.expr(
            "struct(0 AS length, CAST(array() AS array<struct<start: int, end: int>>) AS spans)"
        )
        return F.aggregate(turns, initial_state, accumulate_spans)["spans"]

    def _header(self, turn: Column) -> Column:
        return F.concat(F.lit(self.opening), turn[ROLE], F.lit(self.separator))

    def _body(self, turn: Column) -> Column:
        return F.concat(turn[TEXT], F.lit(self.closing))


def format_preferences(
    chosen: DataFrame,
    rejected: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    page_turns: int = 1024,
    id_column: str = CONV_ID,
) -> DataFrame:
    """Apply ``format_sided_turns`` to separate chosen and rejected tables (id, ``turn``, ``role``, ``text``)."""
    columns = (
        quoted(id_column),
        F.col(TURN).cast("long"),
        F.col(ROLE).cast("string"),
        F.col(TEXT).cast("string"),
    )
    chosen_turns, rejected_turns = (
        df.select(*columns, F.lit(side).alias(SIDE))
        for side, df in zip(SIDES, (chosen, rejected))
    )
    return format_sided_turns(
        chosen_turns.union(rejected_turns), template, page_turns, id_column
    )


def format_sided_turns(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    page_turns: int = 1024,
    id_column: str = CONV_ID,
) -> DataFrame:
    """Render preference pairs from a table of turns (id, ``side``, ``turn``, ``role``, ``text``).

    ``side`` is one of ``SIDES``. The ``prompt`` is the longest common prefix of turns that match on number,
    role and text, and ``prompt_turns`` is its length. The remaining turns form ``chosen`` and ``rejected``,
    each with a ``_mask`` column. ``trainable`` is true when both loss masks are non-empty.

    Each pair produces one row with ``page`` 0 unless its turn numbers reach ``page_turns``. Longer pairs are
    paginated into rows with consecutive texts, so no task has to hold an unbounded conversation in memory.

    Duplicate rows count once. Turns with the same number are ordered by role and text, and null turn numbers
    sort first. A null text is treated as empty, and null is a valid id. Texts are never truncated. A pair
    with a missing side has an empty prompt and an empty completion for that side. Turns with a null or unknown
    side are ignored, as are other columns. Empty input produces an empty result.
    """
    role = F.coalesce(F.col(ROLE).cast("string"), F.lit(template.default_role)).alias(
        ROLE
    )
    text = F.coalesce(F.col(TEXT).cast("string"), F.lit("")).alias(TEXT)
    # Wrapping the id in a struct makes the join null-safe while preserving the partitioning from the groupBy.
    paged_turns = turns.filter(F.col(SIDE).isin(*SIDES)).select(
        F.struct(F.col(quoted(id_column)).alias("id")).alias("id"),
        F.expr(f"greatest(bigint({TURN}) DIV {page_turns}, 0) AS page"),
        SIDE,
        F.struct(F.col(TURN).cast("long").alias(TURN), role, text).alias("content"),
    )

    def collect_pages(content: Column) -> DataFrame:
        side_arrays = (
            F.sort_array(F.collect_set(F.when(F.col(SIDE) == side, content))).alias(
                side
            )
            for side in SIDES
        )
        return paged_turns.groupBy("id", "page").agg(*side_arrays)

    preceding_pages = (
        Window.partitionBy("id")
        .orderBy("page")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    has_diverged = F.bool_or(F.col("chosen") != F.col("rejected")).over(preceding_pages)
    divergence_flags = collect_pages(F.xxhash64("content")).select(
        "id", "page", has_diverged.alias("has_parted")
    )

    turn_matches = F.array_append(
        F.zip_with("chosen", "rejected", lambda left, right: left.eqNullSafe(right)),
        False,
    )
    prefix_length = (
        F.when(F.col("has_parted"), 0)
        .otherwise(F.array_position(turn_matches, False) - 1)
        .cast("int")
    )
    pages = (
        collect_pages(F.col("content"))
        .join(divergence_flags, ["id", "page"])
        .withColumn("prompt_turns", prefix_length)
    )
    completions = {
        side: F.expr(f"slice({side}, prompt_turns + 1, size({side}))") for side in SIDES
    }
    rendered = pages.select(
        F.col("id.id").alias(id_column),
        "page",
        "prompt_turns",
        template.render(F.expr("slice(chosen, 1, prompt_turns)")).alias("prompt"),
        *(template.render(completions[side]).alias(side) for side in SIDES),
        *(
            template.loss_mask(completions[side]).alias(f"{side}_mask")
            for side in SIDES
        ),
    )
    return rendered.withColumn(
        "trainable", F.expr("size(chosen_mask) > 0 AND size(rejected_mask) > 0")
    )
