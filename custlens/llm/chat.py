r"""Format conversation turns as training transcripts using only native Spark expressions.

A transcript is a sequence of blocks, one per run of consecutive turns with the same role::

    <|im_start|>user
    first turn<|im_sep|>second turn<|im_end|>

Every special token begins with ``<|``. Escaping inserts one extra backslash wherever ``<`` and
``|`` are separated by zero or more backslashes. This prevents special token injection and leaves
all other text unchanged.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from custlens.operators.joins import lookup_join
from custlens.operators.ranking import running_totals
from custlens.runtime import materialize

BLOCK_START = "<|im_start|>"
BLOCK_END = "<|im_end|>\n"
TURN_SEPARATOR = "<|im_sep|>"
NEWLINE_IN_ROLE = "<|im_nl|>"


def escape(text: Column) -> Column:
    """Escape any sequence in ``text`` that could be parsed as a special token."""
    return F.regexp_replace(text, r"<(\\*+)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    """Reverse :func:`escape`."""
    return F.regexp_replace(text, r"<\\(\\*+)\|", "<$1|")


def format_conversations(
    turns_df: DataFrame, loss_role: str = "assistant", turns_per_part: int = 256
) -> DataFrame:
    """Format ``conv_id, turn, role, text`` rows as ``conv_id, part, formatted, loss_spans``.

    ``loss_spans`` holds the ``start`` and exclusive ``end`` of each ``loss_role`` text, as code
    point offsets into ``formatted``. To bound task memory, each conversation is split into
    ``n_parts`` parts of at most ``turns_per_part`` turns. Concatenating the parts in order yields
    the same transcript for any part size. If a part starts mid-block, ``open_role`` holds the role
    of that block.

    Null roles and texts are treated as empty strings. Null turn numbers sort first, ties are broken
    by role and then text, and duplicate rows are kept as separate turns. Rows with a null
    ``conv_id`` form one conversation. Other columns are ignored. Empty input yields empty output.
    """
    if turns_per_part < 1:
        raise ValueError("A part must hold at least one turn.")
    turn = F.struct(
        "turn",
        F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    # Wrap the id in a struct to make the join key null-safe.
    keyed_df = turns_df.select(F.struct("conv_id").alias("key"), turn.alias("turn"))
    rendered_turns = _render_turns(
        F.col("blocks"), F.col("role_before"), F.col("role_after"), loss_role
    )
    return (
        _group_turns_into_parts(keyed_df, turns_per_part)
        .withColumn("blocks", _merge_consecutive_turns(F.col("turns")))
        .withColumn("pieces", rendered_turns)
        .select(
            "key.conv_id",
            "part",
            _concat_rendered_turns(F.col("pieces")).alias("formatted"),
            _loss_spans(F.col("pieces")).alias("loss_spans"),
            "n_parts",
            F.expr("IF(role_before = turns[0].role, role_before, NULL) AS open_role"),
        )
    )


def parse_turns(formatted: Column, open_role: Column | None = None) -> Column:
    """Parse a transcript back into its original turns, as structs of ``role`` and ``text``.

    Pass ``open_role`` to parse a single part of a transcript independently.
    """

    def parse_block(block: Column) -> Column:
        header = F.substr(block[0], F.lit(len(BLOCK_START) + 1))
        role = unescape(F.replace(header, F.lit(NEWLINE_IN_ROLE), F.lit("\n")))
        return F.transform(
            F.split(block[1], re.escape(TURN_SEPARATOR)),
            lambda text: F.struct(role.alias("role"), unescape(text).alias("text")),
        )

    if open_role is not None:
        with_header = F.concat(
            _role_header(open_role), F.substr(formatted, F.lit(len(TURN_SEPARATOR) + 1))
        )
        formatted = F.coalesce(with_header, formatted)
    blocks = F.array_remove(F.split(formatted, re.escape(BLOCK_END)), "")
    return F.flatten(
        F.transform(F.transform(blocks, lambda b: F.split(b, "\n", 2)), parse_block)
    )


def extract_loss_text(formatted: Column, loss_spans: Column) -> Column:
    """Return the text covered by the loss mask, unescaped and concatenated without a separator."""
    texts = F.transform(
        loss_spans,
        lambda span: unescape(
            F.substring(formatted, span.start + 1, span.end - span.start)
        ),
    )
    return F.array_join(texts, "")


def _group_turns_into_parts(turns_df: DataFrame, part_size: int) -> DataFrame:
    """Return each part's sorted ``turns`` and its adjacent ``role_before`` and ``role_after``, if any."""
    long_keys_df = materialize(
        turns_df.groupBy("key").count().filter(F.col("count") > part_size).drop("count")
    )
    if long_keys_df.isEmpty():
        return _group_as_single_part(turns_df)
    short_df = _group_as_single_part(
        lookup_join(turns_df, long_keys_df, ["key"], "left_anti")
    )
    return short_df.unionByName(
        _split_into_parts(
            lookup_join(turns_df, long_keys_df, ["key"], "left_semi"), part_size
        )
    )


def _group_as_single_part(turns_df: DataFrame) -> DataFrame:
    grouped_df = turns_df.groupBy("key").agg(
        F.sort_array(F.collect_list("turn")).alias("turns")
    )
    return grouped_df.selectExpr(
        "*",
        "0L AS part",
        "1L AS n_parts",
        "string(NULL) role_before",
        "string(NULL) role_after",
    )


def _split_into_parts(turns_df: DataFrame, part_size: int) -> DataFrame:
    """Split long conversations into parts by turn position, using a distributed running count.

    Duplicate turns are collapsed into one row covering positions ``[start, stop)``. That row is
    replicated to every part it overlaps or is adjacent to.
    """

    def role_at(position: Column) -> Column:
        in_range = (F.col("start") <= position) & (position < F.col("stop"))
        return F.max(F.when(in_range, F.col("turn.role")))

    def expand_duplicates(entry: Column) -> Column:
        return F.array_repeat(entry.turn, entry.copies)

    part_start = F.col("part") * part_size
    part_end = (F.col("part") + 1) * part_size
    copies = (
        (F.least("stop", part_end) - F.greatest("start", part_start))
        .cast("int")
        .alias("copies")
    )
    entries = F.sort_array(F.collect_list(F.struct("turn", copies)))
    part_range_sql = f"sequence(greatest(start - 1, 0) DIV {part_size}, least(stop DIV {part_size}, n_parts - 1))"
    return (
        running_totals(
            turns_df.groupBy("key", "turn").count(), ["key"], ["turn"], n=F.col("count")
        )
        .selectExpr(
            "key",
            "turn",
            "running_n - count AS start",
            "running_n AS stop",
            f"(total_n - 1) DIV {part_size} + 1 AS n_parts",
        )
        .withColumn("part", F.explode(F.expr(part_range_sql)))
        .groupBy("key", "part", "n_parts")
        .agg(
            F.flatten(F.transform(entries, expand_duplicates)).alias("turns"),
            role_at(part_start - 1).alias("role_before"),
            role_at(part_end).alias("role_after"),
        )
    )


def _merge_consecutive_turns(turns: Column) -> Column:
    """Merge consecutive sorted turns with the same role into blocks of ``role`` and ``texts``."""

    def append_turn(blocks: Column, turn: Column) -> Column:
        def make_block(texts: Column) -> Column:
            return F.struct(turn.role.alias("role"), texts.alias("texts"))

        last_block = F.try_element_at(blocks, F.lit(-1))
        with_extended_block = F.array_append(
            F.slice(blocks, 1, F.size(blocks) - 1),
            make_block(F.array_append(last_block.texts, turn.text)),
        )
        with_new_block = F.array_append(blocks, make_block(F.array(turn.text)))
        return F.when(last_block.role == turn.role, with_extended_block).otherwise(
            with_new_block
        )

    return F.aggregate(
        turns,
        F.array().cast("array<struct<role:string,texts:array<string>>>"),
        append_turn,
    )


def _role_header(role: Column) -> Column:
    escaped_role = F.replace(escape(role), F.lit("\n"), F.lit(NEWLINE_IN_ROLE))
    return F.concat(F.lit(BLOCK_START), escaped_role, F.lit("\n"))


def _render_turns(
    blocks: Column, role_before: Column, role_after: Column, loss_role: str
) -> Column:
    """Render each turn as its escaped ``text`` and the markup ``before`` and ``after`` it."""

    def render_block(block: Column, block_idx: Column) -> Column:
        needs_header = (block_idx > 0) | ~block.role.eqNullSafe(role_before)
        needs_end_token = (block_idx < F.size(blocks) - 1) | ~block.role.eqNullSafe(
            role_after
        )
        last_idx = F.size(block.texts) - 1
        return F.transform(
            block.texts,
            lambda text, i: F.struct(
                F.when((i == 0) & needs_header, _role_header(block.role))
                .otherwise(TURN_SEPARATOR)
                .alias("before"),
                escape(text).alias("text"),
                F.when((i == last_idx) & needs_end_token, BLOCK_END)
                .otherwise("")
                .alias("after"),
                (block.role == loss_role).alias("in_loss"),
            ),
        )

    return F.flatten(F.transform(blocks, render_block))


def _concat_rendered_turns(rendered_turns: Column) -> Column:
    return F.array_join(
        F.transform(rendered_turns, lambda t: F.concat(t.before, t.text, t.after)), ""
    )


def _loss_spans(rendered_turns: Column) -> Column:
    def accumulate_spans(acc: Column, turn: Column) -> Column:
        start = acc.position + F.length(turn.before)
        end = start + F.length(turn.text)
        with_span = F.array_append(
            acc.spans, F.struct(start.alias("start"), end.alias("end"))
        )
        return F.struct(
            (end + F.length(turn.after)).alias("position"),
            F.when(turn.in_loss, with_span).otherwise(acc.spans).alias("spans"),
        )

    empty_spans = F.array().cast("array<struct<start:int,end:int>>")
    initial_state = F.struct(F.lit(0).alias("position"), empty_spans.alias("spans"))
    return F.aggregate(
        rendered_turns, initial_state, accumulate_spans, lambda acc: acc.spans
    )
