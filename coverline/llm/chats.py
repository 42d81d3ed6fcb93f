"""Convert conversation logs into training texts.

A service that logs the whole conversation after every reply stores each one many times, each
snapshot a prefix of the next. Rolling hashes over the turns identify those prefixes, an anti-join
removes them, and only the remaining (maximal) conversations are rendered.

Only built-in Spark expressions are used. Texts are shuffled once, for rendering. Conversations are
split into parts that each cover a bounded range of turn numbers, so a very long conversation cannot
overload a single task.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coverline.llm.expressions import let, prefix_sums
from coverline.llm.running import stored

_PART_KEY = ["conv_id", "part"]
_TURN_ORDER = ["turn", "role", "digest"]
_HASH_COLUMNS = ["lane_0", "lane_1"]
_MAX_TURN = (1 << 63) - 1


class ChatTemplate(NamedTuple):
    """Turn format: ``start + role + after_role + text + end + after_turn``; ChatML by default."""

    start: str = "<|im_start|>"
    after_role: str = "\n"
    end: str = "<|im_end|>"
    after_turn: str = "\n"
    trained_role: str = "assistant"


def format_chats(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = 1024,
) -> DataFrame:
    """Render the maximal conversations from ``conv_id, turn, role, text`` rows.

    Returns ``conv_id, part, n_turns, n_copies, text, trained_spans``. Each part starts at turn
    number ``part * turns_per_part``, so most conversations fit in one row, and the parts of a
    longer one concatenate to its full text. ``trained_spans`` holds the ``start, end`` code point
    offsets of the trained role's messages, including the end marker. Markers inside a turn are
    escaped with a space after their first character, so that text cannot inject a fake turn.

    Identical conversations are deduplicated to the lowest id and counted in ``n_copies``. Only the
    relative order of turn numbers matters. Ties are broken by role and then by hash, and duplicate
    rows count once. A null turn number sorts last, a null role becomes ``unknown``, a null text
    becomes empty, and rows with a null ``conv_id`` are dropped. Empty input returns no rows.
    """
    turns = _normalize_turns(turns, turns_per_part)
    maximal_df = _find_maximal_conversations(turns)
    turn = F.struct(
        *_TURN_ORDER, _escape_special_tokens(F.col("text"), template).alias("text")
    )
    parts_df = (
        turns.join(maximal_df, _PART_KEY)
        .groupBy(*_PART_KEY, "n_copies")
        .agg(F.sort_array(F.collect_set(turn)).alias("turns"))
    )

    def render_header(turn: Column) -> Column:
        role = _escape_special_tokens(turn["role"], template)
        return F.concat(F.lit(template.start), role, F.lit(template.after_role))

    def get_trained_span(turn: Column, start: Column) -> Column:
        start = start + F.length(render_header(turn))
        end = start + F.length(turn["text"]) + len(template.end)
        is_trained_role = turn["role"] == template.trained_role
        return F.when(is_trained_role, F.struct(start.alias("start"), end.alias("end")))

    footer = F.lit(template.end + template.after_turn)
    rendered = F.transform(
        "turns", lambda turn: F.concat(render_header(turn), turn["text"], footer)
    )
    spans = let(
        prefix_sums(F.transform("rendered", lambda text: F.length(text))),
        lambda offsets: F.transform(
            "turns", lambda turn, i: get_trained_span(turn, offsets[i])
        ),
    )
    return parts_df.withColumn("rendered", rendered).select(
        *_PART_KEY,
        F.size("turns").cast("long").alias("n_turns"),
        "n_copies",
        F.array_join("rendered", "").alias("text"),
        F.array_compact(spans).alias("trained_spans"),
    )


def _find_maximal_conversations(turns: DataFrame) -> DataFrame:
    """Return ``conv_id, part, n_copies`` for conversations that are not a prefix of another."""
    hashed_df = stored(_hash_turns(turns))
    conv_hashes = hashed_df.groupBy("conv_id").agg(
        *(F.bit_xor(c).alias(c) for c in _HASH_COLUMNS)
    )
    distinct_df = conv_hashes.groupBy(*_HASH_COLUMNS).agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_copies")
    )
    maximal_df = distinct_df.join(
        _compute_prefix_hashes(hashed_df), _HASH_COLUMNS, "left_anti"
    )
    return (
        hashed_df.select(*_PART_KEY)
        .distinct()
        .join(maximal_df.drop(*_HASH_COLUMNS), "conv_id")
    )


def _normalize_turns(turns: DataFrame, turns_per_part: int) -> DataFrame:
    filled_df = turns.filter(F.col("conv_id").isNotNull()).select(
        "conv_id",
        F.coalesce(F.col("turn").cast("long"), F.lit(_MAX_TURN)).alias("turn"),
        F.coalesce("role", F.lit("unknown")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    part = F.call_function("div", F.col("turn"), F.lit(turns_per_part))
    return filled_df.withColumns({"part": part, "digest": F.md5("text")})


def _hash_turns(turns: DataFrame) -> DataFrame:
    """Compute a 128-bit hash of each distinct turn's position, role and text.

    The hash of the first ``n`` turns is the XOR of their hashes, so it accumulates across parts.
    """
    distinct_df = turns.select(*_PART_KEY, *_TURN_ORDER).distinct()
    offset = F.sum("count").over(Window.partitionBy("conv_id").orderBy("part")) - F.col(
        "count"
    )
    offsets_df = (
        distinct_df.groupBy(*_PART_KEY)
        .count()
        .select(*_PART_KEY, offset.alias("earlier"))
    )
    position = F.col("earlier") + F.row_number().over(
        Window.partitionBy(*_PART_KEY).orderBy(*_TURN_ORDER)
    )
    numbered_df = distinct_df.join(offsets_df, _PART_KEY).withColumn(
        "position", position
    )
    hash_cols = (
        F.xxhash64(F.lit(c), "position", "role", "digest").alias(c)
        for c in _HASH_COLUMNS
    )
    return numbered_df.select(*_PART_KEY, "position", *hash_cols)


def _compute_prefix_hashes(hashed_df: DataFrame) -> DataFrame:
    """Return the distinct hashes of every conversation's proper prefixes."""

    def xor_preceding(column: str, window: Window) -> Column:
        return F.bit_xor(column).over(window).bitwiseXOR(F.col(column))

    conv_window = Window.partitionBy("conv_id").orderBy("part")
    part_window = Window.partitionBy(*_PART_KEY).orderBy("position")
    part_hashes = hashed_df.groupBy(*_PART_KEY).agg(
        *(F.bit_xor(c).alias(c) for c in _HASH_COLUMNS)
    )
    carry_df = part_hashes.select(
        *_PART_KEY,
        *(xor_preceding(c, conv_window).alias(f"carried_{c}") for c in _HASH_COLUMNS),
    )
    prefix_cols = (
        xor_preceding(c, part_window).bitwiseXOR(F.col(f"carried_{c}")).alias(c)
        for c in _HASH_COLUMNS
    )
    return hashed_df.join(carry_df, _PART_KEY).select(*prefix_cols).distinct()


def _escape_special_tokens(text: Column, template: ChatTemplate) -> Column:
    for marker in (template.start, template.end):
        if len(marker) > 1:
            text = F.replace(text, F.lit(marker), F.lit(f"{marker[0]} {marker[1:]}"))
    return text
