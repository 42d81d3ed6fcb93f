"""Subword segmentation by Viterbi decoding over a lattice stored as a DataFrame.

Each word's substrings are exploded and joined to the piece table to produce the lattice edges. The
edges are grouped by word, and ``aggregate`` folds them into the best path.

A BPE model's scores are merge ranks, and the path with the best sum of ranks is not the one that
BPE produces. A path's cost is instead the sorted list of all (rank, position) merges that build its
pieces, and costs are compared lexicographically. BPE always applies the lowest remaining merge, so
its path is the minimum in this order. Appending the same piece to two paths preserves their order,
so Viterbi finds that minimum.

A path is one sorted array of integers that each pack (rank, position, byte number, id). Token ids
rank above all merges, so they sort last, in order, and a path with additional merges compares lower.
"""

import math

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coverline.llm.piece_model import PieceModel
from coverline.llm.running import stored
from coverline.session import get_shuffle_partitions

# Multiplier for each field of a packed integer.
_BYTE_NUMBER = 1 << 22
_POSITION = 1 << 24
_RANK = 1 << 40
_ID_FLAG = 1 << 62
_CHARS_PER_TASK = 1 << 18


def segment_words(words: DataFrame, model: PieceModel) -> DataFrame:
    """Add token ``ids`` to rows that each have a distinct ``word`` of 1 to 65,535 characters.

    The cost per word is quadratic in its length. The piece table is broadcast, since it has only
    one small row per token id.
    """
    spark = words.sparkSession
    pieces = _build_piece_table(spark, model)
    char_pieces = pieces.filter(F.length("piece") == 1).selectExpr(
        "piece AS last", "path[0] AS letter"
    )
    word = F.col("word")
    end = F.col("end")
    size = F.col("size")
    total_chars = words.agg(F.sum(F.length(word))).first()[0] or 0
    n_partitions = max(
        math.ceil(total_chars / _CHARS_PER_TASK), get_shuffle_partitions(spark)
    )
    # Repartition and sort by word first, so grouping the edges needs no further shuffle or sort.
    positions = (
        words.repartition(n_partitions, word)
        .sortWithinPartitions(word)
        .withColumn("end", F.explode(F.sequence(F.lit(1), F.length(word))))
        .withColumn("last", F.substring(word, end, 1))
        .join(F.broadcast(char_pieces), "last", "left")
    )
    substrings = positions.withColumn(
        "size",
        F.explode(
            F.sequence(F.least(end, F.lit(model.longest)), F.least(end, F.lit(2)))
        ),
    ).withColumn("piece", F.substring(word, end - size + 1, size))
    # A single-character edge is stored on the row of the shortest substring ending at that character.
    matched = substrings.join(F.broadcast(pieces), "piece", "left")
    edges = matched.filter("path IS NOT NULL OR size <= 2")
    char_path = F.when(
        size <= 2, _encode_character(F.col("last"), F.col("letter"), end - 1, model)
    )
    edge = F.struct(
        end, (end - size).cast("long").alias("start"), "path", char_path.alias("alone")
    )
    lattices = (
        edges.select(*words.columns, edge.alias("edge"))
        .groupBy(words.columns)
        .agg(F.sort_array(F.collect_list("edge")).alias("edges"))
    )
    return lattices.select(*words.columns, _viterbi_decode(F.col("edges")).alias("ids"))


def _viterbi_decode(edges: Column) -> Column:
    """Return the token ids of the best path through ``edges``, which are sorted by end and start.

    The last edge into a position carries the single-character edge in its ``alone`` field and
    finalizes the best path to that position.
    """

    def make_state(best_paths: Column, current_best: Column) -> Column:
        return F.struct(best_paths.alias("settled"), current_best.alias("leading"))

    def relax_edge(state: Column, edge: Column) -> Column:
        def extend_path(start: Column, path: Column) -> Column:
            # Inside a lambda, flatten is markedly cheaper than concat.
            return F.flatten(F.array(state["settled"][start], path))

        shifted_path = F.transform(
            edge["path"], lambda n: n + edge["start"] * _POSITION
        )
        candidates = state["leading"], F.sort_array(
            extend_path(edge["start"], shifted_path)
        )
        best_path = F.least(*candidates, extend_path(edge["end"] - 1, edge["alone"]))
        return F.when(
            edge["alone"].isNull(), make_state(state["settled"], F.least(*candidates))
        ).otherwise(make_state(F.array_append(state["settled"], best_path), null_path))

    def extract_ids(state: Column) -> Column:
        packed_ids = F.filter(
            F.element_at(state["settled"], -1), lambda n: n >= _ID_FLAG
        )
        return F.transform(packed_ids, lambda n: (n % _BYTE_NUMBER).cast("int"))

    null_path = F.lit(None).cast("array<long>")
    initial_state = make_state(F.array(F.array()).cast("array<array<long>>"), null_path)
    return F.aggregate(edges, initial_state, relax_edge, extract_ids)


def _encode_character(
    character: Column, packed_id: Column, position: Column, model: PieceModel
) -> Column:
    """Encode a character as its packed id, falling back to the ids of its one to four bytes."""
    packed_position = position.cast("long") * _POSITION
    hex_digits = F.rpad(F.hex(character), 8, "0")
    byte_ids = (
        F.conv(F.substring(hex_digits, 2 * n + 1, 2), 16, 10).cast("long")
        + (packed_position + _ID_FLAG + n * _BYTE_NUMBER + model.first_byte_id)
        for n in range(4)
    )
    fallback = F.slice(F.array(*byte_ids), 1, F.octet_length(character))
    return F.when(packed_id.isNull(), fallback).otherwise(
        F.array(packed_id + packed_position)
    )


def _build_piece_table(spark: SparkSession, model: PieceModel) -> DataFrame:
    """Build the ``piece, path`` lookup table that maps each piece to its packed path."""
    paths = {
        piece: [
            *sorted(rank * _RANK + position * _POSITION for rank, position in merges),
            _ID_FLAG + piece_id,
        ]
        for piece, piece_id, merges in model.pieces()
    }
    table = pa.table({"piece": list(paths), "path": list(paths.values())})
    return stored(spark.createDataFrame(table))
