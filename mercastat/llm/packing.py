"""Sequence packing: fit document pieces into as few training sequences as possible with bulk-synchronous best fit.

Each superstep range-sorts the unassigned pieces together with the gaps (free capacity) of the open sequences, largest
first. Assignment then reduces to bracket matching: a gap opens a bracket and a piece closes one, pairing each piece
with the smallest gap that fits it and is not taken by an earlier piece. Each range partition is indexed by its own
task, and the bracket depth at each index is derived from the counts by size. Matched gaps then shrink, and unmatched
pieces carry over to the next superstep.
"""

from collections.abc import Sequence
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mercastat.functions.arithmetic import constant_array, explode_range
from mercastat.llm.documents import unwrap_columns, wrap_columns
from mercastat.operators.frames import summarize
from mercastat.operators.ordering import with_row_index
from mercastat.session import materialize, materialize_as_table

# Values of the ``step`` column: the change in bracket depth for each row type.
_GAP, _PIECE = 1, -1


def pack_pieces(
    pieces: DataFrame, capacity: int, order: Sequence[str] = ("doc_id", "piece")
) -> DataFrame:
    """Pack rows by ``length`` into sequences of at most ``capacity`` tokens, without splitting any piece.

    ``order`` breaks ties between pieces of equal length, and duplicate rows are packed separately. Raises
    ``ValueError`` if a length is null or outside 1 to ``capacity``. Only counts by length, at most twice ``capacity``
    of them, are collected to the driver.

    Adds ``sequence_id`` (consecutive from 0) and ``offset`` (the piece's token offset within its sequence).
    """
    rows = materialize_as_table(wrap_columns(pieces, size=F.col("length").cast("long")))
    rows, _ = with_row_index(rows, [F.col("row")[name] for name in order], "id")
    state = rows.select(F.lit(_PIECE).alias("step"), "id", "size")
    assignments = [rows.filter("false").selectExpr("id", "id AS sequence_id")]
    n_sequences = 0
    while (counts := _count_by_size(state, capacity))[_PIECE].any():
        lengths = np.flatnonzero(counts[_PIECE]).tolist()
        n_new = min_additional_sequences(counts[_PIECE], counts[_GAP])
        new_gaps = pieces.sparkSession.range(n_sequences, n_sequences + n_new).select(
            F.lit(_GAP), "id", F.lit(capacity)
        )
        n_sequences += n_new
        counts[_GAP][capacity] += n_new
        counts[_GAP][: lengths[0]] = 0
        slots, slot_counts = _split_gaps_into_slots(
            state.union(new_gaps).filter(F.col("size") >= lengths[0]),
            counts,
            lengths[-1],
        )
        matches = materialize(
            _match_pieces_to_slots(slots, _bracket_depth(slot_counts, counts[_PIECE]))
        )
        assignments.append(
            matches.filter("sequence_id IS NOT NULL").select("id", "sequence_id")
        )
        state = matches.filter("sequence_id IS NULL").drop("sequence_id")
    end_offset = F.sum("size").over(
        Window.partitionBy("sequence_id").orderBy(F.desc("size"), "id")
    )
    return unwrap_columns(
        rows.join(reduce(DataFrame.union, assignments), "id"),
        "sequence_id",
        offset=end_offset - F.col("size"),
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Aggregate packed pieces into one row per sequence, with its ``length``, token ``ids`` and source ``parts``."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "piece", "ids")))
    return summarize(
        packed, ["sequence_id"], length=F.sum("length"), parts=parts
    ).selectExpr(
        "sequence_id",
        "length",
        "aggregate(parts.ids, X'', (joined, ids) -> concat(joined, ids)) AS ids",
        "transform(parts, part -> struct(part.doc_id, part.piece, part.offset)) AS parts",
    )


def _count_by_size(state: DataFrame, capacity: int) -> dict[int, np.ndarray]:
    counts = {step: np.zeros(capacity + 1, np.int64) for step in (_GAP, _PIECE)}
    valid_size = F.when(F.col("size").between(1, capacity), F.col("size"))
    for step, size, count in state.groupBy("step", valid_size).count().collect():
        if size is not None:
            counts[step][size] = count
        elif step == _PIECE:
            raise ValueError(f"{count} pieces have no length between 1 and {capacity}")
    return counts


def _reverse_cumsum(values: np.ndarray) -> np.ndarray:
    return values[::-1].cumsum()[::-1]


def min_additional_sequences(piece_counts: np.ndarray, gap_counts: np.ndarray) -> int:
    """Return a lower bound on the number of new sequences needed, given the piece and gap counts by size.

    Pieces of at least a given length must fit into gaps of at least that length, both by total size and by count.
    """
    sizes = np.arange(len(piece_counts))
    capacity = sizes[-1]
    size_bound = (
        _reverse_cumsum(piece_counts * sizes) - _reverse_cumsum(gap_counts * sizes)
    ).max() / capacity
    cum_pieces = _reverse_cumsum(piece_counts)
    cum_gaps = _reverse_cumsum(gap_counts)
    count_bounds = (
        (cum_pieces[size] - cum_gaps[size::size].sum()) / (capacity // size)
        for size in np.flatnonzero(piece_counts)
    )
    return int(np.ceil(max(0, size_bound, *count_bounds)))


def _split_gaps_into_slots(
    state: DataFrame, counts: dict[int, np.ndarray], max_length: int
) -> tuple[DataFrame, np.ndarray]:
    """Split large gaps into slots that each fit any unassigned piece, limited by the number of pieces left.

    This lets a gap receive many short pieces in one superstep. Also returns the slot counts by size.
    """
    cum_slots = _reverse_cumsum(counts[_GAP])[max_length::max_length].cumsum()
    max_slots = int(cum_slots.searchsorted(counts[_PIECE].sum())) + 1
    rows = (
        state.withColumn(
            "slots", F.expr(f"greatest(1, least({max_slots}, size DIV {max_length}))")
        )
        .withColumn("slot", explode_range(1, F.col("slots")))
        .selectExpr(
            "step",
            "id",
            "slot",
            f"if(slot = 1, size - (slots - 1) * {max_length}, {max_length}) AS size",
        )
    )
    sizes = np.arange(len(counts[_GAP]))
    extra_slots = (sizes // max_length).clip(1, max_slots) - 1
    slot_counts = np.where(sizes == max_length, counts[_GAP] @ extra_slots, 0)
    np.add.at(slot_counts, sizes - extra_slots * max_length, counts[_GAP])
    return rows, slot_counts


def _bracket_depth(gap_counts: np.ndarray, piece_counts: np.ndarray) -> Column:
    """Return the depth of the bracket that each row opens or closes, from its ``position`` and the counts by size."""
    run_lengths = np.column_stack([gap_counts, piece_counts])[::-1].ravel()
    steps = np.resize([_GAP, _PIECE], len(run_lengths))
    run_starts = run_lengths.cumsum() - run_lengths
    start_depths = (run_lengths * steps).cumsum() - run_lengths * steps
    depth_offsets = constant_array(
        (start_depths - steps * run_starts + (steps == _GAP)).tolist(), "bigint"
    )
    run_index = F.expr(
        f"int(2 * ({len(gap_counts) - 1} - size)) + int(step = {_PIECE})"
    )
    return depth_offsets[run_index] + F.col("step") * F.col("position")


def _match_pieces_to_slots(slots: DataFrame, depth: Column) -> DataFrame:
    """Run one superstep, returning each gap's remaining ``size`` and each piece's ``sequence_id`` (null if unmatched)."""
    sort_order = [F.desc("size"), F.desc("step"), "id", "slot"]
    indexed = with_row_index(slots, sort_order)[0].withColumn("depth", depth)
    # Gaps and pieces alternate at each depth and each size appears at most twice, so window partitions stay small.
    depth_window = Window.partitionBy("depth").orderBy("position")
    is_gap = F.col("step") == _GAP
    remaining = F.col("size") - F.when(
        is_gap, F.lead("size", 1, 0).over(depth_window)
    ).otherwise(0)
    paired = indexed.select(
        "step",
        "id",
        remaining.alias("size"),
        F.when(~is_gap, F.lag("id").over(depth_window)).alias("home"),
    )
    return summarize(
        paired, ["step", "id"], size=F.sum("size"), sequence_id=F.max("home")
    )
