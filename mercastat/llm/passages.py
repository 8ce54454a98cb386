"""Utilities for grouping identical text windows and removing them from their documents.

A window starts at every word or byte, so there are far too many to shuffle individually. Instead, each window gets an
*anchor*: its shorter substring with the smallest hash (a minimizer; Roberts et al. 2004). Identical windows have the
same anchor, and adjacent windows usually share one, so they are shuffled together as a *run*. A run whose anchor occurs
only once contains no duplicate windows. The other runs, the *candidates*, are grouped by anchor and compared exactly.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mercastat.llm.arrays import (
    expand_ranges,
    find_run_starts,
    rolling_hash,
    rolling_minimum,
    iter_text_chunks,
    rebatch_by_group,
)
from mercastat.llm.documents import KEY, null_to_empty
from mercastat.operators.frames import summarize
from mercastat.operators.joins import look_up
from mercastat.session import materialize_as_table

RUN_COLUMNS = [*KEY, "start", "windows", "anchor"]
RUN_SCHEMA = "id long, text_hash long, start int, windows int, anchor long"

_REMOVAL_SCHEMA = "n_units long, n_removed long, removed_spans array<struct<start: long, stop: long>>, kept binary"
_WINDOWS_PER_BLOCK = 1 << 16
_EXCERPTS_PER_BATCH = 512
_ROWS_PER_BATCH = 10_000
_LOW_BITS_MASK = np.uint64((1 << 32) - 1)


@dataclass(frozen=True)
class Windowing:
    """Configuration for sliding windows of ``size`` units, such as words or bytes.

    ``split`` tokenizes text into units, ``join`` concatenates units with ``separator`` between them, and ``encode``
    maps each unit to an integer for hashing.
    """

    size: int
    split: Callable[[bytes], Sequence]
    join: Callable[[Sequence], bytes]
    separator: bytes
    encode: Callable[[Sequence], np.ndarray]

    @property
    def anchor_size(self) -> int:
        """The anchor length in units. Shorter anchors would give longer runs but more false positives."""
        return max(1, self.size // 3)


@dataclass(frozen=True)
class Excerpts:
    """The distinct run texts for a batch of anchors, each with the location of its first occurrence in the corpus."""

    batch: pa.RecordBatch

    @property
    def texts(self) -> list[bytes]:
        """The text of each excerpt."""
        return self.batch["excerpt"].to_pylist()

    def per_window(self, column: str) -> np.ndarray:
        """Repeat each excerpt's ``column`` value once per window."""
        return np.repeat(
            self.batch[column].to_numpy(zero_copy_only=False),
            self.batch["windows"].to_numpy(),
        )

    def positions(self) -> np.ndarray:
        """Return a corpus-order sort key for each window. The low 32 bits hold its start offset in the document."""
        _, doc_indices = np.unique(
            np.column_stack([self.batch[name] for name in KEY]),
            axis=0,
            return_inverse=True,
        )
        return expand_ranges(
            (doc_indices << 32) + self.batch["start"].to_numpy(),
            self.batch["windows"].to_numpy(),
        )

    def window_strings(self, units: np.ndarray, size: int) -> np.ndarray:
        """Return each window as a fixed-width byte string, given the concatenated units of all excerpts."""
        n_windows = self.batch["windows"].to_numpy()
        lengths = n_windows + size - 1
        windows = sliding_window_view(units, size)[
            expand_ranges(np.cumsum(lengths) - lengths, n_windows)
        ]
        return windows.view(f"S{size * units.itemsize}").ravel()


def build_anchored_runs(docs: DataFrame, windowing: Windowing) -> DataFrame:
    """Group the windows of keyed documents into runs of consecutive windows that share an anchor.

    ``echo`` marks a run whose anchor appeared earlier in the same chunk, and ``echoed`` marks that first occurrence.
    Both are known candidates, so ``echo`` runs can skip the global check for repeated anchors, even for hot keys.
    """

    def find_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch[rows] for batch in batches for rows in iter_text_chunks(batch["text"])
        ):
            units = [
                windowing.encode(windowing.split(text))
                for text in chunk["text"].to_pylist()
            ]
            if blocks := list(_iter_run_blocks(units, windowing)):
                rows, starts, n_windows, anchors = map(np.concatenate, zip(*blocks))
                _, first_indices, counts = np.unique(
                    anchors, return_index=True, return_counts=True
                )
                occurrences = np.zeros(len(anchors), np.int64)
                occurrences[first_indices] = counts
                columns = [
                    *chunk.select(KEY).take(rows).columns,
                    starts,
                    n_windows,
                    anchors,
                    occurrences == 0,
                    occurrences > 1,
                ]
                yield pa.record_batch(columns, [*RUN_COLUMNS, "echo", "echoed"])

    return docs.select(*KEY, _text_as_binary()).mapInArrow(
        find_runs, f"{RUN_SCHEMA}, echo boolean, echoed boolean"
    )


def _iter_run_blocks(
    units: list[np.ndarray], windowing: Windowing
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the text index, start offset, window count and anchor of each run, one block at a time."""
    size = windowing.size
    values = np.concatenate(units)
    doc_offsets = np.cumsum([0, *map(len, units)])
    boundaries = np.concatenate([doc_offsets, doc_offsets - size + 1])
    for block_start in range(0, len(values) - size + 1, _WINDOWS_PER_BLOCK):
        hashes = rolling_hash(
            values[block_start : block_start + _WINDOWS_PER_BLOCK + size - 1],
            windowing.anchor_size,
        )
        indexed_hashes = hashes & ~_LOW_BITS_MASK | np.arange(
            len(hashes), dtype=np.uint64
        )
        minimizers = rolling_minimum(indexed_hashes, size - windowing.anchor_size + 1)
        block_boundaries = boundaries[
            (boundaries > block_start) & (boundaries < block_start + len(minimizers))
        ]
        run_starts = np.sort(
            np.concatenate(
                [find_run_starts(minimizers), block_boundaries - block_start]
            )
        )
        n_windows = np.diff(run_starts, append=len(minimizers))
        rows = np.searchsorted(doc_offsets, block_start + run_starts, "right") - 1
        is_valid = (n_windows > 0) & (
            block_start + run_starts + size <= doc_offsets[rows + 1]
        )
        run_starts = run_starts[is_valid]
        rows = rows[is_valid]
        anchors = hashes[minimizers[run_starts] & _LOW_BITS_MASK].view(np.int64)
        yield rows, (block_start + run_starts - doc_offsets[rows]).astype(
            np.int32
        ), n_windows[is_valid].astype(np.int32), anchors


def remove_windows(
    docs: DataFrame,
    candidates: DataFrame,
    windowing: Windowing,
    spare: Callable[[Excerpts], np.ndarray],
    skew_threshold: int,
) -> DataFrame:
    """Remove the text covered by candidate windows from keyed documents, skipping the windows that ``spare`` selects.

    ``spare`` receives all identical windows in the same batch. An excerpt with multiple occurrences is passed once,
    flagged ``recurs``, and only its first occurrence can be retained. If an anchor has more than ``skew_threshold``
    runs, their windows are partitioned individually, which bounds the data sent to a single task.

    Adds a ``cut`` struct with ``n_units``, ``n_removed``, ``removed_spans`` and the ``kept`` bytes.
    """
    runs = materialize_as_table(
        _group_runs_by_document(materialize_as_table(candidates), skew_threshold)
    )
    excerpts = (
        docs.select(*KEY, _text_as_binary())
        .join(runs, KEY)
        .mapInArrow(
            partial(_extract_excerpts, windowing=windowing),
            f"{RUN_SCHEMA}, excerpt binary",
        )
    )
    location = F.struct(*KEY, "start")
    # Overlapping excerpts compress well in a table, and materializing them avoids holding two shuffles at once.
    distinct = summarize(
        materialize_as_table(excerpts),
        ["anchor", "windows", "excerpt"],
        first=F.min(location),
        last=F.max(location),
    )
    retained = (
        materialize_as_table(
            distinct.selectExpr(
                "first.*", "windows", "anchor", "excerpt", "first != last AS recurs"
            )
        )
        .repartition("anchor")
        .sortWithinPartitions("anchor")
        .mapInArrow(
            partial(_select_retained_runs, spare=spare),
            "id long, text_hash long, start long, windows long",
        )
    )
    retained = materialize_as_table(
        summarize(retained, KEY, spared=F.collect_list(F.struct("start", "windows")))
    )
    remove_spans = F.arrow_udf(
        lambda *columns: _remove_spans_from_texts(*columns, windowing), _REMOVAL_SCHEMA
    )
    return (
        docs.join(runs, KEY, "left")
        .join(retained, KEY, "left")
        .withColumn("cut", remove_spans(_text_as_binary(), "runs", "spared"))
    )


def _text_as_binary() -> Column:
    return null_to_empty("row.text").cast("binary").alias("text")


def _group_runs_by_document(candidates: DataFrame, skew_threshold: int) -> DataFrame:
    hot_anchors = materialize_as_table(
        summarize(candidates, ["anchor"], crowded=F.count("*") > skew_threshold).filter(
            "crowded"
        )
    )
    flagged = look_up(candidates, hot_anchors, ["anchor"], [*KEY, "start"], "left")
    return summarize(
        flagged,
        KEY,
        runs=F.collect_set(F.struct("start", "windows", "anchor", "crowded")),
    )


def _extract_excerpts(
    batches: Iterator[pa.RecordBatch], windowing: Windowing
) -> Iterator[pa.RecordBatch]:
    types = [pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int64(), pa.binary()]

    def to_record_batch(rows: list[tuple]) -> pa.RecordBatch:
        return pa.record_batch(
            list(map(pa.array, zip(*rows), types)), [*RUN_COLUMNS, "excerpt"]
        )

    rows = []
    for batch in batches:
        for *key, text, runs in zip(
            *(batch[name].to_pylist() for name in KEY), batch["text"], batch["runs"]
        ):
            units = windowing.split(text.as_py())
            for start, n_windows, anchor, is_hot in zip(
                *(field.to_pylist() for field in runs.values.flatten())
            ):
                step = 1 if is_hot else n_windows
                for offset in range(start, start + n_windows, step):
                    excerpt = windowing.join(
                        units[offset : offset + step + windowing.size - 1]
                    )
                    partition_key = (
                        xxhash.xxh3_64_intdigest(excerpt) >> 1 if is_hot else anchor
                    )
                    rows.append((*key, offset, step, partition_key, excerpt))
                if len(rows) >= _ROWS_PER_BATCH:
                    yield to_record_batch(rows)
                    rows = []
    if rows:
        yield to_record_batch(rows)


def _select_retained_runs(
    batches: Iterator[pa.RecordBatch], spare: Callable[[Excerpts], np.ndarray]
) -> Iterator[pa.RecordBatch]:
    for excerpts in map(
        Excerpts, rebatch_by_group(batches, "anchor", _EXCERPTS_PER_BATCH)
    ):
        retained_indices = np.flatnonzero(spare(excerpts))
        positions = excerpts.positions()[retained_indices]
        run_starts = find_run_starts(positions - np.arange(len(positions)))
        key_columns = [
            excerpts.per_window(name)[retained_indices[run_starts]] for name in KEY
        ]
        span_columns = [
            positions[run_starts] % (1 << 32),
            np.diff(run_starts, append=len(positions)),
        ]
        yield pa.record_batch([*key_columns, *span_columns], [*KEY, "start", "windows"])


def _remove_spans_from_texts(
    texts: pa.Array, suspect: pa.Array, spared: pa.Array, windowing: Windowing
) -> pa.Array:
    spans_type = pa.list_(pa.struct({"start": pa.int64(), "stop": pa.int64()}))
    result_type = pa.struct(
        {
            "n_units": pa.int64(),
            "n_removed": pa.int64(),
            "removed_spans": spans_type,
            "kept": pa.binary(),
        }
    )
    remove_spans = partial(_remove_spans_from_text, windowing=windowing)
    chunks = [
        pa.array(
            map(remove_spans, texts[rows], suspect[rows], spared[rows]), result_type
        )
        for rows in iter_text_chunks(texts)
    ]
    return pa.chunked_array(chunks, result_type).combine_chunks()


def _remove_spans_from_text(
    text: pa.Scalar, suspect: pa.ListScalar, spared: pa.ListScalar, windowing: Windowing
) -> tuple:
    units = windowing.split(text.as_py())
    if not suspect.is_valid:
        return len(units), 0, [], windowing.join(units)
    removal_mask = np.zeros(len(units), bool)
    for runs, should_remove in ((suspect, True), (spared, False)):
        if runs.is_valid:
            removal_mask[
                expand_ranges(
                    *(
                        runs.values.field(name).to_numpy()
                        for name in ("start", "windows")
                    )
                )
            ] = should_remove
    window_starts = np.flatnonzero(removal_mask)
    breaks = np.flatnonzero(np.diff(window_starts) > windowing.size)
    starts = np.concatenate([window_starts[:1], window_starts[breaks + 1]]).tolist()
    stops = (
        np.concatenate([window_starts[breaks], window_starts[-1:]]) + windowing.size
    ).tolist()
    segments = [
        windowing.join(units[low:high])
        for low, high in zip([0, *stops], [*starts, len(units)])
        if low < high
    ]
    return (
        len(units),
        sum(stops) - sum(starts),
        list(zip(starts, stops)),
        windowing.separator.join(segments),
    )
