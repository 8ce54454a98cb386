"""NumPy and Arrow helpers for code that runs on executors."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# 64-bit golden ratio constant: an odd multiplier that mixes low bits into high bits.
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15


def hash_words(words: Sequence[bytes]) -> np.ndarray:
    """Return a 64-bit hash of each word."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def rolling_hash(values: np.ndarray, window_size: int) -> np.ndarray:
    """Return a 64-bit polynomial hash of each sliding window of ``window_size`` values."""
    hashes = (values.astype(np.uint64) + 1) * np.uint64(_HASH_MULTIPLIER)
    return _rolling_reduce(
        hashes,
        window_size,
        lambda left, right, step: left * np.uint64(pow(_HASH_MULTIPLIER, step, 1 << 64))
        + right,
    )


def rolling_minimum(values: np.ndarray, window_size: int) -> np.ndarray:
    """Return the minimum of each sliding window of ``window_size`` values."""
    return _rolling_reduce(
        values, window_size, lambda left, right, _: np.minimum(left, right)
    )


def _rolling_reduce(
    values: np.ndarray,
    window_size: int,
    combine: Callable[[np.ndarray, np.ndarray, int], np.ndarray],
) -> np.ndarray:
    span = 1
    while span < window_size:
        step = min(span, window_size - span)
        values = combine(values[:-step], values[step:], step)
        span += step
    return values


def expand_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges that start at ``starts[i]`` and have length ``counts[i]``."""
    return np.repeat(starts - (np.cumsum(counts) - counts), counts) + np.arange(
        counts.sum()
    )


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    return np.flatnonzero(
        np.concatenate([[True], values[1:] != values[:-1]])[: len(values)]
    )


def iter_text_chunks(texts: pa.Array, size: int = 1 << 21) -> Iterator[slice]:
    """Yield slices that split an array of non-null texts into chunks of about ``size`` bytes."""
    end_offsets = np.cumsum(pc.binary_length(texts).to_numpy())
    for start, stop in pairwise([*find_run_starts(end_offsets // size), len(texts)]):
        yield slice(start, stop)


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], key: str, batch_size: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by ``key`` into batches of about ``batch_size`` rows without splitting a group.

    This lets many small groups be processed in one vectorized pass.
    """
    pending = []
    for batch in batches:
        batch = pa.concat_batches([*pending, batch])
        group_starts = find_run_starts(batch[key].to_numpy())
        batch_starts = group_starts[find_run_starts(group_starts // batch_size)]
        for start, stop in pairwise(batch_starts):
            yield batch[start:stop]
        pending = [batch[start:] for start in batch_starts[-1:]]
    yield from pending
