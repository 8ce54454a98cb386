"""Near-duplicate vector detection using Euclidean p-stable LSH (Datar et al. 2004) and exact cosine verification.

Unit vectors are projected onto random Gaussian directions, and the projections are quantized into bins. Each hash
table combines several bins into a bucket key. Vectors in the same bucket are compared, and each pair is counted only
in the first table where it collides. Pairs are never shuffled: each task emits a link count per vector and a star
graph per connected component.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercastat.functions.arithmetic import explode_range
from mercastat.functions.randomness import random_index
from mercastat.llm.arrays import rebatch_by_group
from mercastat.llm.components import connected_components, find_component_roots
from mercastat.llm.documents import unwrap_columns, wrap_columns
from mercastat.operators.frames import as_matrix, summarize
from mercastat.operators.joins import find_hot_keys, salted_join
from mercastat.session import shuffle_partitions, materialize_as_table

_VALID_VECTOR_FILTER = "forall(vector, x -> coalesce(abs(x) < double('inf'), false)) AND exists(vector, x -> x != 0)"

# Target for the expected number of unrelated vectors in a vector's bucket, regardless of dataset size.
_RANDOM_COLLISIONS_PER_BUCKET = 0.25
_VECTORS_PER_STEP = 128
_VECTORS_PER_BATCH = 2048


def find_near_duplicate_vectors(
    df: DataFrame,
    threshold: float = 0.9,
    recall: float = 0.99,
    seed: int = 0,
    block_size: int = 512,
) -> DataFrame:
    """Link rows whose ``embedding`` vectors have a double-precision cosine similarity of at least ``threshold``.

    There are no false positives. Pairs exactly at the threshold are found with probability ``recall``, more similar
    pairs with higher probability, and identical vectors always. A row is never linked if its ``vec_id`` is null or its
    vector is null, all zeros, or contains a null or non-finite value. Vectors of different dimensions are not compared.
    Duplicate rows count as separate copies. Buckets larger than ``block_size`` are split into blocks and compared
    exhaustively.

    Adds ``n_links``, the number of other rows directly linked to the row; ``component_id``, the smallest ``vec_id`` in
    its connected component; and ``kept``, which is true when that is the row's own ``vec_id``.
    """
    rows = wrap_columns(
        df, node=F.col("vec_id").cast("long"), vector=F.col("embedding")
    )
    rows = rows.withColumn(
        "vector",
        F.expr(f"if(node IS NOT NULL AND {_VALID_VECTOR_FILTER}, vector, NULL)"),
    )
    points = summarize(
        rows.filter("vector IS NOT NULL"),
        ["vector"],
        node=F.min("node"),
        copies=F.count("*"),
    )
    points = materialize_as_table(
        points.withColumn("point", F.monotonically_increasing_id())
    )
    family = HashFamily.tuned(points.count(), threshold, recall, seed)
    compare_partition = partial(_compare_candidates, family=family, threshold=threshold)
    matches = materialize_as_table(
        _assign_tiles(points, family, block_size)
        .join(points, "point")
        .repartition(shuffle_partitions(df.sparkSession), "tile")
        .sortWithinPartitions("tile", "block")
        .mapInArrow(compare_partition, "point long, links long, node long, root long")
    )
    labeled_vectors = (
        points.join(
            summarize(matches, ["point"], links=F.sum("links")), "point", "left"
        )
        .join(connected_components(matches.select("node", "root")), "node", "left")
        .selectExpr(
            "vector",
            "copies - 1 + coalesce(links, 0) AS links",
            "coalesce(component, node) AS component",
        )
    )
    joined = salted_join(rows, labeled_vectors, ["vector"], ["node"], "left")
    component = F.coalesce("component", "node")
    is_canonical = component.eqNullSafe(F.col("node"))
    return unwrap_columns(
        joined,
        n_links=F.coalesce("links", F.lit(0)),
        component_id=component,
        kept=is_canonical,
    )


def collision_probability(distance: float, width: float) -> float:
    """Return the probability that two points ``distance`` apart fall into the same bin of one random projection."""
    ratio = width / distance
    return math.erf(ratio / math.sqrt(2)) + math.sqrt(2 / math.pi) / ratio * math.expm1(
        -ratio * ratio / 2
    )


@dataclass(frozen=True)
class HashFamily:
    """An LSH family of ``tables`` hash functions, each using ``projections`` projections with bins of ``width``."""

    tables: int
    projections: int
    width: float
    seed: int
    _drawn: dict = field(default_factory=dict, compare=False, repr=False)

    @classmethod
    def tuned(
        cls, num_points: int, threshold: float, recall: float, seed: int
    ) -> "HashFamily":
        """Choose enough projections to separate ``num_points`` unrelated points, then enough tables for ``recall``."""
        if not (0 < threshold < 1 and 0 < recall < 1):
            raise ValueError(
                "the threshold and the recall must lie strictly between 0 and 1"
            )
        radius = math.sqrt(2 - 2 * threshold)
        width = 4 * radius
        p_unrelated = collision_probability(math.sqrt(2), width)
        projections = math.ceil(
            math.log(_RANDOM_COLLISIONS_PER_BUCKET / max(num_points, 1), p_unrelated)
        )
        p_same_bucket = collision_probability(radius, width) ** projections
        return cls(
            math.ceil(math.log1p(-recall) / math.log1p(-p_same_bucket)),
            projections,
            width,
            seed,
        )

    def buckets(self, unit_vectors: np.ndarray, table: int) -> np.ndarray:
        """Return each vector's bucket in the given hash table. Vectors must come from :func:`_normalize_rows`."""
        if (cache_key := (table, unit_vectors.shape[1])) not in self._drawn:
            rng = np.random.default_rng([self.seed, *cache_key])
            directions = _quantize(
                rng.standard_normal((unit_vectors.shape[1], self.projections))
            )
            coeffs = rng.integers(1 << 63, size=self.projections + 1)
            self._drawn[cache_key] = directions, rng.random(self.projections), coeffs
        directions, offsets, coeffs = self._drawn[cache_key]
        return (
            np.floor(unit_vectors @ directions / self.width + offsets).astype(np.int64)
            @ coeffs[1:]
            + coeffs[0]
        )


def _quantize(values: np.ndarray) -> np.ndarray:
    """Round so that dot products are exact, making buckets deterministic across machines and summation orders."""
    return np.rint(values * 2.0**20) / 2.0**20


def _scaled(vectors: pa.Array) -> np.ndarray:
    """Convert vectors to float64 and scale each by a power of two so its squared norm cannot overflow or underflow."""
    matrix = as_matrix(vectors).astype(np.float64)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    return _quantize(matrix / np.linalg.norm(matrix, axis=1, keepdims=True))


def _split_by_dimension(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        dims = batch["vector"].value_lengths().to_numpy()
        yield from (batch.filter(dims == dim) for dim in np.unique(dims))


def _assign_tiles(points: DataFrame, family: HashFamily, block_size: int) -> DataFrame:
    """Assign points to comparison tiles, shuffling only their ids.

    A ``tile`` is a whole bucket with multiple points, or a block or pair of blocks from an oversized bucket.
    """

    def hash_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _split_by_dimension(batches):
            unit_vectors = _normalize_rows(_scaled(batch["vector"]))
            for table in range(family.tables):
                columns = [
                    batch["point"],
                    np.full(len(batch), table),
                    family.buckets(unit_vectors, table),
                ]
                yield pa.record_batch(columns, ["point", "table", "bucket"])

    entries = points.select("point", "vector").mapInArrow(
        hash_partition, "point long, table long, bucket long"
    )
    shared_buckets = materialize_as_table(
        summarize(entries, ["bucket"], n=F.count("*")).filter("n > 1")
    )
    num_blocks = F.ceil(F.col("n") / block_size)
    return (
        salted_join(
            entries,
            shared_buckets,
            ["bucket"],
            ["point"],
            hot=find_hot_keys(shared_buckets, ["bucket"], "n"),
        )
        .withColumn("block", random_index(num_blocks, "block", "point"))
        .withColumn("partner", explode_range(0, num_blocks - 1))
        .withColumn(
            "tile",
            F.xxhash64(
                "bucket", F.least("block", "partner"), F.greatest("block", "partner")
            ),
        )
        .drop("bucket", "n")
    )


def _compare_candidates(
    batches: Iterator[pa.RecordBatch], family: HashFamily, threshold: float
) -> Iterator[pa.RecordBatch]:
    for batch in _split_by_dimension(
        rebatch_by_group(batches, "tile", _VECTORS_PER_BATCH)
    ):
        matrix = _scaled(batch["vector"])
        pairs = _find_similar_pairs(
            matrix,
            *(batch[name].to_numpy() for name in ("tile", "block", "partner")),
            threshold,
        )
        pairs = _filter_first_collisions(
            pairs, _normalize_rows(matrix), batch["table"].to_numpy(), family
        )
        link_counts = np.bincount(
            pairs.ravel(), batch["copies"].to_numpy()[pairs[::-1]].ravel(), len(batch)
        ).astype(np.int64)
        roots = batch["node"].take(find_component_roots(len(batch), *pairs))
        columns = {
            "point": batch["point"],
            "links": link_counts,
            "node": batch["node"],
            "root": roots,
        }
        yield pa.record_batch(columns).filter(link_counts > 0)


def _find_similar_pairs(
    matrix: np.ndarray,
    tile: np.ndarray,
    block: np.ndarray,
    partner: np.ndarray,
    threshold: float,
) -> np.ndarray:
    """Return a (2, n) array of row indices for the pairs in each tile that meet the cosine similarity threshold.

    Rows must be sorted by tile.
    """
    norms = np.linalg.norm(matrix, axis=1)
    pairs = []
    for start in range(0, len(matrix), _VECTORS_PER_STEP):
        queries = slice(start, start + _VECTORS_PER_STEP)
        candidates = slice(start, tile.searchsorted(tile[queries][-1], "right"))
        cosines = (
            matrix[queries]
            @ matrix[candidates].T
            / np.outer(norms[queries], norms[candidates])
        )
        is_eligible = (tile[queries, None] == tile[candidates]) & (
            partner[queries, None] == block[candidates]
        )
        pairs.append(
            start
            + np.array(np.nonzero(np.triu(is_eligible & (cosines >= threshold), 1)))
        )
    return np.concatenate(pairs, axis=1)


def _filter_first_collisions(
    pairs: np.ndarray, unit_vectors: np.ndarray, tables: np.ndarray, family: HashFamily
) -> np.ndarray:
    """Deduplicate pairs across hash tables by dropping those that already collided in an earlier table."""
    unique_pairs = [pairs[:, :0]]
    buckets = np.zeros(len(unit_vectors), np.int64)
    for table in range(family.tables):
        if not pairs.size:
            break
        active_rows = np.flatnonzero(np.bincount(pairs.ravel()))
        buckets[active_rows] = family.buckets(unit_vectors[active_rows], table)
        in_current_table = tables[pairs[0]] == table
        unique_pairs.append(pairs[:, in_current_table])
        pairs = pairs[:, ~in_current_table & (buckets[pairs[0]] != buckets[pairs[1]])]
    return np.concatenate(unique_pairs, axis=1)
