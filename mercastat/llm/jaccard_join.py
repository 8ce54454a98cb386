"""Near-duplicate text clustering using an exact Jaccard similarity join on word shingles, backed by prefix trees.

1. Deduplicate identical texts, and prune shingle sets with too many unshared shingles to match any other set.
2. Order the remaining shingles globally by document frequency. Merge shingles that occur in exactly the same sets
   into one weighted token.
3. Apply prefix filtering: similar sets must share one of their rarest tokens (Chaudhuri et al. 2006). For each such
   token, one set that contains it is chosen as the *pivot*, so a set is shuffled once per pivot, not once per token.
4. Join each pivot's sets using a :class:`~mercastat.llm.prefix_tree.PrefixTree`, in tiles of bounded size.

No step introduces false negatives. Shingles and texts are identified by hashes of at least 64 bits.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mercastat.functions.arithmetic import explode_range
from mercastat.functions.randomness import random_index
from mercastat.llm.arrays import (
    hash_words,
    find_run_starts,
    rolling_hash,
    iter_text_chunks,
)
from mercastat.llm.components import connected_components
from mercastat.llm.documents import (
    KEY,
    with_document_key,
    null_to_empty,
    unwrap_columns,
)
from mercastat.llm.prefix_tree import PrefixTree
from mercastat.operators.frames import to_list_array, summarize
from mercastat.operators.joins import find_hot_keys, salted_join
from mercastat.session import materialize, shuffle_partitions, materialize_as_table

# Deduplication key for identical texts.
_TEXT_KEY = ["text_hash", "checksum", "size"]

# A token packs its log-scaled document frequency above this many hash bits of the sets that contain it.
_DOC_FREQUENCY_BITS = 52
_LEVELS_PER_DOUBLING = 32

# Fixed cost per set, in tokens, added to its token count when sizing tiles.
_SET_OVERHEAD = 256


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.75,
    tile_tokens: int = 1 << 17,
    mark_kept: bool = False,
) -> DataFrame:
    """Link texts whose sets of ``shingle_words``-word shingles have a Jaccard similarity of at least ``threshold``.

    Matching is ASCII case-insensitive. A text with fewer than ``shingle_words`` words forms a single shingle, and a
    text with no words is never linked. Rows with the same id form one graph node. Rows with a null id cannot be
    referenced, so they are never linked and get a null component. ``tile_tokens`` limits task memory and does not
    affect the result.

    Adds ``n_shingles`` and ``component_id``, the smallest ``doc_id`` in the row's connected component. With
    ``mark_kept``, also adds ``kept``, which is true when that is the row's own id, for at most one copy of a
    duplicated row.
    """
    if not 0 < threshold <= 1:
        raise ValueError(
            f"the threshold must lie above 0 and at most at 1, not at {threshold}"
        )
    similarity = Fraction(threshold).limit_denominator(10_000)
    docs = with_document_key(docs)
    texts = docs.select(
        *KEY, "row.doc_id", null_to_empty("row.text").cast("binary").alias("text")
    )
    sketches = materialize_as_table(
        _shingle_texts(texts, shingle_words, share=min(1.0, 1.5 * (1 - threshold)))
    )
    unique_texts = materialize_as_table(_deduplicate_texts(sketches, similarity))

    candidates = unique_texts.filter("may_link").select(
        F.col("node").alias("id"), "text_hash"
    )
    sets = _shingle_texts(
        texts.join(candidates, KEY).dropDuplicates(KEY), shingle_words, share=1.0
    )
    sets = materialize_as_table(
        sets.selectExpr(
            "monotonically_increasing_id() AS set_id", "id AS node", "size", "shingles"
        )
    )
    components = _cluster_similar_sets(
        materialize_as_table(_tokenize_sets(sets, similarity)), similarity, tile_tokens
    )

    labels = unique_texts.join(components, "node", "left").select(
        *_TEXT_KEY, F.coalesce("component", "node").alias("label")
    )
    doc_keys = sketches.select("id", *_TEXT_KEY).distinct()
    doc_labels = salted_join(
        doc_keys,
        labels,
        _TEXT_KEY,
        ["id"],
        "left",
        find_hot_keys(unique_texts, _TEXT_KEY, "n"),
    )
    component = F.when(F.col("row.doc_id").isNotNull(), F.coalesce("label", "id"))
    is_first = (
        F.row_number().over(
            Window.partitionBy(*KEY).orderBy(F.col("row").cast("string"))
        )
        == 1
    )
    is_canonical = is_first & component.eqNullSafe(F.col("row.doc_id"))
    flag_cols = {"kept": is_canonical} if mark_kept else {}
    return unwrap_columns(
        docs.join(doc_labels, KEY),
        n_shingles=F.col("size"),
        component_id=component,
        **flag_cols,
    )


def _shingle_texts(texts: DataFrame, shingle_words: int, share: float) -> DataFrame:
    """Replace ``text`` with its shingle set's ``size``, ``checksum`` and sampled ``shingles``.

    The sample contains the shingles in the lowest ``share`` of the hash range.
    """
    passthrough_schema = texts.drop("text").schema
    max_hash = np.uint64(min(int(share * 2**64), 2**64 - 1))

    def shingle_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch[rows] for batch in batches for rows in iter_text_chunks(batch["text"])
        ):
            sets = [
                shingle_hashes(text, shingle_words)
                for text in chunk["text"].to_pylist()
            ]
            samples = [
                hashes[: hashes.searchsorted(max_hash, "right")] for hashes in sets
            ]
            shingle_cols = {
                "size": pa.array(map(len, sets), pa.int64()),
                "checksum": np.array([hashes.sum() for hashes in sets]).view(np.int64),
                "shingles": to_list_array(
                    np.concatenate(samples).view(np.int64), list(map(len, samples))
                ),
            }
            yield pa.record_batch(
                {
                    **{name: chunk[name] for name in passthrough_schema.names},
                    **shingle_cols,
                }
            )

    return texts.mapInArrow(
        shingle_partition,
        f"{passthrough_schema.toDDL()}, size long, checksum long, shingles array<long>",
    )


def shingle_hashes(text: bytes, shingle_words: int) -> np.ndarray:
    """Return the distinct shingles of a text as sorted 64-bit hashes."""
    hashes = hash_words(text.lower().split())
    shingles = np.sort(rolling_hash(hashes, min(shingle_words, len(hashes))))
    return shingles[find_run_starts(shingles)]


def _meets_min_overlap(overlap: Column, similarity: Fraction) -> Column:
    """Check whether ``overlap`` reaches the minimum that a set of this ``size`` must share with any similar set."""
    return overlap * similarity.denominator >= F.col("size") * similarity.numerator


def _deduplicate_texts(sketches: DataFrame, similarity: Fraction) -> DataFrame:
    """Return each distinct non-empty text with its row count ``n``, smallest id ``node`` and ``may_link`` flag.

    Shingles unique to one text cannot contribute to any overlap. For most texts, a fraction of the hash range contains
    enough of them to rule out a match with certainty, so their remaining shingles are never shuffled.
    """
    shingles = sketches.select("text_hash", F.explode("shingles").alias("shingle"))
    shingle_stats = summarize(
        shingles, ["shingle"], text_hash=F.min("text_hash"), last=F.max("text_hash")
    )
    unshared_counts = summarize(
        shingle_stats.filter("text_hash = last"), ["text_hash"], private=F.count("*")
    )
    unique_texts = summarize(
        sketches.filter("size > 0 AND doc_id IS NOT NULL"),
        _TEXT_KEY,
        node=F.min("id"),
        n=F.count("*"),
    )
    is_candidate = _meets_min_overlap(
        F.col("size") - F.coalesce("private", F.lit(0)), similarity
    )
    return unique_texts.join(unshared_counts, "text_hash", "left").select(
        *_TEXT_KEY, "node", "n", is_candidate.alias("may_link")
    )


def _tokenize_sets(sets: DataFrame, similarity: Fraction) -> DataFrame:
    """Encode each set as its shared ``tokens``, most frequent first, with their ``weights``.

    ``rarest`` holds the tokens used for prefix filtering. ``centrality`` is high when a set's shingles occur in many
    other sets, as with an original document that has many edited copies.
    """
    shingles = sets.select(
        "set_id", "node", "size", F.explode("shingles").alias("shingle")
    )
    shingle_stats = summarize(
        shingles, ["shingle"], n=F.count("*"), holders=F.bit_xor(F.xxhash64("set_id"))
    )
    log_freq = F.floor(F.log2("n") * _LEVELS_PER_DOUBLING)
    token = -F.shiftleft(log_freq, _DOC_FREQUENCY_BITS) - F.shiftrightunsigned(
        "holders", 64 - _DOC_FREQUENCY_BITS
    )
    vocab = materialize_as_table(
        shingle_stats.filter("n > 1").select("shingle", "n", token.alias("token"))
    )
    postings = salted_join(
        shingles,
        vocab.drop("n"),
        ["shingle"],
        ["set_id"],
        hot=find_hot_keys(vocab, ["shingle"], "n"),
    )

    token_weights = summarize(
        postings, ["set_id", "node", "size", "token"], weight=F.count("*")
    )
    # The more frequent tokens alone cannot reach the minimum overlap, so any match must share a rare token.
    is_rare = _meets_min_overlap(
        F.sum("weight").over(Window.partitionBy("set_id").orderBy("token")), similarity
    )
    token_sets = summarize(
        token_weights.withColumn("is_rare", is_rare),
        ["set_id", "node", "size"],
        ordered=F.sort_array(F.collect_list(F.struct("token", "weight"))),
        rarest=F.collect_list(F.when(F.col("is_rare"), F.col("token"))),
        centrality=F.sum(
            F.col("weight") * F.shiftright(-F.col("token"), _DOC_FREQUENCY_BITS)
        )
        / F.col("size"),
    )
    array_cols = {"tokens": F.col("ordered.token"), "weights": F.col("ordered.weight")}
    return token_sets.filter("size(rarest) > 0").withColumns(array_cols).drop("ordered")


def _assign_pivots(sets: DataFrame) -> DataFrame:
    """Assign each set, with its ``cost``, to pivots so that any two similar sets share a ``pivot``."""
    cost = (F.size("tokens") + _SET_OVERHEAD).alias("cost")
    rare_tokens = sets.select(
        "set_id", "node", "centrality", cost, F.explode("rarest").alias("token")
    )
    pivots = summarize(
        rare_tokens,
        ["token"],
        n=F.count("*"),
        pivot=F.max(F.struct("centrality", "set_id", "node")),
    )
    pivots = materialize(pivots.filter("n > 1"))
    joined = salted_join(
        rare_tokens,
        pivots,
        ["token"],
        ["set_id"],
        hot=find_hot_keys(pivots, ["token"], "n"),
    )
    return joined.selectExpr(
        "pivot.set_id AS pivot", "pivot.node AS pivot_node", "set_id", "node", "cost"
    ).distinct()


def _cluster_similar_sets(
    sets: DataFrame, similarity: Fraction, tile_tokens: int
) -> DataFrame:
    """Return the connected components of the similarity graph.

    Oversized pivot groups are first joined block by block, with the pivot replicated to every block.
    """
    members = materialize(_assign_pivots(sets))
    pivot_groups = materialize(
        summarize(
            members,
            ["pivot"],
            n=F.count("*"),
            blocks=F.ceil(F.sum("cost") / tile_tokens),
        )
    )
    hot_keys = find_hot_keys(pivot_groups, ["pivot"], "n")
    members = salted_join(members, pivot_groups, ["pivot"], ["set_id"], hot=hot_keys)
    block = random_index(F.col("blocks"), "block", "set_id")
    blocks = F.when(
        F.expr("set_id = pivot"), F.expr("sequence(0, blocks - 1)")
    ).otherwise(F.array(block))
    tiles = members.withColumn("block", F.explode(blocks)).withColumn(
        "tile", F.xxhash64("pivot", "block")
    )
    components = connected_components(_join_tiles(tiles, sets, similarity))
    if pivot_groups.filter("blocks > 1").count() == 0:
        return components

    large_groups = members.filter("blocks > 1")
    for node_col in ("node", "pivot_node"):
        large_groups = salted_join(
            large_groups,
            components.toDF(node_col, "component"),
            [node_col],
            ["set_id", "pivot"],
            "left",
        )
        large_groups = materialize(
            large_groups.withColumn(node_col, F.coalesce("component", node_col)).drop(
                "component"
            )
        )
    return connected_components(
        components.union(
            _join_tiles(
                _build_unmatched_tiles(large_groups, hot_keys, tile_tokens),
                sets,
                similarity,
            )
        )
    )


def _build_unmatched_tiles(
    large_groups: DataFrame, hot_keys: DataFrame, tile_tokens: int
) -> DataFrame:
    """Build tiles that pair each set not yet connected to its pivot with every other set in the pivot group."""
    is_unmatched = F.col("node") != F.col("pivot_node")
    block_counts = summarize(
        large_groups,
        ["pivot"],
        stray_blocks=F.ceil(
            F.sum(is_unmatched.cast("int") * F.col("cost")) / tile_tokens
        ),
        settled_blocks=F.ceil(
            F.sum((~is_unmatched).cast("int") * F.col("cost")) / tile_tokens
        ),
    )
    unmatched_blocks = F.col("stray_blocks")
    matched_blocks = F.col("settled_blocks")
    block = F.when(is_unmatched, random_index(unmatched_blocks, "stray", "set_id"))
    block = block.otherwise(
        unmatched_blocks + random_index(matched_blocks, "settled", "set_id")
    )
    return (
        salted_join(large_groups, block_counts, ["pivot"], ["set_id"], hot=hot_keys)
        .withColumn("block", block)
        .withColumn(
            "partner",
            explode_range(
                0,
                F.when(is_unmatched, unmatched_blocks + matched_blocks).otherwise(
                    unmatched_blocks
                )
                - 1,
            ),
        )
        .withColumn(
            "tile",
            F.xxhash64(
                "pivot", F.least("block", "partner"), F.greatest("block", "partner")
            ),
        )
    )


def _join_tiles(tiles: DataFrame, sets: DataFrame, similarity: Fraction) -> DataFrame:
    return (
        tiles.select("tile", "set_id", "node")
        .join(sets.drop("node"), "set_id")
        .repartition(shuffle_partitions(sets.sparkSession), "tile")
        .sortWithinPartitions("tile", F.desc("centrality"))
        .select("tile", "node", "size", "tokens", "weights")
        .mapInArrow(
            partial(_find_similarity_edges, similarity=similarity),
            "node long, component long",
        )
    )


def _find_similarity_edges(
    batches: Iterator[pa.RecordBatch], similarity: Fraction
) -> Iterator[pa.RecordBatch]:
    schema = pa.schema({"node": pa.int64(), "component": pa.int64()})
    rows = (
        [value.as_py() for value in row]
        for batch in batches
        for row in zip(*batch.columns)
    )
    for _, tile_rows in groupby(rows, itemgetter(0)):
        tree = PrefixTree(similarity)
        for row in tile_rows:
            tree.add(*row[1:])
        if edges := tree.links():
            yield pa.record_batch(list(zip(*edges)), schema)
