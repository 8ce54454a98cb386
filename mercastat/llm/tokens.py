"""Tokenization of documents into bounded-length sequences of token ids."""

from collections.abc import Iterator
from itertools import batched, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from mercastat.llm.arrays import iter_text_chunks
from mercastat.llm.documents import null_to_empty

ID_TYPE = np.dtype("<u4")

_CHUNK_BYTES = 1 << 22
_MAX_CACHE_BYTES = 200 << 20
# Memory overhead per cache entry, excluding the word and its token ids.
_CACHE_ENTRY_BYTES = 120
_WORDS_PER_CALL = 512


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_file: str,
    max_length: int,
    eos_id: int,
    by_word: bool = False,
) -> DataFrame:
    """Tokenize each ``text``, append ``eos_id``, and split the result into pieces of at most ``max_length`` tokens.

    ``tokenizer_file`` is a ``tokenizers`` JSON file and only needs to exist on the driver. Set ``by_word`` if the
    tokenizer drops whitespace and never merges across it: each distinct word is then encoded once, which gives the
    same ids at a fraction of the cost.

    Returns one row per piece: ``doc_id``, ``piece``, ``start``, ``length`` and ``ids`` (little-endian 32-bit
    integers). A null or empty text yields only ``eos_id``. Duplicate rows and rows with a null id are encoded too.
    """
    # Workers reuse broadcast values across tasks, so the encoder's word cache is reused as well.
    broadcast_encoder = docs.sparkSession.sparkContext.broadcast(
        _CachingEncoder(Path(tokenizer_file).read_text(encoding="utf-8"))
    )
    eos_bytes = np.array([eos_id], ID_TYPE).tobytes()
    bytes_per_piece = max_length * ID_TYPE.itemsize

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = broadcast_encoder.value
        for chunk in (
            batch[rows]
            for batch in batches
            for rows in iter_text_chunks(batch["text"], _CHUNK_BYTES)
        ):
            encoded = (encoder.by_word if by_word else encoder.whole)(chunk["text"])
            pieces = [
                (row, offset // bytes_per_piece, ids[offset : offset + bytes_per_piece])
                for row, ids in enumerate(
                    token_bytes + eos_bytes for token_bytes in encoded
                )
                for offset in range(0, len(ids), bytes_per_piece)
            ]
            rows, piece_indices, ids = map(list, zip(*pieces))
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"].take(rows),
                    "piece": np.int32(piece_indices),
                    "ids": ids,
                }
            )

    texts = docs.select(
        docs["doc_id"].cast("long"), null_to_empty("text").cast("binary").alias("text")
    )
    return texts.mapInArrow(
        tokenize_partition, "doc_id long, piece int, ids binary"
    ).selectExpr(
        "doc_id",
        "piece",
        f"piece * {max_length}L AS start",
        f"length(ids) DIV {ID_TYPE.itemsize} AS length",
        "ids",
    )


class _CachingEncoder:
    """A tokenizer with truncation and padding disabled and a size-bounded cache of encoded words."""

    def __init__(self, tokenizer_json: str) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._known: dict[bytes, bytes] = {}
        self._known_bytes = 0

    def whole(self, texts: pa.Array) -> list[bytes]:
        decoded = (text.decode(errors="replace") for text in texts.to_pylist())
        encodings = (
            self._tokenizer.encode(text, add_special_tokens=False) for text in decoded
        )
        return [np.array(encoding.ids, ID_TYPE).tobytes() for encoding in encodings]

    def by_word(self, texts: pa.Array) -> list[bytes]:
        """Encode texts word by word, splitting and rejoining in Arrow so that Python handles only distinct words."""
        word_lists = pc.ascii_split_whitespace(
            texts.cast(pa.binary()).view(pa.string())
        )
        words = word_lists.values.view(pa.binary()).dictionary_encode()
        ids = self._word_ids(words.dictionary.to_numpy(zero_copy_only=False).tolist())
        ids_by_text = pa.ListArray.from_arrays(
            word_lists.offsets, pa.array(ids, pa.binary()).take(words.indices)
        )
        return pc.binary_join(ids_by_text, b"").to_pylist()

    def _word_ids(self, words: list[bytes]) -> list[bytes]:
        if self._known_bytes > _MAX_CACHE_BYTES:
            self._known, self._known_bytes = {}, 0
        ids_by_word = list(map(self._known.get, words))
        for miss_indices in batched(
            [i for i, ids in enumerate(ids_by_word) if ids is None], _WORDS_PER_CALL
        ):
            decoded = [words[i].decode(errors="replace") for i in miss_indices]
            encoding = self._tokenizer.encode(
                decoded, is_pretokenized=True, add_special_tokens=False
            )
            ids = np.array(encoding.ids, ID_TYPE).tobytes()
            offsets = (
                np.searchsorted(encoding.word_ids, np.arange(len(miss_indices) + 1))
                * ID_TYPE.itemsize
            )
            for i, (start, stop) in zip(miss_indices, pairwise(offsets.tolist())):
                ids_by_word[i] = self._known[words[i]] = ids[start:stop]
            self._known_bytes += (
                _CACHE_ENTRY_BYTES * len(miss_indices)
                + sum(map(len, decoded))
                + len(ids)
            )
        return ids_by_word
