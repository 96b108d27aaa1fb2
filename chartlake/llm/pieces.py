"""Tokenize documents and split them into pieces that fit in a training sequence."""

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from chartlake.llm.arrays import RaggedArray, lengths_to_offsets, concat_ranges
from chartlake.llm.texts import Words, map_text_batches

ID_BYTES = 4

# Maximum number of words and token ids cached per Python worker (64 MB in total).
REMEMBERED_WORDS = 2**21
REMEMBERED_IDS = 2**23

_WORDS_PER_CALL = 1024


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    max_length: int,
    by_word: bool = False,
) -> DataFrame:
    """Tokenize and split documents into ``doc_id``, ``piece``, ``start``, ``length`` and ``ids``.

    Each document is encoded without special tokens and terminated with ``end_id``. Documents longer
    than ``max_length`` are split into pieces of that length, of which only the last may be shorter.
    ``piece`` is the piece index, and ``ids`` holds little-endian 32-bit integers. The
    ``tokenizers`` file at ``tokenizer_path`` must be readable from every executor.

    Set ``by_word`` only if the tokenizer discards whitespace and never uses context across it. Each
    distinct word is then encoded once, which produces the same ids several times faster.

    A null or empty text yields only ``end_id``. Every row produces its own pieces, even if its id
    is null or duplicated. Other columns are ignored.
    """
    end_bytes = end_id.to_bytes(ID_BYTES, "little")

    def encode(texts: pa.Array) -> list:
        encoder = _get_encoder(tokenizer_path)
        return [encoder.by_word(texts) if by_word else encoder.by_text(texts)]

    ids = F.concat(map_text_batches(encode, "ids binary")["ids"], F.lit(end_bytes))
    piece_bytes = max_length * ID_BYTES
    last_piece = F.expr(f"int((length(ids) - 1) div {piece_bytes})")
    exploded = docs.select("doc_id", ids.alias("ids")).withColumn(
        "piece", F.explode(F.sequence(F.lit(0), last_piece))
    )
    piece = F.substring("ids", F.col("piece") * piece_bytes + 1, F.lit(piece_bytes))
    return exploded.withColumn("ids", piece).select(
        "doc_id",
        "piece",
        (F.col("piece").cast("bigint") * max_length).alias("start"),
        F.expr(f"length(ids) div {ID_BYTES}").alias("length"),
        "ids",
    )


class _Encoder:
    def __init__(self, path: str):
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._memory = _WordCache()

    def by_text(self, texts: pa.Array) -> list[bytes]:
        encode = self._tokenizer.encode
        return [
            _ids_to_bytes(encode(t, add_special_tokens=False).ids)
            for t in texts.to_pylist()
        ]

    def by_word(self, texts: pa.Array) -> list[bytes]:
        words = Words.of(texts)
        slots = words.hashes(0) % REMEMBERED_WORDS
        fingerprints = words.hashes(1)
        is_hit, cached = self._memory.recall(slots, fingerprints)
        new = self._encode(words.vocabulary.filter(~is_hit))
        self._memory.learn(slots[~is_hit], fingerprints[~is_hit], new)

        lengths = np.append(cached.lengths, new.lengths)
        ids = np.append(cached.values, new.values)
        indices = (
            np.where(is_hit, np.cumsum(is_hit), is_hit.sum() + np.cumsum(~is_hit)) - 1
        )
        tokens = RaggedArray(lengths_to_offsets(lengths), ids).take(
            indices[words.codes.values]
        )
        doc_offsets = tokens.offsets[words.codes.offsets[1:-1]]
        return list(map(_ids_to_bytes, np.split(tokens.values, doc_offsets)))

    def _encode(self, words: pa.Array) -> RaggedArray:
        lengths, ids = [], []
        for start in range(0, len(words), _WORDS_PER_CALL):
            batch = words.slice(start, _WORDS_PER_CALL).to_pylist()
            encoding = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            word_ids = np.array(encoding.word_ids, np.int64)
            lengths += np.bincount(word_ids, minlength=len(batch)).tolist()
            ids += encoding.ids
        return RaggedArray(
            lengths_to_offsets(np.array(lengths, np.int64)), np.array(ids, np.uint32)
        )


class _WordCache:
    """Direct-mapped token id cache. One hash selects a word's slot; another is its fingerprint."""

    def __init__(self):
        self._marks = np.zeros(REMEMBERED_WORDS, np.uint64)
        self._starts, self._lengths = np.zeros((2, REMEMBERED_WORDS), np.int32)
        self._ids = np.zeros(REMEMBERED_IDS, np.uint32)
        self._used = 0

    def recall(
        self, slots: np.ndarray, fingerprints: np.ndarray
    ) -> tuple[np.ndarray, RaggedArray]:
        is_hit = self._marks[slots] == fingerprints
        starts = self._starts[slots[is_hit]]
        lengths = self._lengths[slots[is_hit]]
        return is_hit, RaggedArray(
            lengths_to_offsets(lengths), self._ids[concat_ranges(starts, lengths)]
        )

    def learn(
        self, slots: np.ndarray, fingerprints: np.ndarray, ids: RaggedArray
    ) -> None:
        """Insert entries, clearing the cache first if the token id buffer would overflow."""
        if len(ids.values) > len(self._ids):
            return
        if self._used + len(ids.values) > len(self._ids):
            self._marks[:], self._used = 0, 0
        slots, indices = np.unique(slots, return_index=True)
        self._marks[slots], self._lengths[slots] = (
            fingerprints[indices],
            ids.lengths[indices],
        )
        self._starts[slots] = self._used + ids.offsets[indices]
        self._ids[self._used :][: len(ids.values)] = ids.values
        self._used += len(ids.values)


@lru_cache(maxsize=1)
def _get_encoder(path: str) -> _Encoder:
    return _Encoder(path)


def _ids_to_bytes(ids: list[int] | np.ndarray) -> bytes:
    return np.asarray(ids, "<u4").tobytes()
