"""Byte-level BPE encoding and decoding with a ranked vocabulary.

Merging is driven by a :class:`RankQueue`, so its cost is linear in pre-token length, even for multi-megabyte inputs.
All distinct pre-tokens in a batch share one queue, and merges of the same rank are applied in one vectorized step.
"""

import base64
from collections import defaultdict
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coterie.llm.arrays import RaggedArray, slice_by_bytes, utf8_bytes
from coterie.llm.frames import (
    BATCH_BYTES,
    SLICE_BYTES,
    Columns,
    make_struct_udf,
    configure_workers,
    sanitize_text,
    with_struct_fields,
)
from coterie.llm.pretokens import split_pretokens

NO_RANK = np.iinfo(np.int32).max
PACKED_ID = np.dtype("<u4")


@dataclass(frozen=True)
class Vocabulary:
    """BPE tokens indexed by id. An id is also a merge rank: the adjacent pair with the lowest rank merges first.

    ``pairs`` holds the sorted ``left * stride + right`` keys of all mergeable pairs, and ``pair_ranks`` their ranks.
    """

    tokens: pa.BinaryArray
    byte_ids: np.ndarray
    pairs: np.ndarray
    pair_ranks: np.ndarray

    @classmethod
    def read(cls, path: str) -> Self:
        """Load a file with one Base64-encoded token and its rank per line. Executors do not need access to the file."""
        with open(path, "rb") as lines:
            return cls.of(
                {
                    base64.b64decode(token): int(rank)
                    for token, rank in filter(None, map(bytes.split, lines))
                }
            )

    @classmethod
    def of(cls, ranks: dict[bytes, int]) -> Self:
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("a byte-level vocabulary needs a token for every byte")
        tokens_by_id = {rank: token for token, rank in ranks.items()}
        tokens = pa.array(
            [tokens_by_id.get(rank) for rank in range(max(tokens_by_id) + 1)],
            pa.binary(),
        )
        merges = sorted(
            (ranks[token[:split]] * (len(tokens) + 1) + ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        )
        pairs, pair_ranks = np.array([*merges, (np.iinfo(np.int64).max, NO_RANK)]).T
        byte_ids = np.array([ranks[bytes([byte])] for byte in range(256)], np.int32)
        return cls(tokens, byte_ids, pairs.copy(), pair_ranks.astype(np.int32))

    @property
    def no_token(self) -> int:
        """Sentinel id that never merges with any token."""
        return len(self.tokens)

    def rank_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merge rank of each token pair, or :data:`NO_RANK` if the pair cannot be merged."""
        pair_keys = left * np.int64(self.no_token + 1) + right
        indices = self.pairs.searchsorted(pair_keys)
        return np.where(
            self.pairs[indices] == pair_keys, self.pair_ranks[indices], NO_RANK
        )


def encode_texts(
    docs: DataFrame,
    vocabulary: Vocabulary,
    packed: bool = False,
    round_trip: bool = False,
) -> DataFrame:
    """Tokenize each row's full ``text`` into ``n_tokens`` and ``token_ids``, replacing any columns with those names.

    The ids are an array or, if ``packed``, little-endian unsigned 32-bit integers as expected by training data loaders.
    Null text yields no tokens, and special tokens are treated as ordinary text. Rows are encoded independently, and
    empty input returns no rows. ``round_trip`` also adds the output of :func:`decode_tokens`, without needing a second
    Python worker per task.
    """
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def encode_batch(texts: pa.Array) -> Columns:
        ids = encode(texts, broadcast_vocab.value)
        id_column = (
            RaggedArray(ids.values.astype(PACKED_ID), ids.offsets).to_binary()
            if packed
            else ids.to_lists()
        )
        columns = {"n_tokens": ids.sizes, "token_ids": id_column}
        return (
            columns | {"decoded": _decode_id_column(id_column, broadcast_vocab.value)}
            if round_trip
            else columns
        )

    schema = f"n_tokens BIGINT, token_ids {'BINARY' if packed else 'ARRAY<INT>'}{', decoded BINARY' * round_trip}"
    return with_struct_fields(
        docs,
        make_struct_udf(docs.sparkSession, encode_batch, schema, BATCH_BYTES)(
            sanitize_text()
        ),
    )


def decode_tokens(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode each row's ``token_ids``, packed or not, into a binary ``decoded`` column.

    A null ``token_ids`` value decodes to empty bytes. An individual id that is null or out of vocabulary fails the job.
    """
    configure_workers(df.sparkSession)
    broadcast_vocab = df.sparkSession.sparkContext.broadcast(vocabulary)
    return df.withColumn(
        "decoded",
        F.arrow_udf(
            lambda ids: _decode_id_column(ids, broadcast_vocab.value), "BINARY"
        )("token_ids"),
    )


def _decode_id_column(ids: pa.Array, vocabulary: Vocabulary) -> pa.BinaryArray:
    if pa.types.is_list(ids.type):
        values = ids.flatten().fill_null(-1).to_numpy().astype(PACKED_ID)
        ids = RaggedArray.of_sizes(
            values, ids.value_lengths().fill_null(0).to_numpy()
        ).to_binary()
    ids = ids.fill_null(b"")
    chunks = (
        utf8_bytes(ids[row_slice]) for row_slice in slice_by_bytes(ids, SLICE_BYTES)
    )
    unpacked = (
        RaggedArray(data.view(PACKED_ID), offsets // PACKED_ID.itemsize)
        for data, offsets in chunks
    )
    return pa.concat_arrays([decode(chunk, vocabulary) for chunk in unpacked])


def encode(texts: pa.Array, vocabulary: Vocabulary) -> RaggedArray:
    """Encode each text as a sequence of token ids."""
    pretokens, offsets = split_pretokens(texts)
    distinct = pretokens.dictionary_encode()
    ids = (
        _apply_merges(distinct.dictionary, vocabulary).to_lists().take(distinct.indices)
    )
    return RaggedArray(
        ids.values.to_numpy(), ids.offsets.to_numpy()[offsets].astype(np.int64)
    )


def decode(ids: RaggedArray, vocabulary: Vocabulary) -> pa.BinaryArray:
    """Decode each sequence of token ids to bytes."""
    if (
        ids.values.max(initial=0) >= len(vocabulary.tokens)
        or (tokens := vocabulary.tokens.take(ids.values)).null_count
    ):
        raise ValueError("a token id is not in the vocabulary")
    data, offsets = utf8_bytes(tokens)
    return RaggedArray(data, offsets[ids.offsets]).to_binary()


class RankQueue:
    """A bucket priority queue of positions keyed by rank, with a hierarchical 64-bit bitmap of non-empty buckets.

    The minimum rank is found by following the lowest set bit from the root. Stale entries are not removed, so the
    caller must skip them.
    """

    def __init__(self, n_ranks: int):
        self._buckets: dict[int, bytearray] = defaultdict(bytearray)
        self._levels = [[0] * (n_ranks // 64 + 1)]
        while len(self._levels[-1]) > 1:
            self._levels.append([0] * ((len(self._levels[-1]) + 63) // 64))

    def __bool__(self) -> bool:
        return self._levels[-1][0] != 0

    def push(self, ranks: np.ndarray, positions: np.ndarray) -> None:
        """Enqueue each position under its rank, skipping those with :data:`NO_RANK`."""
        valid_indices = np.flatnonzero(ranks != NO_RANK)
        if not len(valid_indices):
            return
        order = valid_indices[ranks[valid_indices].argsort()]
        ranks = ranks[order]
        positions = memoryview(positions[order].astype(np.intp))
        starts = [0, *(np.flatnonzero(ranks[1:] != ranks[:-1]) + 1).tolist()]
        for rank, start, end in zip(
            ranks[starts].tolist(), starts, [*starts[1:], None], strict=True
        ):
            if rank not in self._buckets:
                self._mark(rank)
            self._buckets[rank] += positions[start:end]

    def pop(self) -> tuple[int, np.ndarray]:
        """Remove and return the lowest rank and its positions."""
        rank = 0
        for words in reversed(self._levels):
            rank = 64 * rank + (words[rank] & -words[rank]).bit_length() - 1
        index = rank
        for words in self._levels:
            index, bit = divmod(index, 64)
            words[index] &= ~(1 << bit)
            if words[index]:
                break
        return rank, np.frombuffer(self._buckets.pop(rank), np.intp)

    def _mark(self, index: int) -> None:
        for words in self._levels:
            index, bit = divmod(index, 64)
            words[index] |= 1 << bit


def _apply_merges(pretokens: pa.BinaryArray, vocabulary: Vocabulary) -> RaggedArray:
    """Return the token ids of each pre-token by repeatedly merging its lowest-ranked, leftmost pair.

    A pre-token that is already in the vocabulary maps directly to its id.
    """
    text = utf8_bytes(pretokens)
    # Each pre-token is a doubly linked list of byte positions, with both ends pointing to ``sentinel``.
    sentinel = len(text.values)
    no_token = vocabulary.no_token
    token_ids = np.append(vocabulary.byte_ids[text.values], np.int32(no_token))
    next_pos = np.arange(1, sentinel + 2, dtype=np.int32)
    prev_pos = np.arange(-1, sentinel, dtype=np.int32)
    next_pos[text.offsets[1:] - 1] = prev_pos[text.offsets[:-1]] = next_pos[
        sentinel
    ] = sentinel

    exact_match_ids = (
        pc.index_in(pretokens, vocabulary.tokens).fill_null(no_token).to_numpy()
    )
    is_token = exact_match_ids != no_token
    token_ids[:-1][np.repeat(is_token, text.sizes)] = no_token
    token_ids[text.offsets[:-1][is_token]] = exact_match_ids[is_token]

    pair_ranks = vocabulary.rank_of(token_ids, token_ids[next_pos])
    queue = RankQueue(no_token)
    queue.push(pair_ranks, np.arange(sentinel + 1))
    while queue:
        rank, positions = queue.pop()
        positions = positions[pair_ranks[positions] == rank]
        if not len(positions):
            continue
        candidates = _drop_overlapping_pairs(np.sort(positions), next_pos)
        neighbors = (
            token_ids[prev_pos[candidates]],
            token_ids[next_pos[next_pos[candidates]]],
        )
        left = _select_safe_merges(
            candidates, rank, *neighbors, text.offsets, vocabulary
        )

        right = next_pos[left]
        token_ids[left], token_ids[right], pair_ranks[right] = rank, no_token, NO_RANK
        next_pos[left] = next_pos[right]
        prev_pos[next_pos[left]] = left
        changed = np.concatenate(
            [prev_pos[left], left if len(left) == len(candidates) else positions]
        )
        pair_ranks[changed] = vocabulary.rank_of(
            token_ids[changed], token_ids[next_pos[changed]]
        )
        queue.push(pair_ranks[changed], changed)
    return RaggedArray(token_ids[:-1], text.offsets).where(token_ids[:-1] != no_token)


def _drop_overlapping_pairs(left: np.ndarray, next_pos: np.ndarray) -> np.ndarray:
    """Deduplicate positions and keep every other pair in an overlapping run (as in ``aaaa``), starting at the first."""
    if len(left) == 1 or (left[1:] > next_pos[left[:-1]]).all():
        return left
    left = left[np.append(True, left[1:] != left[:-1])]
    index = np.arange(len(left))
    run_starts = np.maximum.accumulate(
        np.where(np.append(False, left[1:] == next_pos[left[:-1]]), 0, index)
    )
    return left[(index - run_starts) % 2 == 0]


def _select_safe_merges(
    left: np.ndarray,
    rank: int,
    prev_ids: np.ndarray,
    next_ids: np.ndarray,
    offsets: np.ndarray,
    vocabulary: Vocabulary,
) -> np.ndarray:
    """Return the positions of the merges of one rank that can be applied in the same step.

    A merge may create a lower-ranked pair, which takes priority, so later merges in the same pre-token are deferred.
    """
    pretoken_ids = offsets.searchsorted(left, "right")
    not_last = np.flatnonzero(pretoken_ids[1:] == pretoken_ids[:-1])
    if not len(not_last):
        return left
    merged_ids = np.full(len(not_last), rank)
    pairs = (
        (prev_ids[not_last], merged_ids),
        (merged_ids, next_ids[not_last]),
        (merged_ids, merged_ids),
    )
    blocking_merges = not_last[
        np.minimum.reduce([vocabulary.rank_of(*pair) for pair in pairs]) < rank
    ]
    blocked_pretokens = np.zeros(len(left), np.int64)
    blocked_pretokens[blocking_merges + 1] = pretoken_ids[blocking_merges]
    return left[np.maximum.accumulate(blocked_pretokens) != pretoken_ids]
