"""Byte-pair tokens by tree reduction.

A piece of text is halved until its parts are short. Parts are encoded by merging, and
neighbours are joined on the way up: only a window around the seam is encoded again,
and it grows until the tokens beside it can't change. They can't once each pair of
neighbours across the window's edge encodes to itself, as merging then never crosses
the edge. Decoding concatenates bytes up the same tree.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
from array import array
from collections.abc import Iterator
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

#: How the vocabulary's texts are split before merging.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

LEAF_BYTES = 48
CACHED_PIECES = 100_000


def read_ranks(path: str) -> dict[bytes, int]:
    """Rank of each token from lines of base64 text and rank."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class BytePairs:
    """Encoder and decoder for one vocabulary. It must hold all single bytes."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.none = max(self.tokens) + 1

    def merge(self, data: bytes) -> list[int]:
        """Tokens after merging the pair of lowest rank, the leftmost first, until no pair is a token."""
        return self.merge_short(data) if len(data) <= LEAF_BYTES else self.merge_long(data)

    def merge_short(self, data: bytes) -> list[int]:
        """Looks for the lowest rank among all pairs each time, which is quickest for a few bytes."""
        rank, none = self.ranks.get, self.none
        cuts = list(range(len(data) + 1))
        pairs = [rank(data[i : i + 2], none) for i in cuts[:-2]]
        while pairs and (low := min(pairs)) < none:
            i = pairs.index(low)
            del cuts[i + 1], pairs[i]
            if i < len(pairs):
                pairs[i] = rank(data[cuts[i] : cuts[i + 2]], none)
            if i:
                pairs[i - 1] = rank(data[cuts[i - 1] : cuts[i + 1]], none)
        return [self.ranks[data[i:j]] for i, j in zip(cuts, cuts[1:])]

    def merge_long(self, data: bytes) -> list[int]:
        """Keeps the pairs in a heap."""
        rank, size = self.ranks.get, len(data)
        end = list(range(1, size + 1))
        before = list(range(-1, size))
        pairs = [(r, i, i + 2) for i in range(size - 1) if (r := rank(data[i : i + 2])) is not None]
        heapq.heapify(pairs)
        while pairs:
            _, i, stop = heapq.heappop(pairs)
            middle = end[i]
            if not middle or middle == size or end[middle] != stop:
                continue  # one of the two has been merged since
            end[i], end[middle] = stop, 0
            if stop < size:
                before[stop] = i
                if (r := rank(data[i : end[stop]])) is not None:
                    heapq.heappush(pairs, (r, i, end[stop]))
            if i and (r := rank(data[(j := before[i]) : stop])) is not None:
                heapq.heappush(pairs, (r, j, stop))
        found, i = [], 0
        while i < size:
            found.append(self.ranks[data[i : end[i]]])
            i = end[i]
        return found

    def apart(self, left: int, right: int) -> bool:
        """Whether two neighbouring tokens stay as they are."""
        return self.merge(self.tokens[left] + self.tokens[right]) == [left, right]

    def join(self, left: list[int], right: list[int]) -> list[int]:
        """Tokens of the text of both."""
        a = b = 1
        while True:
            a, b = min(a, len(left)), min(b, len(right))
            window = self.merge(self.decode(left[len(left) - a :] + right[:b]))
            stable_left = a == len(left) or self.apart(left[-a - 1], window[0])
            stable_right = b == len(right) or self.apart(window[-1], right[b])
            if stable_left and stable_right:
                return left[: len(left) - a] + window + right[b:]
            a, b = a if stable_left else 2 * a, b if stable_right else 2 * b

    def reduce(self, data: bytes) -> list[int]:
        if len(data) <= LEAF_BYTES:
            return self.merge(data)
        half = len(data) // 2
        return self.join(self.reduce(data[:half]), self.reduce(data[half:]))

    def encode_piece(self, data: bytes) -> list[int]:
        """Tokens of one match of the split pattern."""
        whole = self.ranks.get(data)
        return self.reduce(data) if whole is None else [whole]

    def decode(self, tokens: list[int]) -> bytes:
        return b"".join([self.tokens[t] for t in tokens])


class Pieces(dict):
    """Token ids of each match of the split pattern, kept for those seen lately.

    When CACHED_PIECES are new, they become the older half and the last older half goes, but
    for the pieces that were met again. So frequent pieces stay and memory is bounded. Values are tuples of
    shared integers, which are small and which Python's garbage collector needn't visit again and again.
    """

    def __init__(self, pairs: BytePairs):
        super().__init__()
        self.pairs = pairs
        self.split = regex.compile(SPLIT)
        self.older: dict[str, tuple[int, ...]] = {}
        self.names = {token: str(token) for token in pairs.tokens}

    def __missing__(self, piece: str) -> tuple[int, ...]:
        tokens = self.older.get(piece) or tuple(self.pairs.encode_piece(piece.encode()))
        if len(piece) <= LEAF_BYTES:
            if len(self) >= CACHED_PIECES:
                self.older = dict(self)
                self.clear()
            self[piece] = tokens
        return tokens

    def encode(self, text: str) -> tuple[list[int], str, bytes]:
        """Token ids of a whole text, the same as decimals joined by commas, and the bytes that they decode to."""
        tokens = list(chain.from_iterable(map(self.__getitem__, self.split.findall(text))))
        return tokens, ",".join(map(self.names.__getitem__, tokens)), self.pairs.decode(tokens)


def encode(documents: DataFrame, vocabulary: str, keep_tokens: bool = False) -> DataFrame:
    """Tokens of every row's whole text: doc_id, n_tokens, ids_sha256 (of the ids joined by commas), decoded_sha256.

    With `keep_tokens` there are also the ids as `tokens`. Null counts as empty, which has no tokens. `vocabulary` is a rank file on the machine that starts the job.
    """
    ranks = read_ranks(vocabulary)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = Pieces(BytePairs(ranks))
        for batch in batches:
            for low in range(0, batch.num_rows, 256):
                part = batch.slice(low, 256)
                counts, ids, decoded, tokens = [], [], [], array("i")
                for text in part.column("text"):
                    found = pieces.encode(text.as_py() or "")
                    counts.append(len(found[0]))
                    ids.append(hashlib.sha256(found[1].encode()).hexdigest())
                    decoded.append(hashlib.sha256(found[2]).hexdigest())
                    if keep_tokens:
                        tokens.extend(found[0])
                columns = [part.column("doc_id"), pa.array(counts, pa.int64()), pa.array(ids, pa.string()), pa.array(decoded, pa.string())]
                names = ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"]
                if keep_tokens:
                    ends = pa.array([0, *accumulate(counts)], pa.int32())
                    columns.append(pa.ListArray.from_arrays(ends, pa.array(np.frombuffer(tokens, np.int32))))
                    names.append("tokens")
                yield pa.RecordBatch.from_arrays(columns, names=names)

    schema = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
    return documents.select("doc_id", "text").mapInArrow(encode_batches, schema + (", tokens array<int>" if keep_tokens else ""))


def decode(encoded: DataFrame, vocabulary: str) -> DataFrame:
    """(doc_id, text) of rows with `tokens`; null tokens give a null text."""
    ranks = read_ranks(vocabulary)

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = BytePairs(ranks)
        for batch in batches:
            texts = [None if tokens is None else pairs.decode(tokens).decode() for tokens in batch.column("tokens").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(texts, pa.string())], names=["doc_id", "text"])

    return encoded.select("doc_id", "tokens").mapInArrow(decode_batches, "doc_id long, text string")
