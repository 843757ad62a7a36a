"""Byte-level BPE encoding and decoding.

A text is cut into pre-tokens by the vocabulary's split pattern; each pre-token starts as
single bytes, and the adjacent pair whose joined bytes have the lowest rank is merged until
no pair is in the vocabulary (ties: leftmost first).  The pairs of one pre-token wait in a
rank queue: a two-level bitmap over the ranks finds the lowest waiting rank with two
find-first-set steps, a bucket per rank holds the positions of linked-list nodes, and
entries whose pair was merged meanwhile are recognised and skipped.  The work is thus close
to linear in the length of a pre-token, however long it is.

Null and empty texts encode to no ids and decode to no bytes.
"""

from __future__ import annotations

import base64
import re
import sys
import unicodedata
from collections import defaultdict
from collections.abc import Callable, Iterable
from functools import lru_cache
from itertools import chain, groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedledger.llm.batches import with_column

#: Distinct pre-tokens whose ids a task remembers; beyond it the memory starts afresh.
REMEMBERED = 400_000


#: Characters with the Unicode property White_Space, as first and last code point of runs.
WHITE_SPACE = [(0x9, 0xD), (0x20, 0x20), (0x85, 0x85), (0xA0, 0xA0), (0x1680, 0x1680), (0x2000, 0x200A),
               (0x2028, 0x2029), (0x202F, 0x202F), (0x205F, 0x205F), (0x3000, 0x3000)]
BEYOND_BMP = re.compile("[%s-%s]" % (chr(0x10000), chr(sys.maxunicode)))


def _ranges(spans: Iterable[tuple[int, int]]) -> str:
    return "".join(f"\\U{a:08x}-\\U{b:08x}" for a, b in spans)


@lru_cache(maxsize=2)
def split_pattern(last: int = sys.maxunicode) -> re.Pattern[str]:
    r"""Contractions, words, numbers and other runs with an optional space before, then white
    space: ``'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+``,
    with the Unicode classes spelled out as ranges for Python's ``re``, for texts without
    code points above ``last``."""
    spans: dict[str, list[tuple[int, int]]] = {"L": [], "N": []}
    for kind, run in groupby(range(last + 1), lambda code: unicodedata.category(chr(code))[0]):
        if kind in spans:
            codes = list(run)
            spans[kind].append((codes[0], codes[-1]))
    letters, numbers, space = _ranges(spans["L"]), _ranges(spans["N"]), _ranges(WHITE_SPACE)
    return re.compile(f"'s|'t|'re|'ve|'m|'ll|'d| ?[{letters}]+| ?[{numbers}]+| ?[^{space}{letters}{numbers}]+"
                      f"|[{space}]+(?![^{space}])|[{space}]+")


def pretokens(text: str) -> list[str]:
    """The text cut by the split pattern; most texts need only the smaller classes of the
    basic plane, which are much faster to test."""
    return split_pattern(sys.maxunicode if BEYOND_BMP.search(text) else 0xFFFF).findall(text)


class Vocabulary:
    """Tokens by rank (a token's id is its rank) and the rank of every pair that can merge."""

    def __init__(self, rank_file: bytes):
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_file.splitlines()) if token}
        self.tokens = [b""] * (max(ranks.values()) + 1)
        self.merges: dict[tuple[int, int], int] = {}
        for token, rank in ranks.items():
            self.tokens[rank] = token
            for cut in range(1, len(token)):
                left, right = ranks.get(token[:cut]), ranks.get(token[cut:])
                if left is not None and right is not None:
                    self.merges[left, right] = rank
        self.single = [ranks[bytes([b])] for b in range(256)]

    def encode(self, pieces: list[bytes]) -> list[list[int]]:
        """Ids of each pre-token; all of them share one rank queue."""
        rank_of, ids, ends = self.merges.get, [], []
        for piece in pieces:
            ids.extend(map(self.single.__getitem__, piece))
            ends.append(len(ids))
            ids.append(-1)  # pairs with -1 never merge: neither across pre-tokens nor with merged nodes
        following, previous = list(range(1, len(ids) + 1)), list(range(-1, len(ids) - 1))
        buckets: dict[int, list[int]] = defaultdict(list)
        for i, rank in enumerate(map(rank_of, pairwise(ids))):
            if rank is not None:
                buckets[rank].append(i)
        high, low = 0, defaultdict(int)  # bitmap of rank >> 8, and for each of those one of rank & 255
        for rank in buckets:
            low[rank >> 8] |= 1 << (rank & 255)
            high |= 1 << (rank >> 8)
        while high:
            part = (high & -high).bit_length() - 1
            bits = low[part]
            rank = part << 8 | (bits & -bits).bit_length() - 1
            low[part] = bits = bits & (bits - 1)
            if not bits:
                high &= high - 1
            waiting = sorted(buckets.pop(rank))
            for done, i in enumerate(waiting, 1):
                j = following[i]
                if rank_of((ids[i], ids[j])) != rank:
                    continue  # stale: one of the two was merged meanwhile
                ids[i], ids[j] = rank, -1
                after, before = following[j], previous[i]
                following[i], previous[after] = after, i
                lower = False
                new = rank_of((rank, ids[after]))
                if new is not None:
                    if new in buckets:
                        buckets[new].append(i)
                    else:
                        buckets[new] = [i]
                        low[new >> 8] |= 1 << (new & 255)
                        high |= 1 << (new >> 8)
                    lower = new < rank
                new = rank_of((ids[before], rank))
                if new is not None:
                    if new in buckets:
                        buckets[new].append(before)
                    else:
                        buckets[new] = [before]
                        low[new >> 8] |= 1 << (new & 255)
                        high |= 1 << (new >> 8)
                    lower |= new < rank
                if lower and done < len(waiting):  # the new pair goes first; the rest waits on
                    buckets[rank] = waiting[done:]
                    low[part] |= 1 << (rank & 255)
                    high |= 1 << part
                    break
        starts = [0, *(end + 1 for end in ends)]
        return [[x for x in ids[a:b] if x >= 0] for a, b in zip(starts, ends)]


class Encoder:
    """Encodes texts and remembers in ``known`` the ids of pre-tokens seen, as packed 32-bit integers."""

    def __init__(self, vocabulary: Vocabulary, known: dict[str, bytes]):
        self.vocabulary, self.known = vocabulary, known

    def __call__(self, texts: list[str | None]) -> list[np.ndarray]:
        found = [pretokens(text or "") for text in texts]
        new = list(set(chain.from_iterable(found)).difference(self.known))
        if len(self.known) + len(new) > REMEMBERED:
            self.known.clear()
            new = list(set(chain.from_iterable(found)))
        ids = self.vocabulary.encode([piece.encode() for piece in new])
        self.known.update(zip(new, (np.array(x, np.int32).tobytes() for x in ids)))
        return [np.frombuffer(b"".join(map(self.known.__getitem__, pieces)), np.int32) for pieces in found]


@lru_cache(maxsize=2)
def vocabulary(rank_file: bytes) -> Vocabulary:
    return Vocabulary(rank_file)


def read_ranks(path: str) -> bytes:
    """The rank file (a line per token: base64 bytes, rank), read by the program that plans
    the job and sent to the tasks; a vocabulary is at most a few MB."""
    with open(path, "rb") as f:
        return f.read()


def _ids_of(ranks) -> Callable[[pa.Array], pa.Array]:
    """Each task gets its own copy of the function.  What it remembers goes with it: hundreds of
    MB, which a Python worker would else hold through all later work."""
    known: dict[str, bytes] = {}

    def column(texts: pa.Array) -> pa.Array:
        parts = Encoder(vocabulary(ranks.value), known)(texts.to_pylist())
        offsets = np.cumsum([0, *map(len, parts)], dtype=np.int32)
        return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(parts)))
    return column


def _bytes_of(ranks) -> Callable[[pa.Array], pa.Array]:
    def column(ids: pa.Array) -> pa.Array:
        token = vocabulary(ranks.value).tokens.__getitem__
        return pa.array((b"".join(map(token, x.values.to_numpy(zero_copy_only=False).tolist())) if x.is_valid else b""
                         for x in ids), pa.binary())
    return column


def encode(df: DataFrame, rank_path: str, text: str = "text", into: str = "token_ids") -> DataFrame:
    """``df`` with the token ids of column ``text`` in column ``into`` (replaced if present)."""
    ranks = df.sparkSession.sparkContext.broadcast(read_ranks(rank_path))
    return with_column(df, text, into, T.ArrayType(T.IntegerType()), _ids_of(ranks))


def decode(df: DataFrame, rank_path: str, ids: str = "token_ids", into: str = "decoded") -> DataFrame:
    """``df`` with the bytes that column ``ids`` stands for in column ``into``."""
    ranks = df.sparkSession.sparkContext.broadcast(read_ranks(rank_path))
    return with_column(df, ids, into, T.BinaryType(), _bytes_of(ranks))


def token_digests(docs: DataFrame, rank_path: str) -> DataFrame:
    """Per document: number of tokens, SHA-256 of the decimal ids joined by commas, and
    SHA-256 of the bytes they decode to (the text itself, if the round trip holds)."""
    coded = decode(encode(docs.select("doc_id", "text"), rank_path).drop("text"), rank_path)
    return coded.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
