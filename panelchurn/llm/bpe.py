"""Byte-level byte-pair encoding of whole texts, and its inverse.

Merging pairs by rank gives the same tokens as this left-to-right search: take
the longest token that matches at a position, and accept it if it can stand
next to the token before it. If no token fits, step back and mark the position
as a dead end. Each position becomes a dead end once at most, so the time is
linear in a text's length. Two tokens can stand side by side if merging their
joined bytes gives them back; the answer is kept for each pair.

The longest matches in long pieces come from an Aho-Corasick automaton over text,
for which bytes are mapped to the Latin-1 characters of the same number. Null and empty
texts have no tokens; no tokens decode to empty bytes.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType

#: The split pattern that belongs to the vocabulary: each match is encoded by itself.
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Encoded words that a process keeps (as many older ones besides), matches inside words, and pairs of tokens whose compatibility it keeps.
WORDS = 150_000
PIECES = 50_000
PAIRS = 100_000
#: Bytes of a piece whose tokens are looked up one by one.
SHORT = 32
#: Texts that are held in encoded form at once.
SLICE = 1000


def read_ranks(path: str) -> list[bytes]:
    """The tokens of a rank file in the order of their ids; the file has a base64 token and its id per line."""
    with open(path, "rb") as lines:
        ranks = {int(number): base64.b64decode(token) for token, number in map(bytes.split, lines)}
    return [ranks[i] for i in range(len(ranks))]


class Encoder:
    """Encodes texts by the merge ranks of ``tokens``, whose first 256 are the single bytes."""

    def __init__(self, tokens: list[bytes]):
        self.tokens = tokens
        self.rank = {token: i for i, token in enumerate(tokens)}
        self.size = [len(token) for token in tokens]
        #: For each token the longest shorter token that it begins with, or -1.
        self.shorter = [next((self.rank[t[:n]] for n in range(len(t) - 1, 0, -1) if t[:n] in self.rank), -1) for t in tokens]
        self.halves = [self._last_merge(token) for token in tokens]
        self.matches = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for i, token in enumerate(tokens):
            self.matches.add_word(token.decode("latin-1"), i)
        self.matches.make_automaton()
        self.split = regex.compile(PATTERN).findall
        self.fits = lru_cache(PAIRS)(self._fits)
        #: Ids of words after a space, and of matches inside words. Words move from the older ones back when they are met again.
        self.words: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        self.pieces: dict[str, bytes] = {}

    def _last_merge(self, token: bytes) -> tuple[int, int]:
        """The two tokens whose merge makes ``token``; twice itself for a single byte."""
        parts = [token[i : i + 1] for i in range(len(token))]
        while len(parts) > 2:
            _, at = min((self.rank.get(a + b, len(self.rank)), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return self.rank[parts[0]], self.rank[parts[-1]]

    def _fits(self, left: int, right: int) -> bool:
        """Whether merging the bytes of ``left`` and ``right`` gives these two tokens.

        Their merges are undone from the last to the first. If the tokens that
        then meet at the border have a merge of their own that comes before the
        one undone, it would have crossed the border.
        """
        limit = len(self.tokens)
        while self.rank.get(self.tokens[left] + self.tokens[right], limit) >= limit:
            if max(left, right) < 256:
                return True
            if left > right:
                limit, left = left, self.halves[left][1]
            else:
                limit, right = right + 1, self.halves[right][0]
        return False

    def merge(self, piece: bytes) -> list[int]:
        """The tokens of one match of the split pattern."""
        rank, fits = self.rank, self.fits
        if piece in rank:
            return [rank[piece]]
        # Looking up a short piece's beginnings takes less time than a run of the automaton.
        return self._search(piece, None if len(piece) <= SHORT else self._longest(piece))

    def _longest(self, piece: bytes) -> list[int]:
        """The longest token at each place of ``piece``."""
        longest = [-1] * len(piece)
        # At one start, later matches end later and so are longer.
        for end, token in self.matches.iter(piece.decode("latin-1")):
            longest[end + 1 - self.size[token]] = token
        return longest

    def _search(self, piece: bytes, longest: list[int] | None) -> list[int]:
        """The tokens of ``piece``, with steps back where the longest match does not fit."""
        rank, size, shorter, fits = self.rank, self.size, self.shorter, self.fits
        dead = set()
        out: list[int] = []
        at, token, last = 0, -1, len(piece)
        while True:
            if token < 0:
                if longest:
                    token = longest[at]
                else:
                    end = last
                    while (token := rank.get(piece[at:end], -1)) < 0:
                        end -= 1
            end = at + size[token]
            if end not in dead and (not out or fits(out[-1], token)):
                out.append(token)
                if end == last:
                    return out
                at, token = end, -1
            elif shorter[token] >= 0:
                token = shorter[token]
            else:
                dead.add(at)
                token = out.pop()
                at -= size[token]

    def encode(self, text: str) -> bytes:
        """The ids of ``text`` as native 32-bit integers, one after another."""
        if not text:
            return b""
        first, *rest = words(text)
        if len(self.words) > WORDS:
            self.words, self.older = {}, self.words
        known, older = self.words, self.older
        ids = [self._encode_word(first)]
        for word in rest:
            if (got := known.get(word)) is None:
                got = known[word] = older.get(word) or self._encode_word(" " + word)
            ids.append(got)
        return b"".join(ids)

    def decode(self, ids: np.ndarray) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids.tolist()))

    def _encode_word(self, word: str) -> bytes:
        if word[1:].isalpha() and (word[0] == " " or word[0].isalpha()):
            return self._ids(word)
        return b"".join(map(self._encode_piece, self.split(word)))

    def _encode_piece(self, piece: str) -> bytes:
        """The ids of one match, which often stands next to other signs elsewhere."""
        if piece[0] == " " and (got := self.words.get(piece[1:]) or self.older.get(piece[1:])):
            return got
        if (got := self.pieces.get(piece)) is None:
            if len(self.pieces) > PIECES:
                self.pieces.clear()
            got = self.pieces[piece] = self._ids(piece)
        return got

    def _ids(self, piece: str) -> bytes:
        return array("i", self.merge(piece.encode())).tobytes()


def words(text: str) -> list[str]:
    """``text`` cut at its single spaces, which no match of the split pattern crosses.

    A space next to other white space is no place to cut, as the pattern looks
    at such runs as a whole.
    """
    if not re.search(r"\s | \s|^ | $", text):
        return text.split(" ")
    return re.split(r"(?<=\S) (?=\S)", text)


_ENCODERS: dict[str, Encoder] = {}


class Vocabulary:
    """A rank file, read once where the job starts and shared with the executors (a few MB at most)."""

    def __init__(self, spark: SparkSession, path: str):
        self.tokens = read_ranks(path)
        self.digest = hashlib.sha256(b" ".join(map(base64.b64encode, self.tokens))).hexdigest()
        self.shared = spark.sparkContext.broadcast(self.tokens)

    def encode(self, text: Column) -> Column:
        """The token ids of a text column, as an array."""
        shared, digest = self.shared, self.digest

        @F.arrow_udf(ArrayType(IntegerType(), containsNull=False))
        def ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            encoder = _encoder(digest, shared)
            for texts in batches:
                parts = [encoder.encode(t) for t in texts.to_pylist()]
                ends = np.cumsum([0, *(len(p) // 4 for p in parts)], dtype=np.int32)
                yield pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(parts), np.int32)))

        return ids(text)

    def decode(self, ids: Column) -> Column:
        """The bytes that an array of token ids stands for."""
        shared = self.shared

        @F.arrow_udf(BinaryType())
        def joined(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            token = shared.value.__getitem__
            for rows in batches:
                yield pa.array([b"".join(map(token, row.values.to_numpy().tolist())) if row.is_valid else b"" for row in rows], pa.binary())

        return joined(ids)


    def round_trip(self, text: Column) -> Column:
        """The token ``ids`` of a text column and the ``bytes`` that they decode to, from one Python process."""
        shared, digest = self.shared, self.digest

        @F.arrow_udf("struct<ids: array<int>, bytes: binary>")
        def coded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            encoder = _encoder(digest, shared)
            for batch in batches:
                for start in range(0, max(1, len(batch)), SLICE):
                    parts = [encoder.encode(t) for t in batch.slice(start, SLICE).to_pylist()]
                    ends = np.cumsum([0, *(len(p) // 4 for p in parts)], dtype=np.int32)
                    ids = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(parts), np.int32)))
                    decoded = pa.array([encoder.decode(np.frombuffer(p, np.int32)) for p in parts], pa.binary())
                    yield pa.StructArray.from_arrays([ids, decoded], ["ids", "bytes"])

        return coded(text)


def _encoder(digest: str, shared) -> Encoder:
    """The process's encoder for a vocabulary; it outlives a task, and so do the words it knows."""
    if digest not in _ENCODERS:
        _ENCODERS.clear()
        _ENCODERS[digest] = Encoder(shared.value)
    return _ENCODERS[digest]


def default_ranks() -> str:
    """The rank file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
