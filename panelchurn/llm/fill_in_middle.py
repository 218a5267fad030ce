"""Rearranges texts so that a model learns to fill in a missing middle.

A text is cut twice between its tokens (runs of ASCII letters, and every other
character by itself) into prefix, middle and suffix. Sentinels then mark the
parts in one of two orders, ``psm`` (prefix, suffix, middle) or ``spm``
(suffix, prefix, middle); some texts stay ``plain``.

No text is copied to do so. A document is a table of pieces, each a span of one
of two buffers that never change: the text and the sentinels. Cutting splits a
piece, arranging permutes them, the inverse permutation restores the text, and
a digest reads the pieces one after another.

Where the cuts fall depends on a key and a seed alone, so a repeated task gives
the same result. A null text counts as empty and a null key as empty text. An
empty text, and one that holds a sentinel, stays plain.
"""

from __future__ import annotations

import hashlib
import struct
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

SENTINELS = ("<P>", "<S>", "<M>")
#: For each form, the order of the pieces prefix, middle, suffix (0 to 2) and their sentinels <P>, <S>, <M> (3 to 5).
ORDERS = {"psm": (3, 0, 4, 2, 5, 1), "spm": (4, 2, 3, 0, 5, 1)}


class PieceTable:
    """A document as (buffer, start, end) pieces over ``text`` and the sentinels."""

    def __init__(self, text: str):
        self.buffers = (text, "".join(SENTINELS))
        self.pieces = [(0, 0, len(text))]

    def cut(self, places: Sequence[int]) -> None:
        """Splits the last piece, which is one of the text, at rising places in it."""
        buffer, start, end = self.pieces.pop()
        self.pieces += [(buffer, a, b) for a, b in zip([start, *places], [*places, end])]

    def append_sentinels(self) -> None:
        ends = np.cumsum([len(s) for s in SENTINELS]).tolist()
        self.pieces += [(1, a, b) for a, b in zip([0, *ends], ends)]

    def arrange(self, order: Sequence[int]) -> None:
        self.pieces = [self.pieces[i] for i in order]

    def spans(self) -> Iterator[str]:
        return (self.buffers[buffer][start:end] for buffer, start, end in self.pieces)

    def sha256(self) -> str:
        digest = hashlib.sha256()
        for span in self.spans():
            digest.update(span.encode())
        return digest.hexdigest()


def token_starts(text: str) -> np.ndarray:
    """Where each token of ``text`` starts, and its length at the end."""
    codes = np.frombuffer(text.encode("utf-32-le"), "<u4")
    letter = ((codes | 32) - 97) < 26
    inside = letter[1:] & letter[:-1]
    return np.concatenate([[0], np.flatnonzero(~inside) + 1, [len(text)]]) if text else np.zeros(1, np.int64)


def choose(text: str, key: str, seed: int, plain: int, spm: int) -> tuple[int, str, int, int]:
    """Token count, form and the two places to cut; ``plain`` and ``spm`` are percentages."""
    starts = token_starts(text)
    n = len(starts) - 1
    first, second, form, order = struct.unpack(">4I", hashlib.sha256(f"{seed}:{key}".encode()).digest()[:16])
    low, high = sorted((first % (n + 1), second % (n + 1)))
    if not text or any(s in text for s in SENTINELS) or form % 100 >= 100 - plain:
        return n, "plain", 0, 0
    return n, "spm" if order % 100 < spm else "psm", int(starts[low]), int(starts[high])


def rearranged(text: str, form: str, low: int, high: int) -> PieceTable:
    table = PieceTable(text)
    if form in ORDERS:
        table.cut((low, high))
        table.append_sentinels()
        table.arrange(ORDERS[form])
    return table


def restored(output: str, form: str) -> str | None:
    """The text that ``rearranged`` made ``output`` of; None if the sentinels of ``form`` are not there."""
    table = PieceTable(output)
    if form in ORDERS:
        order, places, end = ORDERS[form], [], 0
        for sentinel in (SENTINELS[i - 3] for i in order if i >= 3):
            start = output.find(sentinel, end)
            if start < 0:
                return None
            end = start + len(sentinel)
            places += [start, end]
        # The output starts with a sentinel, so the first cut would leave an empty piece before it.
        table.cut(places[1:])
        table.arrange(np.argsort(order))
        del table.pieces[3:]
    return "".join(table.spans())


ARRANGED = "struct<n: bigint, form: string, prefix_chars: bigint, middle_chars: bigint, text: string, sha256: string>"


def fill_in_middle(text: Column, key: Column, seed: int = 1, plain: int = 10, spm: int = 20) -> Column:
    """``text`` rearranged: token count ``n``, ``form``, sizes of prefix and middle, new ``text`` and its digest.

    ``plain`` is the percentage of texts that stay as they are, ``spm`` that of
    the others whose suffix comes first. The sizes are null for plain texts.
    """

    @F.arrow_udf(ARRANGED)
    def arrange(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, keys in batches:
            rows = []
            for own, name in zip(texts, keys):
                whole = own.as_py() or ""
                n, form, low, high = choose(whole, name.as_py() or "", seed, plain, spm)
                table = rearranged(whole, form, low, high)
                sizes = (None, None) if form == "plain" else (low, high - low)
                rows.append((n, form, *sizes, "".join(table.spans()), table.sha256()))
            types = (pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.string())
            columns = zip(*rows) if rows else [()] * len(types)
            names = ("n", "form", "prefix_chars", "middle_chars", "text", "sha256")
            yield pa.StructArray.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

    return arrange(text, key.cast("string"))


def restore(text: Column, form: Column) -> Column:
    """The original text of a rearranged one; null where ``text`` is null or lacks the sentinels of ``form``."""

    @F.arrow_udf("string")
    def undo(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, forms in batches:
            pairs = zip(texts, forms)
            yield pa.array([restored(t.as_py(), f.as_py()) if t.is_valid else None for t, f in pairs], pa.string())

    return undo(text, form)
