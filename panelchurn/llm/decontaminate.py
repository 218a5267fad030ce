"""Benchmark items that leaked into texts, whole or with a few edits.

An item of n characters may differ from the text by up to ``error_share * n``
edits, say k. Cut into k + 1 pieces, at least one of them must occur in the
text unchanged. One automaton finds the pieces of all items in a single pass
over a text; around each hit, Myers' bit-parallel distance decides.

Case and runs of white space don't count. Items too short for an edit must stand
between word boundaries, where the script has any. An item of a single word is
no proof of a leak and is left out, as are null ones; in scripts without spaces,
each four characters count as a word. Null and empty texts have no leaks, and an
empty benchmark leaves every text clean.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StructField, StructType

ERROR_SHARE = 0.1
#: Thai, Lao, Myanmar, Khmer, Japanese syllables and Chinese characters: scripts that set no spaces between words.
UNSPACED = "\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\U00020000-\U0003ffff"
WORD = re.compile(rf"[{UNSPACED}]{{1,4}}|\d+|[^\W\d_{UNSPACED}]+")
SPACED_LETTER = re.compile(rf"[^\W_{UNSPACED}]")
#: Characters of benchmark text that executors hold at once; a larger benchmark is searched in several blocks.
BLOCK_CHARS = 4_000_000

LEAKS = ArrayType(StructType([StructField("item_id", LongType()), StructField("distance", IntegerType())]))
LEAKS_ARROW = pa.list_(pa.struct([("item_id", pa.int64()), ("distance", pa.int32())]))


def normalized(text: str) -> str:
    return " ".join(text.lower().split())


def cut(text: str, pieces: int) -> list[tuple[int, str]]:
    """``text`` in ``pieces`` parts of nearly equal length, each with its offset."""
    bounds = [len(text) * i // pieces for i in range(pieces + 1)]
    return [(a, text[a:b]) for a, b in zip(bounds, bounds[1:])]


def has_words(text: str) -> bool:
    """Whether ``text`` has two words at least."""
    words = WORD.finditer(text)
    return next(words, None) is not None and next(words, None) is not None


def _stands_alone(text: str, start: int, end: int) -> bool:
    """Whether no word goes on over either end of ``text[start:end]``."""
    return not any(0 < at < len(text) and all(map(SPACED_LETTER.match, text[at - 1 : at + 1])) for at in (start, end))


class Item:
    """One benchmark item, ready to be compared with a stretch of text."""

    def __init__(self, item_id: int, text: str, error_share: float):
        self.item_id, self.text = item_id, text
        self.budget = int(len(text) * error_share)
        # Of twice as many pieces, each edit spoils one at most.
        self.halves = [part for _, part in cut(text, 2 * (self.budget + 1))]
        self.places: dict[str, int] = {}
        for at, char in enumerate(text):
            self.places[char] = self.places.get(char, 0) | 1 << at

    def distance(self, text: str) -> int | None:
        """Fewest edits between the item and any stretch of ``text``; None beyond the budget."""
        spoiled = 0
        for half in self.halves:
            spoiled += half not in text
            if spoiled > self.budget:
                return None
        every = (1 << len(self.text)) - 1
        last = 1 << (len(self.text) - 1)
        up, down, edits = every, 0, len(self.text)
        best = edits
        for char in text:
            same = self.places.get(char, 0)
            vertical = same | down
            diagonal = (((same & up) + up) ^ up) | same
            rise = down | (every & ~(diagonal | up))
            fall = up & diagonal
            edits += bool(rise & last) - bool(fall & last)
            best = min(best, edits)
            rise = rise << 1 & every
            fall = fall << 1 & every
            up = fall | (every & ~(vertical | rise))
            down = rise & vertical
        return best if best <= self.budget else None


class Matcher:
    """An automaton over the pieces of all items."""

    def __init__(self, items: list[tuple[int, str]], error_share: float):
        self.items = [Item(item_id, text, error_share) for item_id, text in items]
        pieces: dict[str, list[tuple[int, int]]] = {}
        for number, item in enumerate(self.items):
            for offset, piece in cut(item.text, item.budget + 1):
                pieces.setdefault(piece, []).append((number, offset + len(piece)))
        self.pieces = ahocorasick.Automaton()
        for piece, places in pieces.items():
            self.pieces.add_word(piece, places)
        self.pieces.make_automaton()

    def leaks(self, text: str) -> list[dict]:
        """Items found in ``text`` with their distance, by item id."""
        text = normalized(text)
        found: dict[int, int] = {}
        tried = set()
        for end, places in self.pieces.iter(text):
            for number, reach in places:
                start = end + 1 - reach
                if (number, start) in tried or found.get(number) == 0:
                    continue
                tried.add((number, start))
                item = self.items[number]
                if not item.budget and not _stands_alone(text, start, end + 1):
                    continue
                edits = item.distance(text[max(0, start - item.budget) : start + len(item.text) + item.budget])
                if edits is not None:
                    found[number] = min(edits, found.get(number, edits))
        pairs = sorted((self.items[number].item_id, edits) for number, edits in found.items())
        return [{"item_id": item_id, "distance": edits} for item_id, edits in pairs]


def leaks_column(benchmark: DataFrame, text: Column, item_id: str = "item_id", item_text: str = "text",
                 error_share: float = ERROR_SHARE, block_chars: int = BLOCK_CHARS) -> Column:
    """Array of the benchmark items that ``text`` holds, each with its edit distance."""
    items = benchmark.select(F.col(item_id).cast("long").alias("id"), F.col(item_text).alias("text")).where("text is not null")
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = -(-chars // block_chars)
    columns = []
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == block).collect()
        texts = sorted({(row.id if row.id is not None else -1, normalized(row.text)) for row in rows})
        columns.append(_search([(i, t) for i, t in texts if has_words(t)], benchmark, error_share)(text))
    return F.concat(*columns) if columns else F.lit(None).cast(LEAKS)


def _search(items: list[tuple[int, str]], benchmark: DataFrame, error_share: float):
    shared = benchmark.sparkSession.sparkContext.broadcast(items)

    @F.arrow_udf(LEAKS)
    def search(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        matcher = Matcher(shared.value, error_share) if shared.value else None
        for texts in batches:
            yield pa.array([matcher.leaks(t) if t and matcher else [] for t in texts.to_pylist()], LEAKS_ARROW)

    return search


def find_leaks(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """One row per document and leaked item: the document's id, ``item_id`` and ``distance``."""
    found = docs.select(id_column, leaks_column(benchmark, F.col(text), **options).alias("leaks"))
    return found.select(id_column, F.explode("leaks").alias("leak")).select(id_column, "leak.*")


def without_leaks(docs: DataFrame, benchmark: DataFrame, text: str = "text", **options) -> DataFrame:
    """The rows of ``docs`` whose text holds no benchmark item, as they are."""
    return docs.where(F.coalesce(F.size(leaks_column(benchmark, F.col(text), **options)), F.lit(0)) <= 0)
