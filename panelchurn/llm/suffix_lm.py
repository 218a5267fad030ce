"""A probabilistic suffix tree over the characters of a corpus, and the log-probability it gives to texts.

The next byte depends on the longest context in the tree, of ``DEPTH`` bytes at
most. A context is in the tree if it occurs ``MIN_COUNT`` times and its next-byte
distribution diverges from that of the context one byte shorter; its own counts
are smoothed with that distribution. Neither condition depends on the size of
the corpus, so the tree grows with it.

No process holds the tree. Each block lists its distinct contexts with their
next bytes, and the lists are split by the last three bytes of the context. All
that the chances after such contexts depend on then lies in one part, but for
those of the shortest contexts, which every part gets. The chances travel back
to the blocks that asked for them.

Texts are read once into blocks: distinct words, and each text as positions in
that list. Words are counted like contexts: each block's distinct words move once,
in packed lists by the word's checksum, and only their totals travel back. Both
models score a block where it lies.

Texts are their words in lower case (A-Z only) and an end mark. Null and empty
texts are the end mark alone. Rows without an id are scored like others.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelchurn.sources.storage import new_run_folder

#: Bytes of the longest context; with the next byte it fills a 64-bit number. Contexts up to ``ROOT_DEPTH`` are shared by all parts.
DEPTH = 7
ROOT_DEPTH = 2
MIN_COUNT = 5
#: Log-likelihood in nats that a context must gain over the shorter one, and the weight of the shorter one's distribution.
MIN_GAIN = 10.0
PRIOR = 4.0
END = b"\n"
#: Tokens in a block; a longer text makes a block of its own. Bytes scored at once, and in one row of the scored matrix.
BLOCK_TOKENS = 4_000_000
SCORED_BYTES = 2_000_000
#: Parts of the tree besides one for each block.
PARTS = 32

BLOCK_SCHEMA = """block long, ids array<long>, held_out array<boolean>, sizes array<int>, tokens binary,
    words array<binary>, counts array<int>"""
SCORE_SCHEMA = "id long, held_out boolean, n_tokens long, n_known long, base_sum double, score double"
LIST_SCHEMA = "part int, block long, size int, grams binary, counts binary"
WORD_SCHEMA = "part int, block long, size int, bytes int, words binary, counts binary"
TOTAL_SCHEMA = "part int, block long, totals binary, n_distinct long"
CHANCE_SCHEMA = "part int, block long, chances binary"


def text_blocks(docs: DataFrame, held_out: Column, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` as blocks of texts over a shared list of words; ``counts`` leaves the held-out texts out."""

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get().partitionId()
        number = 0
        block = _Block()
        for batch in batches:
            for doc, held, text in zip(*(c.to_pylist() for c in batch.columns)):
                block.add(doc, bool(held), text)
                if block.size >= BLOCK_TOKENS:
                    yield block.row(task << 32 | number)
                    number, block = number + 1, _Block()
        if block.ids:
            yield block.row(task << 32 | number)

    columns = [F.col(id_column).cast("long"), held_out.alias("held_out"), F.col(text).cast("binary")]
    return docs.select(*columns).mapInArrow(blocks, BLOCK_SCHEMA)


class _Block:
    def __init__(self):
        self.ids, self.held_out, self.tokens, self.size = [], [], [], 0
        self.places = {END: 0}

    def add(self, doc: int | None, held: bool, text: bytes | None) -> None:
        places = self.places
        tokens = [places.setdefault(word, len(places)) for word in (text or b"").lower().split()]
        self.tokens.append(np.array([*tokens, 0], np.int32))
        self.ids.append(doc)
        self.held_out.append(held)
        self.size += len(tokens) + 1

    def row(self, number: int) -> pa.RecordBatch:
        learnt = [t for t, held in zip(self.tokens, self.held_out) if not held] or [np.zeros(0, np.int32)]
        counts = np.bincount(np.concatenate(learnt), minlength=len(self.places))
        return pa.RecordBatch.from_pydict({
            "block": pa.array([number]),
            "ids": pa.array([self.ids], pa.list_(pa.int64())),
            "held_out": pa.array([self.held_out], pa.list_(pa.bool_())),
            "sizes": pa.array([[len(t) for t in self.tokens]], pa.list_(pa.int32())),
            "tokens": pa.array([_packed(np.concatenate(self.tokens))], pa.binary()),
            "words": pa.array([list(self.places)], pa.list_(pa.binary())),
            "counts": pa.array([counts], pa.list_(pa.int32())),
        })


def _packed(values: np.ndarray) -> bytes:
    """Numbers compressed byte by byte place, as their high bytes hardly differ."""
    return pa.compress(values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes(), "zstd", asbytes=True)


def _unpacked(packed: pa.Buffer, size: int, kind: type = np.int32) -> np.ndarray:
    width = np.dtype(kind).itemsize
    places = np.frombuffer(pa.decompress(packed, width * size, "zstd"), np.uint8)
    return np.ascontiguousarray(places.reshape(width, -1).T).view(kind).ravel()


def _text_grams(batch: pa.RecordBatch, row: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """The texts of a block, some at a time: their numbers, their lengths in bytes and the joined grams."""
    words = batch.column("words")[row].as_py()
    ends = np.cumsum(batch.column("sizes")[row].values.to_numpy())
    tokens = _unpacked(batch.column("tokens")[row].as_buffer(), ends[-1])
    numbers, parts, size = [], [], 0
    for number, end in enumerate(ends):
        begin = ends[number - 1] if number else 0
        parts.append(b" ".join([words[t] for t in tokens[begin : end - 1].tolist()]) + END)
        numbers.append(number)
        size += len(parts[-1])
        if size >= SCORED_BYTES or number == len(ends) - 1:
            yield np.array(numbers), np.array([len(p) for p in parts]), grams(parts)
            numbers, parts, size = [], [], 0


def grams(texts: list[bytes]) -> np.ndarray:
    """Each byte of the texts with the ``DEPTH`` before it, the nearest in the highest place and the byte itself in the lowest.

    End marks stand before a text. Sorted grams have equal contexts side by side, whatever their length.
    """
    stream = np.frombuffer(b"".join(END * DEPTH + t for t in texts), np.uint8)
    result = stream[DEPTH:].astype(np.uint64)
    for back in range(1, DEPTH + 1):
        result |= stream[DEPTH - back : len(stream) - back].astype(np.uint64) << np.uint64(64 - 8 * back)
    inside = np.ones(len(stream), bool)
    starts = np.cumsum([0, *(len(t) + DEPTH for t in texts[:-1])])
    inside[(starts[:, None] + np.arange(DEPTH)).ravel()] = False
    return result[inside[DEPTH:]]


def _added(lists: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct grams in order, with the sums of their counts. Empties ``lists``, so that their memory is free while sorting."""
    grams, counts = map(np.concatenate, zip(*lists))
    lists.clear()
    order = np.argsort(grams, kind="stable")  # fast where sorted lists follow each other
    grams = grams[order]
    counts = counts[order]
    del order
    first = np.flatnonzero(np.concatenate([np.ones(min(len(grams), 1), bool), grams[1:] != grams[:-1]]))
    return grams[first], np.add.reduceat(counts, first, dtype=counts.dtype) if len(first) else counts


def _merged(lists: Iterator[tuple[np.ndarray, np.ndarray]], kind: type = np.int64) -> tuple[np.ndarray, np.ndarray]:
    """Lists of grams and counts as one, with counts of a ``kind``; few are held at a time."""
    held, known, size = [(np.zeros(0, np.uint64), np.zeros(0, kind))], 0, 0
    for grams, counts in lists:
        held.append((grams, counts.astype(kind)))
        size += len(grams)
        if size > max(known, 1_000_000):
            del grams, counts
            held.append(_added(held))
            known, size = len(held[0][0]), 0
    return _added(held) if len(held) > 1 else held[0]


def _block_grams(batch: pa.RecordBatch, row: int, only_roots: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """The distinct grams of a block's texts, or their roots, and how often the learnt ones hold them."""
    learnt = ~np.array(batch.column("held_out")[row].as_py(), bool)

    def lists() -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for numbers, sizes, own in _text_grams(batch, row):
            own, counted = _root(own) if only_roots else own, np.repeat(learnt[numbers], sizes)
            yield np.unique(own[counted], return_counts=True)
            others = np.unique(own[~counted])
            yield others, np.zeros(len(others), np.int64)

    return _merged(lists(), np.int32)  # a block's own counts are small


def _part(grams: np.ndarray, parts: int) -> np.ndarray:
    """Which part of the tree holds each gram, by the three bytes before the last."""
    mixed = (grams >> np.uint64(40)) * np.uint64(0x9E3779B1) & np.uint64(0xFFFFFFFF)
    return (mixed * np.uint64(parts) >> np.uint64(32)).astype(np.int32)


def _root(grams: np.ndarray) -> np.ndarray:
    """The grams with all but the ``ROOT_DEPTH`` nearest bytes of context left out."""
    return grams & np.uint64(2**64 - 256 ** (8 - ROOT_DEPTH) + 255)


def _count_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(batch.num_rows):
            roots, counts = _block_grams(batch, row, only_roots=True)
            yield pa.RecordBatch.from_arrays([pa.array(roots.view(np.int64)), pa.array(counts, pa.int64())], ["gram", "n"])


def chances(grams: np.ndarray, counts: np.ndarray, before: np.ndarray, depths: range) -> np.ndarray:
    """Probability of each gram's last byte after its longest context in the tree.

    ``grams`` are distinct and in order, and hold all that occur after their
    contexts of the ``depths``; ``before`` is the probability after shorter ones.
    """
    for depth in depths:
        bounds = np.zeros(len(grams), np.uint64)
        if depth and len(grams):
            contexts = grams >> np.uint64(64 - 8 * depth)
            bounds[1:] = np.cumsum(contexts[1:] != contexts[:-1])
        pairs, first, place = np.unique(bounds << np.uint64(8) | grams & np.uint64(255), return_index=True, return_inverse=True)
        context = (pairs >> np.uint64(8)).astype(np.int64)
        n, shorter = np.bincount(place, counts, len(pairs)), before[first]
        total = np.bincount(context, n)
        share = n / np.maximum(total, 1)[context]
        gain = np.bincount(context, n * np.log(np.where(n > 0, share / shorter, 1)))
        kept = (total >= MIN_COUNT) & (gain >= MIN_GAIN) if depth else total >= 0
        before = np.where(kept[context], (n + PRIOR * shorter) / (total[context] + PRIOR), shorter)[place]
    return before


def gram_chances(blocks: DataFrame, parts: int) -> DataFrame:
    """For each block, ``chances``: by part of the tree, log10 of the probabilities of the block's distinct grams."""
    spark = blocks.sparkSession
    texts = blocks.select("block", "held_out", "sizes", "tokens", "words")
    counted = texts.mapInArrow(_count_roots, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n")).toPandas()
    # At most 256 ** 3 of them, whatever the corpus.
    roots, counts = _added([(counted["gram"].to_numpy(np.int64).view(np.uint64), counted["n"].to_numpy(np.int64))])
    shared = spark.sparkContext.broadcast((roots, chances(roots, counts, np.full(len(roots), 1 / 256), range(ROOT_DEPTH + 1))))

    def lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                distinct, counts = _block_grams(batch, row)
                part = _part(distinct, parts)
                order = np.argsort(part, kind="stable")
                found, begin = np.unique(part[order], return_index=True)
                own = [(distinct[o], counts[o]) for o in np.split(order, begin[1:])]
                yield pa.RecordBatch.from_arrays([
                    pa.array(found), pa.array([batch.column("block")[row].as_py()] * len(found)),
                    pa.array([len(g) for g, _ in own], pa.int32()),
                    pa.array([_packed(np.diff(g, prepend=np.uint64(0))) for g, _ in own], pa.binary()),
                    pa.array([_packed(n.astype(np.int32)) for _, n in own], pa.binary()),
                ], ["part", "block", "size", "grams", "counts"])

    def part_chances(table: pa.Table) -> pa.Table:
        sizes = table["size"].to_pylist()

        def listed(row: int) -> np.ndarray:
            return np.cumsum(_unpacked(table["grams"][row].as_buffer(), sizes[row], np.uint64), dtype=np.uint64)

        known, counts = _merged(
            (listed(row), _unpacked(table["counts"][row].as_buffer(), size)) for row, size in enumerate(sizes))
        roots, before = shared.value
        after = chances(known, counts, before[np.searchsorted(roots, _root(known))], range(ROOT_DEPTH + 1, DEPTH + 1))
        after = np.log10(after).astype(np.float32)
        packed = [_packed(after[np.searchsorted(known, listed(row))]) for row in range(len(sizes))]
        return pa.table([table["part"], table["block"], pa.array(packed, pa.binary())], ["part", "block", "chances"])

    parted = texts.mapInArrow(lists, LIST_SCHEMA).groupBy("part").applyInArrow(part_chances, CHANCE_SCHEMA)
    return parted.groupBy("block").agg(F.collect_list(F.struct("part", "chances")).alias("chances"), F.lit(parts).alias("parts"))


def _gathered(part: np.ndarray, lists: pa.Array, name: str, kind: type) -> np.ndarray:
    """One value for each entry of ``part``, from packed lists of the values of each part."""
    order, sizes = np.argsort(part, kind="stable"), np.bincount(part)
    begin = np.cumsum(sizes) - sizes
    out = np.empty(len(part), kind)
    for own in lists:
        at = own["part"].as_py()
        out[order[begin[at] : begin[at] + sizes[at]]] = _unpacked(own[name].as_buffer(), sizes[at], kind)
    return out


def _tree_scores(batch: pa.RecordBatch, row: int) -> np.ndarray:
    """log10 of the probability of each text of a block, from the block's ``chances``."""
    distinct, _ = _block_grams(batch, row)
    chance = _gathered(_part(distinct, batch.column("parts")[row].as_py()), batch.column("chances")[row].values, "chances", np.float32)
    score = np.zeros(len(batch.column("sizes")[row]))
    for numbers, lengths, own in _text_grams(batch, row):
        found, place = np.unique(own, return_inverse=True)
        each = chance[np.searchsorted(distinct, found)].astype(np.float64)[place]
        score[numbers] = np.add.reduceat(each, np.cumsum(lengths) - lengths)
    return score


def _word_part(words: list[bytes], parts: int) -> np.ndarray:
    return (np.fromiter(map(zlib.crc32, words), np.uint32, len(words)) % np.uint32(parts)).astype(np.int32)


def _word_lists(parts: int):
    def lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                words, counts = batch.column("words")[row].as_py(), batch.column("counts")[row].values.to_numpy()
                part = _word_part(words, parts)
                order = np.argsort(part, kind="stable")
                found, begin = np.unique(part[order], return_index=True)
                own = np.split(order, begin[1:])
                joined = [b" ".join([words[at] for at in places.tolist()]) for places in own]
                yield pa.RecordBatch.from_arrays([
                    pa.array(found), pa.array([batch.column("block")[row].as_py()] * len(found)),
                    pa.array([len(places) for places in own], pa.int32()), pa.array([len(j) for j in joined], pa.int32()),
                    pa.array([pa.compress(j, "zstd", asbytes=True) for j in joined], pa.binary()),
                    pa.array([_packed(counts[places]) for places in own], pa.binary()),
                ], ["part", "block", "size", "bytes", "words", "counts"])

    return lists


def _word_totals(table: pa.Table) -> pa.Table:
    """For each block's list of words in one part, their counts over all blocks; the first row has the number of words that occur."""
    sizes = table["size"].to_pylist()
    words = pa.chunked_array([
        pa.array(pa.decompress(packed.as_buffer(), size.as_py(), "zstd", asbytes=True).split(b" "), pa.binary())
        for packed, size in zip(table["words"], table["bytes"])])
    place = pc.dictionary_encode(words).unify_dictionaries().combine_chunks().indices.to_numpy()
    counts = np.concatenate([_unpacked(packed.as_buffer(), size) for packed, size in zip(table["counts"], sizes)])
    totals = np.bincount(place, counts).astype(np.int64)
    lists = np.split(totals[place], np.cumsum(sizes)[:-1])
    return pa.table([
        table["part"], table["block"], pa.array([_packed(own) for own in lists], pa.binary()),
        pa.array([np.count_nonzero(totals), *[0] * (len(sizes) - 1)], pa.int64()),
    ], ["part", "block", "totals", "n_distinct"])


def word_counts(blocks: DataFrame, parts: int) -> DataFrame:
    """For each block, ``totals``: by part, how often all learnt texts hold its words; ``n_distinct`` adds up to the number of distinct words."""
    lists = blocks.select("block", "words", "counts").mapInArrow(_word_lists(parts), WORD_SCHEMA)
    return lists.groupBy("part").applyInArrow(_word_totals, TOTAL_SCHEMA).groupBy("block").agg(
        F.collect_list(F.struct("part", "totals")).alias("totals"), F.sum("n_distinct").alias("n_distinct"))


def _scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of each block's texts, with sums over their words and bytes."""
    for batch in batches:
        for row in range(batch.num_rows):
            sizes = batch.column("sizes")[row].values.to_numpy()
            starts = np.cumsum(sizes) - sizes
            part = _word_part(batch.column("words")[row].as_py(), batch.column("parts")[row].as_py())
            counts = _gathered(part, batch.column("totals")[row].values, "totals", np.int64)
            tokens = _unpacked(batch.column("tokens")[row].as_buffer(), sizes.sum())
            yield pa.RecordBatch.from_arrays([
                batch.column("ids")[row].values, batch.column("held_out")[row].values, pa.array(sizes, pa.int64()),
                pa.array(np.add.reduceat((counts > 0)[tokens].astype(np.int64), starts)),
                pa.array(np.add.reduceat(np.log10(counts + 0.5)[tokens], starts)), pa.array(_tree_scores(batch, row)),
            ], ["id", "held_out", "n_tokens", "n_known", "base_sum", "score"])


def score_texts(docs: DataFrame, held_out: Column, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """The log10-probability of each text, under the suffix tree and under single words.

    Both learn from the rows where ``held_out`` is not true. Columns: the id,
    ``held_out``, ``n_tokens``, ``n_known`` (tokens that the learnt texts hold),
    ``train_tokens``, ``base_score`` (single words, half a count added to each) and ``score``.
    """
    spark = docs.sparkSession
    path = new_run_folder(spark, "text-blocks")
    text_blocks(docs, held_out, id_column, text).write.option("compression", "zstd").parquet(path)
    blocks = spark.read.parquet(path)
    parts = PARTS + blocks.count()
    known = word_counts(blocks, parts).checkpoint()
    distinct = known.agg(F.sum("n_distinct")).first()[0] or 0
    tokens = blocks.agg(F.sum(F.aggregate("counts", F.lit(0).cast("long"), lambda a, c: a + c))).first()[0] or 0

    joined = blocks.drop("counts").join(known.drop("n_distinct"), "block").join(gram_chances(blocks, parts), "block")
    scored = joined.mapInArrow(_scores, SCORE_SCHEMA)
    base = F.col("base_sum") - F.col("n_tokens") * float(np.log10(tokens + 0.5 * (distinct + 1)))
    return scored.select(
        F.col("id").alias(id_column), "held_out", "n_tokens", "n_known",
        F.lit(tokens).cast("long").alias("train_tokens"), base.alias("base_score"), "score")
