"""Removal of lines that many documents share, as one keep bitmap per document.

Each line of at least ``min_chars`` code points becomes a row of its 128-bit
hash, document and position. The rows are range-partitioned by hash and
document and sorted, so every partition streams through runs of equal lines
with the largest document id first: that one keeps its lines, and the others
lose theirs once ``min_docs`` documents are seen. A very common line fills
several partitions; what each knows of its first and last run is summed up in
two rows at most, which decide the runs that partitions share.

Lines compare without ASCII white space at both ends and with A-Z in lower
case. A null or empty text is one empty line. Rows without an id count as one
document with the smallest id; rows that repeat an id are one document.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, IntegerType, StringType, StructField, StructType

from panelchurn.sources.storage import ensure_checkpoint_dir

NO_ID = -(2**63)
ROW = ("high", "low", "doc", "version", "line", "n_lines")
LINES_SCHEMA = "high long, low long, doc long, version long, line long, n_lines long"
#: Kinds of rows that a partition returns: a line to drop, a line of a run shared with
#: another partition, and the number of documents (in ``line``) and largest id of such a run.
DROP, OPEN, SUMMARY = 0, 1, 2


def long_line_keys(text: bytes, min_chars: int) -> tuple[int, list[tuple[int, bytes]]]:
    """The number of lines, and position and comparison key of each line that is long enough."""
    lines = text.split(b"\n")
    keys = []
    for at, line in enumerate(lines):
        key = line.strip()
        if len(key) >= min_chars and (key.isascii() or len(key.decode("utf-8", "replace")) >= min_chars):
            keys.append((at, key.lower()))
    return len(lines), keys


def _line_rows(docs: DataFrame, min_chars: int) -> DataFrame:
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes, owner, line, n_lines = [], [], [], []
            for row, text in enumerate(batch.column("text").to_pylist()):
                n, keys = long_line_keys(text or b"", min_chars)
                for at, key in keys:
                    hashes.append(xxhash.xxh3_128_digest(key))
                    owner.append(row)
                    line.append(at)
                    n_lines.append(n)
            pairs = np.frombuffer(b"".join(hashes), np.int64).reshape(-1, 2)
            owner = np.array(owner, np.int64)
            ids = [batch.column(c).to_numpy(zero_copy_only=False)[owner] for c in ("doc", "version")]
            columns = [pairs[:, 0], pairs[:, 1], *ids, np.array(line, np.int64), np.array(n_lines, np.int64)]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], list(ROW))

    return docs.mapInArrow(rows, LINES_SCHEMA)


class _Run:
    """The run of equal lines that a partition is reading; ``first`` if it may have begun in an earlier one."""

    def __init__(self, rows: np.ndarray, first: bool):
        self.key, self.owner, self.first = (rows[0, 0], rows[0, 1]), rows[0, 2], first
        self.docs, self.last, self.held = 0, None, []

    def add(self, rows: np.ndarray, min_docs: int) -> Iterator[tuple[int, np.ndarray]]:
        """Take more rows of the run; return those that are decided, with their kind."""
        doc = rows[:, 2]
        self.docs += int((np.diff(doc) != 0).sum()) + (self.last is None or doc[0] != self.last)
        self.last = doc[-1]
        if self.first:
            yield OPEN, rows
            return
        self.held.append(rows[doc != self.owner])
        if self.docs >= min_docs:
            yield from ((DROP, held) for held in self.held)
            self.held = []

    def leave_open(self) -> Iterator[tuple[int, np.ndarray]]:
        """The partition ends here, and the run may go on in the next."""
        yield from ((OPEN, held) for held in self.held)
        yield from self.summary()

    def summary(self) -> Iterator[tuple[int, np.ndarray]]:
        yield SUMMARY, np.array([[*self.key, self.owner, 0, self.docs, 0]], np.int64)


def mark_runs(blocks: Iterator[np.ndarray], min_docs: int) -> Iterator[tuple[int, np.ndarray]]:
    """Decide the lines of one partition, whose rows (``ROW``) come sorted in blocks."""
    run = None
    for rows in blocks:
        if not len(rows):
            continue
        starts = np.flatnonzero(np.r_[True, (np.diff(rows[:, 0]) != 0) | (np.diff(rows[:, 1]) != 0)])
        ends = np.r_[starts[1:], len(rows)]
        if run is None or run.key != (rows[0, 0], rows[0, 1]):
            if run is not None and run.first:
                yield from run.summary()
            run = _Run(rows, first=run is None)
        yield from run.add(rows[: ends[0]], min_docs)
        if len(starts) == 1:
            continue
        if run.first:
            yield from run.summary()
        # Runs that begin and end inside the block.
        inner = rows[starts[1] : starts[-1]]
        if len(inner):
            begin, size = starts[1:-1] - starts[1], ends[1:-1] - starts[1:-1]
            new_doc = np.r_[True, np.diff(inner[:, 2]) != 0]
            new_doc[begin] = True
            common = np.add.reduceat(new_doc.astype(np.int64), begin) >= min_docs
            yield DROP, inner[np.repeat(common, size) & (inner[:, 2] != np.repeat(inner[begin, 2], size))]
        run = _Run(rows[starts[-1] :], first=False)
        yield from run.add(rows[starts[-1] :], min_docs)
    if run is not None:
        yield from run.leave_open()


def _marks(lines: DataFrame, min_docs: int) -> DataFrame:
    def marks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = (np.column_stack([c.to_numpy(zero_copy_only=False) for c in b.columns]) for b in batches if b.num_rows)
        for kind, rows in mark_runs(blocks, min_docs):
            if len(rows):
                columns = [*rows.T, np.full(len(rows), kind)]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], [*ROW, "kind"])

    return lines.mapInArrow(marks, LINES_SCHEMA + ", kind long")


@F.arrow_udf(BinaryType())
def _bitmap(dropped: pa.Array, n_lines: pa.Array) -> pa.Array:
    maps = []
    for lines, n in zip(dropped, n_lines.to_pylist()):
        keep = np.ones(n, bool)
        keep[lines.values.to_numpy()] = False
        maps.append(zlib.compress(np.packbits(keep).tobytes()))
    return pa.array(maps, pa.binary())


def _identity(id_column: str, text: str) -> list[Column]:
    return [F.coalesce(F.col(id_column).cast("long"), F.lit(NO_ID)).alias("doc"), F.xxhash64(text).alias("version")]


def keep_bitmaps(docs: DataFrame, min_chars: int = 40, min_docs: int = 5, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document that loses lines: ``doc``, ``version`` (hash of its text), ``n_lines``, ``keep``.

    ``keep`` is a zlib-compressed bitmap with one bit per line, the first line
    in the highest bit; a line whose bit is 1 stays.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    lines = _line_rows(docs.select(*_identity(id_column, text), F.col(text).cast("binary").alias("text")), min_chars)
    order = ["high", "low", F.desc("doc")]
    # Stored, as the partitioning reads its input twice: for the bounds and for the rows.
    ranged = lines.checkpoint().repartitionByRange(*order).sortWithinPartitions(*order, "version", "line")
    marks = _marks(ranged, min_docs).checkpoint()
    # Two rows a partition at most, so their sums can go to all executors.
    shared = (
        marks.where(F.col("kind") == SUMMARY)
        .groupBy("high", "low").agg(F.sum("line").alias("docs"), F.max("doc").alias("owner"))
    )
    decided = marks.where(F.col("kind") == DROP).select(*ROW)
    late = (
        marks.where(F.col("kind") == OPEN).join(F.broadcast(shared), ["high", "low"])
        .where((F.col("docs") >= min_docs) & (F.col("doc") != F.col("owner"))).select(*ROW)
    )
    return (
        decided.unionByName(late).groupBy("doc", "version", "n_lines")
        .agg(F.collect_set("line").alias("lines"))
        .select("doc", "version", "n_lines", _bitmap("lines", "n_lines").alias("keep"))
    )


@F.arrow_udf(StructType([StructField("text", StringType()), StructField("n_dropped", IntegerType())]))
def _kept(texts: pa.Array, bitmaps: pa.Array) -> pa.Array:
    kept, dropped = [], []
    for text, bitmap in zip(texts.to_pylist(), bitmaps.to_pylist()):
        if bitmap is None:
            kept.append(None)
            dropped.append(0)
            continue
        lines = text.split("\n")
        keep = np.unpackbits(np.frombuffer(zlib.decompress(bitmap), np.uint8), count=len(lines))
        kept.append("\n".join(line for line, stays in zip(lines, keep) if stays))
        dropped.append(len(lines) - int(keep.sum()))
    return pa.StructArray.from_arrays([pa.array(kept, pa.string()), pa.array(dropped, pa.int32())], ["text", "n_dropped"])


def apply_bitmaps(docs: DataFrame, bitmaps: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with only the kept lines in its text column, and the new struct column ``line_dedup``.

    The struct holds ``n_lines`` (before dropping) and ``n_dropped``; it
    replaces a column of that name. Only texts that lose lines go through Python.
    """
    doc, version = _identity(id_column, text)
    others = [c for c in docs.columns if c not in (text, "line_dedup")]
    packed = docs.select(F.struct(*others).alias("row"), F.col(text).alias("text"), F.struct(doc, version).alias("key"))
    joined = packed.join(bitmaps.select(F.struct("doc", "version").alias("key"), "keep"), "key", "left")
    whole = F.coalesce("text", F.lit(""))
    n_lines = F.length(whole) - F.length(F.replace(whole, F.lit("\n"), F.lit(""))) + 1
    part = joined.select("row", "text", n_lines.alias("n_lines"), _kept(F.when(F.col("keep").isNotNull(), F.col("text")), F.col("keep")).alias("part"))
    counts = F.struct(F.col("n_lines").cast("long").alias("n_lines"), F.col("part.n_dropped").cast("long").alias("n_dropped"))
    kept = F.coalesce("part.text", "text")
    return part.select(
        *((kept if c == text else F.col("row")[c]).alias(c) for c in docs.columns if c != "line_dedup"), counts.alias("line_dedup"))
