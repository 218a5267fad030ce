"""SimHash fingerprints, and groups of texts whose fingerprints differ in few bits.

Covering locality-sensitive hashing finds the close pairs. Every bit position
gets a vector of ``radius + 1`` bits, and each table keeps the positions whose
vector has an odd overlap with the table's own. For any ``radius`` positions
some table keeps none of them, so two fingerprints that differ only there
share its bucket: no close pair is missed.

Equal fingerprints collapse to one row first. A bucket returns at most one link
per fingerprint instead of all pairs. A bucket with too many fingerprints is split by
further tables over the bits it leaves free, which again miss no close pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from panelchurn.llm.components import connected_components
from panelchurn.sources.storage import ensure_checkpoint_dir

BITS = 64
SEED = 42
#: Fingerprints that one bucket compares with each other; larger ones are split by further tables.
BUCKET = 512
BLOCK = 1 << 15


def text_fingerprint(text: bytes | None, shingle: int) -> int:
    """64-bit SimHash over the text's word shingles; 0 for a text without words."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    grams = map(b" ".join, zip(*(words[i:] for i in range(shingle)))) if len(words) >= shingle else [b" ".join(words)]
    hashes = np.fromiter((xxhash.xxh64_intdigest(g, SEED) for g in grams), np.uint64)
    ones = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), BLOCK):
        octets = hashes[at : at + BLOCK].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, shingle: int = 3, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """The ids of ``docs`` with the long column ``fingerprint``."""

    @F.arrow_udf(LongType())
    def fingerprint(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            values = np.array([text_fingerprint(t, shingle) for t in texts.to_pylist()], np.uint64)
            yield pa.array(values.view(np.int64))

    return docs.select(id_column, fingerprint(F.col(text).cast("binary")).alias("fingerprint"))


def covering_masks(radius: int, fixed: int = 0) -> list[int]:
    """Masks over the bits outside ``fixed``; for any ``radius`` of those bits, one mask has none of them.

    Each mask includes ``fixed``.
    """
    free = [bit for bit in range(BITS) if not fixed >> bit & 1]
    tables = range(1, 2 ** (radius + 1))
    return [
        fixed | sum(1 << bit for at, bit in enumerate(free) if (tables[at % len(tables)] & table).bit_count() & 1)
        for table in tables
    ]


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value


def bucket_links(members: np.ndarray, radius: int) -> list[tuple[int, int]]:
    """Links from each fingerprint to the smallest one it reaches by steps of at most ``radius`` bits."""
    if len(members) == 2:
        a, b = sorted(members.tolist())
        return [(b, a)] if ((a ^ b) & (2**BITS - 1)).bit_count() <= radius else []
    members = np.sort(members)
    near = np.bitwise_count((members[:, None] ^ members[None, :]).view(np.uint64)) <= radius
    left = np.ones(len(members), bool)
    links = []
    for start in range(len(members)):
        if not left[start]:
            continue
        front = np.zeros(len(members), bool)
        front[start] = True
        left[start] = False
        while front.any():
            front = near[front].any(axis=0) & left
            left &= ~front
            links += [(int(m), int(members[start])) for m in members[front]]
    return links


def fingerprint_links(prints: DataFrame, radius: int = 3, bucket: int = BUCKET) -> DataFrame:
    """Links ``a``, ``b`` that connect all of the distinct ``fingerprint`` values within ``radius`` bits.

    Once fewer than ``2 ** radius`` bits are free, further tables need not split
    a bucket; it then has fewer than ``2 ** 2 ** radius`` fingerprints, the least value of ``bucket``.
    """
    bucket = max(bucket, 2 ** 2**radius)
    ensure_checkpoint_dir(prints.sparkSession)

    @F.arrow_udf(ArrayType(StructType([StructField("a", LongType()), StructField("b", LongType())])))
    def links(groups: pa.Array) -> pa.Array:
        found = [[{"a": a, "b": b} for a, b in bucket_links(g.values.to_numpy(), radius)] for g in groups]
        return pa.array(found, pa.list_(pa.struct([("a", pa.int64()), ("b", pa.int64())])))

    masks = {0: covering_masks(radius)}
    todo = prints.select("fingerprint", F.lit(0).cast("long").alias("mask"))
    found = []
    while masks:
        if 0 in masks:
            wider = todo.withColumn("finer", F.explode(F.array(*(F.lit(_signed(m)) for m in masks[0]))))
        else:
            tables = [(_signed(m), _signed(finer)) for m, own in masks.items() for finer in own]
            wider = todo.join(F.broadcast(prints.sparkSession.createDataFrame(tables, "mask long, finer long")), "mask")
        members = wider.select(
            F.col("finer").alias("mask"), F.col("fingerprint").bitwiseAND(F.col("finer")).alias("bucket"), "fingerprint")
        sizes = members.groupBy("mask", "bucket").count().where(F.col("count") > 1).checkpoint()
        large = sizes.where(F.col("count") > bucket)
        small = members.join(sizes.where(F.col("count") <= bucket), ["mask", "bucket"], "left_semi")
        found.append(
            small.groupBy("mask", "bucket").agg(F.collect_list("fingerprint").alias("group"))
            .select(F.explode(links("group")).alias("link")).select("link.*"))
        full = [row.mask & (2**BITS - 1) for row in large.select("mask").distinct().collect()]
        masks = {mask: covering_masks(radius, fixed=mask) for mask in full}
        if masks:
            todo = members.join(large, ["mask", "bucket"], "left_semi").select("fingerprint", "mask").checkpoint()
    every = found[0]
    for more in found[1:]:
        every = every.unionByName(more)
    return every.distinct()


def near_duplicate_groups(prints: DataFrame, radius: int = 3, id_column: str = "doc_id") -> DataFrame:
    """The rows of ``prints`` with ``component_id``, the smallest id reachable by close fingerprints.

    Null ids are passed over when the smallest is chosen; a group with no
    other ids has a null one. Rows that repeat an id stay as they are.
    """
    ensure_checkpoint_dir(prints.sparkSession)
    classes = prints.groupBy("fingerprint").agg(F.min(id_column).alias("smallest")).checkpoint()
    stars = connected_components(fingerprint_links(classes, radius))
    roots = (
        classes.join(stars.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
        .select("fingerprint", F.coalesce("root", "fingerprint").alias("root"), "smallest")
    )
    lowest = roots.groupBy("root").agg(F.min("smallest").alias("component_id"))
    named = roots.join(lowest, "root").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint")


def one_per_group(docs: DataFrame, groups: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """The rows of ``docs`` without those whose group holds a smaller id.

    ``groups`` comes from ``near_duplicate_groups``. Of rows that repeat an id
    one stays. Rows without an id stay, as nothing tells them apart.
    """
    dropped = groups.where(F.col(id_column) != F.col("component_id")).select(id_column).distinct()
    kept = docs.join(dropped, id_column, "left_anti").select(*docs.columns)
    repeated = groups.groupBy(id_column).count().where((F.col("count") > 1) & F.col(id_column).isNotNull()).select(id_column)
    if repeated.isEmpty():
        return kept
    once = kept.join(repeated, id_column, "left_anti")
    return once.unionByName(kept.join(repeated, id_column, "left_semi").dropDuplicates([id_column])).select(*docs.columns)
