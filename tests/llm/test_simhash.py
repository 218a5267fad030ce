"""SimHash fingerprints and groups against all pairs."""

from __future__ import annotations

import random

import pytest
import xxhash

from panelchurn.llm.components import connected_components
from panelchurn.llm.simhash import BITS, covering_masks, fingerprints, near_duplicate_groups, one_per_group, text_fingerprint


def plain_fingerprint(text: str | None) -> int:
    words = [w for w in "".join(c if c not in "\t\n\v\f\r" else " " for c in text or "").split(" ") if w]
    words = ["".join(c.lower() if c.isascii() else c for c in w) for w in words]
    if not words:
        return 0
    grams = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
    return sum(1 << b for b in range(BITS) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints: list[tuple[int, int]], radius: int) -> dict[int, int]:
    group = {i: i for i, _ in prints}
    changed = True
    while changed:
        changed = False
        for i, a in prints:
            for j, b in prints:
                if group[j] < group[i] and (a ^ b).bit_count() <= radius:
                    group[i], changed = group[j], True
    return group


def signed(x: int) -> int:
    return x - 2**64 if x >> 63 else x


def test_fingerprints(docs, texts):
    got = {r.doc_id: r.fingerprint for r in fingerprints(docs).collect()}
    assert got == {i: signed(plain_fingerprint(t)) for i, t in texts}
    assert text_fingerprint(b"", 3) == 0


def test_hash_equals_the_built_in_function(spark):
    row = spark.sql("select xxhash64('one two three') as h").first()
    assert row.h == signed(xxhash.xxh64_intdigest(b"one two three", 42))


@pytest.mark.parametrize(("radius", "fixed"), [(1, 0), (2, 0), (3, 0), (3, 0xFFFF0000FFFF0000)])
def test_some_mask_misses_any_few_bits(radius, fixed):
    rng = random.Random(radius)
    free = [b for b in range(BITS) if not fixed >> b & 1]
    masks = covering_masks(radius, fixed)
    for _ in range(3000):
        changed = sum(1 << b for b in rng.sample(free, radius))
        assert any(not mask & changed for mask in masks)
    assert all(mask & fixed == fixed for mask in masks)


def test_groups_equal_all_pairs(spark):
    rng = random.Random(5)
    values = [rng.getrandbits(64) for _ in range(40)]
    prints = []
    for i in range(400):
        value = rng.choice(values)
        for _ in range(rng.randint(0, 4)):
            value ^= 1 << rng.randrange(12)
        prints.append((i, value))
    prints += [(500 + i, 0) for i in range(5)]
    df = spark.createDataFrame([(i, signed(f)) for i, f in prints], "doc_id long, fingerprint long")
    got = {r.doc_id: r.component_id for r in near_duplicate_groups(df).collect()}
    assert got == plain_groups(prints, 3)


def test_full_buckets_are_split_without_loss(spark):
    from panelchurn.llm.simhash import fingerprint_links

    rng = random.Random(8)
    values = list({rng.getrandbits(11) | 1 << 60 for _ in range(1500)} | {rng.getrandbits(64) for _ in range(50)})
    df = spark.createDataFrame([(signed(v),) for v in values], "fingerprint long")
    root = {r.node: r.root for r in connected_components(fingerprint_links(df, bucket=256)).collect()}
    # So many values in a cube of 11 bits are all connected; the others stand alone.
    near = [v for v in values if v >> 11 == 1 << 49]
    assert len(near) > 900
    assert len({root.get(v, v) for v in near}) == 1
    assert set(root) < set(near)


def test_components_of_a_long_chain_a_star_and_nothing(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(7, 7), (None, 3)]
    df = spark.createDataFrame(links, "a long, b long")
    got = {r.node: r.root for r in connected_components(df).collect()}
    assert got == {i: 0 for i in range(1, 41)} | {i: 100 for i in range(101, 160)}
    assert connected_components(df.where("false")).count() == 0


def test_empty_table_and_null_ids(spark, no_docs):
    assert near_duplicate_groups(fingerprints(no_docs)).count() == 0
    df = spark.createDataFrame([(None, 1), (4, 1), (4, 1), (None, 2**40 + 2**50 - 1)], "doc_id long, fingerprint long")
    got = sorted((r.fingerprint, r.component_id) for r in near_duplicate_groups(df).collect())
    assert got == [(1, 4)] * 3 + [(2**40 + 2**50 - 1, None)]


def test_one_row_of_each_group_stays(spark):
    rows = [(3, "a b c d"), (2, "a b c d"), (2, "a b c d"), (9, "something else here"), (None, "a b c d"), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    groups = near_duplicate_groups(fingerprints(docs))
    got = sorted((r.doc_id or 0, r.text or "") for r in one_per_group(docs, groups).collect())
    assert got == [(0, ""), (0, "a b c d"), (2, "a b c d"), (9, "something else here")]
