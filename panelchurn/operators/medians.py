"""Exact and approximate medians of several columns, per group.

Spark's own ``median`` keeps all distinct values of a group in one task. Here a
bracket is narrowed around the middle of each column and group, for all of them
at once and in passes over the table as it lies:

1. A random part of the rows shows about where the middle of each bracket lies,
   and a pass over all rows counts the values below and above that place. Only
   these counts decide where the middle ranks are, so a part that misleads costs
   another pass and never a wrong median.
2. Once every bracket holds few values, the last pass gathers and sorts these.

A table of any size takes the same way, small ones just skip to the last pass
sooner. Passes over all rows only count, which is quick. Frequent values do no
harm, as they end up on a bracket's edge, where they are counted and not kept.
NaN counts as missing. Only the brackets and medians reach Spark's driver, so
the number of groups must suit it.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from math import inf, sqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelchurn.functions import nan_to_null

#: Values inside a bracket that one task may sort.
HELD = 200_000
#: Values of a bracket that show where its middle lies.
SAMPLE = 40_000
#: Percentiles of these that can bound the next bracket.
GRID = tuple(i / 100 for i in range(101))
#: Rank error of approximate percentiles is about 1 / accuracy.
ACCURACY = 10_000


@dataclass(frozen=True)
class _Bracket:
    """Where the values at the two middle ``ranks`` (from 0) of a column lie: between ``low`` and ``high``, edges included."""

    low: float
    high: float
    #: Values up to ``low``, and values below ``high``.
    upto_low: int
    below_high: int
    ranks: tuple[int, int]

    @property
    def inside(self) -> int:
        """How many values must be looked at; none if the middle is on the edges."""
        within = any(self.upto_low <= r < self.below_high for r in self.ranks)
        return self.below_high - self.upto_low if within else 0

    def bounds(self, points: list[float] | None, share: float) -> tuple[float, float]:
        """The grid points around the ranks, given those of a ``share`` of the values inside."""
        if not points:
            return self.low, self.high
        # Five deviations of the ranks in a random part, and what the sketch and the rounding of ranks can add.
        spare = 2.5 * sqrt((1 - share) / (share * self.inside)) + 2 / ACCURACY + 2 / self.inside
        first, last = ((r - self.upto_low) / self.inside for r in self.ranks)
        low = max((i for i, share in enumerate(GRID) if share <= first - spare), default=None)
        high = min((i for i, share in enumerate(GRID) if share >= last + spare), default=None)
        return self.low if low is None else points[low], self.high if high is None else points[high]

    def cut(self, low: float, high: float, counts: Sequence[int]) -> _Bracket:
        """The narrower bracket, given the values below ``low``, up to it, below ``high`` and up to it."""
        below_low, upto_low, below_high, upto_high = counts
        if self.ranks[0] < below_low:
            return replace(self, high=low, below_high=below_low)
        if self.ranks[1] >= upto_high:
            return replace(self, low=high, upto_low=upto_high)
        return replace(self, low=low, high=high, upto_low=upto_low, below_high=below_high)


def _values(df: DataFrame, columns: Sequence[str], group_cols: Sequence[str]) -> DataFrame:
    """The groups as ``g0``... and the columns as ``v0``..., NaN as null."""
    groups = [F.col(c).alias(f"g{i}") for i, c in enumerate(group_cols)]
    return df.select(*groups, *(nan_to_null(F.col(c).cast("double")).alias(f"v{i}") for i, c in enumerate(columns)))


def _bracketed(values: DataFrame, brackets: dict[tuple, list[tuple[float, float]]], groups: list[str]) -> DataFrame:
    """``values`` with each row's brackets, from ``lo0`` to ``hi0`` and so on."""
    columns = len(next(iter(brackets.values())))
    names = [f"{edge}{i}" for i in range(columns) for edge in ("lo", "hi")]
    rows = [(*key, *(edge for pair in pairs for edge in pair)) for key, pairs in brackets.items()]
    if not groups:
        return values.withColumns({name: F.lit(edge) for name, edge in zip(names, rows[0])})
    fields = [T.StructField(f"k{g}", values.schema[g].dataType) for g in groups]
    table = values.sparkSession.createDataFrame(rows, T.StructType([*fields, *(T.StructField(n, T.DoubleType()) for n in names)]))
    same = [F.col(g).eqNullSafe(F.col(f"k{g}")) for g in groups]
    return values.join(F.broadcast(table), same).drop(*(f"k{g}" for g in groups))


def _inside(i: int) -> Column:
    v = F.col(f"v{i}")
    return F.when((v > F.col(f"lo{i}")) & (v < F.col(f"hi{i}")), v)


def exact_medians(df: DataFrame, columns: Sequence[str], group_cols: Sequence[str] = (), *,
                  held: int = HELD) -> DataFrame:
    """Per group and column: group..., ``position`` (from 1), ``feature``, ``non_null`` and the exact ``median``.

    An even count gives the mean of the two middle values, no values give null.
    """
    values = _values(df, columns, group_cols)
    groups = [c for c in values.columns if c[0] == "g"]
    numbers = range(len(columns))
    whole = [c for i in numbers for c in (F.count(f"v{i}"), F.count_if(F.col(f"v{i}") == -inf), F.count_if(F.col(f"v{i}") < inf))]
    counts, brackets = {}, {}
    for key, parts in _by_group(values.groupBy(*groups).agg(*whole), groups):
        counts[key] = parts[::3]
        brackets[key] = [_Bracket(-inf, inf, low, high, ((n - 1) // 2, n // 2)) for n, low, high in zip(*(parts[j::3] for j in range(3)))]
    share = 0.0
    while wide := [b.inside for found in brackets.values() for b in found if b.inside > held]:
        share = min(1.0, max(SAMPLE / min(wide), 2 * share))
        brackets = _narrowed(values, brackets, groups, share, held)
    middle = _middle_values(values, brackets, groups)
    fields = [T.StructField(c, df.schema[c].dataType) for c in group_cols]
    schema = T.StructType([*fields, *T._parse_datatype_string("position int, feature string, non_null long, median double")])
    rows = [(*key, i + 1, columns[i], counts[key][i], middle[key, i] if counts[key][i] else None) for key in counts for i in numbers]
    return df.sparkSession.createDataFrame(rows, schema)


def _by_group(found: DataFrame, groups: list[str]) -> list[tuple[tuple, tuple]]:
    return [(tuple(row[: len(groups)]), tuple(row[len(groups) :])) for row in found.collect()]


def _narrowed(values: DataFrame, brackets: dict[tuple, list[_Bracket]], groups: list[str], share: float, held: int) -> dict:
    """Brackets with more than ``held`` values cut to the places that a ``share`` of the rows suggests."""
    wide = [i for i in range(len(next(iter(brackets.values())))) if any(found[i].inside > held for found in brackets.values())]
    part = values.sample(share, seed=len(wide)) if share < 1 else values
    edges = {key: [(b.low, b.high) for b in found] for key, found in brackets.items()}
    grids = [F.percentile_approx(_inside(i), list(GRID), ACCURACY) for i in wide]
    for key, points in _by_group(_bracketed(part, edges, groups).groupBy(*groups).agg(*grids), groups):
        for i, p in zip(wide, points):
            if brackets[key][i].inside > held:
                edges[key][i] = brackets[key][i].bounds(p, share)
    below = [F.count_if(test) for i in wide for edge in ("lo", "hi")
             for test in (F.col(f"v{i}") < F.col(f"{edge}{i}"), F.col(f"v{i}") <= F.col(f"{edge}{i}"))]
    out = {key: list(found) for key, found in brackets.items()}
    for key, parts in _by_group(_bracketed(values, edges, groups).groupBy(*groups).agg(*below), groups):
        for j, i in enumerate(wide):
            if out[key][i].inside > held:
                out[key][i] = out[key][i].cut(*edges[key][i], parts[4 * j : 4 * j + 4])
    return out


def _middle_values(values: DataFrame, brackets: dict[tuple, list[_Bracket]], groups: list[str]) -> dict[tuple, float]:
    """The mean of the values at the two middle ranks, by group and column number."""
    inner = {(key, i): b for key, found in brackets.items() for i, b in enumerate(found) if b.inside}
    sorted_values = {}
    if inner:
        # Nothing lies between two infinities of one sign.
        edges = {key: [(b.low, b.high) if b.inside else (inf, inf) for b in found] for key, found in brackets.items()}
        columns = sorted({i for _, i in inner})
        within = _bracketed(values, edges, groups).select(*groups, *(_inside(i).alias(f"v{i}") for i in columns))
        long = within.where(F.coalesce(*(f"v{i}" for i in columns)).isNotNull()).select(
            *groups, F.inline(F.array(*(F.struct(F.lit(i).alias("column"), F.col(f"v{i}").alias("value")) for i in columns))))
        fields = [T.StructField(f"k{g}", values.schema[g].dataType) for g in groups]
        kinds = [*fields, T.StructField("number", T.IntegerType()), T.StructField("first", T.IntegerType()), T.StructField("last", T.IntegerType())]
        places = values.sparkSession.createDataFrame(
            [(*key, i, *(min(max(r - b.upto_low, -1), b.inside) for r in b.ranks)) for (key, i), b in inner.items()], T.StructType(kinds))
        lists = long.where(F.col("value").isNotNull()).groupBy(*groups, "column").agg(F.sort_array(F.collect_list("value")).alias("all"))
        same = [F.col("column") == F.col("number"), *(F.col(g).eqNullSafe(F.col(f"k{g}")) for g in groups)]
        picked = lists.join(F.broadcast(places), same).select(*groups, "column", F.get("all", F.col("first")), F.get("all", F.col("last")))
        for key, (i, *pair) in _by_group(picked, groups):
            sorted_values[key, i] = pair
    middle = {}
    for key, found in brackets.items():
        for i, b in enumerate(found):
            pair = sorted_values.get((key, i), (None, None))
            first, last = (b.low if r < b.upto_low else b.high if r >= b.below_high else v for r, v in zip(b.ranks, pair))
            middle[key, i] = (first + last) / 2
    return middle


def approx_medians(df: DataFrame, columns: Sequence[str], group_cols: Sequence[str] = (), accuracy: int = ACCURACY) -> DataFrame:
    """Like ``exact_medians`` in one pass, from a mergeable quantile sketch of bounded size.

    Each result is one of the values, with a rank within about ``1 / accuracy`` of the middle.
    """
    values = _values(df, columns, group_cols)
    found = values.groupBy(*(c for c in values.columns if c[0] == "g")).agg(*(
        F.struct(F.lit(i + 1).alias("position"), F.lit(c).alias("feature"), F.count(f"v{i}").alias("non_null"),
                 F.percentile_approx(f"v{i}", 0.5, accuracy).alias("median")).alias(f"m{i}")
        for i, c in enumerate(columns)))
    return found.select(*(F.col(f"g{i}").alias(c) for i, c in enumerate(group_cols)), F.inline(F.array(*(f"m{i}" for i in range(len(columns))))))
