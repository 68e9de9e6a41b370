"""Skew-tolerant window functions for groups that may be too large for one task.

A window sorts each group in a single task, so one high-volume device or a global ranking would stall the
cluster. ``RangeSlicer`` samples the sort keys and range-partitions only the oversized groups into slices. Windows
then run per slice, and cross-slice state is broadcast as a table with one row per slice.
Sampling affects only load balancing, not results.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import groupby

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructField, StructType

from hexloom.functions.sql import (
    constant,
    ident,
    literal,
    named_columns,
    with_optimizer_barrier,
    with_formula,
)
from hexloom.runtime import pin_and_measure, get_shuffle_partitions

SLICE_COL = "_slice"
COPIES_COL = "copies"

MIN_SLICES = 64
MAX_SLICES = 8192
SAMPLES_PER_SLICE = 16

_COMBINE_TEMPLATES = {
    "sum": "{own} + coalesce({earlier}, 0)",
    "max": "greatest({own}, {earlier})",
}


class RangeSlicer:
    """Range boundaries for sorting ``df`` by ``order`` within each group, or globally if ``group_cols`` is empty.

    Key columns must be numeric, boolean or string, and sort ascending with nulls first. Groups of up to about
    ``min_rows`` rows are never split. The constructor counts ``df`` (unless ``rows`` is given) and samples it,
    so ``df`` must be deterministic, and should be pinned if it is expensive to recompute. At most
    ``2 * MAX_SLICES * SAMPLES_PER_SLICE`` keys are collected to the driver.
    """

    def __init__(
        self,
        df: DataFrame,
        group_cols: Sequence[str],
        order: Sequence[str],
        rows: int | None = None,
        min_rows: int = 1,
    ):
        self.df = df
        self.group = list(group_cols)
        self.order = list(order)
        self.has_hot_copies = False
        # One lower bound per slice. For a group's first slice it is a key with null order fields;
        # for every other slice it is the key of the slice's first row.
        self._openings: list[str] = []
        self._fingerprints: list[int] = []
        for (fingerprint, group_key), sampled_rows in groupby(
            self._sample(rows, min_rows), key=lambda row: row[:2]
        ):
            keys = [row.key for row in sampled_rows]
            split_points = keys[SAMPLES_PER_SLICE::SAMPLES_PER_SLICE]
            if split_points:
                lower_bounds = list(dict.fromkeys([group_key, *split_points]))
                self._openings += lower_bounds
                self._fingerprints += [fingerprint] * len(lower_bounds)
                self.has_hot_copies |= any(
                    a == b for a, b in zip(keys, keys[SAMPLES_PER_SLICE:])
                )

    @property
    def splits_any(self) -> bool:
        return bool(self._openings)

    @property
    def partition(self) -> WindowSpec:
        """Unordered window over one slice, or over the whole group if it isn't split."""
        return Window.partitionBy(*self.group, SLICE_COL)

    @property
    def window(self) -> WindowSpec:
        return self.partition.orderBy(*self.order)

    @property
    def siblings(self) -> WindowSpec:
        """Window over all slices of the same group, for use on a table with one row per slice."""
        return Window.partitionBy(
            F.expr(f"get({constant(self._fingerprints, 'ARRAY<BIGINT>')}, {SLICE_COL})")
        )

    def sliced(self) -> DataFrame:
        """Return the rows with their slice index, which is null for groups that aren't split."""
        return self._with_slice(self.df)

    def sliced_keys(self) -> DataFrame:
        """Return the key columns with their slice index and ``copies``, the number of input rows each represents.

        Identical keys can't span slices, so if a hot key would fill a slice, keys are pre-aggregated before the shuffle.
        """
        keys_df = self.df.select(*self.group, *self.order)
        if self.has_hot_copies:
            return self._with_slice(
                keys_df.groupBy(*keys_df.columns).agg(
                    *named_columns(**{COPIES_COL: "count(*)"})
                )
            )
        return self._with_slice(keys_df.selectExpr("*", f"1L AS {COPIES_COL}"))

    def in_split_groups(self, sliced_df: DataFrame) -> DataFrame:
        return sliced_df.filter(self._may_be_split())

    def opening(self, column: str) -> str:
        """Return SQL for an order column's value at the slice's lower bound; null in a group's first slice."""
        return f"get({self._keys_sql(self._openings)}, {SLICE_COL}).{ident(column)}"

    def lead(self, column: str) -> Column:
        """Return an order column's next value in the group, using the next slice's lower bound at a slice boundary."""
        next_lower_bound = F.expr(
            f"get({self._keys_sql(self._openings)}, {SLICE_COL} + 1).{ident(column)}"
        )
        return F.coalesce(F.lead(column).over(self.window), next_lower_bound)

    def attach(self, sliced_df: DataFrame, per_slice_df: DataFrame) -> DataFrame:
        """Left-join a table with one row per slice. The sample size limit keeps it small enough to broadcast."""
        return sliced_df.join(F.broadcast(per_slice_df), SLICE_COL, "left")

    def running(
        self,
        sliced_df: DataFrame,
        then_by: Sequence[str] = (),
        **aggregates: tuple[str, str],
    ) -> DataFrame:
        """Add cumulative aggregates per group, including the current row, given as ``name=("sum" or "max", sql)``."""
        running_window = self.partition.orderBy(*self.order, *then_by).rowsBetween(
            Window.unboundedPreceding, 0
        )
        agg_exprs = {
            name: f"{function}({sql})" for name, (function, sql) in aggregates.items()
        }
        partial_df = sliced_df.withColumns(
            {
                name: F.expr(expr).over(running_window)
                for name, expr in agg_exprs.items()
            }
        )
        if not self.splits_any:
            return partial_df
        slice_totals = (
            self.in_split_groups(sliced_df)
            .groupBy(SLICE_COL)
            .agg(*named_columns(**agg_exprs))
        )
        preceding_window = self.siblings.orderBy(SLICE_COL).rowsBetween(
            Window.unboundedPreceding, -1
        )
        prefix_cols, combined_cols = [], {}
        for name, (function, _) in aggregates.items():
            prefix_cols.append(
                F.expr(f"{function}({name})")
                .over(preceding_window)
                .alias(f"_earlier_{name}")
            )
            combined_cols[name] = F.expr(
                _COMBINE_TEMPLATES[function].format(
                    own=name, earlier=f"_earlier_{name}"
                )
            )
        joined = self.attach(partial_df, slice_totals.select(SLICE_COL, *prefix_cols))
        return joined.withColumns(combined_cols).select(*map(ident, partial_df.columns))

    def numbered(self, output_col: str) -> DataFrame:
        """Return the rows with a zero-based row number within each group."""
        numbered_df = self.running(self.sliced(), **{output_col: ("sum", "1L")})
        return numbered_df.withColumn(output_col, F.expr(f"{output_col} - 1")).drop(
            SLICE_COL
        )

    def _sample(self, rows: int | None, min_rows: int) -> list:
        num_partitions = get_shuffle_partitions(self.df.sparkSession)
        target_size = (
            min(max(MIN_SLICES, 2 * num_partitions), MAX_SLICES) * SAMPLES_PER_SLICE
        )
        keys_df = self.df.selectExpr(*map(ident, self.group + self.order))
        fraction = min(SAMPLES_PER_SLICE / min_rows, 1.0)
        if rows is None and fraction < 1:
            # Pin the largest sample that could be needed and subsample it, so the table is scanned only once.
            keys_df, metrics = pin_and_measure(
                keys_df.sample(fraction, seed=1).coalesce(num_partitions),
                rows="count(*)",
            )
            rows, fraction = metrics["rows"], 1.0
        elif rows is None:
            rows = keys_df.count()
        sample = (
            keys_df.sample(min(fraction, target_size / max(rows, 1)), seed=0)
            .orderBy(*keys_df.columns)
            .limit(2 * target_size)
        )
        return sample.selectExpr(
            f"{self._fingerprint()} AS fingerprint",
            f"to_json({_struct_sql(self.group)}) AS group_key",
            f"to_json({_struct_sql(keys_df.columns)}) AS key",
        ).collect()

    def _with_slice(self, df: DataFrame) -> DataFrame:
        """Assign slices by binary search for the last lower bound <= each row's key, with one projection per level."""
        if not self.splits_any:
            return df.selectExpr("*", f"CAST(NULL AS INT) AS {SLICE_COL}")
        projections = [
            {
                "_key": f"IF({self._may_be_split()}, {_struct_sql(self.group + self.order)}, NULL)"
            }
        ]
        node = "0"
        for height in reversed(range((len(self._openings) - 1).bit_length())):
            pivots = self._keys_sql(self._openings[1 << height :: 2 << height])
            projections.append(
                {
                    f"_node{height}": f"shiftleft({node}, 1) | IF(_key >= get({pivots}, {node}), 1, 0)"
                }
            )
            node = f"_node{height}"
        lower_bound = f"get({self._keys_sql(self._openings)}, {node})"
        is_split = " AND ".join(
            [
                "_key IS NOT NULL",
                *(f"{lower_bound}.{ident(c)} <=> {ident(c)}" for c in self.group),
            ]
        )
        return with_optimizer_barrier(
            with_formula(
                df, projections, **{SLICE_COL: f"IF({is_split}, {node}, NULL)"}
            ),
            SLICE_COL,
        )

    def _may_be_split(self) -> str:
        """Return a SQL predicate on the group hash that lets rows of unsplit groups skip the binary search."""
        return f"{self._fingerprint()} IN ({', '.join(f'{value}L' for value in sorted(set(self._fingerprints)))})"

    def _fingerprint(self) -> str:
        return f"xxhash64({', '.join(map(ident, self.group))})" if self.group else "0L"

    def _keys_sql(self, keys: Sequence[str]) -> str:
        """Return SQL for a constant array of keys. Spark serialised them to JSON, so they round-trip exactly."""
        fields = [
            StructField(name, self.df.schema[name].dataType)
            for name in self.group + self.order
        ]
        return f"from_json({literal('[' + ','.join(keys) + ']')}, '{ArrayType(StructType(fields)).simpleString()}')"


def _struct_sql(columns: Sequence[str]) -> str:
    return f"struct({', '.join(map(ident, columns))})"
