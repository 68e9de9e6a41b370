"""Salted joins that attach group aggregates to each row when the group key is heavily skewed.

Each row is assigned one of 64 salts. A group's aggregate records the salts present in the group as a bitmask and is
replicated once per salt. Joining it back spreads a hot key over many tasks at no extra cost for small groups. Both
sides of the join are plain shuffles, which adaptive query execution can split further.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from hexloom.functions.sql import named_columns

SALT_BITMASK = "bit_or(shiftleft(1L, salt))"

_EXPLODE_SALTS = """explode(IF(
    bit_count(salts) = 1,
    array(IF(salts < 0, 63, bit_count(salts - 1))),
    filter(sequence(0, 63), n -> bit_get(salts, n) = 1)
))"""


def with_salt(rows: DataFrame, salt_by: str) -> DataFrame:
    """Add a ``salt`` column by hashing the ``salt_by`` column, so that a retried task assigns the same salts."""
    return rows.select("*", *named_columns(salt=f"int(pmod(xxhash64({salt_by}), 64))"))


def join_salted(
    rows: DataFrame, groups: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join salted ``rows`` to ``groups``, which has one row per key and the ``SALT_BITMASK`` aggregate as ``salts``."""
    return rows.join(
        groups.select("*", *named_columns(salt=_EXPLODE_SALTS)), [key, "salt"], how
    ).drop("salt", "salts")


def with_group_totals(
    rows: DataFrame, key: str, salt_by: str, having: str = "true", **aggregates: str
) -> DataFrame:
    """Add SQL aggregates over each row's group, keeping the groups that satisfy ``having``."""
    rows = with_salt(rows, salt_by)
    groups = (
        rows.groupBy(key)
        .agg(*named_columns(salts=SALT_BITMASK, **aggregates))
        .filter(having)
    )
    return join_salted(rows, groups, key)
