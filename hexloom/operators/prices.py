"""Clean scraped prices. Every column except ``city`` is a price, either numeric or a string with ``-`` for missing."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hexloom.functions.sql import finite_or_null, ident, literal, named_columns
from hexloom.functions.text import is_plain_number
from hexloom.runtime import pin_and_measure

MISSING_PRICE_MARKER = "-"


def has_malformed_price(prices: DataFrame) -> Column:
    """Return a predicate that is true if any string price in the row is neither missing nor a plain number."""
    string_prices = (
        F.expr(f"coalesce(nullif({ident(name)}, '{MISSING_PRICE_MARKER}'), '0')")
        for name, dtype in prices.dtypes
        if name != "city" and dtype == "string"
    )
    return reduce(
        or_, (~is_plain_number(price) for price in string_prices), F.lit(False)
    )


def compute_city_prices(prices: DataFrame) -> DataFrame:
    """Compute mean prices per city, imputing missing values with the column's global mean.

    Rows with a malformed price are excluded from all aggregates. The imputed mean is derived from each city's sum
    and null count, so the input is scanned only once.
    """
    price_dtypes = [(name, dtype) for name, dtype in prices.dtypes if name != "city"]
    agg_exprs = {"observations": "count(*)"}
    for i, (name, dtype) in enumerate(price_dtypes):
        value_sql = (
            f"try_cast({ident(name)} AS DOUBLE)"
            if dtype == "string"
            else finite_or_null(name)
        )
        agg_exprs |= {
            f"sum_{i}": f"coalesce(sum({value_sql}), 0D)",
            f"count_{i}": f"count({value_sql})",
        }
    valid_prices = prices.filter(~has_malformed_price(prices))
    city_totals, global_means = pin_and_measure(
        valid_prices.groupBy(
            F.expr(f"nullif(city, '{MISSING_PRICE_MARKER}') AS city")
        ).agg(*named_columns(**agg_exprs)),
        **{
            f"mean_{i}": f"try_divide(sum(sum_{i}), sum(count_{i}))"
            for i in range(len(price_dtypes))
        },
    )
    imputed_sums = {
        name: f"sum_{i} + (observations - count_{i}) * double({literal(global_means[f'mean_{i}'])})"
        for i, (name, _) in enumerate(price_dtypes)
    }
    return city_totals.selectExpr(
        "city",
        *(
            f"({sql}) / observations AS {ident(name)}"
            for name, sql in imputed_sums.items()
        ),
    )
