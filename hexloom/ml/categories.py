"""One-hot and target encoding of text features. Both keep every category, however rare, and treat null as a category.

District and neighbourhood cardinality grows with the map, so categories stay in a DataFrame and are applied by joins.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import product

from pyspark.sql import DataFrame

from hexloom.functions.sql import array_of, constant, ident, literal, named_columns
from hexloom.ml.folds import FOLDS, NO_FOLD
from hexloom.ml.statistics import compute_fold_category_stats
from hexloom.operators.features import FeatureColumns, unpivot_text_features
from hexloom.operators.lookup import Lookup
from hexloom.operators.slices import RangeSlicer
from hexloom.presets import LABEL
from hexloom.runtime import pin, pin_and_measure

SMOOTHING = 10.0


def category_key(feature: str, fold_sql: str | None = None) -> str:
    """Return SQL for the join key that matches a row's value of ``feature`` in an encoding's ``lookup``."""
    fields = [f"{literal(feature)} AS feature", f"string({ident(feature)}) AS category"]
    return f"struct({', '.join(fields if fold_sql is None else [*fields, f'{fold_sql} AS fold'])})"


@dataclass(frozen=True)
class Vocabulary:
    """One-hot encoding. ``indicators`` maps each (``feature``, ``category``) to its ``hot_index``.

    ``widths`` holds the number of indicators per feature. Categories sort by code point, with nulls last. Binary
    features drop the indicator of their first category.
    """

    indicators: DataFrame
    widths: Mapping[str, int]

    @classmethod
    def fit(cls, rows: DataFrame) -> Vocabulary:
        return cls.fit_per_fold(
            rows.drop("fold").selectExpr("*", "0 AS fold"), [NO_FOLD]
        )[NO_FOLD]

    @classmethod
    def fit_per_fold(
        cls, rows: DataFrame, held_out: Sequence[int]
    ) -> dict[int, Vocabulary]:
        """Fit one vocabulary per held-out fold on the remaining rows, all in a single pass."""
        text_features = FeatureColumns.of(rows).text
        blocks = {
            f"{fold} {name}": (fold, name)
            for fold, name in product(held_out, text_features)
        }
        seen = (
            compute_fold_category_stats(rows, held_out)
            .filter("fit_rows > 0")
            .select("fold", "feature", "category")
        )
        categories, counts = pin_and_measure(
            seen.selectExpr(
                "*", "fold || ' ' || feature AS block", "isnull(category) AS last"
            ),
            rows="count(*)",
            **{block: f"count_if(block = {literal(block)})" for block in blocks},
        )
        binary_blocks = constant(
            [block for block in blocks if counts[block] == 2], "ARRAY<STRING>"
        )
        numbered = RangeSlicer(
            categories, ["block"], ["last", "category"], counts["rows"]
        ).numbered("position")
        hot_index = (
            f"int(position - int(array_contains({binary_blocks}, block))) AS hot_index"
        )
        indicators = pin(
            numbered.selectExpr("fold", "feature", "category", hot_index).filter(
                "hot_index >= 0"
            )
        )
        widths = {
            key: counts[block] - (counts[block] == 2) for block, key in blocks.items()
        }
        return {
            fold: cls(
                indicators.filter(f"fold = {fold}").drop("fold"),
                {name: widths[fold, name] for name in text_features},
            )
            for fold in held_out
        }

    @classmethod
    def combined(cls, vocabularies: Sequence[Vocabulary]) -> Vocabulary:
        """Merge vocabularies. ``hot_index`` becomes an array of each vocabulary's index, or null where it has none."""
        tagged = (
            vocabulary.indicators.selectExpr("*", f"{n} AS source")
            for n, vocabulary in enumerate(vocabularies)
        )
        indices = array_of(
            f"max(IF(source = {n}, hot_index, NULL))" for n in range(len(vocabularies))
        )
        indicators = (
            reduce(DataFrame.union, tagged)
            .groupBy("feature", "category")
            .agg(*named_columns(hot_index=indices))
        )
        return cls(
            indicators,
            {
                name: max(v.widths[name] for v in vocabularies)
                for name in vocabularies[0].widths
            },
        )

    def only(self, features: Iterable[str]) -> Vocabulary:
        widths = {name: self.widths[name] for name in features}
        return Vocabulary(
            self.indicators.filter(self.indicators["feature"].isin(*widths)), widths
        )

    def lookup(self) -> Lookup:
        return Lookup(
            self.indicators.selectExpr(
                "struct(feature, category) AS key", "hot_index AS value"
            )
        )

    def encode(self, rows: DataFrame) -> DataFrame:
        """Return one row per cell and text feature. ``hot_index`` is null where no indicator is set."""
        width_sql = (
            f"{constant(dict(self.widths), 'MAP<STRING, INT>')}[feature] AS width"
        )
        unpivoted = unpivot_text_features(rows, ["hex_id", "train"]).selectExpr(
            "*", width_sql
        )
        return self.lookup().add_to(unpivoted, hot_index="struct(feature, category)")


class TargetEncoder:
    """Encodes each category as its out-of-fold mean label, smoothed towards the overall out-of-fold mean.

    ``smoothing`` is the weight of the overall mean, in rows. ``NO_FOLD`` holds the means over all ``rows``.
    """

    def __init__(
        self, rows: DataFrame, smoothing: float = SMOOTHING, num_folds: int = FOLDS
    ):
        if smoothing < 0:
            raise ValueError("smoothing must not be negative")
        held_out = [*range(num_folds), NO_FOLD]
        priors = rows.selectExpr(
            *(f"avg(IF(fold != {fold}, {LABEL}, NULL))" for fold in held_out)
        ).first()
        self._priors = " ".join(
            f"WHEN {fold} THEN double({literal(mean)})"
            for fold, mean in zip(held_out, priors)
        )
        prior_weight = literal(float(smoothing))
        mean = f"(fit_total + {prior_weight} * {self.prior('fold')}) / (fit_rows + {prior_weight})"
        seen = compute_fold_category_stats(rows, held_out, total_of=LABEL).filter(
            "fit_rows > 0"
        )
        self.lookup = Lookup(
            seen.select(
                *named_columns(
                    key="struct(feature, category, fold)",
                    value=f"struct(fit_rows, {mean} AS mean)",
                )
            )
        )

    def prior(self, fold_sql: str) -> str:
        """Return SQL for the overall out-of-fold mean label, the fallback for unseen categories."""
        return f"CASE {fold_sql} {self._priors} END"

    def encode(self, rows: DataFrame) -> DataFrame:
        """Return one row per cell and text feature, ``encoded`` from the ``category_rows`` outside its own ``fold``."""
        unpivoted = unpivot_text_features(rows, ["hex_id", "train", "fold"])
        return self.lookup.add_to(
            unpivoted, found="struct(feature, category, fold)"
        ).selectExpr(
            "* EXCEPT (fold, found)",
            "coalesce(found.fit_rows, 0) AS category_rows",
            f"coalesce(found.mean, {self.prior('fold')}) AS encoded",
        )
