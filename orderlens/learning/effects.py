"""An additive model for keys whose cardinality is too high to one-hot encode, like customer ids."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.operators.joins import LookupTable, join_lookups
from orderlens.sources.scratch import materialize


@dataclass(frozen=True)
class GroupEffectsModel:
    """Predicts each target as its global mean plus one learned offset per key.

    Offsets are stored as lookup tables and joined in, so the model can be as large as the
    dimension tables.
    """

    means: Mapping[str, float | None]
    offsets: Mapping[str, LookupTable]

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        targets: Sequence[str],
        keys: Sequence[str],
        prior_rows: float = 5.0,
    ) -> GroupEffectsModel:
        """Fit the keys sequentially, each on the residuals of the previous ones.

        Each group is smoothed with ``prior_rows`` pseudo-observations of zero residual, which
        shrinks the offsets of rare keys towards zero. Scans ``df`` once per key.
        """
        model = cls(
            df.agg(*[F.avg(name).alias(name) for name in targets]).first().asDict(), {}
        )
        for key in keys:
            offset_exprs = [
                (
                    F.sum(F.col(name) - F.col(f"expected_{name}"))
                    / (F.count(name) + prior_rows)
                ).alias(f"{name}_by_{key}")
                for name in targets
            ]
            offsets_df = (
                model.predict(df.filter(F.col(key).isNotNull()))
                .groupBy(key)
                .agg(*offset_exprs)
            )
            model = cls(
                model.means,
                {**model.offsets, key: LookupTable(materialize(offsets_df), key)},
            )
        return model

    def expected(self, target: str) -> Column:
        """Return the prediction for rows already joined with ``offsets``. Unseen keys add 0."""
        key_offsets = (
            F.coalesce(f"{target}_by_{key}", F.lit(0.0)) for key in self.offsets
        )
        return sum(key_offsets, start=F.lit(self.means[target]).cast("double"))

    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``expected_<target>``, which is null only if the target had no training data."""
        predictions = [
            self.expected(name).alias(f"expected_{name}") for name in self.means
        ]
        return join_lookups(df, *self.offsets.values()).select(
            *df.columns, *predictions
        )
