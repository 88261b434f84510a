"""An additive effects model that stores its parameters in DataFrames to support high-cardinality factors."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fiscalake.scratch import materialize, materialize_with_metrics

# The columns whose combined values identify a factor level. Null is treated as a regular value.
Factor = tuple[str, ...]


@dataclass(frozen=True)
class EffectsModel:
    """Predicts a numeric target as its global `mean` plus one effect per factor."""

    mean: float
    effects: dict[Factor, DataFrame]

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        target: str,
        factors: Sequence[Factor],
        shrinkage: float = 5.0,
    ) -> EffectsModel | None:
        """Fit each factor to the residuals of the previous ones. Return `None` if there is no training data.

        A level's effect is its mean residual, shrunk towards 0 by `shrinkage` pseudo-observations with zero
        residual. The training data is scanned once and aggregated by combination of levels.
        """
        columns = list(dict.fromkeys(column for factor in factors for column in factor))
        group_stats, metrics = materialize_with_metrics(
            train_df.groupBy(*columns).agg(
                F.count(target).alias("_count"), F.sum(target).alias("_residual")
            ),
            "cells",
            mean=F.try_divide(F.sum("_residual"), F.sum("_count")),
        )
        if metrics["mean"] is None:
            return None
        effects = {}
        group_stats = group_stats.withColumn("_effect", F.lit(metrics["mean"]))
        for factor in factors:
            group_stats = group_stats.withColumn(
                "_residual", F.expr("_residual - _count * _effect")
            ).drop("_effect")
            effect = F.sum("_residual") / (F.sum("_count") + shrinkage)
            level_effects = group_stats.groupBy(F.struct(*factor).alias("_level")).agg(
                effect.alias("_effect")
            )
            effects[factor] = materialize(level_effects, "effects")
            group_stats = _with_effect(group_stats, factor, effects[factor])
        return cls(metrics["mean"], effects)

    def predict(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the prediction as `output_col`. Levels not seen in training have an effect of 0."""
        df = df.withColumn(output_col, F.lit(self.mean))
        for factor, level_effects in self.effects.items():
            prediction = F.col(output_col) + F.coalesce("_effect", F.lit(0.0))
            df = (
                _with_effect(df, factor, level_effects)
                .withColumn(output_col, prediction)
                .drop("_effect")
            )
        return df


def _with_effect(df: DataFrame, factor: Factor, level_effects: DataFrame) -> DataFrame:
    return (
        df.withColumn("_level", F.struct(*factor))
        .join(level_effects, "_level", "left")
        .drop("_level")
    )
