"""Per-trip explanations of forest scores and their summaries.

``explain_rows`` appends, for every model feature, minus its exact
path-dependent Shapley value for the forest's mean path length, so that a
positive contribution pushes the trip toward unusual.  Per row the values sum
to the size-weighted expected path length minus the row's own mean path.
The work is a narrow Arrow map; rankings and summaries stay JVM-side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripscope.operators.audit import FOREST_FLAG, RELIABLE
from tripscope.operators.forest import ForestModel
from tripscope.operators.zscore import MODEL_FEATURES

PREFIX = "shap_"


def shap_columns(features: Sequence[str] = MODEL_FEATURES) -> list[str]:
    return [PREFIX + f for f in features]


def explain_rows(df: DataFrame, model: ForestModel, keep_score: bool = False) -> DataFrame:
    """Append ``shap_<feature>`` columns (and optionally the score the same pass computes)."""
    names = shap_columns(model.features)
    out = df.withColumn("_x", model.explain_column(PREFIX))
    extra = [F.col("_x.score").alias("_explained_score")] if keep_score else []
    return out.select(*df.columns, *extra, *[F.col(f"_x.{n}").alias(n) for n in names])


def ranked_contributions(explained: DataFrame, features: Sequence[str] = MODEL_FEATURES,
                         id_col: str = "trip_id") -> DataFrame:
    """Eight rows per trip: features ranked by absolute contribution, sign kept.

    Ties keep the model's feature order.  One ``posexplode`` of a sorted
    array of structs per row: no shuffle.
    """
    entries = F.array(*[
        F.struct(F.abs(F.col(PREFIX + f)).alias("mag"), F.lit(i).alias("order"),
                 F.lit(f).alias("feature"), F.col(PREFIX + f).alias("contribution"))
        for i, f in enumerate(features)
    ])
    ranked = F.array_sort(entries, lambda a, b: F.when(a["mag"] > b["mag"], F.lit(-1))
                          .when(a["mag"] < b["mag"], F.lit(1))
                          .otherwise(a["order"] - b["order"]))
    return (explained.select(id_col, F.posexplode(ranked).alias("pos", "e"))
            .select(id_col, (F.col("pos") + 1).cast("int").alias("rank"),
                    F.col("e.feature").alias("feature"), F.col("e.contribution").alias("contribution")))


def global_importance(explained: DataFrame, features: Sequence[str] = MODEL_FEATURES,
                      flag: str = FOREST_FLAG) -> DataFrame:
    """Mean absolute contribution per feature over flagged rows, largest first."""
    agg = explained.where(F.col(flag)).agg(*[F.avg(F.abs(F.col(PREFIX + f))).alias(f"_m{i}")
                                            for i, f in enumerate(features)])
    rows = F.explode(F.array(*[
        F.struct(F.lit(f).alias("feature"), F.col(f"_m{i}").alias("mean_abs_contribution"), F.lit(i).alias("_o"))
        for i, f in enumerate(features)
    ])).alias("r")
    return (agg.select(rows).select("r.*")
            .orderBy(F.desc_nulls_last("mean_abs_contribution"), "_o").drop("_o"))


CASE_COLUMNS = (
    "route_group", "rank", "trip_id", "PULocationID", "DOLocationID", "route_trip_count",
    "has_reliable_route_baseline", "trip_distance", "duration_minutes", "speed_mph", "fare_amount",
    "fare_per_mile", "fare_total_gap", "fare_per_mile_deviation_imputed", "iso_forest_score",
)


def case_studies(scored: DataFrame, model: ForestModel, reliable: int = 5, unreliable: int = 1,
                 flag: str = FOREST_FLAG) -> DataFrame:
    """Top flagged trips on reliable routes and, labelled apart, on unreliable ones, explained.

    Only the selected trips are explained, since every other row is dropped.
    """
    flagged = scored.where(F.col(flag))

    def top(reliable_value: bool, k: int, label: str) -> DataFrame:
        rows = (flagged.where(F.col(RELIABLE) == F.lit(reliable_value))
                .orderBy(F.desc("iso_forest_score"), "trip_id").limit(k))
        return rows.withColumn("route_group", F.lit(label))

    picked = top(True, reliable, "reliable").unionByName(top(False, unreliable, "unreliable"))
    from pyspark.sql import Window
    w = Window.partitionBy("route_group").orderBy(F.desc("iso_forest_score"), "trip_id")
    picked = picked.withColumn("rank", F.row_number().over(w).cast("int"))
    explained = explain_rows(picked, model)
    return explained.select(*CASE_COLUMNS, *shap_columns(model.features)).orderBy(
        F.desc("route_group"), "rank")
