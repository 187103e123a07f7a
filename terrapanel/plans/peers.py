"""Areas judged against those that started out most like them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terrapanel.models.cells import nearest_rows
from terrapanel.operators.clean import standardize
from terrapanel.plans.features import GROUP_FEATURES
from terrapanel.session import materialize

STARTING_CONDITIONS = ["start_index", "log_baseline_population", *GROUP_FEATURES]


def peer_benchmark(areas: DataFrame, composition: DataFrame, k: int = 10, year: int = 2001) -> DataFrame:
    """Each area's mobility beside that of the ``k`` areas with the most similar starting conditions.

    ``areas`` are those of :func:`terrapanel.plans.features.larger_areas`; the industry
    groups come from ``composition`` in ``year``. Areas without all conditions are
    left out. An area without peers has nulls.
    """
    rows = areas.join(composition.where(F.col("year") == year).select("area_key", *GROUP_FEATURES), "area_key").na.drop(subset=STARTING_CONDITIONS)
    # Written once, since standardizing reads the rows for their moments and again for the scores.
    rows = materialize(rows.select("area_key", "mobility", *STARTING_CONDITIONS))
    z = materialize(standardize(rows, STARTING_CONDITIONS))
    mobility = z.select(F.col("area_key").alias("peer"), F.col("mobility").alias("peer_mobility"))
    near = nearest_rows(z, "area_key", STARTING_CONDITIONS, k).join(mobility, "peer")
    best = F.min(F.struct(-F.col("peer_mobility"), "peer"))["peer"]
    summary = near.groupBy("area_key").agg(
        F.count("*").alias("peers"), F.avg("distance").alias("peer_distance"), F.avg("peer_mobility").alias("peer_mobility"), best.alias("best_peer"))
    return z.select("area_key", "mobility").join(summary, "area_key", "left").select(
        "area_key", "mobility", F.coalesce("peers", F.lit(0)).cast("long").alias("peers"), "peer_distance", "peer_mobility",
        (F.col("mobility") - F.col("peer_mobility")).alias("mobility_gap"), "best_peer",
    )
