"""Live views maintained from the streaming aggregates with `foreachBatch`.

Each micro-batch carries the window rows whose aggregates changed (update
mode). The batch function writes them as a new version of the window store
(`batch=<id>` folders written in overwrite mode, so a retried batch rewrites
the same folder), then recomputes only what those rows can change:

* player side: every feature row of the players touched by the batch (their
  lifetime theo moved, so all their windows did), their radar rows (with a
  removal marker when a player stops qualifying), and the theo-by-tier and
  headline roll-ups over the current feature store;
* floor side: the latest window of the tables touched, and the limit advice
  for the floor;
* scoring: new predictions for the players touched, which replace these
  players' earlier ones, and the recommendations refreshed on them.

Streams restart from their checkpoint folder; with the idempotent batch
folders nothing is lost or counted twice.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType
from pyspark.sql.streaming import StreamingQuery

from pitboss import config, schemas
from pitboss.models import training
from pitboss.operators import features as feat
from pitboss.operators import floor, recommend
from pitboss.operators import player_windows as pw
from pitboss.sources import store
from pitboss.streaming import windows as sw

WINDOW_KEY = ["player_id", "window_start"]
TABLE_WINDOW_KEY = ["table_id", "window_start"]

# Trigger that drains what is available and stops; live jobs pass their own.
DRAIN = {"availableNow": True}


@dataclass(frozen=True)
class PlayerViewPaths:
    """Folders of the player-side stores under one root."""
    root: str

    def __getattr__(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"


def features_from_windows(windows: DataFrame, minutes: int = config.WINDOW_MINUTES) -> DataFrame:
    """Feature rows (with similarity) from combined player windows.

    Windows with gaming drive the rows; the same row's F&B and hotel columns
    are zero-filled; lifetime theo sums the player's exact window totals.
    """
    lifetime = feat.lifetime_totals(windows)
    gaming = windows.where(F.col("games_played") > 0)
    fnb = windows.select(*WINDOW_KEY, *pw.FNB_COLUMNS).where(F.col("fnb_orders") > 0)
    hotel = windows.select(*WINDOW_KEY, *pw.HOTEL_COLUMNS).where(F.col("hotel_events") > 0)
    features = feat.assemble_features(
        gaming.select("player_id", "window_start", "window_end", *pw.GAMING_COLUMNS), fnb, hotel, lifetime, minutes
    )
    return feat.with_similarity(features)


def _radar_changes(scored: DataFrame, affected: DataFrame) -> DataFrame:
    radar = feat.high_roller_radar(scored.select(*feat.SIMILARITY_COLUMNS))
    gone = affected.join(radar.select("player_id"), "player_id", "left_anti")
    removed = gone.select("player_id", *[F.lit(None).cast(radar.schema[c].dataType).alias(c)
                                         for c in feat.RADAR_COLUMNS[1:]])
    return radar.withColumn("_present", F.lit(True)).unionByName(removed.withColumn("_present", F.lit(False)))


_DEC = DecimalType(38, 10)
ROLLUP_KEY = ["player_id", "tier"]


def rollup_parts(features: DataFrame) -> DataFrame:
    """Per (player, tier): exact partial sums of the feature columns the roll-ups use.

    The roll-ups are sums and means over feature windows, so they can be
    rebuilt from these players-sized partials instead of from every window.
    """
    def dsum(c: str):
        return F.sum(F.col(c).cast(_DEC)).alias(f"{c}_sum")

    def n(c: str):
        return F.count(c).alias(f"{c}_n")

    return features.groupBy(*ROLLUP_KEY).agg(
        F.count(F.lit(1)).alias("windows"),
        dsum("cumulative_theo_win"), n("cumulative_theo_win"),
        dsum("effective_house_edge"), n("effective_house_edge"),
        dsum("avg_bet"), n("avg_bet"),
        dsum("spend_per_minute"), n("spend_per_minute"),
        dsum("total_bet"), dsum("theo_win_window"),
    )


def _parts_changes(spark: SparkSession, scored: DataFrame, affected: DataFrame, paths: "PlayerViewPaths",
                   batch_id: int) -> DataFrame:
    fresh = rollup_parts(scored)
    before = store.read_current(spark, paths.rollup_parts, ROLLUP_KEY, schema=fresh.schema,
                                touched=affected, batch_id=batch_id).join(affected, "player_id", "left_semi")
    same_key = (before["player_id"] == fresh["player_id"]) & before["tier"].eqNullSafe(fresh["tier"])
    gone = before.join(fresh, same_key, "left_anti")
    removed = gone.select(*ROLLUP_KEY, *[F.lit(None).cast(fresh.schema[c].dataType).alias(c)
                                         for c in fresh.columns if c not in ROLLUP_KEY])
    return fresh.withColumn("_present", F.lit(True)).unionByName(removed.withColumn("_present", F.lit(False)))


def _mean(sum_col: str, n_col: str):
    return F.try_divide(F.sum(sum_col).cast("double"), F.sum(n_col))


def theo_by_tier_from_parts(parts: DataFrame) -> DataFrame:
    """`reports.theo_by_tier` rebuilt from per-player partial sums."""
    return parts.groupBy("tier").agg(
        F.count(F.lit(1)).alias("players"),
        F.sum("cumulative_theo_win_sum").cast("double").alias("total_theo_win"),
        _mean("cumulative_theo_win_sum", "cumulative_theo_win_n").alias("avg_theo_per_player"),
        _mean("effective_house_edge_sum", "effective_house_edge_n").alias("avg_effective_house_edge"),
    )


def dashboard_stats_from_parts(parts: DataFrame) -> DataFrame:
    """`reports.dashboard_stats` rebuilt from per-player partial sums."""
    return parts.agg(
        F.count_distinct("player_id").alias("active_players"),
        _mean("avg_bet_sum", "avg_bet_n").alias("avg_bet_all"),
        _mean("spend_per_minute_sum", "spend_per_minute_n").alias("avg_spend_per_min"),
        F.sum("total_bet_sum").cast("double").alias("total_wagered"),
        F.sum("theo_win_window_sum").cast("double").alias("theo_win_window"),
        _mean("effective_house_edge_sum", "effective_house_edge_n").alias("avg_house_edge"),
    )


# Stores of the player side and their keys; all are bucketed by player.
PLAYER_STORES = {
    "windows": WINDOW_KEY,
    "features": WINDOW_KEY,
    "radar": ["player_id"],
    "rollup_parts": ROLLUP_KEY,
    "predictions": ["player_id"],
    "recommendations": WINDOW_KEY,
}

# Micro-batches between compactions of the versioned stores.
COMPACT_EVERY = 20
# Older reports stay for so many cycles, for those who still read them.
KEEP_SNAPSHOTS = 20


def _compact_due(batch_id: int, every: int | None) -> bool:
    return bool(every) and batch_id % every == every - 1


def player_views_batch(spark: SparkSession, changed: DataFrame, batch_id: int, paths: PlayerViewPaths,
                       minutes: int = config.WINDOW_MINUTES,
                       compact_every: int | None = None) -> DataFrame | None:
    """Apply one micro-batch of changed player windows to the player-side stores.

    Only the buckets of the touched players are read. Returns the new feature
    rows of the touched players (None for an empty batch).
    """
    changed = changed.persist()
    try:
        if changed.isEmpty():
            return None
        store.write_version(changed, paths.windows, batch_id, bucket_key="player_id")
        affected = changed.select("player_id").distinct()
        windows = store.read_current(spark, paths.windows, WINDOW_KEY, touched=affected, batch_id=batch_id, with_own=True).join(
            affected, "player_id", "left_semi")
        scored = features_from_windows(windows, minutes).persist()
        store.write_version(scored, paths.features, batch_id, bucket_key="player_id")
        store.write_version(_radar_changes(scored, affected), paths.radar, batch_id, bucket_key="player_id")
        store.write_version(_parts_changes(spark, scored, affected, paths, batch_id), paths.rollup_parts, batch_id,
                            bucket_key="player_id")
        parts = store.read_current(spark, paths.rollup_parts, ROLLUP_KEY, batch_id=batch_id, with_own=True)
        store.write_snapshot(theo_by_tier_from_parts(parts), paths.theo_by_tier, KEEP_SNAPSHOTS)
        store.write_snapshot(dashboard_stats_from_parts(parts), paths.dashboard_stats, KEEP_SNAPSHOTS)
        if _compact_due(batch_id, COMPACT_EVERY if compact_every is None else compact_every):
            for name in ("windows", "features", "radar", "rollup_parts"):
                store.compact(spark, getattr(paths, name), PLAYER_STORES[name], batch_id, bucket_key="player_id")
        return scored
    finally:
        changed.unpersist()


def _write_changes(batch: DataFrame, path: str, batch_id: int, key: list[str],
                   bucket_key: str | None = None) -> None:
    """Store a micro-batch's changed rows as a version; compact when due."""
    batch = batch.persist()
    try:
        if batch.isEmpty():
            return
        store.write_version(batch, path, batch_id, bucket_key=bucket_key)
        if _compact_due(batch_id, COMPACT_EVERY):
            store.compact(batch.sparkSession, path, key, batch_id, bucket_key=bucket_key)
    finally:
        batch.unpersist()


def _start(stream: DataFrame, checkpoint: str, handler: Callable[[DataFrame, int], None],
           trigger: Mapping | None, output_mode: str = "update") -> StreamingQuery:
    writer = (stream.writeStream.outputMode(output_mode)
              .option("checkpointLocation", checkpoint).foreachBatch(handler))
    return writer.trigger(**dict(trigger or DRAIN)).start()


def run_player_windows(gaming: DataFrame, fnb: DataFrame, hotel: DataFrame, root: str,
                       trigger: Mapping | None = None, watermark: str | None = None,
                       minutes: int = config.WINDOW_MINUTES) -> StreamingQuery:
    """Keep the player window store under `root/windows` current."""
    paths = PlayerViewPaths(root)

    def handle(batch: DataFrame, batch_id: int) -> None:
        _write_changes(batch, paths.windows, batch_id, WINDOW_KEY, "player_id")

    stream = sw.stream_player_windows(gaming, fnb, hotel, minutes, watermark)
    return _start(stream, f"{root}/_checkpoint", handle, trigger)


def run_player_views(gaming: DataFrame, fnb: DataFrame, hotel: DataFrame, root: str,
                     trigger: Mapping | None = None, watermark: str | None = None,
                     minutes: int = config.WINDOW_MINUTES) -> StreamingQuery:
    """Keep features, similarity, radar and roll-ups under `root` current."""
    spark = gaming.sparkSession
    paths = PlayerViewPaths(root)

    def handle(batch: DataFrame, batch_id: int) -> None:
        result = player_views_batch(spark, batch, batch_id, paths, minutes)
        if result is not None:
            result.unpersist()

    stream = sw.stream_player_windows(gaming, fnb, hotel, minutes, watermark)
    return _start(stream, f"{root}/_checkpoint", handle, trigger)


def current_player_windows(spark: SparkSession, root: str) -> DataFrame:
    return store.read_current(spark, PlayerViewPaths(root).windows, WINDOW_KEY).select(*sw.WINDOW_COLUMNS)


def current_features(spark: SparkSession, root: str) -> DataFrame:
    return store.read_current(spark, PlayerViewPaths(root).features, WINDOW_KEY).select(
        *feat.FEATURE_COLUMNS, "high_roller_similarity")


def current_radar(spark: SparkSession, root: str) -> DataFrame:
    return store.read_current(spark, PlayerViewPaths(root).radar, ["player_id"]).select(*feat.RADAR_COLUMNS)


def current_rollup(spark: SparkSession, root: str, name: str) -> DataFrame:
    return store.read_latest(spark, getattr(PlayerViewPaths(root), name))


def run_table_activity(gaming: DataFrame, root: str, trigger: Mapping | None = None,
                       watermark: str | None = None, minutes: int = config.WINDOW_MINUTES) -> StreamingQuery:
    """Keep the table window store under `root/activity` current."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        _write_changes(batch, f"{root}/activity", batch_id, TABLE_WINDOW_KEY)

    stream = sw.stream_table_activity(gaming, minutes, watermark)
    return _start(stream, f"{root}/_checkpoint", handle, trigger)


def current_table_activity(spark: SparkSession, root: str) -> DataFrame:
    return store.read_current(spark, f"{root}/activity", TABLE_WINDOW_KEY).select(*floor.ACTIVITY_COLUMNS)


def run_floor_views(gaming: DataFrame, dim: DataFrame, root: str, trigger: Mapping | None = None,
                    watermark: str | None = None, minutes: int = config.WINDOW_MINUTES) -> StreamingQuery:
    """Keep table activity, each table's latest window and the limit advice current."""
    spark = gaming.sparkSession

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            if batch.isEmpty():
                return
            changed = batch.select(*floor.ACTIVITY_COLUMNS)
            store.write_version(changed, f"{root}/activity", batch_id)
            # A table's new latest window is the newest of its previous latest
            # row and its changed windows, a changed row winning for the same
            # window; the activity history itself is never read back.
            previous = store.read_current(spark, f"{root}/table_latest", ["table_id"], schema=changed.schema,
                                          batch_id=batch_id)
            candidates = changed.withColumn("_fresh", F.lit(1)).unionByName(
                previous.join(changed.select("table_id").distinct(), "table_id", "left_semi")
                .withColumn("_fresh", F.lit(0)))
            order = Window.partitionBy("table_id").orderBy(F.col("window_start").desc(), F.col("_fresh").desc())
            newest = candidates.withColumn("_r", F.row_number().over(order)).where(F.col("_r") == 1)
            store.write_version(newest.drop("_r", "_fresh"), f"{root}/table_latest", batch_id)
            if _compact_due(batch_id, COMPACT_EVERY):
                store.compact(spark, f"{root}/activity", TABLE_WINDOW_KEY, batch_id)
                store.compact(spark, f"{root}/table_latest", ["table_id"], batch_id)
            latest = store.read_current(spark, f"{root}/table_latest", ["table_id"], batch_id=batch_id, with_own=True)
            store.write_snapshot(floor.table_recommendations(dim, latest), f"{root}/table_recommendations", KEEP_SNAPSHOTS)
        finally:
            batch.unpersist()

    stream = sw.stream_table_activity(gaming, minutes, watermark)
    return _start(stream, f"{root}/_checkpoint", handle, trigger)


def run_theo_cumulative(gaming: DataFrame, root: str, trigger: Mapping | None = None) -> StreamingQuery:
    """Keep lifetime theo per player under `root/theo` current."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        _write_changes(batch, f"{root}/theo", batch_id, ["player_id"], "player_id")

    return _start(sw.stream_theo_cumulative(gaming), f"{root}/_checkpoint", handle, trigger)


def current_theo(spark: SparkSession, root: str) -> DataFrame:
    return store.read_current(spark, f"{root}/theo", ["player_id"]).select(
        "player_id", "cumulative_theo_win", "cumulative_wagered", "effective_house_edge")


def run_scoring(gaming: DataFrame, fnb: DataFrame, hotel: DataFrame, models: dict[str, PipelineModel],
                root: str, trigger: Mapping | None = None, watermark: str | None = None,
                minutes: int = config.WINDOW_MINUTES) -> StreamingQuery:
    """The closed loop: windows, features, scores, stored predictions, recommendations.

    Each cycle scores the players whose windows changed, replaces their stored
    predictions and refreshes the recommendations. The other players' rows stay
    as they are and aren't written again. A cycle with no changes stores nothing.
    Live jobs pass `trigger={"processingTime": "10 seconds"}`.
    """
    spark = gaming.sparkSession
    paths = PlayerViewPaths(root)

    def handle(batch: DataFrame, batch_id: int) -> None:
        scored = player_views_batch(spark, batch, batch_id, paths, minutes)
        if scored is None:
            return
        try:
            as_of = datetime.now(timezone.utc).replace(microsecond=0)
            fresh = training.score_players(models, scored.select(*feat.MODEL_INPUT_COLUMNS), as_of).persist()
            store.write_version(fresh, paths.predictions, batch_id, bucket_key="player_id")
            # Only the touched players' recommendations change: new scores on new features.
            recs = recommend.actionable_recommendations(fresh, scored)
            store.write_version(recs, paths.recommendations, batch_id, bucket_key="player_id")
            if _compact_due(batch_id, COMPACT_EVERY):
                for name in ("predictions", "recommendations"):
                    store.compact(spark, getattr(paths, name), PLAYER_STORES[name], batch_id, bucket_key="player_id")
            fresh.unpersist()
        finally:
            scored.unpersist()

    stream = sw.stream_player_windows(gaming, fnb, hotel, minutes, watermark)
    return _start(stream, f"{root}/_checkpoint", handle, trigger)


def current_recommendations(spark: SparkSession, root: str) -> DataFrame:
    return store.read_current(spark, PlayerViewPaths(root).recommendations, WINDOW_KEY).select(
        *recommend.RECOMMENDATION_COLUMNS)


def current_predictions(spark: SparkSession, root: str) -> DataFrame:
    return store.read_current(spark, PlayerViewPaths(root).predictions, ["player_id"], schema=schemas.PREDICTIONS).select(
        *[f.name for f in schemas.PREDICTIONS.fields])
