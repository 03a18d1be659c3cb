"""Composite plans: one dashboard refresh, and the views for ad-hoc SQL.

A dashboard refresh runs eight reports over the same feature store. The
store is computed once per refresh and checkpointed to the shared folder,
so the eight reports read it instead of re-aggregating the event tables
eight times.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitboss.operators import features as feat
from pitboss.operators import chat, floor, recommend, reports
from pitboss.operators import player_windows as pw
from pitboss.sources import store

REPORTS = ("current_kpis", "kpi_deltas", "radar_top", "priority_recommendations", "tier_report",
           "action_counts", "floor_map", "tier_distribution", "game_distribution")


def dashboard_reports(features: DataFrame, predictions: DataFrame, floor_recs: DataFrame) -> dict[str, DataFrame]:
    """The live dashboard's reports over one feature store."""
    radar = feat.high_roller_radar(feat.high_roller_similarity(features))
    recs = recommend.actionable_recommendations(predictions, features)
    kpis = reports.current_kpis(features)
    return {
        "current_kpis": kpis,
        "kpi_deltas": reports.kpi_deltas(kpis),
        "radar_top": reports.radar_top(radar),
        "priority_recommendations": recommend.priority_recommendations(recs),
        "tier_report": reports.tier_report(reports.theo_by_tier(features)),
        "action_counts": recommend.action_counts(recs),
        "floor_map": floor.floor_map(floor_recs),
        "tier_distribution": reports.tier_distribution(features),
        "game_distribution": reports.game_distribution(features),
    }


def dashboard_refresh(bets: DataFrame, orders: DataFrame, charges: DataFrame, dim: DataFrame,
                      predictions: DataFrame) -> DataFrame:
    """One refresh: every report as (report, rows, result JSON), in panel order.

    Each report is small (a top-k, a handful of tiers or the floor's tables),
    so its rows are packed into one JSON value per report.
    """
    features = feat.player_features(bets, orders, charges).checkpoint(eager=True)
    floor_recs = floor.table_recommendations(dim, floor.table_latest(floor.table_activity(bets)))
    panels = dashboard_reports(features, predictions, floor_recs)
    out = None
    for i, name in enumerate(REPORTS):
        df = panels[name]
        # Collected lists have no sure order, so each row carries its place in the sorted report.
        placed = df.select(F.monotonically_increasing_id().alias("place"), F.struct(*df.columns).alias("row"))
        ordered = F.sort_array(F.collect_list(F.struct("place", "row")))
        packed = placed.agg(
            F.count(F.lit(1)).alias("rows"),
            F.to_json(F.transform(ordered, lambda r: r.row)).alias("result"),
        ).select(F.lit(i + 1).alias("panel"), F.lit(name).alias("report"), "rows", "result")
        out = packed if out is None else out.unionByName(packed)
    return out


def report_relations(bets: DataFrame, orders: DataFrame, charges: DataFrame, dim: DataFrame,
                     predictions: DataFrame, chat_log: DataFrame) -> dict[str, DataFrame]:
    """Event tables, feature views, floor views, predictions and recommendations by name."""
    features = feat.player_features(bets, orders, charges)
    similarity = feat.high_roller_similarity(features)
    activity = floor.table_activity(bets)
    latest = floor.table_latest(activity)
    return {
        "bets": bets,
        "fnb_orders": orders,
        "hotel_charges": charges,
        "floor_tables": dim,
        "predictions": predictions,
        "chat_messages": chat.compact_chat_log(chat_log),
        "player_session_features": pw.player_session_features(bets),
        "player_theo_cumulative": pw.player_theo_cumulative(bets),
        "player_features": features,
        "high_roller_similarity": similarity,
        "high_roller_radar": feat.high_roller_radar(similarity),
        "table_activity": activity,
        "table_latest": latest,
        "table_recommendations": floor.table_recommendations(dim, latest),
        "actionable_recommendations": recommend.actionable_recommendations(predictions, features),
        "theo_by_tier": reports.theo_by_tier(features),
        "dashboard_stats": reports.dashboard_stats(features),
    }


def register_report_views(spark: SparkSession, relations: dict[str, DataFrame]) -> DataFrame:
    """Register every relation as a temp view; returns (view_name, rows) read through SQL."""
    names = store.register_views(spark, relations)
    counts = [spark.sql(f"SELECT '{name}' AS view_name, count(*) AS rows FROM {name}") for name in names]
    out = counts[0]
    for df in counts[1:]:
        out = out.unionByName(df)
    return out
