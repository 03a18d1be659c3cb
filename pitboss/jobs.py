"""Runnable jobs: each reads the landed tables under one folder and returns
the lazy DataFrame of one report or view.

Every job takes (spark, base_dir), where base_dir holds one
`<table>.parquet` per landed table (bets, fnb_orders, hotel_charges,
floor_tables, predictions, chat_messages, feed_messages). Jobs that write
state (stored predictions, compacted logs, models, streams) write under the
session's shared folder (see `pitboss.session.shared_dir`).
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitboss import session as sess
from pitboss.models import labels, observed_churn, training
from pitboss.operators import arrivals, chat, drift, event_history, floor, history, outcomes, recommend, reports, running
from pitboss.operators import features as feat
from pitboss.operators import player_windows as pw
from pitboss.plans import dashboard
from pitboss.sources import feed, store
from pitboss.sources import tables as src
from pitboss.streaming import ingest
from pitboss.streaming import views as stream_views


def _events(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    sess.prepare_session(spark)
    return src.bets(spark, base_dir), src.fnb_orders(spark, base_dir), src.hotel_charges(spark, base_dir)


def _features(spark: SparkSession, base_dir: str) -> DataFrame:
    return feat.player_features(*_events(spark, base_dir))


def _similarity(spark: SparkSession, base_dir: str) -> DataFrame:
    return feat.high_roller_similarity(_features(spark, base_dir))


def _radar(spark: SparkSession, base_dir: str) -> DataFrame:
    return feat.high_roller_radar(_similarity(spark, base_dir))


# --- player windows and the feature store ----------------------------------

def bet_theo(spark: SparkSession, base_dir: str) -> DataFrame:
    sess.prepare_session(spark)
    return pw.bet_theo(src.bets(spark, base_dir))


def player_session_features(spark: SparkSession, base_dir: str) -> DataFrame:
    sess.prepare_session(spark)
    return pw.player_session_features(src.bets(spark, base_dir))


def player_fnb_features(spark: SparkSession, base_dir: str) -> DataFrame:
    sess.prepare_session(spark)
    return pw.player_fnb_features(src.fnb_orders(spark, base_dir))


def player_hotel_features(spark: SparkSession, base_dir: str) -> DataFrame:
    sess.prepare_session(spark)
    return pw.player_hotel_features(src.hotel_charges(spark, base_dir))


def player_theo_cumulative(spark: SparkSession, base_dir: str) -> DataFrame:
    sess.prepare_session(spark)
    return pw.player_theo_cumulative(src.bets(spark, base_dir))


def player_features(spark: SparkSession, base_dir: str) -> DataFrame:
    return _features(spark, base_dir)


def features_as_of(spark: SparkSession, base_dir: str) -> DataFrame:
    return feat.features_as_of(*_events(spark, base_dir))


def feature_row_count(spark: SparkSession, base_dir: str) -> DataFrame:
    sess.prepare_session(spark)
    return feat.feature_row_count(src.bets(spark, base_dir))


def high_roller_similarity(spark: SparkSession, base_dir: str) -> DataFrame:
    return _similarity(spark, base_dir)


def high_roller_radar(spark: SparkSession, base_dir: str) -> DataFrame:
    return _radar(spark, base_dir)


def emerging_high_rollers(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten non-high-roller players who look most like high rollers."""
    return feat.emerging_high_rollers(_radar(spark, base_dir), k=10)


def model_input(spark: SparkSession, base_dir: str) -> DataFrame:
    return feat.model_input(_features(spark, base_dir))


# --- the gaming floor --------------------------------------------------------

def _table_latest(spark: SparkSession, base_dir: str) -> DataFrame:
    sess.prepare_session(spark)
    return floor.table_latest(floor.table_activity(src.bets(spark, base_dir)))


def _table_recommendations(spark: SparkSession, base_dir: str) -> DataFrame:
    return floor.table_recommendations(src.floor_tables(spark, base_dir), _table_latest(spark, base_dir))


def floor_dimension(spark: SparkSession, base_dir: str) -> DataFrame:
    return src.floor_tables(spark, base_dir)


def table_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    sess.prepare_session(spark)
    return floor.table_activity(src.bets(spark, base_dir))


def table_latest(spark: SparkSession, base_dir: str) -> DataFrame:
    return _table_latest(spark, base_dir)


def table_recommendations(spark: SparkSession, base_dir: str) -> DataFrame:
    return _table_recommendations(spark, base_dir)


def floor_map(spark: SparkSession, base_dir: str) -> DataFrame:
    return floor.floor_map(_table_recommendations(spark, base_dir))


def tables_needing_attention(spark: SparkSession, base_dir: str) -> DataFrame:
    return floor.tables_needing_attention(floor.floor_map(_table_recommendations(spark, base_dir)))


def avg_bet_by_game(spark: SparkSession, base_dir: str) -> DataFrame:
    sess.prepare_session(spark)
    return floor.avg_bet_by_game(floor.table_windows(src.bets(spark, base_dir)))


def assign_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    sess.prepare_session(spark)
    return floor.assign_tables(src.bets(spark, base_dir), src.floor_tables(spark, base_dir))


# --- recommendations ---------------------------------------------------------

def _recommendations(spark: SparkSession, base_dir: str, grain: str) -> DataFrame:
    return recommend.actionable_recommendations(src.predictions(spark, base_dir), _features(spark, base_dir), grain)


def actionable_recommendations(spark: SparkSession, base_dir: str) -> DataFrame:
    return _recommendations(spark, base_dir, "window")


def actionable_recommendations_latest(spark: SparkSession, base_dir: str) -> DataFrame:
    return _recommendations(spark, base_dir, "player")


def action_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return recommend.action_counts(_recommendations(spark, base_dir, "window"))


def priority_recommendations(spark: SparkSession, base_dir: str) -> DataFrame:
    return recommend.priority_recommendations(_recommendations(spark, base_dir, "window"), k=20)


def top_offers(spark: SparkSession, base_dir: str) -> DataFrame:
    return recommend.top_offers(_recommendations(spark, base_dir, "window"), k=20)


def vip_candidate_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return recommend.vip_candidate_summary(_recommendations(spark, base_dir, "player"))


def churn_by_tier(spark: SparkSession, base_dir: str) -> DataFrame:
    return recommend.churn_by_tier(_recommendations(spark, base_dir, "player"))


def urgent_retention_count(spark: SparkSession, base_dir: str) -> DataFrame:
    return recommend.urgent_retention_count(_recommendations(spark, base_dir, "player"))


def offers_for_tier(spark: SparkSession, base_dir: str) -> DataFrame:
    return recommend.offers_for_tier(_recommendations(spark, base_dir, "player"), tier="gold")


# --- reports -----------------------------------------------------------------

def theo_by_tier(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.theo_by_tier(_features(spark, base_dir))


def theo_by_tier_per_player(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.theo_by_tier_per_player(_features(spark, base_dir))


def tier_house_edge(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.tier_house_edge(reports.theo_by_tier_per_player(_features(spark, base_dir)), tier="diamond")


def best_tier_per_player(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.best_tier_per_player(reports.theo_by_tier_per_player(_features(spark, base_dir)))


def dashboard_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.dashboard_stats(_features(spark, base_dir))


def current_kpis(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.current_kpis(feat.newest_features(*_events(spark, base_dir)))


def kpi_deltas(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.kpi_deltas(current_kpis(spark, base_dir))


def tier_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.tier_distribution(_features(spark, base_dir))


def game_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.game_distribution(_features(spark, base_dir))


def tier_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.tier_report(reports.theo_by_tier(_features(spark, base_dir)))


def tiers_by_theo(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.tiers_by_theo(reports.theo_by_tier(_features(spark, base_dir)))


def top_theo_windows(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.top_theo_windows(_features(spark, base_dir), k=10)


def radar_top(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.radar_top(_radar(spark, base_dir), k=15)


def radar_similarity_bands(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.radar_similarity_bands(_radar(spark, base_dir))


def emerging_above(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.emerging_above(_radar(spark, base_dir), score=0.6)


def cohort_theo(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lifetime theo of the top five high-roller candidates."""
    cohort = feat.emerging_high_rollers(_radar(spark, base_dir), k=5)
    theo = pw.player_theo_cumulative(src.bets(spark, base_dir))
    return reports.cohort_theo(theo, cohort)


def top_players_by_theo(spark: SparkSession, base_dir: str) -> DataFrame:
    sess.prepare_session(spark)
    return reports.top_players_by_theo(pw.player_theo_cumulative(src.bets(spark, base_dir)), k=5)


# --- recomputed running totals -------------------------------------------------

def running_gaming_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    sess.prepare_session(spark)
    sess.shared_dir(spark)
    return running.running_gaming_totals(src.bets(spark, base_dir))


def running_fnb_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    sess.prepare_session(spark)
    sess.shared_dir(spark)
    return running.running_fnb_totals(src.fnb_orders(spark, base_dir))


# --- raw feed ------------------------------------------------------------------

def decode_gaming_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    sess.prepare_session(spark)
    return feed.decode_gaming_messages(src.feed_messages(spark, base_dir))


def decode_fnb_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    sess.prepare_session(spark)
    return feed.decode_fnb_messages(src.feed_messages(spark, base_dir))


def decode_hotel_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    sess.prepare_session(spark)
    return feed.decode_hotel_messages(src.feed_messages(spark, base_dir))


def quarantine_bad_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    sess.prepare_session(spark)
    return feed.quarantine_bad_messages(src.feed_messages(spark, base_dir))


def publish_event_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publish the event history as JSON feed messages, one folder per topic."""
    sess.prepare_session(spark)
    messages = feed.publish_event_feed(*_events(spark, base_dir))
    feed.write_feed(messages, sess.job_dir(spark, "event_feed"))
    return messages


def merge_event_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merge the landed tables and the raw feed into one history that holds every event once."""
    bets, orders, charges = _events(spark, base_dir)
    root = sess.job_dir(spark, "event_history")
    event_history.merge_events(spark, root, {"gaming": bets, "fnb": orders, "hotel": charges}, src.feed_messages(spark, base_dir))
    return event_history.event_history(spark, root)


# --- stored predictions ----------------------------------------------------------

def replace_predictions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store the predictions table as the current predictions and read them back."""
    sess.prepare_session(spark)
    path = sess.job_dir(spark, "predictions")
    store.replace_predictions(src.predictions(spark, base_dir), path)
    return store.read_predictions(spark, path)


# --- chat log --------------------------------------------------------------------

def _message_store(spark: SparkSession, base_dir: str) -> DataFrame:
    sess.prepare_session(spark)
    return chat.compact_chat_log(src.chat_messages(spark, base_dir))


def compact_chat_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """Compact the chat write log into the message store, stored as a snapshot."""
    path = sess.job_dir(spark, "message_store")
    store.write_snapshot(_message_store(spark, base_dir), path)
    return store.read_latest(spark, path)


def session_transcripts(spark: SparkSession, base_dir: str) -> DataFrame:
    sess.shared_dir(spark)
    return chat.session_transcripts(_message_store(spark, base_dir))


def recent_context(spark: SparkSession, base_dir: str) -> DataFrame:
    return chat.recent_context(_message_store(spark, base_dir))


def unpack_message_results(spark: SparkSession, base_dir: str) -> DataFrame:
    return chat.unpack_results(_message_store(spark, base_dir))


def pack_message_results(spark: SparkSession, base_dir: str) -> DataFrame:
    messages = _message_store(spark, base_dir)
    return chat.pack_results(chat.unpack_results(messages), messages)


# --- models ------------------------------------------------------------------------

def _model_input(spark: SparkSession, base_dir: str) -> DataFrame:
    return feat.model_input(_features(spark, base_dir))


def _model_home(spark: SparkSession, base_dir: str) -> str:
    """The folder for models of `base_dir` as its event files are now; new or changed files give another one."""
    files = sess.file_versions(spark, [src.table_path(base_dir, name) for name in ("bets", "fnb_orders", "hotel_charges")])
    digest = hashlib.sha1(repr((base_dir.rstrip("/"), files)).encode()).hexdigest()[:12]
    return f"{sess.shared_dir(spark)}/player_models-{digest}"


def _trained(spark: SparkSession, base_dir: str,
             names: tuple[str, ...] = training.MODEL_NAMES, home: str | None = None) -> tuple[dict, DataFrame]:
    """The named fitted models and their labelled frame, each made once per data folder.

    All are stored under the shared folder; later jobs on the same folder
    load them and fit only the models they need that are still missing. The
    windows the frame was made from are kept beside it for scoring.
    `home` is the folder for all this, if the caller has looked it up already.
    """
    home = home or _model_home(spark, base_dir)
    if not sess.path_exists(spark, f"{home}/windows_done"):
        windows = _model_input(spark, base_dir).checkpoint()
        windows.write.mode("overwrite").parquet(f"{home}/windows")
        frame, _ = training.training_frame(windows)
        frame.write.mode("overwrite").parquet(f"{home}/frame")
        _mark_done(spark, f"{home}/windows_done")
    frame = spark.read.parquet(f"{home}/frame")
    missing = tuple(name for name in names if not sess.path_exists(spark, f"{home}/{name}_done"))
    if missing:
        models = training.fit_models(frame) if missing == training.MODEL_NAMES else training.fit_models(frame, names=missing)
        training.save_models(models, f"{home}/models")
        for name in missing:
            _mark_done(spark, f"{home}/{name}_done")
    return training.load_models(f"{home}/models", names), frame


def _mark_done(spark: SparkSession, path: str) -> None:
    spark.createDataFrame([("done",)], "v string").write.mode("overwrite").text(path)


def feature_vector(spark: SparkSession, base_dir: str) -> DataFrame:
    return labels.feature_vector(_model_input(spark, base_dir))


def label_cutoffs(spark: SparkSession, base_dir: str) -> DataFrame:
    sess.shared_dir(spark)
    return labels.label_cutoffs(_model_input(spark, base_dir))


def approx_label_cutoffs(spark: SparkSession, base_dir: str) -> DataFrame:
    return labels.approx_label_cutoffs(_model_input(spark, base_dir))


def _cutoffs(spark: SparkSession, model_input: DataFrame) -> labels.Cutoffs:
    sess.shared_dir(spark)
    return labels.Cutoffs.from_row(labels.label_cutoffs(model_input).first().asDict())


def label_next_game(spark: SparkSession, base_dir: str) -> DataFrame:
    return labels.label_next_game(_model_input(spark, base_dir))


def label_churn(spark: SparkSession, base_dir: str) -> DataFrame:
    mi = _model_input(spark, base_dir)
    return labels.label_churn(mi, _cutoffs(spark, mi))


def label_offer(spark: SparkSession, base_dir: str) -> DataFrame:
    mi = _model_input(spark, base_dir)
    return labels.label_offer(mi, _cutoffs(spark, mi))


def label_trajectory(spark: SparkSession, base_dir: str) -> DataFrame:
    mi = _model_input(spark, base_dir)
    return labels.label_trajectory(mi, _cutoffs(spark, mi))


def train_test_split(spark: SparkSession, base_dir: str) -> DataFrame:
    return labels.train_test_split(_model_input(spark, base_dir))


def _test_predictions(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    models, frame = _trained(spark, base_dir, (name,))
    return training.test_predictions(models, frame, name)


def train_next_game(spark: SparkSession, base_dir: str) -> DataFrame:
    return _test_predictions(spark, base_dir, "next_game")


def train_churn(spark: SparkSession, base_dir: str) -> DataFrame:
    return _test_predictions(spark, base_dir, "churn")


def train_trajectory(spark: SparkSession, base_dir: str) -> DataFrame:
    return _test_predictions(spark, base_dir, "trajectory")


def train_offer(spark: SparkSession, base_dir: str) -> DataFrame:
    return _test_predictions(spark, base_dir, "offer")


def evaluate_models(spark: SparkSession, base_dir: str) -> DataFrame:
    models, frame = _trained(spark, base_dir)
    return training.evaluate_models(models, frame)


def train_player_models(spark: SparkSession, base_dir: str) -> DataFrame:
    """Train, evaluate and save the four models from all history; returns the evaluation."""
    sess.prepare_session(spark)
    sess.shared_dir(spark)
    _, evaluation, _ = training.train_player_models(
        spark, _model_input(spark, base_dir), sess.job_dir(spark, "player_models"))
    return evaluation


def save_load_models(spark: SparkSession, base_dir: str) -> DataFrame:
    """Save the models, load them back and check that they score the test rows alike."""
    models, frame = _trained(spark, base_dir)
    path = sess.job_dir(spark, "saved_models")
    training.save_models(models, path)
    loaded = training.load_models(path)
    test = frame.where(F.col("split") == "test")
    rows = []
    for name in training.MODEL_NAMES:
        pred = training.PREDICTION[name]
        before = training.predict({name: models[name]}, test).select("player_id", "window_start", F.col(pred).alias("a"))
        after = training.predict({name: loaded[name]}, test).select("player_id", "window_start", F.col(pred).alias("b"))
        differ = before.join(after, ["player_id", "window_start"]).where(~F.col("a").eqNullSafe(F.col("b"))).count()
        rows.append((name, f"{path}/{name}", differ == 0))
    return spark.createDataFrame(rows, "model string, path string, same_predictions boolean")


def score_players(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current predictions per player, stamped with the end of the newest window."""
    home = _model_home(spark, base_dir)
    models, _ = _trained(spark, base_dir, home=home)
    windows = spark.read.parquet(f"{home}/windows")
    newest = pw.newest_window(src.bets(spark, base_dir))
    return training.score_players(models, windows, newest and newest.window_end)


def feature_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    """How far each day's model features have moved from those of the training period."""
    sess.shared_dir(spark)
    return drift.feature_drift(_model_input(spark, base_dir))


def train_observed_churn(spark: SparkSession, base_dir: str) -> DataFrame:
    """Learn who really stops playing, and score the players of a later week."""
    sess.shared_dir(spark)
    return observed_churn.train_observed_churn(*_events(spark, base_dir), sess.job_dir(spark, "observed_churn"))


# --- streaming ---------------------------------------------------------------------
#
# These jobs read the landed tables as file streams, drain them with an
# available-now trigger, and return what the maintained stores hold once the
# streams are done. A live deployment runs the same `pitboss.streaming`
# functions on broker streams with a processing-time trigger.

def _event_streams(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    sess.prepare_session(spark)
    return (src.read_table_stream(spark, base_dir, "bets"),
            src.read_table_stream(spark, base_dir, "fnb_orders"),
            src.read_table_stream(spark, base_dir, "hotel_charges"))


def _drain(query) -> None:
    query.awaitTermination()
    if query.exception():
        raise query.exception()


def stream_player_windows(spark: SparkSession, base_dir: str) -> DataFrame:
    root = sess.job_dir(spark, "player_windows")
    _drain(stream_views.run_player_windows(*_event_streams(spark, base_dir), root))
    return stream_views.current_player_windows(spark, root)


def stream_table_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    root = sess.job_dir(spark, "table_activity")
    bets, _, _ = _event_streams(spark, base_dir)
    _drain(stream_views.run_table_activity(bets, root))
    return stream_views.current_table_activity(spark, root)


def stream_theo_cumulative(spark: SparkSession, base_dir: str) -> DataFrame:
    root = sess.job_dir(spark, "theo_cumulative")
    bets, _, _ = _event_streams(spark, base_dir)
    _drain(stream_views.run_theo_cumulative(bets, root))
    return stream_views.current_theo(spark, root)


def stream_player_views(spark: SparkSession, base_dir: str) -> DataFrame:
    root = sess.job_dir(spark, "player_views")
    _drain(stream_views.run_player_views(*_event_streams(spark, base_dir), root))
    return stream_views.current_features(spark, root)


def stream_floor_views(spark: SparkSession, base_dir: str) -> DataFrame:
    root = sess.job_dir(spark, "floor_views")
    bets, _, _ = _event_streams(spark, base_dir)
    dim = floor.small_side(src.floor_tables(spark, base_dir))
    _drain(stream_views.run_floor_views(bets, dim, root))
    return store.read_latest(spark, f"{root}/table_recommendations")


def stream_scoring(spark: SparkSession, base_dir: str) -> DataFrame:
    """The closed scoring loop over the streamed events, with the saved models."""
    models, _ = _trained(spark, base_dir)
    root = sess.job_dir(spark, "scoring")
    _drain(stream_views.run_scoring(*_event_streams(spark, base_dir), models, root))
    return stream_views.current_predictions(spark, root)


def ingest_event_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Land the raw feed restartably; returns the ledger of one outcome per message."""
    sess.prepare_session(spark)
    root = sess.job_dir(spark, "feed")
    _drain(ingest.run_ingest(src.read_table_stream(spark, base_dir, "feed_messages"), root))
    return ingest.landed(spark, root, "ledger")


# --- dashboard and ad-hoc SQL ----------------------------------------------------------

def dashboard_refresh(spark: SparkSession, base_dir: str) -> DataFrame:
    """One refresh of the live dashboard's reports, one row per report."""
    sess.shared_dir(spark)
    bets, orders, charges = _events(spark, base_dir)
    return dashboard.dashboard_refresh(bets, orders, charges, src.floor_tables(spark, base_dir),
                                       src.predictions(spark, base_dir))


def register_report_views(spark: SparkSession, base_dir: str) -> DataFrame:
    """Register tables and views for ad-hoc SQL; returns each view's name and row count."""
    bets, orders, charges = _events(spark, base_dir)
    relations = dashboard.report_relations(bets, orders, charges, src.floor_tables(spark, base_dir),
                                           src.predictions(spark, base_dir), src.chat_messages(spark, base_dir))
    return dashboard.register_report_views(spark, relations)


def late_arrival_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Events per feed, arrival day and delay class: the input for a watermark choice."""
    bets, orders, charges = _events(spark, base_dir)
    return arrivals.late_arrival_report({"gaming": bets, "fnb": orders, "hotel": charges})


def table_utilization(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per floor table: active windows, share of the span, bets and theo per active window."""
    sess.prepare_session(spark)
    return floor.table_utilization(src.floor_tables(spark, base_dir), floor.table_activity(src.bets(spark, base_dir)))


# --- histories and outcomes --------------------------------------------------------------

def player_visits(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each player's visits to the floor, the unit for host comps."""
    sess.prepare_session(spark)
    return history.player_visits(src.bets(spark, base_dir))


def player_tier_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """The tier each player held from when to when."""
    return history.player_tier_history(*_events(spark, base_dir))


def retention_curves(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many players of each arrival week come back, and their theo by then."""
    sess.prepare_session(spark)
    return history.retention_curves(src.bets(spark, base_dir))


def offer_outcomes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Spend and theo of every offer's player before and after it."""
    return outcomes.offer_outcomes(src.offer_log(spark, base_dir), *_events(spark, base_dir))


def win_versus_theo(spark: SparkSession, base_dir: str) -> DataFrame:
    """Real against expected house win for each table and day."""
    sess.prepare_session(spark)
    return outcomes.win_versus_theo(src.bets(spark, base_dir))
