"""The gaming floor: per-table activity, latest windows and limit advice.

The floor dimension (one row per physical table) is small and does not grow
with the event volume; it is broadcast only after its row count is checked
against `DIMENSION_BROADCAST_ROWS`, and joined by shuffle beyond that.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitboss import config
from pitboss.functions import money, rules
from pitboss.operators import player_windows as pw
from pitboss.operators.features import latest_per_key

ACTIVITY_COLUMNS = (
    "table_id", "window_start", "window_end", "game_type", "table_x", "table_y", "limit_min",
    "limit_max", "active_players", "bets", "avg_bet", "total_bet", "max_bet", "min_bet",
    "theo_win_window",
)

RECOMMENDATION_COLUMNS = (
    "table_id", "game_type", "table_x", "table_y", "limit_min", "limit_max", "active_players",
    "bets", "avg_bet", "max_bet", "total_bet", "theo_win_window", "window_start", "action_type",
    "suggested_limit_min", "suggested_limit_max",
)

# Largest dimension (in rows) that is shipped to every executor.
DIMENSION_BROADCAST_ROWS = 100_000


def small_side(df: DataFrame, max_rows: int = DIMENSION_BROADCAST_ROWS) -> DataFrame:
    """Mark `df` for broadcast when its row count is within `max_rows`.

    The count runs on the (small) dimension only; a dimension above the bound
    is left to a shuffle join.
    """
    return F.broadcast(df) if df.count() <= max_rows else df


def table_aggregates(mask: Column | None = None, edges: Mapping[str, float] | None = None,
                     streaming: bool = False) -> list[Column]:
    """Aggregates of one table window: game, position, limits, players, bets, theo.

    The single-level form used by the streaming job (batch windows use the
    two-level form in `table_windows`). With `streaming` the window keeps its
    player set, as streaming has no distinct count; otherwise Spark's distinct
    aggregation counts players.
    """
    def only(c: Column) -> Column:
        return c if mask is None else F.when(mask, c)

    player = only(F.col("player_id"))
    players = F.size(F.collect_set(player)).cast("long") if streaming else F.count_distinct(player)
    bet = only(F.col("bet_amount"))
    rows = F.count(F.lit(1)) if mask is None else F.count(F.when(mask, F.lit(1)))
    return [
        F.max(only(F.col("game_type"))).alias("game_type"),
        F.max(only(F.col("table_x"))).alias("table_x"),
        F.max(only(F.col("table_y"))).alias("table_y"),
        F.max(only(F.col("limit_min"))).alias("limit_min"),
        F.max(only(F.col("limit_max"))).alias("limit_max"),
        players.alias("active_players"),
        rows.alias("bets"),
        money.money_mean(bet).alias("avg_bet"),
        money.money_sum(bet).alias("total_bet"),
        F.max(bet).alias("max_bet"),
        F.min(bet).alias("min_bet"),
        (F.sum(only(money.theo_micros("game_type", "bet_amount", edges))) / 1000000).alias("theo_win_window"),
        F.sum(money.cents(bet)).alias(pw.BET_CENTS),
    ]


def table_windows(bets: DataFrame, minutes: int = config.WINDOW_MINUTES,
                  edges: Mapping[str, float] | None = None) -> DataFrame:
    """Table window aggregates plus exact bet cents (internal form).

    Two levels, so raw bets only meet hash aggregation: first per (table,
    window, player, game) with the text columns as grouping keys, then a
    roll-up per (table, window) over those few rows, which counts distinct
    players and takes the greatest game name there.
    """
    seated = pw.with_window_start(bets.where(F.col("table_id").isNotNull()), minutes)
    partial = seated.groupBy("table_id", "window_start", "player_id", "game_type").agg(
        F.count(F.lit(1)).alias("_n"),
        F.count("bet_amount").alias("_n_bet"),
        F.sum(money.cents("bet_amount")).alias("_bet"),
        F.max("bet_amount").alias("_max"),
        F.min("bet_amount").alias("_min"),
        F.sum(money.theo_micros("game_type", "bet_amount", edges)).alias("_theo"),
        F.max("table_x").alias("_x"),
        F.max("table_y").alias("_y"),
        F.max("limit_min").alias("_lo"),
        F.max("limit_max").alias("_hi"),
    )
    bet = F.sum("_bet")
    agg = partial.groupBy("table_id", "window_start").agg(
        F.max("game_type").alias("game_type"),
        F.max("_x").alias("table_x"),
        F.max("_y").alias("table_y"),
        F.max("_lo").alias("limit_min"),
        F.max("_hi").alias("limit_max"),
        F.count_distinct("player_id").alias("active_players"),
        F.sum("_n").alias("bets"),
        F.try_divide(bet, F.sum("_n_bet") * 100).alias("avg_bet"),
        (bet / 100).alias("total_bet"),
        F.max("_max").alias("max_bet"),
        F.min("_min").alias("min_bet"),
        (F.sum("_theo") / 1000000).alias("theo_win_window"),
        bet.alias(pw.BET_CENTS),
    )
    return pw.with_window_end(agg, minutes).select(*ACTIVITY_COLUMNS, pw.BET_CENTS)


def table_activity(bets: DataFrame, minutes: int = config.WINDOW_MINUTES,
                   edges: Mapping[str, float] | None = None) -> DataFrame:
    """Per table and window: game, position, limits, distinct players, bet stats, theo.

    Bets without a table are dropped; tables missing from the floor dimension
    are kept.
    """
    return table_windows(bets, minutes, edges).select(*ACTIVITY_COLUMNS)


def table_latest(activity: DataFrame) -> DataFrame:
    """Each table's most recent active window, however old."""
    return latest_per_key(activity, "table_id").select(*ACTIVITY_COLUMNS)


def table_recommendations(dim: DataFrame, latest: DataFrame, broadcast_rows: int = DIMENSION_BROADCAST_ROWS) -> DataFrame:
    """Limit advice for every floor table from its latest window.

    Game, position and limits come from the dimension; metrics are zero-filled
    for tables never used; ids seen only in bets drop out.
    """
    metrics = latest.select("table_id", "active_players", "bets", "avg_bet", "max_bet", "total_bet",
                            "theo_win_window", "window_start")
    joined = small_side(dim, broadcast_rows).join(metrics, "table_id", "left")
    zero = F.lit(0.0)
    filled = joined.select(
        "table_id", "game_type", "table_x", "table_y", "limit_min", "limit_max",
        F.coalesce("active_players", F.lit(0).cast("long")).alias("active_players"),
        F.coalesce("bets", F.lit(0).cast("long")).alias("bets"),
        F.coalesce("avg_bet", zero).alias("avg_bet"),
        F.coalesce("max_bet", zero).alias("max_bet"),
        F.coalesce("total_bet", zero).alias("total_bet"),
        F.coalesce("theo_win_window", zero).alias("theo_win_window"),
        "window_start",
    )
    with_action = filled.withColumn("action_type", rules.table_action())
    low, high = rules.suggested_limits()
    return with_action.select(
        *RECOMMENDATION_COLUMNS[:-2],
        low.alias("suggested_limit_min"),
        high.alias("suggested_limit_max"),
    )


def _limit_label(low: Column, high: Column) -> Column:
    return F.format_string("$%d-$%d", low.cast("long"), high.cast("long"))


def floor_map(recs: DataFrame) -> DataFrame:
    """Table recommendations rounded for display, with `$min-$max` limit labels."""
    return recs.select(
        "table_id", "game_type", "table_x", "table_y", "limit_min", "limit_max", "active_players", "bets",
        money.round_half_up("avg_bet").alias("avg_bet"),
        money.round_half_up("max_bet").alias("max_bet"),
        money.round_half_up("total_bet").alias("total_bet"),
        money.round_half_up("theo_win_window").alias("theo_win_window"),
        "action_type", "suggested_limit_min", "suggested_limit_max",
        _limit_label(F.col("limit_min"), F.col("limit_max")).alias("limit_label"),
        _limit_label(F.col("suggested_limit_min"), F.col("suggested_limit_max")).alias("suggested_label"),
    )


def tables_needing_attention(floor: DataFrame) -> DataFrame:
    """Tables flagged for a limit change: raise first, then by rounded theo."""
    flagged = floor.where(F.col("action_type").isin(rules.RAISE_LIMIT, rules.LOWER_LIMIT))
    rank = F.when(F.col("action_type") == rules.RAISE_LIMIT, F.lit(1)).otherwise(F.lit(2))
    return flagged.orderBy(rank, F.col("theo_win_window").desc_nulls_first(), F.col("table_id").asc()).select(
        "table_id", "game_type", "action_type", "active_players", "avg_bet", "limit_min", "limit_max",
        "suggested_limit_min", "suggested_limit_max",
    )


def avg_bet_by_game(windows: DataFrame) -> DataFrame:
    """Games ranked by Σ total_bet / Σ bets over table windows (NULL game is a group)."""
    agg = windows.groupBy("game_type").agg(
        F.sum(pw.BET_CENTS).alias("_cents"), F.sum("bets").alias("bets")
    )
    return agg.select(
        "game_type",
        F.try_divide(F.col("_cents"), F.col("bets") * 100).alias("avg_bet"),
        (F.col("_cents") / 100).alias("total_bet"),
        "bets",
    ).orderBy(F.col("avg_bet").desc_nulls_first(), F.col("game_type").asc_nulls_last())


def bet_segments(dim: DataFrame) -> DataFrame:
    """Split each game's bet-amount axis into pieces with one candidate set each.

    The pieces are every limit value (a point) and the open gaps between and
    beyond them. A piece's candidates are the tables whose limits hold it; a
    piece no table holds takes the highest-ceiling tables when it lies above
    every maximum, else the lowest-minimum tables. The result is as small as
    the dimension, and every bet falls in exactly one piece of its game.
    """
    tables = dim.select("game_type", "table_id", "table_x", "table_y", "limit_min", "limit_max")
    points = (
        tables.select("game_type", F.col("limit_min").alias("p"))
        .unionByName(tables.select("game_type", F.col("limit_max").alias("p")))
        .distinct()
    )
    order = Window.partitionBy("game_type").orderBy("p")
    gaps = points.select(
        "game_type",
        F.col("p").alias("lo"),
        F.lead("p").over(order).alias("hi"),
    )
    first = points.groupBy("game_type").agg(F.min("p").alias("hi")).select(
        "game_type", F.lit(None).cast("double").alias("lo"), "hi"
    )
    # (lo, hi) open intervals with NULL for an unbounded end; [p, p] points.
    pieces = (
        gaps.withColumn("point", F.lit(False))
        .unionByName(first.withColumn("point", F.lit(False)))
        .unionByName(points.select("game_type", F.col("p").alias("lo"), F.col("p").alias("hi"),
                                   F.lit(True).alias("point")))
    )
    holds = (
        F.when(F.col("point"), (F.col("limit_min") <= F.col("lo")) & (F.col("lo") <= F.col("limit_max")))
        .otherwise(F.col("lo").isNotNull() & F.col("hi").isNotNull()
                   & (F.col("limit_min") <= F.col("lo")) & (F.col("hi") <= F.col("limit_max")))
    )
    per_game = tables.groupBy("game_type").agg(
        F.max("limit_max").alias("top_max"), F.min("limit_min").alias("bottom_min")
    )
    cand = pieces.join(tables, "game_type").join(per_game, "game_type")
    above = F.col("lo").isNotNull() & (F.col("lo") >= F.col("top_max")) & ~F.col("point")
    cand = cand.withColumn("fits", holds).withColumn("above", above)
    ranked = cand.withColumn(
        "_class",
        F.when(F.col("fits"), F.lit(0))
        .when(F.col("above") & (F.col("limit_max") == F.col("top_max")), F.lit(1))
        .when(~F.col("above") & (F.col("limit_min") == F.col("bottom_min")), F.lit(1))
        .otherwise(F.lit(9)),
    )
    piece_key = ["game_type", "lo", "hi", "point"]
    best = F.min("_class").over(Window.partitionBy(*piece_key))
    chosen = ranked.withColumn("_best", best).where(F.col("_class") == F.col("_best"))
    return chosen.groupBy(*piece_key).agg(
        F.array_sort(F.collect_list(F.struct("table_id", "table_x", "table_y", "limit_min", "limit_max")))
        .alias("candidates")
    )


def assign_tables(bets: DataFrame, dim: DataFrame, broadcast_rows: int = DIMENSION_BROADCAST_ROWS) -> DataFrame:
    """Place every bet at a table of its game whose limits hold it.

    With no fit, a bet above every maximum goes to a highest-ceiling table,
    any other to a lowest-minimum table. Among equal candidates the pick is a
    hash of the event id, so reruns agree. Unknown or NULL games and NULL
    bets get table 'unknown' with zero position and limits.
    """
    segments = small_side(bet_segments(dim), broadcast_rows)
    bet = F.col("b.bet_amount")
    in_piece = (
        (F.col("b.game_type") == F.col("s.game_type"))
        & F.when(F.col("s.point"), bet == F.col("s.lo"))
        .otherwise((F.col("s.lo").isNull() | (bet > F.col("s.lo")))
                   & (F.col("s.hi").isNull() | (bet < F.col("s.hi"))))
    )
    joined = bets.select("event_id", "game_type", "bet_amount").alias("b").join(
        segments.alias("s"), in_piece, "left"
    )
    pick = F.element_at(
        F.col("s.candidates"),
        (F.pmod(F.xxhash64(F.coalesce(F.col("b.event_id"), F.lit(""))), F.size("s.candidates")) + 1).cast("int"),
    )
    known = F.col("s.candidates").isNotNull() & bet.isNotNull()
    zero = F.lit(0.0)
    out = joined.select(
        F.col("b.event_id").alias("event_id"),
        F.col("b.game_type").alias("game_type"),
        bet.alias("bet_amount"),
        F.when(known, pick["table_id"]).otherwise(F.lit("unknown")).alias("table_id"),
        F.when(known, pick["table_x"]).otherwise(zero).alias("table_x"),
        F.when(known, pick["table_y"]).otherwise(zero).alias("table_y"),
        F.when(known, pick["limit_min"]).otherwise(zero).alias("limit_min"),
        F.when(known, pick["limit_max"]).otherwise(zero).alias("limit_max"),
    )
    fits = F.coalesce(
        (F.col("table_id") != "unknown") & (F.col("limit_min") <= F.col("bet_amount"))
        & (F.col("bet_amount") <= F.col("limit_max")),
        F.lit(False),
    )
    return out.withColumn("fits", fits)


def table_utilization(dim: DataFrame, windows: DataFrame, minutes: int = config.WINDOW_MINUTES,
                      broadcast_rows: int = DIMENSION_BROADCAST_ROWS) -> DataFrame:
    """How much each floor table is used: active windows, their share and theo per window.

    The span is every window from the first to the last active window on the
    whole floor (one aggregate row); tables never used show zero.
    """
    per_table = windows.groupBy("table_id").agg(
        F.count(F.lit(1)).alias("active_windows"),
        F.sum("bets").alias("bets"),
        money.exact_sum("theo_win_window").alias("theo_win"),
    )
    bounds = windows.agg(F.min("window_start").alias("first"), F.max("window_start").alias("last")).first()
    span = 0
    if bounds["first"] is not None:
        span = int((bounds["last"] - bounds["first"]).total_seconds() // (int(minutes) * 60)) + 1
    joined = small_side(dim, broadcast_rows).join(per_table, "table_id", "left")
    active = F.coalesce(F.col("active_windows"), F.lit(0).cast("long"))
    theo = F.coalesce(F.col("theo_win"), F.lit(0.0))
    return joined.select(
        "table_id", "game_type", "limit_min", "limit_max",
        active.alias("active_windows"),
        F.lit(span).cast("long").alias("span_windows"),
        F.try_divide(active, F.lit(span)).alias("utilization"),
        F.coalesce(F.col("bets"), F.lit(0).cast("long")).alias("bets"),
        theo.alias("theo_win"),
        F.try_divide(theo, active).alias("theo_per_active_window"),
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect).

_CENTS = "CAST(round(bet_amount * 100) AS BIGINT)"
_THEO = (f"CASE WHEN game_type = 'slots' THEN {_CENTS} * 750 WHEN game_type = 'baccarat' THEN {_CENTS} * 115 "
         f"WHEN game_type = 'blackjack' THEN {_CENTS} * 75 ELSE 0 END")

FLOOR_CTES_SQL = f"""
ta AS (
  SELECT table_id, to_timestamp(CAST((epoch_us(ts) // 300000000) * 300 AS DOUBLE)) AS window_start,
    max(game_type) AS game_type, max(table_x) AS table_x, max(table_y) AS table_y,
    max(limit_min) AS limit_min, max(limit_max) AS limit_max,
    count(DISTINCT player_id) AS active_players, count(*) AS bets,
    CASE WHEN count(bet_amount) > 0 THEN sum({_CENTS}) / (count(bet_amount) * 100) END AS avg_bet,
    sum({_CENTS}) / 100 AS total_bet, max(bet_amount) AS max_bet, min(bet_amount) AS min_bet,
    sum({_THEO}) / 1000000 AS theo_win_window, sum({_CENTS}) AS bet_cents
  FROM bets WHERE ts IS NOT NULL AND table_id IS NOT NULL GROUP BY 1, 2),
tl AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY table_id ORDER BY window_start DESC) AS rn FROM ta) WHERE rn = 1),
tj AS (
  SELECT d.table_id, d.game_type, d.table_x, d.table_y, d.limit_min, d.limit_max,
    coalesce(tl.active_players, 0) AS active_players, coalesce(tl.bets, 0) AS bets,
    coalesce(tl.avg_bet, 0.0) AS avg_bet, coalesce(tl.max_bet, 0.0) AS max_bet,
    coalesce(tl.total_bet, 0.0) AS total_bet, coalesce(tl.theo_win_window, 0.0) AS theo_win_window,
    tl.window_start
  FROM floor_tables d LEFT JOIN tl ON tl.table_id = d.table_id),
ts_ AS (
  SELECT *, CASE
      WHEN active_players >= 3 AND avg_bet >= 0.7 * limit_max THEN 'RAISE_LIMIT'
      WHEN active_players <= 1 AND bets < 8 AND limit_min > 10.0 THEN 'LOWER_LIMIT'
      WHEN active_players >= 2 AND theo_win_window >= 300.0 THEN 'HOT'
      WHEN bets < 3 THEN 'COLD' ELSE 'HOLD' END AS action_type
  FROM tj),
tr AS (
  SELECT table_id, game_type, table_x, table_y, limit_min, limit_max, active_players, bets, avg_bet,
    max_bet, total_bet, theo_win_window, window_start, action_type,
    CASE WHEN action_type = 'RAISE_LIMIT' THEN round(CAST(limit_min * 1.5 AS DECIMAL(38,10)), 0)::DOUBLE
         WHEN action_type = 'LOWER_LIMIT' THEN greatest(round(CAST(limit_min * 0.5 AS DECIMAL(38,10)), 0)::DOUBLE, 1.0)
         ELSE round(CAST(limit_min AS DECIMAL(38,10)), 0)::DOUBLE END AS suggested_limit_min,
    CASE WHEN action_type = 'RAISE_LIMIT' THEN round(CAST(limit_max * 1.5 AS DECIMAL(38,10)), 0)::DOUBLE
         ELSE round(CAST(limit_max AS DECIMAL(38,10)), 0)::DOUBLE END AS suggested_limit_max
  FROM ts_),
fm AS (
  SELECT table_id, game_type, table_x, table_y, limit_min, limit_max, active_players, bets,
    round(CAST(avg_bet AS DECIMAL(38,10)), 0)::DOUBLE AS avg_bet,
    round(CAST(max_bet AS DECIMAL(38,10)), 0)::DOUBLE AS max_bet,
    round(CAST(total_bet AS DECIMAL(38,10)), 0)::DOUBLE AS total_bet,
    round(CAST(theo_win_window AS DECIMAL(38,10)), 0)::DOUBLE AS theo_win_window,
    action_type, suggested_limit_min, suggested_limit_max,
    '$' || CAST(CAST(trunc(limit_min) AS BIGINT) AS VARCHAR) || '-$' || CAST(CAST(trunc(limit_max) AS BIGINT) AS VARCHAR) AS limit_label,
    '$' || CAST(CAST(trunc(suggested_limit_min) AS BIGINT) AS VARCHAR) || '-$'
      || CAST(CAST(trunc(suggested_limit_max) AS BIGINT) AS VARCHAR) AS suggested_label
  FROM tr)"""

TABLE_ACTIVITY_SQL = f"""WITH {FLOOR_CTES_SQL}
SELECT table_id, window_start, window_start + INTERVAL 5 MINUTE AS window_end, game_type, table_x, table_y,
  limit_min, limit_max, active_players, bets, avg_bet, total_bet, max_bet, min_bet, theo_win_window FROM ta"""

TABLE_LATEST_SQL = f"""WITH {FLOOR_CTES_SQL}
SELECT table_id, window_start, window_start + INTERVAL 5 MINUTE AS window_end, game_type, table_x, table_y,
  limit_min, limit_max, active_players, bets, avg_bet, total_bet, max_bet, min_bet, theo_win_window FROM tl"""

TABLE_RECOMMENDATIONS_SQL = f"WITH {FLOOR_CTES_SQL}\nSELECT * FROM tr"

FLOOR_MAP_SQL = f"WITH {FLOOR_CTES_SQL}\nSELECT * FROM fm"

TABLES_NEEDING_ATTENTION_SQL = f"""WITH {FLOOR_CTES_SQL}
SELECT table_id, game_type, action_type, active_players, avg_bet, limit_min, limit_max, suggested_limit_min,
  suggested_limit_max
FROM fm WHERE action_type IN ('RAISE_LIMIT', 'LOWER_LIMIT')
ORDER BY CASE WHEN action_type = 'RAISE_LIMIT' THEN 1 ELSE 2 END, theo_win_window DESC NULLS FIRST, table_id"""

AVG_BET_BY_GAME_SQL = f"""WITH {FLOOR_CTES_SQL}
SELECT game_type,
  CASE WHEN sum(bets) > 0 THEN sum(bet_cents) / (sum(bets) * 100) END AS avg_bet,
  sum(bet_cents) / 100 AS total_bet, CAST(sum(bets) AS BIGINT) AS bets
FROM ta GROUP BY game_type ORDER BY avg_bet DESC NULLS FIRST, game_type NULLS LAST"""

FLOOR_DIMENSION_SQL = "SELECT table_id, game_type, table_x, table_y, limit_min, limit_max FROM floor_tables"

TABLE_UTILIZATION_SQL = f"""WITH {FLOOR_CTES_SQL},
span AS (SELECT CAST((epoch_us(max(window_start)) - epoch_us(min(window_start))) // 300000000 + 1 AS BIGINT) AS n
         FROM ta),
pt AS (SELECT table_id, count(*) AS active_windows, sum(bets) AS bets,
         CAST(sum(CAST(theo_win_window AS DECIMAL(38,10))) AS DOUBLE) AS theo_win FROM ta GROUP BY table_id)
SELECT d.table_id, d.game_type, d.limit_min, d.limit_max, coalesce(pt.active_windows, 0) AS active_windows,
  coalesce(span.n, 0) AS span_windows,
  CASE WHEN coalesce(span.n, 0) > 0 THEN coalesce(pt.active_windows, 0) / span.n END AS utilization,
  CAST(coalesce(pt.bets, 0) AS BIGINT) AS bets, coalesce(pt.theo_win, 0.0) AS theo_win,
  CASE WHEN coalesce(pt.active_windows, 0) > 0 THEN coalesce(pt.theo_win, 0.0) / pt.active_windows END
    AS theo_per_active_window
FROM floor_tables d LEFT JOIN pt ON pt.table_id = d.table_id, span"""
