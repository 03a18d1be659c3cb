"""Small hand-built event tables for worked examples (all values made up for the tests)."""

from __future__ import annotations

from datetime import datetime, timezone

from pitboss import schemas


def t(h: int, m: int, s: int = 0, us: int = 0) -> datetime:
    return datetime(2024, 1, 1, h, m, s, us, tzinfo=timezone.utc)


def local(h: int, m: int, s: int = 0) -> datetime:
    """The same instant as `t`, as Spark returns it to Python in a UTC session."""
    return datetime(2024, 1, 1, h, m, s)


def _row(schema, **values):
    return tuple(values.get(f.name) for f in schema.fields)


def bet(event_id, player, tier, archetype, game, table, bet_amount, won, ts, payout=0.0, received=None):
    return _row(schemas.BETS, event_id=event_id, event_type="gaming", player_id=player, tier=tier,
                archetype=archetype, game_type=game, table_id=table, bet_amount=bet_amount, payout=payout,
                won=won, ts=ts, received_at=received or ts)


def order(event_id, player, tier, amount, ts, received=None):
    return _row(schemas.FNB_ORDERS, event_id=event_id, event_type="fnb", player_id=player, tier=tier,
                item="coffee", spend_amount=amount, ts=ts, received_at=received or ts)


def charge(event_id, player, tier, action, amount, ts, received=None):
    return _row(schemas.HOTEL_CHARGES, event_id=event_id, event_type="hotel", player_id=player, tier=tier,
                action=action, charge_amount=amount, ts=ts, received_at=received or ts)


def worked_example(spark):
    """Three players over two windows: the feature-store worked example."""
    bets = spark.createDataFrame([
        bet("e1", "p1", "gold", "emerging", "baccarat", "bac_01", 400.0, True, t(0, 1), payout=800.0),
        bet("e2", "p1", "gold", "emerging", "blackjack", "bj_01", 200.0, False, t(0, 4, 59, 999999)),
        bet("e3", "p1", "gold", "emerging", "slots", "slots_01", 10.0, False, t(0, 5)),
        bet("e4", "p2", "diamond", "high_roller", "baccarat", "bac_vip_01", 1000.0, False, t(0, 2)),
        bet("e5", "p3", "bronze", "casual", "slots", None, 5.0, False, t(0, 6)),
    ], schemas.BETS)
    orders = spark.createDataFrame([
        order("f1", "p1", "gold", 75.0, t(0, 2)),
        order("f2", "p2", "diamond", 100.0, t(0, 7)),
    ], schemas.FNB_ORDERS)
    charges = spark.createDataFrame([
        charge("h1", "p1", "gold", "spa", 60.0, t(0, 3)),
        charge("h2", "p1", "gold", "spa", 40.0, t(0, 4)),
    ], schemas.HOTEL_CHARGES)
    return bets, orders, charges


def predictions(spark, rows):
    """Stand-in model scores: (player, churn, trajectory) with fixed other columns."""
    data = [(p, "slots", churn, "cashback", 0.5, traj, t(2, 30)) for p, churn, traj in rows]
    return spark.createDataFrame(data, schemas.PREDICTIONS)
