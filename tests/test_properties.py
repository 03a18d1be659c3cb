"""Property tests: random bet tables against plain pandas computations."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

import pandas as pd
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from pitboss import schemas
from pitboss.operators import player_windows as pw

BASE = datetime(2026, 9, 1, tzinfo=timezone.utc)
EDGE = {"slots": 0.075, "baccarat": 0.0115, "blackjack": 0.0075}

# Made-up bets: a few players and tiers, odd game names, NULLs and repeats.
bet_rows = st.lists(
    st.tuples(
        st.sampled_from(["p1", "p2", "p3"]),
        st.one_of(st.none(), st.sampled_from(["gold", "silver", "Gold", "diamond"])),
        st.one_of(st.none(), st.sampled_from(["slots", "baccarat", "blackjack", "roulette", " SLOTS"])),
        st.one_of(st.none(), st.integers(min_value=0, max_value=500000).map(lambda c: c / 100)),
        st.one_of(st.none(), st.booleans()),
        st.one_of(st.none(), st.integers(min_value=0, max_value=3 * 3600)),
    ),
    min_size=1, max_size=40,
)


def _expected(rows) -> dict:
    pdf = pd.DataFrame(rows, columns=["player_id", "tier", "game_type", "bet_amount", "won", "offset"])
    pdf = pdf[pdf["offset"].notna()].copy()
    out = {}
    for (player, window), g in pdf.groupby([pdf.player_id, (pdf.offset // 300).astype(int)]):
        n = len(g)
        bets = g.bet_amount.dropna()
        theo = [b * EDGE[gm] if gm in EDGE and b == b and b is not None else (0.0 if gm not in EDGE else None)
                for gm, b in zip(g.game_type, g.bet_amount)]
        known = [x for x in theo if x is not None]
        tiers = [t for t in g.tier if t is not None]
        out[(player, window)] = (
            n,
            round(bets.sum(), 2) if len(bets) else None,
            sum(1 for w in g.won if w is True) / n,
            sum(1 for gm in g.game_type if gm == "slots") / n,
            round(sum(known), 6) if known else None,
            max(tiers) if tiers else None,
        )
    return out


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=bet_rows)
def test_window_aggregates_match_pandas(spark, rows):
    data = []
    for i, (player, tier, game, amount, won, offset) in enumerate(rows):
        ts = None if offset is None else BASE + timedelta(seconds=offset)
        data.append(tuple({
            "event_id": f"e{i}", "event_type": "gaming", "player_id": player, "tier": tier, "game_type": game,
            "bet_amount": amount, "won": won, "ts": ts, "received_at": BASE,
        }.get(f.name) for f in schemas.BETS.fields))
    df = spark.createDataFrame(data + data[:3], schemas.BETS)
    rows = rows + rows[:3]
    got = {}
    for r in pw.player_session_features(df).collect():
        window = int((r["window_start"] - BASE.replace(tzinfo=None)).total_seconds() // 300)
        got[(r["player_id"], window)] = (
            r["games_played"], None if r["total_bet"] is None else round(r["total_bet"], 2), r["win_rate"],
            r["pct_slots"], None if r["theo_win_window"] is None else round(r["theo_win_window"], 6), r["tier"],
        )
    want = _expected(rows)
    assert set(got) == set(want)
    for key, w in want.items():
        g = got[key]
        assert g[0] == w[0] and g[1] == w[1] and g[5] == w[5], key
        assert abs(g[2] - w[2]) < 1e-12 and abs(g[3] - w[3]) < 1e-12, key
        assert (g[4] is None) == (w[4] is None) and (g[4] is None or abs(g[4] - w[4]) < 1e-6), key
