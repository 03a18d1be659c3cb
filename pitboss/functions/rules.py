"""Rule expressions: player actions, offer sizes, table actions and limits.

Each rule is a first-match `when` chain. Player actions and offer rates are
two separate chains on purpose: a platinum player on a high-roller
trajectory is not a VIP upgrade candidate, yet is offered the trajectory
rate.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from pitboss import config
from pitboss.functions.money import round_half_even, round_half_up

URGENT_RETENTION = "URGENT_RETENTION"
VIP_UPGRADE_CANDIDATE = "VIP_UPGRADE_CANDIDATE"
RETENTION_OFFER = "RETENTION_OFFER"
STANDARD_RECOMMENDATION = "STANDARD_RECOMMENDATION"

RAISE_LIMIT = "RAISE_LIMIT"
LOWER_LIMIT = "LOWER_LIMIT"
HOT = "HOT"
COLD = "COLD"
HOLD = "HOLD"


def _is_true(c: Column) -> Column:
    """A predicate that treats NULL as false."""
    return F.coalesce(c, F.lit(False))


def urgent_test(churn: Column, tier: Column) -> Column:
    return _is_true((churn > F.lit(config.URGENT_CHURN)) & tier.isin(*config.URGENT_TIERS))


def player_action(churn: Column | None = None, trajectory: Column | None = None,
                  tier: Column | None = None) -> Column:
    """URGENT_RETENTION, VIP_UPGRADE_CANDIDATE, RETENTION_OFFER or STANDARD_RECOMMENDATION.

    NULL churn or trajectory fails its test; a NULL tier fails both tier tests.
    """
    churn = F.col("churn_probability") if churn is None else churn
    trajectory = F.col("high_roller_trajectory") if trajectory is None else trajectory
    tier = F.col("tier") if tier is None else tier
    vip = _is_true(trajectory & tier.isNotNull() & ~tier.isin(*config.VIP_EXCLUDED_TIERS))
    return (
        F.when(urgent_test(churn, tier), F.lit(URGENT_RETENTION))
        .when(vip, F.lit(VIP_UPGRADE_CANDIDATE))
        .when(_is_true(churn > F.lit(config.RETENTION_CHURN)), F.lit(RETENTION_OFFER))
        .otherwise(F.lit(STANDARD_RECOMMENDATION))
    )


def offer_value(churn: Column | None = None, trajectory: Column | None = None,
                tier: Column | None = None, lifetime_theo: Column | None = None,
                avg_bet: Column | None = None,
                rates: Mapping[str, tuple[float, float]] | None = None) -> Column:
    """round-half-even(max(a · lifetime theo, b · avg bet)) with (a, b) by first match.

    `greatest` skips NULLs, so one missing input still sizes the offer; both
    missing gives NULL.
    """
    rates = config.OFFER_RATES if rates is None else rates
    churn = F.col("churn_probability") if churn is None else churn
    trajectory = F.col("high_roller_trajectory") if trajectory is None else trajectory
    tier = F.col("tier") if tier is None else tier
    theo = F.col("cumulative_theo_win") if lifetime_theo is None else lifetime_theo
    bet = F.col("avg_bet") if avg_bet is None else avg_bet

    def sized(kind: str) -> Column:
        a, b = rates[kind]
        return F.greatest(F.lit(a) * theo, F.lit(b) * bet)

    raw = (
        F.when(urgent_test(churn, tier), sized("urgent"))
        .when(_is_true(trajectory), sized("trajectory"))
        .when(_is_true(churn > F.lit(config.RETENTION_CHURN)), sized("retention"))
        .otherwise(sized("standard"))
    )
    return round_half_even(raw, 0)


def table_action(players: Column | None = None, bets: Column | None = None,
                 avg_bet: Column | None = None, theo: Column | None = None,
                 limit_min: Column | None = None, limit_max: Column | None = None) -> Column:
    """RAISE_LIMIT, LOWER_LIMIT, HOT, COLD or HOLD from zero-filled table metrics."""
    players = F.col("active_players") if players is None else players
    bets = F.col("bets") if bets is None else bets
    avg_bet = F.col("avg_bet") if avg_bet is None else avg_bet
    theo = F.col("theo_win_window") if theo is None else theo
    limit_min = F.col("limit_min") if limit_min is None else limit_min
    limit_max = F.col("limit_max") if limit_max is None else limit_max
    return (
        F.when((players >= config.RAISE_MIN_PLAYERS)
               & (avg_bet >= F.lit(config.RAISE_BET_SHARE_OF_MAX) * limit_max), F.lit(RAISE_LIMIT))
        .when((players <= config.LOWER_MAX_PLAYERS) & (bets < config.LOWER_MAX_BETS)
              & (limit_min > F.lit(config.LOWER_MIN_LIMIT)), F.lit(LOWER_LIMIT))
        .when((players >= config.HOT_MIN_PLAYERS) & (theo >= F.lit(config.HOT_MIN_THEO)), F.lit(HOT))
        .when(bets < config.COLD_MAX_BETS, F.lit(COLD))
        .otherwise(F.lit(HOLD))
    )


def suggested_limits(action: Column | None = None, limit_min: Column | None = None,
                     limit_max: Column | None = None) -> tuple[Column, Column]:
    """(suggested minimum, suggested maximum) for a table action.

    Raise scales both limits up; lower halves the minimum (at least 1) and
    keeps the maximum; others keep both. Rounded to whole units, halves away
    from zero, before the lower bound applies.
    """
    action = F.col("action_type") if action is None else action
    limit_min = F.col("limit_min") if limit_min is None else limit_min
    limit_max = F.col("limit_max") if limit_max is None else limit_max
    low = (
        F.when(action == RAISE_LIMIT, round_half_up(limit_min * F.lit(config.RAISE_FACTOR)))
        .when(action == LOWER_LIMIT, F.greatest(round_half_up(limit_min * F.lit(config.LOWER_FACTOR)),
                                                 F.lit(config.LOWEST_LIMIT)))
        .otherwise(round_half_up(limit_min))
    )
    high = (
        F.when(action == RAISE_LIMIT, round_half_up(limit_max * F.lit(config.RAISE_FACTOR)))
        .otherwise(round_half_up(limit_max))
    )
    return low, high
