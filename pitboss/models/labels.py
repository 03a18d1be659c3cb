"""Model features, label rules and the shared train-test split.

Labels are formulas over the ten model features: the second most played
game, a churn score, the offer type and a high-roller trajectory flag. The
churn, offer and trajectory rules compare against population percentiles
(`label_cutoffs`), which callers may pin instead of computing.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitboss import config
from pitboss.operators import quantiles
from pitboss.operators.features import FEATURE_CTES_SQL

FEATURES = tuple(config.MODEL_FEATURES)

# (output column, feature, quantile) of the label cutoffs.
CUTOFF_SPECS = (
    ("q85_spend_per_minute", "spend_per_minute", 0.85),
    ("q60_spend_per_minute", "spend_per_minute", 0.60),
    ("q70_fnb_spend", "fnb_spend", 0.70),
    ("q70_hotel_spend", "hotel_spend", 0.70),
)

_UNIT = float(2 ** 53)


@dataclass(frozen=True)
class Cutoffs:
    q85_spend_per_minute: float | None
    q60_spend_per_minute: float | None
    q70_fnb_spend: float | None
    q70_hotel_spend: float | None

    @classmethod
    def from_row(cls, row: Mapping) -> "Cutoffs":
        return cls(*(row[name] for name, _, _ in CUTOFF_SPECS))


def filled(c: str) -> Column:
    """A model feature as a double with NULL and NaN replaced by 0."""
    return F.coalesce(F.nanvl(F.col(c).cast("double"), F.lit(0.0)), F.lit(0.0))


def filled_features(model_input: DataFrame) -> DataFrame:
    """Key columns plus the ten features with NULL and NaN replaced by 0."""
    return model_input.select("player_id", "window_start", *[filled(c).alias(c) for c in FEATURES])


def feature_vector(model_input: DataFrame) -> DataFrame:
    """The ten features of every window as one array of doubles, in model order."""
    return model_input.select("player_id", "window_start", F.array(*[filled(c) for c in FEATURES]).alias("features"))


def _cutoff_columns(features: DataFrame) -> DataFrame:
    return features.select(*[filled(c).alias(c) for c in dict.fromkeys(c for _, c, _ in CUTOFF_SPECS)])


def label_cutoffs(features: DataFrame) -> DataFrame:
    """Exact population percentiles the labels compare against, plus `rows`; NULL and NaN count as 0."""
    return quantiles.exact_percentiles(_cutoff_columns(features), CUTOFF_SPECS)


def approx_label_cutoffs(features: DataFrame, accuracy: int = quantiles.APPROX_ACCURACY) -> DataFrame:
    """Sketch-based label percentiles for very large feature stores; `rows` is exact."""
    return quantiles.approx_percentiles(_cutoff_columns(features), CUTOFF_SPECS, accuracy)


def unit_hash(*cols: Column, seed: int = config.LABEL_SEED, salt: str = "") -> Column:
    """A repeatable number in [0, 1) from the given columns, a seed and a salt."""
    h = F.xxhash64(*cols, F.lit(int(seed)), F.lit(salt))
    return (F.pmod(h, F.lit(2 ** 53).cast("long")).cast("double") / F.lit(_UNIT))


def next_game(share_cols: tuple[str, str, str] = ("pct_slots", "pct_baccarat", "pct_blackjack")) -> Column:
    """The game of the middle share once the three shares are sorted ascending.

    Ties fall back to the fixed order slots, baccarat, blackjack.
    """
    pairs = [F.struct(F.col(c).alias("share"), F.lit(i).alias("pos"), F.lit(g).alias("game"))
             for i, (c, g) in enumerate(zip(share_cols, config.NEXT_GAMES))]
    return F.element_at(F.array_sort(F.array(*pairs)), 2)["game"]


def churn_score(cut: Cutoffs, seed: int = config.LABEL_SEED) -> Column:
    """clip(.35(1 - spm/q85) + .25(1 - diversity/3) + .20(1 - win rate) + .20u, 0, 1) ^ 1.3.

    u is uniform on [0, 0.4), repeatable from the window key and the seed.
    NULL when q85 is 0 or unknown.
    """
    w = config.CHURN_WEIGHTS
    q85 = cut.q85_spend_per_minute
    if not q85:
        return F.lit(None).cast("double")
    u = unit_hash(F.col("player_id"), F.col("window_start"), seed=seed, salt="churn") * F.lit(config.CHURN_NOISE_MAX)
    raw = (
        F.lit(w["spend"]) * (F.lit(1.0) - F.col("spend_per_minute") / F.lit(float(q85)))
        + F.lit(w["diversity"]) * (F.lit(1.0) - F.col("category_diversity") / F.lit(3.0))
        + F.lit(w["win_rate"]) * (F.lit(1.0) - F.col("win_rate"))
        + F.lit(w["noise"]) * u
    )
    return F.pow(F.least(F.greatest(raw, F.lit(0.0)), F.lit(1.0)), F.lit(config.CHURN_POWER))


def offer_type(cut: Cutoffs) -> Column:
    """cashback for one activity kind, else hotel_upgrade, fnb_voucher or free_play by spend."""
    hotel = F.lit(cut.q70_hotel_spend).cast("double")
    fnb = F.lit(cut.q70_fnb_spend).cast("double")
    return (
        F.when(F.col("category_diversity") == 1, F.lit("cashback"))
        .when(F.coalesce(F.col("hotel_spend") > hotel, F.lit(False)), F.lit("hotel_upgrade"))
        .when(F.coalesce(F.col("fnb_spend") > fnb, F.lit(False)), F.lit("fnb_voucher"))
        .otherwise(F.lit("free_play"))
    )


def trajectory(cut: Cutoffs) -> Column:
    """1 when similarity > .45, spend per minute > q60 and diversity >= 2; else 0."""
    q60 = F.lit(cut.q60_spend_per_minute).cast("double")
    hit = (
        (F.col("high_roller_similarity") > F.lit(config.TRAJECTORY_SIMILARITY))
        & (F.col("spend_per_minute") > q60)
        & (F.col("category_diversity") >= F.lit(config.TRAJECTORY_MIN_DIVERSITY))
    )
    return F.when(F.coalesce(hit, F.lit(False)), F.lit(1)).otherwise(F.lit(0))


def split_side(test: float = config.TEST_SHARE, seed: int = config.LABEL_SEED) -> Column:
    """'test' for about `test` of the windows, else 'train', from the window key only."""
    u = unit_hash(F.col("player_id"), F.col("window_start"), seed=seed, salt="split")
    return F.when(u < F.lit(float(test)), F.lit("test")).otherwise(F.lit("train"))


def label_next_game(features: DataFrame) -> DataFrame:
    return filled_features(features).select("player_id", "window_start", next_game().alias("next_best_game"))


def label_churn(features: DataFrame, cut: Cutoffs) -> DataFrame:
    return filled_features(features).select("player_id", "window_start", churn_score(cut).alias("churn_probability"))


def label_offer(features: DataFrame, cut: Cutoffs) -> DataFrame:
    return filled_features(features).select("player_id", "window_start", offer_type(cut).alias("offer_sensitivity"))


def label_trajectory(features: DataFrame, cut: Cutoffs) -> DataFrame:
    return filled_features(features).select(
        "player_id", "window_start", trajectory(cut).alias("high_roller_trajectory")
    )


def train_test_split(features: DataFrame, test: float = config.TEST_SHARE,
                     seed: int = config.LABEL_SEED) -> DataFrame:
    return features.select("player_id", "window_start", split_side(test, seed).alias("split"))


def labelled(features: DataFrame, cut: Cutoffs, test: float = config.TEST_SHARE,
             seed: int = config.LABEL_SEED) -> DataFrame:
    """Filled features with all four labels and the split side, one row per window."""
    return filled_features(features).select(
        "player_id", "window_start", *FEATURES,
        next_game().alias("next_best_game"),
        churn_score(cut, seed).alias("churn_probability"),
        offer_type(cut).alias("offer_sensitivity"),
        trajectory(cut).alias("high_roller_trajectory"),
        split_side(test, seed).alias("split"),
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) for the deterministic label queries.

_FILLED = ", ".join(
    f"coalesce(CASE WHEN isnan(CAST({c} AS DOUBLE)) THEN 0.0 ELSE CAST({c} AS DOUBLE) END, 0.0) AS {c}"
    for c in FEATURES
)

LABEL_CTES_SQL = f"""{FEATURE_CTES_SQL},
mi AS (SELECT player_id, window_start, {_FILLED}
       FROM (SELECT player_id, window_start, avg_bet, win_rate, pct_slots, pct_baccarat, pct_blackjack, fnb_spend,
               hotel_spend, category_diversity, spend_per_minute,
               coalesce(high_roller_similarity, 0.0) AS high_roller_similarity FROM hs))"""

FEATURE_VECTOR_SQL = f"""WITH {LABEL_CTES_SQL}
SELECT player_id, window_start, [{', '.join(FEATURES)}] AS features FROM mi"""

LABEL_CUTOFFS_SQL = f"""WITH {LABEL_CTES_SQL}
SELECT quantile_cont(spend_per_minute, 0.85) AS q85_spend_per_minute,
  quantile_cont(spend_per_minute, 0.6) AS q60_spend_per_minute,
  quantile_cont(fnb_spend, 0.7) AS q70_fnb_spend, quantile_cont(hotel_spend, 0.7) AS q70_hotel_spend,
  count(*) AS rows
FROM mi"""

LABEL_NEXT_GAME_SQL = f"""WITH {LABEL_CTES_SQL}
SELECT player_id, window_start,
  list_sort([{{'share': pct_slots, 'pos': 0, 'game': 'slots'}}, {{'share': pct_baccarat, 'pos': 1, 'game': 'baccarat'}},
             {{'share': pct_blackjack, 'pos': 2, 'game': 'blackjack'}}])[2].game AS next_best_game
FROM mi"""

LABEL_OFFER_SQL = f"""WITH {LABEL_CTES_SQL},
c AS (SELECT quantile_cont(fnb_spend, 0.7) AS qf, quantile_cont(hotel_spend, 0.7) AS qh FROM mi)
SELECT player_id, window_start,
  CASE WHEN category_diversity = 1 THEN 'cashback' WHEN hotel_spend > qh THEN 'hotel_upgrade'
       WHEN fnb_spend > qf THEN 'fnb_voucher' ELSE 'free_play' END AS offer_sensitivity
FROM mi, c"""

LABEL_TRAJECTORY_SQL = f"""WITH {LABEL_CTES_SQL},
c AS (SELECT quantile_cont(spend_per_minute, 0.6) AS q60 FROM mi)
SELECT player_id, window_start,
  CASE WHEN high_roller_similarity > 0.45 AND spend_per_minute > q60 AND category_diversity >= 2 THEN 1 ELSE 0 END
    AS high_roller_trajectory
FROM mi, c"""
