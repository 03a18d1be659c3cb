"""Column expressions for money, theo and display rounding.

Amounts arrive in whole cents. Totals are summed as integer cents (and theo
as integer millionths) so they are exact, cheap to aggregate and do not
depend on the order rows reach an aggregate; they become doubles only after
the sum.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from pitboss import config

# Decimal type a value passes through when it is rounded for display, so
# that halves round away from zero whatever the binary form of the double.
_ROUNDING_TYPE = DecimalType(38, 10)


def cents(amount: Column | str) -> Column:
    """Whole cents of a money amount, as a long."""
    return F.round(F.col(amount) * 100 if isinstance(amount, str) else amount * 100).cast("long")


def money_sum(amount: Column | str) -> Column:
    """Exact sum of an amount column as a double; NULL when every term is NULL."""
    return F.sum(cents(amount)) / 100


def money_mean(amount: Column | str) -> Column:
    """Exact mean of the non-NULL amounts; NULL when there are none."""
    col = F.col(amount) if isinstance(amount, str) else amount
    return F.try_divide(F.sum(cents(col)), F.count(col) * 100)


def edge_points(edges: Mapping[str, float] | None = None) -> dict[str, int]:
    """House edges in hundredths of a percent (0.0115 becomes 115)."""
    edges = config.HOUSE_EDGE if edges is None else edges
    return {game: int(round(edge * 10000)) for game, edge in edges.items()}


def theo_win(game: Column | str, bet: Column | str, edges: Mapping[str, float] | None = None) -> Column:
    """Expected house win of one bet: amount times the edge of its game.

    A game without an edge gives 0 whatever the bet; a known game with a NULL
    bet gives NULL.
    """
    game = F.col(game) if isinstance(game, str) else game
    bet = F.col(bet) if isinstance(bet, str) else bet
    edges = config.HOUSE_EDGE if edges is None else edges
    expr = None
    for name, edge in edges.items():
        term = bet * F.lit(edge)
        expr = F.when(game == name, term) if expr is None else expr.when(game == name, term)
    return F.lit(0.0) if expr is None else expr.otherwise(F.lit(0.0))


def theo_micros(game: Column | str, bet: Column | str, edges: Mapping[str, float] | None = None) -> Column:
    """Theo of one bet in millionths of a money unit, as an exact long."""
    game = F.col(game) if isinstance(game, str) else game
    points = edge_points(edges)
    expr = None
    for name, pts in points.items():
        term = cents(bet) * F.lit(pts)
        expr = F.when(game == name, term) if expr is None else expr.when(game == name, term)
    return F.lit(0).cast("long") if expr is None else expr.otherwise(F.lit(0).cast("long"))


def round_half_up(value: Column | str, scale: int = 0) -> Column:
    """Round to `scale` places with halves away from zero, as a double."""
    value = F.col(value) if isinstance(value, str) else value
    return F.round(value.cast(_ROUNDING_TYPE), scale).cast("double")


def round_half_even(value: Column | str, scale: int = 0) -> Column:
    """Round to `scale` places with halves to the even neighbour, as a double."""
    value = F.col(value) if isinstance(value, str) else value
    return F.bround(value, scale)


def share(part: Column, whole: Column) -> Column:
    """part / whole as a double, NULL when whole is 0."""
    return F.try_divide(part, whole)


# Decimal type that sums of non-money doubles (scores, rates, lifetime theo)
# pass through, so totals and means are exact to 10 places and do not
# depend on the order rows reach the aggregate.
_SUM_TYPE = DecimalType(38, 10)


def exact_sum(value: Column | str) -> Column:
    """Order-independent sum of a double column, as a double."""
    value = F.col(value) if isinstance(value, str) else value
    return F.sum(value.cast(_SUM_TYPE)).cast("double")


def exact_mean(value: Column | str) -> Column:
    """Order-independent mean of the non-NULL values, as a double."""
    value = F.col(value) if isinstance(value, str) else value
    return F.try_divide(exact_sum(value), F.count(value))
