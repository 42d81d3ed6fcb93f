"""Column expressions for American odds and for grading bets against the spread."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from coverline.functions.columns import ColumnOrName, as_column, finite

# Maps each count column to the grade it counts.
GRADE_COUNTS = {"covers": "cover", "pushes": "push", "losses": "loss"}


def usable_price(price: ColumnOrName) -> Column:
    """Return the price if it is valid American odds (finite, absolute value >= 100), else null."""
    return F.when(F.abs(price) >= 100, finite(price))


def payout(price: ColumnOrName) -> Column:
    """Return the profit on a winning one-unit stake."""
    price = as_column(price)
    return F.when(price > 0, price / 100).otherwise(F.try_divide(F.lit(100), -price))


def implied_probability(price: ColumnOrName) -> Column:
    """Return the break-even win probability for a bet at this price."""
    price = as_column(price)
    return F.when(price > 0, 100).otherwise(-price) / (F.abs(price) + 100)


def grade_cover_margin(cover_margin: ColumnOrName) -> Column:
    """Grade a team's margin against the spread as ``cover``, ``push`` or ``loss``."""
    margin = as_column(cover_margin)
    return (
        F.when(margin > 0, "cover").when(margin == 0, "push").when(margin < 0, "loss")
    )


def compute_win_rate(wins: ColumnOrName, losses: ColumnOrName) -> Column:
    """Return ``wins / (wins + losses)``, or null if there are no decided bets."""
    wins = as_column(wins)
    return F.try_divide(wins, wins + as_column(losses))


def beat_record_aggs() -> list[Column]:
    """Build aggregates over a ``grade`` column: games, covers, pushes, losses and beat_rate."""
    counts = {
        name: F.expr(f"count_if(grade = '{grade}')")
        for name, grade in GRADE_COUNTS.items()
    }
    return [
        F.expr("count(*) AS games"),
        *(count.alias(name) for name, count in counts.items()),
        compute_win_rate(counts["covers"], counts["losses"]).alias("beat_rate"),
    ]
