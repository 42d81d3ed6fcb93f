"""Impact of player absences on results against the spread."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coverline.analytics.lines import SIDE_KEY
from coverline.analytics.rosters import count_roster_games
from coverline.analytics.schedule import TEAM_GAME_KEY, TEAM_SEASON_KEY
from coverline.functions.betting import beat_record_aggs, compute_win_rate
from coverline.functions.probability import hypergeometric_cdf
from coverline.operators.skew import hint_shuffle_join

# Teams missing at least this many regulars are grouped into one bucket.
MAX_REGULARS_OUT_BUCKET = 3


def compute_beat_rate_by_availability(
    graded_sides: DataFrame, appearances: DataFrame
) -> DataFrame:
    """Compute each team's season record against the spread with and without each player."""
    count_conditions = {
        "games": "true",
        "covers": "cover_margin > 0",
        "losses": "cover_margin < 0",
    }
    rate_cols = {
        f"rate_{suffix}": compute_win_rate(f"covers_{suffix}", f"losses_{suffix}")
        for suffix in ("with", "without")
    }
    return (
        count_roster_games(graded_sides, appearances, count_conditions)
        .withColumns(rate_cols)
        .withColumn("rate_gap", F.expr("rate_with - rate_without"))
    )


def rank_players_by_absence_impact(beat_rates: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the ``top_n`` players per team and season whose absence hurts most significantly.

    ``beat_rates`` is the output of ``compute_beat_rate_by_availability``. ``p_value`` comes from a
    one-sided exact test on the number of covers in the games the player missed.
    """
    p_value = hypergeometric_cdf(
        at_most="covers_without",
        drawn=F.expr("covers_without + losses_without"),
        marked=F.expr("covers_with + covers_without"),
        total=F.expr("covers_with + losses_with + covers_without + losses_without"),
    )
    rank_window = Window.partitionBy(*TEAM_SEASON_KEY).orderBy(
        F.round("p_value", 6), "player_id"
    )
    return (
        beat_rates.filter("rate_gap IS NOT NULL")
        .withColumn("p_value", p_value)
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= top_n)
        .select(*TEAM_SEASON_KEY, "place", "player_id", "rate_gap", "p_value")
    )


def compute_beat_rate_by_absences(
    graded_sides: DataFrame, absences: DataFrame
) -> DataFrame:
    """Compute the league-wide record against the spread by team and opponent regulars absent."""
    side = F.struct("team_id", _bucket_regulars_out())
    regulars_out = (
        absences.groupBy("game_id")
        .agg(F.min(side).alias("a"), F.max(side).alias("b"))
        .filter("a.team_id != b.team_id")
        .selectExpr("game_id", "stack(2, a, b, b, a) AS (own, other)")
        .selectExpr("game_id", "own.*", "other.regulars_out AS opponent_regulars_out")
    )
    return (
        graded_sides.join(regulars_out, TEAM_GAME_KEY)
        .groupBy("regulars_out", "opponent_regulars_out")
        .agg(*beat_record_aggs(), F.expr("avg(cover_margin) AS mean_cover_margin"))
    )


def compute_line_move_by_absences(
    graded_sides: DataFrame, absences: DataFrame, lines: DataFrame
) -> DataFrame:
    """Compute mean spread move and opening and closing beat rates by season and regulars absent.

    This shows whether the market prices in absences.
    """

    def beat_rate_agg(prefix: str) -> Column:
        wins, losses = (
            F.expr(f"count_if(margin + {prefix}_spread {op} 0)") for op in "><"
        )
        return compute_win_rate(wins, losses).alias(f"{prefix}_beat_rate")

    return (
        graded_sides.join(lines.filter("open_spread IS NOT NULL"), SIDE_KEY)
        .join(absences.select(*TEAM_GAME_KEY, _bucket_regulars_out()), TEAM_GAME_KEY)
        .groupBy("season", "regulars_out")
        .agg(
            F.expr("count(*) AS games"),
            F.expr("avg(spread_move) AS mean_spread_move"),
            beat_rate_agg("open"),
            beat_rate_agg("close"),
        )
    )


def build_team_game_facts(sides: DataFrame, absences: DataFrame) -> DataFrame:
    """Build a fact table of odds, score, grade and absences with one row per team and game."""
    absence_counts = absences.select(
        *TEAM_GAME_KEY, "absent_players", "absent_regulars"
    )
    facts = sides.drop("game_et", "margin", "cover_margin")
    return facts.join(hint_shuffle_join(absence_counts), TEAM_GAME_KEY, "left")


def _bucket_regulars_out() -> Column:
    return F.expr(
        f"int(least(absent_regulars, {MAX_REGULARS_OUT_BUCKET})) AS regulars_out"
    )
