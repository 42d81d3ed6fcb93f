"""Infer the causes of player absences from their patterns.

No feed provides reasons, but two types of absence can be told apart statistically. A coach's
decision is independent for each game, so a player who is benched one game in ten is rarely benched
three in a row. Injuries occur at the same rate for all players and persist across games. Both sets
of rates are fitted on the league's absence spells, and each spell is assigned the likelier cause.
"""

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coverline.analytics.rosters import (
    MEMBERSHIP_KEY,
    PLAYER_SEASON_KEY,
    REGULAR_MINUTES,
    SPELL_COLUMNS,
    find_absence_spells,
    find_missed_games,
    build_player_timeline,
)
from coverline.analytics.schedule import TEAM_GAME_KEY
from coverline.functions.betting import beat_record_aggs
from coverline.scratch import materialize

_SPELL_KEY = [*MEMBERSHIP_KEY, "spell_no"]
_ROLES, _MINUTES_PER_ROLE = 8, 4
_ROLE_SQL = f"int(least(mean_mins / {_MINUTES_PER_ROLE}, {_ROLES - 1}))"
_EM_ITERATIONS = 200


@dataclass(frozen=True)
class AbsenceRates:
    """Per-game probabilities of getting injured, staying injured, and being benched by role."""

    hurt: float
    still_hurt: float
    left_out: np.ndarray

    def injury_log_odds(self) -> np.ndarray:
        """Return per-role injury log-odds terms for a spell's start, each extra game, and end."""
        start = np.log(self.hurt / ((1 - self.hurt) * self.left_out))
        per_game = np.log(self.still_hurt / self.left_out)
        end = np.log((1 - self.still_hurt) / (1 - self.left_out))
        return np.column_stack([start, per_game, end])


def fix_misattributed_teams(appearances: DataFrame, games: DataFrame) -> DataFrame:
    """Correct ``team_id`` for appearances that were logged under the opposing team.

    These would otherwise look like trades. They are detected as one-game stints against the team of
    the player's previous or next appearance, for which the player has more games that season.
    """
    game_teams = games.selectExpr("game_id", "home_team_id", "away_team_id")
    team_counts = appearances.groupBy(*MEMBERSHIP_KEY).agg(
        F.expr("count(*) AS for_team")
    )
    opponent_counts = team_counts.toDF(
        "season", "opponent_id", "player_id", "for_opponent"
    )
    is_misattributed = """opponent_id IN (before, after) AND NOT (team_id <=> before OR team_id <=> after)
               AND for_opponent > for_team"""
    return (
        build_player_timeline(appearances)
        .annotate(
            appearances, previous={"before": "team_id"}, following={"after": "team_id"}
        )
        .join(game_teams, "game_id")
        .withColumn(
            "opponent_id",
            F.expr("if(team_id = home_team_id, away_team_id, home_team_id)"),
        )
        .join(team_counts, MEMBERSHIP_KEY)
        .join(opponent_counts, ["season", "opponent_id", "player_id"], "left")
        .withColumn("team_id", F.expr(f"if({is_misattributed}, opponent_id, team_id)"))
        .select(appearances.columns)
    )


def infer_absence_causes(roster: DataFrame, appearances: DataFrame) -> DataFrame:
    """Return one row per absence spell, with its likely ``cause`` and injury probability.

    ``roster`` must contain only games with known lineups. The cause is ``release`` if the player
    did not return and played for another team later that season. Otherwise it is ``injury`` if that
    is more likely, or else ``rest`` for regulars and ``benching`` for others. An open-ended absence
    alone does not imply a release, regardless of its length.
    """
    returned = F.col("return_date").isNotNull()
    spells = materialize(find_absence_spells(roster).withColumn("returned", returned))
    # Both are small enough to collect: roles are fixed, and no spell is longer than a season.
    spell_counts = spells.groupBy(
        F.expr(f"{_ROLE_SQL} AS role"), "games_missed", "returned"
    ).count()
    played_counts = (
        roster.where("available").groupBy(F.expr(f"{_ROLE_SQL} AS role")).count()
    )
    rates = fit_absence_rates(spell_counts.toPandas(), played_counts.toPandas())

    last_seen = appearances.groupBy(*PLAYER_SEASON_KEY).agg(
        F.expr("max(game_date) AS seen_anywhere")
    )
    cause_sql = f"""CASE
        WHEN NOT returned AND seen_anywhere > first_date THEN 'release'
        WHEN p_injury >= 0.5 THEN 'injury'
        WHEN mean_mins >= {REGULAR_MINUTES} THEN 'rest' ELSE 'benching' END"""
    return (
        spells.withColumn("p_injury", _injury_probability(rates))
        .join(last_seen, PLAYER_SEASON_KEY)
        .selectExpr(
            *SPELL_COLUMNS, "spell_no", "mean_mins", "p_injury", f"{cause_sql} AS cause"
        )
    )


def beat_rate_by_cause(
    graded_games: DataFrame, roster: DataFrame, causes: DataFrame
) -> DataFrame:
    """Aggregate the record against the spread by absence cause and the player's regular status.

    A game counts once for each distinct combination among the team's absences.
    """
    spell_types = causes.selectExpr(
        *_SPELL_KEY, "cause", f"mean_mins >= {REGULAR_MINUTES} AS regular"
    )
    absences = (
        find_missed_games(roster)
        .join(spell_types, _SPELL_KEY)
        .select(*TEAM_GAME_KEY, "cause", "regular")
    )
    return (
        graded_games.join(absences.distinct(), TEAM_GAME_KEY)
        .groupBy("cause", "regular")
        .agg(*beat_record_aggs(), F.expr("avg(cover_margin) AS mean_cover_margin"))
    )


def fit_absence_rates(
    spell_counts: pd.DataFrame, played_counts: pd.DataFrame
) -> AbsenceRates:
    """Fit the rates by expectation-maximisation, from counts of spells and of games played."""

    def sum_by_role(df: pd.DataFrame, values: np.ndarray) -> np.ndarray:
        return np.bincount(df["role"].to_numpy(int), values, _ROLES)

    def smoothed_rate(successes: np.ndarray, trials: np.ndarray) -> np.ndarray:
        return (successes + 0.5) / (np.maximum(successes, trials) + 1)

    spells = spell_counts["count"].to_numpy(float)
    ended = spell_counts["returned"].to_numpy(float)
    extra_games = spell_counts["games_missed"].to_numpy(float) - 1
    games_played = sum_by_role(played_counts, played_counts["count"].to_numpy(float))
    rates = AbsenceRates(
        0.02,
        0.8,
        left_out=smoothed_rate(sum_by_role(spell_counts, spells), games_played),
    )
    for _ in range(_EM_ITERATIONS):
        start, per_game, end = rates.injury_log_odds()[
            spell_counts["role"].to_numpy(int)
        ].T
        injuries = (
            spells
            * (1 + np.tanh((start + per_game * extra_games + end * ended) / 2))
            / 2
        )
        benchings = spells - injuries
        rates = AbsenceRates(
            hurt=smoothed_rate(injuries.sum(), games_played.sum()),
            still_hurt=smoothed_rate(
                injuries @ extra_games, injuries @ (extra_games + ended)
            ),
            left_out=smoothed_rate(
                sum_by_role(spell_counts, benchings * (extra_games + 1)),
                games_played
                + sum_by_role(
                    spell_counts, benchings * (extra_games + ended) - injuries
                ),
            ),
        )
    return rates


def _injury_probability(rates: AbsenceRates) -> Column:
    start, per_game, end = (
        F.get(F.lit(weights.tolist()), F.expr(_ROLE_SQL))
        for weights in rates.injury_log_odds().T
    )
    log_odds = (
        start + per_game * F.expr("games_missed - 1") + end * F.expr("int(returned)")
    )
    return F.round((1 + F.tanh(log_odds / 2)) / 2, 6)
