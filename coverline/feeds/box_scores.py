"""Assemble box scores from two feeds: base statistics, and possessions from the advanced feed.

The two parts can arrive at any time and be corrected independently. A single aggregation both
combines them and keeps the latest of each, so overlapping fetches cannot produce duplicate rows.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coverline.feeds import league
from coverline.operators import merge
from coverline.operators.constraints import get_valid_rows
from coverline.operators.spec import TableSpec
from coverline.sources.schemas import PLAYER_GAME_LOGS, TEAM_GAME_LOGS


@dataclass(frozen=True)
class BoxScoreKind:
    """A pair of base and advanced log feeds and their target table."""

    base: TableSpec
    advanced: TableSpec
    table: TableSpec

    @property
    def feeds(self) -> tuple[TableSpec, TableSpec]:
        """The base and advanced feed specs."""
        return self.base, self.advanced

    @property
    def halves(self) -> TableSpec:
        """Spec of the staging table holding each feed's latest values per key, paired or not."""
        base_fields = ", ".join(
            f"{name}: {league.CELL_TYPES[name]}" for name in league.BASE_VALUES
        )
        key_types = {name: self.base.types[name] for name in self.base.key}
        return TableSpec(
            f"{self.table.name}_halves",
            {
                **key_types,
                "base": f"struct<{base_fields}>",
                "poss": "int",
                "base_sent": "boolean",
            },
            self.base.key,
            keep_present=("base", "poss"),
            keep_first=("base_sent",),
        )


TEAMS = BoxScoreKind(league.TEAM_BASE, league.TEAM_ADVANCED, TEAM_GAME_LOGS)
PLAYERS = BoxScoreKind(league.PLAYER_BASE, league.PLAYER_ADVANCED, PLAYER_GAME_LOGS)
KINDS = (TEAMS, PLAYERS)


def to_staging_updates(valid_rows: DataFrame, kind: BoxScoreKind) -> DataFrame:
    """Convert valid log rows of the given kind into updates to its staging table."""
    is_base = f"feed = '{kind.base.name}'"
    return valid_rows.select(
        *kind.base.key,
        F.expr(f"if({is_base}, struct({', '.join(league.BASE_VALUES)}), NULL) AS base"),
        "poss",
        F.expr(f"if({is_base}, true, NULL) AS base_sent"),
        merge.build_seq("fetched_at", "payload_id", "row_pos").alias(merge.SEQ),
    )


def get_complete_box_scores(staging_state: DataFrame, kind: BoxScoreKind) -> DataFrame:
    """Return merged staging rows that have data from both feeds, as updates to the log table.

    ``seq`` increases whenever either feed sends a correction. ``first_seq`` comes from the earliest
    base row, which determines the team when a player was reported under two teams.
    """
    select_exprs = [
        (
            f"try_cast(base.{name} AS {sql_type}) AS {name}"
            if name in league.BASE_VALUES
            else name
        )
        for name, sql_type in kind.table.types.items()
    ]
    return staging_state.filter("base IS NOT NULL AND poss IS NOT NULL").selectExpr(
        *select_exprs,
        f"concat({merge.seq_column_name('base')}, {merge.seq_column_name('poss')}) AS {merge.SEQ}",
        f"{merge.seq_column_name('base_sent')} AS {merge.FIRST_SEQ}",
    )


def get_latest_box_scores(responses: DataFrame, kind: BoxScoreKind) -> DataFrame:
    """Return the latest complete box score per key in the responses, as updates to the log table."""
    staging_updates = to_staging_updates(
        get_valid_rows(league.validate_log_rows(responses, kind.feeds)), kind
    )
    return get_complete_box_scores(
        merge.reduce_to_state(staging_updates, kind.halves), kind
    )


def find_unpaired_rows(responses: DataFrame) -> DataFrame:
    """Return the keys received from only one feed, with the missing feed to refetch."""
    missing_feed_cases = " ".join(
        f"WHEN '{received_feed.name}' THEN '{missing_feed.name}'"
        for kind in KINDS
        for received_feed, missing_feed in (kind.feeds, kind.feeds[::-1])
    )
    return (
        get_valid_rows(league.validate_log_rows(responses))
        .groupBy("game_id", "team_id", "player_id")
        .agg(
            F.expr("if(min(feed) = max(feed), min(feed), NULL) AS only_feed"),
            F.expr("count(*) AS times_sent"),
            F.expr("max(fetched_at) AS last_fetched_at"),
        )
        .filter("only_feed IS NOT NULL")
        .selectExpr(
            f"CASE only_feed {missing_feed_cases} END AS missing_feed",
            "game_id",
            "team_id",
            "coalesce(player_id, team_id) AS subject_id",
            "times_sent",
            "last_fetched_at",
        )
    )
