"""Declared schemas of the league tables and a reader for a table folder.

Every table is read with its schema stated up front, never inferred, so a
wrong file fails at the scan instead of producing silently different types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


SCHEMAS: dict[str, str] = {
    "teams": "team_id string, team_code string, team_name string, home_venue_id string, founded_year int",
    "venues": "venue_id string, venue_name string, city string, country string, capacity int, pitch_type string",
    "players": ("player_id string, full_name string, short_name string, batting_hand string, bowling_arm string, "
                "bowling_type string, role string, nationality string, date_of_birth date, debut_date date"),
    "player_aliases": "alias_id string, player_id string, alias_name string, source string",
    "fixtures": ("match_id string, source string, season int, match_number int, match_date timestamp, "
                 "venue_id string, team_a_id string, team_b_id string, toss_winner_id string, toss_decision string, "
                 "winner_id string, win_margin int, win_type string, player_of_match_id string, dl_applied boolean, "
                 "match_type string, match_status string"),
    "match_sources": "match_id string, source string, source_id string",
    "deliveries": ("delivery_id string, match_id string, innings int, over_number int, ball_number int, "
                   "batting_team_id string, bowling_team_id string, batsman_id string, non_striker_id string, "
                   "bowler_id string, batsman_runs int, extra_runs int, total_runs int, extras_type string, "
                   "is_wicket boolean, wicket_type string, player_dismissed_id string, fielder_id string, "
                   "match_phase string, source string"),
    "playing_xi": ("xi_id string, match_id string, team_id string, player_id string, batting_position int, "
                   "is_captain boolean, is_wicketkeeper boolean, is_impact_sub boolean"),
    "match_archive": "id bigint, file_name string, content string, landed_at timestamp",
    "landed_payloads": ("id bigint, source string, kind string, ref_id string, page int, payload string, "
                        "scraped_at timestamp"),
    "news_pages": ("id bigint, site string, url string, kind string, html string, published_at timestamp, "
                   "fetched_at timestamp"),
    "weather_payloads": ("id bigint, provider string, city string, obs_date date, payload string, "
                         "fetched_at timestamp"),
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one table of a table folder with its declared schema.

    Timestamps in the files have no zone; they are read as ``timestamp``
    under a UTC session, which keeps wall-clock values unchanged.
    """
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))


class Tables:
    """Lazy access to the tables of one folder: ``Tables(spark, d).deliveries``."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.base_dir, name)
        raise AttributeError(name)
