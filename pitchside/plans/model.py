"""The warehouse over one folder of input tables, built lazily frame by frame.

Frames that many jobs reuse (the staged feed, the name resolution, the match
fact) are written once to a run folder on shared storage and read back: this
cuts their lineage, so a lost executor recomputes from stored data, and later
frames never rescan the raw feed.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchside.plans import dimensions as dims
from pitchside.plans import honours, matches, reports, scorers, squads, standings, strengths
from pitchside.sources import feed, storage, tables


class Warehouse:
    """Lazily built warehouse frames over the input tables in ``folder``."""

    def __init__(self, spark: SparkSession, folder: str, work_dir: str | None = None):
        self.spark = spark
        self.folder = folder
        self._work_dir = work_dir

    # -- storage -------------------------------------------------------------------
    @cached_property
    def work_dir(self) -> str:
        """Folder of stored frames, keyed by a fingerprint of the input tables, so
        jobs over unchanged inputs reuse frames an earlier job completed."""
        if self._work_dir:
            return self._work_dir
        inputs = [tables.table_path(self.folder, name) for name in tables.ALL_TABLES]
        key = storage.input_fingerprint(self.spark, inputs)
        return f"{storage.checkpoint_root(self.spark).rstrip('/')}/warehouse-{key}"

    def _stored(
        self, df: DataFrame | Callable[[], DataFrame], name: str, partition_by: tuple[str, ...] = ()
    ) -> DataFrame:
        """Write ``df`` once under the work folder and read it back (lineage cut there).

        ``df`` may be a function that builds the frame; it runs only when the
        frame is not stored yet, so plan-time work (size checks) is skipped too.
        Its columns are stored beside it, for frames without rows.
        """
        path = f"{self.work_dir}/{name}"
        if not storage.is_complete(self.spark, path):
            frame = df() if callable(df) else df
            storage.write_parquet(frame.limit(0), f"{path}-columns")
            storage.write_parquet(frame, path, partition_by=partition_by, sort_within=partition_by)
        columns = self.spark.read.parquet(f"{path}-columns").schema
        return self.spark.read.schema(columns).parquet(path)

    def table(self, name: str) -> DataFrame:
        return tables.read_table(self.spark, self.folder, name)

    def has_table(self, name: str) -> bool:
        return tables.table_exists(self.spark, self.folder, name)

    # -- feed ----------------------------------------------------------------------
    @cached_property
    def feed_lines(self) -> DataFrame:
        return self.table(tables.FEED_LINES)

    @cached_property
    def staged(self) -> DataFrame:
        return self._stored(lambda: feed.staged_matches(self.feed_lines), "staged_matches")

    # -- dimensions ----------------------------------------------------------------
    @cached_property
    def team_seeded(self) -> DataFrame:
        return dims.seed_team_dimension(self.table(tables.CLUB_LIST))

    @cached_property
    def season_seeded(self) -> DataFrame:
        return dims.seed_season_dimension(self.table(tables.SEASON_LIST))

    @cached_property
    def competitions(self) -> DataFrame:
        return self._stored(lambda: dims.competition_dimension(self.staged), "competition_dimension")

    @cached_property
    def dates(self) -> DataFrame:
        return self._stored(lambda: dims.date_dimension(self.staged), "date_dimension")

    @cached_property
    def stadiums(self) -> DataFrame:
        return self._stored(lambda: dims.stadium_dimension(self.staged), "stadium_dimension")

    @cached_property
    def seasons_derived(self) -> DataFrame:
        return dims.derive_season_dimension(self.staged)

    @cached_property
    def resolution(self) -> DataFrame:
        return self._stored(lambda: matches.resolve_match_names(self.staged, self.team_seeded), "team_name_resolution")

    @cached_property
    def unresolved(self) -> DataFrame:
        return matches.unresolved_names(self.resolution, self.staged)

    @cached_property
    def team_extended(self) -> DataFrame:
        def build() -> DataFrame:
            none = self.resolution.where(F.col("tier") == "none").select("raw_name")
            return dims.extend_team_dimension(self.team_seeded, none)

        return self._stored(build, "team_dimension")

    # -- facts ---------------------------------------------------------------------
    def build_fact(self) -> DataFrame:
        """The match fact to be written elsewhere: read from the work folder only if it is stored there already."""
        if storage.is_complete(self.spark, f"{self.work_dir}/match_fact"):
            return self.fact
        return matches.match_fact(
            self.staged,
            matches.team_id_lookup(self.resolution, self.team_extended),
            self.dates,
            self.competitions,
            self.season_seeded,
            matches.home_stadiums(self.team_extended),
        )

    @cached_property
    def fact(self) -> DataFrame:
        return self._stored(self.build_fact, "match_fact", partition_by=("season_id",)).select(*matches.FACT_COLUMNS)

    @cached_property
    def sentinel_fact(self) -> DataFrame:
        return matches.sentinel_fact(self.fact)

    @cached_property
    def sides(self) -> DataFrame:
        return matches.match_sides(self.fact)

    @cached_property
    def match_stadiums(self) -> DataFrame:
        return matches.match_stadiums(self.fact, self.stadiums)

    @cached_property
    def team_season(self) -> DataFrame:
        return standings.team_season_table(self.fact)

    @cached_property
    def team_season_view(self) -> DataFrame:
        return standings.team_season_view(self.fact)

    # -- scorers -------------------------------------------------------------------
    @cached_property
    def scorer_clubs(self) -> DataFrame:
        lists = [self.table(name) for name in (tables.CAREER_SCORERS, tables.SEASON_SCORERS) if self.has_table(name)]
        return self._stored(lambda: scorers.resolve_scorer_clubs(lists, self.team_extended), "scorer_clubs")

    @cached_property
    def career_scorers(self) -> DataFrame:
        return scorers.scorer_table(self.table(tables.CAREER_SCORERS), self.scorer_clubs, "id_topscorer", False)

    @cached_property
    def season_scorers(self) -> DataFrame:
        def build() -> DataFrame:
            return scorers.scorer_table(self.table(tables.SEASON_SCORERS), self.scorer_clubs, "id_topscorer_season", True)

        return self._stored(build, "season_scorers")

    # -- honours -------------------------------------------------------------------
    @cached_property
    def champions(self) -> DataFrame:
        return honours.champions_fact(
            self.table(tables.HONOURS), self.season_seeded, self.competitions, self.team_extended
        )

    # -- squads --------------------------------------------------------------------
    @cached_property
    def squads(self) -> DataFrame:
        return self.table(tables.SQUAD_ENTRIES)

    @cached_property
    def players(self) -> DataFrame:
        return squads.player_dimension(self.squads)

    @cached_property
    def players_extended(self) -> DataFrame:
        def build() -> DataFrame:
            lists = [self.table(tables.CAREER_SCORERS), self.table(tables.SEASON_SCORERS)]
            return squads.extend_player_dimension(self.players, *lists)

        return self._stored(build, "player_dimension_extended")

    @cached_property
    def positions(self) -> DataFrame:
        return squads.position_dimension(self.squads)

    @cached_property
    def roster(self) -> DataFrame:
        return squads.roster_fact(
            self.squads, self.season_seeded, self.team_extended, squads.player_ids(self.squads), self.positions
        )

    # -- reports -------------------------------------------------------------------
    @cached_property
    def strengths(self) -> DataFrame:
        return self._stored(lambda: strengths.team_strengths(self.fact), "team_strengths")

    @cached_property
    def form(self) -> DataFrame:
        return reports.team_form(self.fact, self.dates)
