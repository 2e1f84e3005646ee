"""A store of named Parquet tables with atomic multi-table commits."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import max_by, struct

from cellcohort.functions.quoting import literal
from cellcohort.model import PANEL, POPULATIONS, Table
from cellcohort.operators.sieve import split_by_bloom_filter
from cellcohort.runtime import create_small_dataframe
from cellcohort.sources import files
from cellcohort.sources.versions import VersionedFolder, Writer, version_number

TOMBSTONE_COLUMN = "is_removed"
SNAPSHOT_SUFFIX = ".parquet"
# A change set supersedes all earlier change sets of lower tiers.
TIER_SUFFIXES = (".changes", *(f".changes{tier}" for tier in range(1, 12)))
MAX_CHANGE_SETS = 16
MAX_KEYS_IN_FILTER = 256
SMALL_TABLE_BYTES = 8 << 20


class MissingTableError(FileNotFoundError):
    """Raised when a required table is missing from a job's input folder."""


class Store:
    """Manages the tables under ``root``: plain ``<name>.parquet`` paths or committed versions.

    Files are sorted by key to enable Parquet page skipping. An upsert writes only the changed rows,
    which are merged with the latest snapshot on read. Every ``MAX_CHANGE_SETS`` change sets are
    compacted into one. A new snapshot is written only when the sets being compacted make up half
    the table's size, so upsert cost scales with the size of the changes. Tables without a key are
    append-only and are never compacted.
    """

    def __init__(self, spark: SparkSession, root: str | None = None) -> None:
        self.spark = spark
        self.folder = VersionedFolder(spark, root)

    def populations(self) -> tuple[str, ...]:
        """Return the populations in the study's saved panel, or the five defaults."""
        if not self.has(PANEL):
            return POPULATIONS
        return tuple(self.read(PANEL).first().populations)

    def panel_change(self, populations: Sequence[str]) -> dict[Table, DataFrame]:
        """Return the ``replace`` mapping that sets the panel's populations, empty if unchanged."""
        if tuple(populations) == self.populations():
            return {}
        return {
            PANEL: create_small_dataframe(
                self.spark, [(list(populations),)], PANEL.schema
            )
        }

    def has(self, table: Table) -> bool:
        """Return whether ``table`` exists in this store."""
        return self.folder.find(table.name + SNAPSHOT_SUFFIX) is not None

    def last_tag(self, table: Table) -> str | None:
        """Return the tag of the last commit that changed ``table``, if any."""
        return next(self.folder.tags(*_get_file_names(table)), None)

    def read(self, table: Table) -> DataFrame:
        """Read the current rows of ``table``.

        Change sets larger than the snapshot are mostly inserts, so new keys are filtered out
        before the join with the snapshot to avoid shuffling them.
        """
        snapshot, change_sets = self._paths(table)
        df = self.spark.read.schema(table.schema).parquet(snapshot)
        if not change_sets:
            return df
        n_bytes = (
            sum(files.size(self.spark, path) for path in change_sets)
            if table.key
            else 0
        )
        mostly_new = n_bytes > max(SMALL_TABLE_BYTES, files.size(self.spark, snapshot))
        return _apply_changes(
            table, df, self._changes(table, change_sets), mostly_new=mostly_new
        )

    def read_or_empty(self, table: Table) -> DataFrame:
        """Read ``table``, or return an empty DataFrame if it does not exist yet."""
        return (
            self.read(table)
            if self.has(table)
            else create_small_dataframe(self.spark, [], table.schema)
        )

    def find(self, table: Table, lookup_df: DataFrame) -> DataFrame:
        """Return the rows of ``table`` that match a value in the single-column ``lookup_df``.

        A small set of values is pushed down as a filter to enable page skipping. A larger set is
        semi-joined to the rows between its minimum and maximum values.
        """
        (column,) = lookup_df.columns
        df = self.read_or_empty(table)
        if not self.has(table):
            return df
        values = lookup_df.dropna().distinct().take(MAX_KEYS_IN_FILTER + 1)
        if len(values) <= MAX_KEYS_IN_FILTER:
            # Parquet prunes pages by each equality, but only by the min and max of a long IN list.
            return df.filter(
                " OR ".join(f"{column} = {literal(v)}" for (v,) in values) or "false"
            )
        min_value, max_value = lookup_df.selectExpr(
            f"min({column})", f"max({column})"
        ).first()
        in_range_df = df.filter(df[column].between(min_value, max_value))
        return in_range_df.join(lookup_df, column, "left_semi").select(*table.columns)

    def is_small(self, *tables: Table) -> bool:
        """Return whether the tables' combined file size is small enough to broadcast."""
        paths = (
            p
            for snapshot, changes in map(self._paths, tables)
            for p in (snapshot, *changes)
        )
        return sum(files.size(self.spark, path) for path in paths) <= SMALL_TABLE_BYTES

    def version(self, table: Table) -> str:
        """Return a version token that changes whenever ``table`` does. Reads no data."""
        snapshot, change_sets = self._paths(table)
        latest_version = max(map(version_number, change_sets), default=0)
        return f"{files.fingerprint(self.spark, snapshot)}_{latest_version}"

    def changed_since(self, table: Table, version: str) -> DataFrame | None:
        """Return a superset of the keys changed since ``version``.

        Returns ``None`` if the table's snapshot was replaced.
        """
        snapshot, change_sets = self._paths(table)
        fingerprint, _, last_version = version.partition("_")
        if fingerprint != files.fingerprint(self.spark, snapshot):
            return None
        newer_paths = [
            path for path in change_sets if version_number(path) > int(last_version)
        ]
        return (
            self.spark.read.schema(table.schema)
            .parquet(*newer_paths)
            .select(*table.key)
        )

    def commit(
        self,
        replace: Mapping[Table, DataFrame] | None = None,
        upsert: Mapping[Table, DataFrame] | None = None,
        tag: str = "run",
        presorted: Iterable[Table] = (),
    ) -> None:
        """Atomically replace some tables and upsert into others.

        Each upserted DataFrame must have unique keys. A row may set ``is_removed`` to delete its
        key. Tables listed in ``presorted`` are written in their existing row order.
        """
        writers = {
            table.name
            + SNAPSHOT_SUFFIX: _build_writer(table, df, is_sorted=table in presorted)
            for table, df in (replace or {}).items()
        }
        writers.update(
            self._upsert(table, df, is_sorted=table in presorted)
            for table, df in (upsert or {}).items()
        )
        self.folder.commit(writers, tag)

    def seed(self, source: Store, tables: Iterable[Table]) -> None:
        """Copy ``tables`` and any saved panel from ``source``, skipping those already present."""
        required = [*tables, *filter(source.has, [PANEL])]
        missing = {
            table: source.read(table) for table in required if not self.has(table)
        }
        if missing:
            self.commit(replace=missing, tag="seed")

    def _paths(self, table: Table) -> tuple[str, list[str]]:
        """Return the paths of the latest snapshot and its active change sets, newest first."""
        change_sets = []
        for path in self.folder.history(*_get_file_names(table)):
            if path.endswith(SNAPSHOT_SUFFIX):
                return path, change_sets
            if not change_sets or _parse_tier(path) >= _parse_tier(change_sets[-1]):
                change_sets.append(path)
        raise MissingTableError(
            f"There is no table '{table.name}' in {self.folder.root}. Load it there first."
        )

    def _changes(self, table: Table, paths: list[str]) -> DataFrame:
        changes = self.spark.read.schema(
            f"{table.schema}, {TOMBSTONE_COLUMN} boolean"
        ).parquet(*paths)
        if not table.key or len(paths) == 1:
            return changes
        # Paths sort by version number, so the maximum path holds a key's latest change.
        latest = max_by(
            struct(*changes.drop(*table.key).columns), "_metadata.file_path"
        )
        return (
            changes.groupBy(*table.key)
            .agg(latest.alias("row"))
            .select(*table.key, "row.*")
        )

    def _upsert(
        self, table: Table, df: DataFrame, *, is_sorted: bool
    ) -> tuple[str, Writer]:
        tombstone = (
            TOMBSTONE_COLUMN
            if TOMBSTONE_COLUMN in df.columns
            else f"false AS {TOMBSTONE_COLUMN}"
        )
        changes = df.selectExpr(*table.columns, tombstone)
        if not self.has(table):
            inserts = changes.filter(f"NOT {TOMBSTONE_COLUMN}")
            return table.name + SNAPSHOT_SUFFIX, _build_writer(
                table, inserts, is_sorted=is_sorted
            )

        snapshot, change_sets = self._paths(table)
        tier, tiers = 0, list(map(_parse_tier, change_sets))
        while table.key and tiers.count(tier) >= MAX_CHANGE_SETS:
            tier += 1
        if to_compact := [path for path in change_sets if _parse_tier(path) < tier]:
            sizes = {
                path: files.size(self.spark, path) for path in (snapshot, *change_sets)
            }
            if 2 * sum(sizes[path] for path in to_compact) >= sum(sizes.values()):
                merged_df = _apply_changes(table, self.read(table), changes)
                return table.name + SNAPSHOT_SUFFIX, _build_writer(table, merged_df)
            older_df = self._changes(table, to_compact).join(
                changes, list(table.key), "left_anti"
            )
            changes = changes.unionByName(older_df)
        writer = _build_writer(
            table, changes, TOMBSTONE_COLUMN, is_sorted=is_sorted and not to_compact
        )
        return table.name + TIER_SUFFIXES[tier], writer


def _get_file_names(table: Table) -> list[str]:
    return [table.name + suffix for suffix in (SNAPSHOT_SUFFIX, *TIER_SUFFIXES)]


def _parse_tier(path: str) -> int:
    return TIER_SUFFIXES.index(path[path.rindex(".") :])


def _build_writer(
    table: Table, df: DataFrame, *extra_cols: str, is_sorted: bool = False
) -> Writer:
    df = df.selectExpr(*table.columns, *extra_cols)
    if table.key and not is_sorted:
        df = df.sortWithinPartitions(*table.key)
    options = {
        f"parquet.bloom.filter.enabled#{column}": True for column in table.also_found_by
    }
    return df.write.options(
        **options, **{"parquet.bloom.filter.adaptive.enabled": True}
    ).parquet


def _apply_changes(
    table: Table, df: DataFrame, changes: DataFrame, *, mostly_new: bool = False
) -> DataFrame:
    candidates = (
        split_by_bloom_filter(changes, df.select(table.key[0])).candidates
        if mostly_new
        else changes
    )
    unchanged_df = (
        df.join(candidates, list(table.key), "left_anti") if table.key else df
    )
    return (
        changes.filter(f"NOT {TOMBSTONE_COLUMN}")
        .select(*table.columns)
        .unionByName(unchanged_df)
    )
