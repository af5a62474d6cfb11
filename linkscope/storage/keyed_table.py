"""Upserts into a Parquet table."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StructType

from linkscope.limits import BUCKET_ROWS
from linkscope.operators.joins import null_safe_join, is_broadcastable, sized
from linkscope.operators.parallel import map_concurrently
from linkscope.sources.lines import limit_listing_parallelism
from linkscope.storage.bucket_index import find_bucket_folders, write_index
from linkscope.storage.scratch import store
from linkscope.storage.versions import Versions

COMPACT_AFTER = 32

# Compaction skips a version whose row count exceeds this multiple of all later versions combined.
_COMPACTION_SIZE_RATIO = 4


class _Version(NamedTuple):
    name: str
    rows: int = 0
    is_indexed: bool = False


class KeyedTable:
    """A merge-on-read table with one current row per key.

    An upsert writes only the incoming rows as a new version, and reads resolve the latest row per key.
    Small versions are periodically compacted and then no longer read, as each commit lists the live
    versions. A version larger than one bucket is also bucketed by its key and by each of the secondary
    ``indexes``. The cost of an upsert or lookup therefore scales with its own size, not the table's.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        indexes: Sequence[Sequence[str]] = (),
    ):
        self._spark = spark
        self._versions = Versions(spark, path)
        self._schema = schema
        self._keys = list(keys)
        self._indexes = [self._keys, *map(list, indexes)]

    def commits(self) -> int:
        """Return the number of committed upserts."""
        return self._versions.count()

    def exists(self) -> bool:
        """Return whether the table has at least one commit."""
        return self.commits() > 0

    def read(self, only: DataFrame | None = None) -> DataFrame:
        """Return the current rows, optionally semi-joined to ``only``, whose columns must be the key or an index."""
        live = self._live_versions()
        if only is None:
            return self._current(self._scan(live), live)
        if only.columns not in self._indexes:
            raise ValueError(
                f"the table can be searched by {self._indexes}, not by {only.columns}"
            )
        only = self._measured(only, live)
        matched_df = self._scan(live, only).join(only, only.columns, "left_semi")
        if len(live) <= 1 or set(only.columns) <= set(self._keys):
            return self._current(matched_df, live)
        # A secondary index match may be stale, so look up the current row by key and filter again.
        return (
            self.read(matched_df.select(*self._keys))
            .join(only, only.columns, "left_semi")
            .select(*self._columns())
        )

    def history(self, near: DataFrame | None = None) -> DataFrame:
        """Return the current rows plus superseded or deleted rows not yet compacted away, without a shuffle.

        ``near`` enables bucket pruning: rows that do not match it may be omitted.
        """
        return (
            self._scan(self._live_versions(), near)
            .filter("deleted IS NOT TRUE")
            .select(*self._columns())
        )

    def upsert(self, rows: DataFrame) -> None:
        """Atomically upsert ``rows``, deleting those marked ``deleted``. Keys must be unique within ``rows``."""
        live = self._live_versions()
        deleted_expr = "deleted" if "deleted" in rows.columns else "false AS deleted"
        rows = rows.selectExpr(
            *self._columns(), deleted_expr, f"{len(live)} AS version"
        ).to(self._stored_schema())
        if len(live) >= COMPACT_AFTER:
            skip_count = _count_versions_to_skip(live)
            compacted_df = self._newest(
                self._scan(live[skip_count:]).unionByName(rows)
            ).withColumn("version", F.lit(skip_count))
            rows = (
                compacted_df
                if skip_count
                else compacted_df.filter("deleted IS NOT TRUE")
            )
            live = live[:skip_count]
        folder = self._versions.new_folder()
        bucket_rows = BUCKET_ROWS.of(self._spark)
        written = store(rows, folder)
        version = _Version(
            folder.rpartition("/")[2], written.rows, written.rows > bucket_rows
        )
        map_concurrently(
            self._spark,
            lambda index: write_index(
                written,
                index,
                bucket_rows,
                _index_path(folder, index),
                index == self._keys,
            ),
            self._indexes if version.is_indexed else [],
        )
        self._versions.commit(folder, live=[*live, version])

    def _columns(self) -> list[str]:
        return StructType.fromDDL(self._schema).names

    def _stored_schema(self) -> StructType:
        return StructType.fromDDL(f"{self._schema}, deleted BOOLEAN, version INT")

    def _live_versions(self) -> list[_Version]:
        """Return the latest commit's live versions. Commits that predate indexes list only version names."""
        entries = self._versions.newest_facts().get("live", [])
        return [
            _Version(entry) if isinstance(entry, str) else _Version(*entry)
            for entry in entries
        ]

    def _measured(self, lookup_df: DataFrame, live: list[_Version]) -> DataFrame:
        """Measure the lookup keys so that a small set is broadcast, which avoids shuffling a large table."""
        if not any(version.is_indexed for version in live):
            return lookup_df
        materialized = store(
            lookup_df.distinct(),
            bytes="coalesce(sum(octet_length(string(struct(*)))), 0)",
        )
        return sized(
            materialized.frame, materialized.rows, materialized.totals["bytes"]
        )

    def _scan(
        self, versions: list[_Version], near: DataFrame | None = None
    ) -> DataFrame:
        schema, folders = self._stored_schema(), []
        for version in versions:
            folder = f"{self._versions.path}/{version.name}"
            bucket_folders = None
            if version.is_indexed and near is not None:
                keys = near.to(StructType([schema[name] for name in near.columns]))
                bucket_folders = find_bucket_folders(
                    keys, _index_path(folder, near.columns)
                )
            folders += [folder] if bucket_folders is None else bucket_folders
        with limit_listing_parallelism(self._spark):
            return self._spark.read.schema(schema).parquet(*folders)

    def _current(self, rows: DataFrame, live: list[_Version]) -> DataFrame:
        """Return the latest row per key, excluding tombstones.

        When few rows have changed, a broadcast anti join removes their keys from a large base version
        without shuffling it.
        """
        change_count = sum(version.rows for version in live[1:])
        has_integral_keys = all(
            isinstance(rows.schema[key].dataType, IntegralType) for key in self._keys
        )
        if (
            len(live) > 1
            and live[0].is_indexed
            and has_integral_keys
            and is_broadcastable(self._spark, change_count)
        ):
            changed_keys_df = self._scan(live[1:]).select(*self._keys).hint("broadcast")
            unchanged_df = null_safe_join(
                rows.filter("version = 0"), changed_keys_df, self._keys, "left_anti"
            ).drop("version")
            rows = unchanged_df.unionByName(self._newest(rows.filter("version > 0")))
        elif len(live) > 1:
            rows = self._newest(rows)
        return rows.filter("deleted IS NOT TRUE").select(*self._columns())

    def _newest(self, rows: DataFrame) -> DataFrame:
        value_columns = [
            name for name in rows.columns if name not in (*self._keys, "version")
        ]
        latest_exprs = [
            F.expr(f"max_by({name}, version) AS {name}") for name in value_columns
        ]
        return rows.groupBy(*self._keys).agg(*latest_exprs)


def _index_path(folder: str, columns: Sequence[str]) -> str:
    return f"{folder}/_by_{'_'.join(columns)}"


def _count_versions_to_skip(live: list[_Version]) -> int:
    """Return how many of the oldest versions are too large, relative to later ones, to be worth compacting."""
    skip_count = 0
    while skip_count < len(live) // 2 and live[
        skip_count
    ].rows > _COMPACTION_SIZE_RATIO * sum(
        version.rows for version in live[skip_count + 1 :]
    ):
        skip_count += 1
    return skip_count
