"""Versioned Parquet tables with atomic commits.

Spark's overwrite mode deletes the old files before it writes the new ones, so a failed job
leaves a partial table. Here every write goes to a new folder, and a small commit file, published
last, lists the folders that make up the table. A table supports one writer at a time, and a
writer never deletes pre-existing data.
"""

from __future__ import annotations

import json
import statistics
import uuid
from collections import defaultdict
from collections.abc import Callable, Collection, Mapping
from dataclasses import asdict, dataclass, field, replace
from functools import cache, partial
from itertools import accumulate, pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loamlab.functions.constants import constant, count_below
from loamlab.operators.joins import anti_join
from loamlab.session import (
    run_concurrently,
    create_scratch_folder,
    get_shuffle_partitions,
    create_local_df,
)
from loamlab.sources.folders import Folder

Partitioner = Callable[[], str]
"""Returns a SQL expression for a row's partition id. Only called on a full overwrite."""

# Minimum width of a range partition, by id column.
_MIN_RANGE_WIDTH = {
    "pedon_id": 1024,
    "unique_id": 4096,
    "number": 4096,
    "jar_id": 4096,
    "batch_id": 64,
    "file_id": 256,
}
# Factor by which a table's id range can grow before new ranges share partitions with old ones.
_GROWTH_HEADROOM = 64

_PARTITION_COLUMN = "part"
# Once a partition has this many folders, the next append compacts the small ones.
_MAX_FOLDERS_PER_PARTITION = 16
# With more lookup values than this, a pushed-down filter would skip few pages of a sorted partition.
_MAX_LOOKUP_VALUES = 256


@dataclass(frozen=True)
class _Commit:
    number: int
    schema: dict
    part_of_row: str | None
    folders: list[str]
    load: str | None
    settings: dict = field(default_factory=dict)


def partition_by_id_range(ids_df: DataFrame, column: str) -> Partitioner:
    """Return a range partitioner that splits `ids_df` roughly evenly, with one range per shuffle partition.

    Ids increase over time, so results that arrive together touch few partitions. Ids above the
    last boundary, including future ones, go into additional ranges of the median width.
    """

    @cache
    def build_partition_expr() -> str:
        num_ranges = max(get_shuffle_partitions(ids_df.sparkSession), 4)
        min_width = _MIN_RANGE_WIDTH.get(column, 1)
        fractions = constant(
            [i / num_ranges for i in range(num_ranges)], "array<double>"
        )
        quantiles = (
            ids_df.agg(F.percentile_approx(column, fractions, 16 * num_ranges)).first()[
                0
            ]
            or [0] * num_ranges
        )
        width = max(
            statistics.median_low(high - low for low, high in pairwise(quantiles)),
            min_width,
        )
        bounds = quantiles[:1]
        for quantile in quantiles:
            bounds += [quantile] * (quantile - bounds[-1] >= min_width)
        overflow_expr = f"{len(bounds)} + pmod({column} div {width}, {num_ranges * _GROWTH_HEADROOM})"
        in_range_expr = count_below(column, bounds[1:]) if len(bounds) > 2 else "0"
        return f"IF({column} >= {bounds[-1]}, {overflow_expr}, {in_range_expr})"

    return build_partition_expr


def _parse_partition_id(folder: str) -> int:
    return int(folder.rpartition("=")[2])


def _commit_file_name(commit: _Commit) -> str:
    return f"_commit-{commit.number:08d}.json"


class SavedTable:
    """A versioned table stored in its own folder.

    Incremental updates require a `partitioner` that co-locates rows which tend to change together.
    An update then reads and rewrites only the affected partitions.

    If partitions are also `sorted_by` a column, lookups on it skip non-matching Parquet pages.

    Each write can record a `load_id`, so that a restarted job knows where to resume.

    A long-running writer can retain only its last `keep_versions` versions. It then deletes its own
    files once no retained version references them, so readers must finish within that many writes.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partitioner: Partitioner | None = None,
        *,
        sorted_by: str | None = None,
        keep_versions: int | None = None,
    ):
        if keep_versions is not None and keep_versions < 1:
            raise ValueError("At least one version must be kept.")
        self._spark = spark
        self._folder = Folder(spark, path)
        self._layout = partitioner
        self._sorted_by = sorted_by
        self._keep_versions = keep_versions
        self._own_commits: list[_Commit] = []
        self._own_folders: dict[str, set[str]] = {}

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return self._latest() is not None

    def last_load(self) -> str | None:
        """Return the load id of the latest commit."""
        commit = self._latest()
        return commit.load if commit else None

    def version(self) -> int:
        """Return the number of committed writes."""
        commit = self._latest()
        return commit.number if commit else 0

    def settings(self) -> dict:
        """Return the settings recorded by the last full overwrite, which updates should reuse."""
        commit = self._latest()
        return commit.settings if commit else {}

    def applied_loads(self) -> list[str]:
        """Return the load ids of all retained versions, oldest first."""
        commits = [self._commit(name) for name in self._folder.names("_commit-*.json")]
        return [commit.load for commit in commits if commit.load]

    def unused_folders(self) -> list[str]:
        """List folders from superseded or uncommitted writes, which the table's owner may delete between runs."""
        in_use = {folder.partition("/")[0] for folder in self._current().folders}
        return [
            f"{self._folder.path}/{name}"
            for name in self._folder.names("v????????-*")
            if name not in in_use
        ]

    def read(self, near: DataFrame | None = None) -> DataFrame:
        """Read the table, optionally pruned to the partitions that the rows of `near` map to."""
        commit = self._current()
        if near is None:
            return self._scan(commit, commit.folders)
        df = self._scan(commit, self._folders_near(commit, near))
        if not self._sorted_by:
            return df
        lookup_values = [
            value
            for (value,) in near.select(self._sorted_by)
            .distinct()
            .take(_MAX_LOOKUP_VALUES)
        ]
        is_selective = (
            len(lookup_values) < _MAX_LOOKUP_VALUES and None not in lookup_values
        )
        return (
            df.where(F.col(self._sorted_by).isin(lookup_values)) if is_selective else df
        )

    def overwrite(
        self, df: DataFrame, load_id: str | None = None, settings: Mapping | None = None
    ) -> DataFrame:
        """Overwrite the whole table and return a DataFrame over the written files."""
        partition_expr = self._layout() if self._layout else None
        empty_commit = _Commit(
            self.version(),
            df.schema.jsonValue(),
            partition_expr,
            [],
            None,
            dict(settings or {}),
        )
        commit = self._write(empty_commit, df, (), load_id)
        return self._scan(commit, commit.folders)

    def append(self, df: DataFrame, load_id: str | None = None) -> None:
        """Append rows, reading existing data only to compact the small folders of fragmented partitions."""
        commit = self._latest()
        if commit is None:
            self.overwrite(df, load_id)
            return
        small_folders = self._fragments(commit)
        self._write(
            commit,
            df.unionByName(self._scan(commit, small_folders)),
            small_folders,
            load_id,
        )

    def update(
        self,
        near: DataFrame,
        transform: Callable[[DataFrame], DataFrame],
        load_id: str | None = None,
    ) -> None:
        """Apply `transform` to the partitions that the rows of `near` map to, leaving the others unchanged."""
        commit = self._current()
        folders = self._folders_near(commit, near)
        self._write(commit, transform(self._scan(commit, folders)), folders, load_id)

    def replace_keys(
        self, keys_df: DataFrame, df: DataFrame, load_id: str | None = None
    ) -> None:
        """Upsert by key: delete every stored row that matches `keys_df`, then insert `df`."""
        if self.exists():
            self.update(
                keys_df,
                lambda target: anti_join(target, keys_df, keys_df.columns).unionByName(
                    df
                ),
                load_id,
            )
        else:
            self.overwrite(df, load_id)

    def _write(
        self,
        base: _Commit,
        df: DataFrame,
        replaced: Collection[str],
        load_id: str | None,
    ) -> _Commit:
        version = base.number + 1
        version_dir = f"v{version:08d}-{uuid.uuid4().hex[:8]}"
        path = f"{self._folder.path}/{version_dir}"
        if base.part_of_row:
            part_df = df.withColumn(_PARTITION_COLUMN, F.expr(base.part_of_row)).hint(
                "rebalance", _PARTITION_COLUMN
            )
            sorted_df = (
                part_df.sortWithinPartitions(_PARTITION_COLUMN, self._sorted_by)
                if self._sorted_by
                else part_df
            )
            sorted_df.write.partitionBy(_PARTITION_COLUMN).parquet(path)
            written = [
                f"{version_dir}/{name}"
                for name in self._folder.names(f"{version_dir}/{_PARTITION_COLUMN}=*")
            ]
        else:
            df.write.parquet(path)
            written = [version_dir]
        commit = replace(
            base,
            number=version,
            folders=sorted({*base.folders, *written} - {*replaced}),
            load=load_id,
        )
        self._folder.publish_text(_commit_file_name(commit), json.dumps(asdict(commit)))
        if self._keep_versions:
            self._own_commits.append(commit)
            self._own_folders[version_dir] = set(written)
            self._retire_own_versions(self._keep_versions)
        return commit

    def _retire_own_versions(self, keep_versions: int) -> None:
        while len(self._own_commits) > keep_versions:
            self._folder.discard(_commit_file_name(self._own_commits.pop(0)))
        in_use = {folder for commit in self._own_commits for folder in commit.folders}
        for version_dir, folders in list(self._own_folders.items()):
            for unused in folders - in_use if folders & in_use else [version_dir]:
                self._folder.discard(unused)
            folders &= in_use
            if not folders:
                del self._own_folders[version_dir]

    def _fragments(self, commit: _Commit) -> list[str]:
        """Select folders to compact. To limit write amplification, the largest never exceeds the rest combined."""
        by_partition = defaultdict(list)
        for folder in commit.folders if commit.part_of_row else ():
            by_partition[_parse_partition_id(folder)].append(folder)
        small_folders = []
        for folders in (
            folders
            for folders in by_partition.values()
            if len(folders) >= _MAX_FOLDERS_PER_PARTITION
        ):
            sizes, names = zip(
                *sorted((self._folder.size_of(name), name) for name in folders),
                strict=True,
            )
            eligible = [
                i
                for i, cumulative_size in enumerate(accumulate(sizes))
                if 2 * sizes[i] <= cumulative_size
            ]
            small_folders += names[: max(eligible, default=-1) + 1]
        return small_folders

    def _folders_near(self, commit: _Commit, df: DataFrame) -> list[str]:
        if not commit.part_of_row:
            raise ValueError(
                f"{self._folder.path} was saved without a layout and can only be replaced whole."
            )
        partition_ids = {
            partition_id
            for (partition_id,) in df.selectExpr(commit.part_of_row)
            .distinct()
            .collect()
        }
        return [
            folder
            for folder in commit.folders
            if _parse_partition_id(folder) in partition_ids
        ]

    def _scan(self, commit: _Commit, folders: list[str]) -> DataFrame:
        schema = StructType.fromJson(commit.schema)
        if not folders:
            return create_local_df(self._spark, [], schema.toNullable())
        return self._spark.read.schema(schema).parquet(
            *[f"{self._folder.path}/{name}" for name in folders]
        )

    def _current(self) -> _Commit:
        commit = self._latest()
        if commit is None:
            raise FileNotFoundError(f"No table has been saved in {self._folder.path}.")
        return commit

    def _latest(self) -> _Commit | None:
        name = self._folder.last_name("_commit-*.json")
        return self._commit(name) if name else None

    def _commit(self, name: str) -> _Commit:
        return _Commit(**json.loads(self._folder.read_text(name)))


class OutputFolder:
    """The root folder for a job's tables. Defaults to a new scratch folder."""

    def __init__(
        self,
        spark: SparkSession,
        path: str | None = None,
        keep_versions: int | None = None,
    ):
        self.spark = spark
        self._keep_versions = keep_versions
        self.path = str(path).rstrip("/") if path else create_scratch_folder(spark)

    def table(
        self,
        name: str,
        partitioner: Partitioner | None = None,
        sorted_by: str | None = None,
    ) -> SavedTable:
        """Return a handle to the named table, which need not exist yet."""
        path = f"{self.path}/{name}"
        return SavedTable(
            self.spark,
            path,
            partitioner,
            sorted_by=sorted_by,
            keep_versions=self._keep_versions,
        )

    def save(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite the named table and return a DataFrame over the written files."""
        return write_table(df, f"{self.path}/{name}")

    def save_all(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Overwrite several tables concurrently and return DataFrames over the written files."""
        return run_concurrently(
            self.spark,
            {name: partial(self.save, name, df) for name, df in tables.items()},
        )


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Overwrite a table and its schema, and return a DataFrame over the written files."""
    return SavedTable(df.sparkSession, path).overwrite(df)


def scan_table(spark: SparkSession, path: str) -> DataFrame:
    """Read the latest committed version of a table with its stored schema."""
    return SavedTable(spark, path).read()
