"""A versioned Parquet table with exactly-once batch merges."""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, xxhash64

from reelmill import files
from reelmill.sinks.folders import publishing

# Tables up to this size are rewritten on every merge. Larger ones are compacted once their
# pending deltas reach the given fraction of the snapshot size, or the given number of directories.
SMALL_TABLE_BYTES = 32 * 2**20
MAX_PENDING_SHARE = 0.25
MAX_PENDING_FOLDERS = 256


class _Folder(NamedTuple):
    version: int
    is_full: bool
    path: str


class MergedTable:
    """A merge-on-read table in which ``combine`` reduces existing and incoming rows that share a ``key``.

    ``combine`` must give the same result however rows are batched, as sums and keep-latest deduplication do.
    Each merge commits one versioned directory: either a snapshot (``full``) or that batch's delta
    (``changes``), so a small batch does not have to rewrite a large table. Files are never modified or
    deleted, and readers never see a partial merge. Only one writer at a time is supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str],
        combine: Callable[[DataFrame], DataFrame],
    ):
        self.spark = spark
        self.path = path
        self._key = key
        self._combine = combine
        self._schema = None

    @property
    def version(self) -> int:
        """The latest committed version, or -1 if nothing has been merged."""
        folders = self._folders()
        return folders[-1].version if folders else -1

    def merge(self, df: DataFrame, version: int | None = None) -> bool:
        """Merge ``df`` as ``version`` (default: the next one). Return False if that version was already merged."""
        active_folders = self._live_folders()
        latest_version = active_folders[-1].version if active_folders else -1
        if version is None:
            version = latest_version + 1
        if version <= latest_version:
            return False
        snapshot_bytes, *delta_sizes = [
            files.size_in_bytes(self.spark, folder.path) for folder in active_folders
        ] or [0]
        if snapshot_bytes <= SMALL_TABLE_BYTES:
            self._publish(
                self._combine(self._with_stored(active_folders, df)),
                version,
                is_full=True,
            )
        elif (
            sum(delta_sizes) >= MAX_PENDING_SHARE * snapshot_bytes
            or len(delta_sizes) >= MAX_PENDING_FOLDERS
        ):
            self._publish(
                self._patched(
                    active_folders[0], self._with_stored(active_folders[1:], df)
                ),
                version,
                is_full=True,
            )
        else:
            self._publish(self._combine(df), version, is_full=False)
        return True

    def read(self) -> DataFrame:
        """Read the latest version of the table."""
        active_folders = self._live_folders()
        if not active_folders:
            raise FileNotFoundError(f"Nothing has been merged into {self.path} yet")
        return (
            self._scan(active_folders)
            if len(active_folders) == 1
            else self._patched(active_folders[0], self._scan(active_folders[1:]))
        )

    def compact(self) -> str:
        """Compact pending deltas into a snapshot, and return the path of that plain Parquet directory."""
        if len(self._live_folders()) != 1:
            self._publish(self.read(), self.version, is_full=True)
        return self._live_folders()[0].path

    def superseded(self) -> list[str]:
        """List the directories needed only by readers of older versions, for a retention policy to remove."""
        active_folders = self._live_folders()
        return [
            folder.path for folder in self._folders() if folder not in active_folders
        ]

    def _folders(self) -> list[_Folder]:
        names = files.list_child_names(self.spark, self.path)
        return sorted(
            _Folder(int(n.partition("-")[0]), n.endswith("-full"), f"{self.path}/{n}")
            for n in names
        )

    def _live_folders(self) -> list[_Folder]:
        folders = self._folders()
        snapshot_index = max(
            (i for i, folder in enumerate(folders) if folder.is_full), default=0
        )
        return folders[snapshot_index:]

    def _with_stored(self, folders: list[_Folder], df: DataFrame) -> DataFrame:
        return self._scan(folders).unionByName(df) if folders else df

    def _patched(self, snapshot: _Folder, changes_df: DataFrame) -> DataFrame:
        """Recombine only the changed keys. If Spark can broadcast their hashes, unaffected rows are not shuffled."""
        snapshot_df = self._scan([snapshot])
        key_hash = xxhash64(*self._key)
        changed_keys_df = changes_df.select(key_hash.alias("_touched")).distinct()
        affected_df, unaffected_df = (
            snapshot_df.join(changed_keys_df, key_hash == col("_touched"), how)
            for how in ("left_semi", "left_anti")
        )
        return unaffected_df.unionByName(
            self._combine(affected_df.unionByName(changes_df))
        )

    def _scan(self, folders: list[_Folder]) -> DataFrame:
        reader = (
            self.spark.read.schema(self._schema) if self._schema else self.spark.read
        )
        return reader.parquet(*(folder.path for folder in folders))

    def _publish(self, df: DataFrame, version: int, is_full: bool) -> None:
        name = f"{version:010d}-{'full' if is_full else 'changes'}"
        with publishing(self.spark, f"{self.path}/{name}") as staging_dir:
            df.write.parquet(staging_dir)
        self._schema = df.schema
