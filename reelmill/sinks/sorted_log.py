"""An append-only Parquet table, sorted for efficient lookups of rows from earlier batches."""

from pyspark.sql import DataFrame, SparkSession

from reelmill import files
from reelmill.sinks.folders import write_if_absent

# Number of same-tier runs compacted into one, which keeps write amplification logarithmic.
FAN_IN = 8


class SortedLog:
    """Stores batches 0, 1, 2 ... in a few runs: directories whose files are sorted by ``order``.

    A filter on the first sort column skips row groups and pages with no matching values. Files are never
    modified or deleted. Only one writer at a time is supported.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str, order: list[str]):
        self.spark = spark
        self.path = path
        self._schema = schema
        self._order = order

    def append(self, df: DataFrame, batch_id: int, rebalance: bool = True) -> DataFrame:
        """Append a batch idempotently and return its stored rows.

        Disable ``rebalance`` if a shuffle has already partitioned ``df`` evenly: each partition becomes a sorted file.
        """
        self._save(df, batch_id, batch_id, rebalance)
        span = 1
        while (batch_id + 1) % (span * FAN_IN) == 0:
            span *= FAN_IN
        first_id = batch_id + 1 - span
        if span > 1:
            self._save(
                self._scan(
                    [
                        run
                        for run in self._runs_before(batch_id + 1)
                        if run[0] >= first_id
                    ]
                ),
                first_id,
                batch_id,
            )
        return self._scan([(batch_id, batch_id)])

    def before(self, batch_id: int) -> DataFrame:
        """Read the rows of all batches before ``batch_id``."""
        return self._scan(self._runs_before(batch_id))

    def superseded(self) -> list[str]:
        """List the directories no longer needed, even to replay the last batch, for a retention policy to remove."""
        latest_id = max((last_id for _, last_id in self._runs()), default=0)
        active_runs = self._runs_before(latest_id)
        return [
            self._folder(*run)
            for run in self._runs()
            if run[1] < latest_id and run not in active_runs
        ]

    def _runs(self) -> list[tuple[int, int]]:
        """Return each run's first and last batch ID, sorted by first ID and then by descending length."""
        runs = (
            tuple(map(int, name.split("-")))
            for name in files.list_child_names(self.spark, self.path)
        )
        return sorted(runs, key=lambda run: (run[0], -run[1]))

    def _runs_before(self, batch_id: int) -> list[tuple[int, int]]:
        active_runs = []
        for first_id, last_id in self._runs():
            if last_id < batch_id and (
                not active_runs or first_id > active_runs[-1][1]
            ):
                active_runs.append((first_id, last_id))
        return active_runs

    def _folder(self, first_id: int, last_id: int) -> str:
        return f"{self.path}/{first_id:010d}-{last_id:010d}"

    def _scan(self, runs: list[tuple[int, int]]) -> DataFrame:
        return self.spark.read.schema(self._schema).parquet(
            *(self._folder(*run) for run in runs)
        )

    def _save(
        self, df: DataFrame, first_id: int, last_id: int, rebalance: bool = True
    ) -> None:
        balanced_df = df.hint("rebalance", self._order[0]) if rebalance else df
        write_if_absent(
            balanced_df.sortWithinPartitions(*self._order),
            self._folder(first_id, last_id),
        )
