"""Reshard a Parquet corpus by size with minimal data movement.

A shard is an ordered list of files recorded in a manifest. A minimum-cost flow determines how many bytes move from
each old shard to each new one. Each transfer is a block of consecutive documents, and only files that span a block
boundary are rewritten. All other files are referenced in place. No text is shuffled and no existing file is modified
or deleted, so the old layout stays readable.
"""

import json
from collections import Counter, defaultdict, deque
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    format_string,
    lit,
    octet_length,
    regexp_replace,
    struct,
)
from pyspark.sql.types import StructType

from reelmill import files
from reelmill.llm.lookups import join_lookup, join_ranges, create_local_table
from reelmill.llm.transfers import Transfer, plan_transfers
from reelmill.operators.ordering import with_running_total
from reelmill.workspace import materialize

MANIFEST = "manifest.json"
# Assumed storage overhead per document, in addition to its text.
RECORD_OVERHEAD_BYTES = 16


def document_size(text_col: str = "text") -> Column:
    return (
        coalesce(octet_length(text_col), lit(0)).cast("bigint") + RECORD_OVERHEAD_BYTES
    )


class ShardFile(NamedTuple):
    uri: str
    shard: int
    n_rows: int
    n_bytes: int


class _Block(NamedTuple):
    """A byte range of a source file and its target shard."""

    file: ShardFile
    start: int
    stop: int
    shard: int


def _with_file_metadata(df: DataFrame) -> DataFrame:
    """Wrap each record in a ``row`` struct and add its ``size``, file ``uri``, ``row_no`` and input ``split``."""
    metadata = df.metadataColumn("_metadata")
    return df.select(
        struct("*").alias("row"),
        document_size().alias("size"),
        regexp_replace(metadata["file_path"], ":///", ":/").alias("uri"),
        metadata["row_index"].alias("row_no"),
        metadata["file_block_start"].alias("split"),
    )


def _read_files(
    spark: SparkSession, schema: StructType, uris: Iterable[str]
) -> DataFrame:
    return _with_file_metadata(
        spark.read.schema(schema).parquet(*map(files.pattern_of_uri, uris))
    )


def _collect_file_stats(df: DataFrame) -> list[tuple[str, int, int]]:
    """Return the URI, row count and total document bytes of each non-empty file."""
    return sorted(
        _with_file_metadata(df).groupBy("uri").agg(count("*"), F.sum("size")).collect()
    )


@dataclass(frozen=True)
class Shards:
    """A shard layout: the files of all shards, ordered within each shard."""

    schema: StructType
    files: tuple[ShardFile, ...]

    @classmethod
    def adopt(cls, spark: SparkSession, path: str) -> "Shards":
        """Treat each file of a Parquet table as one shard, in name order. Partition columns are not read."""
        df = spark.read.option("recursiveFileLookup", True).parquet(path)
        file_stats = enumerate(_collect_file_stats(df))
        return cls(
            df.schema,
            tuple(
                ShardFile(uri, shard, *counts) for shard, (uri, *counts) in file_stats
            ),
        )

    @classmethod
    def open(cls, spark: SparkSession, directory: str) -> "Shards":
        """Load the layout from the manifest that ``reshard`` wrote to ``directory``."""
        manifest = json.loads(files.read_text(spark, f"{directory}/{MANIFEST}"))
        return cls(
            StructType.fromJson(manifest["schema"]),
            tuple(ShardFile(**file) for file in manifest["files"]),
        )

    def sizes(self) -> Counter[int]:
        sizes = Counter()
        for file in self.files:
            sizes[file.shard] += file.n_bytes
        return sizes

    def equal_capacities(self, n_shards: int) -> list[int]:
        """Split the total size into ``n_shards`` capacities that differ by at most one byte."""
        base_capacity, remainder = divmod(self.sizes().total(), n_shards)
        return [base_capacity + (shard < remainder) for shard in range(n_shards)]

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all rows, adding or overwriting ``shard`` and ``slot`` (position in the shard, contiguous from 0)."""
        next_slot, file_offsets = Counter(), []
        for file in self.files:
            file_offsets.append((file.uri, file.shard, next_slot[file.shard]))
            next_slot[file.shard] += file.n_rows
        df = _read_files(spark, self.schema, (file.uri for file in self.files))
        joined_df = join_lookup(
            df,
            create_local_table(
                spark, file_offsets, "uri string, shard int, first_slot bigint"
            ),
            ["uri"],
        )
        row = (
            col("row")
            .withField("shard", col("shard"))
            .withField("slot", col("first_slot") + col("row_no"))
        )
        return joined_df.select(row.alias("row")).select("row.*")


def _plan_blocks(old_layout: Shards, transfers: Sequence[Transfer]) -> list[_Block]:
    """Map each shard's transfers to byte ranges of its files, retained data first. Return blocks in new layout order."""
    pending = defaultdict(deque)
    for transfer in sorted(transfers, key=lambda t: t.old_shard != t.new_shard):
        pending[transfer.old_shard].append((transfer.new_shard, transfer.n_bytes))
    blocks = []
    for file in old_layout.files:
        start = 0
        while start < file.n_bytes:
            target_shard, remaining_bytes = pending[file.shard].popleft()
            block_bytes = min(remaining_bytes, file.n_bytes - start)
            if block_bytes < remaining_bytes:
                pending[file.shard].appendleft(
                    (target_shard, remaining_bytes - block_bytes)
                )
            blocks.append(_Block(file, start, start + block_bytes, target_shard))
            start += block_bytes
    return sorted(
        blocks, key=lambda block: (block.shard, block.shard != block.file.shard)
    )


def _write_blocks(
    df: DataFrame, blocks: Mapping[int, _Block], output_dir: str
) -> dict[int, list[ShardFile]]:
    """Write each block to its own files. A document is assigned to the block that contains its middle byte."""
    schema = "uri string, range_start bigint, range_stop bigint, block bigint"
    sizes_df = materialize(df.select("uri", "row_no", "size"))
    offsets_df = with_running_total(sizes_df, ["row_no"], col("size"), "at", by=["uri"])
    byte_ranges = [
        (block.file.uri, block.start, block.stop, block_id)
        for block_id, block in blocks.items()
    ]
    assigned_df = join_ranges(offsets_df, expr("at + size div 2"), byte_ranges, schema)
    bounds = (
        assigned_df.groupBy("uri", "block")
        .agg(F.min("row_no"), F.max("row_no"))
        .collect()
    )
    row_ranges = [
        (uri, first, last + 1, block_id) for uri, block_id, first, last in bounds
    ]

    # Several tasks may write the same block, so partition directories are named to sort in row order.
    partition_col = f"block_{uuid4().hex[:8]}"
    joined_df = join_ranges(df, col("row_no"), row_ranges, schema)
    output_df = joined_df.withColumn(
        partition_col, format_string("%d_%020d", "block", "split")
    )
    output_df.sortWithinPartitions(partition_col, "row_no").select(
        "row.*", partition_col
    ).write.partitionBy(partition_col).parquet(output_dir)

    files_by_block = defaultdict(list)
    for uri, *counts in _collect_file_stats(
        df.sparkSession.read.schema(df.schema["row"].dataType).parquet(output_dir)
    ):
        block_id = int(uri.rpartition(f"/{partition_col}=")[2].partition("_")[0])
        files_by_block[block_id].append(ShardFile(uri, blocks[block_id].shard, *counts))
    return files_by_block


def reshard(
    spark: SparkSession,
    old_layout: Shards,
    capacities: Sequence[int],
    output_dir: str,
    zones: Mapping[int, str] | None = None,
) -> Shards:
    """Reshard documents to the given byte capacities, writing changed files and a manifest to ``output_dir``.

    A document's size is the UTF-8 length of its ``text`` (0 if null) plus ``RECORD_OVERHEAD_BYTES``. Documents are
    never split, so each block boundary may be off by half a document, and a very large one may leave a shard empty.
    Rows are identified by position only: nulls, duplicates and all columns are preserved, and rows that do not move
    keep their slots. An interrupted run leaves no manifest and is safe to retry. Raises ``FileExistsError`` if
    ``output_dir`` already contains a manifest.
    """
    manifest_path = f"{output_dir}/{MANIFEST}"
    attempt_id = uuid4().hex
    if files.exists(spark, manifest_path):
        raise FileExistsError(manifest_path)
    blocks = _plan_blocks(
        old_layout, plan_transfers(old_layout.sizes(), capacities, zones)
    )
    partial_blocks = {
        block_id: block
        for block_id, block in enumerate(blocks)
        if block.stop - block.start < block.file.n_bytes
    }
    affected_uris = sorted({block.file.uri for block in partial_blocks.values()})
    files_by_block = (
        _write_blocks(
            _read_files(spark, old_layout.schema, affected_uris),
            partial_blocks,
            f"{output_dir}/{attempt_id}",
        )
        if partial_blocks
        else {}
    )

    shard_files = []
    for block_id, block in enumerate(blocks):
        shard_files += (
            files_by_block[block_id]
            if block_id in partial_blocks
            else [block.file._replace(shard=block.shard)]
        )
    manifest = {
        "schema": old_layout.schema.jsonValue(),
        "files": [file._asdict() for file in shard_files],
    }
    files.write_text_atomic(spark, manifest_path, json.dumps(manifest, indent=1))
    return Shards(old_layout.schema, tuple(shard_files))
