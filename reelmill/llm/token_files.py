"""Read and write token ids as flat binary files that a training loop can memory-map.

An output directory contains ``manifest.json`` and three headerless little-endian files for each part:

* ``<part>.tokens``: the concatenated token ids of its documents, as uint16, or uint32 if needed.
* ``<part>.offsets``: the start offset of each document, followed by the end offset of the last, as uint64.
* ``<part>.doc_ids``: each document's id, as int64.

Tasks write their parts independently. The manifest then records each part's base offsets (prefix sums over the
preceding parts), so no file has to be rewritten. Each task attempt uses a unique file name and readers only open
files listed in the manifest, so orphaned files from a lost executor are never read.
"""

import json
import re
from bisect import bisect_right
from collections.abc import Iterator
from contextlib import ExitStack
from dataclasses import asdict, dataclass
from functools import partial
from itertools import accumulate, chain
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import xxhash64
from tokenizers import Tokenizer

from reelmill import files
from reelmill.llm.arrays import to_binary_array
from reelmill.llm.corpus import select_id_and_text
from reelmill.llm.executors import Columns, map_partitions
from reelmill.llm.tokens import ID_TYPE, encode_with_eos, read_tokenizer

MANIFEST = "manifest.json"
OFFSET_TYPE, DOC_ID_TYPE = "<u8", "<i8"
READ_BATCH_TOKENS = 2**20


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Return the Arrow filesystem and path for a URI, mapping Hadoop's ``s3a`` scheme to ``s3``."""
    return fs.FileSystem.from_uri(re.sub("^s3a:", "s3:", uri))


@dataclass(frozen=True)
class PartMetadata:
    """Metadata for the part written by one task. Its first ``n_null_ids`` documents have a null id."""

    name: str
    n_docs: int
    n_tokens: int
    n_null_ids: int
    doc_base: int
    token_base: int


@dataclass(frozen=True)
class TokenFiles:
    """A committed token dataset. ``token_files[n]`` returns the n-th document's token ids without using Spark."""

    uri: str
    token_type: str
    parts: tuple[PartMetadata, ...]

    @classmethod
    def open(cls, uri: str) -> "TokenFiles":
        """Open a dataset directory by URI or absolute local path."""
        filesystem, base_path = _resolve_filesystem(uri)
        with filesystem.open_input_stream(f"{base_path}/{MANIFEST}") as stream:
            manifest = json.loads(stream.read())
        return cls(
            uri,
            manifest["token_type"],
            tuple(PartMetadata(**part) for part in manifest["parts"]),
        )

    def _values(
        self, part: PartMetadata, extension: str, dtype: str, start: int, stop: int
    ) -> np.ndarray:
        """Read elements ``[start, stop)`` of a part file, using a memory map if local and a range read otherwise."""
        filesystem, base_path = _resolve_filesystem(self.uri)
        open_file = (
            pa.memory_map
            if isinstance(filesystem, fs.LocalFileSystem)
            else filesystem.open_input_file
        )
        itemsize = np.dtype(dtype).itemsize
        with open_file(f"{base_path}/{part.name}.{extension}") as file:
            file.seek(start * itemsize)
            return np.frombuffer(
                file.read_buffer((stop - start) * itemsize), dtype, stop - start
            )

    def __len__(self) -> int:
        return self.parts[-1].doc_base + self.parts[-1].n_docs if self.parts else 0

    def __getitem__(self, index: int) -> np.ndarray:
        if not 0 <= index < len(self):
            raise IndexError(index)
        part = self.parts[bisect_right(self.parts, index, key=lambda p: p.doc_base) - 1]
        local_idx = index - part.doc_base
        start, stop = self._values(
            part, "offsets", OFFSET_TYPE, local_idx, local_idx + 2
        ).tolist()
        return self._values(part, "tokens", self.token_type, start, stop)

    def _scan(self, part: PartMetadata) -> Iterator[Columns]:
        offsets = self._values(part, "offsets", OFFSET_TYPE, 0, part.n_docs + 1).view(
            "<i8"
        )
        start = 0
        while start < part.n_docs:
            stop = min(
                np.searchsorted(offsets, offsets[start] + READ_BATCH_TOKENS),
                part.n_docs,
            )
            batch_offsets = offsets[start : stop + 1]
            token_ids = self._values(
                part, "tokens", self.token_type, batch_offsets[0], batch_offsets[-1]
            ).astype(ID_TYPE)
            doc_ids = self._values(part, "doc_ids", DOC_ID_TYPE, start, stop)
            doc_ids = pa.array(doc_ids, mask=np.arange(start, stop) < part.n_null_ids)
            yield doc_ids, part.token_base + batch_offsets[:-1], np.diff(
                batch_offsets
            ), to_binary_array(token_ids, batch_offsets - batch_offsets[0])
            start = stop

    def read(self, spark: SparkSession) -> DataFrame:
        """Return one row per document: ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``token_ids``."""

        def scan_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            for batch in batches:
                for part_idx in batch["id"].to_pylist():
                    yield from self._scan(self.parts[part_idx])

        part_indices_df = spark.range(
            len(self.parts), numPartitions=max(len(self.parts), 1)
        )
        return map_partitions(
            part_indices_df,
            scan_parts,
            "doc_id bigint, start bigint, n_tokens bigint, token_ids binary",
        )


def _write_part(
    batches: Iterator[pa.RecordBatch],
    uri: str,
    token_type: str,
    tokenizer_json: str,
    end_id: int,
) -> Iterator[Columns]:
    """Tokenize a partition and stream it to new part files, yielding their metadata after they are closed."""
    if (first_batch := next(batches, None)) is None:
        return
    filesystem, base_path = _resolve_filesystem(uri)
    filesystem.create_dir(base_path)
    part_name = f"part-{TaskContext.get().partitionId():08d}-{uuid4().hex}"
    n_docs = n_tokens = n_null_ids = 0
    with ExitStack() as stack:
        token_file, offset_file, doc_id_file = (
            stack.enter_context(
                filesystem.open_output_stream(f"{base_path}/{part_name}.{extension}")
            )
            for extension in ("tokens", "offsets", "doc_ids")
        )
        offset_file.write(np.zeros(1, OFFSET_TYPE))
        for batch in chain([first_batch], batches):
            token_ids, offsets = encode_with_eos(batch["text"], tokenizer_json, end_id)
            token_file.write(token_ids.astype(token_type))
            offset_file.write((n_tokens + offsets[1:]).astype(OFFSET_TYPE))
            doc_id_file.write(
                batch["doc_id"].fill_null(0).to_numpy().astype(DOC_ID_TYPE)
            )
            n_docs += len(batch)
            n_tokens += len(token_ids)
            n_null_ids += batch["doc_id"].null_count
    yield [part_name], [n_docs], [n_tokens], [n_null_ids]


def write_token_files(
    docs: DataFrame, output_dir: str, tokenizer_path: str | None = None, end_id: int = 0
) -> TokenFiles:
    """Tokenize documents and write them to ``output_dir`` in ascending ``doc_id`` order.

    ``output_dir`` must be accessible to all executors. The EOS token ``end_id`` is appended to each document, so
    null or empty text produces only that token. Every row is written: null ids sort first, and rows with duplicate
    ids are ordered by a hash of their text. Empty input produces a manifest with no parts.

    Raises ``FileExistsError`` if the directory already contains a manifest.
    """
    spark = docs.sparkSession
    manifest_path = f"{output_dir}/{MANIFEST}"
    if files.exists(spark, manifest_path):
        raise FileExistsError(manifest_path)
    uri = files.qualified_uri(spark, output_dir)
    tokenizer_json = read_tokenizer(tokenizer_path)
    token_type = (
        "<u2"
        if max(end_id, *Tokenizer.from_str(tokenizer_json).get_vocab().values()) < 2**16
        else "<u4"
    )

    sort_keys = ["doc_id", xxhash64("text")]
    sorted_df = (
        select_id_and_text(docs)
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    write_partition = partial(
        _write_part,
        uri=uri,
        token_type=token_type,
        tokenizer_json=tokenizer_json,
        end_id=end_id,
    )
    schema = "name string, n_docs bigint, n_tokens bigint, n_null_ids bigint"
    written_parts = sorted(map_partitions(sorted_df, write_partition, schema).collect())

    doc_bases = accumulate((part.n_docs for part in written_parts), initial=0)
    token_bases = accumulate((part.n_tokens for part in written_parts), initial=0)
    parts = tuple(
        PartMetadata(*part, *bases)
        for part, *bases in zip(written_parts, doc_bases, token_bases)
    )
    manifest = {
        "token_type": token_type,
        "end_id": end_id,
        "parts": [asdict(part) for part in parts],
    }
    files.write_text_atomic(spark, manifest_path, json.dumps(manifest, indent=1))
    return TokenFiles(uri, token_type, parts)
