"""A tokenized corpus stored as shard files and a manifest, written and queried by Spark tasks.

Tasks write shards directly to shared storage, using file names unique to each attempt. A shard
becomes part of the corpus only when Spark commits the manifest, so a failed or retried task can
leave orphan files but cannot corrupt the corpus. Shards are never shuffled or sent to the driver.
"""

import math
import re
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from pathlib import Path
from uuid import uuid4
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    call_function,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    explode,
    lit,
    monotonically_increasing_id,
    sequence,
    sort_array,
    spark_partition_id,
    struct,
    xxhash64,
)

from tallycast.core.files import CommitLog, get_hadoop_path
from tallycast.llm.common.arrays import sizes_to_offsets
from tallycast.llm.common.tables import (
    ddl_to_arrow_schema,
    record_batch,
    slices,
    store,
    whole_text,
)
from tallycast.llm.packing.encoder import TOKEN_ID_DTYPE, Encoder
from tallycast.llm.token_shards.shard_file import Shard
from tallycast.llm.token_shards.wavelet import WaveletMatrix
from tallycast.skew import lookup

_FILE_STATS_SCHEMA = (
    "file string, n_docs bigint, n_tokens bigint, n_bytes bigint, crc32 bigint"
)
_MANIFEST_SCHEMA = f"start bigint, {_FILE_STATS_SCHEMA}"
_TOKENS_PER_TASK = 1 << 25
_TOKENS_PER_BATCH = 1 << 20

# Takes a shard and its manifest row, and yields zero or more batches, each a sequence of columns.
ShardReader = Callable[[Shard, dict], Iterable[Sequence]]


class TokenStore:
    """A folder that stores the token ids of a corpus, concatenated in ``doc_id`` order.

    Executors must be able to access the folder via PyArrow: a shared mount, HDFS, S3, GCS or Azure.
    """

    def __init__(self, spark: SparkSession, folder: str):
        filesystem, path = get_hadoop_path(spark, folder)
        self._spark = spark
        self._folder = folder
        self._uri = re.sub(
            "^s3a:", "s3:", filesystem.makeQualified(path).toUri().toASCIIString()
        )
        self._log = CommitLog(spark, folder)

    def write(
        self,
        docs: DataFrame,
        tokenizer_file: str,
        end_id: int,
        shard_tokens: int = 1 << 23,
    ) -> None:
        """Tokenize each ``text`` in full, append ``end_id`` and commit a new corpus version.

        Texts are range-partitioned by ``doc_id`` in a single shuffle, with null ids first. Rows
        sharing an id are all kept, sorted by text hash and spread across tasks. Null or empty text
        produces only ``end_id``. Other columns are ignored, and empty input produces no shards. The
        previous version stays readable until this one is committed, and its files are not deleted.

        Args:
            tokenizer_file: a ``tokenizers`` JSON file, read on the driver and sent to executors.
            shard_tokens: target tokens per shard. A shard is closed after the first document that
                brings it to this size, so documents are never split. A task needs about 25 bytes
                of memory per token in a shard.
        """
        version = f"version-{uuid4().hex}"
        encoder = Encoder(Path(tokenizer_file).read_text(encoding="utf-8"))
        writer = _ShardWriter(f"{self._uri}/{version}", encoder, end_id, shard_tokens)
        sort_keys = ["doc_id", xxhash64("text")]
        sorted_docs = (
            docs.select(whole_text().alias("text"), col("doc_id").cast("bigint"))
            .withColumn("source", spark_partition_id())
            .repartitionByRange(*sort_keys, "source")
            .sortWithinPartitions(*sort_keys)
        )
        file_stats = sorted_docs.drop("source").mapInArrow(writer, _FILE_STATS_SCHEMA)
        manifest = _with_start_offsets(file_stats).select(
            ddl_to_arrow_schema(_MANIFEST_SCHEMA).names
        )
        manifest.write.parquet(f"{self._folder}/{version}/manifest")
        self._log.append(
            {"version": version, "end_id": end_id, "shard_tokens": shard_tokens}
        )

    def shards(self) -> DataFrame:
        """Return the manifest: each shard's ``file``, sizes, checksum and ``start`` token offset."""
        version = self._note()["version"]
        manifest = self._spark.read.schema(_MANIFEST_SCHEMA).parquet(
            f"{self._folder}/{version}/manifest"
        )
        return manifest.withColumn(
            "file", concat(lit(f"{self._uri}/{version}/"), "file")
        )

    def documents(self) -> DataFrame:
        """Read each document's ``doc_id``, ``start``, ``n_tokens`` and ``ids``, verifying checksums.

        ``ids`` are little-endian unsigned 32-bit integers and include the end-of-document token.
        """
        schema = "doc_id bigint, start bigint, n_tokens bigint, ids binary"
        return _read_shards(
            self._dealt_shards(), _read_document_batches, schema, verify=True
        )

    def sequences(self, length: int) -> DataFrame:
        """Split the corpus every ``length`` tokens, returning a 0-based ``sequence_id`` and ``ids``.

        Only the last sequence may be shorter. Only fragments of sequences that cross a shard
        boundary are shuffled, and the result does not depend on how the corpus is sharded.
        """
        if length < 1:
            raise ValueError("a sequence needs at least one token")
        manifest = self._dealt_shards()
        schema = "sequence_id bigint, ids binary"
        full_sequences = _read_shards(
            manifest, partial(_read_full_sequences, length), schema, verify=True
        )
        fragments = _read_shards(
            manifest,
            partial(_read_partial_sequences, length),
            f"{schema}, start bigint",
        )
        sorted_fragments = sort_array(collect_list(struct("start", "ids")))["ids"]
        merged_ids = aggregate(
            sorted_fragments, lit(b""), lambda acc, ids: concat(acc, ids)
        )
        return full_sequences.union(fragments.groupBy("sequence_id").agg(merged_ids))

    def token_frequencies(self, start: int = 0, end: int = 2**63 - 1) -> DataFrame:
        """Return ``n_occurrences`` for each ``token_id`` in the position range ``[start, end)``.

        Shards are not decompressed, so the cost scales with vocabulary size rather than token count.
        """

        def count_in_shard(shard: Shard, row: dict) -> Iterator[Sequence]:
            local_range = max(start - row["start"], 0), min(
                end - row["start"], row["n_tokens"]
            )
            yield shard.tokens.leaves.astype(int), shard.tokens.histogram(*local_range)

        overlaps = (col("start") < end) & (col("start") + col("n_tokens") > start)
        schema = "token_id bigint, n_occurrences bigint"
        counts = _read_shards(
            self._dealt_shards().filter(overlaps), count_in_shard, schema
        )
        counts_by_token = counts.filter("n_occurrences > 0").groupBy("token_id")
        return counts_by_token.agg(F.sum("n_occurrences").alias("n_occurrences"))

    def count_tokens(self, token_ids: Sequence[int]) -> DataFrame:
        """Return occurrence and document counts for each requested ``token_id`` that occurs."""
        distinct_ids = sorted(set(token_ids))

        def count_in_shard(shard: Shard, _: dict) -> Iterator[Sequence]:
            for token in distinct_ids:
                counts_by_doc = np.diff(shard.tokens.rank(token, shard.bounds))
                yield [token], [counts_by_doc.sum()], [np.count_nonzero(counts_by_doc)]

        schema = "token_id bigint, n_occurrences bigint, n_docs bigint"
        counts = _read_shards(self._dealt_shards(), count_in_shard, schema).filter(
            "n_docs > 0"
        )
        return counts.groupBy("token_id").agg(
            F.sum("n_occurrences").alias("n_occurrences"),
            F.sum("n_docs").alias("n_docs"),
        )

    def find(self, phrase: Sequence[int]) -> DataFrame:
        """Find all matches of a token id sequence within documents, including overlapping ones.

        Returns each match's ``doc_id``, ``offset`` in the document and ``position`` in the corpus.
        """
        if not len(phrase):
            raise ValueError("a phrase needs at least one token")

        def search_shard(shard: Shard, row: dict) -> Iterator[Sequence]:
            for doc_indices, starts in shard.find(phrase):
                yield _doc_ids(shard).take(doc_indices), starts - shard.bounds[
                    doc_indices
                ], row["start"] + starts

        schema = "doc_id bigint, offset bigint, position bigint"
        return _read_shards(self._dealt_shards(), search_shard, schema)

    def tokens_at(self, positions: DataFrame) -> DataFrame:
        """Return the ``token_id`` at each distinct ``position``, ignoring out-of-range positions.

        Only shards that contain a requested position are opened, and none is decompressed.
        """
        position = col("position")
        end = col("start") + col("n_tokens")
        page_size = min(self._note()["shard_tokens"], 1 << 18)
        page, first_page, last_page = (
            call_function("div", column, lit(page_size))
            for column in (position, col("start"), end - 1)
        )
        positions_by_page = positions.select(position.cast("bigint")).groupBy(
            page.alias("page")
        )
        shard_pages = self.shards().withColumn(
            "page", explode(sequence(first_page, last_page))
        )
        requests = shard_pages.join(
            positions_by_page.agg(collect_set(position).alias("positions")), "page"
        )

        def look_up_tokens(shard: Shard, row: dict) -> Iterator[Sequence]:
            offsets = np.array(row["positions"]) - row["start"]
            offsets = offsets[(offsets >= 0) & (offsets < shard.tokens.size)]
            yield row["start"] + offsets, shard.tokens.access(offsets).astype(int)

        return _read_shards(
            requests, look_up_tokens, "position bigint, token_id bigint"
        )

    def _note(self) -> dict:
        commit = self._log.latest()
        if commit is None:
            raise FileNotFoundError(f"no tokens have been written to {self._folder}")
        return commit

    def _dealt_shards(self) -> DataFrame:
        """Repartition the manifest based on token count, as its own size doesn't reflect the work."""
        manifest = self.shards()
        parallelism = self._spark.sparkContext.defaultParallelism
        n_shards, n_tokens = manifest.agg(count("*"), F.sum("n_tokens")).first()
        n_partitions = min(
            n_shards,
            max(2 * parallelism, math.ceil((n_tokens or 0) / _TOKENS_PER_TASK)),
        )
        return manifest.repartitionByRange(max(1, n_partitions), "start")


class _ShardWriter:
    """Writes a partition's sorted texts as token shard files and yields their manifest rows."""

    def __init__(self, folder: str, encoder: Encoder, end_id: int, shard_tokens: int):
        self._folder, self._encoder = folder, encoder
        self._end_id = end_id
        self._shard_tokens = shard_tokens
        self._schema = ddl_to_arrow_schema(_FILE_STATS_SCHEMA)

    def __call__(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending, capacity = [], self._shard_tokens
        for doc_ids, tokens, offsets in self._tokenize(batches):
            while len(doc_ids):
                n_docs = min(np.searchsorted(offsets, capacity), len(doc_ids))
                n_tokens = offsets[n_docs]
                pending.append(
                    (
                        doc_ids[:n_docs],
                        tokens[:n_tokens],
                        np.diff(offsets[: n_docs + 1]),
                    )
                )
                doc_ids = doc_ids[n_docs:]
                tokens = tokens[n_tokens:]
                offsets = offsets[n_docs:] - n_tokens
                if (capacity := capacity - n_tokens) <= 0:
                    yield self._write(*zip(*pending))
                    pending, capacity = [], self._shard_tokens
        if pending:
            yield self._write(*zip(*pending))

    def _tokenize(self, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            text_slices, id_slices = zip(*slices(*batch.columns))
            for (tokens, offsets), doc_ids in zip(
                self._encoder.encode(text_slices), id_slices
            ):
                terminated_tokens = np.insert(tokens, offsets[1:], self._end_id)
                yield doc_ids, terminated_tokens, offsets + np.arange(len(offsets))

    def _write(
        self, doc_ids: tuple, tokens: tuple, doc_lengths: tuple
    ) -> pa.RecordBatch:
        ids = pa.concat_arrays(doc_ids)
        offsets = sizes_to_offsets(np.concatenate(doc_lengths))
        matrix = WaveletMatrix.of(np.concatenate(tokens))
        shard = Shard(
            np.asarray(ids.fill_null(0)), np.asarray(ids.is_null()), offsets, matrix
        )
        file_name = f"{uuid4().hex}.tokens"
        data = shard.to_bytes()
        filesystem, folder = fs.FileSystem.from_uri(self._folder)
        filesystem.create_dir(folder)
        with filesystem.open_output_stream(f"{folder}/{file_name}") as stream:
            stream.write(data)
        row = file_name, len(ids), matrix.size, len(data), crc32(data)
        return record_batch([[value] for value in row], self._schema)


def _with_start_offsets(file_stats: DataFrame) -> DataFrame:
    """Add each shard's ``start`` offset using prefix sums of tokens within and across partitions."""
    order_columns = {"task": spark_partition_id(), "nth": monotonically_increasing_id()}
    shards = store(file_stats.withColumns(order_columns))
    n_tokens = col("n_tokens")
    partitions = shards.groupBy("task").agg(F.sum(n_tokens).alias("n_tokens"))
    partitions = partitions.select(
        "task",
        (F.sum(n_tokens).over(Window.orderBy("task")) - n_tokens).alias("before"),
    )
    local_offset = (
        F.sum(n_tokens).over(Window.partitionBy("task").orderBy("nth")) - n_tokens
    )
    return lookup(shards, partitions, ["task"]).withColumn(
        "start", col("before") + local_offset
    )


def _read_shards(
    manifest: DataFrame, reader: ShardReader, schema: str, verify: bool = False
) -> DataFrame:
    arrow_schema = ddl_to_arrow_schema(schema)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (
            record.as_py() for batch in batches for record in batch.to_struct_array()
        ):
            filesystem, path = fs.FileSystem.from_uri(row["file"])
            is_local = isinstance(filesystem, fs.LocalFileSystem)
            with (
                pa.memory_map(path) if is_local else filesystem.open_input_file(path)
            ) as file:
                data = file.read_buffer()
            if data.size != row["n_bytes"] or verify and crc32(data) != row["crc32"]:
                raise OSError(f"{row['file']} is damaged")
            for columns in reader(Shard.from_buffer(data), row):
                yield record_batch(columns, arrow_schema)

    return manifest.mapInArrow(read_partition, schema)


def _doc_ids(shard: Shard) -> pa.Array:
    return pa.array(shard.doc_ids, mask=shard.lacks_id)


def _read_document_batches(shard: Shard, row: dict) -> Iterator[Sequence]:
    buffers = [
        None,
        *map(
            pa.py_buffer,
            (shard.bounds * TOKEN_ID_DTYPE.itemsize, shard.tokens.decode()),
        ),
    ]
    token_ids = pa.Array.from_buffers(pa.large_binary(), len(shard.doc_ids), buffers)
    columns = (
        _doc_ids(shard),
        row["start"] + shard.bounds[:-1],
        np.diff(shard.bounds),
        token_ids,
    )
    for offset in range(0, len(token_ids), 1000):
        yield [column[offset : offset + 1000] for column in columns]


def _full_sequence_bounds(length: int, row: dict) -> tuple[int, int]:
    """Return the local start and end offsets of the sequences fully contained in a shard."""
    start = min(-row["start"] % length, row["n_tokens"])
    return start, row["n_tokens"] - (row["n_tokens"] - start) % length


def _read_full_sequences(length: int, shard: Shard, row: dict) -> Iterator[Sequence]:
    start, end = _full_sequence_bounds(length, row)
    sequences = shard.tokens.decode()[start:end].reshape(-1, length)
    sequence_ids = (row["start"] + np.arange(start, end, length)) // length
    batch_size = math.ceil(_TOKENS_PER_BATCH / length)
    for i in range(0, len(sequences), batch_size):
        yield sequence_ids[i : i + batch_size], [
            ids.tobytes() for ids in sequences[i : i + batch_size]
        ]


def _read_partial_sequences(length: int, shard: Shard, row: dict) -> Iterator[Sequence]:
    full_start, full_end = _full_sequence_bounds(length, row)
    for offsets in filter(
        len, [np.arange(full_start), np.arange(full_end, row["n_tokens"])]
    ):
        start = row["start"] + offsets[0]
        yield [start // length], [shard.tokens.access(offsets).tobytes()], [start]
