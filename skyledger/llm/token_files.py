"""Read and write a tokenized corpus as compressed shards with random access to individual documents.

A token folder contains:

- ``shard-NNNNNN.zst``: token IDs of consecutive documents as little-endian unsigned integers, in Zstandard's seekable
  format. Decompressing and concatenating the shards in filename order gives one flat array for training.
- ``index``: a Parquet table with one row per document: ``doc_id``, ``start`` (token offset across all shards),
  ``n_tokens``, ``shard``, ``offset`` (token offset within its shard) and ``id_bytes`` (2 or 4).

The index is written last and acts as the commit marker. Task retries are idempotent: they rewrite the same shard.
"""

import math
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from skyledger.llm.seekable import SeekableReader, write_seekable
from skyledger.llm.steps import stored
from skyledger.llm.texts import split_batches_by_size, map_batches, text_bytes
from skyledger.llm.tokenizing import Encoder
from skyledger.operators.joins import lookup
from skyledger.session import task_slots
from skyledger.sources import task_storage
from skyledger.sources.scratch import scratch_scope
from skyledger.sources.storage import Folder

_INDEX_SCHEMA = "doc_id long, n_tokens long, shard int, offset long, id_bytes int"

# Approximate batch size: bytes of text when encoding, number of token IDs when reading.
_BATCH_SIZE = 2**20


def write_token_files(
    docs_df: DataFrame,
    folder: str,
    tokenizer_file: str | Path,
    end_id: int,
    *,
    shard_bytes: int = 2**28,
    frame_bytes: int = 2**16,
) -> None:
    """Tokenize each text, append ``end_id``, and write the token IDs to a new folder in ascending ``doc_id`` order.

    Each shard covers up to roughly ``shard_bytes`` of text, and each frame up to ``frame_bytes`` of token IDs. Null or
    empty text produces only ``end_id``. No rows are dropped: rows with the same ``doc_id`` are ordered by text, and
    rows with a null ``doc_id`` come first. Other columns are ignored.
    """
    spark = docs_df.sparkSession
    target = Folder(docs_df.sparkSession, folder)
    if target.names():
        raise FileExistsError(f"{folder} is not empty")
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    id_bytes = (
        2
        if max(end_id, *Tokenizer.from_str(definition).get_vocab().values()) < 2**16
        else 4
    )
    write_partition = partial(
        _write_shard,
        folder=target.uri,
        definition=spark.sparkContext.broadcast(definition),
        end_id=end_id,
        id_bytes=id_bytes,
        frame_bytes=frame_bytes,
    )
    texts_df = docs_df.select(F.col("doc_id").cast("long"), text_bytes().alias("text"))
    total_bytes = texts_df.agg(F.sum(F.octet_length("text") + 8)).first()[0] or 0
    n_shards = max(task_slots(spark), math.ceil(total_bytes / shard_bytes))
    # Include a text prefix in the range key so rows with a duplicate or null doc_id can span partitions.
    partitioned_df = texts_df.repartitionByRange(
        n_shards, "doc_id", F.substring("text", 1, 32)
    )
    sorted_df = partitioned_df.sortWithinPartitions("doc_id", "text").withColumn(
        "shard", F.spark_partition_id()
    )

    with scratch_scope():
        entries_df = stored(
            map_batches(sorted_df, write_partition, _INDEX_SCHEMA), "places"
        )
        sizes_df = entries_df.groupBy("shard").agg(F.sum("n_tokens").alias("size"))
        starts_df = sizes_df.select(
            "shard",
            (F.sum("size").over(Window.orderBy("shard")) - F.col("size")).alias(
                "start"
            ),
        )
        index_df = lookup(entries_df, starts_df, ["shard"], "inner").withColumn(
            "start", F.col("start") + F.col("offset")
        )
        index_df.write.parquet(f"{target.location}/index")


def read_token_files(
    spark: SparkSession,
    folder: str,
    doc_ids_df: DataFrame | None = None,
    packed: bool = False,
) -> DataFrame:
    """Read a token folder as one row per document: ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

    If ``doc_ids_df`` is given, only the frames for the documents in its ``doc_id`` column are fetched and decompressed.
    ``ids`` is an array, or binary little-endian 32-bit integers if ``packed`` is set. A corrupt frame fails the read.
    """
    source = Folder(spark, folder)
    index_df = spark.read.schema(f"{_INDEX_SCHEMA}, start long").parquet(
        f"{source.location}/index"
    )
    if doc_ids_df is not None:
        index_df = lookup(
            index_df, doc_ids_df.select("doc_id").distinct(), ["doc_id"], "left_semi"
        )
    sorted_df = index_df.repartitionByRange(
        task_slots(spark), "start"
    ).sortWithinPartitions("start")
    schema = f"doc_id long, start long, n_tokens long, ids {'binary' if packed else 'array<int>'}"
    return map_batches(
        sorted_df, partial(_read_documents, folder=source.uri, packed=packed), schema
    )


def _resolve_shard_path(folder: str, shard: int) -> tuple[pa.fs.FileSystem, str]:
    return task_storage.resolve(f"{folder}/shard-{shard:06d}.zst")


def _write_shard(
    batches: Iterator[pa.RecordBatch],
    folder: str,
    definition: Broadcast,
    end_id: int,
    id_bytes: int,
    frame_bytes: int,
) -> Iterator[pa.RecordBatch]:
    """Write one partition as a shard and yield its index entries."""
    if (first_batch := next(batches, None)) is None:
        return
    shard = first_batch["shard"][0].as_py()
    encoder = Encoder(definition.value)
    doc_ids, lengths = [], []

    def encode_batches() -> Iterator[bytes]:
        for batch in split_batches_by_size(
            chain([first_batch], batches), "text", _BATCH_SIZE
        ):
            ids, offsets = encoder.encode(batch["text"])
            # Copy the column, since a reference to it would keep the whole batch in memory.
            doc_ids.append(pa.concat_arrays([batch["doc_id"]]))
            lengths.append(np.diff(offsets) + 1)
            yield np.insert(ids.astype(f"<u{id_bytes}"), offsets[1:], end_id).tobytes()

    with task_storage.replacing(*_resolve_shard_path(folder, shard)) as sink:
        write_seekable(sink, encode_batches(), frame_bytes)
    n_tokens = np.concatenate(lengths)
    yield pa.record_batch(
        {
            "doc_id": pa.concat_arrays(doc_ids),
            "n_tokens": n_tokens,
            "shard": np.full(len(n_tokens), shard, np.int32),
            "offset": np.cumsum(n_tokens) - n_tokens,
            "id_bytes": np.full(len(n_tokens), id_bytes, np.int32),
        }
    )


def _read_documents(
    batches: Iterable[pa.RecordBatch], folder: str, packed: bool
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for shard_batch in _split_by(batch, batch["shard"].to_numpy()):
            filesystem, path = _resolve_shard_path(
                folder, shard_batch["shard"][0].as_py()
            )
            with filesystem.open_input_file(path) as source:
                reader = SeekableReader(source)
                for entries in _split_by(
                    shard_batch,
                    np.cumsum(shard_batch["n_tokens"].to_numpy()) // _BATCH_SIZE,
                ):
                    ids = _read_token_ids(reader, entries, packed)
                    yield entries.select(["doc_id", "start", "n_tokens"]).append_column(
                        "ids", ids
                    )


def _split_by(
    batch: pa.RecordBatch, sorted_keys: np.ndarray
) -> Iterator[pa.RecordBatch]:
    _, starts, counts = np.unique(sorted_keys, return_index=True, return_counts=True)
    return (batch.slice(start, count) for start, count in zip(starts, counts))


def _read_token_ids(
    reader: SeekableReader, entries: pa.RecordBatch, packed: bool
) -> pa.Array:
    id_bytes = entries["id_bytes"][0].as_py()
    lengths = entries["n_tokens"].to_numpy()
    spans = zip(entries["offset"].to_pylist(), lengths.tolist())
    data = b"".join(
        reader.read(offset * id_bytes, length * id_bytes) for offset, length in spans
    )
    ids = np.frombuffer(data, f"<u{id_bytes}").astype("<i4")
    offsets = np.append(0, np.cumsum(lengths)).astype(np.int32)
    if packed:
        return pa.Array.from_buffers(
            pa.binary(),
            len(entries),
            [None, pa.py_buffer(4 * offsets), pa.py_buffer(ids)],
        )
    return pa.ListArray.from_arrays(offsets, ids)
