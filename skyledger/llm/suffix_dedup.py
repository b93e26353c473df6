"""Exact substring deduplication across a corpus, using bucket-pointer refinement of its suffixes.

Suffixes are partitioned into q-gram buckets across the cluster. Each suffix is keyed by its *anchor*, the minimizer
q-gram of its first ``length`` bytes, so dozens of adjacent suffixes are shuffled together as one short text chunk.
Suffixes with a unique anchor are pruned before that shuffle. Tasks refine the remaining buckets by sorting on the
bucket pointers at later offsets, until all suffixes in a bucket share a ``length``-byte prefix. Hashes only determine
partitioning; equality is checked on the actual bytes.

A bucket that is too large for one task is split by salting. Each sub-bucket finds its own repeats and forwards one
copy of each distinct chunk to the next pass, which rebuckets them by longer q-grams.
"""

from collections.abc import Iterable, Iterator
from functools import partial, reduce
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm.steps import stored, stored_and_measured
from skyledger.llm.suffix_buckets import find_anchor_runs, find_repeated_windows
from skyledger.llm.texts import (
    split_batches_by_size,
    flatten_binary_array,
    apply_text_udf,
    text_bytes,
)
from skyledger.sources.scratch import scratch_scope

# The text hash disambiguates rows with duplicate or null ids.
_DOCUMENT_KEY = ["id", "text_hash"]
_CHUNK_KEY = [*_DOCUMENT_KEY, "offset"]
_CHUNK_KEY_SCHEMA = "id long, text_hash long, offset int"

# Long texts are split into overlapping chunks of this many windows, so row size does not grow with document length.
_WINDOWS_PER_CHUNK = 2**14

# Anchor length as a fraction of ``length`` in the first passes. Later passes use the full length.
_ANCHOR_LENGTH_RATIOS = (0.32, 0.8)

# Approximate number of bytes a task processes at a time, chosen to keep its arrays in the CPU cache.
_BLOCK_BYTES = 2**17


def remove_repeated_strings(
    docs: DataFrame, length: int = 200, bucket_bytes: int = 2**18
) -> DataFrame:
    """Add ``removed_spans`` (``start`` and exclusive ``end`` byte offsets) and ``kept``, the remaining UTF-8 bytes.

    A byte is removed if it is part of a ``length``-byte substring that occurs more than once, within or across
    documents, including overlapping occurrences. Every occurrence is removed, even from all copies of a duplicate
    row. Substrings never cross document boundaries, so nothing is removed from null, empty or shorter texts. Spans
    are maximal and may split a multibyte character. ``bucket_bytes`` bounds the data a task holds at once and does
    not affect the result.
    """
    if length < 1 or bucket_bytes < 4 * length:
        raise ValueError(
            "length must be positive, and bucket_bytes at least four times as much"
        )
    keyed_docs = docs.select(
        F.coalesce(F.col("doc_id").cast("long"), F.lit(0)).alias("id"),
        F.xxhash64("text").alias("text_hash"),
        F.struct("*").alias("document"),
    )
    with scratch_scope() as in_outer_scope:
        repeats = _find_repeated_spans(
            _split_into_chunks(
                keyed_docs.select(*_DOCUMENT_KEY, "document.text"), length
            ),
            length,
            bucket_bytes,
        )
        repeats_by_doc = repeats.groupBy(*_DOCUMENT_KEY).agg(
            F.collect_list(F.array("start", "end")).alias("repeats")
        )
        repeats_by_doc = in_outer_scope(stored, repeats_by_doc, "repeats")

    result_schema = (
        "struct<removed_spans:array<struct<start:long,end:long>>,kept:binary>"
    )
    return (
        keyed_docs.join(repeats_by_doc.hint("merge"), _DOCUMENT_KEY, "left")
        .select(
            F.inline(
                F.array(F.col("document").withField("removed_spans", F.col("repeats")))
            )
        )
        .withColumn(
            "kept", apply_text_udf(_remove_spans, result_schema, F.col("removed_spans"))
        )
        .withColumns({name: F.col("kept")[name] for name in ("removed_spans", "kept")})
    )


def _split_into_chunks(docs: DataFrame, length: int) -> DataFrame:
    starts = F.sequence(
        F.lit(0), F.octet_length("text") - length, F.lit(_WINDOWS_PER_CHUNK)
    )
    chunk = F.substring(
        text_bytes(), F.col("offset") + 1, _WINDOWS_PER_CHUNK + length - 1
    )
    eligible_docs = docs.filter(F.octet_length("text") >= length)
    return eligible_docs.withColumn("offset", F.explode(starts)).select(
        *_CHUNK_KEY, chunk.alias("bytes")
    )


def _find_repeated_spans(
    chunks: DataFrame, length: int, bucket_bytes: int
) -> DataFrame:
    """Return ``start``/``end`` spans whose union covers exactly the repeated substrings."""
    schema = f"{_CHUNK_KEY_SCHEMA}, start int, end int, bytes binary"
    span_dfs = []
    for ratio in chain(_ANCHOR_LENGTH_RATIOS, repeat(1)):
        with scratch_scope() as in_outer_scope:
            buckets = _bucket_by_shared_anchor(
                chunks, length, max(1, round(ratio * length)), bucket_bytes
            )
            partitioned = buckets.repartition("bucket").sortWithinPartitions("bucket")
            refined = partitioned.mapInArrow(
                partial(_refine_buckets, length=length), schema
            )
            refined, metrics = in_outer_scope(
                stored_and_measured, refined, "refined", handed_on=F.count("bytes")
            )
        span_dfs.append(
            refined.filter(F.col("start").isNotNull()).select(
                *_DOCUMENT_KEY, "start", "end"
            )
        )
        if not metrics["handed_on"]:
            return reduce(DataFrame.union, span_dfs)
        chunks = refined.filter(F.col("bytes").isNotNull()).select(*_CHUNK_KEY, "bytes")


def _bucket_by_shared_anchor(
    chunks: DataFrame, length: int, q: int, bucket_bytes: int
) -> DataFrame:
    """Extract the runs with a non-unique anchor and assign each a ``bucket``. ``part`` flags salted buckets."""
    schema = f"{_CHUNK_KEY_SCHEMA}, start int, size int, anchor long, places int"
    runs = stored(
        chunks.mapInArrow(partial(_extract_anchors, length=length, q=q), schema),
        "anchors",
    )
    anchors = runs.groupBy("anchor").agg(
        F.sum("places").alias("places"), F.sum("size").alias("size")
    )
    anchors = anchors.filter("places > 1").select(
        "anchor", F.ceil(F.col("size") / bucket_bytes).alias("parts")
    )

    bucket = F.xxhash64(
        "anchor", F.pmod(F.xxhash64(*_CHUNK_KEY, "start"), F.col("parts"))
    )
    candidate_runs = (
        runs.join(stored(anchors, "shared-anchors").hint("merge"), "anchor")
        .groupBy(*_CHUNK_KEY)
        .agg(
            F.collect_set(
                F.struct("start", "size", "parts", bucket.alias("bucket"))
            ).alias("runs")
        )
    )
    return (
        chunks.join(stored(candidate_runs, "wanted-runs").hint("merge"), _CHUNK_KEY)
        .select(*_CHUNK_KEY, "bytes", F.inline("runs"))
        .select(
            *_DOCUMENT_KEY,
            (F.col("offset") + F.col("start")).alias("offset"),
            F.substring("bytes", F.col("start") + 1, F.col("size")).alias("bytes"),
            "bucket",
            (F.col("parts") > 1).alias("part"),
        )
    )


def _extract_anchors(
    batches: Iterable[pa.RecordBatch], length: int, q: int
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_size(batches, "bytes", _BLOCK_BYTES):
        runs = find_anchor_runs(*flatten_binary_array(batch["bytes"]), length, q)
        yield pa.record_batch(
            {
                **{name: batch[name].take(runs.text) for name in _CHUNK_KEY},
                "start": runs.start.astype(np.int32),
                "size": (runs.n_windows + length - 1).astype(np.int32),
                "anchor": runs.anchor,
                "places": runs.places.astype(np.int32),
            }
        )


def _refine_buckets(
    batches: Iterable[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    """Emit a ``start``/``end`` row per repeated span, and a ``bytes`` row per chunk forwarded to the next pass."""
    for block in _rebatch_by_bucket(batches):
        encoded = block["bytes"].dictionary_encode()
        codes = encoded.indices.to_numpy()
        data, offsets = flatten_binary_array(encoded.dictionary)
        spans = _mask_to_spans(
            find_repeated_windows(data, offsets, np.bincount(codes), length), offsets
        ).take(codes)

        keys = block.select(_CHUNK_KEY).take(spans.value_parent_indices())
        first, last = (
            keys["offset"].to_numpy() + bound.to_numpy()
            for bound in spans.flatten().flatten()
        )
        yield _build_result_batch(
            keys,
            pa.array(first),
            pa.array(last + length),
            pa.nulls(len(keys), block["bytes"].type),
        )

        salted_indices = np.flatnonzero(block["part"].to_numpy(zero_copy_only=False))
        if len(salted_indices):
            distinct_chunks = block.take(
                salted_indices[np.unique(codes[salted_indices], return_index=True)[1]]
            )
            nulls = pa.nulls(len(distinct_chunks), pa.int32())
            yield _build_result_batch(
                distinct_chunks, nulls, nulls, distinct_chunks["bytes"]
            )


def _build_result_batch(
    chunks: pa.RecordBatch, start: pa.Array, end: pa.Array, content: pa.Array
) -> pa.RecordBatch:
    return pa.record_batch(
        {
            **{name: chunks[name] for name in _CHUNK_KEY},
            "start": start,
            "end": end,
            "bytes": content,
        }
    )


def _rebatch_by_bucket(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Regroup rows sorted by ``bucket`` into small batches, never splitting a bucket across batches."""
    pending: list[pa.RecordBatch] = []
    for batch in split_batches_by_size(batches, "bytes", _BLOCK_BYTES):
        buckets = batch["bucket"].to_numpy()
        last_bucket_start = np.searchsorted(buckets, buckets[-1])
        if last_bucket_start or (
            pending and pending[0]["bucket"][0].as_py() != buckets[0]
        ):
            yield pa.concat_batches([*pending, batch.slice(0, last_bucket_start)])
            pending = []
        pending.append(batch.slice(last_bucket_start))
    if pending:
        yield pa.concat_batches(pending)


def _mask_to_spans(mask: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Return, for each text, the first and last position of every run of true values in ``mask``."""
    continues_run = np.append(mask[:-1] & mask[1:], False)
    continues_run[offsets[1:] - 1] = False
    first = np.flatnonzero(mask & ~np.roll(continues_run, 1))
    last = np.flatnonzero(mask & ~continues_run)
    text_starts = offsets[np.searchsorted(offsets, first, "right") - 1]
    bounds = pa.StructArray.from_arrays(
        [(pos - text_starts).astype(np.int32) for pos in (first, last)],
        ["first", "last"],
    )
    return pa.ListArray.from_arrays(np.searchsorted(first, offsets), bounds)


def _remove_spans(
    text: bytes, repeats: list[list[int]] | None
) -> tuple[list[tuple[int, int]], bytes]:
    """Merge overlapping or adjacent spans, and return the merged spans and the text with them removed."""
    spans: list[tuple[int, int]] = []
    for start, end in sorted(repeats or ()):
        if spans and start <= spans[-1][1]:
            spans[-1] = (spans[-1][0], max(spans[-1][1], end))
        else:
            spans.append((start, end))
    bounds = [0, *chain.from_iterable(spans), len(text)]
    return spans, b"".join(
        text[start:end] for start, end in zip(bounds[::2], bounds[1::2])
    )
