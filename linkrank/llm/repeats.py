"""Remove long substrings that occur more than once in a corpus, using suffix sorting.

A full suffix array would be many times the size of the corpus, so only the suffixes at anchor
positions are sorted. This still finds every repeat (see ``stretches``, which also defines
anchors, spans and cores):

1. Scan the corpus and hash the core of every span. Cores that occur once cannot be in a repeat.
2. Shuffle the remaining spans by core, and sort their suffixes in each task with deep-shallow
   sort. Hashes are only used for partitioning; duplicates are confirmed by comparing bytes.
3. Salt any core with too many spans for one task across several blocks. Each block deduplicates
   its spans and splits them into sub-spans with longer cores for the next round. Repeat until no
   core needs salting.
4. Join the repeated ranges back to their documents and remove them.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    lit,
    pmod,
    spark_partition_id,
    struct,
    xxhash64,
)

from linkrank.llm.arrays import (
    to_binary_array,
    flatten_to_bytes,
    to_list_array,
    lengths_to_offsets,
    run_offsets,
    segment_sums,
)
from linkrank.llm.plans import (
    broadcast_if_small,
    materialize,
    materialize_with_metrics,
    compute_task_count,
    text_or_empty,
    row_struct,
)
from linkrank.llm.stretches import AnchorScheme, ByteSpans
from linkrank.llm.tasks import make_arrow_udf, map_groups, map_chunks
from linkrank.plans.lineage import release
from linkrank.plans.skew import HotKeys, skew_join

WINDOW_BYTES = 200
SPANS_PER_BLOCK = 50_000

_SPANS_PER_TASK = (500, 2_000_000)
# A byte range of a document: a candidate span if content is set, otherwise a confirmed repeat.
_RANGE_SCHEMA = "doc_id BIGINT, key BIGINT, start INT, stop INT, lead INT, core BIGINT, content BINARY"
_RANGE_COLUMNS = [column.split()[0] for column in _RANGE_SCHEMA.split(",")]
_RESULT_SCHEMA = "kept_bytes BINARY, removed ARRAY<STRUCT<start: INT, stop: INT>>"


def remove_repeated_substrings(
    docs: DataFrame, window: int = WINDOW_BYTES, block_stretches: int = SPANS_PER_BLOCK
) -> DataFrame:
    """Remove every byte of ``text`` covered by a repeated substring of ``window`` bytes.

    Adds ``kept_bytes``, which may contain partial characters, and ``removed``, the sorted maximal
    byte ranges that were removed. Other columns pass through, unless they have one of those names.

    All occurrences are removed, within or across documents, including overlapping ones. A null
    text is treated as empty, and a text shorter than ``window`` is unchanged. Each row is a
    separate document, even if its integer ``doc_id`` is null or duplicated, so duplicate rows
    count as repeats of each other.

    Args:
        block_stretches: Maximum number of spans with the same core to sort together.
    """
    if block_stretches < 2:
        raise ValueError("a block must hold at least two stretches")
    anchoring = AnchorScheme.for_window(window)
    content = text_or_empty("row.text").cast("binary")
    doc_id = col("row.doc_id").cast("long")
    keyed_docs = docs.select(row_struct()).withColumn("key", xxhash64(doc_id, content))
    texts = keyed_docs.select(doc_id.alias("doc_id"), "key", content.alias("content"))
    ranges_by_doc = (
        _find_repeated_ranges(texts, anchoring, block_stretches)
        .groupBy(struct("doc_id", "key").alias("document"))
        .agg(collect_set(struct("start", "stop")).alias("ranges"))
    )
    remove_ranges_udf = make_arrow_udf(
        docs.sparkSession, _cut_out, None, _RESULT_SCHEMA
    )
    ranges = coalesce("ranges", array())
    result = remove_ranges_udf(struct(content.alias("content"), ranges.alias("ranges")))
    passthrough_cols = [
        name for name in docs.columns if name.lower() not in ("kept_bytes", "removed")
    ]
    return (
        keyed_docs.withColumn("document", struct(doc_id.alias("doc_id"), "key"))
        .join(ranges_by_doc, "document", "left")
        .select("row", result.alias("result"))
        .select(
            *[col("row")[name].alias(name) for name in passthrough_cols], "result.*"
        )
    )


def _find_repeated_ranges(
    texts: DataFrame, anchoring: AnchorScheme, block_stretches: int
) -> DataFrame:
    """Return byte ranges whose union covers exactly the repeated windows."""
    spark = texts.sparkSession
    cores_by_doc, core_sizes, num_spans = _find_repeated_cores(texts, anchoring)
    # Sort so that a retried task deterministically keeps the same one of several duplicate spans.
    candidates = texts.join(cores_by_doc, "key").sortWithinPartitions("key")
    ranges = map_chunks(
        candidates,
        "content",
        partial(_extract_candidate_spans, anchoring),
        _RANGE_SCHEMA,
    )
    inputs = [cores_by_doc, core_sizes]
    round_results = []
    while True:
        num_tasks = compute_task_count(spark, num_spans, *_SPANS_PER_TASK)
        block_size = min(
            block_stretches, max(num_spans // num_tasks, _SPANS_PER_TASK[0])
        )
        block_counts = core_sizes.select(
            "core", ceil(col("size") / block_size).alias("blocks")
        )
        hot_cores, hot_metrics = materialize_with_metrics(
            block_counts.filter("blocks > 1"), cores=count("*")
        )
        salt = pmod(xxhash64("key", "start", spark_partition_id()), col("blocks")) + 1
        salted = (
            ranges.join(
                broadcast_if_small(hot_cores, hot_metrics["cores"]), "core", "left"
            )
            .withColumn("block", coalesce(salt, lit(0)))
            .drop("blocks")
        )
        compare = partial(_compare_spans, anchoring)
        compared, round_metrics = materialize_with_metrics(
            map_groups(
                salted, ["core", "block"], "content", compare, _RANGE_SCHEMA, num_tasks
            ),
            stretches=count("content"),
        )
        release(hot_cores, *inputs)
        round_results.append(compared.filter(col("content").isNull()))
        if not (num_spans := round_metrics["stretches"]):
            return reduce(DataFrame.unionByName, round_results)
        ranges = compared.filter(col("content").isNotNull())
        anchoring = anchoring.finer()
        core_sizes = ranges.groupBy("core").agg(count("*").alias("size"))


def _find_repeated_cores(
    texts: DataFrame, anchoring: AnchorScheme
) -> tuple[DataFrame, DataFrame, int]:
    """Return the repeated ``cores`` per document, their document counts, and the total count."""
    schema = "key BIGINT, core BIGINT, recurs BOOLEAN"
    count_cores = partial(_count_cores, anchoring)
    cores = materialize(
        map_chunks(texts.select("key", "content"), "content", count_cores, schema)
    )
    core_sizes, metrics = materialize_with_metrics(
        cores.groupBy("core")
        .agg(count("*").alias("size"), bool_or("recurs").alias("recurs"))
        .filter("size > 1 OR recurs")
        .drop("recurs"),
        size=F.sum("size"),
    )
    hot_keys = HotKeys.from_sizes(core_sizes, ["core"], col("size"))
    repeated_cores = skew_join(
        cores.drop("recurs"), core_sizes.select("core"), ["core"], "semi", hot_keys
    )
    cores_by_doc = materialize(
        repeated_cores.groupBy("key").agg(collect_set("core").alias("cores"))
    )
    release(cores)
    return cores_by_doc, core_sizes, metrics["size"]


def _count_cores(
    anchoring: AnchorScheme, docs: pa.RecordBatch
) -> Iterator[pa.RecordBatch]:
    """Yield the distinct cores of each document, flagging those that recur within it."""
    data, offsets = flatten_to_bytes(docs["content"])
    for spans in anchoring.scan(data, offsets):
        cores = anchoring.cores(data, spans)
        order = np.argsort(cores, kind="stable")
        rows = _row_indices_at(offsets, spans.starts)
        runs = run_offsets(cores[order], rows[order])
        counts = np.zeros(len(cores), np.int64)
        counts[order[runs[:-1]]] = np.diff(runs)
        columns = {"key": docs["key"].take(rows), "core": cores, "recurs": counts > 1}
        yield pa.record_batch(columns).filter(counts > 0)


def _extract_candidate_spans(
    anchoring: AnchorScheme, docs: pa.RecordBatch
) -> Iterator[pa.RecordBatch]:
    """Yield the spans with repeated cores, deduplicated. Duplicates become confirmed repeats."""
    data, offsets = flatten_to_bytes(docs["content"])
    repeated_cores = np.unique(docs["cores"].flatten().to_numpy())
    build_batch = partial(_build_range_batch, docs, offsets, offsets)
    for spans in anchoring.scan(data, offsets):
        spans = spans.take(np.isin(anchoring.cores(data, spans), repeated_cores))
        contents = _span_contents(data, spans)
        unique_rows, is_duplicate = _find_unique_and_duplicates(contents)
        duplicates = spans.take(is_duplicate)
        spans = spans.take(unique_rows)
        yield build_batch(*_merge_ranges(duplicates.starts, duplicates.stops, offsets))
        cores = anchoring.cores(data, spans)
        contents = contents.take(unique_rows)
        yield build_batch(spans.starts, spans.stops, spans.anchors, cores, contents)


def _compare_spans(
    anchoring: AnchorScheme, ranges: pa.RecordBatch
) -> Iterator[pa.RecordBatch]:
    """Yield the repeated ranges in complete blocks of spans, and sub-spans for the next round."""
    yield ranges.filter(ranges["content"].is_null()).select(_RANGE_COLUMNS)
    ranges = ranges.filter(ranges["content"].is_valid())
    if not len(ranges):
        return
    data, offsets = flatten_to_bytes(ranges["content"])
    build_batch = partial(
        _build_range_batch, ranges, offsets, offsets[:-1] - ranges["start"].to_numpy()
    )
    spans = ByteSpans(
        offsets[:-1], offsets[:-1] + ranges["lead"].to_numpy(), offsets[1:]
    )
    unique_rows, is_duplicate = _find_unique_and_duplicates(ranges["content"])
    yield build_batch(spans.starts[is_duplicate], spans.stops[is_duplicate])
    starts, stops = anchoring.shared(data, spans.take(unique_rows))
    is_new = (starts < stops) & ~is_duplicate[unique_rows]
    yield build_batch(starts[is_new], stops[is_new])
    subspans = anchoring.divide(
        spans.take(unique_rows[ranges["block"].to_numpy()[unique_rows] > 0])
    )
    cores = anchoring.finer().cores(data, subspans)
    yield build_batch(
        subspans.starts,
        subspans.stops,
        subspans.anchors,
        cores,
        _span_contents(data, subspans),
    )


def _cut_out(_: None, docs: pa.StructArray) -> pa.StructArray:
    data, offsets = flatten_to_bytes(docs.field("content"))
    shifts = np.repeat(offsets[:-1], docs.field("ranges").value_lengths().to_numpy())
    bounds = [
        shifts + bound.to_numpy() for bound in docs.field("ranges").flatten().flatten()
    ]
    starts, stops = _merge_ranges(*bounds, offsets)
    range_offsets = np.searchsorted(starts, offsets)
    kept_slices = _slice_bytes(data, np.append(0, stops), np.append(starts, len(data)))
    kept_offsets = lengths_to_offsets(
        np.diff(offsets) - segment_sums(stops - starts, range_offsets)
    )
    kept_bytes = to_binary_array(
        np.frombuffer(b"".join(kept_slices), np.uint8), kept_offsets
    )
    origins = offsets[_row_indices_at(offsets, starts)]
    bounds = [(bound - origins).astype(np.int32) for bound in (starts, stops)]
    removed = to_list_array(
        pa.StructArray.from_arrays(bounds, ["start", "stop"]), range_offsets
    )
    columns = [kept_bytes.cast(pa.binary()), removed]
    return pa.StructArray.from_arrays(columns, ["kept_bytes", "removed"])


def _build_range_batch(
    sources: pa.RecordBatch,
    offsets: np.ndarray,
    origins: np.ndarray,
    starts: np.ndarray,
    stops: np.ndarray,
    anchors: np.ndarray | None = None,
    cores: np.ndarray | None = None,
    contents: pa.Array | None = None,
) -> pa.RecordBatch:
    """Convert ranges in the flattened contents of ``sources`` to document-relative ranges.

    ``origins`` holds the buffer position at which each source's document would start. A range
    without content has no core, so its document key is used instead to avoid partition skew.
    """
    rows = _row_indices_at(offsets, starts)
    keys = sources["key"].take(rows)
    if contents is None:
        anchors = starts
        cores = keys
        contents = pa.nulls(len(rows), pa.binary())
    positions = [starts - origins[rows], stops - origins[rows], anchors - starts]
    columns = [
        sources["doc_id"].take(rows),
        keys,
        *np.int32(positions),
        cores,
        contents,
    ]
    return pa.record_batch(columns, _RANGE_COLUMNS)


def _row_indices_at(offsets: np.ndarray, positions: np.ndarray) -> np.ndarray:
    return np.searchsorted(offsets, positions, "right") - 1


def _slice_bytes(
    data: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> list[bytes]:
    view = data.data
    return [
        view[start:stop].tobytes()
        for start, stop in zip(starts.tolist(), stops.tolist())
    ]


def _span_contents(data: np.ndarray, spans: ByteSpans) -> pa.Array:
    return pa.array(_slice_bytes(data, spans.starts, spans.stops), pa.binary())


def _find_unique_and_duplicates(contents: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the first index of each distinct value, and a mask of all rows with a duplicate."""
    codes = contents.dictionary_encode().indices.to_numpy()
    _, first_indices, counts = np.unique(codes, return_index=True, return_counts=True)
    return first_indices, counts[codes] > 1


def _merge_ranges(
    starts: np.ndarray, stops: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent ranges within each text."""
    order = np.argsort(starts)
    starts = starts[order]
    stops = np.maximum.accumulate(stops[order])
    group_ids = np.cumsum(starts > np.append(0, stops)[:-1])
    runs = run_offsets(group_ids, _row_indices_at(offsets, starts))
    return starts[runs[:-1]], stops[runs[1:] - 1]
