"""Exact substring deduplication: remove long substrings that occur more than once in a corpus.

The corpus is too large to index on one machine, so the index is partitioned by content. A *window*
is a substring of the minimum length, and its *anchor* is its minimizer: the smallest hash among its
shorter substrings. A *piece* is a run of windows with the same anchor. Identical windows share an
anchor, so partitioning pieces by anchor co-locates them in one block. Each block is searched using
its Burrows-Wheeler transform.

Three optimisations limit the number and size of blocks without missing any repeats:

* An anchor that occurs once has no repeated window, so its piece's bytes are never fetched.
* Identical pieces, identified by two 64-bit hashes, are deduplicated before their bytes are fetched.
  They are known repeats, and are added to a block only so other pieces of their anchor can match them.
* Pieces of a skewed anchor that would overflow a block are split again with longer anchors. The
  final round's anchors span a whole window, so they cannot be skewed.
"""

from collections.abc import Iterable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    count,
    length,
    lit,
    size,
    sort_array,
    struct,
    when,
)
from xxhash import xxh3_64_intdigest

from scrollgauge.llm.arrays import (
    sizes_to_offsets,
    offsets_to_row_indices,
    ranges,
    run_offsets,
    sliding_min,
    iter_overlapping_chunks,
    window_hashes,
)
from scrollgauge.llm.batches import (
    binary_array,
    flatten_to_bytes,
    rebatch_by_key_and_size,
    lengths_of,
    list_array,
    iter_row_ranges,
)
from scrollgauge.llm.burrows_wheeler import MAX_SYMBOLS, find_repeat_starts
from scrollgauge.llm.frames import (
    BATCH_BYTES,
    Store,
    row_key,
    stored_steps,
    with_arrow_columns,
    left_join_results,
)
from scrollgauge.sources.scratch import materialize

Batches = Iterable[pa.RecordBatch]


def annotate_repeats(
    docs: DataFrame,
    min_bytes: int = 200,
    whole_characters: bool = False,
    block_bytes: int = 1 << 16,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Annotate documents with their repeated substrings of at least ``min_bytes`` UTF-8 bytes.

    Adds ``removed``, the maximal repeated spans as zero-based (start, end) byte offsets, and
    ``kept``, the remaining bytes. Every occurrence is marked, including overlapping ones and those
    within a single text. Matches never cross document boundaries. With ``whole_characters``, spans
    are expanded to character boundaries so that ``kept`` is valid UTF-8. ``block_bytes`` affects
    only how the work is partitioned.

    Null texts are treated as empty, and texts are never truncated. Duplicate rows count as repeats
    of each other. Ids may be null or non-unique, and empty input gives empty output. Other columns
    are preserved unless their names collide with the added columns.
    """
    if (
        not 0
        < min(min_bytes, block_bytes)
        <= max(min_bytes, block_bytes)
        <= MAX_SYMBOLS // 8
    ):
        raise ValueError(
            f"min_bytes and block_bytes must be from 1 to {MAX_SYMBOLS // 8}"
        )
    key = row_key(id_column, text_column)
    data = col(text_column).cast("binary")
    texts = docs.select(key.alias("key"), data.alias("data"))
    with stored_steps(docs.sparkSession) as store:
        spans = reduce(
            DataFrame.union, _find_repeated_spans(texts, min_bytes, block_bytes, store)
        )
        sorted_spans = sort_array(collect_set(struct("start", "end")))
        spans_by_key = materialize(
            spans.groupBy("key").agg(sorted_spans.alias("removed"))
        )
    return with_arrow_columns(
        left_join_results(docs, key, spans_by_key),
        partial(_remove_spans, whole_characters=whole_characters),
        [data, col("removed")],
        "removed array<struct<start: int, end: int>>, kept binary",
    )


def strip_repeated_text(
    docs: DataFrame,
    min_bytes: int = 200,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove the spans found by :func:`annotate_repeats` from each text, keeping the input columns.

    Documents whose text is removed entirely are dropped. Null and empty texts are left unchanged.
    """
    rows = docs.select(
        struct("*").alias("row"),
        col(id_column).alias("id"),
        col(text_column).alias("text"),
    )
    annotated = annotate_repeats(rows, min_bytes, whole_characters=True, id_column="id")
    stripped_text = when(col("text").isNotNull(), col("kept").cast("string"))
    filtered = annotated.filter((length("kept") > 0) | (size("removed") == 0))
    return filtered.select(
        col("row").withField(text_column, stripped_text).alias("row")
    ).select("row.*")


def _find_repeated_spans(
    texts: DataFrame, min_bytes: int, block_bytes: int, store: Store
) -> Iterator[DataFrame]:
    """Yield (key, start, end) DataFrames that together cover all repeats in the (key, data) rows.

    In later rounds, ``data`` is the slice of document ``key`` that starts at offset ``base``.
    """
    texts, unique_texts = (
        df.withColumn("base", lit(0)) for df in (texts, texts.dropDuplicates(["key"]))
    )
    key_ddl = f"key {texts.schema['key'].dataType.simpleString()}"
    for anchor_bytes in sorted(
        {min_bytes // 3 + 1, min_bytes - min_bytes // 12, min_bytes}
    ):
        split_fn = partial(
            _split_into_pieces, min_bytes=min_bytes, anchor_bytes=anchor_bytes
        )
        piece_schema = f"{key_ddl}, base int, start int, end int, anchor long, content long, sightings int"
        pieces = store(texts.mapInArrow(split_fn, piece_schema))
        anchor_counts = pieces.groupBy("anchor").agg(
            F.sum("sightings").alias("sightings")
        )
        candidates = store(
            pieces.join(
                store(anchor_counts.filter("sightings > 1")), "anchor", "left_semi"
            )
        )

        first_occurrence = F.min(struct("key", "base", "start", "end")).alias("first")
        deduped = candidates.groupBy("anchor", "content").agg(
            count("*").alias("copies"), first_occurrence
        )
        deduped = store(deduped.select("anchor", "content", "copies", "first.*"))
        duplicates = candidates.join(
            deduped.filter("copies > 1"), ["anchor", "content"], "left_semi"
        )
        yield duplicates.select("key", "start", "end")

        joined = unique_texts.join(
            _select_candidate_pieces(deduped, store), ["key", "base"]
        )
        fetched = store(
            joined.mapInArrow(
                _fetch_piece_bytes,
                f"{key_ddl}, base int, data binary, anchor long, load long",
            )
        )
        is_skewed = (col("load") > block_bytes) & lit(anchor_bytes < min_bytes)
        blocks = (
            fetched.filter(~is_skewed)
            .repartition("anchor")
            .sortWithinPartitions("anchor")
        )
        search_fn = partial(
            _search_blocks, min_bytes=min_bytes, block_bytes=block_bytes
        )
        yield store(blocks.mapInArrow(search_fn, f"{key_ddl}, start int, end int"))

        texts = unique_texts = fetched.filter(is_skewed).select("key", "base", "data")
        if not texts.count():
            return


def _select_candidate_pieces(unique_pieces: DataFrame, store: Store) -> DataFrame:
    """Collect, per text, the pieces whose anchor has at least one non-duplicated piece.

    ``load`` is the total size in bytes of the anchor's distinct pieces.
    """
    anchor_stats = unique_pieces.groupBy("anchor").agg(
        F.sum(col("end") - col("start")).alias("load"), F.min("copies").alias("fewest")
    )
    candidates = unique_pieces.join(store(anchor_stats.filter("fewest = 1")), "anchor")
    piece_list = collect_list(struct("start", "end", "anchor", "load")).alias("wanted")
    return candidates.groupBy("key", "base").agg(piece_list)


def _iter_flattened_batches(
    batches: Batches,
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Yield small batches, each with the flattened bytes and offsets of its ``data`` column."""
    for batch in batches:
        for start, stop in iter_row_ranges(lengths_of(batch["data"]), BATCH_BYTES):
            yield batch[start:stop], *flatten_to_bytes(batch["data"][start:stop])


def _iter_byte_slices(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> Iterator[bytes]:
    raw = data.tobytes()
    return (raw[start:end] for start, end in zip(starts.tolist(), ends.tolist()))


def _split_into_pieces(batches: Batches, min_bytes: int, anchor_bytes: int) -> Batches:
    """Split each text into pieces and yield their metadata. Every window is in exactly one piece."""
    max_windows = 2 * (min_bytes - anchor_bytes + 1)
    for batch, data, offsets in _iter_flattened_batches(batches):
        change_points, anchors, anchor_hits = _find_anchors(
            data, min_bytes, anchor_bytes
        )
        rows, starts, stops = _window_runs(
            change_points, offsets, min_bytes, max_windows
        )
        # In periodic text the anchor recurs within a piece, so the piece may match itself.
        occurrences = (
            1
            + np.searchsorted(anchor_hits, stops)
            - np.searchsorted(anchor_hits, starts, "right")
        )
        ends = stops + min_bytes - 1
        content_hashes = map(xxh3_64_intdigest, _iter_byte_slices(data, starts, ends))
        base_offsets = batch["base"].to_numpy()[rows]
        yield pa.record_batch(
            {
                "key": batch["key"].take(rows),
                "base": base_offsets,
                "start": (starts - offsets[rows] + base_offsets).astype(np.int32),
                "end": (ends - offsets[rows] + base_offsets).astype(np.int32),
                "anchor": anchors[change_points.searchsorted(starts, "right") - 1].view(
                    np.int64
                ),
                "content": np.fromiter(content_hashes, np.uint64).view(np.int64),
                "sightings": occurrences.astype(np.int32),
            }
        )


def _find_anchors(
    data: np.ndarray, min_bytes: int, anchor_bytes: int
) -> list[np.ndarray]:
    """Return the windows where the anchor changes, those anchors, and the windows ending in their anchor."""
    results = []
    hashes_per_window = min_bytes - anchor_bytes + 1
    for start, chunk in iter_overlapping_chunks(data, min_bytes):
        hashes = window_hashes(chunk, anchor_bytes)
        anchors = sliding_min(hashes, hashes_per_window)
        change_points = run_offsets(anchors)[:-1]
        anchor_hits = hashes[hashes_per_window - 1 :] == anchors
        results.append(
            (
                start + change_points,
                anchors[change_points],
                start + np.flatnonzero(anchor_hits),
            )
        )
    change_points, anchors, anchor_hits = map(np.concatenate, zip(*results))
    run_starts = run_offsets(anchors)[:-1]
    return [change_points[run_starts], anchors[run_starts], anchor_hits]


def _window_runs(
    change_points: np.ndarray, offsets: np.ndarray, min_bytes: int, max_windows: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Group consecutive windows with the same text and anchor into runs of at most ``max_windows``.

    Returns the row, start and exclusive stop of each run.
    """
    window_stops = np.maximum(offsets[1:] - min_bytes + 1, offsets[:-1])
    bounds = np.sort(np.concatenate([change_points, offsets, window_stops]))
    bounds = bounds[run_offsets(bounds)[:-1]]
    rows = np.searchsorted(offsets, bounds[:-1], "right") - 1
    run_counts = np.where(
        bounds[:-1] < window_stops[rows], -(-np.diff(bounds) // max_windows), 0
    )
    starts = bounds[:-1].repeat(run_counts) + max_windows * ranges(0, run_counts)
    return (
        rows.repeat(run_counts),
        starts,
        np.minimum(starts + max_windows, bounds[1:].repeat(run_counts)),
    )


def _fetch_piece_bytes(batches: Batches) -> Batches:
    """Explode each text's ``wanted`` list into one row per piece, with the piece's bytes."""
    for batch, data, offsets in _iter_flattened_batches(batches):
        rows = offsets_to_row_indices(sizes_to_offsets(lengths_of(batch["wanted"])))
        starts, ends, anchors, loads = batch["wanted"].flatten().flatten()
        shifts = offsets[rows] - batch["base"].to_numpy()[rows]
        pieces = _iter_byte_slices(
            data, shifts + starts.to_numpy(), shifts + ends.to_numpy()
        )
        yield pa.record_batch(
            {
                "key": batch["key"].take(rows),
                "base": starts,
                "data": pa.array(pieces, pa.binary()),
                "anchor": anchors,
                "load": loads,
            }
        )


def _search_blocks(batches: Batches, min_bytes: int, block_bytes: int) -> Batches:
    """Yield the repeated spans in each block of pieces. The input must be sorted by anchor."""
    for block in rebatch_by_key_and_size(batches, "anchor", "data", block_bytes):
        data, offsets = flatten_to_bytes(block["data"])
        starts = find_repeat_starts(data, offsets, min_bytes)
        rows = np.searchsorted(offsets, starts, "right") - 1
        runs = run_offsets(starts + rows - np.arange(len(starts)))
        starts = (starts - offsets[rows] + block["base"].to_numpy()[rows]).astype(
            np.int32
        )
        yield pa.record_batch(
            {
                "key": block["key"].take(rows[runs[:-1]]),
                "start": starts[runs[:-1]],
                "end": starts[runs[1:] - 1] + min_bytes,
            }
        )


def _remove_spans(
    texts: pa.Array, spans: pa.Array, whole_characters: bool
) -> list[pa.Array]:
    """Merge each text's sorted spans, and return the merged spans and the remaining bytes."""
    data, offsets = flatten_to_bytes(texts)
    rows = offsets_to_row_indices(sizes_to_offsets(lengths_of(spans)))
    starts, ends = (
        bound.to_numpy() + offsets[rows] for bound in spans.flatten().flatten()
    )
    if whole_characters:
        is_continuation_byte = np.append(data & 0xC0 == 0x80, False)
        is_continuation_byte[offsets] = False
        for _ in range(3):
            starts -= is_continuation_byte[starts]
            ends += is_continuation_byte[ends]

    ends = np.maximum.accumulate(ends)
    is_boundary = np.ones(len(rows) + 1, bool)
    is_boundary[1:-1] = (starts[1:] > ends[:-1]) | (rows[1:] != rows[:-1])
    rows, starts, ends = (
        rows[is_boundary[:-1]],
        starts[is_boundary[:-1]],
        ends[is_boundary[1:]],
    )

    bounds = [(bound - offsets[rows]).astype(np.int32) for bound in (starts, ends)]
    span_offsets = np.searchsorted(rows, np.arange(len(offsets)))
    kept_bytes = b"".join(
        _iter_byte_slices(data, np.append(0, ends), np.append(starts, len(data)))
    )
    return [
        list_array(pa.StructArray.from_arrays(bounds, ["start", "end"]), span_offsets),
        binary_array(
            kept_bytes, offsets - sizes_to_offsets(ends - starts)[span_offsets]
        ),
    ]
