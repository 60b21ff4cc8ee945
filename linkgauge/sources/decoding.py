"""Decode a DataFrame of files into a DataFrame of their rows.

Workbooks and CSV files with quoted line breaks are not splittable, so each file is decoded by a single task. The task
maps columns and assigns line numbers block by block, so downstream steps need no join or window to do so.
"""

from __future__ import annotations

import logging
import posixpath
import sys
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import from_arrow_schema

from linkgauge.sources import formats
from linkgauge.sources.landing import read_file_contents

log = logging.getLogger(__name__)

# Pickle these modules by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(formats)
cloudpickle.register_pickle_by_value(sys.modules[__name__])

DECODED_SCHEMA = pa.schema(
    [
        ("file_path", pa.string()),
        ("file_name", pa.string()),
        ("header", pa.list_(pa.string())),
        ("line_no", pa.int64()),
        ("row_no", pa.int32()),
        ("cells", pa.list_(pa.string())),
        ("extra", pa.map_(pa.string(), pa.string())),
        ("problem", pa.string()),
    ]
)
MAX_BUFFERED_FILE_BYTES = 16 * 1024**2
# Each batch returned to Spark has a fixed overhead, so batches from small files are coalesced to at least this size.
MIN_BATCH_BYTES = 1024**2
MAX_LOGGED_ERRORS = 20


def decode_files(
    files: DataFrame,
    header_rows: Mapping[str, int],
    titles: Sequence[str] | None = None,
    with_lines: bool = True,
) -> DataFrame:
    """Decode files into one *line* per non-empty row below the header, plus one *status row* per file.

    ``header_rows`` maps each file extension to its header row number; other files have no header. ``line_no`` starts
    at 1 in each file and is null on status rows. An unreadable file yields only a status row, with the error in
    ``problem``.

    If ``titles`` is given, ``cells`` holds the value of the first column whose header exactly matches each title, and
    ``extra`` maps the remaining headers to their values. Otherwise each line has all its cells and a copy of the header.
    """
    decode = partial(
        _decode_batches,
        header_rows=dict(header_rows),
        titles=titles,
        with_lines=with_lines,
    )
    return read_file_contents(files).mapInArrow(
        lambda batches: _coalesce_batches(decode(batches)),
        from_arrow_schema(DECODED_SCHEMA),
    )


def select_lines(decoded_df: DataFrame) -> DataFrame:
    return decoded_df.where(col("line_no").isNotNull())


def select_file_statuses(decoded_df: DataFrame) -> DataFrame:
    return decoded_df.where(col("line_no").isNull()).select(
        "file_path", "file_name", "header", "problem"
    )


def rejected_files(decoded_df: DataFrame) -> DataFrame:
    """Return the files that could not be read, with their error messages."""
    return (
        select_file_statuses(decoded_df)
        .where(col("problem").isNotNull())
        .drop("header")
    )


def log_rejected(rejected_df: DataFrame) -> int:
    """Log a warning with a sample of the rejected files and return their count. Expects a materialized DataFrame."""
    n_rejected = rejected_df.count()
    if n_rejected:
        examples = "; ".join(
            f"{row.file_name}: {row.problem}"
            for row in rejected_df.take(MAX_LOGGED_ERRORS)
        )
        log.warning("%d files were rejected, among them %s", n_rejected, examples)
    return n_rejected


def _decode_batches(
    batches: Iterable[pa.RecordBatch],
    header_rows: Mapping[str, int],
    titles: Sequence[str] | None,
    with_lines: bool,
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, name, content in zip(
            batch[0].to_pylist(), batch[1].to_pylist(), batch[2], strict=True
        ):
            header_row = header_rows.get(posixpath.splitext(name)[1].lower(), 0)
            with (
                pa.BufferReader(content.as_buffer())
                if content.is_valid
                else formats.open_path(path)
            ) as stream:
                is_large = stream.size() > MAX_BUFFERED_FILE_BYTES
                # Let I/O errors fail the task here. They must not be mistaken for corruption, which is never retried.
                source = stream if is_large else pa.BufferReader(stream.read_buffer())
                decode = partial(_decode_file, path, name, source, header_row, titles)
                yield from _decode_atomically(path, name, decode, with_lines, is_large)


def _coalesce_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Coalesce batches to at least ``MIN_BATCH_BYTES``, preserving row order. The last batch may be smaller."""
    buffered, n_bytes = [], 0
    for batch in batches:
        buffered.append(batch)
        n_bytes += batch.get_total_buffer_size()
        if n_bytes >= MIN_BATCH_BYTES:
            yield from pa.Table.from_batches(buffered).combine_chunks().to_batches()
            buffered, n_bytes = [], 0
    if buffered:
        yield from pa.Table.from_batches(buffered).combine_chunks().to_batches()


def _decode_atomically(
    path: str,
    name: str,
    decode: Callable[[bool], Iterator[pa.RecordBatch]],
    with_lines: bool,
    is_large: bool,
) -> Iterable[pa.RecordBatch]:
    """Decode a whole file before emitting any rows, since corruption may only surface at the end.

    Small files are buffered in memory. Large files are read twice: once to validate, then again to stream the rows.
    """
    try:
        if with_lines and is_large:
            list(decode(False))
            return decode(True)
        return list(decode(with_lines))
    except formats.CORRUPT_FILE_ERRORS as error:
        if isinstance(error, OSError) and name.endswith(".csv"):
            raise
        return [_batch(path, name, problem=[str(error) or type(error).__name__])]


def _decode_file(
    path: str,
    name: str,
    source: pa.NativeFile,
    header_row: int,
    titles: Sequence[str] | None,
    with_lines: bool,
) -> Iterator[pa.RecordBatch]:
    header, n_lines = [], 0
    for row_numbers, rows in formats.read_blocks(name, source):
        for header_index in np.flatnonzero(row_numbers == header_row):
            header = rows[header_index].as_py()
        non_empty_row_indices = rows.value_parent_indices().filter(
            rows.flatten().is_valid()
        )
        is_data_row = (row_numbers > header_row) & (
            np.bincount(non_empty_row_indices, minlength=len(rows)) > 0
        )
        if with_lines and is_data_row.any():
            lines = rows.filter(is_data_row)
            content = (
                _map_cells_to_columns(lines, header, titles)
                if titles
                else {"header": [header] * len(lines), "cells": lines}
            )
            yield _batch(
                path,
                name,
                line_no=np.arange(len(lines)) + n_lines + 1,
                row_no=row_numbers[is_data_row],
                **content,
            )
            n_lines += len(lines)
    yield _batch(path, name, header=[header])


def _map_cells_to_columns(
    lines: pa.ListArray, header: Sequence[str | None], titles: Sequence[str]
) -> dict[str, pa.Array]:
    """Return ``cells`` in ``titles`` order, and an ``extra`` map from the remaining headers to their values.

    The first line's map includes every extra header. Later maps stop at the line's last cell, so short lines stay cheap
    however wide the header is.
    """
    positions = {
        title: position
        for position, title in reversed(list(enumerate(header)))
        if title
    }
    extra_titles = [
        title for title in dict.fromkeys(header) if title and title not in titles
    ]
    offsets = lines.offsets.to_numpy().astype(np.int64)

    def select_cells(
        selected_titles: Sequence[str], counts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, pa.Array]:
        """Return the per-line list offsets, each cell's index into ``selected_titles``, and the cell values."""
        list_offsets = np.cumsum(np.append(0, counts), dtype=np.int32)
        row_indices = np.repeat(np.arange(len(lines)), counts)
        title_indices = np.arange(len(row_indices)) - list_offsets[row_indices]
        value_indices = (
            offsets[row_indices]
            + np.array(
                [positions.get(title, offsets[-1]) for title in selected_titles],
                np.int64,
            )[title_indices]
        )
        return (
            list_offsets,
            title_indices,
            lines.values.take(
                pa.array(value_indices, mask=value_indices >= offsets[row_indices + 1])
            ),
        )

    list_offsets, _, cells = select_cells(titles, np.full(len(lines), len(titles)))
    extra_counts = np.searchsorted(
        [positions[title] for title in extra_titles],
        np.append(len(header), np.diff(offsets)[1:]),
    )
    extra_offsets, title_indices, extra_values = select_cells(
        extra_titles, extra_counts
    )
    return {
        "cells": pa.ListArray.from_arrays(list_offsets, cells),
        "extra": pa.MapArray.from_arrays(
            extra_offsets,
            pa.array(extra_titles, pa.string()).take(title_indices),
            extra_values,
        ),
    }


def _batch(path: str, name: str, **columns: Sequence) -> pa.RecordBatch:
    """Build a record batch for one file, filling omitted columns with nulls."""
    n_rows = len(next(iter(columns.values())))
    columns |= {
        "file_path": pa.repeat(path, n_rows),
        "file_name": pa.repeat(name, n_rows),
    }
    arrays = [
        columns[field.name] if field.name in columns else pa.nulls(n_rows, field.type)
        for field in DECODED_SCHEMA
    ]
    return pa.record_batch(arrays, schema=DECODED_SCHEMA)
