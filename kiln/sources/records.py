"""CSV records of files of any size, read by several tasks per file.

A quoted field may hold line breaks, so a task that starts in the middle of a
file cannot tell records from text.  Large files are therefore read twice: every
range of lines first tells where it would end, inside or outside quotes, for
both ways in which it may start; joining these answers in order gives each
range its true start, and then all ranges cut their records side by side.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kiln.sources.objects import open_address

RANGE_BYTES = 1 << 26
_CHUNK = 1 << 20
_BOM = b"\xef\xbb\xbf"
#: What follows the opening quote of a field, up to the next comma or line break outside quotes.
_QUOTED = rb'[^"]*+(?:""[^"]*+)*+(?:"[^,\n]*+)?'
#: Quotes count only at the start of a field.
_FIELD = rb'(?:"' + _QUOTED + rb"|[^,\n]*+)"
_REST = rb"(?:," + _FIELD + rb")*+(\n|\Z)"
_RECORD = re.compile(_FIELD + _REST)
_CONTINUED = re.compile(_QUOTED + _REST)


def cut_records(data: bytes, inside: bool = False) -> Iterator[tuple[int, int, bool]]:
    """Start, end and completeness of each record of whole lines.

    With ``inside``, the data start inside quotes.  A record is not complete
    if the data end inside its quotes.
    """
    at = 0
    while at < len(data):
        found = (_CONTINUED if inside else _RECORD).match(data, at)
        yield at, found.end(1), found[1] == b"\n"
        at, inside = found.end(), False


def _to_line_end(file, at: int, size: int) -> tuple[bytes, int]:
    """What stands from ``at`` to the next line break, and where the next line starts."""
    out = []
    file.seek(at)
    while at < size:
        chunk = file.read(_CHUNK)
        end = chunk.find(b"\n") + 1
        out.append(chunk[:end] if end else chunk)
        at += len(out[-1])
        if end or not chunk:
            break
    return b"".join(out), at


def _lines(file, start: int, end: int, size: int) -> tuple[int, bytes]:
    """The lines that start in the range: the offset of the first, and the text.

    A last line without a break gets one; a byte-order mark is passed over.
    """
    if start:
        _, start = _to_line_end(file, start - 1, size)
    if start >= min(end, size):
        return start, b""
    file.seek(start)
    data = file.read(end - start)
    if not data.endswith(b"\n"):
        data += _to_line_end(file, start + len(data), size)[0]
        if not data.endswith(b"\n"):
            data += b"\n"
    if start == 0 and data.startswith(_BOM):
        return len(_BOM), data[len(_BOM):]
    return start, data


def csv_records(files: DataFrame, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """Every CSV record of ``files`` as ``(path, line_no, line)``.

    ``files`` has the full address ``address``, the name ``path`` to report and
    ``size_bytes``.  A record ends at a line feed outside quotes; quotes that do not
    open a field are plain text.  ``line_no`` is the record's offset in the
    file in bytes, 0 for the header.  A byte-order mark at the start is left out.  Empty files give no rows.
    Files are read in ranges of about ``range_bytes``, but a record must fit in memory.
    """
    spark = files.sparkSession
    columns = ["address", "path", "size_bytes", "start", "inside"]

    def ending(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ends = []
            for address, _, size, start in zip(*[c.to_pylist() for c in batch.columns], strict=True):
                system, path = open_address(address)
                with system.open_input_file(path) as file:
                    _, data = _lines(file, start, start + range_bytes, size)
                quoted = b'"' in data
                ends.append([_ends_inside(data, way) if quoted else way for way in (False, True)])
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array([e[0] for e in ends], pa.bool_()), pa.array([e[1] for e in ends], pa.bool_())],
                names=[*columns[:4], "from_outside", "from_inside"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for address, name, size, start, inside in zip(*[c.to_pylist() for c in batch.columns], strict=True):
                system, path = open_address(address)
                with system.open_input_file(path) as file:
                    for rows in _cut_range(file, start, start + range_bytes, size, inside):
                        yield pa.RecordBatch.from_arrays(
                            [pa.array([name] * len(rows), pa.string()), pa.array([at for at, _ in rows], pa.int64()),
                             pa.array([line for _, line in rows], pa.string())], names=["path", "line_no", "line"])

    ranges = files.where("size_bytes > 0").select("address", "path", "size_bytes", F.explode(
        F.sequence(F.lit(0).cast("long"), F.col("size_bytes") - 1, F.lit(range_bytes).cast("long"))).alias("start"))
    total = files.agg(F.count(F.lit(1)), F.sum("size_bytes"), F.max("size_bytes")).first()
    cores = spark.sparkContext.defaultParallelism
    # No more tasks than ranges; several files may share one.
    tasks = max(1, min(total[0] + (total[1] or 0) // range_bytes, max(cores, (total[1] or 0) // range_bytes)))
    spread = ranges.repartition(tasks, "path", "start")
    if (total[2] or 0) <= range_bytes:
        known = spread.withColumn("inside", F.lit(False))
    else:
        long_files = spread.where(F.col("size_bytes") > range_bytes).mapInArrow(
            ending, "address string, path string, size_bytes long, start long, from_outside boolean, from_inside boolean")
        known = (_true_starts(long_files).unionByName(
            spread.where(F.col("size_bytes") <= range_bytes).withColumn("inside", F.lit(False)))
            .repartition(tasks, "path", "start"))
    return known.select(columns).mapInArrow(cut, "path string, line_no long, line string")


def _true_starts(ranges: DataFrame) -> DataFrame:
    """Tell for each range of a file whether it starts inside quotes."""
    in_order = F.array_sort(F.collect_list(F.struct("start", "from_outside", "from_inside")))
    grown = F.aggregate(
        "ranges", F.struct(F.lit(False).alias("inside"), F.array().cast("array<struct<start:long,inside:boolean>>").alias("out")),
        lambda done, r: F.struct(F.when(done["inside"], r["from_inside"]).otherwise(r["from_outside"]).alias("inside"),
                                 F.array_append(done["out"], F.struct(r["start"].alias("start"), done["inside"].alias("inside"))).alias("out")))
    return (ranges.groupBy("address", "path", "size_bytes").agg(in_order.alias("ranges"))
            .select("address", "path", "size_bytes", F.inline(grown["out"])))


def _ends_inside(data: bytes, inside: bool) -> bool:
    complete = not inside
    for _, _, complete in cut_records(data, inside):
        pass
    return not complete


def _cut_range(file, start: int, end: int, size: int, inside: bool) -> Iterator[list[tuple[int, str]]]:
    """The records that start in the range, some thousands at a time."""
    first, data = _lines(file, start, end, size)
    rows: list[tuple[int, str]] = []
    for at, stop, complete in cut_records(data, inside):
        if inside:  # the rest of a record that an earlier range has
            inside = False
            continue
        line, next_line, more = data[at:stop], first + len(data), _CHUNK
        while not complete and next_line < size:
            _, added = _lines(file, next_line, next_line + more, size)
            line += added
            next_line, more = next_line + len(added), 2 * more
            _, stop, complete = next(cut_records(line))
            line = line[:stop] if complete else line
        offset = first + at if start or at else 0
        rows.append((offset, line.removesuffix(b"\n").decode("utf-8", "replace")))
        if len(rows) == 8192:
            yield rows
            rows = []
    if rows:
        yield rows
