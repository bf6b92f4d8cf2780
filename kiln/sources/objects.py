"""Files as whole objects: listed, read by byte ranges and written by tasks.

Spark's own file sources skip empty files and names that start with ``_`` or
``.``, and cannot write to a given name.  Here the tasks use Arrow's file
systems instead.  Addresses are those that Spark takes; one without a scheme
belongs to the cluster's default file system.
"""

from __future__ import annotations

import os
import re
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from datetime import timezone
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyarrow.fs import FileSelector, FileSystem, FileType, LocalFileSystem
from pyspark.sql import DataFrame, Row, SparkSession

from kiln.runtime import materialize

#: Schemes of the object store connectors that Arrow calls by another name.
_SCHEMES = {"s3a": "s3", "s3n": "s3"}
_LISTING = "path string, size_bytes long, modified_ts timestamp, is_folder boolean"


def full_address(spark: SparkSession, address: str) -> str:
    """``address`` with its scheme and its path from the root on."""
    path = spark._jvm.org.apache.hadoop.fs.Path(address)
    system = path.getFileSystem(spark._jsc.hadoopConfiguration())
    return system.makeQualified(path).toString().rstrip("/")


def open_address(address: str) -> tuple[FileSystem, str]:
    """The file system of a full address, and the path in it."""
    scheme, host, path = re.fullmatch(r"(?s)([\w.+-]+):(?://([^/]*))?(/.*|)", address).groups()
    if scheme == "file":
        return LocalFileSystem(), path or "/"
    system, root = FileSystem.from_uri(f"{_SCHEMES.get(scheme, scheme)}://{host or ''}/")
    return system, root.rstrip("/") + path


def _children(system: FileSystem, path: str):
    """What a folder holds; a file holds itself."""
    here = system.get_file_info(path)
    if here.type == FileType.NotFound:
        raise FileNotFoundError(path)
    return system.get_file_info(FileSelector(path)) if here.type == FileType.Directory else [here]


def list_objects(spark: SparkSession, address: str) -> DataFrame:
    """Every file at or under ``address``: ``path`` (its full address), ``size_bytes`` and ``modified_ts``.

    Hidden and empty files are listed too.  The folders of each level are
    listed side by side by tasks, which write what they find; only the number
    of folders comes back.
    """
    def one_level(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for folder in batch.column(0).to_pylist():
                system, path = open_address(folder)
                found = _children(system, path)
                if found:
                    start = folder[:len(folder) - len(path)]
                    rows = [(start + f.path, f.size, f.mtime and f.mtime.astimezone(timezone.utc),
                             f.type == FileType.Directory) for f in found]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, t) for c, t in zip(zip(*rows), (pa.string(), pa.int64(), pa.timestamp("us", "UTC"),
                                                                      pa.bool_()), strict=True)],
                        names=["path", "size_bytes", "modified_ts", "is_folder"])

    level = spark.createDataFrame([(full_address(spark, address),)], "path string")
    files = None
    while True:
        found = materialize(level.mapInArrow(one_level, _LISTING), "listing")
        here = found.where("not is_folder").drop("is_folder")
        files = here if files is None else files.unionByName(here)
        folders = found.where("is_folder").select("path")
        n = folders.count()
        if not n:
            return files
        level = folders.repartition(min(n, 4 * spark.sparkContext.defaultParallelism), "path")


@contextmanager
def _complete_object(system: FileSystem, path: str) -> Iterator[pa.NativeFile]:
    """Write an object that appears at ``path`` only when it is complete.

    An object store shows it when it is closed; a file system shows it as it
    grows, so there it grows under another name.
    """
    folder, _, last = path.rpartition("/")
    shown = isinstance(system, LocalFileSystem) or system.type_name == "hdfs"
    growing = f"{folder}/.{last}.{uuid.uuid4().hex}" if shown else path
    with system.open_output_stream(growing, buffer_size=1 << 20) as out:
        yield out
    if shown:
        system.move(growing, path)


def stream_objects(rows: DataFrame, address: str, name: str, text: Callable[[Iterable[Row]], Iterator[str]]) -> None:
    """Write one object under ``address`` for each run of rows with the same ``name``.

    ``text`` turns the rows of an object into its text, piece by piece.  An
    object appears at its name only when it is complete, and replaces one
    that stood there.  Objects that are not among the rows stay as they are.
    """
    root = full_address(rows.sparkSession, address)

    def save(part: Iterator[Row]) -> None:
        system, base = open_address(root)
        for key, mine in groupby(part, itemgetter(name)):
            path = f"{base.rstrip('/')}/{key}"
            system.create_dir(path.rpartition("/")[0], recursive=True)
            with _complete_object(system, path) as out:
                for piece in text(mine):
                    out.write(piece.encode())

    rows.foreachPartition(save)


def write_objects(rows: DataFrame, address: str, name: str, content: str) -> None:
    """Write the text ``content`` of each row as one object ``name``, as ``stream_objects`` does."""
    stream_objects(rows.select(name, content), address, name, lambda mine: (row[content] for row in islice(mine, 1)))


def write_once(spark: SparkSession, address: str, text: str) -> bool:
    """Write a small object unless one stands there; tell whether this call wrote it.

    Of several callers, one succeeds.  An object store's connector must check
    for this when the object is closed, by conditional writes.
    """
    address = full_address(spark, address)
    system, path = open_address(address)
    if isinstance(system, LocalFileSystem):
        os.makedirs(os.path.dirname(path), exist_ok=True)
        mine = f"{path}.{uuid.uuid4().hex}"
        with open(mine, "x", encoding="utf-8") as file:
            file.write(text)
        try:
            os.link(mine, path)
        except FileExistsError:
            return False
        finally:
            os.remove(mine)
        return True
    target = spark._jvm.org.apache.hadoop.fs.Path(address)
    try:
        out = target.getFileSystem(spark._jsc.hadoopConfiguration()).create(target, False)
        out.write(bytearray(text.encode()))
        out.close()
    except Py4JJavaError as error:
        if "exist" in str(error.java_exception):
            return False
        raise
    return True


def small_objects(spark: SparkSession, address: str) -> dict[str, str]:
    """The names and texts of the objects in a folder of a few small ones."""
    system, path = open_address(full_address(spark, address))
    found = {}
    for info in system.get_file_info(FileSelector(path, allow_not_found=True)):
        if info.type == FileType.File:
            with system.open_input_stream(info.path) as file:
                found[info.base_name] = file.read().decode()
    return found


def copy_files(spark: SparkSession, source: str, target: str) -> None:
    """Copy a table's few files into another folder under their own names.

    Each appears when it is complete, and a second copy replaces the first.
    """
    system, path = open_address(full_address(spark, source))
    files = [f for f in system.get_file_info(FileSelector(path)) if not f.base_name.startswith(("_", "."))]
    other, folder = open_address(full_address(spark, target))
    other.create_dir(folder, recursive=True)
    for file in files:
        with system.open_input_stream(file.path) as text, _complete_object(other, f"{folder}/{file.base_name}") as out:
            while chunk := text.read(1 << 24):
                out.write(chunk)
