"""Files of a folder in storage, listed and read by the executors, whatever they are called.

Spark's own file sources pass over empty files and names that start with ``_`` or
``.``, and take ``{``, ``[`` and ``*`` in a path for patterns.  An event log has
to come in whole, so these functions go through Arrow's file systems instead.
Local and mounted folders work as they are.  For object stores (``s3a://``,
``gs://``, ``abfss://``) and HDFS, executors need the store's usual credentials
in their environment.
"""

from __future__ import annotations

import os
import re
import sys
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from itertools import batched

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bookingscope.sources.tables import write_and_read

# Folder levels below the root that are dealt out to tasks; each task lists the rest below its folders.
SPREAD_LEVELS = 3

# Files that a task reads at the same time, mostly waiting for the store, and bytes it passes on at once.
READERS, BYTES_AT_ONCE = 16, 32 * 2**20

FILES_PER_TASK = 10_000

# Files and folders that a listing task holds and passes on at once.
LISTED_AT_ONCE = 10_000

# Names by which Arrow knows the stores.
ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def open_store(root: str) -> tuple[fs.FileSystem, str]:
    """The file system of ``root`` and the path in it, every character of which stands for itself."""
    found = re.match(r"([A-Za-z][A-Za-z0-9+.-]+):(?://([^/]*))?(.*)", root, re.DOTALL)
    if found is None or found[1] == "file":
        store = fs.LocalFileSystem()
        return store, store.normalize_path(found[3] if found else root).rstrip("/")
    scheme = ARROW_SCHEMES.get(found[1], found[1])
    store, base = fs.FileSystem.from_uri(f"{scheme}://{found[2]}/")
    return store, (base.rstrip("/") + found[3]).rstrip("/")


def folder_entries(store: fs.FileSystem, folder: str, whole: bool) -> Iterator[tuple[str, int, int | None, bool]]:
    """(path, length, modified in microseconds, is_folder) of what lies in ``folder``, at any depth if ``whole``.

    Local and mounted folders are read entry by entry, so a folder of many
    million files takes no more memory than a small one.  Arrow lists a folder
    of any other store in one piece.
    """
    if not isinstance(store, fs.LocalFileSystem):
        for info in store.get_file_info(fs.FileSelector(folder, recursive=whole)):
            is_folder = info.type == fs.FileType.Directory
            yield info.path, 0 if is_folder else info.size, None if info.mtime_ns is None else info.mtime_ns // 1000, is_folder
        return
    waiting = [folder]
    while waiting:
        with os.scandir(waiting.pop()) as entries:
            for entry in entries:
                try:
                    found = entry.stat()
                except FileNotFoundError:  # removed meanwhile, or a link to nothing
                    continue
                is_folder = entry.is_dir()
                if is_folder and whole:
                    waiting.append(entry.path)
                yield entry.path, 0 if is_folder else found.st_size, found.st_mtime_ns // 1000, is_folder


def _tasks(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def list_files(spark: SparkSession, root: str, suffix: str = "") -> DataFrame:
    """(key, length, modified): every file at any depth under ``root`` whose name ends in ``suffix``.

    ``key`` is the path below the root, character for character.  The list is
    made once, when the function is called, and kept in the shared folder.
    """

    def lister(whole: bool):
        def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            store, base = open_store(root)
            for batch in batches:
                for folder in batch.column(0).to_pylist():
                    entries = folder_entries(store, f"{base}/{folder}".rstrip("/"), whole)
                    for some in batched(entries, LISTED_AT_ONCE):
                        paths, lengths, modified, folders = zip(*some, strict=True)
                        columns = [
                            pa.array([path[len(base) :].lstrip("/") for path in paths], pa.string()),
                            pa.array(lengths, pa.int64()),
                            pa.array(modified, pa.timestamp("us", "UTC")),
                            pa.array(folders, pa.bool_()),
                        ]
                        yield pa.RecordBatch.from_arrays(columns, ["key", "length", "modified", "is_folder"])

        return look

    schema = "key string, length long, modified timestamp, is_folder boolean"
    folders, files = spark.createDataFrame([("",)], "key string"), []
    for level in range(SPREAD_LEVELS):
        found = write_and_read(folders.mapInArrow(lister(whole=level == SPREAD_LEVELS - 1), schema), "listed-files")
        files.append(found.where(~F.col("is_folder") & F.endswith("key", F.lit(suffix))).drop("is_folder"))
        folders = found.where("is_folder").select("key").repartition(_tasks(spark))
    return files[0].unionByName(files[1]).unionByName(files[2])


def read_files(files: DataFrame, root: str) -> DataFrame:
    """``files`` (with ``key``) and the ``content`` of each, as bytes."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = open_store(root)

        def content(key: str) -> bytes:
            with store.open_input_file(f"{base}/{key}") as file:
                return file.read()

        with ThreadPoolExecutor(READERS) as pool:
            for batch in batches:
                keys = batch.column("key").to_pylist()
                held, size, start = [], 0, 0
                for first in range(0, len(keys), READERS):
                    held += pool.map(content, keys[first : first + READERS])
                    size = sum(map(len, held))
                    if size > BYTES_AT_ONCE:
                        yield batch.slice(start, len(held)).append_column("content", pa.array(held, pa.binary()))
                        start, held = start + len(held), []
                yield batch.slice(start, len(held)).append_column("content", pa.array(held, pa.binary()))

    schema = files.schema.simpleString()[len("struct<") : -1]
    tasks = max(_tasks(files.sparkSession), files.count() // FILES_PER_TASK)
    return files.repartition(tasks).mapInArrow(read, f"{schema},content:binary")


# Ship this module's code with the jobs, so executors need no installed copy.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
