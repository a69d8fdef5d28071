"""Listing the empty files of a folder, level by level, in tasks."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordloom.session import local_frame, materialize

_ENTRIES = "path string, folder boolean, modified_at timestamp"


def empty_files(spark: SparkSession, path: str, recursive: bool = True) -> DataFrame:
    """``(path, modified_at)`` of every zero-length file under a folder or glob.

    Names that start with a dot or an underscore are skipped, as Spark does.  The
    driver only resolves the glob.  The folders of one level are dealt over the
    tasks, which list them and hand on the folders they find, so neither very
    many files nor very many folders meet in one place.
    """
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    root = jvm.org.apache.hadoop.fs.Path(path)
    found = root.getFileSystem(conf).globStatus(root) or []
    folders = local_frame(spark, [(s.getPath().toString(),) for s in found if s.isDirectory()], "path string")
    times = [(s.getPath().toString(), s.getModificationTime()) for s in found if s.isFile() and s.getLen() == 0]
    empty = local_frame(spark, times, "path string, millis bigint").select("path", F.timestamp_millis("millis").alias("modified_at"))
    cores = spark.sparkContext.defaultParallelism
    while (n := folders.count()) > 0:
        # A number of its own keeps Spark from giving these small rows to one task.
        dealt = folders.repartition(min(n, max(cores, n // 100)), "path")
        entries = materialize(dealt.mapInArrow(_list_folders, _ENTRIES), "folder-listing")
        empty = empty.unionByName(entries.where(~F.col("folder")).drop("folder"))
        if not recursive:
            break
        folders = entries.where("folder").select("path")
    return empty


def _list_folders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Folders and empty files directly within each folder."""
    for batch in batches:
        for folder in batch.column("path").to_pylist():
            local = folder.startswith(("file:", "/"))
            system, base = (fs.LocalFileSystem(), "/" + folder.removeprefix("file:").lstrip("/")) if local else fs.FileSystem.from_uri(folder)
            prefix = folder.removesuffix("/")
            entries = [
                (f"{prefix}/{e.base_name}", e.type == fs.FileType.Directory, e.mtime)
                for e in system.get_file_info(fs.FileSelector(base))
                if not e.base_name.startswith((".", "_")) and (e.type == fs.FileType.Directory or e.size == 0)
            ]
            kinds = [pa.string(), pa.bool_(), pa.timestamp("us", tz="UTC")]
            columns = [pa.array([e[i] for e in entries], kind) for i, kind in enumerate(kinds)]
            yield pa.RecordBatch.from_arrays(columns, names=["path", "folder", "modified_at"])
