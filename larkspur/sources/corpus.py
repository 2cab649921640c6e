"""Corpora stored one document per file, with the class as the holding directory.

Tasks list the folders and read and write the files, so the driver holds no list of them.  They
open files through ``pyarrow.fs``: local or mounted folders, ``hdfs://``, ``s3://`` and ``gs://``.
"""

from __future__ import annotations

import sys
import uuid

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larkspur.functions.text import label_from_path
from larkspur.session import scratch_dir

#: A task hands over its texts when it holds so many bytes.
BATCH_BYTES = 32 << 20
#: Files that one task reads, about.
FILES = 10_000

# Tasks also run on executors where the package is not installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _open(folder: str) -> tuple[fs.FileSystem, str]:
    """The store of a folder and the folder's path there."""
    if folder.startswith("file:"):
        folder = "/" + folder.removeprefix("file:").lstrip("/")
    store, root = fs.FileSystem.from_uri(folder) if "://" in folder else (fs.LocalFileSystem(), folder)
    return store, root.rstrip("/")


def _list(root_uri: str):
    """What lies in each folder: ``path`` relative to the root, and whether it is a folder itself."""
    def run(batches):
        store, root = _open(root_uri)
        for batch in batches:
            for folder in batch.column("path").to_pylist():
                found = store.get_file_info(fs.FileSelector(f"{root}/{folder}".rstrip("/")))
                # checksums that Hadoop keeps beside local files are no documents
                found = [f for f in found if not (f.base_name.startswith(".") and f.base_name.endswith(".crc"))]
                paths = [f"{folder}/{f.base_name}".lstrip("/") for f in found]
                yield pa.RecordBatch.from_pydict({"path": pa.array(paths, pa.string()),
                                                  "folder": pa.array([f.type == fs.FileType.Directory for f in found], pa.bool_())})
    return run


def _read(root_uri: str):
    def run(batches):
        store, root = _open(root_uri)
        paths, contents, held = [], [], 0

        def batch_of():
            return pa.RecordBatch.from_pydict({"path": pa.array(paths, pa.string()), "content": pa.array(contents, pa.binary())})

        for batch in batches:
            for path in batch.column("path").to_pylist():
                with store.open_input_stream(f"{root}/{path}", compression=None) as file:
                    contents.append(file.read())
                paths.append(path)
                held += len(contents[-1])
                if held >= BATCH_BYTES:
                    yield batch_of()
                    paths, contents, held = [], [], 0
        if paths:
            yield batch_of()
    return run


def _write(root_uri: str):
    def run(batches):
        store, root = _open(root_uri)
        made = set()
        for batch in batches:
            for path, content in zip(batch.column("path").to_pylist(), batch.column("content").to_pylist()):
                if ".." in path.split("/"):
                    raise ValueError(f"path leaves the corpus: {path}")
                # written beside the corpus and then moved, so a repeated task leaves no half file
                part, target = f"{root}-parts/{uuid.uuid4().hex}", f"{root}/{path}"
                for folder in {f"{root}-parts", target.rpartition("/")[0]} - made:
                    store.create_dir(folder, recursive=True)
                    made.add(folder)
                with store.open_output_stream(part, compression=None) as file:
                    file.write(content)
                store.move(part, target)
            yield pa.RecordBatch.from_pydict({"files": pa.array([batch.num_rows], pa.int64())})
    return run


def write_corpus(texts: DataFrame, folder: str) -> int:
    """Write each row's ``text`` as a UTF-8 file at its ``path`` below ``folder``; returns the number of files.

    A null text gives an empty file; of rows with one path, one stays.
    """
    rows = texts.select("path", F.coalesce(F.col("text"), F.lit("")).cast("binary").alias("content"))
    return rows.mapInArrow(_write(folder), "files long").agg(F.coalesce(F.sum("files"), F.lit(0))).first()[0]


def read_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """``path, class, text`` of each file under ``folder``, searched recursively.

    ``path`` is relative to the folder, ``class`` the directory that holds the file.  A file is
    one row, read whole as UTF-8; an empty file has an empty text.
    """
    listing, tasks = scratch_dir(spark, "file-names"), int(spark.conf.get("spark.sql.shuffle.partitions"))
    level, depth = spark.createDataFrame([("",)], "path string"), 0
    while level is not None:
        # one job for each level of folders
        level.mapInArrow(_list(folder), "path string, folder boolean").write.parquet(f"{listing}/depth={depth}")
        below = spark.read.parquet(f"{listing}/depth={depth}").where("folder").select("path")
        level, depth = (None if below.isEmpty() else below.repartition(tasks, "path")), depth + 1
    files = spark.read.parquet(listing).where("not folder").select("path")
    # with a fixed number, as adaptive execution would judge the work by the size of the names
    return files.repartition(max(tasks, files.count() // FILES), "path").mapInArrow(_read(folder), "path string, content binary").select(
        "path", label_from_path(F.concat(F.lit("/"), "path")).alias("class"), F.col("content").cast("string").alias("text"))
