"""Shared storage utilities for data that must survive executor loss or a job restart."""

import hashlib
import json
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

import pyarrow as pa
from py4j.java_gateway import JavaObject
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Spreadsheet-compatible CSV that round-trips losslessly. Null is an empty field and '' is "".
LOSSLESS_CSV_WRITE = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# The reader converts any string equal to `nullValue` to null, so use a unique sentinel.
LOSSLESS_CSV_READ = {
    **LOSSLESS_CSV_WRITE,
    "multiLine": True,
    "mode": "FAILFAST",
    "nullValue": f"null-{uuid.uuid4()}",
}

# Maps Hadoop URI schemes to their Arrow equivalents where they differ.
ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Set the directory for `DataFrame.checkpoint()` if needed and return its path.

    The path comes from `spark.checkpoint.dir`. The setting is optional only in local mode, where
    a temporary directory is visible to every task.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and sc.master.split("[")[0] != "local":
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="doorstep-"))
    return configured_dir or sc.getCheckpointDir()


def new_output_dir(spark: SparkSession, job: str) -> str:
    """Return a unique path on shared storage for a job with no explicit output directory."""
    return f"{ensure_checkpoint_dir(spark).rstrip('/')}/{job}-{uuid.uuid4().hex}"


def materialize_to_storage(rows: DataFrame, name: str) -> DataFrame:
    """Write a DataFrame to shared storage as Parquet and read it back to truncate its lineage.

    Unlike a checkpoint, the output is compressed and supports column pruning.
    """
    output_dir = new_output_dir(rows.sparkSession, name)
    rows.write.parquet(output_dir)
    return rows.sparkSession.read.schema(rows.schema).parquet(output_dir)


def _hadoop_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop `FileSystem` and `Path` for a path string."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()),
        hadoop_path,
    )


def arrow_uri(spark: SparkSession, folder: str) -> str:
    """Convert a Spark directory path to a URI that Python workers can open with `pyarrow.fs`.

    Raises `ValueError` if Arrow can't open the file system. Arrow reads credentials from the
    environment, not from the Hadoop configuration.
    """
    scheme = folder.partition("://")[0]
    if scheme == folder:
        fs, path = _hadoop_path(spark, folder)
        folder = fs.makeQualified(path).toString()
    scheme, _, rest = folder.partition(":")
    uri = f"{ARROW_SCHEMES.get(scheme, scheme)}:{quote(rest, safe='/:@')}"
    try:
        FileSystem.from_uri(uri)
    except (pa.ArrowException, OSError) as error:
        raise ValueError(f"tasks can't write files to {folder}: {error}") from error
    return uri


def _list_paths(spark: SparkSession, folder: str) -> JavaObject:
    """Return a directory's paths as a Java list, to avoid fetching each one into Python."""
    apache = spark.sparkContext._jvm.org.apache
    fs, hadoop_path = _hadoop_path(spark, folder)
    paths = apache.hadoop.fs.FileUtil.stat2Paths(fs.listStatus(hadoop_path))
    iterator_utils = apache.commons.collections4.IteratorUtils
    return iterator_utils.toList(iterator_utils.getIterator(paths))


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """List each directory entry as `file_name`, including the empty and hidden files Spark skips.

    Hadoop writes the listing directly to shared storage, keeping it out of Python and query plans.
    """
    listing_path = new_output_dir(spark, "listing")
    paths = _list_paths(spark, folder)
    fs, target_path = _hadoop_path(spark, listing_path)
    stream = fs.create(target_path)
    try:
        io_utils = spark.sparkContext._jvm.org.apache.commons.io.IOUtils
        io_utils.writeLines(paths, "\0", stream, "UTF-8")
    finally:
        stream.close()
    listing_df = spark.read.text(listing_path, lineSep="\0")
    return listing_df.select(F.substring_index("value", "/", -1).alias("file_name"))


def get_size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the size of a file, or the total size of all files under a directory."""
    fs, hadoop_path = _hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def source_fingerprint(spark: SparkSession, paths: list[str], *settings: object) -> str:
    """Hash the settings and the metadata of all files under `paths`, without opening the files."""
    files_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(paths)
    )
    metadata_hash = files_df.agg(
        F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
    ).first()[0]
    return hashlib.sha256(json.dumps([metadata_hash, *settings]).encode()).hexdigest()


class CommitLog:
    """Log of numbered JSON commits in `<folder>/_commits`. The latest describes the current state.

    Each commit is one small file, renamed into place once fully written. This is atomic on every
    file system, including object stores, where a directory rename moves files one at a time.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = f"{folder}/_commits"

    def last_number(self) -> int:
        """Return the latest commit number, or 0 if there are no commits."""
        fs, log_dir = _hadoop_path(self.spark, self.folder)
        if not fs.exists(log_dir) or not (
            paths := _list_paths(self.spark, self.folder)
        ):
            return 0
        # Staging files (`.draft-*`) sort before committed files.
        name = self.spark.sparkContext._jvm.java.util.Collections.max(paths).getName()
        return int(name) if name.isdigit() else 0

    def read(self, number: int) -> dict:
        fs, path = _hadoop_path(self.spark, f"{self.folder}/{number:012d}")
        stream = fs.open(path)
        try:
            io_utils = self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils
            return json.loads(io_utils.toString(stream, "UTF-8"))
        finally:
            stream.close()

    def write(self, number: int, record: dict) -> None:
        """Commit a record. Raises `OSError` if another run has already committed this number."""
        fs, final_path = _hadoop_path(self.spark, f"{self.folder}/{number:012d}")
        _, staging_path = _hadoop_path(
            self.spark, f"{self.folder}/.draft-{uuid.uuid4().hex}"
        )
        stream = fs.create(staging_path)
        try:
            stream.write(json.dumps(record).encode())
        finally:
            stream.close()
        if fs.exists(final_path) or not fs.rename(staging_path, final_path):
            raise OSError(f"another run has committed {final_path.toString()}")


@contextmanager
def publishing(spark: SparkSession, folder: str, **details: object) -> Iterator[str]:
    """Yield a new run directory under `folder` and publish it in the commit log on success.

    Nothing is moved or deleted. If the run fails at any point, the previous output stays published.
    If it succeeds, in-progress reads of the previous output can still finish.
    """
    run_id = f"run-{uuid.uuid4().hex}"
    yield f"{folder}/{run_id}"
    commit_log = CommitLog(spark, folder)
    commit_log.write(commit_log.last_number() + 1, {"run": run_id, **details})


def get_last_published_run(spark: SparkSession, folder: str) -> dict | None:
    """Return the `path` and metadata of the latest run published in `folder`, or None."""
    commit_log = CommitLog(spark, folder)
    if number := commit_log.last_number():
        record = commit_log.read(number)
        return record | {"path": f"{folder}/{record['run']}"}
    return None


def mark_superseded(spark: SparkSession, folder: str) -> JavaObject | None:
    """Rename a directory, if it exists, to `.superseded-<name>-<id>` so Spark readers skip it."""
    fs, path = _hadoop_path(spark, folder)
    if not fs.exists(path):
        return None
    name = f".superseded-{path.getName()}-{uuid.uuid4().hex}"
    _, superseded_path = _hadoop_path(spark, f"{path.getParent().toString()}/{name}")
    if not fs.rename(path, superseded_path):
        raise OSError(f"{folder} can't be moved aside")
    return superseded_path


@contextmanager
def replacing(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield a staging directory that replaces `folder` on success.

    Use this for tables that are read from a fixed path and so can't use `publishing`. A failed
    write leaves the previous output intact; otherwise `mark_superseded` renames it.
    """
    fs, final_path = _hadoop_path(spark, folder)
    name = f".draft-{final_path.getName()}-{uuid.uuid4().hex}"
    _, staging_path = _hadoop_path(spark, f"{final_path.getParent().toString()}/{name}")
    yield staging_path.toString()

    superseded_path = mark_superseded(spark, folder)
    if not fs.rename(staging_path, final_path):
        if superseded_path is not None:
            fs.rename(superseded_path, final_path)
        raise OSError(f"{staging_path.toString()} can't be moved to {folder}")
