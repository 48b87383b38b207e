"""File operations that DataFrame readers and writers do not provide.

These use the Hadoop FileSystem API, so they support any path that Spark can read.
"""

import json
import re
from bisect import bisect_left
from uuid import uuid4

from pyspark.sql import SparkSession

_GLOB_SYNTAX = re.compile(r"[\\*?\[\]{}]")
_OUTPUT_FILES_GLOB = "/{part-*,_SUCCESS,_temporary,.*.crc}"


def get_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def escape_glob_path(path: str) -> str:
    """Escape glob metacharacters so that Spark readers treat the path literally."""
    return _GLOB_SYNTAX.sub(r"\\\g<0>", path)


def read_first_bytes(spark: SparkSession, path: str, num_bytes: int) -> bytes:
    fs, hadoop_path = get_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readNBytes(num_bytes))
    finally:
        stream.close()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = get_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def check_safe_to_overwrite(spark: SparkSession, folder: str) -> None:
    """Raise ``FileExistsError`` if the folder contains anything other than Spark output files."""
    fs, hadoop_path = get_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return
    _, output_glob = get_hadoop_path(
        spark, escape_glob_path(folder) + _OUTPUT_FILES_GLOB
    )
    if len(fs.listStatus(hadoop_path)) > len(fs.globStatus(output_glob)):
        raise FileExistsError(
            f"{folder} holds other files than earlier output; not replacing it"
        )


def copy_folder(spark: SparkSession, source: str, target: str) -> None:
    """Copy a folder to a path that does not exist yet."""
    if exists(spark, target):
        raise FileExistsError(f"{target} already exists")
    path_args = (*get_hadoop_path(spark, source), *get_hadoop_path(spark, target))
    copy = spark._jvm.org.apache.hadoop.fs.FileUtil.copy
    if not copy(*path_args, False, spark._jsc.hadoopConfiguration()):
        raise OSError(f"could not copy {source} to {target}")


def get_total_bytes(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a folder."""
    fs, hadoop_path = get_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def fingerprint(spark: SparkSession, path: str) -> str:
    """Return a string of path, size and modification time for detecting rewrites."""
    fs, hadoop_path = get_hadoop_path(spark, path)
    status = fs.getFileStatus(hadoop_path)
    return f"{status.getPath()}:{get_total_bytes(spark, path)}:{status.getModificationTime()}"


class CommitLog:
    """An append-only log of numbered JSON entries, where the latest defines the current state.

    A job writes its data first and then appends an entry. Commits are atomic, so readers never
    see partial writes. Concurrent writers are not supported.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = f"{folder}/_commits"

    def latest(self) -> dict | None:
        """Return the latest entry, or None if nothing has been committed."""
        count = self._count()
        if count == 0:
            return None
        fs, hadoop_path = get_hadoop_path(self._spark, self._note(count - 1))
        stream = fs.open(hadoop_path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def append(self, entry: dict) -> None:
        fs, temp_path = get_hadoop_path(
            self._spark, f"{self._folder}/draft-{uuid4().hex}"
        )
        stream = fs.create(temp_path)
        try:
            stream.write(json.dumps(entry, indent=2).encode())
        finally:
            stream.close()
        _, final_path = get_hadoop_path(self._spark, self._note(self._count()))
        if not fs.rename(temp_path, final_path):
            raise OSError(
                f"could not commit {final_path.toString()}; is another job writing there?"
            )

    def _note(self, version: int) -> str:
        return f"{self._folder}/{version:010d}.json"

    def _count(self) -> int:
        """Count commits. Versions are contiguous, so binary search avoids listing a long log."""

        def is_unused(version: int) -> bool:
            return not exists(self._spark, self._note(version))

        upper_bound = 1
        while not is_unused(upper_bound):
            upper_bound *= 2
        return bisect_left(range(upper_bound), True, lo=upper_bound // 2, key=is_unused)
