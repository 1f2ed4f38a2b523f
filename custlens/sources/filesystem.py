"""File system helpers built on the Hadoop FileSystem API, so they work with any shared storage."""

from __future__ import annotations

import re
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

SUCCESS_MARKER = "_SUCCESS"

# Some clusters disable the _SUCCESS marker. Resuming a job relies on it, so writers enable it.
SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}

_FIRST_LINE_BYTES = 4096
_MAX_CONCURRENT_READS = 16


def join_path(folder: str, *names: str) -> str:
    """Join path segments onto ``folder``, which may be a URL."""
    return "/".join([str(folder).rstrip("/"), *names])


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether ``folder`` contains the ``_SUCCESS`` marker of a completed write."""
    return exists(spark, join_path(folder, SUCCESS_MARKER))


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in ``folder`` (non-recursive), or ``[]`` if it is missing."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def read_first_lines(spark: SparkSession, paths: Sequence[str]) -> dict[str, str]:
    """Return the first line of each file. ``paths`` must be percent-encoded, as in ``_metadata``.

    Only the start of each file is read, using the same decompression as Spark's readers. A file is
    omitted if it is unreadable or has no line terminator in its first 4 KB.
    """
    jvm = spark._jvm
    hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
    open_file = (
        jvm.org.apache.spark.sql.execution.datasources.CodecStreams.createInputStream
    )
    to_path = jvm.org.apache.hadoop.fs.Path
    to_uri = jvm.java.net.URI

    def read_first_line(path: str) -> str | None:
        try:
            with closing(open_file(hadoop_conf, to_path(to_uri(path)))) as stream:
                head = stream.readNBytes(_FIRST_LINE_BYTES)
        except Py4JJavaError:
            return None
        line, *rest = re.split(rb"[\r\n]", head, maxsplit=1)
        return line.decode("utf-8-sig", errors="replace") if rest else None

    with ThreadPoolExecutor(_MAX_CONCURRENT_READS) as pool:
        lines = zip(paths, pool.map(read_first_line, paths))
        return {path: line for path, line in lines if line is not None}


def decode_path(column: str) -> Column:
    """Decode a percent-encoded ``_metadata`` path, preserving literal plus signs."""
    return F.url_decode(F.replace(column, F.lit("+"), F.lit("%2B")))


def relative_name(spark: SparkSession, source: str, path: Column) -> Column:
    """Return ``path`` relative to ``source``, or to its base directory if ``source`` is a glob.

    This distinguishes files with the same name in different folders.
    """
    fs, hadoop_path = _get_fs_and_path(spark, source)
    base_dir = re.sub(r"[^/]*[*?\[{].*", "", fs.makeQualified(hadoop_path).toString())
    depth = len(re.findall("[^/]+", base_dir))
    return F.regexp_replace(path, f"^(?:[^/]+/+){{0,{depth}}}", "")


def create_marker(spark: SparkSession, path: str) -> None:
    """Create an empty marker file if it does not already exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.createNewFile(hadoop_path)
