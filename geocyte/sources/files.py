"""Small-file access on the cluster's file system (HDFS, object stores, local).

Used only for job metadata (saved k-means steps, table versions): a few bytes
written by the driver, through the same Hadoop file system Spark uses.
"""

from __future__ import annotations

import hashlib
import json
import uuid
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def input_files(*tables: DataFrame) -> list[str]:
    """Path, size and modification time of the files that tables are read from."""
    found = []
    for table in tables:
        names: dict[str, set[str]] = {}
        for file in table.inputFiles():
            folder, _, name = file.rpartition("/")
            names.setdefault(folder, set()).add(unquote(name))
        for folder in names:
            fs, path = _fs(table.sparkSession, folder)
            found += [f"{s.getPath()} {s.getLen()} {s.getModificationTime()}" for s in fs.listStatus(path)
                      if s.getPath().getName() in names[folder]]
    return sorted(found)


def input_digest(*tables: DataFrame) -> str:
    """A digest of the files that tables are read from; it changes when a file does.

    A table that is not read from files gets a new digest each time, since nothing
    shows whether it is the same.
    """
    if not all(table.inputFiles() for table in tables):
        return uuid.uuid4().hex
    return hashlib.sha1("\n".join(input_files(*tables)).encode()).hexdigest()


def follow_input(spark: SparkSession, root: str, table: DataFrame) -> str:
    """The folder under ``root`` for what is known of a table that new files are added to.

    The files seen are noted there.  If one of them has changed or gone, what was
    worked out of it no longer holds, and a new folder is begun.
    """
    current = input_files(table)
    last = max((int(name[6:]) for name in list_names(spark, root) if name.startswith("input-")), default=1)
    noted = f"{root}/input-{last}/files.json"
    if "files.json" in list_names(spark, f"{root}/input-{last}") and set(json.loads(read_text(spark, noted))) - set(current):
        last += 1
    write_text(spark, f"{root}/input-{last}/files.json", json.dumps(current))
    return f"{root}/input-{last}"


def open_attempt(spark: SparkSession, state_dir: str) -> str:
    """The folder of the run to go on with: the last one if it was stopped, else a new one."""
    numbers = [int(name[8:]) for name in list_names(spark, state_dir) if name.startswith("attempt-")]
    last = max(numbers, default=1)
    if "finished" in list_names(spark, f"{state_dir}/attempt-{last}"):
        last += 1
    return f"{state_dir}/attempt-{last}"


def close_attempt(spark: SparkSession, attempt: str) -> None:
    """Mark a run as finished; the next one starts afresh."""
    write_text(spark, f"{attempt}/finished", "")


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the entries of a folder; empty when it does not exist."""
    fs, p = _fs(spark, folder)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p)]


def read_text(spark: SparkSession, path: str) -> str:
    fs, p = _fs(spark, path)
    stream = fs.open(p)
    try:
        jvm = spark.sparkContext._jvm
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, content: str) -> None:
    """Write a small file atomically: a temporary name in the same folder, then a rename."""
    fs, final = _fs(spark, path)
    parent = final.getParent()
    temp = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(parent, "." + final.getName() + ".tmp")
    out = fs.create(temp, True)
    try:
        out.write(bytearray(content.encode("utf-8")))
    finally:
        out.close()
    if fs.exists(final):
        fs.delete(final, False)
    fs.rename(temp, final)
