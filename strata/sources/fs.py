"""Small file-system helpers over the Hadoop FileSystem of the session.

Paths may be on any Hadoop-compatible store; these calls touch metadata and
tiny state files only, never table data.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class FileInfo:
    path: str
    name: str
    is_dir: bool
    size: int
    mtime: int


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, jpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def mkdirs(spark: SparkSession, path: str) -> None:
    fs, p = _fs(spark, path)
    fs.mkdirs(p)


def list_dir(spark: SparkSession, path: str) -> list[FileInfo]:
    """Entries of a folder (empty if it does not exist), sorted by name."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    out = []
    for st in fs.listStatus(p):
        jp = st.getPath()
        out.append(FileInfo(jp.toString(), jp.getName(), bool(st.isDirectory()), int(st.getLen()),
                            int(st.getModificationTime())))
    return sorted(out, key=lambda f: f.name)


def data_files(spark: SparkSession, path: str, suffix: str = "") -> list[FileInfo]:
    """Visible data files directly in a folder (names not starting with _ or .)."""
    return [f for f in list_dir(spark, path)
            if not f.is_dir and not f.name.startswith(("_", ".")) and f.name.endswith(suffix)]


def write_text(spark: SparkSession, path: str, text: str) -> None:
    fs, p = _fs(spark, path)
    out = fs.create(p, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str | None:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return None
    jvm = spark.sparkContext._jvm
    stream = fs.open(p)
    try:
        return str(jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()


def read_first_line(spark: SparkSession, path: str) -> str:
    """The first line of a text file (a CSV header), without reading the rest."""
    fs, p = _fs(spark, path)
    jvm = spark.sparkContext._jvm
    reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(fs.open(p), "UTF-8"))
    try:
        line = reader.readLine()
    finally:
        reader.close()
    line = "" if line is None else str(line)
    return line.removeprefix("\ufeff")


def rename(spark: SparkSession, src: str, dst: str) -> bool:
    fs, p = _fs(spark, src)
    jvm = spark.sparkContext._jvm
    return bool(fs.rename(p, jvm.org.apache.hadoop.fs.Path(dst)))


def delete(spark: SparkSession, path: str, recursive: bool = True) -> None:
    """Delete a path.  Callers only pass paths they created in the same run."""
    fs, p = _fs(spark, path)
    if fs.exists(p):
        fs.delete(p, recursive)
