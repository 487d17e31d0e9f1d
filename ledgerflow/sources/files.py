"""Small files and listings in any store that Spark reads, through Hadoop's file system interface."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class StoredFile:
    path: str
    size: int
    modified_ms: int

    @property
    def name(self) -> str:
        return self.path.rsplit("/", 1)[-1]


def _store(spark: SparkSession, path: str):
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsc.hadoopConfiguration()), place


def list_files(spark: SparkSession, pattern: str) -> list[StoredFile]:
    """Files that match a path or glob, and those in folders that match, by path.

    Names that begin with ``.`` or ``_`` are left out, as Spark's readers do; empty files are listed.
    """
    store, place = _store(spark, pattern)
    waiting, found = list(store.globStatus(place) or []), []
    while waiting:
        status = waiting.pop()
        path = status.getPath()
        if path.getName().startswith((".", "_")):
            continue
        if status.isDirectory():
            waiting += store.listStatus(path)
        else:
            found.append(StoredFile(path.toString(), status.getLen(), status.getModificationTime()))
    return sorted(found, key=lambda file: file.path)


def landed_entries(spark: SparkSession, folder: str) -> list[StoredFile]:
    """What lies directly in ``folder``, by path; a folder counts as one file with the size of its parts."""
    store, place = _store(spark, folder)
    found = []
    for status in store.listStatus(place) if store.exists(place) else []:
        path = status.getPath()
        if not path.getName().startswith((".", "_")):
            size = store.getContentSummary(path).getLength() if status.isDirectory() else status.getLen()
            found.append(StoredFile(path.toString(), size, status.getModificationTime()))
    return sorted(found, key=lambda file: file.path)


def names_in(spark: SparkSession, folder: str) -> list[str]:
    """Names of all files and folders directly in ``folder``; none if it doesn't exist."""
    store, place = _store(spark, folder)
    return sorted(s.getPath().getName() for s in store.listStatus(place)) if store.exists(place) else []


def read_text(spark: SparkSession, path: str) -> str:
    """The whole text of a small file."""
    store, place = _store(spark, path)
    stream = store.open(place)
    try:
        return bytes(spark._jvm.org.apache.commons.io.IOUtils.toByteArray(stream)).decode()
    finally:
        stream.close()


def create_text(spark: SparkSession, path: str, text: str) -> bool:
    """Make a new file that readers see whole or not at all; False if it exists already."""
    store, place = _store(spark, path)
    hidden = spark._jvm.org.apache.hadoop.fs.Path(place.getParent(), f".{place.getName()}.{id(text):x}")
    stream = store.create(hidden, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    return not store.exists(place) and store.rename(hidden, place)
