"""Lightweight file metadata operations using the Hadoop FileSystem API."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

_MAX_CACHED_FOOTERS = 4_096


class FooterStats(NamedTuple):
    """Row count and row group count from a Parquet footer."""

    rows: int
    row_groups: int


_footer_cache: dict[tuple[str, int, int], FooterStats] = {}


def input_files_within_limit(df: DataFrame, limit: int) -> list[str]:
    """Return the DataFrame's input file URIs, or an empty list if there are more than ``limit``."""
    # DataFrame.inputFiles transfers paths from the JVM one by one, which is slow for huge tables.
    uris = df._jdf.inputFiles()
    return list(uris) if len(uris) <= limit else []


class Files:
    """File system client that resolves paths with the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession):
        self._jvm = spark._jvm
        self._configuration = spark._jsc.hadoopConfiguration()
        self._path = getattr(self._jvm, "org.apache.hadoop.fs.Path")

    def qualified(self, location: str) -> str:
        """Return the fully qualified path, including its scheme."""
        fs, path = self._resolve(location)
        return fs.makeQualified(path).toString()

    def exists(self, location: str) -> bool:
        """Return whether the file or directory exists."""
        fs, path = self._resolve(location)
        return fs.exists(path)

    def size(self, uri: str) -> int:
        """Return the file size in bytes."""
        fs, path = self._resolve_uri(uri)
        return fs.getFileStatus(path).getLen()

    def footer(self, uri: str) -> FooterStats:
        """Return Parquet footer statistics, cached by URI, file size and modification time."""
        fs, path = self._resolve_uri(uri)
        status = fs.getFileStatus(path)
        cache_key = (uri, status.getLen(), status.getModificationTime())
        footer = _footer_cache.get(cache_key) or self._read_footer(status)
        if len(_footer_cache) >= _MAX_CACHED_FOOTERS:
            _footer_cache.clear()
        _footer_cache[cache_key] = footer
        return footer

    def read_text(self, location: str) -> str:
        """Read a small UTF-8 file into a string."""
        fs, path = self._resolve(location)
        with closing(fs.open(path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def create_text(self, location: str, text: str) -> None:
        """Atomically create a small text file. Raise ``FileExistsError`` if it already exists."""
        fs, path = self._resolve(location)
        temp_path = self._path(path.getParent(), f"_{uuid.uuid4().hex}")
        with closing(fs.create(temp_path, False)) as stream:
            stream.write(text.encode())
        if fs.exists(path) or not fs.rename(temp_path, path):
            fs.delete(temp_path, False)
            raise FileExistsError(location)

    @contextmanager
    def temporary_folder(self, parent: str) -> Iterator[str]:
        """Create a uniquely named directory under ``parent`` and delete it on exit."""
        fs, temp_dir = self._resolve(f"{parent}/temporary-{uuid.uuid4().hex}")
        fs.mkdirs(temp_dir)
        try:
            yield temp_dir.toString()
        finally:
            fs.delete(temp_dir, True)

    def _read_footer(self, status) -> FooterStats:
        input_file_cls = getattr(
            self._jvm, "org.apache.parquet.hadoop.util.HadoopInputFile"
        )
        reader_cls = getattr(self._jvm, "org.apache.parquet.hadoop.ParquetFileReader")
        options_cls = getattr(self._jvm, "org.apache.parquet.HadoopReadOptions")
        file = input_file_cls.fromStatus(status, self._configuration)
        with closing(
            reader_cls.open(file, options_cls.builder(self._configuration).build())
        ) as reader:
            return FooterStats(reader.getRecordCount(), reader.getRowGroups().size())

    def _resolve(self, location):
        path = self._path(location)
        return path.getFileSystem(self._configuration), path

    def _resolve_uri(self, uri: str):
        return self._resolve(getattr(self._jvm, "java.net.URI")(uri))
