"""Utilities for small files and directories on local disk, HDFS or an object store."""

import uuid

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class Files:
    """Wrapper around the Hadoop FileSystem API that uses the Spark session's configuration."""

    def __init__(self, spark: SparkSession) -> None:
        self._gateway = spark.sparkContext._gateway
        self._hadoop = self._gateway.jvm.org.apache.hadoop.fs
        self._settings = spark._jsparkSession.sessionState().newHadoopConf()

    def qualified(self, path: str) -> str:
        """Return the fully qualified `path`, including scheme and authority."""
        return self._locate(path)[1].toString()

    def matching_names(self, pattern: str) -> list[str]:
        """Return the base names of the paths that match a glob pattern."""
        fs, hadoop_path = self._locate(pattern)
        return [
            status.getPath().getName() for status in fs.globStatus(hadoop_path) or ()
        ]

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at `path`."""
        fs, hadoop_path = self._locate(path)
        return fs.exists(hadoop_path)

    def read_text(self, path: str) -> str:
        """Read a small UTF-8 file into a string."""
        fs, hadoop_path = self._locate(path)
        stream = fs.open(hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, path: str, text: str, *, replace: bool) -> None:
        """Write `text` to `path` atomically.

        Raises if `path` is a directory, or if the file already exists and `replace` is false.
        """
        fs, hadoop_path = self._locate(path)
        if fs.isDirectory(hadoop_path):
            raise IsADirectoryError(path)
        if not replace and fs.exists(hadoop_path):
            raise FileExistsError(path)
        temp_path = self._hadoop.Path(
            hadoop_path.getParent(), f".{uuid.uuid4().hex}.tmp"
        )
        stream = fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        rename_modes = self._hadoop.Options.Rename
        options = self._gateway.new_array(rename_modes, 1)
        options[0] = rename_modes.OVERWRITE if replace else rename_modes.NONE
        context = self._hadoop.FileContext.getFileContext(
            hadoop_path.toUri(), self._settings
        )
        context.rename(temp_path, hadoop_path, options)

    def remove_folder(self, path: str) -> None:
        """Delete a directory recursively."""
        fs, hadoop_path = self._locate(path)
        fs.delete(hadoop_path, True)

    def _locate(self, path: str) -> tuple[JavaObject, JavaObject]:
        hadoop_path = self._hadoop.Path(path)
        fs = hadoop_path.getFileSystem(self._settings)
        return fs, fs.makeQualified(hadoop_path)
