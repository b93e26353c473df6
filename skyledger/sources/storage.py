"""Lightweight file operations on shared storage, using the same file systems and credentials as Spark."""

import uuid
from contextlib import closing

from py4j.java_gateway import JavaClass, JavaObject, is_instance_of
from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


class Folder:
    """A directory that may not exist yet. Wraps the Hadoop FileSystem API, since PySpark has no file API."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location.rstrip("/")
        self._new_path = self._java_class("org.apache.hadoop.fs.Path")
        self._settings = spark._jsparkSession.sessionState().newHadoopConf()
        self._system = self._path().getFileSystem(self._settings)

    @property
    def uri(self) -> str:
        """The fully qualified URI, which resolves to the same location in every process."""
        return self._system.makeQualified(self._path()).toString()

    def names(self, subdir: str = "", depth: int = 1) -> list[str]:
        """List the relative paths ``depth`` levels down, skipping the hidden entries that Spark's readers ignore."""
        statuses = self._system.globStatus(self._path("/".join([subdir, *"*" * depth])))
        paths = self._java_class("org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        # Join the paths in the JVM to fetch the listing in one Py4J call instead of several per entry.
        listing = (
            self._java_class("scala.Predef").genericWrapArray(paths).mkString("\n")
        )
        split_paths = (path.split("/")[-depth:] for path in listing.split("\n") if path)
        return [
            "/".join(parts)
            for parts in split_paths
            if not any(part.startswith(("_", ".")) for part in parts)
        ]

    def read_text(self, name: str) -> str | None:
        """Return the contents of a small file, or None if it does not exist."""
        if not self._system.exists(self._path(name)):
            return None
        with closing(self._system.open(self._path(name))) as stream:
            return stream.readAllBytes().decode()

    def write_text(self, name: str, text: str) -> None:
        """Write or overwrite a small file by renaming a temporary file, so readers never see a partial write."""
        temp_path = self._path(f".{uuid.uuid4().hex}")
        target_path = self._path(name)
        gateway = self.spark.sparkContext._gateway
        fs = self._system
        if is_instance_of(gateway, fs, "org.apache.hadoop.fs.ChecksumFileSystem"):
            # Bypass checksums: a sidecar checksum file cannot be replaced atomically with the data file.
            fs = fs.getRawFileSystem()
        with closing(fs.create(temp_path, False)) as stream:
            stream.write(text.encode())
        if not fs.rename(temp_path, target_path):
            rename_enum = self._java_class("org.apache.hadoop.fs.Options$Rename")
            rename_options = gateway.new_array(rename_enum, 1)
            rename_options[0] = rename_enum.OVERWRITE
            file_context = self._java_class("org.apache.hadoop.fs.FileContext")
            file_context.getFileContext(fs.getUri(), self._settings).rename(
                temp_path, target_path, rename_options
            )

    def move_into(self, target: "Folder", depth: int, subdir: str = "") -> None:
        """Move the files ``depth`` levels down to the same relative paths in ``target``, keeping its existing files.

        Idempotent and safe to run concurrently from two processes.
        """
        existing_dirs = set(target.names(subdir)) if depth > 1 else set()
        for name in self.names(subdir):
            if name in existing_dirs:
                self.move_into(target, depth - 1, f"{subdir}/{name}")
            else:
                self._move(f"{subdir}/{name}", target)

    def create(self) -> None:
        """Create the directory if it does not exist."""
        self._system.mkdirs(self._path())

    def remove(self) -> None:
        """Delete the directory recursively."""
        self._system.delete(self._path(), True)

    def _move(self, name: str, target: "Folder") -> None:
        source, cause = self._path(name), None
        try:
            if self._system.rename(source, target._path(name)):
                return
        except Py4JJavaError as error:
            cause = error
        if self._system.exists(source):
            raise OSError(
                f"{name} could not be moved from {self.location} to {target.location}"
            ) from cause

    def _path(self, name: str = "") -> JavaObject:
        return self._new_path(f"{self.location}/{name}")

    def _java_class(self, name: str) -> JavaClass:
        return getattr(self.spark._jvm, name)
