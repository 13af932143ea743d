"""Shared storage: small-file I/O on any Hadoop file system, and scratch directories for tables."""

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


class Location:
    """A file or directory on a Hadoop-compatible file system (HDFS, object store or local)."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def absolute(self) -> str:
        """Return the fully qualified path with its scheme, independent of the working directory."""
        return self._fs.makeQualified(self._path).toString()

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._fs.exists(self._path)

    def is_folder(self) -> bool:
        """Return whether the path exists and is a directory."""
        return self.exists() and self._fs.getFileStatus(self._path).isDirectory()

    def size(self) -> int:
        """Return the file size in bytes."""
        return self._fs.getFileStatus(self._path).getLen()

    def names(self) -> list[str]:
        """Return the directory's sorted entry names, or an empty list if it doesn't exist."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName() for entry in self._fs.listStatus(self._path)
        )

    def remove_at_exit(self) -> None:
        """Delete the path when the application exits. Use only on paths written by this run."""
        self._fs.deleteOnExit(self._path)

    def remove(self) -> None:
        """Recursively delete the path now. Use only on paths written by this run."""
        self._fs.delete(self._path, True)
        self._fs.cancelDeleteOnExit(self._path)

    def read_text(self) -> str:
        """Read the contents of a small UTF-8 file."""
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Atomically create a small text file. Never overwrites an existing file."""
        temp_path = self._path.suffix(f".{uuid.uuid4().hex}.draft")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists() or not self._fs.rename(temp_path, self._path):
            raise FileExistsError(self._path.toString())


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the cluster's configured checkpoint directory, which survives executor loss.

    It may be unset only in local mode, where a temporary directory is created instead.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if configured_dir:
        return configured_dir
    if sc.master.split("[")[0] != "local":
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="matchlake-"))
    return sc.getCheckpointDir()


def generate_unique_name(prefix: str) -> str:
    """Generate a directory name that won't collide with any past or concurrent write."""
    return f"{prefix}-{uuid.uuid4().hex}"


def generate_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Generate an unused path under this application's directory in shared storage."""
    app_id = spark.sparkContext.applicationId
    return (
        f"{get_checkpoint_dir(spark)}/matchlake-{app_id}/{generate_unique_name(prefix)}"
    )
