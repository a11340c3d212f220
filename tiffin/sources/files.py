"""File operations missing from the DataFrame API, for any Hadoop-compatible file system."""

import uuid
from pathlib import PurePosixPath

from pyspark.sql import SparkSession

# Spark's readers skip names that begin with an underscore.
STAGING_PREFIX = "_draft-"
# Codec for tables and feeds. Ids and JSON strings take far more space with Spark's default codec.
COMPRESSION = "zstd"


class Folder:
    """A directory on local disk, HDFS or an object store. Entry names are relative to it.

    Each instance tracks the entries it created and refuses to delete any others.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = str(path).rstrip("/")
        hadoop_fs = spark._jvm.org.apache.hadoop.fs
        self._hadoop_path = hadoop_fs.Path
        self._paths_of = hadoop_fs.FileUtil.stat2Paths
        self._as_text = spark._jvm.org.apache.commons.lang3.ArrayUtils.toString
        self._system = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )
        self._qualified = self._system.makeQualified(
            self._hadoop_path(self.path)
        ).toString()
        self._own: set[str] = set()

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    def make(self, name: str) -> str:
        """Create a subdirectory if it does not exist, and return its path."""
        self._system.mkdirs(self._resolve(name))
        return self / name

    def exists(self, name: str) -> bool:
        """Return whether the file or directory exists."""
        return self._system.exists(self._resolve(name))

    def names(self, pattern: str) -> list[str]:
        """List the entry names that match a glob pattern, in ascending order."""
        paths = self._paths_of(self._system.globStatus(self._resolve(pattern)))
        # Fetch all paths as a single string, because a Py4J call costs more than listing an entry.
        return sorted(
            f",{self._as_text(paths)[1:-1]}".split(f",{self._qualified}/")[1:]
        )

    def mark(self, name: str) -> None:
        """Create an empty marker file if it does not exist."""
        self._system.createNewFile(self._resolve(name))

    def new_name(self, prefix: str) -> str:
        """Generate a unique name for the caller to write to, and register it as owned by this instance."""
        name = f"{prefix}{uuid.uuid4().hex}"
        self._own.add(name)
        return name

    def publish(self, staging_name: str, name: str) -> None:
        """Commit a staged entry by renaming it to ``name``, which must not already exist."""
        target_path = self._resolve(name)
        self._system.mkdirs(target_path.getParent())
        if self._system.exists(target_path) or not self._system.rename(
            self._resolve(staging_name), target_path
        ):
            raise FileExistsError(f"{self / name} was written by another job")
        self._own.remove(staging_name)
        self._own.add(name)

    def is_own(self, name: str) -> bool:
        """Return whether this instance created the entry or its parent directory."""
        return name in self._own or str(PurePosixPath(name).parent) in self._own

    def remove_own(self, name: str) -> None:
        """Delete an entry created by this instance."""
        if not self.is_own(name):
            raise PermissionError(f"{self / name} was not created in this run")
        self._system.delete(self._resolve(name), True)

    def _resolve(self, name: str):
        return self._hadoop_path(self / name)
