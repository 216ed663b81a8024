"""File operations that the DataFrame API lacks, for any Hadoop-compatible file system."""

import time
import uuid

from pyspark.sql import SparkSession


class Location:
    """A file or directory, accessed through the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path)
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(self.path)
        self._fs = self._hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    def local_path(self) -> str:
        """Return the OS path. The location must be on a local or mounted file system."""
        if self._fs.getScheme() != "file":
            raise ValueError(f"{self.path} is not on a mounted file system")
        return self._fs.makeQualified(self._hadoop_path).toUri().getPath()

    def exists(self) -> bool:
        return self._fs.exists(self._hadoop_path)

    def make_folder(self) -> None:
        self._fs.mkdirs(self._hadoop_path)

    def names(self, prefix: str = "") -> list[str]:
        """Return the sorted entry names starting with `prefix`, or [] for a missing directory."""
        statuses = self._fs.listStatus(self._hadoop_path) if self.exists() else []
        if len(statuses) == 0:
            return []
        # Serialize the listing as "{path,path}" to fetch it from the JVM in a single Py4J call.
        apache = self.spark._jvm.org.apache
        paths = apache.hadoop.fs.FileUtil.stat2Paths(statuses)
        listing = apache.commons.lang3.ArrayUtils.toString(paths)
        names = listing[1:-1].replace(f"{paths[0].getParent()}/", "").split(",")
        return sorted(name for name in names if name.startswith(prefix))

    def move_to(self, target: "Location") -> None:
        """Rename to `target`, which must not exist."""
        if target.exists() or not self._fs.rename(
            self._hadoop_path, target._hadoop_path
        ):
            raise OSError(f"could not move {self.path} to {target.path}")

    def date_in_order(self, prefix: str) -> None:
        """Set modification times so that streams read the files with `prefix` in name order."""
        names = self.names(prefix)
        for mtime_ms, name in enumerate(
            names, time.time_ns() // 1_000_000 - len(names)
        ):
            self._fs.setTimes((self / name)._hadoop_path, mtime_ms, -1)

    def write_text(self, text: str) -> None:
        stream = self._fs.create(self._hadoop_path, False)
        try:
            stream.write(bytearray(text, "utf-8"))
        finally:
            stream.close()

    def read_text(self) -> str:
        stream = self._fs.open(self._hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode("utf-8")
        finally:
            stream.close()


class OwnedFolder:
    """A uniquely named directory that this process created and can therefore safely delete."""

    def __init__(self, parent: Location, prefix: str):
        self.location = parent / f"{prefix}{uuid.uuid4().hex}"
        self.location.make_folder()

    def move_to(self, target: Location) -> None:
        self.location.move_to(target)
        self.location = target

    def remove(self) -> None:
        self.location._fs.delete(self.location._hadoop_path, True)

    def remove_at_exit(self) -> None:
        self.location._fs.deleteOnExit(self.location._hadoop_path)
