"""Directory and small-file operations through the Hadoop FileSystem API."""

import copy

from pyspark.sql import SparkSession


class Folder:
    """A path on a Hadoop-compatible file system. ``folder / name`` is a child file or directory."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark._jvm
        self._hadoop = spark._jvm.org.apache.hadoop.fs
        self.path = str(path).rstrip("/")
        self._path = self._hadoop.Path(str(path))
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Folder":
        child = copy.copy(self)
        child.path, child._path = f"{self.path}/{name}", self._path.suffix(f"/{name}")
        return child

    def __contains__(self, name: str) -> bool:
        return (self / name).exists()

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def names(self) -> list[str]:
        if not self._files.isDirectory(self._path):
            return []
        paths = self._hadoop.FileUtil.stat2Paths(self._files.listStatus(self._path))
        # Join the paths in the JVM so even a large listing is fetched in one Py4J call.
        listing = self._jvm.scala.Predef.genericWrapArray(paths).mkString("\n")
        return sorted(path.rpartition("/")[2] for path in listing.split("\n") if path)

    def mark(self, name: str) -> None:
        """Create an empty marker file."""
        self._files.createNewFile((self / name)._path)

    def write_text(self, text: str) -> None:
        stream = self._files.create(self._path)
        stream.write(text.encode())
        stream.close()

    def read_text(self) -> str:
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def move_to(self, target: "Folder") -> None:
        self._files.mkdirs(target._path.getParent())
        if target.exists() or not self._files.rename(self._path, target._path):
            raise OSError(f"can't move {self.path} to {target.path}")

    def remove(self) -> None:
        """Delete this path recursively. Use only on paths created by the current run."""
        self._files.delete(self._path, True)

    def address(self) -> tuple[str, str, str]:
        """Return the scheme, authority and absolute path, resolved against Spark's defaults."""
        uri = self._files.makeQualified(self._path).toUri()
        return uri.getScheme(), uri.getAuthority() or "", uri.getPath()
