"""Directory operations that use the Hadoop API to support any file system Spark can write to."""

from pyspark.sql import SparkSession


class Folder:
    """A directory on HDFS, an object store or the local disk. The path does not have to exist."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._jvm = spark.sparkContext._jvm
        self._hadoop_path = self._jvm.org.apache.hadoop.fs.Path
        self._location = self._hadoop_path(path)
        self._system = self._location.getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )

    def absolute(self) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._system.makeQualified(self._location).toString()

    def names(self, relative_path: str = ".") -> list[str]:
        """Return the sorted entry names in this directory or a subdirectory."""
        dir_path = self._hadoop_path(self._location, relative_path)
        if not self._system.exists(dir_path):
            return []
        statuses = self._system.listStatus(dir_path)
        paths = self._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(statuses)
        # Join the paths in the JVM to avoid three Py4J round trips per name.
        joined_paths = self._jvm.scala.Predef.genericWrapArray(paths).mkString("\0")
        return sorted(
            path.rpartition("/")[2] for path in joined_paths.split("\0") if path
        )

    def holds(self, relative_path: str) -> bool:
        """Check whether a path exists under this directory."""
        return self._system.exists(self._hadoop_path(self._location, relative_path))

    def size_of(self, relative_path: str) -> int:
        """Return the total size in bytes of a path under this directory."""
        path = self._hadoop_path(self._location, relative_path)
        return self._system.getContentSummary(path).getLength()

    def head(self, relative_path: str, n_bytes: int) -> bytes:
        """Read up to ``n_bytes`` from the start of a file under this directory."""
        stream = self._system.open(self._hadoop_path(self._location, relative_path))
        try:
            return bytes(stream.readNBytes(n_bytes))
        finally:
            stream.close()

    def create(self) -> None:
        """Create the directory and any missing parents."""
        self._system.mkdirs(self._location)

    def remove(self, relative_path: str) -> None:
        """Recursively delete a path under this directory. Use only on data the caller just wrote."""
        if not self._system.delete(
            self._hadoop_path(self._location, relative_path), True
        ):
            raise OSError(f"could not remove {relative_path} from {self.path}")
