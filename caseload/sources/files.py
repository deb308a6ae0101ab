"""File utilities built on the Hadoop FileSystem API, so they work with any scheme Spark supports."""

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from caseload.errors import ColumnCollisionError, TableNotFoundError, UnsafeTargetError


class Location:
    """A path qualified by its URI scheme, or by the session's default file system if it has none."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._as_path = spark._jvm.org.apache.hadoop.fs.Path
        hadoop_path = self._as_path(str(path))
        self._fs = hadoop_path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self._path = self._fs.makeQualified(hadoop_path)
        self.uri: str = self._path.toString().rstrip("/")

    def __str__(self) -> str:
        return self.uri

    def _child(self, relative_path: str):
        return self._as_path(self._path, relative_path) if relative_path else self._path

    def exists(self) -> bool:
        """Return whether this path exists or, if it is a glob pattern, has any matches."""
        return self._fs.exists(self._path) or bool(self._fs.globStatus(self._path))

    def is_file(self) -> bool:
        return self._fs.isFile(self._path)

    def has(self, relative_path: str) -> bool:
        """Return whether this is a directory that contains `relative_path`."""
        return not self.is_file() and self._fs.exists(self._child(relative_path))

    def count(self, pattern: str) -> int:
        """Count the entries under this directory that match a glob, without fetching each one."""
        return len(self._matches(pattern))

    def scan(self) -> DataFrame:
        """Lazily read the Parquet data at this path, using the schema stored in its files."""
        try:
            return self._spark.read.parquet(self.uri)
        except AnalysisException as error:
            if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
                raise TableNotFoundError(
                    f"there is no Parquet data at {self}"
                ) from None
            if error.getCondition() == "COLUMN_ALREADY_EXISTS":
                name = error.getMessageParameters()["columnName"]
                raise ColumnCollisionError(
                    f"names in {self} collide in lower case: {name}"
                ) from None
            raise

    def names(self, pattern: str = "*") -> list[str]:
        """Return the sorted names of the entries under this directory that match a glob."""
        return [entry.getPath().getName() for entry in self._matches(pattern)]

    def last_name(self, pattern: str) -> str | None:
        """Return the last item of `names`, or None, without fetching the others from the JVM."""
        entries = self._matches(pattern)
        return entries[len(entries) - 1].getPath().getName() if entries else None

    def _matches(self, pattern: str):
        return self._fs.globStatus(self._child(pattern)) or []

    def size(self, relative_path: str = "") -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        return self._fs.getContentSummary(self._child(relative_path)).getLength()

    def read_text(self, relative_path: str = "") -> str:
        stream = self._fs.open(self._child(relative_path))
        try:
            return bytes(stream.readAllBytes()).decode("utf-8-sig")
        finally:
            stream.close()

    def write_text(self, relative_path: str, text: str) -> None:
        stream = self._fs.create(self._child(relative_path), True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def make_transient(self, prefix: str) -> str:
        """Create a uniquely named temporary subdirectory that is deleted on application exit."""
        temp_dir = self._child(f"{prefix}-{uuid.uuid4().hex}")
        self._fs.mkdirs(temp_dir)
        self._fs.deleteOnExit(temp_dir)
        return temp_dir.toString()

    def discard_own(self) -> None:
        """Recursively delete this path. Only use on a uniquely named directory this run created."""
        self._fs.delete(self._path, True)


def check_no_path_overlap(spark: SparkSession, target: str, *sources: str) -> None:
    """Raise if the target path equals, is inside, or contains any of the source paths."""
    target_uri = Location(spark, target).uri + "/"
    for source in sources:
        source_uri = Location(spark, source).uri + "/"
        if target_uri.startswith(source_uri) or source_uri.startswith(target_uri):
            raise UnsafeTargetError(f"the target {target} overlaps the source {source}")
