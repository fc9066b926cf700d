"""File system operations that Spark's readers and writers don't provide."""

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A folder on any Hadoop-compatible file system available to the session."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._fs = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    def _at(self, name: str):
        return self._hadoop_path(self / name)

    def qualified(self, name: str = "") -> str:
        """Return an entry's fully qualified path, including the scheme, as the catalog requires."""
        return self._fs.makeQualified(self._at(name)).toString()

    def has(self, name: str) -> bool:
        return self._fs.exists(self._at(name))

    def names(self, subfolder: str) -> list[str]:
        """Return the sorted entry names in a subfolder, or an empty list if it doesn't exist."""
        if not self.has(subfolder):
            return []
        return sorted(
            status.getPath().getName()
            for status in self._fs.listStatus(self._at(subfolder))
        )

    def signature(self, name: str) -> tuple[int, ...]:
        """Return an entry's size in bytes, file count and modification time, or `()` if missing."""
        if not self.has(name):
            return ()
        summary = self._fs.getContentSummary(self._at(name))
        modified_at = self._fs.getFileStatus(self._at(name)).getModificationTime()
        return summary.getLength(), summary.getFileCount(), modified_at

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Write text to a new file. Raise if the file already exists."""
        stream = self._fs.create(self._at(name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def rename(self, name: str, new_name: str) -> None:
        """Rename a file or subfolder. Raise if the destination already exists."""
        self._fs.mkdirs(self._at(new_name).getParent())
        if self.has(new_name) or not self._fs.rename(
            self._at(name), self._at(new_name)
        ):
            raise FileExistsError(f"cannot rename {self / name} to {self / new_name}")

    def make(self, name: str) -> str:
        """Create a subfolder if it doesn't exist and return its path."""
        self._fs.mkdirs(self._at(name))
        return self / name


class TemporaryFolder(Folder):
    """A new, randomly named folder that is deleted by `discard` or on application exit."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, f"{parent.rstrip('/')}/servicebay-{uuid.uuid4().hex}")
        self._made = self._hadoop_path(self.path)
        self._fs.mkdirs(self._made)
        self._fs.deleteOnExit(self._made)

    def discard(self) -> None:
        self._fs.delete(self._made, True)
        self._fs.cancelDeleteOnExit(self._made)
