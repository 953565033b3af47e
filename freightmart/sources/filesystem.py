"""File operations that the DataFrame API lacks, implemented with Spark's Hadoop client."""

from uuid import uuid4

from pyspark.sql import SparkSession


class FileSystem:
    """Wrapper for the file system of `location`, using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._client = self._path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def qualify(self, path: str) -> str:
        """Return the fully qualified form of `path`, including its scheme."""
        return self._client.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return self._client.exists(self._path(path))

    def is_folder(self, path: str) -> bool:
        return self._client.isDirectory(self._path(path))

    def names(self, folder: str) -> list[str]:
        """Return the sorted names of a folder's entries."""
        if not self.exists(folder):
            raise FileNotFoundError(folder)
        entries = self._client.listStatus(self._path(folder))
        return sorted(entry.getPath().getName() for entry in entries)

    def data_files(self, path: str) -> dict[str, str]:
        """Map the file `path`, or each non-hidden entry in that folder, to `<size>@<mtime>`."""
        entries = {
            e.getPath().toString(): e for e in self._client.listStatus(self._path(path))
        }
        return {
            file: f"{entry.getLen()}@{entry.getModificationTime()}"
            for file, entry in entries.items()
            if not file.rpartition("/")[2].startswith(("_", "."))
        }

    def bytes_at(self, path: str) -> int:
        return self._client.getContentSummary(self._path(path)).getLength()

    def rename(self, path: str, new_path: str) -> None:
        """Move a file or folder to `new_path`, which must not exist."""
        self._client.mkdirs(self._path(new_path).getParent())
        if self.exists(new_path) or not self._client.rename(
            self._path(path), self._path(new_path)
        ):
            raise FileExistsError(new_path)

    def read_text(self, path: str) -> str:
        stream = self._client.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, content: str) -> None:
        self.create_file(path, content.encode())

    def create_file(self, path: str, content: bytes) -> None:
        """Create a file atomically by renaming a temporary file. Fail if `path` already exists."""
        folder, _, name = path.rpartition("/")
        temp_path = self._path(f"{folder}/.{name}.{uuid4().hex}")
        stream = self._client.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self.exists(path) or not self._client.rename(temp_path, self._path(path)):
            self._client.delete(temp_path, False)
            raise FileExistsError(path)

    def temporary_folder(self, parent: str, prefix: str) -> str:
        """Create a uniquely named folder under `parent` that is deleted on application exit."""
        path = f"{parent}/{prefix}-{uuid4().hex}"
        self._client.mkdirs(self._path(path))
        self._client.deleteOnExit(self._path(path))
        return path

    def remove(self, path: str) -> None:
        """Recursively delete a folder created by this run."""
        self._client.delete(self._path(path), True)
