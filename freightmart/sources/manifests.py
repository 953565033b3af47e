"""Versioned JSON manifests that track the current data folders of a location.

A job writes its data to new folders, then commits a manifest. Readers use the latest manifest, so
a job's output becomes visible atomically and nothing has to be overwritten or deleted.
"""

import json

from freightmart.sources.filesystem import FileSystem


class ConcurrentWriteError(RuntimeError):
    """Raised when another job has published to the same location first."""


class ManifestLog:
    """A log of the manifests in one folder. `version` is the latest version seen, or 0 if none."""

    def __init__(self, fs: FileSystem, folder: str):
        self._files = fs
        self._folder = folder
        self.version = self._newest_version()

    def read(self) -> dict | None:
        return (
            json.loads(self._files.read_text(self._path(self.version)))
            if self.version
            else None
        )

    def write(self, manifest: dict) -> None:
        """Publish the next version, raising `ConcurrentWriteError` if it already exists."""
        try:
            self._files.create_text(
                self._path(self.version + 1), json.dumps(manifest, indent=1)
            )
        except FileExistsError as error:
            raise ConcurrentWriteError(
                f"{error} was published by another job"
            ) from error
        self.version += 1

    def _newest_version(self) -> int:
        # Versions are contiguous, so exponential search avoids listing a stream's long history.
        latest, step = 0, 1
        while step:
            if self._files.exists(self._path(latest + step)):
                latest, step = latest + step, step * 2
            else:
                step //= 2
        return latest

    def _path(self, version: int) -> str:
        return f"{self._folder}/{version:010d}.json"
