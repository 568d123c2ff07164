"""Helpers for folders and small metadata files on any file system that Spark supports."""

import json
import os
import threading
import uuid
from bisect import bisect_left

from pyspark.sql import SparkSession

# Some file systems let a rename overwrite an existing file, so renames are serialized across threads.
_rename_lock = threading.Lock()


class Folder:
    """A folder on a Hadoop-compatible file system. File names are relative to the folder."""

    def __init__(self, spark: SparkSession, path: str):
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        root = self._new_path(os.fspath(path))
        self._system = root.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self.path = self._system.makeQualified(root).toString()

    def _at(self, name: str):
        return self._new_path(f"{self.path}/{name}")

    def exists(self, name: str) -> bool:
        return self._system.exists(self._at(name))

    def matching(self, pattern: str) -> list[str]:
        """Return the sorted names that match a glob pattern."""
        statuses = self._system.globStatus(self._at(pattern)) or []
        return sorted(
            status.getPath().toString().removeprefix(f"{self.path}/")
            for status in statuses
        )

    def read_json(self, name: str) -> dict:
        stream = self._system.open(self._at(name))
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def create_json(self, name: str, content: dict) -> None:
        """Create a JSON file atomically. Raises ``FileExistsError`` if it already exists."""
        temp_path = self._at(f"{name}.{uuid.uuid4().hex}.draft")
        final_path = self._at(name)
        stream = self._system.create(temp_path, False)
        try:
            stream.write(json.dumps(content).encode())
        finally:
            stream.close()
        with _rename_lock:
            if self._system.exists(final_path) or not self._system.rename(
                temp_path, final_path
            ):
                raise FileExistsError(f"{self.path}/{name}")


class NumberedJsonFiles:
    """JSON files in a subfolder, numbered from 1 without gaps."""

    def __init__(self, folder: Folder, subfolder: str):
        self._folder = folder
        self._subfolder = subfolder

    def _name(self, number: int) -> str:
        return f"{self._subfolder}/{number:08d}.json"

    def _is_free(self, number: int) -> bool:
        return not self._folder.exists(self._name(number))

    def last(self) -> int:
        """Return the highest file number, or 0 if none. Uses binary search because listing a long history is slow."""
        upper_bound = 1
        while not self._is_free(upper_bound):
            upper_bound *= 2
        return bisect_left(
            range(1, upper_bound), True, lo=upper_bound // 2, key=self._is_free
        )

    def read(self, number: int) -> dict:
        return self._folder.read_json(self._name(number))

    def create(self, number: int, content: dict) -> None:
        self._folder.create_json(self._name(number), content)


class TemporaryFolder:
    """A uniquely named folder in ``parent``, deleted by ``remove`` or at application shutdown."""

    def __init__(self, parent: Folder, prefix: str):
        name = f"{prefix}-{uuid.uuid4().hex}"
        self.path = f"{parent.path}/{name}"
        self._system = parent._system
        self._made = parent._at(name)
        self._system.mkdirs(self._made)
        self._system.deleteOnExit(self._made)

    def remove(self) -> None:
        self._system.delete(self._made, True)
        self._system.cancelDeleteOnExit(self._made)


class OwnedFolders:
    """A registry of uniquely named folders that this application created and can safely delete. It deletes no others."""

    def __init__(self):
        self._made = {}

    def make(self, parent: Folder, prefix: str) -> str:
        """Register a unique output folder and return its name relative to ``parent``."""
        name = f"{prefix}{uuid.uuid4().hex}"
        self._made[f"{parent.path}/{name}"] = parent._system, parent._at(name)
        return name

    def retract(self, location: str) -> bool:
        """Delete the folder if it is registered, and return whether it was deleted."""
        fs, owned_path = self._made.pop(location, (None, None))
        return owned_path is not None and fs.delete(owned_path, True)
