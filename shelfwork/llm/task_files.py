"""Direct file writes and byte-range reads on shared storage from within Spark tasks.

Spark's readers only load whole files, so this module uses Arrow's file systems, which support
mounted directories, HDFS, S3, GCS and Azure.
"""

import hashlib
import uuid
from functools import lru_cache

from pyarrow import fs

_MAX_OPEN_FILES = 32


class TaskFolder:
    """Per-task handle to a directory on shared storage."""

    def __init__(self, uri: str) -> None:
        self._system, self._path = fs.FileSystem.from_uri(uri)
        self._open = lru_cache(_MAX_OPEN_FILES)(self._system.open_input_file)

    def write(self, content: bytes, suffix: str) -> str:
        """Write a content-addressed file and return its name.

        The write is atomic and idempotent: a retried task produces the same file.
        """
        file_name = hashlib.sha256(content).hexdigest()[:32] + suffix
        temp_path = f"{self._path}/_{uuid.uuid4().hex}"
        self._system.create_dir(self._path)
        with self._system.open_output_stream(temp_path, compression=None) as stream:
            stream.write(content)
        self._system.move(temp_path, f"{self._path}/{file_name}")
        return file_name

    def read(self, file_name: str, offset: int = 0, length: int | None = None) -> bytes:
        """Read a byte range from a file, or the whole file by default."""
        file = self._open(f"{self._path}/{file_name}")
        return file.read_at(file.size() - offset if length is None else length, offset)
