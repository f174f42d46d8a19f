"""Atomic writes and memory-mapped reads of binary files on shared storage."""

from __future__ import annotations

import hashlib
import os
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import SparkFiles


@contextmanager
def publishing(uri: str) -> Iterator[pa.NativeFile]:
    """Write to a temporary file and rename it on success, so failed or duplicate task attempts are safe."""
    filesystem, path = _locate(uri)
    directory, name = path.rsplit("/", 1)
    temp_path = f"{directory}/_{name}.{uuid.uuid4().hex}"
    filesystem.create_dir(directory)
    with filesystem.open_output_stream(temp_path) as stream:
        yield stream
    filesystem.move(temp_path, path)


def memory_map_file(uri: str, keep_copy: bool = False) -> np.ndarray:
    """Return a file's bytes, memory-mapped if the file is on a mounted file system.

    A remote file is read into memory or, with ``keep_copy``, downloaded to the application's SparkFiles
    directory and mapped from there. All workers on an executor share the cached copy, and a new executor
    downloads it again.
    """
    filesystem, path = _locate(uri)
    if not isinstance(filesystem, fs.LocalFileSystem):
        if not keep_copy:
            with filesystem.open_input_file(path) as file:
                return np.frombuffer(file.read_buffer(), np.uint8)
        path = _fetch_local_copy(filesystem, path, uri)
    with pa.memory_map(path) as file:
        return np.frombuffer(file.read_buffer(), np.uint8)


def _fetch_local_copy(filesystem: fs.FileSystem, path: str, uri: str) -> str:
    cache_key = f"{uri} {filesystem.get_file_info(path).mtime_ns}"
    local_path = os.path.abspath(
        SparkFiles.get(hashlib.sha256(cache_key.encode()).hexdigest())
    )
    if not os.path.exists(local_path):
        with filesystem.open_input_file(path) as source, publishing(
            local_path
        ) as target:
            while chunk := source.read(8 << 20):
                target.write(chunk)
    return local_path


def _locate(uri: str) -> tuple[fs.FileSystem, str]:
    if uri.startswith(("/", "file:")):
        return fs.LocalFileSystem(), "/" + uri.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))
