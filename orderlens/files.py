"""File system operations missing from the DataFrame API, for any Hadoop-compatible storage."""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager, suppress

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _locate(spark, path)
    return fs.exists(hadoop_path)


def size(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a directory."""
    fs, hadoop_path = _locate(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI that resolves the same way on every node."""
    fs, hadoop_path = _locate(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def list_dir(spark: SparkSession, folder: str) -> list[str]:
    """Return the file and directory names in ``folder``, or an empty list if it does not exist."""
    fs, hadoop_path = _locate(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hadoop_path)]


def move(spark: SparkSession, source: str, target: str) -> bool:
    """Rename a directory to an unused path and return whether it succeeded. Fails across file systems or mounts."""
    (source_fs, source_path), (target_fs, target_path) = _locate(
        spark, source
    ), _locate(spark, target)
    with suppress(Py4JJavaError):
        return source_fs.getUri().equals(target_fs.getUri()) and source_fs.rename(
            source_path, target_path
        )
    return False


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file, returning an empty string if it does not exist."""
    fs, hadoop_path = _locate(spark, path)
    if not fs.exists(hadoop_path):
        return ""
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create or overwrite a small text file."""
    write_bytes(spark, path, text.encode())


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Create or overwrite a small binary file."""
    fs, hadoop_path = _locate(spark, path)
    with closing(fs.create(hadoop_path)) as stream:
        stream.write(content)


def read_json_state(spark: SparkSession, path: str) -> dict:
    """Return the state from the last completed ``write_json_state`` to ``path``, or an empty dict if there is none."""
    return _read_latest_state(spark, path)[1]


def write_json_state(spark: SparkSession, path: str, content: dict) -> None:
    """Persist small JSON state crash-safely: writes alternate between two files and reads use the latest valid one."""
    version = _read_latest_state(spark, path)[0] + 1
    write_text(spark, f"{path}.{version % 2}.json", json.dumps([version, content]))


def make_temporary_dir(spark: SparkSession, parent: str, label: str) -> str:
    """Create a uniquely named directory under ``parent`` that is deleted when the application exits."""
    folder = f"{parent.rstrip('/')}/{label}-{uuid.uuid4().hex}"
    fs, hadoop_path = _locate(spark, folder)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return folder


@contextmanager
def temporary_dir(spark: SparkSession, parent: str, label: str) -> Iterator[str]:
    """Yield a uniquely named directory under ``parent`` and delete it when the context exits."""
    folder = make_temporary_dir(spark, parent, label)
    try:
        yield folder
    finally:
        fs, hadoop_path = _locate(spark, folder)
        fs.delete(hadoop_path, True)
        fs.cancelDeleteOnExit(hadoop_path)


def _read_latest_state(spark: SparkSession, path: str) -> list:
    versioned_states = [[0, {}]]
    for slot in (0, 1):
        with suppress(json.JSONDecodeError):
            versioned_states.append(json.loads(read_text(spark, f"{path}.{slot}.json")))
    return max(versioned_states)


def _locate(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
