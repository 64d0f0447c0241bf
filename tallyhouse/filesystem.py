"""File system operations that PySpark does not expose. All accept any Hadoop URI."""

import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from pyspark import SparkContext


def exists(context: SparkContext, location: str) -> bool:
    """Return whether `location`, which may be a glob pattern, matches any file or directory."""
    filesystem, path = _resolve(context, location)
    return bool(filesystem.globStatus(path))


def is_file(context: SparkContext, location: str) -> bool:
    """Return whether `location` is a file, rather than a directory or a missing path."""
    filesystem, path = _resolve(context, location)
    return filesystem.isFile(path)


def qualify_path(context: SparkContext, location: str) -> str:
    """Return `location` as a fully qualified URI, so it resolves the same way on every node."""
    filesystem, path = _resolve(context, location)
    return filesystem.makeQualified(path).toString()


def make_temporary_folder(context: SparkContext, parent: str) -> str:
    """Create a directory under `parent`. Only that directory is deleted on application exit."""
    filesystem, path = _resolve(
        context, f"{parent.rstrip('/')}/tallyhouse-{uuid.uuid4().hex}"
    )
    filesystem.mkdirs(path)
    filesystem.deleteOnExit(path)
    return filesystem.makeQualified(path).toString()


def write_file(context: SparkContext, location: str, content: bytes) -> None:
    """Write a small file to `location`. Fails if the file already exists."""
    filesystem, path = _resolve(context, location)
    with closing(filesystem.create(path, False)) as stream:
        stream.write(content)


@contextmanager
def temporary_folder(context: SparkContext, parent: str) -> Iterator[str]:
    """Yield a new directory under `parent`. Only that directory is deleted when the block exits."""
    filesystem, path = _resolve(
        context, f"{parent.rstrip('/')}/step-{uuid.uuid4().hex}"
    )
    filesystem.mkdirs(path)
    try:
        yield filesystem.makeQualified(path).toString()
    finally:
        filesystem.delete(path, True)


def _resolve(context: SparkContext, location: str):
    path = context._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(context._jsc.hadoopConfiguration()), path
