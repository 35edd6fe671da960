"""Binary files that tasks write to and read from the cluster's shared storage."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame


def shared(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, and the path within it."""
    if path.startswith("file:"):
        path = "/" + path.removeprefix("file:").lstrip("/")
    for name in ("s3a://", "s3n://"):  # Spark's names for what pyarrow calls s3
        if path.startswith(name):
            path = "s3://" + path.removeprefix(name)
    return fs.FileSystem.from_uri(path) if "://" in path else (fs.LocalFileSystem(), path)


def one_task_each(manifest: DataFrame) -> DataFrame:
    """The files of a manifest dealt to a task each; by a key, Spark would merge such few rows into one."""
    return manifest.repartition(max(1, manifest.count()))


@contextmanager
def committed(path: str) -> Iterator:
    """A stream to a temporary name, renamed to ``path`` once all is written.

    Attempts of one task write to names of their own, and the last rename wins.  Since
    they write equal bytes, a lost executor or a speculative copy does no harm.
    """
    store, path = shared(path)
    folder, _, name = path.rpartition("/")
    store.create_dir(folder, recursive=True)
    task = TaskContext.get()
    temporary = f"{folder}/_temporary-{name}-{task.taskAttemptId() if task else 0}"
    with store.open_output_stream(temporary, compression=None) as stream:
        yield stream
    store.move(temporary, path)
