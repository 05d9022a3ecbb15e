"""Files written by many tasks and published as one set.

Every task writes files under names of its own and reports them. Once all
have succeeded, one listing names the files that count, so what a lost or
repeated attempt has left behind is never read. Paths may be of any kind that
pyarrow's file systems know (local, HDFS, S3, GCS).
"""

from __future__ import annotations

import json
import re
import uuid
from dataclasses import dataclass

from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql.datasource import WriterCommitMessage

LISTING = "_files.json"


def open_folder(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of ``path`` and the folder's path within it."""
    path = re.sub("^file:/+", "/", path).rstrip("/")
    return (fs.LocalFileSystem(), path) if path.startswith("/") else fs.FileSystem.from_uri(path)


@dataclass
class WrittenFile(WriterCommitMessage):
    """One task's file, its place among the others and what it holds."""
    name: str
    partition: int
    rows: int
    size: int


def new_file(suffix: str) -> tuple[int, str]:
    """The task's partition number and a file name that no other attempt uses."""
    partition = TaskContext.get().partitionId()
    return partition, f"part-{partition:05d}-{uuid.uuid4().hex}{suffix}"


def publish(path: str, written: list[WrittenFile | None]) -> None:
    """Write the listing of a finished set of files, in order of partition."""
    files = sorted((vars(w) for w in written if w is not None and w.rows), key=lambda w: w["partition"])
    system, folder = open_folder(path)
    system.create_dir(folder)
    with system.open_output_stream(f"{folder}/{LISTING}") as f:
        f.write(json.dumps(files).encode())


def published(path: str) -> list[dict] | None:
    """The files of a set, or None where the folder has no listing."""
    system, folder = open_folder(path)
    if system.get_file_info(f"{folder}/{LISTING}").type == fs.FileType.NotFound:
        return None
    with system.open_input_stream(f"{folder}/{LISTING}") as f:
        return json.loads(f.read())
