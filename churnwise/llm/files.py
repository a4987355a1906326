"""Binary files that tasks write to and read from shared storage."""

from __future__ import annotations

import uuid

from pyarrow import fs
from pyspark.sql import DataFrame

from churnwise.session import new_work_dir


def located(uri: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a URI or an absolute path."""
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), "/" + uri[len("file:") :].lstrip("/")
    return fs.FileSystem.from_uri(uri)


def new_shared_folder(spark, purpose: str) -> str:
    """Make a new folder under the session's checkpoint folder, which all executors share."""
    uri = new_work_dir(spark, purpose)
    system, path = located(uri)
    system.create_dir(path, recursive=True)
    return uri


def unique_name(folder: str, suffix: str) -> str:
    """A file name that no other attempt of a task uses.

    Files of failed attempts stay unread, as only the rows of successful ones name a file.
    """
    return f"{folder}/{uuid.uuid4().hex}{suffix}"


def one_task_each(files: DataFrame, order: str) -> DataFrame:
    """A small table of files, dealt out so that each can be read by a task of its own."""
    return files.repartitionByRange(max(1, files.count()), order)
