"""Binary files that tasks write to and read from the cluster's shared folder."""

from __future__ import annotations

import uuid

from pyarrow import fs


def resolve(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of a URI or an absolute path, and the path in it."""
    return fs.FileSystem.from_uri(uri)


def new_file(folder: str, ending: str) -> str:
    """A name that no other attempt of a task uses.

    Readers only open files that a successful task reported, so what a lost or repeated attempt wrote is never read.
    """
    where, path = resolve(folder)
    where.create_dir(path, recursive=True)
    return f"{folder.rstrip('/')}/{uuid.uuid4().hex}{ending}"
