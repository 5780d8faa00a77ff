"""Byte files on the shared storage, for formats that Spark has no writer for.

A task may run twice, so each attempt writes files of its own name. The rows that a task returns name its files; files
that no row names are leftovers of lost attempts and are never read.
"""

from __future__ import annotations

import uuid

from pyarrow import fs


def open_folder(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system and path of a folder given as a path or URI."""
    return fs.FileSystem.from_uri(folder)


def new_file(folder: str, name: str) -> tuple[fs.FileSystem, str]:
    """A file of a new name in ``folder``, which is made if needed."""
    system, path = open_folder(folder)
    system.create_dir(path, recursive=True)
    stem, _, ending = name.partition(".")
    return system, f"{path}/{stem}-{uuid.uuid4().hex}.{ending}"


class Reader:
    """Range reads that keep the last file open."""

    def __init__(self, folder: str):
        self.system, self.path = open_folder(folder)
        self.name, self.file = None, None

    def read(self, name: str, offset: int, length: int) -> bytes:
        if name != self.name:
            self.close()
            self.name, self.file = name, self.system.open_input_file(f"{self.path}/{name}")
        return self.file.read_at(length, offset)

    def close(self) -> None:
        if self.file is not None:
            self.file.close()
            self.name = self.file = None
