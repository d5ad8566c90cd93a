"""Files that tasks write to and read from the shared work folder, on any file system that Arrow knows.

Every attempt of a task writes under a name of its own.  The rows that it
returns name its files, so files of lost or repeated attempts are never read.
"""

from __future__ import annotations

import uuid

from pyarrow import fs


def _locate(path: str) -> tuple[fs.FileSystem, str]:
    if "://" in path:
        return fs.FileSystem.from_uri(path)
    return fs.LocalFileSystem(), path.removeprefix("file:")


def create(folder: str, ending: str):
    """A new file for writing, and its path."""
    path = f"{folder}/{uuid.uuid4().hex}{ending}"
    system, place = _locate(path)
    system.create_dir(place.rpartition("/")[0], recursive=True)
    return system.open_output_stream(place, compression=None), path


def read(path: str):
    """The file for reading, from its start or any place."""
    system, place = _locate(path)
    return system.open_input_file(place)
