"""Files that tasks write to and read from the shared folder, by path or URI."""

from __future__ import annotations

import re
import uuid

import pyarrow as pa
from pyarrow import fs


def _resolve(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", path))


def new_file(folder: str, ending: str) -> str:
    """A name that no other attempt of any task uses; files of lost attempts are never listed anywhere."""
    return f"{folder}/{uuid.uuid4().hex}{ending}"


def open_output(path: str) -> pa.NativeFile:
    system, name = _resolve(path)
    system.create_dir(name.rpartition("/")[0], recursive=True)
    return system.open_output_stream(name, compression=None, buffer_size=1 << 20)


def open_input(path: str) -> pa.NativeFile:
    system, name = _resolve(path)
    return system.open_input_file(name)
