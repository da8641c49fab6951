"""Files that tasks write to and read from the shared file system."""

import hashlib
import json
from collections.abc import Mapping
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow import fs

from ridgemill.sources.folders import Location

_MAGIC = b"RMARRAY1"
_ALIGNMENT = 8


class NewFile:
    """A file that gets its name only once it is whole, so a lost task leaves no part of one.

    Named by ``digest``, the file of a retried task replaces its twin instead of joining it.
    """

    def __init__(self, folder: Location):
        self._files, root = folder.open()
        self._folder = root + folder.path
        self._files.create_dir(self._folder)
        self._draft = f"{self._folder}/.{uuid4().hex}.open"
        self._stream = self._files.open_output_stream(
            self._draft, None, buffer_size=1 << 20
        )
        self._hash = hashlib.sha256()
        self.size = 0

    def write(self, data: bytes | memoryview) -> int:
        """Append ``data`` and return where it begins."""
        self._stream.write(data)
        self._hash.update(data)
        self.size += len(data)
        return self.size - len(data)

    @property
    def digest(self) -> str:
        return self._hash.hexdigest()[:24]

    def publish(self, name: str) -> str:
        self._stream.close()
        self._files.move(self._draft, f"{self._folder}/{name}")
        return name


def open_file(folder: Location, name: str) -> pa.NativeFile:
    """A file for range reads. It is memory-mapped wherever the file system is mounted."""
    files, root = folder.open()
    path = f"{root}{folder.path}/{name}"
    if isinstance(files, fs.LocalFileSystem):
        return pa.memory_map(path)
    return files.open_input_file(path)


def write_arrays(file: NewFile, arrays: Mapping[str, np.ndarray]) -> None:
    """Write a magic word, a header's length, the header (JSON) and then each array, aligned."""
    header = json.dumps(
        [(name, a.dtype.str, len(a)) for name, a in arrays.items()]
    ).encode()
    file.write(_MAGIC + len(header).to_bytes(8, "little") + header)
    for array in arrays.values():
        file.write(bytes(-file.size % _ALIGNMENT))
        file.write(np.ascontiguousarray(array).view(np.uint8).data)


def map_arrays(folder: Location, name: str) -> dict[str, np.ndarray]:
    """The arrays of a file as views of its mapping, which lasts as long as any of them."""
    content = open_file(folder, name).read_buffer()
    if content[:8].to_pybytes() != _MAGIC:
        raise ValueError(f"{name} is not a file of arrays")
    offset = 16 + int.from_bytes(content[8:16], "little")
    arrays = {}
    for key, kind, length in json.loads(content[16:offset].to_pybytes()):
        offset += -offset % _ALIGNMENT
        arrays[key] = np.frombuffer(content, kind, length, offset)
        offset += arrays[key].nbytes
    return arrays


def add_key_prefix(
    prefix: str, arrays: Mapping[str, np.ndarray]
) -> dict[str, np.ndarray]:
    return {f"{prefix}/{name}": array for name, array in arrays.items()}


def select_by_prefix(
    prefix: str, arrays: Mapping[str, np.ndarray]
) -> dict[str, np.ndarray]:
    """The arrays that were ``nested`` under a prefix."""
    start = f"{prefix}/"
    return {
        name.removeprefix(start): a
        for name, a in arrays.items()
        if name.startswith(start)
    }
