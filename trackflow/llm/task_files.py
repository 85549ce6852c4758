"""Files that tasks write and read themselves, in a folder that all executors share."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from posixpath import dirname

import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem


def _resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    """Arrow's file system for a path as Hadoop writes it."""
    if path.startswith("file:") or "://" not in path:
        return LocalFileSystem(use_mmap=True), path.removeprefix(
            "file://"
        ).removeprefix("file:")
    return FileSystem.from_uri(path.replace("s3a://", "s3://", 1))


@contextmanager
def create(path: str) -> Iterator[pa.NativeFile]:
    """Write a file that gets its name only once it is complete, so that a lost task leaves no half of one."""
    filesystem, location = _resolve_filesystem(path)
    draft = f"{dirname(location)}/_draft-{uuid.uuid4().hex}"
    filesystem.create_dir(dirname(location))
    with filesystem.open_output_stream(draft, compression=None) as stream:
        yield stream
    filesystem.move(draft, location)


def open_stream(path: str) -> pa.NativeFile:
    """Read a file from its start, decompressing it if its suffix names a compression."""
    filesystem, location = _resolve_filesystem(path)
    return filesystem.open_input_stream(location)


def memory_map_file(path: str) -> pa.Buffer:
    """A file's bytes: memory-mapped if its file system is mounted, otherwise fetched."""
    filesystem, location = _resolve_filesystem(path)
    with filesystem.open_input_file(location) as file:
        return file.read_buffer()
