"""File I/O for both the driver and executors, on any filesystem that Arrow supports.

Spark's own readers skip empty files and names starting with an underscore, and Spark cannot write
raw bytes to a given file name. Landing-zone processing needs both capabilities.
"""

import json
import posixpath
import sys
import uuid
from collections.abc import Iterable
from typing import Any
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def join(base_path: str, *names: str) -> str:
    """Join path segments onto ``base_path``."""
    return "/".join((base_path.rstrip("/"), *names))


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    scheme, _, rest = uri.partition(":")
    if uri.startswith("/"):
        return fs.LocalFileSystem(), uri
    if scheme == "file":
        return fs.LocalFileSystem(), "/" + rest.lstrip("/")
    return fs.FileSystem.from_uri(
        f"{_ARROW_SCHEMES.get(scheme, scheme)}:{quote(rest, safe='/:@')}"
    )


def is_folder(uri: str) -> bool | None:
    """Return whether the path is a directory, or None if it does not exist."""
    filesystem, path = _resolve_filesystem(uri)
    file_type = filesystem.get_file_info(path).type
    return (
        None
        if file_type == fs.FileType.NotFound
        else file_type == fs.FileType.Directory
    )


def list_folder(uri: str) -> list[tuple[str, bool]]:
    """List a directory as sorted ``(name, is_dir)`` pairs. Return an empty list if it does not exist."""
    filesystem, path = _resolve_filesystem(uri)
    entries = filesystem.get_file_info(fs.FileSelector(path)) if is_folder(uri) else []
    return sorted(
        (entry.base_name, entry.type == fs.FileType.Directory) for entry in entries
    )


def open_file(uri: str) -> pa.NativeFile:
    """Open a file as a seekable binary stream."""
    filesystem, path = _resolve_filesystem(uri)
    return filesystem.open_input_file(path)


def write_file(uri: str, blocks: Iterable[bytes]) -> None:
    """Write to a hidden temp file, then rename it, so failed or speculative tasks never leave a partial target file."""
    filesystem, path = _resolve_filesystem(uri)
    parent_dir = posixpath.dirname(path)
    filesystem.create_dir(parent_dir)
    temp_path = f"{parent_dir}/.{uuid.uuid4().hex}.draft"
    with filesystem.open_output_stream(temp_path, compression=None) as sink:
        for block in blocks:
            sink.write(block)
    filesystem.move(temp_path, path)


def write_json(uri: str, document: Any) -> None:
    """Write a small JSON document."""
    write_file(uri, [json.dumps(document, ensure_ascii=False).encode()])


def read_json(uri: str) -> Any:
    """Read a small JSON document, or return None if the file does not exist."""
    try:
        with open_file(uri) as source:
            return json.loads(source.read())
    except FileNotFoundError:
        return None
