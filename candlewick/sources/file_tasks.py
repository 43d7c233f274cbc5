"""Executor-side operations on individual files, using PyArrow file systems.

Characters that Spark's readers could misread, depending on the locale, or treat as a hidden-file
prefix are percent-encoded on disk. This also prevents path traversal outside the root. Encoded
names that exceed the file name length limit are split across subfolders.
"""

import posixpath
import re
import sys
import uuid
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle

Batches = Iterator[pa.RecordBatch]

# Separates the parts of a long name. Unambiguous because encoded names never contain a plus sign.
NAME_PART_SEPARATOR = "+/+"
MAX_NAME_PART_CHARS = 240
CONCURRENT_WRITES = 8

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def resolve_file_system(root: str) -> tuple[fs.FileSystem, str]:
    """Resolve an absolute Hadoop path to a PyArrow file system and a path within it."""
    return fs.FileSystem.from_uri(quote(re.sub(r"^s3[an]:", "s3:", root), safe="/:@"))


@contextmanager
def new_file(system: fs.FileSystem, path: str) -> Iterator[pa.NativeFile]:
    """Write a file atomically via a temporary file, so task retries are safe."""
    temp_path = f"{posixpath.dirname(path)}/.{uuid.uuid4().hex}.draft"
    with system.open_output_stream(
        temp_path, compression=None, buffer_size=2**16
    ) as stream:
        yield stream
    system.move(temp_path, path)


def _encode_path(path: str) -> str:
    """Percent-encode special characters and any dot, underscore or slash that starts a segment."""
    encoded = re.sub(
        r"(?<![^/])[._/]|/$", lambda match: f"%{ord(match[0]):02X}", quote(path)
    )
    # Split long names from the end so the file keeps its extension.
    return re.sub(
        rf"(?<=[^/])(?=([^/]{{{MAX_NAME_PART_CHARS}}})+(/|$))",
        NAME_PART_SEPARATOR,
        encoded,
    )


def save_files(root: str, batches: Batches) -> Batches:
    """Write each row's `content` to its `file_path`, if not null, and yield the other columns."""
    filesystem, base_path = resolve_file_system(root)

    def write_file(target_path: str, content: pa.Scalar) -> None:
        with new_file(filesystem, target_path) as stream:
            stream.write(content.as_buffer())

    with ThreadPoolExecutor(CONCURRENT_WRITES) as pool:
        for batch in batches:
            rows = zip(batch["file_path"].to_pylist(), batch["content"], strict=True)
            files = {
                f"{base_path}/{_encode_path(path)}": content
                for path, content in rows
                if path is not None
            }
            list(pool.map(filesystem.create_dir, set(map(posixpath.dirname, files))))
            list(pool.map(write_file, files, files.values()))
            yield batch.drop_columns("content")


def list_overlooked(root: str, recursive: bool, batches: Batches) -> Batches:
    """Expand each folder in the `(path, size, modified_at)` rows into its entries, omitting the
    non-empty, non-hidden files that Spark's file sources already discover.

    Folders have a null size, and the root's path is "". One listing is held in memory at a time.
    """
    filesystem, base_path = resolve_file_system(root)
    for batch in batches:
        yield batch.filter(batch["size"].is_valid())
        pending_folders = batch["path"].filter(batch["size"].is_null()).to_pylist()
        while pending_folders:
            entries = []
            for info in filesystem.get_file_info(
                fs.FileSelector(base_path + pending_folders.pop())
            ):
                path = info.path[len(base_path) :]
                if recursive and not info.is_file:
                    pending_folders.append(path)
                elif not info.size or re.search(r"/(\.|_[^/=]*(/|$))", path):
                    entries.append(
                        {"path": path, "size": info.size, "modified_at": info.mtime}
                    )
            if entries:
                yield pa.RecordBatch.from_pylist(entries, batch.schema)
