"""Pass arrays from one task to later ones through memory-mapped files in a directory mounted on all executors.

Spark copies a cached array through a socket into every Python task that reads it. Memory mapping avoids that copy.

This module is shipped to executors with the tasks that use it, so it imports nothing from the library.
"""

from __future__ import annotations

import mmap
import os
import pickle
import uuid
from collections.abc import Callable, Iterable, Iterator

# A file path and, for each value, its pickle without array data and the byte ranges of its out-of-band buffers.
MappedFile = tuple[str, list[tuple[bytes, list[tuple[int, int]]]]]

_ALIGNMENT = 64


def write_mapped_values(values: Iterable, folder: str) -> Iterator[MappedFile]:
    """Write the arrays in `values` to a new file and yield the metadata that `read_mapped_values` needs to load them."""
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, uuid.uuid4().hex)
    entries = []
    with open(path, "xb") as file:
        # An empty file cannot be memory-mapped.
        file.write(bytes(_ALIGNMENT))
        for value in values:
            buffers, byte_ranges = [], []
            entries.append(
                (pickle.dumps(value, 5, buffer_callback=buffers.append), byte_ranges)
            )
            for buffer in buffers:
                start = file.tell()
                byte_ranges.append((start, start + file.write(buffer.raw())))
                file.write(bytes(-file.tell() % _ALIGNMENT))
    yield path, entries


def read_mapped_values(files: Iterable[MappedFile]) -> Iterator:
    """Yield the values stored in `files`. Their arrays are memory-mapped and read-only."""
    for path, entries in files:
        with open(path, "rb") as file:
            content = memoryview(mmap.mmap(file.fileno(), 0, access=mmap.ACCESS_READ))
        for pickled_value, byte_ranges in entries:
            yield pickle.loads(
                pickled_value,
                buffers=[content[start:end] for start, end in byte_ranges],
            )


def revised(
    files: Iterable[MappedFile], change: Callable[[Iterable], Iterable], folder: str
) -> Iterator[MappedFile]:
    """Apply `change` to the stored tuples and yield the base file, followed by a new file with the updates.

    `change` must not modify the first item of any tuple, as those items stay in the base file.
    """
    files = list(files)
    yield files[0]
    yield from write_mapped_values(
        (value[1:] for value in change(as_revised(files))), folder
    )


def as_revised(files: Iterable[MappedFile]) -> Iterator[tuple]:
    """Read the tuples from a single file, or reassemble them from the base and update files that `revised` yields."""
    base_file, *update_files = files
    if not update_files:
        return read_mapped_values([base_file])
    return (
        (value[0], *updated_items)
        for value, updated_items in zip(
            read_mapped_values([base_file]), read_mapped_values(update_files)
        )
    )
