"""Publish multiple outputs atomically without deleting or overwriting existing files.

Each run writes to a new subfolder such as ``v00000003-run-1f2e3d4c`` and commits by creating an
empty ``_COMMITTED`` marker there. Readers resolve each output to the latest committed subfolder
that contains it, so they never see a partial run, and a failed run leaves the previous outputs
current. Only one job may write to a folder at a time. Cleanup of superseded subfolders is left to
the owner's retention policy.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Iterator, Mapping
from functools import partial

from pyspark.sql import SparkSession

from cellcohort.runtime import make_temp_path, run_concurrently
from cellcohort.sources import files

Writer = Callable[[str], None]

COMMIT_MARKER = "_COMMITTED"
VERSION_PATTERN = re.compile(r"v(?P<number>\d{8})-(?P<tag>\w+)-[0-9a-f]{8}")


def version_number(path: str) -> int:
    """Return the version number of the output at ``path``."""
    return int(VERSION_PATTERN.fullmatch(path.split("/")[-2])["number"])


class VersionedFolder:
    """Manages committed outputs under ``root``, by default a new path in the shared folder."""

    def __init__(self, spark: SparkSession, root: str | None = None) -> None:
        self.spark = spark
        self.root = str(root).rstrip("/") if root else make_temp_path(spark, "output")
        self._listings: dict[str, list[str]] = {}
        self._versions = sorted(
            filter(VERSION_PATTERN.fullmatch, self._names_in(self.root))
        )

    def commit(self, writers: Mapping[str, Writer], tag: str = "run") -> None:
        """Call each writer with its output path, then publish all outputs atomically."""
        last = (
            int(VERSION_PATTERN.fullmatch(self._versions[-1])["number"])
            if self._versions
            else 0
        )
        version = f"v{last + 1:08d}-{tag}-{uuid.uuid4().hex[:8]}"
        if not VERSION_PATTERN.fullmatch(version):
            raise ValueError(
                f"A tag may hold only letters, digits and '_', not {tag!r}"
            )
        folder = f"{self.root}/{version}"
        run_concurrently(
            self.spark,
            [partial(writer, f"{folder}/{name}") for name, writer in writers.items()],
        )
        files.create_marker(self.spark, f"{folder}/{COMMIT_MARKER}")
        self._listings[folder] = [*writers, COMMIT_MARKER]
        self._versions.append(version)

    def history(self, *names: str) -> Iterator[str]:
        """Yield the paths of the named outputs, newest first.

        An output directly under the root is treated as the oldest version, so unversioned folders
        of tables can be read in the same way as versioned ones.
        """
        for version in self._committed():
            yield from self._paths_in(f"{self.root}/{version}", names)
        yield from self._paths_in(self.root, names)

    def find(self, name: str) -> str | None:
        """Return the path of the latest output with this name, or ``None`` if there is none."""
        return next(self.history(name), None)

    def tags(self, *names: str) -> Iterator[str]:
        """Yield commit tags, newest first, optionally only for runs that wrote any of ``names``."""
        for version in self._committed():
            if not names or self._paths_in(f"{self.root}/{version}", names):
                yield VERSION_PATTERN.fullmatch(version)["tag"]

    def _committed(self) -> Iterator[str]:
        for version in reversed(self._versions):
            if COMMIT_MARKER in self._names_in(f"{self.root}/{version}"):
                yield version

    def _paths_in(self, folder: str, names: tuple[str, ...]) -> list[str]:
        return [f"{folder}/{name}" for name in names if name in self._names_in(folder)]

    def _names_in(self, folder: str) -> list[str]:
        if folder not in self._listings:
            self._listings[folder] = files.list_folder(self.spark, folder)
        return self._listings[folder]
