"""Completion markers that let a restarted job detect which of its outputs are already complete."""

import hashlib
from collections.abc import Sequence

from jsoncells.sources import filesystem
from jsoncells.sources.tables import KeyedTable


class CompletionMarker:
    """An empty, hidden directory in ``table`` that records the version at which a job finished writing it.

    Its name is a hash of the job's ``arguments`` and the metadata of the files under its input and output
    ``paths``. The marker therefore matches only the same job, and only while those files are unchanged.
    """

    def __init__(self, table: KeyedTable, arguments: Sequence, paths: Sequence[str]):
        self.table = table
        self.arguments = arguments
        self.paths = paths

    def version(self) -> int | None:
        """Return the version marked complete for the current state of the files, or ``None``."""
        return max(
            map(int, filesystem.list_names(self.table.spark, self._folder())),
            default=None,
        )

    def set(self, version: int) -> None:
        """Mark the table as written at ``version``."""
        filesystem.make_folder(self.table.spark, f"{self._folder()}/{version:d}")

    def _folder(self) -> str:
        file_stats = [
            (path, filesystem.list_file_stats(self.table.spark, path))
            for path in self.paths
        ]
        digest = hashlib.sha256(repr((self.arguments, file_stats)).encode()).hexdigest()
        return f"{self.table.path}/_progress/{digest}"
