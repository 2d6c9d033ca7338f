"""Commit protocol for replacing Parquet directories without exposing partially written files.

New directories are staged next to the table and are committed once their metadata file is written.
Each is then renamed into place, and the next writer completes any interrupted renames. Concurrent
writers are not supported.

A writer deletes only data that it wrote and has since replaced. Directories from earlier runs are
archived under `_retired`, where they can be restored or expired.
"""

import uuid
from dataclasses import dataclass

from pyspark.sql import SparkSession

from rowtide.sources.files import Files


@dataclass(frozen=True)
class StagedWrite:
    """The staging directory and commit metadata of a completed write."""

    folder: str
    note: dict


class StagingArea:
    """Stages writes to the table at `path` and moves their `new` contents to `destination`."""

    def __init__(self, spark: SparkSession, path: str, destination: str):
        parent, _, name = path.rpartition("/")
        self._files = Files(spark, path)
        self._destination = destination
        self._work = f"{parent}/_staging/{name}"
        self._retired = f"{parent}/_retired/{name}"
        self._own_write = None
        self._own_parts = set()

    def last(self) -> StagedWrite | None:
        for name in reversed(self._files.names(self._work)):
            if metadata := self._files.read_json(f"{self._work}/{name}/note.json"):
                return StagedWrite(f"{self._work}/{name}", metadata)
        return None

    def begin(self) -> str:
        """Return a new staging directory path that sorts after all existing ones."""
        existing_dirs = self._files.names(self._work)
        version = int(existing_dirs[-1].partition("-")[0]) + 1 if existing_dirs else 1
        return f"{self._work}/{version:010d}-{uuid.uuid4().hex[:8]}"

    def commit(self, staging_dir: str, metadata: dict) -> StagedWrite:
        """Commit the write in `staging_dir` and move its output into place."""
        write = StagedWrite(staging_dir, metadata)
        self._files.write_json(f"{staging_dir}/note.json", metadata)
        self._own_parts.update(self.finish(write))
        if self._own_write:
            self._files.remove_own(self._own_write)
        self._own_write = staging_dir
        return write

    def finish(self, write: StagedWrite) -> list[str]:
        """Move a write's pending directories into place and return their names."""
        pending_dirs = self._files.names(f"{write.folder}/new")
        for name in pending_dirs:
            target_path = f"{self._destination}/{name}"
            backup_path = None
            if self._files.exists(target_path):
                archive_path = (
                    f"{self._retired}/{write.folder.rpartition('/')[2]}/{name}"
                )
                backup_path = (
                    f"{write.folder}/old/{name}"
                    if name in self._own_parts
                    else archive_path
                )
                self._files.move(target_path, backup_path)
            try:
                self._files.move(f"{write.folder}/new/{name}", target_path)
            except BaseException:
                if backup_path and not self._files.exists(target_path):
                    self._files.move(backup_path, target_path)
                raise
            if backup_path and name in self._own_parts:
                self._files.remove_own(backup_path)
        return pending_dirs
