"""Warehouse build history, which also acts as a lock against concurrent builds."""

import threading
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from rowtide.functions.times import utc_now
from rowtide.sources.files import Files

HEARTBEAT_SECONDS = 30


class BuildInProgress(RuntimeError):
    """Another build is writing to the same warehouse."""


class BuildHistory:
    """Tracks numbered builds under `_builds`. The first build to claim a number owns it.

    A running build refreshes a heartbeat file. A killed build is considered abandoned once that
    file is older than `lease_seconds`, so stale locks never need manual cleanup.
    """

    def __init__(self, spark: SparkSession, warehouse: str, lease_seconds: float = 300):
        self._folder = f"{warehouse}/_builds"
        self._files = Files(spark, warehouse)
        self._lease_seconds = lease_seconds

    def latest(self) -> dict:
        """Return the latest build record.

        It contains `number`, `status`, `started_at`, `finished_at`, `steps` and `error`. The status
        is "idle" before the first build, then "running", "success", "error" or "abandoned".
        """
        build_numbers = self._files.names(self._folder)
        if not build_numbers:
            return _new_record(0, "idle")
        build_dir = f"{self._folder}/{build_numbers[-1]}"
        record = self._files.read_json(f"{build_dir}/run.json") or _new_record(
            int(build_numbers[-1])
        )
        if record["status"] == "running":
            heartbeat_path = f"{build_dir}/heartbeat"
            liveness_path = (
                heartbeat_path if self._files.exists(heartbeat_path) else build_dir
            )
            if self._files.seconds_since_written(liveness_path) > self._lease_seconds:
                record["status"] = "abandoned"
        return record

    @contextmanager
    def run(self) -> Iterator[dict]:
        """Start a build and yield its record, which is saved on exit even if the block raises."""
        previous = self.latest()
        record = _new_record(previous["number"] + 1)
        build_dir = f"{self._folder}/{record['number']:08d}"
        if previous["status"] == "running" or not self._files.claim(
            f"{build_dir}/claim"
        ):
            raise BuildInProgress(f"a build is already running; see {self._folder}")

        finished = threading.Event()

        def write_heartbeats() -> None:
            while not finished.wait(HEARTBEAT_SECONDS):
                self._files.write_json(f"{build_dir}/heartbeat", utc_now().isoformat())

        record["started_at"] = utc_now().isoformat()
        self._files.write_json(f"{build_dir}/run.json", record)
        threading.Thread(target=write_heartbeats, daemon=True).start()
        try:
            yield record
        except BaseException as error:
            record.update(status="error", error=f"{type(error).__name__}: {error}")
            raise
        finally:
            finished.set()
            if record["status"] == "running":
                record["status"] = "success"
            record["finished_at"] = utc_now().isoformat()
            self._files.write_json(f"{build_dir}/run.json", record)


def _new_record(number: int, status: str = "running") -> dict:
    unset_fields = dict.fromkeys(["started_at", "finished_at", "error"])
    return {"number": number, "status": status, "steps": [], **unset_fields}
