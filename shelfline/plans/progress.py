"""Stage checkpoints for resuming failed runs, and a lease to prevent concurrent runs."""

import logging
import threading
import time
import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import date

from pyspark.sql import SparkSession

from shelfline.sources import files

log = logging.getLogger(__name__)

Stages = Mapping[str, Callable[[], None]]


class RunInProgressError(RuntimeError):
    """Raised when another run holds the lease on the same tables."""


@dataclass(frozen=True)
class RunLog:
    """Tracks run state using marker files in ``folder``, shared by all runs of an installation."""

    spark: SparkSession
    folder: str
    retries: int = 2
    retry_delay_seconds: float = 120
    lease_seconds: float = 600

    def finished_stages(self, run_date: date) -> list[str]:
        """Return the stages completed by the latest run for ``run_date``, in order."""
        checkpoint_path = self._record(run_date)
        if not files.exists(self.spark, checkpoint_path):
            return []
        return files.read_head(self.spark, checkpoint_path).decode().split()

    def run(self, run_date: date, stages: Stages, resume: bool = True) -> None:
        """Run ``stages`` in order, stopping at the first one that exhausts its retries.

        An incomplete run resumes at the failed stage. If the previous run completed or
        ``resume`` is false, all stages are run from the beginning.
        """
        with self._lease():
            finished = self.finished_stages(run_date) if resume else []
            if finished != list(stages)[: len(finished)] or len(finished) == len(
                stages
            ):
                finished = []
            files.write_marker(self.spark, self._record(run_date), "\n".join(finished))
            for name in list(stages)[len(finished) :]:
                self._attempt(name, stages[name])
                finished.append(name)
                files.write_marker(
                    self.spark, self._record(run_date), "\n".join(finished)
                )
                log.info("Stage %s of %s finished", name, run_date)

    def _record(self, run_date: date) -> str:
        return f"{self.folder}/finished/{run_date.isoformat()}"

    def _attempt(self, name: str, stage: Callable[[], None]) -> None:
        for _ in range(self.retries):
            try:
                return stage()
            except Exception:
                log.exception(
                    "Stage %s failed; retrying in %s s", name, self.retry_delay_seconds
                )
                time.sleep(self.retry_delay_seconds)
        return stage()

    @contextmanager
    def _lease(self) -> Iterator[None]:
        """Acquire a lease for this run, failing if another run holds an active one.

        Writing the marker before checking for others avoids relying on atomic file creation,
        which object stores lack. A heartbeat renews the lease, so it expires if the run is killed.
        """
        lease_dir = f"{self.folder}/leases"
        run_id = uuid.uuid4().hex
        stop_event = threading.Event()

        def renew_lease() -> None:
            while not stop_event.wait(self.lease_seconds / 4):
                files.write_marker(self.spark, f"{lease_dir}/{run_id}")

        files.write_marker(self.spark, f"{lease_dir}/{run_id}")
        try:
            marker_mtimes = files.modification_times(self.spark, lease_dir)
            expiry_cutoff = marker_mtimes.pop(run_id) - self.lease_seconds
            for name, renewed_at in marker_mtimes.items():
                if (
                    renewed_at > expiry_cutoff
                    and f"{name.removesuffix('.ended')}.ended" not in marker_mtimes
                ):
                    raise RunInProgressError(
                        f"Run {name} holds the lease in {lease_dir}. "
                        f"If it was killed, the lease lapses in {renewed_at - expiry_cutoff:.0f} s."
                    )
            threading.Thread(target=renew_lease, daemon=True).start()
            yield
        finally:
            stop_event.set()
            files.write_marker(self.spark, f"{lease_dir}/{run_id}.ended")
