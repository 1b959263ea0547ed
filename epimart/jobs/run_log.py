"""Lease-based locking and step checkpointing for daily runs."""

import datetime as dt
import threading
import time
import uuid
from collections.abc import Callable
from contextlib import suppress
from dataclasses import asdict

from epimart.jobs.outcome import Step
from epimart.storage.journal import Journal
from epimart.storage.warehouse import Warehouse


class RunActive(RuntimeError):
    """Raised when another run holds the warehouse lease."""


class RunStopped(RuntimeError):
    """Raised when a run stops before a step as requested. A restart resumes from that step."""


class Lease:
    """Context manager that holds an exclusive lease on a warehouse for one run.

    A background heartbeat renews the lease. A killed run cannot release it, so it expires
    ``ttl_minutes`` after the last renewal, or can be acquired by force with ``take_over``. Jobs
    also renew it before publishing, so a run that has lost the lease fails before it commits.
    """

    def __init__(
        self, warehouse: Warehouse, take_over: bool = False, ttl_minutes: float = 15
    ) -> None:
        self._journal = Journal(warehouse.folder, "_runs/lease")
        self._holder = uuid.uuid4().hex
        self._take_over = take_over
        self._seconds = ttl_minutes * 60
        self._released = threading.Event()

    def __enter__(self) -> "Lease":
        def acquire(lease: dict) -> dict:
            if lease.get("until", 0) > time.time() and not self._take_over:
                raise RunActive(
                    "another run is active; if it is known to be dead, take over"
                )
            return self._held()

        self._journal.update(acquire)
        threading.Thread(target=self._keep_alive, daemon=True).start()
        return self

    def renew(self) -> None:
        """Extend the lease, or raise :class:`RunActive` if it was lost."""

        def extend(lease: dict) -> dict:
            if lease.get("holder") != self._holder:
                raise RunActive("another run has taken over")
            return self._held()

        self._journal.update(extend)

    def __exit__(self, *error) -> None:
        self._released.set()
        self._journal.update(
            lambda lease: {} if lease.get("holder") == self._holder else lease
        )

    def _keep_alive(self) -> None:
        with suppress(RunActive):
            while not self._released.wait(self._seconds / 3):
                self.renew()

    def _held(self) -> dict:
        return {"holder": self._holder, "until": time.time() + self._seconds}


class RunLog:
    """Checkpoint log of the completed steps for one run date.

    A run that did not reach :meth:`finish` resumes from its checkpoint. Once it has finished, a
    rerun of the same date starts from scratch so that it picks up a corrected delivery.
    """

    def __init__(
        self, warehouse: Warehouse, run_date: dt.date, stop_before: str | None = None
    ):
        self._journal = Journal(warehouse.folder, f"_runs/{run_date}")
        self._stop_before = stop_before
        state = self._journal.read()
        self._steps = {} if state.get("finished") else state.get("steps", {})

    def step(self, name: str, func: Callable[[], Step]) -> Step:
        """Return a step's checkpointed result. If there is none, run ``func`` and save it first."""
        if name not in self._steps:
            if name == self._stop_before:
                raise RunStopped(f"stopped before {name}")
            self._steps[name] = asdict(func())
            self._save(finished=False)
        return Step.from_dict(self._steps[name])

    def finish(self) -> None:
        """Mark the run as finished so that the next run for this date starts from scratch."""
        self._save(finished=True)

    def _save(self, finished: bool) -> None:
        self._journal.update(
            lambda _: {"steps": dict(self._steps), "finished": finished}
        )
