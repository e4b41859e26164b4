"""One writer at a time for a table in a shared folder.

The lock is the name of a single small file, ``_writer/<number>_<owner>_<expiry>_<stage>``.
Taking the lock, renewing it and giving it back each rename that file, which
succeeds for one writer only and fails for everyone who knew an older name. The
number goes up with every writer and is never used again. A writer that was
suspended while others went on therefore finds out at its next step, whatever
they did meanwhile.

``stage`` names the staged partitions that are being copied into the table. It
stays in the name when a writer crashes, so that the next one knows which copy
to finish. Writers' clocks may differ by less than the lease.
"""

from __future__ import annotations

import threading
import time
import uuid

from pyspark.sql import SparkSession

from almanac.sources import files

LOCK_DIR = "_writer"
START, FREE, NO_STAGE = "start", "free", "none"
LEASE_SECONDS = 60
WAIT_SECONDS = 3600


class TableLockedError(RuntimeError):
    """Another writer holds the table."""


class WriterLock:
    """Context manager that waits for the table's lock, keeps it renewed, and gives it back."""

    def __init__(self, spark: SparkSession, path: str, lease_seconds: float = LEASE_SECONDS,
                 wait_seconds: float = WAIT_SECONDS):
        self.spark, self.path, self.folder = spark, path, f"{path}/{LOCK_DIR}"
        self.lease_seconds, self.wait_seconds = lease_seconds, wait_seconds
        self.token = f"{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"
        self.number, self.name, self.stage = 0, "", NO_STAGE
        self.renaming, self.stopped = threading.Lock(), threading.Event()

    def _current(self) -> str:
        """The lock's file name; a folder without one gets its first.

        A name that changes while the folder is read can be missing from the
        list, so only the writer that creates the ``start`` file creates the lock.
        """
        for _ in range(40):
            names = files.list_files(self.spark, self.folder)
            held = [n for n in names if n != START]
            if held:
                return max(held, key=lambda n: int(n.partition("_")[0]))
            if not names and files.create_exclusive(self.spark, f"{self.folder}/{START}", ""):
                break
            time.sleep(0.05)
        first = f"0_{FREE}_0_{NO_STAGE}"
        files.create_exclusive(self.spark, f"{self.folder}/{first}", "")
        return first

    def _rename(self, old: str, number: int, owner: str, stage: str) -> bool:
        expiry = 0 if owner == FREE else int((time.time() + self.lease_seconds) * 1000)
        new = f"{number}_{owner}_{expiry}_{stage}"
        if new != old and not files.rename(self.spark, f"{self.folder}/{old}", f"{self.folder}/{new}"):
            return False
        self.number, self.name, self.stage = number, new, stage
        return True

    def __enter__(self) -> WriterLock:
        deadline = time.time() + self.wait_seconds
        while True:
            current = self._current()
            number, owner, expiry, stage = current.split("_", 3)
            if int(expiry) < time.time() * 1000 and self._rename(current, int(number) + 1, self.token, stage):
                threading.Thread(target=self._renew, daemon=True).start()
                return self
            if time.time() >= deadline:
                raise TableLockedError(f"{self.path} is being written by another job (lock {owner})")
            time.sleep(min(1.0, self.lease_seconds / 4))

    def _keep(self, stage: str | None = None, owner: str | None = None) -> bool:
        with self.renaming:
            return self._rename(self.name, self.number, owner or self.token, stage or self.stage)

    def _renew(self) -> None:
        while not self.stopped.wait(self.lease_seconds / 4):
            if not self._keep():
                return

    def copying(self, stage: str) -> None:
        """Record that ``stage`` is about to be copied into the table, with a whole lease ahead.

        Raises if another writer has taken over, whose rows the copy would undo.
        """
        if not self._keep(stage):
            raise TableLockedError(f"{self.path} was taken over by another job")

    def copied(self) -> None:
        """Record that the table holds all of the stage."""
        self.copying(NO_STAGE)

    def __exit__(self, *error: object) -> None:
        self.stopped.set()
        self._keep(owner=FREE)
