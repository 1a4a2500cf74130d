"""Lease-based locking that allows only one active run per output folder."""

import logging
import os
import socket
import threading
import time
from collections.abc import Callable
from typing import Any

from tablewarden.sources.files import Folder
from tablewarden.sources.journal import WriteConflictError, Journal

log = logging.getLogger(__name__)

LeaseMetadata = dict[str, Any]
_JOURNAL_DIR = "_lease"


class LeaseHeldError(WriteConflictError):
    """Raised when another run holds the lease."""


class LeaseLostError(WriteConflictError):
    """Raised when this run's lease has expired and another run has acquired it."""


class Lease:
    """A context manager for an exclusive lease, held by at most one process at a time.

    Acquiring, renewing and releasing it each append to a journal. The number of the acquiring entry is the run's
    fencing token, ``fence``. A holder only appends directly after its own last entry, so once a new holder claims that
    position, all its further writes fail regardless of clock skew. Clocks only decide when a takeover may be attempted.

    The holder records pending operations as write-ahead intents in ``notes``. Any it has not dropped are inherited by
    later holders, flagged ``has_ended`` if it released the lease itself.
    """

    def __init__(
        self, folder: Folder, dead_after_seconds: float, heartbeat_seconds: float
    ):
        self._journal = Journal(folder, _JOURNAL_DIR)
        self._path = folder.path
        self._dead_after = dead_after_seconds
        self._heartbeat_seconds = heartbeat_seconds
        self._writing = threading.RLock()
        self._ending = threading.Event()
        self._heartbeat = threading.Thread(target=self._beat, daemon=True)
        self.fence = self._last_entry = 0
        self.notes: list[LeaseMetadata] = []

    @staticmethod
    def stored_notes(folder: Folder) -> list[LeaseMetadata]:
        """Read the intents from the latest journal entry without acquiring the lease."""
        journal = Journal(folder, _JOURNAL_DIR)
        return journal.read(journal.last_number()).get("notes", [])

    def __enter__(self) -> "Lease":
        self._last_entry = self._journal.last_number()
        latest_entry = self._journal.read(self._last_entry)
        if latest_entry.get("alive_until", 0) > time.time():
            raise LeaseHeldError(
                f"run {latest_entry['fence']} on {latest_entry['holder']} is active in {self._path}"
            )
        self.fence, self.notes = self._last_entry + 1, latest_entry.get("notes", [])
        try:
            self.renew()
        except LeaseLostError:
            raise LeaseHeldError(
                f"another run has just started in {self._path}"
            ) from None
        self._heartbeat.start()
        return self

    def __exit__(self, *_exc_info) -> None:
        self._ending.set()
        self._heartbeat.join()
        self.notes = [
            intent | {"has_ended": True} if intent["fence"] == self.fence else intent
            for intent in self.notes
        ]
        self._append(alive_until=0)

    def renew(self) -> None:
        """Extend the lease, or raise ``LeaseLostError`` if another run has acquired it."""
        self._append(alive_until=time.time() + self._dead_after)

    def note(self, **metadata: Any) -> None:
        """Persist an intent and renew the lease. Once this returns, the intent is visible to every later holder."""
        with self._writing:
            self.notes = [
                *self.notes,
                {"fence": self.fence, "has_ended": False, **metadata},
            ]
            self.renew()

    def drop_notes(self, predicate: Callable[[LeaseMetadata], bool]) -> None:
        """Drop intents matching ``predicate``. A new holder may still see them until the next journal entry is written."""
        with self._writing:
            self.notes = [intent for intent in self.notes if not predicate(intent)]

    def _append(self, alive_until: float) -> None:
        entry = {
            "fence": self.fence,
            "holder": f"{socket.gethostname()}/{os.getpid()}",
            "alive_until": alive_until,
        }
        with self._writing:
            try:
                self._last_entry = self._journal.append(
                    self._last_entry, entry | {"notes": self.notes}
                )
            except WriteConflictError:
                raise LeaseLostError(
                    f"another run has taken over from run {self.fence} in {self._path}"
                ) from None

    def _beat(self) -> None:
        while not self._ending.wait(self._heartbeat_seconds):
            try:
                self.renew()
            except LeaseLostError:
                return
            except Exception as error:
                log.warning(
                    "the lease of %s could not be renewed: %s", self._path, error
                )
