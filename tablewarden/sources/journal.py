"""An append-only journal of small records for coordinating processes without locks or a server."""

import json
import uuid
from bisect import bisect_left
from typing import Any

from tablewarden.sources.files import Folder


class WriteConflictError(RuntimeError):
    """Another writer changed the state after it was read."""


class Journal:
    """A log of atomically created, write-once JSON files, numbered consecutively from 1.

    Appending after the last entry read is therefore a compare-and-set. Entries are never deleted, because a stalled
    writer could otherwise reuse a sequence number.
    """

    def __init__(self, folder: Folder, rel_path: str):
        self._folder = folder
        self._relative = rel_path
        self._known = 0

    def last_number(self) -> int:
        """Return the latest entry number, or 0 if empty. Uses exponential search to avoid listing the directory."""
        low, step = self._known, 1
        while self._has(low + step):
            low, step = low + step, 2 * step
        self._known = last = low + bisect_left(
            range(low + 1, low + step), True, key=lambda n: not self._has(n)
        )
        return last

    def read(self, number: int) -> dict[str, Any]:
        """Read an entry's record. Number 0 represents the initial state and returns an empty dict."""
        return (
            json.loads(self._folder.read_text(self._name(number)))["record"]
            if number
            else {}
        )

    def append(self, base_number: int, record: dict[str, Any]) -> int:
        """Write the entry after ``base_number`` and return its number. Raises ``WriteConflictError`` if it is taken."""
        path = self._name(base_number + 1)
        payload = json.dumps({"attempt": uuid.uuid4().hex, "record": record}, indent=1)
        # A store can report a failure even though the write succeeded, e.g. when the response is lost.
        if (
            not self._folder.create_once(path, payload)
            and self._folder.read_text(path) != payload
        ):
            raise WriteConflictError(
                f"{self._folder / self._relative} has changed since its entry {base_number} was read"
            )
        return base_number + 1

    def _has(self, number: int) -> bool:
        return self._folder.exists(self._name(number))

    def _name(self, number: int) -> str:
        return f"{self._relative}/{number:012d}.json"
