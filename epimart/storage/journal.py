"""A small versioned JSON document, stored as an append-only log of immutable entries."""

import json
import threading
import uuid
from collections.abc import Callable

from epimart.storage.files import Folder


class Journal:
    """Durable, atomically updated state, such as the list of published tables.

    Updates use optimistic concurrency control. Each entry is staged in a hidden directory and then
    renamed to the next version number. A rename never replaces a non-empty directory, so when two
    writers race for a version, exactly one reads back its own entry; the other retries its update
    on top of that entry.
    """

    def __init__(self, folder: Folder, name: str) -> None:
        self._folder = folder
        self._name = name
        self._known = 0
        self._lock = threading.Lock()

    def read(self, version: int | None = None) -> dict:
        """Return the state at ``version`` (default: latest); empty before the first commit."""
        version = self._newest() if version is None else version
        return self._entry(version)["state"] if version else {}

    def update(self, update_fn: Callable[[dict], dict]) -> int:
        """Apply ``update_fn`` to the latest state, commit the result and return its version.

        ``update_fn`` may raise to abort the update.
        """
        with self._lock:
            while True:
                latest_version = self._newest()
                entry = {
                    "writer": uuid.uuid4().hex,
                    "state": update_fn(self.read(latest_version)),
                }
                staging_dir = f"{self._name}/_{entry['writer']}"
                self._folder.write_text(f"{staging_dir}/entry.json", json.dumps(entry))
                self._folder.rename(staging_dir, self._slot(latest_version + 1))
                if self._entry(latest_version + 1)["writer"] == entry["writer"]:
                    self._known = latest_version + 1
                    return latest_version + 1

    def _newest(self) -> int:
        """Find the latest version by exponential search.

        Versions are contiguous, so no directory listing is needed.
        """
        version, step = self._known, 1
        while step:
            if self._folder.exists(self._slot(version + step)):
                version, step = version + step, step * 2
            else:
                step //= 2
        self._known = version
        return version

    def _entry(self, version: int) -> dict:
        return json.loads(self._folder.read_text(f"{self._slot(version)}/entry.json"))

    def _slot(self, version: int) -> str:
        return f"{self._name}/{version:08d}"
