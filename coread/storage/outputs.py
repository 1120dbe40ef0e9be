"""Output directories for a run that can be interrupted and then resumed by any process."""

from __future__ import annotations

from collections.abc import Sequence

from coread.storage.files import Folder


class JobOutputs:
    """A job's output directories, in write order. The job is complete once the last has a ``_SUCCESS`` marker.

    Before writing, a job creates ownership markers for its outputs in the run directory. A retry of the
    same run deletes the outputs it owns and rewrites them at the same paths. An existing directory without
    an ownership marker raises an error and is left untouched. Each run assumes a single writer at a time.
    """

    def __init__(self, parent: Folder, names: Sequence[str]) -> None:
        self._folders = {name: parent / name for name in names}
        self._last = parent / names[-1]

    def paths(self) -> dict[str, str]:
        return {name: folder.path for name, folder in self._folders.items()}

    def is_finished(self) -> bool:
        return self._last.is_marked()

    def begin(self) -> dict[str, str]:
        """Claim the outputs, delete partial results from earlier attempts, and return the paths to write to."""
        if self.is_finished():
            raise FileExistsError(f"{self._last.path} is already finished")
        unowned_paths = [
            folder.path
            for folder in self._folders.values()
            if folder.exists() and not folder.is_on_record()
        ]
        if unowned_paths:
            raise FileExistsError(
                f"this run did not make {', '.join(unowned_paths)}, and will not replace it"
            )
        for folder in self._folders.values():
            folder.claim_on_record().discard()
        return self.paths()
