"""Fault injection helpers that simulate a job crashing between writes."""

from __future__ import annotations

import pytest

from coread.storage.files import Folder


class SimulatedCrash(Exception):
    """Raised to simulate a job crash."""


def stop_before_every_commit(monkeypatch: pytest.MonkeyPatch) -> None:
    """Make every subsequent table load crash after writing its rows but before the commit makes them visible."""

    def crash(folder: Folder, name: str, text: str) -> None:
        raise SimulatedCrash("stopped before a commit")

    monkeypatch.setattr(Folder, "write_text", crash)


def stop_at_every_commit(monkeypatch: pytest.MonkeyPatch) -> None:
    """Make every subsequent table load commit successfully and then immediately crash the job."""
    original_write_text = Folder.write_text

    def write_and_crash(folder: Folder, name: str, text: str) -> None:
        original_write_text(folder, name, text)
        raise SimulatedCrash("stopped after a commit")

    monkeypatch.setattr(Folder, "write_text", write_and_crash)
