"""Test helpers for producing messages to a file-backed topic and injecting stream failures."""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from footfall.sources.topics import FolderTopic
from tests.odd_tables import at_minute, write_table


class TopicProducer:
    """Write messages to a file-backed topic, one file per batch."""

    def __init__(self, folder: Path) -> None:
        folder.mkdir()
        self.folder = folder
        self.topic = FolderTopic(str(folder))
        self._files = 0
        self._offset = 0

    def add(self, rows: list[tuple], table: str = "topic_messages") -> None:
        """Write rows to a new file. Modification times increase so that streams read the files in order."""
        self._files += 1
        temp_path = self.folder / ".draft"
        write_table(temp_path, table, rows)
        os.utime(temp_path, (self._files, at_minute(self._files).timestamp()))
        temp_path.rename(self.folder / f"{self._files}.parquet")

    def send(self, *events: tuple[str, float]) -> None:
        """Publish one pageview message for each (project, minute) pair."""
        rows = []
        for project, minute in events:
            value = json.dumps(
                {"project": project, "page": "Home", "views": 1, "bytes": 10}
            )
            rows.append(
                (
                    b"Home",
                    value.encode(),
                    "views",
                    0,
                    self._offset,
                    at_minute(minute),
                    at_minute(minute),
                )
            )
            self._offset += 1
        self.add(rows)


@contextmanager
def crash_after(owner: object, method: str) -> Iterator[None]:
    """Patch the method to raise after it completes, and assert that the streaming query fails."""
    original = getattr(owner, method)

    def call_then_raise(*args: object) -> None:
        original(*args)
        raise RuntimeError("staged crash")

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(owner, method, call_then_raise)
        with pytest.raises(StreamingQueryException, match="staged crash"):
            yield
