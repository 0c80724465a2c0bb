"""Fault injection: fail a job immediately before or after a batch is committed."""

from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

import pytest

from ledgermatch.sources.folders import Folder


@contextmanager
def stopped_at_commit(
    state_dir: Path, number: int, published: bool = False
) -> Iterator[None]:
    """Inject a failure at commit `number` (zero-based) under `state_dir` and assert that the job reaches it."""
    original_publish = Folder.publish_text

    def publish_with_failure(folder: Folder, name: str, text: str) -> None:
        is_commit_log = folder.path.startswith(str(state_dir)) and folder.path.endswith(
            "/commits"
        )
        is_target = is_commit_log and int(name.partition(".")[0]) == number
        if published or not is_target:
            original_publish(folder, name, text)
        if is_target:
            raise OSError("simulated stop")

    with pytest.MonkeyPatch.context() as monkeypatch, pytest.raises(
        Exception, match="simulated stop"
    ):
        monkeypatch.setattr(Folder, "publish_text", publish_with_failure)
        yield
