"""Inject a failure at a chosen point in a job to test recovery on rerun."""

from collections.abc import Iterator
from contextlib import contextmanager

import pytest

from spokehouse.sources.files import HadoopFileSystem

_STOP_MESSAGE = "stopped for the test"


@contextmanager
def stop_at_commit(path_part: str, committed: bool = False) -> Iterator[None]:
    """Inject and expect a failure when the block commits to a path containing ``path_part``.

    The failure occurs just before the write becomes visible, or just after if ``committed`` is true.
    """
    original_move = HadoopFileSystem.move

    def failing_move(fs: HadoopFileSystem, source: str, target: str) -> None:
        if committed or path_part not in target:
            original_move(fs, source, target)
        if path_part in target:
            raise RuntimeError(_STOP_MESSAGE)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match=_STOP_MESSAGE
    ):
        patch.setattr(HadoopFileSystem, "move", failing_move)
        yield
