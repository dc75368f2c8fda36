"""Fault injection helpers that fail a job between writing an output's files and committing them."""

from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

import pytest

from gridform.sources.files import HadoopPath


@contextmanager
def stopped_before_committing(output: str) -> Iterator[None]:
    """Inject a failure at the commit of the named output and assert that the block raises it."""
    original_create_text = HadoopPath.create_text

    def create_text_or_fail(path: HadoopPath, text: str) -> None:
        if f"/{output}/" in str(path):
            raise RuntimeError("made-up stop")
        original_create_text(path, text)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="made-up stop"
    ):
        patch.setattr(HadoopPath, "create_text", create_text_or_fail)
        yield


def list_committed_versions(output_dir: str) -> set[str]:
    """All committed versions in an output folder, like ``history/v00000001``."""
    commit_files = Path(output_dir).glob("*/*/_commit.json")
    return {str(path.parent.relative_to(output_dir)) for path in commit_files}
