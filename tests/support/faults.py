"""Fault injection helpers for interrupting a job and inspecting its partial output."""

from pathlib import Path

from pixelloom.sources.tables import SnapshotTable, Table


class Stopped(Exception):
    """Raised to simulate the application being killed."""


def inject_commit_failure(monkeypatch, should_fail) -> list[str]:
    """Fail the first commit for which ``should_fail(path, commit_number)`` is true.

    The failure occurs after the rows are staged but before they are published.
    Return a list that receives the table's path when the commit fails.
    """
    failed_paths = []

    def wrap_publish(publish):
        def publish_or_fail(table, staged, commit_number):
            if failed_paths or not should_fail(table.path, commit_number):
                return publish(table, staged, commit_number)
            failed_paths.append(table.path)
            raise Stopped(table.path)

        return publish_or_fail

    for table_cls in (Table, SnapshotTable):
        monkeypatch.setattr(table_cls, "_publish", wrap_publish(table_cls._publish))
    return failed_paths


def list_completed_commits(root_dir) -> list[Path]:
    commit_dirs = (marker.parent for marker in Path(root_dir).rglob("_SUCCESS"))
    return sorted(
        commit for commit in commit_dirs if not commit.name.startswith("_unfinished")
    )
