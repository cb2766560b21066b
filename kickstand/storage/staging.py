"""Crash-safe commits of staged files, so that a failed job leaves no partial write.

Spark's built-in overwrite deletes a partition before its replacement is in place. Here a job stages
its files, then writes a manifest of the renames that move them into the table and the replaced
files into `_history`. Any job that finds a pending manifest replays it, so a commit that has
started always completes.
"""

import json
import re
import uuid
from collections.abc import Callable, Sequence
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from kickstand.storage.files import Folder


class ConcurrentWriteError(RuntimeError):
    """Another job replaced the same files first. Nothing was committed; retry the operation."""


def retry_on_conflict(operation: Callable[[], Any], max_attempts: int = 5) -> Any:
    """Run an idempotent operation, retrying if another job replaces files it reads or rewrites."""
    for _ in range(max_attempts - 1):
        try:
            return operation()
        except ConcurrentWriteError:
            continue
        except (PySparkException, Py4JJavaError) as error:
            if not re.search("FILE_NOT_EXIST|FileNotFoundException", str(error)):
                raise
    return operation()


def new_staging_dir(table: str) -> str:
    return f"_staging/{table}/{uuid.uuid4().hex}"


def commit_staged_files(
    root: Folder, table: str, staging_dir: str, replaced_files: Sequence[str]
) -> None:
    """Replace a table's `replaced_files` with the files in `staging_dir`."""
    recover_pending_commits(root, table)
    if not all(root.exists(f"{table}/{file}") for file in replaced_files):
        raise ConcurrentWriteError(f"{table} has changed since it was read")
    commit_id = staging_dir.rpartition("/")[2]
    moves = [
        (f"{table}/{file}", f"_history/{table}/{commit_id}/{file}")
        for file in replaced_files
    ]
    if root.exists(table):
        moves += [
            (f"{staging_dir}/{file}", f"{table}/{file}")
            for file in _list_files(root, staging_dir)
        ]
    elif root.exists(staging_dir):
        moves.append((staging_dir, table))
    if len(moves) == 1:
        root.move(*moves[0])
    elif moves:
        root.create_text(f"_swaps/{table}/{commit_id}.json", json.dumps(moves))
        recover_pending_commits(root, table)


def recover_pending_commits(root: Folder, table: str) -> None:
    """Complete a table's pending commits by replaying their manifests."""
    for name in root.names(f"_swaps/{table}"):
        if name.endswith(".json"):
            pending_path = f"_swaps/{table}/{name}"
            committed_path = f"_history/{table}/{name}"
            for move in json.loads(
                _read_with_fallback(root, pending_path, committed_path)
            ):
                root.ensure_moved(*move)
            root.ensure_moved(pending_path, committed_path)


def _read_with_fallback(root: Folder, path: str, fallback_path: str) -> bytes:
    try:
        return root.read_bytes(path)
    except Py4JJavaError:
        return root.read_bytes(fallback_path)


def _list_files(root: Folder, folder: str) -> list[str]:
    files = []
    for name in root.names(folder):
        if "=" in name:
            files += [
                f"{name}/{file}" for file in _list_files(root, f"{folder}/{name}")
            ]
        elif name != "_SUCCESS":
            files.append(name)
    return files
