"""Atomic publishing and replacement of exports on file systems and object stores.

On a file system, the completed directory is renamed into place. Object stores have no atomic directory rename, so each
version is written to its own hidden directory and committed by a small manifest that lists its files::

    2026/07/01/items.csv/_version-<id>/part-00000.csv
    2026/07/01/items.csv/_manifests/000000000001.json

Readers use ``record.files`` from the highest-numbered manifest. Versions are never modified or deleted, so a read that
overlaps a replacement finishes on the version it started with, and files from aborted writes are never read.
"""

import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import AbstractContextManager, contextmanager, suppress
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tablewarden.sources.csv import read_csv
from tablewarden.sources.files import SUPERSEDED_DIR, Folder, Stage, escape_glob
from tablewarden.sources.journal import WriteConflictError, Journal

_MANIFESTS, _VERSION = "_manifests", "_version-"


class DraftHandle(NamedTuple):
    """The information another process needs to revoke a draft."""

    dataset: str
    version: str
    # Number of the manifest this draft will supersede; None for rename-based publishing.
    after: int | None


class Draft(NamedTuple):
    """An unpublished dataset version. Write its files to ``path``, then call ``publish``."""

    path: str
    ticket: DraftHandle
    publish: Callable[[], None]


def open_draft(folder: Folder, dataset: str) -> AbstractContextManager[Draft]:
    """Start a new version. With manifests, publishing raises ``WriteConflictError`` after a concurrent publish."""
    return (
        _open_manifest_draft if _uses_manifests(folder, dataset) else _open_rename_draft
    )(folder, dataset)


def publish_staged(stage: Stage, name: str, dataset: str) -> None:
    """Publish one of several datasets staged by a single job."""
    folder = stage.folder
    if not _uses_manifests(folder, dataset):
        return stage.publish(name, dataset)
    with _open_manifest_draft(folder, dataset) as draft:
        folder.move(
            f"{stage.root}/{name}", f"{dataset}/{_VERSION}{draft.ticket.version}"
        )
        draft.publish()


def revoke_draft(folder: Folder, handle: DraftHandle) -> bool:
    """Fence off a draft's writer at any step so it can no longer publish. Return whether the draft is current."""
    if handle.after is not None:
        manifests = _manifests(folder, handle.dataset)
        with suppress(WriteConflictError):
            manifests.append(handle.after, manifests.read(handle.after))
        return manifests.read(manifests.last_number()).get("version") == handle.version
    # Publishing takes two renames. Block the destination of the first and remove the source of the second.
    folder.create_once(f"{SUPERSEDED_DIR}/{handle.version}/{handle.dataset}", "")
    staging_dir = Stage.root_of(handle.version)
    if folder.exists(staging_dir):
        folder.move(
            staging_dir,
            f"{SUPERSEDED_DIR}/{handle.version}/_revoked-{uuid.uuid4().hex}",
        )
    return folder.exists(f"{handle.dataset}/{_VERSION}{handle.version}")


def current_paths(folder: Folder, dataset: str) -> list[str]:
    """Return the current version's paths for either publishing method, or an empty list if none is published."""
    manifests = _manifests(folder, dataset)
    if number := manifests.last_number():
        return [
            folder / f"{dataset}/{file}"
            for file in manifests.read(number).get("files", [])
        ]
    exists = (
        any(folder.names_from_last(dataset)) or folder.file_bytes(dataset) is not None
    )
    return [folder / dataset] if exists else []


def all_current_paths(folder: Folder) -> list[str]:
    """Return the paths to read recursively for the current versions of all datasets in ``folder``."""
    return [
        folder.path,
        *(
            path
            for dataset in folder.holding(_MANIFESTS)
            for path in current_paths(folder, dataset)
        ),
    ]


def published_paths(folder: Folder, dataset: str) -> list[str]:
    """Return the current version's paths, raising ``FileNotFoundError`` if the dataset is not published."""
    if paths := current_paths(folder, dataset):
        return paths
    raise FileNotFoundError(f"{folder / dataset} is not published")


def read_exports(
    folder: Folder, datasets: str | Iterable[str], schema: StructType | str
) -> DataFrame:
    """Read the current versions of one or more CSV exports with the given schema."""
    names = [datasets] if isinstance(datasets, str) else datasets
    return read_csv(
        folder.spark,
        [path for name in names for path in published_paths(folder, name)],
        schema,
    )


def unused_versions(folder: Folder) -> Iterator[str]:
    """Yield the directories of superseded and uncommitted versions for all datasets in ``folder``."""
    for dataset in folder.holding(f"{_VERSION}*/*"):
        manifests = _manifests(folder, dataset)
        current_dir = f"{dataset}/{_VERSION}{manifests.read(manifests.last_number()).get('version')}"
        yield from (
            path
            for path in folder.matching(f"{escape_glob(dataset)}/{_VERSION}*")
            if path != current_dir
        )


@contextmanager
def _open_rename_draft(folder: Folder, dataset: str) -> Iterator[Draft]:
    with Stage(folder) as stage:
        stage.write_text(f"rows/{_VERSION}{stage.id}", "")
        yield Draft(
            stage / "rows",
            DraftHandle(dataset, stage.id, None),
            lambda: stage.publish("rows", dataset),
        )


@contextmanager
def _open_manifest_draft(folder: Folder, dataset: str) -> Iterator[Draft]:
    manifests = _manifests(folder, dataset)
    version = uuid.uuid4().hex
    handle = DraftHandle(dataset, version, manifests.last_number())
    version_dir = _VERSION + version
    if folder.names(dataset):
        raise FileExistsError(
            f"{folder / dataset} holds files that were not published by manifest"
        )

    def publish() -> None:
        files = [
            f"{version_dir}/{file}" for file in folder.names(f"{dataset}/{version_dir}")
        ]
        manifests.append(handle.after, {"version": version, "files": files})

    yield Draft(folder / f"{dataset}/{version_dir}", handle, publish)


def _uses_manifests(folder: Folder, dataset: str) -> bool:
    return folder.is_object_store or folder.exists(f"{dataset}/{_MANIFESTS}")


def _manifests(folder: Folder, dataset: str) -> Journal:
    return Journal(folder, f"{dataset}/{_MANIFESTS}")
