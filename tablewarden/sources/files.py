"""Listing and publishing datasets on any file system that Spark can write to."""

import os
import posixpath
import re
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import closing, contextmanager
from pathlib import PurePosixPath

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, regexp_replace, url_decode

from tablewarden.plans.checkpoints import new_work_folder
from tablewarden.plans.parallel import run_parallel

SUPERSEDED_DIR = "_superseded"
# Renames are I/O-bound, so many can run concurrently.
MAX_CONCURRENT_MOVES = 32

# URI schemes of stores without atomic directory renames. This session setting overrides the default list.
OBJECT_STORES_SETTING = "spark.tablewarden.objectStoreSchemes"
_DEFAULT_OBJECT_STORE_SCHEMES = (
    "abfs,abfss,cos,cosn,gs,obs,oci,oss,s3,s3a,s3n,swift,wasb,wasbs"
)
_CONDITIONAL_CREATE = "fs.option.create.conditional.overwrite"

_VISIBLE_GLOB = "[^_.]*"
# Checksums and incomplete uploads. Spark itself skips names that start with "_" or ".".
_NON_DATA_FILE_PATTERN = (
    r"(?i)\.(crc|md5|sha1|sha256|tmp|temp|partial|inprogress)(/|\z)"
)


class Folder:
    """A directory on a Hadoop file system. Methods take paths relative to it.

    An ``object_store`` writes individual files atomically but has no atomic directory rename. Common object stores are
    detected by URI scheme.
    """

    def __init__(self, spark: SparkSession, path: str, object_store: bool = False):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._fs = self._locate("").getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        schemes = spark.conf.get(
            OBJECT_STORES_SETTING, _DEFAULT_OBJECT_STORE_SCHEMES
        ).split(",")
        self.is_object_store = object_store or self._fs.getUri().getScheme() in schemes

    def __truediv__(self, rel_path: str) -> str:
        return f"{self.path}/{rel_path}"

    def uri(self, rel_path: str) -> str:
        """Return the fully qualified URI, including the file system scheme."""
        return self._fs.makeQualified(self._locate(rel_path)).toUri().toString()

    def exists(self, rel_path: str = "") -> bool:
        return self._fs.exists(self._locate(rel_path))

    def file_bytes(self, rel_path: str) -> int | None:
        """The size of a file; none for a folder or a path that does not exist."""
        path = self._locate(rel_path)
        return self._fs.getFileStatus(path).getLen() if self._fs.isFile(path) else None

    def names(self, rel_path: str = "") -> list[str]:
        """Return the sorted names of a directory's non-hidden children, or an empty list if it is missing."""
        return list(self.names_from_last(rel_path))[::-1]

    def names_from_last(self, rel_path: str = "") -> Iterator[str]:
        """Iterate over the same entries as ``names`` in reverse order, fetching them lazily from the JVM."""
        # Unlike a plain listing, glob results are sorted.
        entries = self._fs.globStatus(
            self._hadoop_path(f"{escape_glob(self / rel_path)}/*")
        )
        names = (
            entries[index].getPath().getName()
            for index in reversed(range(len(entries)))
        )
        return (name for name in names if not name.startswith(("_", ".")))

    def matching(self, pattern: str) -> list[str]:
        """Return the sorted paths that match a glob such as ``2026/*/items.csv``."""
        depth = pattern.count("/") + 1
        return [
            "/".join(entry.getPath().toString().split("/")[-depth:])
            for entry in self._glob(pattern)
        ]

    def has_match(self, pattern: str) -> bool:
        return len(self._glob(pattern)) > 0

    def holding(self, pattern: str) -> list[str]:
        """Recursively find the non-hidden subdirectories that contain a match for ``pattern``."""
        matched_dirs, dir_glob = set(), _VISIBLE_GLOB
        while self.has_match(dir_glob):
            matched_dirs |= {
                path.rsplit("/", pattern.count("/") + 1)[0]
                for path in self.matching(f"{dir_glob}/{pattern}")
            }
            dir_glob += f"/{_VISIBLE_GLOB}"
        return sorted(matched_dirs)

    def total_bytes(self, rel_path: str) -> int:
        """Return the total size in bytes of all files in a directory."""
        return self._fs.getContentSummary(self._locate(rel_path)).getLength()

    def move(self, source: str, target: str) -> None:
        """Rename a file or directory. Raises ``OSError`` if the target exists."""
        destination = self._locate(target)
        self._fs.mkdirs(destination.getParent())
        if self._fs.exists(destination) or not self._fs.rename(
            self._locate(source), destination
        ):
            raise OSError(f"cannot move {self / source} to {self / target}")

    def move_all(self, targets: Mapping[str, str]) -> None:
        """Rename files or directories in parallel. Failures are raised after all other moves have finished."""
        run_parallel(
            self.spark,
            targets,
            lambda source: self.move(source, targets[source]),
            at_once=MAX_CONCURRENT_MOVES,
        )

    def write_text(self, rel_path: str, text: str) -> None:
        """Create a small UTF-8 file. Fails if the file already exists."""
        self.write_bytes(rel_path, text.encode())

    def write_bytes(self, rel_path: str, content: bytes) -> None:
        with closing(self._fs.create(self._locate(rel_path), False)) as stream:
            stream.write(content)

    def read_text(self, rel_path: str) -> str:
        with closing(self._fs.open(self._locate(rel_path))) as stream:
            return stream.readAllBytes().decode()

    def create_once(self, rel_path: str, text: str) -> bool:
        """Atomically create a small file if it does not exist. Exactly one concurrent writer succeeds."""
        try:
            self._create_exclusively(rel_path, text.encode())
        except (OSError, Py4JJavaError):
            if self.exists(rel_path):
                return False
            raise
        return True

    def relative_path(self, file_uri: Column) -> Column:
        """Convert a Spark ``_metadata.file_path`` URI to a path relative to this directory."""
        depth = self._fs.makeQualified(self._locate("")).depth()
        encoded_path = regexp_replace(
            file_uri, rf"\A[^:]+:(//[^/]*)?(/[^/]+){{{depth}}}/", ""
        )
        return url_decode(F.replace(encoded_path, lit("+"), lit("%2B")))

    def _create_exclusively(self, rel_path: str, content: bytes) -> None:
        target = self._locate(rel_path)
        if self._fs.hasPathCapability(target, _CONDITIONAL_CREATE):
            with closing(
                self._fs.createFile(target)
                .recursive()
                .must(_CONDITIONAL_CREATE, "true")
                .build()
            ) as stream:
                stream.write(content)
            return
        with Stage(self) as stage:
            staging_path = f"{stage.root}/file"
            self.write_bytes(staging_path, content)
            self._fs.mkdirs(target.getParent())
            source, parent = (
                self._fs.resolvePath(path).toUri()
                for path in (self._locate(staging_path), target.getParent())
            )
            if source.getScheme() == "file":
                # A local rename would overwrite another writer's file, whereas a hard link fails if the target exists.
                os.link(source.getPath(), f"{parent.getPath()}/{target.getName()}")
            elif not self._fs.rename(self._locate(staging_path), target):
                raise OSError(f"cannot create {self / rel_path}")

    def _glob(self, pattern: str) -> Sequence:
        return (
            self._fs.globStatus(
                self._hadoop_path(f"{escape_glob(self.path)}/{pattern}")
            )
            or []
        )

    def _locate(self, rel_path: str):
        return self._hadoop_path(self / rel_path)


class ManagedFolders:
    """Allocates unique subdirectories of ``folder`` and restricts deletion to paths within them."""

    def __init__(self, folder: Folder):
        self._folder, self._made = folder, set()

    def new(self, prefix: str) -> str:
        self._made.add(name := prefix + uuid.uuid4().hex)
        return name

    def __contains__(self, rel_path: str) -> bool:
        return any(
            str(path) in self._made
            for path in (rel_path, *PurePosixPath(rel_path).parents)
        )

    def remove(self, rel_path: str) -> None:
        if rel_path not in self or ".." in rel_path.split("/"):
            raise ValueError(f"{self._folder / rel_path} was not made by this run")
        self._folder._fs.delete(self._folder._locate(rel_path), True)
        self._made.discard(rel_path)


class Stage:
    """A staging directory that hides datasets from readers until they are fully written.

    Use it as a context manager: write under ``stage / name``, then call ``publish``. Unpublished data is
    deleted on exit, so a failed write leaves the previous dataset intact and no partial output.
    """

    def __init__(self, folder: Folder):
        self.folder = folder
        self.id = uuid.uuid4().hex
        self.root = self.root_of(self.id)
        self._published: list[str] = []

    @staticmethod
    def root_of(stage_id: str) -> str:
        return f"_staging-{stage_id}"

    def __enter__(self) -> "Stage":
        return self

    def __exit__(self, *_exc_info) -> None:
        self._remove(self.root)

    def __truediv__(self, name: str) -> str:
        return self.folder / f"{self.root}/{name}"

    def names(self, name: str) -> list[str]:
        return self.folder.names(f"{self.root}/{name}")

    def write_text(self, name: str, text: str) -> None:
        self.folder.write_text(f"{self.root}/{name}", text)

    def publish(self, name: str, target: str, replace: bool = True) -> None:
        """Move a staged dataset to ``target``. Any replaced dataset is archived under ``_superseded`` for rollback."""
        backup_path = (
            self._set_aside(target) if replace and self.folder.exists(target) else None
        )
        try:
            self.folder.move(f"{self.root}/{name}", target)
        except Exception:
            if backup_path:
                self.folder.move(backup_path, target)
            raise
        self._published.append(target)

    def move_on(self, targets: Mapping[str, str]) -> None:
        """Move parts of a dataset published by this stage to their own target paths."""
        self.folder.move_all(targets)
        self._published += [
            target
            for source, target in targets.items()
            if posixpath.dirname(source) in self._published
        ]

    def withdraw(self, dataset: str) -> None:
        """Delete a dataset published by this stage. Raises ``ValueError`` for any other dataset."""
        self._remove(self._published.pop(self._published.index(dataset)))

    def _set_aside(self, dataset: str) -> str:
        """Archive a dataset. It must contain only part files, so that a mistyped path cannot move unrelated data."""
        if not all(
            name.startswith("part-") for name in self.folder.names_from_last(dataset)
        ):
            raise FileExistsError(
                f"{self.folder / dataset} holds more than the part files of one dataset"
            )
        backup_path = f"{SUPERSEDED_DIR}/{self.id}/{dataset}"
        self.folder.move(dataset, backup_path)
        return backup_path

    def _remove(self, rel_path: str) -> None:
        self.folder._fs.delete(self.folder._locate(rel_path), True)


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that ``path`` is matched literally."""
    return re.sub(r"([*?\[\]{}\\])", r"\\\1", str(path))


def output_folder(spark: SparkSession, path: str | None, purpose: str) -> Folder:
    """Return the folder at ``path``, defaulting to a new one in the session's shared checkpoint directory."""
    return Folder(spark, path or new_work_folder(spark, purpose))


@contextmanager
def publishing(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a hidden staging path and move its contents to ``path`` if the block succeeds."""
    parent, name = posixpath.split(str(path).rstrip("/"))
    with Stage(Folder(spark, parent or ".")) as stage:
        yield stage / name
        stage.publish(name, name)


def publish_text(lines_df: DataFrame, path: str) -> DataFrame:
    """Write a single column as a directory of UTF-8 text files, publish it once complete, and read it back."""
    with publishing(lines_df.sparkSession, path) as staging_path:
        lines_df.write.text(staging_path, compression="none", lineSep="\n")
    return lines_df.sparkSession.read.text(path, lineSep="\n").toDF(*lines_df.columns)


def publish_parquet(df: DataFrame, path: str) -> DataFrame:
    """Write a Parquet table, publish it once complete, and read it back."""
    with publishing(df.sparkSession, path) as staging_path:
        df.write.parquet(staging_path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def is_data_file(path: Column) -> Column:
    return ~path.rlike(_NON_DATA_FILE_PATTERN)


def list_data_files(folder: Folder, paths: list[str] | None = None) -> DataFrame:
    """Recursively list data files in ``folder`` or ``paths``, with relative ``path``, ``bytes`` and ``modified``."""
    reader = folder.spark.read.format("binaryFile").option("recursiveFileLookup", True)
    files_df = reader.load(folder.path if paths is None else paths)
    return files_df.select(
        folder.relative_path(col("_metadata.file_path")).alias("path"),
        col("length").alias("bytes"),
        col("modificationTime").alias("modified"),
    ).filter(is_data_file(col("path")))
