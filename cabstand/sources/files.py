"""Directory listing and other lightweight operations on any Hadoop-compatible file system.

The driver only handles names, sizes and single lines. Row data is always read and written by executors.
"""

from __future__ import annotations

import re
import shutil
from collections.abc import Callable, Iterator, Sequence
from contextlib import closing, contextmanager
from dataclasses import dataclass
from functools import reduce
from urllib.parse import quote, unquote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, replace, substring_index, url_decode, when

from cabstand.workspace import scratch_folder, unique_name

# Subfolder where replaced files are archived.
REPLACED_DIR = "_replaced"

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# This library's internal folders, plus Spark and Hadoop marker and sidecar files.
_INTERNAL_NAME_PATTERN = re.compile(
    rf"_staging_[0-9a-f]+|_journal|{REPLACED_DIR}"
    r"|_SUCCESS|_temporary|(_spark|_common)?_metadata|\.spark-staging.*|\..*\.crc"
)


@dataclass(frozen=True)
class Entry:
    """A file or a folder. The size of a folder is 0."""

    path: str
    is_folder: bool
    size: int

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]

    @property
    def is_skipped_by_spark(self) -> bool:
        """Whether this is a file that Spark's readers ignore, even when given its explicit path."""
        return not self.is_folder and (
            self.name.startswith(("_", ".")) or self.name.endswith("._COPYING_")
        )


class Folder:
    """A folder on a local disk, HDFS or an object store. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._settings = spark._jsparkSession.sessionState().newHadoopConf()
        self._new_path = self._java("org.apache.hadoop.fs.Path")
        root = self._new_path(path)
        self._system = root.getFileSystem(self._settings)
        self.path: str = self._system.makeQualified(root).toString().rstrip("/")

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    def _java(self, class_name: str):
        return getattr(self._spark._jvm, class_name)

    def _at(self, name: str):
        return self._new_path(self / name)

    @staticmethod
    def _visible(statuses) -> list[Entry]:
        entries = []
        for status in statuses or ():
            is_folder = status.isDirectory()
            entries.append(
                Entry(
                    status.getPath().toString(),
                    is_folder,
                    0 if is_folder else status.getLen(),
                )
            )
        return sorted(
            (e for e in entries if not _INTERNAL_NAME_PATTERN.fullmatch(e.name)),
            key=lambda e: e.path,
        )

    def exists(self, name: str = "") -> bool:
        return self._system.exists(self._at(name))

    def size(self, name: str) -> int:
        """Return the size of a file, or the total size of a subfolder, in bytes."""
        return self._system.getContentSummary(self._at(name)).getLength()

    def entries(self, name: str = "") -> list[Entry]:
        """List the direct children of this folder or its subfolder ``name``, excluding internal entries."""
        return (
            self._visible(self._system.listStatus(self._at(name)))
            if self.exists(name)
            else []
        )

    def partitions(self, name: str = "") -> dict[str | None, str]:
        """Map each partition value to its Hive-style ``column=value`` folder name."""
        partition_dirs = {
            entry.name.partition("=")[2]: entry.name
            for entry in self.entries(name)
            if "=" in entry.name
        }
        return {
            None if value == _NULL_PARTITION else unquote(value): folder
            for value, folder in partition_dirs.items()
        }

    def matching(self, pattern: str) -> list[Entry]:
        return self._visible(
            self._system.globStatus(
                self._new_path(f"{escape_glob(self.path)}/{pattern}")
            )
        )

    def first_line(self, name: str) -> str:
        """Return a file's first line, or an empty string if it has none. The codec is inferred from the extension."""
        path = self._at(name)
        codec = self._java("org.apache.hadoop.io.compress.CompressionCodecFactory")(
            self._settings
        ).getCodec(path)
        with closing(self._system.open(path)) as raw_stream:
            stream = (
                raw_stream if codec is None else codec.createInputStream(raw_stream)
            )
            reader = self._java("java.io.InputStreamReader")(stream, "UTF-8")
            with closing(
                self._java("java.io.BufferedReader")(reader)
            ) as buffered_reader:
                line = buffered_reader.readLine() or ""
        return line.removeprefix("\N{BYTE ORDER MARK}")

    def write_line(self, name: str, line: str) -> None:
        """Create a small file atomically by writing a temporary file and renaming it."""
        temp_name = f"{name}.unfinished"
        with closing(self._system.create(self._at(temp_name))) as stream:
            stream.write(line.encode())
        self.move(temp_name, name)

    def create(self, name: str = "") -> None:
        self._system.mkdirs(self._at(name))

    def move(self, name: str, new_name: str) -> None:
        """Rename an entry. Fails if the destination already exists."""
        if self.exists(new_name) or not self._system.rename(
            self._at(name), self._at(new_name)
        ):
            raise OSError(f"cannot move {self / name} to {self / new_name}")

    def resume_move(self, name: str, new_name: str) -> None:
        """Move an entry or resume a partial move. Object stores move folders file by file, not atomically."""
        if not self.exists(name):
            return
        if not self.exists(new_name):
            self.move(name, new_name)
            return
        for file in {entry.name for entry in self.entries(name)} - {
            entry.name for entry in self.entries(new_name)
        }:
            self.move(f"{name}/{file}", f"{new_name}/{file}")

    def new_subfolder(self, prefix: str) -> tuple[str, Callable[..., None]]:
        """Create a uniquely named subfolder; return its name and a callback that deletes it or a path inside it.

        No other delete operation is exposed, so a job can only remove what it created.
        """
        name = unique_name(prefix)
        if self.exists(name) or not self._system.mkdirs(self._at(name)):
            raise OSError(f"cannot create {self / name}")

        def remove(subpath: str = "") -> None:
            self._system.delete(self._at(f"{name}/{subpath}"), True)

        return name, remove

    @contextmanager
    def staging(self) -> Iterator[str]:
        """Yield the name of a new staging subfolder that is hidden from readers and deleted on exit."""
        name, remove = self.new_subfolder("_staging")
        try:
            yield name
        finally:
            remove()


def split_path(path: str) -> tuple[str, str]:
    """Split a path into its parent folder and file name."""
    folder, slash, name = path.rstrip("/").rpartition("/")
    return folder + slash or ".", name


def escape_glob(path: str) -> str:
    """Escape glob characters in a path so that Spark's readers do not expand them."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def as_uri(path: str) -> str:
    """Convert a fully qualified Hadoop path to a URI for Arrow, which accepts ``s3`` but not ``s3a`` or ``s3n``."""
    return quote(re.sub("^s3[an]:", "s3:", path), safe="/:@")


def ensure_readable(spark: SparkSession, entries: Sequence[Entry]) -> list[Entry]:
    """Return the entries, replacing each file Spark would skip with a same-named scratch folder containing a copy."""
    skipped = [entry for entry in entries if entry.is_skipped_by_spark]
    if not skipped:
        return list(entries)
    scratch = Folder(spark, scratch_folder(spark, "renamed"))
    uri_pairs = [
        (as_uri(e.path), as_uri(scratch / f"{e.name}/part{e.name.rstrip('_')}"))
        for e in skipped
    ]
    for entry in skipped:
        scratch.create(entry.name)

    # Nested so that it is serialized with the task and executors do not need to import this package.
    def copy_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for index in batch["id"].to_pylist():
                (src_fs, src), (dst_fs, dst) = map(
                    fs.FileSystem.from_uri, uri_pairs[index]
                )
                with src_fs.open_input_stream(
                    src, None
                ) as reader, dst_fs.open_output_stream(dst, None) as writer:
                    shutil.copyfileobj(reader, writer)
            yield batch

    spark.range(len(uri_pairs), numPartitions=len(uri_pairs)).mapInArrow(
        copy_files, "id long"
    ).count()
    return [
        Entry(scratch / entry.name, True, 0) if entry in skipped else entry
        for entry in entries
    ]


def _decode_file_name(name: Column) -> Column:
    plus_escaped = replace(name, lit("+"), lit("%2B"))
    return when(name.contains("%"), url_decode(plus_escaped)).otherwise(name)


def read_with_file_name(
    read_fn: Callable[[list[str]], DataFrame], entries: Sequence[Entry]
) -> DataFrame:
    """Read the entries with ``read_fn`` and prepend a ``file_name`` column with each row's source entry name.

    A delivery too large for one file is a folder of part files; its rows get the folder's name.
    """
    parent_name = substring_index(
        substring_index("_metadata.file_path", "/", -2), "/", 1
    )
    scans = []
    for is_folder, name in ((False, col("_metadata.file_name")), (True, parent_name)):
        paths = [
            escape_glob(entry.path) for entry in entries if entry.is_folder == is_folder
        ]
        if paths:
            scans.append(
                read_fn(paths).select(_decode_file_name(name).alias("file_name"), "*")
            )
    return reduce(DataFrame.union, scans)
