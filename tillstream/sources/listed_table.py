"""Partitioned Parquet tables that use manifests to replace data files atomically."""

import json
import uuid
from collections import defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillstream.sources import storage
from tillstream.sources.batch_log import create_empty_df
from tillstream.sources.storage import StoredFile


@dataclass(frozen=True)
class ManifestTable:
    """A table partitioned by ``folders`` that consists of the files in its latest manifest.

    Manifests use the metadata log format of Spark's file sink, which all Spark readers of the
    directory honor. A commit writes its data files and then one new manifest, so it is atomic even
    on an object store. Superseded files remain for in-flight readers; deleting them is left to a
    retention policy.
    """

    spark: SparkSession
    path: str
    schema: str
    folders: Sequence[str]

    def read(self) -> DataFrame:
        empty_df = create_empty_df(self.spark, self.schema)
        if not self._newest_list()[1]:
            return empty_df
        return (
            self.spark.read.schema(self.schema)
            .parquet(self.path)
            .select(empty_df.columns)
        )

    def stream(self) -> DataFrame:
        """Read the current snapshot as a stream. The table must not change during the replay."""
        self._newest_list()
        return self.spark.readStream.schema(self.schema).parquet(self.path)

    def append_batch(self, df: DataFrame, batch_id: int) -> None:
        """Append a micro-batch, unless it or a later batch is already committed."""
        version, files = self._newest_list()
        if batch_id > _get_last_batch_id(files):
            self._publish(
                version + 1, files + self._write(self._by_folder(df), batch_id)
            )

    def replace(self, df: DataFrame, partitions: Iterable[str]) -> None:
        """Replace all files under the named partition directories with ``df``."""
        (version, files), stale_partitions = self._newest_list(), set(partitions)
        retained_files = [
            file for file in files if stale_partitions.isdisjoint(file.name.split("/"))
        ]
        self._publish(
            version + 1,
            retained_files
            + self._write(self._by_folder(df), _get_last_batch_id(files)),
        )

    def merge_small_files(self, target_bytes: int) -> None:
        """Compact each partition's small files up to ``target_bytes``, leaving the rest as is."""
        version, files = self._newest_list()
        groups = [
            group for group in _bin_pack_files(files, target_bytes) if len(group) > 1
        ]
        if not groups:
            return
        group_by_file = {
            file: index for index, group in enumerate(groups) for file in group
        }
        assignments = [
            (file.name.rpartition("/")[2], index)
            for file, index in group_by_file.items()
        ]
        reader = self.spark.read.schema(self.schema).option("basePath", self.path)
        compacted_df = (
            reader.parquet(*(f"{self.path}/{file.name}" for file in group_by_file))
            .withColumn("_file", col("_metadata.file_name"))
            .join(
                self.spark.createDataFrame(assignments, "_file string, _group int"),
                "_file",
            )
            .repartitionById(len(groups), "_group")
            .drop("_file", "_group")
        )
        retained_files = [file for file in files if file not in group_by_file]
        self._publish(
            version + 1,
            retained_files + self._write(compacted_df, _get_last_batch_id(files)),
        )

    def _by_folder(self, df: DataFrame) -> DataFrame:
        columns = create_empty_df(self.spark, self.schema).columns
        return df.select(columns).hint("rebalance", *self.folders)

    def _write(self, df: DataFrame, batch_id: int) -> list[StoredFile]:
        """Write ``df`` to uncommitted data files whose names start with the latest batch ID."""
        with storage.scratch_folder(self.spark, self.path) as scratch_dir:
            df.write.partitionBy(*self.folders).parquet(f"{scratch_dir}/rows")
            written_files = []
            for file in list(
                storage.list_data_files(self.spark, f"{scratch_dir}/rows")
            ):
                name = f"{file.name.rpartition('/')[0]}/b{batch_id}_{uuid.uuid4().hex}.parquet"
                uri = storage.move(
                    self.spark, f"{scratch_dir}/rows/{file.name}", f"{self.path}/{name}"
                )
                written_files.append(file._replace(name=name, uri=uri))
        return written_files

    def _newest_list(self) -> tuple[int, list[StoredFile]]:
        """Return the latest manifest's version and files, creating an empty one if none exists."""
        manifests = storage.list_data_files(self.spark, f"{self.path}/_spark_metadata")
        version = max(
            (int(file.name.removesuffix(".compact")) for file in manifests),
            default=None,
        )
        if version is None:
            self._publish(0, [])
            return 0, []
        _, *lines = storage.read_metadata(self.spark, self._list_path(version)).split(
            "\n"
        )
        files = []
        for entry in map(json.loads, lines):
            name = "/".join(unquote(entry["path"]).split("/")[-1 - len(self.folders) :])
            files.append(
                StoredFile(
                    name, entry["path"], entry["size"], entry["modificationTime"]
                )
            )
        return version, files

    def _publish(self, version: int, files: Iterable[StoredFile]) -> None:
        static_fields = {
            "isDir": False,
            "blockReplication": 1,
            "blockSize": 2**27,
            "action": "add",
        }
        entries = (
            {
                "path": file.uri,
                "size": file.size,
                "modificationTime": file.modified_millis,
                **static_fields,
            }
            for file in files
        )
        manifest = "\n".join(["v1", *map(json.dumps, entries)])
        storage.write_note(self.spark, self._list_path(version), manifest)
        if storage.read_metadata(self.spark, self._list_path(version)) != manifest:
            raise OSError(f"another run has changed {self.path} in the meantime")

    def _list_path(self, version: int) -> str:
        return f"{self.path}/_spark_metadata/{version}.compact"


def _get_last_batch_id(files: Iterable[StoredFile]) -> int:
    names = (file.name.rpartition("/")[2] for file in files)
    return max((int(name[1:].partition("_")[0]) for name in names), default=-1)


def _bin_pack_files(
    files: Iterable[StoredFile], target_bytes: int
) -> list[list[StoredFile]]:
    """Pack each partition's files, smallest first, into groups of at most ``target_bytes``.

    A file larger than the target gets its own group.
    """
    groups = defaultdict(list)
    current_group_bytes = {}
    for file in sorted(files, key=lambda file: file.size):
        partition = file.name.rpartition("/")[0]
        if current_group_bytes.get(partition, target_bytes) + file.size > target_bytes:
            groups[partition].append([])
            current_group_bytes[partition] = 0
        groups[partition][-1].append(file)
        current_group_bytes[partition] += file.size
    return [group for partition_groups in groups.values() for group in partition_groups]
