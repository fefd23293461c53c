"""Export documents as individual HTML files for distribution."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from lossbook.filesystem import Folder

# Leaves room for a hash suffix and the extension within the usual 255-byte file name limit.
_MAX_NAME_LENGTH = 200


def export_html(documents_df: DataFrame, output_dir: str) -> int:
    """Write each row's ``html`` to ``<output_dir>/<report_name>.html`` and return the number of files.

    The executors write the files, so ``output_dir`` must be on shared storage; it must also be empty.
    Names that are too long or could allow path traversal are sanitized, and a hash suffix keeps them unique.
    The JSON Lines manifest in ``<output_dir>/manifest`` maps each ``report_name`` to its ``file_name``.
    """
    target = Folder(documents_df.sparkSession, output_dir)
    if target.names():
        raise FileExistsError(f"{output_dir} is not empty.")
    target_uri = target.create()

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = pyarrow.fs.FileSystem.from_uri(target_uri)
        for batch in batches:
            for row in batch.to_pylist():
                with filesystem.open_output_stream(
                    f"{root}/{row['file_name']}"
                ) as file:
                    file.write(row["html"].encode())
            yield batch.drop_columns("html")

    name = F.col("report_name")
    sanitized_name = F.substring(
        F.regexp_replace(name, r"[^\w-]", "_"), 1, _MAX_NAME_LENGTH
    )
    stem = F.when(sanitized_name == name, name).otherwise(
        F.concat_ws("~", sanitized_name, F.md5(name))
    )
    files_df = documents_df.select(
        name, F.concat(stem, F.lit(".html")).alias("file_name"), "html"
    )
    observation = Observation()
    manifest_df = files_df.mapInArrow(
        write_files, "report_name string, file_name string"
    )
    manifest_df.observe(observation, F.count("*").alias("files")).write.json(
        f"{target.path}/manifest"
    )
    return observation.get["files"]
