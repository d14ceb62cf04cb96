"""A table that a stream appends to while its many small files are merged into few large ones.

The table is a view over folders: one for each batch, or for several merged
batches. A merge writes a new folder and then replaces the view, which the
catalog does at once. A reader keeps the folders that the view named when it
started, and these stay, so it sees every row exactly once.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession

KEPT = "placetally.appended"  # the view's property that lists its folders and the last batch appended


def _appended(spark: SparkSession, view: str) -> dict:
    if not spark.catalog.tableExists(view):
        return {"last_batch": -1, "folders": []}
    return json.loads({r["key"]: r["value"] for r in spark.sql(f"SHOW TBLPROPERTIES {view}").collect()}[KEPT])


def _replace(spark: SparkSession, view: str, last_batch: int, folders: list[dict]) -> None:
    rows = " UNION ALL ".join(f"SELECT * FROM parquet.`{f['path']}`" for f in folders)
    kept = json.dumps({"last_batch": last_batch, "folders": folders})
    spark.sql(f"CREATE OR REPLACE VIEW {view} TBLPROPERTIES ('{KEPT}' = '{kept}') AS {rows}")


def _bytes(spark: SparkSession, folder: str) -> int:
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()).getContentSummary(path).getLength()


def merge_files(spark: SparkSession, view: str, path: str, fewest: int = 2, file_bytes: int = 256 << 20) -> None:
    """Merge the view's folders of like size, ``fewest`` or more at a time, into files of about ``file_bytes``.

    Folders made by as many merges are alike, so a row is written again only
    each time that its folder has grown ``fewest`` times.
    """
    now = _appended(spark, view)
    folders = now["folders"]
    level = 0
    while level <= max((f["merges"] for f in folders), default=-1):
        alike = [f for f in folders if f["merges"] == level]
        level += 1
        if len(alike) < fewest:
            continue
        merged = {"path": f"{path}/merged-{uuid.uuid4().hex[:12]}", "merges": level}
        files = 1 + sum(_bytes(spark, f["path"]) for f in alike) // file_bytes
        spark.read.parquet(*[f["path"] for f in alike]).coalesce(files).write.parquet(merged["path"])
        folders = [f for f in folders if f not in alike] + [merged]
    if folders != now["folders"]:
        _replace(spark, view, now["last_batch"], folders)


def appending_writer(view: str, path: str, merge_every: int = 10):
    """A ``foreachBatch`` function that appends each batch to ``view`` and merges whenever ``merge_every`` folders are alike.

    A batch that is replayed after it was appended changes nothing. Folders
    that a merge has replaced stay under ``path``; delete those that the view
    doesn't name once no reader that started before the merge is left.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        now = _appended(spark, view)
        if batch_id <= now["last_batch"]:
            return
        folder = {"path": f"{path}/batch-{batch_id}-{uuid.uuid4().hex[:12]}", "merges": 0}
        batch.write.parquet(folder["path"])
        _replace(spark, view, batch_id, now["folders"] + [folder])
        merge_files(spark, view, path, merge_every)

    return write
