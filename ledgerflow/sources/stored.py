"""A stored table that jobs maintain part by part, with all-or-nothing loads.

The rows of each part (a calendar month, say) lie in a folder of their own.  A
load writes its parts into new folders and then publishes a list of the folders
that now make up the table.  The list appears by a rename, so a reader sees the
table before or after a load, never between, and an interrupted load leaves only
folders that no list names.  Folders of replaced parts stay, because a reader may
still use them.  Of two loads at once, the second to publish fails.
"""

from __future__ import annotations

import json
import os

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from ledgerflow.operators.lineage import join_path, new_run_id

_PART = "parte"
_NO_PART = "__HIVE_DEFAULT_PARTITION__"
_LISTS = "_listas"


def _located(spark: SparkSession, path: str):
    """The Hadoop file system that holds ``path``, and the path for it."""
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), found


def file_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of what ``folder`` holds, sorted; none if it does not exist."""
    fs, path = _located(spark, folder)
    return sorted(status.getPath().getName() for status in fs.listStatus(path)) if fs.exists(path) else []


def remove_folder(spark: SparkSession, folder: str) -> None:
    """Delete a folder that the caller has made in this run."""
    fs, path = _located(spark, folder)
    fs.delete(path, True)


def publish_text(spark: SparkSession, path: str, text: str) -> None:
    """Make a file with ``text`` appear at ``path`` in one step; it must not exist yet."""
    fs, target = _located(spark, path)
    draft = target.suffix(f".{new_run_id()}.draft")
    stream = fs.create(draft)
    try:
        stream.write(bytearray(text.encode("utf-8")))
    finally:
        stream.close()
    try:
        published = not fs.exists(target) and fs.rename(draft, target)
    except Py4JJavaError:
        published = False
    if not published:
        fs.delete(draft, False)
        raise RuntimeError(f"another load published {os.path.basename(path)} meanwhile; load again")


class StoredTable:
    """The table kept in ``folder``, a place that all executors share."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    def _newest(self) -> tuple[int, dict]:
        lists = [name for name in file_names(self.spark, join_path(self.folder, _LISTS)) if name.endswith(".json")]
        if not lists:
            return 0, {"parts": {}, "schema": None}
        text = self.spark.read.text(join_path(self.folder, _LISTS, lists[-1]), wholetext=True).first()[0]
        return int(lists[-1].split(".")[0]), json.loads(text)

    def parts(self) -> list[str]:
        """Names of the parts that the table has now."""
        return sorted(self._newest()[1]["parts"])

    def read(self, parts=None) -> DataFrame | None:
        """The rows of the named parts (default all); None before the first load."""
        _, newest = self._newest()
        if newest["schema"] is None:
            return None
        schema = StructType.fromJson(newest["schema"])
        folders = [join_path(self.folder, *folder.split("/")) for part, folder in sorted(newest["parts"].items())
                   if parts is None or part in parts]
        return self.spark.read.schema(schema).parquet(*folders) if folders else self.spark.createDataFrame([], schema)

    def replace(self, rows: DataFrame, part: Column, emptied=()) -> list[str]:
        """Replace every part found in ``rows``, and drop those of ``emptied`` that are not; returns the parts written.

        Large parts are split over several tasks and files, small ones share a task.
        """
        number, newest = self._newest()
        load = f"carga={new_run_id()}"
        target = join_path(self.folder, load)
        rows.withColumn(_PART, part).hint("rebalance", _PART).write.partitionBy(_PART).parquet(target)
        written = [name.split("=", 1)[1] for name in file_names(self.spark, target) if name.startswith(f"{_PART}=")]
        if _NO_PART in written:
            raise ValueError("rows without a date cannot be stored; nothing was changed")
        parts = {name: folder for name, folder in newest["parts"].items() if name not in emptied}
        parts |= {name: f"{load}/{_PART}={name}" for name in written}
        publish_text(self.spark, join_path(self.folder, _LISTS, f"{number + 1:010d}.json"),
                     json.dumps({"parts": parts, "schema": json.loads(rows.schema.json())}))
        return written
