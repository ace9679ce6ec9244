"""Known places where jobs publish a result and other jobs find it.

Each publish writes a new version beside the earlier ones, then enters it in a
small log. Readers take the last entry, so they see one current version, whole,
also while the next is written. Nothing is overwritten: whoever still reads an
earlier version can finish, and a retention job may remove old folders later.
"""

from __future__ import annotations

import re
import uuid
import zlib
from dataclasses import dataclass

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from cartcycle.session import shared_dir

LOG_SCHEMA = "number bigint, folder string, made_from string, notes map<string, string>"


@dataclass(frozen=True)
class Version:
    number: int
    path: str
    made_from: str  # the state of the source that it was made from
    notes: dict[str, str]


@dataclass(frozen=True)
class PublishedPlace:
    path: str

    def _entries(self, spark: SparkSession):
        log = f"{self.path}/log"
        folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(log)
        if not folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(folder):
            return None
        return spark.read.schema(LOG_SCHEMA).json(log)

    def current(self, spark: SparkSession, made_from: str | None = None) -> Version | None:
        """The last version entered, or the last one made from the given state of the source."""
        entries = self._entries(spark)
        if entries is None:
            return None
        if made_from is not None:
            entries = entries.where(F.col("made_from") == made_from)
        last = entries.orderBy(F.desc("number"), F.desc("folder")).first()
        return last and Version(last.number, f"{self.path}/{last.folder}", last.made_from, last.notes or {})

    def new_version(self) -> str:
        """A folder for the next version, which nobody reads until it is entered."""
        return f"{self.path}/versions/{uuid.uuid4().hex}"

    def enter(self, spark: SparkSession, version: str, made_from: str, notes: dict[str, str] | None = None) -> None:
        """Make a finished version the current one."""
        last = self.current(spark)
        row = (last.number + 1 if last else 1, version.removeprefix(f"{self.path}/"), made_from, notes or {})
        spark.createDataFrame([row], LOG_SCHEMA).coalesce(1).write.mode("append").json(f"{self.path}/log")


def place_for(spark: SparkSession, tables_dir: str, result: str) -> PublishedPlace:
    """Where the jobs over a folder of tables publish ``result``, below the shared folder."""
    name = re.sub("[^A-Za-z0-9.]+", "_", tables_dir.strip("/"))[-60:]
    return PublishedPlace(f"{shared_dir(spark)}/cartcycle/published/{name}-{zlib.crc32(tables_dir.rstrip('/').encode()):08x}/{result}")
