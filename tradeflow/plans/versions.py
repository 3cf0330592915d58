"""Whole versions of a warehouse folder, of which readers only ever see one.

Layout under the warehouse folder::

    a/, b/          two places, each for all tables and reject text of one version
    _published/<n>  one small file for each published version: its place, its
                    tables, and the SQL of its views

A refresh writes into the place that the latest version doesn't use, and
publishes it by adding one file under a new name. Until that moment readers find
the old version, whole, and so they do after a run that broke off. What such a
run left behind is overwritten by the next one, like any replaced version.

Some tables are stored in buckets: rows that agree in one column lie in one
bucket, so joins and groups by it need no shuffle. Spark keeps bucketing in its
catalog only. A version therefore records it, and each session that reads such a
table enters it in its catalog, as an external table whose name has the version's number.
"""

from __future__ import annotations

import json
import zlib
from dataclasses import asdict, dataclass, field
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

PLACES = ("a", "b")
VIEWS = {sql.stem: sql.read_text() for sql in sorted(Path(__file__).with_name("views").glob("*.sql"))}


class NothingPublished(LookupError):
    """The folder holds no published version of a warehouse."""


@dataclass(frozen=True)
class Version:
    """A published version: the schema of each table, and the SQL of each view over the tables' names.

    ``buckets`` gives column and number of buckets of the tables stored in buckets.
    """

    root: str
    number: int
    place: str
    tables: dict[str, dict]
    views: dict[str, str] = field(default_factory=dict)
    details: dict[str, str] = field(default_factory=dict)
    buckets: dict[str, tuple[str, int]] = field(default_factory=dict)

    def path(self, name: str) -> str:
        return f"{self.root}/{self.place}/{name}"

    def catalog_name(self, name: str, number: int | None = None) -> str:
        """What Spark's catalog calls a table in buckets, of this version or of another ``number``."""
        return f"{name}_{zlib.crc32(self.root.encode()):08x}_{self.number if number is None else number}"

    def table(self, spark: SparkSession, name: str) -> DataFrame:
        """A table by name. Its stored schema is used, so that tables without rows can be read too."""
        if name not in self.tables:
            raise NothingPublished(f"version {self.number} in {self.root} has no table {name!r}")
        schema = StructType.fromJson(self.tables[name])
        if name in self.buckets:
            column, count = self.buckets[name]
            path, fs = _files(spark, self.root)
            place = fs.makeQualified(path(self.path(name))).toString().replace("\\", "\\\\").replace("'", "\\'")
            fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema)
            spark.sql(
                f"CREATE TABLE IF NOT EXISTS {self.catalog_name(name)} ({fields}) USING parquet "
                f"CLUSTERED BY (`{column}`) INTO {count} BUCKETS LOCATION '{place}'"
            )
            return spark.table(self.catalog_name(name))
        return spark.read.schema(schema).parquet(self.path(name)).select(*schema.names)


def _files(spark: SparkSession, root: str):
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    return path, path(root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def latest_version(spark: SparkSession, root: str) -> Version | None:
    """The version that readers see, or None before the first one."""
    root = root.rstrip("/")
    path, fs = _files(spark, root)
    folder = path(f"{root}/_published")
    numbers = [f.getPath().getName() for f in fs.listStatus(folder)] if fs.exists(folder) else []
    numbers = [int(n) for n in numbers if n.isdigit()]
    if not numbers:
        return None
    stream = fs.open(path(f"{root}/_published/{max(numbers):08d}"))
    try:
        text = spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()
    return Version(root, max(numbers), **json.loads(text))


def published(spark: SparkSession, root: str) -> Version:
    """The version that readers see; raises :class:`NothingPublished` before the first one."""
    version = latest_version(spark, root)
    if version is None:
        raise NothingPublished(f"no warehouse has been published in {root}")
    return version


def next_version(spark: SparkSession, root: str) -> Version:
    """Where the next version goes. Nothing is published yet."""
    last = latest_version(spark, root)
    place = PLACES[0] if last is None else next(p for p in PLACES if p != last.place)
    return Version(root.rstrip("/"), last.number + 1 if last else 1, place, {})


def write_in_buckets(table: DataFrame, version: Version, name: str) -> DataFrame:
    """Write a table of ``version`` in the buckets that the version names for it, one file each; returns it as written."""
    spark, (column, count) = table.sparkSession, version.buckets[name]
    # The last version but one was in the same place. Its files are replaced, so its entry goes too.
    spark.sql(f"DROP TABLE IF EXISTS {version.catalog_name(name, max(0, version.number - 2))}")
    writer = table.repartition(count, column).write.mode("overwrite").bucketBy(count, column)
    writer.option("path", version.path(name)).saveAsTable(version.catalog_name(name))
    return spark.table(version.catalog_name(name))


def publish(spark: SparkSession, version: Version) -> None:
    """Let readers see ``version`` from now on, in one step.

    Fails when another run has published the same number meanwhile.
    """
    path, fs = _files(spark, version.root)
    text = json.dumps({name: value for name, value in asdict(version).items() if name not in ("root", "number")})
    target, draft = path(f"{version.root}/_published/{version.number:08d}"), path(f"{version.root}/_published/draft-{version.number:08d}")
    if fs.exists(target):
        raise RuntimeError(f"version {version.number} of {version.root} has been published by another run")
    out = fs.create(draft, True)
    out.write(bytearray(text.encode()))
    out.close()
    if not fs.rename(draft, target):
        raise RuntimeError(f"could not publish version {version.number} of {version.root}")


def open_by_name(spark: SparkSession, root: str) -> Version:
    """Make all tables and views of the latest version known to this session by name.

    Any session can do so, also long after the one that wrote them has ended.
    """
    version = published(spark, root)
    for name in version.tables:
        version.table(spark, name).createOrReplaceTempView(name)
    for name, sql in version.views.items():
        spark.sql(sql).createOrReplaceTempView(name)
    return version
