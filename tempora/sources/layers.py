"""Layered storage with a commit manifest for incremental loads.

A store has one root folder holding, per feed:

* ``raw/<feed>``: rows landed from outside, a folder per run and batch;
* ``cleaned/<feed>`` and ``transformed/<feed>``: the written layers, with a folder
  per run, however many units of work (batches or files) a run writes; in a wide
  layer every unit has a folder below it with columns of its own;
* ``quarantine/<feed>/<run>``: rows or units a job refused;
* ``versions/<name>/<id>``: whole tables rebuilt now and then, such as
  dictionaries; a version is never changed;
* ``_manifest/c-<id>``: one folder per commit, one row per committed unit.

A unit counts as written only once its manifest row exists. Data is written
first and committed after, so a stop at any point leaves every unit either wholly
written and committed or absent from the manifest, and the next run redoes exactly
the absent ones. Readers go through ``read_committed``, which takes each unit from
the run that committed it last: they never see half a unit, nor leftovers of an
interrupted run, and a unit that is loaded again keeps its old rows until then.
"""

from __future__ import annotations

import copy
import datetime as dt
import hashlib
import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tempora.sources.wide_files import unit_folder, write_wide_files

MANIFEST_SCHEMA = T.StructType(
    [
        T.StructField("feed", T.StringType()),
        T.StructField("unit", T.StringType()),
        T.StructField("run_id", T.StringType()),
        T.StructField("committed_at", T.TimestampType()),
        T.StructField("quarantined", T.BooleanType()),
        T.StructField("counts", T.MapType(T.StringType(), T.LongType())),
    ]
)

# The count that holds a unit's file mark, see ``file_marks``.
FILES = "file_mark"

UNITS_SCHEMA = T.StructType([T.StructField("feed", T.StringType()), T.StructField("unit", T.StringType())])


def _digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def file_marks(files: DataFrame, unit_col: str, file_col: str) -> DataFrame:
    """``unit`` and ``mark``: one number per unit that changes when it gets another file."""
    found = files.select(F.col(unit_col).alias("unit"), F.xxhash64(file_col).alias("file")).distinct()
    return found.groupBy("unit").agg(F.bit_xor("file").alias("mark"))


class LayerStore:
    """Cleaned, transformed and quarantine layers plus the commit manifest."""

    def __init__(self, spark: SparkSession, root: str, fmt: str = "parquet"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.fmt = fmt
        self.run_id = uuid.uuid4().hex

    def new_run(self) -> LayerStore:
        """The same store for one load, whose commits and reports are told apart from others."""
        run = copy.copy(self)
        run.run_id = uuid.uuid4().hex
        return run

    # Paths.

    def layer_path(self, layer: str, feed: str) -> str:
        return f"{self.root}/{layer}/{feed}"

    @property
    def manifest_path(self) -> str:
        return f"{self.root}/_manifest"

    # Reading.

    def read_path(self, path: str, schema: T.StructType | None = None, fmt: str | None = None) -> DataFrame | None:
        reader = self.spark.read.format(fmt or self.fmt).option("header", "true")
        if schema is not None:
            reader = reader.schema(schema)
        try:
            return reader.load(path)
        except AnalysisException as err:
            if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
                return None
            raise

    def manifest(self) -> DataFrame:
        df = self.read_path(f"{self.manifest_path}/*", MANIFEST_SCHEMA, "parquet")
        if df is None:
            return self.spark.createDataFrame([], MANIFEST_SCHEMA)
        return df

    def committed(self, feed: str | None = None) -> DataFrame:
        """Committed ``(feed, unit)`` pairs, optionally of one feed."""
        m = self.manifest()
        if feed is not None:
            m = m.where(F.col("feed") == feed)
        return m.select("feed", "unit").distinct()

    def latest(self, feed: str) -> DataFrame:
        """The newest manifest entry of every unit of a feed; it replaces earlier ones."""
        entries = self.manifest().where(F.col("feed") == feed)
        newest = F.max_by(F.struct(*entries.columns), F.struct("committed_at", "run_id")).alias("entry")
        return entries.groupBy("unit").agg(newest).select("entry.*")

    def pending(self, feed: str, units: DataFrame, unit_col: str) -> list[str]:
        """Units present in ``units`` and not yet committed, in name order."""
        present = units.select(F.col(unit_col).alias("unit")).distinct()
        todo = present.join(self.committed(feed), "unit", "left_anti")
        return sorted(r[0] for r in todo.collect())

    def grown(self, feed: str, marks: DataFrame) -> DataFrame:
        """The newest entries of units that have had other files since, by their ``file_marks``.

        Units committed without a mark can't be told and are left out.
        """
        before = F.col("counts")[FILES]
        return self.latest(feed).join(marks, "unit").where(before != F.col("mark")).drop("mark")

    def due(self, feed: str, marks: DataFrame) -> dict[str, int]:
        """The marks of units that were never committed or have had other files since."""
        before = self.latest(feed).select("unit", F.col("counts")[FILES].alias("before"))
        found = marks.join(before, "unit", "left").where(~F.col("mark").eqNullSafe(F.col("before")))
        return {row.unit: row.mark for row in found.collect()}

    def read_committed(
        self, layer: str, feed: str, unit_col: str = "batch", committed_as: str | None = None
    ) -> DataFrame | None:
        """A long-form layer restricted to committed units, of another feed's manifest if named."""
        df = self.read_path(f"{self.layer_path(layer, feed)}/*")
        if df is None:
            return None
        # Rows of an earlier load, or of one that was never committed, don't count.
        done = self.latest(committed_as or feed).select(F.col("unit").alias(unit_col), "run_id")
        return df.join(done, [unit_col, "run_id"], "left_semi").drop("run_id")

    def read_unit(self, layer: str, feed: str, unit: str) -> DataFrame | None:
        """One unit's rows of a wide layer, with that unit's columns; None if it has none there."""
        entry = self.latest(feed).where(F.col("unit") == unit).first()
        table = entry and entry.counts.get(f"{layer}_table")
        return self.read_path(unit_folder(f"{self.layer_path(layer, feed)}/{table}", unit)) if table else None

    # Writing.

    def write_wide(self, cells: DataFrame, layer: str, feed: str, columns: Mapping[str, Sequence[tuple[str, str]]]) -> int:
        """Write the wide tables of the units in ``columns``; returns the number of this run's folder.

        ``cells`` has a unit, a date, a key and a value each, and ``columns`` every
        unit's keys with the names of their columns. Manifest entries hold the number.
        """
        table = int(_digest(self.run_id)[:15], 16)
        write_wide_files(cells, f"{self.layer_path(layer, feed)}/{table}", columns, self.fmt)
        return table

    def write_partitioned(self, df: DataFrame, layer: str, feed: str, unit_col: str = "batch", order: Sequence[str] = ()) -> DataFrame:
        """Write this run's rows of a layer, ordered by ``unit_col`` and ``order`` in each file.

        Rows are brought together by unit first, large units over several tasks, so
        readers of one unit skip most files. The number of files and folders grows
        with the rows, not with the units.

        Every row names the run that wrote it. Returns the rows of this run, with the
        columns and types of ``df``.
        """
        path = f"{self.layer_path(layer, feed)}/{self.run_id}"
        rows = df.hint("rebalance", unit_col).withColumn("run_id", F.lit(self.run_id)).sortWithinPartitions(unit_col, *order)
        rows.write.option("header", "true").format(self.fmt).save(path)
        return self.read_path(path, rows.schema).drop("run_id")

    def land(self, df: DataFrame, feed: str, units: Iterable[str], unit_col: str = "batch") -> None:
        """Write raw rows as the newest landing of ``units``, also of those without rows.

        A landing has folders of its own. It replaces an earlier one of the same
        unit when it is committed, so readers see either the one or the other.
        """
        path = self.layer_path("raw", feed)
        df.hint("rebalance", unit_col).withColumn("run_id", F.lit(self.run_id)).write.mode("append").partitionBy("run_id", unit_col).parquet(path)
        landed = self.spark.read.schema(df.withColumn("run_id", F.lit("")).schema).parquet(path).where(F.col("run_id") == self.run_id)
        counts = {unit: n for unit, n in landed.groupBy(unit_col).count().collect()}
        self.commit(f"raw/{feed}", [{"unit": unit, "rows": counts.get(unit, 0)} for unit in units])

    def landed(self, feed: str, schema: T.StructType, unit_col: str = "batch") -> DataFrame:
        """The rows of each unit's newest landing."""
        names = [field.name for field in schema]
        rows = self.read_path(self.layer_path("raw", feed), T.StructType([*schema, T.StructField("run_id", T.StringType())]), "parquet")
        if rows is None:
            return self.spark.createDataFrame([], schema)
        newest = self.latest(f"raw/{feed}").select(F.col("unit").alias(unit_col), "run_id")
        return rows.join(newest, [unit_col, "run_id"], "left_semi").select(names)

    def publish_version(self, name: str, feeds: Iterable[str], make: Callable[[DataFrame], DataFrame]) -> None:
        """Publish ``make(committed units)`` anew while ``feeds`` had units committed since the last version.

        A version is written to a folder of its own and then committed with the
        number of loads of units it covers, so a stop leaves the one before in
        place and the next load catches up. Loads are only ever added: of two
        versions made at once, the one that covers more has all that the other has.
        """
        while True:
            entries = self.manifest().where(F.col("feed").isin(*feeds) & ~F.col("quarantined"))
            done = entries.select("feed", "unit").distinct()
            units = entries.select("feed", "unit", "run_id").distinct().count()
            covered = self.manifest().where(F.col("feed") == name).agg(F.max(F.col("counts")["units"])).first()[0]
            # Without any units the first version is an empty table.
            if covered is not None and units <= covered:
                return
            version = uuid.uuid4().hex
            make(done).write.parquet(f"{self.root}/versions/{name}/{version}")
            self.commit(name, [{"unit": version, "units": units}])

    def version_path(self, name: str) -> str | None:
        """The folder of the published version that covers the most units; None before the first."""
        versions = self.manifest().where(F.col("feed") == name)
        best = versions.agg(F.max_by("unit", F.struct(F.col("counts")["units"], "committed_at", "unit"))).first()[0]
        return None if best is None else f"{self.root}/versions/{name}/{best}"

    def current_version(self, name: str) -> DataFrame | None:
        path = self.version_path(name)
        return None if path is None else self.read_path(path, fmt="parquet")

    def write_quarantine(self, df: DataFrame, feed: str) -> None:
        """Keep refused rows of this run, one folder per run."""
        df.withColumn("run_id", F.lit(self.run_id)).write.mode("overwrite").parquet(
            f"{self.layer_path('quarantine', feed)}/{self.run_id}"
        )

    def read_quarantine(self, feed: str) -> DataFrame | None:
        """The rows that this run refused."""
        return self.read_path(f"{self.layer_path('quarantine', feed)}/{self.run_id}", fmt="parquet")

    def commit(self, feed: str, reports: Iterable[dict]) -> None:
        """Record units as written. Each report has ``unit``, optional
        ``quarantined`` and the remaining keys as row counts."""
        now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        rows = []
        for rep in reports:
            rep = dict(rep)
            unit = rep.pop("unit")
            quarantined = bool(rep.pop("quarantined", False))
            rows.append((feed, unit, self.run_id, now, quarantined, {k: int(v) for k, v in rep.items()}))
        if rows:
            # One folder per commit, so commits running at once never share
            # a job's temporary output.
            self.spark.createDataFrame(rows, MANIFEST_SCHEMA).coalesce(1).write.mode("overwrite").parquet(
                f"{self.manifest_path}/c-{uuid.uuid4().hex}"
            )

    def report(self, feed: str, unit_name: str, count_names: list[str], with_quarantine: bool) -> DataFrame:
        """This run's committed units of ``feed`` with their row counts."""
        m = self.manifest().where((F.col("feed") == feed) & (F.col("run_id") == self.run_id))
        cols = [F.col("unit").alias(unit_name)]
        cols += [F.coalesce(F.col("counts")[c], F.lit(0)).cast("bigint").alias(c) for c in count_names]
        if with_quarantine:
            cols.append(F.col("quarantined"))
        return m.select(*cols)

    def run_groups(self, feed: str, groups: list, write: Callable[..., list[dict]], parallelism: int = 8) -> None:
        """Write and commit groups of units; ``write(group)`` returns the report of each unit.

        Groups are independent, so several are written at once; each is
        committed as soon as its own writes have finished.
        """

        def one(group) -> None:
            self.commit(feed, write(group))

        if parallelism <= 1:
            for group in groups:
                one(group)
            return
        with ThreadPoolExecutor(max_workers=parallelism) as pool:
            for done in [pool.submit(one, group) for group in groups]:
                done.result()
