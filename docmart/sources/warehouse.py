"""A Parquet warehouse with keyed upserts, month partitions and staged, resumable publishing.

Layout under ``root``::

    dds/users/                         live files of an unpartitioned table
    dds/user_sessions/part_month=2024-01/   one folder per month of a fact table
    mart/user_activity_daily/
    staging/<table>/<run>/             staged output of one load, kept until it is published
    <table folder>/.backup-<run>/      live folders moved aside while a run publishes

Plain files have no upsert and no transaction, so every load goes through the same steps:

1. the batch (already deduplicated and derived) is written once to a fresh staging folder;
2. required columns and key uniqueness are checked on the staged rows, as their own action;
3. where rows of the table (for a fact table, of the batch's months) are not in the batch, these
   kept rows plus the batch are written to a second staging folder - never over the live files
   being read;
4. a ``_PUBLISHING`` marker lists the folders to swap, and each live folder is moved aside and
   replaced by its staged one; months the batch does not touch are never rewritten.

A run stopped at any point is finished on the next open: staged folders named in a marker are
swapped in, so previously published rows are never lost and no table is left half-written.
Readers follow the marker too, so from then on they see the new rows, wherever their folders are.
Folders an interrupted run left behind are kept for an operator to inspect.

A load with ``keep=True`` leaves the folders it replaced where they were moved, and ``undo`` publishes
them again, for several tables under one marker.  ``declare_tables`` gives the tables names in
the session's catalog (``dds.users``).
"""

from __future__ import annotations

import json
import time
import uuid
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docmart.operators.upsert import upsert
from docmart.operators.validate import ConstraintViolation, constraint_violations
from docmart.sources.filesystem import FileSystem
from docmart.sources.schemas import LAYERS, PARTITION_COL, TABLES, TableSpec

WHOLE = "."
#: Staging folder of publications that cover several tables.
TOGETHER = "together"
#: Marks the names in the catalog that belong to a warehouse.
OWNER = "docmart.warehouse"


class Interrupted(RuntimeError):
    """Raised by a stop hook to simulate a job that stopped midway."""


class Warehouse:
    def __init__(self, spark: SparkSession, root: str,
                 stop_hook: Callable[[str, str], None] | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.fs = FileSystem(spark)
        self.stop_hook = stop_hook
        self.specs: dict[str, TableSpec] = {}  # tables beside the seven that this object has worked on

    # ----------------------------------------------------------------- layout
    def table_dir(self, spec: TableSpec) -> str:
        return f"{self.root}/{spec.layer}/{spec.name}"

    def _stage_dir(self, spec: TableSpec, run: str) -> str:
        return f"{self.root}/staging/{spec.name}/{run}"

    def _step(self, spec: TableSpec, step: str) -> None:
        if self.stop_hook is not None:
            self.stop_hook(spec.name, step)

    # ---------------------------------------------------------------- catalog
    def init_catalog(self) -> list[TableSpec]:
        """Create the layers and the seven tables unless they exist; existing rows are kept.

        Stopped publications are finished first: a folder created before would stand in their way.
        """
        self.recover()
        for layer in LAYERS:
            self.fs.mkdirs(f"{self.root}/{layer}")
        for spec in TABLES.values():
            d = self.table_dir(spec)
            if not self.fs.exists(f"{d}/_schema.json"):
                self.fs.mkdirs(d)
                self.fs.write_text(f"{d}/_schema.json", spec.schema.json())
        return list(TABLES.values())

    def declare_tables(self) -> None:
        """Give every table its name in the session's catalog, such as ``dds.users``.

        Stopped publications are finished first.  Names of another warehouse move to this one.  A
        table of that name that no warehouse declared, or one with other column types, is an error.
        """
        self.init_catalog()
        for layer in LAYERS:
            self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {layer} LOCATION '{self.root}/{layer}'")
        for spec in TABLES.values():
            stored = json.loads(self.fs.read_text(f"{self.table_dir(spec)}/_schema.json"))
            wrong = ({(f["name"], json.dumps(f["type"])) for f in stored["fields"]}
                     ^ {(f["name"], json.dumps(f["type"])) for f in spec.schema.jsonValue()["fields"]})
            if wrong:
                raise ValueError(f"{spec.qualified}: stored and declared columns differ: {sorted(wrong)}")
            if self.spark.catalog.tableExists(spec.qualified):
                if self._owner(spec) is None:
                    raise ValueError(f"{spec.qualified} exists and belongs to no warehouse")
                if self._owner(spec) == self.root:
                    self._refresh(spec)
                    continue
                self.spark.sql(f"DROP TABLE {spec.qualified}")  # an external table: only its name goes
            columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in spec.schema.fields)
            months = f"PARTITIONED BY ({PARTITION_COL})" if spec.partitioned else ""
            self.spark.sql(f"CREATE TABLE {spec.qualified} ({columns}) USING parquet {months} "
                           f"LOCATION '{self.table_dir(spec)}' TBLPROPERTIES ('{OWNER}' = '{self.root}')")
            self._refresh(spec)

    def _owner(self, spec: TableSpec) -> str | None:
        """The warehouse that declared a table's name."""
        found = {r.key: r.value for r in self.spark.sql(f"SHOW TBLPROPERTIES {spec.qualified}").collect()}
        return found.get(OWNER)

    def _refresh(self, spec: TableSpec) -> None:
        """Let the catalog see the files and months that are there now."""
        if spec.partitioned:
            self.spark.sql(f"MSCK REPAIR TABLE {spec.qualified} SYNC PARTITIONS")
        self.spark.catalog.refreshTable(spec.qualified)

    def _stopped(self, spec: TableSpec | None = None) -> list[tuple[str, list[dict]]]:
        """Publications that were marked and not finished: their stage folder and what each table gets.

        With ``spec``, only those that include this table.
        """
        found = []
        for name in [*([spec.name] if spec else TABLES | self.specs), TOGETHER]:
            for run in self.fs.list_dirs(f"{self.root}/staging/{name}"):
                stage = f"{self.root}/staging/{name}/{run}"
                if self.fs.exists(f"{stage}/_PUBLISHING") and not self.fs.exists(f"{stage}/_PUBLISHED"):
                    marker = json.loads(self.fs.read_text(f"{stage}/_PUBLISHING"))
                    parts = marker["parts"] if name == TOGETHER else [{"table": name, "run": run, **marker}]
                    if spec is None or spec.name in {p["table"] for p in parts}:
                        found.append((stage, parts))
        return found

    def _folders(self, spec: TableSpec) -> dict[str, str]:
        """Where each unit of a table is: its own folder, or the staged one of a publication that was marked."""
        table = self.table_dir(spec)
        live = ({u: f"{table}/{u}" for u in self.fs.list_dirs(table) if u.startswith(f"{PARTITION_COL}=")}
                if spec.partitioned else {WHOLE: table})
        for _, parts in self._stopped(spec):
            for part in parts:
                for unit in part["units"] if part["table"] == spec.name else []:
                    staged = part["source"] if unit == WHOLE else f"{part['source']}/{unit}"
                    if self.fs.exists(staged):
                        live[unit] = staged
                    elif unit not in part["filled"]:
                        live.pop(unit, None)
        return {u: d for u, d in live.items() if self.fs.has_files(d)}

    def read(self, spec: TableSpec | str) -> DataFrame:
        """All rows of a table with its declared types, columns in declared order."""
        spec = TABLES[spec] if isinstance(spec, str) else spec
        return self._read_folders(spec, self._folders(spec))

    def read_months(self, spec: TableSpec | str, months: list[str]) -> DataFrame:
        """Rows of the given month partitions only; other folders are not read."""
        spec = TABLES[spec] if isinstance(spec, str) else spec
        wanted = {f"{PARTITION_COL}={m}" for m in months}
        return self._read_folders(spec, {u: d for u, d in self._folders(spec).items() if u in wanted})

    def _read_folders(self, spec: TableSpec, folders: dict[str, str]) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], spec.schema)
        reader = self.spark.read.schema(spec.schema)
        if not spec.partitioned:
            return reader.parquet(folders[WHOLE]).select(*spec.columns)
        roots: dict[str, list[str]] = {}
        for folder in folders.values():
            roots.setdefault(folder.rsplit("/", 1)[0], []).append(folder)
        return reduce(DataFrame.unionByName, [reader.option("basePath", root).parquet(*own).select(*spec.columns)
                                              for root, own in roots.items()])

    # ----------------------------------------------------------------- writes
    def _write(self, df: DataFrame, spec: TableSpec, path: str, mode: str = "errorifexists") -> None:
        writer = df.select(*spec.columns).write.mode(mode)
        if spec.partitioned:
            writer = writer.partitionBy(PARTITION_COL)
        writer.parquet(path)

    def _read_staged(self, spec: TableSpec, path: str) -> DataFrame:
        return self.spark.read.schema(spec.schema).parquet(path).select(*spec.columns)

    def load(self, spec: TableSpec | str, batch: DataFrame, mode: str = "upsert", keep: bool = False) -> dict:
        """Upsert (or, with ``mode="replace"``, replace) a table with a batch, staged and checked.

        ``keep`` keeps the replaced folders, so that ``undo`` can bring them back.

        Returns counts for the report: batch rows and the units (months) rewritten.  An empty
        batch leaves the table unchanged.  A batch that breaks a constraint raises
        ``ConstraintViolation`` and publishes nothing.
        """
        spec = TABLES[spec] if isinstance(spec, str) else spec
        self.recover(spec)
        run = uuid.uuid4().hex[:16]
        stage = self._stage_dir(spec, run)
        batch_dir = f"{stage}/batch"
        if "user_id" in spec.columns:
            batch = self.without_erased(batch, F.col("user_id"))
        try:
            self._write(batch, spec, batch_dir)
        except Exception:
            self.fs.delete(stage)
            raise
        self._step(spec, "staged")
        staged = self._read_staged(spec, batch_dir)
        counts = {r["check"]: int(r["violations"])
                  for r in constraint_violations(staged, spec.required, spec.key).collect()}
        if any(counts.values()):
            self.fs.delete(stage)
            raise ConstraintViolation(spec.qualified, counts)
        if not self.fs.has_files(batch_dir):
            self.fs.delete(stage)
            return {"batch_rows": 0, "units": []}

        table = self.table_dir(spec)
        if spec.partitioned:
            months = [n.split("=", 1)[1] for n in self.fs.list_dirs(batch_dir)
                      if n.startswith(f"{PARTITION_COL}=")]
            overlap = [m for m in months if self.fs.has_files(f"{table}/{PARTITION_COL}={m}")]
            if overlap and mode == "upsert":
                left = self._left_alone(self.read_months(spec, overlap), staged, spec)
                overlap = sorted(r[0] for r in left.select(PARTITION_COL).distinct().collect())
            if overlap and mode == "upsert":
                merged_dir = f"{stage}/merged"
                current = self.read_months(spec, overlap)
                new_rows = staged.where(F.col(PARTITION_COL).isin(overlap))
                self._write(upsert(current, new_rows, spec.key), spec, merged_dir)
                for m in months:
                    if m not in overlap:
                        self.fs.rename(f"{batch_dir}/{PARTITION_COL}={m}", f"{merged_dir}/{PARTITION_COL}={m}")
                source = merged_dir
            else:
                source = batch_dir
            units = [f"{PARTITION_COL}={m}" for m in months]
        else:
            if (mode == "upsert" and self.fs.has_files(table)
                    and not self._left_alone(self.read(spec), staged, spec).isEmpty()):
                merged_dir = f"{stage}/merged"
                self._write(upsert(self.read(spec), staged, spec.key), spec, merged_dir)
                source = merged_dir
            else:
                source = batch_dir
            units = [WHOLE]
        self._publish(spec, run, source, units, keep)
        return {"units": [u.split("=", 1)[-1] for u in units]}

    @staticmethod
    def _left_alone(current: DataFrame, batch: DataFrame, spec: TableSpec) -> DataFrame:
        """Keys and months of the stored rows that a batch does not replace.

        Where there are none, the staged batch is already the new content and is not written again.
        """
        columns = [*spec.key, *([PARTITION_COL] if spec.partitioned else [])]
        return current.select(*columns).join(batch.select(*spec.key), list(spec.key), "left_anti")

    def replace_months(self, spec: TableSpec, months: list[str], rows: DataFrame) -> dict:
        """Publish ``rows`` as the complete content of the given month partitions.

        Months in the list that receive no row become empty; other months are not touched.
        """
        self.recover(spec)
        run = uuid.uuid4().hex[:16]
        stage = self._stage_dir(spec, run)
        source = f"{stage}/batch"
        try:
            self._write(rows, spec, source)
        except Exception:
            self.fs.delete(stage)
            raise
        staged = self._read_staged(spec, source)
        counts = {r["check"]: int(r["violations"])
                  for r in constraint_violations(staged, spec.required, spec.key).collect()}
        if any(counts.values()):
            self.fs.delete(stage)
            raise ConstraintViolation(spec.qualified, counts)
        units = [f"{PARTITION_COL}={m}" for m in months]
        self._publish(spec, run, source, units)
        return {"units": list(months)}

    def _part(self, spec: TableSpec, run: str, source: str, units: list[str]) -> dict:
        """What one table gets.  ``filled`` names the units with rows, so that a restart can tell a month
        that was already moved into place from one that is to become empty."""
        filled = [u for u in units if u == WHOLE or self.fs.exists(f"{source}/{u}")]
        return {"table": spec.name, "run": run, "source": source, "units": units, "filled": filled}

    def _publish(self, spec: TableSpec, run: str, source: str, units: list[str], keep: bool = False) -> None:
        """Swap the units in."""
        stage = self._stage_dir(spec, run)
        marker = self._part(spec, run, source, units) | {"keep": keep, "at": time.time_ns()}
        self.fs.write_text(f"{stage}/_PUBLISHING", json.dumps(marker))
        self._step(spec, "marked")
        self._swap(spec, run, source, units, marker["filled"])
        if keep:
            self.fs.delete(f"{stage}/batch")
            self.fs.delete(f"{stage}/merged")
            return
        for version in self._versions(spec):  # no longer what the last load replaced
            self.fs.write_text(f"{version['stage']}/_OUTDATED", "")
        self._drop_backups(spec, run)
        self.fs.delete(stage)

    # ------------------------------------------------------------------- undo
    def _backup_root(self, spec: TableSpec, run: str) -> str:
        table = self.table_dir(spec)
        return f"{table}/.backup-{run}" if spec.partitioned else f"{table}.backup-{run}"

    def _versions(self, spec: TableSpec) -> list[dict]:
        """Kept versions of a table that can be brought back, the last one first."""
        found = []
        for run in self.fs.list_dirs(f"{self.root}/staging/{spec.name}"):
            stage = self._stage_dir(spec, run)
            if self.fs.exists(f"{stage}/_PUBLISHED") and not self.fs.exists(f"{stage}/_OUTDATED"):
                marker = json.loads(self.fs.read_text(f"{stage}/_PUBLISHING"))
                if marker.get("keep"):
                    found.append(marker | {"run": run, "stage": stage})
        return sorted(found, key=lambda v: -v["at"])

    def undo(self, specs: list[TableSpec]) -> None:
        """Bring tables back to their state before their last load, all of them or none.

        The last load of each must have been made with ``keep=True``; otherwise nothing changes.  One
        marker covers all tables, so a stopped undo is finished for all.
        """
        if self.recover(*specs, undoing=True):
            return  # the undo that was stopped
        versions = [(spec, next(iter(self._versions(spec)), None)) for spec in specs]
        missing = [spec.qualified for spec, version in versions if version is None]
        if missing:
            raise ValueError(f"nothing kept from before the last load of {', '.join(missing)}")
        run = uuid.uuid4().hex[:16]
        parts = [self._part(spec, run, self._backup_root(spec, v["run"]), v["units"]) for spec, v in versions]
        stage = f"{self.root}/staging/{TOGETHER}/{run}"
        parts = [part | {"undone": v["stage"]} for part, (_, v) in zip(parts, versions)]
        self.fs.write_text(f"{stage}/_PUBLISHING", json.dumps({"parts": parts}))
        self._step(specs[0], "marked")
        self._finish(stage, parts, step_hook=True)
        for spec in specs:
            self._drop_backups(spec, run)

    def rewrite_leftovers(self, spec: TableSpec, kept: Callable[[DataFrame], DataFrame]) -> int:
        """Replace every folder outside the live table that still holds its rows by one with only the ``kept`` rows.

        These are the staged output and the replaced folders of earlier loads, which stay usable.  Returns how
        many folders were rewritten.
        """
        table, staged = self.table_dir(spec), f"{self.root}/staging/{spec.name}"
        folders = [f"{staged}/{run}/{part}" for run in self.fs.list_dirs(staged) for part in ("batch", "merged")]
        if spec.partitioned:
            folders += [f"{table}/{d}" for d in self.fs.list_dirs(table) if d.startswith(".backup-")]
        else:
            layer = f"{self.root}/{spec.layer}"
            folders += [f"{layer}/{d}" for d in self.fs.list_dirs(layer) if d.startswith(f"{spec.name}.backup-")]
        folders = [d for d in folders if self.fs.has_files(d)]
        for folder in folders:
            copy = f"{self.root}/staging/rewritten/{uuid.uuid4().hex[:16]}"
            self._write(kept(self._read_staged(spec, folder)), spec, copy)
            self._write(self._read_staged(spec, copy), spec, folder, "overwrite")
            self.fs.delete(copy)
        return len(folders)

    # ------------------------------------------------------------ erased users
    def erase_from_now_on(self, user_ids: list[str]) -> None:
        """Keep users out of this and all later loads.  Only hashes of their ids are stored."""
        rows = self.spark.createDataFrame([(u,) for u in user_ids], "user_id string")
        rows = rows.select(F.sha2("user_id", 256).alias("user_key")).distinct()
        self.without_erased(rows, F.col("user_key"), hashed=True).write.mode("append").parquet(f"{self.root}/erased_users")

    def without_erased(self, rows: DataFrame, user: Column, hashed: bool = False, erased: bool = False) -> DataFrame:
        """``rows`` whose ``user`` was not erased, or with ``erased`` only those whose user was."""
        path = f"{self.root}/erased_users"
        if not self.fs.exists(path):
            return rows.limit(0) if erased else rows
        known = self.spark.read.schema("user_key string").parquet(path).withColumnRenamed("user_key", "_erased")
        key = user if hashed else F.sha2(user, 256)
        return rows.join(known, key == F.col("_erased"), "left_semi" if erased else "left_anti")

    def _finish(self, stage: str, parts: list[dict], step_hook: bool) -> None:
        """Swap in all parts of a marked publication; only then is it finished."""
        for part in parts:
            spec = self._spec(part["table"])
            self._swap(spec, part["run"], part["source"], part["units"], part["filled"], step_hook, done=False)
        for part in parts:
            if "undone" in part:
                self.fs.write_text(f"{part['undone']}/_OUTDATED", "")
        self.fs.write_text(f"{stage}/_PUBLISHED", "")

    def _spec(self, name: str) -> TableSpec:
        return self.specs.get(name) or TABLES[name]

    def _swap(self, spec: TableSpec, run: str, source: str, units: list[str], filled: list[str],
              step_hook: bool = True, done: bool = True) -> None:
        """Move each live folder aside and its staged folder into place."""
        table, backup_root = self.table_dir(spec), self._backup_root(spec, run)
        for i, unit in enumerate(units):
            live = table if unit == WHOLE else f"{table}/{unit}"
            staged = source if unit == WHOLE else f"{source}/{unit}"
            backup = backup_root if unit == WHOLE else f"{backup_root}/{unit}"
            has_staged = self.fs.exists(staged)
            if not has_staged and unit in filled:
                continue  # moved into place before the stop
            if self.fs.exists(live) and not self.fs.exists(backup):
                self.fs.rename(live, backup)
            if step_hook:
                self._step(spec, f"swapping:{i}")
            if has_staged:
                self.fs.rename(staged, live)
            if unit == WHOLE:
                self.fs.mkdirs(live)
                self.fs.write_text(f"{live}/_schema.json", spec.schema.json())
        if done:
            self.fs.write_text(f"{self._stage_dir(spec, run)}/_PUBLISHED", "")
        if self.spark.catalog.databaseExists(spec.layer) and self.spark.catalog.tableExists(spec.qualified):
            if self._owner(spec) == self.root:
                self._refresh(spec)

    def _drop_backups(self, spec: TableSpec, run: str) -> None:
        backup_root = self._backup_root(spec, run)
        if self.fs.exists(backup_root):
            self.fs.delete(backup_root)

    def recover(self, *specs: TableSpec, undoing: bool = False) -> list[str]:
        """Finish publications a stopped run had marked; returns the runs it completed.

        Staged folders named in a marker are swapped in (live folders moved aside first), so
        the table reaches the state the stopped run was publishing.  The stopped run's leftover
        staging and backup folders are kept for an operator to inspect.  With ``specs`` only their
        publications are finished, and with ``undoing`` only the runs that undid a load are returned.
        """
        self.specs |= {s.name: s for s in specs}
        stopped = {stage: parts for spec in specs or [None] for stage, parts in self._stopped(spec)}
        done = []
        for stage, parts in stopped.items():
            self._finish(stage, parts, step_hook=False)
            if "undone" in parts[0] or not undoing:
                done.append(f"{parts[0]['table']}/{parts[0]['run']}")
        return done
