"""The posting store on disk: write-once Parquet folders and a commit log.

Plain Parquet cannot be updated in place, so a job that changes the store
writes its output to fresh folders and then commits by creating the next
numbered file in `_commits/`: a complete draft is renamed, which fails if the
name is taken, so of two writers racing for the same version only one wins, and a job that
dies before committing leaves only unreferenced folders behind.  Each commit
records the whole state:

    postings     pull-date partition -> folder of its postings (NULL: the seed tables)
    skills       folders of appended skill batches
    seed_skills  whether the seed's skill rows still belong to the table
    quarantine   folders of set-aside responses
    processed    folders of the landings (response_seq, landed_at) that ingest used
    pages        folders of page texts, one row per fetch that was stripped
    streams      last committed micro-batch id per streaming query
    run_date     pull date of the weekly run that committed this version, if one did
    as_of        run whose rows count, where postings were written for several runs at once

Postings are kept per pull-date partition.  A job rewrites only the
partitions that hold rows it changes (new postings, filled URLs, filled
text) and carries the others over by reference, so a weekly run costs what
it changes rather than the size of the store.  The first job on a seeded
store writes every partition.

A store may start from a seed folder of tables (stored_postings,
legacy_postings, stored_skills), which are read in place and never changed.
Nothing in the store is ever overwritten or deleted.  Tables that grow by a
folder per run merge them as they go: eight folders of one size become one of
the next size, so a table never has more than a few dozen.  `unused_folders`
lists what the newest versions no longer name.
"""

from __future__ import annotations

import json
import uuid
from urllib.parse import unquote
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from jobsight.schemas import PAGE_TEXT_SCHEMA, POSTING_SCHEMA, SKILL_SCHEMA
from jobsight.sources.tables import combine_store, read_legacy_postings, read_stored_postings, read_stored_skills

PROCESSED_SCHEMA = "response_seq bigint, landed_at timestamp"
QUARANTINE_SCHEMA = "response_seq bigint, landed_at timestamp, status int, reason string"
APPENDED_TABLES = {"skills": SKILL_SCHEMA, "quarantine": QUARANTINE_SCHEMA, "processed": PROCESSED_SCHEMA, "pages": PAGE_TEXT_SCHEMA}
MERGE_AT = 8
PARTITION_COLUMN = "pull_partition"
#: Runs between which a posting row was current, in folders written for several runs at once.
VALIDITY_SCHEMA = "valid_from int, valid_to int"
NO_PULL_DATE = "none"


def partition_key(pulled_date: str = "pulled_date"):
    """The pull-date partition a posting row is kept in."""
    return F.coalesce(F.col(pulled_date).cast("string"), F.lit(NO_PULL_DATE))


def changed_partitions(rows: DataFrame, pulled_date: str = "pulled_date") -> list[str]:
    """Distinct partitions of `rows` (bounded by the number of pull weeks)."""
    return sorted(r[0] for r in rows.select(partition_key(pulled_date)).distinct().collect())


def _merges(folder: str) -> int:
    """How many merges an appended folder has behind it (the start of its name)."""
    level = folder.rsplit("/", 1)[1].partition("-")[0]
    return int(level) if level.isdigit() else 0


def _written_folder(folder: str) -> str:
    """The folder that one write made, for it or for one of its partitions."""
    above, name = folder.rsplit("/", 1)
    return above if "=" in name else folder


class CommitConflict(RuntimeError):
    """Another writer committed the same store version first."""


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def _partitions(spark: SparkSession, folder: str, column: str) -> dict[str, str]:
    """Value of `column` -> folder, for a table written by that column."""
    fs, jdir = _fs(spark, folder)
    names = [s.getPath().getName() for s in fs.listStatus(jdir) if s.isDirectory()]
    return {unquote(n[len(column) + 1 :]): f"{folder}/{n}" for n in names if n.startswith(column + "=")}


def _rename_to_new(spark: SparkSession, source, target: str) -> None:
    """Give a complete file its final name, unless that name is taken."""
    jvm, gateway = spark.sparkContext._jvm, spark.sparkContext._gateway
    rename = getattr(jvm.org.apache.hadoop.fs, "Options$Rename")
    options = gateway.new_array(rename, 1)
    options[0] = rename.NONE
    path = jvm.org.apache.hadoop.fs.Path(target)
    context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(source.toUri(), spark.sparkContext._jsc.hadoopConfiguration())
    try:
        context.rename(source, path, options)
    except Exception as exc:
        if "FileAlreadyExistsException" in str(exc):
            raise CommitConflict(f"{target} was committed by another writer") from exc
        raise


@dataclass(frozen=True)
class StoreState:
    version: int = 0
    postings: dict | None = None
    skills: tuple[str, ...] = ()
    quarantine: tuple[str, ...] = ()
    processed: tuple[str, ...] = ()
    pages: tuple[str, ...] = ()
    streams: dict = field(default_factory=dict)
    seed_skills: bool = True
    run_date: str | None = None
    as_of: int | None = None

    def to_json(self) -> str:
        return json.dumps(
            {
                "version": self.version,
                "postings": self.postings,
                "skills": list(self.skills),
                "quarantine": list(self.quarantine),
                "processed": list(self.processed),
                "pages": list(self.pages),
                "streams": self.streams,
                "seed_skills": self.seed_skills,
                "run_date": self.run_date,
                "as_of": self.as_of,
            },
            sort_keys=True,
        )

    @staticmethod
    def from_json(text: str) -> "StoreState":
        d = json.loads(text)
        return StoreState(
            version=d["version"],
            postings=None if d["postings"] is None else dict(d["postings"]),
            skills=tuple(d["skills"]),
            quarantine=tuple(d["quarantine"]),
            processed=tuple(d["processed"]),
            pages=tuple(d.get("pages", ())),
            streams=dict(d["streams"]),
            seed_skills=bool(d.get("seed_skills", True)),
            run_date=d.get("run_date"),
            as_of=d.get("as_of"),
        )


@dataclass(frozen=True)
class PostingStore:
    root: str
    seed: str | None = None

    # --- commit log -----------------------------------------------------------

    def _commit_path(self, version: int) -> str:
        return f"{self.root}/_commits/{version:010d}.json"

    def versions(self, spark: SparkSession) -> list[int]:
        """Numbers of all committed versions, in order."""
        fs, jdir = _fs(spark, f"{self.root}/_commits")
        names = [s.getPath().getName() for s in fs.listStatus(jdir)] if fs.exists(jdir) else []
        return sorted(int(n.removesuffix(".json")) for n in names if n.endswith(".json"))

    def state(self, spark: SparkSession, version: int | None = None) -> StoreState:
        """The newest version, or a given one; version 0 is the seed."""
        if version is None:
            version = max(self.versions(spark), default=0)
        if version == 0:
            return StoreState()
        fs, jpath = _fs(spark, self._commit_path(version))
        stream = fs.open(jpath)
        try:
            text = spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()
        return StoreState.from_json(text)

    def commit(self, spark: SparkSession, base: StoreState, **changes) -> StoreState:
        """Atomically publish `base` with `changes` as the next version."""
        new = replace(base, **{"version": base.version + 1, "run_date": None, **changes})
        target = self._commit_path(new.version)
        fs, draft = _fs(spark, f"{target}.{uuid.uuid4().hex}.draft")
        out = fs.create(draft, False)
        try:
            out.write(bytearray(new.to_json().encode("utf-8")))
        finally:
            out.close()
        _rename_to_new(spark, draft, target)
        return new

    def new_folder(self, kind: str, merges: int = 0) -> str:
        return f"{self.root}/{kind}/{merges}-{uuid.uuid4().hex}"

    def appended(self, spark: SparkSession, kind: str, folders: tuple[str, ...], new: str) -> tuple[str, ...]:
        """The folders of an appended table with a new one; eight of one size are merged into one of the next."""
        folders, merges = (*folders, new), 0
        while len(folders) >= MERGE_AT and all(_merges(f) == merges for f in folders[-MERGE_AT:]):
            merges += 1
            target = self.new_folder(kind, merges)
            rows = spark.read.schema(APPENDED_TABLES[kind]).parquet(*folders[-MERGE_AT:])
            rows.hint("rebalance").write.mode("errorifexists").parquet(target)
            folders = (*folders[:-MERGE_AT], target)
        return folders

    def unused_folders(self, spark: SparkSession, keep_versions: int = 10) -> list[str]:
        """Folders that none of the newest versions names: left by failed runs, or replaced since.

        Nothing is removed here.  A run that is still writing has folders that no
        version names yet, so remove them only while no job runs.
        """
        used = set()
        for version in self.versions(spark)[-keep_versions:]:
            state = self.state(spark, version)
            named = [*(state.postings or {}).values(), *(f for kind in APPENDED_TABLES for f in getattr(state, kind))]
            used.update(_written_folder(f) for f in named)
        found = []
        for kind in ("postings", *APPENDED_TABLES):
            fs, jdir = _fs(spark, f"{self.root}/{kind}")
            if fs.exists(jdir):
                found += [f"{self.root}/{kind}/{s.getPath().getName()}" for s in fs.listStatus(jdir)]
        return sorted(set(found) - used)

    # --- readers ----------------------------------------------------------------

    def postings_at(self, spark: SparkSession, state: StoreState, only: list[str] | None = None) -> DataFrame:
        """Postings of a version; with `only`, just those pull-date partitions are opened."""
        if state.postings is not None:
            folders = [state.postings[k] for k in sorted(state.postings) if only is None or k in only]
            if not folders:
                return spark.createDataFrame([], POSTING_SCHEMA)
            if state.as_of is None:
                return spark.read.schema(POSTING_SCHEMA).parquet(*folders)
            # Partitions that were rewritten since have no such columns: their rows all count.
            rows = spark.read.schema(StructType([*POSTING_SCHEMA.fields, *StructType.fromDDL(VALIDITY_SCHEMA).fields])).parquet(*folders)
            current = F.coalesce(F.col("valid_from") <= state.as_of, F.lit(True)) & F.coalesce(F.col("valid_to") > state.as_of, F.lit(True))
            return rows.where(current).select(*POSTING_SCHEMA.names)
        if self.seed is None:
            return spark.createDataFrame([], POSTING_SCHEMA)
        return combine_store(read_stored_postings(spark, self.seed), read_legacy_postings(spark, self.seed))

    def skills_at(self, spark: SparkSession, state: StoreState) -> DataFrame:
        if self.seed and state.seed_skills:
            base = read_stored_skills(spark, self.seed)
        else:
            base = spark.createDataFrame([], SKILL_SCHEMA)
        if not state.skills:
            return base
        return base.unionByName(spark.read.schema(SKILL_SCHEMA).parquet(*state.skills))

    def processed_at(self, spark: SparkSession, state: StoreState) -> DataFrame:
        if not state.processed:
            return spark.createDataFrame([], PROCESSED_SCHEMA)
        return spark.read.schema(PROCESSED_SCHEMA).parquet(*state.processed)

    def quarantine_at(self, spark: SparkSession, state: StoreState) -> DataFrame:
        """Responses that yielded nothing, without those of which a later landing was used."""
        if not state.quarantine:
            return spark.createDataFrame([], QUARANTINE_SCHEMA)
        rows = spark.read.schema(QUARANTINE_SCHEMA).parquet(*state.quarantine)
        return rows.join(self.processed_at(spark, state).select("response_seq"), "response_seq", "left_anti")

    def pages_at(self, spark: SparkSession, state: StoreState) -> DataFrame:
        if not state.pages:
            return spark.createDataFrame([], PAGE_TEXT_SCHEMA)
        return spark.read.schema(PAGE_TEXT_SCHEMA).parquet(*state.pages)

    def not_yet_recorded(self, spark: SparkSession, kind: str, state: StoreState, rows: DataFrame) -> DataFrame:
        """Rows of responses that the table `kind` (quarantine or processed) does not hold yet."""
        folders = getattr(state, kind)
        if not folders:
            return rows
        known = spark.read.schema(APPENDED_TABLES[kind]).parquet(*folders)
        return rows.join(known.select("response_seq"), "response_seq", "left_anti")

    def current_postings(self, spark: SparkSession) -> DataFrame:
        return self.postings_at(spark, self.state(spark))

    def current_skills(self, spark: SparkSession) -> DataFrame:
        return self.skills_at(spark, self.state(spark))

    # --- writers (data only; visible after commit) ---------------------------------

    def write_postings(self, df: DataFrame) -> dict:
        """Write postings per pull-date partition, with the runs they are valid for if `df` has them; returns partition -> folder."""
        folder = self.new_folder("postings")
        validity = [c for c in StructType.fromDDL(VALIDITY_SCHEMA).names if c in df.columns]
        keyed = df.select(*[F.col(f.name).cast(f.dataType) for f in POSTING_SCHEMA.fields], *validity, partition_key().alias(PARTITION_COLUMN))
        # Rebalance on the partition key so each pull week lands in a few
        # well-sized files (AQE merges small and splits skewed partitions)
        # instead of one file per task per week.
        keyed = keyed.hint("rebalance", PARTITION_COLUMN)
        keyed.write.mode("errorifexists").partitionBy(PARTITION_COLUMN).parquet(folder)
        return _partitions(df.sparkSession, folder, PARTITION_COLUMN)

    def write_by_run(self, kind: str, rows: DataFrame) -> dict[int, str]:
        """Write rows of an appended table for several runs at once; returns `run` -> folder."""
        folder = self.new_folder(kind)
        schema = APPENDED_TABLES[kind]
        keyed = rows.select(*(StructType.fromDDL(schema) if isinstance(schema, str) else schema).names, "run")
        keyed.hint("rebalance", "run").write.mode("errorifexists").partitionBy("run").parquet(folder)
        return {int(run): path for run, path in _partitions(rows.sparkSession, folder, "run").items()}

    def postings_after(self, state: StoreState, written: dict) -> dict:
        """Partition map of the next version: `written` replaces its partitions."""
        return {**(state.postings or {}), **written}

    def write_skills(self, rows: DataFrame) -> str:
        """Skill rows of one batch; row ids are left NULL, (posting_id, skill) is the key."""
        folder = self.new_folder("skills")
        rows.select(F.lit(None).cast("long").alias("id"), "posting_id", "skill", "category", "extracted_date").write.mode(
            "errorifexists"
        ).parquet(folder)
        return folder

    def write_quarantine(self, rows: DataFrame) -> str:
        folder = self.new_folder("quarantine")
        rows.select("response_seq", "landed_at", "status", "reason").write.mode("errorifexists").parquet(folder)
        return folder

    def write_processed(self, rows: DataFrame) -> str:
        folder = self.new_folder("processed")
        rows.select("response_seq", "landed_at").write.mode("errorifexists").parquet(folder)
        return folder
