"""The run workspace: one namespace that holds a run's written tables.

Every job that writes tables, models or CSV folders does so inside a
workspace. Its namespace lives under the session's warehouse folder, which
on a cluster is shared storage, so tables survive the loss of executors and
later jobs can reuse them.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession

from hinterland.session import checkpoint_dir

_NAME = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*$")

# Write modes of save(): create-only, create-or-replace, or append.
SAVE_MODES = ("create", "replace", "append")
# Last line of a commit. Without it, the commit was cut short and does not count.
_COMPLETE = "complete"


def _check_name(name: str) -> str:
    if not _NAME.match(name):
        raise ValueError(f"not a plain identifier: {name!r}")
    return name


class Workspace:
    """A named namespace of tables plus folders for models and exports."""

    def __init__(self, spark: SparkSession, database: str):
        self.spark = spark
        self.database = _check_name(database)
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.database}`")
        self._location = spark.catalog.getDatabase(self.database).locationUri.rstrip("/")
        checkpoint_dir(spark, self.path("_checkpoints"))

    @classmethod
    def fresh(cls, spark: SparkSession, prefix: str = "run") -> "Workspace":
        """A workspace under a new unique name, for one run of a job."""
        return cls(spark, f"{_check_name(prefix)}_{uuid.uuid4().hex[:12]}")

    # Tables -----------------------------------------------------------------

    def qualified(self, table: str) -> str:
        return f"`{self.database}`.`{_check_name(table)}`"

    def _hadoop(self, path: str):
        hadoop = self.spark._jvm.org.apache.hadoop.fs.Path(path)
        return hadoop.getFileSystem(self.spark._jsc.hadoopConfiguration()), hadoop

    def _commits(self, table: str) -> str:
        # Table names ignore case, as in the catalog.
        return self.path("tables", table.lower(), "_commits")

    def _latest(self, table: str) -> tuple[int, list[str]]:
        """Number and folders of the table's last complete commit; number 0 if there is none."""
        fs, folder = self._hadoop(self._commits(table))
        if not fs.exists(folder):
            return 0, []
        numbers = sorted((int(f.getPath().getName()) for f in fs.listStatus(folder)), reverse=True)
        for number in numbers:
            stream = fs.open(self._hadoop(f"{self._commits(table)}/{number}")[1])
            try:
                lines = self.spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8").split("\n")
            finally:
                stream.close()
            if lines[-1] == _COMPLETE:
                return numbers[0], lines[:-1]
        return (numbers[0] if numbers else 0), []

    def _commit(self, table: str, number: int, folders: list[str]) -> None:
        """Make ``folders`` the table. Fails if another run has committed since ``number`` was read."""
        fs, path = self._hadoop(f"{self._commits(table)}/{number + 1}")
        stream = fs.create(path, False)
        try:
            stream.write(bytearray("\n".join([*folders, _COMPLETE]).encode()))
        finally:
            stream.close()
        if folders:
            sources = " UNION ALL ".join(f"SELECT * FROM parquet.`{self.path('tables', table.lower())}/{f}`" for f in folders)
            self.spark.sql(f"CREATE OR REPLACE VIEW {self.qualified(table)} AS {sources}")
        else:
            self.spark.sql(f"DROP VIEW IF EXISTS {self.qualified(table)}")

    def exists(self, table: str) -> bool:
        return bool(self._latest(_check_name(table))[1])

    def table(self, table: str) -> DataFrame:
        folders = self._latest(_check_name(table))[1]
        if not folders:
            raise ValueError(f"no table {table} in {self.database}")
        return self.spark.read.parquet(*[f"{self.path('tables', table.lower())}/{f}" for f in folders])

    def save(self, df: DataFrame, table: str, mode: str = "replace") -> DataFrame:
        """Write ``df`` as a Parquet table and return a scan of the written table.

        ``mode`` is ``create`` (fail if the table exists), ``replace`` or
        ``append``. Rows go to a new folder, and a commit that names the
        table's folders comes last. So a stopped write leaves the table as it
        was, ``df`` may read the table it replaces, and any process that opens
        the workspace finds the tables, whatever its catalog. Reading the
        table back cuts the lineage.
        """
        if mode not in SAVE_MODES:
            raise ValueError(f"mode must be one of {sorted(SAVE_MODES)}")
        number, folders = self._latest(_check_name(table))
        if mode == "create" and folders:
            raise ValueError(f"table {table} exists in {self.database}")
        new = f"rows_{uuid.uuid4().hex}"
        df.write.parquet(f"{self.path('tables', table.lower())}/{new}")
        self._commit(table, number, [*(folders if mode == "append" else []), new])
        return self.table(table)

    def drop(self, table: str) -> None:
        """Leave the table out of the workspace; its files stay for those who read them."""
        number, folders = self._latest(_check_name(table))
        if folders:
            self._commit(table, number, [])

    def tables(self) -> list[str]:
        fs, folder = self._hadoop(self.path("tables"))
        names = [f.getPath().getName() for f in fs.listStatus(folder)] if fs.exists(folder) else []
        return sorted(name for name in names if self.exists(name))

    # Folders ------------------------------------------------------------------

    @property
    def location(self) -> str:
        return self._location

    def path(self, *parts: str) -> str:
        """A folder or file path inside the workspace's own location."""
        return "/".join([self._location, *(_check_name(p) for p in parts)])

    def has_path(self, path: str) -> bool:
        """Whether a file or folder exists on the workspace's storage."""
        fs, hadoop = self._hadoop(path)
        return fs.exists(hadoop)

    def has_model(self, path: str) -> bool:
        """Whether a model has been written completely at ``path``."""
        return self.has_path(f"{path}/_SUCCESS")
