"""JDBC sink that upserts datasets into a relational database."""

import math
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from dataclasses import dataclass, field
from itertools import pairwise
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barloom import storage
from barloom.datasets import Dataset
from barloom.functions.hashing import row_hash
from barloom.plans.lineage import materialize

URL_KEY = "spark.barloom.database.url"
CONNECTIONS_KEY = "spark.barloom.database.connections"

_ROW_KEY = "row_key"
_ROW_HASH = "row_hash"
_COPY_ID = "copy_id"
_ROW_KEY_LENGTH = 32
# Only these string columns are compared in SQL. All others use the database's unbounded text type.
_SHORT_TEXT_LENGTHS = {_ROW_KEY: _ROW_KEY_LENGTH, _COPY_ID: 36}
_MAX_HASH = 2**63 - 1

# Disable the log file in the working directory and allow a page cache of up to 128 MB.
_EMBEDDED_DERBY_PROPERTIES = {
    "derby.stream.error.method": "java.io.Writer.nullWriter",
    "derby.storage.pageCacheSize": "4000",
    "derby.storage.logBufferSize": "1048576",
    "derby.storage.logSwitchInterval": "33554432",
    "derby.storage.checkpointInterval": "134217728",
}


@dataclass(frozen=True)
class Database:
    """A JDBC database with one table per dataset. ``properties`` holds user, password, etc.

    Databases differ in how they compare case, trailing spaces and nulls in keys, so rows are
    matched on an indexed ``row_key`` column, a hash of the dataset's key. The ``row_hash`` column
    is used for change detection.
    """

    url: str = field(repr=False)
    properties: dict[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8
    rows_per_transaction: int = 250_000

    def upsert(self, dataset: Dataset, df: DataFrame) -> DataFrame:
        """Upsert rows by the dataset's key and return the table read back from the database.

        Spark detects new and changed rows, so a nightly export writes only the delta. Executors
        write it to a staging table over ``connections`` parallel connections, and it is then merged
        in one transaction per key range. Retrying after a failure writes only the remaining rows.
        """
        spark, table = df.sparkSession, dataset.name
        key_hash = F.sha2(F.to_json(F.struct(*dataset.key)), 256).substr(
            1, _ROW_KEY_LENGTH
        )
        changed_df = df.withColumns(
            {_ROW_KEY: key_hash, _ROW_HASH: row_hash(df.columns)}
        )
        with self._session(spark) as session:
            if session.is_ready(table):
                existing_df = self._read(spark, table)
                changed_df = materialize(
                    changed_df.join(existing_df, [_ROW_KEY, _ROW_HASH], "left_anti")
                )
            else:
                self._append(changed_df.limit(0), table)
                session.index(table, _ROW_KEY, unique=True)
            self._merge(session, changed_df, table)
        return self._read(spark, table).select(*df.columns)

    def _read(self, spark: SparkSession, table: str) -> DataFrame:
        return spark.read.jdbc(
            self.url,
            table,
            column=_ROW_HASH,
            lowerBound=-_MAX_HASH,
            upperBound=_MAX_HASH,
            numPartitions=self.connections,
            properties=self.properties,
        )

    def _merge(self, session: "_Session", changed_df: DataFrame, table: str) -> None:
        """Merge the changed rows into ``table`` through a staging table."""
        staging_table = f"{table}_{uuid.uuid4().hex[:12]}"
        row_key = session.quote(_ROW_KEY)
        copy_id = session.quote(_COPY_ID)
        columns = ", ".join(map(session.quote, changed_df.columns))
        row_count = changed_df.count()
        # Unlike Spark's built-in random functions, Java UUIDs differ between task attempts.
        staged_df = changed_df.withColumn(
            _COPY_ID, F.expr("reflect('java.util.UUID', 'randomUUID')")
        )
        self._append(staged_df.limit(0), staging_table)
        try:
            self._append(staged_df, staging_table)
            session.index(staging_table, _ROW_KEY)
            dedup_clause = ""
            # A task retried after committing leaves duplicate rows in the staging table.
            if session.count(staging_table) > row_count:
                is_duplicate = (
                    f"twin.{row_key} = own.{row_key} AND twin.{copy_id} < own.{copy_id}"
                )
                dedup_clause = f"AND NOT EXISTS (SELECT 1 FROM {staging_table} twin WHERE {is_duplicate})"
            for predicate in _build_key_range_predicates(
                row_key, math.ceil(row_count / self.rows_per_transaction)
            ):
                from_clause = f"FROM {staging_table} own WHERE {predicate}"
                session.run(
                    f"DELETE FROM {table} WHERE {row_key} IN (SELECT {row_key} {from_clause})",
                    f"INSERT INTO {table} ({columns}) SELECT {columns} {from_clause} {dedup_clause}",
                )
        finally:
            session.run(f"DROP TABLE {staging_table}")

    def _append(self, df: DataFrame, table: str) -> None:
        varchar_columns = (name for name in df.columns if name in _SHORT_TEXT_LENGTHS)
        df.write.options(
            createTableColumnTypes=", ".join(
                f"{c} VARCHAR({_SHORT_TEXT_LENGTHS[c]})" for c in varchar_columns
            ),
            numPartitions=self.connections,
            batchsize=10_000,
        ).jdbc(self.url, table, mode="append", properties=self.properties)

    @contextmanager
    def _session(self, spark: SparkSession) -> Iterator["_Session"]:
        java = spark._jvm.java
        properties = java.util.Properties()
        for name, value in self.properties.items():
            properties.setProperty(name, value)
        with closing(
            java.sql.DriverManager.getConnection(self.url, properties)
        ) as connection:
            connection.setAutoCommit(False)
            yield _Session(connection)


class _Session:
    """Runs the SQL statements that Spark's JDBC writer can't issue, one transaction per call."""

    def __init__(self, connection) -> None:
        self._connection = connection

    def quote(self, name: str) -> str:
        quote_char = self._connection.getMetaData().getIdentifierQuoteString()
        return f"{quote_char}{name}{quote_char}"

    def is_ready(self, table: str) -> bool:
        """Return whether the table exists and has a unique index."""
        with self._transaction():
            metadata = self._connection.getMetaData()
            stored_name = (
                table.upper() if metadata.storesUpperCaseIdentifiers() else table
            )
            namespace = self._connection.getCatalog(), self._connection.getSchema()
            with closing(metadata.getTables(*namespace, stored_name, None)) as tables:
                if not tables.next():
                    return False
            with closing(
                metadata.getIndexInfo(*namespace, stored_name, True, True)
            ) as unique_indexes:
                return unique_indexes.next()

    def index(self, table: str, column: str, unique: bool = False) -> None:
        index_type = "UNIQUE INDEX" if unique else "INDEX"
        self.run(f"CREATE {index_type} {table}_key ON {table} ({self.quote(column)})")

    def count(self, table: str) -> int:
        with self._transaction() as statement:
            result = statement.executeQuery(f"SELECT COUNT(*) FROM {table}")
            result.next()
            return result.getLong(1)

    def run(self, *commands: str) -> None:
        with self._transaction() as statement:
            for command in commands:
                statement.executeUpdate(command)

    @contextmanager
    def _transaction(self) -> Iterator:
        try:
            with closing(self._connection.createStatement()) as statement:
                yield statement
        except BaseException:
            self._connection.rollback()
            raise
        self._connection.commit()


def get_database(spark: SparkSession, url: str) -> Database:
    """Return the database at ``url``, using ``spark.barloom.database.connections`` connections."""
    return Database(url, connections=int(spark.conf.get(CONNECTIONS_KEY, "8")))


def get_configured_database(spark: SparkSession, db_dir: str) -> Database:
    """Return the database configured in ``spark.barloom.database.url``.

    If unset, a local session falls back to the embedded Derby database bundled with Spark, stored
    in ``db_dir``. Only the current process can access it, so it can't be used on a cluster.
    """
    if url := spark.conf.get(URL_KEY, None):
        return get_database(spark, url)
    location = urlparse(db_dir)
    if not storage.is_local_mode(spark) or location.scheme not in ("", "file"):
        raise RuntimeError(f"set {URL_KEY} to a database that all executors can reach")
    for name, value in _EMBEDDED_DERBY_PROPERTIES.items():
        spark._jvm.java.lang.System.setProperty(name, value)
    return get_database(spark, f"jdbc:derby:{location.path};create=true")


def _build_key_range_predicates(row_key: str, num_ranges: int) -> list[str]:
    """Build SQL predicates that split the hexadecimal key space into equal ranges."""
    width = _ROW_KEY_LENGTH
    key_space_size = 16**_ROW_KEY_LENGTH
    bounds = [key_space_size * i // max(num_ranges, 1) for i in range(num_ranges + 1)]
    return [
        f"{row_key} BETWEEN '{low:0{width}x}' AND '{high - 1:0{width}x}'"
        for low, high in pairwise(bounds)
    ]
