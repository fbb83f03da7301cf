"""Write the ledger to a SQL database and read tables from it over JDBC."""

import os
import re
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager, suppress
from dataclasses import dataclass, field
from typing import Literal

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count, expr
from pyspark.sql.types import StructType

from quarterbook.conventions import RESTATED, TEXT_LIMITS
from quarterbook.errors import SetupError
from quarterbook.operators.columns import enforce_schema
from quarterbook.operators.vintages import count_period_rows
from quarterbook.sources.schemas import LEDGER_SCHEMA
from quarterbook.workspace import materialize_as_table

URL_ENV_VAR = "QUARTERBOOK_JDBC_URL"
PROPERTY_ENV_VARS = {
    "user": "QUARTERBOOK_JDBC_USER",
    "password": "QUARTERBOOK_JDBC_PASSWORD",
}

INSERT_BATCH_SIZE = 10_000
MAX_COLUMN_LENGTHS = {"id": 200, "organisation_id": 200, **TEXT_LIMITS}
TABLE_NAME_PATTERN = re.compile(r"[A-Za-z]\w*(\.[A-Za-z]\w*)*", re.ASCII)

# Per-dialect equality predicates for ASCII literals, sensitive to case and trailing spaces.
EXACT_EQUALITY_TEMPLATES = {
    "derby": "{column} = '{text}' AND LENGTH({column}) = LENGTH('{text}')",
    "postgresql": "{column} = '{text}'",
    "sqlserver": "CAST({column} AS VARBINARY(400)) = CAST(N'{text}' AS VARBINARY(400))",
}
COUNTS_SCHEMA = (
    "series_id bigint, year int, quarter int, n_rows bigint, restated_rows bigint, "
    "unresolved_rows bigint"
)


class _Connection:
    """A driver-side JDBC connection for control statements, never used for bulk data transfer."""

    def __init__(self, jdbc: JavaObject):
        self._jdbc = jdbc

    def quoted(self, name: str) -> str:
        quote = self._jdbc.getMetaData().getIdentifierQuoteString()
        return f"{quote}{name}{quote}"

    def execute(self, *statements: str) -> None:
        """Run `statements` as one transaction."""
        self._jdbc.setAutoCommit(False)
        try:
            for statement in statements:
                self._jdbc.createStatement().execute(statement)
            self._jdbc.commit()
        except BaseException:
            self._jdbc.rollback()
            raise
        finally:
            self._jdbc.setAutoCommit(True)

    def first_row(self, query: str) -> list:
        statement = self._jdbc.createStatement()
        try:
            result = statement.executeQuery(query)
            column_count = result.getMetaData().getColumnCount()
            return (
                [result.getObject(i + 1) for i in range(column_count)]
                if result.next()
                else []
            )
        finally:
            statement.close()

    def has_table(self, table: str) -> bool:
        try:
            self.first_row(f"SELECT 1 FROM {table} WHERE 1 = 0")
        except Py4JJavaError:
            return False
        return True


@dataclass(frozen=True)
class Database:
    """A JDBC URL, credentials, and the maximum number of concurrent connections Spark may open."""

    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8

    @classmethod
    def from_environment(cls) -> "Database":
        """Create a `Database` from QUARTERBOOK_JDBC_URL and any credentials in the environment."""
        if URL_ENV_VAR not in os.environ:
            raise SetupError(f"Set {URL_ENV_VAR} to the JDBC address of the database")
        credentials = {
            key: os.environ[var]
            for key, var in PROPERTY_ENV_VARS.items()
            if var in os.environ
        }
        return cls(os.environ[URL_ENV_VAR], credentials)

    def read(
        self, spark: SparkSession, table: str, split_by: str | None = None
    ) -> DataFrame:
        """Read a table or view, range-partitioned on the integer column `split_by` if given."""
        partitioning = {}
        if split_by:
            with self.connect(spark) as connection:
                column = connection.quoted(split_by)
                query = f"SELECT MIN({column}), MAX({column}) FROM {_validate_table_name(table)}"
                low, high = connection.first_row(query)
            if low is not None:
                partitioning = {
                    "column": split_by,
                    "lowerBound": low,
                    "upperBound": high + 1,
                }
                partitioning["numPartitions"] = min(self.connections, high + 1 - low)
        return spark.read.jdbc(
            self.url,
            _validate_table_name(table),
            properties=dict(self.properties),
            **partitioning,
        )

    def fetch(self, spark: SparkSession, table: str, schema: str) -> DataFrame:
        """Materialize a snapshot of `table` with the columns and types of `schema`.

        Later steps neither re-query the database nor push down filters that use its collation.
        """
        target_schema = StructType.fromDDL(schema)
        df = self.read(
            spark, table, "series_id" if "series_id" in target_schema.names else None
        )
        return materialize_as_table(enforce_schema(df, target_schema))

    def has_table(self, spark: SparkSession, table: str) -> bool:
        """Return whether the table or view exists."""
        with self.connect(spark) as connection:
            return connection.has_table(_validate_table_name(table))

    @contextmanager
    def connect(self, spark: SparkSession) -> Iterator[_Connection]:
        """Open a connection from Spark's JVM, which has the JDBC drivers on its classpath."""
        properties = spark._jvm.java.util.Properties()
        for key, value in self.properties.items():
            properties.setProperty(key, value)
        jdbc = spark._jvm.java.sql.DriverManager.getConnection(self.url, properties)
        try:
            yield _Connection(jdbc)
        finally:
            jdbc.close()


@contextmanager
def embedded_database(spark: SparkSession) -> Iterator[Database]:
    """Yield a temporary in-memory Derby database in Spark's JVM, for trying jobs in local mode."""
    if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        raise SetupError(
            f"Executors cannot reach an embedded database; set {URL_ENV_VAR}"
        )
    null_log_stream = "java.io.OutputStream.nullOutputStream"
    spark._jvm.java.lang.System.setProperty(
        "derby.stream.error.method", null_log_stream
    )
    url = f"jdbc:derby:memory:quarterbook_{uuid.uuid4().hex}"
    try:
        yield Database(f"{url};create=true", connections=2)
    finally:
        # Derby confirms that it has dropped a database by raising an exception.
        with suppress(Py4JJavaError), Database(f"{url};drop=true").connect(spark):
            pass


@contextmanager
def trial_database(
    spark: SparkSession, database: Database | None = None
) -> Iterator[Database]:
    """Yield `database`, falling back to the one set in the environment, then an embedded one."""
    if database or URL_ENV_VAR in os.environ:
        yield database or Database.from_environment()
    else:
        with embedded_database(spark) as embedded:
            yield embedded


def _validate_table_name(table: str) -> str:
    if not TABLE_NAME_PATTERN.fullmatch(table):
        raise ValueError(f"Not a plain table name: {table!r}")
    return table


def ledger_column_types(url: str) -> dict[str, str]:
    """Return each ledger column's SQL type, sizing strings for two UTF-16 units per code point."""
    is_sql_server = url.startswith("jdbc:sqlserver:")
    string_type = "NVARCHAR" if is_sql_server else "VARCHAR"
    return {
        "id": f"{string_type}({2 * MAX_COLUMN_LENGTHS['id']})",
        "series_id": "BIGINT",
        "year": "SMALLINT",
        "quarter": "SMALLINT",
        "organisation_id": f"{string_type}({2 * MAX_COLUMN_LENGTHS['organisation_id']})",
        "organisation_name": f"{string_type}({2 * MAX_COLUMN_LENGTHS['organisation_name']})",
        "headcount": "INTEGER",
        "fte": "INTEGER",
        "original": f"{string_type}({2 * MAX_COLUMN_LENGTHS['original']})",
    }


def is_oversized() -> Column:
    """Check whether a row's name or vintage exceeds the ledger's length limits. Never null."""
    checks = (
        f"coalesce(length({name}), 0) > {limit}" for name, limit in TEXT_LIMITS.items()
    )
    return expr(" OR ".join(checks))


def count_ledger_table(
    spark: SparkSession, database: Database, table: str
) -> DataFrame:
    """Compute `count_period_rows` for a ledger table, pushed down if exact matching is possible."""
    template = EXACT_EQUALITY_TEMPLATES.get(database.url.split(":")[1])
    if template is None:
        return count_period_rows(database.read(spark, table, split_by="series_id"))
    schema = StructType.fromDDL(COUNTS_SCHEMA)
    with database.connect(spark) as connection:
        columns = list(map(connection.quoted, schema.names))
        is_restated = template.format(
            column=connection.quoted("original"), text=RESTATED
        )
        conditions = (
            "1 = 1",
            is_restated,
            f"{connection.quoted('organisation_id')} IS NULL",
        )
    keys = ", ".join(columns[:3])
    sums = ", ".join(
        f"SUM(CAST(CASE WHEN {condition} THEN 1 ELSE 0 END AS BIGINT)) AS {name}"
        for name, condition in zip(columns[3:], conditions)
    )
    query = f"(SELECT {keys}, {sums} FROM {_validate_table_name(table)} GROUP BY {keys}) counts"
    counts = spark.read.jdbc(database.url, query, properties=dict(database.properties))
    return enforce_schema(counts, schema)


def write_ledger_table(
    ledger: DataFrame,
    database: Database,
    table: str,
    mode: Literal["append", "replace"],
) -> None:
    """Write `ledger` to `table` atomically, creating the table if it does not exist.

    Spark commits each partition separately, so executors write to a staging table, which the
    database then copies to the target in one transaction. A rerun task may stage duplicate rows
    with the same id, so the insert deduplicates if the staged and observed row counts differ.
    """
    if mode not in ("append", "replace"):
        raise ValueError(f"mode must be 'append' or 'replace', not {mode!r}")
    staging = f"{_validate_table_name(table)}_staging_{uuid.uuid4().hex[:12]}"
    observation = Observation()
    df = enforce_schema(ledger, StructType.fromDDL(LEDGER_SCHEMA), MAX_COLUMN_LENGTHS)
    writer = df.observe(observation, count("*").alias("rows")).write.options(
        batchsize=INSERT_BATCH_SIZE, numPartitions=database.connections
    )
    with database.connect(ledger.sparkSession) as connection:
        types = {
            connection.quoted(c): dtype
            for c, dtype in ledger_column_types(database.url).items()
        }
        try:
            writer.jdbc(database.url, staging, properties=dict(database.properties))
            [staged_count] = connection.first_row(
                f"SELECT SUM(CAST(1 AS BIGINT)) FROM {staging}"
            )
            select = (
                "SELECT"
                if staged_count == observation.get["rows"]
                else "SELECT DISTINCT"
            )
            statements = []
            if not connection.has_table(table):
                columns = ", ".join(
                    f"{column} {dtype}" for column, dtype in types.items()
                )
                statements.append(f"CREATE TABLE {table} ({columns})")
            elif mode == "replace":
                statements.append(f"DELETE FROM {table}")
            values = ", ".join(
                f"CAST({column} AS {dtype})" for column, dtype in types.items()
            )
            insert = f"INSERT INTO {table} ({', '.join(types)}) {select} {values} FROM {staging}"
            connection.execute(*statements, insert)
        finally:
            if connection.has_table(staging):
                connection.execute(f"DROP TABLE {staging}")
