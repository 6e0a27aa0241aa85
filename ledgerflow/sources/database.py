"""Read and write dimension tables in a relational database over JDBC."""

from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.runtime import is_local, create_local_df
from ledgerflow.specs import UPDATED_AT, DimensionSpec, to_ddl

_CONF_PREFIX = "spark.ledgerflow.database"
_RANGE_TYPES = ("int", "bigint", "date")


@dataclass(frozen=True)
class Database:
    """A JDBC connection. ``options`` are Spark's JDBC options, such as user and password.

    ``connections`` is the maximum number of tasks that use the database concurrently, and ``text_type`` is the
    SQL type of exported string columns.
    """

    url: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8
    text_type: str = "VARCHAR(4000)"

    @classmethod
    def configured(cls, spark: SparkSession) -> "Database | None":
        """Return the database configured by ``spark.ledgerflow.database.url``, ``.user`` and ``.password``, if any."""
        config = {
            name: spark.conf.get(f"{_CONF_PREFIX}.{name}", None)
            for name in ("url", "user", "password")
        }
        url = config.pop("url")
        return (
            cls(url, {name: value for name, value in config.items() if value})
            if url
            else None
        )

    @classmethod
    def in_process(cls, spark: SparkSession) -> "Database":
        """Create an in-memory database on the embedded Derby engine that ships with Spark. No server is required."""
        if not is_local(spark):
            raise RuntimeError(
                f"executors can't reach an in-process database; name a shared one in {_CONF_PREFIX}.url"
            )
        # Stop Derby from writing a log file to the working directory; errors are still raised as exceptions.
        spark.sparkContext.setSystemProperty(
            "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
        )
        return cls(
            f"jdbc:derby:memory:ledgerflow{uuid4().hex};create=true", connections=2
        )

    def has_table(self, spark: SparkSession, name: str) -> bool:
        with self._connection(spark) as connection:
            metadata = connection.getMetaData()
            stored_name = (
                name.upper() if metadata.storesUpperCaseIdentifiers() else name
            )
            return metadata.getTables(
                None, connection.getSchema(), stored_name, None
            ).next()

    def export(self, df: DataFrame, spec: DimensionSpec) -> None:
        """Write a dimension to a new table and index its key, preserving dates and decimals exactly."""
        self._write(df, spec, spec.name, "errorifexists")
        self._execute(
            df.sparkSession,
            f"CREATE INDEX {spec.name}_by_key ON {spec.name} ({_format_columns(spec.key)})",
        )

    def merge(self, changes_df: DataFrame, spec: DimensionSpec) -> None:
        """Upsert the given rows atomically.

        Rows are written to a staging table, deduplicated because task retries may write them twice, and then applied
        in a single MERGE statement.
        """
        spark = changes_df.sparkSession
        staging_table = f"{spec.name}_{uuid4().hex[:12]}"
        merge_condition = _format_columns(spec.key, 't."{0}" = s."{0}"', " AND ")
        updates = _format_columns([*spec.mutable, UPDATED_AT], '"{0}" = s."{0}"')
        values = _format_columns(spec.stored_columns, 's."{0}"')
        with self._scratch_table(
            spark, spec, f"{staging_table}_sent"
        ), self._scratch_table(spark, spec, staging_table):
            self._write(changes_df, spec, f"{staging_table}_sent", "append")
            self._execute(
                spark,
                f"INSERT INTO {staging_table} SELECT DISTINCT * FROM {staging_table}_sent",
            )
            self._execute(
                spark,
                f"MERGE INTO {spec.name} t USING {staging_table} s ON ({merge_condition}) WHEN MATCHED THEN UPDATE SET {updates} "
                f"WHEN NOT MATCHED THEN INSERT ({_format_columns(spec.stored_columns)}) VALUES ({values})",
            )

    def read(self, spark: SparkSession, spec: DimensionSpec) -> DataFrame:
        """Read a dimension directly from the database, range-partitioned on its first key column where possible.

        Filters and column pruning are pushed down to the database.
        """
        options = {"fetchsize": "10000", **self.options}
        key = spec.key[0]
        if spec.columns[key] in _RANGE_TYPES:
            bounds_query = f'(SELECT MIN("{key}") AS low, MAX("{key}") AS high FROM {spec.name}) bounds'
            lower_bound, upper_bound = spark.read.jdbc(
                self.url, bounds_query, properties=options
            ).first()
            if lower_bound is not None:
                options |= {
                    "partitionColumn": key,
                    "lowerBound": str(lower_bound),
                    "upperBound": str(upper_bound),
                    "numPartitions": str(self.connections),
                }
        df = spark.read.jdbc(self.url, spec.name, properties=options)
        return df.select(
            *(
                F.col(name).cast(data_type)
                for name, data_type in spec.stored_columns.items()
            )
        )

    def _write(self, df: DataFrame, spec: DimensionSpec, table: str, mode: str) -> None:
        options = {
            **self.options,
            "numPartitions": str(self.connections),
            "batchsize": "10000",
        }
        if string_columns := [
            name for name, data_type in spec.columns.items() if data_type == "string"
        ]:
            options["createTableColumnTypes"] = ", ".join(
                f"`{name}` {self.text_type}" for name in string_columns
            )
        df.select(*spec.stored_columns).write.jdbc(self.url, table, mode, options)

    def _execute(self, spark: SparkSession, statement: str) -> None:
        with self._connection(spark) as connection:
            connection.createStatement().executeUpdate(statement)

    @contextmanager
    def _scratch_table(
        self, spark: SparkSession, spec: DimensionSpec, name: str
    ) -> Iterator[None]:
        self._write(
            create_local_df(spark, [], to_ddl(spec.stored_columns)),
            spec,
            name,
            "errorifexists",
        )
        try:
            yield
        finally:
            self._execute(spark, f"DROP TABLE {name}")

    @contextmanager
    def _connection(self, spark: SparkSession) -> Iterator:
        properties = getattr(spark._jvm, "java.util.Properties")()
        for name, value in self.options.items():
            properties.setProperty(name, value)
        connection = getattr(spark._jvm, "java.sql.DriverManager").getConnection(
            self.url, properties
        )
        try:
            yield connection
        finally:
            connection.close()


def _format_columns(
    columns: Iterable[str], template: str = '"{0}"', separator: str = ", "
) -> str:
    return separator.join(map(template.format, columns))
