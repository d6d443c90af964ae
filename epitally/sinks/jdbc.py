"""A keyed table backed by a relational database over JDBC."""

import uuid
from collections.abc import Mapping, Sequence
from contextlib import closing
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StringType

from epitally.schemas import Layout
from epitally.sinks.table import TOMBSTONE_COL, KeyedTable

# These databases ignore case and trailing spaces by default, so use binary NO PAD collations.
_EXACT_COLLATIONS = {"mysql": "utf8mb4_0900_bin", "mariadb": "utf8mb4_nopad_bin"}


@dataclass(frozen=True)
class Database:
    """JDBC connection settings.

    `options` are passed to Spark's JDBC source (`user`, `password`, `batchsize`, ...).
    `connections` limits concurrent write tasks. `key_length` is the maximum length of a string key.
    """

    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8
    key_length: int = 380

    @property
    def exact_collation(self) -> str | None:
        return _EXACT_COLLATIONS.get(self.url.split(":")[1])

    def quote(self, column: str) -> str:
        quote_char = "`" if self.exact_collation else '"'
        return quote_char + column.replace(quote_char, quote_char * 2) + quote_char

    def same_text(self, left: str, right: str) -> str:
        """Build a predicate that makes a string comparison exact when combined with `=`.

        Standard SQL pads strings with spaces, so `=` alone may treat distinct values as equal.
        """
        template = "CAST({} AS BINARY)" if self.exact_collation else "LENGTH({})"
        return f"{template.format(left)} = {template.format(right)}"

    def write_options(self) -> dict[str, str]:
        options = {"numPartitions": str(self.connections)}
        if self.exact_collation:
            options["createTableOptions"] = (
                f"CHARACTER SET utf8mb4 COLLATE {self.exact_collation}"
            )
            options["rewriteBatchedStatements"] = "true"
        return {**options, **self.options}

    def transaction(self, spark: SparkSession, *statements: str) -> None:
        """Execute the statements in one transaction, via the JVM since Spark has no API for it."""
        java = spark._jvm.java
        properties = java.util.Properties()
        for name, value in self.options.items():
            properties.setProperty(name, value)
        with closing(
            java.sql.DriverManager.getConnection(self.url, properties)
        ) as connection:
            connection.setAutoCommit(False)
            try:
                with closing(connection.createStatement()) as jdbc_statement:
                    for sql in statements:
                        jdbc_statement.executeUpdate(sql)
                connection.commit()
            except BaseException:
                connection.rollback()
                raise


class JdbcTable(KeyedTable):
    """A JDBC table that loads each write into a staging table, then applies it in one transaction.

    The transaction uses standard DELETE and INSERT to avoid vendor-specific upsert syntax. For
    large tables, set `read_splits` to SQL predicates that partition the rows, one per read task.
    """

    def __init__(
        self,
        spark: SparkSession,
        database: Database,
        name: str,
        layout: Layout,
        read_splits: Sequence[str] = (),
    ):
        super().__init__(spark, layout)
        self.database = database
        self.key_length = database.key_length
        self.name = self.location = name
        self._read_splits = list(read_splits) or None
        self._text_keys = [
            key for key in self.keys if self.schema[key].dataType == StringType()
        ]

    def create(self) -> None:
        """Create the table with an index on its keys. Fails if the table exists.

        The index is unique only if the database compares keys exactly. Writes preserve key
        uniqueness either way.
        """
        self._create_like(self._no_rows(), self.name)
        unique = (
            "UNIQUE " if self.database.exact_collation or not self._text_keys else ""
        )
        index_name = f"{self.name.rpartition('.')[2]}_key"
        key_columns = ", ".join(map(self.database.quote, self.keys))
        self._execute(
            f"CREATE {unique}INDEX {index_name} ON {self.name} ({key_columns})"
        )

    def read(self, matching: DataFrame | None = None) -> DataFrame:
        df = self.spark.read.jdbc(
            self.database.url,
            self.name,
            predicates=self._read_splits,
            # Disable predicate pushdown: the database may compare strings less strictly than Spark.
            properties={"pushDownPredicate": "false", **self.database.options},
        ).select(*self._typed_columns())
        if matching is not None:
            df = df.join(matching, matching.columns, "left_semi")
        return df.select(*self.columns)

    def _write(self, changes_df: DataFrame, whole: bool) -> None:
        staging_table = f"{self.name}_stage_{uuid.uuid4().hex[:12]}"
        staged_df = changes_df.withColumn(TOMBSTONE_COL, col(TOMBSTONE_COL).cast("int"))
        self._create_like(staged_df, staging_table)
        try:
            staged_df.write.jdbc(
                self.database.url,
                staging_table,
                "append",
                self.database.write_options(),
            )
            self._execute(*self._statements(staging_table, whole))
        finally:
            self._execute(f"DROP TABLE {staging_table}")

    def _statements(self, staging_table: str, whole: bool) -> tuple[str, str]:
        quote = self.database.quote
        delete_sql = f"DELETE FROM {self.name}"
        if not whole:
            key_pairs = {
                k: (f"staged.{quote(k)}", f"{self.name}.{quote(k)}") for k in self.keys
            }
            predicates = [" = ".join(pair) for pair in key_pairs.values()]
            predicates += [
                self.database.same_text(*key_pairs[key]) for key in self._text_keys
            ]
            delete_sql += f" WHERE EXISTS (SELECT 1 FROM {staging_table} staged WHERE {' AND '.join(predicates)})"
        columns = ", ".join(map(quote, self.columns))
        select_sql = (
            f"SELECT {columns} FROM {staging_table} WHERE {quote(TOMBSTONE_COL)} = 0"
        )
        return delete_sql, f"INSERT INTO {self.name} ({columns}) {select_sql}"

    def _create_like(self, df: DataFrame, table: str) -> None:
        """Create an empty `table` with the schema of `df`, using VARCHAR so string keys compare."""
        options = self.database.write_options()
        if self._text_keys:
            options["createTableColumnTypes"] = ", ".join(
                f"`{key}` VARCHAR({self.key_length})" for key in self._text_keys
            )
        df.limit(0).write.jdbc(self.database.url, table, "error", options)

    def _execute(self, *statements: str) -> None:
        self.database.transaction(self.spark, *statements)
