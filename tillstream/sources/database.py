"""JDBC access to the sales archive table in a relational database."""

import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date, datetime, time, timedelta
from itertools import pairwise
from urllib.parse import urlparse

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, timestamp_micros, unix_micros

from tillstream.functions.times import MICROS_PER_DAY, MICROS_PER_SECOND
from tillstream.session import is_local, scratch_folder

SETTING_PREFIX = "spark.tillstream.archive."
JDBC_BATCH_OPTIONS = {"batchsize": "10000", "fetchsize": "10000"}
TIMESTAMP_COLUMNS = ("transactionDate", "msg_time")

# Uses ANSI SQL identifier quoting, which PostgreSQL and Derby both support.
SALE_TIME_COLUMN = '"transactionDate"'


@dataclass(frozen=True)
class DatabaseTable:
    """A JDBC sales table. `properties` holds `user`, `password`, `driver` and other JDBC options.

    `connections` is the maximum number of tasks that may access the database concurrently.

    Derby stores timestamps as local times in the JVM's time zone, which are ambiguous for one hour
    when DST ends. Tables created in Derby store epoch microseconds instead.
    """

    spark: SparkSession
    url: str = field(repr=False)
    table: str
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 16

    def append(self, rows: DataFrame, tag: str = "") -> None:
        """Append rows, creating the table with an index on the sale time if it does not exist.

        Writes are at-least-once: the table has no primary key and does not record the tag, so a
        replayed batch inserts duplicates.
        """
        stored_types = self._stored_types()
        if stored_types:
            micros_cols = _get_epoch_micros_columns(stored_types)
        else:
            micros_cols = (
                set(TIMESTAMP_COLUMNS) & set(rows.columns)
                if self.url.startswith("jdbc:derby")
                else ()
            )
        rows = rows.withColumns({name: unix_micros(name) for name in micros_cols})
        # Use repartition() because coalesce() would also limit upstream decoding parallelism.
        writer = rows.repartition(self.connections).write
        writer.jdbc(self.url, self.table, mode="append", properties=self._options())
        if not stored_types:
            index_ddl = f"CREATE INDEX by_time_{uuid.uuid4().hex[:12]} ON {self.table} ({SALE_TIME_COLUMN})"
            # A fetch size of 0 leaves autocommit enabled, so the DDL is committed.
            self._no_rows(sessionInitStatement=index_ddl, fetchsize="0").collect()

    def create_like(self, rows: DataFrame) -> None:
        """Create the table with the schema of `rows` if it does not exist."""
        self.append(rows.limit(0))

    def exists(self) -> bool:
        return bool(self._stored_types())

    def read(self, sent_since: int | None = None) -> DataFrame:
        """Read the table in parallel, using disjoint time ranges with similar row counts.

        If `sent_since` (epoch microseconds) is given, it is pushed down to the database as an
        inclusive lower bound on `msg_time`.
        """
        micros_cols = _get_epoch_micros_columns(dict(self._no_rows().dtypes))
        time_column = (
            _MicrosColumn() if "transactionDate" in micros_cols else _TimestampColumn()
        )
        predicates = time_range_predicates(
            self._rows_per_period(time_column), self.connections
        )
        rows = self.spark.read.jdbc(
            self.url, self.table, predicates=predicates, properties=self._options()
        )
        if sent_since is not None:
            since = lit(sent_since)
            since = since if "msg_time" in micros_cols else timestamp_micros(since)
            rows = rows.filter(col("msg_time") >= since)
        return rows.withColumns({name: timestamp_micros(name) for name in micros_cols})

    def _options(self) -> dict[str, str]:
        return {**JDBC_BATCH_OPTIONS, **self.properties}

    def _query(self, sql: str, **options: str) -> DataFrame:
        properties = self._options() | options
        return self.spark.read.jdbc(self.url, f"({sql}) chosen", properties=properties)

    def _no_rows(self, **options: str) -> DataFrame:
        return self._query(f"SELECT * FROM {self.table} WHERE 1 = 0", **options)

    def _stored_types(self) -> dict[str, str]:
        """Return the column types, or an empty dict if the table cannot be read.

        Errors other than a missing table surface on the next operation.
        """
        try:
            return dict(self._no_rows().dtypes)
        except (Py4JJavaError, PySparkException):
            return {}

    def _rows_per_period(
        self, clock: "_MicrosColumn | _TimestampColumn"
    ) -> list[tuple[str, int]]:
        """Count rows per day in the database, or per second for days too large for one task."""

        def count_by_period(period: str, condition: str) -> list[tuple]:
            subquery = (
                f"(SELECT {period} AS slot FROM {self.table} WHERE {condition}) slots"
            )
            counts = self._query(
                f"SELECT slot, COUNT(*) AS sales FROM {subquery} GROUP BY slot"
            )
            return sorted(counts.collect())

        daily_counts = count_by_period(clock.day, f"{SALE_TIME_COLUMN} IS NOT NULL")
        rows_per_task = sum(count for _, count in daily_counts) / self.connections
        periods = []
        for day, day_count in daily_counts:
            day_filter = f"{SALE_TIME_COLUMN} >= {clock.at(day, 0)} AND {SALE_TIME_COLUMN} < {clock.at(day, 86_400)}"
            second_counts = (
                count_by_period(clock.second, day_filter)
                if day_count > rows_per_task
                else [(0, day_count)]
            )
            periods += [
                (clock.at(day, int(second)), count) for second, count in second_counts
            ]
        return periods


class _TimestampColumn:
    day = f"CAST({SALE_TIME_COLUMN} AS DATE)"
    second = " + ".join(
        f"{seconds_per_unit} * CAST(FLOOR({{fn {unit}({SALE_TIME_COLUMN})}}) AS INTEGER)"
        for unit, seconds_per_unit in (("HOUR", 3600), ("MINUTE", 60), ("SECOND", 1))
    )

    def at(self, day: date, second: int) -> str:
        return f"{{ts '{datetime.combine(day, time()) + timedelta(seconds=second)}'}}"


class _MicrosColumn:
    day = f"{SALE_TIME_COLUMN} / {MICROS_PER_DAY}"
    second = f"MOD({SALE_TIME_COLUMN}, {MICROS_PER_DAY}) / {MICROS_PER_SECOND}"

    def at(self, day: int, second: int) -> str:
        return str(day * MICROS_PER_DAY + second * MICROS_PER_SECOND)


def _get_epoch_micros_columns(stored_types: Mapping[str, str]) -> set[str]:
    return {name for name in TIMESTAMP_COLUMNS if stored_types.get(name) == "bigint"}


def time_range_predicates(
    rows_per_period: Sequence[tuple[str, int]], num_ranges: int
) -> list[str]:
    """Build JDBC partition predicates such that every row matches exactly one.

    `rows_per_period` pairs each period's start, as a SQL literal, with its row count. Boundaries
    are based on row counts because a few timestamps are years off due to bad clocks, so a fixed
    stride between the minimum and maximum would leave most partitions empty.
    """
    rows_per_range = sum(count for _, count in rows_per_period) / num_ranges
    bounds, cumulative_rows = [], 0
    for start, count in rows_per_period:
        if cumulative_rows >= rows_per_range * (len(bounds) + 1):
            bounds.append(start)
        cumulative_rows += count
    if not bounds:
        return ["1 = 1"]
    return [
        f"{SALE_TIME_COLUMN} < {bounds[0]} OR {SALE_TIME_COLUMN} IS NULL",
        *(
            f"{SALE_TIME_COLUMN} >= {low} AND {SALE_TIME_COLUMN} < {high}"
            for low, high in pairwise(bounds)
        ),
        f"{SALE_TIME_COLUMN} >= {bounds[-1]}",
    ]


def get_configured_table(
    spark: SparkSession, table: str | None = None
) -> DatabaseTable | None:
    """Return a table in the database configured under `SETTING_PREFIX`, or None if no URL is set.

    Settings other than `url`, `table` and `connections` are passed through as JDBC options. If
    neither the caller nor the settings specify a table name, a unique one is generated.
    """
    options = {
        name.removeprefix(SETTING_PREFIX): value
        for name, value in spark.conf.getAll.items()
        if name.startswith(SETTING_PREFIX)
    }
    url = options.pop("url", None)
    configured_table = options.pop("table", None)
    if not url:
        return None
    connections = int(options.pop("connections", DatabaseTable.connections))
    table = table or configured_table or f"transactions_{uuid.uuid4().hex[:12]}"
    return DatabaseTable(spark, url, table, options, connections)


def create_embedded_table(spark: SparkSession) -> DatabaseTable:
    """Return a table in a new embedded Derby database, accessible only within this process."""
    location = urlparse(scratch_folder(spark), "file")
    if not is_local(spark) or location.scheme != "file":
        raise RuntimeError(
            "An embedded database needs a local session and a local disk. "
            f"Set {SETTING_PREFIX}url to a database that all executors can reach."
        )
    log_file = f"{location.path}/derby.log"
    spark._jvm.System.getProperties().putIfAbsent("derby.stream.error.file", log_file)
    url = f"jdbc:derby:{location.path}/database;create=true"
    return DatabaseTable(spark, url, "transactions", connections=4)


def get_configured_or_embedded_table(spark: SparkSession) -> DatabaseTable:
    """Return the configured table, falling back to a new one in an embedded database."""
    return get_configured_table(spark) or create_embedded_table(spark)
