"""A partitioned, directory-based table that supports full and partition-level overwrites.

All reading and writing is done by Spark's built-in file source. This module only adds what a job
needs to be safely rerun after a failure at any point.
"""

import json
import logging
import secrets
from collections import defaultdict
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import (
    Column,
    DataFrame,
    DataFrameWriter,
    Observation,
    Row,
    SparkSession,
    Window,
)
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    bit_or,
    call_function,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    dayofmonth,
    expr,
    from_json,
    lit,
    month,
    pmod,
    regexp_replace,
    substring,
    when,
    year,
)
from pyspark.sql.types import DateType, IntegerType, StructField, StructType

from powermarket.functions import utc
from powermarket.sources import filesystem

log = logging.getLogger(__name__)

# Formats without a table metadata layer, so a partition can be read directly from its directory.
FILE_FORMATS = ("parquet", "orc")

# Supported time partition granularities. Partition values look like 2024, 202403 or 20240330.
PERIODS = ("year", "month", "day")
_NULL_DATE_PARTITION = 0

# Period values per bitmap word. It divides 100, so all days of a month fall in the same word.
_WORD_BITS = 50

# Readers skip names that start with an underscore.
_STAGING_FOLDER = "_staging"
_STAGED = "_STAGED"
_PUBLISHED = "_PUBLISHED"

_MAX_CONCURRENT_DELETES = 16

# On local disks Hadoop would write a checksum file per data file, each adding the overhead of another small file.
_NO_CHECKSUM_OPTIONS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}

Transform = Callable[[DataFrame], DataFrame]


def period_number(date_col: Column, period: str) -> Column:
    """Return the integer partition value for a date, or 0 if the date is null."""
    partition_value = year(date_col)
    for date_part in (month, dayofmonth)[: PERIODS.index(period)]:
        partition_value = partition_value * 100 + date_part(date_col)
    return coalesce(partition_value, lit(_NULL_DATE_PARTITION))


@dataclass(frozen=True)
class Partitions:
    """A set of partitions, stored as one mask (e.g. "0110") per period over the subpartition values in ``names``.

    Listing years of daily partitions for hundreds of countries would take millions of entries; masks take one per day.
    """

    names: tuple[str, ...]
    masks: dict[int, str]

    def __bool__(self) -> bool:
        return bool(self.masks)

    def hold(self, period: Column, name: Column) -> Column:
        """Return a membership predicate for a period and name. On partition columns, it enables partition pruning."""
        masks = from_json(lit(json.dumps(self.masks)), "map<string, string>")
        position = array_position(_string_array_literal(self.names), name).cast("int")
        return (position > 0) & substring(
            masks[period.cast("string")], position, 1
        ).eqNullSafe("1")


@dataclass(frozen=True)
class Table:
    """A single-writer table with a fixed schema.

    It is partitioned by the UTC ``period`` of ``time_column``, then by the string column ``partition_by``,
    which must not contain nulls; one of the two levels may be None. Files are sorted by ``sort_by``, then by
    ``time_column``. Each write is deduplicated on ``unique_by`` within each partition, keeping an arbitrary row.
    ``gathers`` rebalances rows by partition before writing. Without it, each task writes its own rows,
    which suits tables with a few large partitions.
    """

    spark: SparkSession
    path: str
    schema: StructType
    partition_by: str | None
    time_column: str | None = None
    period: str | None = None
    file_format: str = "parquet"
    unique_by: str | None = None
    sort_by: str | None = None
    gathers: bool = True

    @property
    def period_column(self) -> str | None:
        """The name of the time partition column, which is not part of the schema."""
        return self.period and f"utc_{self.period}"

    def exists(self) -> bool:
        """Return whether the table has ever been written."""
        return filesystem.exists(self.spark, self.path)

    def read(self, partitions: Partitions | None = None) -> DataFrame:
        """Read the whole table or the given partitions. A table that does not exist reads as empty.

        File listing is limited to the requested periods, so small reads stay cheap as history grows.
        """
        return self._scan(partitions).select(self.schema.names)

    def partitions_of(self, df: DataFrame) -> Partitions:
        """Return the partitions that ``df`` maps to. They are collected as bitmaps, each up to a month of days."""
        period, name = self._partition_key
        bit = pmod(period, lit(_WORD_BITS))
        grouped = self._with_period(df).groupBy(
            name.alias("name"), (period - bit).alias("first")
        )
        bitmaps = grouped.agg(
            bit_or(call_function("shiftleft", lit(1).cast("long"), bit))
        ).collect()
        positions = {
            value: position
            for position, value in enumerate(sorted({row.name for row in bitmaps}))
        }
        masks = defaultdict(lambda: bytearray(b"0" * len(positions)))
        for value, base_period, bits in bitmaps:
            for offset in range(bits.bit_length()):
                if bits >> offset & 1:
                    masks[base_period + offset][positions[value]] = ord("1")
        return Partitions(
            tuple(positions),
            {period_value: mask.decode() for period_value, mask in masks.items()},
        )

    def overwrite(self, df: DataFrame) -> int:
        """Overwrite the whole table and return the number of rows written."""
        metrics = Observation()
        observed_df = self._arrange(df).observe(metrics, count("*").alias("rows"))
        self._writer(observed_df).mode("overwrite").option(
            "partitionOverwriteMode", "static"
        ).save(self.path)
        n_rows = metrics.get["rows"]
        log.info("wrote %d rows to %s", n_rows, self.path)
        return n_rows

    def append(self, df: DataFrame) -> None:
        """Append ``df`` to the table as new files."""
        self._writer(self._arrange(df)).mode("append").save(self.path)

    def replace(self, partitions: Partitions | None, df: DataFrame) -> None:
        """Overwrite the partitions present in ``df``, truncate the rest of ``partitions``, and leave others unchanged.

        Each row is written once, and the new directories are then moved into place. A failure can leave those
        partitions incomplete, so use this only for data that a rerun can recompute from other tables.
        Use :meth:`rewrite` for data derived from this table.
        """
        had_rows = bool(partitions and self._folders(partitions))
        # Spark includes the basename in each file name, which distinguishes this write's files from older ones.
        basename = f"part-{secrets.token_hex(6)}"
        writer = self._writer(self._arrange(df)).option(
            "mapreduce.output.basename", basename
        )
        writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").save(
            self.path
        )
        if had_rows:
            self._empty(self._scan(partitions).filter(~col("file").contains(basename)))

    def rewrite(self, partitions: Partitions, transform: Transform) -> None:
        """Rewrite ``partitions`` by applying ``transform`` to their existing rows, without risking data loss.

        Spark swaps partition directories one at a time, so a failure mid-commit would lose rows permanently.
        The new rows are therefore fully staged first, and the next rewrite completes anything that was
        staged but not published. ``transform`` must be idempotent.
        """
        self.recover()
        if self._folders(partitions):
            staging = filesystem.ManagedFolder(
                self.spark, f"{self.path}/{_STAGING_FOLDER}", "rewrite"
            )
            self._stage(staging.path, partitions, transform(self.read(partitions)))
            self._publish(staging.path, partitions)
            staging.remove()
        elif partitions:
            self.append(transform(self._no_rows()))

    def rewrite_around(self, df: DataFrame, transform: Transform) -> None:
        """:meth:`rewrite` the partitions that ``df`` maps to."""
        if self.exists():
            self.rewrite(self.partitions_of(df), transform)
        else:
            self.append(transform(self._no_rows()))

    def upsert(self, df: DataFrame, key_columns: list[str]) -> None:
        """Upsert ``df``, replacing existing rows that match on ``key_columns``."""
        self.rewrite_around(
            df,
            lambda existing_df: existing_df.join(
                df, key_columns, "left_anti"
            ).unionByName(df),
        )

    def recover(self) -> None:
        """Complete any rewrite that was interrupted while swapping partitions."""
        for staging_dir in filesystem.glob_paths(
            self.spark, f"{self.path}/{_STAGING_FOLDER}", "*"
        ):
            is_staged = filesystem.exists(self.spark, f"{staging_dir}/{_STAGED}")
            if is_staged and not filesystem.exists(
                self.spark, f"{staging_dir}/{_PUBLISHED}"
            ):
                log.warning("finishing the interrupted rewrite in %s", staging_dir)
                self._publish(staging_dir, None)

    def fragmented(
        self, max_small_files: int, small_file_bytes: int = 32 << 20
    ) -> DataFrame:
        """Return one row per partition with too many small files, for use with :meth:`partitions_of`."""
        grouped = (
            self._scan(None)
            .filter(col("file_bytes") < small_file_bytes)
            .groupBy(self._partition_columns)
        )
        aggs = [F.min(self.time_column).alias(self.time_column)] if self.period else []
        return grouped.agg(count_distinct("file").alias("n_files"), *aggs).filter(
            col("n_files") > max_small_files
        )

    # Reading

    def _folders(self, partitions: Partitions | None) -> list[str]:
        """List the existing top-level partition directories that may contain ``partitions``."""
        top_column = self._partition_columns[0]
        paths = filesystem.glob_paths(self.spark, self.path, "*=*")
        if invalid := next(
            (
                path
                for path in paths
                if not path.rpartition("/")[2].startswith(f"{top_column}=")
            ),
            None,
        ):
            raise ValueError(
                f"the table is not partitioned by {top_column}: it holds {invalid}"
            )
        if partitions is None:
            return paths
        periods = (
            int(path.rpartition("=")[2]) if self.period else _NULL_DATE_PARTITION
            for path in paths
        )
        return [
            path
            for path, period in zip(paths, periods, strict=True)
            if period in partitions.masks
        ]

    def _scan(self, partitions: Partitions | None) -> DataFrame:
        """Read rows with their partition columns, source path (``file``) and file size (``file_bytes``)."""
        if not (partition_dirs := self._folders(partitions)):
            return self._with_period(self._no_rows()).withColumns(
                {"file": lit(""), "file_bytes": lit(0)}
            )
        period_fields = (
            [StructField(self.period_column, IntegerType())] if self.period else []
        )
        reader = self.spark.read.format(self.file_format).schema(
            StructType([*self.schema, *period_fields])
        )
        reader = reader.option("parquet.page.verify-checksum.enabled", "true")
        paths = [self.path] if partitions is None else partition_dirs
        df = reader.option("basePath", self.path).load(
            [filesystem.escape_glob(path) for path in paths]
        )
        df = df.withColumns(
            {
                "file": col("_metadata.file_path"),
                "file_bytes": col("_metadata.file_size"),
            }
        )
        if self.partition_by:
            # Spark reads an empty-string partition value back as null.
            name = col(self.partition_by)
            df = df.withColumn(
                self.partition_by, when(name.isNull(), "").otherwise(name)
            )
        return df if partitions is None else df.filter(self._lies_in(partitions))

    def _no_rows(self) -> DataFrame:
        null_columns = (
            lit(None).cast(field.dataType).alias(field.name) for field in self.schema
        )
        return self.spark.range(0).select(*null_columns).limit(0)

    # Writing

    @property
    def _partition_columns(self) -> list[str]:
        return [column for column in (self.period_column, self.partition_by) if column]

    @property
    def _partition_key(self) -> tuple[Column, Column]:
        """The (period, name) partition key, with a constant for any level the table does not have."""
        period = col(self.period_column) if self.period else lit(_NULL_DATE_PARTITION)
        return period, col(self.partition_by) if self.partition_by else lit("")

    def _lies_in(self, partitions: Partitions) -> Column:
        if self.partition_by or not partitions:
            return partitions.hold(*self._partition_key)
        # Spark converts the IN list to a hash set, whereas a map lookup is a linear scan for every row.
        return expr(
            f"{self.period_column} IN ({', '.join(map(str, partitions.masks))})"
        )

    def _stage(self, staging_dir: str, partitions: Partitions, df: DataFrame) -> None:
        metrics = Observation()
        out_of_scope = ~self._lies_in(partitions)
        observed_df = self._with_period(self._conform(df)).observe(
            metrics, count_if(out_of_scope).alias("n_unread")
        )
        observed_df.write.parquet(f"{staging_dir}/rows")
        if n_out_of_scope := metrics.get["n_unread"]:
            raise ValueError(
                f"the change puts {n_out_of_scope} rows into partitions that it did not read"
            )
        filesystem.touch(self.spark, f"{staging_dir}/{_STAGED}")

    def _publish(self, staging_dir: str, partitions: Partitions | None) -> None:
        staged_path = filesystem.escape_glob(f"{staging_dir}/rows")
        self.replace(
            partitions, self.spark.read.schema(self.schema).parquet(staged_path)
        )
        filesystem.touch(self.spark, f"{staging_dir}/{_PUBLISHED}")

    def _empty(self, stale_df: DataFrame) -> None:
        """Truncate the partitions that ``stale_df`` was scanned from, which a dynamic overwrite cannot do."""
        empty_df = self._no_rows().drop(*self._partition_columns)

        def truncate_partition(dir_row: Row) -> None:
            empty_df.write.format(self.file_format).mode("overwrite").save(
                filesystem.uri_to_path(dir_row[0])
            )

        partition_dirs = (
            stale_df.select(regexp_replace("file", "/[^/]*$", "")).distinct().collect()
        )
        with ThreadPoolExecutor(_MAX_CONCURRENT_DELETES) as pool:
            list(pool.map(truncate_partition, partition_dirs))

    def _conform(self, df: DataFrame) -> DataFrame:
        return df.select(self.schema.names).to(self.schema)

    def _with_period(self, df: DataFrame) -> DataFrame:
        if not self.period:
            return df
        is_date_type = isinstance(self.schema[self.time_column].dataType, DateType)
        date_col = col(self.time_column) if is_date_type else utc.date(self.time_column)
        return df.withColumn(self.period_column, period_number(date_col, self.period))

    def _arrange(self, df: DataFrame) -> DataFrame:
        """Cluster and deduplicate rows as configured, using at most one shuffle.

        Rebalancing splits large partitions and coalesces small ones.
        """
        df = self._with_period(self._conform(df))
        columns = self._partition_columns
        if not self.unique_by:
            return df.hint("rebalance", *columns) if self.gathers else df
        row_number = F.row_number().over(
            Window.partitionBy(*columns, self.unique_by).orderBy(self.time_column)
        )
        return (
            df.repartition(*columns)
            .withColumn("turn", row_number)
            .filter("turn = 1")
            .drop("turn")
        )

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        sort_columns = self._partition_columns + [
            column for column in (self.sort_by, self.time_column) if column
        ]
        writer = df.sortWithinPartitions(sort_columns).write.format(self.file_format)
        # Every job defaults to attempt 0, so without a unique ID it would also commit a killed job's finished tasks.
        attempt_options = {"mapreduce.job.application.attempt.id": secrets.randbits(31)}
        # Parquet files have built-in checksums, which the scan verifies.
        checksum_options = _NO_CHECKSUM_OPTIONS if self.file_format == "parquet" else {}
        return writer.options(**attempt_options, **checksum_options).partitionBy(
            self._partition_columns
        )


def _string_array_literal(values: tuple[str, ...]) -> Column:
    return from_json(lit(json.dumps(values)), "array<string>")
