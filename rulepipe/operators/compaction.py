"""Small-file reports and compaction of partitioned file tables.

The report lists data files with Spark's own file index (hidden and marker files are skipped) and
groups them per partition folder without reading file contents. Compaction rewrites the selected
partitions into at most `max(1, ceil(bytes / block_size))` files each: rows are spread over that
many deterministic hash buckets per partition, written to a staging folder, checked against the
source row counts, and only then written over the selected partitions with dynamic partition
overwrite, which leaves every other partition untouched. The staged copy is kept.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from urllib.parse import unquote, urlparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from rulepipe.storage import run_folder

log = logging.getLogger(__name__)
DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"
REPORT_COLUMNS = ("partition_name", "file_count", "input_bytes", "block_size", "optimal_file_count")


def _local_path(root: str) -> str:
    parsed = urlparse(root)
    return (parsed.path if parsed.scheme else root).rstrip("/")


def compaction_report(spark: SparkSession, root: str, block_size: int, file_format: str = "parquet") -> DataFrame:
    """Per partition folder of a table: data file count, bytes and ideal file count for a block size."""
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", f"*.{file_format}" if file_format == "parquet" else "*")
        .load(root)
        .select("path", "length")
    )
    pattern = "^.*?" + _escape_regex(_local_path(root)) + "/(.*)/[^/]+$"
    part = F.regexp_extract(F.col("path"), pattern, 1)
    agg = files.groupBy(part.alias("partition_name")).agg(
        F.count(F.lit(1)).cast("int").alias("file_count"), F.sum("length").cast("bigint").alias("input_bytes")
    )
    optimal = F.greatest(F.lit(1), F.ceil(F.col("input_bytes") / F.lit(block_size))).cast("int")
    return agg.select(
        "partition_name", "file_count", "input_bytes", F.lit(block_size).cast("bigint").alias("block_size"), optimal.alias("optimal_file_count")
    )


def _escape_regex(text: str) -> str:
    return "".join("\\" + ch if ch in r".^$*+?{}[]\|()" else ch for ch in text)


def write_status(df: DataFrame, status_path: str | None) -> None:
    """Append status rows to a status folder (one row per partition), if one is given."""
    if status_path:
        df.write.mode("append").parquet(status_path)


def partition_values(name: str, columns: Sequence[str]) -> dict[str, str | None]:
    """Decode 'a=1/b=x' into {'a': '1', 'b': 'x'}; the default partition name becomes None."""
    values: dict[str, str | None] = {c: None for c in columns}
    for piece in name.split("/"):
        if "=" in piece:
            k, v = piece.split("=", 1)
            v = unquote(v)
            values[unquote(k)] = None if v == DEFAULT_PARTITION else v
    return values


def check_partition_filter(spark: SparkSession, partition_cols: Sequence[str], predicate: str | None) -> None:
    """Reject a filter that reads anything but partition columns (it would drop unselected rows)."""
    if not predicate:
        return
    probe = spark.createDataFrame([], T.StructType([T.StructField(c, T.StringType()) for c in partition_cols]))
    try:
        probe.where(predicate)
    except AnalysisException as exc:
        raise ValueError(f"compaction filter may only use partition columns {list(partition_cols)}: {predicate!r}") from exc


@dataclass(frozen=True)
class StoredTable:
    """Where and how a catalog table keeps its files."""

    location: str
    file_format: str
    partition_cols: tuple[str, ...]
    schema: T.StructType


def stored_table(spark: SparkSession, name: str) -> StoredTable:
    """Look up a catalog table's folder, format, partition columns and schema."""
    described = spark.sql("DESCRIBE TABLE EXTENDED IDENTIFIER(:name)", args={"name": name}).collect()
    details = {r["col_name"]: r["data_type"] for r in described[described.index(next(r for r in described if r["col_name"] == "# Detailed Table Information")) :]}
    if details.get("Type") == "VIEW" or "Location" not in details:
        raise ValueError(f"{name} is not stored in files of its own")
    partitions = tuple(c.name for c in spark.catalog.listColumns(name) if c.isPartition)
    return StoredTable(details["Location"], details.get("Provider", "parquet").lower(), partitions, spark.table(name).schema)


def compact_table(spark: SparkSession, name: str, block_size: int, partition_filter: str | None = None) -> CompactionResult:
    """Compact a partitioned catalog table, found by its name (see `compact_files`)."""
    stored = stored_table(spark, name)
    if not stored.partition_cols:
        raise ValueError(f"{name} has no partitions")
    result = compact_files(spark, stored.location, stored.partition_cols, block_size, partition_filter, stored.schema, stored.file_format)
    spark.catalog.refreshTable(name)
    return result


OUTCOMES = (
    "table_name string, partition_value string, row_count bigint, file_count int, input_bytes bigint, block_size bigint, "
    "optimal_file_count int, status string, error string"
)


def run_requests(spark: SparkSession, requests: DataFrame, block_size: int, status_path: str | None = None) -> DataFrame:
    """Compact the tables that control rows ask for, one after the other, and return the outcomes.

    A request has table_name, partition_filter (null for the whole table) and is_active ('Y' or 'y').
    There is one row, 'done', per rewritten partition, with its values joined by '/' if there are several
    partition columns, and one row, 'failed', with the error of each request that could not be met. A failed
    request does not stop the others. Outcomes are appended to `status_path` as soon as they are known.
    """
    outcomes = spark.createDataFrame([], OUTCOMES)
    for request in requests.where("is_active IN ('Y', 'y')").select("table_name", "partition_filter").collect():
        name = request["table_name"]
        try:
            columns = stored_table(spark, name).partition_cols
            rows = []
            for r in compact_table(spark, name, block_size, request["partition_filter"]).status.where("status = 'compacted'").collect():
                values = list(partition_values(r["partition_name"], columns).values())
                value = values[0] if len(values) == 1 else "/".join(DEFAULT_PARTITION if v is None else v for v in values)
                rows.append((name, value, r["row_count"], r["file_count"], r["input_bytes"], r["block_size"], r["optimal_file_count"], "done", None))
        except Exception as error:  # whatever it is, it is recorded and the next request runs
            log.exception("compaction of %s failed", name)
            rows = [(name, None, None, None, None, block_size, None, "failed", str(error).split("\n")[0])]
        found = spark.createDataFrame(rows, OUTCOMES)
        write_status(found, status_path)
        outcomes = outcomes.union(found)
    return outcomes


@dataclass(frozen=True)
class CompactionResult:
    table: DataFrame
    status: DataFrame
    staging: str | None


def _with_buckets(df: DataFrame, plan: DataFrame, partition_cols: Sequence[str], total: int) -> DataFrame:
    """Spread rows over each partition's planned number of files by a deterministic row hash."""
    cond = None
    for c in partition_cols:
        term = df[c].eqNullSafe(plan[f"__p_{c}"])
        cond = term if cond is None else cond & term
    j = df.join(F.broadcast(plan), cond, "inner")
    bucket = F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.col("__files"))
    j = j.withColumn("__bucket", bucket)
    return j.repartition(max(total, 1), *[F.col(c) for c in partition_cols], F.col("__bucket")).select(*df.columns)


def compact_files(
    spark: SparkSession,
    root: str,
    partition_cols: Sequence[str],
    block_size: int,
    partition_filter: str | None = None,
    schema: T.StructType | None = None,
    file_format: str = "parquet",
    status_path: str | None = None,
) -> CompactionResult:
    """Rewrite the selected partitions of a file table into fewer files, keeping every row.

    Partition values are compared as text in `partition_filter` unless `schema` types them.
    Raises when the filter uses other columns or when a row count check fails; in that case the
    table has not been touched (before the swap) or the staged copy still holds every row.
    """
    check_partition_filter(spark, partition_cols, partition_filter)
    if schema is None:
        inferred = spark.read.format(file_format).load(root).schema
        schema = T.StructType(
            [f for f in inferred.fields if f.name not in partition_cols]
            + [T.StructField(c, T.StringType()) for c in partition_cols]
        )
    report = compaction_report(spark, root, block_size, file_format).collect()
    run_id = uuid.uuid4().hex
    plan_rows, status_rows = [], []
    part_types = {f.name: f.dataType for f in schema.fields if f.name in partition_cols}
    plan_schema = T.StructType(
        [T.StructField(f"__p_{c}", part_types[c]) for c in partition_cols]
        + [T.StructField("__name", T.StringType()), T.StructField("__files", T.IntegerType())]
    )
    for r in report:
        vals = partition_values(r["partition_name"], partition_cols)
        typed = [None if vals[c] is None else _cast_value(vals[c], part_types[c]) for c in partition_cols]
        plan_rows.append((*typed, r["partition_name"], int(r["optimal_file_count"])))
    plan = spark.createDataFrame(plan_rows, plan_schema)
    if partition_filter:
        renamed = plan.select(*[F.col(f"__p_{c}").alias(c) for c in partition_cols], "__name", "__files")
        selected_names = {x["__name"] for x in renamed.where(partition_filter).select("__name").collect()}
    else:
        selected_names = {r[-2] for r in plan_rows}
    plan = plan.where(F.col("__name").isin(list(selected_names)) if selected_names else F.lit(False))
    total = sum(r[-1] for r in plan_rows if r[-2] in selected_names)

    table = spark.read.schema(schema).format(file_format).load(root)
    staging, expected = None, {}
    if selected_names:
        source = table.where(partition_filter) if partition_filter else table
        expected = {tuple(r[:-1]): r[-1] for r in source.groupBy(*partition_cols).count().collect()}
        staging = run_folder(spark, "compaction-staging")
        _with_buckets(source, plan, partition_cols, total).write.partitionBy(*partition_cols).format(file_format).save(staging)
        staged = spark.read.schema(schema).format(file_format).load(staging)
        got = {tuple(r[:-1]): r[-1] for r in staged.groupBy(*partition_cols).count().collect()}
        if got != expected:
            raise RuntimeError(f"staged row counts differ from the source; table left unchanged, staging at {staging}")
        (
            _with_buckets(staged, plan, partition_cols, total)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(*partition_cols)
            .format(file_format)
            .save(root)
        )
        after = spark.read.schema(schema).format(file_format).load(root)
        after = after.where(partition_filter) if partition_filter else after
        final = {tuple(r[:-1]): r[-1] for r in after.groupBy(*partition_cols).count().collect()}
        if final != expected:
            raise RuntimeError(f"row counts changed during compaction; the verified copy is kept at {staging}")
    by_name = {r["partition_name"]: r for r in report}
    typed_values = {row[-2]: tuple(row[:-2]) for row in plan_rows}
    for name, r in by_name.items():
        status_rows.append(
            (run_id, name, int(r["file_count"]), int(r["input_bytes"]), int(block_size), int(r["optimal_file_count"]),
             "compacted" if name in selected_names else "skipped", expected.get(typed_values[name]) if name in selected_names else None)
        )
    status = spark.createDataFrame(
        status_rows,
        "run_id string, partition_name string, file_count int, input_bytes bigint, block_size bigint, "
        "optimal_file_count int, status string, row_count bigint",
    )
    write_status(status, status_path)
    return CompactionResult(spark.read.schema(schema).format(file_format).load(root), status, staging)


def _cast_value(value: str, data_type: T.DataType):
    if isinstance(data_type, T.StringType):
        return value
    if isinstance(data_type, (T.IntegerType, T.LongType, T.ShortType, T.ByteType)):
        return int(value)
    if isinstance(data_type, (T.DoubleType, T.FloatType)):
        return float(value)
    if isinstance(data_type, T.DateType):
        import datetime as dt

        return dt.date.fromisoformat(value)
    return value
