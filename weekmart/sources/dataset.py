"""Read tables from a dataset directory with one Parquet file or directory per table, named ``<table>.parquet``.

A warehouse root, where tables are directories named ``<table>``, can also be read as a dataset.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from weekmart import schemas
from weekmart.operators.tables import require_whole
from weekmart.paths import is_file, path_exists

SCHEMAS = {
    "raw_stats": schemas.RAW_STATS.schema,
    "agg_stats": schemas.AGG_STATS.schema,
    "agg_user_attempts": "report_date date, lti_user_id string, attempts_count int",
    "agg_type_metrics": "report_date date, attempt_type string, correct_ratio double",
    "api_fetches": schemas.API_FETCHES,
    "api_payloads": schemas.API_PAYLOADS,
    "staged_attempts": schemas.STAGED_ATTEMPTS,
    "attempt_corrections": schemas.ATTEMPT_CORRECTIONS,
}


def resolve_table_path(spark: SparkSession, data_dir: str, name: str) -> str:
    """Return a table's path in a dataset. Warehouse tables are checked for incomplete writes."""
    warehouse_path = f"{data_dir.rstrip('/')}/{name}"
    dataset_path = f"{warehouse_path}.parquet"
    if path_exists(spark, dataset_path) or not path_exists(spark, warehouse_path):
        return dataset_path
    require_whole(spark, warehouse_path)
    return warehouse_path


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema."""
    schema = StructType.fromDDL(SCHEMAS[name])
    return (
        spark.read.schema(schema)
        .parquet(resolve_table_path(spark, data_dir, name))
        .select(*schema.names)
    )


def stream_table(
    spark: SparkSession, data_dir: str, name: str, **options: str
) -> DataFrame:
    """Read a table as a stream. ``options``, such as ``maxBytesPerTrigger``, are passed to the file source."""
    schema = StructType.fromDDL(SCHEMAS[name])
    path = resolve_table_path(spark, data_dir, name)
    if is_file(spark, path):
        # The file source rejects a single-file path, but accepts a glob pattern that matches only that file.
        path = path.removesuffix("parquet") + "{parquet}"
    return (
        spark.readStream.schema(schema)
        .options(**options)
        .parquet(path)
        .select(*schema.names)
    )
