"""Readers for the input tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from threatlens import schemas

# Fail on corrupt or missing files, regardless of the session configuration.
STRICT_READ_OPTIONS = {
    "mode": "FAILFAST",
    "ignoreCorruptFiles": "false",
    "ignoreMissingFiles": "false",
}

TABLE_FIELDS = {
    "http_logs": schemas.ARCHIVE_FIELDS,
    "log_messages": schemas.MESSAGE_FIELDS,
    "alt_log_lines": schemas.LINE_FIELDS,
    "store_writes": schemas.WRITE_FIELDS,
    "training_samples": schemas.SAMPLE_FIELDS,
    "forest_nodes": schemas.NODE_FIELDS,
    "signature_rules": schemas.RULE_FIELDS,
}


def table_path(data_dir: str, table_name: str) -> str:
    """Return a table's path under ``data_dir``, which may be a single Parquet file or a directory."""
    return f"{str(data_dir).rstrip('/')}/{table_name}.parquet"


def read_parquet(
    spark: SparkSession, location: str, fields: schemas.Fields
) -> DataFrame:
    """Read Parquet with an explicit schema."""
    return (
        spark.read.schema(schemas.to_ddl(fields))
        .options(**STRICT_READ_OPTIONS)
        .parquet(str(location))
    )


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the named input table from ``data_dir``."""
    return read_parquet(
        spark, table_path(data_dir, table_name), TABLE_FIELDS[table_name]
    )


def empty_dataframe(spark: SparkSession, fields: schemas.Fields) -> DataFrame:
    """Return a DataFrame with the given schema that the optimizer recognizes as an empty relation."""
    columns = (
        f"CAST(NULL AS {data_type}) AS `{name}`" for name, data_type in fields.items()
    )
    return spark.range(0).selectExpr(*columns).filter("false")
