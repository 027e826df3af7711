"""Read input tables with explicit schemas."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from reelchatter import schemas

Schema = StructType | str


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table's Parquet file or directory under ``data_dir``."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table using its schema from ``schemas.TABLES``."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(data_dir, name))


def empty_table(spark: SparkSession, schema: Schema) -> DataFrame:
    """Return a DataFrame the optimizer knows is empty, so joins with it are eliminated."""
    return spark.createDataFrame([], schema).limit(0)


def write_and_read_back(df: DataFrame, path: str) -> DataFrame:
    """Write a new Parquet table and read it back. Fails if the path already exists."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
