"""Read the Parquet input tables for the corpus jobs."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from threadflow.llm.secret_examples import generate_starter_findings
from threadflow.sources.archive import SMALL_TABLE_BYTES
from threadflow.sources.files import StoragePath


def _path(data_dir: str, table: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(_path(data_dir, table))


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all documents, repartitioning a single small file so it does not run as one task."""
    docs = read_table(spark, data_dir, "documents")
    path = StoragePath(spark, _path(data_dir, "documents"))
    if path.is_file() and path.summary().bytes <= SMALL_TABLE_BYTES:
        return docs.repartition(spark.sparkContext.defaultParallelism, "doc_id")
    return docs


def labelled_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the reviewed ``secret_findings`` table, falling back to the starter set if missing."""
    if StoragePath(spark, _path(data_dir, "secret_findings")).exists():
        return read_table(spark, data_dir, "secret_findings")
    return generate_starter_findings(spark)


def in_fold(num_folds: int, fold: int) -> Column:
    """Match rows in ``fold`` by the CRC-32 of their decimal ``doc_id``. Null ids never match."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)
