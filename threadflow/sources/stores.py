"""Storage backends for the layers: a directory of Parquet tables or a Cassandra keyspace."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from urllib.parse import parse_qsl, urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from threadflow.schemas import (
    LOG_POSITION_SCHEMA,
    enforce_schema,
    get_layer_schema,
    build_schema,
)
from threadflow.sources.tables import KeyedTable


@dataclass(frozen=True)
class FolderStore:
    """One keyed Parquet table per layer. ``positions`` adds the source message's log position."""

    path: str
    positions: bool = True
    epochs: str = "double"

    def layer(self, spark: SparkSession, name: str) -> KeyedTable:
        schema = get_layer_schema(name, self.epochs)
        schema = build_schema(LOG_POSITION_SCHEMA, schema) if self.positions else schema
        return KeyedTable(spark, f"{self.path}/{name}", schema, key=["id"])


@dataclass(frozen=True)
class ConnectorTable:
    """A table in a database that natively upserts on the primary key."""

    spark: SparkSession
    connector: str
    options: Mapping[str, str]
    schema: StructType

    def upsert(self, df: DataFrame, label: str) -> bool:
        """Insert or replace rows. The write is idempotent, so ``label`` is unused."""
        enforce_schema(df, self.schema).write.save(
            format=self.connector, mode="append", **self.options
        )
        return True

    def read(self) -> DataFrame:
        return self.spark.read.load(format=self.connector, **self.options)


@dataclass(frozen=True)
class CassandraStore:
    """Existing tables in a keyspace, keyed by ID. Requires the Spark Cassandra connector.

    ``tables`` maps layer names to table names where they differ.
    """

    host: str
    keyspace: str
    tables: Mapping[str, str] = field(default_factory=dict)
    epochs: str = "double"

    def layer(self, spark: SparkSession, name: str) -> ConnectorTable:
        options = {
            "spark.cassandra.connection.host": self.host,
            "keyspace": self.keyspace,
            "table": self.tables.get(name, name),
        }
        schema = get_layer_schema(name, self.epochs)
        return ConnectorTable(spark, "org.apache.spark.sql.cassandra", options, schema)


LayerStore = FolderStore | CassandraStore


def open_store(location: str, positions: bool = True) -> LayerStore:
    """Open the store at ``cassandra://host[:port]/keyspace[?layer=table]`` or in a directory.

    Use the ``epochs=float`` option if the raw table stores ``created_utc`` as a 32-bit float.
    """
    url = urlsplit(location)
    options = dict(parse_qsl(url.query))
    epoch_type = options.pop("epochs", "double")
    if url.scheme != "cassandra":
        return FolderStore(location.partition("?epochs=")[0], positions, epoch_type)
    return CassandraStore(url.netloc, url.path.strip("/"), options, epoch_type)
