"""Lakehouse storage layers. Each layer is a folder of tables registered in a catalog schema."""

import re
import uuid
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import UTC, datetime
from itertools import permutations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from triagelake.sources import storage
from triagelake.sources.scratch import is_scratch_folder, new_scratch_folder

LAYER_NAMES = ("bronze", "silver", "gold", "audit")

# Partition column used when appending streaming micro-batches to a table.
BATCH_COLUMN = "batch_id"

# Cap the micro-batch size so that a failure reprocesses one batch instead of the whole file backlog.
MAX_BATCH_BYTES = 256 * 1024**3

_VALID_NAME_PATTERN = re.compile("[a-z][a-z0-9_]*")
_WITHDRAWN_MARKER = "_WITHDRAWN"


class TableNotFoundError(LookupError):
    """Raised when a table has not been built or has been cleared."""


def _validate_name(name: str) -> str:
    """Validate an identifier so that a table path cannot resolve to the layer root or escape it."""
    if not _VALID_NAME_PATTERN.fullmatch(name):
        raise ValueError(
            f"{name!r} is not a plain name of lower-case letters, digits and underscores"
        )
    return name


@dataclass(frozen=True)
class Layer:
    """A layer of file-based tables (e.g. Parquet or ORC), each written once and registered as an external table."""

    spark: SparkSession
    name: str
    root: str
    schema_prefix: str = ""
    table_format: str = "parquet"

    def __post_init__(self) -> None:
        if not (self.root or "").strip():
            raise ValueError(f"the location of the {self.name} layer is blank")
        _validate_name(self.schema)
        _validate_name(self.table_format)
        object.__setattr__(
            self, "root", storage.qualify_path(self.spark, self.root).rstrip("/")
        )

    @property
    def schema(self) -> str:
        return self.schema_prefix + self.name

    def full_name(self, table: str) -> str:
        return f"{self.schema}.{_validate_name(table)}"

    def folder(self, table: str) -> str:
        return f"{self.root}/{_validate_name(table)}"

    def checkpoint_folder(self, table: str) -> str:
        """Return the checkpoint location of the stream that writes to the table."""
        return f"{self.root}/_checkpoints/{_validate_name(table)}"

    def holds(self, table: str) -> bool:
        """Return whether the table exists in storage and is not withdrawn, regardless of the catalog."""
        folder = self.folder(table)
        return storage.exists(self.spark, folder) and not storage.exists(
            self.spark, f"{folder}/{_WITHDRAWN_MARKER}"
        )

    def create_schema(self) -> None:
        """Create the schema if missing. A permanent lakehouse may take over a scratch schema, but not vice versa."""
        location = _schema_location(self.spark, self.schema)
        if location is None:
            self.spark.sql(
                f"CREATE SCHEMA IF NOT EXISTS {self.schema} LOCATION {{root}}",
                root=self.root + "/",
            )
        elif is_scratch_folder(location) and not is_scratch_folder(self.root):
            self.spark.sql(
                f"ALTER SCHEMA {self.schema} SET LOCATION {{root}}",
                root=self.root + "/",
            )
        elif is_scratch_folder(self.root) and not is_scratch_folder(location):
            raise ValueError(
                f"the schema {self.schema} belongs to the lakehouse at {location}"
            )

    def table(self, table: str) -> DataFrame:
        """Read a table from the catalog if this layer registered it, otherwise from its folder."""
        is_owner = self._registrar(table) == self._signature
        return self.spark.table(self.full_name(table)) if is_owner else self.read(table)

    def read(self, table: str, schema: StructType | str | None = None) -> DataFrame:
        """Read a table from its folder."""
        if not self.holds(table):
            raise TableNotFoundError(
                f"{self.full_name(table)} has not been built under {self.root}, or has been cleared"
            )
        return self.spark.read.load(self.folder(table), self.table_format, schema)

    def read_stream(self, table: str, schema: StructType | str) -> DataFrame:
        return stream_files(
            self.spark,
            self.folder(table),
            schema,
            self.table_format,
            recursiveFileLookup="true",
        )

    def replace(
        self, table: str, df: DataFrame, partition_column: str | None = None
    ) -> DataFrame:
        """Replace a table, regardless of its previous location or schema, and return the stored result.

        The old table stays readable until the new data is fully staged, and is then archived under ``_replaced``. The
        checkpoint of any stream that merged into it is archived too, so that stream reprocesses its input.
        """
        folder = self.folder(table)
        if self.has_batches(table) or storage.exists(
            self.spark, f"{folder}/_spark_metadata"
        ):
            raise ValueError(
                f"a stream appends to {self.full_name(table)}, and would not write its rows again"
            )
        self._check_name(table)
        staging_path = self._stage(table, df, partition_column)
        archive_path = self.archive(table)
        try:
            storage.move(self.spark, staging_path, folder)
        except Exception:
            if archive_path:
                storage.move(self.spark, archive_path, folder)
            raise
        stored_df = self.register(table, df.schema, partition_column)
        if partition_column and stored_df.isEmpty():
            # An empty partitioned write creates no data files, so write an empty file to preserve the schema.
            self.append(table, stored_df)
        return stored_df

    def archive(self, table: str) -> str | None:
        """Move the table and its checkpoint under ``_replaced`` and return the table's archive path, if any."""
        archive_path = f"{self.root}/_replaced/{_generate_version_name(table)}"
        if storage.exists(self.spark, self.checkpoint_folder(table)):
            storage.move(
                self.spark, self.checkpoint_folder(table), f"{archive_path}-checkpoint"
            )
        if not storage.exists(self.spark, self.folder(table)):
            return None
        storage.move(self.spark, self.folder(table), archive_path)
        return archive_path

    def append(
        self, table: str, df: DataFrame, partition_column: str | None = None
    ) -> None:
        df.write.save(
            self.folder(table),
            self.table_format,
            "append",
            partition_column,
            **self._packing,
        )

    def append_batch(self, table: str, df: DataFrame, batch_id: int) -> None:
        """Atomically append a micro-batch as its own partition. Replaying a batch is idempotent."""
        self.require_partitioned(table)
        staging_path = self._stage(table, df)
        target_path = f"{self.folder(table)}/{BATCH_COLUMN}={batch_id}"
        if not storage.exists(self.spark, target_path):
            storage.move(self.spark, staging_path, target_path)

    def register_batches(self, table: str, schema: StructType) -> DataFrame:
        """Register an `append_batch` table, even before its first batch, and return it without the batch column."""
        storage.create_folder(self.spark, self.folder(table))
        schema_with_batch_id = StructType([*schema]).add(BATCH_COLUMN, "long")
        return self.register(table, schema_with_batch_id, BATCH_COLUMN).drop(
            BATCH_COLUMN
        )

    def has_batches(self, table: str) -> bool:
        """Return whether a stream has written to the table with `append_batch`."""
        return storage.exists(self.spark, f"{self.folder(table)}/{BATCH_COLUMN}=0")

    def has_unpartitioned_rows(self, table: str) -> bool:
        """Return whether any rows are stored in files directly under the table's folder."""
        top_level_files = storage.list_top_level_files(self.spark, self.folder(table))
        return (
            bool(top_level_files)
            and not self.spark.read.load(top_level_files, self.table_format).isEmpty()
        )

    def require_partitioned(self, table: str) -> None:
        """Raise if the table has unpartitioned rows, which readers would skip once a partition folder exists."""
        if self.has_unpartitioned_rows(table):
            raise ValueError(
                f"{self.full_name(table)} was written without partitions; archive it to add any"
            )

    def register(
        self,
        table: str,
        schema: StructType,
        partition_column: str | None = None,
        location: str | None = None,
    ) -> DataFrame:
        """Register an external table at ``location`` (default: the table's folder) and read it from the catalog."""
        self.create_schema()
        name = self.full_name(table)
        if self._check_name(table):
            self.spark.sql(f"DROP TABLE IF EXISTS {name}")
        partition_clause = (
            f"PARTITIONED BY ({_validate_name(partition_column)})"
            if partition_column
            else ""
        )
        columns_ddl = schema.toNullable().toDDL().replace("{", "{{").replace("}", "}}")
        self.spark.sql(
            f"CREATE TABLE {name} ({columns_ddl}) USING {self.table_format} {partition_clause} "
            "LOCATION {location} COMMENT {owner}",
            location=location or self.folder(table),
            owner=self._signature,
        )
        if partition_column and self.holds(table):
            self.spark.catalog.recoverPartitions(name)
        return (
            self.spark.table(name).select(*schema.names)
            if partition_column
            else self.spark.table(name)
        )

    def withdraw(self, table: str) -> None:
        """Soft-delete a table: keep its files, but block reads by name or folder until it is replaced."""
        if self.holds(table):
            storage.create_marker(
                self.spark, f"{self.folder(table)}/{_WITHDRAWN_MARKER}"
            )
        if self._check_name(table) and self._registrar(table) in (
            self._signature,
            None,
        ):
            self.spark.sql(f"DROP TABLE IF EXISTS {self.full_name(table)}")

    @property
    def _signature(self) -> str:
        return f"A table of the layer at {self.root}"

    @property
    def _packing(self) -> dict[str, str]:
        """Compression options. All table versions are retained, so Parquet uses zstd unless the session sets a codec."""
        codec = self.spark.conf.get("spark.sql.parquet.compression.codec", "zstd")
        return {"compression": codec} if self.table_format == "parquet" else {}

    def _registrar(self, table: str) -> str | None:
        """Return the table comment that identifies the owning layer, if any."""
        catalog = self.spark.catalog
        name = self.full_name(table)
        return catalog.getTable(name).description if catalog.tableExists(name) else None

    def _check_name(self, table: str) -> bool:
        """Return whether the table is in the catalog. Raise if it is not external, as dropping it could lose data."""
        name = self.full_name(table)
        if not self.spark.catalog.tableExists(name):
            return False
        if self.spark.catalog.getTable(name).tableType != "EXTERNAL":
            raise ValueError(
                f"{name} is not an external table; dropping it could destroy someone's data"
            )
        return True

    def _stage(
        self, table: str, df: DataFrame, partition_column: str | None = None
    ) -> str:
        staging_path = f"{self.root}/_staging/{_generate_version_name(table)}"
        writer = df.write.option("partitionOverwriteMode", "static")
        writer.save(
            staging_path,
            self.table_format,
            partitionBy=partition_column,
            **self._packing,
        )
        return staging_path


def _generate_version_name(table: str) -> str:
    return f"{table}-{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:12]}"


def _schema_location(spark: SparkSession, schema: str) -> str | None:
    return (
        spark.catalog.getDatabase(schema).locationUri
        if spark.catalog.databaseExists(schema)
        else None
    )


def _require_disjoint_layers(*layers: Layer) -> None:
    """Raise if layer roots overlap, so that replacing a table can never overwrite another layer."""
    for outer, inner in permutations(layers, 2):
        if f"{inner.root}/".startswith(f"{outer.root}/"):
            raise ValueError(
                f"the {inner.name} layer lies within the {outer.name} layer"
            )


@dataclass(frozen=True)
class Lakehouse:
    """A medallion lakehouse with Bronze (raw), Silver (cleaned) and Gold (dashboard-ready) layers.

    The Audit layer stores rejected rows, data quality reports and the run log.
    """

    bronze: Layer
    silver: Layer
    gold: Layer
    audit: Layer

    def __post_init__(self) -> None:
        _require_disjoint_layers(self.bronze, self.silver, self.gold, self.audit)

    @property
    def spark(self) -> SparkSession:
        return self.bronze.spark

    def extra_layer(self, name: str, root: str) -> Layer:
        """Create an additional layer with Gold's settings, for tables whose names would collide in Gold."""
        layer = Layer(
            self.spark, name, root, self.gold.schema_prefix, self.gold.table_format
        )
        _require_disjoint_layers(self.bronze, self.silver, self.gold, self.audit, layer)
        return layer

    @classmethod
    def under(
        cls,
        spark: SparkSession,
        root: str,
        schema_prefix: str = "",
        table_format: str = "parquet",
        elsewhere: Mapping[str, str] | None = None,
    ) -> "Lakehouse":
        """Create a lakehouse with its layers under ``root``. ``elsewhere`` overrides individual layer locations."""
        if not (root or "").strip():
            raise ValueError("the location of the lakehouse is blank")
        roots = {
            **{name: f"{root.rstrip('/')}/{name}" for name in LAYER_NAMES},
            **(elsewhere or {}),
        }
        return cls(
            **{
                name: Layer(spark, name, roots[name], schema_prefix, table_format)
                for name in roots
            }
        )

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Lakehouse":
        """Create an empty lakehouse in shared scratch storage.

        Schemas get a unique prefix if the catalog is shared between sessions or non-scratch schemas already use the
        default names, so published tables are never repointed.
        """
        is_private_catalog = (
            spark.conf.get("spark.sql.catalogImplementation") == "in-memory"
        )
        locations = filter(
            None, (_schema_location(spark, name) for name in LAYER_NAMES)
        )
        prefix = (
            ""
            if is_private_catalog and all(map(is_scratch_folder, locations))
            else f"scratch_{uuid.uuid4().hex[:12]}_"
        )
        return cls.under(spark, new_scratch_folder(spark, "lakehouse"), prefix)


def stream_files(
    spark: SparkSession,
    location: str,
    schema: StructType | str,
    file_format: str = "parquet",
    **options: str,
) -> DataFrame:
    """Read a folder or a single file as a stream.

    Overrides ``maxFileAge``: by default Spark skips files a week older than the newest, which would lose late files.
    """
    if storage.is_file(spark, location):
        # The file source requires a folder or a glob, so use a glob that matches only this file.
        location = f"{location[:-1]}[{location[-1]}]"
    if "maxFilesPerTrigger" not in options:
        options.setdefault("maxBytesPerTrigger", str(MAX_BATCH_BYTES))
    return (
        spark.readStream.schema(schema)
        .format(file_format)
        .options(maxFileAge="36500d", **options)
        .load(location)
    )
