"""Table storage locations, with merge-on-read for patches."""

import posixpath
from dataclasses import dataclass
from itertools import groupby

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from innledger.operators.joins import lookup_join, union_by_name
from innledger.operators.mutations import delete_by_key

# Patches add two metadata columns: a sequence number and a tombstone flag for deleted keys.
PATCH_COLUMN = "_patch"
DELETED_COLUMN = "_deleted"


@dataclass(frozen=True)
class Stored:
    """The Parquet folders that make up one table.

    ``paths`` hold the base data; in a ``partitioned`` table each is one ``column=value`` folder.
    ``patches`` hold later changes, oldest first. The latest patch containing a ``key`` holds all
    current rows for that key.
    """

    schema: StructType
    paths: tuple[str, ...] = ()
    partitioned: bool = False
    patches: tuple[str, ...] = ()
    key: tuple[str, ...] = ()

    def read(self, spark: SparkSession) -> DataFrame:
        base_df = self._read_paths(spark)
        return self._patched(base_df) if self.patches else base_df

    def read_keys(self, spark: SparkSession, key_filter: Column) -> DataFrame:
        """Read the rows matching ``key_filter``, pushing it down to the patch scans as well."""
        return self._patched(self._read_paths(spark).filter(key_filter), key_filter)

    def to_json(self) -> dict:
        return vars(self) | {"schema": self.schema.jsonValue()}

    @classmethod
    def from_json(cls, entry: dict) -> "Stored":
        return cls(
            StructType.fromJson(entry["schema"]),
            tuple(entry["paths"]),
            entry["partitioned"],
            tuple(entry["patches"]),
            tuple(entry["key"]),
        )

    def _read_paths(self, spark: SparkSession) -> DataFrame:
        if not self.paths:
            null_columns = (
                lit(None).cast(field.dataType).alias(field.name)
                for field in self.schema
            )
            return spark.range(1).select(*null_columns).filter(lit(False))
        if not self.partitioned:
            return spark.read.schema(self.schema).parquet(*self.paths)
        return union_by_name(
            spark.read.schema(self.schema)
            .option("basePath", base_path)
            .parquet(*partitions)
            for base_path, partitions in groupby(sorted(self.paths), posixpath.dirname)
        )

    def _patched(
        self, base_df: DataFrame, key_filter: Column | str = "true"
    ) -> DataFrame:
        schema = (
            StructType(list(self.schema))
            .add(PATCH_COLUMN, "integer")
            .add(DELETED_COLUMN, "boolean")
        )
        latest_df = patches_df = (
            base_df.sparkSession.read.schema(schema)
            .parquet(*self.patches)
            .filter(key_filter)
        )
        if len(self.patches) > 1:
            max_patch_df = patches_df.groupBy(*self.key).agg(
                F.max(PATCH_COLUMN).alias("_last")
            )
            latest_df = lookup_join(patches_df, max_patch_df, self.key).filter(
                f"_last IS NULL OR _last = {PATCH_COLUMN}"
            )
        upserts_df = latest_df.filter(f"{DELETED_COLUMN} IS NOT TRUE").select(
            *base_df.columns
        )
        return delete_by_key(base_df, patches_df, self.key).unionByName(upserts_df)
