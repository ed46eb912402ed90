"""Input tables: declared schemas, loading and validation.

Every job reads its inputs through :class:`Tables`, which checks each table
against the schema below before any work starts, so a mis-delivered column
fails fast with a clear message instead of deep inside a job.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Expected schema of every input table, as Spark DDL.
TABLE_SCHEMAS: dict[str, str] = {
    "sample_manifest": (
        "sample string, file_path string, chemistry string, "
        "antibody_capture boolean, antigen_capture boolean"
    ),
    "matrix_features": (
        "sample string, matrix string, feature_idx int, feature_id string, "
        "feature string, modality string"
    ),
    "droplet_matrix": (
        "sample string, matrix string, barcode string, indices array<int>, data array<double>"
    ),
    "fastq_records": (
        "sample string, file_name string, record_no bigint, header string, seq string, qual string"
    ),
    "read_alignments": (
        "run string, read_id string, chrom string, strand string, start bigint, stop bigint"
    ),
    "barcode_allow_list": "barcode string",
    "gene_annotation": (
        "feature_id string, feature string, chrom string, strand string, "
        "start bigint, stop bigint, exon_no int"
    ),
    "gene_sets": "set_name string, feature string, position int",
    "analysis_params": "config_id bigint, params_json string",
}


class SchemaMismatch(ValueError):
    """A table lacks a declared column or holds it with another type."""


def expected_schema(name: str) -> T.StructType:
    return T._parse_datatype_string(TABLE_SCHEMAS[name])


def validate_schema(df: DataFrame, name: str) -> DataFrame:
    """Check ``df`` against the declared schema of ``name``; return the declared columns.

    Extra columns are dropped.  Integer widening (int delivered for bigint) is
    accepted and cast; anything else raises :class:`SchemaMismatch`.
    """
    want = expected_schema(name)
    have = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    cols = []
    for field in want.fields:
        got = have.get(field.name)
        if got is None:
            problems.append(f"missing column {field.name}")
            continue
        if got == field.dataType:
            cols.append(df[field.name])
        elif isinstance(got, (T.IntegerType, T.ShortType, T.ByteType)) and isinstance(
            field.dataType, T.LongType
        ):
            cols.append(df[field.name].cast(field.dataType).alias(field.name))
        else:
            problems.append(
                f"column {field.name} is {got.simpleString()}, expected "
                f"{field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"table {name}: " + "; ".join(problems))
    return df.select(*cols)


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one Parquet table ``<tables_dir>/<name>.parquet`` and validate it."""
    path = f"{tables_dir.rstrip('/')}/{name}.parquet"
    return validate_schema(spark.read.parquet(path), name)


class Tables:
    """Lazily loaded, validated input tables of one delivery folder."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir

    def _read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.tables_dir, name)

    def stream(self, name: str) -> DataFrame:
        """A table as a stream of its files, one at a time, new ones included as they come."""
        schema = self._read(name).schema
        reader = self.spark.readStream.schema(schema).option("maxFilesPerTrigger", 1)
        # A pattern, since a plain path would have to be a folder.
        return reader.parquet(f"{self.tables_dir.rstrip('/')}/{name}.parque[t]")

    @cached_property
    def manifest(self) -> DataFrame:
        return self._read("sample_manifest")

    @cached_property
    def features(self) -> DataFrame:
        return self._read("matrix_features")

    @cached_property
    def droplets(self) -> DataFrame:
        return self._read("droplet_matrix")

    @cached_property
    def fastq(self) -> DataFrame:
        return self._read("fastq_records")

    @cached_property
    def alignments(self) -> DataFrame:
        return self._read("read_alignments")

    @cached_property
    def allow_list(self) -> DataFrame:
        return self._read("barcode_allow_list")

    @cached_property
    def annotation(self) -> DataFrame:
        return self._read("gene_annotation")

    @cached_property
    def gene_sets(self) -> DataFrame:
        return self._read("gene_sets")

    @cached_property
    def params(self) -> DataFrame:
        return self._read("analysis_params")
