"""Run configuration: QC thresholds, reduction settings and their validation.

A run configuration is stored as JSON text (``analysis_params.params_json``).
It is parsed on the cluster with Spark's VARIANT type, which keeps JSON types
intact: a threshold written as text (``"1000"``) is told apart from a number.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Thresholds:
    """Strict QC bounds on per-cell metrics (every bound is exclusive)."""

    pct_mt_max: float
    n_count_lower: float
    n_count_upper: float
    n_feature_lower: float
    n_feature_upper: float


# The analysis template's QC thresholds: mitochondrial share below 25%,
# 1,000 < counts < 30,000 and 250 < detected features < 50,000.
TEMPLATE_THRESHOLDS = Thresholds(
    pct_mt_max=25.0,
    n_count_lower=1000.0,
    n_count_upper=30000.0,
    n_feature_lower=250.0,
    n_feature_upper=50000.0,
)


@dataclass(frozen=True)
class RunConfig:
    """Settings of one analysis run, as read from a valid stored configuration."""

    title: str = "Template"
    merge_samples: bool = False
    regress_mitochondrial: bool = True
    thresholds: Thresholds = TEMPLATE_THRESHOLDS
    pca_components: int = 40
    final_dims: int = 30
    mt_prefix: str = "MT-"
    seed: int = 1337


_THRESHOLD_KEYS = [
    ("percent_mitochondrial", "pct_mt_max"),
    ("nCount_RNA_lower", "n_count_lower"),
    ("nCount_RNA_upper", "n_count_upper"),
    ("nFeature_RNA_lower", "n_feature_lower"),
    ("nFeature_RNA_upper", "n_feature_upper"),
]

_NUMERIC_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT", "DOUBLE")


def _json_type(path: str) -> Column:
    return F.expr(f"schema_of_variant(variant_get(v, '{path}'))")


def _is_number(path: str) -> Column:
    t = _json_type(path)
    return F.coalesce(t.isin(*_NUMERIC_TYPES) | t.startswith("DECIMAL"), F.lit(False))


def _number(path: str) -> Column:
    return F.expr(f"try_variant_get(v, '{path}', 'double')")


def _boolean(path: str) -> Column:
    return F.coalesce(F.expr(f"try_variant_get(v, '{path}', 'boolean')"), F.lit(False))


def parse_params(params: DataFrame) -> DataFrame:
    """Parse and check every stored configuration; one row per ``config_id``.

    A configuration is valid when it is JSON, its five thresholds are JSON
    numbers with each lower bound below its upper bound, and the PCA component
    count is a positive whole number.  Value columns are null when invalid;
    ``error`` explains why.
    """
    thr = "$.filter_options.thresholds."
    pca_path = "$.dimensional_reduction_settings.PCA_component_count"
    parsed = params.select("config_id", "params_json", F.try_parse_json("params_json").alias("v"))

    checks: list[tuple[Column, str]] = []
    for key, _ in _THRESHOLD_KEYS:
        checks.append((~_is_number(thr + key), f"threshold {key} missing or not a number"))
    for lo, hi in (("nCount_RNA_lower", "nCount_RNA_upper"), ("nFeature_RNA_lower", "nFeature_RNA_upper")):
        checks.append(
            (
                F.coalesce(_number(thr + lo) >= _number(thr + hi), F.lit(False)),
                f"{lo} is not below {hi}",
            )
        )
    pca = _number(pca_path)
    pca_ok = _is_number(pca_path) & F.coalesce((pca > 0) & (pca == F.floor(pca)), F.lit(False))
    checks.append((~pca_ok, "PCA_component_count is not a positive whole number"))

    messages = F.when(F.col("v").isNull(), F.array(F.lit("not valid JSON"))).otherwise(
        F.array_compact(F.array(*[F.when(cond, F.lit(msg)) for cond, msg in checks]))
    )
    with_errors = parsed.withColumn("errors", messages)
    valid = F.size("errors") == 0

    def when_valid(c: Column) -> Column:
        return F.when(F.col("valid"), c)

    out = with_errors.withColumn("valid", valid).select(
        "config_id",
        "valid",
        F.expr("try_variant_get(v, '$.analysis_title', 'string')").alias("analysis_title"),
        when_valid(_boolean("$.merge_samples")).alias("merge_samples"),
        when_valid(_boolean("$.filter_options.regress_mitochondrial")).alias("regress_mitochondrial"),
        *[when_valid(_number(thr + key)).alias(name) for key, name in _THRESHOLD_KEYS],
        when_valid(pca.cast("int")).alias("pca_components"),
        F.when(~F.col("valid"), F.array_join("errors", "; ")).alias("error"),
    )
    return out


def validate_params(params: DataFrame) -> DataFrame:
    """Validation report of stored configurations (see :func:`parse_params`)."""
    return parse_params(params).select(
        "config_id",
        "valid",
        "merge_samples",
        "regress_mitochondrial",
        "pct_mt_max",
        "n_count_lower",
        "n_count_upper",
        "n_feature_lower",
        "n_feature_upper",
        "pca_components",
        "error",
    )


def load_run_config(params: DataFrame, title: str) -> RunConfig:
    """The valid configuration titled ``title`` as a :class:`RunConfig`.

    Configurations are a handful of rows, so the one chosen is brought to the
    driver; it parameterises the jobs, it is not data they process.
    """
    rows = (
        parse_params(params)
        .filter((F.col("analysis_title") == title) & F.col("valid"))
        .orderBy("config_id")
        .limit(2)
        .collect()
    )
    if not rows:
        raise ValueError(f"no valid run configuration titled {title!r}")
    if len(rows) > 1:
        raise ValueError(f"more than one valid run configuration titled {title!r}")
    r = rows[0]
    return RunConfig(
        title=title,
        merge_samples=bool(r["merge_samples"]),
        regress_mitochondrial=bool(r["regress_mitochondrial"]),
        thresholds=Thresholds(
            pct_mt_max=r["pct_mt_max"],
            n_count_lower=r["n_count_lower"],
            n_count_upper=r["n_count_upper"],
            n_feature_lower=r["n_feature_lower"],
            n_feature_upper=r["n_feature_upper"],
        ),
        pca_components=int(r["pca_components"]),
    )
