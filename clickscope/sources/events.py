"""Typed readers for the click log, item snapshots and category tree.

Every reader applies an explicit schema.  Columns are matched by name, never
by position, so CSV files may list them in any order; columns beyond the
known ones are kept (as strings for CSV, as stored for Parquet).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The five columns of the raw click log, in table order, with their types.
EVENT_COLUMNS = [
    ("timestamp", T.LongType()),
    ("visitorid", T.LongType()),
    ("event", T.StringType()),
    ("itemid", T.LongType()),
    ("transactionid", T.LongType()),
]
EVENT_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in EVENT_COLUMNS])
REQUIRED_EVENT_COLUMNS = ("timestamp", "visitorid", "event", "itemid")

ITEM_PROPERTY_SCHEMA = T.StructType(
    [
        T.StructField("timestamp", T.LongType(), True),
        T.StructField("itemid", T.LongType(), True),
        T.StructField("property", T.StringType(), True),
        T.StructField("value", T.StringType(), True),
    ]
)
CATEGORY_TREE_SCHEMA = T.StructType(
    [
        T.StructField("categoryid", T.LongType(), True),
        T.StructField("parentid", T.LongType(), True),
    ]
)


def _header_columns(spark: SparkSession, path: str, fmt: str, options: dict) -> list[T.StructField]:
    """Column names (and stored types) without reading any data rows."""
    if fmt == "parquet":
        return list(spark.read.parquet(path).schema.fields)
    reader = spark.read.options(**options).option("header", True).option("inferSchema", False)
    return [T.StructField(f.name, T.StringType(), True) for f in reader.csv(path).schema.fields]


def _typed_schema(
    stored: list[T.StructField], known: T.StructType, required: tuple[str, ...]
) -> T.StructType:
    names = [f.name for f in stored]
    missing = [c for c in required if c not in names]
    if missing:
        raise ValueError(f"input lacks required column(s): {', '.join(missing)}")
    known_types = {f.name: f.dataType for f in known.fields}
    return T.StructType(
        [T.StructField(f.name, known_types.get(f.name, f.dataType), True) for f in stored]
    )


def _read_typed(
    spark: SparkSession,
    path: str,
    fmt: str,
    known: T.StructType,
    required: tuple[str, ...],
    options: dict | None,
) -> DataFrame:
    options = dict(options or {})
    stored = _header_columns(spark, path, fmt, options)
    schema = _typed_schema(stored, known, required)
    if fmt == "parquet":
        # Parquet resolves columns by name, so the explicit schema both types
        # and prunes; differing stored integer widths are cast afterwards.
        raw = spark.read.parquet(path)
        return raw.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
    if fmt == "csv":
        # The header fixes the order, so the schema lists fields in that order.
        return (
            spark.read.option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .options(**options)
            .option("header", True)
            .option("enforceSchema", False)
            .schema(schema)
            .csv(path)
        )
    raise ValueError(f"unsupported format {fmt!r}; use 'parquet' or 'csv'")


def read_events(
    spark: SparkSession,
    path: str,
    fmt: str = "parquet",
    options: dict | None = None,
) -> DataFrame:
    """Read the raw click log with typed columns.

    Fails when timestamp, visitorid, event or itemid is missing.  A missing
    ``transactionid`` becomes an all-null column.  The five known columns come
    first, in table order, then any extra columns in stored order.
    """
    df = _read_typed(spark, path, fmt, EVENT_SCHEMA, REQUIRED_EVENT_COLUMNS, options)
    if "transactionid" not in df.columns:
        df = df.withColumn("transactionid", F.lit(None).cast("bigint"))
    known = [n for n, _ in EVENT_COLUMNS]
    extra = [c for c in df.columns if c not in known]
    return df.select(*known, *extra)


def read_item_properties(
    spark: SparkSession, path: str, fmt: str = "parquet", options: dict | None = None
) -> DataFrame:
    """Read the item attribute snapshot log (timestamp, itemid, property, value)."""
    df = _read_typed(
        spark, path, fmt, ITEM_PROPERTY_SCHEMA, ("timestamp", "itemid", "property", "value"), options
    )
    return df.select("timestamp", "itemid", "property", "value")


def read_category_tree(
    spark: SparkSession, path: str, fmt: str = "parquet", options: dict | None = None
) -> DataFrame:
    """Read the category adjacency list (categoryid, parentid)."""
    df = _read_typed(spark, path, fmt, CATEGORY_TREE_SCHEMA, ("categoryid", "parentid"), options)
    return df.select("categoryid", "parentid")
