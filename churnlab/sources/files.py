"""Landing uploaded event files in the raw zone: existence, required columns, clean dates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, TimestampNTZType, TimestampType

from churnlab.session import materialize
from churnlab.sources.tables import EVENT_TABLES, REQUIRED_COLUMNS

NULL_TOKENS = ("NA", "N/A", "null", "None", "")
#: Columns that hold numbers, which CSV files give as text.
NUMBERS = ("amount", "purchase_freq_hint", "resolution_time_hours")


def csv_scan(spark: SparkSession, path: str, null_tokens=NULL_TOKENS, multi_line: bool = False) -> DataFrame:
    """CSV with a header, every column as text.

    ``multi_line`` is for files whose quoted fields span lines; each of them is
    read by one task. Without it such a field breaks its row in two, and the
    second part has no valid date, so that the file is rejected when it lands.
    """
    df = spark.read.csv(path, header=True, multiLine=multi_line, escape='"')
    for c in df.columns:
        df = df.withColumn(c, F.when(F.col(c).isin(list(null_tokens)), F.lit(None)).otherwise(F.col(c)))
    return df


def scan(spark: SparkSession, path: str, multi_line: bool = False) -> DataFrame:
    """Parquet or CSV (by extension, see :func:`csv_scan`); a missing file is a FileNotFoundError."""
    try:
        df = csv_scan(spark, path, multi_line=multi_line) if path.endswith(".csv") else spark.read.parquet(path)
        df.schema
    except Exception as exc:
        raise FileNotFoundError(f"input file not found or unreadable: {path}") from exc
    return df


def validate_columns(name: str, df: DataFrame, required=None) -> None:
    """Fail naming the file and its missing required columns."""
    required = REQUIRED_COLUMNS[name] if required is None else required
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise ValueError(f"{name}: missing required columns {missing}")


def cast_numbers(name: str, df: DataFrame) -> DataFrame:
    """Turn text in the ``NUMBERS`` columns into doubles; fail naming the file and column if a value is no number."""
    texts = [c for c in NUMBERS if c in df.columns and isinstance(df.schema[c].dataType, StringType)]
    if not texts:
        return df
    numbers = {c: F.col(c).try_cast("double") for c in texts}
    bad = df.agg(*[F.count_if(F.col(c).isNotNull() & n.isNull()).alias(c) for c, n in numbers.items()]).first().asDict()
    if any(bad.values()):
        raise ValueError(f"{name}: values that are no numbers, by column: { {c: n for c, n in bad.items() if n} }")
    return df.withColumns(numbers)


def parsed_date(df: DataFrame, fmt: str | None = None) -> Column:
    """The ``date`` column as a date, time of day dropped; NULL when absent or unparsable."""
    dtype = df.schema["date"].dataType
    c = F.col("date")
    if isinstance(dtype, DateType):
        return c
    if isinstance(dtype, (TimestampType, TimestampNTZType)):
        return F.to_date(c)
    text = c.cast(StringType())
    ts = F.try_to_timestamp(text, F.lit(fmt)) if fmt else F.try_to_timestamp(text)
    return F.to_date(ts)


def normalize_dates(name: str, df: DataFrame, fmt: str | None = None) -> DataFrame:
    """Replace ``date`` by its parsed date; fail naming the file if any date is missing or bad."""
    out = df.withColumn("date", parsed_date(df, fmt))
    bad = out.agg(F.count_if(F.col("date").isNull())).first()[0]
    if bad:
        raise ValueError(f"{name}: {bad} rows have a missing or unparsable date")
    return out


def ingest_event_files(spark: SparkSession, paths: dict[str, str], raw_zone: str, fmt: str | None = None,
                       multi_line: bool = False) -> DataFrame:
    """Validate all three files first, then land each in ``raw_zone``; one row per table with rows written.

    Rows are not dropped, deduplicated or trimmed. Rows written are counted on
    the landed Parquet, which reads only file footers.
    """
    frames = {}
    for name in EVENT_TABLES:
        df = scan(spark, paths[name], multi_line)
        validate_columns(name, df)
        frames[name] = normalize_dates(name, cast_numbers(name, df), fmt)
    counts = []
    for name, df in frames.items():
        landed = materialize(df, f"{raw_zone.rstrip('/')}/{name}")
        counts.append(landed.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table"), "rows"))
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def write_table(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Replace the table at ``path``: Parquet by default, or CSV with a header."""
    writer = df.write.mode("overwrite")
    if fmt == "csv":
        writer.option("header", True).option("escape", '"').csv(path)
    elif fmt == "parquet":
        writer.parquet(path)
    else:
        raise ValueError(f"unknown table format {fmt!r}")
