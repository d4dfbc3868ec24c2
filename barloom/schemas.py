"""Schemas and column names shared across modules."""

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DoubleType,
    FloatType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def build_schema(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``base_schemas`` followed by ``columns`` as nullable fields."""
    base_fields = [field for schema in base_schemas for field in schema]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in columns.items()]
    )


BAR_KEYS = ["ticker", "date"]
PRICE_COLUMNS = ["open", "high", "low", "close", "closeadj"]
BAR_VALUE_COLUMNS = ["open", "high", "low", "close", "volume", "closeadj"]
FRAME_CHANNELS = ["log_return", "volume_z", "price_norm"]
SAMPLE_KEYS = ["ticker", "frame_id"]

# Low-cardinality double columns: prices and their ranges move in ticks, and ranks are based on bar counts.
DICTIONARY_ENCODED_COLUMNS = [
    "open",
    "high",
    "low",
    "close",
    "true_range",
    "candle_range",
    "atr_14d",
    "ret_1d_rank_21d",
]

# Default number of bars for frames, windows and the screen's minimum-history check.
TRADING_DAYS_PER_YEAR = 252

PANEL_SCHEMA = build_schema(ticker=StringType(), date=DateType())
BAR_SCHEMA = build_schema(
    PANEL_SCHEMA,
    **dict.fromkeys(BAR_VALUE_COLUMNS, DoubleType()),
    lastupdated=TimestampNTZType()
)
BAR_COLUMNS = BAR_SCHEMA.fieldNames()

# Lineage columns that identify a bar's daily source file.
SOURCE_FILE_SCHEMA = build_schema(file_name=StringType(), file_date=DateType())

DROP_SCHEMA = build_schema(build_schema(file_name=StringType()), BAR_SCHEMA)
LINE_SCHEMA = build_schema(file_name=StringType(), line=StringType())
HEADER_SCHEMA = build_schema(file_name=StringType(), header=StringType())
FILE_LISTING_SCHEMA = build_schema(
    file_name=StringType(),
    folder=StringType(),
    landed_at=TimestampNTZType(),
    header=StringType(),
)
TICKER_MASTER_SCHEMA = build_schema(
    ticker=StringType(),
    name=StringType(),
    category=StringType(),
    isdelisted=StringType(),
)
METRICS_SCHEMA = build_schema(PANEL_SCHEMA, volumeavg1m=DoubleType())
UNIVERSE_SCHEMA = build_schema(ticker=StringType())
FRAME_ROW_SCHEMA = build_schema(
    PANEL_SCHEMA, **dict.fromkeys(FRAME_CHANNELS, DoubleType())
)
SAMPLE_SCHEMA = build_schema(
    ticker=StringType(),
    frame_id=LongType(),
    start_date=DateType(),
    end_date=DateType(),
    target_date=DateType(),
    x=ArrayType(ArrayType(FloatType())),
    y=FloatType(),
)
WEIGHTS_SCHEMA = build_schema(
    model=StringType(),
    layer=LongType(),
    unit=LongType(),
    bias=FloatType(),
    weights=ArrayType(FloatType()),
)
