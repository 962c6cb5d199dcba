"""Schemas of all input and stored tables. Tables are always read with an explicit schema."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BINARY = BinaryType()
BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
STRING = StringType()
TIMESTAMP = TimestampType()


def _schema(*bases: StructType, **columns: DataType) -> StructType:
    base_fields = [field for base in bases for field in base]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in columns.items()]
    )


# Inputs

FETCH_LOG = _schema(
    fetch_id=LONG,
    kind=STRING,
    country=STRING,
    dt=DATE,
    fetched_at=TIMESTAMP,
    outcome=STRING,
)
FEED_RESPONSES = _schema(FETCH_LOG, body_text=STRING, body_bytes=BINARY)
BRONZE_FILES = _schema(
    path=STRING, modification_time=TIMESTAMP, size_bytes=LONG, content=BINARY
)
PRICE_POINTS = _schema(
    country=STRING,
    datetime_utc=TIMESTAMP,
    price_eur_mwh=DOUBLE,
    dt=DATE,
    landed_at=TIMESTAMP,
)
GENERATION_POINTS = _schema(
    country=STRING,
    datetime_utc=TIMESTAMP,
    psr_type=STRING,
    quantity_mw=DOUBLE,
    dt=DATE,
    landed_at=TIMESTAMP,
)
PRODUCTION_TYPES = _schema(psr_type=STRING, psr_type_name=STRING, is_renewable=BOOLEAN)
DASHBOARD_REQUESTS = _schema(
    request_id=LONG, requested_at=TIMESTAMP, countries=ArrayType(STRING), days_back=INT
)

# Bronze

BRONZE_STORE = _schema(
    BRONZE_FILES,
    kind=STRING,
    dt=DATE,
    country=STRING,
    ext=STRING,
    fetch_id=LONG,
    fetched_at=TIMESTAMP,
)
FEED_STATUS = _schema(
    kind=STRING,
    country=STRING,
    n_fetches=LONG,
    newest_day=DATE,
    last_outcome=STRING,
    last_fetched_at=TIMESTAMP,
    misses_since_ok=LONG,
)
FEED_MONTHS = _schema(FEED_STATUS, month=INT)

# Silver

PRICES = _schema(country=STRING, datetime_utc=TIMESTAMP, price_eur_mwh=DOUBLE)
GENERATION = _schema(
    country=STRING,
    datetime_utc=TIMESTAMP,
    psr_type=STRING,
    psr_type_name=STRING,
    is_renewable=BOOLEAN,
    quantity_mw=DOUBLE,
)
CURRENT_PRICES = _schema(PRICES, landed_at=TIMESTAMP, inserted_by=LONG, changed_by=LONG)
CURRENT_GENERATION = _schema(
    GENERATION, landed_at=TIMESTAMP, inserted_by=LONG, changed_by=LONG
)
PARSE_ERRORS = _schema(
    path=STRING, kind=STRING, doc_index=INT, reason=STRING, message=STRING, dt=DATE
)
FILE_POINTS = _schema(
    path=STRING,
    kind=STRING,
    country=STRING,
    datetime_utc=TIMESTAMP,
    psr_type=STRING,
    point_value=DOUBLE,
)
FILE_LEDGER = _schema(
    path=STRING,
    kind=STRING,
    country=STRING,
    run_no=LONG,
    is_done=BOOLEAN,
    fetch_id=LONG,
    modification_time=TIMESTAMP,
    n_points=LONG,
    has_error=BOOLEAN,
    days=ArrayType(DATE),
    old_days=ArrayType(DATE),
)
DRIFT = _schema(
    kind=STRING,
    country=STRING,
    datetime_utc=TIMESTAMP,
    psr_type=STRING,
    status=STRING,
    point_value=DOUBLE,
    in_stored=BOOLEAN,
    in_rebuilt=BOOLEAN,
)

# Gold

HOURLY_MARKET = _schema(
    PRICES,
    total_generation_mw=DOUBLE,
    renewable_generation_mw=DOUBLE,
    renewable_share_pct=DOUBLE,
)
DAILY_SUMMARY = _schema(
    country=STRING,
    date=DATE,
    avg_price_eur_mwh=DOUBLE,
    min_price_eur_mwh=DOUBLE,
    max_price_eur_mwh=DOUBLE,
    price_volatility=DOUBLE,
    avg_renewable_share_pct=DOUBLE,
)
OUTPUT_SKETCHES = _schema(
    country=STRING, psr_type=STRING, year=INT, n_points=LONG, sketch=BINARY
)
PRICE_WINDOWS = _schema(
    country=STRING,
    window_start=TIMESTAMP,
    n_prices=LONG,
    n_negative=LONG,
    avg_price_eur_mwh=DOUBLE,
    min_price_eur_mwh=DOUBLE,
    max_price_eur_mwh=DOUBLE,
)

# Warehouse

FCT_HOURLY_MARKET = _schema(
    _schema(country=STRING, date_day=DATE, datetime_utc=TIMESTAMP, hour_of_day=INT),
    HOURLY_MARKET[2:],
)
FCT_DAILY_SUMMARY = _schema(_schema(country=STRING, date_day=DATE), DAILY_SUMMARY[2:])
