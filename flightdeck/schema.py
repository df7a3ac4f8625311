"""Declared schemas of the flight feed, the nested store and the flat table.

Schemas are declared rather than inferred: inference depends on the batch (a
struct that is null in every row would collapse to one string column, JSON
fields come back in alphabetical order, CSV turns ``007`` into ``7``).
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
L = T.LongType()


def _struct(fields: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


DEPARTURE = _struct([
    ("airport", S), ("timezone", S), ("iata", S), ("icao", S), ("terminal", S), ("gate", S),
    ("delay", L), ("scheduled", S), ("estimated", S), ("actual", S),
    ("estimated_runway", S), ("actual_runway", S),
])

ARRIVAL = _struct([
    ("airport", S), ("timezone", S), ("iata", S), ("icao", S), ("terminal", S), ("gate", S),
    ("baggage", S), ("scheduled", S), ("delay", L), ("estimated", S), ("actual", S),
    ("estimated_runway", S), ("actual_runway", S),
])

AIRLINE = _struct([("name", S), ("iata", S), ("icao", S)])

CODESHARED = _struct([
    ("airline_name", S), ("airline_iata", S), ("airline_icao", S),
    ("flight_number", S), ("flight_iata", S), ("flight_icao", S),
])

FLIGHT = _struct([("number", S), ("iata", S), ("icao", S), ("codeshared", CODESHARED)])

AIRCRAFT = _struct([
    ("registration", S), ("iata", S), ("icao", S), ("icao24", S), ("manufacturer", S), ("model", S),
])

# One flight record as the feed's web API sends it (the elements of ``data``).
RECORD = _struct([
    ("flight_date", S), ("flight_status", S), ("departure", DEPARTURE), ("arrival", ARRIVAL),
    ("airline", AIRLINE), ("flight", FLIGHT), ("aircraft", AIRCRAFT), ("live", S),
])

# The nested store: one delivered record per row, with its delivery batch.
STORE = T.StructType(
    [T.StructField("batch_id", L, True), T.StructField("ingested_at", T.TimestampType(), True)]
    + list(RECORD.fields)
)

# Records unpacked from API responses, keyed by response and position in ``data``.
LANDING = T.StructType(
    [T.StructField("response_id", L, True), T.StructField("fetched_at", T.TimestampType(), True),
     T.StructField("position", T.IntegerType(), True)]
    + list(RECORD.fields)
)

PAGINATION = _struct([("limit", L), ("offset", L), ("count", L), ("total", L)])

# A page of the web API: pagination plus an array of records.
ENVELOPE = _struct([("pagination", PAGINATION), ("data", T.ArrayType(RECORD, True))])

RECORD_COLUMNS = [f.name for f in RECORD.fields]
STORE_COLUMNS = [f.name for f in STORE.fields]
# Columns of a record that identify its content, i.e. everything except the delivery.
CONTENT_COLUMNS = RECORD_COLUMNS


def flat_fields(schema: T.StructType, sep: str = "_") -> list[T.StructField]:
    """Leaves of ``schema`` in depth-first schema order, named by joined path."""
    out: list[T.StructField] = []

    def walk(prefix: str, st: T.StructType) -> None:
        for f in st.fields:
            name = f"{prefix}{sep}{f.name}" if prefix else f.name
            if isinstance(f.dataType, T.StructType):
                walk(name, f.dataType)
            else:
                out.append(T.StructField(name, f.dataType, True))

    walk("", schema)
    return out


# The flat table every report and the model read (48 columns).
FLAT = T.StructType(flat_fields(STORE))
FLAT_COLUMNS = [f.name for f in FLAT.fields]
# The 46 record leaves, without the delivery columns.
FLAT_RECORD = T.StructType(flat_fields(RECORD))
FLAT_RECORD_COLUMNS = [f.name for f in FLAT_RECORD.fields]

# The legacy flat table prefixes codeshare leaves ``codeshared_`` and keeps the aircraft
# struct whole, placed before ``live`` (43 columns).
LEGACY_FLAT = T.StructType(
    [f for f in FLAT.fields if not f.name.startswith(("flight_codeshared_", "aircraft_")) and f.name != "live"]
    + [T.StructField(f"codeshared_{f.name}", f.dataType, True) for f in CODESHARED.fields]
    + [T.StructField("aircraft", AIRCRAFT, True), T.StructField("live", S, True)]
)

PREDICTION_REQUEST = T.StructType([
    T.StructField("request_id", L, True),
    T.StructField("requested_at", T.TimestampType(), True),
    T.StructField("airline_iata", S, True),
    T.StructField("departure_airport", S, True),
    T.StructField("arrival_airport", S, True),
    T.StructField("aircraft_model", S, True),
    T.StructField("sched_hour", T.IntegerType(), True),
    T.StructField("sched_dayofweek", T.IntegerType(), True),
    T.StructField("sched_dayofmonth", T.IntegerType(), True),
    T.StructField("sched_month", T.IntegerType(), True),
    T.StructField("sched_weekofyear", T.IntegerType(), True),
])

REQUEST_SCHEDULE = _struct([("request_id", L), ("scheduled_arrival", S)])

API_RESPONSE = T.StructType([
    T.StructField("response_id", L, True),
    T.StructField("fetched_at", T.TimestampType(), True),
    T.StructField("endpoint", S, True),
    T.StructField("http_status", T.IntegerType(), True),
    T.StructField("body", S, True),
])

AIRPORT_MENTION = T.StructType([
    T.StructField("mention_id", L, True),
    T.StructField("noted_at", T.TimestampType(), True),
    T.StructField("airport_code", S, True),
    T.StructField("airport_name", S, True),
])

AIRPORTS = _struct([("airport_name", S), ("iata", S), ("icao", S), ("timezone", S)])
AIRLINES = _struct([("airline_name", S), ("iata", S), ("icao", S)])

# Statuses the feed defines; anything else is dirty.
STATUSES = ["scheduled", "active", "landed", "cancelled", "delayed"]
