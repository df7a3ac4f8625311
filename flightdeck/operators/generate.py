"""Synthetic nested flight records for given days, drawn from airport and airline lists.

Every random choice is a hash of (seed, day, row number, field name), so the output
depends only on the parameters, never on partitioning or retries. Each day is cut
into chunks of at most ``chunk_rows`` rows that are spread over the cluster before
rows are generated, so a large day does not land in one task. The airport and
airline lists are indexed and joined by drawn index; they are broadcast only after
their size is checked.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flightdeck.functions.dates import as_date

# Aircraft types the generator assigns: (manufacturer, model, IATA type, ICAO type).
AIRCRAFT_MODELS = [
    ("Airbus", "A320-200", "A320", "A320"),
    ("Boeing", "737-800", "738", "B738"),
    ("Boeing", "777-300ER", "77W", "B77W"),
    ("Embraer", "E195-E2", "E95", "E295"),
    ("Bombardier", "CRJ900", "CR9", "CRJ9"),
    ("ATR", "72-600", "AT7", "AT76"),
]
# Registration prefixes, followed by a hyphen and three letters or digits.
REGISTRATION_PREFIXES = ["VT", "N", "G", "9V", "B", "JA", "HL", "HS", "PK"]
REGISTRATION_CHARS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789"
DEPARTURE_TERMINALS = ["1", "2", "3", "I", "M"]
ARRIVAL_TERMINALS = ["1", "2", "3", "M"]
DEPARTURE_GATES = ["A1", "B2", "C3", "D4"]
ARRIVAL_GATES = ["A5", "B6", "C7", "D8"]
BAGGAGE_BELTS = ["5", "8", "12", "22"]
# Status weights by the day's position relative to the run date.
PAST_STATUS = [("landed", 0.8), ("cancelled", 0.1), ("delayed", 0.1)]
TODAY_STATUS = [("active", 0.3), ("landed", 0.2), ("cancelled", 0.1), ("scheduled", 0.3),
                ("delayed", 0.1)]
FUTURE_STATUS = [("scheduled", 0.95), ("cancelled", 0.05)]

MAX_BROADCAST_ROWS = 100_000  # reference lists above this size are joined without broadcast
CHUNK_ROWS = 200_000


def _draw(seed: int, field: str) -> Column:
    """A 64-bit hash of (seed, day, row, field): the source of one random choice."""
    return F.xxhash64(F.lit(seed), F.col("flight_date"), F.col("row"), F.lit(field))


def _uniform(seed: int, field: str, n: int | Column) -> Column:
    """Uniform integer in [0, n)."""
    return F.pmod(_draw(seed, field), n if isinstance(n, Column) else F.lit(n))


def _pick(seed: int, field: str, values: list[str]) -> Column:
    return F.element_at(F.array(*[F.lit(v) for v in values]), (_uniform(seed, field, len(values)) + 1).cast("int"))


def _weighted(seed: int, field: str, choices: list[tuple[str, float]]) -> Column:
    u = _uniform(seed, field, 1_000_000) / 1_000_000.0
    expr, acc = None, 0.0
    for value, weight in choices[:-1]:
        acc += weight
        expr = F.when(u < acc, value) if expr is None else expr.when(u < acc, value)
    return expr.otherwise(choices[-1][0]) if expr is not None else F.lit(choices[-1][0])


def _coin(seed: int, field: str) -> Column:
    return _uniform(seed, field, 2) == 0


def _indexed(df: DataFrame, order: list[str]) -> tuple[DataFrame, int]:
    """Adds ``idx`` 0..n-1 to a small list and returns it with n (checked for broadcast).
    The list is numbered in one task, which its size check bounds."""
    n = df.count()
    if n == 0:
        raise ValueError("reference list is empty")
    indexed = df.withColumn("idx", (F.row_number().over(Window.orderBy(*order)) - 1).cast("long"))
    return (F.broadcast(indexed) if n <= MAX_BROADCAST_ROWS else indexed), n


def generate_flights(spark: SparkSession, airports: DataFrame, airlines: DataFrame,
                     days: DataFrame, rows_per_day: int, as_of: str | dt.date,
                     seed: int = 42, chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """``rows_per_day`` synthetic records for each ``flight_date`` (``yyyy-MM-dd`` text) of
    ``days``, in the feed's nested layout. Status follows the day's position relative
    to ``as_of``: past days are landed, cancelled or delayed; today also active or
    scheduled; future days scheduled or cancelled."""
    today = as_date(as_of)
    ap, n_ap = _indexed(airports.select("airport_name", "iata", "icao", "timezone"),
                        ["iata", "airport_name", "icao", "timezone"])
    al, n_al = _indexed(airlines.select("airline_name", "iata", "icao"), ["iata", "airline_name", "icao"])
    chunks = -(-rows_per_day // chunk_rows)
    dates = days.select("flight_date").distinct()
    # A task for each chunk. The number is given because adaptive execution would join the
    # chunks, which are tiny before their rows exist, in one task.
    base = (dates.select("flight_date", F.explode(F.sequence(F.lit(0), F.lit(chunks - 1))).alias("chunk"))
            .repartition(max(dates.count() * chunks, 1))
            .select("flight_date", F.explode(F.sequence(
                (F.col("chunk") * chunk_rows).cast("long"),
                (F.least(F.col("chunk") * chunk_rows + chunk_rows, F.lit(rows_per_day)) - 1)
                .cast("long"))).alias("row")))
    day = F.to_date("flight_date")
    status = (F.when(day < F.lit(today), _weighted(seed, "status_past", PAST_STATUS))
              .when(day == F.lit(today), _weighted(seed, "status_today", TODAY_STATUS))
              .otherwise(_weighted(seed, "status_future", FUTURE_STATUS)))
    dep_idx = _uniform(seed, "departure", n_ap)
    drawn = base.select(
        "flight_date", "row", status.alias("status"),
        dep_idx.alias("dep_idx"),
        F.pmod(dep_idx + 1 + _uniform(seed, "arrival", max(n_ap - 1, 1)), F.lit(n_ap)).alias("arr_idx"),
        _uniform(seed, "airline", n_al).alias("al_idx"),
    )
    drawn = drawn.withColumn("cs_idx", F.pmod(F.col("al_idx") + 1 + _uniform(seed, "partner", max(n_al - 1, 1)),
                                              F.lit(n_al)))
    # Every draw becomes a plain column before the joins; the record is then assembled
    # from ready columns, which keeps each generated projection small.
    drawn = drawn.select("*", *_draws(seed))
    dep = ap.select(*[F.col(c).alias(f"dep_{c}") for c in ap.columns])
    arr = ap.select(*[F.col(c).alias(f"arr_{c}") for c in ap.columns])
    air = al.select(*[F.col(c).alias(f"al_{c}") for c in al.columns])
    cs = al.select(*[F.col(c).alias(f"cs_{c}") for c in al.columns])
    rows = (drawn.join(dep, drawn["dep_idx"] == dep["dep_idx"])
            .join(arr, drawn["arr_idx"] == arr["arr_idx"])
            .join(air, drawn["al_idx"] == air["al_idx"])
            .join(cs, drawn["cs_idx"] == cs["cs_idx"]))
    return rows.select(*_record_columns())


def _draws(seed: int) -> list[Column]:
    """The record's random values for rows that carry ``flight_date``, ``row`` and
    ``status``, one column each."""
    landed = F.col("status") == "landed"
    has_delay = F.col("status").isin("landed", "delayed")
    day = F.to_date("flight_date")
    dep_ts = F.make_timestamp_ntz(
        F.year(day), F.month(day), F.dayofmonth(day), _uniform(seed, "dep_hour", 24).cast("int"),
        _uniform(seed, "dep_minute", 60).cast("int"), F.lit(0))
    arr_ts = dep_ts + F.make_dt_interval(F.lit(0), (2 + _uniform(seed, "duration", 11)).cast("int"))

    def iso(ts: Column) -> Column:
        return F.concat(F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss"), F.lit("+00:00"))

    def delay(field: str) -> Column:
        return F.when(has_delay & _coin(seed, f"{field}_known"),
                      (5 + _uniform(seed, field, 56)).cast("long"))

    registration = F.concat(
        _pick(seed, "reg_prefix", REGISTRATION_PREFIXES), F.lit("-"),
        *[F.substring(F.lit(REGISTRATION_CHARS), (_uniform(seed, f"reg_{i}", 36) + 1).cast("int"), 1)
          for i in range(3)])
    return [
        iso(dep_ts).alias("g_dep_iso"),
        iso(arr_ts).alias("g_arr_iso"),
        _pick(seed, "dep_terminal", DEPARTURE_TERMINALS).alias("g_dep_terminal"),
        F.when(landed, _pick(seed, "dep_gate", DEPARTURE_GATES)).alias("g_dep_gate"),
        delay("dep_delay").alias("g_dep_delay"),
        _pick(seed, "arr_terminal", ARRIVAL_TERMINALS).alias("g_arr_terminal"),
        F.when(landed, _pick(seed, "arr_gate", ARRIVAL_GATES)).alias("g_arr_gate"),
        F.when(landed, _pick(seed, "baggage", BAGGAGE_BELTS)).alias("g_baggage"),
        delay("arr_delay").alias("g_arr_delay"),
        (100 + _uniform(seed, "number", 9900)).cast("string").alias("g_number"),
        (100 + _uniform(seed, "cs_number", 9900)).cast("string").alias("g_cs_number"),
        _coin(seed, "codeshare").alias("g_codeshare"),
        (_uniform(seed, "model", len(AIRCRAFT_MODELS)) + 1).cast("int").alias("g_model"),
        registration.alias("g_registration"),
        F.lpad(F.lower(F.hex(_uniform(seed, "icao24", 16 ** 6))), 6, "0").alias("g_icao24"),
    ]


def _record_columns() -> list[Column]:
    """The nested record assembled from the drawn and joined columns."""
    landed = F.col("status") == "landed"
    dep_iso, arr_iso = F.col("g_dep_iso"), F.col("g_arr_iso")
    number, cs_number = F.col("g_number"), F.col("g_cs_number")
    models = F.array(*[F.struct(*[F.lit(v) for v in m]) for m in AIRCRAFT_MODELS])
    picked = F.element_at(models, F.col("g_model"))
    codeshare = F.when(F.col("g_codeshare"), F.struct(
        F.lower("cs_airline_name").alias("airline_name"), F.lower("cs_iata").alias("airline_iata"),
        F.lower("cs_icao").alias("airline_icao"), cs_number.alias("flight_number"),
        F.concat(F.lower("cs_iata"), cs_number).alias("flight_iata"),
        F.concat(F.lower("cs_icao"), cs_number).alias("flight_icao")))
    return [
        F.col("flight_date"),
        F.col("status").alias("flight_status"),
        F.struct(F.col("dep_airport_name").alias("airport"), F.col("dep_timezone").alias("timezone"),
                 F.col("dep_iata").alias("iata"), F.col("dep_icao").alias("icao"),
                 F.col("g_dep_terminal").alias("terminal"), F.col("g_dep_gate").alias("gate"),
                 F.col("g_dep_delay").alias("delay"), dep_iso.alias("scheduled"),
                 dep_iso.alias("estimated"), F.when(landed, dep_iso).alias("actual"),
                 F.when(landed, dep_iso).alias("estimated_runway"),
                 F.when(landed, dep_iso).alias("actual_runway")).alias("departure"),
        F.struct(F.col("arr_airport_name").alias("airport"), F.col("arr_timezone").alias("timezone"),
                 F.col("arr_iata").alias("iata"), F.col("arr_icao").alias("icao"),
                 F.col("g_arr_terminal").alias("terminal"), F.col("g_arr_gate").alias("gate"),
                 F.col("g_baggage").alias("baggage"), arr_iso.alias("scheduled"),
                 F.col("g_arr_delay").alias("delay"),
                 F.when(landed, arr_iso).alias("estimated"), F.when(landed, arr_iso).alias("actual"),
                 F.when(landed, arr_iso).alias("estimated_runway"),
                 F.when(landed, arr_iso).alias("actual_runway")).alias("arrival"),
        F.struct(F.col("al_airline_name").alias("name"), F.col("al_iata").alias("iata"),
                 F.col("al_icao").alias("icao")).alias("airline"),
        F.struct(number.alias("number"), F.concat("al_iata", number).alias("iata"),
                 F.concat("al_icao", number).alias("icao"), codeshare.alias("codeshared")).alias("flight"),
        F.struct(F.col("g_registration").alias("registration"), picked["col3"].alias("iata"),
                 picked["col4"].alias("icao"), F.col("g_icao24").alias("icao24"),
                 picked["col1"].alias("manufacturer"), picked["col2"].alias("model")).alias("aircraft"),
        F.lit(None).cast("string").alias("live"),
    ]
