"""Cleansing: one typed row per flight record, whatever way the feed wrote and repeated it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flightdeck import schema as S
from flightdeck.functions.dates import iso_timestamp, valid_date
from flightdeck.operators.flatten import FLATTEN_FLIGHT_RECORDS_SQL, flatten_structs

BLANKS = " \t\r\n"
TIMES = [f"{end}_{time}" for end in ("departure", "arrival")
         for time in ("scheduled", "estimated", "actual", "estimated_runway", "actual_runway")]
_MINUTES = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}$"


def clean_text(text: Column) -> Column:
    """``text`` without blanks at its ends; null when nothing is left."""
    return F.nullif(F.btrim(text, F.lit(BLANKS)), F.lit(""))


def clean_date(text: Column) -> Column:
    """A date written ``yyyy-MM-dd`` or ``yyyy/MM/dd``; null when it is not a real one."""
    slashed = text.rlike("^[0-9]{4}/[0-9]{2}/[0-9]{2}$")
    return valid_date(F.when(slashed, F.translate(text, "/", "-")).otherwise(text))


def clean_time(text: Column) -> Column:
    """An instant written in ISO-8601 with an offset, or as ``yyyy-MM-dd HH:mm`` in UTC."""
    minutes = F.concat(F.translate(text, " ", "T"), F.lit(":00Z"))
    return iso_timestamp(F.when(text.rlike(_MINUTES), minutes).otherwise(text))


def _repaired(field: T.StructField) -> Column:
    value = F.col(field.name)
    if isinstance(field.dataType, T.StringType):
        value = clean_text(value)
    if field.name == "flight_status":
        value = F.lower(value)
    elif field.name == "flight_date":
        value = clean_date(value)
    elif field.name in TIMES:
        value = clean_time(value)
    return value.alias(field.name)


def cleanse(flights: DataFrame) -> DataFrame:
    """The repaired records, each once, with its first delivery and number of deliveries.

    Names keep their case and accents, and unknown status words stay. Records are equal
    when all their repaired leaves are, null equal to null. Repeated deliveries are combined
    in each task before the shuffle.
    """
    flat = flatten_structs(flights.select("ingested_at", *S.RECORD_COLUMNS))
    repaired = flat.select("ingested_at", *[_repaired(f) for f in S.FLAT_RECORD.fields])
    return repaired.groupBy(*S.FLAT_RECORD_COLUMNS).agg(
        F.min("ingested_at").alias("first_ingested_at"), F.count(F.lit(1)).alias("deliveries"))


def _cleanse_sql() -> str:
    iso = "[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(Z|[+-][0-9]{2}:[0-9]{2})"
    leaves = []
    for f in S.FLAT_RECORD.fields:
        text = f"nullif(trim({f.name}, chr(32) || chr(9) || chr(10) || chr(13)), '')"
        if f.name == "flight_status":
            leaf = f"lower({text})"
        elif f.name == "flight_date":
            leaf = (f"CASE WHEN regexp_full_match({text}, '[0-9]{{4}}(-[0-9]{{2}}-|/[0-9]{{2}}/)[0-9]{{2}}') "
                    f"THEN CAST(try_strptime(replace({text}, '/', '-'), '%Y-%m-%d') AS DATE) END")
        elif f.name in TIMES:
            leaf = (f"CASE WHEN regexp_full_match({text}, '{iso}') "
                    f"THEN try_strptime(regexp_replace({text}, 'Z$', '+00:00'), '%Y-%m-%dT%H:%M:%S%z') "
                    f"WHEN regexp_full_match({text}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}') "
                    f"THEN try_strptime({text} || '+00:00', '%Y-%m-%d %H:%M%z') END")
        else:
            leaf = text if isinstance(f.dataType, T.StringType) else f.name
        leaves.append(f"{leaf} AS {f.name}")
    return f"""
WITH f AS ({FLATTEN_FLIGHT_RECORDS_SQL}),
r AS (SELECT {", ".join(leaves)}, ingested_at AS first_seen FROM f)
SELECT * EXCLUDE (first_seen), min(first_seen) AS first_ingested_at, count(*) AS deliveries
FROM r GROUP BY ALL
"""


# Reference SQL (DuckDB).
CLEANSE_FLIGHT_RECORDS_SQL = _cleanse_sql()
