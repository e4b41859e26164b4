"""Archive payloads: validate landed responses, explode and normalize daily rows.

A good body is a JSON object whose member ``daily`` is an object of seven
parallel arrays: ``time`` (ISO dates) and the six variables of
:data:`almanac.schemas.ARCHIVE_VARIABLES` (numbers or null). Other members
are ignored; member names are case-sensitive.

Each body is parsed once into a VARIANT (``try_parse_json``), so the checks
below can tell a JSON number from a numeric-looking string and a missing
member from a null one. All of it is a narrow, per-row stage. The first failing check sets ``error_class`` / ``reason``:

==========================================================  ===============
check                                                       class / reason
==========================================================  ===============
http_status null, below 200, or 400 and above               api / http
body null or not a JSON object                              api / not_json
no member ``daily``, or ``daily`` not an object             data / missing_daily
one of the seven arrays absent or not an array              data / missing_variable
arrays of unequal length                                    data / ragged
arrays of length 0                                          data / empty
a time not a real yyyy-MM-dd date, a measure neither null   data / bad_value
nor a JSON number, or a number too large for DECIMAL(10,2)
==========================================================  ===============

Measures are rounded half away from zero on their decimal text (VARIANT
keeps JSON decimals exact), so ``6.695`` becomes ``6.70``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from almanac import schemas

TIME = "time"
VARIABLES = schemas.VARIABLE_NAMES
ARRAY_MEMBERS = (TIME, *VARIABLES)
_DAILY_STRUCT = "struct<" + ", ".join(f"{m}: variant" for m in ARRAY_MEMBERS) + ">"

RESPONSE_COLUMNS = ("response_id", "run_id", "location_id", "start_date", "end_date",
                    "fetched_at", "http_status", "body", "error")


# Stands behind the body while it is parsed.
END_MARKER = "~end~"

# A measure array passes when every element is a JSON number or null: its
# VARIANT schema is then an array of one numeric type (or VOID when all are
# null); a string, boolean or nested value widens it to ARRAY<VARIANT> or
# another shape.
_NUMERIC_ARRAY = r"^ARRAY<(BIGINT|INT|SMALLINT|TINYINT|DOUBLE|FLOAT|DECIMAL\([0-9]+,[0-9]+\)|VOID)>$"


def _non_null(arr: Column) -> Column:
    return F.size(F.array_compact(arr))


def parse_bodies(df: DataFrame, body: str = "body") -> DataFrame:
    """Add payload columns parsed from ``body``.

    ``_object`` (body is a JSON object), ``_daily`` (NULL unless ``daily`` is
    an object), ``_size_<member>`` (the length of the member's array, NULL when
    absent, null or not an array), ``_dates`` (the time strings as dates),
    ``_dec_<variable>`` / ``_dbl_<variable>`` (measures as DECIMAL(10,2) and
    as the nearest double), ``_bad_date`` and ``_bad_measure``.

    Every check works on whole arrays with built-in functions (one schema
    walk and one cast per array), never with per-element lambdas. Casting
    VARIANT elements takes most of the time, so numbers are cast a second
    time only where the first cast left nulls to explain.
    """
    # The parser stops after the first value. Inside an array with a marker
    # behind it, a body followed by anything else shows up as further elements.
    # Repeated member names are legal JSON; the last one counts.
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    wrapped = F.concat(F.lit("["), F.col(body), F.lit(f',"{END_MARKER}"]'))
    parsed = df.withColumn("_v", F.try_parse_json(wrapped))
    alone = ((F.try_variant_get("_v", "$[1]", "string") == END_MARKER)
             & F.try_variant_get("_v", "$[2]", "variant").isNull())
    parsed = parsed.withColumn(
        "_object", F.coalesce(alone & F.regexp_like(F.col(body), F.lit(r"^\s*\{")), F.lit(False)))
    parsed = parsed.withColumn(
        "_daily", F.when(F.col("_object"), F.try_variant_get("_v", "$[0].daily", _DAILY_STRUCT)))
    member = {m: F.col("_daily").getField(m) for m in ARRAY_MEMBERS}
    parsed = parsed.select(
        *[c for c in parsed.columns if c not in ("_v", "_daily")], "_daily",
        F.schema_of_variant(member[TIME]).alias("_kind_time"),
        F.try_variant_get(member[TIME], "$", "array<string>").alias("_time_text"),
        *[F.schema_of_variant(member[v]).alias(f"_kind_{v}") for v in VARIABLES],
        *[F.try_variant_get(member[v], "$", "array<decimal(10,2)>").alias(f"_dec_{v}")
          for v in VARIABLES],
        *[F.try_variant_get(member[v], "$", "array<double>").alias(f"_dbl_{v}")
          for v in VARIABLES])
    # A cast that fails leaves a null element, so every array keeps its length.
    parsed = parsed.select(
        "*", F.col("_time_text").try_cast("array<date>").alias("_dates"),
        F.array_size("_time_text").alias(f"_size_{TIME}"),
        *[F.array_size(f"_dec_{v}").alias(f"_size_{v}") for v in VARIABLES])
    # A time passes when it is a string that parses as a date and prints back
    # unchanged as yyyy-MM-dd, which rejects 2024-1-01, 2024-02-31 and padding.
    good_dates = ((F.col("_kind_time") == "ARRAY<STRING>")
                  & (_non_null(F.col("_dates")) == F.size("_time_text"))
                  & (F.col("_dates").cast("array<string>") == F.col("_time_text")))
    bad_measure = F.lit(False)
    for v in VARIABLES:
        decimals, numbers = F.col(f"_dec_{v}"), F.try_variant_get(member[v], "$", "array<double>")
        in_range = (F.when(_non_null(decimals) == F.size(decimals), True)
                    .otherwise(_non_null(decimals) == _non_null(numbers)))
        good = F.regexp_like(F.col(f"_kind_{v}"), F.lit(_NUMERIC_ARRAY)) & in_range
        bad_measure = bad_measure | ~F.coalesce(good, F.lit(False))
    return parsed.select(
        *[c for c in parsed.columns if not c.startswith("_kind_") and c != "_time_text"],
        (~F.coalesce(good_dates, F.lit(False))).alias("_bad_date"),
        bad_measure.alias("_bad_measure"))


def classify(parsed: DataFrame) -> DataFrame:
    """Add ``ok``, ``error_class``, ``reason``, ``records`` and a free-text ``error_text``."""
    status = F.col("http_status")
    sizes = [F.col(f"_size_{m}") for m in ARRAY_MEMBERS]
    missing = [size.isNull() for size in sizes]
    any_missing = F.lit(False)
    for m in missing:
        any_missing = any_missing | m
    ragged = F.lit(False)
    for s in sizes[1:]:
        ragged = ragged | (s != sizes[0])
    checks = [
        (status.isNull() | (status < 200) | (status >= 400), "api", "http"),
        (F.col("body").isNull() | ~F.col("_object"), "api", "not_json"),
        (F.col("_daily").isNull(), "data", "missing_daily"),
        (any_missing, "data", "missing_variable"),
        (ragged, "data", "ragged"),
        (sizes[0] == 0, "data", "empty"),
        (F.col("_bad_date") | F.col("_bad_measure"), "data", "bad_value"),
    ]
    error_class, reason = F.lit(None).cast("string"), F.lit(None).cast("string")
    for cond, cls, why in reversed(checks):
        error_class = F.when(cond, F.lit(cls)).otherwise(error_class)
        reason = F.when(cond, F.lit(why)).otherwise(reason)
    missing_names = F.concat_ws(", ", *[F.when(m, F.lit(name))
                                        for m, name in zip(missing, ARRAY_MEMBERS)])
    text = (F.when(F.col("reason") == "http",
                   F.coalesce(F.col("error"),
                              F.concat(F.lit("HTTP "), status.cast("string")),
                              F.lit("no HTTP status")))
            .when(F.col("reason") == "not_json", F.lit("body is not a JSON object"))
            .when(F.col("reason") == "missing_daily", F.lit("no 'daily' object in the body"))
            .when(F.col("reason") == "missing_variable",
                  F.concat(F.lit("missing or non-array member: "), missing_names))
            .when(F.col("reason") == "ragged", F.lit("daily arrays differ in length"))
            .when(F.col("reason") == "empty", F.lit("daily arrays are empty"))
            .when(F.col("reason") == "bad_value",
                  F.lit("invalid date, non-numeric value or number out of range")))
    out = parsed.withColumn("error_class", error_class).withColumn("reason", reason)
    return (out.withColumn("ok", F.col("reason").isNull())
            .withColumn("records", F.when(F.col("ok"), sizes[0].cast("bigint")))
            .withColumn("error_text", text))


# Inputs with fewer splits than this (and than the task slots) are spread
# before parsing; anything larger is parsed where it is read.
SPREAD_BELOW_SPLITS = 64


def spread_for_parsing(responses: DataFrame) -> DataFrame:
    """Spread a handful of response splits over the task slots before parsing.

    Parsing long bodies dominates validation. Landed files normally give many
    splits and are parsed where they are read, with no shuffle; only an input
    of a few splits (a small landing, a single file) is redistributed
    round-robin, so its parsing does not run in a few tasks.

    Only for a plain read of files: asking a derived table for its splits would
    run its shuffles.
    """
    try:
        slots = responses.sparkSession.sparkContext.defaultParallelism
        splits = responses.rdd.getNumPartitions()
    except Exception:  # sessions without RDD access (Spark Connect) read as they are
        return responses
    if splits < min(slots, SPREAD_BELOW_SPLITS):
        return responses.repartition(min(slots, SPREAD_BELOW_SPLITS))
    return responses


def validate(responses: DataFrame) -> DataFrame:
    """Parsed and classified responses, one row per landed row (copies kept)."""
    return classify(parse_bodies(responses))


def validate_payloads(responses: DataFrame) -> DataFrame:
    """One validation outcome per distinct response_id (landed copies once)."""
    return (validate(responses)
            .select("response_id", "run_id", "location_id", "fetched_at",
                    "ok", "error_class", "reason", "records")
            .dropDuplicates(["response_id"]))


# Failed responses are dropped by exploding a NULL day array, not by
# filtering on ``ok``: a filter on a derived column is pushed below the
# projections and would evaluate the whole validation a second time. For the
# same reason the explode is the outer form followed by a filter on the
# generated position: the inner form makes the optimizer add an inferred
# ``size(days) > 0`` filter under the projections.


def _explode_days(df: DataFrame, days: Column, *keep: str) -> DataFrame:
    exploded = df.select(*keep, F.posexplode_outer(days).alias("pos", "_day"))
    return exploded.where(F.col("pos").isNotNull())


def _exploded(validated: DataFrame, prefix: str) -> DataFrame:
    arrays = [F.col("_dates").alias("date")] + [F.col(f"{prefix}{v}").alias(v) for v in VARIABLES]
    zipped = validated.select(*RESPONSE_COLUMNS[:-2], "ok", *arrays)
    days = F.when(F.col("ok"), F.arrays_zip("date", *VARIABLES))
    return _explode_days(zipped, days, *RESPONSE_COLUMNS[:-3])


def explode_daily(validated: DataFrame) -> DataFrame:
    """One row per (response_id, pos) of valid responses, numbers as the nearest double."""
    days = _exploded(validated, "_dbl_")
    return days.select("response_id", "pos", F.col("_day.date").alias("date"),
                       *[F.col(f"_day.{v}").alias(v) for v in VARIABLES])


TYPED_COLUMNS = (*RESPONSE_COLUMNS, "ok", "error_class", "reason", "records", "error_text", "days")


def typed_payloads(validated: DataFrame) -> DataFrame:
    """Compact form of validated responses, for writing once and reading back.

    Keeps the landed columns and the outcome, the body only for failed
    responses (for quarantine), and for valid ones ``days``: an array of
    ``struct<date, temp_max, ..., wind_speed>`` with DECIMAL(10,2) measures.
    """
    arrays = [F.col("_dates").alias("date")] + [
        F.col(f"_dec_{v}").alias(m) for v, m in schemas.ARCHIVE_VARIABLES]
    with_arrays = validated.select("*", *arrays)
    days = F.when(F.col("ok"), F.arrays_zip("date", *schemas.MEASURES))
    return with_arrays.select(
        *[c for c in RESPONSE_COLUMNS if c != "body"],
        F.when(~F.col("ok"), F.col("body")).alias("body"),
        "ok", "error_class", "reason", "records", "error_text", days.alias("days"),
    ).select(*TYPED_COLUMNS)


def normalize_typed(typed: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One stored-shape row per day of each valid typed response."""
    exploded = _explode_days(typed, F.col("days"), "response_id", "location_id", "fetched_at",
                             *keep)
    return exploded.select(
        "response_id", "pos", "location_id", F.col("_day.date").alias("date"),
        *[F.col(f"_day.{m}").alias(m) for m in schemas.MEASURES],
        "fetched_at", F.year(F.col("_day.date")).alias("year"), *keep)


def normalize_daily(validated: DataFrame) -> DataFrame:
    """Exploded days with stored names and DECIMAL(10,2) types, tagged with location and fetch time."""
    return normalize_typed(typed_payloads(validated))


def daily_body(days: Column) -> Column:
    """An archive-style JSON body holding ``days``, an array of (date, measures...) structs."""
    return F.to_json(F.struct(F.struct(
        days.getField("date").cast("array<string>").alias(TIME),
        *[days.getField(m).alias(v) for v, m in schemas.ARCHIVE_VARIABLES]).alias("daily")))


def encode_bodies(daily: DataFrame) -> DataFrame:
    """One archive-style body per location: its days in date order as parallel arrays.

    A location's body holds at most one entry per calendar day, so its size
    is bounded by the date range, not by the table size.
    """
    days = daily.groupBy("location_id").agg(
        F.sort_array(F.collect_list(F.struct("date", *schemas.MEASURES))).alias("days"))
    return days.select("location_id", daily_body(F.col("days")).alias("body"))


def payload_roundtrip(daily: DataFrame) -> DataFrame:
    """Encode each location's stored days as a body and parse it back into daily rows."""
    bodies = encode_bodies(daily).select(
        F.col("location_id").alias("response_id"), F.lit(0).cast("bigint").alias("run_id"),
        "location_id", F.lit(None).cast("date").alias("start_date"),
        F.lit(None).cast("date").alias("end_date"),
        F.lit(None).cast("timestamp").alias("fetched_at"),
        F.lit(200).alias("http_status"), "body", F.lit(None).cast("string").alias("error"))
    return normalize_daily(validate(bodies)).select(
        "location_id", "date", *schemas.MEASURES, "year")


def response_date_coverage(validated: DataFrame) -> DataFrame:
    """Per valid response: requested days, days received inside and outside the range."""
    start, end = F.col("start_date"), F.col("end_date")
    dates = F.array_distinct(F.col("_dates"))
    inside = F.size(F.filter(dates, lambda d: (d >= start) & (d <= end)))
    outside = F.size(F.filter(dates, lambda d: (d < start) | (d > end)))
    null_days = F.filter(
        F.transform(F.col("_dates"), lambda d, i: F.struct(
            d.alias("d"),
            F.forall(F.array(*[F.get(F.col(f"_dbl_{v}"), i).isNull()
                               for v in VARIABLES]), lambda x: x).alias("n"))),
        lambda s: s["n"])
    requested = (F.datediff(end, start) + 1).cast("bigint")
    # Copies go once the arrays have become counts, so that no array is shuffled.
    counted = validated.select(
        "ok", "response_id", "location_id", requested.alias("requested"),
        inside.cast("bigint").alias("received"), outside.cast("bigint").alias("outside"),
        (requested - inside).cast("bigint").alias("missing"),
        F.size(F.array_distinct(F.transform(null_days, lambda s: s["d"])))
        .cast("bigint").alias("all_null_days"))
    return counted.dropDuplicates(["response_id"]).where("ok").drop("ok")
