"""Expressions over feed payloads held as VARIANT.

A feed field may be a string, a number, an object such as ``{"value": ...}``
or ``{"ref": ...}``, an array, null or absent, and its shape can change from
one poll to the next. VARIANT keeps each payload whole and lets every path
be read with the type it happens to have, which no single inferred JSON
schema can describe.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from hoptime.functions.times import parse_iso_instant

DELIVERY_PATH = "$.Siri.ServiceDelivery.VehicleMonitoringDelivery"
JOURNEY = "MonitoredVehicleJourney"

_INTEGRAL_TYPES = ["BIGINT", "INT", "SMALLINT", "TINYINT"]


def _end_mark(text: Column) -> Column:
    """A number that the text does not hold: its own hash."""
    return F.xxhash64(text)


def parse_marked(text: Column) -> Column:
    """The text parsed as the first of two elements of an array, its hash being the second.

    The parser stops after the first complete value. With anything more or
    less in the text, the array does not hold exactly one value and the hash.
    Keep the result in a column of its own for ``whole_value``, or it is parsed
    again for every use.
    """
    return as_array(F.try_parse_json(F.concat(F.lit("["), text, F.lit(","), _end_mark(text).cast("string"), F.lit("]"))))


def whole_value(marked: Column, text: Column) -> Column:
    """The payload as VARIANT when it is exactly one JSON value, else NULL.

    Surrounding white space is allowed and a repeated key keeps its last
    value (``spark.sql.variant.allowDuplicateKeys``).
    """
    whole = (F.size(marked) == 2) & (F.try_variant_get(F.get(marked, F.lit(1)), "$", "bigint") == _end_mark(text))
    return F.when(whole, F.get(marked, F.lit(0)))


def is_object(v: Column) -> Column:
    """True when the variant is a JSON object (NULL input gives False)."""
    return F.coalesce(F.try_variant_get(v, "$", "struct<>").isNotNull(), F.lit(False))


def as_array(v: Column, path: str = "$") -> Column:
    """The JSON array at ``path`` as ``array<variant>``, NULL for anything else."""
    return F.try_variant_get(v, path, "array<variant>")


def delivery_shape(payload: Column) -> Column:
    """Shape of Siri.ServiceDelivery.VehicleMonitoringDelivery.

    'list' (non-empty array), 'empty_list', 'object', 'absent' (a step of the
    path is missing or not an object) or 'other' (string, number, boolean,
    null); NULL when the payload is not JSON.
    """
    d = F.try_variant_get(payload, DELIVERY_PATH, "variant")
    arr = as_array(d)
    return (F.when(payload.isNull(), F.lit(None).cast("string"))
            .when(d.isNull(), F.lit("absent"))
            .when(arr.isNotNull() & (F.size(arr) > 0), F.lit("list"))
            .when(arr.isNotNull(), F.lit("empty_list"))
            .when(is_object(d), F.lit("object"))
            .otherwise(F.lit("other")))


def activities(payload: Column) -> Column:
    """The VehicleActivity array the collector walks, or an empty array.

    The delivery is read as an object, or as the first element of a list;
    a second delivery is ignored. VehicleActivity must be an array.
    """
    first_of_list = as_array(payload, DELIVERY_PATH + "[0].VehicleActivity")
    single = as_array(payload, DELIVERY_PATH + ".VehicleActivity")
    return F.coalesce(first_of_list, single, F.array().cast("array<variant>"))


def unwrap(v: Column) -> Column:
    """An object gives its "value" member if present, else its only member,
    else NULL; any other value (or NULL) passes through unchanged."""
    m = F.try_variant_get(v, "$", "map<string,variant>")
    return (F.when(m.isNull(), v)
            .when(F.map_contains_key(m, "value"), F.element_at(m, F.lit("value")))
            .when(F.size(m) == 1, F.element_at(F.map_values(m), 1)))


def _kind(v: Column) -> Column:
    return F.schema_of_variant(v)


def is_missing(v: Column) -> Column:
    """Falsy in the collector's sense: NULL, absent, JSON null, false, 0, "", [] or {}."""
    kind = _kind(v)
    numeric = kind.isin(*_INTEGRAL_TYPES, "DOUBLE", "FLOAT") | kind.startswith("DECIMAL")
    return (F.when(v.isNull(), F.lit(True))
            .when(kind == "VOID", F.lit(True))
            .when(kind == "BOOLEAN", ~F.try_variant_get(v, "$", "boolean"))
            .when(numeric, F.try_variant_get(v, "$", "double") == 0)
            .when(kind == "STRING", F.try_variant_get(v, "$", "string") == "")
            .when(kind.startswith("ARRAY"), F.size(as_array(v)) == 0)
            .when(kind.startswith("OBJECT"), kind == "OBJECT<>")
            .otherwise(F.lit(False)))


def as_text(v: Column) -> Column:
    """Text form of a JSON value: strings as they are, integral numbers
    without a decimal part, other numbers in decimal form, booleans as
    true/false, arrays and objects as compact JSON; NULL stays NULL."""
    kind = _kind(v)
    as_double = F.try_variant_get(v, "$", "double")
    integral_double = kind.isin("DOUBLE", "FLOAT") & (as_double == F.floor(as_double))
    return (F.when(v.isNull() | (kind == "VOID"), F.lit(None).cast("string"))
            .when(kind == "STRING", F.try_variant_get(v, "$", "string"))
            .when(integral_double,
                  F.coalesce(F.try_variant_get(v, "$", "decimal(38,0)").cast("string"),
                             as_double.cast("string")))
            .when(kind.startswith("ARRAY") | kind.startswith("OBJECT"), F.to_json(v))
            .otherwise(F.try_variant_get(v, "$", "string")))


def _journey_field(activity: Column, path: str) -> Column:
    return unwrap(F.try_variant_get(activity, f"$.{JOURNEY}.{path}", "variant"))


def _recorded_at(activity: Column) -> Column:
    recorded = F.try_variant_get(activity, "$.RecordedAtTime", "variant")
    return F.when(_kind(recorded) == "STRING",
                  parse_iso_instant(F.try_variant_get(recorded, "$", "string")))


def observation_parts(activity: Column) -> list[Column]:
    """First projection stage: the raw (unwrapped) fields of one activity.

    Splitting the projection in two keeps each generated method small and
    lets every field be unwrapped once, however often later stages use it.
    """
    journey = F.try_variant_get(activity, f"$.{JOURNEY}", "variant")
    return [
        (is_object(activity) & is_object(journey)).alias("_objects"),
        _recorded_at(activity).alias("observed_at"),
        _journey_field(activity, "VehicleRef").alias("_vehicle"),
        _journey_field(activity, "LineRef").alias("_line"),
        _journey_field(activity, "PublishedLineName").alias("_published"),
        _journey_field(activity, "DirectionRef").alias("_direction"),
        _journey_field(activity, "FramedVehicleJourneyRef.DatedVehicleJourneyRef").alias("_trip"),
        _journey_field(activity, "MonitoredCall.StopPointRef").alias("_stop"),
    ]


_PART_NAMES = ["vehicle", "line", "published", "direction", "trip", "stop"]


def observation_texts() -> list[Column]:
    """Second projection stage: text form and missing flag of each raw field."""
    out = [F.col("_objects"), F.col("observed_at")]
    for name in _PART_NAMES:
        v = F.col(f"_{name}")
        out.append(is_missing(v).alias(f"_{name}_missing"))
        out.append(as_text(v).alias(f"_{name}_text"))
    out.append((F.col("_direction").isNull() | (_kind(F.col("_direction")) == "VOID"))
               .alias("_direction_null"))
    return out


def observation_fields() -> list[Column]:
    """Last projection stage over ``observation_texts`` columns.

    vehicle_ref, route_id (LineRef, else PublishedLineName, else ''),
    direction_id ('' only when null or absent), trip_id (or ''),
    next_stop_id, observed_at (RecordedAtTime, not unwrapped, ISO-8601 with an
    offset, in UTC) and the first reason the activity cannot be tracked.
    """
    def c(name: str) -> Column:
        return F.col(name)

    route = (F.when(~c("_line_missing"), c("_line_text"))
             .when(~c("_published_missing"), c("_published_text"))
             .otherwise(F.lit("")))
    reason = (F.when(~c("_objects"), F.lit("not_object"))
              .when(c("observed_at").isNull(), F.lit("no_time"))
              .when(c("_vehicle_missing"), F.lit("no_vehicle"))
              .when(c("_stop_missing"), F.lit("no_next_stop")))
    return [
        c("_vehicle_text").alias("vehicle_ref"),
        route.alias("route_id"),
        F.when(c("_direction_null"), F.lit("")).otherwise(c("_direction_text"))
        .alias("direction_id"),
        F.when(c("_trip_missing"), F.lit("")).otherwise(c("_trip_text")).alias("trip_id"),
        c("_stop_text").alias("next_stop_id"),
        c("observed_at"),
        reason.alias("reason"),
    ]
