"""Decoders of stored JSON payloads: weather-service responses and prediction
requests. Text is parsed once into Spark's VARIANT type, so each field's JSON
type (object, number, text, boolean) can be told apart without a schema that
would silently coerce values."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sideline.functions.text import decimal_number


def _kind(value: Column) -> Column:
    """JSON type name of a variant value; null when absent."""
    return F.schema_of_variant(value)


def _is_number(kind: Column) -> Column:
    return kind.isin("BIGINT", "DOUBLE", "FLOAT", "INT", "SMALLINT", "TINYINT") | kind.startswith("DECIMAL")


def _as(value: Column, type_name: str) -> Column:
    return F.try_variant_get(value, "$", type_name)


def _present(value: Column) -> Column:
    """The field exists and is not JSON null."""
    return value.isNotNull() & ~F.coalesce(F.is_variant_null(value), F.lit(False))


def json_number(value: Column) -> Column:
    """A JSON number, or text holding a decimal number, as double; else null."""
    kind = _kind(value)
    return F.when(_is_number(kind), _as(value, "double")).when(kind == "STRING", decimal_number(_as(value, "string")))


def json_whole_number(value: Column) -> Column:
    """As json_number, but only whole values, as int."""
    x = json_number(value)
    return F.when(x == F.floor(x), x.try_cast("int"))


def json_flag(value: Column) -> Column:
    """true/false, or the numbers 0 and 1, as boolean; else null."""
    kind = _kind(value)
    num = _as(value, "double")
    return (
        F.when(kind == "BOOLEAN", _as(value, "boolean"))
        .when(_is_number(kind) & (num == 1), F.lit(True))
        .when(_is_number(kind) & (num == 0), F.lit(False))
    )


def json_text(value: Column) -> Column:
    """A JSON string, unchanged; any other type is null."""
    return F.when(_kind(value) == "STRING", _as(value, "string"))


def _fields(df: DataFrame, text_col: str, paths: dict[str, str], keep: list[str]) -> DataFrame:
    """Parse the JSON text once, then pull each path's value once, as variants."""
    parsed = df.select(*keep, F.try_parse_json(F.col(text_col)).alias("_v"))
    return parsed.select(
        *keep,
        "_v",
        F.schema_of_variant("_v").alias("_v_kind"),
        *[F.try_variant_get("_v", path, "variant").alias(name) for name, path in paths.items()],
    )


def parse_weather_payloads(payloads: DataFrame) -> DataFrame:
    """Temperature, wind, humidity and condition text of each stored response,
    or an error: the service's own error, no current weather, or a bad payload."""
    paths = {
        "_error": "$.error", "_code": "$.error.code", "_message": "$.error.message",
        "_current": "$.current", "_temp": "$.current.temp_f", "_wind": "$.current.wind_mph",
        "_humidity": "$.current.humidity", "_condition": "$.current.condition.text",
    }
    f = _fields(payloads, "payload", paths, ["payload_id", "city", "observed_at"])
    is_object = F.coalesce(F.col("_v_kind").startswith("OBJECT"), F.lit(False))
    has_error = F.coalesce(_kind(F.col("_error")).startswith("OBJECT"), F.lit(False))
    has_current = F.coalesce(_kind(F.col("_current")).startswith("OBJECT"), F.lit(False))
    service_error = F.concat(
        F.lit("error "),
        F.coalesce(_as(F.col("_code"), "string"), F.lit("")),
        F.lit(": "),
        F.coalesce(_as(F.col("_message"), "string"), F.lit("")),
    )
    error = (
        F.when(F.col("_v").isNull(), F.lit("bad payload"))
        .when(is_object & has_error, service_error)
        .when(is_object & has_current, F.lit(None).cast("string"))
        .otherwise(F.lit("no current weather"))
    )
    ok = F.col("_v").isNotNull() & is_object & ~has_error & has_current
    condition = F.coalesce(_as(F.col("_condition"), "string"), F.lit(""))
    return f.select(
        "payload_id",
        "city",
        "observed_at",
        F.when(ok, json_number(F.col("_temp"))).alias("temp_f"),
        F.when(ok, json_number(F.col("_wind"))).alias("wind_mph"),
        F.when(ok, json_number(F.col("_humidity"))).alias("humidity"),
        F.when(ok, condition).alias("condition"),
        error.alias("error"),
    )


# Request fields in published order: (JSON name, output column, kind).
REQUEST_FIELDS = [
    ("homeTeam", "home_team", "text"),
    ("awayTeam", "away_team", "text"),
    ("favoriteTeam", "favorite_team", "text"),
    ("season", "season", "int"),
    ("week", "week", "int"),
    ("month", "month", "int"),
    ("dayOfWeek", "day_of_week", "int"),
    ("spread", "spread", "double"),
    ("overUnder", "over_under", "double"),
    ("temperature", "temperature", "double"),
    ("windSpeed", "wind_speed", "double"),
    ("humidity", "humidity", "double"),
    ("isPlayoff", "is_playoff", "flag"),
    ("isIndoor", "is_indoor", "flag"),
    ("isRain", "is_rain", "flag"),
    ("isSnow", "is_snow", "flag"),
]
# The only request field that may be left out.
OPTIONAL_REQUEST_FIELDS = {"favoriteTeam"}

_READERS = {"text": json_text, "int": json_whole_number, "double": json_number, "flag": json_flag}


def parse_requests(requests: DataFrame) -> DataFrame:
    """The sixteen typed request fields and, under the strict rules, the names of
    the fields that are bad or missing; a body that is no JSON object is 'bad json'.

    Three projections: pull each field once, type it, then name the problems
    from the typed columns, so no field's expression is built twice."""
    paths = {f"_f_{name}": f"$.{name}" for name, _, _ in REQUEST_FIELDS}
    f = _fields(requests, "body", paths, ["request_id", "received_at"])
    is_object = F.coalesce(F.col("_v_kind").startswith("OBJECT"), F.lit(False))
    typed = f.select(
        "request_id",
        "received_at",
        is_object.alias("_is_object"),
        *[F.when(is_object, _READERS[kind](F.col(f"_f_{name}"))).alias(out) for name, out, kind in REQUEST_FIELDS],
        *[_present(F.col(f"_f_{name}")).alias(f"_p_{name}") for name, _, _ in REQUEST_FIELDS],
    )
    problems = []
    for name, out, _ in REQUEST_FIELDS:
        present = F.col(f"_p_{name}")
        bad = present & F.col(out).isNull()
        if name not in OPTIONAL_REQUEST_FIELDS:
            bad = bad | ~present
        problems.append(F.when(bad, F.lit(name)))
    listed = F.concat_ws(",", *problems)
    error = F.when(~F.col("_is_object"), F.lit("bad json")).when(listed != "", listed)
    return typed.select("request_id", "received_at", *[out for _, out, _ in REQUEST_FIELDS], error.alias("error"))
