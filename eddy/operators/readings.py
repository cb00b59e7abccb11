"""Sensor readings carried as JSON in log records: validation and decoding.

Values are parsed on the JVM as semi-structured values, and field types are
checked exactly: ``id`` must be a JSON string, ``timestamp`` a JSON integer
and ``temperature`` a finite JSON number. Anything else is a reject with the
reason, never a silently coerced value. Valid values are then decoded with
the declared reading schema (``READING_FIELDS``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eddy.functions.numeric import is_finite
from eddy.functions.records import utf8_text
from eddy.sources.records import subscribe

INTEGER_TYPES = ["BIGINT", "INT", "SMALLINT", "TINYINT"]
# The declared reading schema of the JSON values: (JSON field, type, output column).
READING_FIELDS = [("id", "string", "sensor_id"), ("timestamp", "bigint", "ts_ms"),
                  ("temperature", "double", "temperature")]


def decode_readings(records: DataFrame, value: str = "value") -> DataFrame:
    """Add sensor_id, ts_ms, temperature and ``reason`` (null when valid).

    Each value is parsed once; the JSON type of every field is derived once in
    the same projection, and the reason is decided from those columns. Split the
    result with ``quarantine.split_outcomes`` or persist it before filtering on
    ``reason``: a filter pushed below the projections would parse again.
    """
    # The parser stops after one value, so the text is parsed inside a list and inside an
    # object. What follows a value must begin with a comma to go on in the list, and then
    # with a named field to go on in the object: no text does both.
    text = utf8_text(F.col(value))
    wrapped = records.withColumns({
        "_list": F.try_parse_json(F.concat(F.lit("["), text, F.lit(",0]"))),
        "_field": F.try_parse_json(F.concat(F.lit('{"v":'), text, F.lit("}")))})
    alone = F.expr("size(try_variant_get(_list, '$', 'array<variant>')) = 2") \
        & F.col("_field").isNotNull()
    parsed = wrapped.withColumn("_json", F.when(
        alone, F.expr("try_variant_get(_list, '$[0]', 'variant')"))).drop("_list", "_field")
    typed = parsed.withColumns({
        "_object": F.expr("try_variant_get(_json, '$', 'map<string,variant>')").isNotNull(),
        **{f"_type_{field}": F.expr(f"schema_of_variant(variant_get(_json, '$.{field}'))")
           for field, _, _ in READING_FIELDS},
        **{f"_value_{field}": F.expr(f"try_variant_get(_json, '$.{field}', '{kind}')")
           for field, kind, _ in READING_FIELDS},
    })
    temp_type = F.col("_type_temperature")
    numeric = temp_type.isin(*INTEGER_TYPES, "DOUBLE", "FLOAT") | temp_type.startswith("DECIMAL")
    reason = (F.when(F.col(value).isNull(), F.lit("null_value"))
              .when(F.col("_json").isNull(), F.lit("not_json"))
              .when(~F.col("_object"), F.lit("not_object"))
              .when(F.coalesce(F.col("_type_id") != F.lit("STRING"), F.lit(True)), F.lit("bad_id"))
              .when(F.coalesce(~F.col("_type_timestamp").isin(*INTEGER_TYPES), F.lit(True)),
                    F.lit("bad_timestamp"))
              .when(F.coalesce(~numeric, F.lit(True)) | ~is_finite(F.col("_value_temperature")),
                    F.lit("bad_temperature")))
    decided = typed.withColumn("reason", reason)
    valid = F.col("reason").isNull()
    helpers = ["_json", "_object", *[f"_type_{f}" for f, _, _ in READING_FIELDS],
               *[f"_value_{f}" for f, _, _ in READING_FIELDS]]
    return decided.withColumns({
        out: F.when(valid, F.col(f"_value_{field}")) for field, _, out in READING_FIELDS
    }).drop(*helpers)


def readings_from_records(records: DataFrame, topic: str) -> DataFrame:
    """Decoded readings of one topic, one per distinct record, with ``reason``
    (null when valid) and the stream order ``arrival`` = (record time, partition,
    offset)."""
    picked = subscribe(records, [topic]).select(
        "partition", "offset", "value", F.col("ts").alias("record_ts"))
    return decode_readings(picked).drop("value").withColumn(
        "arrival", F.struct(F.col("record_ts").alias("ts"), "partition", "offset"))
