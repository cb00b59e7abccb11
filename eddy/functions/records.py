"""Expressions over records in the record schema
(topic string, partition int, offset bigint, key binary, value binary, ts timestamp)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Layout of one audit line per consumed customer-country record.
AUDIT_FORMAT = "topic = %s, partition = %s, offset = %s, customer = %s, country = %s"


def utf8_text(binary: Column) -> Column:
    """Decode UTF-8 bytes to text; invalid sequences become U+FFFD, null stays null."""
    return F.make_valid_utf8(binary.cast("string"))


def utf8_bytes(text: Column) -> Column:
    """Encode text as UTF-8 bytes (null stays null)."""
    return text.cast("binary")


def audit_line(topic: Column, partition: Column, offset: Column,
               key_text: Column, value_text: Column) -> Column:
    """One human-readable line per record; null fields print as ``null``."""
    return F.format_string(AUDIT_FORMAT, topic, partition, offset, key_text, value_text)


def one_entry_json(key_text: Column, value_text: Column) -> Column:
    """``{"key": "value"}``; a null value gives ``{}`` and a null key gives null."""
    return (F.when(key_text.isNull(), F.lit(None).cast("string"))
            .when(value_text.isNull(), F.lit("{}"))
            .otherwise(F.to_json(F.create_map(key_text, value_text))))
