"""Customer contact jobs: the current-customer merge and the name-prefix filter."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eddy.operators import contacts
from eddy.operators.sinks import merge_into
from eddy.session import new_run_dir
from eddy.sources.tables import read_table

CONTACTS_SCHEMA = ("id bigint, name string, email string, fax_number string, country string, "
                   "schema_version int, updated_at timestamp")


def contacts_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Merge every change into a new current-customer table, then merge the same
    changes again: the second version equals the first, and is returned."""
    target = f"{new_run_dir(spark, 'contacts-current')}/table"
    changes = read_table(spark, folder, "customer_contacts")
    merge_into(spark, target, 1, changes, contacts.merge_changes, CONTACTS_SCHEMA)
    return merge_into(spark, target, 2, changes, contacts.merge_changes, CONTACTS_SCHEMA)


def contact_history(spark: SparkSession, folder: str, table: str | None = None) -> DataFrame:
    """Merge every change into the history at ``table`` (by default a new one) and return all versions."""
    table = table or f"{new_run_dir(spark, 'contact-history')}/table"
    contacts.merge_history(read_table(spark, folder, "customer_contacts"), table)
    return contacts.read_history(spark, table)


def filter_name_prefix(spark: SparkSession, folder: str, prefix: str = "D") -> DataFrame:
    """Contacts whose name starts with ``prefix``, compared exactly."""
    return (read_table(spark, folder, "customer_contacts")
            .where(F.col("name").startswith(prefix)).select("id", "name"))


LATEST_CONTACTS_SQL = """
SELECT id, name, email, fax_number, country, schema_version, updated_at FROM (
  SELECT *, row_number() OVER (
      PARTITION BY id ORDER BY updated_at DESC, schema_version DESC NULLS LAST,
      name DESC NULLS LAST, email DESC NULLS LAST, fax_number DESC NULLS LAST,
      country DESC NULLS LAST) AS rn
  FROM customer_contacts) WHERE rn = 1
"""

_VERSION = "(name, email, fax_number, country, schema_version)"

CONTACT_HISTORY_SQL = f"""
WITH r AS (SELECT * FROM (
       SELECT *, row_number() OVER (
           PARTITION BY id, updated_at ORDER BY schema_version DESC NULLS LAST,
           name DESC NULLS LAST, email DESC NULLS LAST, fax_number DESC NULLS LAST,
           country DESC NULLS LAST) AS rn
       FROM customer_contacts) WHERE rn = 1),
     v AS (SELECT *, row{_VERSION} IS DISTINCT FROM lag(row{_VERSION}) OVER (
               PARTITION BY id ORDER BY updated_at) AS starts FROM r)
SELECT id, name, email, fax_number, country, schema_version, updated_at AS valid_from,
       lead(updated_at) OVER (PARTITION BY id ORDER BY updated_at) AS valid_to
FROM v WHERE starts
"""

NAME_PREFIX_SQL = "SELECT id, name FROM customer_contacts WHERE starts_with(name, 'D')"
