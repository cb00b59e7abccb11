"""Merging contact changes into a history in any order and number of runs."""

import pytest

from eddy.operators import contacts
from eddy.sources.tables import read_table
from tests.frames import assert_same_rows, spark_rows


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_history_does_not_depend_on_the_order_of_merges(spark, data_root, tmp_path, name):
    changes = read_table(spark, f"{data_root}/{name}", "customer_contacts")
    whole, parts = str(tmp_path / "whole"), str(tmp_path / "parts")
    contacts.merge_history(changes, whole)
    for number in (2, 0, 1, 0):
        contacts.merge_history(changes.where(f"pmod(hash(updated_at, email), 3) = {number}"), parts)
    expected = contacts.read_history(spark, whole)
    assert_same_rows(spark_rows(contacts.read_history(spark, parts)), spark_rows(expected))
    current = expected.where("valid_to is null")
    latest = contacts.latest_per_id(changes)
    assert current.count() == latest.count() == current.select("id").distinct().count()
    values = ["id", "name", "email", "fax_number", "country", "schema_version"]
    assert current.select(*values).exceptAll(latest.select(*values)).count() == 0
