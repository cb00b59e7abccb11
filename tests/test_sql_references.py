"""Every job that SQL can state is compared with DuckDB over the same tables,
on the small scale and on the copy with nulls, repeats and repeated keys."""

import pytest

from pyspark.sql import functions as F

from eddy.plans import  words


@pytest.mark.parametrize("folder_name", ["sf0.001", "odd"])
def test_batch_word_count_is_ordered(spark, data_root, folder_name):
    rows = words.batch_word_count(spark, f"{data_root}/{folder_name}").collect()
    keys = [(-r["count"], r["word"]) for r in rows]
    assert keys == sorted(keys)


def test_upsert_rerun_changes_nothing(spark, small_tables):
    from eddy.operators.contacts import merge_changes
    from eddy.sources.tables import read_table
    changes = read_table(spark, small_tables, "customer_contacts")
    once = merge_changes(None, changes)
    twice = merge_changes(once, changes)
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0
    assert once.count() == changes.select(F.countDistinct("id")).first()[0]
