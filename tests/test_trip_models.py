"""Trip clustering: split properties, fit invariants, saved-model reuse, and the
nearest-centre expression against a brute-force search."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from eddy.operators import clustering
from eddy.plans import trips as plans
from eddy.sources.records import read_records_stream
from eddy.sources.tables import read_table
from eddy.streaming import trips as stream
from eddy.streaming.batches import read_batches, run_available
from tests.frames import assert_same_rows, duckdb_connection, duckdb_rows, spark_rows


@pytest.fixture(params=["sf0.001", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


def test_split_covers_every_row_once_and_repeats(spark, folder):
    first = plans.train_test_split(spark, folder)
    rows = first.collect()
    n = plans._pickups(spark, folder).where("lat IS NOT NULL AND lon IS NOT NULL").count()
    assert len(rows) == n
    assert {r["split"] for r in rows} <= {"train", "test"}
    train = sum(r["split"] == "train" for r in rows)
    assert abs(train - 0.7 * n) <= 4 * math.sqrt(0.21 * n) + 1
    again = plans.train_test_split(spark, folder).collect()
    assert sorted(map(repr, again)) == sorted(map(repr, rows))


def test_split_does_not_depend_on_how_rows_are_stored(spark, folder):
    pickups = clustering.with_coordinates(plans._pickups(spark, folder))
    for columns in (["dt", "lat", "lon"], ["lat"]):  # with few columns, many rows are equal
        rows = pickups.select(*columns)
        one = clustering.label_split(rows.coalesce(1)).collect()
        other = clustering.label_split(rows.orderBy(F.rand()).repartition(7)).collect()
        assert len(one) == rows.count()
        assert sorted(map(repr, one)) == sorted(map(repr, other))


def test_copies_of_one_row_are_split_too(spark):
    rows = spark.range(25_000).select(F.lit(1.5).alias("lat"))
    train = clustering.label_split(rows).where("split = 'train'").count()
    assert abs(train - 17_500) < 4 * math.sqrt(0.21 * 25_000)


def _cost(points, centres):
    return sum(min((a - c[0]) ** 2 + (b - c[1]) ** 2 for c in centres) for a, b in points)


def test_fit_is_converged_and_close_to_fixed_centres(spark, folder):
    centres = [(r["lat"], r["lon"]) for r in plans.kmeans_fit_centres(spark, folder)
               .orderBy("cluster").collect()]
    assert len(centres) == 8 and len(set(centres)) == 8
    train = [(r["lat"], r["lon"]) for r in plans.train_test_split(spark, folder)
             .where(F.col("split") == "train").collect()]
    members = {i: [] for i in range(8)}
    for a, b in train:
        best = min(range(8), key=lambda i: ((a - centres[i][0]) ** 2 + (b - centres[i][1]) ** 2, i))
        members[best].append((a, b))
    for i, pts in members.items():
        assert pts, f"centre {i} has no training point"
        mean = (sum(p[0] for p in pts) / len(pts), sum(p[1] for p in pts) / len(pts))
        assert abs(mean[0] - centres[i][0]) <= 1e-3 and abs(mean[1] - centres[i][1]) <= 1e-3
    assert _cost(train, centres) <= 1.02 * _cost(train, plans.DEFAULT_CENTRES)


def test_a_fit_that_has_not_converged_is_an_error(spark, data_root):
    with pytest.raises(RuntimeError, match="not converged"):
        clustering.fit_kmeans(clustering.with_coordinates(plans._pickups(spark, f"{data_root}/sf0.001")),
                              max_iter=1)


def test_nearest_centre_matches_brute_force_with_ties(spark):
    # Made-up points for the test: exact ties between centres 0 and 1 go to 0.
    centres = [(0.0, 0.0), (2.0, 0.0), (0.0, 5.0)]
    points = [(1.0, 0.0), (1.0, 3.0), (0.0, 2.5), (-1.0, -1.0), (2.0, 2.0), (0.0, 0.0)]
    df = spark.createDataFrame(points, "lat double, lon double")
    got = [r["prediction"] for r in clustering.score_with_centres(df, centres).collect()]
    want = [min(range(3), key=lambda i: ((a - centres[i][0]) ** 2 + (b - centres[i][1]) ** 2, i))
            for a, b in points]
    assert got == want


def test_saved_centres_reload_in_order(spark, tmp_path):
    path = str(tmp_path / "model")
    clustering.save_centres(spark, plans.DEFAULT_CENTRES, path)
    assert clustering.load_centres(spark, path) == list(plans.DEFAULT_CENTRES)


def test_model_save_load_labels_like_the_fitted_model(spark, folder):
    labelled = plans.kmeans_model_save_load(spark, folder)
    n = plans._pickups(spark, folder).where("lat IS NOT NULL AND lon IS NOT NULL").count()
    assert labelled.count() == n
    assert labelled.where("prediction < 0 OR prediction > 7").count() == 0


def test_clustering_report_counts_the_test_split(spark, folder):
    report = plans.trip_clustering_report(spark, folder)
    test_rows = plans.train_test_split(spark, folder).where(F.col("split") == "test").count()
    assert report.agg(F.sum("count")).first()[0] == test_rows
    assert not [t for t in spark.catalog.listTables() if t.name.startswith("trip_predictions")]


def test_cluster_counts_are_fitted_well(spark, folder):
    from eddy.operators.kmeans import fit_cells, weighted_points
    rows = plans.choose_cluster_count(spark, folder, (2, 5, 9)).collect()
    points = np.array(weighted_points(plans._pickups(spark, folder)).collect(), float)
    for k in (2, 5, 9):
        found = sorted((r for r in rows if r["k"] == k), key=lambda r: r["cluster"])
        centres = np.array([(r["lat"], r["lon"]) for r in found])
        away = ((points[:, None, :2] - centres[None]) ** 2).sum(axis=2)
        nearest = away.argmin(axis=1)
        assert len(found) == k and sum(r["pickups"] for r in found) == points[:, 2].sum()
        for i, r in enumerate(found):
            held = points[nearest == i]
            assert r["pickups"] == held[:, 2].sum()
            assert np.abs(np.average(held[:, :2], axis=0, weights=held[:, 2]) - centres[i]).max() < 1e-3
        best = min(fit_cells(points, k, seed)[0] for seed in range(100, 130))
        assert sum(r["cost"] for r in found) <= 1.05 * best


def test_few_points_are_their_own_centres(spark):
    from eddy.operators.kmeans import fit_centres
    points = [(1.0, 2.0), (1.0, 2.0), (3.0, 4.0), (None, 1.0), (float("nan"), 1.0), (1.0, float("inf"))]
    pickups = spark.createDataFrame(points, "lat double, lon double")
    assert fit_centres(pickups, [2, 5]) == {2: [(1.0, 2.0), (3.0, 4.0)], 5: [(1.0, 2.0), (3.0, 4.0)]}
    assert fit_centres(pickups.limit(0), [3]) == {3: []}
    close = spark.range(50).selectExpr("40 + id * 1e-9 AS lat", "1D AS lon")  # all in one grid cell
    assert len(set(fit_centres(close, [3])[3])) == 3


def test_retrained_model_replaces_a_worse_one(spark, folder, tmp_path):
    rows = plans.retrain_trip_model(spark, folder, path=str(tmp_path / "model")).collect()
    cost = {m: sum(r["test_cost"] for r in rows if r["model"] == m) for m in ("saved", "new")}
    used = "new" if cost["new"] < cost["saved"] else "saved"
    assert all(r["in_use"] == (r["model"] == used) for r in rows)
    expected = [(r["lat"], r["lon"]) for r in sorted(rows, key=lambda r: r["cluster"]) if r["model"] == used]
    assert clustering.load_centres(spark, str(tmp_path / "model")) == expected
    n = plans._pickups(spark, folder).where("isnotnull(lat + lon)").count()
    assert all(sum(r["train_pickups"] + r["test_pickups"] for r in rows if r["model"] == m) == n for m in cost)


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_demand_stream_goes_on_where_it_stopped(spark, data_root, tmp_path, name):
    lines = read_table(spark, f"{data_root}/{name}", "pickup_lines")
    for part in range(3):  # each run finds new lines and reads only these
        lines.where(F.pmod("line_id", F.lit(3)) == part).write.mode("append").parquet(str(tmp_path / "in"))
        for query in stream.start_demand(stream.read_lines_stream(spark, str(tmp_path / "in"), 4),
                                         plans.DEFAULT_CENTRES, str(tmp_path / "job")):
            run_available(query)
    expected = duckdb_rows(duckdb_connection(f"{data_root}/{name}"), plans.HOURLY_DEMAND_SQL)
    demand = stream.read_demand(spark, str(tmp_path / "job"))
    assert_same_rows(spark_rows(demand), expected)
    rejects = read_batches(spark, str(tmp_path / "job" / "rejects"), stream.REJECT_SCHEMA)
    assert rejects.count() + demand.agg(F.sum("pickups")).first()[0] == lines.count()


def test_lines_of_a_log_count_like_others_and_changes_are_published(spark, tmp_path, monkeypatch):
    # Made-up pickups: two in one hour, one without a readable time, one reject, one empty record.
    values = ["9/1/2014 0:11:00,40.75,-73.99,B1", "9/1/2014 0:59:59,40.75,-73.99,B1",
              "yesterday,40.75,-73.99,B1", "no pickup", None]
    sent = []
    monkeypatch.setattr(stream, "write_log", lambda records, address: sent.append(
        (address, [(r["topic"], r["key"].decode(), r["value"].decode()) for r in records.collect()])))
    schema = "topic string, partition int, offset bigint, key binary, value binary, ts timestamp"
    rows = [("pickups", 0, i, str(i).encode(), v and v.encode(), None) for i, v in enumerate(values)]
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(str(tmp_path / "log"))
    lines = stream.lines_of_log(read_records_stream(spark, str(tmp_path / "log")))
    for query in stream.start_demand(lines, plans.DEFAULT_CENTRES, str(tmp_path / "job"), "broker:9092"):
        run_available(query)
    assert {(r["hour_start"] and r["hour_start"].hour, r["prediction"], r["pickups"])
            for r in stream.read_demand(spark, str(tmp_path / "job")).collect()} == {(0, 3, 2), (None, 3, 1)}
    assert [address for address, _ in sent] == ["broker:9092"]
    assert sorted(sent[0][1]) == [
        ("pickupDemand", '{"hour_start":"2014-09-01T00:00:00.000Z","prediction":3}', "2"),
        ("pickupDemand", '{"prediction":3}', "1")]
    rejects = read_batches(spark, str(tmp_path / "job" / "rejects"), stream.REJECT_SCHEMA).collect()
    assert {(r["line_id"], r["reason"]) for r in rejects} == {(3, "too_few_fields"), (4, "too_few_fields")}
