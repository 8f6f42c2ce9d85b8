import gzip
import os

from pyspark.sql import functions as F

from zonecache.plans import log_jobs
from zonecache.plans.ingest import building_ingest
from zonecache.sources import metric_logs as ml
from zonecache.sources.buildings import read_buildings, zone_catalog


def write(path, text, compress=False):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    data = text.encode("utf-8")
    with (gzip.open(path, "wb") if compress else open(path, "wb")) as f:
        f.write(data)


def test_buildings_csv_bound_by_each_header(spark, scratch):
    # Made-up footprints in two files whose columns come in different orders.
    write(f"{scratch}/b/a.csv.gz", "latitude,longitude,area_in_meters,confidence,geometry,full_plus_code\n"
          "-33.43,-70.62,100.0,0.9,POLYGON((0 0)),AAA\n-33.0,-70.0,1.0,NaN,P,BBB\n", compress=True)
    write(f"{scratch}/b/b.csv.gz", "confidence,full_plus_code,longitude,latitude,geometry,area_in_meters\n"
          "0.7,CCC,-70.57,-33.40,P2,oops\n", compress=True)
    rows = {r["full_plus_code"]: r for r in read_buildings(spark, f"{scratch}/b").collect()}
    assert rows["AAA"]["latitude"] == -33.43 and rows["AAA"]["confidence"] == 0.9
    assert rows["BBB"]["confidence"] is None
    assert rows["CCC"]["latitude"] == -33.40 and rows["CCC"]["area_in_meters"] is None


def test_building_ingest_writes_zone_partitions(spark, scratch):
    write(f"{scratch}/raw/x.csv.gz", "latitude,longitude,area_in_meters,confidence,geometry,full_plus_code\n"
          "-33.44,-70.635,50.0,0.6,P,A\n-33.0,-70.0,1.0,0.1,P,B\n", compress=True)
    out = building_ingest(spark, f"{scratch}/raw", zone_catalog(spark), f"{scratch}/zoned")
    assert sorted(r["zone_id"] for r in out.collect()) == ["Z1", "Z4"]
    assert sorted(d for d in os.listdir(f"{scratch}/zoned") if d.startswith("zone_id=")) == ["zone_id=Z1", "zone_id=Z4"]


def test_missing_building_file_fails(spark, scratch):
    import pytest
    with pytest.raises(Exception):
        read_buildings(spark, f"{scratch}/nowhere.csv.gz").collect()


def test_metric_logs_read_by_header_and_skip_summary(spark, scratch):
    # Made-up logs: one file with a padded header, one with another column order, a summary.
    write(f"{scratch}/logs/zipf_lru_50mb.csv", "timestamp, evento ,key,t_res\n2024-01-01T00:00:00, Hit ,k,0.001\n")
    write(f"{scratch}/logs/uniform_lfu_10mb.csv", "t_res,key,evento,timestamp\n0.002,k2,miss,2024-01-01T00:00:01\n")
    write(f"{scratch}/logs/registro_metricas.csv", "timestamp,evento,key,t_res\n2024-01-01T00:00:02,hit,k,0.1\n")
    write(f"{scratch}/logs/resumen.csv", "experiment,hits\nx,1\n")
    raw = ml.read_metric_logs(spark, f"{scratch}/logs")
    got = sorted(tuple(r) for r in raw.collect())
    assert got == [("registro_metricas", "2024-01-01T00:00:02", "hit", "k", "0.1"),
                   ("uniform_lfu_10mb", "2024-01-01T00:00:01", "miss", "k2", "0.002"),
                   ("zipf_lru_50mb", "2024-01-01T00:00:00", " Hit ", "k", "0.001")]
    read = log_jobs.metric_log_read_files(spark, f"{scratch}/logs")
    assert sorted(r["experiment"] for r in read.collect()) == ["uniform_lfu_10mb", "zipf_lru_50mb"]


def test_append_and_reset_round_trip(spark, scratch):
    rows = spark.createDataFrame(
        [(1, "2024-01-01 00:00:00", " Hit ", "k,1", "5e-05"), (2, "2024-01-01 00:00:00.5", "miss", "", "")],
        "post_id long, ts string, event string, request_key string, latency_s string",
    ).withColumn("ts", F.to_timestamp("ts"))
    path = f"{scratch}/log"
    ml.reset_metric_log(spark, path)
    assert ml.read_log_file(spark, path).count() == 0
    ml.write_metric_log(rows, path)
    ml.write_metric_log(rows, path)
    got = sorted(tuple(r) for r in ml.read_log_file(spark, path).collect())
    assert got == sorted([("2024-01-01T00:00:00", " Hit ", "k,1", "5e-05"),
                          ("2024-01-01T00:00:00.500000", "miss", "", "")] * 2)


def test_snapshot_replaces_only_its_experiment(spark, scratch):
    store = f"{scratch}/store"
    spark.createDataFrame(
        [("registro_metricas", "t1", "hit", "k", "0.1"), ("zipf_lfu_25mb", "old", "miss", "k", "0.2"),
         ("other_x_y", "t3", "hit", "k", "0.3")],
        "experiment string, timestamp string, evento string, key string, t_res string",
    ).write.partitionBy("experiment").parquet(store)
    for _ in range(2):
        stored, ok = log_jobs.experiment_log_snapshot(spark, store, "zipf_lfu_25mb")
        assert ok
        assert [tuple(r) for r in stored.collect()] == [("zipf_lfu_25mb", "t1", "hit", "k", "0.1")]
    assert spark.read.parquet(store).where("experiment = 'other_x_y'").count() == 1


def test_compaction_replaces_only_experiments_read(spark, scratch):
    write(f"{scratch}/l1/a_b_c.csv", "timestamp,evento,key,t_res\n2024-01-01T00:00:00,hit,k,0.001\n")
    out = f"{scratch}/typed"
    log_jobs.metric_log_compaction(spark, f"{scratch}/l1", out)
    write(f"{scratch}/l2/d_e_f.csv", "timestamp,evento,key,t_res\nbad,MISS,k,n/a\n")
    got = log_jobs.metric_log_compaction(spark, f"{scratch}/l2", out)
    rows = {r["experiment"]: r for r in got.collect()}
    assert set(rows) == {"a_b_c", "d_e_f"}
    assert rows["d_e_f"]["ts"] is None and rows["d_e_f"]["latency_s"] is None and rows["d_e_f"]["raw_latency"] == "n/a"


def test_log_values_keep_line_breaks(spark, scratch):
    # A made-up key that holds a line break, quotes and a comma.
    key = 'count:"Z1",\nsecond line'
    rows = spark.createDataFrame([("2024-01-01 00:00:00", "hit", key, "0.1")],
                                 "ts string, event string, request_key string, latency_s string")
    ml.write_metric_log(rows.withColumn("ts", F.to_timestamp("ts")), f"{scratch}/log")
    assert [tuple(r) for r in ml.read_log_file(spark, f"{scratch}/log").collect()] == [
        ("2024-01-01T00:00:00", "hit", key, "0.1")]


def test_large_logs_are_read_by_several_tasks(spark, scratch):
    # Made-up rows with quoted commas and quotes; one small log also has a line break in a key.
    lines = "".join(f'2024-01-01T00:00:00,hit,"density:""Z1"",{i}",0.{i}\n' for i in range(20_000))
    write(f"{scratch}/logs/a_b_c.csv", "timestamp,evento,key,t_res\n" + lines)
    write(f"{scratch}/logs/d_e_f.csv", 'timestamp,evento,key,t_res\nt,hit,"one\ntwo",1\n\nt,miss,,\n   \n')
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "200000")
    try:
        rows = ml.read_metric_logs(spark, f"{scratch}/logs").withColumn("task", F.spark_partition_id()).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    large = [r for r in rows if r["experiment"] == "a_b_c"]
    assert len({r["task"] for r in large}) > 2
    assert sorted((r["key"], r["t_res"]) for r in large) == sorted((f'density:"Z1",{i}', f"0.{i}") for i in range(20_000))
    assert [tuple(r)[1:5] for r in rows if r["experiment"] == "d_e_f"] == [
        ("t", "hit", "one\ntwo", "1"), ("t", "miss", "", ""), ("   ", "", "", "")]


def test_snapshot_of_an_empty_live_log_replaces_the_old_copy(spark, scratch):
    store = f"{scratch}/store"
    spark.createDataFrame(
        [("a_b_c", "old", "miss", "k", "0.2"), ("other_x_y", "t3", "hit", "k", "0.3")],
        "experiment string, timestamp string, evento string, key string, t_res string",
    ).write.partitionBy("experiment").parquet(store)
    stored, ok = log_jobs.experiment_log_snapshot(spark, store, "a_b_c")
    assert not ok and stored.count() == 0
    assert [r["experiment"] for r in spark.read.parquet(store).collect()] == ["other_x_y"]
