"""Round trips of the written datasets."""

from __future__ import annotations

import gzip
import json
import os
import re
import tempfile
from collections import Counter

from pyspark.sql import functions as F

from borehole import jobs, schemas
from borehole.operators import fleet, las, telemetry
from borehole.plans import  loads, mappings, outputs, snapshot
from borehole.sources.tables import Tables


def test_usage_report_datasets(spark, root):
    t = Tables(spark, root)
    out = tempfile.mkdtemp(prefix="usage-")
    report = jobs.usage_report(spark, root)
    outputs.write_usage_report(report, t.portal_users, t.user_groups, out)
    login = spark.read.parquet(os.path.join(out, "login"))
    months = [c for c in login.columns if c[:2] == "20"]
    assert months == sorted(months) and "total" in login.columns
    assert login.count() == report.select("user_id").distinct().count()
    assert spark.read.parquet(os.path.join(out, "users")).count() == \
        jobs.user_directory(spark, root).count()


def test_inventory_json_keeps_nulls_and_text(spark, root):
    out = os.path.join(tempfile.mkdtemp(prefix="inventory-"), "json")
    inv = jobs.server_inventory(spark, root)
    fleet.write_inventory_json(inv, out)
    lines = []
    for f in sorted(os.listdir(out)):
        if f.endswith(".json"):
            with open(os.path.join(out, f), encoding="utf-8") as fh:
                lines += [json.loads(x) for x in fh if x.strip()]
    assert len(lines) == inv.count()
    assert all("database" in x and "service_desk" in x for x in lines)


def test_las_loads_store_each_file_once(spark, root, tmp_path):
    t = Tables(spark, root)
    store = loads.TelemetryLoads(t.telemetry_index, t.telemetry_values, str(tmp_path))
    early = t.las_files.where("modification_time < '2024-02-15'")

    def load(files):
        return store.append(store.new_files(files, t.channel_catalog, t.wells))

    assert load(early) == 1
    first = store.index().count()
    assert first > t.telemetry_index.count() and load(early) is None and store.index().count() == first
    # a load that was stopped before it was finished leaves rows behind
    left = spark.read.parquet(f"{tmp_path}/telemetry_index/load=1")
    left.write.partitionBy("wellbore_id", "record_id").parquet(f"{tmp_path}/telemetry_index/load=2")
    assert store.index().count() == first
    assert load(t.las_files) == 2 and load(t.las_files) is None

    at_once = las.LasBatch(t.las_files, t.channel_catalog, t.wells)
    rows = at_once.index_rows(las.high_water(t.telemetry_index))
    shard = ["wellbore_id", "record_id"]
    for table, stored_table, new, key in (
            (store.index(), t.telemetry_index, rows, "id"),
            (store.values(), t.telemetry_values, at_once.value_rows(rows), "idx_id")):
        count = lambda df: {tuple(r)[:2]: r["n"] for r in df.groupBy(*shard).agg(F.count("*").alias("n")).collect()}
        want = Counter(count(stored_table)) + Counter(count(new))
        assert count(table) == want
        added = table.join(new.select(*shard).distinct(), shard, "left_semi")
        if key == "id":
            assert added.groupBy(*shard, key).count().where("count > 1").count() == 0
    assert spark.read.parquet(f"{tmp_path}/rejects/load=2").count() == at_once.rejected().count()
    extents = {tuple(r)[:3]: tuple(r)[3:] for r in store.extents().collect()}
    whole = {tuple(r)[:3]: tuple(r)[3:] for r in telemetry.curve_extents(store.index(), store.values()).collect()}
    assert extents and extents.items() <= whole.items()
    plan = store.index().where("wellbore_id = 1000003")._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"PartitionFilters: \[[^]]*wellbore_id", plan)


def test_mapping_draft_round_trip(spark, root):
    out = tempfile.mkdtemp(prefix="mapping-")
    draft = jobs.las_mapping_draft(spark, root)
    mappings.write_mapping_draft(draft, out)
    back = mappings.read_mapping_draft(spark, out)
    assert back.count() == draft.count()
    assert set(draft.columns) <= set(back.columns)


def test_snapshot_stores_each_shard_in_one_file(spark, tmp_path):
    """Repeated rows and rows without a shard are kept, a rerun adds nothing, and an empty table stays empty."""
    index = spark.createDataFrame([(1, 2, 5, None, 1.0), (1, 2, 5, None, 1.0), (1, 8, 7, None, None), (None, 2, 3, None, 2.0),
                                   (None, None, None, None, None)], schemas.TELEMETRY_INDEX).repartition(3)
    values = spark.createDataFrame([], schemas.TELEMETRY_VALUES)
    for _ in range(2):
        found = {tuple(r) for r in snapshot.snapshot_load(index, values, str(tmp_path)).collect()}
        assert found == {("telemetry_index", 1, 2, 2, 5, 5), ("telemetry_index", 1, 8, 1, 7, 7),
                         ("telemetry_index", None, 2, 1, 3, 3), ("telemetry_index", None, None, 1, None, None)}
    stored = spark.read.schema(schemas.TELEMETRY_INDEX).parquet(f"{tmp_path}/telemetry_index")
    assert sorted(map(str, stored.select(index.columns).collect())) == sorted(map(str, index.collect()))
    assert len(list(tmp_path.glob("telemetry_index/*/*/*.parquet"))) == 4


def test_las_loads_write_one_file_per_shard(spark, root, tmp_path):
    t = Tables(spark, root)
    store = loads.TelemetryLoads(t.telemetry_index, t.telemetry_values, str(tmp_path))
    # many tasks hold rows of the same wellbore
    store.append(store.new_files(t.las_files.repartition(4), t.channel_catalog, t.wells))
    for name in ("telemetry_index", "telemetry_values"):
        folders = list(tmp_path.glob(f"{name}/load=1/wellbore_id=*/record_id=*"))
        assert folders and all(len(list(f.glob("*.parquet"))) == 1 for f in folders)


def test_mappings_of_many_files_are_written_by_several_tasks(spark, tmp_path):
    draft = spark.createDataFrame([(f"/data/las/1/1/{i}.las", 1, "DEPT") for i in range(40)],
                                  "path string, position int, curve string")
    mappings.write_mapping_draft(draft, str(tmp_path))
    files = list(tmp_path.glob("file=*/*.csv"))
    assert len(files) == 40 and len({f.name.split("-")[1] for f in files}) > 1
