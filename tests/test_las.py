"""LAS decoding, parsing and loading on files the tests write.

The well-log files below are made up for the tests.
"""

from __future__ import annotations

from datetime import datetime

import pytest

from borehole.operators import las

FILES = "path string, modification_time timestamp_ntz, length bigint, content binary"
CATALOG = ("source_type_id int, record_id int, param_num int, mnemonic string, name_ru string, "
           "name_en string, unit_ru string, unit_en string, default_unit_ru string, "
           "default_unit_en string")
WELLS = "id bigint, name string, wellbore_id bigint"

DEPTH_FILE = "\n".join([
    "# LAS файл",
    "~Version Information",
    " VERS.   2.0 : CWLS",
    "~Well Information",
    " WELL.   Скважина-1 : Скважина",
    "~Curve Information",
    "#MNEM.UNIT : DESCRIPTION",
    " DEPT.m     : Глубина",
    " PRES.atm   : Давление",
    " SKIP.x     : Не нужен",
    "#",
    "~Other Information",
    "~ASCII Log Data",
    "# DEPT PRES SKIP",
    "100.0 12.5      1",
    "",
    "100.5 -32768.00 2",
    "101.0 13.5      3",
    "",
])


def files_df(spark, texts):
    rows = [(p, datetime(2024, 1, 1), len(b), b) for p, b in texts]
    return spark.createDataFrame(rows, FILES)


def catalog_df(spark):
    return spark.createDataFrame([
        (1, 2, 1, "DMEA", "Глубина", "Depth", None, None, "м", "m"),
        (1, 2, 2, "PRES", "Давление", "Pressure", None, None, "кПа", "kPa"),
        (1, 8, 1, "DMEA", "Глубина", "Depth", None, None, "м", "m"),
    ], CATALOG)


@pytest.mark.parametrize("codec,name", [("cp866", "IBM866"), ("utf-8", "UTF-8"),
                                        ("cp1251", "windows-1251"), ("koi8_r", "KOI8-R")])
def test_each_encoding_is_detected(spark, codec, name):
    text = DEPTH_FILE.replace("\n", "\r\n") if codec == "cp1251" else DEPTH_FILE
    df = files_df(spark, [("/data/las/1/10/a.las", text.encode(codec))])
    (row,) = las.las_decode(df).collect()
    assert row.encoding == name and row.lines == DEPTH_FILE.count("\n")


def test_undecodable_file_is_rejected(spark):
    df = files_df(spark, [("/x.las", DEPTH_FILE.encode("utf-16"))])
    (row,) = las.las_decode(df).collect()
    assert row.encoding is None and row.lines is None


def test_append_load_numbers_after_stored_ids(spark):
    df = files_df(spark, [("/data/las/1/10/a.las", DEPTH_FILE.encode("utf-8"))])
    wells = spark.createDataFrame([(1, "Скважина-1", 10)], WELLS)
    batch = las.LasBatch(df, catalog_df(spark), wells)
    stored = spark.createDataFrame([(10, 2, 10)], "wellbore_id bigint, record_id int, max_id bigint")
    index = batch.index_rows(stored)
    ids = sorted((r.record_id, r.id) for r in index.collect())
    assert ids == [(2, 11), (2, 12), (2, 13), (8, 1), (8, 2), (8, 3), (13, 1), (13, 2), (13, 3)]
    values = batch.value_rows(index).collect()
    got = sorted((r.record_id, r.idx_id, r.mnemonic, r.value) for r in values)
    assert got == [(2, 11, "DMEA", 100.0), (2, 11, "PRES", 12.5), (2, 12, "DMEA", 100.5),
                   (2, 13, "DMEA", 101.0), (2, 13, "PRES", 13.5)]
    mism = las.unit_mismatches(batch.draft).collect()
    assert [(r.curve, r.unit, r.unit_base) for r in mism] == [("PRES", "atm", "kPa")]
    (check,) = batch.targets.collect()
    assert check.status == "ok" and check.file_well == "Скважина-1" and check.name_match


def test_large_file_loads_every_line(spark):
    lines = [f"{1000 + i * 0.1:.1f} {i}.5 1" for i in range(6001)]
    text = DEPTH_FILE.split("100.0 12.5")[0] + "\n".join(lines) + "\n"
    df = files_df(spark, [("/data/las/1/10/big.las", text.encode("utf-8"))])
    wells = spark.createDataFrame([(1, "W", 10)], WELLS)
    batch = las.LasBatch(df, catalog_df(spark), wells)
    index = batch.index_rows(None).filter("record_id = 2")
    assert index.count() == 6001
    assert index.agg({"id": "max"}).collect()[0][0] == 6001


def test_wrong_wellbore_and_no_target(spark):
    df = files_df(spark, [("/data/las/1/11/a.las", DEPTH_FILE.encode("utf-8")),
                          ("/data/las/incoming/a.las", DEPTH_FILE.encode("utf-8")),
                          ("/data/las/2/10/a.las", DEPTH_FILE.encode("utf-8"))])
    wells = spark.createDataFrame([(1, "W", 10)], WELLS)
    batch = las.LasBatch(df, catalog_df(spark), wells)
    status = {r.path: r.status for r in batch.targets.collect()}
    assert status == {"/data/las/1/11/a.las": "wrong_wellbore",
                      "/data/las/incoming/a.las": "no_target",
                      "/data/las/2/10/a.las": "unknown_well"}
    assert batch.accepted().count() == 0


def _brute_force(files):
    """Plain-Python reading of the stored files, straight from the file format rules."""
    import re
    number = re.compile(r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$")
    codecs = [("IBM866", "cp866"), ("UTF-8", "utf-8"), ("windows-1251", "cp1251"),
              ("KOI8-R", "koi8_r")]
    decode, curves, samples = {}, set(), set()
    for path, content in files:
        enc, text = None, None
        for name, codec in codecs:
            try:
                t = bytes(content).decode(codec)
            except UnicodeDecodeError:
                continue
            first = next((ln.rstrip("\r") for ln in t.split("\n") if ln.rstrip("\r").strip()), "")
            if "LAS файл" in first:
                enc, text = name, t
                break
        if text is None:
            decode[path] = (None, None)
            continue
        body = text[:-1] if text.endswith("\n") else text
        lines = [ln[:-1] if ln.endswith("\r") else ln for ln in body.split("\n")]
        decode[path] = (enc, len(lines))
        section, pos, line_no, names = None, 0, 0, []
        for ln in lines:
            s = ln.lstrip(" \t")
            if s.startswith("~"):
                section = s[1:2].upper()
                continue
            if s.startswith("#") or not ln.strip():
                continue
            if section == "C":
                pos += 1
                before, _, after = ln.partition(".")
                unit = re.match(r"[^\s:]*", after).group(0) or None
                desc = after.partition(":")[2].strip() or None if ":" in after else None
                curves.add((path, pos, before.strip(), unit, desc))
                names.append(before.strip())
            elif section == "A":
                tokens = ln.split()
                if not tokens or not number.match(tokens[0]):
                    continue
                line_no += 1
                for i, curve in enumerate(names, start=1):
                    tok = tokens[i - 1] if i <= len(tokens) else None
                    v = float(tok) if tok is not None and number.match(tok) else None
                    samples.add((path, line_no, i, curve, None if v == -32768.0 else v))
    return decode, curves, samples


def test_parsing_matches_plain_python_on_stored_files(spark, root):
    from borehole import jobs
    files = [(r.path, r.content) for r in
             spark.read.parquet(f"{root}/las_files.parquet").select("path", "content").collect()]
    decode, curves, samples = _brute_force(files)
    got_decode = {r.path: (r.encoding, r.lines) for r in jobs.las_decode(spark, root).collect()}
    assert got_decode == decode
    got_curves = {tuple(r) for r in jobs.las_curves(spark, root).collect()}
    assert got_curves == curves
    got_samples = {tuple(r) for r in jobs.las_samples(spark, root).collect()}
    assert got_samples == samples


def test_given_encoding_overrides_rejection(spark):
    # a UTF-16 file is rejected unless its encoding is given
    df = files_df(spark, [("/x.las", DEPTH_FILE.encode("utf-16"))])
    given = spark.createDataFrame([("/x.las", "utf-16")], "path string, encoding string")
    (row,) = las.las_decode(df, given=given).collect()
    assert row.encoding == "utf-16" and row.lines == DEPTH_FILE.count("\n")


def test_confirmed_mapping_decides_what_is_loaded(spark, tmp_path):
    """Edits of the draft take effect, and a mapping for other curves rejects its file."""
    from pyspark.sql import functions as F

    from borehole.plans import loads

    files = files_df(spark, [("/data/las/1/10/a.las", DEPTH_FILE.encode()), ("/data/las/1/10/b.las", DEPTH_FILE.encode())])
    wells = spark.createDataFrame([(1, "Скважина-1", 10)], WELLS)
    index = spark.createDataFrame([(10, 8, 5, None, 1.0)],
                                  "wellbore_id bigint, record_id int, id bigint, date timestamp_ntz, depth double")
    values = spark.createDataFrame([], "wellbore_id bigint, record_id int, idx_id bigint, mnemonic string, value double, "
                                       "value_str string")
    store = loads.TelemetryLoads(index, values, str(tmp_path))
    batch = store.new_files(files, catalog_df(spark), wells)
    pres, skip = F.col("curve") == "PRES", F.col("curve") == "SKIP"
    mapping = batch.draft.withColumns({
        "mnemonic": F.when(pres | skip, "SPPA").otherwise(F.col("mnemonic")),
        "record_id": F.when(pres | skip, 8).otherwise(F.col("record_id")),
        "curve": F.when(F.col("path").endswith("b.las") & skip, "OTHER").otherwise(F.col("curve"))})
    store.confirm(batch, mapping)
    assert store.append(batch) == 1
    rows = store.values().collect()
    assert sorted((r.record_id, r.idx_id, r.mnemonic, r.value) for r in rows) == [
        (2, 1, "DMEA", 100.0), (2, 2, "DMEA", 100.5), (2, 3, "DMEA", 101.0), (8, 6, "SPPA", 12.5), (8, 8, "SPPA", 13.5)]


def test_replace_load_is_one_snapshot_and_repeatable(spark, tmp_path):
    from borehole.plans import outputs

    files = files_df(spark, [("/data/las/1/10/a.las", DEPTH_FILE.encode())])
    batch = las.LasBatch(files, catalog_df(spark), spark.createDataFrame([(1, "Скважина-1", 10)], WELLS))
    index = spark.createDataFrame([(10, 2, 1, None, 7.0), (10, 2, 9, None, 9.0)],
                                  "wellbore_id bigint, record_id int, id bigint, date timestamp_ntz, depth double")
    values = spark.createDataFrame(
        [(10, 2, 1, "PRES", 1.0, None), (10, 2, 1, "PRES", 2.0, "x"), (10, 2, 2, "PRES", 3.0, None), (10, 2, 9, "PRES", 4.0, None)],
        "wellbore_id bigint, record_id int, idx_id bigint, mnemonic string, value double, value_str string")
    seen = []
    for _ in range(2):
        outputs.replace_load(batch, index, values, str(tmp_path))
        folder = outputs.current_snapshot(spark, str(tmp_path))
        index, values = (spark.read.parquet(f"{folder}/{t}") for t in ("telemetry_index", "telemetry_values"))
        seen.append([sorted(map(str, df.collect())) for df in (index, values, spark.read.parquet(f"{folder}/curve_extents"))])
    assert seen[0] == seen[1]
    pres = sorted((r.idx_id, r.value) for r in values.where("mnemonic = 'PRES'").collect())
    assert pres == [(1, 12.5), (2, 3.0), (3, 13.5), (9, 4.0)]
