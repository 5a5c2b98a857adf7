"""Archive plans and the server inventory on hand-built and stored inputs.

Paths, checksums and server rows below are made up for the tests.
"""

from __future__ import annotations

from borehole import jobs
from borehole.operators import fleet

from .conftest import assert_same_rows

FILES = "path string, volume string, length bigint, md5 string, modification_time timestamp_ntz"
MIB = 1024 * 1024


def test_inventory_latest_row_wins(spark):
    sheet = spark.createDataFrame(
        [(1, ["a", "net1"] + ["x"] * 17), (2, ["a", "net2", "n2"]), (3, [None, "q"])],
        "row_no bigint, cells array<string>")
    (row,) = fleet.server_inventory(sheet).collect()
    assert row.network == "net2" and row.name == "n2" and row.vpn is None
    assert row.database.port is None


def test_inventory_matches_reference_sql(spark, root, duck):
    assert_same_rows(jobs.server_inventory(spark, root), duck, fleet.SERVER_INVENTORY_SQL)


def test_inventory_csv_is_read_as_the_full_grid(spark, tmp_path):
    """Ragged records, quoted breaks and blanks; the cells are made up for the test."""
    file = tmp_path / "inventory.csv"
    long = ",".join(["x"] * 21)
    file.write_text(f'a, net ,"say ""hi"", twice"\n"two\nlines"\n,"",q\n{long}\n', encoding="utf-8")
    rows = fleet.read_inventory_csv(spark, str(file)).orderBy("line").collect()
    assert [tuple(r)[:4] for r in rows] == [
        (1, "a", " net ", 'say "hi", twice'), (2, "two\nlines", None, None), (3, None, None, "q"), (4, "x", "x", "x")]
    assert rows[0].service_desk is None and rows[3].service_desk == "x"
