"""The JDBC source's helpers.

No database is started for the tests, so reads through a live connection are
not exercised here; the helpers that shape queries and conform what a
database returns are.
"""

from __future__ import annotations

import pytest

from borehole import schemas
from borehole.sources import jdbc
from borehole.sources.tables import Tables

from .conftest import data_dir


@pytest.mark.parametrize("text, option", [
    ("telemetry_index", "dbtable"),
    ("db.telemetry_index", "dbtable"),
    ("SELECT id FROM telemetry_index", "query"),
    ("  select id from t", "query"),
    ("WITH x AS (SELECT 1) SELECT * FROM x", "query"),
    ("selection_table", "dbtable"),
])
def test_source_option(text, option):
    assert jdbc.source_option(text) == option


def test_quote_column():
    assert jdbc.quote_column("jdbc:mysql://h/db", "id") == "`id`"
    assert jdbc.quote_column("jdbc:mariadb://h/db", "id") == "`id`"
    assert jdbc.quote_column("jdbc:postgresql://h/db", "id") == '"id"'


def test_conform_columns_lowers_folded_names(spark):
    tables = Tables(spark, data_dir("sf0.001"))
    stored = tables.telemetry_index
    folded = stored.select(*[stored[c].alias(c.upper()) for c in reversed(stored.columns)])
    back = jdbc.conform_columns(folded, "telemetry_index")
    assert back.schema == schemas.TABLES["telemetry_index"]
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, stored.collect()))


def test_conform_columns_rejects_wrong_types(spark):
    bad = spark.createDataFrame([(1, "x")], "ID string, WELLBORE_ID string")
    with pytest.raises(Exception):
        jdbc.conform_columns(bad, "telemetry_index")
