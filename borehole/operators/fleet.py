"""Server inventory from the rows of the inventory spreadsheet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Names of the spreadsheet's 19 columns, in sheet order.
INVENTORY_CELLS = [
    "server", "network", "name", "vpn", "dns", "auth", "url", "db_port", "db_login",
    "db_password", "db_name", "monitoring", "version", "admin", "witsml", "dashboard",
    "device_ssh", "reporting", "service_desk",
]
DATABASE_FIELDS = {"db_port": "port", "db_login": "login", "db_password": "password",
                   "db_name": "name"}


def name_cells(sheet: DataFrame) -> DataFrame:
    """Ragged rows to 19 named columns: missing trailing cells are null, extra ones dropped."""
    cells = [F.get(F.col("cells"), i).alias(n) for i, n in enumerate(INVENTORY_CELLS)]
    return sheet.select("row_no", *cells)


def read_inventory_csv(spark: SparkSession, path: str) -> DataFrame:
    """An exported inventory file (no heading, ragged records) as ``line`` and the 19 named columns.

    Records count in file order; one with line breaks inside counts once.
    Missing and empty fields are null, fields past the 19th are dropped, and
    other text keeps its blanks.  ``path`` names one file, which a single task
    reads because quoted line breaks leave no safe place to split it.
    """
    fields = ", ".join(f"{name} string" for name in INVENTORY_CELLS)
    rows = spark.read.schema(fields).csv(path, multiLine=True, quote='"', escape='"', encoding="UTF-8",
                                         ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
    return rows.select((F.monotonically_increasing_id() + 1).alias("line"),
                       *(F.nullif(F.col(name), F.lit("")).alias(name) for name in INVENTORY_CELLS))


def nest_inventory(rows: DataFrame) -> DataFrame:
    """Cells 8 to 11 nested as the database record."""
    db = F.struct(*[F.col(k).alias(v) for k, v in DATABASE_FIELDS.items()]).alias("database")
    out = []
    for n in INVENTORY_CELLS:
        if n == "db_port":
            out.append(db)
        elif n not in DATABASE_FIELDS:
            out.append(F.col(n))
    return rows.select(*out)


def server_inventory(sheet: DataFrame) -> DataFrame:
    """Current record per server cell value (compared exactly): the latest row wins.

    A ``max_by`` aggregate keyed by server picks the latest row, so no window
    sorts a server's rows.
    """
    named = name_cells(sheet).filter(F.col("server").isNotNull())
    rest = [n for n in INVENTORY_CELLS if n != "server"]
    latest = F.max_by(F.struct(*rest), F.col("row_no"))
    current = named.groupBy("server").agg(latest.alias("r")).select("server", "r.*")
    return nest_inventory(current)


def write_inventory_json(inventory: DataFrame, path: str) -> None:
    """JSON lines keyed by server, null fields kept, non-ASCII text unescaped."""
    (inventory.write.mode("overwrite").option("ignoreNullFields", "false")
     .option("encoding", "UTF-8").json(path))


SERVER_INVENTORY_SQL = """
WITH r AS (
  SELECT row_no, cells[1] AS server, cells[2] AS network, cells[3] AS name, cells[4] AS vpn,
    cells[5] AS dns, cells[6] AS auth, cells[7] AS url, cells[8] AS db_port, cells[9] AS db_login,
    cells[10] AS db_password, cells[11] AS db_name, cells[12] AS monitoring, cells[13] AS version,
    cells[14] AS admin, cells[15] AS witsml, cells[16] AS dashboard, cells[17] AS device_ssh,
    cells[18] AS reporting, cells[19] AS service_desk,
    row_number() OVER (PARTITION BY cells[1] ORDER BY row_no DESC) AS n
  FROM server_sheet WHERE cells[1] IS NOT NULL)
SELECT server, network, name, vpn, dns, auth, url,
  {'port': db_port, 'login': db_login, 'password': db_password, 'name': db_name} AS database,
  monitoring, version, admin, witsml, dashboard, device_ssh, reporting, service_desk
FROM r WHERE n = 1
"""
