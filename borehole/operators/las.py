"""LAS well-log files to telemetry rows, as Spark jobs over a table of files.

A LAS 2.0 file is text: a ``~Version`` and ``~Well`` header, a ``~Curve``
section listing the channels (``NAME.UNIT : description``), an ``~Other``
section and an ``~ASCII`` data section of whitespace-separated numbers.  The
index curve (``DEPT`` or ``TIME``) comes first and sets the load mode: depth
files load into records 2, 8 and 13, time files into records 1, 11 and 12.

Files arrive as rows (path, modification_time, length, content), as from
``spark.read.format("binaryFile")``.  Decoding is the one step that runs
Python: the legacy Cyrillic code pages are tried per file inside an
Arrow-batched pandas UDF.  Everything after it is built from native
functions: lines come from ``posexplode`` of the decoded text, sections from
a running ``last`` over each file's lines, and ids from per-file counts and
offsets.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from borehole.functions import columns as C
from borehole.session import materialize, ship_package
from borehole.sources.folders import list_files, with_digests

# Encodings tried in order, and the text the first non-blank line must hold.
ENCODINGS = ("IBM866", "UTF-8", "windows-1251", "KOI8-R")
MARKER = "LAS файл"
# The LAS no-data value.
NULL_VALUE = -32768.0
DEPTH_MODE = (2, 8, 13)
TIME_MODE = (1, 11, 12)
NUMBER = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$"
WS = r"[ \t\r\n\f\u000b]"


def _strip(c: Column) -> Column:
    return F.regexp_replace(c, f"^{WS}+|{WS}+$", "")


def _python_codec(name: str) -> str:
    return {"IBM866": "cp866", "windows-1251": "cp1251", "KOI8-R": "koi8_r"}.get(name, name)


def _detect(content: bytes, encodings, marker, given=None):
    if given:
        try:
            return given, content.decode(_python_codec(given))
        except (UnicodeDecodeError, LookupError):
            return None, None
    for enc in encodings:
        try:
            text = content.decode(_python_codec(enc))
        except (UnicodeDecodeError, LookupError):
            continue
        for line in text.split("\n"):
            line = line[:-1] if line.endswith("\r") else line
            if line.strip():
                if marker in line:
                    return enc, text
                break
    return None, None


def decode_files(files: DataFrame, encodings=ENCODINGS, marker: str = MARKER,
                 given: DataFrame | None = None) -> DataFrame:
    """Add ``encoding`` and ``text``: the first encoding that decodes the whole file
    strictly and whose first non-blank line holds ``marker``; nulls when none does.

    ``given`` (path, encoding) names the encoding of files an operator has
    checked by hand; those are decoded with it and skip the marker test.
    """
    encs = tuple(encodings)
    ship_package(files.sparkSession)

    @F.pandas_udf("struct<encoding:string,text:string>")
    def detect(content: pd.Series, forced: pd.Series) -> pd.DataFrame:
        found = [_detect(bytes(c), encs, marker, f if isinstance(f, str) else None)
                 if c is not None else (None, None)
                 for c, f in zip(content, forced)]
        return pd.DataFrame(found, columns=["encoding", "text"])

    if given is not None:
        files = files.join(given.select("path", F.col("encoding").alias("_given")), "path",
                           "left")
    else:
        files = files.withColumn("_given", F.lit(None).cast("string"))
    d = files.withColumn("_d", detect(F.col("content"), F.col("_given")))
    keep = [c for c in files.columns if c not in ("content", "_given")]
    return d.select(*keep, F.col("_d.encoding").alias("encoding"),
                    F.col("_d.text").alias("text"))


def _lines(text: Column) -> Column:
    """Lines split at LF, with no empty piece after a final LF."""
    body = F.when(text.endswith("\n"), F.expr("substr(text, 1, length(text) - 1)")).otherwise(text)
    return F.split(body, "\n", -1)


def las_decode(files: DataFrame, encodings=ENCODINGS, marker: str = MARKER,
               given: DataFrame | None = None) -> DataFrame:
    """Per file: the detected encoding (null when rejected) and its line count."""
    d = decode_files(files, encodings, marker, given)
    return d.select("path", "encoding",
                    F.when(F.col("text").isNotNull(), F.size(_lines(F.col("text"))))
                    .cast("bigint").alias("lines"))


def las_sections(decoded: DataFrame) -> DataFrame:
    """Every line of every decoded file with its kind and section letter."""
    ok = decoded.filter(F.col("text").isNotNull())
    lines = ok.select("path", F.posexplode(_lines(F.col("text"))).alias("pos", "raw"))
    text = F.regexp_replace(F.col("raw"), "\r$", "")
    kind = (F.when(text.rlike(f"^{WS}*~"), "header")
            .when(text.rlike(f"^{WS}*#"), "comment")
            .when(text.rlike(f"^{WS}*$"), "blank").otherwise("content"))
    tagged = lines.select("path", (F.col("pos") + 1).cast("bigint").alias("line_no"),
                          text.alias("text"), kind.alias("kind"))
    letter = F.when(F.col("kind") == "header",
                    F.upper(F.regexp_extract(F.col("text"), f"^{WS}*~(.)", 1)))
    upto = (Window.partitionBy("path").orderBy("line_no")
            .rowsBetween(Window.unboundedPreceding, 0))
    return tagged.withColumn("section", F.last(letter, ignorenulls=True).over(upto))


def las_curves(sections: DataFrame) -> DataFrame:
    """Curve table: position, name, unit and description of each ``~Curve`` line."""
    c = sections.filter((F.col("section") == "C") & (F.col("kind") == "content"))
    text = F.col("text")
    dot = F.instr(text, ".")
    after = F.when(dot > 0, F.expr("substr(text, instr(text, '.') + 1)"))
    unit = F.regexp_extract(after, r"^([^ \t\r\n\f\u000b:]*)", 1)
    colon = F.instr(after, ":")
    desc = F.when(colon > 0, _strip(F.substr(after, colon + 1, F.lit(1 << 30))))
    pos = F.row_number().over(Window.partitionBy("path").orderBy("line_no"))
    return c.select(
        "path", pos.cast("int").alias("position"),
        _strip(F.when(dot > 0, F.substr(text, F.lit(1), dot - 1)).otherwise(text)).alias("curve"),
        F.nullif(unit, F.lit("")).alias("unit"),
        F.nullif(desc, F.lit("")).alias("description"))


def _number(token: Column) -> Column:
    return F.when(token.rlike(NUMBER), token.cast("double"))


def data_lines(sections: DataFrame) -> DataFrame:
    """Data lines (first token a decimal number), renumbered 1.. per file, with tokens."""
    a = sections.filter((F.col("section") == "A") & (F.col("kind") == "content"))
    tokens = F.split(_strip(F.col("text")), f"{WS}+", -1)
    with_tokens = a.select("path", "line_no", tokens.alias("tokens")).filter(
        F.get(F.col("tokens"), 0).rlike(NUMBER))
    n = F.row_number().over(Window.partitionBy("path").orderBy("line_no"))
    return with_tokens.select("path", n.cast("bigint").alias("line_no"), "tokens")


def las_samples(sections: DataFrame, curves: DataFrame,
                null_value: float = NULL_VALUE) -> DataFrame:
    """Every data cell bound to its curve; the no-data value becomes null.

    Curves are gathered per file into one small array and joined to the
    file's data lines, then exploded by position.
    """
    per_file = curves.groupBy("path").agg(
        F.sort_array(F.collect_list(F.struct("position", "curve"))).alias("curves"))
    lines = data_lines(sections).join(per_file, "path", "inner")
    cells = lines.select("path", "line_no", "tokens", F.explode("curves").alias("c"))
    token = F.get(F.col("tokens"), F.col("c.position") - 1)
    value = _number(token)
    return cells.select(
        "path", "line_no", F.col("c.position").alias("position"),
        F.col("c.curve").alias("curve"),
        F.when(value != F.lit(null_value), value).alias("value"),
        (value == F.lit(null_value)).alias("sentinel"))


def file_mode(curves: DataFrame) -> DataFrame:
    """path, index curve name and the records of the file's load mode."""
    first = curves.filter(F.col("position") == 1).select(
        "path", F.upper(F.col("curve")).alias("index_curve"))
    records = (F.when(F.col("index_curve") == "DEPT", F.array(*[F.lit(r) for r in DEPTH_MODE]))
               .when(F.col("index_curve") == "TIME", F.array(*[F.lit(r) for r in TIME_MODE])))
    return first.withColumn("mode_records", records)


def _lookup_mnemonic(curve: Column) -> Column:
    up = F.upper(curve)
    return F.when(up == "DEPT", F.lit("DMEA")).when(up == "TIME", F.lit("DTM")).otherwise(up)


def las_mapping_draft(curves: DataFrame, catalog: DataFrame) -> DataFrame:
    """Proposed mnemonic, record, catalog unit and name for every curve.

    The catalog match is the row of the mnemonic on the file's mode records
    with the lowest record, then the lowest source type.  The time index
    maps to 'DTM' on the mode's first record.
    """
    modes = file_mode(curves)
    c = curves.join(modes, "path", "left").withColumn("_m", _lookup_mnemonic(F.col("curve")))
    cat = catalog.select(F.col("mnemonic").alias("_m"), F.col("record_id").alias("_r"),
                         "source_type_id",
                         F.coalesce("default_unit_en", "default_unit_ru").alias("_unit_base"),
                         F.col("name_ru").alias("_name"))
    cand = (c.join(cat, "_m", "left")
            .filter(F.col("_r").isNull() | F.array_contains("mode_records", F.col("_r"))))
    best = F.min_by(F.struct("_r", "_unit_base", "_name"), F.struct("_r", "source_type_id"))
    match = cand.filter(F.col("_r").isNotNull()).groupBy("path", "position").agg(best.alias("b"))
    out = c.join(match, ["path", "position"], "left")
    is_time = F.upper(F.col("curve")) == "TIME"
    mode_first = F.array_min("mode_records")
    mapped = F.col("b").isNotNull()
    return out.select(
        "path", "position", "curve", "unit", "description",
        F.when(is_time & mode_first.isNotNull(), F.lit("DTM"))
         .when(mapped, F.col("_m")).alias("mnemonic"),
        F.when(is_time, mode_first).otherwise(F.col("b._r")).cast("int").alias("record_id"),
        F.when(~is_time, F.col("b._unit_base")).alias("unit_base"),
        F.when(~is_time, F.col("b._name")).alias("name_ru"))


def unit_mismatches(draft: DataFrame) -> DataFrame:
    """Mapped curves whose file unit differs from the catalog unit (nothing converted)."""
    ub = F.col("unit_base")
    bad = (F.col("mnemonic").isNotNull() & ub.isNotNull() & (_strip(ub) != "")
           & ~F.col("unit").eqNullSafe(ub))
    return draft.filter(bad).select("path", "position", "curve", "unit", "mnemonic", "unit_base")


TARGET = r"^/data/las/([0-9]+)/([0-9]+)/[^/]+$"


def load_target_check(files: DataFrame, sections: DataFrame, wells: DataFrame) -> DataFrame:
    """Stated load target of each file checked against the wells table."""
    p = F.col("path")
    has = p.rlike(TARGET)
    t = files.select("path",
                     F.when(has, F.regexp_extract(p, TARGET, 1).try_cast("bigint")).alias("well_id"),
                     F.when(has, F.regexp_extract(p, TARGET, 2).try_cast("bigint")).alias("wellbore_id"))
    w = wells.select(F.col("id").alias("well_id"), F.col("wellbore_id").alias("_wb"),
                     F.col("name").alias("_name"), F.lit(True).alias("_known"))
    well_lines = sections.filter((F.col("section") == "W") & (F.col("kind") == "content"))
    text = F.col("text")
    name = _strip(F.substring_index(text, ".", 1))
    after = F.expr("substr(text, instr(text, '.') + 1)")
    value = _strip(F.substring_index(after, ":", 1))
    fw = (well_lines.filter((F.instr(text, ".") > 0) & (name == "WELL"))
          .groupBy("path").agg(F.min_by(value, F.col("line_no")).alias("file_well")))
    j = t.join(w, "well_id", "left").join(fw, "path", "left")
    status = (F.when(F.col("wellbore_id").isNull(), "no_target")
              .when(F.col("_known").isNull(), "unknown_well")
              .when(~F.col("_wb").eqNullSafe(F.col("wellbore_id")), "wrong_wellbore")
              .otherwise("ok"))
    return j.select("path", "well_id", "wellbore_id", status.alias("status"), "file_well",
                    (F.col("file_well") == _strip(F.col("_name"))).alias("name_match"))


def las_depth_span(samples: DataFrame) -> DataFrame:
    """First and last DEPT value in file order, and its minimum and maximum."""
    d = samples.filter(F.upper(F.col("curve")) == "DEPT")
    return d.groupBy("path").agg(
        F.count(F.lit(1)).alias("data_lines"),
        F.min_by("value", "line_no").alias("start_depth"),
        F.max_by("value", "line_no").alias("stop_depth"),
        F.min("value").alias("min_depth"), F.max("value").alias("max_depth"))


# --------------------------------------------------------------------------
# Loading
# --------------------------------------------------------------------------

class LasBatch:
    """The parsed tables of one batch of LAS files, built once and reused."""

    def __init__(self, files: DataFrame, catalog: DataFrame, wells: DataFrame,
                 encodings=ENCODINGS, marker: str = MARKER, null_value: float = NULL_VALUE,
                 given: DataFrame | None = None):
        self.files = files
        # decoding runs Python once per file; the decoded text is stored so the
        # parsing steps below reuse it and a lost executor does not redo it
        self.decoded = materialize(decode_files(files, encodings, marker, given))
        self.sections = las_sections(self.decoded)
        self.curves = las_curves(self.sections)
        self.samples = las_samples(self.sections, self.curves, null_value)
        self.draft = las_mapping_draft(self.curves, catalog)
        self.targets = load_target_check(files, self.sections, wells)
        self.catalog = catalog
        self.confirmed: DataFrame | None = None

    def confirm(self, mapping: DataFrame) -> None:
        """Load by ``mapping`` (path, position, curve, mnemonic, record_id) from now on, not by the catalog.

        Files whose curves it does not list one for one are no longer accepted.
        """
        self.confirmed = mapping.select("path", F.col("position").cast("int").alias("position"), "curve",
                                        "mnemonic", F.col("record_id").cast("int").alias("record_id"))

    def misfits(self) -> DataFrame:
        """Files whose confirmed mapping does not fit their curves."""
        own = self.curves.select("path", "position", F.nullif(_strip(F.col("curve")), F.lit("")).alias("own"))
        both = own.join(self.confirmed.withColumnRenamed("curve", "stated").withColumn("listed", F.lit(True)),
                        ["path", "position"], "full")
        return both.where(F.col("listed").isNull() | ~F.col("own").eqNullSafe(F.col("stated"))).select("path").distinct()

    def rejected(self) -> DataFrame:
        """Files no encoding decodes."""
        return self.decoded.filter(F.col("encoding").isNull()).select("path", "modification_time",
                                                                       "length")

    def accepted(self) -> DataFrame:
        """Decoded files whose stated wellbore belongs to the stated well."""
        ok = self.targets.filter(F.col("status") == "ok").select("path", "wellbore_id")
        ok = ok.join(self.decoded.filter(F.col("encoding").isNotNull()).select("path"), "path", "left_semi")
        return ok if self.confirmed is None else ok.join(self.misfits(), "path", "left_anti")

    def channel_records(self) -> DataFrame:
        """Per file and curve, the mnemonic and record it loads into (index TIME excluded).

        A curve maps by its upper-cased name to the lowest record of the mode
        whose catalog lists it; DEPT maps to DMEA.  A confirmed mapping takes the
        catalog's place; of several curves for one channel the first is loaded.
        """
        if self.confirmed is not None:
            return (self.confirmed.where(F.coalesce(F.upper("curve"), F.lit("")) != "TIME").dropna(subset=["mnemonic", "record_id"])
                    .groupBy("path", "mnemonic", "record_id").agg(F.min("position").alias("position")))
        modes = file_mode(self.curves)
        c = (self.curves.join(modes, "path", "inner")
             .withColumn("mnemonic", _lookup_mnemonic(F.col("curve")))
             .filter(F.upper(F.col("curve")) != "TIME"))
        listed = self.catalog.select("mnemonic", "record_id").distinct()
        cand = c.join(listed, "mnemonic", "inner").filter(
            F.array_contains("mode_records", F.col("record_id")))
        return cand.groupBy("path", "position", "mnemonic").agg(
            F.min("record_id").alias("record_id"))

    def index_lines(self) -> DataFrame:
        """Accepted data lines with a non-null index value: path, line_no, date, depth."""
        modes = file_mode(self.curves)
        s = self.samples.join(self.accepted(), "path", "inner")
        per_line = s.groupBy("path", "line_no").agg(
            F.max(F.when(F.col("position") == 1, F.col("value"))).alias("index_value"),
            F.max(F.when(F.upper(F.col("curve")) == "TIME", F.col("value"))).alias("time_s"),
            F.max(F.when(F.upper(F.col("curve")) == "DEPT", F.col("value"))).alias("depth"))
        kept = per_line.filter(F.col("index_value").isNotNull())
        return (kept.join(self.accepted(), "path", "inner").join(modes, "path", "inner")
                .filter(F.col("mode_records").isNotNull())
                .select("wellbore_id", "path", "line_no", "mode_records",
                        C.epoch_fraction_to_ts(F.col("time_s")).alias("date"), "depth"))

    def index_rows(self, high_water: DataFrame | None) -> DataFrame:
        """One index row per kept line and record of the mode, ids after ``high_water``.

        ``high_water`` has (wellbore_id, record_id, max_id); None numbers from 1.
        Ids follow (path, line_no) within a wellbore and load mode: each line's
        rank inside its file plus the line count of the earlier files of that
        mode, taken over the small table of per-file counts.  Depth and time
        files fill different records, so neither leaves gaps in the other's ids.
        """
        lines = self.index_lines()
        in_file = F.row_number().over(Window.partitionBy("path").orderBy("line_no"))
        ranked = lines.withColumn("_rank", in_file)
        counts = ranked.groupBy("wellbore_id", "mode_records", "path").agg(F.count(F.lit(1)).alias("_n"))
        earlier = (Window.partitionBy("wellbore_id", "mode_records").orderBy("path")
                   .rowsBetween(Window.unboundedPreceding, -1))
        offsets = counts.select("wellbore_id", "path",
                                F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_off"))
        numbered = ranked.join(offsets, ["wellbore_id", "path"], "inner")
        rows = numbered.select("wellbore_id", F.explode("mode_records").alias("record_id"),
                               (F.col("_off") + F.col("_rank")).alias("_seq"),
                               "date", "depth", "path", "line_no")
        if high_water is None:
            base = F.lit(0)
        else:
            rows = rows.join(high_water.select("wellbore_id", "record_id", "max_id"),
                             ["wellbore_id", "record_id"], "left")
            base = F.coalesce(F.col("max_id"), F.lit(0))
        return rows.select("wellbore_id", F.col("record_id").cast("int").alias("record_id"),
                           (base + F.col("_seq")).cast("bigint").alias("id"),
                           "date", "depth", "path", "line_no")

    def value_rows(self, index_rows: DataFrame) -> DataFrame:
        """Non-null values of mapped curves, keyed to the index row of the curve's record."""
        mapped = self.channel_records()
        vals = (self.samples.filter(F.col("value").isNotNull())
                .join(mapped, ["path", "position"], "inner"))
        keys = index_rows.select("path", "line_no", "record_id", "wellbore_id",
                                 F.col("id").alias("idx_id"))
        return (vals.join(keys, ["path", "line_no", "record_id"], "inner")
                .select("wellbore_id", "record_id", "idx_id", "mnemonic", "value"))


def high_water(index: DataFrame) -> DataFrame:
    return index.groupBy("wellbore_id", "record_id").agg(F.max("id").alias("max_id"))


def replace_snapshot(stored: DataFrame, loaded: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of ``loaded`` plus the stored rows whose key the load does not touch."""
    kept = stored.join(loaded.select(*keys), keys, "left_anti")
    return kept.unionByName(loaded.select(*stored.columns))


def count_checks(batch: LasBatch) -> DataFrame:
    """Per file: curves, mapped curves, data lines, values to write, sentinels, accepted."""
    curves = batch.curves.groupBy("path").agg(F.count(F.lit(1)).alias("curves"))
    mapped_draft = batch.draft.filter(F.col("mnemonic").isNotNull()
                                      & (F.upper(F.col("curve")) != "TIME"))
    mapped = mapped_draft.groupBy("path").agg(F.count(F.lit(1)).alias("mapped"))
    lines = batch.samples.groupBy("path").agg(
        F.count_distinct("line_no").alias("data_lines"),
        F.count(F.when(F.col("sentinel"), True)).alias("sentinels"))
    values = (batch.samples.filter(F.col("value").isNotNull())
              .join(mapped_draft.select("path", "position"), ["path", "position"], "left_semi")
              .groupBy("path").agg(F.count(F.lit(1)).alias("values")))
    ok = batch.targets.select("path", (F.col("status") == "ok").alias("_ok"))
    dec = batch.decoded.select("path", F.col("encoding").isNotNull().alias("decoded"))
    out = dec
    for part in (curves, mapped, lines, values, ok):
        out = out.join(part, "path", "left")

    def z(c):
        return F.when(F.col("decoded"), F.coalesce(F.col(c), F.lit(0))).otherwise(F.lit(0)) \
            .cast("bigint").alias(c)

    return out.select("path", "decoded", z("curves"), z("mapped"), z("data_lines"),
                      z("values"), z("sentinels"),
                      (F.col("decoded") & F.coalesce("_ok", F.lit(False))).alias("accepted"))


def xml_payloads(batch: LasBatch) -> DataFrame:
    """One XML request per decoded file: its mapped curves with records, and the data
    rows as semicolon-joined values in file order.
    """
    def escaped(text):
        for sign, entity in (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;"), ('"', "&quot;")):
            text = F.replace(text, F.lit(sign), F.lit(entity))
        return text

    draft = batch.draft.filter(F.col("mnemonic").isNotNull())
    curve_xml = draft.groupBy("path").agg(F.array_join(F.transform(
        F.sort_array(F.collect_list(F.struct("position", "mnemonic", "record_id"))),
        lambda c: F.format_string('<curve position="%d" mnemonic="%s" record="%d"/>',
                                  c["position"], escaped(c["mnemonic"]), c["record_id"])), "").alias("cx"))
    cells = batch.samples.select("path", "line_no", "position",
                                 F.coalesce(C.code_text("value"), F.lit("")).alias("v"))
    rows = (cells.groupBy("path", "line_no")
            .agg(F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("position", "v"))),
                                          lambda c: c["v"]), ";").alias("row")))
    data = rows.groupBy("path").agg(F.array_join(F.transform(
        F.sort_array(F.collect_list(F.struct("line_no", "row"))),
        lambda r: F.concat(F.lit("<row>"), r["row"], F.lit("</row>"))), "").alias("dx"))
    doc = F.concat(F.lit('<?xml version="1.0" encoding="UTF-8"?><request path="'), escaped(F.col("path")),
                   F.lit('"><curves>'), F.coalesce("cx", F.lit("")), F.lit("</curves><data>"),
                   F.coalesce("dx", F.lit("")), F.lit("</data></request>"))
    return curve_xml.join(data, "path", "full").select("path", doc.alias("xml"))


LAS_FILES_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()), T.StructField("modification_time", T.TimestampNTZType()),
    T.StructField("length", T.LongType()), T.StructField("content", T.BinaryType())])


def folder_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Every LAS file at any depth below ``folder``, with its digest and how many files hold the same.

    ``first_path`` is the lowest path among the copies, the file's own included.
    """
    found = list_files(spark, folder).where(F.col("path").endswith(".las") | F.col("path").endswith(".LAS"))
    files = materialize(with_digests(found, folder))
    copies = files.groupBy("md5").agg(F.count("*").alias("copies"), F.min("path").alias("first_path"))
    return files.join(copies, "md5").select(
        "path", F.substring_index("path", "/", -1).alias("name"), "length", "md5", "copies", "first_path")
