"""Personal data in texts, plain and disguised, with exact positions.

Emails, IP addresses, card and phone numbers are first found as written.  Then
small transducers rewrite what people use to hide them - look-alike letters,
spelled digits, "at" and "dot" in words or brackets - and keep where each piece
came from, so that what is found in the rewritten text maps back to characters
of the source.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from borehole.llm.common import beside, table, unpacked
from borehole.session import ship_package

KINDS = ("email", "ip", "card", "phone")

LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

#: Cyrillic and Greek letters and the Latin ones they look like; full-width forms follow by rule.
LOOK_ALIKES = dict(zip("авеікмнорстухјѕԁАВЕІКМНОРСТУХЈЅαεικνορτυχΑΒΕΙΚΜΝΟΡΤΧ",
                       "abeikmhopctyxjsdABEIKMHOPCTYXJSaeikvoptuxABEIKMNOPTX", strict=True))
FOLD = str.maketrans(LOOK_ALIKES | {chr(c): chr(c - 0xFEE0) for c in range(0xFF01, 0xFF5F)} | {"。": ".", "․": "."})
FOLDED = re.compile(f"[{''.join(map(chr, FOLD))}]")

DIGITS = {"zero": "0", "oh": "0", "one": "1", "two": "2", "three": "3", "four": "4", "five": "5", "six": "6",
          "seven": "7", "eight": "8", "nine": "9"}
DIGIT = "|".join(DIGITS)
#: Endings that make "name at host dot ending" an address and not a sentence.
ENDINGS = "com|org|net|edu|gov|info|biz|io|co|ai|app|dev|de|fr|es|it|nl|pl|ru|uk|us|eu|ch|at|ca"

BRACKETED = re.compile(r"\s?[\[({<]\s?(?:(at|@)|(dot|point|\.))\s?[\])}>]\s?", re.I)
SPOKEN_ADDRESS = re.compile(
    rf"(?<=[a-z0-9_])(\s+at\s+|\s*@\s*)([a-z0-9-]++)((?:(?:\s+dot\s+|\.)[a-z0-9-]++)*?)(?:\s+dot\s+|\.)({ENDINGS})\b", re.I)
SPOKEN_AT = re.compile(r"\sat\s", re.I)
SPOKEN_DOT = re.compile(r"(?<!\s)\s+dot\s+", re.I)
#: Words before "dot" that show a phrase such as "the dot com bubble" and not a host.
NO_HOST = frozenset("a an the this that these those our your his her its my their any some every each no one".split())
#: What announces an address, up to three words before its name.
CUE = re.compile(r"\b(?:e-?mails?|mails?|mailto|write to|contact|address|reach|ping)\b\W+(?:\w+\W+){0,3}$", re.I)
#: Characters before a name in which the announcement is looked for, and of a name that are looked at.
CUE_WITHIN, NAME_WITHIN = 60, 64
NAME = re.compile(r"(\s+dot\s+)?([a-z0-9._%+-]+)$", re.I)
DIGIT_DOT = re.compile(r"(?<=[0-9])\s?(?:dot|point)\s?(?=[0-9])", re.I)
#: Numbers of figures and spelled digits, with what people put between them.
MIXED = re.compile(rf"(?:\bplus\s+)?(?:(?<![0-9])[0-9]++|\b(?:{DIGIT})\b)"
                   rf"(?:(?:\s{{0,2}}(?:dot|point)\s{{0,2}}|\.|[\s()-]{{1,3}})(?:[0-9]++|(?:{DIGIT})\b))++", re.I)
#: What is rewritten in them: digits, the gaps between spelled ones, dots and a plus.
SPELLED_PART = re.compile(
    rf"({DIGIT})|(?<=[a-z])([\s-]{{1,2}})(?=(?:{DIGIT})\b)|(\s*(?:dot|point)\s*)|plus\s+", re.I)


def luhn(digits: str) -> bool:
    """The checksum of card numbers."""
    total = sum(map(int, digits[-1::-2]))
    return (total + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses from left to right, found from their @ so that long words cost no search."""
    free, at = 0, text.find("@")
    while at >= 0:
        domain = DOMAIN.match(text, at + 1)
        if domain:
            start = at
            while start > free and text[start - 1] in LOCAL_PART:
                start -= 1
            if start < at:
                free = domain.end()
                yield start, free
        at = text.find("@", max(at + 1, free))


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def identifiers(text: str) -> list[tuple[int, int, int]]:
    """``(kind, start, end)`` of the identifiers in a text, without overlaps inside a kind."""
    found = [(0, *span) for span in _emails(text)]
    for m in IP.finditer(text):
        if all(len(p) < 4 and int(p or "0") < 256 for p in (p.lstrip("0") for p in m[0].split("."))):
            found.append((1, *m.span()))
    for m in CARD.finditer(text):
        if m.end() - m.start() > 12 and 13 <= len(number := _digits(m[0])) <= 19 and luhn(number):
            found.append((2, *m.span()))
    if "+" in text:
        found += [(3, *m.span()) for m in PHONE.finditer(text) if 9 <= len(_digits(m[0])) <= 15]
    return found


def _local_dots(text: str, ats: set[int]) -> Iterator[tuple[int, int, str]]:
    """Edits of the spoken dots that join the words before each "at"."""
    dots = {m.end(): m.start() for m in SPOKEN_DOT.finditer(text)}
    for at in ats if dots else ():
        start = at
        while start > 0 and text[start - 1] in LOCAL_PART:
            start -= 1
            if start in dots:
                yield dots[start], start, "."
                start = dots[start]


def _is_address(text: str, m: re.Match) -> bool:
    """Whether a find of ``SPOKEN_ADDRESS`` is meant as an address and not just a phrase with "at".

    "The book is available at example.com" names a site.  An address has
    its dot spoken, a dot, digit or the like in its name, or is announced.
    """
    if m[2].lower() in NO_HOST or m[4].istitle() and text[m.start(4) - 1] == ".":  # "at home.It was nice"
        return False
    if SPOKEN_DOT.search(text, m.end(2), m.end()):
        return True
    name = NAME.search(text[max(0, m.start() - NAME_WITHIN):m.start()])
    if name is None:
        return False
    before = m.start() - len(name[0])
    return bool(name[1] or re.search("[0-9._%+-]", name[2]) or CUE.search(text[max(0, before - CUE_WITHIN):before]))


def _edits(text: str) -> list[tuple[int, int, str]]:
    """What the transducers rewrite: ``(start, end, replacement)``."""
    edits = []
    lower = text.lower()
    if any(opening + word in lower for opening in ("[", "(", "{", "<", "[ ", "( ") for word in ("at", "@", "dot", ".", "point")):
        edits += [(*m.span(), "@" if m[1] else ".") for m in BRACKETED.finditer(text)]
    if "dot" in lower or "point" in lower:
        edits += [(*m.span(), ".") for m in DIGIT_DOT.finditer(text)]
    if "@" in text or SPOKEN_AT.search(text):
        for m in SPOKEN_ADDRESS.finditer(text):
            if not _is_address(text, m):
                continue
            if m[1] != "@":
                edits.append((*m.span(1), "@"))
            edits += [(*d.span(), ".") for d in SPOKEN_DOT.finditer(text, m.end(1), m.end())]
    if "dot" in lower:
        edits += _local_dots(text, {m.start() for m in re.finditer("@", text)} | {e[0] for e in edits if e[2] == "@"})
    if any(word in lower for word in ("plus", *DIGITS)):
        for m in MIXED.finditer(text):
            edits += [(*d.span(), DIGITS[d[1].lower()] if d[1] else "" if d[2] else "." if d[3] else "+")
                      for d in SPELLED_PART.finditer(text, *m.span())]
    clear, end = [], 0
    for edit in sorted(edits):
        if edit[0] >= end:
            clear.append(edit)
            end = edit[1]
    return clear


def disguised(text: str) -> list[tuple[int, int, int]]:
    """Identifiers that show once the text is rewritten, as spans of the text itself."""
    folded = text if text.isascii() or not FOLDED.search(text) else text.translate(FOLD)  # one character for one
    edits = _edits(folded)
    if not edits:
        return identifiers(folded) if folded is not text else []
    parts, at, new_at, marks = [], 0, 0, []
    for start, end, new in edits:
        parts += folded[at:start], new
        new_at += start - at
        marks.append((new_at, new_at + len(new), start, end))
        at, new_at = end, new_at + len(new)
    starts = [m[0] for m in marks]

    def source(position: int, upper: bool) -> int:
        """The source character at a position of the rewritten text, or the end of what it replaces."""
        i = bisect_right(starts, position) - 1
        if i < 0:
            return position
        _, new_end, start, end = marks[i]
        return (end if upper else start) if position < new_end else end + position - new_end

    def span(start: int, end: int) -> tuple[int, int]:
        last = source(end - 1, True)
        i = bisect_right(starts, end - 1) - 1
        return source(start, False), last if i >= 0 and end - 1 < marks[i][1] else last + 1

    return [(kind, *span(start, end)) for kind, start, end in identifiers("".join([*parts, folded[at:]]))]


def personal_data(text: str) -> list[tuple[int, int, int, bool]]:
    """``(kind, start, end, disguised)`` in order.

    All plain finds stay.  A disguised one goes only if a plain one of its kind covers it, as a plain find may be
    just the part of an identifier that needs no rewriting.
    """
    plain = identifiers(text)
    found = [(*p, False) for p in plain]
    for kind, start, end in disguised(text):
        if not any(k == kind and s <= start and end <= e for k, s, e in plain):
            found.append((kind, start, end, True))
    return sorted(found)


def find_personal_data(spark: SparkSession, text: str | Column = "text") -> Column:
    """The personal data of each text: an array of ``kind, start, end, disguised``.

    Positions count code points, ``end`` is exclusive, kinds come in the order
    of ``KINDS``.  Null and empty texts give an empty array.
    """
    ship_package(spark)
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("disguised", pa.bool_())]))

    @F.arrow_udf("array<struct<kind string, start int, end int, disguised boolean>>")
    def find(texts: pa.Array) -> pa.Array:
        return pa.array([[{"kind": KINDS[k], "start": s, "end": e, "disguised": d}
                          for k, s, e, d in personal_data(t.as_py() or "")] for t in texts], kind)

    return find.asNondeterministic()(text)  # so Spark searches once, however many columns use the finds


def redact(docs: DataFrame) -> DataFrame:
    """``docs`` with each piece of personal data in ``text`` replaced by its kind in brackets.

    ``n_chars`` follows the new text, other columns stay as they are.  Null texts stay null; where finds of two
    kinds overlap, the one that starts first names the whole stretch.
    """
    spans = F.array_sort(F.transform(find_personal_data(docs.sparkSession), lambda s: F.struct(s.start, s.end, s.kind)))
    found, source = beside(docs, spans.alias("spans")), F.col("row")["text"]
    start = F.struct(F.lit("").alias("out"), F.lit(0).alias("at"))

    def step(state: Column, span: Column) -> Column:
        between = F.substring(source, state.at + 1, F.greatest(span.start - state.at, F.lit(0)))
        tag = F.when(span.start >= state.at, F.concat(between, F.lit("["), F.upper(span.kind), F.lit("]"))).otherwise("")
        return F.struct(F.concat(state.out, tag).alias("out"), F.greatest(state.at, span.end).alias("at"))

    text = F.aggregate("spans", start, step, lambda s: F.concat(s.out, F.substring(source, s.at + 1, F.length(source))))
    clean = found.withColumn("clean", F.when(F.size("spans") > 0, text).otherwise(source))
    length = {"n_chars": F.length("clean").cast("long")} if "n_chars" in docs.columns else {}
    return unpacked(clean, docs, text=F.col("clean"), **length)


def personal_data_spans(spark: SparkSession, root: str) -> DataFrame:
    """Counts and positions of personal data in the stored documents.

    ``base_sha256`` digests the plain finds, ``spans`` lists all of them.
    """
    found = table(spark, root, "documents").select("doc_id", find_personal_data(spark).alias("found"))
    listed = lambda spans: F.array_join(F.transform(
        spans, lambda s: F.concat_ws(":", s.kind, s.start.cast("string"), s.end.cast("string"))), ",")
    count = lambda kind: F.size(F.filter("found", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")
    plain = F.filter("found", lambda s: ~s.disguised)
    return found.select("doc_id", *map(count, KINDS), F.sha2(listed(plain).cast("binary"), 256).alias("base_sha256"),
                        listed(F.col("found")).alias("spans"))
