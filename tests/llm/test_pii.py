"""Personal data: plain finds against the patterns as stated, disguised ones by example.

All names, numbers and addresses are made up for the tests.
"""

from __future__ import annotations

import random
import re
import time
from collections import Counter
from hashlib import sha256

from borehole.llm import pii

PLAIN = [r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
         r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]"]


def by_pattern(text):
    for kind, pattern in enumerate(PLAIN):
        for m in re.finditer(pattern, text):
            digits = [int(c) for c in m[0] if c.isdigit()]
            doubled = [d if i % 2 == 0 else d * 2 - 9 * (d > 4) for i, d in enumerate(reversed(digits))]
            if (kind == 0 or kind == 1 and max(map(int, m[0].split("."))) < 256
                    or kind == 2 and 13 <= len(digits) <= 19 and sum(doubled) % 10 == 0
                    or kind == 3 and 9 <= len(digits) <= 15):
                yield kind, *m.span()


def test_plain_finds_equal_the_patterns():
    rng = random.Random(4)
    parts = ["@", ".", "ab", "x-1", "+", " ", "é", "1", "25", "255", "4111 1111 1111 1111", "4111-1111-1111-1111",
             "+1 (706) 555-3138", "10.0.0.1", "a@b.co", "(", ")", "-", "%", "0", "999"]
    for _ in range(30000):
        text = "".join(rng.choice(parts) for _ in range(rng.randint(0, 14)))
        assert sorted(pii.identifiers(text)) == sorted(by_pattern(text)), text


def shown(text):
    return [(pii.KINDS[k], text[s:e], hidden) for k, s, e, hidden in pii.personal_data(text)]


def test_disguised_finds_map_back_to_the_source():
    assert shown("mail jane (at) rig-mail [dot] example now") == [
        ("email", "jane (at) rig-mail [dot] example", True)]
    assert shown("write to jane.doe at wells dot example dot com today") == [
        ("email", "jane.doe at wells dot example dot com", True)]
    assert shown("jаne＠example．com") == [("email", "jаne＠example．com", True)]  # Cyrillic a, full-width signs
    assert shown("é call plus one seven zero six five five five three one three eight!") == [
        ("phone", "plus one seven zero six five five five three one three eight", True)]
    assert shown("host 10 dot 0 dot 0 dot 7 is up") == [("ip", "10 dot 0 dot 0 dot 7", True)]
    assert shown("a@b.com and c [at] d [dot] org") == [
        ("email", "a@b.com", False), ("email", "c [at] d [dot] org", True)]


def test_partly_disguised_finds_are_whole():
    assert shown("to jаne@example.com") == [  # Cyrillic a
        ("email", "jаne@example.com", True), ("email", "ne@example.com", False)]
    assert shown("jane@mail.exаmple.com") == [  # Cyrillic a
        ("email", "jane@mail.ex", False), ("email", "jane@mail.exаmple.com", True)]


def test_spoken_addresses_are_whole():
    for address in ("jane @ example.com", "jane at example.com", "jane dot doe at example dot com",
                    "j dot r dot doe @ example.com", "jane dot doe (at) rig-mail [dot] example"):
        assert shown(f"mail {address} now") == [("email", address, True)]
    assert shown("mail jane dot doe@example.com now") == [
        ("email", "jane dot doe@example.com", True), ("email", "doe@example.com", False)]


def test_numbers_of_figures_and_words():
    for kind, number in (("ip", "one nine two dot one six eight dot zero dot seven"), ("ip", "192.168.zero.7"),
                         ("ip", "10 dot one dot one dot one"), ("phone", "+1 706 five five five 3138"),
                         ("phone", "+one (seven zero six) 555-3138"), ("phone", "plus 1 706 555 313 eight"),
                         ("card", "4111 1111 1111 one one one one"), ("card", "four one one one 1111 1111 1111")):
        assert (kind, number, True) in shown(f"it is {number}, yes"), number
    assert shown("4111 1111 1111 one one one two") == []  # fails the checksum
    assert shown("+1 706 555 3138. One of us answers.") == [("phone", "+1 706 555 3138", False)]


def test_ordinary_prose_is_left_alone():
    for text in ("", "look at the dot on the map", "one two three go", "meet at noon (at the rig) dot dot dot",
                 "version 1.2.3", "look at the dot com bubble", "Follow us @ example.com", "see it at this dot com",
                 "The book is available at example.com. We stayed at home.It was nice.", "x" * 100000, "1" * 100000, "[.] a " * 2000):
        assert shown(text) == []


def test_search_is_linear():
    started = time.perf_counter()
    for unit in (" ", "x at ", "a dot ", "@ ", "one  ", "a@b.", "a at b dot ", "( "):
        assert pii.personal_data("see " + unit * (1_000_000 // len(unit))) is not None
    assert time.perf_counter() - started < 16  # a search that looks back over each blank takes hours


def test_redaction_and_odd_rows(spark):
    rows = [(1, "Mail a@b.com or +1 (706) 555-3138.", None), (2, None, 0), (3, "", 0), (4, "дата 10.0.0.1", 1),
            (4, "дата 10.0.0.1", 1), (5, "none", 4), (6, "to jаne@mail.exаmple.com.", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_chars long")
    got = [tuple(r) for r in pii.redact(docs).orderBy("doc_id").collect()]
    assert got == [(1, "Mail [EMAIL] or [PHONE].", 24), (2, None, None), (3, "", 0), (4, "дата [IP]", 9),
                   (4, "дата [IP]", 9), (5, "none", 4), (6, "to [EMAIL].", 11)]
    assert pii.redact(docs.limit(0)).count() == 0
    named = docs.where("doc_id = 1").selectExpr("'x' as spans", "'y' as `row`", "text", "'z' as pii_spans")
    assert [tuple(r) for r in pii.redact(named).collect()] == [("x", "y", "Mail [EMAIL] or [PHONE].", "z")]


def test_digests_of_stored_documents(spark, root):
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{root}/documents.parquet").collect()}
    for r in pii.personal_data_spans(spark, root).collect():
        found = [(pii.KINDS[k], s, e) for k, s, e in sorted(by_pattern(texts[r.doc_id]))]
        listed = ",".join(f"{k}:{s}:{e}" for k, s, e in found)
        assert r.base_sha256 == sha256(listed.encode()).hexdigest()
        assert {*listed.split(",")} - {""} <= {*r.spans.split(",")}
        counts = Counter(part.split(":")[0] for part in r.spans.split(",") if part)
        assert (r.n_email, r.n_ip, r.n_card, r.n_phone) == tuple(counts[k] for k in pii.KINDS)
