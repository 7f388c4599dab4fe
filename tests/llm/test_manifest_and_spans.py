"""Personal data, cuts at line ends and the dataset manifest against plain restatements, on rows made up for the tests."""

from __future__ import annotations

import re
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from thermoline.llm import fill_in_middle, jobs, merkle, personal_data
from thermoline.llm.boundary_set import ArrayContainer, BitmapContainer, BoundarySet, RunContainer

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, leaf string, start int"

# Made-up personal data: none of these numbers or addresses belongs to anyone.
PERSONAL = [
    "write to a.b+c@mail.example.com or _d@e.f_g@h.i, not to x@y or @z.com", "card 4111 1111 1111 1111, 4111-1111-1111-1112 and 30569309025904",
    "hosts 10.0.0.1, 256.1.1.1, 1.2.3.4.5.6.7.8 and 001.02.3.255", "call +1 (650) 555-1212 or +49 30 1234 or +123456789012345 6",
    "IBAN DE89 3704 0044 0532 0130 00 AND GB82WEST12345698765432, DE89 3704 0044 0532 0130 01", "\u4e2d\u6587 \U0001f642 a@b.co 1.1.1.1+1234567890",
    "my ssn is 123-45-6789, part no 123-45-6789" + " " * 50 + "123-45-6780", "phone: (650) 555-1212; lot 650 555 1213" + "." * 60 + " 650-555-1214", "", None,
    "5" * 40 + " " + "4 " * 30, "x" * 50_000 + "@" + "1." * 20_000 + "+ +1" + " " * 20_000, "a@b.c " * 3000,
]


def luhn(digits: str) -> bool:
    doubled = [int(d) * (1 + n % 2) for n, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def base_spans(text: str) -> list[tuple]:
    """Spans by the patterns as they are usually written, without regard to running time."""
    kinds = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda v: True),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda v: all(int(p) <= 255 for p in v.split("."))),
        ("card", r"[0-9]([ -]?[0-9])+", lambda v: 14 <= len(d := re.sub("[^0-9]", "", v)) <= 19 and luhn(d)),
        ("phone", r"\+[0-9][ ().0-9-]+[0-9]", lambda v: 10 <= len(re.sub("[^0-9]", "", v)) <= 15),
    ]
    found = [(m.start(), n, m.end(), kind) for n, (kind, p, ok) in enumerate(kinds) for m in re.finditer(p, text) if ok(m.group())]
    return [(start, end, kind) for start, _, end, kind in sorted(found)]


def test_personal_data_keeps_every_base_span(spark):
    texts = [t for t in PERSONAL if not t or len(t) < 40_000]  # the usual e-mail pattern takes too long on the longest one
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string").select("doc_id", personal_data.spans("text").alias("s"))
    for row in rows.collect():
        got = [(s.start, s.end, s.kind) for s in row.s if s.kind in ("email", "ip", "card", "phone")]
        assert got == base_spans(texts[row.doc_id] or ""), texts[row.doc_id]


def test_checksums_and_nearby_words_add_spans(spark):
    """Words count up to the next number, so the lot number after a phone number is not taken for one."""
    rows = spark.createDataFrame(list(enumerate(PERSONAL)), "doc_id int, text string").select("doc_id", F.inline(personal_data.spans("text")))
    added = [(r.kind, PERSONAL[r.doc_id][r.start : r.end]) for r in rows.orderBy("doc_id", "start").collect() if r.kind not in ("email", "ip", "card", "phone")]
    assert added == [
        ("iban", "DE89 3704 0044 0532 0130 00"), ("iban", "GB82WEST12345698765432"),
        ("ssn", "123-45-6789"), ("local_phone", "(650) 555-1212"),
    ]


def test_words_nearby_change_the_score(spark):
    texts = ["4111111111111111", "card 4111111111111111", "order 4111111111111111"]
    rows = spark.createDataFrame(list(enumerate(texts)), "n int, text string").select("n", F.inline(personal_data.spans("text")))
    assert [r.score for r in rows.orderBy("n").collect()] == [0.6, 0.9, 0.5]


def test_running_sums_over_several_runs(spark):
    values = list(range(1, 3001))
    got = spark.createDataFrame([(values,)], "v array<bigint>").select(personal_data.running_sums(F.col("v"))).first()[0]
    assert got == np.cumsum(values).tolist()


@pytest.mark.parametrize(("offsets", "kind"), [
    (np.arange(5, 9000), RunContainer), (np.arange(0, 60_000, 97), ArrayContainer), (np.arange(0, 60_000, 3), BitmapContainer), (np.array([0]), ArrayContainer),
])
def test_boundary_set_selects_from_each_container(offsets, kind):
    assert isinstance(BoundarySet(offsets).containers[0], kind)
    spread = np.concatenate([offsets, offsets + 65_536, offsets + 5 * 65_536])
    held = BoundarySet(spread)
    assert len(held) == len(spread)
    assert [held.select(n) for n in range(len(held))] == spread.tolist()


def test_filling_in_the_middle_cuts_at_line_ends_and_reads_back(spark):
    texts = ["a\nb\nc", "\n\n\n", "\u4e2d\u6587\n\U0001f642\nx", "one line", "with <M> inside\n", "<\n<P\nS>\n>", "", None, "y\n" * 70_000 + "end", "z" * 100_000 + "\nq"] * 4
    docs = spark.createDataFrame([(n, t, "x") for n, t in enumerate(texts)], "doc_id long, text string, output string")
    result = fill_in_middle.fill_in_middle(docs).withColumn("back", fill_in_middle.restored("output", "form"))
    forms = set()
    for r in result.collect():
        text = texts[r.doc_id] or ""
        units = re.findall(r"[^\n]*\n|[^\n]+", text)
        h = [int(sha256(f"7:{r.doc_id}".encode()).hexdigest()[8 * n : 8 * n + 8], 16) for n in range(4)]
        low, high = sorted(x % (len(units) + 1) for x in h[:2])
        prefix, middle, suffix = "".join(units[:low]), "".join(units[low:high]), "".join(units[high:])
        forms.add(r.form)
        assert (r.lines, r.back) == (len(units), text)
        if not text or "<M>" in text:
            assert (r.form, r.output, r.prefix_chars, r.middle_chars) == ("plain", text, None, None)
        else:
            first = f"<S>{suffix}<P>{prefix}" if h[3] % 100 < 50 else f"<P>{prefix}<S>{suffix}"
            assert (r.output, r.prefix_chars, r.middle_chars) == (f"{first}<M>{middle}", len(prefix), len(middle))
    assert forms == {"plain", "psm", "spm"}
    assert fill_in_middle.fill_in_middle(docs.limit(0)).count() == 0
    assert {r.form for r in fill_in_middle.fill_in_middle(docs, cut_percent=0).collect()} == {"plain"}


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def plain_tree(leaves: list[str]) -> tuple[str, list[list[str]]]:
    """Root of a tree, and the digests beside each leaf's path."""
    beside, held, nodes = [[] for _ in leaves], [[n] for n in range(len(leaves))], leaves
    while len(nodes) > 1:
        for n in range(len(nodes)):
            first = n - n % 3
            for leaf in held[n]:
                beside[leaf] += nodes[first:n] + nodes[n + 1 : first + 3]
        held = [sum(held[n : n + 3], []) for n in range(0, len(nodes), 3)]
        nodes = [digest(*nodes[n : n + 3]) for n in range(0, len(nodes), 3)]
    return nodes[0], beside


def plain_manifest(rows: list[tuple]) -> list[tuple]:
    fields = [["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5]] for row in rows]
    leaves = sorted((row[1] is not None, (row[1] or "").encode(), row[0] is not None, row[0] or 0, digest(*f)) for row, f in zip(rows, fields, strict=True))
    sources = {}
    for known, source, has_id, doc_id, leaf in leaves:
        sources.setdefault((known, source), []).append((doc_id if has_id else None, leaf))
    trees = [plain_tree([leaf for _, leaf in held]) for held in sources.values()]
    root, above = plain_tree([t[0] for t in trees])
    return [
        (doc_id, leaf, subroot, root, digest(*own, *top))
        for held, (subroot, beside), top in zip(sources.values(), trees, above, strict=True)
        for (doc_id, leaf), own in zip(held, beside, strict=True)
    ]


@pytest.mark.parametrize("leaves", [4, 4096])
def test_manifest_equals_a_plain_tree(spark, monkeypatch, leaves):
    """Sources of many sizes, null sources and ids, repeated rows, and partitions that hold parts of a source."""
    monkeypatch.setattr(merkle, "LEAVES", leaves)
    monkeypatch.setattr(merkle, "LEVELS", 2)
    rows = [(n, f"s{n % 7 if n % 3 else 0}", "en", 3, f"text {n}\nx", "clash", 1) for n in range(150)]
    rows += [(3, None, None, None, None, None, None), (None, None, "de", 0, "", "x", 2), (900, "\u00e9", "en", 1, "a", "x", 3), (901, "z", "en", 1, "a", "x", 3)]
    rows += [rows[0], rows[0], (7, "s1", "en", 1, "same id", "x", 1)]
    docs = spark.createDataFrame(rows, SCHEMA)
    changed = F.when(F.col("doc_id") % 2 == 0, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text"))
    got = jobs.verified_documents(docs.withColumn("received_text", changed)).collect()
    assert sorted([tuple(r)[:5] for r in got], key=str) == sorted(plain_manifest(rows), key=str)
    for r in got:
        assert r.verified == (r.folded_root == r.root)
        assert r.verified == (r.doc_id is None or r.doc_id % 2 == 1 or r.doc_id == 900)


def test_manifest_of_no_rows_and_of_one(spark):
    docs = spark.createDataFrame([(1, "a", "en", 1, "x", "l", 1)], SCHEMA)
    leaf = merkle.row_digest("doc_id", "text")
    assert merkle.prove(docs.limit(0), leaf).count() == 0
    only = merkle.prove(docs, leaf, keep=["start"]).first()
    assert only.leaf == only.subroot == only.root == digest("1:1", "1:x") and only.proof == [] and only.start == 1
