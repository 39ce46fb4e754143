"""Scans of whole texts against plain Python, on made-up texts and on the odd documents.

All credentials, numbers and addresses here are made up for the test.
"""

import hashlib
import re

import pytest
from pyspark.sql import functions as F

from tradewatch.llm import license_rules, licenses, personal_data, quality_rules, secrets

HEX = "0123456789abcdef" * 2
TEXTS = [
    None,
    "",
    " \n\t",
    f'é😀 Password = "{HEX}" token=abc AKIA{"A1" * 9} AKIAshort {HEX[:24]} {HEX[:23]} api-key:zzzzzzz',
    "secret: token=abcdefg password='aB3dE5gH7jK9mN1pQ3sT5vW7' 550e8400-e29b-41d4-a716-446655440000 aB3dE5gH7jK9mN1pQ3sT5vW7yZ",
    "Mail me@x.example.com, b@c a.b@d.ef@g.hi @x.y me@x..y; 10.0.0.1 1.2.3.4.5.6.7.8 999.1.1.1 4111 1111 1111 1111 4111-1111-1111-1112",
    "+1 (389) 555-5010 later 389-555-5010 and +12 +123456789012345678 ++1 234 5678 😀 +49 30 1234567.",
    "Released under the MIT License. Apache-License, Version 2.0 under the mit license under the mit license CC BY-NC 4.0 Kelvin",
    "This work is licensed under the GNU General Public License, version 3. SPDX-License-Identifier: BSD-3-Clause",
    "\n".join(["same line here again", "", " ", "same line here again", "x | y && #1"] * 6),
    " ".join(f"w{i % 50}" for i in range(140)) + "\x1f\x85\xa0tail",
    " ".join(f"u{i}" for i in range(30)) + " " + " ".join(f"u{i}" for i in range(9)),
    "password=longvalue1 " * 700,
]


def squeezed(spans):
    return hashlib.sha256(",".join(f"{k}:{a}:{b}" for k, a, b in spans).encode()).hexdigest()


def plain_secrets(text):
    text = text or ""
    assign = r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    found = [(m.start(), 0, "assign", m.end()) for m in re.finditer(assign, text) if len(m[2]) >= 6]
    found += [(m.start(), 1, "access", m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    found += [(m.start(), 2, "hex", m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return [(k, a, b) for a, _, k, b in sorted(found)]


def plain_personal(text):
    text = text or ""

    def luhn(d):
        values = [int(c) * (1 + i % 2) for i, c in enumerate(reversed(d))]
        return sum(v - 9 * (v > 9) for v in values) % 10 == 0

    def all_of(kind, pattern, good):
        return [(kind, m.start(), m.end()) for m in re.finditer(pattern, text) if good(m[0])]

    def digits(s):
        return re.sub("[^0-9]", "", s)

    return (
        all_of("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool)
        + all_of("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: all(int(p) <= 255 for p in s.split(".")))
        + all_of("card", r"[0-9]([\x20-]?[0-9])+", lambda s: 16 <= len(digits(s)) <= 19 and luhn(digits(s)))
        + all_of("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 8 <= len(digits(s)) <= 15)
    )


def plain_counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines, seen, dup = text.split("\n"), set(), 0
    for line in lines:
        if re.search(r"[^\x20\x09-\x0D]", line):
            dup += line in seen
            seen.add(line)
    runs = {}
    for i in range(len(words) - 7):
        runs.setdefault(tuple(words[i : i + 8]), []).append(i)
    covered = {j for at in runs.values() if len(at) > 1 for i in at for j in range(i, i + 8)}
    return len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"), dup, len(covered)


def plain_phrases(text):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    found = []
    for phrase, label in (("under the mit license", "mit"), ("apache license version 2", "apache-2"), ("cc by nc", "cc-by-nc")):
        p = phrase.split()
        found += [(i, label) for i in range(len(words)) if words[i : i + len(p)] == p]
    places = [i for i, _ in found]
    return len(words), len(found), min(places, default=None), max(places, default=None), ",".join(sorted({x for _, x in found}))


@pytest.fixture(scope="module")
def tables(spark, data_dir, tmp_path_factory):
    """The made-up texts, with a repeated row and a clashing column, and the odd documents."""
    folder = str(tmp_path_factory.mktemp("scans"))
    rows = [(i, t, "en", "spans") for i, t in enumerate(TEXTS + [TEXTS[3]])]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, secret_spans string").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(0, 1, 0), (3, None, None)], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return [folder, f"{data_dir}/odd"]


def answers(spark, tables, query):
    for folder in tables:
        texts = {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
        found = query(spark, folder).collect()
        assert len(found) == spark.read.parquet(f"{folder}/documents.parquet").count()
        yield from ((texts[r.doc_id], r) for r in found)


def test_secrets(spark, tables):
    for text, row in answers(spark, tables, secrets.document_secrets):
        want = plain_secrets(text)
        assert [row.n_assign, row.n_access, row.n_hex] == [sum(k == kind for k, _, _ in want) for kind in ("assign", "access", "hex")]
        assert row.base_sha256 == squeezed(want), text
        kept = [s for s in row.spans.split(",") if s and not s.startswith("entropy")]
        assert kept == [f"{k}:{a}:{b}" for k, a, b in want]


def test_window_entropy_matches_counting(spark):
    import math
    from collections import Counter

    values = ["a", "abc", HEX, "a" * 30, "0123456789abcdef0000000000000000000000f", "aabbccddeeff00112233445566"]
    rows = spark.createDataFrame([(v,) for v in values], "v string").select("v", secrets.window_entropy(F.col("v"), secrets.HEX_CHARACTERS).alias("e"))
    for v, e in rows.collect():
        w = min(20, len(v))
        plain = max(-sum(n / w * math.log2(n / w) for n in Counter(v[i : i + w]).values()) for i in range(len(v) - w + 1))
        assert e == pytest.approx(plain, abs=1e-9)


def test_random_strings_are_secrets_and_allowed_forms_are_not(spark):
    texts = {"x aB3dE5gH7jK9mN1pQ3sT5vW7yZ y": 1, "550e8400-e29b-41d4-a716-446655440000": 0, "a1a1a1a1a1a1a1a1a1a1a1a1": 0, "your_example_key_1234567890": 0}
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    for r in secrets.find_secrets(docs).collect():
        assert sum(s.kind == "entropy" for s in r.secret_spans) == texts[r.text], r


def test_allowed_parts_dont_hide_what_stands_beside_them(spark):
    """The strings are made up for the test."""
    random = "aB3dE5gH7jK9mN1pQ3sT5vW7"
    texts = {f"EXAMPLE_KEY={random}": 1, f"2024-05-01_{random}": 1, "2024-05-01T10-20-30_2024-05-02": 0, "kQzRtWbXpLmNvCyJhGfDsAeU": 1, "documentGetElementsByClassName": 0,
             "donaudampfschifffahrtsgesellschaft": 0, "record_550e8400-e29b-41d4-a716-446655440000": 0}
    for r in secrets.find_secrets(spark.createDataFrame([(t,) for t in texts], "text string")).collect():
        assert sum(s.kind == "entropy" for s in r.secret_spans) == texts[r.text], r


def test_very_long_strings_and_texts_take_seconds(spark):
    """An embedded image, and a text of made-up secrets, of a megabyte each."""
    import base64
    import random
    import time

    image = base64.b64encode(random.Random(1).randbytes(750_000)).decode()
    many = "é password=abcdefgh1 " * 48_000
    began = time.monotonic()
    got = secrets.redact_documents(spark.createDataFrame([(1, image), (2, many)], "doc_id long, text string").repartition(2))
    assert {r.doc_id: r.text for r in got.collect()} == {1: "[SECRET]", 2: "é [SECRET] " * 48_000}
    assert time.monotonic() - began < 150


def test_redaction_equals_cutting_by_place(spark):
    draw = __import__("random").Random(2)
    rows = []
    for _ in range(200):
        text = "".join(draw.choice("abé€😀 ") for _ in range(draw.randrange(1, 400)))
        places = sorted(sorted(draw.sample(range(len(text) + 1), 2)) for _ in range(draw.choice([0, 1, 5, 150]))) if len(text) > 2 else []
        rows.append((text, places))
    got = spark.createDataFrame(rows, "text string, p array<array<long>>").select("text", "p", secrets.redact(
        F.col("text"), F.transform("p", lambda x: F.struct(x[0].alias("start"), x[1].alias("end")))).alias("safe"))
    for text, places, safe in got.collect():
        at, want = 0, ""
        for start, end in places:
            if start >= at:
                want += text[at:start] + secrets.PLACEHOLDER
            at = max(at, end)
        assert safe == want + text[at:]


def test_columns_with_the_scans_own_names_stay(spark):
    rows = [(1, "token=abcdefg1 under the mit license", "a", "b", "c", "d")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, safe_text string, secret_spans string, found string, row string")
    got = secrets.redact_documents(docs)
    assert got.columns == docs.columns and got.first() == (1, "[SECRET] under the mit license", "a", "b", "c", "d")
    assert licenses.find_licenses(docs).first().found == "c"


def test_redacted_documents(spark):
    rows = [(1, "a password=abcdefgh1 b", 22), (2, None, None), (3, "clean", 5), (4, f"{HEX} token={HEX}", 70)]
    got = secrets.redact_documents(spark.createDataFrame(rows, "doc_id long, text string, n_chars long"))
    assert got.columns == ["doc_id", "text", "n_chars"]
    assert [tuple(r) for r in got.orderBy("doc_id").collect()] == [
        (1, "a [SECRET] b", 12), (2, None, None), (3, "clean", 5), (4, "[SECRET] [SECRET]", 17)
    ]


def test_personal_data(spark, tables):
    for text, row in answers(spark, tables, personal_data.document_personal_data):
        want = plain_personal(text)
        assert [row.n_email, row.n_ip, row.n_card, row.n_phone] == [sum(k == kind for k, _, _ in want) for kind in personal_data.KINDS]
        assert row.base_sha256 == squeezed(want), text
        assert {f"{k}:{a}:{b}" for k, a, b in want} <= set(row.spans.split(",")) | {""}


def test_a_number_written_again_takes_its_twins_label():
    samples = [("+1 (389) 555-5010", 4, -1), ("2026 01 02 1", 0, 4), ("me@x.example", 1, -1), ("4111111111111111", 3, 1)] * 50
    field = personal_data.fit_field(samples)
    text = "+1 (389) 555-5010 or 389-555-5010, not 2026 01 02 1"
    base, added = personal_data.document_spans(text, field)
    assert [text[a:b] for _, a, b in base] == ["+1 (389) 555-5010"]
    assert [(personal_data.KINDS[k], text[a:b]) for k, a, b in added] == [("phone", "389-555-5010")]


def test_a_string_alone_is_judged_too():
    samples = [("me@x.example", 1, -1), ("+1 (389) 555-5010", 4, 1), ("2026 01 02 1", 0, 4)] * 50
    text = "write to root@localhost today"
    base, added = personal_data.document_spans(text, personal_data.fit_field(samples))
    assert (base, [(personal_data.KINDS[k], text[a:b]) for k, a, b in added]) == ([], [("email", "root@localhost")])


def test_far_mentions_take_the_label_too():
    samples = [("+1 (389) 555-5010", 4, -1), ("2026 01 02 1", 0, 4), ("me@x.example", 1, -1), ("4111111111111111", 3, 1)] * 50
    text = "+1 (389) 555-5010" + " or 389-555-5010" * 200
    _, added = personal_data.document_spans(text, personal_data.fit_field(samples))
    assert [(personal_data.KINDS[k], text[a:b]) for k, a, b in added] == [("phone", "389-555-5010")] * 200


def test_a_repeated_string_takes_only_its_share_of_the_sample(spark, monkeypatch):
    rows = [(i, "call +1 (389) 555-5010" if i % 2 else f"mail u{i}@x.example") for i in range(600)]
    monkeypatch.setattr(personal_data, "fit_field", lambda samples: samples)
    drawn = personal_data.learn_field(spark.createDataFrame(rows, "doc_id long, text string"), 200)
    assert len(drawn) == 200 and 60 < sum(node[0] == "+" for node, _, _ in drawn) < 140


def test_long_runs_take_linear_time():
    for text in ("a" * 200_000, "1" * 200_000, "1." * 100_000, "@" * 50_000, "+1" * 50_000, "a@" * 50_000):
        assert len(personal_data.pattern_spans(text)) <= 50_000


def test_quality_counts(spark, tables):
    for text, row in answers(spark, tables, quality_rules.document_verdicts):
        want = plain_counts(text)
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == want, text
        assert row.base_failed == (want[0] < 20 or 100 * want[4] > 30 * want[0])
        assert not (row.base_failed and row.kept)


def test_binomial_tail_matches_plain_sum(spark):
    import math

    cases = [(0, 100), (3, 100), (10, 1000), (49, 1000), (50, 1000), (0, 0), (700, 20000)]
    got = spark.createDataFrame(cases, "k long, n long").select("k", "n", quality_rules.binomial_tail(F.col("k"), F.col("n"), 0.05).alias("p"))
    for k, n, p in got.collect():
        logs = [math.lgamma(n + 1) - math.lgamma(i + 1) - math.lgamma(n - i + 1) + i * math.log(0.05) + (n - i) * math.log(0.95) for i in range(k + 1)]
        assert p == pytest.approx(1.0 if k >= n * 0.05 else sum(map(math.exp, logs)), rel=1e-6)


def test_cutoffs_spare_good_documents_and_need_evidence(spark):
    rows = [("en" if i % 10 else "xx", 100, 500, 5 * (i % 7), 0, 10, 0, 0) for i in range(3000)]
    good = spark.createDataFrame(rows, "lang string, n_words long, word_chars long, n_symbols long, n_marks long, n_lines long, n_dup_lines long, n_repeat_words long")
    got = {r.lang: r for r in quality_rules.safe_cutoffs(good).collect()}
    assert got["en"].symbols_cutoff == pytest.approx(0.07) and got["en"].marks_cutoff == pytest.approx(0.01)
    assert "xx" not in got


def test_licence_phrases(spark, tables):
    for text, row in answers(spark, tables, licenses.document_licenses):
        want = plain_phrases(text)
        assert (row.n_words, row.n_base, row.first_word, row.last_word, row.base_labels) == want, text
        assert set(want[4].split(",")) <= {"", *row.labels.split(",")} and 0 <= row.score <= 1


def test_longer_detections_hide_those_inside(spark):
    texts = {TEXTS[8]: ["gpl-3", "bsd-3-clause"], "the GNU Affero General Public License": ["agpl"], "no licence": [], "MIT License": ["mit"],
             "under the terms of the GNU General Public License as published by the Free Software Foundation, either version 2 of the License, or": ["gpl-2"],
             "see the Microsoft Limited Public License and the Beer-Ware license": ["ms-lpl", "beerware"]}
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    for r in licenses.find_licenses(docs).collect():
        assert [d.label for d in r.detections] == texts[r.text]


def test_rules_are_valid_and_meet_their_keyword():
    for rule in license_rules.rules():
        assert re.compile(rule.pattern) and rule.keyword == rule.keyword.lower()
    assert len(license_rules.rules()) > 200


def spelled_out(pattern, at=0):
    """Texts that a wording matches, with all its alternatives, and where its group ends."""
    found, texts = [], [""]
    while at < len(pattern) and pattern[at] != ")":
        if pattern[at] == "|":
            found, texts, at = found + texts, [""], at + 1
            continue
        some = [pattern[at]]
        if pattern[at] == "(":
            some, at = spelled_out(pattern, at + 1)
        elif pattern[at] == "[":
            some, at = [pattern[at + 1], pattern[pattern.index("]", at) - 1]], pattern.index("]", at)
        at += 1
        if pattern[at : at + 1] == "?":
            some, at = [*some, ""], at + 1
        texts = [t + s for t in texts for s in some]
    return found + texts, at


def test_every_wording_passes_both_filters():
    for line in (license_rules.LICENCES + license_rules.WORDINGS.lstrip()).strip().splitlines():
        *_, keyword, wording = line.split(" | ")
        for text in spelled_out(wording)[0]:
            assert re.fullmatch(wording, text)
            assert keyword in f" {text} " and re.search(licenses.MENTION, f" {text} "), text


def test_empty_tables(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string, lang string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    for query in (secrets.document_secrets, personal_data.document_personal_data, quality_rules.document_verdicts, licenses.document_licenses):
        assert query(spark, str(tmp_path)).collect() == []
