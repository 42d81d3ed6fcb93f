"""Tests for PII and quasi-identifier redaction. All addresses, numbers and names are synthetic."""

import hashlib
import random
import re

import pyarrow.parquet as pq
import pytest

from coverline.llm.queries import personal_data
from coverline.llm.sanitising import sanitise
from tests.llm.corpus import documents, make_random_sentence


def passes_luhn(digits):
    doubled = (int(digit) * (1 + i % 2) for i, digit in enumerate(reversed(digits)))
    return sum(n // 10 + n % 10 for n in doubled) % 10 == 0


def reference_spans(text):
    def extract_digits(value):
        return re.sub("[^0-9]", "", value)

    detectors = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda v: True),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda v: all(int(n) <= 255 for n in v.split(".")),
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda v: 14 <= len(extract_digits(v)) <= 19
            and passes_luhn(extract_digits(v)),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda v: 10 <= len(extract_digits(v)) <= 15,
        ),
    }
    spans = [
        (kind, match.start(), match.end())
        for kind, (pattern, is_valid) in detectors.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def collect_by_doc_id(df):
    return {row.row.doc_id: row for row in df.collect()}


def test_pii_spans_match_reference_regexes(spark):
    rng = random.Random(1)
    parts = "a é 😀 _ @ . - + ( ) 1 25 256 0000000000007".split()
    parts += ["x@y.z", "10.0.0.1", "4111111111111111", "+4930"]
    texts = ["".join(rng.choices([*parts, " ", "\n"], k=25)) for _ in range(400)]
    texts += [
        None,
        "",
        "a@b.c_d@e.f",
        "1.2.3.4.5.6.7.8",
        "4111 1111 1111 1111 7",
        "999.1.1.1.1",
    ]
    actual = collect_by_doc_id(sanitise(documents(spark, texts), min_support=10**6))
    for doc_id, text in enumerate(texts):
        assert list(map(tuple, actual[doc_id].spans)) == reference_spans(text), text
        assert (actual[doc_id].text == text) == (not reference_spans(text))
        assert actual[doc_id].row.spans == "theirs"


def test_quasi_identifiers_are_generalised_or_removed(spark):
    rng = random.Random(2)
    pii_texts = [
        f"😀 {make_random_sentence(rng, 3)} Zanzibar Quokka, mail Kim@example.org"
        for _ in range(4)
    ]
    duplicates = ["Unheardof words near +1 (202) 555-0100"] * 5
    clean_texts = [f"zany {make_random_sentence(rng, 40)} mail" for _ in range(60)]
    actual = collect_by_doc_id(
        sanitise(documents(spark, pii_texts + duplicates + clean_texts))
    )

    assert (
        actual[0].text
        == pii_texts[0].split("Zanzibar")[0] + "zan* <REMOVED>, mail <EMAIL>"
    )
    assert [
        (kind, pii_texts[0][start:end]) for kind, start, end in actual[0].spans
    ] == [
        ("term", "Zanzibar"),
        ("term", "Quokka"),
        ("email", "Kim@example.org"),
    ]
    assert {actual[n].text for n in range(4, 9)} == {"Unheardof words near <PHONE>"}
    assert [actual[9 + n].text for n in range(60)] == clean_texts


@pytest.mark.parametrize(("max_disclosure", "replaced"), [(0.74, True), (0.76, False)])
def test_disclosure_threshold_is_fraction_of_information_content(
    spark, max_disclosure, replaced
):
    # The IP is in 3 of 48 texts and the term in 6, so the term discloses 3 of the IP's 4 bits.
    texts = [f"{n} harbour 10.1.1.1" for n in "abc"] + ["harbour"] * 3 + ["other"] * 42
    actual = collect_by_doc_id(sanitise(documents(spark, texts), max_disclosure))
    assert actual[0].text == ("a <REMOVED> <IP>" if replaced else "a harbour <IP>")
    assert actual[3].text == "harbour"


def test_redacts_quasi_identifiers_of_rare_entities(spark):
    seen_once = ["ask Quillfeather at the harbour, q@example.org"]
    duplicates = ["ask Wrenmoor at +1 (202) 555-0100"] * 2
    seen_twice = ["Zanzibar street 10.1.1.1", "10.1.1.1 at Zanzibar street"]
    clean_texts = ["harbour", *["ask at the zany street"] * 994]
    actual = collect_by_doc_id(
        sanitise(documents(spark, seen_once + duplicates + seen_twice + clean_texts))
    )
    assert [actual[n].text for n in range(1000)] == [
        "ask <REMOVED> at the harbour, <EMAIL>",
        *["ask <REMOVED> at <PHONE>"] * 2,
        "zan* street <IP>",
        "<IP> at zan* street",
        *clean_texts,
    ]
    assert list(map(tuple, actual[0].spans)) == [("term", 4, 16), ("email", 33, 46)]


def test_handles_long_texts_overlapping_spans_and_duplicate_rows(spark):
    addresses = " ".join(f"u{n}@example.org" for n in range(5000))
    texts = [
        "a" * 300_000 + " @ " + "7" * 300_000 + " 10.0.0.1",
        "x@y" + ".z" * 50_000,
        addresses,
    ]
    texts += ["call +3782 822463 10005 now"] * 2
    rows = sanitise(documents(spark, texts, ids=[0, 1, 2, None, None])).collect()
    assert sorted(row.text for row in rows) == sorted(
        [
            texts[0][:-8] + "<IP>",
            "<EMAIL>",
            " ".join(["<EMAIL>"] * 5000),
            *["call <PHONE> now"] * 2,
        ]
    )
    overlapping_spans = next(row.spans for row in rows if row.row.doc_id is None)
    assert list(map(tuple, overlapping_spans)) == [("phone", 5, 23), ("card", 6, 23)]


def test_empty_input(spark):
    assert sanitise(documents(spark, [])).collect() == []


def test_query_hashes_spans_per_document_without_python_udfs(spark, medium):
    result_df = personal_data(spark, medium)
    actual = {row.doc_id: row for row in result_df.collect()}
    input_rows = pq.read_table(f"{medium}/documents.parquet").to_pylist()
    assert len(actual) == len(input_rows)
    for document in input_rows:
        spans = reference_spans(document["text"])
        serialised = ",".join(":".join(map(str, span)) for span in spans)
        row = actual[document["doc_id"]]
        assert row.base_sha256 == hashlib.sha256(serialised.encode()).hexdigest()
        assert row.n_card == sum(kind == "card" for kind, _, _ in spans)
        assert (
            ",".join(s for s in row.spans.split(",") if not s.startswith("term"))
            == serialised
        )
    assert not re.search(
        "Python|Arrow", result_df._jdf.queryExecution().executedPlan().toString()
    )
