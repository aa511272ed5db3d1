import pytest
import regex

from spokehouse.llm import license_scan
from spokehouse.llm.license_scan import BandingConfig, scan
from spokehouse.llm.license_templates import TEMPLATES, Template
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    replace_random_words,
    make_docs_df,
    sort_rows,
    generate_prose,
    with_clashing_columns,
)


def shingles(text):
    words = regex.findall(r"[\p{L}\p{N}]+", (text or "").lower())
    return list(zip(words, words[1:], words[2:]))


def reference_license_scan(rows):
    for doc_id, text in set(rows):
        doc_shingles = shingles(text)
        for template in TEMPLATES:
            template_shingles = set(shingles(template.text))
            if (
                containment := len(template_shingles.intersection(doc_shingles))
                / len(template_shingles)
            ) >= 0.8:
                positions = [
                    i
                    for i, shingle in enumerate(doc_shingles)
                    if shingle in template_shingles
                ]
                yield doc_id, *template[:3], containment, positions[0], positions[
                    -1
                ] + 2


def test_scan_matches_brute_force_reference(spark):
    license_texts = [
        f"{generate_prose(seed, 20 + seed)}\n{template.text}\n{generate_prose(seed + 1, 30)}"
        for seed, template in enumerate(TEMPLATES)
    ]
    edited_texts = [
        replace_random_words(template.text, seed, 1 + seed % 3)
        for seed, template in enumerate(TEMPLATES)
    ]
    license_texts += [text.upper().replace(" ", "\n * ") for text in edited_texts]
    license_texts += [
        "All rights reserved",
        f"{generate_prose(9, 30_000)} All rights reserved.",
    ]
    rows = (
        EDGE_CASE_ROWS
        + list(enumerate(license_texts, 100))
        + [(None, license_texts[0]), (100, license_texts[0])]
    )
    expected = list(reference_license_scan(rows))
    assert len(expected) > len(TEMPLATES) + 10
    actual = scan(with_clashing_columns(make_docs_df(spark, rows))).drop("closest")
    assert sort_rows(actual.collect()) == sort_rows(expected)


def test_flags_closest_license_in_family(spark):
    notice = next(
        template.text
        for template in TEMPLATES
        if (template.license, template.wording) == ("GPL-3.0", "notice")
    )
    closest_flags = {
        row.license: row.closest
        for row in scan(make_docs_df(spark, [(1, notice)])).collect()
    }
    assert (
        closest_flags.pop("GPL-3.0")
        and "GPL-2.0" in closest_flags
        and not any(closest_flags.values())
    )


def test_matches_templates_across_multiple_passes(spark, monkeypatch):
    monkeypatch.setattr(license_scan, "_TEMPLATE_CHARS_PER_PASS", 40)
    # Synthetic licenses for this test.
    templates = [
        Template(name, name, "notice", f"Shared under the {name} terms only")
        for name in ("Red", "Blue")
    ]
    docs = make_docs_df(
        spark,
        [(1, templates[0].text), (2, templates[1].text), (3, "Shared under the terms")],
    )
    actual = scan(docs, templates, banding=BandingConfig(rows=2)).select(
        "doc_id", "license"
    )
    assert sort_rows(actual.collect()) == [(1, "Red"), (2, "Blue")]


@pytest.mark.parametrize(
    "banding", [BandingConfig(), BandingConfig(window=6, rows=2, miss_chance=1e-6)]
)
def test_band_count_meets_false_negative_bound(banding):
    assert (1 - banding.window**-banding.rows) ** banding.bands <= banding.miss_chance


def test_empty_input_produces_no_matches(spark):
    assert scan(make_docs_df(spark, [])).collect() == []
