import random
import re
import textwrap
from itertools import pairwise

import pytest

from innledger.llm.license_texts import FULL_TEXTS
from innledger.llm.licenses import scan_licenses
from tests.llm.support import make_documents, get_physical_plan, generate_text
from tests.support import tuples


def dice_coefficient(left, right):
    left = set(pairwise(left.split()))
    right = set(pairwise(right.split()))
    return 2 * len(left & right) / (len(left) + len(right))


@pytest.mark.parametrize(
    "layout",
    ["{}", f"{generate_text(900, 600)}. {{}}! {generate_text(901, 600)}"],
    ids=len,
)
@pytest.mark.parametrize("min_dice", [0.5, 0.8])
def test_candidate_pruning_has_no_false_negatives(spark, min_dice, layout):
    rng = random.Random(1)
    templates = [
        (f"T{num_words}", generate_text(num_words, num_words))
        for num_words in (2, 3, 5, 9, 16, 40, 41, 99)
    ]
    texts = []
    for seed in range(400):
        words = rng.choice(templates)[1].split()
        prefix = (
            words[: rng.randint(len(words) // 4 + 1, len(words))] if seed % 2 else words
        )
        num_extra_words = 0 if seed % 4 == 1 else rng.randint(0, 2 * len(words))
        texts.append(" ".join([*prefix, generate_text(100 + seed, num_extra_words)]))
    expected = []
    for doc_id, text in enumerate(texts):
        score, name = max(
            (dice_coefficient(text, template_text), name)
            for name, template_text in templates
        )
        expected.append(
            (doc_id, name, score) if score >= min_dice else (doc_id, None, None)
        )
    docs = make_documents(spark, enumerate(map(layout.format, texts)))
    result = scan_licenses(docs, templates, min_dice)
    assert tuples(result, "doc_id", "license", "dice") == expected


def test_identifies_licenses_regardless_of_formatting(spark):
    cases = [
        ("MIT", "RELEASED under the MIT licence!"),
        ("CC-BY-NC-4.0", "Copyright (c) 2020 Someone. Licensed under CC BY-NC 4.0."),
        (
            "GPL-2.0",
            "This work is licensed under the GNU General Public License, version 2.",
        ),
        ("Apache-2.0", "// SPDX-License-Identifier: Apache-2.0"),
        (
            "MIT",
            "A small tool for big jobs. Released under the MIT License. Write to us for more.",
        ),
        (
            "ISC",
            "Licensed under the ISC License. Write to us if you would like to know more.",
        ),
        (
            "MPL-2.0",
            "It is free. Licensed under the Mozilla\nPublic License, Version 2.0. Try it.",
        ),
        (None, "He was not licensed under the rules of the club, and knew it."),
    ]
    for name, text in FULL_TEXTS.items():
        unwrapped = "\n".join(
            " ".join(part.split()) for part in re.split(r"\n\n+", text)
        )
        commented = textwrap.indent(
            f"\nCopyright 2020 Someone\n\n{text}\n\n", "# ", bool
        )
        cases += [
            (name, variant)
            for variant in (unwrapped, commented, " ".join(text.split()))
        ]
    rows = [
        (n, f"{generate_text(n, 300)}\n{text}\n{generate_text(n, 9)}")
        for n, (_, text) in enumerate(cases)
    ]
    result = scan_licenses(make_documents(spark, rows))
    assert tuples(result, "doc_id", "license") == [
        (n, name) for n, (name, _) in enumerate(cases)
    ]
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop", get_physical_plan(result)
    )


def test_handles_edge_case_rows(spark):
    mit = "Released under the MIT License."
    isc = "Licensed under the ISC License."
    rows = [
        (None, isc),
        (1, None),
        (2, ""),
        (3, "\n!\n"),
        *[(4, f"{mit}\n{isc}\n{mit}")] * 2,
    ]
    rows.append((5, f"{generate_text(1, 100_000)}\n{mit}"))
    assert tuples(
        scan_licenses(make_documents(spark, rows, ["license", "band", "size"]))
    ) == [
        (None, "ISC", 1.0, ["ISC"]),
        *((doc_id, None, None, []) for doc_id in (1, 2, 3)),
        (4, "ISC", 1.0, ["ISC", "MIT"]),
        (5, "MIT", 1.0, ["MIT"]),
    ]
    assert scan_licenses(make_documents(spark, [])).collect() == []
