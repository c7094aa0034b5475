"""The reworded and restricted licenses in this module are synthetic test data."""

import random
import textwrap
from functools import cache
from itertools import product

import pytest

from coterie.llm import license_templates as wordings
from coterie.llm.license_templates import TEMPLATES, Template
from coterie.llm.licenses import Scanner, align, scan_licenses
from coterie.llm.queries import license_notices
from tests.folders import to_multiset
from tests.llm.corpora import (
    LANGUAGES,
    make_document,
    replace_random_words,
    make_edge_case_documents,
    generate_text,
)

PASSAGES = {
    passage.license: Template(*(" ".join(part.split()) for part in passage))
    for passage in wordings.PASSAGE_TEMPLATES
}
MIT = PASSAGES["MIT"]
NONCOMMERCIAL_CLAUSE = "The Software may not be used for any commercial purpose."

SAMPLE_NOTICES = {
    "Released under the MIT License.": "MIT",
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "All rights reserved.": "LicenseRef-All-Rights-Reserved",
}


class ExhaustiveScanner(Scanner):
    """Reference scanner that aligns every template with the full text, skipping cue, window and compression prefilters."""

    def blocks(self, text):
        return [[0, len(text)]]

    def winners(self, words):
        return (
            (slice(0, len(words)), index, 0) for index in range(len(self.templates))
        )


@pytest.fixture(scope="module")
def scanner():
    return Scanner()


def summary(findings):
    return [(finding.license, finding.differences) for finding in findings]


def test_detects_every_template_as_wrapped_comment_in_multilingual_text(scanner):
    for seed, template in enumerate(TEMPLATES):
        comment = textwrap.indent(
            textwrap.fill(" ".join(template.text.upper().split()), 50), " * "
        )
        for lang in LANGUAGES:
            prefix = generate_text(seed, lang=lang)
            findings = scanner.scan(
                f"{prefix}\n{comment}\n{generate_text(-seed - 1, lang=lang)}"
            )
            assert summary(findings) == [(template.license, "")], template
            assert (findings[0].start, findings[0].agreement) == (len(prefix) + 4, 1)


def test_matching_template_has_highest_compression_savings(scanner):
    savings = scanner.savings(
        PASSAGES["ISC"].core.lower().replace(",", "").split(), range(len(TEMPLATES))
    )
    assert TEMPLATES[savings.index(max(savings))].license == "ISC"


def test_local_alignment_is_optimal():
    @cache
    def compute_best_score(a, b):
        if not a or not b:
            return 0
        return max(
            0,
            compute_best_score(a[1:], b) - 1,
            compute_best_score(a, b[1:]) - 1,
            (2 + compute_best_score(a[1:], b[1:])) * (a[0] == b[0]),
        )

    rng = random.Random(0)
    for _ in range(200):
        a, b = ("".join(rng.choices("abcd", k=rng.randrange(1, 12))) for _ in range(2))
        score, pairs = align(a, b)
        assert score == max(
            compute_best_score(a[i:], b[j:])
            for i, j in product(range(len(a)), range(len(b)))
        )
        assert all(a[i] == b[j] for i, j in pairs)
        assert not pairs or score == 4 * len(pairs) - 2 - (
            sum(pairs[-1]) - sum(pairs[0])
        )


def test_scan_matches_exhaustive_scanner(scanner):
    rng = random.Random(0)
    exhaustive_scanner = ExhaustiveScanner()
    n_findings = 0
    for seed in range(40):
        passages = [
            replace_random_words(passage.text, seed, rng.randrange(4))
            for passage in rng.sample(list(PASSAGES.values()), 2)
        ]
        parts = [
            *passages,
            *(template.core for template in rng.sample(TEMPLATES, 4)),
            NONCOMMERCIAL_CLAUSE,
            generate_text(seed, 300),
        ]
        text = "\n".join(rng.sample(parts, len(parts)))
        findings = [finding._replace(saved_bytes=0) for finding in scanner.scan(text)]
        assert findings == exhaustive_scanner.scan(text)
        n_findings += len(findings)
    assert n_findings > 200


@pytest.mark.parametrize(
    ("text", "license", "differences"),
    [
        (MIT.text.replace("any person", "anyone"), "MIT", "[-any person-] {+anyone+}"),
        (MIT.text.replace("publish,", "publish, print,"), "MIT", "{+print+}"),
        (
            f"{MIT.text}\n\n{NONCOMMERCIAL_CLAUSE} Thanks to all.",
            "MIT",
            f"{{+{NONCOMMERCIAL_CLAUSE[:-1].lower()}+}}",
        ),
        (
            MIT.text.replace("e. THE", "e. Use it for Good, not Evil. THE"),
            "MIT",
            "{+use it for good not evil+}",
        ),
        (f"{MIT.text}\nNo news came that day.", "MIT", ""),
        (
            PASSAGES["BSD-3-Clause"].text.replace(
                "Redistributions", "1. Redistributions"
            ),
            "BSD-3-Clause",
            "",
        ),
        (
            "Released under the MIT License, for teaching only. Enjoy!",
            "MIT",
            "{+for teaching only+}",
        ),
        ("SPDX-License-Identifier: MIT-0", "MIT-0", ""),
        ("SPDX-License-Identifier: GPL-2.0-or-later", "GPL-2.0-or-later", ""),
        ("SPDX-License-Identifier: MIT AND Proprietary", "MIT", "{+and proprietary+}"),
        ("# Do not edit\n# License: MIT", "MIT", ""),
        ("The license is short. License: MIT", "MIT", ""),
        ("Licensed under the GPLv3.", "GPL-3.0", ""),
        ("Licensed under the GPLv2 or later.", "GPL-2.0", "{+or later+}"),
        ("It is not under the MIT License but under the ISC License.", "ISC", ""),
    ],
    ids=lambda value: value[-30:],
)
def test_reports_notice_with_differences_from_template(
    scanner, text, license, differences
):
    findings = scanner.scan(text)
    assert summary(findings) == [(license, differences)] and (
        findings[0].agreement == 1
    ) == (not differences)


def test_grant_with_modified_conditions_is_not_an_exact_match(scanner):
    (finding,) = scanner.scan(f"{MIT.core} {NONCOMMERCIAL_CLAUSE}")
    assert finding.license == "MIT" and finding.agreement < 0.5
    assert "copyright notice" in finding.differences and finding.differences.endswith(
        "any commercial purpose+}"
    )
    (finding,) = scanner.scan(PASSAGES["BSD-4-Clause"].core)
    assert finding.license == "BSD-4-Clause" and finding.differences.startswith(
        "[-this software is provided"
    )


@pytest.mark.parametrize(
    "text",
    [
        "A driving license is needed; the copyright talk is at MIT.",
        "Eine License mit vielen Regeln.",
        "Licensed under the GNU General Public License, version 4.",
        "SPDX-License-Identifier: MIT-Modern-Variant",
        "This is not released under the MIT License.",
        "This code is not made available under the MIT License.",
        "# The fonts aren't, whatever the site says,\n# under the MIT License.",
        MIT.text.replace("is hereby granted", "is not granted"),
    ],
    ids=lambda text: text[:40],
)
def test_near_misses_are_not_reported(scanner, text):
    assert scanner.scan(text) == []


def test_ties_are_broken_by_template_order():
    tied_templates = [Template(name, "under the Twin License") for name in "ab"]
    assert [
        Scanner(templates).scan("under the Twin License")[0].license
        for templates in (tied_templates, tied_templates[::-1])
    ] == ["a", "b"]


def test_detects_every_notice_in_long_block(scanner):
    findings = scanner.scan(" ".join(40 * list(SAMPLE_NOTICES)))
    assert [finding.license for finding in findings] == 40 * list(
        SAMPLE_NOTICES.values()
    )
    findings = scanner.scan(
        "\n".join(passage.text for passage in 2 * list(PASSAGES.values()))
    )
    assert summary(findings) == 2 * [(license, "") for license in PASSAGES]


def test_sample_matches_substring_search(spark, sample_dir, sample):
    expected = []
    for doc_id, text, *_ in sample("documents"):
        licenses = [
            license
            for notice, license in SAMPLE_NOTICES.items()
            for _ in range(text.count(notice))
        ]
        expected += [(doc_id, license) for license in licenses or [None]]
    assert to_multiset(
        license_notices(spark, sample_dir).select("doc_id", "license")
    ) == to_multiset(expected)


def test_edge_cases_and_notice_at_end_of_long_text(table):
    text = f"😀 İ {generate_text(0, 100_000)} under the MIT License"
    result_df = scan_licenses(
        table(
            [
                *make_edge_case_documents(),
                make_document(1, text),
                make_document(1, text),
            ]
        )
    )
    expected = [
        (row[0], None, None, None) for row in make_edge_case_documents()
    ] + 2 * [(1, "MIT", len(text) - 21, len(text))]
    assert to_multiset(
        result_df.select("doc_id", "license", "start", "end")
    ) == to_multiset(expected)
    assert scan_licenses(table([])).collect() == []
