"""Tests for file license detection. All repositories and authors are fictional."""

import math
import os
import re
from collections import Counter

import pytest
import regex

from keyloom.llm import license_matching, licenses, queries
from keyloom.llm.license_templates import (
    ALL_RIGHTS_RESERVED,
    get_builtin_templates,
    load_full_texts,
    get_standard_headers,
)
from tests.llm.samples import collect_by_id, replace_random_words, prose

FILES_SCHEMA = "doc_id long, repo string, path string, text string"
TEMPLATES_SCHEMA = "license string, text string"
MIT = "Released under the MIT License."
APACHE = "Licensed under the Apache License, Version 2.0."
LICENSE_TEXTS = dict(reversed(load_full_texts()))


def scan_files(frame, files, *columns, **options):
    files_df = frame(
        [(doc_id, *file) for doc_id, file in enumerate(files)], FILES_SCHEMA
    )
    results_by_id = collect_by_id(licenses.scan_licenses(files_df, **options), *columns)
    return [results_by_id[doc_id] for doc_id in range(len(files))]


def format_as_comment(text):
    return "".join(f"# {line.strip()}\n" for line in text.split("\n"))


class DenseMatcher:
    """Reference license matcher that compares full TF-IDF vectors, one text at a time."""

    def __init__(self, templates):
        self.licenses = len(dict(templates))
        self.frequency = Counter(
            t
            for _, t in {
                (name, t) for name, text in templates for t in self.terms(text)
            }
        )
        self.templates = []
        for name, text in templates:
            paragraphs = [
                part
                for part in regex.split(license_matching.PARAGRAPH_BREAK_PATTERN, text)
                if re.search(r"\w", part)
            ]
            self.templates.append(
                (
                    name,
                    self.vector(text),
                    self.wording(paragraphs[0]),
                    len(paragraphs) == 1,
                )
            )

    def wording(self, text):
        return f" {' '.join(self.words(text))} ".lower()

    def words(self, text):
        tokens = regex.findall(
            license_matching.WORD_PATTERN,
            regex.sub(license_matching.NOISE_PATTERN, " ", text),
        )
        return [
            word for word in tokens if word.lower() not in license_matching.STOP_WORDS
        ]

    def terms(self, text):
        tokens = [word.lower() for word in self.words(text)]
        return Counter([*tokens, *zip(tokens, tokens[1:])])

    def vector(self, text):
        weights = {
            term: (1 + math.log(count))
            * (1 + math.log((1 + self.licenses) / (1 + self.frequency[term])))
            for term, count in self.terms(text).items()
        }
        norm = math.hypot(*weights.values())
        return {term: weight / norm for term, weight in weights.items()}

    def match(self, text):
        text_vector = self.vector(text)
        normalized_text = self.wording(text)
        matches = []
        for name, vector, first_paragraph, is_single_paragraph in self.templates:
            cosine = sum(
                vector[term] * text_vector[term]
                for term in text_vector.keys() & vector.keys()
            )
            coverage = sum(
                vector[term] ** 2 for term in text_vector.keys() & vector.keys()
            )
            if (
                first_paragraph in normalized_text
                and coverage >= 0.85
                and (cosine >= 0.8 or not is_single_paragraph)
            ):
                matches.append((cosine, name, vector))
        unmatched_terms, coverage_by_license = set(text_vector), Counter()
        for _, name, vector in sorted(
            matches, key=lambda match: match[:2], reverse=True
        ):
            coverage_by_license[name] += sum(
                vector[term] ** 2 for term in unmatched_terms & vector.keys()
            )
            unmatched_terms -= vector.keys()
        content_words = set(filter(str.islower, self.words(text))) - set(
            license_matching.ATTRIBUTION_WORDS
        )
        names = {
            name for name in coverage_by_license if coverage_by_license[name] >= 0.3
        }
        if not matches or len(content_words & unmatched_terms) > 2 + 0.005 * len(
            content_words
        ):
            names.add("NOASSERTION")
        return names, max((match[0] for match in matches), default=None)


def test_detects_notices_anywhere_in_file(frame):
    code = "\n".join(prose(line, 8) for line in range(20_000))
    cases = {
        f"{code}\n{MIT}\n{code}": "MIT",
        f"{APACHE}\r\n{prose(0, 500)}": "Apache-2.0",
        "text\nThis work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
        "// SPDX-License-Identifier: LGPL-2.1\nint x;": "LGPL-2.1",
        "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        f"{prose(1, 50)}. Licensed under CC BY 4.0. {prose(2, 50)}": "CC-BY-4.0",
        "All rights reserved.": ALL_RIGHTS_RESERVED,
        f"Copyright 2020 Zorblat. All rights reserved.\n{MIT}": "MIT",
        "They lost their driving license and the rights to the car.": None,
        "Ask the MIT library for permission.": None,
        "": None,
        None: None,
    }
    headers = [
        *get_standard_headers(),
        *(
            (name, LICENSE_TEXTS[name])
            for name in ("BSD-2-Clause", "BSD-3-Clause", "ISC", "MIT")
        ),
    ]
    cases |= {
        format_as_comment(f"Copyright 2021 Zorblat\n\n{header}") + prose(3, 30): name
        for name, header in headers
    }
    assert scan_files(
        frame, [("repo", "file.py", text) for text in cases], "license"
    ) == list(cases.values())


def test_unknown_notices_block_inheritance_and_or_expressions_are_preserved(frame):
    cc_notice = "This work is licensed under a Creative Commons Attribution-{} 4.0 International License."
    cases = {
        "code": "ISC",
        cc_notice.format("NoDerivatives"): "CC-BY-ND-4.0",
        cc_notice.format("NoRobots"): "NOASSERTION",
        "# SPDX-License-Identifier: BUSL-1.1": "NOASSERTION",
        "# SPDX-License-Identifier:\ncode": "NOASSERTION",
        "/* SPDX-License-Identifier: MIT OR Apache-2.0 */": "MIT OR Apache-2.0",
        "<!-- SPDX-License-Identifier: (mit or BUSL-1.1) -->": "MIT OR NOASSERTION",
        "// SPDX-License-Identifier: GPL-2.0-or-later WITH Zorblat-note": "GPL-2.0-or-later WITH Zorblat-note",
        "// SPDX-License-Identifier: (MIT OR ISC) AND (GPL-3.0+ OR 0BSD)": "(MIT OR ISC) AND (GPL-3.0+ OR 0BSD)",
        f"// SPDX-License-Identifier: MIT OR ISC\n// {APACHE}": "(MIT OR ISC) AND Apache-2.0",
        "Licensed under either the MIT license or the Apache License 2.0, at your option.": "Apache-2.0 OR MIT",
        "# Zorblat is distributed under the GPLv3 license\n# Written by Quenwick": "GPL-3.0",
        "This source code is licensed under the MIT license found in the\n * root of this tree.": "MIT",
        "Licensed under the MIT License with the Commons Clause.": "NOASSERTION",
        "Released under the Zorblat Community License.": "NOASSERTION",
        "Licensed under the Apache License, Version 1.1.": "NOASSERTION",
        "Permission is hereby granted to students to read this file.": "NOASSERTION",
    }
    files = [
        ("repo", "LICENSE", LICENSE_TEXTS["ISC"]),
        *(("repo", "src/file.c", text) for text in cases),
    ]
    assert (
        dict(zip(cases, scan_files(frame, files, "license")[1:], strict=True)) == cases
    )


def test_license_files_match_only_licenses_they_contain(frame):
    cases = {
        f"Copyright (c) 2020 Zorblat Inc.\nAll rights reserved.\n\n{text}": name
        for name, text in load_full_texts()
    }
    cases |= {
        f"Copyright (c) 2008-present the zorblat developers and other helpers\n\n{LICENSE_TEXTS['MIT']}": "MIT",
        " ".join(LICENSE_TEXTS["GPL-2.0"].split()): "GPL-2.0",
        LICENSE_TEXTS["BSD-3-Clause"].replace(
            "the copyright holder", "Zorblat Inc."
        ): "BSD-3-Clause",
        f"{LICENSE_TEXTS['MIT']}\n\n-----\n\n{LICENSE_TEXTS['Apache-2.0']}": "Apache-2.0 AND MIT",
        f"{LICENSE_TEXTS['MIT']}\n\nThe Software may not be used for commercial purposes.": "MIT AND NOASSERTION",
        LICENSE_TEXTS["MIT"].replace(
            "sublicense, and/or sell", "and sublicense"
        ): "NOASSERTION",
        re.sub(
            "(?i)GNU General", "GNU Zorblat General", LICENSE_TEXTS["GPL-3.0"]
        ): "NOASSERTION",
        f"You may only read this.\n\nAfter four years it is {APACHE}": "NOASSERTION",
    }
    assert scan_files(
        frame, [(None, "LICENSE", text) for text in cases], "license"
    ) == list(cases.values())


@pytest.mark.parametrize("half", [0, 1])
def test_license_without_template_does_not_match_similar_license(frame, half):
    held_out = [
        name for name in sorted(LICENSE_TEXTS) if len(LICENSE_TEXTS[name]) > 5000
    ][half::2]
    templates = frame(
        [pair for pair in get_builtin_templates() if pair[0] not in held_out],
        TEMPLATES_SCHEMA,
    )
    actual = scan_files(
        frame,
        [(None, "COPYING", LICENSE_TEXTS[name]) for name in held_out],
        "license",
        templates=templates,
    )
    assert actual == ["NOASSERTION"] * len(held_out)


def test_files_inherit_from_their_nearest_ancestor_only(frame):
    cases = [
        (("a", "LICENSE", MIT), ("MIT", "license_file", 0)),
        (("a", "src/deep/er/main.py", "code"), ("MIT", "inherited", 0)),
        (("a", "vendor/COPYING.txt", APACHE), ("Apache-2.0", "license_file", 2)),
        (("a", "./vendor//lib/x.c", None), ("Apache-2.0", "inherited", 2)),
        (("a", "vendor2/y.c", ""), ("MIT", "inherited", 0)),
        (("a", "vendor/own.c", f"// {MIT}"), ("MIT", "header", 5)),
        (
            ("a", "closed/LICENSE.md", "Ask our lawyers."),
            ("NOASSERTION", "license_file", 6),
        ),
        (("a", "closed/z.c", "code"), ("NOASSERTION", "inherited", 6)),
        (("a", "src/license.py", "code"), ("MIT", "inherited", 0)),
        (("b", "src/main.py", "code"), (None, None, None)),
        (("b", "dual/LICENSE-MIT", MIT), ("MIT", "license_file", 10)),
        (("b", "dual/LICENSE-APACHE", APACHE), ("Apache-2.0", "license_file", 11)),
        (("b", "dual/lib.rs", "code"), ("Apache-2.0 AND MIT", "inherited", 10)),
        (("a", None, "code"), (None, None, None)),
        ((None, "LICENSE", MIT), ("MIT", "license_file", 14)),
        ((None, "main.py", "code"), (None, None, None)),
        (("a", "", "code"), ("MIT", "inherited", 0)),
    ]
    files, expected = zip(*cases, strict=True)
    assert scan_files(frame, files, "license", "origin", "license_doc_id") == list(
        expected
    )


def test_nested_edited_licenses_agree_with_reference_matching_and_inheritance(frame):
    templates = get_builtin_templates()
    texts = [
        replace_random_words(text, seed, len(text.split()) // 200 * (seed % 4))
        for seed, (_, text) in enumerate(templates)
    ]
    texts += [
        f"{first}\n\n{second}"
        for first, second in zip(texts[:12], texts[3:15], strict=True)
    ]
    directories = ["/".join(f"{i:b}") for i in range(2 * len(texts))]
    files = [
        ("repo", f"{directories[i * 7 % 150]}/LICENSE-{i}", text)
        for i, text in enumerate(texts)
    ]
    matches = list(map(DenseMatcher(templates).match, texts))
    licenses_by_dir = {}
    for (_, path, _), (names, _) in zip(files, matches, strict=True):
        licenses_by_dir.setdefault(os.path.dirname(path), set()).update(names)

    def get_inherited_licenses(directory):
        return licenses_by_dir.get(directory) or (
            get_inherited_licenses(os.path.dirname(directory)) if directory else ()
        )

    actual = scan_files(
        frame,
        files + [("repo", f"{directory}/main.c", "code") for directory in directories],
        "license",
        "cosine",
    )
    expected = [
        *(names for names, _ in matches),
        *map(get_inherited_licenses, directories),
    ]
    assert [name for name, _ in actual] == [
        " AND ".join(sorted(names)) or None for names in expected
    ]
    assert [cosine for _, cosine in actual[: len(files)]] == pytest.approx(
        [cosine for _, cosine in matches]
    )


def test_query_detects_notices_in_all_stored_documents(
    spark, tables_folder, stored_texts
):
    license_by_notice = {
        MIT: "MIT",
        APACHE: "Apache-2.0",
        "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
        "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "All rights reserved.": ALL_RIGHTS_RESERVED,
    }
    actual = collect_by_id(queries.stated_licenses(spark, tables_folder), "license")
    assert actual.keys() == stored_texts.keys() and set(
        license_by_notice.values()
    ) <= set(actual.values())
    for doc_id, text in stored_texts.items():
        declared_licenses = [
            license_by_notice[line]
            for line in text.split("\n")
            if line in license_by_notice
        ]
        if declared_licenses or not re.search("(?i)licen|rights", text):
            assert actual[doc_id] == next(iter(declared_licenses), None)
