import random
import re
from re import _parser

from coverbook.llm.license_signatures import SIGNATURES, SignatureType, Signature
from coverbook.llm.licenses import scan_licenses
from tests.compare import as_dict
from tests.llm.corpora import make_df, edge_case_rows, with_colliding_columns

# Synthetic license notices and their expected labels after suppression.
LICENSE_NOTICES = {
    "Released under the MIT License.": ["mit"],
    "Licensed under the Apache License, Version 2.0.": ["apache-2"],
    "Licensed under CC BY-NC 4.0.": ["cc-by-nc-4.0"],
    "See https://creativecommons.org/licenses/by-nc-sa/3.0/": ["cc-by-nc-sa-3.0"],
    "Creative Commons Attribution-ShareAlike": ["cc-by-sa"],
    "This work is licensed under the GNU General Public License, version 3.": [
        "gpl-3.0"
    ],
    "the GNU Lesser General Public License, version 3": ["lgpl-3.0"],
    "GNU Affero General Public License": ["agpl"],
    "// SPDX-License-Identifier: GPL-2.0-or-later WITH Linux-syscall-note": [
        "gpl-2.0-or-later",
        "linux-syscall-note",
    ],
    "LGPLv2.1 or the BSD 3-Clause License": ["bsd-3-clause", "lgpl-2.1"],
    "Copyright (c) 2021 Somebody. TOUS DROITS RÉSERVÉS": [
        "all-rights-reserved",
        "copyright",
    ],
    "Er kam mit dem Zug; the apache flew by; a licence to fish; accc by nc": [],
}


def example(pattern: _parser.SubPattern, rng: random.Random) -> str:
    """Generate a random string that matches a parsed regex."""
    generators = {
        "LITERAL": chr,
        "RANGE": lambda bounds: chr(rng.randint(*bounds)),
        "IN": lambda members: example([rng.choice(members)], rng),
        "BRANCH": lambda branch: example(rng.choice(branch[1]), rng),
        "MAX_REPEAT": lambda repeat: example(repeat[2], rng)
        * (repeat[1] > 1 or rng.randint(*repeat[:2])),
        "ANY": lambda _: "x",
        "ASSERT_NOT": lambda _: "",
    }
    return "".join(generators[opcode.name](argument) for opcode, argument in pattern)


def test_keyword_prefilter_has_no_false_negatives():
    rng = random.Random(0)
    for signature in SIGNATURES:
        for text in {example(_parser.parse(signature.pattern), rng) for _ in range(40)}:
            assert re.fullmatch(signature.pattern, text)
            assert set(signature.keywords) & set(text.split()), (signature, text)


def test_every_signature_matches_its_generated_example(spark):
    texts = [
        example(_parser.parse(signature.pattern), random.Random(1))
        for signature in SIGNATURES
    ]
    rows = scan_licenses(
        make_df(
            spark, [(doc_id, f"Née: ({text}).") for doc_id, text in enumerate(texts)]
        )
    ).collect()
    assert len(rows) > 300
    assert all(
        (1, row.doc_id)
        in {(match.first_word, match.signature) for match in row.detections}
        for row in rows
    )


def test_returns_most_specific_license(spark):
    labels = as_dict(
        scan_licenses(make_df(spark, list(enumerate(LICENSE_NOTICES)))),
        "doc_id",
        "labels",
    )
    assert {
        text: labels[doc_id] for doc_id, text in enumerate(LICENSE_NOTICES)
    } == LICENSE_NOTICES


def test_suppression_matches_brute_force(spark):
    rng = random.Random(2)
    phrases = [" ".join(rng.choices("abc", k=rng.randint(1, 4))) for _ in range(14)]
    rules = [
        Signature(str(n), rng.choice(list(SignatureType)), (text[0],), text)
        for n, text in enumerate(phrases)
    ]
    texts = [" ".join(rng.choices("abcd", k=length)) for length in range(80)]
    for row in scan_licenses(make_df(spark, list(enumerate(texts))), rules).collect():
        spans = [
            (match.start() // 2, -(match.end() // 2), -rule.evidence, rule_idx)
            for rule_idx, rule in enumerate(rules)
            for match in re.finditer(rule.pattern, texts[row.doc_id])
        ]
        outermost = [
            span
            for span in spans
            if not any(other < span and other[1] <= span[1] for other in spans)
        ]
        unsuppressed = [
            a
            for a in outermost
            if not any(
                b[2] < a[2] and b[0] <= -a[1] and a[0] <= -b[1] for b in outermost
            )
        ]
        expected = sorted(
            (span[0], -span[1], span[3], span not in unsuppressed) for span in spans
        )
        assert [
            (*detection[:3], detection.suppressed) for detection in row.detections
        ] == expected


def test_handles_edge_case_rows_and_many_repeated_notices(spark):
    rows = [
        *edge_case_rows(),
        (20, "CC BY-NC. " * 20_000),
        (20, "Under the MIT license"),
        (None, "Under the MIT license"),
    ]
    result_df = scan_licenses(with_colliding_columns(make_df(spark, rows)))
    actual = result_df.selectExpr(
        "doc_id", "size(filter(detections, d -> NOT d.suppressed))", "labels", "score"
    ).collect()
    assert len(actual) == len(rows)
    assert sorted((tuple(row) for row in actual if row.score), key=str) == [
        (20, 1, ["mit"], 0.9),
        (20, 20_000, ["cc-by-nc"], 0.7),
        (None, 1, ["mit"], 0.9),
    ]
