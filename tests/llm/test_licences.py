import textwrap

import pytest

from tests.llm.support import Doc, create_docs_df, edge_case_docs, prose
from tracklake.llm import licences, queries

# None of these notices is a training template. The copyright holders are fictional.
NOTICES = {
    "Copyright 2031 Nobody Inc. All Rights Reserved.": "proprietary",
    "// SPDX-License-Identifier: Apache-2.0": "Apache",
    "The code here is released under the MIT license, see the file.": "MIT",
    "This library is licensed under the GNU Lesser General Public License, version 3.": "LGPL",
    "Our server is licensed under the GNU Affero General Public License.": "AGPL",
    "It is distributed under the terms of the GNU General Public License v2.": "GPL",
    "Photos are licensed under CC BY-SA 4.0 unless noted.": "CC-BY-SA",
    "Photos are licensed under CC BY 4.0 unless noted.": "CC-BY",
    "Text licensed under CC BY-NC-SA 4.0.": "CC-BY-NC-SA",
    textwrap.indent(
        textwrap.fill(
            "Redistribution and use in source and binary forms, with or without changes, are "
            "permitted provided that the following conditions are met:",
            40,
        ),
        " * ",
    ): "BSD",
}
NON_NOTICES = [
    "Released under the Imaginary Widget License.",
    "This work is licensed under the Fictional Public License, version 3.",
    "The pilot renewed a license last spring.",
    "A team from MIT released the results under embargo.",
    "Reserved seating is on the right for all.",
]


@pytest.fixture(scope="module")
def classifier(spark):
    background_docs = [Doc(n, f"{prose(n)}\nAll rights reserved.") for n in range(200)]
    return licences.train(create_docs_df(spark, background_docs + edge_case_docs()))


def notices(spark, classifier, texts):
    scanned_df = licences.scan(
        create_docs_df(spark, list(enumerate(texts))), classifier
    )
    return [row.notices for row in scanned_df.collect()]


def test_detects_unseen_notices_with_correct_offsets(spark, classifier):
    texts = [
        f"🎵 {prose(n)}\n{notice}\n\n{prose(-n)}" for n, notice in enumerate(NOTICES)
    ]
    for text, [detected], expected in zip(
        texts, notices(spark, classifier, texts), NOTICES.items()
    ):
        assert (text[detected.start : detected.end], detected.family) == expected
        assert detected.confirmed and 0.4 < detected.probability <= 1


def test_unknown_licences_and_hard_negatives_are_not_confirmed(spark, classifier):
    detected = notices(spark, classifier, NON_NOTICES)
    assert [
        notice for doc_notices in detected for notice in doc_notices if notice.confirmed
    ] == []


def test_scans_every_paragraph_of_long_text(spark, classifier):
    lines = [
        *map(prose, range(5000)),
        "Licensed under the ISC License.",
        "All rights reserved.",
    ]
    [detected] = notices(spark, classifier, ["\r\n".join(lines)])
    assert [notice.family for notice in detected] == ["ISC", "proprietary"]


def test_edge_case_docs_have_no_notices(spark, classifier):
    docs_df = create_docs_df(spark, edge_case_docs()).selectExpr("*", "1 AS notices")
    assert [row.notices for row in licences.scan(docs_df, classifier).collect()] == [
        []
    ] * docs_df.count()


def test_trains_with_custom_templates_and_empty_corpus(spark):
    templates = {
        "house": ["For use within Example Company only"],
        "open": ["Anyone may copy this"],
    }
    model = licences.train(create_docs_df(spark, []), templates)
    assert licences.scan(create_docs_df(spark, []), model).collect() == []
    detected = notices(
        spark, model, ["Note: for use within Example Company only.", prose(1), ""]
    )
    assert [[notice.family for notice in doc_notices] for doc_notices in detected] == [
        ["house"],
        [],
        [],
    ]


def test_query_detects_expected_licences_in_sample_data(spark, data_dir, sample_texts):
    phrases = {
        "Apache": "Licensed under the Apache License, Version 2.0",
        "CC-BY-NC": "Licensed under CC BY-NC 4.0",
        "GPL": "licensed under the GNU General Public License",
        "MIT": "Released under the MIT License",
        "proprietary": "All rights reserved",
    }
    expected = {
        doc_id: ",".join(
            family for family in phrases if phrases[family].lower() in text.lower()
        )
        for doc_id, text in sample_texts.items()
    }
    rows = queries.licence_scan(spark, data_dir).collect()
    assert {row.doc_id: row.families for row in rows} == expected
    assert all(row.licence in (row.families or "unknown").split(",") for row in rows)
