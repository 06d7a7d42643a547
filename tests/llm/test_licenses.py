import pyarrow as pa
import pytest

from jsoncells.llm import licenses, queries
from jsoncells.llm.license_model import split_paragraphs
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    SAMPLE_DIR,
    index_by_id,
    documents,
    generate_prose,
    read_sample_rows,
    with_conflicting_columns,
)

# Synthetic notices whose wording does not appear in the training data.
HELD_OUT_NOTICES = {
    "The code in this folder is provided under the MIT licence, see the top of the tree.": (
        "mit",
        "MIT",
    ),
    "You may use this library subject to the Apache License 2.0.": (
        "apache",
        "Apache-2.0",
    ),
    "// SPDX-License-Identifier: BSD-3-Clause": ("bsd", "BSD-3-Clause"),
    "Our tools are covered by the GNU General Public License, version 2.": (
        "gpl",
        "GPL-2.0",
    ),
    "The plug-in ships under the GNU Lesser General Public License.": ("lgpl", "LGPL"),
    "The server is offered under the GNU Affero General Public License v3.0.": (
        "agpl",
        "AGPL-3.0",
    ),
    "Photos may be shared under CC BY-SA 4.0.": ("cc-by-sa", "CC-BY-SA-4.0"),
    "Text published under a Creative Commons Attribution 4.0 licence.": (
        "cc-by",
        "CC-BY-4.0",
    ),
    "Articles appear under the CC BY-NC-ND 3.0 license.": (
        "cc-by-nc",
        "CC-BY-NC-ND-3.0",
    ),
    "Files here fall under the Mozilla Public License 2.0.": ("mpl", "MPL-2.0"),
    "Copyright 2021 Nobody Ltd. ALL RIGHTS RESERVED.": (
        "proprietary",
        "LicenseRef-Proprietary",
    ),
    "The tables are dedicated to the public domain under CC0.": (
        "public-domain",
        "CC0-1.0",
    ),
    "# Permission is hereby granted, free of charge, to any person\n"
    "# obtaining a copy of this software and associated\n"
    '# documentation files (the "Software"), to deal in the Software\n'
    "# without restriction, and to sell it.": ("mit", "MIT"),
    "Licensed under the Frobnitz Community License, Version 2.0.": ("unknown", None),
    "Released under the Zorp Public License.": ("unknown", None),
}
NON_LICENSE_TEXTS = [
    "The general public was invited to the opening.",
    "She graduated from MIT and now works on engines.",
    "All seats are reserved for the members.",
    "The film was released in the spring under a new title.",
]


@pytest.fixture(scope="module")
def model(spark):
    return licenses.train(
        documents(
            spark,
            [
                *(generate_prose(seed, 40) for seed in range(200)),
                *EDGE_CASE_TEXTS,
                "All rights reserved.",
            ],
        )
    )


def test_paragraphs_keep_wrapped_lines_together():
    paragraphs, row_indices, start_offsets = split_paragraphs(
        pa.array(["é one\ntwo.\nthree\n *\nfour", "", "five.\n"])
    )
    assert paragraphs.to_pylist() == ["é one\ntwo.\n", "three\n *\n", "four", "five.\n"]
    assert (row_indices.tolist(), start_offsets.tolist()) == (
        [0, 0, 0, 2],
        [0, 11, 20, 0],
    )


def test_detects_held_out_notices_at_correct_offsets(spark, model):
    texts = [
        f"😀 {generate_prose(seed, 60)}\n{notice}\n\n{generate_prose(seed + 1, 30)}"
        for seed, notice in enumerate(HELD_OUT_NOTICES)
    ]
    rows = index_by_id(
        licenses.scan(documents(spark, [*texts, *NON_LICENSE_TEXTS]), model)
    )
    detected = {
        texts[doc_id][notice.start : notice.end]: (notice.family, notice.license)
        for doc_id in rows
        for notice in rows[doc_id].notices
    }
    assert detected == HELD_OUT_NOTICES


def test_prediction_without_template_match_is_unknown(spark, model):
    docs_df = documents(spark, ["Licensed under the Apache Foundation's own terms."])
    (notice,) = licenses.scan(docs_df, model).first().notices
    assert (notice.predicted, notice.family, notice.license) == (
        "apache",
        "unknown",
        None,
    )


def test_handles_edge_case_rows(spark, model):
    long_text = (
        "\n".join(generate_prose(seed, 50) for seed in range(2000))
        + "\nReleased under the MIT License.\nAll rights reserved."
    )
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, long_text), (None, long_text)]
    docs_df = with_conflicting_columns(
        spark.createDataFrame(rows, DOCUMENT_SCHEMA).coalesce(2), "notices", "families"
    )
    families = [row.families for row in licenses.scan(docs_df, model).collect()]
    assert families == [[]] * len(EDGE_CASE_TEXTS) + [["mit", "proprietary"]] * 2
    assert licenses.scan(documents(spark, [None]), model).first().notices == []


def test_trains_usable_model_on_empty_input(spark):
    model = licenses.train(documents(spark, []))
    assert licenses.scan(documents(spark, []), model).count() == 0
    assert licenses.scan(
        documents(spark, ["Licensed under CC BY 4.0."]), model
    ).first().families == ["cc-by"]


def test_query_detects_corpus_notices_without_false_positives(spark):
    keywords = {
        "apache": "Apache",
        "cc-by-nc": "CC BY-NC",
        "gpl": "GNU G",
        "mit": "MIT Lic",
        "proprietary": "All rights",
    }
    rows = index_by_id(queries.document_licenses(spark, SAMPLE_DIR))
    texts = {row["doc_id"]: row["text"] for row in read_sample_rows("documents")}
    expected = {
        doc_id: [family for family, keyword in keywords.items() if keyword in text]
        for doc_id, text in texts.items()
    }
    assert (
        any(expected.values())
        and {doc_id: row.families for doc_id, row in rows.items()} == expected
    )
