"""The classifier identifies licence families in unseen notices and ignores unrelated text."""

from collections import Counter

import pytest

from ridgemill.llm import jobs
from ridgemill.llm.licences import UNKNOWN, LicenceModel, train_licence_model
from tests.llm.corpus import (
    make_dataframe,
    make_edge_case_rows,
    plan_matches,
    generate_text,
    read_rows,
)
from tests.support import assert_same_rows

# Synthetic notices and hard negatives, worded differently from the training examples.
NOTICES = {
    "Our library comes to you under the Apache License, Version 2.0, so enjoy it.": "apache",
    "// SPDX-License-Identifier: BSD-3-Clause": "bsd",
    "All code in this folder may be reused under the terms of the MIT license.": "mit",
    "# Permission is hereby granted, free of charge, to any person obtaining\n# a copy of this "
    "software and associated documentation files, to deal\n# in the Software freely.": "mit",
    "Frobnicator is offered under the GNU General Public License, version 2 or newer.": "gpl",
    "This library is free software; you can redistribute it under the terms of the GNU Lesser "
    "General Public License.": "lgpl",
    "The server falls under the GNU Affero General Public License.": "agpl",
    "You may use these files under the Mozilla Public License.": "mpl",
    "Photo by A. Person, shared under CC BY 4.0.": "cc-by",
    "Text is available under the Creative Commons Attribution-ShareAlike License.": "cc-by-sa",
    "My recipes are shared under CC BY-NC-SA 4.0.": "cc-by-nc",
    "The figures may be copied under CC BY-ND 4.0.": "cc-by-nd",
    "© 2019 Example Ltd. ALL RIGHTS RESERVED.": "proprietary",
    "To the best of our knowledge this work is in the public domain.": "public-domain",
    "The plug-in is provided under the Eclipse Public License.": UNKNOWN,
    "You need a fishing license for this lake.": UNKNOWN,
    "Two tables were reserved for all the civil rights lawyers.": UNKNOWN,
    "MIT researchers compared Apache Spark with other engines.": UNKNOWN,
    "Er kam mit dem Zug und ging mit uns.": UNKNOWN,
    "The GPL has been debated for decades.": UNKNOWN,
}


@pytest.fixture(scope="module")
def model(spark, sample_dir) -> LicenceModel:
    return train_licence_model(spark.read.parquet(f"{sample_dir}/documents.parquet"))


@pytest.mark.parametrize("between", ["\n", " "])
def test_classifies_unseen_standalone_and_inline_notices(spark, model, between):
    rows = [
        (n, between.join([generate_text(n), text, generate_text(99)]))
        for n, text in enumerate(NOTICES)
    ]
    predictions = dict(
        model.scan(make_dataframe(spark, rows)).select("doc_id", "licence").collect()
    )
    assert {text: predictions[n] for n, text in enumerate(NOTICES)} == NOTICES


def test_reports_every_licence_in_a_paragraph(spark, model):
    # These notices are synthetic test data.
    expected = {
        "All rights reserved. Licensed under the MIT License.": ["mit", "proprietary"],
        "Licensed under the MIT License or the Apache License, Version 2.0.": [
            "apache",
            "mit",
        ],
        "Text under CC BY 4.0, photos under CC BY-NC 4.0.": ["cc-by", "cc-by-nc"],
        "Photos under CC BY-NC 4.0.": ["cc-by-nc"],
        "Released under the GNU Lesser General Public License, version 3.": ["lgpl"],
    }
    scanned_rows = sorted(
        model.scan(make_dataframe(spark, list(enumerate(expected)))).collect()
    )
    assert {text: row.licences for text, row in zip(expected, scanned_rows)} == expected
    assert not any(row.n_unconfirmed for row in scanned_rows)


def test_scan_finds_exactly_the_injected_notices(model, sample_dir, sample_docs):
    markers = {
        "apache": "APACHE LICENSE",
        "cc-by-nc": "CC BY-NC",
        "gpl": "GNU GENERAL",
        "mit": "MIT LICENSE",
        "proprietary": "RIGHTS RESERVED",
    }
    expected = {
        doc_id: [family for family, marker in markers.items() if marker in text.upper()]
        for doc_id, text in read_rows(sample_dir, "documents", "doc_id", "text")
    }
    scanned_df = model.scan(sample_docs)
    assert any(expected.values())
    assert dict(scanned_df.select("doc_id", "licences").collect()) == expected
    assert not plan_matches(scanned_df, "Exchange|Join|Python|Arrow")


def test_reloaded_model_gives_same_results(
    spark, model, sample_dir, sample_docs, out_dir
):
    model.save(spark, out_dir)
    assert LicenceModel.load(spark, out_dir) == model
    scanned_df = jobs.scan_licences(spark, sample_dir, model_dir=out_dir)
    assert_same_rows(scanned_df, model.scan(sample_docs))


def test_prediction_without_template_match_is_not_reported(spark, model):
    docs_df = make_dataframe(spark, [(1, "Mozilla MPL public source license form")])
    assert model.scan(docs_df).select("licences", "n_unconfirmed").first() == ([], 1)


def test_handles_edge_cases_and_notices_at_both_ends_of_long_text(spark, model):
    long_text = f"All rights reserved.\n{generate_text(1, 40_000)}\nReleased under the MIT License."
    rows = make_edge_case_rows() + [(900, long_text)]
    scanned_rows = model.scan(make_dataframe(spark, rows)).collect()
    assert Counter(row.doc_id for row in scanned_rows) == Counter(
        row[0] for row in rows
    )
    (licensed_row,) = (
        row for row in scanned_rows if row[1:5] != (UNKNOWN, None, None, [])
    )
    assert licensed_row.licences == ["mit", "proprietary"]
    assert licensed_row.probability > 0.9 and licensed_row.similarity == 1


def test_handles_empty_input(spark):
    model = train_licence_model(make_dataframe(spark, []))
    assert model.scan(make_dataframe(spark, [])).isEmpty()
    assert (
        model.scan(
            make_dataframe(spark, [(1, "Released under the MIT License.")])
        ).first()[1]
        == "mit"
    )
