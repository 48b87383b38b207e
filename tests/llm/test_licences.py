"""Licence detection tests on synthetic notices with phrasing not seen in training."""

import re
from dataclasses import replace

import numpy as np
import pytest

from tallycast.llm.common.fitting import sigmoid
from tallycast.llm.licences import (
    find_licence_notices,
    fit_licence_model,
    scan_licences,
)
from tallycast.llm.licences.ngrams import word_ngrams
from tallycast.llm.licences.templates import TEMPLATES
from tallycast.llm.queries import read_corpus_table
from tests.helpers import assert_rows
from tests.llm.corpus import (
    collect_by_id,
    documents,
    generate_text,
    add_conflicting_columns,
)

NOTICES = {
    "Widget is open source under the MIT licence, like its siblings.": "MIT",
    "// SPDX-License-Identifier: Apache-2.0": "Apache",
    "Use of this source code is governed by a BSD-style license that can be found here.": "BSD",
    "You should have received a copy of the GNU General Public License with it.": "GPL",
    "It comes under the terms of the GNU Lesser General Public License v2.1.": "LGPL",
    "See the GNU Affero General Public License for more details.": "AGPL",
    "This file is subject to the terms of the Mozilla Public License, v. 2.0.": "MPL",
    "# This library is under the GNU Lesser\n# General Public License.": "LGPL",
    "Copyright Acme. All rights reserved. Licensed under the MIT License.": "MIT",
    "Photo by A. Person, CC BY 4.0": "CC-BY",
    "Text is available under CC BY-SA 4.0; additional terms may apply.": "CC-BY-SA",
    "Shared as CC BY-NC 4.0.": "CC-BY-NC",
    "A Creative Commons Attribution-NonCommercial-ShareAlike 4.0 work.": "CC-BY-NC-SA",
    "© 2024 Beispiel GmbH. ALLE RECHTE VORBEHALTEN.": "all-rights-reserved",
    "He lost his driving license while teaching at MIT.": "unknown",
    "An Apache helicopter flew under the bridge.": "unknown",
    "The public has the right to a general election.": "unknown",
}
FAMILIES = {
    "SPDX-License-Identifier: MIT OR Apache-2.0": "Apache MIT",
    "Licensed under the Apache License, Version 2.0; parts are under the GNU General Public "
    "License.": "Apache GPL",
    "MIT License": "MIT",
    "License: MIT": "MIT",
    "Licensed under GPLv3.": "GPL",
    "CC BY 2.0": "CC-BY",
    "CC BY-SA 2.0": "CC-BY-SA",
    "https://creativecommons.org/licenses/by-nc/4.0/": "CC-BY-NC",
    "This project is not licensed under the MIT License": "",
    "Stallman wrote the GNU General Public License in 1989.": "",
}
# Maps each sentence to whether it declares a licence. Phrasing is unlike the training examples.
UNUSUAL_NOTICES = {
    "We offer the plugin under the ISC license.": True,
    "Our fonts ship under the Apache License.": True,
    "Feel free to reuse these slides under CC BY-SA.": True,
    "Everything in this folder falls under the GNU GPL.": True,
    "The dataset is provided under a CC0 waiver.": True,
    "You can modify it under the terms of LGPLv3 as you wish.": True,
    "This theme is BSD licensed, so enjoy.": True,
    "license = MPL-2.0": True,
    "Critics call the GNU GPL viral.": False,
    "Why did the Apache License become so common?": False,
    "The seminar compared copyleft with the BSD license.": False,
    "Our team has never used the Mozilla Public License.": False,
    "The manual is not distributed under the GPL.": False,
    "Few readers understand the MIT License.": False,
    "Their lawyer dislikes AGPL software.": False,
    "An essay on the GNU General Public License won the prize.": False,
}


@pytest.fixture(scope="module")
def model(spark):
    return fit_licence_model(spark)


def test_classifies_held_out_notices_standalone_and_embedded_in_text(
    spark, model, draw
):
    texts = [
        *NOTICES,
        *(
            f"{generate_text(draw, 300)} {text} {generate_text(draw, 300)}"
            for text in NOTICES
        ),
    ]
    actual = collect_by_id(
        scan_licences(documents(spark, list(enumerate(texts))), model), "licence"
    )
    assert [actual[doc_id] for doc_id in range(len(texts))] == list(
        NOTICES.values()
    ) * 2


def test_lists_exactly_the_declared_licence_families(spark, model):
    actual = collect_by_id(
        scan_licences(documents(spark, list(enumerate(FAMILIES))), model), "licences"
    )
    assert {
        text: " ".join(actual[doc_id]) for doc_id, text in enumerate(FAMILIES)
    } == FAMILIES


def test_probabilities_match_model_weights_and_generalise_to_unusual_phrasing(
    spark, model
):
    docs_df = documents(spark, list(enumerate(UNUSUAL_NOTICES)))
    notices = find_licence_notices(docs_df, model, min_chance=0).collect()
    logits = np.array([model.intercepts] * len(UNUSUAL_NOTICES))
    for doc_id, ngram in word_ngrams(docs_df, "doc_id").distinct().collect():
        logits[doc_id] += model.weights.get(ngram, 0)
    probabilities = sigmoid(logits[:, :1]) * sigmoid(logits[:, 1:])
    assert len(notices) == probabilities.size
    for row in notices:
        assert row.chance == pytest.approx(
            probabilities[row.doc_id, model.families.index(row.family)]
        )
    errors = probabilities.max(axis=1) - np.array(list(UNUSUAL_NOTICES.values()))
    assert np.mean(errors**2) < 0.1, dict(zip(UNUSUAL_NOTICES, errors.round(2)))


def test_probability_ties_resolve_to_earliest_paragraph(spark, model):
    saturated = {
        ngram: [1000 * weight for weight in weights]
        for ngram, weights in model.weights.items()
    }
    saturated = replace(
        model, weights=saturated, intercepts=[1000 * b for b in model.intercepts]
    )
    lines = ["Released under the MIT License.", "Licensed under the Apache License."]
    docs_df = documents(spark, [(1, "\n".join(lines)), (2, "\n".join(lines[::-1]))])
    assert collect_by_id(scan_licences(docs_df, saturated), "licence") == {
        1: "MIT",
        2: "Apache",
    }


def test_finds_exactly_the_expected_licences_in_sample_documents(
    spark, supplied_dir, model
):
    markers = {
        "Apache L": "Apache",
        "CC BY-NC": "CC-BY-NC",
        "GNU Gen": "GPL",
        "MIT Lic": "MIT",
    }
    markers["All rights reserved"] = "all-rights-reserved"
    docs_df = read_corpus_table(spark, supplied_dir, "documents")
    texts = collect_by_id(docs_df, "text")
    expected = {
        n: [markers[marker] for marker in markers if marker in text]
        for n, text in texts.items()
    }
    assert collect_by_id(scan_licences(docs_df, model), "licences") == expected


def test_every_template_is_recognised(spark, model):
    expected = [(family, text) for family, texts in TEMPLATES.items() for text in texts]
    docs_df = documents(
        spark, [(doc_id, text) for doc_id, (_, text) in enumerate(expected)]
    )
    actual = collect_by_id(scan_licences(docs_df, model), "licence")
    assert [
        (actual[doc_id], text) for doc_id, (_, text) in enumerate(expected)
    ] == expected


def test_ignores_prediction_without_template_match(spark, model):
    fragment = "Hi.\nPermission is hereby granted, free of charge, to any person obtaining a copy"
    docs_df = documents(spark, [(1, fragment)])
    notices_df = find_licence_notices(docs_df, model)
    assert_rows(
        notices_df.select("paragraph", "family", "confirmed"), [(1, "MIT", False)]
    )
    assert scan_licences(docs_df, model).first().licence == "unknown"


def test_query_plan_has_no_python_udfs_rdds_or_cross_joins(spark, model, capsys):
    scan_licences(documents(spark, [(1, "text")]), model).explain()
    assert not re.search(
        "Python|Pandas|Arrow|RDD|Cartesian|NestedLoop", capsys.readouterr().out
    )


def test_handles_edge_case_rows(spark, model, draw):
    dual_licence_text = (
        "Released under the MIT License.\r\n\nLicensed under CC BY-NC 4.0."
    )
    rows = [
        (1, None),
        (2, ""),
        (3, dual_licence_text),
        (3, dual_licence_text),
        (3, "Another text under one id."),
    ]
    rows += [
        (None, generate_text(draw, 200_000) + " All rights reserved."),
        (None, "Plain."),
    ]
    docs_df = add_conflicting_columns(documents(spark, rows))
    expected = [
        (1, "", 0),
        (2, "", 0),
        (3, "", 0),
        (None, "", 0),
        (None, "all-rights-reserved", 1),
    ]
    result_df = scan_licences(docs_df, model)
    summary_df = result_df.selectExpr(
        "doc_id", "array_join(licences, ' ')", "n_notices"
    )
    assert_rows(summary_df, expected + [(3, "CC-BY-NC MIT", 2)] * 2)
    assert scan_licences(docs_df.limit(0), model).collect() == []
