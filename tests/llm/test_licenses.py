import re
from itertools import product

import pytest

from dealcast.llm import jobs, jobs_sql
from dealcast.llm.licenses import TemplateAutomaton, read_templates, scan_licenses
from tests.llm.corpus import collect_by_id, documents, generate_text
from tests.llm.sql import query_sorted_rows

# The notices and their copyright holders are synthetic test data.
BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that
the following conditions are met: * Redistributions of source code must retain the above copyright notice, this list of
conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice,
this list of conditions and the following disclaimer in the documentation and/or other materials provided with the
distribution. {} THIS SOFTWARE IS PROVIDED BY THE EXAMPLE CLUB "AS IS" AND ANY"""
ENDORSEMENT = """Neither the name of the Example Club nor the names of its contributors may be used to endorse or
promote products derived from this software without specific prior written permission."""
NOTICES = {
    "Released under the MIT License.": ["mit"],
    "# distributed under the terms of the\n# MIT licence": ["mit"],
    "Released under no MIT License.": [],
    "// SPDX-License-Identifier: LGPL-2.1-or-later": ["lgpl-2.1"],
    "Licensed under the Apache License, Version 2.0.": ["apache-2.0"],
    "Licensed under the Apache License, Version 1.1.": [],
    "Licensed under CC BY-NC-SA 4.0.": ["cc-by", "cc-by-nc-sa"],
    "the GNU General Public License as published by the Free Software Foundation; either version 2": [
        "gpl",
        "gpl-2.0",
    ],
    BSD.format(""): ["bsd-2-clause"],
    BSD.format(ENDORSEMENT): ["bsd-3-clause"],
    BSD.format("").replace("must retain", "need not retain"): [],
}


def test_built_in_templates(spark):
    actual = collect_by_id(scan_licenses(documents(spark, enumerate(NOTICES))))
    assert [actual[doc_id].labels for doc_id in range(len(NOTICES))] == list(
        NOTICES.values()
    )


def test_optional_and_replaceable_regions(spark):
    template = (
        "use <<beginOptional>>and <<beginOptional>>also<<endOptional>> copy<<endOptional>> by "
        '<<var;name="who";match=".+">> is <<var;name="how";match="free|not charged">>'
    )
    accepted = [
        "use by me is free",
        "USE, and also copy by is is is not charged!",
        "use and copy by a b c is free",
    ]
    rejected = [
        "use also by me is free",
        "use by is free",
        "use by a b c d is free",
        "use by a is not",
        "use by a is",
    ]
    docs_df = documents(
        spark, enumerate([*accepted, *rejected, "free"]), partitions=1
    ).orderBy("doc_id")
    actual = collect_by_id(
        scan_licenses(docs_df, [("own", template)], phrases={}, max_replaced_words=3)
    )
    assert [actual[doc_id].score for doc_id in sorted(actual)] == [1.0] * 3 + [0.0] * 6
    assert actual[0].matches == [("own", 0, 5)]


def test_match_rule_accepts_same_phrases_as_regex(spark):
    pattern = r"(the\s+)?(works?|code( .+)?)\s+(?:is|are)|it"
    words = ["the", "work", "works", "code", "is", "are", "it"]
    candidates = [
        " ".join(sequence)
        for size in range(5)
        for sequence in product(words, repeat=size)
    ]
    docs_df = documents(
        spark, enumerate(f"here {phrase} free" for phrase in candidates)
    )
    actual = collect_by_id(
        scan_licenses(
            docs_df,
            [("own", f'here <<var;match="{pattern}";name="what">> free')],
            phrases={},
        )
    )
    accepted = [
        phrase for doc_id, phrase in enumerate(candidates) if actual[doc_id].labels
    ]
    assert accepted == [
        phrase for phrase in candidates if re.fullmatch(pattern, phrase)
    ]


def test_template_files_support_leading_copyright_and_bounded_regions(spark, tmp_path):
    (tmp_path / "Own-1.0.template.txt").write_text(
        '<<beginOptional>>Own License<<endOptional>> <<var;name="copyright";original="(c) <year>";match=".{0,5000}">>'
        ' You may <<var;name="bullet";original="1.";match=".{0,3}">> copy it.'
    )
    texts = [
        "Own License. (c) 2020 Example Club. You may: 1.a copy it",
        "you may copy it",
        "you may 1 2 3 copy it",
    ]
    actual = collect_by_id(
        scan_licenses(documents(spark, enumerate(texts)), read_templates(tmp_path))
    )
    assert [actual[doc_id].matches for doc_id in range(3)] == [
        [("own-1.0", 6, 12)],
        [("own-1.0", 0, 4)],
        [],
    ]


@pytest.mark.parametrize(
    "template",
    [
        "a <<beginOptional>> b",
        "a <<endOptional>>",
        "<<beginOptional>>a<<endOptional>>",
        'a <<var;match="b{2}">>',
    ],
)
def test_rejects_invalid_templates(template):
    with pytest.raises(ValueError):
        TemplateAutomaton([("bad", template)])


def test_base_phrase_matching_handles_edge_cases(spark):
    long_text = f"{generate_text(0, 100_000)} All_Rights\nRESERVED"
    rows = [
        (1, None),
        (2, ""),
        (3, "cc cc-by, CC BY"),
        (3, "cc cc-by, CC BY"),
        (4, "écc by cc by"),
        (5, long_text),
    ]
    actual_df = scan_licenses(documents(spark, rows)).select(
        "doc_id", "n_words", "n_base", "first_word", "last_word"
    )
    assert sorted(actual_df.collect()) == [
        (1, 0, 0, None, None),
        (2, 0, 0, None, None),
        (3, 5, 2, 1, 3),
        (3, 5, 2, 1, 3),
        (4, 3, 0, None, None),
        (5, 100_003, 1, 100_000, 100_000),
    ]
    assert scan_licenses(documents(spark, [])).collect() == []


def test_license_notices_match_sql_on_sample_data(spark, small_data):
    actual = jobs.license_notices(spark, small_data).collect()
    assert sorted(row[:6] for row in actual) == query_sorted_rows(
        jobs_sql.BASE_LICENSE_PHRASES, small_data, "documents"
    )
    assert {"mit", "apache-2.0", "cc-by,cc-by-nc"} <= {row.labels for row in actual}
