"""Tests for license detection. All files and copyright holders are fictional."""

import math
import textwrap

from tests.build import make_df
from tests.compare import assert_rows_equal, collect_rows
from tillstream.llm.license_templates import ALL_RIGHTS_RESERVED, TEMPLATES
from tillstream.llm.licenses import scan_licenses

SCHEMA = "doc_id bigint, path string, text string, own string, notices string, directory string"
MIT = "Released under the MIT License."
APACHE = "Licensed under the Apache License, Version 2.0."


def make_files_df(spark, files):
    return make_df(
        spark, SCHEMA, [(doc_id, *file) for doc_id, file in enumerate(files)]
    )


def make_source_with_header(template: str) -> str:
    paragraphs = [
        "Copyright 2024 Example Tea Ltd. All rights reserved.",
        *template.replace(". ", ".\0").split("\0"),
    ]
    header = "\n#\n".join(
        textwrap.fill(part, 70, initial_indent="# ", subsequent_indent="# ")
        for part in paragraphs
    )
    return f"{header}\n\nimport os\n\n" + "print(os.name)\n" * 50


def test_detects_every_template_in_wrapped_headers_and_long_prose(spark):
    filler = "\n".join(
        f"Chapter {chapter} tells of tea and of ships." for chapter in range(200)
    )
    files = [
        (f"{n}.py", make_source_with_header(template))
        for n, (_, template) in enumerate(TEMPLATES)
    ]
    files += [
        (f"{n}.txt", f"{filler}\n{template.upper()}\n{filler}")
        for n, (_, template) in enumerate(TEMPLATES)
    ]
    result_df = scan_licenses(make_files_df(spark, files)).select("doc_id", "license")
    assert_rows_equal(result_df, enumerate(name for name, _ in TEMPLATES * 2))


def test_inherits_from_nearest_license_file(spark, either_ansi_mode):
    no_license = (None, None, None)
    cases = [
        (("a/LICENSE", MIT), ("MIT", False, "a/LICENSE")),
        (
            ("a/x.py", "I lost my driving licence and need permission to park."),
            ("MIT", True, "a/LICENSE"),
        ),
        (("a/b/c/d/x.py", None), ("MIT", True, "a/LICENSE")),
        (("a/b/c/d/x.py", None), ("MIT", True, "a/LICENSE")),
        (("./a//b/license.py", ""), ("MIT", True, "a/LICENSE")),
        (
            ("a/own.py", f"All rights reserved.\n{APACHE}"),
            ("Apache-2.0", False, "a/own.py"),
        ),
        (
            ("a/closed.py", "word " * 400_000 + "\nAll rights reserved."),
            (ALL_RIGHTS_RESERVED, False, "a/closed.py"),
        ),
        (("a/v/COPYING.md", APACHE), ("Apache-2.0", False, "a/v/COPYING.md")),
        (("a/v/LICENSE-MIT", MIT), ("MIT", False, "a/v/LICENSE-MIT")),
        (("a/v/w/x.py", "x"), ("Apache-2.0", True, "a/v/COPYING.md")),
        (
            ("a/u/Licence.txt", "Ask us first."),
            ("NOASSERTION", False, "a/u/Licence.txt"),
        ),
        (("a/u/x.py", "x"), ("NOASSERTION", True, "a/u/Licence.txt")),
        (
            (
                "ab/x.py",
                "The prisoner was released under the terms of a treaty that nobody had read.",
            ),
            no_license,
        ),
        (("x.py", "x"), no_license),
        ((None, "x"), no_license),
        ((None, MIT), ("MIT", False, None)),
    ]
    result_df = scan_licenses(make_files_df(spark, [file for file, _ in cases]))
    expected = [
        (doc_id, *license_info) for doc_id, (_, license_info) in enumerate(cases)
    ]
    assert_rows_equal(
        result_df.select("doc_id", "license", "inherited", "declared_in"), expected
    )


def test_root_license_propagates_with_expected_cosine_similarity(spark):
    templates = [("Tea", "tea license"), ("Rum", "rum license")]
    idf, tf = 1 + math.log(2), 1 + math.log(2)
    # Terms: tea (twice), license, "tea license", and the out-of-vocabulary bigram "tea tea".
    cosine = (
        (tf * idf * idf + 1 + idf * idf)
        / math.hypot(tf * idf, 1, idf, 1)
        / math.hypot(idf, 1, idf)
    )
    result_df = scan_licenses(
        make_files_df(spark, [("LICENSE", "Tea, tea license"), ("deep/down/x", "x")]),
        templates,
    )
    assert_rows_equal(
        collect_rows(result_df.select("license", "similarity")), [("Tea", cosine)] * 2
    )
