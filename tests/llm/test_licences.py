import textwrap

from spend_ledger.llm.known_licences import build_licence_texts
from spend_ledger.llm.licences import read_licences, scan_licences
from tests.llm.corpora import as_multiset, make_documents, edge_case_rows


def get_licence_text(licence: str) -> str:
    return next(text for name, text in build_licence_texts() if name == licence)


def test_licence_matching_ignores_only_cosmetic_differences(spark, scratch):
    # The copyright holders are fictitious.
    mit = get_licence_text("MIT")
    bsd = get_licence_text("BSD-3-Clause")
    mit_comment = textwrap.indent(
        textwrap.fill(mit.replace("sublicense", "sub-licence"), 37), " * "
    )
    cases = [
        (
            f"The MIT Licence\r\n\r\nCopyright (c) 2031 A. Nobody\r\n\r\n{mit}",
            "MIT",
            ["MIT"],
        ),
        (f"/*\n * © Nobody Ltd\n{mit_comment.upper()}\n */", "MIT", ["MIT"]),
        (
            "Copyright 1999 Nobody\nAll rights reserved.\n"
            + bsd.replace("1.", "*").replace("holder", "owner"),
        )
        + ("BSD-3-Clause", ["BSD-3-Clause"]),
        (mit.replace("free of charge", "for a fee"), None, []),
        (mit[:-40], None, []),
        (
            f"Some words.\n\n{get_licence_text('Apache-2.0')}\n \nMore words.",
            None,
            ["Apache-2.0"],
        ),
        (
            "Words\nLicensed under CC BY-NC 4.0.\nreleased under the MIT license",
            None,
            ["CC-BY-NC-4.0", "MIT"],
        ),
        (
            "This work is licensed under the GNU General Public License, version 3.",
            "GPL-3.0",
            ["GPL-3.0"],
        ),
        ("It was never released under the MIT License.", None, []),
        ("Words\nAll rights reserved.", None, ["LicenseRef-All-Rights-Reserved"]),
    ]
    result = scan_licences(
        make_documents(spark, [(n, case[0]) for n, case in enumerate(cases)]), scratch
    )
    assert [row[2:] for row in result.orderBy("doc_id").collect()] == [
        case[1:] for case in cases
    ]


def test_edge_case_rows_match_no_licence(spark, scratch):
    result = scan_licences(make_documents(spark, edge_case_rows()), scratch).collect()
    assert as_multiset(
        (row.doc_id, row.whole_text_licence, *row.licences) for row in result
    ) == as_multiset((doc_id, None) for doc_id, _ in set(edge_case_rows()))


def test_reads_licence_catalogue_from_files(spark, scratch, tmp_path):
    for name, text in {
        "Own-1.0.txt": "Do what\nyou like.",
        "Alias": "DO WHAT YOU LIKE",
        "Blank.txt": " - ",
    }.items():
        (tmp_path / name).write_text(text)
    docs = make_documents(spark, [(1, "do what you like!"), (2, "")])
    result = scan_licences(docs, scratch, read_licences(spark, str(tmp_path)))
    assert as_multiset(result.select("doc_id", "whole_text_licence")) == as_multiset(
        [(1, "Alias"), (2, None)]
    )
