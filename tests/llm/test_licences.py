import hashlib
import re
import textwrap
from importlib.resources import files
from pathlib import Path

import pytest

from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    assert_no_python_udfs,
    create_documents_df,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support import get_data_dir, frame, collect_sorted_rows
from yearbook.llm import jobs
from yearbook.llm.licence_catalogue import ALL_RIGHTS_RESERVED, catalogue_from_files
from yearbook.llm.licences import EQUIVALENT_SPELLINGS, canonical_digest, scan_licences

SYSTEM_LICENCES = Path("/usr/share/common-licenses")
# Licence files that Debian ships in this directory, mapped to their SPDX identifiers and categories.
SYSTEM_FILES = {
    "Apache-2.0": ("Apache-2.0", "permissive"),
    "Artistic": ("Artistic-1.0-Perl", "permissive"),
    "BSD": ("BSD-3-Clause", "permissive"),
    "CC0-1.0": ("CC0-1.0", "public_domain"),
    **{
        name: (name, "copyleft")
        for name in ("GFDL-1.2", "GFDL-1.3", "LGPL-2.1", "MPL-1.1", "MPL-2.0")
    },
    **{
        name: (f"{name}.0", "copyleft")
        for name in ("GPL-1", "GPL-2", "GPL-3", "LGPL-2", "LGPL-3")
    },
}


def read_licence_text(licence):
    return (files("yearbook.llm") / "licence_texts" / f"{licence}.txt").read_text()


def scan_texts(spark, texts, catalogue=None):
    return [
        tuple(row[2:5])
        for row in sorted(
            scan_licences(create_documents_df(spark, texts), catalogue).collect()
        )
    ]


def test_detects_full_licences_regardless_of_formatting(spark):
    # The copyright holders are fictional.
    mit = "MIT Licence\n\nCopyright (c) 2031 Nobody\n\n" + read_licence_text(
        "MIT"
    ).replace("sublicense", "sub-licence")
    bsd = (
        read_licence_text("BSD-3-Clause")
        .replace("COPYRIGHT HOLDER OR", "COPYRIGHT\nOWNER OR")
        .replace(" and ", " & ")
    )
    bsd = "© 2030 No One\r\nAll rights reserved.\r\n" + bsd.replace(
        "1. ", " * "
    ).replace("2. ", "(b) ")
    zlib = textwrap.indent(read_licence_text("Zlib").upper().replace("'", "’"), "// ")
    expected = [([name], "permissive") for name in ("MIT", "BSD-3-Clause", "Zlib")]
    assert [
        (full_matches, category)
        for full_matches, _, category in scan_texts(spark, [mit, bsd, zlib])
    ] == expected


@pytest.mark.skipif(
    not all((SYSTEM_LICENCES / name).is_file() for name in SYSTEM_FILES),
    reason="no licence files",
)
def test_detects_long_licences_by_digest(spark):
    cases = []
    for name, (licence, category) in SYSTEM_FILES.items():
        text = (SYSTEM_LICENCES / name).read_text()
        terms, closing_line, _ = text.partition("END OF TERMS AND CONDITIONS")
        reformatted = textwrap.indent(
            text.replace("License", "Licence").upper(), "# "
        ).replace("\n", "\r\n")
        cases += [
            (variant, [licence], category)
            for variant in (text, terms, terms + closing_line, reformatted)
        ]
    scanned = scan_texts(spark, [text for text, *_ in cases])
    assert [(full_matches, category) for full_matches, _, category in scanned] == [
        case[1:] for case in cases
    ]
    assert not any(
        full_matches
        for full_matches, *_ in scan_texts(
            spark, [f"{text}\nNo military use." for text, *_ in cases]
        )
    )


def test_catalogue_from_files_matches_by_text_or_digest(spark, data):
    # These licences are fictional.
    (data / "Tea 1.0+.txt").write_text(
        "Bring tea.\nEND OF TERMS AND CONDITIONS\nHow to brew it.\n"
    )
    (data / "Cake.txt").write_text("Bring cake.\n")
    (data / "Blank.txt").write_text("")
    catalogue = catalogue_from_files(spark, str(data), {"Tea 1.0+": "permissive"})
    digests = catalogue.select(
        "licence", "category", canonical_digest("text").alias("digest")
    )
    texts = [
        "BRING TEA",
        "Bring tea. End of terms and conditions. How to brew it.",
        "bring cake",
        "How to brew",
        "",
    ]
    tea = (["Tea 1.0+"], ["Tea 1.0+"], "permissive")
    cake = (["Cake"], ["Cake"], "unknown")
    assert (
        scan_texts(spark, texts, catalogue)
        == scan_texts(spark, texts, digests)
        == [tea, tea, cake, *[([], [], None)] * 2]
    )


def test_modified_licence_text_does_not_match(spark):
    changed = read_licence_text("MIT").replace("free of charge", "for a charge")
    extended = read_licence_text("Zlib") + "No military use."
    assert (
        scan_texts(
            spark, [changed, extended, "This is not released under the MIT License."]
        )
        == [([], [], None)] * 3
    )


def test_detects_embedded_headers_and_notices(spark):
    header = textwrap.indent(
        f"Copyright 2030 Nobody\n\n{read_licence_text('Apache-2.0')}",
        "# ",
        lambda _: True,
    )
    texts = [
        f"{header}\nimport this\n",
        f"{LONG_TEXT}\n/* SPDX-License-Identifier: MIT */\nLicenced under CC BY-NC 4.0",
    ]
    assert scan_texts(spark, texts) == [
        ([], ["Apache-2.0"], "permissive"),
        ([], ["CC-BY-NC-4.0", "MIT"], "restricted"),
    ]


def test_ignores_copyright_sentence_but_scans_rest_of_line(spark):
    texts = [
        f"Copyright (c) 2020 Nobody. {' '.join(read_licence_text('MIT').split())}",
        f"Copyright 2020 N. O. Body, Inc. and friends\n\n{read_licence_text('MIT')}",
        "© 2020 Nobody. Licensed under CC BY-NC 4.0.",
        "Copyright 2020 Nobody Inc. All rights reserved.",
    ]
    expected = [
        *[(["MIT"], "permissive")] * 2,
        (["CC-BY-NC-4.0"], "restricted"),
        ([ALL_RIGHTS_RESERVED], "reserved"),
    ]
    assert [
        (full_matches, category)
        for full_matches, _, category in scan_texts(spark, texts)
    ] == expected


def test_embedded_licence_sets_category_only_without_additional_terms(spark):
    bsd = f"Copyright 2020 Nobody. All rights reserved.\n\n{read_licence_text('BSD-3-Clause')}"
    texts = [
        textwrap.indent(bsd, "# ", lambda _: True) + "import this\n",
        f"/*\n{textwrap.indent(bsd, ' * ', lambda _: True)} */\n\nint main;\n".replace(
            "\n", "\r\n"
        ),
        f"A tool.\n\nLicence\n\n{read_licence_text('MIT')}",
        f"{read_licence_text('MIT')}\nCommercial use is forbidden.",
        f"{read_licence_text('MIT')}Commercial use is forbidden.",
    ]
    assert [
        row[3:]
        for row in sorted(scan_licences(create_documents_df(spark, texts)).collect())
    ] == [
        *[(["BSD-3-Clause", ALL_RIGHTS_RESERVED], "permissive", [])] * 2,
        (["MIT"], "permissive", []),
        *[(["MIT"], None, ["MIT"])] * 2,
    ]


def test_canonical_digest_matches_reference(spark):
    def normalize_line(line):
        stripped = line.lstrip(" #*/(")
        if re.match(r"copyright *(\(c\)|©|[0-9]{4})|©", stripped):
            return stripped.partition(". ")[2]
        return re.sub(r"^([0-9]{1,2}[.)]|[a-z]\)) ", "", stripped)

    def reference_digest(text):
        lines = map(normalize_line, (text or "").lower().split("\n"))
        normalized = "".join(
            char for char in "".join(lines) if char.isalnum() or char == "&"
        )
        for variant, spelling in EQUIVALENT_SPELLINGS.items():
            normalized = normalized.replace(variant, spelling)
        return hashlib.sha256(normalized.encode()).hexdigest()

    texts = [row["text"] for row in read_table_rows("sf0.01", "documents")] + [
        text for _, text in EDGE_CASE_ROWS
    ]
    texts += [
        f"# © 2020 Nobody. Whilst & co\n{read_licence_text(name)}"
        for name in ("BSD-3-Clause", "Apache-2.0", "Zlib")
    ]
    digests = create_documents_df(spark, texts).select(
        "doc_id", canonical_digest("text")
    )
    assert collect_sorted_rows(digests) == list(enumerate(map(reference_digest, texts)))


def test_only_real_copyright_lines_are_ignored(spark):
    texts = [
        "terms",
        "(C) 1999 Nobody\nTerms!",
        "Copyright <year> <owner>\nterms",
        "copyright notice\nterms",
    ]
    digests = [
        row[1]
        for row in collect_sorted_rows(
            create_documents_df(spark, texts).select("doc_id", canonical_digest("text"))
        )
    ]
    assert [digest == digests[0] for digest in digests] == [True, True, True, False]


def test_licence_job_detects_all_notices_in_sample_documents(spark):
    notices = {
        "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
        "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
        "All rights reserved.": "LicenseRef-All-Rights-Reserved",
        "Released under the MIT License.": "MIT",
    }
    expected = [
        (
            row["doc_id"],
            ",".join(
                name
                for line, name in notices.items()
                if line in row["text"].split("\n")
            ),
        )
        for row in read_table_rows("sf0.01", "documents")
    ]
    result = jobs.document_licences(spark, get_data_dir("sf0.01"))
    assert collect_sorted_rows(result.select("doc_id", "licences")) == expected
    assert_no_python_udfs(result)


def test_handles_edge_case_rows_and_catalogue_entries(spark):
    entries = [
        ("A", "permissive", "the same ROW comes twice"),
        ("B", "house rules", "The same row, comes twice"),
    ]
    entries += [
        entries[0],
        ("C", "permissive", None),
        ("D", "permissive", "..."),
        (None, None, "A row without an id"),
    ]
    catalogue = frame(spark, "licence string, category string, text string", entries)
    scanned = scan_licences(
        with_conflicting_columns(create_documents_df(spark, EDGE_CASE_ROWS)), catalogue
    )
    expected = [(i, [], None) for i in (None, 1, 2, 3, 4, 5, 7, 7)] + [
        (6, ["A", "B"], "house rules")
    ]
    assert collect_sorted_rows(
        scanned.select("doc_id", "licences", "category")
    ) == collect_sorted_rows(expected)
    assert scan_texts(spark, [], catalogue) == []
    assert scan_texts(spark, ["text"], catalogue.limit(0)) == [([], [], None)]
