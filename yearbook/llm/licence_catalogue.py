"""Build catalogues of known licences from the built-in defaults or a directory of licence files."""

from __future__ import annotations

import csv
from collections.abc import Iterator, Mapping
from importlib.resources import files
from itertools import product

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Ordered from least to most restrictive.
CATEGORIES = ("public_domain", "permissive", "copyleft", "restricted", "reserved")
ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"

# Maps each SPDX identifier to its category and the aliases used in licence notices.
_LICENCES = {
    "CC0-1.0": ("public_domain", "CC0", "CC0 1.0 Universal"),
    "Unlicense": ("public_domain",),
    "0BSD": ("permissive", "BSD Zero Clause License"),
    "Apache-2.0": ("permissive", "Apache License 2.0", "Apache License, Version 2.0"),
    "Artistic-1.0-Perl": ("permissive", "Perl Artistic License"),
    "BSD-2-Clause": ("permissive", "2-Clause BSD License", "Simplified BSD License"),
    "BSD-3-Clause": ("permissive", "3-Clause BSD License", "New BSD License"),
    "CC-BY-4.0": (
        "permissive",
        "Creative Commons Attribution 4.0 International License",
    ),
    "ISC": ("permissive",),
    "MIT": ("permissive", "MIT License (MIT)"),
    "Zlib": ("permissive",),
    "AGPL-3.0": ("copyleft", "AGPLv3", "GNU Affero General Public License, version 3"),
    "CC-BY-SA-4.0": (
        "copyleft",
        "Creative Commons Attribution-ShareAlike 4.0 International License",
    ),
    "GFDL-1.2": ("copyleft", "GNU Free Documentation License, Version 1.2"),
    "GFDL-1.3": ("copyleft", "GNU Free Documentation License, Version 1.3"),
    "GPL-1.0": ("copyleft", "GPLv1", "GNU General Public License, version 1"),
    "GPL-2.0": (
        "copyleft",
        "GPLv2",
        "GNU General Public License v2.0",
        "GNU General Public License, version 2",
    ),
    "GPL-3.0": (
        "copyleft",
        "GPLv3",
        "GNU General Public License v3.0",
        "GNU General Public License, version 3",
    ),
    "LGPL-2.0": ("copyleft", "LGPLv2", "GNU Library General Public License, version 2"),
    "LGPL-2.1": (
        "copyleft",
        "LGPLv2.1",
        "GNU Lesser General Public License, version 2.1",
    ),
    "LGPL-3.0": ("copyleft", "LGPLv3", "GNU Lesser General Public License, version 3"),
    "MPL-1.1": (
        "copyleft",
        "Mozilla Public License 1.1",
        "Mozilla Public License, Version 1.1",
    ),
    "MPL-2.0": (
        "copyleft",
        "Mozilla Public License 2.0",
        "Mozilla Public License, Version 2.0",
    ),
    "CC-BY-NC-4.0": (
        "restricted",
        "Creative Commons Attribution-NonCommercial 4.0 International License",
    ),
    "CC-BY-NC-SA-4.0": (
        "restricted",
        "Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License",
    ),
    "CC-BY-ND-4.0": (
        "restricted",
        "Creative Commons Attribution-NoDerivatives 4.0 International License",
    ),
}
# A one-line notice combines one option from each group, followed by a licence name.
_NOTICE_PARTS = (
    ("", "This work is", "This project is", "This software is", "This file is"),
    ("licensed under", "released under", "distributed under", "available under"),
    ("", "a", "the", "the terms of the"),
)
# Licences whose first paragraph is enough to identify a text based on them.
_IDENTIFIED_BY_OPENING = ("0BSD", "Apache-2.0", "GPL-3.0", "ISC", "MIT")
# Text after this marker only explains how to apply the licence. Copies often end just before or after the marker.
_END_OF_TERMS = "END OF TERMS AND CONDITIONS"
_CATEGORY_BY_LICENCE = {
    licence: category for licence, (category, *_) in _LICENCES.items()
}


def build_default_catalogue(spark: SparkSession) -> DataFrame:
    """Build the default catalogue of licence texts, opening paragraphs, headers and one-line notices.

    The columns are `(licence, category, text, digest, is_opening)`. Long licences store only the digest of their
    `catalogue_from_files` entry, and all other entries store only the text.
    """
    rows = [(ALL_RIGHTS_RESERVED, "reserved", "All rights reserved.", None, False)]
    for licence, (category, *aliases) in _LICENCES.items():
        names = (licence, f"{licence} License", *aliases)
        texts = [
            *_generate_notices(licence, names),
            *_generate_text_variants(licence, names),
        ]
        rows += [(licence, category, text, None, False) for text in texts]
    rows += [
        (
            name,
            _CATEGORY_BY_LICENCE[name],
            _read_licence_text(name).split("\n\n")[0],
            None,
            True,
        )
        for name in _IDENTIFIED_BY_OPENING
    ]
    digests = csv.DictReader(
        (files(__package__) / "licence_digests.csv")
        .read_text(encoding="utf-8")
        .splitlines()
    )
    rows += [
        (
            entry["licence"],
            _CATEGORY_BY_LICENCE[entry["licence"]],
            None,
            entry["digest"],
            False,
        )
        for entry in digests
    ]
    columns = ["licence", "category", "text", "digest", "is_opening"]
    return spark.createDataFrame(pa.table(list(map(list, zip(*rows))), columns))


def catalogue_from_files(
    spark: SparkSession, licence_dir: str, categories: Mapping[str, str] | None = None
) -> DataFrame:
    """Load `(licence, category, text)` rows from files named `<licence>.txt`, such as those in the SPDX list.

    A licence with a "how to apply" appendix is also listed without that appendix. `categories` extends and overrides
    the built-in mapping. Any other licence gets the category `unknown`, which ranks as the most restrictive.
    """
    merged_categories = _CATEGORY_BY_LICENCE | dict(categories or {})
    category_map = F.map_from_arrays(
        F.lit(list(merged_categories)), F.lit(list(merged_categories.values()))
    )
    file_name = F.url_decode(F.replace("_metadata.file_name", F.lit("+"), F.lit("%2B")))
    licence = F.regexp_replace(file_name, r"\.txt\z", "")
    terms = F.substring_index("value", _END_OF_TERMS, 1)
    terms_with_marker = F.when(
        F.col("value").contains(_END_OF_TERMS), F.concat(terms, F.lit(_END_OF_TERMS))
    )
    return spark.read.text(licence_dir, wholetext=True).select(
        licence.alias("licence"),
        F.coalesce(category_map[licence], F.lit("unknown")).alias("category"),
        F.explode(
            F.array_distinct(
                F.array_compact(F.array("value", terms, terms_with_marker))
            )
        ).alias("text"),
    )


def _generate_notices(licence: str, names: tuple[str, ...]) -> Iterator[str]:
    yield f"SPDX-License-Identifier: {licence}"
    if "GPL" in licence or "GFDL" in licence:
        yield from (
            f"SPDX-License-Identifier: {licence}-{suffix}"
            for suffix in ("only", "or-later")
        )
    yield from (f"License: {name}" for name in names)
    yield from map(" ".join, product(*_NOTICE_PARTS, names))


def _generate_text_variants(licence: str, names: tuple[str, ...]) -> Iterator[str]:
    """Yield the bundled licence text with each optional title, with and without an "All rights reserved." line."""
    if body := _read_licence_text(licence):
        titles = ("", *names, *(f"The {name}" for name in names))
        yield from map("\n".join, product(titles, ("", "All rights reserved."), [body]))


def _read_licence_text(licence: str) -> str | None:
    path = files(__package__) / "licence_texts" / f"{licence}.txt"
    return path.read_text(encoding="utf-8") if path.is_file() else None
