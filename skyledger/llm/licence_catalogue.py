"""Built-in licence catalogue: short texts and headers from `licence_texts`, notices, and digests of long texts."""

from collections.abc import Iterator
from itertools import product
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from skyledger.llm.licences import licence_digests

_TEXTS_DIR = Path(__file__).with_name("licence_texts")

# Maps each SPDX identifier to its category and the names used for it in notices.
_LICENCES = {
    "CC0-1.0": ("public_domain", ["CC0", "CC0 1.0", "CC0 1.0 Universal"]),
    "Unlicense": ("public_domain", ["the Unlicense"]),
    "MIT": ("permissive", ["the MIT License", "the MIT License (MIT)"]),
    "ISC": ("permissive", ["the ISC License"]),
    "Zlib": ("permissive", ["the zlib License"]),
    "BSD-2-Clause": (
        "permissive",
        ["the BSD 2-Clause License", "the Simplified BSD License"],
    ),
    "BSD-3-Clause": ("permissive", ["the BSD 3-Clause License", "the New BSD License"]),
    "Apache-2.0": (
        "permissive",
        ["the Apache License, Version 2.0", "the Apache License 2.0"],
    ),
    "CC-BY-4.0": (
        "permissive",
        ["CC BY 4.0", "a Creative Commons Attribution 4.0 International License"],
    ),
    "CC-BY-SA-4.0": ("copyleft", ["CC BY-SA 4.0"]),
    "MPL-2.0": (
        "copyleft",
        ["the Mozilla Public License, version 2.0", "the Mozilla Public License 2.0"],
    ),
    "GFDL-1.3": ("copyleft", ["the GNU Free Documentation License, version 1.3"]),
    "LGPL-2.1": (
        "copyleft",
        ["the GNU Lesser General Public License, version 2.1", "the LGPLv2.1"],
    ),
    "LGPL-3.0": (
        "copyleft",
        ["the GNU Lesser General Public License, version 3", "the LGPLv3"],
    ),
    "GPL-2.0": ("copyleft", ["the GNU General Public License, version 2", "the GPLv2"]),
    "GPL-3.0": ("copyleft", ["the GNU General Public License, version 3", "the GPLv3"]),
    "AGPL-3.0": (
        "copyleft",
        ["the GNU Affero General Public License, version 3", "the AGPLv3"],
    ),
    "CC-BY-NC-4.0": ("non_commercial", ["CC BY-NC 4.0"]),
    "CC-BY-NC-SA-4.0": ("non_commercial", ["CC BY-NC-SA 4.0"]),
    "CC-BY-NC-ND-4.0": ("non_commercial", ["CC BY-NC-ND 4.0"]),
}

# Precomputed `licence_digests` of the official texts of long licences. Apache-2.0 has two extra variants: one without
# the appendix, and one that also omits the closing line before it.
_LONG_TEXT_DIGESTS = {
    "f213b407df637bc294997de205aecfc82e06a5e4ef6d75893ec348ca26dd13c2": "Apache-2.0",
    "24ba171ebbbd6eca7b8e3ff38b568cbcf55acee49ca31ff39168122f6ddc98fe": "Apache-2.0",
    "d4660dd61c430428a5a8a94b10068fbbbf015ab69577e38e518d54f2a6b291c6": "Apache-2.0",
    "39d45f9c62b038145006a228a201a41f601ba17dc8b3133443fa291466ba1913": "CC0-1.0",
    "3e03599855be6f5154c1bba1c4189768a3518f5863527559438fa78fa2262af5": "GFDL-1.3",
    "2e8e378a3d24393c0f3fd1439ffbe84e750886c09715e622426a6a0e54fa1bee": "GPL-2.0",
    "3695e90f7fe4b461853cec533de5675ab2b6b1fcafcb504d6c64ded76f675d64": "GPL-3.0",
    "f2755dc4b609b314faab32d30ca6d0466b60adc931cece2ea4f0b61f483bfc98": "LGPL-2.1",
    "cb8c0f424bdd5c42a0b18285893829d988e9fb9a00d0cd604a59ebe8da7eeb45": "LGPL-3.0",
    "8dce888cb942d93cebeb8e0fea8afac43e084f54254ac4d9b99cfde68a62468b": "MPL-2.0",
}

# For these, `licence_texts` holds the file header. Its first paragraph names the licence, so it is also a valid notice.
_LICENCES_WITH_HEADERS = ("Apache-2.0", "GPL-3.0", "MPL-2.0")

# Notices are generated from the Cartesian product of these parts, followed by a licence name.
_NOTICE_PARTS = (
    ("", "This work is", "This project is", "This software is", "This file is"),
    ("licensed", "released", "distributed", "available"),
    ("under", "under the terms of"),
)


def _iter_text_variants(licence: str, names: list[str]) -> Iterator[str]:
    yield f"SPDX-License-Identifier: {licence}"
    yield from map(" ".join, product(*_NOTICE_PARTS, names))
    if (path := _TEXTS_DIR / f"{licence}.txt").exists():
        text = path.read_text(encoding="utf-8")
        titles = {"", *names, *(name.removeprefix("the ") for name in names)}
        yield from (f"{title}\n\n{text}" for title in sorted(titles))
        if licence in _LICENCES_WITH_HEADERS:
            yield text.partition("\n\n")[0]


def known_licences(spark: SparkSession) -> DataFrame:
    """Return one row (`licence`, `category`, `text`) per variant of each short text, header and notice."""
    rows = [
        {
            "licence": "LicenseRef-All-Rights-Reserved",
            "category": "proprietary",
            "text": "All rights reserved.",
        }
    ]
    for licence, (category, names) in _LICENCES.items():
        rows += (
            {"licence": licence, "category": category, "text": text}
            for text in _iter_text_variants(licence, names)
        )
    return spark.createDataFrame(pa.Table.from_pylist(rows))


def known_digests(spark: SparkSession) -> DataFrame:
    """Return the `licence_digests` of all built-in short and long texts. Union with your own to add licences."""
    rows = [
        {"licence": name, "category": _LICENCES[name][0], "digest": digest}
        for digest, name in _LONG_TEXT_DIGESTS.items()
    ]
    return licence_digests(known_licences(spark)).unionByName(
        spark.createDataFrame(pa.Table.from_pylist(rows))
    )
