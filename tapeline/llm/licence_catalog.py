"""Catalog of known licences: texts for short licences and notices, digests for long licences."""

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, regexp_replace

# The text of short permissive licences, without their titles and copyright lines.
_MIT = """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction,
including without limitation the rights to use, copy, modify, merge, publish, distribute,
sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial
portions of the Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT
NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES
OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN
CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.
"""
_ISC = """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee
is hereby granted{condition}.
THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS
SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE
AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES
WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE
OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS
SOFTWARE.
"""
_ISC_CONDITION = """,
provided that the above copyright notice and this permission notice appear in all copies"""
_BSD = """
Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions
and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions
and the following disclaimer in the documentation and/or other materials provided with the
distribution.
{third_clause}
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND
FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR
CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL
DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE,
DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER
IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF
THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.
"""
_BSD_THIRD_CLAUSE = """
3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse
or promote products derived from this software without specific prior written permission.
"""

# Long licences: the SPDX identifier, and the length and SHA-256 of the text's canonical form. A
# licence's second entry covers the text up to "END OF TERMS AND CONDITIONS", without the appendix.
_DIGESTS = """
Apache-2.0         8275 465c0b1710f277ed651a3b35aacd3e49cb686e679f396dd77faef754769697c8
Apache-2.0         7430 108472c690cd6c30d0f89b9d8902ac6eae5a43c1cf01710dc5389b04dada733a
Artistic-1.0-Perl  4832 e1fa9a11cce5cc6214496f02833af373a6b77897fa3287b804c2488f505d058c
CC0-1.0            5588 c61063825d06577bee1bbffaf864a7cb3636db3bb42b09c37fcbea6ed0da3572
GFDL-1.2          16237 a52ade75e42029c853f718f5ffdc321c3101f428e723035dd126c8c1248ca8f9
GFDL-1.3          18252 45858bdb704677188cab58efff17aad91bb01b805d8084b20f2dadf451fa4103
GPL-1.0            9677 415e1cbe182c8e01d8eef529a7989e725e12684f9996e71989919c2c294624d8
GPL-1.0            7755 a55397f8727ae7acc389584246534d95bed1ac7c8d39baeafa4eccdb4c20637b
GPL-2.0           14118 8e82fba5a143a26bc28aa8637f3d6d50d4e1a5f2148954b0cd670a0b2e1632ae
GPL-2.0           11957 f7eff6292492707fab3a3277d4686cf29741010e825652bc6290276be5f88017
GPL-3.0           27677 641b2023c60a052ec3762c30d16f4e5f507e697afdb8891519fab474289672d6
GPL-3.0           25684 577fbeaa5dac15b3d2f639357a087558475ef8b565b6461cbecbcf96d1d8c8e0
LGPL-2.0          19895 9c605ac1baafe7fecfa5992647a430501a3e1d758205af8d28443f7b487d6cd4
LGPL-2.0          18379 8e47f47c0d29da672548a42b493f9daa7feda94b5e786242cf6886d175bd5674
LGPL-2.1          20780 c3eb20dce867ac44c490f1c9e22a60be1d3e3d7a14e446559b536ed01e99edce
LGPL-2.1          19266 0ee3efb78dfadae0e3b326d8c0d94336441c1fe32fbd6fbdbc4e4e87750bb6d9
LGPL-3.0           5854 a998df015deafedebb3ccb9677c0a7656a455b5b9aac95fb4356cdc13ef54d98
MPL-1.1           18648 05473efb1d4b0d464200a7cc735a72d8cee99d3e146f1152d2b9007e1343b8cf
MPL-2.0           11897 86def89f6c27e0d338c450dcb879a9cb010f8115eadfcaf3b374f338af6f9723
"""

# Licence names used in one-line notices, keyed by SPDX identifier.
_NAMES = {
    "MIT": ["MIT License", "MIT License (MIT)"],
    "ISC": ["ISC License"],
    "0BSD": ["BSD Zero Clause License"],
    "BSD-2-Clause": ["BSD 2-Clause License"],
    "BSD-3-Clause": ["BSD 3-Clause License"],
    "Unlicense": ["Unlicense"],
    "CC0-1.0": ["CC0 1.0", "CC0 1.0 Universal"],
}
_VERSIONED_NAMES = {
    "Apache": ("Apache License", ["1.1", "2.0"]),
    "MPL": ("Mozilla Public License", ["1.1", "2.0"]),
    "EPL": ("Eclipse Public License", ["1.0", "2.0"]),
    "GPL": ("GNU General Public License", ["2.0", "3.0"]),
    "LGPL": ("GNU Lesser General Public License", ["2.1", "3.0"]),
    "AGPL": ("GNU Affero General Public License", ["3.0"]),
    "GFDL": ("GNU Free Documentation License", ["1.2", "1.3"]),
}
_CC_TERMS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "SA": "ShareAlike",
    "ND": "NoDerivatives",
}
_CC_CODES = ["BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND"]
_NOTICE_SUBJECTS = [
    "",
    *(f"This {noun} is " for noun in ("work", "file", "software", "project")),
]
_NOTICE_VERBS = ["licensed", "released", "distributed", "available"]


def builtin_licences(spark: SparkSession) -> DataFrame:
    """Return the full text of five short licences and common one-line notices for over thirty."""
    entries = [*_full_texts(), *_notices()]
    return spark.createDataFrame(entries, "licence_id string, text string")


def builtin_digests(spark: SparkSession) -> DataFrame:
    """Return ``licence_id, digest, length`` for Apache, GNU, Mozilla and other long licences."""
    lines = map(str.split, _DIGESTS.strip().splitlines())
    entries = [
        (name, bytes.fromhex(digest), int(length)) for name, length, digest in lines
    ]
    return spark.createDataFrame(
        entries, "licence_id string, digest binary, length int"
    )


def read_licence_folder(spark: SparkSession, path: str) -> DataFrame:
    """Read one licence per file. Its id is the file name without ``.txt``, as in the SPDX list."""
    licence_id = regexp_replace("_metadata.file_name", r"\.txt$", "").alias(
        "licence_id"
    )
    return spark.read.text(path, wholetext=True).select(
        licence_id, col("value").alias("text")
    )


def _full_texts() -> Iterator[tuple[str, str]]:
    bodies = {
        "MIT": _MIT,
        "ISC": _ISC.format(condition=_ISC_CONDITION),
        "0BSD": _ISC.format(condition=""),
        "BSD-2-Clause": _BSD.format(third_clause=""),
        "BSD-3-Clause": _BSD.format(third_clause=_BSD_THIRD_CLAUSE),
    }
    for licence_id, body in bodies.items():
        titles = [
            f"{article}{name}"
            for name in _NAMES[licence_id]
            for article in ("", "The ")
        ]
        for title in ["", *titles]:
            yield licence_id, title + body


def _notices() -> Iterator[tuple[str, str]]:
    yield "LicenseRef-all-rights-reserved", "All rights reserved."
    prefixes = [
        f"{subject}{verb} under {article}"
        for subject in _NOTICE_SUBJECTS
        for verb in _NOTICE_VERBS
        for article in ("", "the ")
    ]
    for licence_id, names in _names():
        yield licence_id, f"SPDX-License-Identifier: {licence_id}"
        yield from (
            (licence_id, prefix + name) for name in names for prefix in prefixes
        )


def _names() -> Iterator[tuple[str, list[str]]]:
    yield from _NAMES.items()
    for family, (name, versions) in _VERSIONED_NAMES.items():
        for version in versions:
            numbers = sorted({version, version.removesuffix(".0")})
            prefixes = [
                f"{name}, version ",
                f"{name} v",
                f"{name} ",
                f"{family} v",
                f"{family} ",
            ]
            yield f"{family}-{version}", [
                prefix + number for prefix in prefixes for number in numbers
            ]
    for code in _CC_CODES:
        terms = "-".join(_CC_TERMS[term] for term in code.split("-"))
        for version, jurisdiction in (("3.0", "Unported"), ("4.0", "International")):
            full_name = f"Creative Commons {terms} {version} {jurisdiction} License"
            yield f"CC-{code}-{version}", [
                f"CC {code} {version}",
                full_name,
                f"a {full_name}",
            ]
