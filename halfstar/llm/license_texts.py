"""Well-known license texts, standard headers and one-line notices, keyed by SPDX identifier."""

from collections import Counter
from importlib import resources

NO_LICENSE = "LicenseRef-All-Rights-Reserved"

_BSD_OPENING = """Redistribution and use in source and binary forms, with or without modification,
are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions
and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of
conditions and the following disclaimer in the documentation and/or other materials provided with
the distribution."""

_BSD_NO_ENDORSEMENT = """3. Neither the name of the copyright holder nor the names of its
contributors may be used to endorse or promote products derived from this software without specific
prior written permission."""

_BSD_DISCLAIMER = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS"
AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF
MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE
COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL,
EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS
OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY
THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR
OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY
OF SUCH DAMAGE."""

_ISC_GRANT = """Permission to use, copy, modify, and/or distribute this software for any purpose
with or without fee is hereby granted"""

_ISC_DISCLAIMER = """THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH
REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO
EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY
DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT,
NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE."""

_GNU_HEADER = """This program is free software: you can redistribute it and/or modify it under the
terms of the {name} as published by the Free Software Foundation, either version {version} of the
License, or (at your option) any later version."""

# Text after this marker only explains how to apply the license, and copies often omit it.
_END_OF_TERMS = "END OF TERMS AND CONDITIONS"
_UNLICENSE_LINK = "For more information, please refer to <https://unlicense.org/>"

# Short licenses and the standard headers of long ones. See `load_full_license_texts` for the rest.
SHORT_LICENSE_TEXTS = {
    "0BSD": f"{_ISC_GRANT}.\n\n{_ISC_DISCLAIMER}",
    "Apache-2.0": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use
this file except in compliance with the License. You may obtain a copy of the License at

http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software distributed under the License
is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or
implied. See the License for the specific language governing permissions and limitations under the
License.""",
    "BSD-2-Clause": f"{_BSD_OPENING}\n\n{_BSD_DISCLAIMER}",
    "BSD-3-Clause": f"{_BSD_OPENING}\n\n{_BSD_NO_ENDORSEMENT}\n\n{_BSD_DISCLAIMER}",
    "ISC": f"""{_ISC_GRANT}, provided that the above copyright notice and this permission notice
appear in all copies.\n\n{_ISC_DISCLAIMER}""",
    "MIT": """Permission is hereby granted, free of charge, to any person obtaining a copy of this
software and associated documentation files (the "Software"), to deal in the Software without
restriction, including without limitation the rights to use, copy, modify, merge, publish,
distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or
substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT
NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM,
DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT
OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.""",
    "MPL-2.0": """This Source Code Form is subject to the terms of the Mozilla Public License, v.
2.0. If a copy of the MPL was not distributed with this file, You can obtain one at
https://mozilla.org/MPL/2.0/.""",
}

# Full license names. Versioned license families also list their versions.
_UNVERSIONED_NAMES = {
    "0BSD": "BSD Zero Clause License",
    "BSD-2-Clause": "BSD 2-Clause License",
    "BSD-3-Clause": "BSD 3-Clause License",
    "ISC": "ISC License",
    "MIT": "MIT License",
    "Unlicense": "Unlicense",
    "Zlib": "zlib License",
}
_VERSIONED_NAMES = {
    "AGPL": ("GNU Affero General Public License", ["3.0"]),
    "Apache": ("Apache License", ["2.0"]),
    "CC-BY": ("Creative Commons Attribution", ["3.0", "4.0"]),
    "CC-BY-NC": ("Creative Commons Attribution-NonCommercial", ["3.0", "4.0"]),
    "CC-BY-NC-ND": (
        "Creative Commons Attribution-NonCommercial-NoDerivatives",
        ["3.0", "4.0"],
    ),
    "CC-BY-NC-SA": (
        "Creative Commons Attribution-NonCommercial-ShareAlike",
        ["3.0", "4.0"],
    ),
    "CC-BY-ND": ("Creative Commons Attribution-NoDerivatives", ["3.0", "4.0"]),
    "CC-BY-SA": ("Creative Commons Attribution-ShareAlike", ["3.0", "4.0"]),
    "CC0": ("Creative Commons Zero", ["1.0"]),
    "EPL": ("Eclipse Public License", ["1.0", "2.0"]),
    "GPL": ("GNU General Public License", ["2.0", "3.0"]),
    "LGPL": ("GNU Lesser General Public License", ["2.1", "3.0"]),
    "MPL": ("Mozilla Public License", ["1.1", "2.0"]),
}

# Templates for common one-line license notices.
NOTICE_TEMPLATES = [
    f"{subject}{verb} under {article}{{}}"
    for subject in ("", "This work is ", "This project is ", "This software is ")
    for verb in ("licensed", "released", "distributed")
    for article in ("", "the ", "the terms of the ")
] + ["License: {}", "SPDX-License-Identifier: {}"]


def get_license_aliases() -> list[tuple[str, str]]:
    """Return (SPDX identifier, alias) pairs for the names a notice may use for each license."""
    aliases = [
        (spdx, name)
        for spdx, full_name in _UNVERSIONED_NAMES.items()
        for name in (spdx, full_name)
    ]
    for family, (full_name, versions) in _VERSIONED_NAMES.items():
        aliases += [
            (f"{family}-{version}", f"{name} {prefix}{number}")
            for version in versions
            for name in (family, full_name)
            for prefix in ("", "v", "version ")
            for number in sorted({version, version.removesuffix(".0")})
        ]
    return aliases


def load_full_license_texts() -> dict[str, str]:
    """Load the license files bundled with the package, keyed by SPDX identifier."""
    files = (resources.files(__package__) / "license_files").iterdir()
    return {
        file.name.removesuffix(".txt"): file.read_text("utf-8")
        for file in sorted(files, key=lambda file: file.name)
    }


def get_license_texts() -> list[tuple[str, str]]:
    """Return (SPDX identifier, text) pairs for all known license text variants.

    Short licenses are listed with and without a title, and all licenses with and without their
    appendix. The first paragraph of a `SHORT_LICENSE_TEXTS` entry is also listed if it is unique,
    so that the license can be detected inside a longer document.
    """
    first_paragraphs = {
        spdx: text.partition("\n\n")[0] for spdx, text in SHORT_LICENSE_TEXTS.items()
    }
    counts = Counter(first_paragraphs.values())
    texts = [
        *SHORT_LICENSE_TEXTS.items(),
        *((spdx, text) for spdx, text in first_paragraphs.items() if counts[text] == 1),
    ]
    full_texts = load_full_license_texts()
    texts += [
        (spdx, variant)
        for spdx, text in full_texts.items()
        for variant in _get_text_variants(text)
    ]
    for spdx, name in _UNVERSIONED_NAMES.items():
        titles = (name, f"The {name}", f"The {name} ({spdx})")
        texts += [
            (spdx, f"{title}\n\n{(SHORT_LICENSE_TEXTS | full_texts)[spdx]}")
            for title in titles
        ]
    for family in ("AGPL", "GPL", "LGPL"):
        name, versions = _VERSIONED_NAMES[family]
        texts += [
            (
                f"{family}-{v}-or-later",
                _GNU_HEADER.format(name=name, version=v.removesuffix(".0")),
            )
            for v in versions
        ]
    return [*texts, (NO_LICENSE, "All rights reserved.")]


def _get_text_variants(text: str) -> list[str]:
    """Return the published license text and variants truncated at the end of its terms."""
    terms, end_marker, _ = text.partition(_END_OF_TERMS)
    return sorted({text, terms + end_marker, terms, text.partition(_UNLICENSE_LINK)[0]})
