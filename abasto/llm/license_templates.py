"""Default license templates for :mod:`abasto.llm.licenses`, labelled by SPDX identifier where one exists.

Short licenses are included in full, and long ones are represented by their standard header. Use :func:`read_templates`
to load additional full texts from a directory, such as a copy of the SPDX license list.
"""

from pathlib import Path
from typing import NamedTuple

# Confidence that a match means the text is under that license. A full-text match has weight 1.
MENTION_WEIGHT = 0.4
NOTICE_WEIGHT = 0.9


class Template(NamedTuple):
    """A license text to match: word for word if ``is_name`` or ``is_verbatim`` is set, otherwise allowing edits."""

    label: str
    text: str
    is_name: bool = False
    is_verbatim: bool = False
    weight: float = 1.0


def read_templates(directory: str | Path) -> list[Template]:
    """Load one template per file in a local directory, labelled by the lowercase file name without ``.txt``."""
    files = sorted(path for path in Path(directory).iterdir() if path.is_file())
    return [
        Template(path.name.lower().removesuffix(".txt"), path.read_text("utf-8"))
        for path in files
    ]


# Names of the common license families.
NAME_TEMPLATES = tuple(
    Template(label, name, is_name=True, weight=MENTION_WEIGHT)
    for label, name in (
        ("mit", "MIT License"),
        ("apache", "Apache License"),
        ("gpl", "General Public License"),
    )
)

# Short phrases that identify a specific license.
MENTION_TEMPLATES = tuple(
    Template(label, text, is_verbatim=True, weight=MENTION_WEIGHT)
    for label, text in (
        ("all-rights-reserved", "All rights reserved"),
        ("apache-2.0", "Apache License, Version 2.0"),
        ("gpl-2.0", "General Public License, version 2"),
        ("gpl-3.0", "General Public License, version 3"),
        ("lgpl", "GNU Lesser General Public License"),
        ("lgpl-2.1", "GNU Lesser General Public License, version 2.1"),
        ("lgpl-3.0", "GNU Lesser General Public License, version 3"),
        ("agpl", "GNU Affero General Public License"),
        ("agpl-3.0", "GNU Affero General Public License, version 3"),
        ("mpl-1.1", "Mozilla Public License Version 1.1"),
        ("mpl-2.0", "Mozilla Public License Version 2.0"),
        ("artistic", "The Artistic License"),
        ("cc0-1.0", "CC0 1.0"),
        ("cc-by-4.0", "CC BY 4.0"),
        ("cc-by-4.0", "Creative Commons Attribution 4.0"),
        ("cc-by-sa-4.0", "CC BY-SA 4.0"),
        ("cc-by-sa-4.0", "Creative Commons Attribution-ShareAlike 4.0"),
        ("cc-by-nc-4.0", "CC BY-NC 4.0"),
        ("cc-by-nc-4.0", "Creative Commons Attribution-NonCommercial 4.0"),
        ("cc-by-nd-4.0", "CC BY-ND 4.0"),
        ("cc-by-nc-sa-4.0", "CC BY-NC-SA 4.0"),
        ("cc-by-nc-nd-4.0", "CC BY-NC-ND 4.0"),
    )
)

# Identifiers to detect in SPDX-License-Identifier tags.
SPDX_IDENTIFIERS = """
    0BSD AGPL-3.0 Apache-2.0 Artistic-2.0 BSD-2-Clause BSD-3-Clause BSL-1.0 CC-BY-4.0 CC-BY-SA-4.0 CC0-1.0 EPL-2.0
    GPL-2.0 GPL-3.0 ISC LGPL-2.1 LGPL-3.0 MIT MIT-0 MPL-2.0 Unlicense Zlib
"""
SPDX_TAG_TEMPLATES = tuple(
    Template(
        identifier.lower(),
        f"SPDX-License-Identifier: {identifier}",
        is_verbatim=True,
        weight=NOTICE_WEIGHT,
    )
    for identifier in SPDX_IDENTIFIERS.split()
)

# Standard headers of the long public licenses, and opening sentences of the short ones.
_GNU_HEADER = """
    is free software: you can redistribute it and/or modify it under the terms of the GNU {} Public License as published
    by the Free Software Foundation, either version {} of the License, or (at your option) any later version."""
_APACHE_GRANT = """
    Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with
    the License."""
_APACHE_DISCLAIMER = """
    Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on
    an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied."""
_MPL_1_HEADER = """
    The contents of this file are subject to the Mozilla Public License Version 1.1 (the "License"); you may not use
    this file except in compliance with the License."""
_MIT_GRANT = """
    Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
    documentation files (the "Software"), to deal in the Software without restriction"""
_BSD_GRANT = """
    Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
    following conditions are met"""
_ISC_GRANT = """
    Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
    granted, provided that the above copyright notice and this permission notice appear in all copies."""
HEADER_TEMPLATES = tuple(
    Template(label, text, weight=NOTICE_WEIGHT)
    for label, text in (
        ("gpl-2.0", _GNU_HEADER.format("General", 2)),
        ("gpl-3.0", _GNU_HEADER.format("General", 3)),
        ("lgpl-2.1", _GNU_HEADER.format("Lesser General", 2.1)),
        ("lgpl-3.0", _GNU_HEADER.format("Lesser General", 3)),
        ("agpl-3.0", _GNU_HEADER.format("Affero General", 3)),
        ("apache-2.0", _APACHE_GRANT),
        ("apache-2.0", _APACHE_DISCLAIMER),
        ("mpl-1.1", _MPL_1_HEADER),
        (
            "mpl-2.0",
            "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        ),
        (
            "unlicense",
            "This is free and unencumbered software released into the public domain.",
        ),
        ("mit", _MIT_GRANT),
        ("bsd", _BSD_GRANT),
        ("isc", _ISC_GRANT),
    )
)

# Full texts of the short public licenses, without their copyright lines.
_MIT = f"""{_MIT_GRANT}, including without limitation the rights to use, copy, modify, merge, publish, distribute,
    sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so,
    subject to the following conditions: The above copyright notice and this permission notice shall be included in all
    copies or substantial portions of the Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND,
    EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE
    AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER
    LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE
    SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""
_ISC = f"""{_ISC_GRANT} THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS
    SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR
    ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA
    OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION
    WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."""
_BSD_CONDITIONS = """
    1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
    disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and
    the following disclaimer in the documentation and/or other materials provided with the distribution."""
_BSD_THIRD_CONDITION = """
    3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote
    products derived from this software without specific prior written permission."""
_BSD_DISCLAIMER = """
    THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
    INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
    DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL,
    SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR
    SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY,
    WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE
    OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""
FULL_TEXT_TEMPLATES = (
    Template("mit", _MIT),
    Template("isc", _ISC),
    Template("bsd-2-clause", f"{_BSD_GRANT}:{_BSD_CONDITIONS}{_BSD_DISCLAIMER}"),
    Template(
        "bsd-3-clause",
        f"{_BSD_GRANT}:{_BSD_CONDITIONS}{_BSD_THIRD_CONDITION}{_BSD_DISCLAIMER}",
    ),
)

# Clauses in which long public licenses cite other licenses. They outrank, and so suppress, the mentions they contain.
_MPL_SECONDARY_LICENSES = """
    "Secondary License" means either the GNU General Public License, Version 2.0, the GNU Lesser General Public License,
    Version 2.1, the GNU Affero General Public License, Version 3.0"""
CITATION_TEMPLATES = tuple(
    Template(label, text, is_verbatim=True, weight=MENTION_WEIGHT)
    for label, text in (
        ("gpl", "use the GNU Lesser General Public License instead of this License"),
        (
            "gpl-2.0",
            "Free Software Foundation software is covered by the GNU Lesser General Public License instead",
        ),
        ("gpl-3.0", "13. Use with the GNU Affero General Public License"),
        (
            "gpl-3.0",
            "covered work with a work licensed under version 3 of the GNU Affero General Public License",
        ),
        (
            "gpl-3.0",
            "the special requirements of the GNU Affero General Public License, section 13",
        ),
        ("mpl-2.0", _MPL_SECONDARY_LICENSES),
    )
)

TEMPLATES = (
    NAME_TEMPLATES
    + MENTION_TEMPLATES
    + SPDX_TAG_TEMPLATES
    + HEADER_TEMPLATES
    + FULL_TEXT_TEMPLATES
    + CITATION_TEMPLATES
)
