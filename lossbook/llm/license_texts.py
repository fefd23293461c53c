"""Built-in license catalogue: short license texts, standard headers, one-line notices and digests of long texts.

Licenses are keyed by SPDX identifier.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"

# Digests computed by ``build_catalogue`` from the full texts of long licenses, as shipped by Debian.
LONG_TEXT_DIGESTS = {
    "Apache-2.0": "6143bef1d1029e4b1164eb0883da072914e5829c61c7fe5315220d8aab1a5ee6",
    "Artistic-1.0-Perl": "0b2d9a8f02e70510bb78040ef79d0182a1ce0aeaffaab13a274e46e7ec26faa2",
    "CC0-1.0": "a1c5451395262a9c57097cf8ed1be6259bce24f74691c20b350916c920658336",
    "GFDL-1.2": "e74fc7b564a6a060b01406d178bf8047d1948e418c0afecc4a4f628b5e4110de",
    "GFDL-1.3": "af030cf9d06dc0fc02ed9b70a4be6da4b274e2fe946a622cc398a964015b5723",
    "GPL-1.0": "38f7ffedf6f90ecfd8a9f9648f3ca219851d401ab9649e1ed23dcf53a728ad27",
    "GPL-2.0": "6b0593b5fafa9ab7a6f7dbaabdb9ef339a4011dafc15d1a157cd626b5adac273",
    "GPL-3.0": "8523271614e4d44f9d07d2cd76ea44c9932a986c326af4d9590f3bd99a04cb84",
    "LGPL-2.0": "9cdf0399447b3e7196a53dc634bf3f36696863cf57f3cd9f9a9b670303c84449",
    "LGPL-2.1": "3267c2d9493182be7168d4cba359fd9bd1b31d3103be70178c01558186f9bcab",
    "LGPL-3.0": "9da940a5cdd0ef8c6da67bf24cbe851115f32bfcb87aa56b7dec93a85f943e6d",
    "MPL-1.1": "a7dad95978f506c642d3935585e0a33d63e1b2284ee8a87044178d7029154dc4",
    "MPL-2.0": "38012e6a06af79770946c2e6f2ab20888eaeaa97943326ae9bf6a7a7bacc9a61",
}

MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted{condition}.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN
ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE."""
_ISC_CONDITION = ", provided that the above copyright notice and this permission notice appear in all copies"

_BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that
the following conditions are met:

{clauses}

THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL,
SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR
SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY,
WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF
THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""
_BSD_CLAUSES = (
    """Redistributions of source code must retain the above copyright notice, this list of conditions and the following
    disclaimer.""",
    """Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the
    following disclaimer in the documentation and/or other materials provided with the distribution.""",
    """Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote
    products derived from this software without specific prior written permission.""",
)

_APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at

http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an
"AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific
language governing permissions and limitations under the License."""

_GNU_HEADER = """This {work} is free software: you can redistribute it and/or modify it under the terms of the {name} as
published by the Free Software Foundation, either version {version} of the License, or (at your option) any later
version."""
_GNU_LICENSES = {
    "GPL-2.0": ("GNU General Public License", "2"),
    "GPL-3.0": ("GNU General Public License", "3"),
    "LGPL-2.1": ("GNU Lesser General Public License", "2.1"),
    "LGPL-3.0": ("GNU Lesser General Public License", "3"),
    "AGPL-3.0": ("GNU Affero General Public License", "3"),
}
_OTHER_VERSIONED_LICENSES = {
    "Apache-2.0": ("Apache License", "2.0"),
    "EPL-2.0": ("Eclipse Public License", "2.0"),
    "MPL-2.0": ("Mozilla Public License", "2.0"),
}
_UNVERSIONED_LICENSES = (
    "0BSD",
    "BSD-2-Clause",
    "BSD-3-Clause",
    "CC0-1.0",
    "ISC",
    "MIT",
    "Unlicense",
    "Zlib",
)
_CC_TERMS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "ND": "NoDerivatives",
    "SA": "ShareAlike",
}
_CC_LICENSES = ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND")

# A one-line notice consists of a subject, a verb and a license alias.
_NOTICE_SUBJECTS = ("", "This work is", "This project is", "This software is")
_NOTICE_VERBS = (
    "licensed under",
    "released under",
    "distributed under",
    "available under",
)


def iter_license_texts() -> Iterator[tuple[str, str]]:
    """Yield a (license ID, text) pair for each built-in license text, header and notice."""
    for license_id, text in _iter_long_form_texts():
        yield license_id, text
        yield license_id, f"{license_id} License\n\n{text}"
    # These opening paragraphs identify the license even at the start of a longer text.
    yield "MIT", MIT.partition("\n\n")[0]
    yield "Apache-2.0", _APACHE_HEADER.partition("\n\n")[0]
    yield ALL_RIGHTS_RESERVED, "All rights reserved."
    for license_id, aliases in _build_license_aliases().items():
        yield license_id, f"SPDX-License-Identifier: {license_id}"
        yield from (
            (license_id, " ".join(parts))
            for parts in itertools.product(_NOTICE_SUBJECTS, _NOTICE_VERBS, aliases)
        )


def _iter_long_form_texts() -> Iterator[tuple[str, str]]:
    yield "MIT", MIT
    yield "Apache-2.0", _APACHE_HEADER
    yield "ISC", _ISC.format(condition=_ISC_CONDITION)
    yield "0BSD", _ISC.format(condition="")
    for num_clauses, bullet in itertools.product((2, 3), ("{}.", "*")):
        clauses = (
            f"{bullet.format(i)} {clause}"
            for i, clause in enumerate(_BSD_CLAUSES[:num_clauses], start=1)
        )
        yield f"BSD-{num_clauses}-Clause", _BSD.format(clauses="\n\n".join(clauses))
    for (license_id, (name, version)), work_type in itertools.product(
        _GNU_LICENSES.items(), ("program", "library")
    ):
        yield f"{license_id}-or-later", _GNU_HEADER.format(
            work=work_type, name=name, version=version
        )


def _build_license_aliases() -> dict[str, list[str]]:
    aliases = {license_id: [] for license_id in _UNVERSIONED_LICENSES}
    for license_id, (name, version) in (
        _GNU_LICENSES | _OTHER_VERSIONED_LICENSES
    ).items():
        aliases[license_id] = [
            f"the {name} {version_prefix} {version}"
            for version_prefix in ("", "v", "version")
        ]
    for terms, version in itertools.product(_CC_LICENSES, ("3.0", "4.0")):
        expanded_terms = "-".join(_CC_TERMS[term] for term in terms.split("-"))
        jurisdiction = "International" if version == "4.0" else "Unported"
        aliases[f"CC-{terms}-{version}"] = [
            f"a Creative Commons {expanded_terms} {version} {jurisdiction} License"
        ]
    return {
        license_id: [license_id, f"the {license_id} License", *names]
        for license_id, names in aliases.items()
    }
