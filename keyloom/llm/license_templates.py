"""Built-in templates by SPDX id: the full texts, standard headers and names of common licences.

Long texts are stored in ``license_texts``, as published by the licence stewards. To match a template, a text must
contain its first paragraph (the title or grant) verbatim.
"""

from __future__ import annotations

from importlib.resources import files

# Reported for a bare "All rights reserved" notice. Any licence declared alongside it takes precedence.
ALL_RIGHTS_RESERVED = "LicenseRef-all-rights-reserved"
# The text after this line explains how to apply the licence and is often omitted.
END_OF_TERMS = "END OF TERMS AND CONDITIONS"

# The paragraphs of the short permissive licences.
MIT_GRANT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
    associated documentation files (the "Software"), to deal in the Software without restriction, including without
    limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
    Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:"""
MIT_CONDITION = """The above copyright notice and this permission notice shall be included in all copies or
    substantial portions of the Software."""
MIT_DISCLAIMER = """THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT
    NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT
    SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF
    CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS
    IN THE SOFTWARE."""
BSD_GRANT = """Redistribution and use in source and binary forms, with or without modification, are permitted provided
    that the following conditions are met:"""
BSD_CLAUSES = [
    """Redistributions of source code must retain the above copyright notice, this list of conditions and the
    following disclaimer.""",
    """Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the
    following disclaimer in the documentation and/or other materials provided with the distribution.""",
    """Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote
    products derived from this software without specific prior written permission.""",
    """All advertising materials mentioning features or use of this software must display the following
    acknowledgement: This product includes software developed by the copyright holder.""",
]
BSD_DISCLAIMER = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
    IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A
    PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT,
    INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF
    SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY
    THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN
    ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""
ISC_GRANT = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
    hereby granted"""
ISC_CONDITION = "provided that the above copyright notice and this permission notice appear in all copies."
ISC_DISCLAIMER = """THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS
    SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR
    ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA
    OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION
    WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."""
UNLICENSE = """This is free and unencumbered software released into the public domain.

    Anyone is free to copy, modify, publish, use, compile, sell, or distribute this software, either in source code form
    or as a compiled binary, for any purpose, commercial or non-commercial, and by any means.

    In jurisdictions that recognize copyright laws, the author or authors of this software dedicate any and all
    copyright interest in the software to the public domain. We make this dedication for the benefit of the public at
    large and to the detriment of our heirs and successors. We intend this dedication to be an overt act of
    relinquishment in perpetuity of all present and future rights to this software under copyright law.

    For more information, please refer to <https://unlicense.org>"""
SHORT_TEXTS = {
    "0BSD": [f"{ISC_GRANT}.", ISC_DISCLAIMER],
    **{
        f"BSD-{count}-Clause": [BSD_GRANT, *BSD_CLAUSES[:count], BSD_DISCLAIMER]
        for count in (2, 3, 4)
    },
    "ISC": [f"{ISC_GRANT}, {ISC_CONDITION}", ISC_DISCLAIMER],
    "JSON": [
        MIT_GRANT,
        MIT_CONDITION,
        "The Software shall be used for Good, not Evil.",
        MIT_DISCLAIMER,
    ],
    "MIT": [MIT_GRANT, MIT_CONDITION, MIT_DISCLAIMER],
    "Unlicense": [UNLICENSE, MIT_DISCLAIMER],
}

# The standard headers of source files.
APACHE_GRANTS = [
    "Licensed under the Apache License, Version 2.0",
    """Licensed to the Apache Software Foundation (ASF) under one or more contributor license agreements. See the NOTICE
    file distributed with this work for additional information regarding copyright ownership. The ASF licenses this
    file to You under the Apache License, Version 2.0""",
]
APACHE_HEADER = """{} (the "License"); you may not use this file except in compliance with the License.

    You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0

    Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on
    an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the
    specific language governing permissions and limitations under the License."""
GNU_HEADER = """This program is free software: you can redistribute it and/or modify it under the terms of the {name}
    as published by the Free Software Foundation, either version {version} of the License, or (at your option) any later
    version.

    This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied
    warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the {name} for more details.

    You should have received a copy of the {name} along with this program. If not, see <https://www.gnu.org>."""
MOZILLA_HEADER = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of
    the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."""

GNU_NAMES = {
    "AGPL-3.0": "GNU Affero General Public License",
    **dict.fromkeys(["GPL-1.0", "GPL-2.0", "GPL-3.0"], "GNU General Public License"),
    "LGPL-2.0": "GNU Library General Public License",
    **dict.fromkeys(["LGPL-2.1", "LGPL-3.0"], "GNU Lesser General Public License"),
}
CREATIVE_COMMONS_ELEMENTS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "ND": "NoDerivatives",
    "SA": "ShareAlike",
}
# Licence names that are suffixed with the version from their SPDX id.
VERSIONED_NAMES = GNU_NAMES | {
    "EPL-2.0": "Eclipse Public License",
    **dict.fromkeys(["GFDL-1.2", "GFDL-1.3"], "GNU Free Documentation License"),
    **dict.fromkeys(["MPL-1.1", "MPL-2.0"], "Mozilla Public License"),
}


def get_builtin_templates() -> list[tuple[str, str]]:
    """Return all built-in (SPDX id, template text) pairs. Each licence's id is also a template."""
    templates = [*load_full_texts(), *get_standard_headers(), *_get_license_names()]
    return [
        *templates,
        *((spdx_id, spdx_id) for spdx_id in dict(templates)),
        (ALL_RIGHTS_RESERVED, "All rights reserved"),
    ]


def load_full_texts() -> list[tuple[str, str]]:
    """Return (SPDX id, full text) pairs, plus a variant truncated at ``END_OF_TERMS`` for texts that contain it."""
    texts = [
        (spdx_id, "\n\n".join(paragraphs))
        for spdx_id, paragraphs in SHORT_TEXTS.items()
    ]
    for file in sorted(
        files(__package__).joinpath("license_texts").iterdir(),
        key=lambda file: file.name,
    ):
        texts.append((file.name.removesuffix(".txt"), file.read_text("utf-8").strip()))
    return texts + [
        (spdx_id, text.partition(END_OF_TERMS)[0])
        for spdx_id, text in texts
        if END_OF_TERMS in text
    ]


def get_standard_headers() -> list[tuple[str, str]]:
    """Return (SPDX id, header) pairs for the source file headers that licences recommend."""
    gnu_headers = [
        (spdx_id, GNU_HEADER.format(name=name, version=_parse_version(spdx_id)))
        for spdx_id, name in GNU_NAMES.items()
    ]
    apache_headers = [
        ("Apache-2.0", APACHE_HEADER.format(grant)) for grant in APACHE_GRANTS
    ]
    return [*apache_headers, *gnu_headers, ("MPL-2.0", MOZILLA_HEADER)]


def _get_license_names() -> list[tuple[str, str]]:
    names = [
        (spdx_id, f"{name} {_parse_version(spdx_id)}")
        for spdx_id, name in VERSIONED_NAMES.items()
    ]
    names += [(spdx_id, f"GNU {spdx_id}") for spdx_id in GNU_NAMES]
    names += [
        ("CC0-1.0", f"{prefix}CC0 1.0 Universal")
        for prefix in ("", "Creative Commons ")
    ]
    for elements in ("BY", "BY-NC", "BY-NC-ND", "BY-NC-SA", "BY-ND", "BY-SA"):
        name = f"Creative Commons {'-'.join(map(CREATIVE_COMMONS_ELEMENTS.get, elements.split('-')))} 4.0"
        names += [
            (f"CC-{elements}-4.0", name),
            (f"CC-{elements}-4.0", f"{name} International"),
        ]
    return names


def _parse_version(spdx_id: str) -> str:
    return spdx_id.rpartition("-")[2]
