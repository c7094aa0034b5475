"""License text templates and patterns used by the license scanner, identified by SPDX identifier."""

from typing import NamedTuple


class Template(NamedTuple):
    """A license template. ``core`` is required for a match; text missing from ``rest`` is reported as a difference."""

    license: str
    core: str
    rest: str = ""

    @property
    def text(self) -> str:
        return f"{self.core} {self.rest}".strip()


# Names used for each license in one-line notices.
LICENSE_NAMES = {
    "MIT": ["the MIT License"],
    "MIT-0": ["the MIT No Attribution License"],
    "Apache-2.0": [
        "the Apache License, Version 2.0",
        "the Apache License 2.0",
        "the Apache 2.0 License",
    ],
    "BSD-2-Clause": ["the BSD 2-Clause License"],
    "BSD-3-Clause": ["the BSD 3-Clause License"],
    "BSD-4-Clause": ["the BSD 4-Clause License"],
    "ISC": ["the ISC License"],
    "Zlib": ["the zlib License"],
    "MPL-2.0": ["the Mozilla Public License, version 2.0"],
    "GPL-2.0": [
        "the GNU General Public License, version 2",
        "the GPLv2",
        "the GNU GPL v2",
    ],
    "GPL-3.0": [
        "the GNU General Public License, version 3",
        "the GPLv3",
        "the GNU GPL v3",
    ],
    "LGPL-2.1": ["the GNU Lesser General Public License, version 2.1", "the LGPLv2.1"],
    "LGPL-3.0": ["the GNU Lesser General Public License, version 3", "the LGPLv3"],
    "AGPL-3.0": ["the GNU Affero General Public License, version 3", "the AGPLv3"],
    "CC0-1.0": ["CC0 1.0"],
    "CC-BY-4.0": [
        "CC BY 4.0",
        "a Creative Commons Attribution 4.0 International License",
    ],
    "CC-BY-SA-4.0": [
        "CC BY-SA 4.0",
        "a Creative Commons Attribution-ShareAlike 4.0 International License",
    ],
    "CC-BY-ND-4.0": [
        "CC BY-ND 4.0",
        "a Creative Commons Attribution-NoDerivatives 4.0 International License",
    ],
    "CC-BY-NC-4.0": [
        "CC BY-NC 4.0",
        "a Creative Commons Attribution-NonCommercial 4.0 International License",
    ],
    "CC-BY-NC-SA-4.0": ["CC BY-NC-SA 4.0"],
    "CC-BY-NC-ND-4.0": ["CC BY-NC-ND 4.0"],
}

# Clauses shared verbatim by several of the licenses below.
MIT_GRANT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software,
and to permit persons to whom the Software is furnished to do so"""

MIT_DISCLAIMER = """THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT
NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT
SHALL THE {parties} BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

ISC_GRANT = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted"""

ISC_DISCLAIMER = """THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS
SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY
SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR
PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE
USE OR PERFORMANCE OF THIS SOFTWARE."""

BSD_GRANT = """Redistribution and use in source and binary forms, with or without modification, are permitted provided
that the following conditions are met: Redistributions of source code must retain the above copyright notice, this
list of conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright
notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with
the distribution."""

BSD_ADVERTISING = """All advertising materials mentioning features or use of this software must display the following
acknowledgement: This product includes software developed by the organization."""

BSD_ENDORSEMENT = """Neither the name of the copyright holder nor the names of its contributors may be used to endorse
or promote products derived from this software without specific prior written permission."""

BSD_DISCLAIMER = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A
PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT,
INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF
SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY
OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT
OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

GNU_GRANT = """is free software: you can redistribute it and/or modify it under the terms of the GNU {kind}General
Public License as published by the Free Software Foundation, {versions}."""

GNU_DISCLAIMER = """This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without
even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {kind}General Public
License for more details."""

GNU_VARIANTS = {
    "GPL-2.0": "",
    "GPL-3.0": "",
    "LGPL-2.1": "Lesser ",
    "LGPL-3.0": "Lesser ",
    "AGPL-3.0": "Affero ",
}
GNU_VERSIONS = {
    "or-later": "either version {} of the License, or (at your option) any later version",
    "only": "version {}",
}

# Full texts of the short licenses and standard headers of the long ones.
PASSAGE_TEMPLATES = (
    Template(
        "MIT",
        f"{MIT_GRANT}, subject to the following conditions:",
        f"""The above copyright notice and this permission notice shall be included in all copies or substantial
        portions of the Software. {MIT_DISCLAIMER.format(parties="AUTHORS OR COPYRIGHT HOLDERS")}""",
    ),
    Template(
        "MIT-0",
        f"{MIT_GRANT}. {MIT_DISCLAIMER.format(parties='AUTHORS OR COPYRIGHT HOLDERS')}",
    ),
    Template(
        "ISC",
        f"{ISC_GRANT}, provided that the above copyright notice and this permission notice appear in all copies.",
        ISC_DISCLAIMER,
    ),
    Template("0BSD", f"{ISC_GRANT}. {ISC_DISCLAIMER}"),
    Template("BSD-2-Clause", BSD_GRANT, BSD_DISCLAIMER),
    Template("BSD-3-Clause", f"{BSD_GRANT} {BSD_ENDORSEMENT}", BSD_DISCLAIMER),
    Template(
        "BSD-4-Clause",
        f"{BSD_GRANT} {BSD_ADVERTISING} {BSD_ENDORSEMENT}",
        BSD_DISCLAIMER,
    ),
    Template(
        "Zlib",
        """This software is provided 'as-is', without any express or implied warranty. In no event will the authors be
        held liable for any damages arising from the use of this software. Permission is granted to anyone to use this
        software for any purpose, including commercial applications, and to alter it and redistribute it freely,
        subject to the following restrictions:""",
        """The origin of this software must not be misrepresented; you must not claim that you wrote the original
        software. If you use this software in a product, an acknowledgment in the product documentation would be
        appreciated but is not required. Altered source versions must be plainly marked as such, and must not be
        misrepresented as being the original software. This notice may not be removed or altered from any source
        distribution.""",
    ),
    Template(
        "Unlicense",
        "This is free and unencumbered software released into the public domain.",
        f"""Anyone is free to copy, modify, publish, use, compile, sell, or distribute this software, either in source
        code form or as a compiled binary, for any purpose, commercial or non-commercial, and by any means. In
        jurisdictions that recognize copyright laws, the author or authors of this software dedicate any and all
        copyright interest in the software to the public domain. We make this dedication for the benefit of the public
        at large and to the detriment of our heirs and successors. We intend this dedication to be an overt act of
        relinquishment in perpetuity of all present and future rights to this software under copyright law.
        {MIT_DISCLAIMER.format(parties="AUTHORS")}""",
    ),
    Template(
        "Apache-2.0",
        """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
        compliance with the License.""",
        """You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by
        applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS"
        BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the
        specific language governing permissions and limitations under the License.""",
    ),
    Template(
        "MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "If a copy of the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.",
    ),
    *(
        Template(
            f"{license_id}-{scope}",
            GNU_GRANT.format(
                kind=kind,
                versions=versions.format(
                    license_id.partition("-")[2].removesuffix(".0")
                ),
            ),
            GNU_DISCLAIMER.format(kind=kind),
        )
        for license_id, kind in GNU_VARIANTS.items()
        for scope, versions in GNU_VERSIONS.items()
    ),
)


def _one_liners(license_id: str) -> list[str]:
    names = LICENSE_NAMES.get(license_id, [])
    bare_names = [name.removeprefix("the ").removeprefix("a ") for name in names]
    sentences = (
        f"under {prefix}{name}" for name in names for prefix in ("", "the terms of ")
    )
    tags = (f"License: {name}" for name in [license_id, *bare_names])
    return [
        *sentences,
        *(f"under {name}" for name in bare_names),
        *tags,
        f"SPDX-License-Identifier: {license_id}",
    ]


LICENSES = tuple(
    dict.fromkeys(
        [*LICENSE_NAMES, *(template.license for template in PASSAGE_TEMPLATES)]
    )
)
TEMPLATES = (
    *PASSAGE_TEMPLATES,
    *(
        Template(license_id, notice)
        for license_id in LICENSES
        for notice in dict.fromkeys(_one_liners(license_id))
    ),
    Template("LicenseRef-All-Rights-Reserved", "All rights reserved."),
)

# Keyword prefilter: only text near a match is scanned. Every template matches at least once every few lines.
CUE_PATTERN = (
    r"licen[sc]e|copyright|rights\W+reserved|permission\W+(is|to)\b|redistribut|public\W+domain|warrant(y|ies)"
    r"|\bliab(le|ility)|damages|misrepresent|this\W+dedication|gpl\W*v\d|\bcc\W+by\b|\bcc0\b"
)

# Words that determine which license is meant or whether it applies. Version numbers are also treated as decisive.
DECISIVE_WORDS = frozenset(
    """not no never mit apache bsd isc mozilla gnu lesser affero gpl lgpl agpl mpl cc cc0 nc nd sa
    noncommercial noderivatives sharealike later""".split()
)

# A negation invalidates a notice later in the same sentence. A contrast word ends the scope of the negation.
NEGATION_PATTERN = r"\b(not(?!\s+only)|never|neither|nor|cannot|nothing|none|no\s+(longer|part))\b|n['’]t\b"
CONTRAST_PATTERN = r"\b(but|except|unless|instead|other\s+than)\b"

# Text after a notice counts as an added clause if it contains a qualifier. A separate sentence must also match
# SUBJECT_PATTERN.
QUALIFIER_PATTERN = (
    r"\b(not?|never|cannot|only|solely|must|shall|except\w*|unless|provided|later|prohibit\w*|forbid\w*|restrict\w*"
    r"|(non)?commercial\w*|fees?|royalt\w+|requir\w+|conditions?|addition\w*)\b|(?-i:^(OR|AND|WITH)\b)"
)
SUBJECT_PATTERN = r"\b(software|program|code|work|materials?|use[ds]?|licen[sc]\w+|(re)?distribut\w+|cop(y|ies)|sell|sold)\b"
