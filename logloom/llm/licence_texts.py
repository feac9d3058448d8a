"""Texts by which works state their licence: notices, and the full wording of the licences.

Long licences are kept as files in ``full_licences``.  Every form of notice is given for
all members of a family, so that each text is nearest to its own licence.
"""

import pkgutil

# Names as they stand in "Licensed under the ...".
NAMES = {
    "Apache-2.0": ["Apache License 2.0"],
    "MIT": [],
    "BSD-2-Clause": ["BSD 2-Clause License", "Simplified BSD License", "2-Clause BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "New BSD License", "3-Clause BSD License"],
    "BSD": ["BSD License"],
    "MPL-2.0": ["Mozilla Public License, version 2.0", "Mozilla Public License 2.0"],
    "ISC": ["ISC License"],
    "Unlicense": ["Unlicense"],
    "CC0-1.0": ["Creative Commons Zero v1.0 Universal License", "CC0 1.0 Universal License"],
    "BSL-1.0": ["Boost Software License, Version 1.0"],
    "EPL-1.0": ["Eclipse Public License v1.0", "Eclipse Public License, version 1.0"],
    "EPL-2.0": ["Eclipse Public License v2.0", "Eclipse Public License, version 2.0"],
}
# The Creative Commons licences: conditions in short and in full, and the name of each version.
CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-NC": "Attribution-NonCommercial",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
CREATIVE_COMMONS_VERSIONS = {"2.0": "Generic", "3.0": "Unported", "4.0": "International"}
# The GNU licences: name, version, and the mark that follows "free software" in their notice.
GNU = {
    "GPL-3.0": ("General", "3", ":"),
    "GPL-2.0": ("General", "2", ";"),
    "LGPL-3.0": ("Lesser General", "3", ":"),
    "LGPL-2.1": ("Lesser General", "2.1", ";"),
    "AGPL-3.0": ("Affero General", "3", ":"),
}
FULL = ["Apache-2.0", "GPL-3.0", "GPL-2.0", "LGPL-3.0", "LGPL-2.1", "MPL-2.0", "CC0-1.0"]
_BSD = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
    "following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list "
    "of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright "
    "notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided "
    "with the distribution. ",
    "3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
    "products derived from this software without specific prior written permission. ",
    'THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, '
    "INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE "
    "DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, "
    "SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR "
    "SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, "
    "WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE "
    "OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.",
)

LICENCE_TEXTS = {
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License. You may obtain a copy of the License at "
        "http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing, "
        'software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS '
        "OF ANY KIND, either express or implied. See the License for the specific language governing permissions and "
        "limitations under the License.",
    ],
    "MIT": [
        "Released under the MIT License.",
        "Licensed under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction, including without '
        "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the "
        "Software, and to permit persons to whom the Software is furnished to do so, subject to the following "
        "conditions: The above copyright notice and this permission notice shall be included in all copies or "
        'substantial portions of the Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS '
        "OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE "
        "AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR "
        "OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION "
        "WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.",
    ],
    "GPL-3.0": [
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your "
        "option) any later version.",
    ],
    "GPL-2.0": [
        "This work is licensed under the GNU General Public License, version 2.",
        "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation; either version 2 of the License, or (at your "
        "option) any later version.",
    ],
    "MPL-2.0": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was "
        "not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.",
    ],
    "ISC": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ],
}
LICENCE_TEXTS |= {
    "BSD-2-Clause": [_BSD[0] + _BSD[2]],
    "BSD-3-Clause": ["".join(_BSD)],
    "Unlicense": [
        "This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, publish, "
        "use, compile, sell, or distribute this software, either in source code form or as a compiled binary, for any "
        "purpose, commercial or non-commercial, and by any means.",
    ],
    "BSL-1.0": [
        "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and "
        'accompanying documentation covered by this license (the "Software") to use, reproduce, display, distribute, '
        "execute, and transmit the Software, and to prepare derivative works of the Software, and to permit third-parties "
        "to whom the Software is furnished to do so, all subject to the following: The copyright notices in the Software "
        "and this entire statement, including the above license grant, this restriction and the following disclaimer, must "
        "be included in all copies of the Software, in whole or in part, and all derivative works of the Software, unless "
        "such copies or derivative works are solely in the form of machine-executable object code generated by a source "
        'language processor. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING '
        "BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE, TITLE AND "
        "NON-INFRINGEMENT. IN NO EVENT SHALL THE COPYRIGHT HOLDERS OR ANYONE DISTRIBUTING THE SOFTWARE BE LIABLE FOR ANY "
        "DAMAGES OR OTHER LIABILITY, WHETHER IN CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH "
        "THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.",
    ],
}
for _version in ("1.0", "2.0"):
    LICENCE_TEXTS[f"EPL-{_version}"] = [
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License "
        f"{mark}{_version}" for mark in ("", "v")
    ]
    LICENCE_TEXTS[f"EPL-{_version}"].append(f"under the terms of the Eclipse Public License {_version}")
for _short, _conditions in CREATIVE_COMMONS.items():
    for _version, _scope in CREATIVE_COMMONS_VERSIONS.items():
        LICENCE_TEXTS[f"CC-{_short}-{_version}"] = [
            f"Licensed under CC {_short} {_version}.",
            f"This work is licensed under a Creative Commons {_conditions} {_version} {_scope} License.",
        ]


def full_text(licence: str) -> str:
    """The wording of a licence; read through the package's loader, as executors have it as an archive."""
    return pkgutil.get_data(__name__, f"full_licences/{licence}.txt").decode()


def _gnu_notices(name: str, version: str, mark: str) -> list[str]:
    licence = f"GNU {name} Public License"
    terms = (
        f"is free software{mark} you can redistribute it and/or modify it under the terms of the {licence} as published "
        f"by the Free Software Foundation{',' if mark == ':' else ';'} either version {version} of the License, or (at your option) any later version."
    )
    short, number = f"{name[0].replace('G', '')}GPL", version.removesuffix(".0")
    return [
        f"GNU {short} v{number}",
        f"GNU {short}v{number}",
        f"GNU {short} version {number}",
        f"under the {short}v{number}",
        f"This work is licensed under the {licence}, version {version}.",
        f"Licensed under the {licence} v{version.removesuffix('.0')}.",
        f"Licensed under the {licence} v{version if '.' in version else version + '.0'}.",
        f"This program {terms}",
        f"This library {terms}",
    ]


for _licence, _names in NAMES.items():
    LICENCE_TEXTS.setdefault(_licence, []).extend(f"Licensed under the {name}." for name in _names)
for _licence, _form in GNU.items():
    _known = LICENCE_TEXTS.setdefault(_licence, [])
    _known.extend(text for text in _gnu_notices(*_form) if text not in _known)
# Tags name a licence by its identifier.  They are given without the words that all tags share,
# as an unknown identifier after the same words would otherwise be taken for a known one.
for _licence in LICENCE_TEXTS.keys() - {"BSD"}:
    LICENCE_TEXTS[_licence] += [f"Identifier: {_licence}", f"License: {_licence}"]
for _licence in FULL:
    LICENCE_TEXTS[_licence].append(full_text(_licence))
# The Affero licence is the General one with its own name and a section on use over a network.
LICENCE_TEXTS["AGPL-3.0"].append(
    full_text("GPL-3.0").replace("GNU General Public License", "GNU Affero General Public License").replace("GNU GENERAL", "GNU AFFERO GENERAL")
    + "Notwithstanding any other provision of this License, if you modify the Program, your modified version must "
    "prominently offer all users interacting with it remotely through a computer network (if your version supports such "
    "interaction) an opportunity to receive the Corresponding Source of your version by providing access to the "
    "Corresponding Source from a network server at no charge, through some standard or customary means of facilitating "
    "copying of software."
)
