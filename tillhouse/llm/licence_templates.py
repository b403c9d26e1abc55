"""Standard notices for common licences and full texts of the short ones, keyed by SPDX identifier."""

RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"

_MIT_GRANT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software,
and to permit persons to whom the Software is furnished to do so, subject to the following conditions:"""

_MIT_TERMS = """The above copyright notice and this permission notice shall be included in all copies or substantial
portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

_BSD_TWO_CLAUSES = """Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met:

Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.

Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution."""

_BSD_THIRD_CLAUSE = """Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission."""

_BSD_DISCLAIMER = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A
PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT,
INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF
SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY
OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT
OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

_APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an
"AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the
specific language governing permissions and limitations under the License."""

_APACHE_TITLE = (
    "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/"
)

_ISC_GRANT = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted, provided that the above copyright notice and this permission notice appear in all copies."""

_MPL_HEADER = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the
MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."""


def _build_gnu_templates(family: str, version: str) -> tuple[str, ...]:
    return (
        f"GNU {family} Public License, version {version}",
        f"This work is licensed under the GNU {family} Public License, version {version}.",
        f"""This program is free software: you can redistribute it and/or modify it under the terms of the GNU {family}
        Public License as published by the Free Software Foundation, either version {version} of the License, or (at
        your option) any later version.""",
    )


def _build_gfdl_templates(version: str) -> tuple[str, ...]:
    return (
        f"GNU Free Documentation License, version {version}",
        f"""Permission is granted to copy, distribute and/or modify this document under the terms of the GNU Free
        Documentation License, Version {version} or any later version published by the Free Software Foundation; with
        no Invariant Sections, no Front-Cover Texts, and no Back-Cover Texts.""",
    )


def _build_creative_commons_templates(abbreviation: str, name: str) -> tuple[str, ...]:
    return (
        f"Licensed under CC {abbreviation} 4.0.",
        f"This work is licensed under a Creative Commons {name} 4.0 International License.",
    )


TEMPLATES: dict[str, tuple[str, ...]] = {
    "AGPL-3.0": _build_gnu_templates("Affero General", "3"),
    "Apache-2.0": (
        "Apache License, Version 2.0",
        "Licensed under the Apache License, Version 2.0.",
        _APACHE_TITLE,
        _APACHE_HEADER,
    ),
    "Artistic-1.0": ('The "Artistic License"',),
    "Artistic-2.0": ("The Artistic License 2.0",),
    "BSD-2-Clause": (
        "BSD 2-Clause License",
        f"{_BSD_TWO_CLAUSES}\n\n{_BSD_DISCLAIMER}",
    ),
    "BSD-3-Clause": (
        "BSD 3-Clause License",
        f"{_BSD_TWO_CLAUSES}\n\n{_BSD_THIRD_CLAUSE}\n\n{_BSD_DISCLAIMER}",
    ),
    "CC-BY-4.0": _build_creative_commons_templates("BY", "Attribution"),
    "CC-BY-NC-4.0": _build_creative_commons_templates(
        "BY-NC", "Attribution-NonCommercial"
    ),
    "CC-BY-NC-ND-4.0": _build_creative_commons_templates(
        "BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"
    ),
    "CC-BY-NC-SA-4.0": _build_creative_commons_templates(
        "BY-NC-SA", "Attribution-NonCommercial-ShareAlike"
    ),
    "CC-BY-ND-4.0": _build_creative_commons_templates(
        "BY-ND", "Attribution-NoDerivatives"
    ),
    "CC-BY-SA-4.0": _build_creative_commons_templates(
        "BY-SA", "Attribution-ShareAlike"
    ),
    "CC0-1.0": ("CC0 1.0 Universal", "CC0 1.0 Universal Public Domain Dedication"),
    "EPL-1.0": ("Eclipse Public License - v 1.0",),
    "EPL-2.0": ("Eclipse Public License - v 2.0",),
    "GFDL-1.2": _build_gfdl_templates("1.2"),
    "GFDL-1.3": _build_gfdl_templates("1.3"),
    "GPL-1.0": _build_gnu_templates("General", "1"),
    "GPL-2.0": _build_gnu_templates("General", "2"),
    "GPL-3.0": _build_gnu_templates("General", "3"),
    "ISC": ("ISC License", _ISC_GRANT),
    "LGPL-2.0": _build_gnu_templates("Library General", "2"),
    "LGPL-2.1": _build_gnu_templates("Lesser General", "2.1"),
    "LGPL-3.0": _build_gnu_templates("Lesser General", "3"),
    "MIT": (
        "MIT License",
        "Released under the MIT License.",
        _MIT_GRANT,
        f"{_MIT_GRANT}\n\n{_MIT_TERMS}",
    ),
    "MPL-1.1": ("Mozilla Public License Version 1.1",),
    "MPL-2.0": ("Mozilla Public License Version 2.0", _MPL_HEADER),
    "PSF-2.0": ("Python Software Foundation License Version 2",),
    "Unlicense": (
        "This is free and unencumbered software released into the public domain.",
    ),
    RIGHTS_RESERVED: ("All rights reserved.",),
}
