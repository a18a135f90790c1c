"""Licence texts and notices that the licence scan knows, by SPDX identifier.

Long texts lie in ``license_files``, one file for each licence.
"""

import re
from importlib import resources

MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."""

APACHE_NOTICE = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License. You may obtain a copy of the License at

http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language governing permissions and limitations under the License."""

CREATIVE_COMMONS = {
    "BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-ND": "Attribution-NoDerivatives", "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}

# What notices call a licence, besides its identifier.
NAMES = {
    "MIT": ["MIT License", "MIT License (MIT)", "Expat License"],
    "ISC": ["ISC License"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache License v2.0", "Apache 2.0 License", "Apache License, Version 2.0 (Apache-2.0)"],
    "BSD-2-Clause": ["BSD 2-Clause License", "2-Clause BSD License", "Simplified BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "3-Clause BSD License", "New BSD License", "Modified BSD License"],
    "MPL-1.1": ["Mozilla Public License, version 1.1", "Mozilla Public License 1.1", "MPL 1.1"],
    "MPL-2.0": ["Mozilla Public License, version 2.0", "Mozilla Public License 2.0", "Mozilla Public License, v. 2.0", "MPL 2.0"],
    "CC0-1.0": ["CC0 1.0", "CC0 1.0 Universal", "Creative Commons Zero v1.0 Universal", "CC0 1.0 Universal License"],
}
for short, full, versions in [
    ("GPL", "General", ["2.0", "3.0"]), ("LGPL", "Lesser General", ["2.1", "3.0"]), ("AGPL", "Affero General", ["3.0"]),
]:
    for version in versions:
        NAMES[f"{short}-{version}-only"] = [
            name + number
            for number in {version, version.removesuffix(".0")}
            for name in (
                f"GNU {full} Public License, version ", f"GNU {full} Public License v", f"GNU {full} Public License ",
                f"GNU {short} version ", f"GNU {short} v", f"GNU {short}v", f"GNU {short} ", f"{short} version ", f"{short} v", f"{short}v", f"{short} ",
            )
        ]
for short, full in CREATIVE_COMMONS.items():
    for version, scope in (("4.0", "4.0 International"), ("3.0", "3.0 Unported")):
        NAMES[f"CC-{short}-{version}"] = [
            f"CC {short} {version}", f"CC {short} {version} License", f"Creative Commons {full} {version}", f"Creative Commons {full} {version} License",
            f"Creative Commons {full} {scope} License", f"Creative Commons {full} {scope}", f"Creative Commons {full} {scope} License (CC {short} {version})",
        ]

SUBJECTS = ["", *(f"This {thing} is " for thing in (
    "work", "software", "project", "program", "library", "package", "code", "file", "document", "article", "text", "page", "content", "site", "website",
))]
FSF_ADDRESS = re.compile(r"51 Franklin Street, Fifth Floor, Boston, MA\s+02110-1301,?\s+USA")
FSF_ADDRESSES = [
    "51 Franklin Street, Fifth Floor, Boston, MA 02110-1301 USA", "59 Temple Place, Suite 330, Boston, MA 02111-1307 USA",
    "675 Mass Ave, Cambridge, MA 02139, USA",
]


def whole_texts() -> list[tuple[str, str]]:
    """Each licence text, with and without the advice after its terms, and with each address its publisher had."""
    found = [("MIT", MIT), ("ISC", ISC), ("MIT", "The MIT License (MIT)\n\n" + MIT), ("MIT", "The MIT License\n\n" + MIT), ("Apache-2.0", APACHE_NOTICE)]
    for file in sorted(resources.files(__package__).joinpath("license_files").iterdir(), key=lambda file: file.name):
        text = file.read_text("utf-8")
        terms, end, _ = text.partition("END OF TERMS AND CONDITIONS")
        for form in {text, terms, terms + end}:
            found += [(file.name.removesuffix(".txt"), version) for version in {FSF_ADDRESS.sub(place, form) for place in FSF_ADDRESSES}]
    titled = [(name, f"{NAMES[name][0]}\n\n{text}") for name, text in found if name in ("MIT", "ISC", "BSD-2-Clause", "BSD-3-Clause")]
    return found + titled


def notices() -> list[tuple[str, str]]:
    """Each way to say in one line that something is under a licence."""
    return [
        (license, notice)
        for license, names in NAMES.items()
        for notice in (
            f"SPDX-License-Identifier: {license}", *(f"{subject}licensed under {name}" for subject in SUBJECTS for name in (license, *names)),
        )
    ]


KNOWN_TEXTS = whole_texts() + notices()
