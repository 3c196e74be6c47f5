"""Text templates for detecting common licenses."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Template:
    """A license notice template.

    `key_words` are the words in `text` that identify the license; a match must include them all.
    """

    license: str
    text: str
    key_words: str


# (SPDX identifier, name used in one-line notices, distinguishing keywords)
_NAMES = (
    ("MIT", "the MIT License", "MIT"),
    ("Apache-2.0", "the Apache License, Version 2.0", "Apache 2"),
    ("GPL-2.0", "the GNU General Public License, version 2", "GNU General 2"),
    ("GPL-3.0", "the GNU General Public License, version 3", "GNU General 3"),
    ("LGPL-3.0", "the GNU Lesser General Public License, version 3", "Lesser 3"),
    ("AGPL-3.0", "the GNU Affero General Public License, version 3", "Affero 3"),
    ("MPL-2.0", "the Mozilla Public License, version 2.0", "Mozilla 2"),
    ("BSD-2-Clause", "the BSD 2-Clause License", "BSD 2"),
    ("BSD-3-Clause", "the BSD 3-Clause License", "BSD 3"),
    ("ISC", "the ISC License", "ISC"),
    ("CC0-1.0", "CC0 1.0", "CC0"),
    *(
        (f"CC-{terms}-4.0", f"CC {terms} 4.0", f"CC {terms} 4")
        for terms in ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND")
    ),
)

# Standard license notices and grants, in their official wording.
_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this
software and associated documentation files (the "Software"), to deal in the Software without
restriction, including without limitation the rights to use, copy, modify, merge, publish,
distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
Software is furnished to do so, subject to the following conditions: The above copyright notice and
this permission notice shall be included in all copies or substantial portions of the Software."""
_APACHE = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this
file except in compliance with the License. You may obtain a copy of the License at
http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in
writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT
WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific
language governing permissions and limitations under the License."""
_GNU = """This program is free software: you can redistribute it and/or modify it under the terms of
the GNU {} Public License as published by the Free Software Foundation, either version {} of the
License, or (at your option) any later version."""
_MOZILLA = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.
If a copy of the MPL was not distributed with this file, You can obtain one at
https://mozilla.org/MPL/2.0/."""
_BSD = """Redistribution and use in source and binary forms, with or without modification, are
permitted provided that the following conditions are met: 1. Redistributions of source code must
retain the above copyright notice, this list of conditions and the following disclaimer. 2.
Redistributions in binary form must reproduce the above copyright notice, this list of conditions
and the following disclaimer in the documentation and/or other materials provided with the
distribution."""
_BSD_THIRD_CLAUSE = """3. Neither the name of the copyright holder nor the names of its contributors
may be used to endorse or promote products derived from this software without specific prior written
permission."""
_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or
without fee is hereby granted, provided that the above copyright notice and this permission notice
appear in all copies."""
_UNLICENSE = """This is free and unencumbered software released into the public domain. Anyone is
free to copy, modify, publish, use, compile, sell, or distribute this software, either in source
code form or as a compiled binary, for any purpose, commercial or non-commercial, and by any
means."""

TEMPLATES = (
    *(
        Template(license_id, f"{verb} under {name}", keywords)
        for license_id, name, keywords in _NAMES
        for verb in ("Licensed", "Released")
    ),
    Template("All-Rights-Reserved", "All rights reserved", "all rights reserved"),
    Template("MIT", _MIT, "permission granted"),
    Template("Apache-2.0", _APACHE, "Apache"),
    Template("GPL-2.0", _GNU.format("General", 2), "GNU General 2"),
    Template("GPL-3.0", _GNU.format("General", 3), "GNU General 3"),
    Template("LGPL-2.1", _GNU.format("Lesser General", 2.1), "Lesser 2.1"),
    Template("LGPL-3.0", _GNU.format("Lesser General", 3), "Lesser 3"),
    Template("AGPL-3.0", _GNU.format("Affero General", 3), "Affero 3"),
    Template("MPL-2.0", _MOZILLA, "Mozilla"),
    Template("BSD-2-Clause", _BSD, "redistributions"),
    Template("BSD-3-Clause", f"{_BSD} {_BSD_THIRD_CLAUSE}", "redistributions endorse"),
    Template("ISC", _ISC, "permission fee"),
    Template("Unlicense", _UNLICENSE, "unencumbered"),
)
