"""Licence notices as they stand in texts: headers, short forms, headings and the licences' own words.

Names are SPDX identifiers.  A notice that leaves the version open has the name
without one, such as ``GPL``.
"""

from __future__ import annotations

_GRANTED = ("under the {}", "under {}", "under a {}", "under an {}", "terms of the {}", "terms of {}")
_GRANTED_BRIEFLY = ("licensed under {}", "released under {}", "distributed under {}", "available under {}", "{} licensed")
#: Without a word such as "under", a name is a mention, unless nothing else stands in the line.
_HEADINGS = ("{}", "The {}", "License: {}")

#: Full names, which need no more than "under the" before them.
_FULL_NAMES = {
    "0BSD": ["Zero-Clause BSD License", "BSD Zero Clause License", "0BSD License"],
    "AGPL-3.0": ["GNU Affero General Public License", "GNU AGPL", "AGPL License"],
    "Apache": ["Apache License", "Apache Software License"],
    "Artistic-2.0": ["Artistic License 2.0"],
    "BSD": ["BSD License", "BSD-style License"],
    "BSD-2-Clause": ["BSD 2-Clause License", "2-Clause BSD License", "Simplified BSD License", "FreeBSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "3-Clause BSD License", "New BSD License", "Modified BSD License", "Revised BSD License"],
    "BSD-4-Clause": ["BSD 4-Clause License", "4-Clause BSD License", "Original BSD License"],
    "BSL-1.0": ["Boost Software License", "Boost Software License, Version 1.0"],
    "CC0-1.0": ["CC0 1.0 Universal", "Creative Commons Zero License", "CC0 License", "Creative Commons CC0 License"],
    "GPL": ["GNU General Public License", "GNU GPL", "GPL License"],
    "ISC": ["ISC License"],
    "LGPL": ["GNU Lesser General Public License", "GNU Library General Public License", "GNU LGPL", "LGPL License"],
    "MIT": ["MIT License", "MIT License (MIT)", "MIT Licence", "Expat License", "MIT/Expat License"],
    "MPL": ["Mozilla Public License"],
    "Zlib": ["zlib License", "zlib/libpng License"],
}
#: Names that a version follows, by the identifier's beginning.
_VERSIONED = {
    "AGPL": (["GNU Affero General Public License", "GNU AGPL", "AGPL"], ["3"]),
    "Apache": (["Apache License", "Apache Software License", "Apache"], ["1.1", "2.0"]),
    "EPL": (["Eclipse Public License", "EPL"], ["1.0", "2.0"]),
    "GPL": (["GNU General Public License", "GNU GPL", "GPL", "GNU General Public License (GPL)"], ["1", "2", "3"]),
    "LGPL": (["GNU Lesser General Public License", "GNU Library General Public License", "GNU LGPL", "LGPL"], ["2", "2.1", "3"]),
    "MPL": (["Mozilla Public License", "MPL"], ["1.1", "2.0"]),
}
_CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-SA": "Attribution-ShareAlike",
}
#: Names too brief to be a notice without a word such as "licensed".
_BRIEF_NAMES = {
    "AGPL-3.0": ["AGPL", "the AGPL", "AGPLv3", "the AGPLv3"],
    "Apache": ["Apache"],
    "BSD": ["BSD"],
    "CC0-1.0": ["CC0"],
    "GPL": ["GPL", "the GPL"],
    "GPL-2.0": ["GPLv2", "the GPLv2"],
    "GPL-3.0": ["GPLv3", "the GPLv3"],
    "ISC": ["ISC"],
    "LGPL": ["LGPL", "the LGPL"],
    "LGPL-3.0": ["LGPLv3", "the LGPLv3"],
    "MIT": ["MIT"],
    "Unlicense": ["Unlicense", "the Unlicense"],
}

_MIT_GRANT = (
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
    'documentation files (the "Software"), to deal in the Software without restriction, including without limitation '
    "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and "
    "to permit persons to whom the Software is furnished to do so"
)
_BSD_GRANT = "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:"
_BSD_CONDITIONS = (
    f"{_BSD_GRANT} 1. Redistributions of source code must retain the above copyright notice, this list of conditions and "
    "the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this list of "
    "conditions and the following disclaimer in the documentation and/or other materials provided with the distribution."
)
_BSD_ADVERTISING = (
    "3. All advertising materials mentioning features or use of this software must display the following acknowledgement: "
    "This product includes software developed by the"
)
_BSD_NAMES = (
    "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products "
    "derived from this software without specific prior written permission."
)
_GNU_GRANT = (
    "This {} is free software; you can redistribute it and/or modify it under the terms of the GNU {}General Public License "
    "as published by the Free Software Foundation"
)
_GNU_VERSION = "; either version {} of the License, or (at your option) any later version."

#: Headers and passages of the licences themselves.
_TEXTS = {
    "0BSD": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        'granted. THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES'
    ],
    "AGPL-3.0": ["GNU AFFERO GENERAL PUBLIC LICENSE Version 3, 19 November 2007", _GNU_GRANT.format("program", "Affero ") + _GNU_VERSION.format(3)],
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with '
        "the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
        "Apache License Version 2.0, January 2004",
    ],
    "BSD": [_BSD_GRANT],
    "BSD-2-Clause": [f"{_BSD_CONDITIONS} THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS", _BSD_CONDITIONS],
    "BSD-3-Clause": [f"{_BSD_CONDITIONS} 3. {_BSD_NAMES}"],
    "BSD-4-Clause": [f"{_BSD_CONDITIONS} {_BSD_ADVERTISING} copyright holder. 4. {_BSD_NAMES}"],
    "BSL-1.0": [
        "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and "
        'accompanying documentation covered by this license (the "Software") to use, reproduce, display, distribute, execute, '
        "and transmit the Software, and to prepare derivative works of the Software"
    ],
    "CC0-1.0": ["To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work."],
    "GPL": [_GNU_GRANT.format("program", "")],
    "GPL-1.0": [_GNU_GRANT.format("program", "") + _GNU_VERSION.format(1)],
    "GPL-2.0": [
        "This work is licensed under the GNU General Public License, version 2.",
        "GNU GENERAL PUBLIC LICENSE Version 2, June 1991",
        _GNU_GRANT.format("program", "") + _GNU_VERSION.format(2),
        _GNU_GRANT.format("program", "") + "; version 2 of the License.",
    ],
    "GPL-3.0": [
        "This work is licensed under the GNU General Public License, version 3.",
        "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007",
        _GNU_GRANT.format("program", "") + _GNU_VERSION.format(3),
        _GNU_GRANT.format("program", "") + ", version 3 of the License.",
    ],
    "ISC": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies."
    ],
    "LGPL": [_GNU_GRANT.format("library", "Lesser ")],
    "LGPL-2.0": [_GNU_GRANT.format("library", "Library ") + _GNU_VERSION.format(2)],
    "LGPL-2.1": ["GNU LESSER GENERAL PUBLIC LICENSE Version 2.1, February 1999", _GNU_GRANT.format("library", "Lesser ") + _GNU_VERSION.format(2.1)],
    "LGPL-3.0": [
        "This work is licensed under the GNU Lesser General Public License, version 3.",
        "GNU LESSER GENERAL PUBLIC LICENSE Version 3, 29 June 2007",
        _GNU_GRANT.format("library", "Lesser ") + _GNU_VERSION.format(3),
    ],
    "MIT": ["Released under the MIT License.", f"{_MIT_GRANT}, subject to the following conditions:"],
    "MIT-0": [f'{_MIT_GRANT}. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY'],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
    "Unlicense": [
        "This is free and unencumbered software released into the public domain.",
        "Anyone is free to copy, modify, publish, use, compile, sell, or distribute this software, either in source code form "
        "or as a compiled binary, for any purpose, commercial or non-commercial, and by any means.",
    ],
    "WTFPL": ["DO WHAT THE FUCK YOU WANT TO PUBLIC LICENSE"],
    "Zlib": [
        "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter "
        "it and redistribute it freely, subject to the following restrictions:"
    ],
}


def _versioned_names() -> dict[str, list[str]]:
    names: dict[str, list[str]] = {}
    for start, (written, versions) in _VERSIONED.items():
        for version in versions:
            forms = ["version {}", "v{}", "v. {}", "{}"]
            numbers = [version] if "." in version else [version, f"{version}.0"]
            made = [f"{name} {form.format(n)}" for name in written for form in forms for n in numbers]
            made += [f"{start}v{n}" for n in numbers if "." in n] + [f"{written[0]} {n} License" for n in numbers]
            names[f"{start}-{numbers[-1]}"] = made + [f"{start} {n} License" for n in numbers]
    for terms, name in _CREATIVE_COMMONS.items():
        names[f"CC-{terms}"] = [f"CC {terms} License", f"Creative Commons {name} License"]
        for version in ("1.0", "2.0", "2.5", "3.0", "4.0"):
            kind = "International" if version == "4.0" else "Unported"
            full = f"Creative Commons {name} {version}"
            names[f"CC-{terms}-{version}"] = [f"CC {terms} {version}", full, f"{full} License", f"{full} {kind}", f"{full} {kind} License"]
    return names


def all_notices() -> tuple[dict[str, list[str]], dict[str, list[str]]]:
    """By licence: the notices that count wherever they stand, and the headings that count as whole lines."""
    versioned = _versioned_names()
    notices: dict[str, list[str]] = {}
    headings: dict[str, list[str]] = {}
    for licence in sorted({*_TEXTS, *_FULL_NAMES, *_BRIEF_NAMES, *versioned}):
        names, brief = [*_FULL_NAMES.get(licence, []), *versioned.get(licence, [])], _BRIEF_NAMES.get(licence, [])
        made = [*_TEXTS.get(licence, []), *(form.format(name) for name in names for form in _GRANTED)]
        made += [form.format(name) for name in brief for form in _GRANTED_BRIEFLY]
        start, _, number = licence.rpartition("-")
        if start in _VERSIONED:
            made += [f"under version {n} of the {_VERSIONED[start][0][0]}" for n in (number, number.removesuffix(".0"))]
        notices[licence] = list(dict.fromkeys([*made, f"SPDX-License-Identifier: {licence}"]))
        headings[licence] = list(dict.fromkeys(form.format(name) for name in [*names, *brief, licence] for form in _HEADINGS))
    return notices, headings
