"""Text templates for common public licenses and their notices, labelled by SPDX identifier."""

from typing import NamedTuple


class Template(NamedTuple):
    """A license text variant. A match must include its `key_words`, which distinguish it from similar templates."""

    license: str
    family: str
    key_words: str
    text: str


PERMISSIVE = "permissive"
COPYLEFT = "copyleft"
RESTRICTED = "restricted"
FAMILIES_BY_STRICTNESS = (PERMISSIVE, COPYLEFT, RESTRICTED)

# Opening phrases of one-line license notices.
_NOTICE_PREFIXES = (
    "Licensed under",
    "Released under",
    "Distributed under",
    "Available under",
    "This work is licensed under",
)

# License names that follow a notice prefix: (SPDX identifier, family, keywords, name).
_LICENSE_NAMES = (
    ("MIT", PERMISSIVE, "MIT License", "the MIT License"),
    ("ISC", PERMISSIVE, "ISC License", "the ISC License"),
    ("BSD-2-Clause", PERMISSIVE, "BSD 2", "the BSD 2-Clause License"),
    ("BSD-3-Clause", PERMISSIVE, "BSD 3", "the BSD 3-Clause License"),
    ("Apache-2.0", PERMISSIVE, "Apache 2", "the Apache License, Version 2.0"),
    ("MPL-2.0", COPYLEFT, "Mozilla 2", "the Mozilla Public License, version 2.0"),
    ("GPL-2.0", COPYLEFT, "GNU 2", "the GNU General Public License, version 2"),
    ("GPL-3.0", COPYLEFT, "GNU 3", "the GNU General Public License, version 3"),
    (
        "LGPL-2.1",
        COPYLEFT,
        "Lesser 2.1",
        "the GNU Lesser General Public License, version 2.1",
    ),
    (
        "LGPL-3.0",
        COPYLEFT,
        "Lesser 3",
        "the GNU Lesser General Public License, version 3",
    ),
    (
        "AGPL-3.0",
        COPYLEFT,
        "Affero 3",
        "the GNU Affero General Public License, version 3",
    ),
    ("CC0-1.0", PERMISSIVE, "CC0", "CC0 1.0"),
)

# Creative Commons 4.0 licenses: (short name, long name, family).
_CREATIVE_COMMONS = (
    ("BY", "Attribution", PERMISSIVE),
    ("BY-SA", "Attribution-ShareAlike", COPYLEFT),
    ("BY-ND", "Attribution-NoDerivatives", RESTRICTED),
    ("BY-NC", "Attribution-NonCommercial", RESTRICTED),
    ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike", RESTRICTED),
    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives", RESTRICTED),
)

# License grants and standard file headers. Warranty disclaimers are omitted because many licenses share them.
_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright notice and
this permission notice shall be included in all copies or substantial portions of the Software."""
_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies."""
_BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that
the following conditions are met: Redistributions of source code must retain the above copyright notice, this list of
conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright notice, this
list of conditions and the following disclaimer in the documentation and/or other materials provided with the
distribution."""
_BSD_THIRD_CLAUSE = """Neither the name of the copyright holder nor the names of its contributors may be used to endorse
or promote products derived from this software without specific prior written permission."""
_APACHE = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at"""
_MOZILLA = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL
was not distributed with this file, You can obtain one at"""
_GNU = """is free software: you can redistribute it and/or modify it under the terms of {} as published by the Free
Software Foundation, either {} of the License"""
_UNLICENSE = "This is free and unencumbered software released into the public domain."


def default_templates() -> list[Template]:
    """Return templates for license grants, file headers, one-line notices, SPDX tags and "All rights reserved"."""
    licenses = list(_LICENSE_NAMES)
    for code, title, family in _CREATIVE_COMMONS:
        licenses.append((f"CC-{code}-4.0", family, f"CC {code} 4", f"CC {code} 4.0"))
        licenses.append(
            (
                f"CC-{code}-4.0",
                family,
                f"{title} 4",
                f"a Creative Commons {title} 4.0 International License",
            )
        )
    tags = {
        spdx: Template(spdx, family, spdx, f"SPDX-License-Identifier: {spdx}")
        for spdx, family, _, _ in licenses
    }
    return [
        Template("MIT", PERMISSIVE, "sublicense", _MIT),
        Template("ISC", PERMISSIVE, "fee appear", _ISC),
        Template("BSD-2-Clause", PERMISSIVE, "binary", _BSD),
        Template(
            "BSD-3-Clause", PERMISSIVE, "binary endorse", f"{_BSD} {_BSD_THIRD_CLAUSE}"
        ),
        Template("Apache-2.0", PERMISSIVE, "Apache 2", _APACHE),
        Template("MPL-2.0", COPYLEFT, "Mozilla 2", _MOZILLA),
        Template("Unlicense", PERMISSIVE, "unencumbered", _UNLICENSE),
        Template(
            "LicenseRef-All-Rights-Reserved",
            RESTRICTED,
            "rights reserved",
            "All rights reserved.",
        ),
        *(
            Template(*metadata, _GNU.format(*name.split(", ")))
            for *metadata, name in licenses
            if "GNU" in name
        ),
        *(
            Template(*metadata, f"{prefix} {name}")
            for *metadata, name in licenses
            for prefix in _NOTICE_PREFIXES
        ),
        *tags.values(),
    ]
