"""Templates for common license statements."""

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """The text of a license statement, with the license's SPDX identifier and category."""

    license: str
    category: str
    text: str


# Ordered from least to most restrictive.
CATEGORIES = ("public-domain", "permissive", "copyleft", "restricted", "reserved")

# Maps each SPDX identifier to its category and the names that can follow "licensed under".
_LICENSES = {
    "CC0-1.0": ("public-domain", "CC0 1.0 Universal"),
    "Unlicense": ("public-domain", "the Unlicense"),
    "MIT": ("permissive", "the MIT License"),
    "ISC": ("permissive", "the ISC License"),
    "BSD-2-Clause": ("permissive", "the BSD 2-Clause License"),
    "BSD-3-Clause": ("permissive", "the BSD 3-Clause License"),
    "Apache-2.0": ("permissive", "the Apache License, Version 2.0"),
    "CC-BY-4.0": ("permissive", "CC BY 4.0", "a Creative Commons Attribution 4.0"),
    "CC-BY-SA-4.0": (
        "copyleft",
        "CC BY-SA 4.0",
        "a Creative Commons Attribution-ShareAlike 4.0",
    ),
    "MPL-2.0": ("copyleft", "the Mozilla Public License, version 2.0"),
    "LGPL-2.1": ("copyleft", "the GNU Lesser General Public License, version 2.1"),
    "LGPL-3.0": ("copyleft", "the GNU Lesser General Public License, version 3"),
    "GPL-2.0": ("copyleft", "the GNU General Public License, version 2"),
    "GPL-3.0": ("copyleft", "the GNU General Public License, version 3"),
    "AGPL-3.0": ("copyleft", "the GNU Affero General Public License, version 3"),
    "CC-BY-NC-4.0": (
        "restricted",
        "CC BY-NC 4.0",
        "a Creative Commons Attribution-NonCommercial 4.0",
    ),
    "CC-BY-NC-SA-4.0": (
        "restricted",
        "CC BY-NC-SA 4.0",
        "a Creative Commons Attribution-NonCommercial-ShareAlike 4.0",
    ),
    "CC-BY-ND-4.0": (
        "restricted",
        "CC BY-ND 4.0",
        "a Creative Commons Attribution-NoDerivatives 4.0",
    ),
}

_BSD_NOTICE = """Redistribution and use in source and binary forms, with or without modification, are
permitted provided that the following conditions are met: Redistributions of source code must retain
the above copyright notice, this list of conditions and the following disclaimer. Redistributions in
binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution."""

_GNU_NOTICE_TEMPLATE = """is free software: you can redistribute it and/or modify it under the terms of the GNU {}
Public License as published by the Free Software Foundation, either version {} of the License"""

# Grant clauses for short licenses and standard notices for long ones.
_NOTICES = {
    "Unlicense": """This is free and unencumbered software released into the public domain. Anyone
is free to copy, modify, publish, use, compile, sell, or distribute this software""",
    "MIT": """Permission is hereby granted, free of charge, to any person obtaining a copy of this
software and associated documentation files (the "Software"), to deal in the Software without
restriction, including without limitation the rights to use, copy, modify, merge, publish,
distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
Software is furnished to do so, subject to the following conditions: The above copyright notice and
this permission notice shall be included in all copies or substantial portions of the Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED""",
    "ISC": """Permission to use, copy, modify, and/or distribute this software for any purpose with
or without fee is hereby granted, provided that the above copyright notice and this permission
notice appear in all copies.""",
    "BSD-2-Clause": _BSD_NOTICE,
    "BSD-3-Clause": f"""{_BSD_NOTICE} Neither the name of the copyright holder nor the names of its
contributors may be used to endorse or promote products derived from this software without specific
prior written permission.""",
    "Apache-2.0": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use
this file except in compliance with the License. You may obtain a copy of the License at""",
    "MPL-2.0": """This Source Code Form is subject to the terms of the Mozilla Public License,
v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at""",
    "LGPL-2.1": _GNU_NOTICE_TEMPLATE.format("Lesser General", "2.1"),
    "LGPL-3.0": _GNU_NOTICE_TEMPLATE.format("Lesser General", "3"),
    "GPL-2.0": _GNU_NOTICE_TEMPLATE.format("General", "2"),
    "GPL-3.0": _GNU_NOTICE_TEMPLATE.format("General", "3"),
    "AGPL-3.0": _GNU_NOTICE_TEMPLATE.format("Affero General", "3"),
}

TEMPLATES = (
    *(
        LicenseTemplate(spdx_id, category, f"Licensed under {name}")
        for spdx_id, (category, *names) in _LICENSES.items()
        for name in names
    ),
    *(
        LicenseTemplate(spdx_id, category, f"SPDX-License-Identifier: {spdx_id}")
        for spdx_id, (category, *_) in _LICENSES.items()
    ),
    *(
        LicenseTemplate(spdx_id, _LICENSES[spdx_id][0], text)
        for spdx_id, text in _NOTICES.items()
    ),
    LicenseTemplate("LicenseRef-Reserved", "reserved", "All rights reserved"),
)

# Prefilter for text that may contain a license statement. Every template must match it.
CUE_PATTERN = (
    r"(?i)licen[sc]|copyright|rights\s+reserved|permission|redistribut|public\s+domain"
)

# Words that, along with version numbers, distinguish one license from another.
LICENSE_NAME_WORDS = frozenset(
    """affero agpl apache attribution bsd cc gnu gpl isc lesser lgpl mit mozilla mpl nc nd
    noderivatives noncommercial sa sharealike unlicense""".split()
)

# Words that change the license terms when added or removed.
RESTRICTION_WORDS = frozenset(
    "commercial except forbidden never no non not only prohibited unless without".split()
)
