"""Templates of the standard public license notices that :mod:`strata.llm.licenses` detects."""

from __future__ import annotations

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    license: str
    wording: str


# Creative Commons license terms, keyed by abbreviation.
_CREATIVE_COMMONS_TERMS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}

# GNU licenses as (SPDX identifier, title, version).
_GNU_LICENSES = (
    ("GPL-2.0", "GNU General Public License", "2"),
    ("GPL-3.0", "GNU General Public License", "3"),
    ("LGPL-2.1", "GNU Lesser General Public License", "2.1"),
    ("LGPL-3.0", "GNU Lesser General Public License", "3"),
    ("AGPL-3.0", "GNU Affero General Public License", "3"),
)

# License names that can follow "licensed under", keyed by SPDX identifier.
_LICENSE_NAMES = {
    "MIT": ["the MIT License"],
    "ISC": ["the ISC License"],
    "BSD-2-Clause": ["the BSD 2-Clause License"],
    "BSD-3-Clause": ["the BSD 3-Clause License"],
    "Apache-2.0": ["the Apache License, Version 2.0", "the Apache 2.0 License"],
    "MPL-2.0": ["the Mozilla Public License, Version 2.0"],
    "Unlicense": ["the Unlicense"],
    "CC0-1.0": ["CC0 1.0 Universal"],
    **{
        spdx: [
            f"the {title}, version {version}",
            f"the GNU {spdx.split('-')[0]} v{version}",
        ]
        for spdx, title, version in _GNU_LICENSES
    },
    **{
        f"CC-{abbreviation}-{version}": [
            f"CC {abbreviation} {version}",
            f"a Creative Commons {terms} {version} {jurisdiction} License",
        ]
        for abbreviation, terms in _CREATIVE_COMMONS_TERMS.items()
        for version, jurisdiction in (("3.0", "Unported"), ("4.0", "International"))
    },
}

_BSD_CONDITIONS = """
Redistribution and use in source and binary forms, with or without modification,
are permitted provided that the following conditions are met: Redistributions of source code must
retain the above copyright notice, this list of conditions and the following disclaimer.
Redistributions in binary form must reproduce the above copyright notice, this list of conditions
and the following disclaimer in the documentation and/or other materials provided with the
distribution."""

# Grant paragraphs that each license asks its users to reproduce.
_GRANT_TEXTS = {
    "All-Rights-Reserved": "All rights reserved.",
    "MIT": """Permission is hereby granted, free of charge, to any person obtaining a copy of this
        software and associated documentation files (the "Software"), to deal in the Software
        without restriction, including without limitation the rights to use, copy, modify, merge,
        publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons
        to whom the Software is furnished to do so, subject to the following conditions:""",
    "ISC": """Permission to use, copy, modify, and/or distribute this software for any purpose with
        or without fee is hereby granted, provided that the above copyright notice and this
        permission notice appear in all copies.""",
    "BSD-2-Clause": _BSD_CONDITIONS,
    "BSD-3-Clause": f"""{_BSD_CONDITIONS} Neither the name of the copyright holder nor the names of
        its contributors may be used to endorse or promote products derived from this software
        without specific prior written permission.""",
    "Apache-2.0": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use
        this file except in compliance with the License.""",
    "MPL-2.0": """This Source Code Form is subject to the terms of the Mozilla Public License,
        v. 2.0.""",
    "Unlicense": "This is free and unencumbered software released into the public domain.",
    **{
        spdx: f"""This program is free software: you can redistribute it and/or modify it under the
            terms of the {title} as published by the Free Software Foundation, either version
            {version} of the License, or (at your option) any later version."""
        for spdx, title, version in _GNU_LICENSES
    },
}

TEMPLATES = (
    *(LicenseTemplate(spdx, text) for spdx, text in _GRANT_TEXTS.items()),
    *(
        LicenseTemplate(spdx, f"Licensed under {name}")
        for spdx, names in _LICENSE_NAMES.items()
        for name in names
    ),
    *(
        LicenseTemplate(spdx, f"SPDX-License-Identifier: {spdx}")
        for spdx in _LICENSE_NAMES
    ),
)

# Keyword prefixes used to find candidate text. Every notice contains at least one.
LICENSE_KEYWORDS = tuple(
    "licen,rights reserved,permission,redistribut,public domain,cc by,cc-by,cc0,gpl".split(
        ","
    )
)

# Words that distinguish licenses or grant a right. Adding or removing one alters the meaning.
DISTINGUISHING_WORDS = frozenset(
    """affero agpl apache attribution bsd cc cc0 commercial endorse gnu gpl isc lesser lgpl mit
    modify mozilla mpl nc nd never no noderivatives non noncommercial not reserved sa sell
    sharealike unlicense""".split()
)
