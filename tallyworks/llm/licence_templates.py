"""Text templates for detecting common licences, keyed by SPDX identifier."""

from importlib.resources import files

ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"

# Names used for each licence in notices.
LICENCE_NAMES = {
    "MIT": ["the MIT License"],
    "Apache-2.0": ["the Apache License, Version 2.0", "the Apache 2.0 License"],
    "BSD-2-Clause": ["the BSD 2-Clause License"],
    "BSD-3-Clause": ["the BSD 3-Clause License"],
    "ISC": ["the ISC License"],
    "MPL-2.0": ["the Mozilla Public License, version 2.0"],
    "EPL-2.0": ["the Eclipse Public License 2.0"],
    "GPL-2.0": ["the GNU General Public License, version 2", "the GPLv2"],
    "GPL-3.0": ["the GNU General Public License, version 3", "the GPLv3"],
    "LGPL-2.1": ["the GNU Lesser General Public License, version 2.1"],
    "LGPL-3.0": ["the GNU Lesser General Public License, version 3"],
    "AGPL-3.0": ["the GNU Affero General Public License, version 3"],
    "CC0-1.0": ["CC0 1.0 Universal"],
    "CC-BY-4.0": [
        "CC BY 4.0",
        "a Creative Commons Attribution 4.0 International License",
    ],
    "CC-BY-SA-4.0": [
        "CC BY-SA 4.0",
        "a Creative Commons Attribution-ShareAlike 4.0 International License",
    ],
    "CC-BY-NC-4.0": [
        "CC BY-NC 4.0",
        "a Creative Commons Attribution-NonCommercial 4.0 International License",
    ],
    "CC-BY-ND-4.0": [
        "CC BY-ND 4.0",
        "a Creative Commons Attribution-NoDerivatives 4.0 International License",
    ],
    "Unlicense": ["the Unlicense"],
}

# Phrases that precede the licence name in a one-line notice.
NOTICE_PREFIXES = (
    "Licensed under",
    "Released under",
    "This work is licensed under",
    "Distributed under the terms of",
)

_GNU_HEADER = (
    "This program is free software: you can redistribute it and/or modify it under the terms of "
    "the GNU {kind} Public License as published by the Free Software Foundation, either version "
    "{version} of the License, or (at your option) any later version."
)
_BSD_TERMS = (
    "Redistribution and use in source and binary forms, with or without modification, are "
    "permitted provided that the following conditions are met: Redistributions of source code "
    "must retain the above copyright notice, this list of conditions and the following "
    "disclaimer. Redistributions in binary form must reproduce the above copyright notice, this "
    "list of conditions and the following disclaimer in the documentation and/or other materials "
    "provided with the distribution. {third} This software is provided by the copyright holders "
    "and contributors as is"
)

# Grant clauses from the standard headers and licence files.
GRANTS = {
    "MIT": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        "software and associated documentation files (the Software), to deal in the Software "
        "without restriction, including without limitation the rights to use, copy, modify, "
        "merge, publish, distribute, sublicense, and/or sell copies of the Software"
    ),
    "Apache-2.0": (
        "Apache License, Version 2.0, January 2004. Terms and conditions for use, reproduction, "
        "and distribution"
    ),
    "BSD-2-Clause": _BSD_TERMS.format(third=""),
    "BSD-3-Clause": _BSD_TERMS.format(
        third="Neither the name of the copyright holder nor the names of its contributors may be "
        "used to endorse or promote products derived from this software without specific prior "
        "written permission."
    ),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with "
        "or without fee is hereby granted, provided that the above copyright notice and this "
        "permission notice appear in all copies."
    ),
    "MPL-2.0": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."
    ),
    "GPL-2.0": _GNU_HEADER.format(kind="General", version=2),
    "GPL-3.0": _GNU_HEADER.format(kind="General", version=3),
    "LGPL-2.1": _GNU_HEADER.format(kind="Lesser General", version=2.1),
    "LGPL-3.0": _GNU_HEADER.format(kind="Lesser General", version=3),
    "AGPL-3.0": _GNU_HEADER.format(kind="Affero General", version=3),
    "Unlicense": "This is free and unencumbered software released into the public domain.",
    ALL_RIGHTS_RESERVED: "All rights reserved.",
}

TEMPLATES = (
    *GRANTS.items(),
    *((licence, f"SPDX-License-Identifier: {licence}") for licence in LICENCE_NAMES),
    *(
        (licence, f"{prefix} {name}")
        for licence, names in LICENCE_NAMES.items()
        for name in names
        for prefix in NOTICE_PREFIXES
    ),
)

_FULL_TEXT_LICENCES = (
    "Apache-2.0 CC0-1.0 EPL-2.0 GPL-2.0 GPL-3.0 LGPL-2.1 LGPL-3.0 MPL-2.0".split()
)

_AFFERO_CLAUSE = (
    "13. Remote Network Interaction; Use with the GNU General Public License. Notwithstanding any "
    "other provision of this License, if you modify the Program, your modified version must "
    "prominently offer all users interacting with it remotely through a computer network (if your "
    "version supports such interaction) an opportunity to receive the Corresponding Source of your "
    "version by providing access to the Corresponding Source from a network server at no charge, "
    "through some standard or customary means of facilitating copying of software."
)


def _read_full_text(licence: str) -> str:
    return (files("tallyworks.llm") / "licence_texts" / f"{licence}.txt").read_text(
        "utf-8"
    )


def _build_affero_text() -> str:
    """Add the Affero name and network clause to the GPL so AGPL is not misclassified as GPL."""
    renamed = _read_full_text("GPL-3.0").replace("GNU General", "GNU Affero General")
    return renamed.replace(
        "13. Use with the GNU Affero General Public License.", _AFFERO_CLAUSE
    )


# Licences too long for a header, used for matching against complete licence files.
FULL_TEXTS = (
    *((licence, _read_full_text(licence)) for licence in _FULL_TEXT_LICENCES),
    ("AGPL-3.0", _build_affero_text()),
)
