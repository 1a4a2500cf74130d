"""Training data for the licence classifier: public names and boilerplate sentences of common licences."""

from typing import NamedTuple

PROPRIETARY = "proprietary"

# Licence names used in notices, by family.
LICENSE_NAMES = {
    "MIT": ["MIT License", "MIT licence", "Expat License"],
    "Apache": [
        "Apache License",
        "Apache License, Version 2.0",
        "Apache 2.0",
        "Apache Software License",
    ],
    "BSD": [
        "BSD License",
        "BSD 3-Clause License",
        "BSD 2-Clause License",
        "BSD-style license",
    ],
    "ISC": ["ISC License"],
    "MPL": ["Mozilla Public License", "Mozilla Public License, v. 2.0", "MPL 2.0"],
    "GPL": [
        "GNU General Public License",
        "GNU General Public License, version 2",
        "GNU General Public License, version 3",
        "GNU GPL",
        "GPLv2",
        "GPLv3",
    ],
    "LGPL": [
        "GNU Lesser General Public License",
        "GNU Library General Public License",
        "GNU LGPL",
        "LGPLv3",
    ],
    "AGPL": [
        "GNU Affero General Public License",
        "GNU Affero General Public License, version 3",
        "GNU AGPL",
        "AGPLv3",
    ],
    "GFDL": [
        "GNU Free Documentation License",
        "GNU Free Documentation License, Version 1.3",
        "GNU FDL",
    ],
    "CC-BY": [
        "CC BY 4.0",
        "CC BY 3.0",
        "Creative Commons Attribution 4.0",
        "Creative Commons Attribution 3.0",
    ],
    "CC-BY-SA": [
        "CC BY-SA",
        "CC BY-SA 3.0",
        "CC BY-SA 4.0",
        "Creative Commons Attribution-ShareAlike",
    ],
    "CC-BY-ND": [
        "CC BY-ND",
        "CC BY-ND 4.0",
        "Creative Commons Attribution-NoDerivatives",
    ],
    "CC-BY-NC": [
        "CC BY-NC",
        "CC BY-NC 4.0",
        "CC BY-NC-SA 4.0",
        "CC BY-NC-ND 4.0",
        "Creative Commons Attribution-NonCommercial",
        "Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License",
    ],
    "public-domain": ["CC0", "CC0 1.0 Universal", "Unlicense"],
}

# Format strings for notices that refer to a licence by name.
NOTICE_FORMATS = [
    "Licensed under the {}.",
    "Licensed under {}.",
    "Released under the {}.",
    "This work is licensed under a {}.",
    "This file is distributed under the terms of the {}.",
    "The text is available under the {}.",
    "Use of this source code is governed by the {}.",
    "You can redistribute it and/or modify it under the terms of the {} as published by the Free Software Foundation.",
    "This Source Code Form is subject to the terms of the {}.",
    "License: {}",
]
# Phrases that indicate a licence grant. Without one, a licence name is only a mention or a heading.
GRANT_PHRASES = ["under", "governed by", "subject to", "covered by", "licensed"]

# SPDX identifiers, by family.
SPDX_IDENTIFIERS = {
    "MIT": ["MIT"],
    "Apache": ["Apache-2.0"],
    "BSD": ["BSD-2-Clause", "BSD-3-Clause"],
    "ISC": ["ISC"],
    "MPL": ["MPL-2.0"],
    "GPL": ["GPL-2.0-only", "GPL-2.0-or-later", "GPL-3.0-only", "GPL-3.0-or-later"],
    "LGPL": [
        "LGPL-2.1-only",
        "LGPL-2.1-or-later",
        "LGPL-3.0-only",
        "LGPL-3.0-or-later",
    ],
    "AGPL": ["AGPL-3.0-only", "AGPL-3.0-or-later"],
    "GFDL": ["GFDL-1.3-only", "GFDL-1.3-or-later"],
    "CC-BY": ["CC-BY-4.0"],
    "CC-BY-SA": ["CC-BY-SA-4.0"],
    "CC-BY-ND": ["CC-BY-ND-4.0"],
    "CC-BY-NC": ["CC-BY-NC-4.0"],
    "public-domain": ["CC0-1.0", "Unlicense"],
}

# These abbreviations are too short to match on their own. They must follow a prefix and appear with a grant phrase.
ABBREVIATED_FAMILIES = [
    "MIT",
    "Apache",
    "BSD",
    "ISC",
    "MPL",
    "GPL",
    "LGPL",
    "AGPL",
    "GFDL",
]
ABBREVIATION_PREFIXES = ["Identifier:", "under", "the", "or", "and"]
ABBREVIATION_GRANT_PHRASES = [
    "SPDX-License-Identifier",
    "licensed under",
    "released under",
]

# Sentences from licence texts and notices that are unique to one family.
LICENSE_SENTENCES = {
    "MIT": [
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
        "The above copyright notice and this permission notice shall be included in all copies or substantial portions",
    ],
    "Apache": [
        "Licensed to the Apache Software Foundation (ASF) under one or more contributor license agreements.",
        "Terms and conditions for use, reproduction, and distribution",
        "each Contributor hereby grants to You a perpetual, worldwide, non-exclusive, no-charge, royalty-free",
    ],
    "BSD": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted",
        "Redistributions of source code must retain the above copyright notice, this list of conditions",
    ],
    "ISC": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee"
    ],
    "MPL": [
        "All distribution of Covered Software in Source Code Form, including any Modifications that You create",
        'This Source Code Form is "Incompatible With Secondary Licenses"',
        "The Initial Developer hereby grants You a world-wide, royalty-free, non-exclusive license",
        "You may create and distribute a Larger Work under terms of Your choice",
    ],
    "GPL": [
        "General Public License does not permit incorporating your program into proprietary programs.",
        "applies to most of the Free Software Foundation's software and to any other program whose authors commit",
        "The hypothetical commands `show w' and `show c' should show the appropriate parts",
    ],
    "LGPL": [
        "This version of the GNU Lesser General Public License incorporates the terms and conditions of version 3",
        'A "Combined Work" is a work produced by combining or linking an Application with the Library.',
        'An "Application" is any work that makes use of an interface provided by the Library',
        "You may place library facilities that are a work based on the Library side by side in a single library",
        'A "library" means a collection of software functions and/or data prepared so as to be conveniently linked',
        "material from a header file that is part of the Library",
    ],
    "AGPL": [
        "specifically designed to ensure cooperation with the community in the case of network server software",
        "your modified version must prominently offer all users interacting with it remotely",
    ],
    "GFDL": [
        "The purpose of this License is to make a manual, textbook, or other functional and useful document",
        "with no Invariant Sections, no Front-Cover Texts, and no Back-Cover Texts",
    ],
    "public-domain": [
        "Affirmer hereby overtly, fully, permanently, irrevocably and unconditionally waives, abandons, and surrenders",
        "This is free and unencumbered software released into the public domain.",
        "This work is dedicated to the public domain.",
        "This work is in the public domain.",
    ],
    PROPRIETARY: [
        "All rights reserved.",
        "Copyright (c) the authors. All rights reserved.",
        "Alle Rechte vorbehalten.",
        "Tous droits réservés.",
        "Todos los derechos reservados.",
        "Unauthorized copying of this file is strictly prohibited.",
        "No part of this publication may be reproduced without prior written permission.",
    ],
}

# Synthetic negative examples: text that resembles a notice but belongs to none of these families.
UNKNOWN_LICENSE_NAMES = [
    "license",
    "same license",
    "Example Public License, version 2.0",
    "commercial software license",
    "law",
]
MENTION_FORMATS = [
    "We compared the {} with other licenses.",
    "This license is compatible with the {}.",
    "If this is what you want to do, use the {} instead of this License.",
    "Some other software is covered by the {} instead.",
]
HARD_NEGATIVES = [
    "The pilot's license was renewed under the new rules.",
    "Researchers at MIT released the results of this work.",
    "The Apache server is available in version 2.0.",
    "The general public has a right to use the library.",
    "All seats are reserved, and all rights of way stay open.",
    "The House of Commons granted permission for creative work.",
    "Send a copy by mail and cc the authors.",
    "GNU and BSD tools are included in this software.",
    "Register a public domain name free of charge.",
    "Er kommt mit der Bahn und mit dem Rad.",
]


class LicenseTemplate(NamedTuple):
    """Matches the full ``name`` plus most of one of the ``wordings``, or the name alone if ``heading`` is set."""

    name: str
    wordings: list[str]
    heading: bool = False


def templates() -> dict[str, list[LicenseTemplate]]:
    """Return the notice templates for each family. A paragraph must match one to confirm that family."""
    return {
        family: [
            *(
                LicenseTemplate(name, GRANT_PHRASES, heading=True)
                for name in LICENSE_NAMES.get(family, [])
            ),
            *(
                LicenseTemplate(f"License: {abbr}", ["License"])
                for abbr in _get_abbreviations(family)
            ),
            *(
                LicenseTemplate(f"{prefix} {abbr}", ABBREVIATION_GRANT_PHRASES)
                for abbr in _get_abbreviations(family)
                for prefix in ABBREVIATION_PREFIXES
            ),
            LicenseTemplate("", LICENSE_SENTENCES.get(family, [])),
        ]
        for family in LICENSE_NAMES | LICENSE_SENTENCES
    }


def build_notice_examples() -> dict[str, list[str]]:
    """Build example notices for each family, oversampling standalone notices to balance the formatted ones."""
    return {
        family: [
            *_format_notices(LICENSE_NAMES.get(family, [])),
            *_build_standalone_notices(family) * 3,
        ]
        for family in templates()
    }


def build_negative_examples() -> list[str]:
    mentions = (
        fmt.format(names[0])
        for names in LICENSE_NAMES.values()
        for fmt in MENTION_FORMATS
    )
    return [
        *_format_notices(UNKNOWN_LICENSE_NAMES),
        "SPDX-License-Identifier: LicenseRef-Example-1.0",
        *mentions,
        *HARD_NEGATIVES,
    ]


def _get_abbreviations(family: str) -> list[str]:
    return (
        [family] if family in ABBREVIATED_FAMILIES else SPDX_IDENTIFIERS.get(family, [])
    )


def _format_notices(names: list[str]) -> list[str]:
    return [fmt.format(name) for name in names for fmt in NOTICE_FORMATS]


def _build_standalone_notices(family: str) -> list[str]:
    tags = [
        f"SPDX-License-Identifier: {prefix}{spdx_id}"
        for spdx_id in SPDX_IDENTIFIERS.get(family, [])
        for prefix in ("", "X OR ")
    ]
    abbr_formats = (
        "License: {}",
        "Released under {}.",
        "Dual licensed under the X and {} licenses.",
    )
    return [
        *tags,
        *(
            fmt.format(abbr)
            for abbr in _get_abbreviations(family)
            for fmt in abbr_formats
        ),
        *LICENSE_SENTENCES.get(family, []),
    ]
