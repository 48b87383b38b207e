"""Text templates used to train the licence classifier and confirm its predictions."""

_CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
_GNU = {"GPL": "General", "LGPL": "Lesser General", "AGPL": "Affero General"}
_VERSIONS = ("1.0", "2.0", "2.5", "3.0", "4.0")

# Names for each licence family, used in both declarations and mentions.
LICENCE_NAMES: dict[str, tuple[str, ...]] = {
    "MIT": ("MIT License", "MIT"),
    "Apache": (
        "Apache License",
        "Apache-2.0",
        "Apache Software License",
        "Apache 2 license",
    ),
    "BSD": ("BSD License", "BSD-2-Clause", "BSD-3-Clause", "BSD"),
    "ISC": ("ISC License", "ISC"),
    "MPL": ("Mozilla Public License", "MPL-2.0", "MPL"),
    **{
        family: (
            f"GNU {name} Public License",
            f"GNU {family}",
            *(f"{family}{version}" for version in ("", "v2", "v3", "-3.0")),
        )
        for family, name in _GNU.items()
    },
    **{
        f"CC-{code}": (f"CC {code}", f"Creative Commons {name} License")
        for code, name in _CREATIVE_COMMONS.items()
    },
    "public-domain": ("CC0", "Unlicense"),
}

# Standard notices and well-known licence text excerpts for each family.
TEMPLATES: dict[str, tuple[str, ...]] = {
    "MIT": (
        "under the MIT License",
        "SPDX-License-Identifier: MIT",
        "The MIT License (MIT)",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        "software and associated documentation files, to deal in the Software without restriction",
    ),
    "Apache": (
        "under the Apache License",
        "Apache License, Version 2.0",
        "under the Apache 2.0 license",
        "SPDX-License-Identifier: Apache-2.0",
    ),
    "BSD": (
        "under the BSD License",
        "BSD 2-Clause License",
        "BSD 3-Clause License",
        "governed by a BSD-style license",
        "SPDX-License-Identifier: BSD",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
    ),
    "ISC": (
        "under the ISC License",
        "SPDX-License-Identifier: ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted",
    ),
    "MPL": (
        "subject to the terms of the Mozilla Public License",
        "under the MPL 2.0",
        "SPDX-License-Identifier: MPL",
    ),
    **{
        family: (
            f"under the terms of the GNU {name} Public License",
            f"under the GNU {family}",
            f"licensed under the {family}",
            f"SPDX-License-Identifier: {family}",
        )
        for family, name in _GNU.items()
    },
    **{
        f"CC-{code}": (
            *(f"CC {code} {version}" for version in _VERSIONS),
            *(f"Creative Commons {name} {version}" for version in _VERSIONS),
            *(
                f"creativecommons.org/licenses/{code.lower()}/{version}"
                for version in _VERSIONS
            ),
        )
        for code, name in _CREATIVE_COMMONS.items()
    },
    "public-domain": (
        "CC0 1.0 Universal",
        "dedicated to the public domain",
        "This is free and unencumbered software released into the public domain",
    ),
    "all-rights-reserved": (
        "All rights reserved",
        "Alle Rechte vorbehalten",
        "Tous droits réservés",
        "Todos los derechos reservados",
    ),
}

# Often appears at the top of a licence notice, in which case the licence takes precedence.
ALL_RIGHTS_RESERVED = "all-rights-reserved"

# Sentence fragments for generating licence grants and their negations.
SUBJECTS = (
    "",
    "",
    "This project is",
    "The code is",
    "These files are",
    "All text is",
    "It was",
)
NEGATIONS = ("not", "not", "never", "no longer", "isn't")
GRANT_VERBS = (
    "",
    "licensed",
    "released",
    "distributed",
    "available",
    "published",
    "shared",
    "offered",
    "supplied",
    "issued",
    "placed",
    "open source",
    "free to use",
    "made available to you",
)
TERMS = (
    "under",
    "under the",
    "under the",
    "under a",
    "under the terms of",
    "covered by the",
)
# Additional sentence patterns that declare a licence by name.
DECLARATIONS = (
    "{}",
    "{}",
    "License: {}",
    "Title: notes. License: {}. Author: the team",
    "SPDX-License-Identifier: {}",
    "Dual licensed under {}, at your option",
    "Use of it is governed by the {}",
    "This library is {} licensed",
    "You should have received a copy of the {} along with this program",
    "See the {} for more details",
    "Licensed under the {}; you may not use this file except in compliance with the License",
)
# Sentence patterns that mention a licence without declaring it.
MENTIONS = (
    "The {} does not apply here",
    "We do not use the {}",
    "The {} is a popular choice among developers",
    "The {} was written many years ago",
    "He wrote the first draft of the {}",
    "The talk explains the history of the {}",
    "This article discusses the {} and its critics",
    "Lawyers still argue about the {}",
    "Many companies avoid the {} because of its conditions",
    "Some people prefer the {} to other licenses",
    "What is the difference between that and the {}",
    "Unlike the {}, this contract has no end",
    "Is it compatible with the {}",
    "A court ruled that the {} can be enforced",
    "She mentioned {} in her speech",
    "I read about {} last week",
    "{} has many supporters",
    "They met at {} in the spring",
    "Students learn the {} in their second year",
    "A long thread on the {} filled the forum",
    "Nobody there had heard of the {}",
    "The survey found that {} projects grow slowly",
    "How did the {} get its name",
    "The book praises the {}",
)

# Boilerplate that appears before or after a notice and does not identify its family.
NOTICE_PREFIXES = (
    "",
    "Licensed",
    "Licensed under",
    "Released",
    "Distributed under the terms of",
    "This work is licensed under",
    "This project is made available",
    "Copyright (c) 2020 the authors.",
    "This program is free software: you can redistribute it and/or modify it under the terms of",
)
NOTICE_SUFFIXES = (
    "",
    "",
    "version 2",
    "version 3",
    "International License",
    "either version 3 of the License, or (at your option) any later version",
    "you may not use this file except in compliance with the License",
    "see the LICENSE file for details",
)

# Sentences that share vocabulary with notices but do not grant a licence.
HARD_NEGATIVES = (
    "She studied at MIT and later earned her pilot license",
    "The Apache scouts camped under the ridge",
    "Version 2.0 of the Apache web server runs on BSD",
    "The general public needs a fishing license",
    "A gnu grazed near the lesser kudu",
    "All seats are reserved, and the rights of the public remain",
    "The bar is licensed under the terms of the city",
    "Permission is granted to any person to use the hall free of charge",
    "The creative commons of the village lie by the river",
    "The facts of the case have long been in the public domain",
    "Mozilla released version 4.0 of this software to the public",
    "Please cc the author by Monday for attribution",
    "Er kam mit der Bahn und hat alle Rechte",
)
