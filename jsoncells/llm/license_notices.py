"""Reference data for license detection: the names and standard wording of public licenses, by family."""

from collections.abc import Iterator
from dataclasses import dataclass

# Common phrasings that declare a license by name.
NOTICE_TEMPLATES = (
    "Licensed under {}.",
    "Licensed under the {}.",
    "Released under the {}.",
    "Distributed under the terms of the {}.",
    "This work is licensed under the {}.",
    "This project is available under a {}.",
    "Use of this source code is governed by the {}.",
    "License: {}",
)

# Sentences that share vocabulary with license notices but are not notices.
HARD_NEGATIVES = (
    "She lost her driving license and had to apply for a new one.",
    "The restaurant is licensed to sell alcohol until midnight.",
    "You need a fishing license under the rules of the state.",
    "He studied at MIT before moving to Boston.",
    "The Apache people live in the south-west of the United States.",
    "Install the Apache web server, version 2.4, on a GNU or BSD system.",
    "Mozilla released a new version of its browser.",
    "The general public is not admitted to the reserved seats.",
    "The prisoner was released under the terms of an amnesty.",
    "Food was distributed under the supervision of the council.",
    "All citizens have equal rights under the law.",
    "The House of Commons debated creative ways to reform copyright.",
    "This work is part of a larger project on free software.",
    "Please send a copy of this file to the public office.",
    "A total eclipse will be visible in the public park.",
    "The domain name is available for purchase.",
)


@dataclass(frozen=True)
class License:
    """A license with its SPDX identifier, family, common names and paragraphs of standard wording."""

    identifier: str
    family: str
    names: tuple[str, ...]
    wording: tuple[str, ...] = ()

    def notices(self) -> Iterator[str]:
        """Yield example notices that declare this license."""
        yield from (
            template.format(name)
            for name in self.names
            for template in NOTICE_TEMPLATES
        )
        yield f"SPDX-License-Identifier: {self.identifier}"
        yield from self.wording

    def templates(self) -> tuple[str, ...]:
        """Return the reference texts for template matching. A real notice contains at least one almost verbatim."""
        return (
            *self.names,
            f"SPDX-License-Identifier: {self.identifier}",
            *self.wording,
        )


def _generate_gnu_licenses(
    abbreviation: str, title: str, versions: tuple[str, ...]
) -> Iterator[License]:
    grant = f"is free software: you can redistribute it and/or modify it under the terms of the GNU {title}"
    yield License(
        abbreviation,
        abbreviation.lower(),
        (f"GNU {title}", f"GNU {abbreviation}", f"{abbreviation} license"),
        (grant,),
    )
    for version in versions:
        short_version = version.removesuffix(".0")
        names = (
            f"GNU {title}, version {short_version}",
            f"GNU {title} v{version}",
            f"{abbreviation}v{short_version}",
            f"{abbreviation}-{version}",
        )
        wording = f"{grant} as published by the Free Software Foundation, either version {short_version} of the License"
        yield License(
            f"{abbreviation}-{version}", abbreviation.lower(), names, (wording,)
        )


def _generate_cc_licenses(terms: str, title: str, family: str) -> Iterator[License]:
    yield License(
        f"CC-{terms}",
        family,
        (f"CC {terms} license", f"Creative Commons {title} License"),
    )
    for version in ("3.0", "4.0"):
        names = (f"CC {terms} {version}", f"Creative Commons {title} {version}")
        yield License(f"CC-{terms}-{version}", family, names)


LICENSES = (
    *_generate_gnu_licenses("AGPL", "Affero General Public License", ("3.0",)),
    License("Apache", "apache", ("Apache License", "Apache Software License")),
    License(
        "Apache-2.0",
        "apache",
        (
            "Apache License, Version 2.0",
            "Apache License 2.0",
            "Apache 2.0 license",
            "Apache-2.0",
        ),
        (
            'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
            "compliance with the License.",
            "Unless required by applicable law or agreed to in writing, software distributed under the License is "
            'distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.',
        ),
    ),
    License(
        "BSD",
        "bsd",
        ("BSD License", "BSD-style license"),
        (
            "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
            "that the following conditions are met:",
        ),
    ),
    License(
        "BSD-2-Clause",
        "bsd",
        ("BSD 2-Clause", "2-clause BSD License", "Simplified BSD License"),
    ),
    License(
        "BSD-3-Clause",
        "bsd",
        ("BSD 3-Clause", "3-clause BSD License", "New BSD License"),
    ),
    *_generate_cc_licenses("BY", "Attribution", "cc-by"),
    *_generate_cc_licenses("BY-NC", "Attribution-NonCommercial", "cc-by-nc"),
    *_generate_cc_licenses(
        "BY-NC-ND", "Attribution-NonCommercial-NoDerivatives", "cc-by-nc"
    ),
    *_generate_cc_licenses(
        "BY-NC-SA", "Attribution-NonCommercial-ShareAlike", "cc-by-nc"
    ),
    *_generate_cc_licenses("BY-ND", "Attribution-NoDerivatives", "cc-by-nd"),
    *_generate_cc_licenses("BY-SA", "Attribution-ShareAlike", "cc-by-sa"),
    *_generate_gnu_licenses("GPL", "General Public License", ("2.0", "3.0")),
    *_generate_gnu_licenses("LGPL", "Lesser General Public License", ("2.1", "3.0")),
    License(
        "MIT",
        "mit",
        ("MIT License", "MIT-style license", "Expat License"),
        (
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            'associated documentation files (the "Software"), to deal in the Software without restriction',
            "License: MIT",
        ),
    ),
    License("MPL", "mpl", ("Mozilla Public License",)),
    License(
        "MPL-2.0",
        "mpl",
        ("Mozilla Public License 2.0", "Mozilla Public License Version 2.0", "MPL-2.0"),
        (
            "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        ),
    ),
    License(
        "LicenseRef-Proprietary",
        "proprietary",
        (),
        (
            "All rights reserved.",
            "Proprietary and confidential.",
            "Unauthorized copying of this file, via any medium, is strictly prohibited.",
            "No part of this publication may be reproduced without the prior written permission of the publisher.",
        ),
    ),
    License(
        "CC0-1.0",
        "public-domain",
        ("CC0", "CC0 1.0 Universal", "Creative Commons Zero"),
    ),
    License(
        "Unlicense",
        "public-domain",
        ("Unlicense",),
        ("This is free and unencumbered software released into the public domain.",),
    ),
)
