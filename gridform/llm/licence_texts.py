"""Notice templates used to detect well-known licence families."""

# Licence grant sentences, with a placeholder for the licence name.
GRANT_TEMPLATES = (
    "Licensed under {}.",
    "Released under {}.",
    "Distributed under {}.",
    "Published under {}.",
    "This work is licensed under {}.",
    "This file is made available under {}.",
    "You may use it under the terms of {}.",
    "Use of this source code is governed by {}.",
    "License: {}",
)

# Licence names by family, as they appear in grant sentences.
LICENCE_NAMES = {
    "AGPL": ("the GNU Affero General Public License", "the GNU AGPL", "AGPLv3"),
    "Apache": ("the Apache License, Version 2.0", "the Apache License", "Apache 2.0"),
    "BSD": ("the BSD License", "the BSD 3-Clause License", "a BSD-style license"),
    "CC-BY": ("CC BY 4.0", "CC BY 3.0", "a Creative Commons Attribution 4.0 License"),
    "CC-BY-NC": (
        "CC BY-NC",
        "CC BY-NC-SA 4.0",
        "CC BY-NC-ND",
        "a Creative Commons Attribution-NonCommercial License",
    ),
    "CC-BY-ND": (
        "CC BY-ND",
        "CC BY-ND 4.0",
        "a Creative Commons Attribution-NoDerivatives License",
    ),
    "CC-BY-SA": (
        "CC BY-SA",
        "CC BY-SA 4.0",
        "a Creative Commons Attribution-ShareAlike License",
    ),
    "EPL": ("the Eclipse Public License", "EPL 2.0"),
    "GPL": (
        "the GNU General Public License",
        "the GNU General Public License, version 2",
        "the GNU General Public License, version 3",
        "the GNU GPL",
        "GPLv2",
        "GPLv3",
    ),
    "ISC": ("the ISC License",),
    "LGPL": ("the GNU Lesser General Public License", "the GNU LGPL", "LGPLv3"),
    "MIT": ("the MIT License", "the MIT Licence", "MIT"),
    "MPL": (
        "the Mozilla Public License, v. 2.0",
        "the Mozilla Public License",
        "MPL 2.0",
    ),
    "public-domain": ("CC0 1.0", "the Unlicense"),
}

# One SPDX identifier per family, as commonly found in source files.
SPDX_IDENTIFIERS = {
    "AGPL": "AGPL-3.0",
    "Apache": "Apache-2.0",
    "BSD": "BSD-3-Clause",
    "EPL": "EPL-2.0",
    "GPL": "GPL",
    "ISC": "ISC",
    "LGPL": "LGPL",
    "MIT": "MIT",
    "MPL": "MPL-2.0",
}

# Licence text excerpts that identify a family without naming it.
LICENCE_PASSAGES = {
    "BSD": (
        "Redistribution and use in source and binary forms, with or without modification, are"
        " permitted provided that the following conditions are met",
    ),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or"
        " without fee is hereby granted",
    ),
    "MIT": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this"
        " software and associated documentation files",
    ),
    "proprietary": (
        "All rights reserved.",
        "Proprietary and confidential.",
        "No part of this publication may be reproduced without prior written permission.",
    ),
    "public-domain": (
        "This is free and unencumbered software released into the public domain.",
        "This work is dedicated to the public domain.",
    ),
}


def build_standard_templates() -> dict[str, list[str]]:
    """Return the notice templates for each licence family."""
    templates = {
        family: [
            grant.format(name)
            for name in LICENCE_NAMES.get(family, ())
            for grant in GRANT_TEMPLATES
        ]
        + list(LICENCE_PASSAGES.get(family, ()))
        for family in sorted(LICENCE_NAMES | LICENCE_PASSAGES)
    }
    for family, identifier in SPDX_IDENTIFIERS.items():
        templates[family].append(f"SPDX-License-Identifier: {identifier}")
    return templates
