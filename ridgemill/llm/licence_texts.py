"""Licence catalogue: common names, SPDX identifiers and standard notices for each family."""

from typing import NamedTuple


class LicenceFamily(NamedTuple):
    names: tuple[str, ...] = ()
    spdx_ids: tuple[str, ...] = ()
    notices: tuple[str, ...] = ()


def _build_gnu_family(
    name: str, abbreviation: str, versions: tuple[str, ...]
) -> LicenceFamily:
    short_versions = [version.removesuffix(".0") for version in versions]
    return LicenceFamily(
        names=(
            f"the GNU {name}",
            f"the GNU {abbreviation}",
            f"the {abbreviation}",
            *(f"the GNU {name}, version {version}" for version in short_versions),
            *(f"{abbreviation}v{version}" for version in short_versions),
        ),
        spdx_ids=tuple(
            f"{abbreviation}-{v}-{scope}"
            for v in versions
            for scope in ("only", "or-later")
        ),
        notices=(
            "This program is free software: you can redistribute it and/or modify it under the "
            f"terms of the GNU {name} as published by the Free Software Foundation",
            f"You should have received a copy of the GNU {name} along with this program",
        ),
    )


def _build_creative_commons_family(*variants: tuple[str, str]) -> LicenceFamily:
    return LicenceFamily(
        names=tuple(
            name
            for code, title in variants
            for name in (
                f"CC {code}",
                f"CC {code} 3.0",
                f"CC {code} 4.0",
                f"the Creative Commons {title} License",
                f"a Creative Commons {title} 3.0 Unported License",
                f"a Creative Commons {title} 4.0 International License",
            )
        ),
        spdx_ids=tuple(f"CC-{code}-4.0" for code, _ in variants),
    )


FAMILIES = {
    "agpl": _build_gnu_family("Affero General Public License", "AGPL", ("3.0",)),
    "apache": LicenceFamily(
        names=("the Apache License", "the Apache License, Version 2.0", "Apache 2.0"),
        spdx_ids=("Apache-2.0",),
        notices=(
            'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this '
            "file except in compliance with the License",
            "Licensed to the Apache Software Foundation (ASF) under one or more contributor "
            "license agreements",
        ),
    ),
    "bsd": LicenceFamily(
        names=(
            "the BSD License",
            "the 3-Clause BSD License",
            "the 2-Clause BSD License",
        ),
        spdx_ids=("BSD-2-Clause", "BSD-3-Clause"),
        notices=(
            "Redistribution and use in source and binary forms, with or without modification, are "
            "permitted provided that the following conditions are met",
            "Use of this source code is governed by a BSD-style license",
        ),
    ),
    "cc-by": _build_creative_commons_family(("BY", "Attribution")),
    "cc-by-nc": _build_creative_commons_family(
        ("BY-NC", "Attribution-NonCommercial"),
        ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
        ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
    ),
    "cc-by-nd": _build_creative_commons_family(("BY-ND", "Attribution-NoDerivatives")),
    "cc-by-sa": _build_creative_commons_family(("BY-SA", "Attribution-ShareAlike")),
    "gpl": _build_gnu_family("General Public License", "GPL", ("2.0", "3.0")),
    "lgpl": _build_gnu_family("Lesser General Public License", "LGPL", ("2.1", "3.0")),
    "mit": LicenceFamily(
        names=("the MIT License", "the MIT licence", "an MIT-style license"),
        spdx_ids=("MIT",),
        notices=(
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
            'software and associated documentation files (the "Software"), to deal in the Software '
            "without restriction",
        ),
    ),
    "mpl": LicenceFamily(
        names=(
            "the Mozilla Public License",
            "the Mozilla Public License, v. 2.0",
            "MPL 2.0",
        ),
        spdx_ids=("MPL-2.0",),
        notices=(
            "This Source Code Form is subject to the terms of the Mozilla Public License",
        ),
    ),
    "proprietary": LicenceFamily(
        notices=(
            "All rights reserved",
            "Alle Rechte vorbehalten",
            "Tous droits réservés",
            "Todos los derechos reservados",
            "Proprietary and confidential",
            "Unauthorized copying of this file, via any medium, is strictly prohibited",
            "No part of this publication may be reproduced without prior written permission",
        ),
    ),
    "public-domain": LicenceFamily(
        names=("CC0", "CC0 1.0 Universal", "the Unlicense"),
        spdx_ids=("CC0-1.0", "Unlicense"),
        notices=(
            "This is free and unencumbered software released into the public domain",
            "This work is in the public domain",
            "This work is dedicated to the public domain",
        ),
    ),
}

# Sentence templates used to generate training examples from licence names.
SENTENCE_TEMPLATES = (
    "Licensed under {}.",
    "Released under {}.",
    "License: {}",
    "This work is licensed under {}.",
    "This project is distributed under the terms of {}; see the LICENSE file for details.",
    "Except where otherwise noted, content on this site is available under {}.",
    "Copyright 2020 The Authors. Published under {}.",
)
# Minimum context required around a licence name or SPDX identifier to confirm a notice.
NAME_TEMPLATES = ("under {}", "terms of {}", "License: {}")
SPDX_TEMPLATE = "SPDX-License-Identifier: {}"

# Training data for the unknown class: unlisted licences, and text that only resembles a notice.
OTHER_LICENCES = (
    "the Eclipse Public License 2.0",
    "the European Union Public Licence, version 1.2",
    "the Artistic License 2.0",
    "the Boost Software License, Version 1.0",
    "the GNU Free Documentation License, version 1.3",
    "the SIL Open Font License",
    "the Open Government Licence 3.0",
    "a commercial license",
)
HARD_NEGATIVES = (
    "They renewed their driving license last week.",
    "The restaurant is licensed to serve wine.",
    "The prisoner was released under supervision.",
    "The author studied physics at MIT and now works on free software.",
    "Restart the Apache server after you install version 2.0.",
    "The museum is open to the general public, free of charge.",
    "All seats are reserved, and all tickets include the rights to one drink.",
    "The House of Commons debated funding for creative work.",
    "The attribution of this painting is disputed by international experts.",
    "Register a public domain name for this site.",
    "Copyright law differs from country to country.",
    "Version 3.0 was released in 2020, and version 4.0 is available now.",
    "Install the GNU compiler and run cc on the source file.",
)
