"""Text templates for license detection: standard notices and license names."""

from __future__ import annotations

from typing import NamedTuple

# Ordered from least to most restrictive.
CATEGORIES = ("public-domain", "permissive", "copyleft", "restricted", "proprietary")


class LicenseTemplate(NamedTuple):
    """One text variant of a license. ``license`` is the SPDX identifier, if one exists."""

    license: str
    category: str
    wording: str


_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this
software and associated documentation files (the "Software"), to deal in the Software without
restriction, including without limitation the rights to use, copy, modify, merge, publish,
distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
Software is furnished to do so, subject to the following conditions: The above copyright notice and
this permission notice shall be included in all copies or substantial portions of the Software."""

_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or
without fee is hereby granted, provided that the above copyright notice and this permission notice
appear in all copies."""

_APACHE = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this
file except in compliance with the License. You may obtain a copy of the License at"""

_BSD_TWO_CLAUSES = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met: 1. Redistributions of
source code must retain the above copyright notice, this list of conditions and the following
disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this list
of conditions and the following disclaimer in the documentation and/or other materials provided with
the distribution."""

_BSD_THIRD_CLAUSE = """ 3. Neither the name of the copyright holder nor the names of its
contributors may be used to endorse or promote products derived from this software without specific
prior written permission."""

_MOZILLA = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.
If a copy of the MPL was not distributed with this file, You can obtain one at"""

_GNU = """is free software: you can redistribute it and/or modify it under the terms of the {name}
as published by the Free Software Foundation, either version {version} of the License"""

_UNLICENSE = "This is free and unencumbered software released into the public domain."

# Creative Commons license conditions, keyed by abbreviation.
_CC_CONDITIONS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "ND": "NoDerivatives",
    "SA": "ShareAlike",
}


def _make_templates(
    license_id: str, category: str, *texts: str
) -> list[LicenseTemplate]:
    return [LicenseTemplate(license_id, category, text) for text in texts]


def _make_spdx_templates(
    license_id: str, category: str, *texts: str
) -> list[LicenseTemplate]:
    return _make_templates(
        license_id, category, *texts, f"SPDX-License-Identifier: {license_id}"
    )


def _make_gnu_templates(
    acronym: str, variant: str, version: str
) -> list[LicenseTemplate]:
    name = f"GNU {variant} Public License"
    short_version = version.removesuffix(".0")
    notice = _GNU.format(name=name, version=short_version)
    names = f"{name}, version {short_version}", f"{name} v{short_version}"
    return _make_spdx_templates(f"{acronym}-{version}", "copyleft", notice, *names)


def _make_creative_commons_templates(
    conditions: str, category: str
) -> list[LicenseTemplate]:
    full_name = "-".join(_CC_CONDITIONS[part] for part in conditions.split("-"))
    names = f"CC {conditions} 4.0", f"Creative Commons {full_name} 4.0"
    return _make_spdx_templates(f"CC-{conditions}-4.0", category, *names)


TEMPLATES = (
    *_make_spdx_templates("CC0-1.0", "public-domain", "CC0 1.0 Universal"),
    *_make_spdx_templates("Unlicense", "public-domain", _UNLICENSE),
    *_make_spdx_templates("MIT", "permissive", _MIT, "the MIT License"),
    *_make_spdx_templates("ISC", "permissive", _ISC, "the ISC License"),
    *_make_spdx_templates(
        "BSD-2-Clause", "permissive", _BSD_TWO_CLAUSES, "BSD 2-Clause License"
    ),
    *_make_spdx_templates(
        "BSD-3-Clause",
        "permissive",
        _BSD_TWO_CLAUSES + _BSD_THIRD_CLAUSE,
        "BSD 3-Clause License",
    ),
    *_make_spdx_templates(
        "Apache-2.0",
        "permissive",
        _APACHE,
        "Apache License, Version 2.0",
        "Apache License 2.0",
    ),
    *_make_creative_commons_templates("BY", "permissive"),
    *_make_creative_commons_templates("BY-SA", "copyleft"),
    *_make_spdx_templates(
        "MPL-2.0", "copyleft", _MOZILLA, "Mozilla Public License, Version 2.0"
    ),
    *_make_gnu_templates("GPL", "General", "2.0"),
    *_make_gnu_templates("GPL", "General", "3.0"),
    *_make_gnu_templates("LGPL", "Lesser General", "2.1"),
    *_make_gnu_templates("LGPL", "Lesser General", "3.0"),
    *_make_gnu_templates("AGPL", "Affero General", "3.0"),
    *_make_creative_commons_templates("BY-ND", "restricted"),
    *_make_creative_commons_templates("BY-NC", "restricted"),
    *_make_creative_commons_templates("BY-NC-SA", "restricted"),
    *_make_creative_commons_templates("BY-NC-ND", "restricted"),
    *_make_templates("All-Rights-Reserved", "proprietary", "All rights reserved"),
)
