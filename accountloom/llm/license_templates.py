"""Text templates for detecting common licenses."""

from __future__ import annotations

from typing import NamedTuple

# Usage categories, ordered from least to most restrictive.
USAGES = (
    PUBLIC_DOMAIN,
    PERMISSIVE,
    COPYLEFT,
    NO_DERIVATIVES,
    NONCOMMERCIAL,
    RESERVED,
) = (
    "public_domain",
    "permissive",
    "copyleft",
    "no_derivatives",
    "noncommercial",
    "reserved",
)


class License(NamedTuple):
    """A license's SPDX identifier, usage category, and the names or notices used to detect it."""

    name: str
    usage: str
    wordings: tuple[str, ...]


def _gnu_license(name: str, title: str, version: str) -> License:
    notice = (
        f"you can redistribute it and/or modify it under the terms of the {title} as published"
        f" by the Free Software Foundation, either version {version} of the License"
    )
    return License(
        name, COPYLEFT, (f"{title}, version {version}", f"{title} v{version}", notice)
    )


def _creative_commons_licenses(terms: str, title: str, usage: str) -> list[License]:
    return [
        License(
            f"CC-{terms}-{version}",
            usage,
            (f"CC {terms} {version}", f"Creative Commons {title} {version}"),
        )
        for version in ("3.0", "4.0")
    ]


# Templates are the licenses' common names and sentences from their standard notices.
LICENSES = (
    License(
        "MIT",
        PERMISSIVE,
        (
            "under the MIT License",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this"
            " software and associated documentation files",
        ),
    ),
    License(
        "Apache-2.0",
        PERMISSIVE,
        (
            "Apache License, Version 2.0",
            'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this'
            " file except in compliance with the License.",
        ),
    ),
    License(
        "BSD-2-Clause",
        PERMISSIVE,
        (
            "BSD 2-Clause License",
            "Redistribution and use in source and binary forms, with or without modification, are"
            " permitted provided that the following conditions are met",
        ),
    ),
    License(
        "BSD-3-Clause",
        PERMISSIVE,
        (
            "BSD 3-Clause License",
            "nor the names of its contributors may be used to endorse or promote products derived"
            " from this software without specific prior written permission",
        ),
    ),
    License(
        "ISC",
        PERMISSIVE,
        (
            "under the ISC License",
            "Permission to use, copy, modify, and/or distribute this software for any purpose with"
            " or without fee is hereby granted",
        ),
    ),
    License(
        "MPL-2.0",
        COPYLEFT,
        ("Mozilla Public License, v. 2.0", "Mozilla Public License Version 2.0"),
    ),
    _gnu_license("GPL-2.0", "GNU General Public License", "2"),
    _gnu_license("GPL-3.0", "GNU General Public License", "3"),
    _gnu_license("LGPL-2.1", "GNU Lesser General Public License", "2.1"),
    _gnu_license("LGPL-3.0", "GNU Lesser General Public License", "3"),
    _gnu_license("AGPL-3.0", "GNU Affero General Public License", "3"),
    *_creative_commons_licenses("BY", "Attribution", PERMISSIVE),
    *_creative_commons_licenses("BY-SA", "Attribution-ShareAlike", COPYLEFT),
    *_creative_commons_licenses("BY-ND", "Attribution-NoDerivatives", NO_DERIVATIVES),
    *_creative_commons_licenses("BY-NC", "Attribution-NonCommercial", NONCOMMERCIAL),
    *_creative_commons_licenses(
        "BY-NC-SA", "Attribution-NonCommercial-ShareAlike", NONCOMMERCIAL
    ),
    *_creative_commons_licenses(
        "BY-NC-ND", "Attribution-NonCommercial-NoDerivatives", NONCOMMERCIAL
    ),
    License("CC0-1.0", PUBLIC_DOMAIN, ("CC0 1.0",)),
    License(
        "Unlicense",
        PUBLIC_DOMAIN,
        ("This is free and unencumbered software released into the public domain.",),
    ),
    License("LicenseRef-All-Rights-Reserved", RESERVED, ("All rights reserved.",)),
)
