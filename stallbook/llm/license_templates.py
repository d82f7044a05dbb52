"""License notice templates used by the license scanner."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class LicenseTemplate:
    """A notice template for a `license`. Matches must contain the `required` words, which distinguish similar licenses."""

    license: str
    text: str
    required: str = ""


# Maps each SPDX identifier to its aliases in notices, and each alias to its required words.
LICENSE_NAMES = {
    "MIT": {"the MIT License": "MIT"},
    "ISC": {"the ISC License": "ISC"},
    "Apache-2.0": {
        "the Apache License, Version 2.0": "Apache 2",
        "the Apache 2.0 License": "Apache 2",
    },
    "BSD-2-Clause": {"the BSD 2-Clause License": "BSD 2"},
    "BSD-3-Clause": {"the BSD 3-Clause License": "BSD 3"},
    "MPL-2.0": {"the Mozilla Public License, Version 2.0": "Mozilla 2"},
    "GPL-2.0": {"the GNU General Public License, version 2": "GNU General 2"},
    "GPL-3.0": {"the GNU General Public License, version 3": "GNU General 3"},
    "LGPL-2.1": {"the GNU Lesser General Public License, version 2.1": "Lesser 2 1"},
    "LGPL-3.0": {"the GNU Lesser General Public License, version 3": "Lesser 3"},
    "AGPL-3.0": {"the GNU Affero General Public License, version 3": "Affero 3"},
    "CC0-1.0": {"CC0 1.0 Universal": "CC0"},
}

# Abbreviations and full names of the Creative Commons 4.0 licenses.
CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}

# Phrases that precede the license name in a one-line notice.
NOTICE_PREFIXES = ("Licensed under", "Released under", "Distributed under")

# Name and version of each GNU license, substituted into the standard header below.
GNU_LICENSES = {
    "GPL-2.0": ("General", "2"),
    "GPL-3.0": ("General", "3"),
    "LGPL-2.1": ("Lesser General", "2.1"),
    "LGPL-3.0": ("Lesser General", "3"),
    "AGPL-3.0": ("Affero General", "3"),
}
GNU_HEADER = """This program is free software: you can redistribute it and/or modify it under the terms of the
GNU {} Public License as published by the Free Software Foundation, either version {} of the License, or (at your
option) any later version."""

# Grant clauses and standard headers of other licenses.
MIT_GRANT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of
the Software."""
ISC_GRANT = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee
is hereby granted, provided that the above copyright notice and this permission notice appear in all copies."""
BSD_GRANT = """Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met: Redistributions of source code must retain the above copyright
notice, this list of conditions and the following disclaimer. Redistributions in binary form must reproduce the
above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other
materials provided with the distribution."""
BSD_THIRD_CLAUSE = """Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission."""
APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except
in compliance with the License. You may obtain a copy of the License at"""
MPL_HEADER = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of
the MPL was not distributed with this file, You can obtain one at"""
UNLICENSE_GRANT = (
    "This is free and unencumbered software released into the public domain."
)


def standard_templates() -> tuple[LicenseTemplate, ...]:
    """Return one-line and paragraph templates for common open licenses, plus the all-rights-reserved notice."""
    license_names = LICENSE_NAMES | {
        f"CC-{short_name}-4.0": {
            f"CC {short_name} 4.0": f"CC {short_name} 4",
            f"Creative Commons {full_name} 4.0": f"{full_name} 4",
        }
        for short_name, full_name in CREATIVE_COMMONS.items()
    }
    return (
        *(
            LicenseTemplate(spdx_id, f"{prefix} {name}", required)
            for spdx_id, aliases in license_names.items()
            for name, required in aliases.items()
            for prefix in NOTICE_PREFIXES
        ),
        *(
            LicenseTemplate(spdx_id, GNU_HEADER.format(*parts), " ".join(parts))
            for spdx_id, parts in GNU_LICENSES.items()
        ),
        LicenseTemplate("MIT", MIT_GRANT, "sublicense"),
        LicenseTemplate("ISC", ISC_GRANT, "permission fee"),
        LicenseTemplate("BSD-2-Clause", BSD_GRANT, "redistributions"),
        LicenseTemplate("BSD-3-Clause", f"{BSD_GRANT} {BSD_THIRD_CLAUSE}", "endorse"),
        LicenseTemplate("Apache-2.0", APACHE_HEADER, "Apache 2"),
        LicenseTemplate("MPL-2.0", MPL_HEADER, "Mozilla 2"),
        LicenseTemplate("Unlicense", UNLICENSE_GRANT, "unencumbered"),
        LicenseTemplate(
            "all-rights-reserved", "All rights reserved", "rights reserved"
        ),
    )
