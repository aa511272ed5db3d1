"""Standard notices and names used to detect common licences."""

from typing import NamedTuple


class Template(NamedTuple):
    """One wording of a licence. Licences in the same ``family`` have similar text, so they match together."""

    license: str
    family: str
    wording: str
    text: str


def _gnu_notice(name: str, version: str) -> str:
    return (
        f"is free software: you can redistribute it and/or modify it under the terms of the {name} as "
        f"published by the Free Software Foundation, either version {version} of the License, or (at your "
        "option) any later version."
    )


_GNU = {
    "GPL-2.0": ("GNU General Public License", "2"),
    "GPL-3.0": ("GNU General Public License", "3"),
    "LGPL-2.1": ("GNU Lesser General Public License", "2.1"),
    "LGPL-3.0": ("GNU Lesser General Public License", "3"),
    "AGPL-3.0": ("GNU Affero General Public License", "3"),
}
_CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
_BSD_TWO_CLAUSES = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
    "that the following conditions are met: Redistributions of source code must retain the above copyright "
    "notice, this list of conditions and the following disclaimer. Redistributions in binary form must "
    "reproduce the above copyright notice, this list of conditions and the following disclaimer in the "
    "documentation and/or other materials provided with the distribution."
)
_BSD_THIRD_CLAUSE = (
    "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or "
    "promote products derived from this software without specific prior written permission."
)
_MIT = (
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
    'associated documentation files (the "Software"), to deal in the Software without restriction, including '
    "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
    "copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the "
    "following conditions:"
)
_ISC = (
    "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
    "hereby granted, provided that the above copyright notice and this permission notice appear in all copies."
)
_APACHE = (
    'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
    "compliance with the License. You may obtain a copy of the License at"
)
_MOZILLA = "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."
_UNLICENSE = "This is free and unencumbered software released into the public domain."

TEMPLATES = (
    Template("MIT", "MIT", "name", "under the MIT License"),
    Template("MIT", "MIT", "notice", _MIT),
    Template("ISC", "ISC", "notice", _ISC),
    Template("Apache-2.0", "Apache", "name", "Apache License, Version 2.0"),
    Template("Apache-2.0", "Apache", "notice", _APACHE),
    Template("BSD-2-Clause", "BSD", "notice", _BSD_TWO_CLAUSES),
    Template(
        "BSD-3-Clause", "BSD", "notice", f"{_BSD_TWO_CLAUSES} {_BSD_THIRD_CLAUSE}"
    ),
    Template("MPL-2.0", "MPL", "notice", _MOZILLA),
    Template("Unlicense", "Unlicense", "notice", _UNLICENSE),
    *(
        Template(key, "GNU", "name", f"{name}, version {version}")
        for key, (name, version) in _GNU.items()
    ),
    *(
        Template(key, "GNU", "notice", _gnu_notice(name, version))
        for key, (name, version) in _GNU.items()
    ),
    *(
        Template(f"CC-{terms}-4.0", "CC", "code", f"CC {terms} 4.0")
        for terms in _CREATIVE_COMMONS
    ),
    *(
        Template(f"CC-{terms}-4.0", "CC", "name", f"Creative Commons {name} 4.0")
        for terms, name in _CREATIVE_COMMONS.items()
    ),
    Template("CC0-1.0", "CC", "name", "CC0 1.0 Universal"),
    Template("All-Rights-Reserved", "Reserved", "notice", "All rights reserved."),
)
