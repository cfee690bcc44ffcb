"""Wordings by which texts and source files state their license, by SPDX name.

Copyright lines, addresses and links are left out, since they differ from file to file.
"""

from __future__ import annotations

# Names as they follow "licensed under", with the article that goes with them.
_NAMES = {
    "MIT": ["the MIT License", "the MIT license agreement", "an MIT license", "MIT License"],
    "Apache-2.0": ["the Apache License, Version 2.0", "the Apache License 2.0", "the Apache 2.0 license", "Apache 2.0",
                   "Apache-2.0", "the Apache License v2.0"],
    "BSD-2-Clause": ["the BSD 2-Clause License", "the 2-clause BSD license", "the Simplified BSD License"],
    "BSD-3-Clause": ["the BSD 3-Clause License", "the 3-clause BSD license", "the New BSD License"],
    "ISC": ["the ISC License"],
    "MPL-2.0": ["the Mozilla Public License, version 2.0", "the Mozilla Public License 2.0", "the MPL 2.0", "MPL 2.0"],
    "CC0-1.0": ["CC0 1.0"],
    "Zlib": ["the zlib License"],
    "Unlicense": ["the Unlicense"],
}
for _id, _long, _short, _version in [
        ("GPL-2.0", "GNU General Public License", "GPL", "2"), ("GPL-3.0", "GNU General Public License", "GPL", "3"),
        ("LGPL-2.1", "GNU Lesser General Public License", "LGPL", "2.1"),
        ("LGPL-3.0", "GNU Lesser General Public License", "LGPL", "3"),
        ("AGPL-3.0", "GNU Affero General Public License", "AGPL", "3")]:
    _NAMES[_id] = [f"the {_long}, version {_version}", f"the {_long} v{_version}", f"the {_long} {_version}",
                   f"the GNU {_short}v{_version}", f"the {_short}v{_version}", f"{_short}v{_version}",
                   f"the {_short} v{_version}", f"the {_short} version {_version}", f"{_short}-{_version}"]
for _id, _short, _long in [
        ("CC-BY-4.0", "BY", "Attribution"), ("CC-BY-SA-4.0", "BY-SA", "Attribution-ShareAlike"),
        ("CC-BY-NC-4.0", "BY-NC", "Attribution-NonCommercial")]:
    _NAMES[_id] = [f"CC {_short} 4.0", f"a Creative Commons {_long} 4.0 International License",
                   f"the Creative Commons {_long} 4.0 International License"]

_GNU_HEADER = ("This {thing} is free software; you can redistribute it and/or modify it under the terms of the GNU {kind} "
               "Public License as published by the Free Software Foundation; either version {version} of the License, or "
               "(at your option) any later version.")
_GNU_ONLY = ("This {thing} is free software; you can redistribute it and/or modify it under the terms of the GNU {kind} "
             "Public License version {version} as published by the Free Software Foundation.")

_BSD_START = ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
              "the following conditions are met:")
_BSD_CLAUSES = [
    "Redistributions of source code must retain the above copyright notice, this list of conditions and the following "
    "disclaimer.",
    "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following "
    "disclaimer in the documentation and/or other materials provided with the distribution."]
_BSD_ADVERTISING = ("All advertising materials mentioning features or use of this software must display the following "
                    "acknowledgement: This product includes software developed by")
_BSD_NAMES = ("Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
              "products derived from this software without specific prior written permission.")


def _bsd(*more: str) -> list[str]:
    """The conditions up to the disclaimer, with numbers and without."""
    clauses = [*_BSD_CLAUSES, *more]
    return [" ".join([_BSD_START, *listed, "THIS SOFTWARE IS PROVIDED BY"])
            for listed in (clauses, [f"{i}. {clause}" for i, clause in enumerate(clauses, 1)])]


_TEXTS = {
    "MIT": [
        "The MIT License (MIT)", "MIT License Copyright (c)",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation "
        "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to "
        "permit persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright "
        "notice and this permission notice shall be included in all copies or substantial portions of the Software."],
    "ISC": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies."],
    "BSD-2-Clause": _bsd(),
    "BSD-3-Clause": _bsd(_BSD_NAMES),
    "BSD-4-Clause": _bsd(_BSD_ADVERTISING, _BSD_NAMES),
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance "
        "with the License. You may obtain a copy of the License at",
        "Apache License Version 2.0, January 2004"],
    "MPL-2.0": [
        "This file is subject to the terms of the Mozilla Public License, version 2.0.",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
        "distributed with this file, You can obtain one at"],
    "Zlib": [
        "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to "
        "alter it and redistribute it freely, subject to the following restrictions: 1. The origin of this software must "
        "not be misrepresented; you must not claim that you wrote the original software."],
    "Unlicense": [
        "This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, publish, "
        "use, compile, sell, or distribute this software, either in source code form or as a compiled binary, for any "
        "purpose, commercial or non-commercial, and by any means."],
    "CC0-1.0": ["Dedicated to the public domain under CC0 1.0."],
    "GPL-2.0": ["GNU GENERAL PUBLIC LICENSE Version 2, June 1991"],
    "GPL-3.0": ["GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007"],
    "LGPL-2.1": ["GNU LESSER GENERAL PUBLIC LICENSE Version 2.1, February 1999"],
    "LGPL-3.0": ["GNU LESSER GENERAL PUBLIC LICENSE Version 3, 29 June 2007"],
    "AGPL-3.0": ["GNU AFFERO GENERAL PUBLIC LICENSE Version 3, 19 November 2007"],
}
for _id, _kind, _version in [("GPL-2.0", "General", "2"), ("GPL-3.0", "General", "3"), ("LGPL-2.0", "Library General", "2"),
                             ("LGPL-2.1", "Lesser General", "2.1"), ("LGPL-3.0", "Lesser General", "3"),
                             ("AGPL-3.0", "Affero General", "3")]:
    _TEXTS.setdefault(_id, []).extend(
        form.format(thing=thing, kind=_kind, version=_version)
        for form in (_GNU_HEADER, _GNU_ONLY) for thing in ("program", "library"))
    _TEXTS[_id].append(f"This work is licensed under the GNU {_kind} Public License, version {_version}.")

NOTICES = [
    *((name, text) for name, texts in _TEXTS.items() for text in texts),
    *((name, f"{verb} under {full}") for name, names in _NAMES.items() for full in names
      for verb in ("Licensed", "Released", "Distributed", "Available")),
    *((name, f"SPDX-License-Identifier: {name}") for name in sorted({*_TEXTS, *_NAMES})),
]
