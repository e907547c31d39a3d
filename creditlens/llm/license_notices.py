"""Texts by which licenses are recognised: the usual notices, and the full texts in `license_texts`.

Notices go by SPDX identifier (or a plain name where there is none), one a line. The words in brackets
tell a license from its relatives: a text must have them in a row.
"""

from __future__ import annotations

from itertools import product
from pathlib import Path

TEXT_FOLDER = Path(__file__).parent / "license_texts"

#: Notices with a wording of their own.
_OWN = {
    "Apache-2.0": "Licensed under the [Apache License, Version 2.0]",
    "Apache-2.0 header": "you may not use this file except in compliance with the License. You may obtain a [copy of the License at]",
    "GPL-3.0": "This work is licensed under the [GNU General Public License, version 3]",
    "GPL header": "This program is free software: you can redistribute it and/or modify it under the terms of the [GNU General Public License]",
    "LGPL header": "you can redistribute it and/or modify it under the terms of the [GNU Lesser General Public License]",
    "AGPL header": "you can redistribute it and/or modify it under the terms of the [GNU Affero General Public License]",
    "MIT": "Released under the [MIT License]",
    "MIT permission": "[Permission is hereby granted, free of charge], to any person obtaining a copy of this software",
    "BSD conditions": "[Redistribution and use in source and binary forms], with or without modification, are permitted",
    "CC-BY-NC-4.0": "Licensed under [CC BY-NC 4.0]",
    "CC-BY-4.0": "This work is licensed under a [Creative Commons Attribution 4.0 International] License",
    "MPL-2.0": "This Source Code Form is subject to the terms of the [Mozilla Public License, v. 2.0]",
    "EPL-2.0": "made available under the terms of the [Eclipse Public License 2.0]",
    "Unlicense": "This is free and unencumbered software [released into the public domain]",
    "all rights reserved": "[All rights reserved]",
}

#: What licenses are called after the word "under", with or without an article.
_CALLED = {
    "0BSD": ["Zero-Clause BSD", "BSD Zero Clause License", "0BSD License"],
    "Apache-1.1": ["Apache License, Version 1.1", "Apache Software License, Version 1.1"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache License v2.0", "Apache 2.0 License", "Apache 2.0", "Apache-2.0", "Apache 2 License"],
    "Artistic-2.0": ["Artistic License 2.0", "Artistic License, Version 2.0"],
    "BSD": ["BSD License"],
    "BSD-2-Clause": ["BSD 2-Clause", "2-Clause BSD", "Simplified BSD License", "FreeBSD License"],
    "BSD-3-Clause": ["BSD 3-Clause", "3-Clause BSD", "New BSD License", "Modified BSD License", "Revised BSD License"],
    "BSL-1.0": ["Boost Software License"],
    "CC0-1.0": ["CC0 1.0", "CC0 License", "CC0 Public Domain", "Creative Commons Zero", "Creative Commons CC0"],
    "CDDL-1.0": ["Common Development and Distribution License"],
    "EPL-1.0": ["Eclipse Public License 1.0", "Eclipse Public License v1.0", "Eclipse Public License v. 1.0", "Eclipse Public License, Version 1.0"],
    "EPL-2.0": ["Eclipse Public License 2.0", "Eclipse Public License v2.0", "Eclipse Public License v. 2.0", "Eclipse Public License, Version 2.0", "EPL 2.0"],
    "ISC": ["ISC License", "ISC Licence"],
    "MIT": ["MIT License", "MIT Licence", "MIT/X11 License", "Expat License"],
    "MPL-1.1": ["Mozilla Public License 1.1", "Mozilla Public License, Version 1.1", "MPL 1.1"],
    "MPL-2.0": ["Mozilla Public License 2.0", "Mozilla Public License, v. 2.0", "Mozilla Public License v2.0", "Mozilla Public License, Version 2.0", "MPL 2.0"],
    "OFL-1.1": ["SIL Open Font License", "Open Font License"],
    "Unlicense": ["Unlicense License"],
    "WTFPL": ["WTFPL License", "Do What The Fuck You Want To Public License"],
    "Zlib": ["zlib License", "zlib/libpng License"],
}
_GNU = {
    "GPL": ("GNU General Public License", ["1", "2", "3"]),
    "LGPL": ("GNU Lesser General Public License", ["2.1", "3"]),
    "AGPL": ("GNU Affero General Public License", ["3"]),
    "GFDL": ("GNU Free Documentation License", ["1.1", "1.2", "1.3"]),
}
_COMMONS = {
    "BY": ["Attribution"],
    "BY-SA": ["Attribution-ShareAlike", "Attribution-Share Alike"],
    "BY-NC": ["Attribution-NonCommercial", "Attribution-Noncommercial"],
    "BY-ND": ["Attribution-NoDerivatives", "Attribution-NoDerivs", "Attribution-No Derivative Works"],
    "BY-NC-SA": ["Attribution-NonCommercial-ShareAlike", "Attribution-Noncommercial-Share Alike"],
    "BY-NC-ND": ["Attribution-NonCommercial-NoDerivatives", "Attribution-NonCommercial-NoDerivs", "Attribution-Noncommercial-No Derivative Works"],
}

#: Words of the full texts that their relatives lack; `(...)?` is a list number.
TEXTS = {
    "0BSD": "fee is hereby granted the software is provided",
    "Apache-2.0": "terms and conditions for use reproduction and distribution",
    "Artistic-1.0-Perl": "the intent of this document is to state the conditions",
    "Artistic-2.0": "this license establishes the terms under which a given free software package",
    "BSD-2-Clause": "provided with the distribution this software is provided",
    "BSD-3-Clause": r"provided with the distribution (\w+ )?neither the name",
    "BSL-1.0": "machine executable object code generated by a source language processor",
    "CC0-1.0": "affirmer",
    "GFDL-1.2": "version 1 2 november 2002",
    "GFDL-1.3": "version 1 3 3 november 2008",
    "GPL-1.0": "general public license version 1 february 1989",
    "GPL-2.0": "gnu general public license version 2 june 1991",
    "GPL-3.0": "use with the gnu affero general public license",
    "ISC": "provided that the above copyright notice and this permission notice appear in all copies",
    "LGPL-2.0": "gnu library general public license",
    "LGPL-2.1": "gnu lesser general public license",
    "LGPL-3.0": "gnu lesser general public license",
    "MIT": "the above copyright notice and this permission notice shall be included in all copies",
    "MPL-1.1": "mozilla public license version 1 1",
    "MPL-2.0": "mozilla public license version 2 0",
    "OFL-1.1": "sil open font license version 1 1",
    "Unlicense": "free and unencumbered software released into the public domain",
    "Zlib": "the origin of this software must not be misrepresented",
}


def _notices() -> dict[str, str]:
    lines = {name: [line] for name, line in _OWN.items()}

    def add(name: str, *notices: str) -> None:
        lines.setdefault(name, []).extend(notices)

    for name, called in _CALLED.items():
        add(name, f"SPDX-License-Identifier: [{name}]", *(f"{lead} [{own}]" for own in called for lead in ("under", "under the")))
    for short, (long, versions) in _GNU.items():
        for version in versions:
            name = f"{short}-{version}" if "." in version else f"{short}-{version}.0"
            calls = [f"{own}{part}{version}" for own, part in product((long, long.removeprefix("GNU "), f"GNU {short}", short), (" version ", " v", " "))]
            calls += [f"{short}v{version}", f"GNU {short}v{version}", name, f"version {version} of the {long}"]
            add(name, f"SPDX-License-Identifier: [{name}]", *(f"{lead} [{own}]" for own in calls for lead in ("under", "under the")))
            if "." not in version:
                add(name, *(f"{lead} [{own} v{version}.0]" for own in (long, short) for lead in ("under", "under the")))
    for (short, longs), version in product(_COMMONS.items(), ("1.0", "2.0", "2.5", "3.0", "4.0")):
        add(f"CC-{short}-{version}", f"[CC {short} {version}]", *(f"[Creative Commons {long} {version}]" for long in longs))
    return {name: "\n".join(dict.fromkeys(own)) for name, own in lines.items()}


NOTICES = _notices()


def full_texts() -> dict[str, tuple[str, str]]:
    """Each license's full text and its telling words."""
    return {name: ((TEXT_FOLDER / f"{name}.txt").read_text(encoding="utf-8"), telling) for name, telling in TEXTS.items()}
