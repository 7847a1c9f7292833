"""Scan documents for the notices and conditions of common licences."""

from __future__ import annotations

from pyspark.sql import DataFrame

from formtally.llm.passages import find_passages

_BSD = "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:"
_BSD_TWO = f"""{_BSD} 1. Redistributions of source code must retain the above copyright notice, this list of conditions and the
following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the
following disclaimer in the documentation and/or other materials provided with the distribution."""

#: Licence and words that works under it, or copies of the licence itself, carry.
NOTICES = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("MIT", "Released under the MIT License"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"
            " and associated documentation files, to deal in the Software without restriction"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted,"
            " provided that the above copyright notice and this permission notice appear in all copies."),
    ("0BSD", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted."),
    ("BSD", _BSD),
    ("BSD-2-Clause", _BSD_TWO),
    ("BSD-3-Clause", f"{_BSD_TWO} 3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or"
                     " promote products derived from this software without specific prior written permission."),
    ("Zlib", "Permission is granted to anyone to use this software for any purpose, including commercial applications,"
             " and to alter it and redistribute it freely, subject to the following restrictions"),
    ("BSL-1.0", "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software"
                " and accompanying documentation covered by this license"),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("MPL-1.1", "The contents of this file are subject to the Mozilla Public License Version 1.1"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("EPL-1.0", "made available under the terms of the Eclipse Public License v1.0"),
    ("EPL-2.0", "made available under the terms of the Eclipse Public License 2.0"),
    ("LGPL-3.0", "This version of the GNU Lesser General Public License incorporates the terms and conditions of version 3"
                 " of the GNU General Public License"),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work"),
)

#: Licences whose notices differ only in name and version.
GNU_LICENSES = (
    ("GPL-1.0", "General Public License", "1"),
    ("GPL-2.0", "General Public License", "2"),
    ("GPL-3.0", "General Public License", "3"),
    ("LGPL-2.0", "Library General Public License", "2"),
    ("LGPL-2.1", "Lesser General Public License", "2.1"),
    ("LGPL-3.0", "Lesser General Public License", "3"),
    ("AGPL-3.0", "Affero General Public License", "3"),
)
GNU_NOTICES = (
    "licensed under the GNU {name}, version {version}",
    "you can redistribute it and/or modify it under the terms of the GNU {name} as published by the Free Software Foundation,"
    " either version {version} of the License",
    "you can redistribute it and/or modify it under the terms of the GNU {name} version {version} as published by the Free Software Foundation",
)

#: Elements of Creative Commons licences, their combinations and versions.
CC_ELEMENTS = {"BY": "Attribution", "NC": "NonCommercial", "SA": "ShareAlike", "ND": "NoDerivatives"}
CC_KINDS = ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND")
CC_VERSIONS = {"3.0": "Unported", "4.0": "International"}
CC_NOTICES = (
    "Licensed under CC {kind} {version}",
    "licensed under a Creative Commons {name} {version} {scope} License",
    "creativecommons.org/licenses/{kind}/{version}",
)


def known_notices() -> list[tuple[str, str]]:
    """All built-in notices: licence and text."""
    notices = list(NOTICES)
    for license, name, version in GNU_LICENSES:
        notices += [(license, notice.format(name=name, version=version)) for notice in GNU_NOTICES]
    for kind in CC_KINDS:
        name = "-".join(CC_ELEMENTS[element] for element in kind.split("-"))
        for version, scope in CC_VERSIONS.items():
            notices += [(f"CC-{kind}-{version}", n.format(kind=kind, name=name, version=version, scope=scope)) for n in CC_NOTICES]
    return notices


def license_notices(docs: DataFrame, notices: DataFrame | None = None) -> DataFrame:
    """Licence notices found in documents: doc_id, license, containment, first_word, last_word.

    ``notices`` (license, text) replaces the built-in ones.  Case and punctuation do not
    count; a notice is found when 75 % or more of its distinct five-word shingles are there.
    Of similar notices, such as those of two versions, the one whose own words the document holds
    is given; all of them, if it holds the words of each, or of none.  Several notices of one
    licence give several rows, and so do repeated documents.  Null and blank texts give none."""
    if notices is None:
        notices = docs.sparkSession.createDataFrame(known_notices(), "license string, text string")
    return find_passages(docs, notices, passage_id="license", ignore_punctuation=True, tell_apart=True)
