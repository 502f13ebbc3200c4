"""Recognising licences by their sentences.

Texts are cut into sentences and normalised.  Known licence sentences become identifiers,
and the sequence of identifiers is matched against the sentence sequences of licences,
the longest first.  Sentences that are not known, such as copyright lines, may
stand between.  Everything runs as DataFrame operations.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_BSD = [
    "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.",
    "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.",
]
_BSD_NAMES = "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission."
_BSD_WARRANTY = 'THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED.'

#: Licence identifiers with sequences of sentences that state them.
LICENSES: dict[str, list[list[str]]] = {
    "Apache-2.0": [
        ["Licensed under the Apache License, Version 2.0."],
        [
            'Licensed under the Apache License, Version 2.0 (the "License");',
            "you may not use this file except in compliance with the License.",
        ],
    ],
    "MIT": [
        ["Released under the MIT License."],
        ["Licensed under the MIT License."],
        [
            "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.",
            'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT.',
        ],
    ],
    "GPL-3.0-only": [["This work is licensed under the GNU General Public License, version 3."]],
    "GPL-3.0-or-later": [
        [
            "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
        ],
    ],
    "GPL-2.0-or-later": [
        [
            "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version.",
        ],
    ],
    "CC-BY-4.0": [["Licensed under CC BY 4.0."], ["This work is licensed under a Creative Commons Attribution 4.0 International License."]],
    "CC-BY-SA-4.0": [["Licensed under CC BY-SA 4.0."]],
    "CC-BY-NC-4.0": [["Licensed under CC BY-NC 4.0."]],
    "MPL-2.0": [["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."]],
    "GPL-2.0-only": [
        ["This work is licensed under the GNU General Public License, version 2."],
        ["This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License version 2 as published by the Free Software Foundation."],
        ["This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation; version 2 of the License."],
    ],
    "BSD-3-Clause": [["Licensed under the BSD 3-Clause License."], [*_BSD, _BSD_NAMES]],
    "BSD-2-Clause": [["Licensed under the BSD 2-Clause License."], [*_BSD, _BSD_WARRANTY]],
    "ISC": [
        ["Licensed under the ISC License."],
        ["Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies."],
        ["Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies."],
    ],
    "CC0-1.0": [
        ["Licensed under CC0 1.0."],
        ["This work is dedicated to the public domain under CC0 1.0."],
        ["To the extent possible under law, the author(s) have dedicated all copyright and related and neighboring rights to this software to the public domain worldwide."],
    ],
    "Unlicense": [["This is free and unencumbered software released into the public domain."]],
    "EPL-2.0": [["This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0 which is available at"]],
    "BSL-1.0": [["Distributed under the Boost Software License, Version 1.0."]],
} | {
    f"{short}-{version}-or-later": [
        [f"This {work} is free software{mark} you can redistribute it and/or modify it under the terms of the GNU {name} General Public License as published by the Free Software Foundation{also} either version {version.removesuffix('.0')} of the License, or (at your option) any later version."]
        for work in ("program", "library") for mark, also in ((":", ","), (";", ";"))
    ]
    for short, name, version in (("LGPL", "Lesser", "2.1"), ("LGPL", "Lesser", "3.0"), ("AGPL", "Affero", "3.0"))
}

_END = "(?<=[.!?:;])\\s+|[\\r\\n]{2,}"
_BREAKS = "[^\\p{L}\\p{N}]+"


def _sentences(text: str) -> list[str]:
    """The normalised sentences of one of the texts above."""
    return [re.sub(r"[\W_]+", " ", s).strip().lower() for s in re.split(r"(?<=[.!?:;])\s+", text)]


def sentence_ids(text: Column, known: list[str]) -> list[Column]:
    """Places in ``known`` (from 1) of the text's sentences that are known, in order, in two readings.

    A sentence ends at a full stop or similar before white space, or at an empty line.  In
    the first reading every line ends one too, as headings do; in the second, sentences
    run on over single line ends.
    """
    plain = lambda s: F.trim(F.regexp_replace(F.lower(s), _BREAKS, " "))
    holder = lambda s: F.when(s.startswith("neither the name of "), F.regexp_replace(s, "^neither the name of .+? nor the names of its", "neither the name of the copyright holder nor the names of its")).otherwise(s)
    places = lambda parts: F.transform(F.filter(F.transform(parts, lambda s: holder(plain(s))), lambda s: s.isin(known)), lambda s: F.array_position(F.array(*map(F.lit, known)), s))
    by_line = F.flatten(F.transform(F.split(text, "[\\r\\n]+"), lambda line: F.split(line, _END)))
    joined = F.split(F.regexp_replace(text, "(?<![.!?:;\\r\\n])\\r?\\n(?![\\r\\n])", " "), _END)
    return [F.coalesce(places(parts), F.array().cast("array<bigint>")) for parts in (by_line, joined)]


def find_licenses(documents: DataFrame, licenses: dict[str, list[list[str]]] = LICENSES) -> DataFrame:
    """Per document the licences that it states and the number of licence sentences in it.

    A sentence that is part of a longer match doesn't count for a shorter one.  Null and
    empty texts state nothing.

    Returns ``doc_id, licenses`` (sorted, each once) and ``n_sentences``.
    """
    rules = [(name, [s for part in rule for s in _sentences(part)]) for name, found in licenses.items() for rule in found]
    known = sorted({s for _, rule in rules for s in rule})
    marks = lambda rule: "".join(f"<{known.index(s) + 1}>" for s in rule)
    ordered = F.array(*[
        F.struct(F.lit(name).alias("name"), F.lit(marks(rule)).alias("ids"))
        for name, rule in sorted(rules, key=lambda r: (-len(r[1]), r[0]))
    ])
    sequence = lambda ids: F.concat_ws("", F.transform(ids, lambda x: F.concat(F.lit("<"), x.cast("string"), F.lit(">"))))
    start = lambda ids: F.struct(sequence(ids).alias("left"), F.array().cast("array<string>").alias("names"))

    def apply(state: Column, rule: Column) -> Column:
        return F.when(
            state["left"].contains(rule["ids"]),
            F.struct(F.replace(state["left"], rule["ids"], F.lit(".")).alias("left"), F.array_append(state["names"], rule["name"]).alias("names")),
        ).otherwise(state)

    by_line, joined = sentence_ids(F.col("text"), known)
    rows = documents.select("doc_id", by_line.alias("by_line"), joined.alias("joined"))
    names = lambda ids: F.when(F.size(ids) > 0, F.aggregate(ordered, start(ids), apply)["names"]).otherwise(F.array().cast("array<string>"))
    times = lambda ids, x: F.size(F.filter(ids, lambda y: y == x))
    count = F.aggregate(F.array_union("by_line", "joined"), F.lit(0), lambda n, x: n + F.greatest(times("by_line", x), times("joined", x)))
    return rows.select("doc_id", F.array_sort(F.array_union(names("by_line"), names("joined"))).alias("licenses"), count.alias("n_sentences"))
