"""Find licence notices in texts by comparing word pairs with templates.

Texts and templates are reduced to lower-case words. A passage is like a template by the Dice coefficient
of their sets of neighbouring word pairs: twice the shared pairs over the sum of both sizes. For that to
reach a threshold, a text must have a certain part of the template's pairs, whatever else it holds. This
bound rules out nearly all templates at once; for the rest, the passages that line up with the template
are compared.

Notices of different licences may differ in one word of the name only. A sentence that names a licence
therefore counts only if the name stands there in full.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from importlib.resources import files

from pyspark.sql import DataFrame

from batchwise.llm.texts import map_texts

#: Passages that are peculiar to a licence, by licence.
PASSAGES = {
    "MIT": [
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        "associated documentation files, to deal in the Software without restriction, including without "
        "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies "
        "of the Software, and to permit persons to whom the Software is furnished to do so.",
    ],
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0; you may not use this file except in compliance with the "
        "License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    ],
    "AGPL-3.0": [
        "Notwithstanding any other provision of this License, if you modify the Program, your modified version must "
        "prominently offer all users interacting with it remotely through a computer network an opportunity to "
        "receive the Corresponding Source of your version",
    ],
    "MPL-2.0": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was "
        "not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.",
    ],
    "BSD-3-Clause": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met",
    ],
    "CC0-1.0": ["To the extent possible under law, the author has waived all copyright to this work."],
}
#: Names by which notices call a licence.
NAMES = {
    "MIT": ["the MIT License"],
    "ISC": ["the ISC License"],
    "Apache-2.0": ["the Apache License, Version 2.0", "the Apache License 2.0"],
    "BSD-2-Clause": ["the BSD 2-Clause License", "the 2-Clause BSD License", "the Simplified BSD License"],
    "BSD-3-Clause": ["the BSD 3-Clause License", "the 3-Clause BSD License", "the New BSD License"],
    "MPL-2.0": ["the Mozilla Public License, version 2.0", "the Mozilla Public License 2.0"],
    "CC0-1.0": ["CC0 1.0"],
}
#: The GNU licences: name and version.
GNU = {
    "GPL-2.0": ("GNU General Public License", "2"),
    "GPL-3.0": ("GNU General Public License", "3"),
    "LGPL-2.0": ("GNU Library General Public License", "2"),
    "LGPL-2.1": ("GNU Lesser General Public License", "2.1"),
    "LGPL-3.0": ("GNU Lesser General Public License", "3"),
    "AGPL-3.0": ("GNU Affero General Public License", "3"),
}
#: The Creative Commons licences: their terms in short and in full.
COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-NC": "Attribution-NonCommercial",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
#: Sentences that name a licence.
SENTENCES = ("This work is licensed under {}.", "Licensed under {}.", "Released under {}.")
GNU_SENTENCE = (
    "This {} is free software: you can redistribute it and/or modify it under the terms of the {} as published by the "
    "Free Software Foundation, either version {} of the License, or (at your option) any later version."
)
#: Words of the title that a full text must have, where another licence's text is otherwise nearly the same.
TITLES = {"GPL-3.0": ("Version 3, 29 June 2007",), "CC-BY-SA-4.0": ("Attribution-ShareAlike 4.0 International",)}


def common_templates() -> list[tuple[str, str, tuple[str, ...]]]:
    """Licence, text and the phrases that must stand in a passage like it, for notices and full licence texts."""
    names = {licence: list(some) for licence, some in NAMES.items()}
    found = [(licence, text, ()) for licence, texts in PASSAGES.items() for text in texts]
    for licence, (name, version) in GNU.items():
        names[licence] = [f"the {name}, version {version}", f"the {name} v{version}"]
        phrases = (name, f"version {version} of the License")
        found += [(licence, GNU_SENTENCE.format(thing, name, version), phrases) for thing in ("program", "library")]
    for short, full in COMMONS.items():
        names[f"CC-{short}-4.0"] = [f"CC {short} 4.0", f"a Creative Commons {full} 4.0 International License"]
    found += [(licence, s.format(name), (name,)) for licence, some in names.items() for name in some for s in SENTENCES]
    for file in sorted(files(__package__).joinpath("licence_texts").iterdir(), key=lambda file: file.name):
        if file.name.endswith(".txt"):
            licence = file.name.removesuffix(".txt")
            found.append((licence, file.read_text(encoding="utf-8"), TITLES.get(licence, ())))
    return found


_WORD = re.compile(r"[^\W_]+")


def words_of(text: str | None) -> list[str]:
    """Lower-case words, with `licence` spelled as `license`."""
    return _WORD.findall((text or "").lower().replace("licence", "license"))


def pairs_of(words: Iterable[str]) -> frozenset:
    words = tuple(words)
    return frozenset(zip(words, words[1:]))


@dataclass(frozen=True)
class Template:
    licence: str
    words: tuple[str, ...]
    pairs: frozenset
    required: frozenset

    def compare(self, pairs: list[tuple[str, str]], starts: Iterable[int]) -> Iterator[tuple[int, int, int, int]]:
        """First word, end, distinct pairs and shared ones of the passage at each start, given a text's pairs."""
        inside: Counter = Counter()
        low = high = shared = 0
        for start in sorted(starts):
            begin, end = max(start, 0), min(start + len(self.words), len(pairs) + 1)
            for pair in pairs[high : end - 1]:
                inside[pair] += 1
                shared += inside[pair] == 1 and pair in self.pairs
            high = max(high, end - 1)
            for pair in pairs[low:begin]:
                inside[pair] -= 1
                if not inside[pair]:
                    del inside[pair]
                    shared -= pair in self.pairs
            low = begin
            if all(pair in inside for pair in self.required):
                yield begin, end, len(inside), shared


class TemplateIndex:
    """Compares texts with all templates."""

    def __init__(self, templates: Iterable[tuple[str, str, tuple[str, ...]]], threshold: float):
        self.threshold = threshold
        self.templates = []
        for licence, text, phrases in templates:
            words = tuple(words_of(text))
            required = frozenset().union(*(pairs_of(words_of(phrase)) for phrase in phrases))
            self.templates.append(Template(licence, words, pairs_of(words), required))
        self.templates = [template for template in self.templates if template.pairs]
        self.pairs = frozenset().union(*(template.pairs for template in self.templates))

    def notices(self, text: str | None) -> list[tuple[str, float, int, int]]:
        """Licence, likeness and place (first word, end) of each notice, in order of place.

        Where notices overlap, the one stays that shares most pairs with its template, less those that differ.
        """
        words = words_of(text)
        shared = self.pairs.intersection(zip(words, words[1:]))
        # Shared pairs are at most as many as the text's, so fewer than this can't reach the threshold.
        needed = self.threshold / (2 - self.threshold)
        possible = [t for t in self.templates if t.required <= shared and len(shared) >= needed * len(t.pairs)]
        likely = [t for t in possible if len(shared & t.pairs) >= needed * len(t.pairs)]
        if not likely:
            return []
        pairs = list(zip(words, words[1:]))
        places: dict[tuple[str, str], list[int]] = {pair: [] for pair in shared}
        for at, pair in enumerate(pairs):
            if pair in places:
                places[pair].append(at)
        found = []
        for template in likely:
            starts = {
                at - offset
                for offset, pair in enumerate(zip(template.words, template.words[1:]))
                for at in places.get(pair, ())
            }
            for begin, end, distinct, same in template.compare(pairs, starts):
                total = distinct + len(template.pairs)
                if 2 * same >= self.threshold * total:
                    found.append((3 * same - total, 2 * same / total, end - begin, -begin, template.licence))
        taken: list[tuple[str, float, int, int]] = []
        for _, alike, length, begin, licence in sorted(found, reverse=True):
            if all(end <= -begin or start >= length - begin for _, _, start, end in taken):
                taken.append((licence, alike, -begin, length - begin))
        return sorted(taken, key=lambda notice: notice[2])


def find_licenses(
    docs: DataFrame,
    text: str = "text",
    templates: dict[str, list[str]] | None = None,
    threshold: float = 0.8,
    drop: tuple[str, ...] = (),
) -> DataFrame:
    """Append `notices`: licence, likeness, first word and end (in words) of each notice in a text.

    Null and empty texts have none. Every row of the input is kept.
    """
    given = [(licence, notice, ()) for licence, notices in (templates or {}).items() for notice in notices]
    chosen = common_templates() if templates is None else given

    def make():
        index = TemplateIndex(chosen, threshold)
        names = ("licence", "likeness", "first_word", "end_word")
        return lambda texts: [[[dict(zip(names, n, strict=True)) for n in index.notices(text)] for text in texts]]

    fields = "notices array<struct<licence:string,likeness:double,first_word:int,end_word:int>>"
    return map_texts(docs, text, fields, make, drop=drop)
