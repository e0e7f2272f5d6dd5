"""Licence notices in texts, by likeness to a table of templates.

Texts are normalised to lower-case words. Windows of words are compared with
the licence templates by the Dice coefficient over their sets of word bigrams.
A window that reaches the threshold shares at least one of a few telling
bigrams of its template, so only windows laid around those are compared:
some of about the template's own size, wherever the lines break, the line
that holds the bigram, and the whole text. Of windows that overlap the best
one counts. Everything is one projection of Spark functions over the scan.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Template:
    """A notice as it is usually worded, and the SPDX name of its licence."""

    license: str
    text: str


# Usual wordings of licence notices, with the SPDX identifiers of the licences.
TEMPLATES = (
    Template("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    Template("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License."),
    Template("MIT", "Released under the MIT License."),
    Template("MIT", "This project is licensed under the terms of the MIT license."),
    Template("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:"),
    Template("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    Template("GPL-3.0-or-later", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    Template("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    Template("LGPL-3.0", "This library is licensed under the GNU Lesser General Public License, version 3."),
    Template("AGPL-3.0", "This program is licensed under the GNU Affero General Public License, version 3."),
    Template("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    Template("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:"),
    Template("BSD-3-Clause", "Licensed under the BSD 3-Clause License."),
    Template("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    Template("CC-BY-4.0", "Licensed under CC BY 4.0."),
    Template("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    Template("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    Template("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related rights to this work."),
    Template("Proprietary", "All rights reserved."),
)


def _normal(text: Column) -> Column:
    """Lower-case words of letters and digits with single spaces between; line feeds stay."""
    return F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}\n]+", " ")


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is computed once."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _words(line: Column) -> Column:
    return F.array_remove(F.split(line, r"\s+"), "")


def _pairs(parts: Column) -> Column:
    """Each word pair of an array of words, as a hash."""
    pairs = F.transform(parts, lambda w, i: F.xxhash64(w, F.get(parts, i + 1)))
    return F.slice(pairs, F.lit(1), F.greatest(F.size(parts) - 1, F.lit(0)))


def _template_rows(docs: DataFrame, templates: tuple[Template, ...]) -> list[tuple[str, list[int]]]:
    """Each template's word pairs in order, computed by the same expressions as the texts'."""
    spark = docs.sparkSession
    rows = spark.createDataFrame([(i, t.license, t.text) for i, t in enumerate(templates)], "i int, license string, text string")
    found = rows.select("i", "license", _let(_words(_normal(F.col("text"))), _pairs).alias("pairs")).collect()
    return [(row["license"], row["pairs"]) for row in sorted(found)]


def _seeds(templates: tuple[Template, ...], known: list[tuple[str, list[int]]], threshold: float) -> dict[int, set[tuple[int, int]]]:
    """Word pairs of which every match holds at least one, with (words before it, words of the window) to compare there."""
    seeds: dict[int, set[tuple[int, int]]] = {}
    for template, (_, pairs) in zip(templates, known):
        parts = re.findall(r"[^\W_]+", template.text.lower())
        distinct = len(set(pairs))
        order = sorted(range(len(pairs)), key=lambda i: (-len(parts[i]) - len(parts[i + 1]), i))
        chosen = list(dict.fromkeys(pairs[i] for i in order))[: distinct - math.ceil(distinct * threshold / (2 - threshold)) + 1]
        sizes = {round(len(parts) * share) for share in (0.8, 1, 1.25)}
        for i, pair in enumerate(pairs):
            if pair in chosen:
                seeds.setdefault(pair, set()).update((i, size) for size in sizes if size > 1)
    return seeds


def _anchors(templates: tuple[Template, ...], threshold: float) -> list[str]:
    """Words of which every text that reaches the threshold holds at least one.

    A match shares so many of a template's bigrams that it cannot miss all
    bigrams around a few of the template's words.
    """
    chosen: list[str] = []
    for template in templates:
        parts = re.findall(r"[^\W_]+", template.text.lower())
        pairs = set(zip(parts, parts[1:]))
        missable = len(pairs) - math.ceil(len(pairs) * threshold / (2 - threshold))
        order = sorted(set(parts), key=lambda word: (word not in chosen, -len(word), word))
        used: list[str] = []
        while sum(any(word in pair for word in used) for pair in pairs) <= missable:
            used.append(order[len(used)])
        chosen += [word for word in used if word not in chosen]
    return chosen


def scan_licenses(
    docs: DataFrame,
    text_col: str = "text",
    templates: tuple[Template, ...] = TEMPLATES,
    threshold: float = 0.8,
) -> DataFrame:
    """``docs`` with ``notices``, ``licenses`` and ``dice``.

    ``notices`` holds one struct (license, dice, line) for each place, in the
    order of the text, whose best template reaches ``threshold``; ``line`` are
    its normalised words, and ties go to the longer place and then to the
    licence first in the alphabet. ``licenses`` are their distinct names in
    order and ``dice`` the best coefficient, 0.0 without a notice.
    A NULL, empty or one-word text has none. Repeated rows get equal results;
    existing columns of the three names are replaced.
    """
    known = _template_rows(docs, templates)
    seeds = _seeds(templates, known, threshold)
    places = F.create_map(*[
        item
        for pair, found in seeds.items()
        for item in (F.lit(pair), F.array(*[F.struct(F.lit(i).alias("before"), F.lit(n).alias("size")) for i, n in sorted(found)]))
    ])
    anchors = _anchors(templates, threshold)

    def may_match(text: Column) -> Column:
        return reduce(or_, [F.contains(text, F.lit(word)) for word in anchors])

    def best(pairs: Column) -> Column:
        scores = []
        for name, own in ((name, sorted(set(held))) for name, held in known):
            shared = F.size(F.array_intersect(pairs, F.array(*map(F.lit, own))))
            low, high = len(own) * threshold / (2 - threshold), len(own) * (2 - threshold) / threshold
            dice = F.when(F.size(pairs).between(low, high), 2.0 * shared / (F.size(pairs) + len(own)))
            scores.append(F.struct((-F.coalesce(dice, F.lit(0.0))).alias("minus"), F.lit(name).alias("license")))
        return F.array_min(F.array(*scores))

    text = _normal(F.when(may_match(F.lower(F.col(text_col))), F.col(text_col)).otherwise(""))

    def window(start: Column, size: Column) -> Column:
        return F.struct(start.cast("int").alias("start"), size.cast("int").alias("size"))

    def in_lines(lines: Column) -> Column:
        """Notices of a text given as the words of its lines."""
        numbers = F.flatten(F.transform(lines, lambda line, k: F.array_repeat(k, F.size(line))))
        return _let(F.flatten(lines), lambda parts: _let(_pairs(parts), lambda pairs: _let(numbers, lambda n: in_words(parts, pairs, n))))

    def in_words(parts: Column, pairs: Column, numbers: Column) -> Column:
        seen = F.filter(
            F.transform(pairs, lambda pair, i: F.struct(i.alias("i"), F.try_element_at(places, pair).alias("places"))),
            lambda x: x["places"].isNotNull(),
        )
        firsts = F.filter(
            F.transform(numbers, lambda k, i: F.when((i == 0) | (F.get(numbers, i - 1) != k), i)), lambda i: i.isNotNull()
        )
        return _let(seen, lambda s: F.when(F.size(s) > 0, _let(firsts, lambda f: around(parts, pairs, numbers, s, f))))

    def around(parts: Column, pairs: Column, numbers: Column, seen: Column, firsts: Column) -> Column:
        def windows(x: Column) -> Column:
            k = F.get(numbers, x["i"])
            first = F.get(firsts, k)
            line = window(first, F.coalesce(F.get(firsts, k + 1), F.size(parts)) - first)
            near = F.transform(x["places"], lambda p: window(F.greatest(x["i"] - p["before"], F.lit(0)), p["size"]))
            return F.concat(near, F.array(line, window(F.lit(0), F.size(parts))))

        def score(w: Column) -> Column:
            inside = F.array_distinct(F.slice(pairs, w["start"] + 1, F.greatest(w["size"] - 1, F.lit(0))))
            size = F.least(w["size"], F.size(parts) - w["start"])
            return _let(
                _let(inside, best),
                lambda b: F.struct(b["minus"].alias("minus"), (-size).alias("shorter"), b["license"].alias("license"), w["start"].alias("start")),
            )

        scored = F.filter(F.transform(F.array_distinct(F.flatten(F.transform(seen, windows))), score), lambda x: -x["minus"] >= threshold)
        chosen = _let(
            F.array_sort(scored),
            lambda ranked: F.aggregate(
                ranked,
                F.slice(ranked, 1, 0),
                lambda kept, x: F.when(
                    F.exists(kept, lambda k: (k["start"] < x["start"] - x["shorter"]) & (x["start"] < k["start"] - k["shorter"])), kept
                ).otherwise(F.concat(kept, F.array(x))),
            ),
        )
        in_order = F.array_sort(F.transform(chosen, lambda x: F.struct(x["start"].alias("start"), x.alias("found"))))
        return F.transform(
            in_order["found"],
            lambda x: F.struct(
                x["license"].alias("license"),
                (-x["minus"]).alias("dice"),
                F.array_join(F.slice(parts, x["start"] + 1, -x["shorter"]), " ").alias("line"),
            ),
        )

    lines = F.filter(F.transform(F.split(text, "\n"), _words), lambda line: F.size(line) > 0)
    notices = F.coalesce(_let(lines, in_lines), F.array().cast("array<struct<license:string,dice:double,line:string>>"))
    return (
        docs.withColumn("notices", notices)
        .withColumn("licenses", F.array_sort(F.array_distinct(F.col("notices.license"))))
        .withColumn("dice", F.coalesce(F.array_max(F.col("notices.dice")), F.lit(0.0)))
    )
