"""License notices in texts, by the hashes of their shingles.

Texts and license templates are cut into shingles of five words, one at every
word. Every shingle that a text shares with a template makes that template a
candidate, so none is missed. Candidates are verified by the exact share of
their shingles that the text contains. Where templates of two licenses overlap,
the same share is required of the shingles that only one of them has, such as
those with the version number.
"""

from __future__ import annotations

from collections import Counter, defaultdict

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from cadlake.llm.common import settled, text_of

SHINGLE_WORDS = 5
#: Share of a template's shingles that a text must contain.
CONTAINMENT = 0.8

#: Common notices and the openings of common license texts, as published.
NOTICES = [
    ("MIT", "Released under the MIT License."),
    (
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction',
    ),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    (
        "Apache-2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License.",
    ),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    (
        "GPL-3.0",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation, either version 3 of the License",
    ),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    # What follows the second clause tells the BSD licenses apart.
    ("BSD-2-Clause", "materials provided with the distribution. THIS SOFTWARE IS PROVIDED BY"),
    ("BSD-3-Clause", "materials provided with the distribution. 3. Neither the name of"),
    ("BSD-3-Clause", "materials provided with the distribution. Neither the name of"),
    ("BSD-3-Clause", "materials provided with the distribution. 3. The name of the author may not be used"),
    (
        "BSD-4-Clause",
        "All advertising materials mentioning features or use of this software must display the following acknowledgement",
    ),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("MPL-2.0", "Mozilla Public License Version 2.0"),
    ("MPL-1.1", "Mozilla Public License Version 1.1"),
    ("Apache-2.0", "Apache License Version 2.0, January 2004"),
    ("Apache-1.1", "The end-user documentation included with the redistribution, if any, must include the following acknowledgment"),
    (
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    (
        "0BSD",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        'granted. THE SOFTWARE IS PROVIDED "AS IS"',
    ),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("CC0-1.0", "Creative Commons Legal Code CC0 1.0 Universal"),
    ("CC0-1.0", "under the CC0 1.0 Universal"),
    ("CC0-1.0", "CC0 1.0 Universal Public Domain Dedication"),
    ("EPL-1.0", "Eclipse Public License v1.0"),
    ("EPL-1.0", "Eclipse Public License - v 1.0"),
    ("EPL-2.0", "Eclipse Public License v2.0"),
    ("EPL-2.0", "Eclipse Public License - v 2.0"),
    ("EPL-2.0", "under the terms of the Eclipse Public License 2.0"),
    ("BSL-1.0", "Distributed under the Boost Software License, Version 1.0."),
    ("BSL-1.0", "Boost Software License - Version 1.0 - August 17th, 2003"),
    (
        "Zlib",
        "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to "
        "alter it and redistribute it freely, subject to the following restrictions",
    ),
    (
        "Artistic-1.0",
        "The intent of this document is to state the conditions under which a Package may be copied, such that the "
        "Copyright Holder maintains some semblance of artistic control over the development of the package",
    ),
    ("Artistic-2.0", "This license establishes the terms under which a given free software Package may be copied, modified, distributed, and/or redistributed."),
    ("OFL-1.1", "This Font Software is licensed under the SIL Open Font License, Version 1.1."),
    ("WTFPL", "Do What The Fuck You Want To Public License"),
    ("GFDL-1.1", "GNU Free Documentation License, Version 1.1"),
    ("GFDL-1.2", "GNU Free Documentation License, Version 1.2"),
    ("GFDL-1.3", "GNU Free Documentation License, Version 1.3"),
]

#: Names of licenses as they stand in a sentence like "Released under the ISC License."
NAMED = {
    "MIT": "MIT License", "ISC": "ISC License", "Zlib": "zlib License", "Apache-2.0": "Apache License 2.0", "MPL-2.0": "Mozilla Public License 2.0",
    "BSD-2-Clause": "BSD 2-Clause License", "BSD-3-Clause": "BSD 3-Clause License", "EPL-2.0": "Eclipse Public License 2.0",
}
NOTICES += [(_license, f"{_verb} under the {_name}") for _license, _name in NAMED.items() for _verb in ("Released", "Licensed", "Distributed", "Available")]

#: Creative Commons licenses: the short name and the long ones.
CREATIVE_COMMONS = {
    "BY": ["Attribution"],
    "BY-SA": ["Attribution-ShareAlike"],
    "BY-ND": ["Attribution-NoDerivatives", "Attribution-NoDerivs"],
    "BY-NC": ["Attribution-NonCommercial"],
    "BY-NC-SA": ["Attribution-NonCommercial-ShareAlike"],
    "BY-NC-ND": ["Attribution-NonCommercial-NoDerivatives", "Attribution-NonCommercial-NoDerivs"],
}
for _short, _names in CREATIVE_COMMONS.items():
    for _version in ("1.0", "2.0", "2.5", "3.0", "4.0"):
        NOTICES += [(f"CC-{_short}-{_version}", f"Creative Commons {_name} {_version}") for _name in _names]
        NOTICES.append((f"CC-{_short}-{_version}", f"under CC {_short} {_version}"))

#: License, name, version, date and how the notice in a program ends.
GNU = [
    ("GPL-1.0", "General", "1", "February 1989", "1, or (at your option) any later version"),
    ("GPL-2.0", "General", "2", "June 1991", "2 of the License"),
    ("GPL-3.0", "General", "3", "29 June 2007", "3 of the License"),
    ("LGPL-2.0", "Library General", "2", "June 1991", "2 of the License"),
    ("LGPL-2.1", "Lesser General", "2.1", "February 1999", "2.1 of the License"),
    ("LGPL-3.0", "Lesser General", "3", "29 June 2007", "3 of the License"),
    ("AGPL-3.0", "Affero General", "3", "19 November 2007", "3 of the License"),
]
for _license, _name, _version, _date, _end in GNU:
    NOTICES += [
        (
            _license,
            f"This program is free software: you can redistribute it and/or modify it under the terms of the GNU {_name} Public "
            f"License as published by the Free Software Foundation, either version {_end}",
        ),
        (_license, f"under the terms of the GNU {_name} Public License version {_version} as published by the Free Software Foundation"),
        *((_license, f"{verb} under the GNU {_name} Public License, version {_version}") for verb in ("This work is licensed", "licensed", "released", "distributed")),
        (_license, f"GNU {_name} Public License Version {_version}, {_date}"),
    ]


def notices(spark: SparkSession) -> DataFrame:
    """The built-in templates: (license, text)."""
    return spark.createDataFrame(NOTICES, "license string, text string")


def _shingled(rows: DataFrame) -> DataFrame:
    """``rows`` with the words of ``text`` in place of it, and a hash of the shingle at each word."""
    words = F.split(F.trim(F.regexp_replace(F.lower("text"), r"[^\p{L}\p{N}]+", " ")), " ")
    rows = rows.withColumn("words", words).drop("text")
    places = F.sequence(F.lit(1), F.greatest(F.size("words") - SHINGLE_WORDS + 1, F.lit(1)))
    shingles = F.transform(places, lambda i: F.xxhash64(*(F.get("words", i + k) for k in range(-1, SHINGLE_WORDS - 1))))
    return rows.withColumn("shingles", F.when(F.size("words") >= SHINGLE_WORDS, shingles).otherwise(F.array().cast("array<long>")))


def _text_at(place: Column) -> Column:
    return F.array_join(F.slice("words", place + 1, SHINGLE_WORDS), " ")


def _told_apart(templates: list[Row]) -> list[tuple[int, list[list[str]]]]:
    """For each template, its parts that are missing in each template of another license with half of its parts or more."""
    having = defaultdict(list)
    for i, t in enumerate(templates):
        for part in t.parts:
            having[part].append(i)
    out = []
    for t in templates:
        common = Counter(i for part in t.parts for i in having[part] if templates[i].license != t.license)
        apart = {tuple(sorted({*t.parts} - {*templates[i].parts})) for i, n in common.items() if 2 * n >= len(t.parts)}
        out.append((t.template, [[*parts] for parts in sorted(apart) if parts]))
    return out


def find_licenses(docs: DataFrame, templates: DataFrame) -> DataFrame:
    """(doc_id, licenses) for every row of ``docs``; a license has its name, containment and first word.

    ``templates`` has the columns license and text and holds at most some
    thousand rows: their hashes become part of the plan. A template of fewer than
    five words is never found. Of several templates of one license, the one
    contained best counts. ``first_word`` is the place, from 0, of the first
    shingle found. Words are runs of letters and digits in lower case. A missing
    text has none. Repeated rows are each returned.
    """
    known = _shingled(templates.select("license", text_of(templates).alias("text"))).where(F.size("shingles") > 0)
    places = F.sequence(F.lit(0), F.size("shingles") - 1)
    known = settled(
        known.select(
            F.monotonically_increasing_id().alias("template"), "license", F.col("shingles").alias("hashes"),
            F.array_distinct(F.transform(places, _text_at)).alias("parts"),
        )
    )
    table = known.collect()
    hashes = {x for row in table for x in row.hashes}
    apart = docs.sparkSession.createDataFrame(_told_apart(table), "template long, apart array<array<string>>")

    rows = _shingled(docs.select("doc_id", text_of(docs).alias("text")))
    there = F.transform(F.filter(places, lambda i: F.get("shingles", i).isin(hashes)), lambda i: F.struct(i.alias("place"), _text_at(i).alias("part")))
    rows = rows.select("doc_id", F.monotonically_increasing_id().alias("row"), F.when(F.size("shingles") > 0, there).alias("there"))
    rows = settled(rows)

    shared = rows.select("row", F.explode("there").alias("x")).groupBy("row", "x.part").agg(F.min("x.place").alias("place"))
    shared = shared.join(F.broadcast(known.select("template", F.explode("parts").alias("part"))), "part")
    checked = shared.groupBy("row", "template").agg(F.collect_list("part").alias("found"), F.min("place").alias("first_word"))
    checked = checked.join(F.broadcast(known.select("template", "license", "parts").join(apart, "template")), "template")
    checked = checked.withColumn("containment", F.size("found") / F.size("parts")).where(F.col("containment") >= CONTAINMENT)
    enough = lambda parts: F.size(F.array_intersect(parts, F.col("found"))) >= CONTAINMENT * F.size(parts)
    best = checked.where(F.forall("apart", enough)).groupBy("row", "license").agg(F.max("containment").alias("containment"), F.min("first_word").alias("first_word"))
    licenses = best.groupBy("row").agg(F.sort_array(F.collect_list(F.struct("license", "containment", "first_word"))).alias("licenses"))
    return rows.select("doc_id", "row").join(licenses, "row", "left").select("doc_id", F.coalesce("licenses", F.array()).alias("licenses"))
