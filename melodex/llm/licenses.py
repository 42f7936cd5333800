"""Scan documents for licence notices with ordered signature rules.

A signature is a regular expression over a document's words in lower case. Only signatures of which the document
holds a keyword are tried, and documents that hold nothing of TOPIC try none. Where detections overlap,
one that lies within a detection of the same or a higher priority is dropped, so `licensed under the apache
license version 2 0` is one notice, not three.
"""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BASE = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
"""Phrases that always count, and their labels."""

# label: (keywords, one of which begins a word of each match; name as it stands before the word licence; abbreviation or identifier)
NAMES = {
    "mit": ("mit|expat", "mit(?: x11)?|expat", "mit|expat"),
    "apache": ("apache|asl", "apache(?: software)?", "apache|asl"),
    "gpl": ("general public|gpl", "(?:gnu )?general public", "(?:gnu )?gpl ?(?:v?[123])?"),
    "lgpl": ("lesser|library|lgpl", "(?:gnu )?(?:lesser|library)(?: general)? public", "(?:gnu )?lgpl ?(?:v?[23])?"),
    "agpl": ("affero|agpl", "(?:gnu )?affero(?: general)? public", "(?:gnu )?agpl ?(?:v?3)?"),
    "fdl": ("free documentation|fdl|gfdl", "(?:gnu )?free documentation", "(?:gnu )?g?fdl"),
    "bsd": ("bsd|0bsd", "(?:new |modified |simplified |revised |original )?(?:[0234] clause )?bsd(?: style)?", "(?:[0234] clause )?0?bsd(?: [0234] clause)?(?: clear)?"),
    "mpl": ("mozilla|mpl", "mozilla public", "mpl ?(?:v?[12])?"),
    "epl": ("eclipse|epl", "eclipse (?:public|distribution)", "epl ?(?:v?[12])?"),
    "cddl": ("common development|cddl", "common development and distribution", "cddl"),
    "cpl": ("common public|cpl", "common public(?: attribution)?", "cpl"),
    "isc": ("isc", "isc", "isc"),
    "zlib": ("zlib", "zlib(?: libpng)?", "zlib"),
    "boost": ("boost|bsl", "boost(?: software)?", "bsl 1|boost"),
    "artistic": ("artistic", "(?:perl |clarified )?artistic", "artistic"),
    "unlicense": ("unlicense", "unlicense", "unlicense"),
    "wtfpl": ("want to public|wtfpl", "do what the [^ ]+ you want to public", "wtfpl"),
    "cc-by": ("attribution|cc by", "(?:creative commons |cc )?attribution", "cc by|creative commons attribution"),
    "cc-by-sa": ("attribution|cc by sa", "(?:creative commons |cc )?attribution share ?alike", "cc by sa|creative commons attribution share ?alike"),
    "cc-by-nd": ("attribution|cc by nd", "(?:creative commons |cc )?attribution no ?deriv[^ ]*", "cc by nd|creative commons attribution no ?deriv[^ ]*"),
    "cc-by-nc": ("attribution|cc by nc", "(?:creative commons |cc )?attribution non ?commercial", "cc by nc|creative commons attribution non ?commercial"),
    "cc-by-nc-sa": ("attribution|cc by nc sa", "(?:creative commons |cc )?attribution non ?commercial share ?alike", "cc by nc sa|creative commons attribution non ?commercial share ?alike"),
    "cc-by-nc-nd": ("attribution|cc by nc nd", "(?:creative commons |cc )?attribution non ?commercial no ?deriv[^ ]*", "cc by nc nd|creative commons attribution non ?commercial no ?deriv[^ ]*"),
    "cc0": ("cc0|creative commons zero", "(?:(?:creative commons )?cc0|creative commons zero)(?: universal)?", "cc0|creative commons zero"),
    "eupl": ("european union|eupl", "european union public", "eupl"),
    "osl": ("open software|osl", "open software", "osl"),
    "afl": ("academic free|afl", "academic free", "afl"),
    "ofl": ("open font|ofl", "(?:sil )?open font", "(?:sil )?ofl"),
    "odbl": ("open database|odbl", "(?:odc )?open database", "odbl"),
    "psf": ("python software|psf", "python software foundation", "psf"),
    "php": ("php", "php", "php"),
    "ruby": ("ruby", "ruby", "ruby"),
    "openssl": ("openssl", "(?:dual )?openssl(?: ssleay)?", "openssl"),
    "w3c": ("w3c", "w3c(?: software)?(?: notice and)?", "w3c"),
    "postgresql": ("postgresql", "postgresql", "postgresql"),
    "ms-pl": ("microsoft public|ms pl", "microsoft public", "ms pl"),
    "ms-rl": ("microsoft reciprocal|ms rl", "microsoft reciprocal", "ms rl"),
    "sspl": ("server side|sspl", "server side public", "sspl"),
    "busl": ("business source|busl", "business source", "busl"),
    "llama": ("llama", "llama(?: [234])?(?: [0-9])? community", "llama ?[234]"),
    "openrail": ("rail|openrail", "(?:creativeml |bigscience )?(?:open )?(?:rail|openrail)(?: m)?", "(?:creativeml |bigscience )?openrail(?: m)?"),
}
ORDINARY = {"artistic", "ruby", "php", "boost", "postgresql", "openssl", "isc", "openrail"}
"""Names that are words of their own, as in `artistic licence` or `ruby license plates`. They count only where a text is put under them."""

VERSION = "(?: version| v)?(?: v?[1-4](?: [0-9])?)?(?:(?: or(?: [^ ]+)? later| only)(?: version)?)?"
LICENCE = "licen[sc]e"
PUT = "(?:(?:re)?licen[sc]ed|released|distributed|published|available|provided|covered|governed)"

# (priority, confidence, also for ORDINARY names, pattern with the name or its short form)
FORMS = [
    (4, 1.0, True, "spdx license identifier (?:{short}){version}"),
    (3, 0.95, True, f"{PUT}(?: [^ ]+)? (?:under|by)(?: the terms(?: and conditions)? of)?(?: the| an?)? (?:{{name}}|{{short}}){{version}} {LICENCE}{{version}}"),
    (3, 0.9, True, f"(?:subject to|in accordance with|under)(?: the terms(?: and conditions)? of)?(?: the| an?)? (?:{{name}}|{{short}}){{version}} {LICENCE}{{version}}"),
    (3, 0.9, True, f"copy of the (?:{{name}}|{{short}}){{version}} {LICENCE}{{version}}"),
    (3, 0.9, False, f"{PUT} under(?: the terms(?: and conditions)? of)?(?: the| an?)? (?:{{short}}){{version}}"),
    (2, 0.8, False, f"{LICENCE}(?: is)?(?: the)? (?:{{short}}){{version}}"),
    (1, 0.7, False, f"(?:{{name}}|{{short}}){{version}} {LICENCE}{{version}}"),
]

# web addresses of licences as words: label, keyword, pattern
ADDRESSES = [
    ("apache", "apache org", "apache org licenses(?: license)?(?: [12] [01])?"),
    ("mit", "opensource org", "opensource org licen[sc]es? mit"),
    ("bsd", "opensource org", "opensource org licen[sc]es? bsd(?: [234] clause)?"),
    ("isc", "opensource org", "opensource org licen[sc]es? isc"),
    ("artistic", "opensource org", "opensource org licen[sc]es? artistic"),
    ("apache", "opensource org", "opensource org licen[sc]es? apache"),
    ("gpl", "opensource org", "opensource org licen[sc]es? gpl"),
    ("lgpl", "opensource org", "opensource org licen[sc]es? lgpl"),
    ("gpl", "gnu org", "gnu org (?:licenses(?: old licenses)?|copyleft) gpl(?: [123] 0)?"),
    ("lgpl", "gnu org", "gnu org (?:licenses(?: old licenses)?|copyleft) (?:lgpl|lesser)(?: [23] [01])?"),
    ("agpl", "gnu org", "gnu org licenses agpl(?: 3 0)?"),
    ("fdl", "gnu org", "gnu org (?:licenses(?: old licenses)?|copyleft) fdl(?: 1 [123])?"),
    ("cc-by", "creativecommons org", "creativecommons org licenses by"),
    ("cc-by-sa", "creativecommons org", "creativecommons org licenses by sa"),
    ("cc-by-nd", "creativecommons org", "creativecommons org licenses by nd"),
    ("cc-by-nc", "creativecommons org", "creativecommons org licenses by nc"),
    ("cc-by-nc-sa", "creativecommons org", "creativecommons org licenses by nc sa"),
    ("cc-by-nc-nd", "creativecommons org", "creativecommons org licenses by nc nd"),
    ("cc0", "creativecommons org", "creativecommons org publicdomain zero(?: 1 0)?"),
    ("public-domain", "creativecommons org", "creativecommons org publicdomain mark(?: 1 0)?"),
    ("mpl", "mozilla org", "mozilla org (?:en us )?mpl(?: [12] [01])?"),
    ("epl", "eclipse org", "eclipse org legal epl [^ ]+"),
    ("boost", "boost org", "boost org license 1 0"),
    ("ofl", "scripts sil org", "scripts sil org ofl"),
    ("odbl", "opendatacommons org", "opendatacommons org licenses odbl"),
    ("unlicense", "unlicense org", "unlicense org"),
    ("wtfpl", "wtfpl net", "wtfpl net"),
]

# notices that name no licence, or are told by their wording: label, keyword, priority, confidence, pattern
WORDINGS = [
    ("mit", "permission is hereby granted", 3, 0.9, "permission is hereby granted free of charge to any person obtaining a copy"),
    ("mit", "this permission notice", 2, 0.8, "the above copyright notice and this permission notice shall be included in all copies"),
    ("boost", "permission is hereby granted", 3, 0.9, "permission is hereby granted free of charge to any person or organization obtaining a copy"),
    ("isc", "permission to use copy modify", 3, 0.85, "permission to use copy modify and or distribute this software for any purpose"),
    ("bsd", "redistribution and use", 3, 0.9, "redistribution and use in source and binary forms with or without modification are permitted"),
    ("bsd", "endorse or promote", 2, 0.8, "neither the name of (?:[^ ]+ ){1,12}may be used to endorse or promote products derived from this software"),
    ("apache", "in compliance with the license", 2, 0.8, "you may not use this file except in compliance with the license"),
    ("gpl", "free software", 3, 0.9, "free software you can redistribute it and or modify it under the terms of the gnu general public license"),
    ("lgpl", "free software", 3, 0.9, "free software you can redistribute it and or modify it under the terms of the gnu (?:lesser|library) general public license"),
    ("agpl", "free software", 3, 0.9, "free software you can redistribute it and or modify it under the terms of the gnu affero general public license"),
    ("mpl", "source code form", 3, 0.9, "this source code form is subject to the terms of the mozilla public license"),
    ("epl", "accompanying materials", 3, 0.9, "accompanying materials are made available under the terms of the eclipse public license"),
    ("zlib", "altered source versions", 3, 0.85, "altered source versions must be plainly marked as such"),
    ("wtfpl", "you just do what", 3, 0.9, "you just do what the [^ ]+ you want to"),
    ("unlicense", "public domain", 3, 0.9, "this is free and unencumbered software released into the public domain"),
    ("cc0", "waived all copyright", 3, 0.85, "waived all copyright and related or neighboring rights"),
    ("public-domain", "public domain", 2, 0.8, "(?:released|dedicated|placed) (?:in|in ?to|to) the public domain"),
    ("proprietary", "all rights reserved", 1, 0.6, "copyright(?: c)?(?: [0-9]{4})?(?: [^ ]+){1,6} all rights reserved"),
    ("cc", "creative commons", 1, 0.6, "creative commons licen[sc]e"),
]

TOPIC = "|".join(["licen[sc]e", "(?:ed|able) under ", *sorted({keyword for _, keyword, *_ in ADDRESSES + WORDINGS})])
"""What every match holds: each of FORMS and BASE has the word licence or puts a text under one, each of the others its keyword."""


@cache
def signatures() -> list[tuple[str, str, int, float, str]]:
    """All rules, in order of priority: label, keywords, priority, confidence and pattern."""
    rules = [*WORDINGS, *((label, keyword, 4, 0.95, pattern) for label, keyword, pattern in ADDRESSES)]
    for label, (keywords, name, short) in NAMES.items():
        rules += ((label, keywords, priority, confidence, form.format(name=name, short=short, version=VERSION))
                  for priority, confidence, ordinary, form in FORMS if ordinary or label not in ORDINARY)
    return sorted(((label, keywords, priority, confidence, f"(?<![^ ])(?:{pattern})(?![^ ])") for label, keywords, priority, confidence, pattern in rules),
                  key=lambda rule: (-rule[2], rule))


def _places_of_base() -> Column:
    """For each BASE phrase in the words: its label, and how often, where first and where last it stands."""

    def spaces(part: Column) -> Column:
        return (F.char_length(part) - F.char_length(F.replace(part, F.lit(" "), F.lit("")))).cast("long")

    def places(phrase: str, label: str) -> Column:
        parts = F.array(F.split("words", f"(?<![^ ]){phrase}(?![^ ])", -1))
        return F.transform(parts, lambda p: F.struct(
            F.lit(label).alias("label"), (F.size(p) - 1).cast("long").alias("n"), spaces(p[0]).alias("first"),
            (F.col("n_words") - spaces(F.element_at(p, -1)) - len(phrase.split())).alias("last")))

    return F.filter(F.flatten(F.array(*(places(*base) for base in BASE.items()))), lambda b: b["n"] > 0)


# where a match begins and ends follows from the lengths of the texts between matches and of the matches
_SPANS = """flatten(transform(filter(rules, r -> exists(r.keywords, k -> contains(spaced, k))), r -> element_at(transform(
    array(struct(regexp_extract_all(words, r.pattern, 0) as found, split(words, r.pattern, -1) as parts)),
    m -> aggregate(slice(sequence(0, size(m.found)), 2, size(m.found)),
        struct(0L as at, cast(array() as array<struct<begin:bigint,less_end:bigint,less_priority:int,label:string,confidence:double>>) as spans),
        (s, k) -> struct(s.at + char_length(m.parts[k - 1]) + char_length(m.found[k - 1]) as at, array_append(s.spans, struct(
            s.at + char_length(m.parts[k - 1]) as begin, -(s.at + char_length(m.parts[k - 1]) + char_length(m.found[k - 1])) as less_end,
            -r.priority as less_priority, r.label as label, r.confidence as confidence)) as spans),
        s -> s.spans)), 1)))"""

# in order of their begin, wider ones first; `ends` has the furthest end so far for each priority
_KEPT = """aggregate(sort_array(spans), struct(array(-1L, -1L, -1L, -1L) as ends, cast(array() as array<string>) as labels, 0D as score),
    (a, d) -> if(array_max(slice(a.ends, -d.less_priority, 5 + d.less_priority)) >= -d.less_end, a, struct(
        transform(a.ends, (e, i) -> if(i + 1 = -d.less_priority, greatest(e, -d.less_end), e)) as ends,
        array_union(a.labels, array(d.label)) as labels, greatest(a.score, d.confidence) as score)))"""


def scan(docs: DataFrame, *, text_column: str = "text") -> DataFrame:
    """Add n_words, n_base, first_word, last_word, base_labels, labels (both sorted arrays) and score to each document.

    Words are runs of letters, digits and characters beyond ASCII, in lower case. n_base counts the places of the
    BASE phrases; first_word and last_word are their smallest and largest start, null if there are none. score is
    the confidence of the surest notice, 0 without any. Null and empty texts have no words. Columns of the
    same names are replaced.
    """
    new = ("n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score")
    kept = [c for c in docs.columns if c.lower() not in new]
    words = F.trim(F.regexp_replace(F.lower(F.coalesce(F.col(text_column), F.lit(""))), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+", " "))
    own = [F.col(c).alias(f"own_{k}") for k, c in enumerate(kept)]
    read = docs.select(*own, words.alias("words"))
    count = F.when(F.col("words") == "", 0).otherwise(F.char_length("words") - F.char_length(F.replace("words", F.lit(" "), F.lit(""))) + 1)
    rules = F.array(*(F.struct(F.lit(label).alias("label"), F.array(*(F.lit(" " + k) for k in keywords.split("|"))).alias("keywords"), F.lit(priority).alias("priority"),
                               F.lit(confidence).alias("confidence"), F.lit(pattern).alias("pattern")) for label, keywords, priority, confidence, pattern in signatures()))
    on_topic = F.col("words").rlike(TOPIC)
    read = read.withColumn("n_words", count.cast("long")).withColumn("base", F.when(on_topic, _places_of_base()))
    read = read.withColumn("rules", F.when(on_topic, rules)).withColumn("spaced", F.concat(F.lit(" "), "words")).withColumn("spans", F.when(on_topic, F.expr(_SPANS))).withColumn("notices", F.when(on_topic, F.expr(_KEPT)))
    none = F.array().cast("array<string>")
    base_labels = F.coalesce(F.sort_array(F.transform("base", lambda b: b["label"])), none)
    return read.select(
        *(F.col(f"own_{k}").alias(c) for k, c in enumerate(kept)), "n_words",
        F.coalesce(F.aggregate("base", F.lit(0).cast("long"), lambda n, b: n + b["n"]), F.lit(0)).alias("n_base"),
        F.array_min(F.transform("base", lambda b: b["first"])).alias("first_word"), F.array_max(F.transform("base", lambda b: b["last"])).alias("last_word"),
        base_labels.alias("base_labels"), F.sort_array(F.array_union(base_labels, F.coalesce("notices.labels", none))).alias("labels"),
        F.coalesce("notices.score", F.lit(0.0)).alias("score"))


def run_license_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence notices in each document."""
    found = scan(spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text"))
    return found.select("doc_id", "n_words", "n_base", "first_word", "last_word", F.array_join("base_labels", ",").alias("base_labels"), F.array_join("labels", ",").alias("labels"), "score")
