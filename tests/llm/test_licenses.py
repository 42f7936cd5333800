"""Licence scans: phrase places equal a plain search; overlapping notices count once."""

import random
import re

from melodex.llm.licenses import BASE, TOPIC, scan, signatures


def brute(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    places = [(k, label) for phrase, label in BASE.items() for k in range(len(words)) if words[k : k + len(phrase.split())] == phrase.split()]
    starts = [k for k, _ in places]
    return len(words), len(places), min(starts, default=None), max(starts, default=None), sorted({label for _, label in places})


def test_places_equal_plain_search(spark):
    rng = random.Random(6)
    # texts made up for the test
    parts = ["MIT", "License", "apache", "general", "public", "license", "GNU", "under the", "é", "İ", "licenses"]
    texts = ["".join(rng.choice(parts) + rng.choice([" ", "-", ".\n", "", " "]) for _ in range(rng.randrange(25))) for _ in range(400)]
    texts += [None, "", "...", "MIT License", "mit license " * 3000, "x " * 20000]
    rows = scan(spark.createDataFrame([(k, t, 0) for k, t in enumerate(texts)], "doc_id long, text string, Labels int")).collect()
    assert rows[0].asDict().keys() == {"doc_id", "text", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"}
    for r in rows:
        assert (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) == brute(r.text), r.text
        assert set(r.base_labels) <= set(r.labels) and 0 <= r.score <= 1


def test_notices(spark):
    texts = {
        "Licensed under the Apache License, Version 2.0 (the License)": (["apache"], 0.95),
        "SPDX-License-Identifier: LGPL-2.1-or-later": (["lgpl"], 1.0),
        "Redistribution and use in source and binary forms, with or without modification, are permitted": (["bsd"], 0.9),
        "Permission is hereby granted, free of charge, to any person obtaining a copy": (["mit"], 0.9),
        "Permission to use, copy, modify, and/or distribute this software for any purpose": (["isc"], 0.85),
        "GNU Library General Public License": (["gpl", "lgpl"], 0.7),
        "Creative Commons Zero License": (["cc0"], 0.7),
        "License: Redistribution and use in source and binary forms, with or without modification, are permitted": (["bsd"], 0.9),
        "Creative Commons Attribution-ShareAlike License": (["cc-by-sa"], 0.7),
        "driving license needed": ([], 0.0),
        "buy ruby license plates": ([], 0.0),
        "the author took artistic license": ([], 0.0),
        "Released under the Ruby license": (["ruby"], 0.95),
        "Licensed under the GPL license": (["gpl"], 0.95),
        "License: GPLv3": (["gpl"], 0.8),
        "This code is under the LGPL license": (["lgpl"], 0.9),
        "licensed under MIT": (["mit"], 0.9),
        "Distributed under GPL v2 or later.": (["gpl"], 0.9),
        "Licensed under CC BY-SA 4.0": (["cc-by-sa"], 0.9),
        "Licensed under CC BY-NC-SA 4.0": (["cc-by-nc-sa"], 0.9),
        "https://www.apache.org/licenses/LICENSE-2.0": (["apache"], 0.95),
        "https://creativecommons.org/licenses/by-sa/4.0/": (["cc-by-sa"], 0.95),
        "https://www.gnu.org/licenses/gpl-3.0.html": (["gpl"], 0.95),
        "https://opensource.org/license/mit": (["mit"], 0.95),
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.": (["mpl"], 0.9),
        "SPDX-License-Identifier: BSD-3-Clause": (["bsd"], 1.0),
    }
    rows = scan(spark.createDataFrame([(t,) for t in texts], "text string")).collect()
    assert {r.text: (r.labels, r.score) for r in rows} == texts
    assert scan(spark.createDataFrame([], "text string")).collect() == []


def test_prefilters_miss_no_match():
    # whatever a signature matches has a word that begins with one of its keywords, and something of the topic
    notices = ["licensed under the {} license", "license {}", "released under {}", "spdx license identifier {}", "{} license", "copy of the {} license"]
    names = ["mit", "gpl", "gplv3", "lgpl v2", "bsd 3 clause", "cc by nc 4 0", "creative commons attribution", "mozilla public", "asl", "sil ofl", "ms pl", "bsl 1 0", "cc attribution noderivatives"]
    texts = [notice.format(name) for notice in notices for name in names]
    for _, keywords, _, _, pattern in signatures():
        for text in texts:
            if re.search(pattern, text):
                assert re.search(TOPIC, text) and any(f" {k}" in f" {text}" for k in keywords.split("|")), (pattern, text)
