"""Personal data: patterns equal plain regular expressions; the model adds what has the shape of it."""

import random
import re

from melodex.llm.personal_data import KINDS, _luhn, find_personal_data, fit, pattern_spans, run_personal_data

PLAIN = [r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]"]


def brute(text):
    spans = []
    for kind, pattern in enumerate(PLAIN):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            if [True, all(int(p) <= 255 for p in m[0].split(".")) if kind == 1 else True, 14 <= len(digits) <= 19 and _luhn(digits), 10 <= len(digits) <= 15][kind]:
                spans.append((m.start(), kind, m.end()))
    return sorted(spans)


def test_patterns_equal_plain_expressions():
    rng = random.Random(5)
    # strings made up for the test, dense in the characters that patterns look for
    parts = ["@", ".", "1", "25", "255", "256", " ", "-", "+", "(", "a", "b.c", "é", "x@y.z", "+1 (743) 555-3824", "4539578763621486", "1.2.3.4", "\n", "0"]
    for _ in range(6000):
        text = "".join(rng.choice(parts) for _ in range(rng.randrange(14)))
        assert pattern_spans(text) == brute(text), text


def made_up(rng):
    """A sentence with one invented number or address."""
    digits = lambda n: "".join(rng.choice("0123456789") for _ in range(n))
    kind = rng.randrange(4)
    value = [f"{rng.choice(['ann', 'bo'])}{digits(2)}@mail.example.org", ".".join(str(rng.randrange(256)) for _ in range(4)), digits(16), f"+1 ({digits(3)}) 555-{digits(4)}"][kind]
    text = f"call ür or see {rng.randrange(99)} {value} before noon and"
    begin = text.index(value, 15)
    return text, [(begin, kind, begin + len(value))]


def test_model_labels_unseen_texts(spark):
    rng = random.Random(1)
    texts, spans = zip(*(made_up(rng) for _ in range(400)), strict=True)
    model = fit(list(texts), list(spans))
    new = [made_up(rng) for _ in range(200)]
    docs = spark.createDataFrame([(k, t) for k, (t, _) in enumerate(new)], "doc_id long, text string")
    got = {r.doc_id: [(s.begin, KINDS.index(s.kind), s.end) for s in r.personal_data] for r in find_personal_data(docs, model).collect()}
    assert sum(got[k] == spans for k, (_, spans) in enumerate(new)) > 190
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "1 " * 60000), (4, "no such thing"), (4, "no such thing")], "doc_id long, text string")
    assert sorted((r.doc_id, len(r.personal_data)) for r in find_personal_data(odd, model).where("doc_id != 3").collect()) == [(1, 0), (2, 0), (4, 0), (4, 0)]
    assert find_personal_data(odd, model).count() == 5


def test_documents_and_empty_table(spark, sf0001, tmp_path):
    found = {r.doc_id: r for r in run_personal_data(spark, sf0001).collect()}
    for row in spark.read.parquet(f"{sf0001}/documents.parquet").collect():
        want = brute(row.text or "")
        assert [found[row.doc_id][f"n_{k}"] for k in KINDS] == [sum(s[1] == k for s in want) for k in range(4)]
        assert {f"{KINDS[k]}:{a}:{z}" for a, k, z in want} <= set(found[row.doc_id].spans.split(",")) | {""}
    spark.createDataFrame([], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    assert run_personal_data(spark, str(tmp_path)).collect() == []
