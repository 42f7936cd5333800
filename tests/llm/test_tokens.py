"""Token files hold exactly what the tokenizer gives for each whole text."""

import os
import zlib

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from melodex.llm.tokens import PieceEncoder, encoded_documents, read_token_files, write_token_files

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
TOKENIZER = Tokenizer.from_file(FILE)
with open(FILE, encoding="utf-8") as _file:
    ENCODER = PieceEncoder(_file.read())

ODD = ["", None, "a", " ", "\n\n\nb", "it's  he'll\n x", "é×÷ à b   c", "　 x\u0085 y", "1st2nd3 4,5", "don't.\r\n\tEnd ",
       "a<|endoftext|>b", "日本語 text", "é e", "x" * 5000, "Wher. " * 3000, "🙂🙂 ok", "a\n b\n\nC\nD"]
# pieces that stress the places where texts are cut
PARTS = st.lists(st.sampled_from([" ", "\n", "\t", "a", "Bc", "é", "×", "'s", "'", "1", ".", ",", " ", " ", "日", "🙂", "́", "ß", "\u0085"]), max_size=30)


@settings(max_examples=400, deadline=None)
@given(st.lists(PARTS.map("".join), max_size=4))
def test_pieces_give_the_ids_of_whole_texts(texts):
    ids, first = ENCODER.encode(pa.array(texts, pa.string()))
    got = [ids[a:z].tolist() for a, z in zip(first[:-1], first[1:], strict=True)]
    assert got == [TOKENIZER.encode(t, add_special_tokens=False).ids for t in texts]


def test_files_round_trip(spark):
    rows = [(k * 7 % 17, text, k) for k, text in enumerate(ODD)] + [(None, "no id", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids int").repartition(5)
    got = read_token_files(write_token_files(docs, FILE, end_id=2)).collect()
    want, start = [], 0
    for doc_id, text, _ in sorted(rows, key=lambda r: (r[0] is not None, r[0])):
        ids = [*TOKENIZER.encode(text or "", add_special_tokens=False).ids, 2]
        want.append((doc_id, start, len(ids), np.array(ids, "<u4").tobytes()))
        start += len(ids)
    assert sorted(((r.doc_id, r.start, r.n_tokens, bytes(r.ids)) for r in got), key=lambda r: r[1]) == want
    assert {(r.doc_id, r.ids_crc32) for r in encoded_documents(docs, FILE, 2).collect()} == {(w[0], zlib.crc32(w[3])) for w in want}


def test_no_documents(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert encoded_documents(empty, FILE, 2).collect() == []
