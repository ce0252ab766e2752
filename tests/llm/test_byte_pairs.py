"""Fragment encoding against the tokenizer's own encoding of whole texts, all made up for the tests."""

import random
from hashlib import sha256

import numpy as np
from tokenizers import Tokenizer

from strata.llm.byte_pairs import byte_tokenizer, codec, decode, encode, encoded_documents

TEXTS = [
    "It's  a   test.\n\n\nNew line\t tab   x　 y z",
    None,
    "",
    " ",
    "\n",
    "<|endoftext|>",
    "a<|endoftext|> b <|endof text|>",
    "x''s !'s '' 'll we'LL 'ré ’s",
    "日本語のテキスト、カタカナ。 Ünïcödé é́ \U0001f600\U0001f600 \x1c\x1f\x00",
    "spaces then words      " * 3000,
    "qzxj" * 20_000,
    "1234567890 12,345.67 3x4 x_y-z\r\n\r\n",
]


def random_texts(number: int) -> list[str]:
    draw = random.Random(5)
    pieces = list(" \n\t\r  　'.,!<|>_-0159aeszqxjZé́日語\U0001f600") + ["'s", "'ll", " the", "endoftext", "<|endoftext|>"]
    return ["".join(draw.choices(pieces, k=draw.randint(1, 60))) for _ in range(number)]


def test_fragments_give_the_ids_of_the_whole_text():
    own, whole = codec(byte_tokenizer()), Tokenizer.from_str(byte_tokenizer())
    for text in TEXTS + random_texts(5000):
        ids = whole.encode(text or "", add_special_tokens=False).ids
        assert own.encode(text).tolist() == ids, repr(text)[:100]
        assert own.decode(np.array(ids)) == whole.decode(ids, skip_special_tokens=False)
    assert sum(map(len, own.fragments("some plain words, cut between them"))) > 5


def test_decoding_any_ids():
    own, whole, draw = codec(byte_tokenizer()), Tokenizer.from_str(byte_tokenizer()), random.Random(6)
    for _ in range(2000):  # mostly bytes that are no UTF-8
        ids = draw.choices(range(50_257), k=5) + draw.choices(range(94, 256), k=5)
        assert own.decode(np.array(ids)) == whole.decode(ids, skip_special_tokens=False)
    assert own.decode(np.array([-1, 50_257, 64])) == "a"


def test_round_trip_of_a_table(spark, scratch_dir):
    rows = [(i, t, "clash") for i, t in enumerate(TEXTS)] + [(0, TEXTS[0], ""), (None, "no id", "")]
    table = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    back = decode(encode(table, byte_tokenizer()), byte_tokenizer()).collect()
    assert sorted((str(r["doc_id"]), r["text"]) for r in back) == sorted((str(i), t or "") for i, t, _ in rows)
    assert encode(table.limit(0), byte_tokenizer()).count() == 0
    assert decode(spark.createDataFrame([(1, None)], "doc_id long, ids array<int>"), byte_tokenizer()).first()["text"] == ""

    table.write.parquet(f"{scratch_dir}/documents.parquet")
    whole = Tokenizer.from_str(byte_tokenizer())
    digest = lambda text: sha256(text.encode()).hexdigest()
    for r in encoded_documents(spark, scratch_dir).where("doc_id IS NOT NULL").collect():
        text = TEXTS[r["doc_id"]] or ""
        ids = whole.encode(text, add_special_tokens=False).ids
        assert tuple(r)[1:] == (len(ids), digest(",".join(map(str, ids))), digest(text))
