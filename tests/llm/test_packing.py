import os
import random
import tracemalloc

import numpy as np
from tokenizers import Tokenizer, models, pre_tokenizers

from hirelake.llm import packing
from hirelake.llm.tables import read

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
ODD = ["", None, " ", "Å İ J̌", "<|endoftext|>x <|ENDOFTEXT|>", "tab\there\x1cand\x0bthere\r\n", "it's 12.5%,ok...  ΑΣ Σ", "y" * 50_000, "A.b, c.. %, é. ½. 5, x.\n\nit's.", "end."]


def test_each_token_is_packed_once_without_padding(spark, data_root):
    texts = [r["text"] for r in read(spark, f"{data_root}/sf0.001", "documents").collect()] + ODD
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "0 as ids").repartition(3)
    rows = packing.pack(docs, PATH).collect()
    whole = Tokenizer.from_file(PATH)
    pieces, sequences = {}, {}
    for r in rows:
        ids = np.frombuffer(r["ids"], "<u4")
        assert len(ids) == r["length"] > 0
        pieces.setdefault(r["doc_id"], []).append((r["start"], ids.tolist(), r["doc_tokens"]))
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"], r["sequence_tokens"]))
    for i, text in enumerate(texts):
        found = sorted(pieces[i])
        ids = whole.encode(text or "", add_special_tokens=False).ids + [2]
        assert [t for _, x, _ in found for t in x] == ids and found[0][2] == len(ids)
    small = 0
    for parts in sequences.values():
        at = 0
        for offset, length, size in sorted(parts):
            assert offset == at
            at += length
        assert at == size <= 4096 and size & (size - 1) == 0
        small += size < 512
    assert small <= 9 * 3


def test_ids_are_the_tokenizers_own():
    """Random texts of letters that normalisation or lower-casing takes apart, before stops and commas."""
    draw, whole = random.Random(3), Tokenizer.from_file(PATH)
    signs = ["İ", "ı", "क़", "ড়", "é", "e\u0301", "Å", "ß", "ẞ", "ǰ", "한", "が", "x", "Y", ".", ",", ". ", ", ", " ", "\n", "1", "Ω", "ﬁ", "\u0307"]
    texts = ["EN İYİ."] + ["".join(draw.choices(signs, k=draw.randint(1, 9))) for _ in range(20_000)]
    found = packing.WordTokenizer(PATH)(texts)
    assert [x.tolist() for x in found] == [x.ids for x in whole.encode_batch(texts, add_special_tokens=False)]


def test_known_words_stay_small():
    """A worker that knows as many words as it may keeps them in less than 80 MB."""
    words = packing.WordTokenizer(PATH)
    tracemalloc.start()
    words([" ".join(f"word{i}" for i in range(start, start + 1000)) for start in range(0, 20_000, 1000)])
    size = tracemalloc.get_traced_memory()[0] / len(words.known)
    tracemalloc.stop()
    assert len(words.known) == 20_000 and size * packing.WORDS < 80e6


def test_a_tokenizer_that_minds_case_gets_whole_texts(tmp_path):
    other = Tokenizer(models.WordLevel({"Ab": 0, "ab": 1, ".": 2, "?": 3}, "?"))
    other.pre_tokenizer = pre_tokenizers.Whitespace()
    other.save(str(tmp_path / "other.json"))
    assert [x.tolist() for x in packing.WordTokenizer(str(tmp_path / "other.json"))(["Ab ab.", ""])] == [[0, 1, 2], []]


def test_empty_table(spark):
    assert packing.pack(spark.createDataFrame([], "doc_id long, text string"), PATH).collect() == []
