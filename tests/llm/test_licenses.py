import random
import time

from hirelake.llm import licenses


def test_alignment_keeps_the_order_and_finds_equal_words():
    draw = random.Random(1)
    for _ in range(300):
        a, b = (draw.choices("abcdefgh", k=draw.randint(0, 12)) for _ in "ab")
        pairs = licenses.aligned(a, b)
        assert all(a[i] == b[j] for i, j in pairs)
        assert all(i < k and j < m for (i, j), (k, m) in zip(pairs, pairs[1:]))
    assert len(licenses.aligned("the cat sat on the mat".split(), "then the cat has sat upon the mat".split())) == 5


def test_notices(spark):
    texts = ["İ x. Licensed under the Apache License, version 2.0. y", "Licensed under the new Apache\nLicense version 3.0 and all rights reserved ALL RIGHTS RESERVED!",
             None, "", "the license of the apache", "w " * 300_000 + "Released under the MIT license"]
    docs = spark.createDataFrame([(i, x) for i, x in enumerate(texts)], "i int, text string").coalesce(1)
    found = {r["i"]: [(x["license"], round(x["coverage"], 2), texts[r["i"]][x["start"]:x["end"]]) for x in r["n"]] for r in docs.select("i", licenses.notices("text").alias("n")).collect()}
    assert found[0] == [("Apache-2.0", 1.0, "Licensed under the Apache License, version 2.0")]
    assert [x[0] for x in found[1]] == ["Apache-2.0", "reserved", "reserved"] and found[1][0][1] == 0.86
    assert found[2] == found[3] == found[4] == []
    assert found[5] == [("MIT", 1.0, "Released under the MIT license")]


def test_time_grows_with_the_notices_alone():
    scanner, times = licenses.Scanner({"MIT": "Released under the MIT license"}, 0.8), []
    for count in (4000, 16_000):
        began = time.process_time()
        assert len(scanner.find("Released under the MIT license. And so on. " * count)) == count
        times.append(time.process_time() - began)
    assert times[1] < 8 * times[0]


def names(text):
    return [x[0] for x in licenses.Scanner(licenses.known_notices(), 0.8).find(text)]


def test_full_texts_and_file_headers():
    for name, texts in licenses.known_notices().items():
        for text in texts:
            assert names(f"Some words before.\n{text.replace('*', '')}\nAnd some after.") == [name], text[:80]
    mit = """Copyright (c) 2020 A. Author. Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation
    files (the "Software"), to deal in the Software without restriction"""
    assert names(mit + licenses.known_notices()["MIT"][-1][290:]) == ["MIT"]


def test_words_put_in():
    assert names("Licensed under the terms of the Apache License, Version 2.0") == ["Apache-2.0"]
    assert names("This file is released by its authors under the terms of the well-known MIT license.") == ["MIT"]
    assert names("The film was released in May under the new license.") == []
