"""Window packing, spelling variants and whitening against brute-force versions."""

from __future__ import annotations

import os
import random
import re
import zlib
from collections import Counter
from fractions import Fraction

import numpy as np
from pyspark.sql import functions as F

from livetally.llm import balanced_windows, spelling, tokens, whitening


def ranks_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def table(spark, values, columns="doc_id long, text string"):
    return spark.createDataFrame(list(enumerate(values)), columns)


def test_long_blanks_have_the_ids_of_the_whole_text():
    from tokenizers import Tokenizer

    whole = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    encoder = tokens.encoder(ranks_file())
    for text in ("a" + " " * 1_200_000 + "b", "\n \t" * 50_000 + "\n" + "x  y" + " " * 150_000, "é" * 100_001, " " * 100_000):
        assert encoder.ids(text, 7).tolist() == [*whole.encode(text, add_special_tokens=False).ids, 7]


def test_spread_is_near_equal():
    draw = random.Random(3)
    lengths = [draw.randint(1, 2000) for _ in range(300)]
    window = balanced_windows.spread(lengths, 40)
    sums = np.bincount(window, weights=lengths, minlength=40)
    assert sums.sum() == sum(lengths) and sums.max() - sums.min() <= 0.05 * sums.mean()
    assert balanced_windows.spread([5], 3).tolist() == [2] and len(balanced_windows.spread([], 3)) == 0


def test_even_windows_round_trip(spark):
    draw = random.Random(1)
    rows = [" ".join(draw.choices(["alpha", "beta", "gamma ", "\n"], k=draw.randint(1, 400))) for _ in range(300)]
    rows += [None, "", " \n", rows[0], rows[0], "word " * 30_000, "<|endoftext|>"]
    docs = table(spark, rows).withColumn("sequence_id", F.lit("x")).repartition(3)
    found = balanced_windows.pack_evenly(docs, ranks_file(), tokens=256, block_windows=8).toPandas()
    encode = tokens.encoder(ranks_file()).ids
    assert set(found["doc_id"]) == set(range(len(rows)))
    for doc_id, pieces in found.sort_values("start").groupby("doc_id"):
        ids = encode(rows[doc_id], 1)
        assert b"".join(pieces["ids"]) == ids.tobytes() and (pieces["doc_tokens"] == len(ids)).all()
        assert (pieces["start"] + pieces["length"]).tolist() == [*pieces["start"].tolist()[1:], len(ids)]
    for _, pieces in found.sort_values("offset").groupby("sequence_id"):
        ends = pieces["length"].cumsum()
        assert (ends - pieces["length"] == pieces["offset"]).all()
        assert ends.max() in {2**k for k in range(9)}
    assert (found.groupby("sequence_id")["length"].sum() < 256).sum() <= 3 * 8
    assert balanced_windows.pack_evenly(table(spark, []), ranks_file()).count() == 0


def near(one: str, other: str) -> bool:
    if len(one) > len(other):
        one, other = other, one
    if len(one) == len(other):
        return sum(a != b for a, b in zip(one, other, strict=True)) == 1
    return len(other) == len(one) + 1 and any(other[:k] + other[k + 1 :] == one for k in range(len(other)))


def brute_forms(counts: dict[str, int], ratio: int) -> dict[str, tuple]:
    forms = {}
    for word, n in counts.items():
        others = [other for other in counts if near(word, other)]
        best = min(others, key=lambda other: (-counts[other], other), default=None)
        forms[word] = (best if best is not None and counts[best] >= ratio * n else None, len(others))
    found = {}
    for word, (form, others) in forms.items():
        root = word
        while forms[root][0] is not None:
            root = forms[root][0]
        found[word] = (form, root, counts[word], others, counts.get(form))
    return found


def test_spelling_forms_match_all_pairs(spark):
    draw = random.Random(2)
    words = {"".join(draw.choices("abé", k=draw.randint(1, 7))): draw.choice([1, 2, 3, 40, 500, 6000]) for _ in range(500)}
    words |= {"x" * 200: 3, "x" * 201: 50, "x" * 100 + "y" + "x" * 99: 700, "lonely": 1}
    made = spark.createDataFrame(list(words.items()), "word string, n long")
    expected = brute_forms(words, 10)
    found = {r.word: tuple(r)[1:] for r in spelling.spelling_forms(made).collect()}
    assert found == expected
    pairs = spelling.near_words(made, bucket_words=50, part_words=7).select("word", "near").collect()  # many parts
    assert Counter(map(tuple, pairs)) == Counter((a, b) for a in words for b in words if near(a, b))
    assert spelling.spelling_forms(made.limit(0)).count() == 0


def test_word_counts(spark):
    rows = ["Straße STRASSE strasse, Éclairs éclairs! don't", None, "", "x" * 50 + " " + "x" * 50, *["misspelled WORDS everywhere"] * 100]
    expected: Counter = Counter()
    for doc_id, text in enumerate(rows):
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            word = "".join(c.lower() if c.isascii() else c for c in run)
            checksum = zlib.crc32(f"{doc_id}:{word}".encode())
            at = checksum % len(word)
            expected[word[:at] + word[at + 1 :] if checksum % 31 == 0 else word] += 1
    found = {r.word: r.n for r in spelling.count_words(table(spark, rows)).collect()}
    assert found == {word: n for word, n in expected.items() if len(word) >= 7 and n >= 2}
    assert "misspeled" in found


def test_whitening_matches_plain_covariance(spark):
    draw = np.random.default_rng(4)
    made = (draw.normal(size=(300, 20)) @ draw.normal(size=(20, 20))).tolist()
    odd = [None, [], [None] * 20, [float("nan")] * 20, [1.0] * 19 + [float("inf")], [1.0] * 19 + [1e300]]
    vectors = table(spark, [*made, *[made[0]] * 50, *odd], "vec_id long, embedding array<double>").withColumn("n", F.lit("clash"))
    found = whitening.whiten(vectors, 5).toPandas()
    grid = [[int(np.floor(64 * c)) + 1_000_000 for c in row] for row in made]
    n, sums = len(grid), [sum(column) for column in zip(*grid, strict=True)]
    centered = np.array([[float(Fraction(n * x - s, n)) for x, s in zip(row, sums, strict=True)] for row in grid])
    variances = np.linalg.eigvalsh(centered.T @ centered / n)[::-1]
    wide = found.pivot(index="vec_id", columns="component", values="whitened")
    assert list(wide.columns) == [1, 2, 3, 4, 5] and list(wide.index) == list(range(350))
    white = wide.to_numpy()[:300]
    assert np.abs(white.T @ white / n - np.eye(5)).max() < 1e-9
    loadings = centered.T @ white / n  # directions times the root of their variance
    assert np.allclose((loadings**2).sum(axis=0), variances[:5], rtol=1e-9)
    first = found[found["component"] == 1].set_index("vec_id")
    assert [int(d) for d in first["deviation"][:300]] == [sum((n * x - s) ** 2 for x, s in zip(row, sums, strict=True)) for row in grid]
    assert np.allclose(found["explained"][:5], variances[:5] / variances.sum()) and set(found["n"]) == {n}
    assert found["identity_error"].nunique() == 1 and found["identity_error"][0] < 1e-9


def test_whitening_without_variance(spark):
    equal = table(spark, [[1.0, 2.0]] * 3, "vec_id long, embedding array<double>")
    assert whitening.whiten(equal).count() == 0
    assert whitening.whiten(equal.limit(0)).count() == 0
    line = table(spark, [[1.0, 2.0], [2.0, 4.0], [3.0, 6.0]], "vec_id long, embedding array<double>")
    assert [r.component for r in whitening.whiten(line).collect()] == [1, 1, 1]
