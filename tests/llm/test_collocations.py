import random
import re
from collections import Counter

from adoption_mart.llm import collocations as c


def brute_force(rows, max_words=3, min_count=10, covered=50, top=2000):
    counts, n = Counter(), Counter()
    for lang, text in rows:
        lower = "".join(ch.lower() if "A" <= ch <= "Z" else ch for ch in text or "")
        for piece in re.split("[.,;:!?\x0a-\x0d]", lower):
            words = re.findall("[^ \t]+", piece)
            n[lang or "und"] += len(words)
            for size in range(1, max_words + 1):
                counts.update((lang or "und", *words[i:i + size]) for i in range(len(words) - size + 1))
    found = []
    phrases = [p for p, a in counts.items() if len(p) > 2 and a >= min_count]
    for p in phrases:
        a, inside = counts[p], False
        for q in phrases:
            inside |= (q[0] == p[0] and len(q) > len(p) and 100 * counts[q] >= covered * a
                       and any(q[i:i + len(p) - 1] == p[1:] for i in range(1, len(q))))
        cuts = [(counts[p[:k]], counts[(p[0], *p[k:])], k) for k in range(2, len(p))]
        score, _, left, right = min((10**6 * a * a // (lo * r), k, lo, r) for lo, r, k in cuts)
        if not inside:
            found.append((p[0], -score, -a, " ".join(p[1:]).encode(), left, right))
    rank, rows = Counter(), []
    for lang, score, a, phrase, left, right in sorted(found):
        rank[lang] += 1
        if rank[lang] <= top:
            rows.append((lang, rank[lang], phrase.decode(), -a, left, right, n[lang], -score))
    return rows


def texts(seed=1, size=400):
    rng = random.Random(seed)
    vocabulary = ["the", "The", "of", "new", "york", "City", "é", "\x1f", " x", "end.", "a,b", "so;", "x\ty", "\n", "  "]
    rows = [(rng.choice(["en", "de", None]), " ".join(rng.choices(vocabulary, k=rng.randint(0, 60))))
            for _ in range(size)]
    return rows + [("en", None), (None, ""), ("fr", "one word"), ("en", "new york city " * 5000)] + rows[:3]


def test_matches_brute_force(spark):
    rows = texts()
    df = spark.createDataFrame([(lang, text, 1) for lang, text in rows], "lang string, text string, phrase int")
    assert sorted(map(tuple, c.collocations(df).collect())) == sorted(brute_force(rows))


def test_several_tries_small_blocks_and_longer_phrases(spark, monkeypatch):
    monkeypatch.setattr(c, "TRIE_BYTES", 30)
    rows = texts(2, 150)
    df = spark.createDataFrame(rows, "lang string, text string")
    got = c.collocations(df, max_words=4, min_count=4, covered=70, top=20)
    assert sorted(map(tuple, got.collect())) == sorted(brute_force(rows, 4, 4, 70, 20))


def test_no_texts(spark):
    assert c.collocations(spark.createDataFrame([], "lang string, text string")).count() == 0
    assert c.collocations(spark.createDataFrame([("en", "too few words")], "lang string, text string")).count() == 0


def test_trie_finds_every_phrase_and_no_other():
    import pyarrow as pa
    rng = random.Random(3)
    phrases = sorted({f"{rng.randint(0, 20)} {rng.randint(0, 3000)}" for _ in range(5000)})
    trie = c.PhraseTrie(pa.array([p.encode() for p in phrases]), 2)
    pairs = [(str(rng.randint(0, 25)), str(rng.randint(0, 3000))) for _ in range(5000)]
    words = c.Words([f"{x} {y}".encode() for x, y in pairs], ["en"] * len(pairs))
    found = trie.find(words)[::2]
    assert [phrases[i] if i >= 0 else None for i in found] == [
        f"{x} {y}" if f"{x} {y}" in set(phrases) else None for x, y in pairs[:len(found)]]
