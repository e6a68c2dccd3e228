import random

import xxhash
from adoption_mart.llm.simhash import fingerprint, near_duplicates, near_fingerprints


def plain_fingerprint(text, size=3):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i:i + size]) for i in range(max(1, len(words) - size + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, seed=42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def components(prints, max_bits):
    """Brute force: smallest id reachable over pairs at most ``max_bits`` apart."""
    lowest = dict(prints)
    label = {i: i for i in lowest}
    changed = True
    while changed:
        changed = False
        for a in lowest:
            for b in lowest:
                if (lowest[a] ^ lowest[b]).bit_count() <= max_bits and label[b] < label[a]:
                    label[a], changed = label[b], True
    return label


def test_fingerprint_matches_definition():
    for text in ["", "one", "One two", "Ünë two three", "a b c d e f g a b c", "x\ty\n\nz  w", "word " * 200]:
        assert fingerprint(text.encode(), 3) % (1 << 64) == plain_fingerprint(text)
    assert fingerprint(None, 3) == 0


def test_groups_match_brute_force(spark):
    rng = random.Random(3)
    words = [f"w{i}" for i in range(300)]
    texts = [None, "", " \n", "one", "two"]
    for _ in range(12):
        base = rng.choices(words, k=150)
        texts += [" ".join(base)] * 2
        for _ in range(4):
            near = list(base)
            near[rng.randrange(150)] = "other"
            texts.append(" ".join(near))
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, fingerprint int")
    prints = {i: plain_fingerprint(t) for i, t in enumerate(texts)}
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in near_duplicates(docs).collect()}
    want = components(prints, 2)
    assert got == {i: (f"{prints[i]:016x}", want[i]) for i in prints}
    assert len(set(want.values())) < len(want) - 12
    assert near_duplicates(docs.limit(0)).count() == 0


def test_links_reach_every_near_fingerprint(spark):
    rng = random.Random(5)
    for max_bits in (0, 1, 2, 3):
        prints = {rng.getrandbits(63) for _ in range(20)}
        for seed in list(prints):
            for bits in (1, 2, 3, 4):
                prints.add(seed ^ sum(1 << b for b in rng.sample(range(63), bits)))
        df = spark.createDataFrame([(p,) for p in prints], "fingerprint long")
        links = [(r.src, r.dst) for r in near_fingerprints(df, max_bits).collect()]
        assert all((a ^ b).bit_count() <= max_bits for a, b in links)
        label = {p: p for p in prints}
        for _ in range(len(prints)):
            for a, b in links:
                label[a] = label[b] = min(label[a], label[b])
        assert label == components({p: p for p in prints}, max_bits)
