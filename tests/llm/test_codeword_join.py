import random

import numpy as np
import xxhash

from spokeyard.llm.codeword_join import codewords, fingerprint, fingerprint_links, linked_fingerprints


def brute_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def brute_groups(prints):
    """Smallest position reachable over differences of two bits or fewer."""
    label = list(range(len(prints)))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(prints):
            for j, b in enumerate(prints):
                if (a ^ b).bit_count() <= 2 and label[j] < label[i]:
                    label[i], changed = label[j], True
    return label


def test_near_strings_share_a_codeword():
    rng = np.random.default_rng(1)
    strings = rng.integers(0, 1 << 23, 2000)
    for i in range(23):
        for j in (i, (i + 5) % 23):
            other = strings ^ (1 << i) ^ ((1 << j) if j != i else 0)
            common = codewords(strings)[:, :, None] == codewords(other)[:, None, :]
            assert common.any(axis=(1, 2)).all()
    assert len(np.unique(codewords(np.arange(1 << 16))[:, 0])) < 4096


def test_fingerprints_of_odd_texts():
    for text in (None, "", " \n\t", "one", "One TWO", "a b c", "É è\x85x a b \x0b c", "w " * 300 + "x", " ".join(str(i % 7) for i in range(70_000))):
        assert fingerprint(text) == brute_fingerprint(text)


def test_links_match_brute_force(spark):
    rng = random.Random(5)
    prints = [rng.getrandbits(64) for _ in range(60)] + [0, (1 << 64) - 1]
    for p in prints[:60]:
        near = p
        for _ in range(rng.randrange(4)):
            # Chains of links, and pairs that differ in three bits and aren't linked.
            for bit in rng.sample(range(64), rng.choice([1, 2, 2, 3])):
                near ^= 1 << bit
            prints.append(near)
    prints = sorted(set(prints))
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    links = fingerprint_links(spark.createDataFrame([(p,) for p in signed], "fingerprint long")).collect()
    at = {p: i for i, p in enumerate(signed)}
    assert all((prints[at[r.src]] ^ prints[at[r.dst]]).bit_count() <= 2 for r in links)
    parent = list(range(len(prints)))

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for r in links:
        a, b = sorted((root(at[r.src]), root(at[r.dst])))
        parent[b] = a
    assert [root(i) for i in range(len(prints))] == brute_groups(prints)


def test_documents_with_odd_rows(spark):
    long = " ".join(f"w{i % 997}" for i in range(4000))
    texts = [(5, long), (3, long + " end"), (9, None), (None, ""), (7, "lone words stand here"), (7, "lone words stand here"), (None, "nobody else says this")]
    documents = spark.createDataFrame([(i, t, 0) for i, t in texts], "doc_id long, text string, fingerprint int")
    rows = linked_fingerprints(documents).collect()
    prints = [brute_fingerprint(t) for _, t in texts]
    assert (prints[0] ^ prints[1]).bit_count() <= 2
    found = sorted(((r.doc_id, r.fingerprint & (1 << 64) - 1, r.component_id) for r in rows), key=str)
    assert found == sorted(zip([i for i, _ in texts], prints, [3, 3, 9, 9, 7, 7, None]), key=str)
    assert linked_fingerprints(documents.limit(0)).count() == 0
