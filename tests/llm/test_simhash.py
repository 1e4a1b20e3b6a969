"""SimHash components against a comparison of all pairs."""

import random
import re

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from feedscore.llm import simhash

SCHEMA = "doc_id long, text string, print string, component_id int"


def plain_print(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = [" ".join(words[i:i + 4]) for i in range(max(len(words) - 3, min(len(words), 1)))]
    hashes = [xxh64_intdigest(run.encode(), 42) for run in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(prints, ids):
    root = list(ids)
    for i in range(len(prints)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= 4 and root[i] != root[j]:
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    return root


@pytest.mark.parametrize("group", [1 << 16, 24])
def test_links_match_a_comparison_of_all_pairs(spark, monkeypatch, group):
    monkeypatch.setattr(simhash, "GROUP", group)
    draw = random.Random(5)
    prints = {0, 2**64 - 1}
    for _ in range(12):
        chain = draw.getrandbits(64)
        for _ in range(40):
            prints.add(chain)
            for _ in range(draw.randint(1, 6)):
                chain ^= 1 << draw.randrange(64)
    prints = sorted(prints)
    signed = np.array(prints, np.uint64).view(np.int64).tolist()
    links = simhash.fingerprint_links(spark, spark.createDataFrame([(p,) for p in signed], "print long")).collect()
    root = {p: p for p in signed}
    for a, b in links:
        assert ((a ^ b) & 2**64 - 1).bit_count() <= 4
        low, high = sorted((root[a], root[b]))
        root = {p: low if r == high else r for p, r in root.items()}
    assert [root[p] for p in signed] == components(prints, signed)


def test_components_of_odd_documents(spark):
    draw = random.Random(3)
    long = " ".join("".join(draw.choices("abcdefgh", k=5)) for _ in range(60_000))
    texts = [None, "", "One two", "one\x0b TWO ", "ÄB cd\x01 ef", long, long + " end", "a b c d e f", "A b  c\td e f"]
    rows = [(i * 3 + 1, text, "a", 1) for i, text in enumerate(texts)] + [(None, "one two", "a", 1), (1, None, "a", 1)]
    found = simhash.simhash_components(spark, spark.createDataFrame(rows, SCHEMA)).collect()
    prints = [plain_print(row[1]) for row in rows]
    roots = components(prints, [10**9 if row[0] is None else row[0] for row in rows])
    expected = sorted(zip([row[0] or 0 for row in rows], prints, roots))
    assert sorted((r.doc_id or 0, r.print & 2**64 - 1, r.component_id) for r in found) == expected
    assert simhash.simhash_components(spark, spark.createDataFrame([], SCHEMA)).count() == 0
