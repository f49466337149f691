"""Long documents that share a passage or are near copies, against comparing all pairs."""

import random

from lumigrid.llm import shingle_join


def _shingles(words):
    return {tuple(words[k : k + 5]) for k in range(len(words) - 4)}


def test_long_documents_with_a_common_passage_are_not_paired(spark, monkeypatch):
    rng = random.Random(11)
    words = [f"w{k}" for k in range(5000)]
    passage = rng.choices(words, k=1400)
    texts = [passage + rng.choices(words, k=600) for _ in range(150)]
    for size in (500, 700, 1500, 4000, 15000):
        whole = rng.choices(words, k=size)
        # Similar by 60 to 95%, on both sides of the threshold.
        texts += [whole] + [whole[: int(size * share)] + rng.choices(words, k=size - int(size * share)) for share in (0.75, 0.84, 0.87, 0.9, 0.97)]
    sets = [_shingles(text) for text in texts]
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            shared = len(sets[a] & sets[b])
            if 100 * shared >= 75 * (len(sets[a]) + len(sets[b]) - shared):
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]

    compared, linked = [], shingle_join._linked

    def counted(pairs, sets):
        compared.append(pairs.count())
        return linked(pairs, sets)

    monkeypatch.setattr(shingle_join, "_linked", counted)
    docs = spark.createDataFrame([(k, " ".join(text)) for k, text in enumerate(texts)], "doc_id long, text string")
    found = {r.doc_id: r.component_id for r in shingle_join.near_duplicates(docs).collect()}
    assert found == dict(enumerate(group))
    assert sum(compared) < 2 * len(texts), compared
