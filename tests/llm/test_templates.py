"""Near duplicates among texts that nearly reach the threshold, against brute force over made-up texts."""

import random

import pytest
from pyspark.sql import functions as F

from lodgeflow.llm.near_duplicates import _sharing_rare_shingles, near_duplicate_groups


def pages(count, rng):
    """Pages that share a template and differ in a sixth of their words; every tenth has a near copy."""
    template = [f"t{i}" for i in range(400)]
    texts = []
    for i in range(count):
        own = [f"p{i}w{rng.randrange(10**6)}" for _ in range(80)]
        texts.append(template[:200] + own + template[200:])
        if i % 10 == 0:
            texts.append(texts[-1][:-1] + ["changed"])
    return texts


def versions(count, rng):
    """Texts that are each made from an earlier one, by changes that lie on both sides of the threshold."""
    texts = [[f"w{i}" for i in range(200)]]
    while len(texts) < count:
        text = list(rng.choice(texts))
        for _ in range(rng.randint(1, 9)):
            text[rng.randrange(len(text))] = f"n{rng.randrange(50)}"
        texts.append(text[:rng.randint(180, 200)])
    return texts


def components(texts, width, percent):
    sets = [{tuple(t[i:i + width]) for i in range(len(t) - width + 1)} for t in texts]
    smallest = list(range(len(texts)))

    def root(i):
        while smallest[i] != i:
            i = smallest[i]
        return i
    for i, a in enumerate(sets):
        for j in range(i):
            common = len(a & sets[j])
            if 100 * common >= percent * (len(a) + len(sets[j]) - common):
                low, high = sorted((root(i), root(j)))
                smallest[high] = low
    return [root(i) for i in range(len(texts))]


@pytest.mark.parametrize("make", [pages, versions])
def test_no_link_is_lost_between_similar_texts(spark, make):
    texts = make(200, random.Random(8))
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    found = near_duplicate_groups(docs, words=3, percent=85).select("doc_id", "component_id").collect()
    want = components(texts, 3, 85)
    assert len(set(want)) > 5
    assert dict(map(tuple, found)) == dict(enumerate(want))


def test_pages_with_only_the_template_in_common_are_not_compared(spark):
    texts = pages(100, random.Random(9))
    nodes = spark.createDataFrame([(i, i, " ".join(t)) for i, t in enumerate(texts)],
                                  "node long, component long, text string")
    copies = {i for i, t in enumerate(texts) if t[-1] == "changed"}
    near = _sharing_rare_shingles(nodes, 3, 85)
    assert {r.node for r in near.collect()} == copies | {i - 1 for i in copies}
    alone = nodes.where(~F.col("node").isin(list(copies)))
    assert _sharing_rare_shingles(alone, 3, 85).count() == 0
