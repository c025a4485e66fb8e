"""Benchmark passages against a search of every window in every text."""

import random
import re

from engagekit.llm import contamination

WORDS = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def plain_words(text):
    return WORDS.findall("".join(c.lower() if c < "\x80" else c for c in text or ""))


def searched(docs, items, window=10):
    """(doc_id, n_words, n_hit, item_ids) of every document, by trying all places."""
    parts = [(i, w[k:k + window]) for i, text in items for w in [plain_words(text)]
             for k in range(max(1, len(w) - window + 1)) if w]
    found = []
    for doc_id, text, *_ in docs:
        words, hit, ids = plain_words(text), set(), set()
        for item, part in parts:
            for k in range(len(words) - len(part) + 1):
                if words[k:k + len(part)] == part:
                    hit.update(range(k, k + len(part)))
                    ids.add(item)
        found.append((doc_id, len(words), len(hit), sorted(str(i) for i in ids if i is not None)))
    return sorted(found, key=str)


def table(spark, items):
    return spark.createDataFrame([(i, t, 0, "x") for i, t in items], "item_id bigint, text string, size int, gram string")


def result(frame):
    return sorted(((r.doc_id, r.n_words, r.n_hit, r.item_ids) for r in frame.collect()), key=str)


def test_hits_match_a_search_of_every_window(spark, docs):
    draw = random.Random(3)

    def some(n):  # few different words, so that texts share runs of all lengths
        return [draw.choice("Ab aB ça ÇA Σ x1 7 _ é- the of".split()) for _ in range(n)]

    items = [(i, " ".join(some(draw.randint(0, 25)))) for i in range(30)]
    items += [(30, items[3][1]), (30, items[3][1]), (31, None), (32, ""), (33, "--"), (None, " ".join(some(12))), (34, "The, OF; the!")]
    texts = []
    for i in range(60):
        words = some(draw.randint(0, 60))
        _, text = draw.choice(items)
        place = draw.randint(0, len(words))
        texts.append((i, draw.choice([" ", "\n", ", "]).join(words[:place] + (text or "").split()[:draw.randint(5, 25)] + words[place:])))
    texts += [(60, None), (61, ""), (62, "?!"), (63, texts[5][1]), (63, texts[5][1]), (63, "other words"), (None, texts[6][1]), (None, None)]
    got = result(contamination.benchmark_hits(docs(texts), table(spark, items)))
    want = searched(texts, items)
    assert got == want
    assert sum(1 for _, n, hit, _ in want if 0 < hit < n) > 10


def test_a_span_is_found_wherever_it_lies_in_a_long_text(spark, docs, prose):
    item = prose(1, 40)
    far = prose(2, 300_000)  # several pieces
    places = range(0, len(far), len(far) // 40)
    text, start = "", 0
    for n, place in enumerate(places):
        stop = far.find(" ", place)
        text += far[start:stop] + " " + " ".join(item.split()[n % 30:n % 30 + 10])
        start = stop
    text += far[start:]
    rows = result(contamination.benchmark_hits(docs([(1, text), (2, far), (3, item)]), table(spark, [(7, item)])))
    assert rows == [(1, len(text.split()), 10 * len(places), ["7"]), (2, 300_000, 0, []), (3, 40, 40, ["7"])]


def test_large_benchmarks_are_joined_by_shuffling(spark, docs, prose, monkeypatch):
    rows, items = [(i, prose(i, 50)) for i in range(20)], [(i, prose(i, 12)) for i in range(0, 20, 2)]
    monkeypatch.setattr(contamination, "BROADCAST_ROWS", 0)
    assert result(contamination.benchmark_hits(docs(rows), table(spark, items))) == searched(rows, items)


def test_empty_tables(spark, docs):
    assert contamination.benchmark_hits(docs([]), table(spark, [(1, "a b")])).count() == 0
    assert result(contamination.benchmark_hits(docs([(1, "a b")]), table(spark, []))) == [(1, 2, 0, [])]
