"""Near-duplicate operators against brute force on small made-up tables."""

import os

import numpy as np
import xxhash
from engagekit.llm import embeddings, lines, passages, simhash
from engagekit.llm.text import parted
from engagekit.session import record_locations

ODD = [(900, None), (901, ""), (902, " \n\t "), (903, "one"), (903, "one"), (904, "two words")]


def components(ids, linked):
    group = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a in ids:
            for b in ids:
                if linked(a, b) and group[a] != group[b]:
                    group[a] = group[b] = min(group[a], group[b])
                    changed = True
    return group


def plain_fingerprint(text):
    words = (text or "").lower().split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 3]).encode(), 42) for i in range(max(1, len(words) - 2))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)) if words else 0


def edited(text, place, word):
    words = text.split(" ")
    words[place] = word
    return " ".join(words)


def test_simhash_groups_match_brute_force(docs, prose):
    rows = [(i, prose(i, 300)) for i in range(12)] + ODD
    rows += [(100 + i, edited(rows[i % 12][1], 7 * i % 300, "changed")) for i in range(40)]
    got = {r.doc_id: r for r in simhash.near_duplicates(docs(rows)).collect()}
    marks = {i: plain_fingerprint(t) for i, t in rows}
    assert {i: int(r.fingerprint, 16) for i, r in got.items()} == marks
    groups = components(sorted(marks), lambda a, b: (marks[a] ^ marks[b]).bit_count() <= 2)
    assert {i: r.component_id for i, r in got.items()} == groups
    assert len(set(groups.values())) < len(groups) - 10
    kept = simhash.keep_one_per_group(docs(rows))
    assert kept.columns == docs(rows).columns
    assert {r.doc_id for r in kept.collect()} == set(groups.values())


def test_one_row_of_each_group_stays(docs, prose):
    one, two, three = (prose(i, 300) for i in range(3))
    rows = [(1, one), (1, one), (None, one), (None, two), (None, edited(two, 9, "changed")), (None, two), (5, three), (4, three)]
    kept = simhash.keep_one_per_group(docs(rows)).collect()
    assert sorted((r.doc_id or 0, r.text[:20]) for r in kept) == [(0, two[:20]), (1, one[:20]), (4, three[:20])]


def shingle_set(line):
    words = line.split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))}


def similar(a, b):
    a, b = shingle_set(a), shingle_set(b)
    return len(a & b) >= 0.8 * len(a | b)


def test_lines_that_match_earlier_ones_go(docs, prose):
    base = [prose(i, 60) for i in range(6)]
    rows = [(1, "\n".join(base[:3])), (2, base[0] + "\nshort line\n" + edited(base[1], 0, "x")),
            (3, edited(base[2], 30, "y") + "\n" + base[3] + "\n" + base[3]), (4, "short line\n" + edited(base[4], 20, "z")),
            (5, base[4]), (6, edited(base[5], 30, "p")), (7, edited(edited(base[5], 30, "p"), 58, "q"))] + ODD
    every = [(i, n, x) for i, t in sorted({r for r in rows if r[1]}) for n, x in enumerate(t.split("\n"))
             if x.split()]
    want = {(i, n) for k, (i, n, x) in enumerate(every) if any(similar(x, y) for _, _, y in every[:k])}
    assert {(r.doc_id, r.line) for r in lines.repeated_lines(docs(rows)).collect()} == want and len(want) >= 4
    rest = lines.without_repeated_lines(docs(rows))
    texts = {r.doc_id: r.text for r in rest.collect()}
    assert rest.columns == docs(rows).columns and rest.count() == len(rows)
    assert texts[2] == "short line" and "short line" not in texts[4] and texts[902] == ODD[2][1] and texts[900] is None and texts[901] == ""


def test_passages_inside_other_text_are_found(docs, prose):
    shared, near = prose(1, 60), prose(2, 80)
    rows = [(i, f"{prose(10 + i, 40)} {shared} {prose(30 + i, 40)}") for i in range(1, 6)]
    rows += [(10, near), (11, edited(near, 40, "changed")), (12, prose(50, 200)), (13, prose(51, 30))] + ODD
    found = passages.repeated_passages(docs(rows)).collect()
    assert {r.doc_id for r in found} == {1, 2, 3, 4, 5, 10, 11}
    texts = dict(rows)
    for r in found:
        passage = " ".join(texts[r.doc_id].split()[r.start:r.start + r.n_words])
        assert passage in texts[r.first_doc_id] or r.doc_id == 11
        assert r.removed == (r.doc_id not in (1, 10))
    rest = {r.doc_id: r.text for r in passages.without_repeated_passages(docs(rows)).collect()}
    assert rest[1] == texts[1] and rest[12] == texts[12] and rest[900] is None
    assert all(len(rest[i].split()) < 125 and rest[i].split()[:30] == texts[i].split()[:30] for i in (2, 3, 4, 5))


def test_near_paragraphs_are_found_as_often_as_tuned(docs, prose, scratch):
    """Cut paragraphs with one more word at the end are similar enough when long; nearly all are linked."""
    assert passages.bands_needed(0.8, 0.95) == 2 and passages.bands_needed(0.5, 0.95) == 5
    rows = docs([(i, prose(i // 2, 25) + (" more" if i % 2 else "")) for i in range(400)])
    cut = passages.cut(rows)
    texts = {i: t.split() for i, t in [(r.doc_id, r.text) for r in rows.collect()]}
    parts = {r.paragraph: " ".join(texts[r.doc_id][r.start:r.start + r.n_words]) for r in cut.collect()}
    by_first = {}
    for key, text in parts.items():
        by_first.setdefault(text.split()[0], []).append((key, text))
    want = {tuple(sorted((a, b))) for same in by_first.values() for a, x in same for b, y in same if a < b and similar(x, y)}
    got = {(r.a, r.b) for r in passages.near_copies(rows, cut, f"{scratch}/near").collect()}
    assert got <= want and len(got) >= 0.9 * len(want) and want


def test_embedding_links_match_brute_force(spark):
    draw = np.random.default_rng(5)
    centres = draw.normal(size=(30, 64))
    vectors = [(i, int(i % 3), (centres[i % 30] + 0.15 * draw.normal(size=64)).astype(float).tolist()) for i in range(400)]
    vectors += [(1000, 0, vectors[0][2]), (1000, 0, vectors[0][2]), (1001, None, vectors[0][2]), (1002, 0, None),
                (1003, 0, [0.0] * 64), (1004, 0, [float("nan")] * 64), (1005, 0, [None] * 64), (1006, 1, [1.0, 2.0]), (1007, 0, [])]
    table = spark.createDataFrame(vectors, "vec_id bigint, label int, embedding array<float>")
    got = embeddings.near_duplicates(table).collect()
    assert len(got) == len(vectors)
    good = [(i, k, np.float32(v).astype(float)) for i, k, v in vectors if k is not None and v and len(v) == 64
            and None not in v and np.isfinite(v).all() and any(v)]
    unit = np.stack([v / np.linalg.norm(v) for _, _, v in good])
    links = (unit @ unit.T >= 0.93) & (np.array([[a[1] == b[1] for b in good] for a in good])) & ~np.eye(len(good), dtype=bool)
    assert sum(r.n_links for r in got) >= 0.9 * links.sum() > 0
    most = {good[k][0]: int(n) for k, n in enumerate(links.sum(axis=1))}
    assert all(r.n_links <= most.get(r.vec_id, 0) for r in got)
    assert all(r.component_id == r.vec_id for r in got if r.vec_id > 1000)
    assert all(r.component_id == 0 for r in got if r.vec_id == 1000)


def test_embeddings_that_share_a_direction(spark):
    """Links and components against brute force where all vectors are alike in part, and some are scaled."""
    draw = np.random.default_rng(6)
    shared = 1.5 * np.ones(64)
    rows = shared + np.repeat(draw.normal(size=(600, 64)), 2, axis=0)
    rows[1::2] += draw.uniform(0.1, 0.75, size=(600, 1)) * draw.normal(size=(600, 64))
    rows[::3] *= 40
    unit = rows.astype(np.float32).astype(float)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    near = (unit @ unit.T >= 0.93) & ~np.eye(len(rows), dtype=bool)
    table = spark.createDataFrame([(i, 0, v.tolist()) for i, v in enumerate(rows)], "vec_id bigint, label int, embedding array<float>")
    got = {r.vec_id: r for r in embeddings.near_duplicates(table).collect()}
    assert near.sum() > 600
    assert 0.95 * near.sum() <= sum(r.n_links for r in got.values()) <= near.sum()
    group = np.arange(len(rows))
    while (smaller := np.minimum(group, np.where(near, group, len(rows)).min(axis=1))).tolist() != group.tolist():
        group = smaller
    assert np.mean([got[i].component_id == group[i] for i in got]) >= 0.95


def test_vectors_of_other_sizes_add_few_candidates(spark):
    draw = np.random.default_rng(7)
    vectors = [(i, 0, v.tolist()) for i, v in enumerate(draw.normal(size=(1000, 64)))]

    def candidates(rows):
        classes = spark.createDataFrame(rows, "class_id bigint, label int, vector array<float>")
        codes, masks, most = embeddings._encode(classes, 0.93, 20_000)
        return embeddings._candidates(codes, masks, most).count()

    assert candidates([*vectors, (5000, 0, [1.0] * 100), (5001, 0, [1.0, 2.0])]) <= 1.5 * candidates(vectors) + 100


def test_tables_grow_with_the_distance_and_the_number_of_vectors():
    draw = np.random.default_rng(8)
    near, far = (np.packbits(draw.random((5000, 64)) < share, axis=1).view("<u8").ravel() for share in (0.1, 0.3))
    few, many, long = (embeddings.choose_tables(d, n) for d, n in ((near, 1000), (far, 1000), (near, 10 ** 8)))
    assert len(few) < len(many) <= embeddings.MOST_TABLES and long[0].bit_count() > few[0].bit_count() == 13
    for masks, differences in ((few, near), (many, far), (long, near)):
        found = np.any([np.bitwise_count(differences & np.uint64(m)) <= 1 for m in masks], axis=0)
        assert found.mean() >= 0.98


def test_empty_tables_give_empty_results(spark, docs):
    none = docs([])
    assert simhash.near_duplicates(none).count() == 0
    assert lines.without_repeated_lines(none).count() == 0
    assert passages.repeated_passages(none).count() == 0
    assert embeddings.near_duplicates(
        spark.createDataFrame([], "vec_id bigint, label int, embedding array<float>")).count() == 0


def test_codes_repeated_for_every_table_are_not_broadcast(spark, scratch):
    codes = spark.range(50).selectExpr("id AS class_id", "1 AS label", "64 AS dimensions", "id AS code")
    codes.write.parquet(f"{scratch}/codes")
    pairs = embeddings._candidates(spark.read.parquet(f"{scratch}/codes"), [0b111, 0b111000], 1)
    plan = pairs._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan
    assert {(r.a, r.b) for r in pairs.collect()} == {(a, b) for a in range(50) for b in range(a + 1, 50) if (a ^ b).bit_count() == 1}


def test_rows_are_parted_by_keys_that_may_be_wanted(spark):
    rows = spark.range(20_000).selectExpr("id - 10000 AS doc_id").union(spark.sql("SELECT CAST(NULL AS BIGINT)"))
    wanted = {*range(-9000, 9000, 90)}
    maybe, never = ([r.doc_id for r in part.collect()] for part in parted(
        rows, spark.createDataFrame([(i,) for i in [*wanted, None]], "doc_id bigint")))
    assert wanted <= set(maybe) and len(maybe) < 20_000 / 5
    assert sorted(maybe + [i for i in never if i is not None]) == [*range(-10_000, 10_000)] and never.count(None) == 1
    nothing, everything = parted(rows, spark.createDataFrame([], "doc_id bigint"))
    assert nothing.isEmpty() and everything.count() == 20_001


def _moved_texts(monkeypatch, module, run):
    """The number of documents that ``module`` joins with what it found in them."""
    moved = []

    def counted(rows, wanted, key="doc_id"):
        parts = parted(rows, wanted, key)
        if "text" in rows.columns:
            moved.append(parts[0].count())
        return parts

    monkeypatch.setattr(module, "parted", counted)
    run()
    return moved


def test_texts_without_near_copies_do_not_move(docs, prose, monkeypatch):
    unlike = [(i, prose(i, 40)) for i in range(10, 400)]
    near = prose(1, 40)
    rows = docs([(0, near), (1, near + " more"), *unlike])
    for module, run in ((lines, lambda: lines.without_repeated_lines(rows).count()),
                        (passages, lambda: passages.repeated_passages(rows).count())):
        moved = _moved_texts(monkeypatch, module, run)
        assert moved and max(moved) < 100


def test_only_the_repeated_lines_stay_stored(spark, docs, prose, tmp_path):
    made = []
    with record_locations(made):
        got = lines.without_repeated_lines(docs([(1, prose(1, 9)), (2, prose(1, 9) + "\n" + prose(2, 9))])).collect()
    assert {r.doc_id: r.text for r in got} == {1: prose(1, 9), 2: prose(2, 9)}
    left = [p for p in made if os.path.exists(p.removeprefix("file:"))]
    assert len(made) > 1 and [p.rsplit("/", 2)[1] for p in left] == ["gone"]
