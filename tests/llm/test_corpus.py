"""Quality rules, mixing, packing, sharding, licences and surrogates on small made-up tables."""

import os
import random
import re
from collections import Counter

import pytest
from engagekit.llm import licences, mixing, packing, personal_data, quality, sharding
from tokenizers import Tokenizer

ODD = [(900, None), (901, ""), (902, " \n\t "), (903, "one"), (903, "one"), (904, "two  words here")]


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def plain_counts(text):
    words = words_of(text)
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    lines = [x for x in (text or "").split("\n") if words_of(x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)),
            len({i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}))


def test_quality_counts_and_verdicts(spark, docs, prose):
    good = [(i, " ".join(prose(i % 7, 300).split()[i:i + 120])) for i in range(40)]
    bad = [(100 + i, " ".join("# buy | now %s" % prose(500 + i * 40 + k, 1) for k in range(60))) for i in range(40)]
    repeated = [(200, "the same words again and again " * 30), (201, "a line\nof text\na line\n\n\nof text"), (202, "a a a a a")]
    rows = good + bad + repeated + ODD
    trusted = spark.createDataFrame([(i,) for i in range(20)], "doc_id bigint")
    got = quality.judge(docs(rows), trusted, min_score=0.0, buckets=1 << 10).collect()
    assert sorted((r.doc_id, *r[1:6]) for r in got) == sorted((i, *plain_counts(t)) for i, t in rows)
    for r in got:
        assert r.base_failed == (r.n_words < 50 or 100 * r.n_repeat_words > 50 * r.n_words)
    assert {r.doc_id for r in got if r.kept} == {i for i, _ in good}  # half of them weren't among the trusted
    kept = quality.good_documents(docs(rows), trusted, min_score=0.0, buckets=1 << 10)
    assert kept.columns == docs(rows).columns and {r.doc_id for r in kept.collect()} == {i for i, _ in good}


def test_mix_meets_its_targets(docs, prose):
    rows = [(i, prose(i, 5 + i % 40), "a" if i % 20 == 0 else ["b", "c", "d", None][i % 4]) for i in range(1500)]
    rows += [(i, t, "a") for i, t in ODD]
    got = mixing.mix(docs(rows)).collect()
    sizes, taken, targets = Counter(), Counter(), {}
    for r in got:
        sizes[r.source] += r.size
        taken[r.source] += r.size * r.times
        targets[r.source] = r.target
        assert 0 <= r.times <= 3
    assert sum(targets.values()) == pytest.approx(sum(sizes.values()))
    weights, capped = dict(zip(["a", "b", "c", "d", None], [5, 2, 1, 5, 2])), set()
    while True:  # share again what capped sources can't take
        rest = sum(sizes.values()) - sum(3 * sizes[s] for s in capped)
        open_weight = sum(w for s, w in weights.items() if s not in capped)
        want = {s: 3 * sizes[s] if s in capped else rest * w / open_weight for s, w in weights.items()}
        more = {s for s in weights if want[s] > 3 * sizes[s]} - capped
        if not more:
            break
        capped |= more
    assert targets == pytest.approx(want) and capped
    assert all(abs(taken[s] - targets[s]) <= 45 for s in targets)
    assert Counter(got) == Counter(mixing.mix(docs(rows)).collect())
    copies = Counter(r.doc_id for r in mixing.mixed_documents(docs(rows)).collect())
    assert copies == +Counter({i: sum(r.times for r in got if r.doc_id == i) for i in {r.doc_id for r in got}})


def test_tokenizer_remembers_parts_of_words():
    tokenizer = packing.WordTokenizer(packing.default_tokenizer())
    plain = Tokenizer.from_file(packing.default_tokenizer())
    made_up = ["Haus haus, HAUS. (haus) haus's", "don'T 'Sé ß×ÿ ½2 x\x1cy a\u0338=\u0338 ΣΑΣ İ|A'll", "a<<|endoftext|>b </w> <|ENDOFTEXT|>", None, " \n"]
    ids, sizes = tokenizer.encode(made_up[:1], 2)
    assert set(tokenizer.numbers) == {"haus", ",", ".", "(", ")", "'s"}
    assert ids.tolist() == plain.encode(made_up[0], add_special_tokens=False).ids + [2] and sizes.tolist() == [len(ids)]
    for _ in range(2):  # new parts, then known ones
        ids, _ = tokenizer.encode(made_up, 2)
        assert ids.tolist() == [i for t in made_up for i in [*plain.encode(t or "", add_special_tokens=False).ids, 2]]


def test_a_part_that_repeats_is_looked_up_once():
    class Counted(packing._Numbers):
        looked_up = 0

        def __getitem__(self, piece):
            Counted.looked_up += 1
            return super().__getitem__(piece)

    tokenizer = packing.WordTokenizer(packing.default_tokenizer())
    tokenizer.numbers = Counted()
    ids, _ = tokenizer.encode(["Été, haus's " * 500, "haus"], 2)
    plain = Tokenizer.from_file(packing.default_tokenizer())
    assert ids.tolist() == plain.encode("Été, haus's " * 500).ids + [2] + plain.encode("haus").ids + [2]
    assert Counted.looked_up == 4


def test_parts_of_texts_cut_at_once_are_those_of_each_text():
    draw = random.Random(5)
    pieces = ["'", "''", "'s", "'RE", "'ve", "'l", "'ll", "r", "e", "É", "ß", "×", "7", "42", ".", "\x1c", " ", "\n", "\t", "\x00"]
    made_up = ["".join(draw.choices(pieces, k=draw.randint(1, 30))) for _ in range(3000)]
    parts, sizes = packing._parts(made_up)
    want = [packing._PART.findall(t.lower()) for t in made_up]
    assert sizes.tolist() == [len(w) for w in want]
    assert [p.decode("latin-1") for p in parts.to_pylist()] == [p for w in want for p in w]


def test_sequences_are_cut_in_one_python_process_per_task(spark):
    placed = spark.createDataFrame([(1, 0, [5, 6, 7]), (2, 3, [8, 9, 2])], "doc_id bigint, place bigint, ids array<int>")
    found = packing.sequences(placed, length=4)
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("MapInArrow") == 2  # one for whole sequences, one for parts that are joined
    assert {r.sequence_id: (r.doc_ids, r.ids) for r in found.collect()} == {0: ([1, 2], [5, 6, 7, 8]), 1: ([2], [9, 2])}


def test_packing_round_trip(docs, prose):
    path = packing.default_tokenizer()
    plain = Tokenizer.from_file(path)
    rows = [(i, prose(i, 1 + 37 * i % 400) + " Ünï¿code's 12,5 <|endoftext|>\x1cx") for i in range(80)] + ODD
    rows += [(500, prose(500, 6000)), (None, "no id")]
    placed = packing.stored_stream(docs(rows), path)
    pieces = packing.cut(placed, length=256).collect()
    want = Counter((i, tuple(plain.encode(t or "", add_special_tokens=False).ids) + (2,)) for i, t in rows)
    by_doc, at = {}, {}
    for r in sorted(pieces, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == at.get(r.sequence_id, 0)  # gapless from 0
        at[r.sequence_id] = r.offset + len(r.ids)
        by_doc.setdefault(r.doc_id, []).append(r)
    assert sorted(at.values())[1:] == [256] * (len(at) - 1)
    got = Counter()
    for doc_id, parts in by_doc.items():
        ids = []
        for r in parts:
            assert r.start == len(ids)
            ids += r.ids
            if len(ids) == r.doc_tokens:
                got[(doc_id, tuple(ids))] += 1
                ids = []
        assert not ids
    assert got == want
    sequences = {r.sequence_id: r.ids for r in packing.sequences(placed, length=256).collect()}
    joined = {}
    for r in sorted(pieces, key=lambda r: (r.sequence_id, r.offset)):
        joined.setdefault(r.sequence_id, []).extend(r.ids)
    assert sequences == joined


def test_shards_fit_and_split_no_further_than_needed(docs, prose, scratch, spark):
    rows = [(i, prose(i, 1 + i % 60)) for i in range(600)] + ODD + [(700, "x" * 9000), (None, "no id"), (None, "no id")]
    rows += [(701, "repeated " * 50)] * 40
    limit = 5000
    got = sharding.assign_shards(docs(rows), limit).collect()
    assert sorted((r.doc_id or -1, r.text or "") for r in got) == sorted((i or -1, t or "") for i, t in rows)
    size, members = Counter(), Counter()
    for r in got:
        assert r.text_bytes == len((r.text or "").encode())
        size[r.shard] += r.text_bytes
        members[r.shard] += bool(r.text_bytes)
    assert all(n <= limit or members[s] == 1 for s, n in size.items())
    for shard in size:  # a shard and its sibling would not fit in one
        parent = shard[:-1]
        assert not parent or sum(n for s, n in size.items() if s.startswith(parent)) > limit
    assert {r.shard for r in sharding.assign_shards(docs(rows[:3]), 1 << 20).collect()} == {"all"}
    sharding.write_shards(docs(rows), f"{scratch}/shards", limit)
    assert spark.read.parquet(f"{scratch}/shards").count() == len(rows)


def test_licences_are_found_whatever_their_spelling(spark, docs, prose):
    known = spark.createDataFrame(licences.KNOWN, "licence string, text string")
    mit = next(t for name, t in licences.KNOWN if name == "MIT" and len(t) > 500)
    rows = [(1, "Copyright (c) 2020 Some Body\n\n" + mit.upper().replace("\n", "  \n")),
            (2, prose(2, 30) + "\nreleased under the  MIT Licence\n" + prose(3, 30)),
            (3, "Licensed under CC-BY-NC 4.0\nLicensed under the Apache License, version 2.0!"),
            (4, prose(4, 30) + " Released under the MIT License. " + prose(5, 5)), (5, "the MIT License"), (6, "...")] + ODD
    got = {r.doc_id: (r.licences, r.whole_text) for r in licences.find_licences(docs(rows), known).collect()}
    assert got == {1: (["MIT"], True), 2: (["MIT"], False), 3: (["Apache-2.0", "CC-BY-NC-4.0"], False)}


def test_common_licence_files_and_headers_are_found(spark, docs, prose):
    known = spark.createDataFrame(licences.KNOWN, "licence string, text string")
    text = {name: t for name, t in sorted(licences.KNOWN, key=lambda k: len(k[1]))}  # the longest of each
    apache = """# Copyright 2020 Some Body
#
# Licensed under the Apache License, Version 2.0 (the "License");
# you may not use this file except in compliance with the License.
# You may obtain a copy of the License at
#
#     http://www.apache.org/licenses/LICENSE-2.0
#
# Unless required by applicable law or agreed to in writing, software"""
    bsd = text["BSD-3-Clause"].replace("the copyright holder nor", "Some Body, Inc. nor").replace("1. ", "* ").replace("2. ", "* ")
    gnu = text["GPL-3.0"]
    rows = [(1, "MIT License\n\nCopyright (c) 2020 Some Body\n\n" + text["MIT"]),
            (2, f"{prose(1, 30)}\n\nThe MIT License (MIT)\n\n{text['MIT']}\n\n{prose(2, 30)}"), (3, apache),
            (4, "BSD 3-Clause License\n\nCopyright (c) 2020, Some Body\nAll rights reserved.\n\n" + bsd.replace("* Neither", "3. Neither")),
            (5, gnu), (6, text["Apache-2.0"]), (7, prose(3, 9) + "\n" + text["MPL-2.0"]), (8, text["LGPL-2.1"]),
            (9, "\n\n".join(" ".join(x.split()) for x in text["Apache-2.0"].split("\n\n")))]
    got = {r.doc_id: (r.licences, r.whole_text) for r in licences.find_licences(docs(rows), known).collect()}
    assert {i: v for i, v in got.items() if i not in (5, 8)} == {
        1: (["MIT"], True), 2: (["MIT"], False), 3: (["Apache-2.0"], False), 4: (["BSD-3-Clause"], True),
        6: (["Apache-2.0"], True), 7: (["MPL-2.0"], False), 9: (["Apache-2.0"], True)}
    assert "GPL-3.0" in got[5][0] and got[5][1] and "LGPL-2.1" in got[8][0] and got[8][1]


def test_surrogates_keep_format_and_identity(docs, prose):
    # all persons, numbers and keys are made up for this test
    texts = {1: "Mail Foo.Bar@x-y.org or foo.bar@X-Y.org, call +1 (017) 555-7713 or 017-555-7713.",
             2: "Mrs. Maria Kovalova met Mr Berg. Maria left; Berg stayed at 10.20.30.40.",
             3: "Card 4485 1681 1440 7329, key deadbeef0123456789abcdef01234567, id 123-45-6789",
             4: "In 2024-10-11, 1,234 people paid 3.14 for version 2.0 at 10:30.", 5: "Frau Berg, foo.bar@x-y.org"}
    rows = list(texts.items()) + ODD + [(1000 + i, f"u{i}@example.com 10.0.{i // 250}.{i % 250} (555) 555-{i:04}") for i in range(900)]
    frame = personal_data.replace_personal_data(docs(rows), "a key")
    got = {r.doc_id: r for r in frame.collect()}
    assert frame.columns == [*docs(rows).columns, "n_replaced"] and frame.count() == len(rows)
    shape = str.maketrans({c: "9" for c in "0123456789"})
    for i in (1, 3, 5):
        assert len(got[i].text) == len(texts[i]) and got[i].text != texts[i]
        assert re.sub(r"[^\W\d_]", "a", got[i].text.translate(shape)) == re.sub(r"[^\W\d_]", "a", texts[i].translate(shape)) or i == 3
    one, other = re.findall(r"\S+@\S+\w", got[1].text)
    assert one != other and one.lower() == other.lower() == re.findall(r"\S+@\S+", got[5].text)[0].lower()
    phones = re.search(r"\+1 \((\d+)\) (\d+)-(\d+) or (\d+)-(\d+)-(\d+)", got[1].text).groups()
    assert phones[:3] == phones[3:] != ("017", "555", "7713")
    name = re.fullmatch(r"Mrs\. (\w+a) (\w+a) met Mr (\w+g)\. (\w+) left; (\w+) stayed at [\d.]+", got[2].text).groups()
    assert name[0] == name[3] != "Maria" and name[2] == name[4] != "Berg" and f"Frau {name[2]}," in got[5].text
    assert got[4].text == texts[4] and got[4].n_replaced == 0 and got[900].text is None and got[904].text == ODD[-1][1]
    new = [got[1000 + i].text for i in range(900)]
    for pattern in (r"\S+@\S+", r"\d+(?:\.\d+){3}", r"\(\d{3}\) \d{3}-\d{4}"):
        assert len({re.search(pattern, t).group() for t in new}) == 900
    again = personal_data.replace_personal_data(docs(rows), "a key").collect()
    assert sorted((r.doc_id, r.text or "") for r in again) == sorted((r.doc_id, r.text or "") for r in frame.collect())


def test_spellings_of_an_address_share_a_surrogate(docs):
    # all addresses and names are made up for this test
    texts = ["10.0.0.1", "010.0.0.1", "44.1.1.1", "300.1.1.1", "Mr Abc De", "Mr Ab Cde"]
    got = [r.text for r in personal_data.replace_personal_data(docs(list(enumerate(texts))), "a key").orderBy("doc_id").collect()]
    assert got[0] == got[1] != texts[0] and got[2] not in (texts[2], got[0]) and got[3] == texts[3]
    assert all(int(x) < 256 for x in got[0].split("."))


def test_only_colliding_surrogates_change(docs, monkeypatch):
    # addresses are made up for this test; those with c first get the surrogate of those with b
    rows = [(i, f"write to {c}{i % 5}@example.org or {c.upper()}{i % 5}@example.org, not {c}x@example.org") for i, c in enumerate("abc" * 10)]
    before = {r.doc_id: r.text for r in personal_data.replace_personal_data(docs(rows), "a key").collect()}
    plain = personal_data.surrogate

    def colliding(value, seed):
        return plain(value if seed.startswith("xxhash64") else f"translate({value}, 'cC', 'bB')", seed)

    monkeypatch.setattr(personal_data, "surrogate", colliding)
    after = {r.doc_id: r.text for r in personal_data.replace_personal_data(docs(rows), "a key").collect()}
    moved = {i for i in before if before[i] != after[i]}
    assert moved and all(i % 3 for i in moved)
    new = {}
    for i, text in rows:
        for old, mail in zip(re.findall(r"\S+@[a-z.]+", text), re.findall(r"\S+@[\w.]+", after[i])):
            new.setdefault(old.lower().strip(","), set()).add(mail.lower().strip(","))
    assert all(len(mails) == 1 for mails in new.values()) and len(set.union(*new.values())) == len(new)


def test_phone_numbers_are_found_in_any_grouping(docs):
    # all numbers are made up for this test
    phones = ["+14155550123", "+1 415-555-0123", "4155550123", "(415) 555-0123", "06 12 34 56 78", "0612345678", "06.12.34.56.78",
              "+33 6 12 34 56 78", "+33612345678", "+49 30 12345678", "030 12345678", "(030) 12345678", "0171/1234567",
              "044 123 45 67", "01234 567 890", "07700 900123", "+44 (0)20 7946 0958", "+44 20 7946 0958", "+41 44 123 45 67",
              "98765 43210", "+91 98765 43210", "612 34 56 78", "22 33 44 55", "+45 22 33 44 55", "+9 (999) 999-9999"]
    others = ["on 01-02-2024 10:30", "01.02.2024 11 people", "at 1700000000 s", "rows 10 20 30 40 50 60", "0.123456789", "$1,000,000.00",
              "2024-10-11 12:30:15", "1 + 1 = 2", "pages 100-200", "v1.22.333"]
    got = {r.doc_id: r for r in personal_data.replace_personal_data(
        docs([(i, f"call {x}, or write") for i, x in enumerate(phones + others)]), "a key").collect()}
    new = [got[i].text[5:-10] for i in range(len(phones + others))]
    for x, y in zip(phones, new):
        digits = re.sub(r"^\+(1|9 |33|4[1459]|91)|\D", "", x), re.sub(r"^\+(1|9 |33|4[1459]|91)|\D", "", y)
        assert re.sub(r"\d", "9", x) == re.sub(r"\d", "9", y) and digits[0] != digits[1], (x, y)
    assert new[len(phones):] == others and all(got[i].n_replaced == 1 for i in range(len(phones)))
    assert new[0][2:] == re.sub(r"\D", "", new[1])[1:] == new[2] and new[7].replace(" ", "") == new[8]
    assert new[16].replace("(0)", "") == new[17]


def test_empty_tables_give_empty_results(spark, docs):
    none, no_ids = docs([]), spark.createDataFrame([], "doc_id bigint")
    assert quality.judge(none, no_ids).count() == 0
    assert mixing.mix(none).count() == 0 and mixing.mixed_documents(none).count() == 0
    assert packing.sequences(packing.stored_stream(none, packing.default_tokenizer())).count() == 0
    assert sharding.assign_shards(none).count() == 0
    assert licences.find_licences(none, spark.createDataFrame(licences.KNOWN, "licence string, text string")).count() == 0
    assert personal_data.replace_personal_data(none).count() == 0


def test_pipeline_keeps_the_columns_of_documents(spark, tmp_path):
    import corpus_pipeline

    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = spark.read.parquet(f"{base}/documents.parquet")
    columns, ids = docs.columns, {r.doc_id for r in docs.select("doc_id").collect()}
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        stage(spark, docs, base).write.parquet(f"{tmp_path}/{number}")
        docs = spark.read.parquet(f"{tmp_path}/{number}")
        assert docs.columns == columns
        left = {r.doc_id for r in docs.select("doc_id").collect()}
        assert left and left <= ids
        ids = left
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, base)
    assert {i for r in packed.collect() for i in r.doc_ids} == ids


# Pieces that patterns repeat; the texts are made up.
REPEATED = ["2-clause ", "1 ", "12-", "+1 ", "a@b.", "Mr A ", "A'", "(c) ", "copyright ", "0.", "f0", "_1", "v. ", "the\n"]


def test_texts_of_very_many_repeated_pieces(docs, spark):
    rows = [(0, "a@" + "b." * 1_000_000 + "org"), (1, "new " * 1_000_000), *((i, piece * 50_000) for i, piece in enumerate(REPEATED, 2))]
    known = spark.createDataFrame(licences.KNOWN, "licence string, text string")
    assert licences.find_licences(docs(rows), known).count() == 0
    replaced = {r.doc_id: r.text for r in personal_data.replace_personal_data(docs(rows), key="k").collect()}
    assert {i: len(t) for i, t in replaced.items()} == {i: len(t) for i, t in rows}
