"""The corpus operators against brute force, round trips and held-out accuracy, on small made-up rows."""

import gzip
import os
import random
import re
import time
import zlib
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F
from wardstat.llm import (decontamination, jaccard_join, language_mix, license_scan, line_dedup, piece_codec, quality,
                          token_store, vector_dedup, warc)
from wardstat.llm.shared import connected_components

DOCS = "doc_id long, text string, lang string, source string, n_chars long, component_id string"
ODD = [None, "", " \n\t", "one", "a b c d", "ÀÉ ñ 漢字 \U0001f600", "x" * 70_000]


@pytest.fixture(autouse=True)
def package_on_workers(spark):
    spark.sparkContext.environment["PYTHONPATH"] = str(Path(jaccard_join.__file__).parents[2])


def table(spark, texts, langs=None):
    rows = [(i, t, langs[i] if langs else None, None, None, "other") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS).repartition(3)


def sentence(rng, n, letters="abcdefgh"):
    return " ".join("".join(rng.choices(letters, k=rng.randint(2, 5))) for _ in range(n))


def components(nodes, links):
    label = {n: n for n in nodes}
    for _ in nodes:
        for a, b in links:
            label[a] = label[b] = min(label[a], label[b])
    return label


def test_components_of_a_long_path_and_a_star(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 150)] + [(7, 7)]
    got = dict(map(tuple, connected_components(spark.createDataFrame(links, "a long, b long")).collect()))
    assert got == components({n for p in links for n in p}, links)
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


@pytest.mark.parametrize("frequent_from", [2, 64])
def test_near_copies_match_brute_force(spark, frequent_from):
    rng = random.Random(3)
    texts, shared = list(ODD), sentence(rng, 60)
    for _ in range(12):
        words = sentence(rng, rng.choice([6, 12, 40, 90])).split()
        for _ in range(rng.randint(1, 7)):
            own = list(words)
            for _ in range(rng.randint(0, 3)):
                own[rng.randrange(len(own))] = "new"
            texts.append(" ".join(own).upper() if rng.random() < 0.3 else "\t".join(own))
    texts += [shared + " " + sentence(rng, rng.choice([5, 40])) for _ in range(15)] + ["one", "A b\nc D"]
    sets = []
    for t in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), t or ""))
        sets.append({tuple(words[i:i + 5]) for i in range(max(len(words) - 4, 1))} if words else set())
    links = [(i, j) for i in range(len(sets)) for j in range(i)
             if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j])]
    want = components(range(len(sets)), links)
    got = jaccard_join.near_copies(table(spark, texts), frequent_from=frequent_from).collect()
    assert sorted(map(tuple, got)) == [(i, len(s), want[i]) for i, s in enumerate(sets)]


def test_long_lists_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "SHORT_LIST", 4)
    monkeypatch.setattr(jaccard_join, "BLOCK", 7)
    rng = random.Random(8)
    texts, base = [], sentence(rng, 120).split()
    for k in range(60):  # copies of one text, many of them less than 80 % alike
        own = list(base)
        for at in rng.sample(range(len(own)), rng.randint(1, 4)):
            own[at] = f"new{k}"
        texts.append(" ".join(own))
    sets = [{tuple(t.split()[i:i + 5]) for i in range(116)} for t in texts]
    links = [(a, b) for a in range(60) for b in range(a) if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    got = {r.doc_id: r.component_id for r in jaccard_join.near_copies(table(spark, texts), frequent_from=8).collect()}
    assert 0 < len(links) < 60 * 59 / 2 and got == components(range(60), links)


def test_shared_counts_match_set_intersections():
    rng = np.random.default_rng(2)
    sets = [np.unique(rng.integers(0, 9000, n).astype(np.uint64)) for n in (0, 1, 50, 6000, 8000)]
    assert (jaccard_join.shared_counts(sets) == [[len(np.intersect1d(a, b)) for b in sets] for a in sets]).all()


def test_signatures_within_one_component_are_left_out(spark):
    own, shared, other = 5 << 40, 2**63 + (7 << 40), 11 << 40
    rows = [(1, 1, [own, shared]), (2, 1, [own, shared]), (3, 3, [shared]), (4, 4, [other])]
    signed = spark.createDataFrame([(d, p, bytearray(np.array(s, np.uint64).tobytes())) for d, p, s in rows],
                                   "doc_id long, part long, signs binary").repartition(3)
    got = jaccard_join._mixed_lists(signed, np.uint64(26)).collect()
    assert sorted((r.doc_id, r.part, r.members) for r in got) == [(1, 1, 3), (2, 1, 3), (3, 3, 3)]


def test_near_copies_of_nothing(spark):
    assert jaccard_join.near_copies(table(spark, [])).count() == 0


def test_vectors_match_brute_force(spark):
    rng = np.random.default_rng(5)
    base = rng.normal(size=(60, 64))
    vectors = np.concatenate([base, base[:30] + 0.2 * rng.normal(size=(30, 64)), 3 * base[:5]])
    odd = [None, [], [0.0] * 64, [float("nan")] * 64, [None] * 64, [1.0, 2.0]]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(1000 + i, v) for i, v in enumerate(odd)]
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    a, b = np.nonzero(np.triu(unit @ unit.T >= 0.9, 1))
    want = components([r[0] for r in rows], list(zip(a.tolist(), b.tolist())))
    got = vector_dedup.near_copies(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    links = np.bincount(np.concatenate([a, b]), minlength=2000)
    assert sorted(map(tuple, got)) == [(i, links[i], want[i], want[i] == i) for i, _ in rows]


def test_large_buckets_are_split_without_losing_links(spark, monkeypatch):
    monkeypatch.setattr(vector_dedup, "BLOCK", 8)
    rng = np.random.default_rng(6)
    vectors = rng.normal(size=64) + 0.01 * rng.normal(size=(60, 64))
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    got = vector_dedup.near_copies(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert {(r["n_links"], r["component_id"]) for r in got} == {(59, 0)}


def test_repeated_passages_stay_once(spark):
    rng = random.Random(1)
    lines = lambda n: [sentence(rng, 6) for _ in range(n)]
    passage = lines(30)
    texts = ["\n".join(lines(3) + passage + lines(2)), "\n".join(passage), "\n".join(lines(7) + passage), "\n".join(lines(5)), *ODD, "\n\n\n\n"]
    got = {r["doc_id"]: r for r in line_dedup.dedup_lines(table(spark, texts)).collect()}
    assert [got[i]["text"] for i in (0, 3)] == [texts[0], texts[3]]
    assert [got[4 + i]["text"] for i in range(len(ODD) + 1)] == [*ODD, "\n\n\n\n"]
    for i in (1, 2):
        assert got[i]["lines_removed"] > 15
        assert len(got[i]["text"].split("\n")) + got[i]["lines_removed"] in (len(texts[i].split("\n")), len(texts[i].split("\n")) + 1)


def test_short_repeated_passages_are_found_wherever_they_stand(spark):
    rng = random.Random(12)
    texts = ["\n".join(rng.choices("abcdefghijklmnopqrst", k=rng.randint(1, 12))) for _ in range(80)]
    seen, want = {}, []
    for doc, lines in enumerate(t.split("\n") for t in texts):
        out = set()
        for i, pair in enumerate(zip(lines, lines[1:])):
            first = seen.setdefault(pair, (doc, i))
            if first[0] != doc or i > first[1] + 1:
                out |= {i, i + 1}
        want.append((doc, "\n".join(x for i, x in enumerate(lines) if i not in out), len(out)))
    got = line_dedup.dedup_lines(table(spark, texts)).select("doc_id", "text", "lines_removed").collect()
    assert sorted(map(tuple, got)) == want and sum(0 < n < 4 for _, _, n in want) > 10


def test_chunk_boundaries_do_not_shift(spark):
    rng = random.Random(13)
    passage = [sentence(rng, 6) for _ in range(60)]
    texts = ["\n".join(lines) for lines in (passage, ["new", *passage], ["other", "lines", "above", *passage[20:]])]
    rows = line_dedup.chunks(table(spark, texts)).collect()
    ends = {d: {r["first_line"] + r["n"] for r in rows if r["doc_id"] == d} for d in (1, 2)}
    assert len(ends[2]) > 3 and ends[2] == {e for e in ends[1] if e > 21}
    assert {r["first_doc"] for r in rows} == {0} and min(r["n"] for r in rows) >= 2


def test_licences(spark):
    mit = ("Permission is hereby granted, free of charge, to any person obtaining a copy\n * of this software, to deal in it. "
           "The above copyright notice and this permission notice shall be included in all\n copies. "
           "The software is provided \"as is\", without warranty of any kind.")
    texts = [mit, "Intro\nReleased under the MIT License.", "Licensed under CC BY-NC 4.0. All rights reserved.",
             "GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
             "No such words here.", *ODD]
    got = {r["doc_id"]: r["licences"] for r in license_scan.scan_licences(table(spark, texts)).collect()}
    assert [got[i] for i in range(5)] == [["MIT"], ["MIT"], ["CC-BY-NC", "All-Rights-Reserved"], ["GPL-3.0-or-later"], []]
    assert all(got[5 + i] == [] for i in range(len(ODD)))


def test_sentences_with_several_denied_and_tagged_licences(spark):
    bsd = ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that: "
           "1. Redistributions of source code must retain the above copyright notice. 2. Redistributions in binary form must reproduce the above copyright notice. "
           "3. All advertising materials mentioning features or use of this software must display the following acknowledgement. "
           "4. Neither the name of X nor Y may be used to endorse or promote products.")
    cases = {"Dual licensed under the MIT License or the Apache License, Version 2.0.": {"MIT", "Apache-2.0"}, bsd: {"BSD-4-Clause"},
             bsd.replace("3. All advertising materials mentioning features or use of this software must display the following acknowledgement. ", ""): {"BSD-3-Clause"},
             "# SPDX-License-Identifier: MPL-2.0\n# Some words follow": {"MPL-2.0"},
             "SPDX-License-Identifier: (GPL-2.0+ WITH Classpath-exception-2.0 OR MIT) AND EPL-2.0": {"GPL-2.0-or-later", "MIT", "EPL-2.0"},
             "This is not released under the MIT License.": set(), "It is not licensed under the GPL but under the Apache License, version 2.": {"Apache-2.0"},
             "Mozilla Public License Version 2.0": {"MPL-2.0"}, "Distributed under the terms of our own license.": {"Unrecognised"}}
    got = license_scan.scan_licences(table(spark, list(cases))).select("text", "licences").collect()
    assert {r["text"]: set(r["licences"]) for r in got} == cases
    assert license_scan.scan_licences(table(spark, ["x"]).limit(0)).count() == 0


def test_licence_versions_after_semicolons_and_colons(spark):
    notice = ("This is free software; you can redistribute it and/or modify it under the terms of the GNU {} Public License as\n"
              " * published by the Free Software Foundation; either\n * version {} of the License, or (at your option) any later version.")
    texts = [notice.format("General", "2"), notice.format("Lesser General", "2.1"), "# SPDX-License-Identifier: GPL-2.0+", "MIT License; all rights reserved"]
    got = {r["doc_id"]: r["licences"] for r in license_scan.scan_licences(table(spark, texts)).collect()}
    assert [got[i] for i in range(4)] == [["GPL-2.0-or-later"], ["LGPL-2.1"], ["GPL-2.0-or-later"], ["MIT", "All-Rights-Reserved"]]


def test_every_known_licence_sentence_is_found_when_wrapped(spark):
    def examples(pattern):
        group = re.search(r"\(([^()]*)\)(\??)", pattern)
        if not group:
            return pattern.split("|")
        return [e for option in group[1].split("|") + [""] * bool(group[2]) for e in examples(pattern[:group.start()] + option + pattern[group.end():])]

    plain = [re.sub(r"\\b|,\?| \?|\\(?=\+)", "", p.replace(".*", "x").replace("[cs]", "c")) for _, p in license_scan.SENTENCES]
    known = sorted({e for p in plain for e in examples(p)})
    texts = [*known, *(e.replace(" ", "\n") for e in known), "Distributed under GPL-3.0"]
    got = license_scan.scan_licences(table(spark, texts)).where("size(licence_sentences) <> 1").select("text").collect()
    assert len(known) > len(plain) and got == []


def test_leaks_of_long_items(spark):
    rng = random.Random(9)
    items = [sentence(rng, n) for n in (130, 200, 300, 900, 20)]
    reworded = [" ".join(w for i, w in enumerate(item.split()) if i % 8) for item in items[:4]]
    texts = [f"{sentence(rng, 45, 'mnop')} {item} {sentence(rng, 70, 'mnop')}" for item in items + reworded]
    texts += [" ".join(items[3].split()[:300]), sentence(rng, 900, "mnop")]
    got = decontamination.find_leaks(table(spark, texts), spark.createDataFrame([*enumerate(items)], "item_id long, text string")).collect()
    assert sorted((r["doc_id"], r["item_id"]) for r in got) == [*((i, i) for i in range(5)), *((5 + i, i) for i in range(4))]


def test_leaks_word_for_word_and_reworded(spark):
    rng = random.Random(2)
    items = [sentence(rng, n) for n in (12, 25, 40)]
    reworded = items[2].split()
    del reworded[5], reworded[20], reworded[30]
    texts = [f"{sentence(rng, 50, 'mnop')} {item.upper()}! {sentence(rng, 70, 'mnop')}" for item in items]
    texts += [sentence(rng, 40, "mnop") + " " + " ".join(reworded), sentence(rng, 300, "mnop"), *ODD]
    bench = spark.createDataFrame([*enumerate(items), (8, None), (9, "")], "item_id long, text string")
    got = decontamination.find_leaks(table(spark, texts), bench).collect()
    assert sorted((r["doc_id"], r["item_id"]) for r in got) == [(0, 0), (1, 1), (2, 2), (3, 2)]
    assert decontamination.find_leaks(table(spark, texts), bench.limit(0)).count() == 0
    answered = spark.createDataFrame([(0, items[0], "mnopmnop"), (1, items[1], items[1].split()[3])], "item_id long, text string, answer string")
    assert [r["item_id"] for r in decontamination.find_leaks(table(spark, texts), answered).collect()] == [1]


def test_languages_of_held_out_and_mixed_texts(spark):
    rng = random.Random(4)
    letters = {"aa": "abcde", "bb": "cdefg", "cc": "uvwxy"}
    langs = [rng.choice(list(letters)) for _ in range(120)]
    docs = table(spark, [sentence(rng, 40, letters[x]) for x in langs], langs)
    names, model = language_mix.learn(docs.where("doc_id < 60"))
    found = docs.where("doc_id >= 60").select("lang", language_mix.detect(F.col("text"), names, model).alias("l")).collect()
    assert np.mean([r["lang"] == r["l"][0]["lang"] for r in found]) > 0.95
    mixed = table(spark, [sentence(rng, 60, "abcde") + " " + sentence(rng, 30, "uvwxy"), *ODD, "12 34"])
    got = {r["doc_id"]: r["l"] for r in mixed.select("doc_id", language_mix.detect(F.col("text"), names, model).alias("l")).collect()}
    assert [x["lang"] for x in got[0]] == ["aa", "cc"] and abs(got[0][0]["share"] - 2 / 3) < 0.05
    assert all(got[i][0]["lang"] == "und" and got[i][0]["share"] == 0 for i in (1, 2, 3, 8))
    assert language_mix.learn(docs.limit(0))[0] == []
    signs = table(spark, ["12 – 34", "5 €", "\U0001f600", "– a"])
    got = {r["doc_id"]: r["l"][0]["lang"] for r in signs.select("doc_id", language_mix.detect(F.col("text"), names, model).alias("l")).collect()}
    assert [got[i] == "und" for i in range(4)] == [True, True, True, False]


def test_quality_on_held_out_documents(spark):
    rng = random.Random(7)
    good = [rng.random() < 0.7 for _ in range(200)]
    texts = [sentence(rng, 60) if g else sentence(rng, 60).replace(" ", " $$ ") for g in good]
    labels = spark.createDataFrame([(i, int(good[i])) for i in range(100)] + [(5000, None)], "doc_id long, quality int")
    docs = table(spark, texts + ODD[:3])
    got = {r["doc_id"]: r["selected"] for r in quality.resample(docs, labels).collect()}
    assert np.mean([got[i] == good[i] for i in range(100, 200)]) > 0.95
    assert not any(got[200 + i] for i in range(3))
    assert quality.resample(docs, labels, k=17).where("selected").count() == 17
    assert quality.resample(docs, labels.limit(0)).where("selected").count() == 200
    assert quality.resample(docs.limit(0), labels).count() == 0


def test_few_good_examples_against_much_text(spark):
    rng = random.Random(8)
    good = [i % 4 > 0 for i in range(400)]
    texts = [sentence(rng, 40, "abcdefghijklmnop") + ("" if g else " !! ?? ~~" * 8) for g in good]
    labels = spark.createDataFrame([(i, int(good[i])) for i in range(16)] * 2 + [(None, 1)], "doc_id long, quality int")
    got = {r["doc_id"]: r["selected"] for r in quality.resample(table(spark, texts), labels).collect()}
    assert np.mean([got[i] for i in range(16, 400) if good[i]]) > 0.97
    assert np.mean([got[i] for i in range(16, 400) if not good[i]]) < 0.03


def test_pieces_restore_texts_and_have_the_best_score(spark):
    pieces = piece_codec.Pieces(piece_codec.default_model())
    texts = [*ODD, "  two  spaces ", "line\n\nbreak\t", "the quick brown fox", "▁ sign"]
    docs = table(spark, texts).select("doc_id", "text", piece_codec.encode(F.col("text"), pieces).alias("ids"))
    got = {r["doc_id"]: r for r in docs.withColumn("back", piece_codec.decode(F.col("ids"), pieces)).collect()}
    assert [got[i]["back"] for i in range(len(texts))] == texts
    score = dict(zip((pieces.bytes[i] for i in pieces.ids), pieces.scores))
    for word in (b" quick", b" brown", b" fox", b"unfold"):
        best = [0.0]
        for end in range(1, len(word) + 1):
            best.append(max([best[k] + score[word[k:end]] for k in range(end) if word[k:end] in score]))
        ids, _ = pieces.encode_units([word])
        assert sum(score[pieces.bytes[i]] for i in ids) == pytest.approx(best[-1])


def test_long_text_without_spaces_has_the_same_pieces_either_way(monkeypatch):
    pieces, rng = piece_codec.Pieces(piece_codec.default_model()), random.Random(6)
    signs = [chr(c) for c in range(0x4E00, 0x4E80)] + list("abcdeing") + ["é", "\U0001f600"]
    words = ["".join(rng.choices(signs, k=60)).encode()[:90] for _ in range(40)] + [b"unfolding"] * 2
    one_by_one, counts = pieces.encode_units(words)
    monkeypatch.setattr(piece_codec, "FEW", 0)
    together, same = pieces.encode_units(words)
    assert (one_by_one == together).all() and (counts == same).all()
    monkeypatch.undo()
    start = time.process_time()
    pieces.encode_units(["".join(rng.choices(signs, k=20_000)).encode()])
    assert time.process_time() - start < 5


@pytest.mark.parametrize("bits", [1, 7, 8, 13, 16, 17, 32])
def test_packing_restores_ids(bits):
    ids = np.random.default_rng(bits).integers(0, 1 << bits, 1001)
    data = token_store.pack(ids, bits)
    assert len(data) == -(-1001 * bits // 8) and (token_store.unpack(data, bits, 1001) == ids).all()


def test_token_files_hold_what_the_tokenizer_gives(spark, tmp_path):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = [*ODD, "Don't,'s stop!! a<|endoftext|>b THE the, The", "x,y ,'t 12ab3 é, —,", "the " * 70_000]
    files = token_store.write_tokens(table(spark, texts), token_store.WordTokenizer(path), 2, f"file://{tmp_path}/tokens")
    model, start, want = Tokenizer.from_file(path), 0, []
    for i, text in enumerate(texts):
        ids = np.array(model.encode(text or "", add_special_tokens=False).ids + [2], "<u4")
        want.append((i, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert sorted(map(tuple, token_store.read_tokens(files).collect())) == want


def test_audit_finds_exactly_the_damaged_records(spark, tmp_path):
    pages = spark.createDataFrame([(i, f"http://a.example/{i}", None if i == 3 else "<p>" * i) for i in range(300)], "page_id long, url string, html string")
    folder, replica = tmp_path / "a", tmp_path / "b"
    index = warc.write_archive(pages, f"file://{folder}")
    rows = {r["page_id"]: r for r in index.collect()}
    replica.mkdir()
    data = {p.name: bytearray(p.read_bytes()) for p in folder.iterdir() if p.suffix == ".gz"}
    for page in (0, 3, 250):
        data[rows[page]["file"]][rows[page]["offset"] + 20] ^= 1
    for name, content in data.items():
        (replica / name).write_bytes(content)
    assert sorted(r["page_id"] for r in warc.damaged_records(index, f"file://{folder}", f"file://{replica}").collect()) == [0, 3, 250]
    assert warc.damaged_records(index, f"file://{folder}", f"file://{folder}").count() == 0
    row = rows[250]
    page = gzip.decompress((folder / row["file"]).read_bytes()[row["offset"]:row["offset"] + row["length"]])
    assert page.startswith(b"WARC/1.0") and pages.where("page_id = 250").first()["html"].encode() in page


def test_audit_finds_added_data_and_missing_files(spark, tmp_path):
    folder, replica = tmp_path / "archive", tmp_path / "replica"
    pages = spark.createDataFrame([(i, None, f"page {i}" if i else None, "x") for i in range(40)], "page_id long, url string, html string, file string")
    index = warc.write_archive(pages.repartition(3), f"file://{folder}")
    replica.mkdir()
    longer, missing, _ = names = sorted({r["file"] for r in index.collect()})
    for name in names[:1] + names[2:]:
        (replica / name).write_bytes((folder / name).read_bytes() + (b"more" if name == longer else b""))
    got = {(r["file"], r["page_id"]) for r in warc.damaged_records(index, f"file://{folder}", f"file://{replica}").collect()}
    assert got == {(longer, None)} | {(missing, r["page_id"]) for r in index.collect() if r["file"] == missing and r["page_id"] is not None}
    nothing = warc.write_archive(pages.limit(0), f"file://{folder}")
    assert nothing.count() == warc.damaged_records(nothing, f"file://{folder}", f"file://{replica}").count() == 0


def test_equal_vectors_count_as_links(spark):
    rng = np.random.default_rng(8)
    a, b, far = rng.normal(size=(3, 16))
    vectors = [a] * 300 + [a + 0.01 * b] * 20 + [far] + [np.zeros(16)] * 5
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(1000, None), (1001, None)]
    got = {r.vec_id: r for r in vector_dedup.near_copies(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    assert len(got) == len(rows)
    assert all((got[i].n_links, got[i].component_id, got[i].kept) == (319, 0, i == 0) for i in range(320))
    assert all((got[i].n_links, got[i].component_id, got[i].kept) == (0, i, True) for i in [*range(320, 326), 1000, 1001])
