"""The training-data operators on small made-up rows, against plain Python where SQL can't say it."""

import os
import random
import re
import textwrap
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from reelhouse.llm import (decontamination, embedding_dedup, language_id, licenses, minhash_dedup,
                           quality, sharding, token_codes, token_counts)
from reelhouse.session import stored

ODD = [(1, "a  b \n\n c"), (2, None), (3, ""), (4, "  lead and tail  "), (5, "é à b　 x"),
       (6, "it's 12.5% of 'this'; <|endoftext|> …"), (7, "same"), (8, "same"),
       (9, "word " * 3000), (10, "123 !!"), (11, "x" * 5000)]
DOCS = "doc_id long, text string, label string, score double, kept boolean"


def tokenizer_file(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def odd(spark):
    """Odd texts, with extra columns named like those of results."""
    return spark.createDataFrame([(i, t, "x", 0.5, None) for i, t in ODD], DOCS)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


def prose(seed, n):
    """Made-up words."""
    rng = random.Random(seed)
    return ["".join(rng.choices("abcdefghij", k=rng.randint(2, 7))) for _ in range(n)]


def test_shards_are_gapless_and_grow_only_into_the_new_one(spark, odd, empty):
    ids = spark.range(5000).select(F.col("id").alias("doc_id"), F.lit("é").alias("text"))
    rows = sharding.assign_shards(ids, [1.0, 1.0, 2.0]).collect()
    for shard in range(3):
        slots = sorted(r.slot for r in rows if r.shard == shard)
        assert slots == list(range(len(slots)))
    assert all(r.grown_shard in (r.shard, 3) for r in rows)
    assert 0.45 < sum(r.shard == 2 for r in rows) / 5000 < 0.55
    assert {(r["size"], r.text_crc32) for r in rows} == {(10, zlib.crc32("é".encode()))}
    found = {r.doc_id: r for r in sharding.assign_shards(odd, [1.0] * 24).collect()}
    assert len(found) == len(ODD) and (found[2]["size"], found[2].text_crc32) == (8, 0)
    assert sharding.assign_shards(empty, [1.0]).count() == 0


def test_token_codes_give_back_every_id(spark, odd, empty, tmp_path):
    ids = np.random.default_rng(1).integers(0, 90_000, 3000).astype(np.uint32)
    codes = token_codes.pack(ids)
    assert (token_codes.unpack(codes) == ids).all()
    assert [token_codes.token_at(codes, i) for i in range(3000)] == ids.tolist()
    with pytest.raises(IndexError):
        token_codes.token_at(codes, 3000)
    file = tokenizer_file("byte_bpe_50k.json")
    token_codes.write_token_codes(odd, str(tmp_path / "codes"), file)
    rows = token_codes.read_token_codes(spark, str(tmp_path / "codes")).orderBy("doc_id").collect()
    tokenizer, start = Tokenizer.from_file(file), 0
    for (doc_id, text), row in zip(ODD, rows, strict=True):
        wanted = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        crc = zlib.crc32(np.array(wanted, "<u4").tobytes())
        assert tuple(row) == (doc_id, start, len(wanted), crc)
        start += len(wanted)
    token_codes.write_token_codes(empty, str(tmp_path / "none"), file)
    assert token_codes.read_token_codes(spark, str(tmp_path / "none")).count() == 0


def test_licences_match_in_other_spelling(spark, odd, empty):
    known = licenses.known_licenses(spark)
    text = {r.license_id: r.text for r in known.collect() if len(r.text) > 300}["MIT"]
    docs = spark.createDataFrame([
        (1, "Copyright (c) 2001 Somebody\n\n" + text.upper().replace("SUBLICENSE", "sublicence")),
        (2, "Prose.\nReleased under the MIT Licence!\nMore."), (3, text + " But not here."),
        (4, None)], "doc_id long, text string")
    found = {(r.doc_id, r.license_id, r.whole_document, r.line)
             for r in licenses.find_licenses(docs, known).collect()}
    assert found == {(1, "MIT", True, None), (2, "MIT", False, 1)}
    assert licenses.find_licenses(odd, known).count() == 0
    assert licenses.find_licenses(empty, known).count() == 0


def test_whole_licence_files_match_with_title_and_line_wraps(spark):
    known = licenses.known_licenses(spark)
    texts = {r.license_id: r.text for r in known.collect()[:5]}
    titles = {"MIT": "The MIT License (MIT)", "ISC": "ISC License", "Zlib": "zlib License",
              "0BSD": "BSD Zero Clause License", "BSD-2-Clause": "BSD 2-Clause License"}
    rows = [(f"{name} {width}", "\n\n".join([
        title, "Copyright (c) 2001 Somebody\nAll rights reserved.",
        *(textwrap.fill(part, width) for part in texts[name].split("\n\n"))]))
        for name, title in titles.items() for width in range(40, 100, 3)]
    docs = spark.createDataFrame(rows, "doc_id string, text string")
    found = licenses.find_licenses(docs, known).filter("whole_document").collect()
    assert sorted((r.doc_id, r.license_id) for r in found) == sorted(
        (doc_id, doc_id.split()[0]) for doc_id, _ in rows)


def test_full_texts_and_notices_of_common_licences_are_known(spark):
    known = licenses.known_licenses(spark)
    full = {r.license_id: r.text for r in known.collect() if len(r.text) > 1000}
    wanted = {"Apache-2.0", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "MPL-2.0", "BSD-3-Clause"}
    docs = spark.createDataFrame(
        [(name, full.get(name, "").upper()) for name in wanted]
        + [("MIT", "# SPDX-License-Identifier: MIT\nimport this")], "doc_id string, text string")
    found = {(r.doc_id, r.license_id) for r in licenses.find_licenses(docs, known)
             .filter("whole_document or doc_id = 'MIT'").collect()}
    assert found == {(name, name) for name in wanted | {"MIT"}}


def test_quality_votes_on_held_out_texts(spark, odd, empty):
    rows = [(i, " ".join(prose(i, 60)) if i % 2 else " ".join(w + "$$$" for w in prose(i, 60)),
             i % 2) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, label int")
    model = quality.learn_quality(docs, docs.select("doc_id", "label"))
    scored = quality.score_quality(docs, model).collect()
    assert sum(r.held_out for r in scored) > 40
    assert all(r.predicted == r.doc_id % 2 for r in scored if r.held_out)
    scores = {r.doc_id: r.score for r in quality.score_quality(odd, model).collect()}
    assert scores[2] == scores[3] == 0 and all(0 <= s <= 1 for s in scores.values())
    nothing = quality.learn_quality(empty, empty.select("doc_id", "label"))
    assert {r.score for r in quality.score_quality(odd, nothing).collect()} == {0.0, 0.5}


def test_languages_and_spans(spark, odd, empty):
    texts = {"ab": "abcd", "yz": "wxyz"}
    rng = random.Random(5)
    rows = [(i, " ".join("".join(rng.choices(texts[lang], k=5)) for _ in range(40)), lang)
            for i, lang in enumerate(["ab", "yz"] * 60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, label string")
    model = language_id.learn_languages(docs, docs.select("doc_id", "label"))
    found = language_id.identify_languages(docs, model).collect()
    assert all(r.lang_pred == rows[r.doc_id][2] for r in found)
    mixed = spark.createDataFrame([(1, rows[0][1] + " " + rows[1][1])], "doc_id long, text string")
    spans = language_id.identify_languages(mixed, model).first().spans
    assert [tuple(s) for s in spans] == [(0, 239, "ab"), (240, 479, "yz")]
    labels = {r.doc_id: r.lang_pred for r in language_id.identify_languages(odd, model).collect()}
    assert [i for i, lang in labels.items() if lang == "und"] == [2, 3, 10]
    unlettered = spark.createDataFrame([(1, "5 × 7 = 35"), (2, "१२३ ४५"), (3, "・・・"), (4, "÷ ٣")],
                                       "doc_id long, text string")
    assert {r.lang_pred for r in language_id.identify_languages(unlettered, model).collect()} \
        == {"und"}
    nothing = language_id.learn_languages(empty, empty.select("doc_id", "label"))
    assert {r.lang_pred for r in language_id.identify_languages(odd, nothing).collect()} == {"und"}


def test_rare_languages_are_learned(spark, monkeypatch):
    monkeypatch.setattr(language_id, "TRAINING_TEXTS", 20)
    rare = F.col("id") % 500 == 3
    docs = spark.range(3000).select(
        F.col("id").alias("doc_id"), F.when(rare, "wxyz zyx").otherwise("abcd dcb").alias("text"),
        F.when(rare, "yz").otherwise("ab").alias("label"))
    assert language_id.learn_languages(docs, docs.select("doc_id", "label")).names == ["ab", "yz"]


def components(ids, links):
    label = {i: i for i in ids}
    for _ in ids:
        for a, b in links:
            label[a] = label[b] = min(label[a], label[b])
    return label


def test_near_texts_match_all_pairs(spark, odd, empty):
    base, rows = prose(1, 120), [(100, "Four small words here"), (101, "four small WORDS here")]
    rng = random.Random(2)
    for i in range(40):
        words = list(base)
        for _ in range(rng.randint(0, 5)):
            words[rng.randrange(len(words))] = "changed"
        rows.append((i, " ".join(words)))
    rows += [(i, " ".join(prose(i, 50))) for i in range(50, 60)]
    rows += [(i + 200, t) for i, t in ODD]
    sets = {}
    for i, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets[i] = {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    links = [(a, b) for a in sets for b in sets if a < b and sets[a]
             and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = minhash_dedup.near_texts(docs).collect()
    assert {r.doc_id: r.component_id for r in found} == components(sets, links)
    assert all(r.n_shingles == len(sets[r.doc_id]) for r in found)
    assert all(r.kept == (r.doc_id == r.component_id) for r in found)
    assert minhash_dedup.near_texts(empty).count() == 0


@pytest.mark.parametrize("limits", [(1, 3), (8, 5)])
def test_large_groups_of_near_texts_lose_no_link(spark, monkeypatch, limits):
    """Groups far above the limits: copies of one text, a chain of texts that are only near their
    neighbours, and texts that look near but are not."""
    monkeypatch.setattr(minhash_dedup, "BUCKET_ROWS", limits[0] * 5)
    monkeypatch.setattr(minhash_dedup, "CLUSTER_ROWS", limits[1])
    base, chain, rng = prose(7, 150), prose(8, 260), random.Random(9)
    rows = []
    for i in range(60):
        words = list(base)
        for _ in range(rng.randint(1, 4)):
            words[rng.randrange(len(words))] = f"changed{i}"
        rows.append((i, " ".join(words)))
    rows += [(100 + i, " ".join(chain[4 * i:4 * i + 120])) for i in range(35)]
    sets = {i: {tuple(t.split()[k:k + 5]) for k in range(len(t.split()) - 4)} for i, t in rows}
    links = [(a, b) for a in sets for b in sets if a < b
             and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])]
    found = minhash_dedup.near_texts(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.doc_id: r.component_id for r in found.collect()} == components(sets, links)


def test_one_row_of_each_group_stays(spark):
    same, other, third = (" ".join(prose(seed, 40)) for seed in (21, 22, 23))
    docs = stored(spark.createDataFrame(
        [(5, same), (5, same), (3, same), (None, same), (None, other), (None, other), (9, third),
         (9, third), (1, "alone here")], "doc_id long, text string").repartition(3), "repeated")
    left = corpus_pipeline.keep_one_of_each_group(spark, docs, "").collect()
    assert sorted(map(tuple, left), key=str) == sorted(
        [(3, same), (None, other), (9, third), (1, "alone here")], key=str)


def test_near_embeddings_match_all_pairs(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(6, 16))
    vectors = [c + rng.normal(size=16) * 0.1 for c in centres for _ in range(12)]
    rows = [(i, v.tolist(), i % 2) for i, v in enumerate(vectors)]
    rows += [(100, vectors[0].tolist(), 0), (101, None, 0), (102, [0.0] * 16, 0),
             (103, [float("nan")] * 16, 0), (104, vectors[0].tolist(), None), (105, [None], 0),
             (106, [1.0], 0), (107, [], 0)]
    found = embedding_dedup.near_embeddings(spark.createDataFrame(
        rows, "vec_id long, embedding array<double>, label int")).collect()
    usable = [(i, np.array(v), g) for i, v, g in rows[:-7]]
    links = [(a, b) for a, x, g in usable for b, y, h in usable if a < b and g == h
             and x @ y / np.linalg.norm(x) / np.linalg.norm(y) >= 0.98]
    assert links and {r.vec_id: r.component_id for r in found} == components(
        [r[0] for r in rows], links)
    assert all(r.n_links == sum(r.vec_id in pair for pair in links) for r in found)


def test_large_groups_meet_in_pairs_of_blocks(spark):
    from reelhouse.llm.grouping import deal, gather, pairs, whole_cells
    rows = spark.range(50).select("id", (F.col("id") % 2).alias("group"))
    batches = gather(deal(rows, "group", "id", 6)).toArrow().to_batches(7)
    met = [tuple(sorted((b.column("id")[int(x)].as_py(), b.column("id")[int(y)].as_py())))
           for b in whole_cells(iter(batches), 5) for i, j in pairs(b) for x, y in zip(i, j)]
    assert sorted(met) == [(a, b) for a in range(50) for b in range(a + 2, 50, 2)]


def test_benchmark_items_with_other_numbers_and_names(spark, odd, empty):
    item = "Yesterday our friend Anna bought 12 apples and 3 pears for 7 euros, then Anna ate 12"
    changed = item.replace("12", "45").replace("Anna", "Bela").replace("7 euros", "9 dollars")
    broken = item.replace("Anna ate 12", "Bela ate 80")
    docs = spark.createDataFrame([
        (1, "Before. " + item + " after"), (2, changed), (3, "Other text of no interest at all"),
        (4, broken), (5, None)], "doc_id long, text string")
    items = spark.createDataFrame([(7, item), (8, None), (9, "")], "item_id long, text string")
    found = {(r.doc_id, r.item_id)
             for r in decontamination.find_benchmark_items(docs, items).collect()}
    assert found == {(1, 7), (2, 7)}
    assert decontamination.find_benchmark_items(odd, items).count() == 0
    assert decontamination.find_benchmark_items(empty, items).count() == 0


def test_benchmark_items_that_begin_with_a_name(spark):
    docs = spark.createDataFrame([
        (1, "Bela has 45 apples. Bela eats 9."), (2, 'He read:\n"Bela has 45 apples. Bela eats 9."'),
        (3, "Then Bela has 45 apples. Bela eats 9."), (4, "Bela has 45 apples. Carl eats 9."),
        (5, "Madrid is the capital of Spain."), (6, "They asked What is the capital of France?")],
        "doc_id long, text string")
    items = spark.createDataFrame([(1, "Anna has 12 apples. Anna eats 3."),
                                   (2, "What is the capital of France?")],
                                  "item_id long, text string")
    found = {(r.doc_id, r.item_id)
             for r in decontamination.find_benchmark_items(docs, items).collect()}
    assert found == {(1, 1), (2, 1), (3, 1), (6, 2)}


def test_benchmark_items_copied_in_other_case_or_shorter_than_a_window(spark):
    item = "Yesterday Anna met Bela and Carl in Paris, where Dora sold 12 apples to Emil."
    docs = spark.createDataFrame([
        (1, "so " + item.lower()), (2, item.upper()), (3, "we ask Compute the area of Texas now"),
        (4, "Some say: who is anna? Nobody knows."), (5, "Some say: who is Bela? Nobody knows."),
        (6, "Who is Bela?"), (7, "Who was it? Anna is here.")], "doc_id long, text string")
    items = spark.createDataFrame([(1, item), (2, "Compute the area of Texas"),
                                   (3, "Who is Anna?")], "item_id long, text string")
    found = {(r.doc_id, r.item_id)
             for r in decontamination.find_benchmark_items(docs, items).collect()}
    assert found == {(1, 1), (2, 1), (3, 2), (4, 3), (6, 3)}


def test_numbers_match_only_themselves_and_null_ids_are_reported(spark):
    docs = spark.createDataFrame([
        (1, "Call 555 123 4567 or 555 765 4321 or 555 111 2222 now"), (2, "so 2, 4, 6, 8, 10, 12, 14"),
        (None, "Before. The quick brown fox jumps over the lazy dog. After.")],
        "doc_id long, text string")
    items = spark.createDataFrame([(1, "2, 4, 6, 8, 10, 12, 14"),
                                   (2, "The quick brown fox jumps over the lazy dog.")],
                                  "item_id long, text string")
    found = {(r.doc_id, r.item_id)
             for r in decontamination.find_benchmark_items(docs, items).collect()}
    assert found == {(2, 1), (None, 2)}


def test_edited_counts_equal_a_full_count(spark, odd, empty):
    file = tokenizer_file("byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(file)
    tokenizer.encode_special_tokens = True
    made_up = " ".join(prose(4, 900)) + " write to made.up@example.org or +1 (499) 555-6503 now"
    docs = odd.select("doc_id", "text").union(
        spark.createDataFrame([(50, made_up)], "doc_id long, text string"))
    counted = token_counts.count_tokens(docs, file)
    inserts = F.array(*[F.struct(F.lit(a), F.lit(b), F.lit(t))
                        for a, b, t in ((0, 1, ""), (3, 3, "new \n text"), (2500, 2510, " "))])
    for edits in (inserts, token_counts.contact_edits, F.lit(None)):
        for row in token_counts.recount_edited(counted, edits, file).collect():
            text = row.text or ""
            assert row.tokens[1] == len(tokenizer.encode(text, add_special_tokens=False).ids)
            assert row.letters[1] == len(text)
            if row.doc_id == 50 and row.n_edits == 2:
                assert text.endswith("write to [contact] or [contact] now")
                assert row.encoded_letters < len(text) / 2
    assert token_counts.count_tokens(empty, file).count() == 0


def test_random_edits_applied_twice_equal_a_full_count(spark):
    file, rng = tokenizer_file("byte_bpe_50k.json"), random.Random(12)
    tokenizer = Tokenizer.from_file(file)
    inserted = ["", " ", "\n", "  two words ", "é", "x", "a longer text of several new words", None]

    def edits(length):
        places = sorted(rng.sample(range(length + 1), 2 * rng.randint(1, min(12, length // 2))))
        return [(a, b, rng.choice(inserted)) for a, b in zip(places[::2], places[1::2], strict=True)]

    def changed(text, changes):
        for start, end, new in reversed(changes):
            text = text[:start] + (new or "") + text[end:]
        return text

    rows = []
    for i in range(150):
        text = "".join(w + rng.choice([" ", "  ", "\n\n", " \n"])
                       for w in prose(i, rng.choice([3, 100, 900])))
        first = edits(len(text))
        middle = changed(text, first)
        second = edits(len(middle)) if len(middle) > 1 else []
        rows.append((i, text, first, second, changed(middle, second)))
    docs = spark.createDataFrame(rows, f"doc_id long, text string, first {token_counts.EDITS}, "
                                       f"second {token_counts.EDITS}, wanted string")
    found = token_counts.count_tokens(docs, file)
    for step in ("first", "second"):
        found = found.join(docs.select("doc_id", step), "doc_id")
        found = token_counts.recount_edited(found, F.col(step), file)
    for row in found.collect():
        assert row.text == rows[row.doc_id][4]
        assert row.tokens[1] == len(tokenizer.encode(row.text, add_special_tokens=False).ids)


def test_batches_are_cut_by_bytes():
    from reelhouse.llm.textbatch import slices
    batch = pa.RecordBatch.from_pydict({"text": ["a" * 10, None, "b" * 50, "c", "d"]})
    assert [p.num_rows for p in slices(batch, 20)] == [2, 1, 2]
