"""Operators over documents on small rows, odd ones included, against plain Python
versions, exact round trips and planted cases. All texts are made up for the tests."""

import hashlib
import re
import zlib
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from larkspur.llm import (bpe, components, exact_dedup, language, line_dedup, near_dedup, packing, phrases, pii,
                          quality, token_files, tokens)
from larkspur.session import work_dir

SCHEMA = "doc_id long, text string, start string, tile int"  # names that the operators use themselves
WORDS = "the kiln was cold and nobody had fired it since the long winter ended over the hill".split()


def prose(n, seed):
    rng = np.random.default_rng(seed)
    return " ".join(rng.choice(WORDS, n)) + "."


ODD = [(5, None), (1, ""), (9, " \n\t"), (None, "no id here"), (3, "Ärger, Σίσυφος İ 1²!"), (4, "Ärger, Σίσυφος İ 1²!"),
       (4, "same id, other text"), (7, "x" * 50_000), (8, prose(9000, 1)), (12, "a <|endoftext|> b\x1cc")]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "s", 1) for i, t in ODD], SCHEMA)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(tokens.default_tokenizer())


def ids_of(library, text):
    return library.encode(text or "", add_special_tokens=False).ids


def packed(ids):
    return np.array(ids, "<u4").tobytes()


def test_token_files_hold_every_document_in_id_order(spark, docs, library):
    folder = work_dir(spark, "test-tokens")
    manifest = token_files.write_token_files(docs, folder, tokens.default_tokenizer(), end_id=1, n_files=3)
    got = sorted(token_files.read_token_files(spark, manifest).collect(), key=lambda r: r.start)
    want = sorted(ODD, key=lambda r: (r[0] is not None, r[0] or 0))
    assert [r.doc_id for r in got] == [i for i, _ in want]
    assert sorted(r.ids_crc32 for r in got) == sorted(zlib.crc32(packed([*ids_of(library, t), 1])) for _, t in ODD)
    assert [r.start for r in got] == [sum(x.n_tokens for x in got[:k]) for k in range(len(got))]


def test_one_document_is_read_alone_and_damage_is_noticed(spark, docs, library):
    folder = work_dir(spark, "test-frames")
    path = token_files.write_token_files(docs, folder, tokens.default_tokenizer(), n_files=1).first().path
    file = token_files.TokenFile(path)
    assert file.find([8, 77]) == {8: packed(ids_of(library, dict(ODD)[8]))}
    file.seek = file.seek.copy()
    file.seek["checksum"] += 1
    with pytest.raises(ValueError):
        file.find([8])


def test_codec_equals_the_library(spark, docs, library):
    got = sorted((r.doc_id or -1, r.ids_sha256, r.decoded_sha256)
                 for r in bpe.coded_digests(docs, tokens.default_tokenizer()).collect())
    want = []
    for i, t in ODD:
        ids = ids_of(library, t)
        text = library.decode(ids, skip_special_tokens=False)
        want.append((i or -1, hashlib.sha256(packed(ids)).hexdigest(), hashlib.sha256(text.encode()).hexdigest()))
    assert got == sorted(want)


def test_packing_places_every_token_once_without_gaps(spark, docs, library):
    placed = packing.pack(docs, tokens.default_tokenizer(), 64, end_id=1, keep_ids=True)
    rows = placed.collect()
    by_sequence = {}
    for r in rows:
        by_sequence.setdefault(r.sequence_id, []).append(r)
    for pieces in by_sequence.values():
        at = 0
        for r in sorted(pieces, key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at <= 64
    total = sum(len(ids_of(library, t)) + 1 for _, t in ODD)
    assert sum(r.length for r in rows) == total
    assert len(by_sequence) <= 1.1 * -(-total // 64)
    built = packing.sequences(placed).agg(F.sum(F.length("ids")), F.sum("n_tokens")).first()
    assert tuple(built) == (4 * total, total)


@pytest.mark.parametrize("lengths", [[4096] * 5, [1] * 9000, [3000, 1096] * 50, list(range(1, 4097))])
def test_plan_uses_each_piece_and_few_sequences(lengths):
    plan = packing.plan_sequences({x: lengths.count(x) for x in set(lengths)})
    assert sorted(x for kind, n in plan for x, k in kind for _ in range(k * n)) == sorted(lengths)
    assert all(sum(x * k for x, k in kind) <= 4096 for kind, _ in plan)
    assert sum(n for _, n in plan) <= 1.02 * -(-sum(lengths) // 4096) + 1


def test_fingerprints_follow_the_next_document(spark, docs):
    plain = spark.createDataFrame([(i * 10, prose(300, i)) for i in range(7)] + [(70, None), (80, "é")],
                                  "doc_id long, text string")
    texts = [(r.doc_id, r.text or "") for r in plain.orderBy("doc_id").collect()]
    got = {r.doc_id: r for r in phrases.edit_likeness(plain).collect()}
    for k, (i, text) in enumerate(texts):
        following = texts[(k + 1) % len(texts)][1]
        edited = text[:len(text) - len(text) // 2] + following[:len(text) // 2]
        assert got[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert got[i].edited_fingerprint == phrases.fingerprint(edited).tobytes().hex()
        assert 0 <= got[i].near_next <= 1
    assert phrases.edit_likeness(docs).count() == len(ODD)


def shingles(text):
    words = re.findall("[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_near_duplicates_equal_all_pairs(spark, monkeypatch):
    rng = np.random.default_rng(4)
    vocabulary = [f"w{i}" for i in range(400)]
    rows, base = [], list(rng.choice(vocabulary, 120))
    for i in range(120):  # a chain of edits: neighbours are alike, the ends are not
        base[int(rng.integers(120))] = "new"
        rows.append((1000 - i, " ".join(base)))
    rows += [(i, " ".join(rng.choice(vocabulary, 60))) for i in range(30)]
    rows += [(30, rows[-1][1].upper()), (31, ""), (32, None), (33, "two words"), (34, "Two  words")]
    sets = {i: shingles(t) for i, t in rows}
    part = {i: i for i in sets}
    for a, b in combinations(sets, 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]) and part[a] != part[b]:
            low, high = sorted((part[a], part[b]))
            part = {k: low if v == high else v for k, v in part.items()}
    table = spark.createDataFrame(rows, "doc_id long, text string")
    for block in (4000, 50):
        monkeypatch.setattr(near_dedup, "BLOCK", block)
        got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_dedup.near_duplicates(table, 0.85).collect()}
        assert got == {i: (len(sets[i]), part[i]) for i in sets}


def test_filters_tell_rows_apart_that_share_an_id(spark):
    near, other = prose(300, 5), prose(300, 6)
    rows = [(5, near), (5, other), (9, near + " the"), (9, near + " the"), (None, other), (None, None), (7, ""), (3, near)]
    table = spark.createDataFrame([(i, t, "a", k) for k, (i, t) in enumerate(rows)], "doc_id long, text string, _id string, row int")
    kept = exact_dedup.without_exact_duplicates(table)
    assert kept.columns == table.columns
    assert sorted(((r.doc_id, r.text) for r in kept.collect()), key=str) == sorted(
        [(5, near), (5, other), (9, near + " the"), (7, "")], key=str)
    kept = near_dedup.without_near_duplicates(table)
    assert kept.columns == table.columns
    assert sorted(((r.doc_id, r.text) for r in kept.collect()), key=str) == sorted(
        [(3, near), (5, other), (None, None), (7, "")], key=str)


@pytest.mark.parametrize("prepare", [lambda links: links, components.flat_links])
def test_components_of_a_long_path_and_a_star(spark, prepare):
    path = [(i, i + 1) for i in range(40)]
    star = [(100, 100 + i) for i in range(1, 60)]
    got = components.connected_components(prepare(
        spark.createDataFrame(path + star + [(7, 7)], "a long, b long"))).collect()
    assert {r.node: r.component for r in got} == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 160)}
    assert len(got) == 101


def test_exact_duplicates_keep_the_largest_id(spark, docs):
    rows = [(i, "copy") for i in range(50)] + [(i + 100, f"text {i % 7}") for i in range(30)] + [(200, None), (201, "")]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in exact_dedup.exact_duplicates(table).collect()}
    for i, t in rows:
        same = [j for j, u in rows if (u or "") == (t or "")]
        assert got[i] == (max(same), len(same), i == max(same))
    kept = exact_dedup.without_exact_duplicates(docs)
    assert kept.columns == docs.columns and kept.count() == len({t or "" for _, t in ODD})


def test_quality_drops_abuse_and_keeps_a_single_mention(spark):
    # Made up for the test.
    rows = [(k, prose(200, k)) for k in range(300)]
    abuse = [(1000 + k, prose(60, k) + " You stupid clown, you worthless idiot. " + prose(60, k)) for k in range(30)]
    mention = [(2000, prose(100, 1) + " The clown waved. " + prose(100, 2))]
    table = spark.createDataFrame(rows + abuse + mention, "doc_id long, text string")
    kept = {r.doc_id for r in quality.good_documents(table).collect()}
    assert kept == {i for i, _ in rows + mention}


def test_quality_keeps_prose_and_drops_noise(spark, docs):
    good = [(i, prose(150, i)) for i in range(200)]
    bad = [(500 + i, " ".join(f"{w}###" for w in prose(80, i).split())) for i in range(15)]
    bad += [(600 + i, f"{WORDS[i]} " * 90) for i in range(15)]
    table = spark.createDataFrame(good + bad, "doc_id long, text string")
    got = {r.doc_id for r in quality.score_quality(table).filter("kept").collect()}
    assert got == {i for i, _ in good}
    assert {r.doc_id for r in quality.good_documents(table).collect()} == got
    assert quality.score_quality(docs).count() == len(ODD)


def test_repeated_lines_keep_the_first(spark, docs):
    line = prose(40, 3)
    edited = line[:-8] + "changed."
    table = spark.createDataFrame([(1, f"{line}\n\nalone one"), (2, f"other words entirely\n{edited}"), (3, line)],
                                  "doc_id long, text string")
    got = {(r.doc_id, r.line_no): r.kept for r in line_dedup.repeated_lines(table).collect()}
    assert got == {(1, 0): True, (1, 2): True, (2, 0): True, (2, 1): False, (3, 0): False}
    assert line_dedup.repeated_lines(docs).filter("doc_id = 8").count() == 1


def test_lines_without_spaces_are_compared_to_their_end(spark):
    signs = "".join(map(chr, np.random.default_rng(4).integers(0x4E00, 0x9000, 400)))
    lines = ["https://www.example.com/kiln", "https://www.example.org/a-long-winter", signs[:12] + signs[100:150],
             signs[:12] + signs[200:250], signs[250:390], "x" + signs[251:390], "short", "shore"]
    table = spark.createDataFrame([(1, "\n".join(lines))], "doc_id long, text string")
    kept = {r.line_no: r.kept for r in line_dedup.repeated_lines(table).collect()}
    assert kept == {i: i != 5 for i in range(len(lines))}


def test_every_two_lines_of_a_bucket_are_compared(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "BLOCK", 7)
    monkeypatch.setattr(line_dedup, "_bands", lambda lines: lines.select("id", F.lit(1).alias("band")).distinct())
    rng, lines = np.random.default_rng(6), []
    for _ in range(60):  # one template with a few of its words changed, which is similar to some others only
        words = prose(60, 2).split()
        for at in rng.choice(60, rng.integers(1, 4), replace=False):
            words[at] = f"w{rng.integers(1000)}"
        lines.append(" ".join(words))
    sets = [{s[i:i + 12] for i in range(len(s) - 11)} for s in lines]
    of = list(range(len(lines)))
    for i, j in combinations(of[:], 2):
        if len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j]):
            of = [min(of[i], of[j]) if k in (of[i], of[j]) else k for k in of]
    assert 5 < len(set(of)) < 55
    table = spark.createDataFrame([(1, "\n".join(lines))], "doc_id long, text string")
    kept = {r.line_no for r in line_dedup.repeated_lines(table).collect() if r.kept}
    assert kept == set(of)


def test_near_copies_are_compared_with_several_lines(spark):
    copies = [prose(60, 2)[:-1] + f" {i}." for i in range(40)]
    lines = spark.createDataFrame(list(enumerate(copies)), "id long, line string")
    members = line_dedup._members(line_dedup._bands(lines)).collect()
    of = {m.band: set() for m in members}
    for m in members:
        of[m.band].add((m.id, m.drawn))
    assert all(len({drawn for _, drawn in rows}) == 1 and (drawn, drawn) in rows
               for rows in of.values() for _, drawn in rows)
    assert len({m.drawn for m in members}) > 3


def test_unlike_lines_of_a_bucket_are_told_apart_by_their_marks(spark):
    line, other = prose(60, 3), prose(60, 4)
    rows = [(1, line), (2, line[:-9] + "changed."), (3, other), (4, other + " more"), (5, "a" * 500), (6, "short")]
    texts = spark.createDataFrame(rows, "id long, line string")
    marks = line_dedup._marks(line_dedup._sets(texts))
    apart = texts.select(F.lit(1).alias("band"), "id", F.col("id").alias("part"), F.lit(6).alias("n"))
    pairs = line_dedup._pairs_between_parts(apart, marks, 0.8)
    assert {tuple(r) for r in pairs.collect()} == {(1, 2), (3, 4)}


PERSONAL = "Write to é.jo.x_1@mail.example.com, a@b.c_d@e.org or call +49 (170) 555-0199. " \
           "Card 4111 1111 1111 1111, not 4111 1111 1111 1112; host 10.0.0.255, not 10.0.0.256 or 1.2.3."


def test_personal_data_is_found_by_position_and_hidden(spark, docs):
    rows = [(1, PERSONAL), (2, "nothing to see"), (3, None), (4, "1" * 20_000 + "@"), (5, PERSONAL)]
    table = spark.createDataFrame([(i, t, "s", 1) for i, t in rows], SCHEMA)
    got = {r.doc_id: r for r in pii.find_personal_data(table).collect()}
    spans = [(k, int(a), int(b)) for k, a, b in (s.split(":") for s in got[1].spans.split(","))]
    texts = [(k, PERSONAL[a:b]) for k, a, b in spans]
    assert texts == [("email", ".jo.x_1@mail.example.com"), ("email", "a@b.c"), ("email", "_d@e.org"),
                     ("phone", "+49 (170) 555-0199"), ("card", "4111 1111 1111 1111"), ("ip", "10.0.0.255")]
    assert (got[1].n_email, got[1].n_ip, got[1].n_card, got[1].n_phone) == (3, 1, 1, 1)
    assert got[3].spans == got[2].spans == got[4].spans == ""
    clean = {r.doc_id: r.text for r in pii.redact(table).collect()}
    assert clean[1].startswith("Write to é[EMAIL], [EMAIL][EMAIL] or call [PHONE]. Card [CARD], not 4111")
    assert clean[2] == "nothing to see" and clean[3] is None
    assert pii.find_personal_data(docs).count() == len(ODD)


def test_all_proposals_train_the_selector(spark):
    # Made-up proposals, of which only those with the greatest hashes are valid.
    rows = spark.range(60_000).selectExpr("id as row", "'secret' as kind", "0L as start")
    rows = rows.withColumn("valid", F.xxhash64("row", "kind", "start") > 1 << 62)
    found = rows.select("*", *(F.col("valid").cast("int").alias(name) for name in pii.FEATURES))
    model, threshold = pii.train_selector(found)
    assert threshold >= 0.5 and pii.select_spans(found.withColumn("end", F.lit(20)).drop("kind_no").withColumn(
        "kind_no", F.col("valid").cast("int")), (model, threshold)).count() == found.filter("valid").count()


def test_no_proposal_is_held_back_from_the_trees(spark):
    # Made-up proposals. One feature marks most valid ones; another marks some, all in one quarter by hash.
    rare = F.col("valid") & (F.pmod(F.xxhash64("row", "kind", "start"), F.lit(4)) == 0) & (F.col("row") % 7 == 0)
    rows = (spark.range(8_000).selectExpr("id as row", "'secret' as kind", "0L as start", "id % 10 > 4 as valid")
            .withColumn("rare", rare))
    own = {pii.FEATURES[0]: F.col("rare").cast("int"), pii.FEATURES[1]: (F.col("valid") & ~F.col("rare")).cast("int")}
    found = rows.select("*", *(own.get(name, F.lit(0)).alias(name) for name in pii.FEATURES))
    model, _ = pii.train_selector(found)
    assert pii._chance(model, found).filter("valid != (chance > 0.5)").count() == 0


def test_language_of_unseen_texts(spark, docs):
    sounds = {"aa": "kala tasa mata nala", "bb": "shtrum grolk vreshk", "cc": "ειναι και στο απο"}
    rng = np.random.default_rng(5)
    rows = [(i, " ".join(rng.choice(sounds[k].split(), 30)), k) for i in range(90) for k in [sorted(sounds)[i % 3]]]
    table = spark.createDataFrame([*rows, (900, None, "aa"), (901, "123 !", None)], "doc_id long, text string, lang string")
    model = language.train_language_model(table.filter("doc_id < 60"))
    got = {r.doc_id: r.lang_pred for r in language.predict_languages(table, model).collect()}
    assert all(got[i] == k for i, _, k in rows) and got[900] == got[901] == "und"
    assert language.predict_languages(docs, model).count() == len(ODD)


def test_a_rare_language_is_known(spark):
    sounds = [("aa", "kala tasa mata nala", 600), ("bb", "shtrum grolk vreshk", 300), ("cc", "ειναι και στο απο", 2)]
    rng = np.random.default_rng(5)
    rows = [(i, " ".join(rng.choice(words.split(), 30)), lang) for lang, words, n in sounds for i in range(n)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.train_language_model(table, sample=30)
    rare = language.predict_languages(table.filter("lang = 'cc'"), model).collect()
    assert [r.lang_pred for r in rare] == ["cc", "cc"]


def test_only_letters_count_beyond_the_first_plane():
    assert language.gram_counts("\U0001F600 12 \U0001F680!") is None
    assert language.letters("\U0001F600\U00010400\U00020000").tolist() == [0, 0x10428, 0x20000]


def test_empty_tables(spark, nothing):
    path = tokens.default_tokenizer()
    manifest = token_files.write_token_files(nothing, work_dir(spark, "test-empty"), path)
    assert token_files.read_token_files(spark, manifest).count() == 0
    for result in (packing.pack(nothing, path), phrases.edit_likeness(nothing), near_dedup.near_duplicates(nothing),
                   bpe.encode_documents(nothing, path), exact_dedup.exact_duplicates(nothing),
                   quality.score_quality(nothing), quality.good_documents(nothing), line_dedup.repeated_lines(nothing),
                   pii.find_personal_data(nothing), pii.redact(nothing), language.predict_languages(nothing, None)):
        assert result.count() == 0
    assert language.train_language_model(nothing.withColumn("lang", F.lit("aa"))) is None
