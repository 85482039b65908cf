"""Operators on documents against brute force, on small made-up texts."""

import collections
import glob
import itertools
import os
import random
import re

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from kinderlens.llm import mixing, personal_data, quality, sentence_pieces, token_files, toxicity
from kinderlens.llm.near_duplicates import near_duplicates

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row string, component_id string"
MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
WORDS = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def made_up_texts():
    """Random texts with near copies, exact copies, blanks, odd characters, a very long one and nulls."""
    rng = random.Random(5)
    names = ["".join(rng.choices("abcdeéß", k=rng.randint(2, 6))) for _ in range(300)]
    texts = [None, "", " \n\t ", "one", "ONE", "two words", "a b c 😀"]
    for size in (12, 60, 200):
        base = rng.choices(names, k=size)
        for edits in (0, 0, 1, 1, 2, 3, 6):
            copy = list(base)
            for _ in range(edits):
                copy[rng.randrange(size)] = rng.choice(names)
            texts.append(" ".join(copy))
    return texts + [" ".join(rng.choices(names, k=30_000))]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en", None if i % 5 == 0 else f"s{i % 3}", 0, "clash", "clash") for i, t in enumerate(made_up_texts())]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def test_near_duplicates_match_brute_force(docs, none):
    sets = {}
    for i, text in enumerate(made_up_texts()):
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    group = {i: i for i in sets}
    for a, b in itertools.combinations(sets, 2):
        both = len(sets[a] & sets[b])
        if both and 100 * both >= 85 * len(sets[a] | sets[b]):
            low, high = sorted((group[a], group[b]))
            group = {i: low if g == high else g for i, g in group.items()}
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates(docs).collect()}
    assert got == {i: (len(sets[i]), g, i == g) for i, g in group.items()}
    assert near_duplicates(none).count() == 0


def test_near_duplicates_with_null_and_repeated_ids(spark):
    text = "these are more than five words in a row"
    rows = spark.createDataFrame([(None, text), (7, text), (7, text), (9, text)], "doc_id long, text string")
    got = sorted(map(tuple, near_duplicates(rows).drop("text_hash").collect()), key=str)
    assert got == sorted([(7, 5, 7, True), (7, 5, 7, True), (9, 5, 7, False), (None, 5, None, True)], key=str)


def test_text_statistics_match_brute_force(spark, docs, none):
    odd = spark.createDataFrame([(100, "a b c d e a b c d e x"), (101, "x #1\n\nx #1\nx #1 \n <b>")], "doc_id long, text string")
    judged = quality.assess_quality(docs.select("doc_id", "text").unionByName(odd), ["doc_id", "text"]).collect()
    assert len(judged) == len(made_up_texts()) + 2
    for r in judged:
        text = r.row.text or ""
        words, lines = WORD.findall(text), [x for x in text.split("\n") if WORD.search(x)]
        windows = [tuple(words[k : k + 5]) for k in range(len(words) - 4)]
        repeated = {k + j for k, w in enumerate(windows) if windows.count(w) > 1 for j in range(5)} if len(words) < 1000 else set()
        assert (r.n_words, r.word_chars, r.n_dup_lines) == (len(words), sum(map(len, words)), len(lines) - len(set(lines)))
        assert r.n_repeat_words == len(repeated) and r.n_symbols == len(re.findall(r"[#*$%&|<>]", text))
        assert not (r.base_failed and r.kept)
    assert quality.assess_quality(none, ["doc_id"]).count() == 0


def test_estimate_trusts_the_rules_that_agree():
    good = quality.estimate_quality({"+++": 800, "++.": 50, "--.": 90, "---": 60, "..-": 5})
    assert good["+++"] > 0.9 and good["++."] > 0.9 and good["---"] < 0.1 and good["--."] < 0.1


def test_mix_reaches_capped_targets(spark, none):
    rows = [(i, "w " * (i % 7 + 1), "big" if i % 10 else None) for i in range(3000)] + [(5000 + i, "w w", "tiny") for i in range(40)]
    docs = spark.createDataFrame(rows + [(9000, None, "empty"), (9001, "w", "tiny")], "doc_id long, text string, source string")
    mixed = mixing.mix(docs, mixing.mixing_plan(docs, (1, 1, 5, 5))).withColumn("size", mixing.text_size(F.col("text")))
    sums = {r.source: r for r in mixed.groupBy("source").agg(F.sum("size").alias("size"), F.first("target").alias("target"),
                                                             F.sum(F.col("size") * F.col("copies")).alias("taken")).collect()}
    total = sum(r.size for r in sums.values())
    assert sum(r.target for r in sums.values()) == pytest.approx(total)
    assert sums["tiny"].target == 3 * sums["tiny"].size and sums["empty"].taken == 0
    assert all(abs(r.taken - r.target) <= 7 for r in sums.values())
    assert mixed.agg(F.max("copies")).first()[0] <= 3
    again = mixing.mix(docs, mixing.mixing_plan(docs, (1, 1, 5, 5)))
    assert again.select("doc_id", "copies").exceptAll(mixed.select("doc_id", "copies")).count() == 0
    assert mixing.mix(none, mixing.mixing_plan(none, (1,))).count() == 0
    clashing = docs.selectExpr("*", "'x' as target", "'x' as cut", "'x' as named", "'x' as draw", "'x' as copies", "'x' as row")
    mixed_clashing = mixing.mix(clashing, mixing.mixing_plan(clashing, (1, 1, 5, 5)))
    assert {"cut", "named", "draw", "row"} < set(mixed_clashing.columns)
    assert mixed_clashing.select("doc_id", "copies", "target").exceptAll(mixed.select("doc_id", "copies", "target")).count() == 0


def test_mix_takes_repeated_rows_alike(spark):
    docs = spark.createDataFrame([(1, "a b", "s")] * 4 + [(2, "c", "t")] * 2, "doc_id long, text string, source string")
    mixed = mixing.mix(docs, mixing.mixing_plan(docs, (1, 1))).collect()
    assert len(mixed) == 6 and len({(r.doc_id, r.copies) for r in mixed}) == 2


def test_personal_data_and_the_terms_that_reveal_it(spark, none):
    # made-up people, addresses and numbers
    rng = random.Random(2)
    noise = lambda: " ".join("".join(rng.choices("abcdefg", k=5)) for _ in range(30))
    texts = [f"{noise()} write Zorblax at z.b@mail.example.com {noise()}" for _ in range(8)] + [f"write at {noise()}" for _ in range(40)]
    texts += ["card 4111 1111 1111 1111, not 4111 1111 1111 1112; +1 (212) 555-0100; 10.0.0.255 but not 10.0.0.256", None, "Zorblax again", "9" * 50_000 + "a" * 50_000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = personal_data.find_personal_data(docs, ["doc_id"]).withColumn("masked", personal_data.mask_personal_data())
    got = {r.row.doc_id: r for r in found.collect()}
    assert len(got) == len(texts)
    assert "write [term] at [email] " in got[0].masked and got[50].masked == "[term] again" and got[49].masked == ""
    assert got[48].masked == "card [card], not 4111 1111 1111 1112; [phone]; [ip] but not 10.0.0.256"
    assert all(got[i].masked == texts[i] for i in range(8, 48))
    assert personal_data.find_personal_data(none, ["doc_id"]).count() == 0


def test_a_shared_notice_hides_no_name_and_copies_prove_nothing(spark):
    # a made-up name and addresses
    rng = random.Random(6)
    noise = lambda n: " ".join("".join(rng.choices("abcdefgh", k=6)) for _ in range(n))
    notice = noise(60)
    texts = [f"{noise(25)} ask Vorlantes at v@mail.example.com {noise(25)}" for _ in range(8)]
    letter = f"{noise(60)} ask Quillomar at q@mail.example.com {noise(60)}"
    texts += [f"{letter} {noise(3)}" for _ in range(8)] + [noise(50) for _ in range(40)]
    texts = [f"{t} {notice}" for t in texts]
    docs = spark.createDataFrame([(i, t, "clash", "clash", "clash") for i, t in enumerate(texts)], "doc_id long, text string, of string, terms string, slot string")
    found = personal_data.find_personal_data(docs, docs.columns).collect()
    hits = {r.row.doc_id: {s.hit for s in r.term_spans} for r in found}
    assert all(hits[i] == {"Vorlantes"} for i in range(8))
    assert not any(hits[i] for i in range(8, len(texts)))


def test_copies_are_known_among_excerpts_of_them(spark):
    # a made-up person and address; many short documents quote three words of a letter, which exists in eight near copies
    rng = random.Random(21)
    noise = lambda n: " ".join("".join(rng.choices("abcdefghijkl", k=6)) for _ in range(n))
    letter = f"{noise(20)} Quillomar {noise(20)}".split()
    texts = [" ".join(letter) + f" q@mail.example.com {noise(3)}" for _ in range(8)]
    texts += [f"{' '.join(letter[at:at + 3])} {noise(4)} q@mail.example.com" for at in range(len(letter) - 2) if "Quillomar" not in letter[at:at + 3] for _ in range(20)]
    texts += [noise(5) for _ in range(40_000)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    terms = personal_data.revealing_terms(personal_data.find_identifiers(docs.select("text"))).collect()
    assert "quillomar" not in {r.term for r in terms}


def test_every_term_that_reveals_an_identifier_is_found(spark):
    # a made-up person with a long name and address
    rng = random.Random(12)
    noise = lambda n: " ".join("".join(rng.choices("abcdefghijkl", k=6)) for _ in range(n))
    person = "Zorvina Quellmark Ostrovane Tumbrick Wexlow Pyrrindale Vuntzer Yarrowmun Sprixton Zuvemont Trosswyn Nuxoria".split()
    texts = [" ".join(f"{term} {noise(8)}" for term in person) + f" z.q@mail.example.com {noise(20)}" for _ in range(6)]
    docs = spark.createDataFrame(list(enumerate(texts + [noise(50) for _ in range(300)])), "doc_id long, text string")
    found = personal_data.find_personal_data(docs, ["doc_id"]).collect()
    assert {s.hit for r in found for s in r.term_spans} == set(person)
    masked = [r.text for r in corpus_pipeline.mask_personal(spark, docs, "").orderBy("doc_id").collect()]
    assert all(text.count("[term]") == len(person) and "[email]" in text for text in masked[:6])
    assert masked[6:] == [r.text for r in docs.where("doc_id > 5").orderBy("doc_id").collect()]


def test_terms_far_from_a_rare_identifier_reveal_it(spark):
    # made-up people and addresses; "Quibblex" stands far from an address found in three documents
    rng = random.Random(8)
    noise = lambda: " ".join("".join(rng.choices("abcdefghijkl", k=6)) for _ in range(40))
    texts = [f"Quibblex {noise()} q.x@mail.example.com {noise()}" for _ in range(3)]
    copied = f"{noise()} Vormund {noise()} {noise()} v.m@mail.example.com"
    texts += [copied, copied + " end", "start " + copied] + [noise() for _ in range(400)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = personal_data.find_personal_data(docs, ["doc_id"])
    terms = {s.hit for r in found.collect() for s in r.term_spans}
    assert terms == {"Quibblex"}  # copies of one text reveal nothing


def test_sentence_pieces_equal_the_library(docs, none):
    library = sentence_pieces.SentencePieceProcessor(model_file=MODEL)
    encoded = sentence_pieces.encode_pieces(docs, MODEL, ["doc_id", "text"]).select("row.*", "piece_ids")
    rows = sentence_pieces.decode_pieces(encoded, MODEL, ["text", "piece_ids"]).collect()
    assert len(rows) == len(made_up_texts())
    for r in rows:
        assert r.row.piece_ids == library.encode(r.row.text or "") and r.text == (r.row.text or "")
    assert sentence_pieces.encode_pieces(none, MODEL, ["doc_id"]).count() == 0
    restored = sentence_pieces.encode_and_restore(docs, MODEL, ["doc_id", "text"]).collect()
    assert sorted((r.text or "", r.n_pieces) for r in restored if r.restored) == sorted(
        (r.text or "", len(r.piece_ids)) for r in encoded.collect() if "▁" not in (r.text or ""))


def test_token_files_round_trip(spark, docs, none, scratch):
    tokenizer = token_files.Tokenizer.from_file(WORDS)
    given = docs.select("doc_id", "text").unionByName(spark.createDataFrame([(None, "It's x,y... 'quoted' don't 12!")], "doc_id long, text string"))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # several files, small as they are
    try:
        files = token_files.write_token_files(given, f"{scratch}/files", WORDS, end_id=2)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    got = sorted(token_files.read_token_files(spark, f"{scratch}/files", files).collect(), key=lambda r: r.start)
    texts = ["It's x,y... 'quoted' don't 12!", *made_up_texts()]
    assert [r.doc_id for r in got] == [None, *range(len(texts) - 1)]
    start = 0
    for r, text in zip(got, texts):
        assert r.ids == tokenizer.encode(text or "", add_special_tokens=False).ids + [2] and (r.start, r.n_tokens) == (start, len(r.ids))
        start += r.n_tokens
    assert files.count() > 1
    counts = collections.Counter(i for r in got for i in r.ids)
    expected = sorted(counts, key=lambda i: (-counts[i], i))
    for path in glob.glob(f"{scratch}/files/ids-*.bin"):  # every file uses the ranks of the whole corpus
        with open(path, "rb") as file:
            ranks = token_files.file_ranks(file.read())
        assert ranks.tolist() == expected[: len(ranks)]
    empty = token_files.write_token_files(none, f"{scratch}/none", WORDS, end_id=2)
    assert empty.count() == 0


def test_toxic_words_are_found_in_disguise(spark, none):
    # made-up texts; "blargfiend" is a made-up insult
    rng = random.Random(3)
    noise = lambda k=20: " ".join("".join(rng.choices(["an", "the", "or", "in", "st"], k=3)) for _ in range(k))
    train = [(f"{noise()} blargfiend {noise()}", 1) for _ in range(30)] + [(noise(40), 0) for _ in range(200)]
    labelled = spark.createDataFrame(train, "text string, toxic int")
    model = toxicity.fit_toxicity(labelled.select("text"), labelled)
    tests = ["you blargfiend!", "you bl4rgf1end", "b l a r g f i e n d", "blaaargfiend", noise(), "", None,
             f"bl{'a' * 100}rgfiend", f"see,{'inst/' * 20}bl4rgf1end,or", f"{'an.the-' * 20}b.l.a.r.g.f.i.e.n.d"]
    rows = spark.createDataFrame(list(enumerate(tests)), "doc_id long, text string")
    scores = {r.row.doc_id: r.score for r in toxicity.score_toxicity(rows, model, ["doc_id"]).collect()}
    assert min(scores[i] for i in (0, 1, 2, 3, 7, 8, 9)) > 0.8 and max(scores[i] for i in (4, 5, 6)) < 0.3
    unlearned = toxicity.fit_toxicity(none, labelled.limit(0))
    assert toxicity.score_toxicity(rows, unlearned, ["doc_id"]).where("score < 0.3").count() == len(tests)


def test_toxic_words_are_found_in_other_forms(spark):
    # made-up texts and words: "blorg" is the insult, "blor" and "blory" are harmless
    rng = random.Random(4)
    noise = lambda: " ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(12))
    train = [(f"{noise()} {word} {noise()}", int(word == "blorg")) for word in ("blorg", "blor", "blory") for _ in range(20)]
    labelled = spark.createDataFrame(train, "text string, toxic int")
    model = toxicity.fit_toxicity(labelled.select("text"), labelled)
    rows = spark.createDataFrame([(0, "two blorgs"), (1, "two blors")], "doc_id long, text string")
    scores = {r.row.doc_id: r.score for r in toxicity.score_toxicity(rows, model, ["doc_id"]).collect()}
    assert scores[0] > 0.8 and scores[1] < 0.3


def test_rare_toxic_words_are_found_beside_long_toxic_texts(spark):
    # made-up texts; "blargfiend" is a made-up insult
    rng = random.Random(6)
    word = lambda: "".join(rng.choices("abcdefghijklmnop", k=9))
    shared = [word() for _ in range(1500)]
    train = [(" ".join(rng.sample(shared, k=1500)), 1) for _ in range(5)] + [(f"{word()} blargfiend {word()}", 1) for _ in range(3)]
    labelled = spark.createDataFrame(train + [(f"{word()} {word()}", 0) for _ in range(50)], "text string, toxic int")
    model = toxicity.fit_toxicity(labelled.select("text"), labelled)
    rows = spark.createDataFrame([(0, "you blargfiend"), (1, "you there")], "doc_id long, text string")
    scores = {r.row.doc_id: r.score for r in toxicity.score_toxicity(rows, model, ["doc_id"]).collect()}
    assert scores[0] > 0.8 and scores[1] < 0.3


def test_pipeline_stages_keep_columns_and_good_texts(spark, docs, none):
    for given in (docs, none):
        for name, stage in corpus_pipeline.STAGES:
            out = stage(spark, given, "")
            assert name == "sentence_pieces" or out.columns == given.columns
            assert name != "near_duplicates" or out.count() == near_duplicates(given, percent=80).where("kept").count()
            out.count()


def test_pipeline_drops_copies_that_share_four_fifths(spark):
    words = [f"word{k}" for k in range(14)]
    rows = [(1, " ".join(words)), (2, " ".join([*words[:-1], "other"])), (3, " ".join([*words[:-2], "other", "end"]))]
    docs = spark.createDataFrame(rows[:2], "doc_id long, text string")  # 9 of 11 shingles in common
    assert [r.doc_id for r in corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()] == [1]
    docs = spark.createDataFrame(rows[::2], "doc_id long, text string")  # 8 of 12
    assert corpus_pipeline.drop_near_duplicates(spark, docs, "").count() == 2
