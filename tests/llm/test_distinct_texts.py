import random

import pytest

from kinderlens.llm import distinct_texts as module
from kinderlens.llm import near_duplicates, personal_data


def shingles(text):
    words = "".join(c.lower() if c.isascii() else c for c in text).split()
    return {tuple(words[at:at + 3]) for at in range(max(1, len(words) - 2))} if words else set()


def groups(texts, members, percent):
    """Connected components of the members, by comparing all pairs."""
    sets, left, out = {i: shingles(texts[i]) for i in members}, set(members), []
    while left:
        reached, new = set(), {left.pop()}
        while new:
            reached |= new
            at = new.pop()
            near = {i for i in left if 100 * len(sets[at] & sets[i]) >= percent * len(sets[at] | sets[i]) > 0}
            left -= near
            new |= near
        out.append(reached)
    return out


def made_up_texts():
    """Random words: letters in many edited copies, some edited from copies, all above one notice; short and blank texts.
    Only A-Z count as equal to a-z."""
    rng = random.Random(4)
    word = lambda: "".join(rng.choices("abcdeé", k=6))
    notice = " ".join(word() for _ in range(15))
    texts = ["", " \n", "One two", "one TWO", "one"]
    for _ in range(6):
        letter = [word() for _ in range(60)]
        for _ in range(40):
            copy = [word() if rng.random() < 0.03 else w for w in letter]
            text = f"{' '.join(copy)}\n{notice}"
            texts.append(text.upper() if rng.random() < 0.1 else text)
            letter = copy if rng.random() < 0.5 else letter
    return texts + [f"{' '.join(word() for _ in range(20))} {notice}" for _ in range(100)]


@pytest.mark.parametrize("block_texts", [1000, 30])
def test_one_text_of_each_group_stays_per_label(spark, monkeypatch, block_texts):
    monkeypatch.setattr(near_duplicates, "BLOCK_TEXTS", block_texts)
    texts = made_up_texts()
    labels = {0: range(len(texts)), 1: range(0, len(texts), 3), 2: [7]}
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    pairs = spark.createDataFrame([(label, i) for label, ids in labels.items() for i in ids], "label long, doc_id long")
    got = module.distinct_texts(docs, pairs, 50, 3).collect()
    for label, ids in labels.items():
        kept = [r.doc_id for r in got if r.label == label]
        expected = groups(texts, ids, 50)
        assert len(kept) == len(expected)
        assert all(len(group & set(kept)) == 1 for group in expected)


def test_personal_data_needs_no_python_on_executors(spark, monkeypatch):
    # a made-up name and address
    rng = random.Random(3)
    noise = lambda: " ".join("".join(rng.choices("abcdefgh", k=6)) for _ in range(30))
    texts = [f"{noise()} Vorlantes v@mail.example.com {noise()}" for _ in range(6)] + [noise() for _ in range(300)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")

    def refused(*args, **kwargs):
        raise AssertionError("runs Python on executors")

    for name in ("mapInArrow", "mapInPandas"):
        monkeypatch.setattr(type(docs), name, refused)
    found = personal_data.find_personal_data(docs, ["doc_id"]).collect()
    assert {s.hit for r in found for s in r.term_spans} == {"Vorlantes"}


def test_common_terms_are_not_counted_in_all_documents(spark, monkeypatch):
    # made-up names and addresses
    rng = random.Random(9)
    noise = lambda: " ".join("".join(rng.choices("abcdefgh", k=6)) for _ in range(30))
    texts = [f"{noise()} Vorlantes wrote v@mail.example.com {noise()}" for _ in range(6)]
    texts += [f"{noise()} wrote {at}@mail.example.com" for at in range(60)] + [noise() for _ in range(300)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    steps, real = {}, personal_data.stored
    monkeypatch.setattr(personal_data, "stored", lambda df, name: steps.setdefault(name, real(df, name)))
    terms = personal_data.revealing_terms(personal_data.find_identifiers(docs.select("text"))).collect()
    assert {r.term for r in terms} == {r.term for r in steps["together"].collect()} == {"vorlantes"}
