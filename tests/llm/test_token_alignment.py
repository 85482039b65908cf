"""Token alignment against a plain version that uses both libraries directly."""

import hashlib
import os
import random
from collections import Counter, defaultdict
from functools import partial

import sentencepiece
from tokenizers import Tokenizer

from kinderlens.llm import queries, token_alignment
from kinderlens.llm.token_alignment import align_tokens

FILES = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
SCHEMA = "doc_id long, text string, n_a string, pair string"


def byte_of():
    """Bytes that print stand for themselves in a byte-level vocabulary, the others come after 255."""
    table, spare = {}, 256
    for b in range(256):
        if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174:
            table[chr(b)] = b
        else:
            table[chr(spare)], spare = b, spare + 1
    return table


def expected(texts):
    one, two, table = Tokenizer.from_file(FILES[0]), sentencepiece.SentencePieceProcessor(model_file=FILES[1]), byte_of()
    one.encode_special_tokens = True
    found, documents = [], Counter()
    for text in texts:
        groups, links = [], Counter()
        if text:
            a, b = one.encode(" " + text, add_special_tokens=False).ids, two.encode(text)
            bytes_a = [bytes(table[c] for c in one.id_to_token(i)) for i in a]
            bytes_b = [bytes([int(two.id_to_piece(i)[3:5], 16)]) if two.is_byte(i) else two.id_to_piece(i).replace("▁", " ").encode() for i in b]
            if b"".join(bytes_a) == b"".join(bytes_b) == b" " + text.encode():
                ends_a, ends_b = ({sum(map(len, side[: k + 1])): k + 1 for k in range(len(side))} for side in (bytes_a, bytes_b))
                x = y = 0
                for end in sorted(ends_a.keys() & ends_b.keys()):
                    groups.append((a[x : ends_a[end]], b[y : ends_b[end]]))
                    x, y = ends_a[end], ends_b[end]
        for left, right in groups:
            links.update((i, j) for i in left for j in right)
        documents.update(links.keys())
        found.append((groups, links))
    best = defaultdict(int)
    for (i, _), n in documents.items():
        best[i] = max(best[i], n)
    for groups, links in found:
        written = ";".join(f"{','.join(map(str, left))}|{','.join(map(str, right))}" for left, right in groups)
        yield (sum(len(g[0]) for g in groups), sum(len(g[1]) for g in groups), len(groups), links.total(),
               hashlib.sha256(written.encode()).hexdigest() if groups else "",
               sum(n for pair, n in links.items() if documents[pair] == best[pair[0]]), sum(n * documents[pair] for pair, n in links.items()))


def made_up_texts():
    rng = random.Random(4)
    odd = [None, "", " ", "a", "  two  spaces ", "tab\tand\r\nlines\n\n", "<|endoftext|> is text", "a▁b", "é日本語テキスト 😀😀", "x\x00y",
           "=" * 700 + " -" * 50, "1234567890" * 30, "Ａ ﬁ", "­ x", "pneumonoultramicroscopic" * 20]
    words = ["".join(rng.choices("abcdeéßñ,.", k=rng.randint(1, 9))) for _ in range(200)]
    return odd + [" ".join(rng.choices(words, k=n)) for n in (1, 3, 40, 40, 500)] * 2


def test_alignment_matches_a_plain_version(spark):
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, text, "clash", "clash") for i, text in enumerate(texts)], SCHEMA).repartition(3)
    found = align_tokens(docs, *FILES).orderBy("doc_id").collect()
    assert [tuple(r)[1:] for r in found] == list(expected(texts))


def test_very_long_texts_and_no_rows(spark):
    texts = [" " * 30_000, "word " * 60_000, "a" * 200_000, "word " * 60_000]
    docs = spark.createDataFrame([(None, text) for text in texts], "doc_id long, text string")
    found = align_tokens(docs, *FILES).collect()
    assert len(found) == 4 and max(r.count_sum for r in found) >= 2 * 60_000
    assert align_tokens(docs.where("false"), *FILES).collect() == []


def test_pieces_are_kept_as_one_row_per_text(spark):
    texts = made_up_texts() * 4
    ids = [None, *(2**62 + i for i in range(1, len(texts)))]
    docs = spark.createDataFrame(list(zip(ids, texts)), "doc_id long, text string").coalesce(1)
    rows = docs.mapInArrow(partial(token_alignment._pieces, file_a=FILES[0], file_b=FILES[1]), token_alignment._PIECE).collect()
    assert [r.doc_id for r in rows] == ids
    listed = [pair for r in rows for pair in r.pairs]
    assert len(listed) == len(set(listed)) and max(len(r.pairs) for r in rows) <= len(listed) // len(rows) + 1
    assert {r.doc_id for r in align_tokens(docs, *FILES).collect()} == set(ids)


def test_query_reads_the_documents_table(spark, tmp_path):
    spark.createDataFrame([(7, "some words")], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    assert [tuple(r)[1:] for r in queries.aligned_tokens(spark, str(tmp_path)).collect()] == list(expected(["some words"]))
