"""The alignment of two tokenizers against a loop over every pair of tokens."""

import hashlib
import os
from collections import Counter

import pytest

from gatehouse.llm import token_links as L
from gatehouse.llm.queries import tokenizer_file

TEXTS = [
    "Hello world, token-level alignment!",
    "Hello world, token-level alignment!",
    "  naïve café\n\tdéjà-vu 12345 ünïcödé",
    "<|endoftext|> and </s> are plain text here",
    "word " * 40,
    "日本語 and emoji 😀",
    "a ▁ sign that only one side keeps",
    "x" * 3000 + " " * 5000 + "y",
    " leading, double  and trailing spaces ",
    "tabs\t and\n lines \n\n with spaces",
    " ",
    "",
    None,
]


def by_loop(texts):
    a_side, b_side = L.ByteLevel(tokenizer_file("byte_bpe_50k.json").decode()), L.Pieces(tokenizer_file("piece_bpe_32k.model"))
    found = []
    for text in texts:
        sides = []
        if text:
            a = a_side.library.encode(" " + text, add_special_tokens=False).ids
            b = b_side.library.encode(text)
            if b"".join(a_side.bytes[i] for i in a) == b"".join(b_side.bytes[i] for i in b) == (" " + text).encode():
                sides = [(a, a_side.bytes), (b, b_side.bytes)]
        tokens = []
        for ids, names in sides:
            at, own = 0, []
            for i in ids:
                own.append((at, at + len(names[i]), i))
                at += len(names[i])
            tokens.append(own)
        a, b = tokens or ([], [])
        cuts = [0, *sorted({e for _, e, _ in a} & {e for _, e, _ in b})]
        groups = ";".join(
            "|".join(",".join(str(i) for s, e, i in side if lo <= s and e <= hi) for side in (a, b)) for lo, hi in zip(cuts, cuts[1:])
        )
        links = [(i, j) for s, e, i in a for t, f, j in b if s < f and t < e]
        found.append((len(a), len(b), len(cuts) - 1, links, groups))
    counts = Counter(link for f in found for link in f[3])
    best = {}
    for (_, j), n in counts.items():
        best[j] = max(n, best.get(j, 0))
    return [
        (n_a, n_b, n, len(links), sum(counts[x] == best[x[1]] for x in links), sum(counts[x] for x in links), groups)
        for n_a, n_b, n, links, groups in found
    ]


@pytest.mark.parametrize("frequent", [1_000_000, 20])
def test_links_match_a_loop_over_all_pairs(spark, monkeypatch, frequent):
    monkeypatch.setattr(L, "FREQUENT", frequent)
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(TEXTS)], "doc_id long, text string, pairs int")
    names = tokenizer_file("byte_bpe_50k.json").decode(), tokenizer_file("piece_bpe_32k.model")
    rows = sorted(L.align_tokenizers(docs, *names, with_groups=True).collect())
    want = by_loop(TEXTS)
    assert [(r.n_a, r.n_b, r.n_groups, r.n_links, r.n_best, r.count_sum, r.groups) for r in rows] == want
    assert [r.groups_sha256 for r in rows] == [hashlib.sha256(w[-1].encode()).hexdigest() if w[-1] else "" for w in want]
    assert want[6][0] == 0 and os.environ["TOKENIZER_DIR"]


def test_no_documents_and_null_ids(spark):
    names = tokenizer_file("byte_bpe_50k.json").decode(), tokenizer_file("piece_bpe_32k.model")
    assert L.align_tokenizers(spark.createDataFrame([], "doc_id long, text string"), *names).collect() == []
    twice = spark.createDataFrame([(None, "one two"), (None, "one two")], "doc_id long, text string")
    assert [(r.doc_id, r.n_links, r.count_sum) for r in L.align_tokenizers(twice, *names).collect()] == [(None, 2, 4)] * 2


def test_a_worker_keeps_one_aligner_and_may_learn_words_in_parts(monkeypatch):
    definition, model = tokenizer_file("byte_bpe_50k.json").decode(), tokenizer_file("piece_bpe_32k.model")
    aligner = L._aligner(definition, model)
    # The same tokenizers read anew, as another job gets them.
    assert L._aligner(tokenizer_file("byte_bpe_50k.json").decode(), tokenizer_file("piece_bpe_32k.model")) is aligner
    texts = [text or "" for text in TEXTS]
    expected = aligner.links(texts, True)
    aligner.clear()
    monkeypatch.setattr(L, "TOGETHER", 2)
    assert aligner.links(texts, True).equals(expected)
    aligner.clear()
