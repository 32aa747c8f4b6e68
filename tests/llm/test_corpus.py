"""Corpus operators against plain loops and against the tokenizers' own libraries, on small made-up texts."""

import math
import os
import random
import re
import time
from collections import Counter
from types import SimpleNamespace

import pyarrow as pa
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from gatehouse.llm import class_model, piece_bpe
from gatehouse.llm.class_model import score_texts
from gatehouse.llm.decontaminate import find_benchmark_passages
from gatehouse.llm.jaccard import join_near_copies
from gatehouse.llm.piece_bpe import PieceVocabulary, encode_and_decode
from gatehouse.llm.queries import URL_RULES, tokenizer_file
from gatehouse.llm.substrings import remove_repeated_passages
from gatehouse.llm.tables import materialised
from gatehouse.llm.token_counts import count_tokens
from gatehouse.llm.tool_calls import call_depths, link_tool_calls
from gatehouse.llm.topk import top_inner_products
from gatehouse.llm.toxicity import score_toxicity, train
from gatehouse.llm.url_filter import judge_urls
from gatehouse.session import checkpoint_root

SPACE = re.compile(r"[^\x20\x09-\x0D]+")
ODD = [None, "", "  ", "A b", "a B", "é " * 50, "<|endoftext|> a<|endoftext|>", "x" * 3000, "日本 🙂 ▁a  b\n\n\tc 12345", "don't  stop\x1c\x85"]


def corpus():
    """Made-up texts: copies with a few changed words, and passages that many texts share."""
    pick = random.Random(5)
    words = [f"w{i}" for i in range(2000)]
    passage = [pick.choice(words) for _ in range(60)]
    texts = []
    for _ in range(20):
        base = [pick.choice(words) for _ in range(pick.choice([3, 8, 30, 80, 200]))]
        for _ in range(pick.choice([1, 2, 8])):
            text = list(base)
            for _ in range(pick.choice([0, 0, 1, 2, 5])):
                text[pick.randrange(len(text))] = pick.choice(words)
            texts.append(" ".join(passage + text if pick.random() < 0.3 else text))
    return list(enumerate(texts + ODD))


def frame(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string").withColumn("word", F.lit("clash"))


def test_near_copies_match_all_pairs(spark):
    rows = corpus()
    sets = {}
    for i, text in rows:
        words = SPACE.findall((text or "").translate({c: c + 32 for c in range(65, 91)}))
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in join_near_copies(frame(spark, rows)).collect()}
    assert got == {i: (len(sets[i]), group[i]) for i in sets}


def test_stored_tables_leave_no_shuffle_files(spark):
    disk = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    files = lambda: {x for x in disk.getAllFiles().mkString(" ").split() if "/shuffle_" in x}
    before = files()
    stored = materialised(spark.range(1000).groupBy((F.col("id") % 7).alias("k")).count())
    # Files are removed in the background.
    for _ in range(50):
        if not files() - before:
            break
        time.sleep(0.2)
    assert not files() - before
    assert sum(r["count"] for r in stored.collect()) == 1000


def test_near_copies_in_many_partitions_write_few_files(spark):
    # Made-up texts: a copy with one changed word, its like, and a text of its own.
    base = [f"w{i}" for i in range(60)]
    rows = [(1, " ".join(base)), (2, " ".join([*base[:-1], "x"])), (3, " ".join(["y", *base[1:]])), (4, " ".join(base[::-1]))]
    settings = {"spark.sql.shuffle.partitions": "16", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    root = checkpoint_root(spark).removeprefix("file:")
    files = lambda: sum(name.startswith("part-") for *_, names in os.walk(root) for name in names)
    before, old = files(), {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        got = {r.doc_id: r.component_id for r in join_near_copies(frame(spark, rows)).collect()}
    finally:
        for k, v in old.items():
            spark.conf.set(k, v)
    assert got == {1: 1, 2: 1, 3: 1, 4: 4}
    assert files() - before < 4 * 16


def test_repeated_passages_match_a_loop(spark):
    rows, seen, want = corpus(), set(), {}
    for i, text in rows:
        words = SPACE.findall(text or "")
        drop = [False] * len(words)
        for k in range(len(words) - 19):
            window = tuple(words[k : k + 20])
            if window in seen:
                drop[k : k + 20] = [True] * 20
            seen.add(window)
        want[i] = len(words), sum(drop), " ".join(w for w, d in zip(words, drop, strict=True) if not d)
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in remove_repeated_passages(frame(spark, rows)).collect()}
    assert got == want
    assert remove_repeated_passages(frame(spark, rows).limit(0)).count() == 0


def test_benchmark_passages_match_a_loop(spark):
    rows = corpus()
    items = [("a", rows[0][1]), ("b", " ".join((rows[5][1] or "").split()[2:14]).upper()), ("c", "A, b"), ("d", None), (None, "w1")]
    split = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    cut = lambda text: split.findall((text or "").translate({c: c + 32 for c in range(65, 91)}))
    windows = {}
    for name, text in items:
        words = cut(text)
        for k in range(max(1, len(words) - 9) if words else 0):
            windows.setdefault(tuple(words[k : k + 10]), set()).add(name)
    want = {}
    for i, text in rows:
        words, hit, found = cut(text), set(), set()
        for size in {len(w) for w in windows}:
            for k in range(len(words) - size + 1):
                if names := windows.get(tuple(words[k : k + size])):
                    hit |= set(range(k, k + size))
                    found |= names
        want[i] = len(words), len(hit), sorted(found - {None})
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    got = {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in find_benchmark_passages(frame(spark, rows), benchmark).collect()}
    assert got == want


def test_token_counts_and_pieces_equal_the_libraries(spark):
    rows, definition, model = corpus(), tokenizer_file("byte_bpe_50k.json").decode(), tokenizer_file("piece_bpe_32k.model")
    tokenizer, pieces = Tokenizer.from_str(definition), sentencepiece.SentencePieceProcessor(model_proto=model)
    got = {r.doc_id: r.n_tokens for r in count_tokens(frame(spark, rows), definition).collect()}
    assert got == {i: len(tokenizer.encode(t or "", add_special_tokens=False).ids) for i, t in rows}
    coded = {r.doc_id: (r.ids, r.decoded) for r in encode_and_decode(frame(spark, rows), model, with_ids=True).collect()}
    assert coded == {i: (pieces.encode(t or ""), pieces.decode(pieces.encode(t or ""))) for i, t in rows}


def test_long_words_without_spaces_take_few_rounds(monkeypatch):
    # Made-up texts.
    model, pick, rounds = tokenizer_file("piece_bpe_32k.model"), random.Random(4), []
    pieces, vocabulary = sentencepiece.SentencePieceProcessor(model_proto=model), PieceVocabulary(model)
    texts = ["".join(pick.choice(letters) for _ in range(pick.randrange(1, 400))) for letters in ["x", "=-", "the", "banan", "aeinorst"] * 40]
    ids, begins = vocabulary.encode_words(["▁" + t for t in texts])
    assert [ids[a:b].tolist() for a, b in zip(begins, begins[1:], strict=False)] == [pieces.encode(t) for t in texts]
    look_up = PieceVocabulary._pairs
    monkeypatch.setattr(PieceVocabulary, "_pairs", lambda *a: rounds.append(1) or look_up(*a))
    assert vocabulary.encode_words(["▁" + "x" * 50_000])[0].tolist() == pieces.encode("x" * 50_000)
    assert len(rounds) < 100


def test_language_model_base_score_and_gain(spark):
    rows = corpus()
    words = {i: [*SPACE.findall((t or "").translate({c: c + 32 for c in range(65, 91)})), None] for i, t in rows}
    counts = Counter(w for i in words if i % 4 for w in words[i])
    total = sum(counts.values()) + len(counts) + 1
    got = {r.doc_id: r for r in score_texts(frame(spark, rows).withColumn("held_out", F.col("doc_id") % 4 == 0)).collect()}
    for i, own in words.items():
        assert (got[i].n_tokens, got[i].n_known) == (len(own), sum(counts[w] > 0 for w in own))
        assert math.isclose(got[i].base_score, sum(math.log10((counts[w] + 1) / total) for w in own), abs_tol=1e-6)
    assert sum(r.score for r in got.values()) > sum(r.base_score for r in got.values())


def test_rarer_words_have_classes_of_their_own(spark, monkeypatch):
    # Made-up texts: words of two kinds take turns, and all end alike.
    pick = random.Random(3)
    word = lambda kind: f"{kind}{pick.randrange(1500)}xx"
    rows = [(i, " ".join(word("ab"[k % 2]) for k in range(100))) for i in range(2, 300)]
    turns = [word("ab"[k % 2]) for k in range(200)]
    rows += [(0, " ".join(turns)), (1, " ".join(turns[::2] + turns[1::2]))]
    texts = frame(spark, rows).withColumn("held_out", F.col("doc_id") < 2)
    score = {r.doc_id: r.score for r in score_texts(texts).collect()}
    assert score[0] > score[1] + 20
    # Words that meet their counts and classes in a join score the same.
    monkeypatch.setattr(class_model, "HEAD", class_model.COMMON)
    joined = {r.doc_id: r.score for r in score_texts(texts).collect()}
    assert all(math.isclose(joined[i], score[i], abs_tol=1e-6) for i in score)


def test_class_transitions_follow_from_the_words_that_moved(spark, monkeypatch):
    import numpy as np

    seen, cluster = [], class_model.cluster_words
    monkeypatch.setattr(class_model, "cluster_words", lambda *a: seen.append((a[0], cluster(*a))) or seen[-1][1])
    # Made-up texts; a word may follow itself.
    pick = random.Random(5)
    rows = [(i, " ".join(f"w{int(pick.paretovariate(0.5)) % 3000}" for _ in range(60))) for i in range(200)]
    score_texts(frame(spark, rows).withColumn("held_out", F.lit(False)))
    neighbours, old = seen[0]
    new, moved = old.copy(), np.arange(0, len(old) - 1, 7)
    new[moved] = 1 + old[moved] % (class_model.CLASSES - 1)
    count = lambda *labels: class_model._transitions(neighbours, labels[0], class_model.CLASSES, *labels[1:])
    assert (count(old).sum(), (count(new) != count(old)).any()) == (200 * 61, True)
    assert (count(old) + count(new, old) == count(new)).all()


def test_top_products_match_all_pairs(spark):
    pick = random.Random(2)
    rows = [(i, [pick.uniform(-1, 1) for _ in range(6)]) for i in range(400)] + [(i, [0.5] * 6) for i in range(400, 420)]
    odd = [(500, None), (501, [math.nan] * 6), (502, [None] * 6), (None, [1.0] * 6), rows[0]]
    found = top_inner_products(spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>"), F.col("vec_id") % 50 == 0)
    import numpy as np

    whole = np.floor(np.array([v for _, v in rows], np.float32).astype(float) * 256).astype(int)
    want = set()
    for q in range(0, 420, 50):
        order = sorted((i for i in range(420) if i != q), key=lambda i: (-int(whole[i] @ whole[q]), i))[:5]
        want |= {(q, rank, i, int(whole[i] @ whole[q])) for rank, i in enumerate(order, 1)}
    assert {tuple(r) for r in found.collect()} == want


def test_url_rules(spark):
    # Made-up addresses.
    want = {
        None: ("", "", None, "allow"),
        "http://EXAMPLE.com/en/a?b": ("example.com", "/en/a", "example.com/en/", "block"),
        "http://a.www.example.com/en/": ("a.www.example.com", "/en/", "www.example.com/en/", "allow"),
        "https://com": ("com", "", None, "allow"),
        "http://x.net/es": ("x.net", "/es", None, "allow"),
        "http://x.net/fr/q?/es/": ("x.net", "/fr/q", "net/fr/", "block"),
        "http://x.org/" + "a/" * 20000: ("x.org", "/" + "a/" * 20000, None, "allow"),
    }
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    urls = list(want)
    got = judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), rules).collect()
    assert {urls[r.page_id]: tuple(r)[1:] for r in got} == want


def test_tool_calls_are_ordered_and_checked(spark):
    # Made-up calls.
    calls = [
        (1, 1, "b", "a", "find", '{"q": "x"}'), (1, 2, "a", None, "find", '{"n":1, "q":"y"}'), (1, 3, "c", "d", "find", "{}"),
        (1, 4, "d", "c", "find", "{}"), (1, 5, "e", None, "find", "[1"), (1, 6, "f", None, "find", '{"q":5}'), (1, 7, None, None, "find", "{}"),
    ]
    tools = [("find", "q", "string", True), ("find", "n", "integer", False)]
    got = link_tool_calls(
        spark.createDataFrame(calls, "conv_id long, turn int, call_id string, depends_on string, name string, arguments string"),
        spark.createDataFrame([(1, "a", "ok"), (1, "a", "ok")], "conv_id long, call_id string, content string"),
        spark.createDataFrame(tools, "name string, parameter string, type string, required boolean"),
    ).collect()
    found = {r.call_id: r for r in got}
    assert found["a"].json == '{"arguments":{"n":1,"q":"y"},"content":"ok","id":"a","name":"find"}'
    assert found["a"].position < found["b"].position < found["c"].position
    assert {k: r.problem for k, r in found.items()} == {
        "a": None, "b": "no_result", "c": "cycle", "d": "cycle", "e": "malformed_arguments", "f": "wrong_type", None: "no_call_id"
    }


def test_arguments_are_one_object_with_canonical_numbers(spark):
    # Made-up calls.
    same = '{"q":[10,"1.0E1 \\" 1.50",0.015,-200,0]}'
    texts = {
        '{"q": [1e1, "1.0E1 \\" 1.50", 1.5e-2, -2E+2, -0.0]}': (None, same),
        '{"q": [10.0, "1.0E1 \\" 1.50", 0.0150, -200, 0e5]}': (None, same),
        '{"q": [1, 2], "q": 1.25e20}': (None, '{"q":125000000000000000000}'),
        '{"q":"x"} junk': ("malformed_arguments", '{"text":"{\\"q\\":\\"x\\"} junk"}'),
        '{"q":"x"}{"z":1}': ("malformed_arguments", '{"text":"{\\"q\\":\\"x\\"}{\\"z\\":1}"}'),
        '{"q":"' + "1.5\\n" * 20000 + '"}': (None, '{"q":"' + "1.5\\n" * 20000 + '"}'),
        None: ("malformed_arguments", None),
    }
    calls = [(1, i, f"c{i}", None, "find", text) for i, text in enumerate(texts)]
    got = link_tool_calls(
        spark.createDataFrame(calls, "conv_id long, turn int, call_id string, depends_on string, name string, arguments string"),
        spark.createDataFrame([(1, c[2], "ok") for c in calls], "conv_id long, call_id string, content string"),
        spark.createDataFrame([("find", "q", None, False)], "name string, parameter string, type string, required boolean"),
    )
    found = {r.call_id: (None if r.problem == "wrong_type" else r.problem, r.json) for r in got.collect()}
    for i, (problem, arguments) in enumerate(texts.values()):
        assert found[f"c{i}"][0] == problem
        if arguments:
            assert found[f"c{i}"][1] == f'{{"arguments":{arguments},"content":"ok","id":"c{i}","name":"find"}}'


def test_long_chains_of_calls_are_no_cycles(spark):
    # Made-up calls: each waits for the one before.
    for length in (3, 500):
        chain = [(1, f"c{i}", f"c{i - 1}" if i else None) for i in range(length)]
        depths = call_depths(spark.createDataFrame(chain, "conv_id long, call_id string, depends_on string")).collect()
        assert {r.key.call_id: r.depth for r in depths} == {f"c{i}": i for i in range(length)}


def test_conversations_may_reuse_identifiers(spark):
    # Made-up calls; the third conversation has no id, and uses one identifier for two calls.
    calls = [(c, t, f"call_{t}", f"call_{t - 1}" if t else None, "find", "{}") for c in (1, 2, None) for t in (0, 1)]
    calls += [calls[0], (None, 2, "call_0", "call_1x", "find", "{}"), (None, 3, "call_1x", None, "find", "{}")]
    results = [(c, f"call_{t}", f"{c} {t}") for c in (1, 2, None) for t in (0, 1)] + [(None, "call_1x", "x")]
    got = link_tool_calls(
        spark.createDataFrame(calls, "conv_id long, turn int, call_id string, depends_on string, name string, arguments string"),
        spark.createDataFrame(results, "conv_id long, call_id string, content string"),
        spark.createDataFrame([("find", "q", "string", False)], "name string, parameter string, type string, required boolean"),
    ).collect()
    line = lambda name, content: f'{{"arguments":{{}},"content":"{content}","id":"{name}","name":"find"}}'
    want = [(c, t + 1, None, line(f"call_{t}", f"{c} {t}")) for c in (1, 2) for t in (0, 1)]
    none = [("call_1x", "x"), ("call_0", "None 0"), ("call_0", "None 0"), ("call_1", "None 1")]
    want += [(None, at, None, line(*row)) for at, row in enumerate(none, 1)]
    assert sorted(((r.conv_id, r.position, r.problem, r.json) for r in got), key=str) == sorted(want, key=str)


def test_toxicity_on_held_out_texts(spark):
    documents = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1", "documents.parquet")).select("doc_id", "text")
    labels = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1", "labels.parquet")).select("doc_id", "toxic")
    held = F.col("doc_id") % 4 == 2
    model = train(documents, labels.filter(~held))
    judged = score_toxicity(documents, model).join(labels.filter(held), "doc_id").select((F.col("score") >= 0.3).alias("flagged"), "toxic").collect()
    toxic = [r.flagged for r in judged if r.toxic]
    clean = [r.flagged for r in judged if not r.toxic]
    assert sum(toxic) > 0.75 * len(toxic) > 0
    assert sum(clean) < 0.1 * len(clean)
    assert sum(toxic) + len(clean) - sum(clean) > 0.9 * len(judged)


def test_a_worker_forgets_the_encoded_words_after_a_task(monkeypatch):
    monkeypatch.setattr(piece_bpe, "TOGETHER", 3)
    model = tokenizer_file("piece_bpe_32k.model")
    texts, pieces = [t for _, t in corpus()][:200], sentencepiece.SentencePieceProcessor(model_proto=model)
    batch = pa.RecordBatch.from_pydict({"text": pa.array(texts, pa.string())})
    (coded,) = piece_bpe._coder(SimpleNamespace(value=model), True)(iter([batch]))
    assert coded.column("ids").to_pylist() == [pieces.encode(t or "") for t in texts]
    assert not piece_bpe._codes(model)
