"""Operators on documents, held against brute force, library output or held-out labels.

All texts, rules and turns in this file are made up for the tests.
"""

from __future__ import annotations

import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from langpulse.llm import language_id
from langpulse.llm.decontamination import find_leaks, without_leaks
from langpulse.llm.language_id import identify_languages, letter_pieces, train_language_model, word_log_probabilities
from langpulse.llm.near_duplicates import near_duplicates
from langpulse.llm.piece_tokenizer import decode_documents, encode_documents
from langpulse.llm.quality_rules import ablations, passes, rule_ledger
from langpulse.llm.queries import piece_model
from langpulse.llm.repeated_passages import cut_repeated_passages
from langpulse.llm.token_ledger import commit_batch, totals
from langpulse.llm.toxicity import fit_toxicity, score_toxicity
from langpulse.llm.url_rules import judge_urls
from langpulse.operators.components import connected_components

WORD = re.compile(r"[^\x20\x09-\x0D]+")
DOCS = "doc_id long, text string, lang string, n_words long, score double, rest string"


def made_up_texts(n: int = 60) -> list[str | None]:
    """Random texts with copies, near copies, shared passages, repeats within a text, and odd ones."""
    rng = random.Random(5)
    words = [a + b for a in ("ka", "lo", "mi", "ne", "pu", "Ré") for b in ("ra", "ti", "so", "vé", "n", "lu", "X")]
    fresh = lambda k: [rng.choice(words) for _ in range(k)]
    passage, texts = fresh(25), [None, "", "  \n ", "one", "two words", "ONE", "😀 a\u00a0b", "word " * 300]
    for i in range(n):
        text = fresh(rng.randint(1, 90))
        if i % 4 == 0:
            text = fresh(3) + passage + text
        texts.append(" ".join(text))
        if i % 5 == 0:
            texts.append(texts[-1])
        if i % 6 == 0:
            texts.append(" ".join([*text, "end"]))
        if i % 7 == 0:
            texts.append("\n".join([texts[-1], texts[-1]]))
    return texts


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text, "xx", 7, None, None) for i, text in enumerate(made_up_texts())]
    return spark.createDataFrame(rows, DOCS)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


def test_repeated_passages_match_brute_force(docs):
    seen = set()
    want = {}
    for row in docs.orderBy("doc_id").collect():
        words = WORD.findall(row.text or "")
        gone = [False] * len(words)
        for i in range(len(words) - 19):
            key = tuple(words[i:i + 20])
            if key in seen:
                gone[i:i + 20] = [True] * 20
            seen.add(key)
        want[row.doc_id] = (len(words), sum(gone), [w for w, g in zip(words, gone) if not g])
    result = cut_repeated_passages(docs)
    assert result.columns == ["doc_id", "text", "lang", "score", "rest", "n_words", "n_removed", "factors"]
    got = {r.doc_id: (r.n_words, r.n_removed, WORD.findall(r.text or "")) for r in result.collect()}
    assert got == want
    assert sum(n for _, n, _ in want.values()) > 500


def test_factors_name_an_earlier_document(docs):
    rows = cut_repeated_passages(docs).where("n_removed > 0").collect()
    assert all(f.source <= r.doc_id and f.n_words >= 20 for r in rows for f in r.factors)


@pytest.mark.parametrize(("shingle", "percent"), [(3, 85), (5, 80)])
def test_near_duplicates_match_brute_force(docs, shingle, percent):
    sets = {}
    for row in docs.collect():
        words = WORD.findall((row.text or "").lower())
        sets[row.doc_id] = {tuple(words[i:i + shingle]) for i in range(max(1, len(words) - shingle + 1))} if words else set()
    group = {i: i for i in sets}
    for i in sets:
        for j in range(i):
            if 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]) > 0:
                old, new = sorted((group[i], group[j]), reverse=True)
                group = {k: new if g == old else g for k, g in group.items()}
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates(docs, shingle, percent).collect()}
    assert got == {i: (len(s), group[i], group[i] == i) for i, s in sets.items()}


def test_near_copies_among_pages_of_one_template(spark):
    rng = random.Random(3)
    fresh = lambda k: [f"{rng.getrandbits(40):x}" for _ in range(k)]
    template, topics = fresh(300), [fresh(10) for _ in range(4)]
    pages = []
    for i in range(300):
        topic, shared = topics[i % 4], fresh(25)
        pages += [" ".join([*topic, *template, *shared, *fresh(25)]) for _ in range(2 if i < 150 else 1)]
    docs = spark.createDataFrame(list(enumerate(pages)), "doc_id long, text string")
    got = {r.doc_id: r.component_id for r in near_duplicates(docs).collect()}
    assert got == {i: i - i % 2 if i < 300 else i for i in range(len(pages))}


@pytest.mark.parametrize(("copies", "edits"), [(400, 4), (300, 5), (300, 2)])
def test_many_edited_copies_of_one_text(spark, copies, edits):
    rng = random.Random(copies + edits)
    text = [f"{rng.getrandbits(40):x}" for _ in range(200)]
    pages = []
    for i in range(copies):
        page = list(pages[-1] if i % 10 == 0 and i else text)
        for at in rng.sample(range(200), edits):
            page[at] = f"{rng.getrandbits(40):x}"
        pages.append(page)
    sets = [{tuple(p[i:i + 3]) for i in range(198)} for p in pages]
    links = [(i, j) for i in range(copies) for j in range(i) if 100 * len(sets[i] & sets[j]) >= 85 * len(sets[i] | sets[j])]
    docs = spark.createDataFrame([(i, " ".join(p)) for i, p in enumerate(pages)], "doc_id long, text string")
    got = {r.doc_id: r.component_id for r in near_duplicates(docs, 3, 85).collect()}
    want = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert len(links) > 20
    assert sum(got[i] == got[j] for i, j in links) >= 0.99 * len(links)
    assert all(want.get(i, i) == want.get(component, component) for i, component in got.items())


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(5, i) for i in range(6, 90)] + [(3, 3)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{i: 100 for i in range(100, 161)}, **{i: 5 for i in range(5, 90)}}


def test_tokens_match_the_sentencepiece_library_and_decode_to_the_text(spark, docs):
    import sentencepiece

    library = sentencepiece.SentencePieceProcessor(
        model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    odd = ["▁a ▁▁b", "a" * 500, "x  y   z ", " \t\n", "日本語 é😀", "<s> </s>", "minuteminute " * 3]
    rows = docs.select("doc_id", "text").union(spark.createDataFrame(list(enumerate(odd, 1000)), "doc_id long, text string"))
    model = piece_model()
    tokens = encode_documents(rows, model)
    texts = {r.doc_id: r.text or "" for r in rows.collect()}
    assert {r.doc_id: r.ids for r in tokens.collect()} == {
        i: library.encode(t, add_bos=True, add_eos=True) for i, t in texts.items()}
    assert {r.doc_id: r.text for r in decode_documents(tokens, model).collect()} == {
        i: t.replace("▁", " ") for i, t in texts.items()}


def test_languages_of_held_out_texts(spark):
    rng = random.Random(2)
    common = {"en": "the and with of that this from have", "de": "der und mit von dass nicht eine haben"}
    rows = [(i, " ".join(rng.choice(common[lang].split()) for _ in range(12)), lang)
            for i, lang in enumerate(["en", "de"] * 40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = train_language_model(docs.where("doc_id < 60"), letter_pieces(piece_model()))
    got = identify_languages(docs.where("doc_id >= 60"), model).collect()
    assert all(r.lang_pred == r.lang and 0.5 < r.score <= 1 for r in got) and len(got) == 20
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 + 3"), (4, "q" * 5000)], "doc_id long, text string")
    assert [r.lang_pred == "und" for r in identify_languages(odd, model).orderBy("doc_id").collect()] == [True, True, True, False]


def test_words_have_the_probability_of_all_their_segmentations():
    words = [w.encode() for w in ("a", "abab", "информация", "q" * 14, "generationgeneration")]
    pieces = letter_pieces(piece_model())
    rng = random.Random(4)
    table = np.array([[rng.random() * 0.1, rng.random() * 0.01] for _ in pieces])
    chance = dict(zip(pieces, table, strict=True))

    def listed(word: bytes) -> np.ndarray:
        """Every segmentation, one by one."""
        ways = [chance[word[:n]] * listed(word[n:]) for n in range(1, len(word) + 1) if word[:n] in chance]
        return sum(ways) if word else np.ones(2)

    words.sort(key=len, reverse=True)
    lengths = np.array([len(w) for w in words])
    data = np.frombuffer(b"".join(words), np.uint8)
    place = np.concatenate([np.arange(n) for n in lengths])
    for short in (language_id.SHORT, 5):
        language_id.SHORT, before = short, language_id.SHORT
        got = word_log_probabilities(language_id.PieceFinder(pieces)(data, place), lengths, table)
        language_id.SHORT = before
        assert np.allclose(got, [np.log(listed(w)) for w in words])
    assert any(len(p) > 12 for p in pieces)


def test_toxicity_of_held_out_texts(spark):
    rng = random.Random(4)
    words = [a + b for a in "bdfgklmnprst" for b in ("ale", "oru", "ine", "asto", "ume")]
    rows = []
    for i in range(400):
        toxic = int(i % 4 == 0)
        text = [rng.choice(words) for _ in range(30)] + toxic * ["grumfix" + rng.choice(("al", "on", "ur"))]
        rng.shuffle(text)
        rows.append((i, " ".join(text), toxic))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = fit_toxicity(docs.select("doc_id", "text"), docs.where("doc_id < 300").select("doc_id", "toxic"))
    got = score_toxicity(docs.where("doc_id >= 300"), model).collect()
    assert all((r.score >= 0.3) == bool(r.toxic) for r in got)
    nothing = fit_toxicity(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    odd = spark.createDataFrame([(1, "you idiot and moron"), (2, "a kind word"), (3, None)], "doc_id long, text string")
    assert [r.score >= 0.3 for r in score_toxicity(odd, nothing).orderBy("doc_id").collect()] == [True, False, False]


def test_leaks_are_found_in_any_case_and_place(spark):
    rng = random.Random(8)
    words = [a + b for a in ("za", "vo", "qui", "xe", "jo") for b in ("ra", "ti", "so", "ne", "mu", "lp")]
    fresh = lambda k: " ".join(rng.choice(words) for _ in range(k))
    items = [(i, fresh(rng.choice((6, 15, 40))), fresh(3)) for i in range(20)] + [(50, fresh(150), None), (51, None, None)]
    leaks = [(i, f"{fresh(i * 11)}. {q.upper()}! {a or ''} {fresh(200)}") for i, q, a in items if q]
    clean = [(100 + i, fresh(300)) for i in range(20)] + [(200, None), (201, "")]
    docs = spark.createDataFrame(leaks + clean, "doc_id long, text string")
    items = spark.createDataFrame(items, "item_id long, question string, answer string")
    assert {(r.doc_id, r.item_id) for r in find_leaks(docs, items).collect()} == {(i, i) for i, _ in leaks}
    assert {r.doc_id for r in without_leaks(docs, items).collect()} == {i for i, _ in clean}
    assert find_leaks(docs, items.where("false")).count() == 0


def test_the_end_of_a_long_item_is_no_leak(spark):
    items = [(n, " ".join(f"w{n}x{i}" for i in range(n)), "") for n in (64, 65, 66, 67, 68, 129)]
    ends = [(n, f"some other text {' '.join(q.split()[n // 64 * 64 - (n == 64):])} and more") for n, q, _ in items]
    leaks = [(1000 + n, f"before {' '.join(q.split()[-64:])} after") for n, q, _ in items]
    docs = spark.createDataFrame(ends + leaks, "doc_id long, text string")
    items = spark.createDataFrame(items, "item_id long, question string, answer string")
    assert {(r.doc_id, r.item_id) for r in find_leaks(docs, items).collect()} == {(i, i - 1000) for i, _ in leaks}
    assert {r.doc_id for r in without_leaks(docs, items).collect()} == {i for i, _ in ends}


def test_items_of_few_words_are_no_leak(spark):
    docs = spark.createDataFrame([(1, "What is it that makes this made-up text so long"), (2, "so what is it")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "What is it", None), (2, "makes this made", " up text")], "item_id long, question string, answer string")
    assert [(r.doc_id, r.item_id) for r in find_leaks(docs, items).collect()] == [(1, 2)]


def test_items_that_share_an_id_are_all_found(spark):
    texts = [" ".join(f"{name}{i}" for i in range(12)) for name in ("first", "second", "third")]
    items = spark.createDataFrame([(0, t, None) for t in texts + texts[:1]], "item_id long, question string, answer string")
    docs = spark.createDataFrame([*enumerate(texts), (9, "none of them")], "doc_id long, text string")
    assert sorted((r.doc_id, r.item_id) for r in find_leaks(docs, items).collect()) == [(0, 0), (1, 0), (2, 0)]


def test_quality_measures_match_brute_force(docs):
    ledger = rule_ledger(docs)
    for row, text in ((r, r.text or "") for r in ledger.join(docs.select("doc_id", "text"), "doc_id").collect()):
        words, places = WORD.findall(text), defaultdict(list)
        for i in range(len(words) - 4):
            places[tuple(words[i:i + 5])].append(i)
        repeated = {j for at in places.values() if len(at) > 1 for i in at for j in range(i, i + 5)}
        lines = [line for line in text.split("\n") if WORD.search(line)]
        assert (row.n_words, row.word_chars, row.n_dup_lines, row.n_repeat_words) == (
            len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(repeated))
    kept = ledger.where(passes("base")).count()
    only = {r.rule: r.n_only_this for r in ablations(ledger, "base").collect()}
    assert kept + only["few_words"] == ledger.where("100 * n_repeat_words <= 20 * n_words").count()


def test_url_rules(spark):
    rules = [("block", "net", "/"), ("allow", "example.net", "/en/"), ("block", "Org", "/fr/"), (None, None, None)]
    urls = ["http://a.net/x", "https://example.net/en/1", "http://www.EXAMPLE.net/en/", "http://xexample.net/en/", "http://net",
            "http://a.org/fr/?q", "http://a.org/de", "no url", "", None, "http://a.net:80/", "x://y://b.net/"] + ["http://hot.net/"] * 50
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {r.page_id: r for r in judge_urls(pages, spark.createDataFrame(rules, "verdict string, host string, path string"), ranges=5).collect()}
    assert [got[i].verdict for i in range(12)] == ["block", "allow", "allow", "block", "allow", "block"] + ["allow"] * 6
    assert len(got) == len(urls) and all(got[i].rule == "net/" for i in range(12, len(urls)))


def test_token_totals_follow_changes_and_ignore_replays(spark, out):
    schema = "source string, lang string, tokenizer string, change string, old_tokens long, new_tokens long"
    row = lambda change, old, new, source="s": (source, None, "t1", change, old, new)
    batches = {"a": [row("insert", None, 10), row("insert", None, 5), row("insert", None, 3, None)],
               "b": [row("revise", 10, 12), row("delete", 5, None)]}
    for batch in ("a", "b", "b", "a"):
        commit_batch(out, batch, spark.createDataFrame(batches[batch], schema))
    assert {(r.source, r.documents, r.tokens) for r in totals(spark, out).collect()} == {("s", 1, 12), (None, 1, 3)}
    with pytest.raises(Exception, match="unknown change"):
        commit_batch(out, "c", spark.createDataFrame([row("move", 1, 1)], schema))


def test_a_recommit_that_fails_changes_nothing(spark, out):
    assert totals(spark, f"{out}/none").count() == 0
    changes = spark.createDataFrame([("a", "en", "t", "insert", None, 5), ("a", "en", "t", "insert", None, 10)],
                                    "source string, lang string, tokenizer string, change string, old_tokens long, new_tokens long")
    commit_batch(f"{out}/ledger", "1", changes)
    broken = changes.withColumn("new_tokens", F.raise_error(F.lit("made up for the test")).cast("long"))
    commit_batch(f"{out}/ledger", "1", broken)
    with pytest.raises(Exception, match="made up for the test"):
        commit_batch(f"{out}/ledger", "2", broken)
    assert [tuple(r) for r in totals(spark, f"{out}/ledger").collect()] == [("a", "en", "t", 2, 15)]


def test_a_batch_of_many_groups_is_written_by_several_tasks(spark, out):
    changes = spark.range(100).selectExpr("string(id) source", "'en' lang", "'t1' tokenizer", "'insert' change", "0L old_tokens", "id new_tokens")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        commit_batch(out, "a", changes)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len([name for name in os.listdir(f"{out}/batch=a") if name.endswith(".parquet")]) > 1
    assert {(r.source, r.documents, r.tokens) for r in totals(spark, out).collect()} == {(str(i), 1, i) for i in range(100)}


def test_empty_tables(empty):
    model = piece_model()
    results = [cut_repeated_passages(empty), near_duplicates(empty), encode_documents(empty, model), rule_ledger(empty),
               score_toxicity(empty, fit_toxicity(empty, empty.selectExpr("doc_id", "1 as toxic"))),
               identify_languages(empty, train_language_model(empty, letter_pieces(model)))]
    assert [r.count() for r in results] == [0] * len(results)


def test_rows_without_an_id_and_repeated_rows_stay(spark):
    text = " ".join(map(str, range(40)))
    rows = spark.createDataFrame([(None, text), (1, text), (1, text), (2, text), (None, None)], "doc_id long, text string")
    cut = Counter((r.doc_id, r.n_removed) for r in cut_repeated_passages(rows).collect())
    assert cut == {(None, 0): 2, (1, 0): 2, (2, 40): 1}
    groups = Counter((r.doc_id, r.component_id, r.kept) for r in near_duplicates(rows).collect())
    assert groups == {(None, None, True): 2, (1, 1, True): 2, (2, 1, False): 1}
