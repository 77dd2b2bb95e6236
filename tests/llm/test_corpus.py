"""Text operators against plain versions on small rows made up for these tests."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from corpus_pipeline import keep_known_languages
from vesta.llm.boilerplate import drop_boilerplate
from vesta.llm.contamination import contaminated_documents, find_near
from vesta.llm.embeddings import link_vectors
from vesta.llm.language import fit_languages, identify_languages
from vesta.llm.language_model import score_texts
from vesta.llm.mixing import capped_targets, highest_quotients, mix_sources, take_mix
from vesta.llm.near_duplicates import join_similar, keep_one_of_each
from vesta.llm.quality import fit_quality, score_quality
from vesta.llm.substrings import drop_repeated_passages
from vesta.llm.urls import judge_urls

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, score string, host string"


def sentence(rng, n, words="abcdefghijklmnop"):
    return " ".join("".join(rng.choices(words, k=rng.randint(1, 3))) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    """Copies, near copies, a shared passage, and odd texts: null, empty, blank, one word."""
    rng = random.Random(3)
    shared = sentence(rng, 30)
    rows = [sentence(rng, rng.randint(5, 90)) for _ in range(40)]
    rows += [f"{sentence(rng, 20)}\n{shared}\t{sentence(rng, 9)}" for _ in range(8)]
    near = sentence(rng, 120).split()
    for i in range(6):
        rows.append(" ".join(near[:i * 15] + ["zz"] + near[i * 15 + 1:]))
    rows += [rows[0], rows[0], None, None, "", " \n\t ", "word", "word", "Two words", sentence(rng, 9000),
             "É\u00a0É é É", "spam " * 300]
    return dict(enumerate(rows))


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, None, "ab"[i % 2] if i % 7 else None, None, "x", "y") for i, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def by_id(df, key="doc_id"):
    return {r[key]: r for r in df.collect()}


def test_repeated_passages_go(docs, texts, none):
    words = {i: (t or "").encode().split() for i, t in texts.items()}
    first = {}
    for i, w in words.items():
        for j in range(len(w) - 12):
            first.setdefault(tuple(w[j:j + 13]), i)
    got = by_id(drop_repeated_passages(docs))
    assert len(got) == len(texts)
    for i, w in words.items():
        gone = {k for j in range(len(w) - 12) if first[tuple(w[j:j + 13])] < i for k in range(j, j + 13)}
        assert got[i].n_removed == len(gone) and got[i].n_words == len(w)
        assert got[i].text.encode() == b" ".join(x for k, x in enumerate(w) if k not in gone)
    assert drop_repeated_passages(none).count() == 0


def test_rows_with_one_id_lose_their_own_repeats_only(spark):
    rng = random.Random(12)
    shared, own = sentence(rng, 30), [sentence(rng, n) for n in (40, 70, 20)]
    rows = [(1, shared), (5, f"{own[0]} {shared}"), (5, own[1]), (5, f"{shared} {own[2]}"), (5, own[1]), (7, own[1])]
    got = drop_repeated_passages(spark.createDataFrame(rows, "doc_id int, text string")).collect()
    assert sorted((r.doc_id, r.text, r.n_removed) for r in got) == sorted(
        [(1, shared, 0), (5, own[0], 30), (5, own[1], 0), (5, own[2], 30), (5, own[1], 0), (7, "", 70)])


def test_similar_documents_link(docs, texts, none):
    words = {i: (t or "").split() for i, t in texts.items()}
    sets = {i: {tuple(w[j:j + 5]) for j in range(max(1, len(w) - 4))} if w else set()
            for i, w in words.items()}
    links = {i: {j for j in sets if i != j and sets[i] and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j])}
             for i in sets}
    got = by_id(join_similar(docs))
    assert {i: r.n_links for i, r in got.items()} == {i: len(x) for i, x in links.items()}
    assert all(got[i].group_id == got[j].group_id for i in links for j in links[i])
    kept = keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {i for i, r in got.items() if r.group_id == i}
    assert join_similar(none).count() == 0


def test_benchmark_windows_are_found(spark, docs, texts, none):
    items = [(1, " ".join(texts[40].split()[15:45]).upper()), (2, "two, words!"), (2, "two, words!"), (3, None),
             (4, "..."), (10, texts[3]), (5, "not in any document at all")]
    bench = spark.createDataFrame(items, "item_id int, text string")

    def split(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))

    got = by_id(contaminated_documents(docs, bench))
    for i, text in texts.items():
        w, hit, found = split(text), set(), set()
        for item, phrase in items:
            p = split(phrase)
            n = min(13, len(p))
            for a in range(len(p) - n + 1 if p else 0):
                for j in range(len(w) - n + 1):
                    if w[j:j + n] == p[a:a + n]:
                        hit.update(range(j, j + n))
                        found.add(str(item))
        assert (got[i].n_words, set(got[i].hits), got[i]["items"]) == (len(w), hit, sorted(found))
        assert got[i].contaminated == (len(hit) > 0 and 20 * len(hit) >= len(w))
    assert contaminated_documents(none, bench).count() == 0
    assert not contaminated_documents(docs, bench.limit(0)).where("contaminated").count()
    near = spark.createDataFrame([(1, "red fox ran"), (2, "ran x y z w v u t s fox red")], "doc_id long, text string")
    name = spark.createDataFrame([(7, "fox ran red")], "item_id int, text string")
    assert {r.doc_id for r in find_near(near, name, slack=1).collect()} == {1}


def test_lines_of_a_site_go(spark, none):
    schema = "doc_id long, text string, source string, codes string, Host string, _row int"
    rows = [(i, f"Menu\nstory {i} {'x' * 30}\n\n Menu ", "a") for i in range(20)] + [
        (90, "Menu\nlong own text of another site", "b"), (91, None, "a"), (92, "Menu\nMenu", "a"), (93, "", None)]
    got = by_id(drop_boilerplate(spark.createDataFrame([(*r, "c", "h", 1) for r in rows], schema)))
    assert got[3].text == f"story 3 {'x' * 30}\n" and got[3].n_dropped == 2
    assert got[90].n_dropped == 0 and got[91].text is None and got[93].text == "" and got[3].Host == "h"
    assert (got[92].text, got[92].n_lines, got[92].n_dropped) == ("", 2, 2)
    assert drop_boilerplate(none).count() == 0


def test_each_page_loses_a_menu_that_omits_its_own_link(spark):
    menu = [f"Go to page {i} of this site" for i in range(30)]
    rows = [(i, "\n".join([*menu[:i], *menu[i + 1:], f"Story number {i}"]), "a") for i in range(30)]
    got = by_id(drop_boilerplate(spark.createDataFrame(rows, "doc_id long, text string, source string")))
    assert {i: (r.text, r.n_dropped) for i, r in got.items()} == {i: (f"Story number {i}", 29) for i in range(30)}


def test_versions_of_a_page_keep_what_they_share(spark):
    rng = random.Random(13)
    article = [sentence(rng, 12) for _ in range(15)]
    rows = [(i, "\n".join(["Menu", *(sentence(rng, 12) for _ in range(9))]), "a") for i in range(60)]
    for i in range(60, 90):
        lines = [line.split() for line in article]
        lines[i % 15][i % 12] = "changed"
        rows.append((i, "\n".join(["Menu", *map(" ".join, lines)]), "a"))
    got = by_id(drop_boilerplate(spark.createDataFrame(rows, "doc_id long, text string, source string")))
    assert all(got[i].text == text.removeprefix("Menu\n") for i, text, _ in rows)


def test_texts_stay_where_no_language_is_known(spark, docs, texts):
    kept = by_id(keep_known_languages(spark, docs, ""))
    assert set(kept) == {i for i, t in texts.items() if re.search(r"[^\W\d_]", t or "")}
    assert {r.lang for r in kept.values()} == {None}


def test_mix_meets_its_targets(docs, texts, none):
    assert highest_quotients([53, 24, 23], 7) == [3, 2, 2] and highest_quotients([], 3) == []
    assert capped_targets([10, 100], [3, 1], 60) == [20, 40]
    rows = mix_sources(docs).collect()
    assert len(rows) == len(texts) and rows and sorted(rows) == sorted(mix_sources(docs).collect())
    taken, target = Counter(), {}
    for r in rows:
        assert r.size == len((texts[r.doc_id] or "").encode().split())
        assert 0 <= r.taken <= 2 * r.size
        taken[r.source] += r.taken
        target[r.source] = r.target
    assert all(abs(taken[s] - t) <= 64 for s, t in target.items())
    copies, words = Counter(), Counter()
    for r in take_mix(docs.withColumn("Copy", F.lit(9))).collect():
        assert r.text == texts[r.doc_id]
        copies[r.doc_id] += 1
        words[r.source] += len((r.text or "").encode().split())
    assert all(r.taken // r.size <= copies[r.doc_id] <= -(-r.taken // r.size) for r in rows if r.size)
    longest = {s: max(r.size for r in rows if r.source == s) for s in target}
    assert all(abs(words[s] - t) <= longest[s] / 2 + 64 for s, t in target.items())
    assert any(r.taken % r.size for r in rows if r.size)
    odd = docs.withColumn("doc_id", F.when(F.col("doc_id") < 20, F.lit(1)))
    assert take_mix(odd, weights=[1], share=2.0).count() == 2 * sum(r.size > 0 for r in rows)
    assert mix_sources(none).count() == 0


def test_few_long_documents_meet_their_target(spark):
    rows = [(i, "word " * 300_000, "a") for i in range(5)] + [(i, "word " * 1000, "b") for i in range(5, 100)]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string")
    target = {r.source: r.target for r in mix_sources(df, weights=[1.5, 0.05]).collect()}
    taken = {r.source: r.words for r in take_mix(df, weights=[1.5, 0.05]).groupBy("source").agg(
        (F.sum(F.length("text")) / 5).alias("words")).collect()}
    assert abs(taken["a"] - target["a"]) <= 150_064 and abs(taken["b"] - target["b"]) <= 564


def test_close_vectors_link(spark):
    rng = np.random.default_rng(1)
    base = rng.standard_normal((30, 16))
    rows = [(i, (base[i % 30] + rng.standard_normal(16) * 0.05 * (i // 30)).tolist(), i % 3) for i in range(90)]
    rows += [(90, rows[0][1], 0), (91, rows[0][1], None), (92, None, 0), (93, [0.0] * 16, 0), (94, [], 0),
             (95, [float("nan")] * 16, 0), (96, [None] * 16, 0), (97, [1e300] * 16, 0), (98, [1e300] * 16, 0)]
    got = by_id(link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")), "vec_id")
    sound = {i: np.array(v) / max(map(abs, v)) for i, v, s in rows if s is not None and i not in (92, 93, 94, 95, 96)}
    label = {i: s for i, _, s in rows}
    want = {i: sum(i != j and label[i] == label[j] and a @ b / math.sqrt((a @ a) * (b @ b)) >= 0.93
                   for j, b in sound.items()) for i, a in sound.items()}
    assert {i: r.n_links for i, r in got.items()} == {i: want.get(i, 0) for i, *_ in rows}
    assert got[98].component_id == 97 and got[91].kept


def test_text_probabilities(spark, docs, texts, none):
    got = by_id(score_texts(docs, F.col("doc_id") % 5 != 0))
    split = {i: [x.lower() for x in (t or "").encode().split()] + [None] for i, t in texts.items()}
    seen = Counter(x for i, w in split.items() if i % 5 for x in w)
    total = sum(seen.values())
    for i, w in split.items():
        assert (got[i].n_tokens, got[i].n_known, got[i].train_tokens) == (len(w), sum(x in seen for x in w), total)
        assert got[i].base_score == pytest.approx(
            sum(math.log10((seen[x] + 1) / (total + len(seen) + 1)) for x in w))
        assert got[i].score < 0
    assert score_texts(none, F.lit(True)).count() == 0
    assert score_texts(docs, F.lit(False)).agg(F.max("n_known")).head()[0] == 0
    rng = random.Random(5)
    rows = [(i, " ".join(rng.choices(["ab", "cd", "ef"], k=4000))) for i in range(40)]
    rows += [(40, "qz " * 10), (41, "jk " * 10), (42, "qz"), (43, "qk")]
    seldom = by_id(score_texts(spark.createDataFrame(rows, "doc_id int, text string"), F.col("doc_id") < 42))
    assert seldom[42].score > seldom[43].score + 0.5
    whole = by_id(score_texts(docs, F.col("doc_id") % 5 != 0, common_share=1.0, common_bytes=1.0))
    assert all(whole[i].score == pytest.approx(r.score) and whole[i].n_known == r.n_known for i, r in got.items())
    assert by_id(score_texts(docs, F.col("doc_id") % 5 != 0, depth=5)) == got
    deeper = by_id(score_texts(docs, F.lit(True), depth=6))
    assert deeper[63].score > by_id(score_texts(docs, F.lit(True), depth=3))[63].score
    with pytest.raises(ValueError):
        score_texts(docs, F.lit(True), depth=7)
    ends = spark.createDataFrame([(i, c) for i, c in enumerate("abc")], "doc_id int, text string")
    assert sum(10**r.score for r in score_texts(ends, F.lit(True)).collect()) < 1


def test_languages_and_quality(spark, none):
    rng = random.Random(1)
    letters = {"en": "thewing", "de": "schunge", "fr": "auxqile", "es": "cionlad"}
    rows = [(i, sentence(rng, 40, letters[lang]), lang) for i, lang in enumerate(list(letters) * 60)]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = fit_languages(df.where("doc_id % 5 <> 0"))
    got = identify_languages(df.where("doc_id % 5 = 0"), model)
    assert got.where("lang = lang_pred").count() >= 0.95 * got.count()
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 !")], "doc_id long, text string")
    assert {r.lang_pred for r in identify_languages(odd, model).collect()} == {"und"}
    assert identify_languages(none, fit_languages(none)).count() == 0

    good = [(i, f"{sentence(rng, 60)}.", 1) for i in range(300)]
    bad = [(i, "Buy now!!! " * 30 if i % 2 else "A B C D " * 20, 0) for i in range(300, 360)]
    df = spark.createDataFrame(good + bad, "doc_id long, text string, quality int")
    seen = df.where("doc_id % 5 <> 0")
    scored = score_quality(df, fit_quality(seen.drop("quality"), seen.drop("text"))).join(df, "doc_id")
    assert scored.where("doc_id % 5 = 0 AND (score >= 0.3) <> (quality = 1)").count() <= 3
    assert all(0 <= r.score <= 1 for r in score_quality(odd, None).collect())


def test_urls(spark):
    rows = [f"https://a{i}.{site}" for i in range(60) for site in (
        "example.org/good/page", "b.com/fr/good", "example.org/es/spam", "b.com/de/spam")]
    rows += ["HTTP://WWW.Example.ORG/en/12?x", "http://b.net/good/page", "http://b.net/spam", None, "no address", "x://"]
    got = by_id(judge_urls(spark.createDataFrame(list(enumerate(rows)), "page_id int, url string")), "page_id")
    assert len(got) == len(rows)
    assert [(r.host, r.path, r.rule, r.verdict) for r in (got[0], got[2], got[240])] == [
        ("a0.example.org", "/good/page", "org/", "allow"), ("a0.example.org", "/es/spam", "example.org/es/", "block"),
        ("www.example.org", "/en/12", "example.org/en/1", "block")]
    assert (got[241].verdict, got[242].verdict) == ("allow", "block")
    assert all((got[i].host, got[i].path, got[i].rule) == ("", "", None) for i in (243, 244, 245))
    assert Counter(r.verdict for r in got.values())["allow"] >= 121
