"""Corpus operators against brute force and held-out accuracy, on small rows made up here.

All credentials, abuse and web pages below are invented for these tests.
"""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest

from postlens.llm import (
    decontaminate,
    embeddings,
    html_text,
    language,
    mixing,
    quality,
    repeats,
    secrets,
    simhash,
    toxicity,
)

DOCS = "doc_id long, text string, lang string, source string, n_chars long, score double, key long"
WORDS = "river stone lantern market winter copper garden signal harbour velvet thunder meadow basket candle".split()


def prose(seed: int, words: int) -> str:
    """Made-up sentences."""
    r = random.Random(seed)
    return " ".join(r.choice(WORDS) + ("." if r.random() < 0.1 else "") for _ in range(words))


def documents(spark, texts, langs=None, sources=None):
    """Documents with two columns whose names the operators use themselves."""
    rows = [
        (k, t, (langs or ["en"] * len(texts))[k], (sources or ["a"] * len(texts))[k], len(t or ""), None, 7)
        for k, t in enumerate(texts)
    ]
    return spark.createDataFrame(rows, DOCS)


ODD = [None, "", " \t\n", "one", "é", "\U0001f600 two", prose(1, 30_000), prose(2, 60), prose(2, 60), "a" * 5000, "\x00 x \x0b y"]


def union_find(n, links):
    root = list(range(n))

    def find(k):
        while root[k] != k:
            k = root[k]
        return k

    for a, b in links:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return [find(k) for k in range(n)]


def test_simhash_groups_equal_brute_force(spark):
    near = [prose(5, 400).replace("river", "delta", k) for k in range(30)]
    texts = ODD + near + [prose(9 + k, 50) for k in range(40)]
    fps = [simhash.fingerprint_of(t) for t in texts]
    links = [(a, b) for a in range(len(fps)) for b in range(a) if (fps[a] ^ fps[b]).bit_count() <= 3]
    got = {r["doc_id"]: r for r in simhash.groups(documents(spark, texts)).collect()}
    assert [got[k]["component_id"] for k in range(len(texts))] == union_find(len(texts), links)
    assert [got[k]["fingerprint"] for k in range(len(texts))] == [f"{f:016x}" for f in fps]
    kept = simhash.keep_one_per_group(documents(spark, texts))
    assert kept.count() == len(set(union_find(len(texts), links))) and kept.columns == documents(spark, texts).columns


def test_one_row_is_kept_without_ids_and_with_repeated_ones(spark):
    rows = [(None, prose(20, 60)), (None, prose(21, 60)), (1, prose(22, 60)), (1, prose(22, 60)), (None, prose(22, 60)), (2, prose(23, 60)), (2, prose(24, 60))]
    kept = simhash.keep_one_per_group(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, kept), key=str) == sorted({r for r in rows if r != rows[4]}, key=str)


def test_large_buckets_in_blocks_lose_no_link(spark, monkeypatch):
    monkeypatch.setattr(simhash, "BLOCK", 8)
    r = random.Random(3)
    fps = sorted({0xABCD << 40 ^ 1 << r.randrange(64) ^ 1 << r.randrange(64) for _ in range(120)})
    fps = [f - 2**64 if f >= 2**63 else f for f in fps]
    table = spark.createDataFrame([(f,) for f in fps], "fp long")
    links = [(fps.index(x["src"]), fps.index(x["dst"])) for x in simhash.close_fingerprints(table).collect()]
    want = [(a, b) for a in range(len(fps)) for b in range(a) if ((fps[a] ^ fps[b]) % 2**64).bit_count() <= 3]
    assert union_find(len(fps), links) == union_find(len(fps), want)


def test_embeddings_equal_brute_force_over_many_cells(spark):
    random_rows = np.random.default_rng(0)
    base = random_rows.normal(size=(60, 16))
    x = np.concatenate([base, base[:30] + random_rows.normal(0, 0.05, (30, 16)), base[:5] * 3, base[:5]])
    rows = [(k, v.tolist(), k % 2 if k < 60 else (k - 60) % 30 % 2) for k, v in enumerate(x)]
    odd = [None, [], [0.0] * 16, [None] + [1.0] * 15, [float("nan")] * 16, [float("inf")] * 16, [1.0, 2.0]]
    rows += [(1000 + k, v, 0) for k, v in enumerate(odd)] + [(2000, x[0].tolist(), None)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    got = {r["vec_id"]: r for r in embeddings.near_duplicates(table, cell_rows=16).collect()}
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    label = np.array([r[2] for r in rows[: len(x)]])
    linked = (unit @ unit.T >= 0.93) & (label[:, None] == label)
    np.fill_diagonal(linked, False)
    parts = union_find(len(x), list(zip(*np.nonzero(linked))))
    right = sum(got[k]["n_links"] == linked[k].sum() and got[k]["component_id"] == parts[k] for k in range(len(x)))
    assert right >= 0.9 * len(x)
    assert all(got[r[0]]["n_links"] == 0 and got[r[0]]["kept"] for r in rows[len(x):])


def test_repeated_passages_equal_brute_force(spark):
    size = 40
    passage = prose(4, 12)
    texts = ODD[:6] + ODD[7:] + [prose(k, 20) + passage[: 30 + k] + prose(50 + k, 20) for k in range(25)]
    data = [(t or "").encode() for t in texts]
    counts = Counter(b[i : i + size] for b in data for i in range(len(b) - size + 1))
    got = {r["doc_id"]: r for r in repeats.remove_repeats(documents(spark, texts), size).collect()}
    for k, b in enumerate(data):
        gone = np.zeros(len(b), bool)
        for i in range(len(b) - size + 1):
            if counts[b[i : i + size]] > 1:
                gone[i : i + size] = True
        kept = bytes(np.frombuffer(b, np.uint8)[~gone])
        assert (bytes(got[k]["kept"]), got[k]["n_removed"]) == (kept, gone.sum())
        assert got[k]["kept_sha256"] == hashlib.sha256(kept).hexdigest()


def test_a_passage_below_the_size_stays_in_many_surroundings(spark, monkeypatch):
    monkeypatch.setattr(repeats, "BLOCK", 4)  # the passage's runs fill several blocks
    unique = [hashlib.sha256(b"%d" % k).hexdigest() for k in range(40)]
    texts = [unique[k] + " always with the same few words " + unique[20 + k] for k in range(20)]
    removed = repeats.remove_repeats(documents(spark, texts), 40).select("n_removed").distinct().collect()
    assert [r[0] for r in removed] == [0]


def test_suffix_array_sorts_all_suffixes():
    r = np.random.default_rng(0)
    for k in range(200):
        text = r.integers(97, 98 + k % 4, 1 + int(r.integers(120))).astype(np.uint8)
        order = repeats.suffix_array(text, 24)
        heads = [text.tobytes()[i : i + 24] for i in order]
        assert sorted(order) == list(range(len(text))) and heads == sorted(heads)


def test_secrets_positions_and_links(spark):
    texts = ODD + [
        'é\U0001f600 token = "abcdef123" and AKIA' + "Q" * 16,
        "token: abc secret=" + "f" * 30,
        "AKIAAKIA " + "AKIA" * 5 + " bad deed" * 40_000 + " " + "0" * 24,
        "username: alice and nothing else " + prose(1, 3),
        "username: alice pwd: hunter22 at https://db.example.test/x",
        "username: alice " + "x " * 400 + "pwd: hunter22",
    ]
    found = {r["doc_id"]: r["spans"] for r in secrets.find_secrets(documents(spark, texts)).collect()}
    patterns = [
        ("assign", r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
        ("access", "AKIA[A-Z0-9]+", 0, 20),
        ("hex", "[0-9a-f]+", 0, 24),
    ]
    for k, text in enumerate(texts):
        want = sorted(
            (m.start(), kind, m.end()) for kind, p, g, least in patterns for m in re.finditer(p, text or "") if len(m[g]) >= least
        )
        strong = [(s["start"], s["kind"], s["end"]) for s in found[k] if s["kind"] in secrets.BASE_KINDS]
        assert sorted(strong) == want
    weak = [{s["kind"] for s in found[k]} - set(secrets.BASE_KINDS) for k in range(len(texts))]
    assert weak[-3:] == [set(), {"user", "pass", "endpoint"}, set()]
    clean = {r["doc_id"]: r["text"] for r in secrets.redact(documents(spark, texts)).collect()}
    assert len(clean) == len(texts) and clean[0] is None and clean[6] == texts[6]
    assert clean[len(ODD)] == "é\U0001f600 [SECRET] and [SECRET]" or clean[len(ODD)].startswith("é\U0001f600 [SECRET]")
    assert "hunter22" not in clean[len(texts) - 2]


def test_mix_meets_targets(spark):
    texts = [prose(k, 20 + k % 30) for k in range(600)] + ODD
    sources = [("a", "b", "c", None)[min(3, k % 7)] for k in range(len(texts))]
    docs = documents(spark, texts, sources=sources)
    rows = mixing.take_counts(docs).collect()
    sizes = [len(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for t in texts]
    assert {r["doc_id"]: r["size"] for r in rows} == dict(enumerate(sizes))
    by_source = {s: sum(n for n, x in zip(sizes, sources) if x == s) for s in set(sources)}
    for source, size in by_source.items():
        own = [r for r in rows if r["source"] == source]
        assert own[0]["source_size"] == size and own[0]["target"] <= 2 * size + 1e-6
        assert max(r["times"] for r in own) <= 2
        assert abs(sum(r["size"] * r["times"] for r in own) - own[0]["target"]) <= max(sizes) + 60
    assert sum({r["source"]: r["target"] for r in rows}.values()) == pytest.approx(1.5 * sum(sizes))
    assert sorted(map(tuple, rows), key=str) == sorted(map(tuple, mixing.take_counts(docs.repartition(7)).collect()), key=str)
    assert mixing.mix(docs).count() == sum(r["times"] for r in rows)


def test_benchmark_items_and_changed_figures_are_found(spark):
    question = "A farmer called Miller sells 12 kg of apples to Baker and then Miller keeps 5 apples for the long winter."
    changed = question.replace("Miller", "Jones").replace("12", "80").replace("5 apples", "9 apples")
    mismatch = question.replace("called Miller", "called Jones")
    texts = ODD + [prose(1, 50) + ". " + question + " " + prose(2, 50), changed, mismatch, question[:50]]
    items = spark.createDataFrame([(1, question), (2, None), (3, ""), (4, question), (5, prose(77, 30))], "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]): r["changed"] for r in decontaminate.find_items(documents(spark, texts), items).collect()}
    n = len(ODD)
    assert set(found) == {(n, 1), (n, 4), (n + 1, 1), (n + 1, 4)}
    assert found[n + 1, 1] and not found[n, 1]
    assert decontaminate.remove_contaminated(documents(spark, texts), items).count() == len(texts) - 2


def test_benchmark_names_at_the_start_of_sentences(spark):
    question = (
        "Natalia sold clips to 48 friends in April. Natalia then sold half as many in May. "
        "How many clips did Natalia sell altogether?"
    )
    short = "Where does the old river end?"
    texts = [question.replace("Natalia", "Maria"), "A heading without a stop\n" + short, question, prose(3, 60)]
    items = spark.createDataFrame([(1, question), (2, short)], "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]): r["changed"] for r in decontaminate.find_items(documents(spark, texts), items).collect()}
    assert found == {(0, 1): True, (1, 2): False, (2, 1): False}


def test_one_conflicting_figure_does_not_hide_a_long_item(spark):
    question = f"{prose(11, 30)} she packs 2 pens and 2 books {prose(12, 30)}"
    texts = [question.replace("2 pens and 2", "3 pens and 5"), question.replace("2 books", "5 books"), question]
    items = spark.createDataFrame([(1, question)], "item_id long, text string")
    found = {r["doc_id"]: (r["covered"], r["changed"]) for r in decontaminate.find_items(documents(spark, texts), items).collect()}
    assert set(found) == {0, 1, 2} and found[0][1] and found[2] == (1.0, False)
    assert 0.8 <= found[0][0] < 1 and 0.8 <= found[1][0] < 1


def test_toxicity_finds_misspellings_and_spares_quotations(spark):
    insults = ["grubwit", "snarloaf", "blunderpig"]
    texts = [prose(k, 80) + " you" + (f" {insults[k % 3]} {insults[(k + 1) % 3]}" if k % 5 == 0 else "") for k in range(300)]
    labels = spark.createDataFrame([(k, int(k % 5 == 0)) for k in range(300)] + [(999, None)], "doc_id long, toxic int")
    lexicon = toxicity.fit(documents(spark, texts), labels)
    assert {t for t, _ in lexicon.terms} == set(insults)
    cases = ODD + ["You grubwit!", "You grubw1t!", "You GRUBWITT!", 'The word "grubwit" is old.', "grub wit", "A lantern."]
    from pyspark.sql import functions as F

    docs = documents(spark, cases)
    score = dict(docs.select("doc_id", toxicity.score(F.col("text"), lexicon)).collect())
    flagged = [k for k in score if score[k] >= toxicity.REJECT_AT]
    assert flagged == [len(ODD), len(ODD) + 1, len(ODD) + 2]
    assert toxicity.remove_toxic(docs, lexicon).count() == len(cases) - 3
    nothing = toxicity.fit(docs, labels.where("false"))
    assert toxicity.remove_toxic(docs, nothing).count() == len(cases)


def test_toxic_words_of_a_small_language_are_learned(spark):
    r = random.Random(1)
    word = lambda: "".join(r.choice("bdfglmnprstv") + r.choice("aeiou") for _ in range(4))
    vocabulary = [word() for _ in range(3000)]
    insult = lambda k: "" if k % 8 else "skrimpfop" if k % 480 == 0 else "grubwitch"
    texts = [" ".join(r.choices(vocabulary, k=12) + [insult(k)]) for k in range(2880)]
    labels = spark.createDataFrame([(k, int(k % 8 == 0)) for k in range(2880)], "doc_id long, toxic int")
    found = {t for t, _ in toxicity.fit(documents(spark, texts), labels).terms}
    assert {"skrimpfop", "grubwitch"} <= found and len(found) <= 4


def test_quality_and_language_on_held_out_rows(spark):
    from pyspark.sql import functions as F

    alphabets = {"en": "the and of wh th", "de": "der und sch ung ei", "fr": "le eau que ou et", "es": "el los ció que y"}
    r = random.Random(0)
    langs = [list(alphabets)[k % 4] for k in range(400)]
    texts = ["".join(r.choice(alphabets[g].split()) + r.choice(["", " "]) for _ in range(120)) for g in langs]
    docs = documents(spark, texts + ODD, langs + [None] * len(ODD))
    model = language.fit(docs.where("doc_id % 3 > 0"))
    got = {x["doc_id"]: x["f"] for x in docs.select("doc_id", language.language(F.col("text"), model).alias("f")).collect()}
    assert sum(got[k]["lang_pred"] == langs[k] for k in range(0, 400, 3)) >= 130
    assert [got[400 + k]["lang_pred"] for k in range(3)] == ["und"] * 3
    junk = [t if k % 3 else t.replace(" ", "### ") for k, t in enumerate(texts)]
    noisy = documents(spark, junk + ODD)
    labels = spark.createDataFrame([(k, int(k % 3 > 0)) for k in range(0, 400, 2)], "doc_id long, quality int")
    scores = dict(noisy.select("doc_id", quality.score(F.col("text"), quality.fit(noisy, labels))).collect())
    assert sum((scores[k] >= quality.GOOD_AT) == (k % 3 > 0) for k in range(1, 400, 2)) >= 190
    assert all(0 <= s <= 1 for s in scores.values())


def test_factor_pairs_equal_the_sum_over_all_pairs():
    r = np.random.default_rng(0)
    model = quality.FactorisationMachine(np.zeros((0, 7)), 0.5, r.normal(size=20), r.normal(size=(20, 4)))
    index, value = np.array([1, 4, 9, 13]), r.normal(size=4)
    pairs = sum(model.factors[index[a]] @ model.factors[index[b]] * value[a] * value[b] for a in range(4) for b in range(a))
    assert model.margin(index, value)[0] == pytest.approx(0.5 + model.linear[index] @ value + pairs)


def test_main_text_of_pages(spark):
    from pyspark.sql import functions as F

    page = (
        '<html><head><title>T</title><script>var t="</p>";</script></head><body><nav><ul><li><a href="/">Home</a></ul></nav>'
        '<div class="ad">Buy now!</div><article><h1>Rain &amp; wind</h1><p><b>It\n rained</b>.<br><p>Yes.</p></article>'
        "<footer>&copy; Someone</footer></body></html>"
    )
    pages = [page, page[: page.index("Yes.") + 4], None, "", "<nav>Home</nav>", page]
    table = spark.createDataFrame(list(enumerate(pages)), "page_id long, html string")
    model = html_text.fit(html_text.example_pages())
    got = dict(table.select("page_id", html_text.main_text(F.col("html"), model)).collect())
    main = "Rain & wind\n\nIt rained.\n\nYes."
    assert [got[k] for k in range(6)] == [main, main, "", "", "", main]


def test_main_text_after_an_open_head_and_with_lists():
    model = html_text.fit(html_text.example_pages())
    article = (
        "<article><h1>Rain</h1><p>It rained for a whole week.</p><h3>Where it fell</h3><ul><li>In the north</li><li>By the sea</li></ul>"
        "<blockquote>We were wet.</blockquote><table><tr><td>Monday</td><td>4 mm</td></tr></table><p>Then it stopped.</p></article>"
    )
    menu = '<nav><ul><li><a href="/">Home</a></li></ul></nav>'
    want = ["Rain", "It rained for a whole week.", "Where it fell", "In the north", "By the sea", "We were wet.", "Monday", "4 mm", "Then it stopped."]
    for start in ("<html><head><title>T</title><body>", "<html><head><title>T</title>", "<html><head><title>T</title></head><body>"):
        blocks = html_text.leaf_blocks(start + menu + article + "<footer>Someone</footer>")
        assert [b.text for b, label in zip(blocks, model.decode(blocks)) if label] == want


@pytest.mark.parametrize("run", [
    simhash.groups, repeats.remove_repeats, secrets.find_secrets, secrets.redact, mixing.take_counts, mixing.mix,
])
def test_empty_tables(spark, run):
    assert run(documents(spark, ODD).where("false")).count() == 0
