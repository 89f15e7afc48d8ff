"""Classifiers on held-out documents, fingerprints and page texts on made-up ones."""

import hashlib
import random
import time
import zlib

import numpy as np
import pytest
import xxhash

from shoplens.llm import html_text, quality, toxicity, training, winnowing


def labelled(spark, toxic=True, count=400, seed=3):
    """Made-up documents; the labelled ones have a telling word, or are all capitals."""
    rng = random.Random(seed)
    words = ["".join(rng.choices("abcdefg", k=rng.randint(2, 6))) for _ in range(300)]
    rows, labels = [], []
    for i in range(count):
        text = rng.choices(words, k=rng.randint(20, 80))
        marked = i % 4 == 0
        if marked and toxic:
            text.insert(rng.randrange(len(text)), rng.choice(["zzrude", "zzvile"]))
        rows.append((i, " ".join(text).upper() + "!!" if marked and not toxic else " ".join(text), "x"))
        labels.append((i, int(marked if toxic else not marked)))
    rows += [(count, None, "x"), (count + 1, "", "x")]
    return (spark.createDataFrame(rows, "doc_id long, text string, score string"),
            spark.createDataFrame(labels, f"doc_id long, {'toxic' if toxic else 'quality'} int"), dict(labels))


@pytest.mark.parametrize("toxic", [True, False])
def test_held_out_documents_are_told_apart(spark, toxic):
    docs, labels, truth = labelled(spark, toxic)
    score = toxicity.score_toxicity if toxic else quality.score_quality
    rows = {r["doc_id"]: r for r in training.report(score(docs, labels), 0.5).collect()}
    assert len(rows) == docs.count()
    held = [i for i in truth if zlib.crc32(str(i).encode()) % 5 == 0]
    assert held == [i for i in truth if rows[i]["held_out"]]
    assert np.mean([rows[i]["predicted"] == truth[i] for i in held]) > 0.95
    assert all(0 <= r["score"] <= 1 and r["predicted"] == (r["score"] >= 0.5) for r in rows.values())


@pytest.mark.parametrize("score", [toxicity.score_toxicity, quality.score_quality])
def test_labels_of_one_kind_or_none_give_a_constant(spark, score):
    docs, labels, _ = labelled(spark, score is toxicity.score_toxicity, 40)
    name = labels.columns[1]
    assert score(docs, labels.where(f"{name} = 1")).select("score").distinct().count() == 1
    assert score(docs, labels.limit(0)).where("score between 0 and 1").count() == docs.count()


def test_a_term_pair_can_matter_where_its_terms_do_not():
    """Both terms are common in either class; only their meeting is toxic."""
    rng = np.random.default_rng(1)
    rows, labels = [], []
    for _ in range(600):
        a, b = rng.integers(0, 2, 2)
        rows.append(np.array(sorted([10 * a + 1, 10 * b + 2, int(rng.integers(30, 40))]), np.uint32))
        labels.append(int(a and b))
    model = toxicity.FactorizationMachine(buckets=64).fit(rows, np.array(labels), epochs=30)
    assert np.mean([(model.probability(r) >= 0.5) == y for r, y in zip(rows, labels)]) > 0.95


def test_a_learned_pair_counts_as_much_in_a_long_text():
    """Two terms that are toxic only together, among hundreds that say nothing."""
    rng = np.random.default_rng(2)
    rows, labels = [], []
    for _ in range(1500):
        a, b = rng.integers(0, 2, 2)
        filler = rng.choice(np.arange(100, 4000), 300, replace=False)
        rows.append(np.array(sorted([10 * a + 1, 10 * b + 2, *filler]), np.uint32))
        labels.append(int(a and b))
    model = toxicity.FactorizationMachine(buckets=4096).fit(rows[:1000], np.array(labels[:1000]), epochs=30)
    assert np.mean([(model.probability(r) >= 0.5) == y for r, y in zip(rows[1000:], labels[1000:])]) > 0.95
    short, long = np.array([11, 12], np.uint32), np.array([11, 12, *range(4000, 4090)], np.uint32)
    assert model.decision(long) == pytest.approx(model.decision(short))


def test_a_term_that_tells_nothing_alone_counts_beside_another():
    """Term 1 is as common in toxic texts as in others, but with term 2 it makes a text toxic."""
    rng = np.random.default_rng(5)
    rows, labels = [], []
    for i in range(3000):
        a, b, c = i % 4 == 0, i % 3 == 0, i % 12 in (1, 2, 7)
        filler = rng.choice(np.arange(100, 4000), 100, replace=False)
        rows.append(np.array(sorted([1] * a + [2] * b + [3] * c + [*filler]), np.uint32))
        labels.append(int(a and b or c))
    labels = np.array(labels)
    toxic_share = [np.mean([1 in r for r, y in zip(rows, labels) if y == side]) for side in (0, 1)]
    assert toxic_share[0] == pytest.approx(toxic_share[1], abs=0.01)
    model = toxicity.FactorizationMachine(buckets=4096).fit(rows[:2000], labels[:2000], epochs=30)
    assert np.mean([(model.probability(r) >= 0.5) == y for r, y in zip(rows[2000:], labels[2000:])]) > 0.95


def plain_winnow(text):
    """Kept (hash, position) of a text, straight from the definition."""
    import re

    words = re.split(r"\s+", text or "", flags=re.ASCII)
    size = winnowing.GRAM_WORDS

    def gram(run):  # Spark hashes several values one after the other
        seed = 42
        for word in run:
            seed = xxhash.xxh64_intdigest(word.encode(), seed)
        return seed

    grams = [gram(words[i:i + size]) for i in range(max(len(words) - size + 1, 1))]
    grams = [(h - (1 << 64) if h >> 63 else h) >> 32 for h in grams]
    kept = set()
    for i in range(max(len(grams) - winnowing.WINDOW_GRAMS + 1, 1)):
        window = range(i, min(i + winnowing.WINDOW_GRAMS, len(grams)))
        at = min(window, key=lambda j: (grams[j], -j))
        kept.add((grams[at], at))
    return kept


def test_fingerprints_equal_the_definition(docs, texts):
    rows = {r["doc_id"]: r for r in winnowing.fingerprint_report(docs).collect()}
    ids = sorted(texts)
    assert sorted(rows) == ids
    alike = lambda a, b: len(a & b) / len(a | b)
    for i, doc_id in enumerate(ids):
        text, following = (texts[ids[j % len(ids)]] or "" for j in (i, i + 1))
        half = len(text) // 2
        edited = text[:len(text) - half] + following[:half]
        kept = [plain_winnow(t) for t in (text, edited, following)]
        hashes = [{h for h, _ in k} for k in kept]
        row = rows[doc_id]
        read = {tuple(int(x, 16) for x in part.split("@")) for part in row["fingerprint"].split()}
        assert read == {(h & 0xFFFFFFFF, at) for h, at in kept[0]}
        assert (row["n_chars"], row["edited_sha256"]) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert row["near_edited"] == pytest.approx(alike(hashes[0], hashes[1]))
        assert row["near_next"] == pytest.approx(alike(hashes[0], hashes[2]))
    assert winnowing.fingerprint_report(docs.limit(0)).count() == 0


def test_fingerprints_use_no_python(docs):
    plan = winnowing.fingerprint_report(docs)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan and "SinglePartition" not in plan


#: Made-up pages of four templates, with the text that a reader would call the article.
PAGES = [
    ("http://a.example/1", "<html><head><title>T</title><style>p{}</style></head><body><nav><ul><li><a>Home</a></li>"
     "<li>News</li></ul></nav><div class='ad'>Buy</div><article><header><h1>Big &amp; small</h1></header><p>One <b>bo</b>ld"
     "\n  word<br>x &lt; y<p>Two</p><div class='comments'><p>First!</p></div></article><footer>&copy;</footer>",
     "Big & small One bold word x < y Two"),
    ("http://a.example/2", "<html><body><nav><li>Home</nav><article><h1>Other</h1><form>Name</form></article></body>", "Other"),
    ("http://b.example/1", "<body><header>Site</header><div id=content class='post has-sidebar'><h2>Head</h2><p>" + "Long text. " * 9 +
     "</p><script>if (a<b) '</p>'</script></div><div class='sidebar'><p>" + "Side " * 99 + "</p></div><aside>Note</aside></body>",
     "Head " + " ".join(["Long text."] * 9)),
    ("http://b.example/2", "<body><header>Site</header><div id=content class='post has-sidebar'><p>Short</p></div><div>Imprint</div></body>", "Short"),
    (None, None, ""), ("", "", ""), ("http://c.example/", "plain text &eacute;", "plain text é"),
    ("http://c.example/x", "<div class='cookie-notice'>Accept</div><!-- <p>no</p> -->", ""),
]


def test_page_texts_are_the_articles(spark):
    rows = [(i, url, page, "x") for i, (url, page, _) in enumerate(PAGES)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, host string")
    found = {r["page_id"]: r for r in html_text.extract_text(pages.union(pages)).collect()}
    for i, (url, _, text) in enumerate(PAGES):
        assert (found[i]["url"], found[i]["text"], found[i]["n_chars"]) == (url, text, len(text))
    assert html_text.extract_text(pages.union(pages)).count() == 2 * len(PAGES)
    assert html_text.extract_text(pages.limit(0)).count() == 0


@pytest.mark.parametrize("page, text", [
    ("<article class='post category-social'><p>One</p></article>", "One"),
    ("<article class='post social'><p>One</p><article class=comment>First!</article></article>", "One"),
    ("<main class=widget><p>One</p></main>", "One"),
    ("<div class='post tag-advertising category-search'><p>One</p></div>", "One"),
    ("<div class='page social'><h1>Head</h1><p>Long text</p><div class=share>Send</div></div>", "Head Long text"),
    ("<div class='post'><p>One</p></div><div class=comments><p>A long comment</p></div>", "One"),
])
def test_class_names_do_not_hide_the_article(spark, page, text):
    """Made-up pages whose article has a class like that of a menu or an advert."""
    pages = spark.createDataFrame([(1, "http://a.example/", page)], "page_id long, url string, html string")
    assert html_text.extract_text(pages).first()["text"] == text


def test_each_template_of_a_host_has_its_own_article(spark):
    """Made-up pages with an article element, two templates without, and a title and section beside the text."""
    made = [("<nav>Home</nav><article><p>One</p></article>", "One"),
            ("<nav>Home</nav><div class=story><p>Two, and much longer than all others here</p></div>", "Two, and much longer than all others here"),
            ("<nav>Home</nav><div class=recipe><ul><li>Three</ul></div>", "Three"),
            ("<nav>Home</nav><h1>Title</h1><div class=story><p>Four</p></div><section><p>Five</p></section>", "Title Four Five")]
    for url in ("http://a.example/", None):
        pages = spark.createDataFrame([(i, url, page) for i, (page, _) in enumerate(made)],
                                      "page_id long, url string, html string")
        found = {r["page_id"]: r["text"] for r in html_text.extract_text(pages).collect()}
        assert found == {i: text for i, (_, text) in enumerate(made)}


def test_wrappers_hold_repeated_and_optional_slots():
    slots = lambda *paths: html_text.fold([html_text.Slot(p, False, False, 1) for p in paths])
    merged = html_text.align(slots("h1", "p", "p", "foot"), slots("h1", "note", "p", "foot"))
    assert [(s.path, s.repeated, s.optional) for s in merged] == [
        ("h1", False, False), ("note", False, True), ("p", True, False), ("foot", False, False)]
    assert [s.path for s in slots("dt", "dd", "dt", "dd", "end")] == ["dt", "dd", "end"]


def test_spam_in_ordinary_words_is_told_from_prose():
    """Made-up texts of lower-case words, alike in everything but the words."""
    rng = random.Random(9)
    common = ["".join(rng.choices("abcdefg", k=rng.randint(2, 6))) for _ in range(300)]
    spam = "buy cheap pills now free offer click here win cash".split()
    rows, labels = [], []
    for i in range(500):
        good = i % 3 > 0
        words = rng.choices(common, k=60) + rng.choices(common if good else spam, k=8)
        rng.shuffle(words)
        rows.append(quality.text_ngrams(" ".join(words)))
        labels.append(int(good))
    model = quality.NaiveBayesSvm().fit(rows[:400], np.array(labels[:400]))
    assert [model.probability(r) >= 0.5 for r in rows[400:]] == [y == 1 for y in labels[400:]]


def test_long_words_are_read_to_their_end():
    assert quality.word_form("a1" * 50 + "B") != quality.word_form("a1" * 50 + "b")
    assert quality.word_form("so" + "!" * 9) != quality.word_form("so" + "!" * 10)


def test_the_solver_reaches_the_least_hinge_loss():
    """Against plain subgradient descent, on classes that overlap."""
    rng = np.random.default_rng(4)
    labels = rng.integers(0, 2, 120)
    rows = [np.unique(rng.integers(0, 12, 6) + 6 * y).astype(np.uint32) for y in labels]
    model = quality.NaiveBayesSvm(buckets=32).fit(rows, labels, epochs=300)
    scaled = np.zeros((len(rows), 33))
    for x, terms in zip(scaled, rows):
        x[terms], x[-1] = model._scaled(terms), 1
    signs = 2 * labels - 1
    loss = lambda w: w @ w / 2 + np.maximum(0, 1 - signs * (scaled @ w)).sum()
    plain = np.zeros(33)
    best = loss(plain)
    for step in range(1, 20_000):
        wrong = signs * (scaled @ plain) < 1
        plain -= (plain - (signs[wrong, None] * scaled[wrong]).sum(axis=0)) / (step + 100)
        best = min(best, loss(plain))
    assert loss(np.append(model.weights, model.bias)) <= best * 1.001


@pytest.mark.parametrize("page, text", [
    ("super<wbr>cali <img src=x>frag<img src=y>ile", "supercali fragile"),
    ("<a title='x > y' href=z?q=\"1>so</a>", "so"),
    ("it's <b class=a\">5\"</b> long", "it's 5\" long"),
    ("cut off in a tag <a href='x", "cut off in a tag"),
])
def test_markup_inside_lines(page, text):
    assert [t for _, t in html_text.text_slots(f"<p>{page}")] == [text]


@pytest.mark.parametrize("part", ["<a ", "<a '", "<a b='", "<!", "<div>x", "<nav>x", "<b><p>x</p>", "</p>", "<b>", "<i></b>"])
def test_broken_pages_take_linear_time(part):
    """Made-up pages of a megabyte that is never closed."""
    start = time.perf_counter()
    html_text.text_slots("<p>" + part * (1_000_000 // len(part)))
    assert time.perf_counter() - start < 20
