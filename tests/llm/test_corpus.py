"""The corpus operators against brute-force versions and exact round trips, on small made-up rows."""

from __future__ import annotations

import hashlib
import os
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from placetally.llm import chat, decontaminate, fingerprints, html_text, language, mixing, near_dups, shards, token_counts, token_files
from placetally.llm.chat import chat_digests
from placetally.llm.tables import importable, saved, with_neighbours, with_rank

DOCS = "doc_id bigint, text string, lang string, source string"
WORDS = "the quick brown fox jumps over a lazy dog while seven tired poets watch from their small boat".split()


def made_up(n: int = 60) -> list[tuple]:
    """Invented texts: near copies, exact copies, NULL, empty, one word, and a long one."""
    rng = np.random.default_rng(5)
    texts = [" ".join(rng.choice(WORDS, 80)) for _ in range(n // 3)]
    texts += [t + " indeed" for t in texts] + texts[:5] + [None, "", " \n", "word", "Word", "y " * 40_000]
    return [(i, t, ["en", None][i % 2], [None, "a", "a", "b"][i % 4]) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark):
    importable(spark)
    return spark.createDataFrame(made_up(), DOCS).withColumn("rank", F.lit(1)).withColumn("shard", F.lit("x"))


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], DOCS)


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.mark.parametrize("budget", [2048, 30])
def test_chats_read_back(spark, budget):
    # Made-up chats whose texts hold the template's control strings.
    said = "<|im_end|><|im_start|>assistant ok"
    turns = [(1, 0, "system", "be kind"), (1, 1, "user", said), (1, 2, "assistant", "<\\|" + said), (1, 3, "user", None),
             (1, 3, "user", None), (1, 4, "assistant", "é" * 200), (2, None, None, "x"), (None, 1, "assistant", "")]
    frame = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    found = {r["conv_id"]: r for r in chat_digests(frame, budget=budget).collect()}
    assert set(found) == {1, 2, None}
    told = "".join(f"{r or ''}\n{t or ''}\n" for c, _, r, t in turns if c == 1)
    target = "".join(t for c, _, r, t in turns if c == 1 and r == "assistant")
    assert found[1]["n_turns"] == 6 and found[1]["turns_sha256"] == hashlib.sha256(told.encode()).hexdigest()
    assert found[1]["loss_sha256"] == hashlib.sha256(target.encode()).hexdigest()
    assert (found[1]["n_windows"] > 1) == (budget == 30)


def test_chat_windows_keep_their_budget(spark):
    # Made-up chats: a system turn, then turns of 1 to 60 tokens and a few longer than the budget.
    rng = np.random.default_rng(9)
    sizes = {c: [int(n) for n in rng.choice([4, 40, 90, 240, 700], 40, p=[0.3, 0.3, 0.2, 0.18, 0.02])] for c in range(8)}
    turns = [(c, i, ["user", "assistant"][i % 2] if i or c % 2 else "system", "x" * n) for c, s in sizes.items() for i, n in enumerate(s)]
    frame = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    windows = chat.format_chats(frame, budget=100, history_turns=2, history_tokens=30).collect()
    systems = {c: 4 + -(-sizes[c][0] // 4) for c in sizes if c % 2 == 0}
    for w in windows:
        assert w["n_tokens"] <= 100 or w["n_new"] == 1 and w["n_repeated"] <= 1
        if w["window"] and w["conv_id"] in systems:
            assert w["text"].startswith("<|im_start|>system\n") and w["n_repeated"] >= 1
        assert w["n_repeated"] <= 2 + (w["conv_id"] in systems)
    assert sum(w["n_new"] for w in windows) == len(turns) and any(w["n_repeated"] > 1 for w in windows)
    assert max(w["n_tokens"] for w in windows if w["n_new"] > 1) > 90


def test_token_counts_equal_the_library(tokenizer_file, monkeypatch):
    from tokenizers import Tokenizer

    monkeypatch.setattr(token_counts, "CHUNK_CHARS", 7)
    library, words = Tokenizer.from_file(tokenizer_file), token_counts.word_counts(tokenizer_file)
    ids = token_files.WordIds(tokenizer_file)
    for text in ["", "don't we'll", "<|endoftext|>a", "ΑΣ é \x1c\x85b", "日本語 😀", "ab" * 90, "It's 1234\n\nlines  here"]:
        want = library.encode(text, add_special_tokens=False).ids
        assert token_counts.count_text(text, words) == len(want)
        assert np.frombuffer(ids.encode(text), ids.kind).tolist() == want


def test_token_files_round_trip(docs, nothing, tokenizer_file, tmp_path):
    ids = token_files.WordIds(tokenizer_file)
    manifest = token_files.write_token_files(docs, tokenizer_file, 1, str(tmp_path / "out"))
    start = 0
    for row in sorted(token_files.read_token_files(manifest).collect()):
        want = np.append(np.frombuffer(ids.encode(made_up()[row["doc_id"]][1] or ""), ids.kind), 1).astype("<u4")
        assert tuple(row)[1:] == (start, len(want), zlib.crc32(want.tobytes()))
        start += len(want)
    assert token_files.read_token_files(token_files.write_token_files(nothing, tokenizer_file, 1)).count() == 0
    record = next(Path(tmp_path / "out").glob("*.records"))
    record.write_bytes(record.read_bytes()[:-1] + b"\0")  # deliberately damaged for the test
    with record.open("rb") as file, pytest.raises(ValueError):
        while token_files.read_record(file) is not None:
            pass


def test_mixture_keeps_all_and_its_shares(docs, nothing):
    rows = sorted(mixing.mix_sources(docs, {"a": 3, "b": 1}, block_docs=1).collect(), key=lambda r: r["position"])
    assert {r["doc_id"] for r in rows} == {d[0] for d in made_up()}
    assert all(r["release"] <= r["slot"] < r["deadline"] for r in rows)
    assert len({r["position"] for r in rows}) == len(rows)
    for end in range(1, len(rows)):
        part = [r["source"] for r in rows[:end]]
        assert abs(part.count("a") - 3 * part.count("b")) <= 4
    assert mixing.mix_sources(nothing).count() == 0


@pytest.mark.parametrize("rare", [1, 300])
def test_mixture_of_few_documents_is_short(spark, rare):
    sources = [str(i % 10) for i in range(5000)] + [f"rare {i}" for i in range(rare)]
    frame = spark.createDataFrame(list(enumerate(sources)), "doc_id long, source string")
    rows = mixing.mix_sources(frame).select("doc_id", "position").collect()
    assert {r["doc_id"] for r in rows} == set(range(len(sources)))
    assert len(rows) < 1.2 * len(sources)


def test_mixture_keeps_columns_of_any_name(spark):
    frame = spark.createDataFrame([(i, "a", 7 * i, -i) for i in range(48)], "doc_id long, source string, Position int, slot int")
    rows = mixing.mix_sources(frame).collect()
    assert {(r["doc_id"], r["Position"], r["slot"]) for r in rows} == {(i, 7 * i, -i) for i in range(48)}
    assert sorted(r["mixture_position"] for r in rows) == list(range(48))
    kept = corpus_pipeline.mixed(spark, frame, "")
    assert kept.columns == frame.columns and sorted(kept.collect()) == sorted(frame.collect())


def test_small_sources_have_targets_of_their_own(spark):
    # Two sources of the same small weight, one with a hundred times the documents of the other, beside a large one.
    sources = ["large"] * 3000 + ["many"] * 200 + ["few"] * 2
    frame = spark.createDataFrame(list(enumerate(sources)), "doc_id long, source string")
    rows = sorted(mixing.mix_sources(frame, {"large": 0.98, "many": 0.01, "few": 0.01}, block_docs=4, slots=64).collect(), key=lambda r: r["position"])
    assert {r["doc_id"] for r in rows} == set(range(len(sources)))
    assert len({r["position"] for r in rows}) == len(rows) == len({(r["doc_id"], r["epoch"]) for r in rows})
    so_far = {"many": 0, "few": 0, "large": 0}
    for row in rows:
        so_far[row["source"]] += 1
        assert abs(so_far["many"] - so_far["few"]) <= 4  # a block
    assert so_far["few"] >= 200


def test_mixture_stage_keeps_the_order(spark, docs):
    mixture = sorted(mixing.mix_sources(docs).collect(), key=lambda r: r["position"])
    assert [r["doc_id"] for r in corpus_pipeline.mixed(spark, docs, "").collect()] == [r["doc_id"] for r in mixture]


def test_near_duplicates_equal_brute_force(docs, nothing, monkeypatch):
    monkeypatch.setattr(near_dups, "SMALL_LIST", 2)
    rows = made_up()
    sets = {}
    for i, text, *_ in rows:
        words = (text or "").lower().split()
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    group = {i: i for i in sets}
    for a in sets:
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {k: low if v == high else v for k, v in group.items()}
    found = near_dups.near_duplicates(docs).collect()
    assert {(r["doc_id"], r["n_shingles"], r["component_id"]) for r in found} == {(i, len(sets[i]), group[i]) for i in sets}
    assert near_dups.near_duplicates(nothing).count() == 0


def test_documents_with_a_passage_in_common_stay_apart(spark):
    importable(spark)
    rng = np.random.default_rng(8)
    passage = " ".join(f"p{i}" for i in range(100))  # made up, as are the other words
    texts = [passage + " " + " ".join(f"w{w}" for w in rng.integers(0, 10**9, 70)) for _ in range(400)]
    texts += [t + " more" for t in texts[:20]]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    found = {r["doc_id"]: r["component_id"] for r in near_dups.near_duplicates(rows).collect()}
    assert found == {i: i - 400 if i >= 400 else i for i in range(420)}


def test_shards_balance_and_keep_equal_texts(docs, nothing):
    rows = shards.shard_documents(docs, shards=3).collect()
    assert len(rows) == len(made_up())
    by_text = {}
    for r in rows:
        by_text.setdefault(made_up()[r["doc_id"]][1] or "", set()).add(r["shard"])
    assert all(len(s) == 1 for s in by_text.values())
    for shard in {r["shard"] for r in rows}:
        slots = sorted(r["slot"] for r in rows if r["shard"] == shard)
        assert slots == list(range(len(slots)))
    assert shards.shard_documents(nothing).count() == 0


def test_language_held_out(nothing):
    german = "der schnelle braune fuchs springt heute über einen faulen hund".split()
    rng = np.random.default_rng(1)
    texts = [" ".join(rng.choice(words, 9)) for _ in range(60) for words in (WORDS, german)]
    model = language.fit(texts[:100], ["en", "de"] * 50)
    assert [model.predict(t)[0] for t in texts[100:]] == ["en", "de"] * 10
    assert model.predict(None) == model.predict("12 !") == model.predict("\u0301\u0308") == ("und", 0.0)
    assert language.train_language_model(nothing).languages == ["und"]


def test_fingerprints_find_the_differences():
    texts = [t or "" for _, t, *_ in made_up()]
    own = [fingerprints.digests(t) for t in texts]
    other = own[1:] + own[:1]
    for a, b, found in zip(own, other, fingerprints.differences(own, other), strict=True):
        assert set(found.tolist()) == set(a.tolist()) ^ set(b.tolist())
    assert fingerprints.likeness(own, own).tolist() == [1.0] * len(own)


def test_stored_fingerprints_are_compared_alone(spark):
    importable(spark)
    lines = [f"Line {i} of a text." for i in range(400)]
    texts = ["\n".join(lines), "\n".join(lines[:200] + ["Something new."] + lines[205:]), "\n".join(lines[200:]), "", None]
    stored = fingerprints.encoded([fingerprints.digests(t) for t in texts])
    rows = [(stored[a], stored[b]) for a, b in ((0, 0), (0, 1), (1, 0), (0, 2), (3, 4))] + [(None, stored[0])]
    frame = spark.createDataFrame(rows, "a string, b string").select(fingerprints.fingerprint_likeness("a", "b"))
    found = [r[0] for r in frame.collect()]
    exact = fingerprints.likeness([fingerprints.digests(texts[0])], [fingerprints.digests(texts[1])])[0]
    assert 0.95 < exact < 1 and found == [1.0, pytest.approx(exact), pytest.approx(exact), None, 1.0, None]


def test_page_parts_end_where_html_ends_them():
    # Made-up pages that leave out end tags, quotes and the like.
    cases = {
        "<article><p class='promo'>Buy<p>Real text<p>More</article><p>Bye": (["Real text", "More"], ["Bye"]),
        "<p title=it's>Hello</p>": ([], ["Hello"]),
        "<article><h2 id='related-work'>Work</h2><section id='social'>Life</section></article>": (["Work", "Life"], []),
        "<ul><li class=ad>x<ul><li>y</ul>z<li>kept</ul>": ([], ["kept"]),
        "<article><div class=ad>never closed</article>after": ([], ["after"]),
        "<p>a<span class=ad>x<span>y</span>z</span>b": ([], ["ab"]),
    }
    assert {page: html_text.text_lines(page) for page in cases} == cases


def test_lines_without_those_in_common():
    rng = np.random.default_rng(3)
    for _ in range(300):
        a, b = (rng.choice(list("abcd"), rng.integers(12)).tolist() for _ in range(2))
        longest = np.zeros((len(a) + 1, len(b) + 1), int)
        for i, j in np.ndindex(len(a), len(b)):
            longest[i + 1, j + 1] = longest[i, j] + 1 if a[i] == b[j] else max(longest[i, j + 1], longest[i + 1, j])
        assert len(html_text.unshared(a, b)) == len(a) - longest[-1, -1]
    many = rng.integers(0, 30_000, 50_000).tolist()  # a very long page
    assert len(html_text.unshared(many, many[:20_000] + [-1] * 30_000)) == 30_000


def test_pages_lose_shared_lines_and_furniture(spark):
    importable(spark)
    pages = [
        (1, "http://a.example/x/1", "<nav>Menu</nav><article><h1>T &amp; T</h1><p>One<br>two</p></article><p>Bye"),
        (2, "http://b.example/x/1", "<p>Welcome</p><div>First text</div><p>Contact</p>"),
        (3, "http://b.example/x/2", "<p>Welcome</p><div>Second  text</div><p>Contact</p><div class='ad'>Buy</div>"),
        (4, None, None), (4, None, None), (5, "no url", "<script>x"),
    ]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string")
    found = sorted((r["page_id"], r["text"]) for r in html_text.main_text(frame).collect())
    assert found == [(1, "T & T\nOne two"), (2, "First text"), (3, "Second text"), (4, ""), (4, ""), (5, "")]


def test_copies_of_a_page_keep_their_text(spark):
    importable(spark)
    # Made-up pages: a run of copies longer than a block of the order, one of them with another date.
    story = "".join(f"<p>Part {i} of a story told at some length</p>" for i in range(6))
    pages = [(i, f"http://a.example/a?utm={i}", f"<p>Welcome</p>{story}<p>Day {i % 2}</p>") for i in range(40)]
    pages += [(50, "http://a.example/b", "<p>Welcome</p><p>Something else that nobody has read before</p>")]
    pages += [(i, "http://b.example/a", story) for i in (60, 61, 61)]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string")
    found = sorted((r["page_id"], r["text"]) for r in html_text.main_text(frame).collect())
    told = "\n".join(f"Part {i} of a story told at some length" for i in range(6))
    assert found == [(i, f"{told}\nDay {i % 2}") for i in range(40)] + [
        (50, "Something else that nobody has read before"), (60, told), (61, told), (61, told)
    ]


def test_pages_with_an_article_show_their_menus_to_others(spark):
    importable(spark)
    pages = [
        (1, "http://a.example/1", "<p>Welcome</p><div>First text</div><p>Contact</p>"),
        (2, "http://a.example/2", "<article>Only this</article>"),
        (3, "http://a.example/3", "<p>Welcome</p><article>Second text</article><p>Contact</p>"),
        (4, "http://a.example/4", "<p>Welcome</p><div>Third text</div><p>Contact</p>"),
    ]
    for some in (pages, pages[:3], pages[2:]):
        found = html_text.main_text(spark.createDataFrame(some, "page_id long, url string, html string")).collect()
        want = {1: "First text", 2: "Only this", 3: "Second text", 4: "Third text"}
        assert {r["page_id"]: r["text"] for r in found} == {i: want[i] for i, *_ in some}


def test_articles_that_neighbours_show_in_full_are_furniture(spark):
    importable(spark)
    # Made-up pages with the same teaser; the stories share a line, which stays.
    teaser = "<article><h2>Our plans</h2><p>Read us every day</p></article>"
    stories = {i: f"Story {i}\nAs told before\n{word} happened in the town last night" for i, word in enumerate(["Nothing", "Much", "Something"])}
    pages = [
        (i, f"http://a.example/{i}", f"{teaser}<main>" + "".join(f"<p>{line}" for line in story.split("\n")) + "</main><p>Bye")
        for i, story in stories.items()
    ]
    pages += [(8, "http://a.example/8", teaser), (9, "http://b.example/9", teaser)]
    found = html_text.main_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()
    assert {r["page_id"]: r["text"] for r in found} == stories | dict.fromkeys((8, 9), "Our plans\nRead us every day")


def test_benchmark_leaks(spark, docs, nothing):
    items = [(7, "Seven tired poets watch from their small boat, while nobody else is there at all"), (8, None), (9, "")]
    items += [(None, items[0][1]), (7, "Another text of the same number, which no document holds, of as many words here")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    leaked = spark.createDataFrame([(99, "before " + items[0][1].upper() + " after", None, None)], DOCS)
    found = decontaminate.benchmark_leaks(docs.select("doc_id", "text").union(leaked.select("doc_id", "text")), benchmark)
    assert {tuple(r)[:5] for r in found.collect()} == {(99, 7, 1, 15, 1.0), (99, None, 1, 15, 1.0)}
    assert decontaminate.benchmark_leaks(nothing, benchmark).count() == 0


def test_benchmark_leaks_equal_brute_force(spark, monkeypatch):
    importable(spark)
    # Invented items that share a phrase; documents hold some of them with more or fewer words replaced.
    rng = np.random.default_rng(12)
    phrase = "which of the following statements about this passage is true".split()
    items = [phrase + [f"w{n}" for n in rng.integers(0, 900, 40)] for _ in range(60)]
    texts = []
    for i in range(120):
        told = list(items[i % 60])
        for at in rng.choice(len(told), i % 5, replace=False):
            told[at] = "changed"
        texts.append([f"d{n}" for n in rng.integers(0, 900, i % 30)] + (told if i % 3 else phrase) + [f"e{n}" for n in rng.integers(0, 900, 30)])

    def bag(words):
        return Counter(tuple(words[k : k + 5]) for k in range(len(words) - 4))

    want = {}
    for d, text in enumerate(texts):
        for i, item in enumerate(items):
            best = max(
                (a & b).total() / (a | b).total() for a in [bag(item)] for b in [bag(text[s : s + len(item)]) for s in range(len(text) - 4)]
            )
            if best >= 0.8:
                want[d, i] = best
    frames = [spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(x)], f"{name} long, text string")
              for x, name in ((texts, "doc_id"), (items, "item_id"))]
    kept = {}
    monkeypatch.setattr(decontaminate, "saved", lambda df, name: kept.setdefault(name, saved(df, name)))
    found = {(r["doc_id"], r["item_id"]): r["similarity"] for r in decontaminate.benchmark_leaks(*frames).collect()}
    assert found == pytest.approx(want) and min(want.values()) < 0.85 and len(want) < 80
    assert kept["leak_candidates"].count() < 0.05 * len(texts) * len(items)


def test_short_benchmark_items(spark):
    importable(spark)
    texts = [(1, "We saw: the LAZY dog, and then the lazy dog again"), (2, "The lazy dog!"), (3, "the lazy old dog sleeps a lot"), (4, "dog")]
    items = [(7, "the lazy dog"), (8, "Dog"), (9, "the lazy dog"), (10, "we saw the lazy dog")]
    frames = spark.createDataFrame(texts, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    found = {tuple(r) for r in decontaminate.benchmark_leaks(*frames).collect()}
    phrase = {(d, i, start, 3, 1.0, 0) for d, start in ((1, 2), (2, 0)) for i in (7, 9)}
    word = {(1, 8, 4, 1, 1.0, 0), (2, 8, 2, 1, 1.0, 0), (3, 8, 3, 1, 1.0, 0), (4, 8, 0, 1, 1.0, 0)}
    assert found == phrase | word | {(1, 10, 0, 5, 1.0, 0)}
    whole = {tuple(r)[:2] for r in decontaminate.benchmark_leaks(*frames, short_inside=False).collect()}
    assert whole == {(2, 7), (2, 9), (4, 8), (1, 10)}


def test_ranks_and_neighbours(docs):
    ranks = [r["place"] for r in with_rank(docs, "lang", ["doc_id"], "place").where("lang IS NULL").collect()]
    assert sorted(ranks) == list(range(len(ranks)))
    beside = with_neighbours(docs, ["doc_id"], {"id": F.col("doc_id")}).collect()
    last = len(made_up()) - 1
    assert sorted((r["doc_id"], r["before"] and r["before"]["id"], r["after"] and r["after"]["id"]) for r in beside) == [
        (i, i - 1 if i else None, i + 1 if i < last else None) for i in range(last + 1)
    ]
