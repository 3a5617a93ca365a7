"""Corpus operators against brute-force versions on small invented rows."""

import collections
import hashlib
import os
import random
import re
import zlib

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tallyspark.llm import embeddings, html_text, mixing, near_duplicates, packing, quality, repeated_text, tokens, toxicity, url_rules

WORDS = "the of and river stone light quiet garden window market autumn silver paper bridge".split()
# Made-up texts with odd white space, characters and special strings.
ODD = [None, "", " ", "a", "a b a b a b a b", "é" * 60, "\0" * 70, "x\n\n  y \n x\n", "İSTANBUL ΣΑΣ <|endoftext|> don't", "ab" * 400, "😀 ½ 中文\x1cb"]


def prose(seed: int, n: int) -> str:
    r = random.Random(seed)
    return " ".join(r.choice(WORDS) + str(r.randrange(40)) * (r.random() < 0.5) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    base = [prose(i, 40 + 25 * i) for i in range(12)]
    near = [base[5] + " one more", base[5].replace("river", "lake", 1), base[9][200:]]
    return [*base, *near, base[3], base[3], *ODD]


@pytest.fixture(scope="module")
def docs(spark, texts):
    # Extra columns use names that the operators use inside.
    rows = [(i, t, ["en", "de", None][i % 3], ["a", "b", None][i % 3], i) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, copies long")


def test_url_rules_pick_the_longest_and_fall_back_to_phrases(spark):
    rules = [url_rules.site_rule("com", "/", "allow"), url_rules.site_rule("shop.com", "/en/", "block")]
    want = {
        "http://a.SHOP.com/en/1?x": ("a.shop.com", "/en/1", "shop.com/en/", "block"),
        "http://myshop.com/en/1": ("myshop.com", "/en/1", "com/", "allow"),
        "http://a.net/casino/": ("a.net", "/casino/", None, "block"),
        "http://a.net/casinos": ("a.net", "/casinos", None, "allow"),
        "no url": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(u, 1) for u in want], "url string, judged int")
    got = {r.url: tuple(r.judged_)[:4] for r in url_rules.judge_urls(pages, rules).collect()}
    assert got == want


def test_page_text_leaves_template_and_menus_out(spark):
    page = (
        "<html><head><title>t</title><script>var a='</p>'</script></head><body><nav><a>Home</a></nav><div>Accept our terms</div>"
        "<div class='x'><p>Body {0} &amp; <b>bold</b>\n text</p><p>more {0}</p></div><div id=comments>nice</div><footer>f</footer>"
    )
    rows = [(i, "http://h.org/", page.format(prose(i, 9))) for i in range(8)] + [(8, None, None), (9, "http://h.org/", "<p>a<br>b")]
    got = {r.page_id: r.main_text for r in html_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got[3] == f"Body {prose(3, 9)} & bold text\nmore {prose(3, 9)}"
    assert (got[8], got[9]) == ("", "a b")


def test_articles_are_judged_by_the_template_too(spark):
    teaser = "<body><article><p>In short {0}</p></article><div><p>{1}</p><p>{2}</p></div>"
    repeated = "<body><article><p>{1}</p><p>Write to our editors</p></article>"
    rows = [(i, f"http://{h}.org/", page.format(i, prose(i, 30), prose(i + 50, 30))) for h, page in (("a", teaser), ("b", repeated)) for i in range(8)]
    got = {(r.url[7], r.page_id): r.main_text for r in html_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got["a", 3] == f"In short 3\n{prose(3, 30)}\n{prose(53, 30)}"
    assert got["b", 3] == prose(3, 30)


def test_names_of_wrappers_and_articles_do_not_drop_the_page():
    story, comments = f"<p>{prose(1, 40)}</p>", f"<div class=comments><article class=comment>{prose(2, 60)}</article></div>"
    pages = [
        f"<div class='has-sidebar'><article>{story}</article><div class=sidebar>Other news</div>{comments}</div>",
        f"<div>Today</div><article class='post share'>{story}</article>{comments}",
        f"<div class='no-sidebar'>{story}<div class=widget>Other news</div></div>",
    ]
    # What stands beside an article is dropped only if the host's template holds it.
    assert [html_text.main_text(page, set()) for page in pages] == [prose(1, 40), f"Today\n{prose(1, 40)}", prose(1, 40)]


def test_embedding_links_equal_brute_force(spark):
    r = np.random.default_rng(1)
    centres = r.standard_normal((30, 16))
    vectors = [(centres[i % 30] + r.standard_normal(16) * 0.04).tolist() for i in range(200)]
    vectors += [vectors[0], [0.0] * 16, None, [float("nan")] * 16, [None] * 16]
    labels = [None if i == 5 else i % 2 for i in range(len(vectors))]
    rows = spark.createDataFrame([(i, v, n) for i, (v, n) in enumerate(zip(vectors, labels))], "vec_id long, embedding array<double>, label int")
    got = {r.vec_id: r for r in embeddings.linked_vectors(rows).collect()}
    usable = [i for i in range(201) if labels[i] is not None]
    unit = {i: np.array(vectors[i]) / np.linalg.norm(vectors[i]) for i in usable}
    links = {i: {j for j in usable if j != i and labels[i] == labels[j] and unit[i] @ unit[j] >= 0.98} for i in usable}
    for i in range(len(vectors)):
        seen, todo = {i}, [i]
        while todo:
            new = links.get(todo.pop(), set()) - seen
            seen |= new
            todo += new
        assert (got[i].n_links, got[i].component_id, got[i].kept) == (len(links.get(i, ())), min(seen), min(seen) == i)


def test_links_between_tight_groups_join_them(spark):
    # Two groups of ten around each centre: within a group vectors are nearer than any of the other group.
    r = np.random.default_rng(2)
    centres, steps, noise = r.standard_normal((150, 1, 1, 32)), r.standard_normal((150, 2, 1, 32)), r.standard_normal((150, 2, 10, 32))
    vectors = (centres + 0.1 * steps + 0.005 * noise).reshape(-1, 32)
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.98
    smallest = np.arange(len(near))
    while True:
        reached = np.where(near, smallest, len(near)).min(axis=1)
        if (reached == smallest).all():
            break
        smallest = reached
    order = r.permutation(len(near)).tolist()
    rows = spark.createDataFrame([(i, vectors[i].tolist(), 0) for i in order], "vec_id long, embedding array<double>, label int")
    got = {r.vec_id: (r.component_id, r.n_links) for r in embeddings.linked_vectors(rows).collect()}
    assert got == {i: (smallest[i], near[i].sum() - 1) for i in range(len(near))}


def test_rare_links_are_found_in_small_cells(spark, monkeypatch):
    # Cells of a few vectors part many of the 40 linked pairs, which lie among 3,000 vectors without links.
    monkeypatch.setattr(embeddings, "CELL", 4)
    r = np.random.default_rng(3)
    vectors = r.standard_normal((3080, 32))
    vectors[3040:] = vectors[3000:3040] + 0.18 * r.standard_normal((40, 32))
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.98
    rows = spark.createDataFrame([(i, vectors[i].tolist(), 0) for i in range(len(vectors))], "vec_id long, embedding array<double>, label int")
    got = {r.vec_id: r.component_id for r in embeddings.linked_vectors(rows).collect()}
    assert near.sum() > len(near) + 40
    assert got == {i: np.flatnonzero(near[i])[0] for i in range(len(near))}


def test_cuts_follow_the_size_of_a_label():
    for size in (10_000, 1_000_000, 10_000_000):
        depth = np.ceil(np.log2(size / embeddings.CELL))
        assert (1 - (1 - np.arccos(0.98) / np.pi) ** depth) ** embeddings._cuts(size) <= 1 - embeddings.RECALL


def shingles(text):
    w = (text or "").split()
    n = min(5, len(w))
    return collections.Counter(tuple(w[i : i + n]) for i in range(len(w) - n + 1)) if w else collections.Counter()


def test_near_duplicate_classes_equal_brute_force(docs, texts):
    sets = [shingles(t) for t in texts]
    label = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and sum((a & b).values()) >= 0.8 * sum((a | b).values()):
                    label[i] = min(label[i], label[j])
    got = near_duplicates.near_duplicates(docs).collect()
    assert {r.doc_id: r.class_id for r in got} == dict(enumerate(label))
    assert sum(r.kept for r in got) == len(set(label))
    repeated = docs.union(docs.limit(3)).union(docs.limit(1).withColumn("doc_id", F.lit(None).cast("long")))
    assert near_duplicates.distinct_documents(repeated).columns == docs.columns
    assert near_duplicates.distinct_documents(repeated).count() == len({r.class_id for r in got})
    assert near_duplicates.near_duplicates(docs.limit(0)).count() == 0


def test_large_groups_of_near_copies_stay_together(spark):
    random = np.random.default_rng(5)
    base = [f"w{i}" for i in range(120)]
    rows = []
    for i in range(700):
        words = list(base)
        for place in random.integers(0, 120, 1 + i % 3):
            words[place] = f"x{random.integers(10**9)}"
        rows.append((i, " ".join(words)))
    got = {r.doc_id: r.class_id for r in near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    elements = [near_duplicates.weighted_shingles(t) for _, t in rows]
    linked = near_duplicates.similar_pairs(elements, elements)
    smallest = np.arange(len(rows))
    while True:
        reached = np.where(linked, smallest, len(rows)).min(axis=1)
        if (reached == smallest).all():
            break
        smallest = reached
    assert got == dict(enumerate(smallest.tolist()))


def test_toxicity_is_learned_from_labels(spark):
    # Invented insults mark the toxic texts.
    rows = [(i, prose(i, 60) + (" you stupid clown" if i % 3 == 0 else ""), int(i % 3 == 0)) for i in range(240)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.train_toxicity(frame.select("doc_id", "text"), frame.filter("doc_id < 160").select("doc_id", "toxic"))
    scores = {r.doc_id: r.score for r in toxicity.score_toxicity(frame, model).collect()}
    assert np.mean([(scores[i] >= toxicity.CUT) == t for i, _, t in rows[160:]]) > 0.95
    assert 0 <= toxicity.score_text(model, None) < toxicity.CUT
    assert not toxicity.fit_model(["a"], np.array([0]), 0.1).weights.any()


def test_quality_counts_equal_brute_force(docs):
    for r in quality.measure_texts(docs).collect():
        t, w = r.text or "", re.findall(r"[^\x20\x09-\x0D]+", r.text or "")
        windows = collections.Counter(tuple(w[i : i + 3]) for i in range(len(w) - 2))
        repeated = {i + k for i in range(len(w) - 2) if windows[tuple(w[i : i + 3])] > 1 for k in range(3)}
        lines = [x for x in t.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        want = (len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", t)), len(lines) - len(set(lines)), len(repeated))
        assert tuple(r.measured)[:5] == want
    assert set(quality.good_documents(docs).columns) == set(docs.columns)


def test_mix_meets_targets_and_repeats(spark):
    rows = [(i, prose(i, 20 + i % 90), ["a", "b", "c", None][i % 4]) for i in range(600)] + [(600, None, "a"), (601, "", "tiny")]
    frame = spark.createDataFrame(rows, "doc_id long, text string, source string")
    plan = mixing.mix_plan(frame, key="doc_id").collect()
    assert sum({r.source: r.target for r in plan}.values()) == pytest.approx(sum(r.size for r in plan))
    for source in ("a", "b", "c", None, "tiny"):
        own = [r for r in plan if r.source == source]
        assert abs(sum(r.taken for r in own) - own[0].target) <= 60
        assert all(r.taken <= 3 * r.size for r in own)
    again = {r.key: r.taken for r in mixing.mix_plan(frame, key="doc_id").collect()}
    assert again == {r.key: r.taken for r in plan}


def least_sequences(histogram) -> int:
    """A lower bound for any packing: pieces over half a sequence never share one, and what pieces of at
    least ``a`` tokens leave free is of no use to pieces of that length."""
    size = len(histogram) - 1
    lengths, bounds = np.arange(size + 1), [0]
    for a in range(1, size // 2 + 1):
        large, middle = lengths > size - a, (lengths > size // 2) & (lengths <= size - a)
        small = (lengths >= a) & (lengths <= size // 2)
        free = (histogram * (size - lengths))[middle].sum()
        more = max(0, -((free - (histogram * lengths)[small].sum()) // size))
        bounds.append(histogram[large].sum() + histogram[middle].sum() + more)
    return max(bounds)


def test_packing_plan_uses_every_length():
    histogram = np.random.default_rng(3).integers(0, 9, 65)
    plan = packing.packing_plan(histogram)
    used = np.zeros(65, int)
    for lengths, n in plan:
        assert sum(lengths) <= 64 and n > 0
        for m in lengths:
            used[m] += n
    assert used[1:].tolist() == histogram[1:].tolist()
    assert sum(n for _, n in plan) <= 1.02 * least_sequences(histogram) + 1


def test_packed_pieces_hold_the_tokenizers_ids(docs, texts):
    path = tokens.default_tokenizer("byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    got = packing.pack_documents(docs, path, size=128).collect()
    sequences, pieces = collections.defaultdict(list), collections.defaultdict(dict)
    for r in got:
        sequences[r.sequence_id].append((r.offset, r.length))
        pieces[r.doc_id][r.piece] = r
    for places in sequences.values():
        reached = 0
        for offset, length in sorted(places):
            assert offset == reached
            reached += length
        assert reached <= 128
    for i, t in enumerate(texts):
        ids = np.array([*tokenizer.encode(t or "", add_special_tokens=False).ids, 2], "<u4")
        assert sum(p.length for p in pieces[i].values()) == len(ids)
        for p in pieces[i].values():
            assert zlib.crc32(ids[p.start : p.start + p.length].tobytes()) == p.ids_crc32


def test_token_counts_equal_the_tokenizers(docs, texts):
    path = tokens.default_tokenizer("word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    for r in tokens.count_tokens(docs, path).collect():
        t = texts[r.doc_id] or ""
        assert (r.n_bytes, r.n_tokens) == (len(t.encode()), len(tokenizer.encode(t, add_special_tokens=False)))


def test_repeated_passages_equal_brute_force(docs, texts):
    first, got = {}, {r.doc_id: r for r in repeated_text.without_repeats(docs).collect()}
    for i, t in enumerate((x or "").encode() for x in texts):
        gone = np.zeros(len(t), bool)
        for j in range(len(t) - 49):
            if first.setdefault(t[j : j + 50], i) < i:
                gone[j : j + 50] = True
        runs = int((np.diff(np.concatenate([[0], gone])) == 1).sum())
        left = hashlib.sha256(bytes(np.frombuffer(t, np.uint8)[~gone])).hexdigest()
        assert (got[i].n_bytes, got[i].n_removed, got[i].n_spans, got[i].kept_sha256) == (len(t), gone.sum(), runs, left)
    assert repeated_text.cut_documents(docs).columns == docs.columns


def test_repeated_passages_are_merged_a_few_keys_at_a_time(monkeypatch):
    # Made-up passages, each held by two texts that go on differently.
    shared = [hashlib.sha512(b"%d" % i).hexdigest().encode() for i in range(3000)]
    made = [(g, i, i, s + b"+-"[g : g + 1] + hashlib.md5(b"%d %d" % (g, i)).hexdigest().encode()) for g in (0, 1) for i, s in enumerate(shared)]
    groups = [pa.table(dict(zip("gkpt", zip(*[(g, 2 * k + g, p, t) for g, k, p, t in made if g == n])))) for n in (0, 1)]
    slots = pd.concat(repeated_text._group_slots(1, t).to_pandas() for t in groups)
    repeated = repeated_text._repeated_slots(slots)
    segments = [repeated_text._group_segments(1, t, pa.Table.from_pandas(repeated[repeated["g"] == n])) for n, t in enumerate(groups)]
    sizes, classes = [], repeated_text.window_classes
    monkeypatch.setattr(repeated_text, "window_classes", lambda shards: sizes.append(sum(len(t) for s in shards for t in s)) or classes(shards))
    found = repeated_text._repeated_ranges(pa.concat_tables(segments).to_pandas())
    assert len(sizes) > 1 and max(sizes) < 2 * repeated_text.MERGE_BYTES
    assert set(zip(found["g"], found["i"], found["start"], found["stop"])) == {(1, i, 0, 128) for i in range(3000)}


def test_pipeline_stages_keep_the_documents_columns(spark, data_dir):
    import corpus_pipeline

    root = os.path.join(data_dir, "sf0.001")
    docs = spark.read.parquet(os.path.join(root, "documents.parquet"))
    columns = docs.columns
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, root)
        assert docs.columns == columns
    assert corpus_pipeline.run(spark, root).count() > 0


def test_the_mix_does_not_depend_on_how_rows_are_stored(spark):
    # Made-up documents, some of them repeated row by row.
    rows = [(i % 180, prose(i % 180, 5 + i % 37), ["a", "b", None][i % 3]) for i in range(240)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixes = [
        (
            sorted(tuple(r) for r in mixing.mix_plan(split, key="doc_id").select("key", "taken").collect()),
            sorted(r.doc_id for r in mixing.mixed_documents(split).collect()),
        )
        for split in (frame.coalesce(1), frame.repartition(7), frame.orderBy(F.desc("text")))
    ]
    assert mixes[0] == mixes[1] == mixes[2]


def test_headings_and_captions_beside_the_article_stay():
    page = f"<body><h1>Harvest</h1><p>Our reporter was there.</p><article><p>{prose(1, 90)}</p><figure><figcaption>A field</figcaption></figure></article>"
    assert html_text.main_text(page, set()) == f"Harvest\nOur reporter was there.\n{prose(1, 90)}\nA field"


def test_toxicity_without_documents_or_labels(spark):
    docs = spark.createDataFrame([(1, "a b c")], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    for given in (docs, docs.limit(0)):
        model = toxicity.train_toxicity(given, labels)
        assert [r.score for r in toxicity.score_toxicity(docs, model).collect()] == [0.5]
