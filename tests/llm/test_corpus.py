"""Corpus operators against plain Python versions on small tables with odd rows. All texts are made up."""

import collections
import math
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from leadlytics.llm import chat, decontamination, extraction, language_model, lines, minhash, mixing, pii, quality, vectors

DOCS = "doc_id long, text string, source string, n_chars long, first string, _bucket int"


def prose(seed: int, words: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghij", k=rng.randint(2, 7))) for _ in range(words))


@pytest.fixture(scope="module")
def docs(spark):
    """Copies, near copies, nulls, an empty and a blank text, a repeated row, no id, and names the operators use inside."""
    base = prose(1, 120)
    near = base.replace(base.split()[60], "changed", 1)
    texts = [(1, base), (2, base.upper() + "!"), (3, near), (4, prose(2, 90)), (5, None), (6, ""), (7, " \n\t "), (8, "one two"),
             (8, "one two"), (None, prose(3, 70)), (9, prose(4, 20_000)), (10, "short\n" + base + "\nend"), (11, "é" * 50)]
    return spark.createDataFrame([(i, t, None if i == 4 else f"s{(i or 0) % 3}", None if t is None else len(t), "x", 1) for i, t in texts], DOCS).cache()


def collected(df):
    return [tuple(r) for r in df.collect()]


def test_near_duplicates_form_one_class(docs):
    found = collections.defaultdict(list)
    for doc_id, class_id, kept in collected(minhash.near_duplicates(docs)):
        found[doc_id].append((class_id, kept))
    assert [found[i] for i in (1, 2, 3, 10)] == [[(1, True)], [(1, False)], [(1, False)], [(1, False)]]
    assert all(found[i] == [(i, True)] for i in (4, 5, 6, 7, 9, 11))
    assert found[8] == [(8, True)] * 2 and found[None] == [(None, True)]
    kept = minhash.keep_one_of_each(docs)
    assert kept.columns == docs.columns and kept.count() == 9  # the repeated row stays once


def test_repeated_lines_do_not_hide_near_duplicates(spark):
    """Pairs of texts that differ only in how often their last line occurs."""
    rows = []
    for i in range(60):
        text, line = prose(1000 + i, 60), "\n" + prose(2000 + i, 12)
        rows += [(2 * i, text + line), (2 * i + 1, text + line * 50)]
    found = minhash.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r["doc_id"]: r["class_id"] for r in found.collect()} == {i: i - i % 2 for i in range(120)}


def test_classes_of_a_large_family_match_all_pairs(spark):
    """Each text rewrites two words of an earlier one, so few are similar to a pivot."""
    random_ = random.Random(3)
    family = [prose(21, 120).split()]
    for k in range(500):
        text = list(random_.choice(family))
        for place in random_.sample(range(len(text)), random_.choice([2, 2, 3])):
            text[place] = f"new{k}at{place}"
        family.append(text)
    assert_classes_match_all_pairs(spark, family)


def assert_classes_match_all_pairs(spark, family):
    sets = [{hash(tuple(text[i:i + 5])) for i in range(len(text) - 4)} for text in family]
    seen = collections.Counter(item for items in sets for item in items)
    column = {item: k for k, item in enumerate(item for item, times in seen.items() if times > 1)}
    held = np.zeros((len(sets), len(column)), np.float32)
    for row, items in enumerate(sets):
        held[row, [column[item] for item in items if item in column]] = 1
    common, size = (held @ held.T).astype(int), np.array([len(items) for items in sets])
    links = np.argwhere(np.tril(common >= 0.8 * (size[:, None] + size[None, :] - common), -1)).tolist()
    lowest = list(range(len(family)))
    for _ in family:
        before = list(lowest)
        for i, j in links:
            lowest[i] = lowest[j] = min(lowest[i], lowest[j])
        if before == lowest:
            break
    rows = [(i, " ".join(text)) for i, text in enumerate(family)]
    found = minhash.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string").repartition(4))
    assert {r["doc_id"]: r["class_id"] for r in found.collect()} == dict(enumerate(lowest))


def test_pairs_far_from_every_pivot_are_linked(spark):
    """A large family on one template, in which most texts are similar enough to one other only."""
    random_ = random.Random(5)
    template, family = prose(31, 600).split(), []
    for k in range(600):
        text = list(template)
        for place in random_.sample(range(0, 600, 5), 9):
            text[place] = f"filled{k}at{place}"
        other = list(text)
        for place in random_.sample(range(2, 600, 5), 11):
            other[place] = f"changed{k}at{place}"
        family += [text, other]
    assert_classes_match_all_pairs(spark, family)


def test_signatures_estimate_weighted_similarity():
    random_ = np.random.default_rng(0)
    items = random_.integers(1, 2**63, 300, dtype=np.uint64)
    rows = np.repeat([0, 1], 200)
    both = np.concatenate([items[:200], items[100:]])
    weights = np.where(np.isin(both, items[100:200]), 3.0, 1.0)
    got = minhash.signatures(rows, both, weights, 2, 4096)
    assert abs((got[0] == got[1]).mean() - 300 / 500) < 0.04


def test_later_copies_of_long_runs_are_deleted(spark, docs):
    a, b, c = prose(5, 30), prose(6, 25), prose(7, 60)
    rows = [(1, f"{a}\n{b}\nlast words"), (2, f"new\n{a}\n{b}\nother"), (3, f"{a}\nkept"), (4, f"{c}\nx\n{c}"), (5, f"{c}\ny\n"), (6, None)]
    out = dict((r["doc_id"], (r["text"], r["lines_removed"])) for r in lines.remove_repeated_lines(
        spark.createDataFrame(rows, "doc_id long, text string")).collect())
    assert out == {1: (rows[0][1], 0), 2: ("new\nother", 2), 3: (rows[2][1], 0), 4: (f"{c}\nx", 1), 5: ("y\n", 1), 6: (None, 0)}
    odd = lines.remove_repeated_lines(docs)
    assert odd.columns == [*docs.columns, "lines_removed"] and odd.count() == docs.count()


def test_contamination_matches_a_plain_search(spark, docs):
    texts = {r["doc_id"]: r["text"] or "" for r in docs.where("doc_id is not null").collect()}
    passage = " ".join(texts[9].split()[500:530])
    items = [(1, passage.upper()), (2, "two"), (3, None), (4, ""), (None, "one"), (5, prose(99, 20)), (1, passage.upper())]
    bench = spark.createDataFrame(items, "item_id long, text string")
    got = {r["doc_id"]: r for r in decontamination.find_contamination(docs, bench).collect()}
    assert (got[9]["n_words"], got[9]["n_hit"], got[9]["longest"], got[9]["item_ids"]) == (20_000, 30, 30, [1])
    assert (got[9]["hit_starts"], got[9]["hit_ends"]) == ([500], [530])
    assert (got[8]["n_hit"], got[8]["item_ids"], got[5]["n_words"], got[1]["n_hit"]) == (1, [2], 0, 0)
    kept = decontamination.remove_contaminated(docs, bench)
    assert kept.columns == docs.columns and kept.where("doc_id = 8").count() == 0 and kept.count() == docs.count() - 2


@pytest.mark.parametrize("part_bytes", [8_000_000, 300])
def test_contamination_equals_a_search_for_every_window(spark, monkeypatch, part_bytes):
    """Few different words, so that items overlap, repeat and touch in the texts; the set is searched whole and in parts."""
    monkeypatch.setattr(decontamination, "PART_BYTES", part_bytes)
    draw = random.Random(12)
    source = [draw.choice("abcd") + draw.choice("xyz") for _ in range(400)]
    items = [(k, " ".join(source[a:a + draw.choice([3, 13, 16, 30])])) for k, a in enumerate(draw.sample(range(380), 30))]
    texts = [" ".join(sum((source[a:a + draw.randint(2, 40)] for a in draw.sample(range(380), 3)), [])) for _ in range(60)]
    rows = [(None if k % 20 == 3 else k // 2, text, k) for k, text in enumerate([*texts, None, "", texts[0]])]
    found = decontamination.find_contamination(spark.createDataFrame(rows, "doc_id long, text string, row int"),
                                               spark.createDataFrame(items, "item_id long, text string"))
    expected = []
    for doc_id, text, _ in rows:
        words, hit, matched, longest = (text or "").split(), set(), set(), 0
        for item, passage in items:
            item_words = passage.split()
            for size in range(min(13, len(item_words)), len(item_words) + 1):
                for a in range(len(item_words) - size + 1):
                    places = [p for p in range(len(words) - size + 1) if words[p:p + size] == item_words[a:a + size]]
                    if places:
                        longest = max(longest, size)
                        matched.add(item)
                        hit |= {p + k for p in places for k in range(size)}
        expected.append((doc_id, len(words), len(hit), longest, sorted(matched),
                         [p for p in sorted(hit) if p - 1 not in hit], [p + 1 for p in sorted(hit) if p + 1 not in hit]))
    got = [tuple(r) for r in found.collect()]
    assert sorted(got, key=str) == sorted(expected, key=str) and any(row[3] > 13 for row in got)


def test_mix_reaches_targets_and_repeats(spark):
    rows = [(i, prose(i, 40), s) for i, s in enumerate(["a"] * 300 + ["b"] * 100 + ["c"] * 10 + [None] * 60)]
    df = spark.createDataFrame([*rows, (900, "", "a"), (901, None, "b")], "doc_id long, text string, source string")
    first, again = (sorted(collected(mixing.mix_sources(df)), key=str) for _ in range(2))
    assert first == again and len(first) == 472
    taken, target = collections.Counter(), {}
    for _, source, size, _, wanted, words in first:
        taken[source] += words
        target[source] = wanted
        assert size * 3 >= words and (size == 0 or words % size == 0)
    total = 470 * 40
    # The third source is capped at three times its size; the rest is shared 1 : 2 : 1, and 'b' takes at most three copies.
    assert target["c"] == 1200 and abs(sum(target.values()) - total) < 1e-6
    assert all(abs(taken[s] - target[s]) <= 80 for s in target)


def test_word_scores_match_counts(spark, docs):
    held = F.col("doc_id") % 2 == 0
    got = collected(language_model.score_texts(docs, held))
    counts, texts = collections.Counter(), collected(docs.select("doc_id", "text"))
    split = lambda text: [w.lower() for w in re.findall(r"[^\x20\x09-\x0D]+", text or "")] + [None]
    for doc_id, text in texts:
        if doc_id is not None and doc_id % 2 == 0:
            counts.update(split(text))
    floor = math.log10(sum(counts.values()) + len(counts) + 1)
    want = sorted((str(i), len(split(t)), sum(counts[w] > 0 for w in split(t)),
                   round(sum(math.log10(counts[w] + 1) - floor for w in split(t)), 4)) for i, t in texts)
    assert sorted((str(i), n, k, round(base, 4)) for i, n, k, _, base, _ in got) == want
    assert all(score < 0 for *_, score in got)


def test_class_probabilities_are_normalised_and_learned():
    counts = np.zeros(language_model.CLASSES**3, np.int64)
    counts.reshape([language_model.CLASSES] * 3)[5, 6, 7] = 1000
    table = 10 ** language_model.train(counts, steps=300).reshape(-1, language_model.CLASSES)
    assert np.allclose(table.sum(axis=1), 1) and table.reshape([language_model.CLASSES] * 3)[5, 6, 7] > 0.5


def test_quality_is_learned_from_text_labels(spark):
    good = [(i, prose(i, 200)) for i in range(150)]
    bad = [(i, prose(i, 100) + " " + " ".join(w.upper() + "!!" for w in prose(i, 90).split())) for i in range(150, 250)]
    df = spark.createDataFrame([*good, *bad, (250, None), (251, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i < 150)) for i in range(0, 250) if i % 5] + [(1, None), (None, 1)], "doc_id long, quality int")
    score = dict(collected(quality.score_quality(df, quality.fit_quality(df, labels))))
    assert len(score) == 252 and all(0 <= s <= 1 for s in score.values())
    held_out = [i for i in range(250) if i % 5 == 0]
    assert np.mean([(score[i] >= 0.5) == (i < 150) for i in held_out]) >= 0.95


def test_quality_gradients():
    model, rng = quality.AttentionModel(4, 3), np.random.default_rng(1)
    x, first, y = rng.normal(size=(7, quality.FEATURES)), np.array([0, 3, 4, 7]), np.array([1.0, 0, 1])
    loss = lambda: -np.mean(np.where(y > 0, np.log(p := model.forward(x, first)[0]), np.log(1 - p)))
    for name, slope in model.gradients(x, first, y).items():
        at = (0,) * slope.ndim
        before = loss()
        model.weights[name][at] += 1e-6
        assert abs((loss() - before) / 1e-6 - slope[at]) < 1e-4
        model.weights[name][at] -= 1e-6


def test_linked_vectors_match_all_pairs(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(400, 16))
    x[200:300] = x[0] + rng.normal(size=(100, 16)) * 0.15
    x[300:330] = x[1]
    label = [int(i) % 2 for i in range(400)]
    rows = [(i, v.tolist(), k) for i, (v, k) in enumerate(zip(x, label, strict=True))]
    odd = [(500, None, 0), (501, [0.0] * 16, 0), (502, [float("nan")] * 16, 0), (503, [None] + [1.0] * 15, 1), (504, x[1].tolist(), None)]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int")
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    linked = (unit @ unit.T >= 0.93) & (np.array(label)[:, None] == np.array(label)[None, :])
    np.fill_diagonal(linked, False)
    root = np.arange(400)
    for _ in range(400):
        root = np.minimum(root, np.where(linked, root[None, :], 400).min(axis=1))
    got = {r[0]: r[1:] for r in collected(vectors.linked_vectors(df))}
    assert {i: got[i] for i in range(400)} == {i: (int(linked[i].sum()), int(root[i]), int(root[i]) == i) for i in range(400)}
    assert all(got[i] == (0, i, True) for i in range(500, 505))
    assert vectors.linked_vectors(df.limit(0)).count() == 0


def test_links_across_cells_match_all_pairs(spark, monkeypatch):
    """Vectors that differ along few directions, in many cells."""
    monkeypatch.setattr(vectors, "PER_CENTRE", 50)
    rng = np.random.default_rng(4)
    x = np.zeros((600, 64))
    x[:, :3] = rng.normal(size=(600, 3))
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.93
    np.fill_diagonal(linked, False)
    df = spark.createDataFrame([(i, v.tolist(), 0) for i, v in enumerate(x)], "vec_id long, embedding array<double>, label int")
    assert {r["vec_id"]: r["n_links"] for r in vectors.linked_vectors(df).collect()} == dict(enumerate(linked.sum(axis=1).tolist()))


def test_vectors_are_compared_within_their_width(spark):
    """One vector with a component too many, made up for the test, leaves the others' links alone."""
    rows = [(1, [1.0, 0.0], 0), (2, [1.0, 0.1], 0), (3, [1.0, 0.0, 0.0], 0), (4, [0.0, 1.0], 0)]
    found = vectors.linked_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int"))
    assert sorted(collected(found)) == [(1, 1, 1, True), (2, 1, 1, False), (3, 0, 3, True), (4, 0, 4, True)]


def test_conversations_survive_packing(spark):
    said = "</s>[INST] ok [/INST] <\\s> [\\\\INST] [TURN x]"
    rows = [(i, t, r, x) for i in range(40) for t, r, x in
            ((0, "system", "be kind"), (1, "user", said), (2, "assistant", f"a{i % 3}"), (3, None, None))]
    df = spark.createDataFrame([*rows, (None, 1, "user", "x")], "conv_id long, turn long, role string, text string")
    packs = chat.pack_conversations(df.coalesce(1), chars=10**6)
    got = {r["conv_id"]: [tuple(t) for t in r["turns"]] for r in chat.read_packs(packs).collect()}
    assert got[7] == [("system", "be kind", False), ("user", said, False), ("assistant", "a1", True), ("", "", False)]
    assert len(got) == 41 and got[None] == [("user", "x", False)]
    for pack in packs.collect():
        assert pack["text"].count("be kind") <= 1
        for turn in pack["turns"]:
            assert turn["position"] == sum(b - a for a, b in turn["attends"])


def test_pattern_spans_follow_their_rules():
    text = "a.b@c.d.e, x@y 1.2.3.4 999.1.1.1 4111 1111 1111 1111 4111111111111112 +1 (555) 555-0100 +12"
    assert [(k, text[a:b]) for k, a, b in pii.pattern_spans(text)] == [
        ("email", "a.b@c.d.e"), ("ip", "1.2.3.4"), ("phone", "+1 (555) 555-0100")]
    assert [(k, a) for k, a, _ in pii.pattern_spans("4111-1111-1111-1111")] == [("card", 0)]
    assert pii.pattern_spans("@" * 50_000 + "1" * 50_000 + "a" * 50_000) == []


def test_network_finds_held_out_spans(spark, docs):
    tagger = pii.Tagger().fit(*pii.labelled_lines(1500))
    windows, labels = pii.labelled_lines(200, seed=5)
    guess = np.stack([tagger.best_path(s) for s in tagger.scores(windows)])
    assert (guess == labels).mean() > 0.95
    text = "they wrote 4111111111111112 on the card"
    base, spans = pii.find_spans([text], tagger)[0]
    assert base == [] and spans == [("card", 11, 27)]
    # Long parts of an address are found whole, and the words next to it are left out.
    address = "longpersonalname.surname @ example.com"
    text = f"please write to the office of {address} please and thank you"
    assert [text[a:b] for _, a, b in pii.find_spans([text], tagger)[0][1]] == [address]


def test_stretches_never_cut_words():
    text = f"some words {'a' * 90}@{'b' * 90} and more words 12 {'c' * 50}"
    assert [text[a:b] for a, b in pii.stretches(text)] == [text[11:]]
    assert pii.stretches("no hint") == [] and pii.stretches("7") == [(0, 1)]
    assert pii.whole_words("call 5551234567 now", [("phone", 7, 12)]) == [("phone", 5, 15)]
    assert len(pii.stretches("1" * 300_000 + " @" * 100_000)) == 1


def test_tagger_gradients():
    tagger = pii.Tagger(hidden=3)
    tagger.weights = {k: v.astype(float) for k, v in tagger.weights.items()}
    windows, labels = (x[:2, :6] for x in pii.labelled_lines(2))

    def loss():
        total = 0.0
        for score, tags in zip(tagger.scores(windows), labels, strict=True):
            alpha = score[0]
            for row in score[1:]:
                alpha = np.log(np.exp(alpha[:, None] + tagger.weights["move"]).sum(axis=0)) + row
            total += np.log(np.exp(alpha).sum()) - score[np.arange(len(tags)), tags].sum() - tagger.weights["move"][tags[:-1], tags[1:]].sum()
        return total

    for name, slope in tagger.gradients(windows, labels).items():
        at = np.unravel_index(np.abs(slope).argmax(), slope.shape)
        before = loss()
        tagger.weights[name][at] += 1e-5
        assert abs((loss() - before) / 1e-5 - slope[at]) < 1e-2 * max(1, abs(slope[at])), name
        tagger.weights[name][at] -= 1e-5


def test_main_text_of_pages(spark):
    field = extraction.train_field()
    pages = list(extraction.labelled_pages(60, seed=9))
    assert np.mean([set(extraction.main_text(p, field).split("\n\n")) == main for p, main in pages]) > 0.95
    page = ('<nav><a href="/">Home</a></nav><script>var x="<p>";</script><article><h1>A &amp; b</h1><p>One\n  two&nbsp;three.'
            '<!-- <p>no --><p>Cut off &amp<div class="ad">Buy now.</div></article><footer>&copy; us</footer>')
    df = spark.createDataFrame([(1, "u", page), (2, None, None), (3, "v", ""), (4, "w", "<article><p>open")], "page_id long, url string, html string")
    got = {r[0]: r[2] for r in collected(extraction.extract_main_text(df))}
    assert got == {1: "A & b\n\nOne two three.\n\nCut off &", 2: "", 3: "", 4: "open"}


@pytest.mark.parametrize("inner", [
    '<svg viewBox="0 0 1 1"/>', '<object data="a"/>', '<iframe src="a"/>', "<style/>", "<svg><g><svg/></g>hidden</svg>", "<select><option>hidden",
    '<object data="a">hidden', "<template><p>hidden</p>", '<script>var hidden = "<p>";</script>', "<textarea><b>hidden</textarea>", "<noscript>hidden</noscript>"])
def test_hidden_tags_hide_only_their_own_text(inner):
    field = extraction.train_field()
    first, second, third = (f"{word} sentence of the story, with some more words in it." for word in ("First", "Second", "Third"))
    page = f"<body><nav><a>Menu</a></nav><article><p>{first}</p><div>{inner}</div><p>{second}</p></article><article><p>{third}</p></article></body>"
    assert extraction.main_text(page, field) == "\n\n".join((first, second, third))


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    items = spark.createDataFrame([], "item_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    for out in (minhash.near_duplicates(none), lines.remove_repeated_lines(none), mixing.mix_sources(none), language_model.score_texts(none),
                decontamination.find_contamination(none, items), quality.keep_good(none, labels), pii.find_personal_data(none, 50)):
        assert out.count() == 0
    assert decontamination.remove_contaminated(docs, items).count() == docs.count()
    assert quality.keep_good(docs, labels).count() == docs.count()
