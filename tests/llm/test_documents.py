"""Near-duplicates, quality, language, HTML and archives against brute force and worked examples."""

import hashlib
import base64
import random
import time

import numpy as np
import pytest
import xxhash

from tempora.llm import html_text, language, line_quality, links, simhash, vector_dedup, warc


def components(count, pairs):
    """Smallest member reachable from each of ``count`` positions, by plain search."""
    near = {n: {n} for n in range(count)}
    for a, b in pairs:
        near[a].add(b)
        near[b].add(a)
    out = {}
    for n in range(count):
        if n not in out:
            group, front = {n}, [n]
            while front:
                new = near[front.pop()] - group
                group |= new
                front += new
            out |= dict.fromkeys(group, n)
    return [out[n] for n in range(count)]


def test_connected_components_of_a_long_chain_and_a_star(spark):
    pairs = [(n, n + 1) for n in range(40)] + [(100, n) for n in range(101, 130)] + [(5, 5), (100, 101)]
    rows = links.connected_components(spark.createDataFrame(pairs, "a long, b long")).collect()
    assert {r.node: r.component for r in rows} == {**dict.fromkeys(range(41), 0), **dict.fromkeys(range(100, 130), 100)}
    assert len(rows) == 71


def made_up_texts():
    """Made up for the test: random words, with copies that differ in single words."""
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdefgh", k=5)) for _ in range(400)]
    texts = [None, "", "one", "A b C", "a B c"]
    for _ in range(40):
        base = rng.choices(words, k=120)
        for _ in range(4):
            texts.append(" ".join(base))
            base[rng.randrange(120)] = "edited"
    return texts


def slow_fingerprint(text):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").split()
    hashes = [xxhash.xxh64(" ".join(words[n : n + 4]), seed=42).intdigest() for n in range(max(1, len(words) - 3))] if words else []
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("bucket_rows", [50_000, 7])
def test_near_duplicates_find_every_link(spark, monkeypatch, bucket_rows):
    monkeypatch.setattr(simhash, "BUCKET_ROWS", bucket_rows)
    texts = made_up_texts()
    codes = [slow_fingerprint(t) for t in texts]
    pairs = [(a, b) for a in range(len(texts)) for b in range(a) if (codes[a] ^ codes[b]).bit_count() <= 4]
    assert len(pairs) > 40
    rows = [(n, t, "x") for n, t in enumerate(texts)]
    found = simhash.near_duplicates(spark.createDataFrame(rows + rows[:3], "doc_id long, text string, code string")).collect()
    assert len(found) == len(texts) + 3
    expected = components(len(texts), pairs)
    assert all(r.code % 2**64 == codes[r.doc_id] and r.component_id == expected[r.doc_id] for r in found)
    assert simhash.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_planned_masks_are_exact_for_every_distance():
    rng = np.random.default_rng(1)
    sample = rng.integers(0, 2**63, 2_000, dtype=np.uint64)
    for total in (1_000, 10**7, 10**10):
        masks = simhash.plan_masks(sample, total, 4)
        for _ in range(300):
            flips = sum(1 << int(b) for b in rng.choice(64, 4, replace=False))
            assert any(flips & mask == 0 for mask in masks)


def test_large_groups_grow_to_the_same_sets():
    rng = np.random.default_rng(2)
    codes = np.array([0 if n % 3 else 2**40 for n in range(300)], np.uint64) ^ (np.uint64(1) << rng.integers(0, 64, 300).astype(np.uint64))
    codes[7] = np.uint64(2**64 - 1)
    pairs = [(a, b) for a in range(300) for b in range(a) if int(codes[a] ^ codes[b]).bit_count() <= 2]
    assert simhash.linked(codes, np.full(300, 300), 2).tolist() == components(300, pairs)


@pytest.mark.parametrize("bucket_rows", [4_096, 20])
def test_vectors_are_linked_by_cosine(spark, monkeypatch, bucket_rows):
    monkeypatch.setattr(vector_dedup, "BUCKET_ROWS", bucket_rows)
    rng = np.random.default_rng(4)
    base = rng.normal(size=(60, 24))
    near = np.repeat(base[:8], 15, 0) + rng.normal(size=(120, 24)) * 0.2
    vectors = [*base.tolist(), *near.tolist(), base[0].tolist(), (base[1] * 3).tolist()]
    odd = [None, [], [0.0] * 24, [float("nan")] * 24, [None] * 24, [float("inf")] * 24, [1.0, 2.0], [2.0, 4.0]]
    rows = [(n, v, "x") for n, v in enumerate([*vectors, *odd])]
    found = {r.vec_id: r for r in vector_dedup.near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, node string")).collect()}
    unit = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    pairs = [*zip(*np.nonzero(np.triu(unit @ unit.T >= 0.9, 1)), strict=True), (len(rows) - 2, len(rows) - 1)]
    degree, expected = np.bincount(np.array(pairs).ravel(), minlength=len(rows)), components(len(rows), pairs)
    assert len(found) == len(rows)
    assert [(found[n].n_links, found[n].component_id) for n in range(len(rows))] == list(zip(degree, expected, strict=True))


@pytest.mark.parametrize("total", [2_000, 1_000_000])
def test_pairs_at_the_cosine_limit_share_a_bucket(total):
    """At least 0.99 of random pairs at cosine 0.9 meet, with the tables planned for few and for many vectors."""
    rng = np.random.default_rng(11)
    left, other = rng.normal(size=(2, 1_500, 64))
    left = vector_dedup.unit_rows(left)
    other = vector_dedup.unit_rows(other - (other * left).sum(1, keepdims=True) * left)
    plan = vector_dedup.plan_tables(64, total, 0.9)
    met = vector_dedup.shares_bucket(*(vector_dedup.probes(side, *plan) for side in (left, 0.9 * left + 0.19**0.5 * other)))
    assert met.any(1).mean() >= 0.99


def test_quality_metrics_of_small_texts():
    assert line_quality.text_metrics("") == (0, 0, 0, 0, 0)
    assert line_quality.text_metrics("a b\n\na b\n \n#é c") == (6, 7, 1, 1, 0)
    # Words 1-5 return as 7-11; the sixth stands in no repeated window.
    assert line_quality.text_metrics("a b c d e x a b c d e")[4] == 10


def test_frequent_lines_go_and_depleted_documents_are_rejected(spark):
    body = "words {0}a {0}b {0}c {0}d {0}e {0}f {0}g {0}h {0}i {0}j"
    note = "All   rights RESERVED by the owner of this site and of all that it shows"
    rows = [(n, f"{body.format(n)}\n{note}", "site", "x") for n in range(8)]
    rows += [(20, f"only this here\n{note.lower()}", "site", "x"), (21, f"only this here\n{note}", "elsewhere", "x"), (22, None, None, "x"), (None, note, "site", "x")]
    # Copies of one text count as one document.
    rows += [(n, "copied " + body.format("z"), "copies", "x") for n in range(30, 40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, line string")
    found = {r.doc_id: r for r in line_quality.judged(docs, max_documents=5).collect()}
    assert len(found) == len(rows) and found[3].line == "x"
    assert found[3].quality.text == body.format(3) and found[3].quality.kept
    assert not found[20].quality.kept and not found[20].quality.base_failed and found[20].quality.text == "only this here"
    assert found[21].quality.kept and found[None].quality.kept and found[22].quality.base_failed
    assert all(found[n].quality.kept for n in range(30, 40))
    assert line_quality.judged(docs.where("false")).count() == 0


def test_long_texts_teach_words_of_the_whole_alphabet(spark, monkeypatch):
    taught = []
    monkeypatch.setattr(language.Network, "train", lambda self, words, labels: taught.extend(words))
    words = [a + b for a in "abcdefghijklmnoé" for b in "abcdefghij"]
    language.train_network(spark.createDataFrame([(1, " ".join(words), "xa")], "doc_id long, text string, lang string"))
    assert len(taught) == language.WORDS_PER_DOCUMENT and {w[0] for w in taught} == set("abcdefghijklmnoé")


def made_up_lines(rng, lines, words=10):
    """Made up for the test: lines of random words."""
    return [" ".join("".join(rng.choices("abcdefgh", k=6)) for _ in range(words)) for _ in range(lines)]


def test_edited_copies_of_a_text_keep_all_their_lines(spark):
    rng = random.Random(6)
    base, rows = made_up_lines(rng, 10), []
    for n in range(400):
        copy = [line.split() for line in base]
        for _ in range(2):
            copy[rng.randrange(10)][rng.randrange(10)] = f"edited{n}"
        rows.append((n, "\n".join(map(" ".join, copy)), "site"))
    found = line_quality.judged(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    assert {r.doc_id: r.quality.text for r in found if r.quality.kept} == {n: text for n, text, _ in rows}


@pytest.mark.parametrize("own_percent, kept", [(6, False), (25, False), (45, True)])
def test_pages_of_little_but_menus_are_rejected(spark, own_percent, kept):
    rng = random.Random(9)
    menu = made_up_lines(rng, 10)
    own = [made_up_lines(rng, 1, round(100 * own_percent / (100 - own_percent)))[0] for _ in range(300)]
    rows = [(n, "\n".join([*menu[:5], line, *menu[5:]]), "site") for n, line in enumerate(own)]
    found = spark.createDataFrame(rows, "doc_id long, text string, source string")
    assert {r.doc_id: (r.quality.text, r.quality.kept) for r in line_quality.judged(found).collect()} == {n: (line, kept) for n, line in enumerate(own)}


def test_all_repeated_lines_of_a_host_go(spark):
    rng = random.Random(7)
    menu, notice = made_up_lines(rng, 1, 11) + made_up_lines(rng, 1, 14)
    bodies = ["\n".join(made_up_lines(rng, 4, 8)) for _ in range(60)]
    # On the second host the menu is shorter than the lines of the pages.
    rows = [(n, f"{menu}\n{body}\n{notice}", "long") for n, body in enumerate(bodies)]
    rows += [(n + 60, f"home news about\n{body}\n{notice}", "short") for n, body in enumerate(bodies)]
    found = line_quality.judged(spark.createDataFrame(rows, "doc_id long, text string, source string"), max_documents=20).collect()
    assert {r.doc_id: r.quality.text for r in found} == dict(enumerate(bodies * 2))


def test_verdicts_do_not_depend_on_the_size_of_a_host(spark):
    rng, rows = random.Random(8), []
    for host, size in (("small", 100), ("large", 800)):
        for n in range(size):
            lines = made_up_lines(rng, 3) + ["Thank you."] * (n % 33 == 1) + ["Subscribe to our letter"] * (n % 10 == 0)
            rows.append((len(rows), "\n".join(lines), host))
    found = line_quality.judged(spark.createDataFrame(rows, "doc_id long, text string, source string"), max_documents=5).collect()
    assert {r.doc_id: r.quality.text for r in found} == {n: text.removesuffix("\nSubscribe to our letter") for n, text, _ in rows}


def test_a_page_of_magics_is_scanned_once(spark, tmp_path):
    """Made up for the test: payloads that repeat what starts a record, with and without header lines."""
    for trap in (warc.MAGIC * 100_000, (warc.MAGIC + b"a: b\r\n") * 60_000, warc.MAGIC + b"a: " + b"b" * 1_000_000):
        path = tmp_path / f"trap-{len(trap)}.warc"
        record = warc.page_record("1", "http://trap", trap, None)
        path.write_bytes(record * 2)
        start = time.perf_counter()
        exits = warc.range_exits(str(path), 2 * len(record), 0, 2 * len(record))
        assert time.perf_counter() - start < 2
        assert {0, len(record)} <= set(exits["offset"])


def test_gradients_agree_with_differences():
    network = language.Network(["a", "b", "c"], size=4)
    for name in network.weights:
        network.weights[name] = network.weights[name].astype(np.float64)
    words, labels = ["abc", "é", "zzzzz"], np.array([0, 1, 2])
    _, grads = network.gradients(words, labels)
    rng = np.random.default_rng(0)
    for name, weights in network.weights.items():
        rows = np.argwhere(np.abs(grads[name]) > 1e-4)
        for place in map(tuple, rng.permutation(rows)[:5]):
            before, step = weights[place], 1e-2
            weights[place] = before + step
            high = network.gradients(words, labels)[0]
            weights[place] = before - step
            low = network.gradients(words, labels)[0]
            weights[place] = before
            assert (high - low) / (2 * step) == pytest.approx(grads[name][place], rel=0.05, abs=1e-4)


def test_languages_of_held_out_texts(spark):
    rng = random.Random(9)
    # Made up for the test: two "languages" of different syllables.
    parts = {"xa": ["ka", "to", "mi", "ru"], "xb": ["sch", "ein", "pf", "öl"]}

    def text(lang):
        return " ".join("".join(rng.choices(parts[lang], k=3)) for _ in range(30))

    rows = [(n, text(lang), lang) for n, lang in enumerate(["xa", "xb"] * 60)]
    network = language.train_network(spark.createDataFrame(rows[:80] + [(900, None, "xa"), (901, "x", None)], "doc_id long, text string, lang string"))
    odd = [(200, None, None), (201, "12 ½ !", None), (202, "", None)]
    held = spark.createDataFrame(rows[80:] + odd, "doc_id long, text string, predicted_ string")
    found = {r.doc_id: r.predicted for r in language.with_language(held, network).collect()}
    assert all(found[n].language == lang and 0.5 < found[n].score <= 1 for n, _, lang in rows[80:])
    assert {found[n] for n, *_ in odd} == {("und", 0.0)}
    labels = network.label_bytes("kato 1 einöl")
    assert labels[:7] == ["xa"] * 4 + ["und"] * 3 and labels[7:] == ["xb"] * 6
    assert language.train_network(held.where("false").withColumnRenamed("predicted_", "lang")) is None


PAGE = """<html><head><title>no</title><style>p{}</style></head><body><h1>Top  &amp; more</h1><p>One<p>Two <b>bold</b>text<br>next
<ul><li>a<li>b<ol start=3><li>c</ol></ul><div style="display: none">unseen</div><div hidden>unseen</div>
<table><tr><th>name<th>n<tr><td>long name<td>1</table><pre>x
  y</pre><script>var t = "</p>";</script>end"""


def test_visible_text_keeps_the_layout():
    assert html_text.visible_text(PAGE) == (
        "Top & more\n\nOne\n\nTwo boldtext\nnext\n\n- a\n- b\n  3. c\n\nname       n\nlong name  1\n\nx\n  y\n\nend"
    )


def test_a_head_ends_where_the_page_begins():
    pages = {
        "<html><head><title>T</title><p>Hello": "Hello", "<head><meta charset=x><style>p{}</style> Hello <b>you": "Hello you",
        "<head>\n<title>T</title>\n<noscript><p>unseen</noscript><script>x</script><div>a": "a", "<head><title>T</title></head>b": "b",
    }
    assert {html: html_text.visible_text(html) for html in pages} == pages


def test_drawings_formulas_and_loose_cells_are_read():
    deep, row = "<div>" * 250, "<div>" * (html_text.MAX_DEPTH - 3)
    pages = {
        "<p>a <svg><title>no</title><defs><text>no</text></defs><text>Q1</text><text>Q2</text></svg></p>b": "a\nQ1\nQ2\n\nb",
        "<p>so <math><mi>x</mi><mo>=</mo><mn>2</mn><annotation>no</annotation></math> holds": "so x=2 holds",
        "<p>a<svg width='5'/>b<math/>c</p>d": "abc\n\nd", "<svg><defs><path/><p>after": "after", "<svg><style/><text>t</text></svg>": "t",
        "<table><tr>loose<td>cell</table>": "loose  cell",
        f"{row}<table><tr><td>a<td>b<tr><td>c<td>d</table>": "a  b\nc  d",
        f"{deep}<script>no</script><style>no</style><div hidden><div>no</div>no</div>yes": "yes",
        "<p><button>" + "<div>" * 100_000 + "deep": "deep",
    }
    assert {html: html_text.visible_text(html) for html in pages} == pages


def test_visibility_is_inherited_and_can_be_turned_on_again():
    pages = {
        "<div style='visibility:hidden'>no<p style='color:red; visibility: visible'>yes <b>too</b></p>no<img alt=no></div>": "yes too",
        "<div style='display:none'>no<p style='visibility:visible'>no</p></div>a": "a", "<ul><li style='visibility:collapse'>no<li>b</ul>": "- b",
        "<textarea style='visibility:hidden'>no</textarea>c": "c",
        "<div style='visibility:hidden'><div style='visibility:visible'>" * 3_000 + "deep": "deep",
    }
    assert {html: html_text.visible_text(html) for html in pages} == pages


def test_cells_that_span_columns_and_rows_stay_aligned():
    head = "<tr><th colspan=2>Name<th>Age"
    pages = {
        f"<table>{head}<tr><td>Ada<td>Lovelace<td>36</table>": "Name           Age\nAda  Lovelace  36",
        "<table><tr><td rowspan=2>both<td>one<td>x<tr><td>two<td>y<tr><td>c<td>d<td>z</table>": "both  one  x\n      two  y\nc     d    z",
        "<table><tr><td colspan=2>much longer than both<td>x<tr><td>a<td>b<td>y</table>": "much longer than both  x\na  b                   y",
        "<table><tr><td colspan=999999999999>a<td rowspan=x>b<tr><td>c<td colspan=0>d</table>": "a    b\nc  d",
        "<table>" + "<tr><td rowspan=99 colspan=99>a" * 5_000 + "</table>": None,
    }
    found = {html: html_text.visible_text(html) for html in pages}
    assert {html: text for html, text in found.items() if pages[html]} == {html: text for html, text in pages.items() if text}
    assert found[list(pages)[-1]].count("a") == 5_000


def test_broken_markup_never_stops_a_page():
    # Made up for the test: markup that is malformed or never ends.
    pages = {
        "<p>a<![odd[x]]>b": "ab", "a<!-- open": "a", "a < b </": "a < b </", "<p title=it's>a</p>b": "a\n\nb", "a</>b</3>c": "abc",
        "<textarea>1 <b>&amp;</textarea>2": "1 <b>&2", "x<script>'<p>'</SCRIPT >y": "xy", "<ol start=" + "9" * 5_000 + "><li>x": "1. x",
        "x" + "<a " * 100_000: "x", "<!-- >" * 100_000: "", "<p a='" * 100_001 + "'>x": "x",
    }
    assert {html: html_text.visible_text(html) for html in pages} == pages


def test_pages_of_every_kind_have_a_text(spark):
    rows = [(1, None), (2, ""), (3, "<div>" * 5_000 + "deep"), (4, "<table><tr><td>a" * 300), (5, "</p><<<&#x0;"), (None, "x")]
    found = {r.page_id: r.text for r in html_text.extract_text(spark.createDataFrame(rows, "page_id long, html string")).collect()}
    assert len(found) == 6 and found[1] is None and found[2] == "" and found[3] == "deep" and found[None] == "x"


def test_archives_are_read_by_ranges(spark, tmp_path):
    # Made up for the test: payloads that hold records of their own.
    trap = warc.page_record("9", "http://trap", b"inner", None).decode()
    rows = [(1, "u v", "same"), (2, None, "same"), (3, "u", None), (4, "u", ""), (5, "u", trap * 20), (6, "u", "é" * 4_000), (7, "u", "WARC/1.1\r\nbroken"), (None, "u", "same")]
    pages = spark.createDataFrame([(*r, "x") for r in rows], "page_id long, url string, html string, digest string")
    files = warc.write_pages(pages.coalesce(1), str(tmp_path))
    assert warc.list_files(spark, str(tmp_path)).count() == files.count()
    for size in (300, 2_000, 10**6):
        found = {r.record_id.split(":")[-1]: r for r in warc.read_records(files, size).collect()}
        assert len(found) == len(rows)
        for key, _, html in rows:
            payload, row = (html or "").encode(), found[str(key or "")]
            assert row.payload_bytes == len(payload)
            assert row.payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert [found[k].refers_to for k in "1234"] == [None, "urn:page:1", None, "urn:page:3"]
        assert bytes(found["5"].payload) == (trap * 20).encode()
    (tmp_path / "none").mkdir()
    assert warc.read_records(warc.write_pages(pages.where("false"), str(tmp_path / "none"))).count() == 0
