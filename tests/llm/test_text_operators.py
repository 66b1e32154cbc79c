import os
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from landfall.llm import exact_copies, html_text, licences, mixing, packing, quality_model, quality_rules, repeats, simhash, token_counts
from tests.llm.conftest import ROWS

WORD = re.compile(r"[^\x20\x09-\x0D]+")
VOCABULARY = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")
PIECES = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")


def by_id(rows, *names):
    return Counter((r.doc_id, *(r[n] for n in names)) for r in rows)


def test_packing_round_trip(docs):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(VOCABULARY)
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in packing.pack(docs.where("doc_id <> 6"), VOCABULARY).collect():
        pieces[r.doc_id].append((r.start, np.frombuffer(r.tokens, "<u4").tolist()))
        sequences[r.sequence_id].append((r.offset, r.length))
    for i, text in ROWS:
        if i not in (None, 6):
            ids, at = tokenizer.encode(text or "", add_special_tokens=False).ids + [packing.END_ID], 0
            for start, part in sorted(pieces[i]):
                assert start == at and part == ids[at : at + len(part)]
                at += len(part)
            assert at == len(ids)
    for parts in sequences.values():
        assert [o for o, _ in sorted(parts)] == [sum(n for o, n in parts if o < x) for x, _ in sorted(parts)]
    short = sum(sum(n for _, n in p) < packing.WINDOW_TOKENS for p in sequences.values())
    assert short <= docs.rdd.getNumPartitions()


def test_packer_refills_beyond_its_open_windows():
    packer = packing.Packer(window=10, most_open=3)
    full = [w for i in range(50) for w in packer.add((i, 6), bytes(24))]
    assert packer.open <= 4
    rest = list(packer.rest())
    lengths = [sum(len(p[2]) // 4 for p in w) for w in full + rest]
    assert sum(lengths) == 300 and lengths.count(10) == 30


def test_token_counts_equal_the_library(docs):
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=PIECES)
    odd = ["", " ", "a ", " a", "  a   b \n c▁d", "<s> x </s>", "▁"]
    assert [token_counts.Lengths(PIECES).of_text(t) for t in odd] == [len(model.encode(t)) for t in odd]
    got = by_id(token_counts.count_tokens(docs, PIECES).collect(), "n_bytes", "n_tokens")
    assert got == Counter((i, len((t or "").encode()), len(model.encode(t or ""))) for i, t in ROWS)


def test_mix_meets_targets(docs):
    rows = mixing.mix(docs).collect()
    assert by_id(rows, "size") == Counter((i, len(WORD.findall(t or ""))) for i, t in ROWS)
    assert sorted(rows, key=str) == sorted(mixing.mix(docs).collect(), key=str)
    sources = defaultdict(list)
    for r in rows:
        assert 0 <= r.taken <= 2 * r["size"]
        sources[r.source].append(r)
    for own in sources.values():
        assert abs(sum(r.taken for r in own) - own[0].target) <= 1
    # Clamp and reshare in rounds, as the rule is stated.
    order = sorted(sources, key=lambda s: (s is None, s))
    size = {s: sources[s][0].source_size for s in order}
    weight, target, left = {s: mixing.WEIGHTS[i % 3] for i, s in enumerate(order)}, {}, 1.5 * sum(size.values())
    while weight:
        share = left / sum(weight.values())
        over = [s for s in weight if weight[s] * share > 2 * size[s]]
        for s in over or list(weight):
            target[s] = 2 * size[s] if over else weight[s] * share
            left -= target[s] if over else 0
            del weight[s]
    assert {s: sources[s][0].target for s in order} == pytest.approx(target)


def test_exact_copies(docs):
    rows = exact_copies.find_copies(docs.where("doc_id is not null")).collect()
    groups = defaultdict(list)
    for i, t in ROWS:
        if i is not None:
            groups["".join(WORD.findall(t or ""))].append((-len(t or ""), i))
    expected = Counter((i, min(g)[1], len(g)) for g in groups.values() for _, i in g)
    assert by_id(rows, "keep_id", "group_size") == expected
    assert sum(r.kept for r in rows) == len(groups)


def test_one_row_of_equal_texts_stays_though_ids_repeat(spark):
    rows = [(1, "a b"), (1, "a  b"), (1, "a  b"), (2, "ab"), (None, "c"), (None, "c"), (3, None), (3, "")]
    found = exact_copies.find_copies(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert by_id(found, "keep_id", "group_size") == Counter({(1, 1, 4): 3, (2, 1, 4): 1, (None, None, 2): 2, (3, 3, 2): 2})
    assert Counter(r.doc_id for r in found if r.kept) == Counter([1, None, 3])


def test_copies_of_earlier_documents_join_their_groups(spark):
    texts = ["one text", "onetext", "another", "one  text", "new", "n e w", "another", ""]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    history = exact_copies.build_history(exact_copies.digests_of(rows.where("doc_id < 3")))
    found = exact_copies.find_copies(rows.where("doc_id >= 3"), history).collect()
    whole = {r.doc_id: r.group_size for r in exact_copies.find_copies(rows).collect()}
    assert all(r.group_size == whole[r.doc_id] for r in found)
    # Documents 0 and 2 stayed earlier, so their copies go, even a longer one.
    assert {r.doc_id: (r.keep_id, r.kept) for r in found} == {3: (0, False), 4: (5, False), 5: (5, True), 6: (2, False), 7: (7, True)}


def test_perfect_hash_has_a_slot_for_each_digest():
    digests = np.random.default_rng(1).integers(0, 256, (5000, 32), np.uint8)
    sizes, taken, slots = exact_copies.assign_slots(digests)
    assert sorted(slots) == list(range(5000))
    assert (exact_copies.find_slots(digests, sizes, taken) == slots).all()


def test_simhash_links_all_close_fingerprints(spark):
    chance = np.random.default_rng(2)
    bits = chance.integers(-(2**63), 2**63 - 1, 40).tolist()
    for i in range(160):  # chains of one to three changed bits
        other = bits[chance.integers(len(bits))]
        for b in chance.choice(64, chance.integers(1, 4), replace=False).tolist():
            other ^= (1 << b) - (1 << 64 if b == 63 else 0)
        bits.append(other)
    bits = sorted(set(bits))
    group = {b: b for b in bits}
    for a in bits:
        for b in bits:
            if ((a ^ b) & (2**64 - 1)).bit_count() <= 2 and group[a] != group[b]:
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {k: new if v == old else v for k, v in group.items()}
    links = simhash.near_links(spark.createDataFrame([(b,) for b in bits], "bits bigint"))
    found = {r.node: r.component for r in simhash.components(links).collect()}
    assert {b: found.get(b, b) for b in bits} == group


def test_simhash_of_odd_texts(docs):
    rows = {r.doc_id: r for r in simhash.near_duplicate_groups(docs).collect()}
    assert {rows[i].component_id for i in (3, 4, 5)} == {3} and rows[3].bits == 0
    assert rows[1].component_id == rows[2].component_id == 1


def test_repeats_equal_brute_force(spark):
    chance = np.random.default_rng(3)
    passages = [" ".join(map(str, chance.integers(0, 500, n))) for n in (34, 35, 36, 90)]
    texts = [None, "", "x " * 200, "x " * 40, "x y " * 60, "x y " * 30 + "z"]
    for _ in range(60):
        parts = [" ".join(map(str, chance.integers(0, 500, chance.integers(1, 80)))), *chance.choice(passages, 2)]
        texts.append("\n".join(chance.permutation(parts)))
    words = [WORD.findall(t or "") for t in texts]
    seen = Counter(tuple(w[i : i + 35]) for w in words for i in range(len(w) - 34))
    expected = []
    for doc, w in enumerate(words):
        gone = {k for i in range(len(w) - 34) if seen[tuple(w[i : i + 35])] > 1 for k in range(i, i + 35)}
        expected.append((doc, len(w), len(gone), " ".join(x for i, x in enumerate(w) if i not in gone)))
    got = repeats.remove_repeats(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")).collect()
    assert sorted(map(tuple, got)) == expected


def test_quality_rules_count_as_stated(docs):
    for r in quality_rules.check_texts(docs.where("doc_id <> 6")).collect():
        text = next(t for i, t in ROWS if i == r.doc_id) or ""
        words = WORD.findall(text)
        seen = Counter(zip(words, words[1:], words[2:], strict=False))
        again = {k for i, w in enumerate(zip(words, words[1:], words[2:], strict=False)) if seen[w] > 1 for k in range(i, i + 3)}
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(words), sum(map(len, words)), len(again))
        assert r.base_failed == (len(words) < 50 or 2 * len(again) > len(words)) and not (r.base_failed and r.kept)


def test_quality_model_on_labelled_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    scored = quality_model.score_documents(spark, folder).where("held_out").join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id")
    rows = scored.select("predicted", "quality").collect()
    assert sum(r.predicted == r.quality for r in rows) > 0.97 * len(rows)


def test_page_text():
    page = """<!doctype html><title>t</title><body class="has-sidebar"><header>Site</header><div class=cookie-notice>We use</div>
    <main><header><h1>T &amp; itle</h1></header><p>One <b>two</b><br>three<ul><li>a<li>b</ul>x < y<p hidden>no<p>Yes
    <div id="comments"><p>hey</div><form><input>f</form><script>"</p>"</script></main><footer>f</footer><a href="""
    assert html_text.Page(page).text() == "T & itle\n\nOne two three\n\na\n\nb\n\nx < y\n\nYes"
    assert html_text.Page("").text() == "" and html_text.Page("<div>" * 5000 + "deep").text() == "deep"


@pytest.mark.parametrize("body,text", [
    ('<article class="comment-enabled"><p>Kept</p></article>', "Kept"),
    ('<div class="content no-sidebar">Kept</div><div class="site-sidebar">Gone</div>', "Kept"),
    ('<div class="post ad-free">Kept</div><div class="top ad">Gone</div>', "Kept"),
    ('<form id="page"><h1>Kept</h1><p>The body of the page</p><form><input>Gone</form></form>', "Kept\n\nThe body of the page"),
    ('<p>The body of the page</p><form>Gone</form>', "The body of the page"),
    ('<p data-note="this is hidden text">Kept</p><p hidden>Gone</p><p style="color:red; display: none">Gone</p>', "Kept"),
])
def test_marks_name_whole_properties(body, text):
    assert html_text.Page(f"<title>t</title><body>{body}").text() == text


def test_site_templates_go_without_marks(spark):
    body = "<div>Join {0} readers</div><div>Story {1} of the day</div>"
    rows = [(i, f"http://a.example/{i}", body.format("our", i)) for i in range(9)] + [(9, None, None), (10, "b", "<p>Join our readers")]
    got = {r.page_id: r.text for r in html_text.extract_text(spark.createDataFrame(rows, "page_id int, url string, html string")).collect()}
    assert got == {i: f"Story {i} of the day" for i in range(9)} | {9: "", 10: "Join our readers"}


@pytest.mark.parametrize("notice", [
    "<ul><li><div>Join our readers</div><li>Point {0}</ul>", "<blockquote><div>Join our readers</div></blockquote>Point {0}",
    "<ul><li>Join our readers</ul>Point {0}", "<table><tr><td>Join our readers</table>Point {0}", "<figure>Join our readers</figure>Point {0}",
])
def test_templates_inside_an_article(spark, notice):
    rows = [(i, f"http://a.example/{i}", f"<article><p>Story {i}</p>{notice.format(i)}</article>") for i in range(9)]
    got = {r.page_id: r.text for r in html_text.extract_text(spark.createDataFrame(rows, "page_id int, url string, html string")).collect()}
    assert got == {i: f"Story {i}\n\nPoint {i}" for i in range(9)}


def test_a_template_in_other_places_is_one(spark):
    places = ("<section>{}</section>", "<li>{}</li>", "<div>{}</div>")
    rows = [(i, f"http://a.example/{i}", f"<article><p>Story {i}</p>{places[i % 3].format('<div>Join our readers</div>')}</article>") for i in range(9)]
    got = {r.page_id: r.text for r in html_text.extract_text(spark.createDataFrame(rows, "page_id int, url string, html string")).collect()}
    assert got == {i: f"Story {i}" for i in range(9)}


def test_templates_of_a_part_of_a_large_site(spark):
    """A section's box on few pages, and one on many pages without a folder in common."""
    rows = [(i, f"http://a.example/{'travel/' if i < 6 else ''}{i}", f"<p>Story {i}</p>" + "<div>Join our readers</div>" * (i < 6) + "<div>Ask Anna</div>" * (i >= 1980)) for i in range(2000)]
    got = {r.page_id: r.text for r in html_text.extract_text(spark.createDataFrame(rows, "page_id int, url string, html string")).collect()}
    assert got == {i: f"Story {i}" for i in range(2000)}


def test_licences():
    model = licences.train()
    for family, notices in licences.NOTICES.items():
        for text in notices:
            assert licences.classify(model, text)[0] == family
    for text in ("Her license expired last week.", "Dinner is reserved for ten.", "", "MIT students asked for permission to leave."):
        assert licences.classify(model, text) is None


@pytest.mark.parametrize("text, family", [
    ("This is free and unencumbered software released into the public domain.", "public-domain"),
    ("Distributed under the GPL version 2 or later.", "gpl"), ("Distributed under CC BY 4.0.", "cc-by"), ("It requires Python 3.5 or later.", None),
])
def test_licences_without_the_word(spark, text, family):
    found = licences.find_licences(spark.createDataFrame([(1, f"Title\n{text}")], "doc_id int, text string")).collect()
    assert [(r.paragraph, r.family) for r in found] == ([(1, family)] if family else [])


def test_every_licence_of_a_paragraph(spark):
    text = "Licensed under the MIT License or the Apache License, Version 2.0. " + "word " * 200 + "Licensed under CC BY-SA 4.0."
    found = licences.find_licences(spark.createDataFrame([(1, text)], "doc_id int, text string")).collect()
    assert {r.family: r.position for r in found} == {"apache": 0, "mit": 1, "cc-by-sa": 212}


def test_empty_tables(no_docs):
    results = (
        packing.pack(no_docs, VOCABULARY), token_counts.count_tokens(no_docs, PIECES), mixing.mix(no_docs), exact_copies.find_copies(no_docs),
        simhash.near_duplicate_groups(no_docs), repeats.remove_repeats(no_docs), quality_rules.check_texts(no_docs), licences.find_licences(no_docs),
        html_text.extract_text(no_docs.selectExpr("doc_id as page_id", "source as url", "text as html")),
    )
    assert [r.count() for r in results] == [0] * len(results)


def test_fingerprint_is_a_majority_of_hashes():
    import xxhash

    words = "The quick brown FOX jumps É".lower().replace("é", "É").split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 3]).encode(), 42) for i in range(len(words) - 2)]
    bits = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert simhash.fingerprint("The quick brown FOX jumps É") & (2**64 - 1) == bits
