"""Each operator against a brute-force version, an exact round trip or held-out accuracy."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerline.llm import (
    decontamination, html_text, language, near_duplicates, quality, repeated_passages,
    repeats, sequence_packing, suffix_dedup, token_store, tokens, vector_search,
)
from ledgerline.session import job_folder

WORD = re.compile(r"[^\x20\x09-\x0D]+")
DOCUMENT = "doc_id long, text string, score string, start string, spans string"


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    """Made-up documents: copies, near copies, shared passages, odd and empty texts."""
    rng = random.Random(5)
    vocabulary = ["".join(rng.choices("abcdeéß", k=rng.randint(2, 7))) for _ in range(400)]

    def prose(n: int) -> list[str]:
        return rng.choices(vocabulary, k=n)

    shared = prose(70)
    out: dict[int, str | None] = {0: None, 1: "", 2: " \n\t", 3: "one", 4: "One", 5: "a\x01b it's"}
    for i in range(6, 30):
        out[i] = " ".join(prose(rng.randint(1, 200)))
    source = prose(150)
    for i in range(30, 60):
        words = list(source)
        for _ in range(rng.randint(0, 7)):
            words[rng.randrange(len(words))] = rng.choice(vocabulary)
        out[i] = "\n".join([" ".join(words[:75]), " ".join(words[75:])])
    for i in range(60, 75):
        out[i] = " ".join(prose(rng.randint(0, 60)) + shared[rng.randint(0, 15):] + prose(30))
    out[75] = out[40]
    out[76] = "again " * 300
    out[77] = " ".join(prose(9000))
    return out


@pytest.fixture(scope="module")
def documents(spark, texts):
    rows = [(i, t, "x", "y", "z") for i, t in texts.items()]
    return spark.createDataFrame(rows, DOCUMENT).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCUMENT)


def test_near_duplicates_match_all_pairs(documents, texts, empty):
    sets = {}
    for i, text in texts.items():
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(words[j:j + 3]) for j in range(max(1, len(words) - 2))} if words else set()
    least = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                common = len(sets[a] & sets[b])
                if common and 100 * common >= 85 * len(sets[a] | sets[b]):
                    least[a] = least[b] = min(least[a], least[b])
    got = near_duplicates.near_duplicates(documents, 3, 85).collect()
    assert {tuple(r) for r in got} == {(i, len(s), least[i], least[i] == i) for i, s in sets.items()}
    assert near_duplicates.near_duplicates(empty).count() == 0


def test_repeated_passages_match_all_windows(documents, texts, empty):
    seen, want = set(), {}
    for i, text in sorted(texts.items()):
        words = WORD.findall(text or "")
        covered, own = [False] * len(words), set()
        for j in range(len(words) - 49):
            window = tuple(words[j:j + 50])
            own.add(window)
            if window in seen:
                covered[j:j + 50] = [True] * 50
        seen |= own
        want[i] = (" ".join(w for w, c in zip(words, covered, strict=True) if not c), sum(covered))
    got = repeated_passages.remove_repeated_passages(documents).collect()
    assert {r.doc_id: (r.text, r.n_removed) for r in got} == want
    assert all(sum(p.end - p.start for p in r.passages) == r.n_removed for r in got)
    assert repeated_passages.remove_repeated_passages(empty).count() == 0


def test_line_repeated_in_a_document_is_compared_once(spark):
    # made-up texts: one line over and over, with words of their own around it
    line = [f"w{i}" for i in range(60)]
    rows = [(i, " ".join([f"a{i}", *line * 20, f"z{i}"])) for i in range(4)]
    batch = pa.RecordBatch.from_pydict({"doc_id": [i for i, _ in rows], "text": [t for _, t in rows]})
    regions = pa.Table.from_batches(repeats._regions(repeated_passages._words, 50, 20, False)([batch]))
    keys = list(zip(*(regions[c].to_pylist() for c in ("doc_id", "anchor", "region")), strict=True))
    assert len(keys) == len(set(keys)) < sum(map(len, regions["start"].to_pylist())) / 5
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    got = repeated_passages.remove_repeated_passages(documents).collect()
    assert {r.doc_id: r.text for r in got} == {0: rows[0][1]} | {i: f"a{i} z{i}" for i in range(1, 4)}


def test_places_of_a_repeated_line_stay_in_one_row(spark):
    # made-up texts: one line over and over, which differs in its last word from document 2 on
    line = [f"w{i}" for i in range(60)]
    rows = [(i, " ".join([*line, "x" if i < 2 else "y"] * 20)) for i in range(4)]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    copies, ranges = repeats._compared_regions(
        documents, repeated_passages._words, 50, 20, False, F.struct("doc_id"), "repeated_passages")
    assert 0 < copies.count() <= 20
    assert 0 < ranges.select(F.explode("ranges")).count() <= 20
    got = repeated_passages.remove_repeated_passages(documents).collect()
    assert {r.doc_id: r.text for r in got} == {
        0: rows[0][1], 1: "", 2: " ".join(["y"] * 20), 3: ""}


def test_repeated_bytes_match_all_strings(documents, texts, empty):
    seen, want = set(), {}
    for i, text in sorted(texts.items()):
        data = (text or "").encode()
        covered = bytearray(len(data))
        for j in range(len(data) - 99):
            if data[j:j + 100] in seen:
                covered[j:j + 100] = b"\1" * 100
            seen.add(data[j:j + 100])
        kept = bytes(b for b, c in zip(data, covered, strict=True) if not c)
        want[i] = (hashlib.sha256(kept).digest(), len(re.findall(b"\1+", covered)))
    got = suffix_dedup.remove_repeated_bytes(documents).collect()
    assert {r.doc_id: (hashlib.sha256(r.kept).digest(), len(r.spans)) for r in got} == want
    assert suffix_dedup.remove_repeated_bytes(empty).count() == 0


@pytest.mark.parametrize("within", [True, False])
def test_a_block_leaves_one_of_its_equal_regions(within):
    # made-up texts: the same text in eight documents, which come in any order and one of them twice
    text = " ".join(f"w{i}" for i in range(200))
    ids = [5, 3, 9, 3, 4, 8, 7, 6, 10]
    batch = pa.RecordBatch.from_pydict({"doc_id": ids, "text": [text] * len(ids)})
    units, length = (suffix_dedup._bytes, 100) if within else (repeated_passages._words, 50)
    regions = pa.Table.from_batches(repeats._regions(units, length, 20, within)([batch])).to_pylist()
    assert {r["doc_id"] for r in regions if not r["later"]} == {3}
    assert {r["doc_id"] for r in regions if r["later"]} == {*ids} - {3}


def test_later_places_need_one_shuffle_and_no_join(spark):
    rows = [(5, 0, 1, 7), (3, 9, 1, 7), (3, 9, 1, 7), (3, 10, 1, 7),  # one window, its first place twice
            (4, 0, 2, 7), (4, 1, 1, 8)]  # the same code at another anchor, and a window of its own
    windows = spark.createDataFrame(rows, "doc_id long, start int, anchor long, code long")
    later = repeats.later_places(windows)
    plan = later._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and "Join" not in plan
    assert sorted(map(tuple, later.collect())) == [(3, 10), (5, 0)]
    assert repeats.later_places(windows.limit(0)).count() == 0


def test_suffix_order_is_byte_order():
    rng = random.Random(2)
    data = np.frombuffer(bytes(rng.choices(b"ab", k=30)) * 40 + bytes(rng.choices(b"abc", k=900)),
                         np.uint8)
    starts = np.arange(len(data) - 60)
    order, equal = suffix_dedup.sort_suffixes(data, starts, 60)
    found = [data[p:p + 60].tobytes() for p in order]
    assert found == sorted(found)
    assert equal.tolist() == [False] + [a == b for a, b in zip(found, found[1:], strict=False)]


def test_benchmark_items_match_containment(spark, documents, texts, empty):
    items = {0: " ".join((texts[77] or "").split()[4000:4030]).replace("é", "É"), 1: "never seen words here at all",
             2: "One", 3: None, 4: " ".join((texts[20] or "x").split()[:8] + ["new"])}
    table = spark.createDataFrame(list(items.items()), "item_id long, text string")
    want = set()
    for item, text in items.items():
        words = (text or "").lower().split()
        n = min(len(words), 5)
        own = {tuple(words[j:j + n]) for j in range(len(words) - n + 1)} if words else set()
        for doc, body in texts.items():
            body = (body or "").lower().split()
            held = own & {tuple(body[j:j + n]) for j in range(len(body) - n + 1)}
            if own and 100 * len(held) >= 80 * len(own):
                want.add((doc, item))
    got = {(r.doc_id, r.item_id) for r in decontamination.contained_items(documents, table).collect()}
    assert got == want and (77, 0) in got
    assert decontamination.contained_items(empty, table).count() == 0
    assert decontamination.contained_items(documents, table.limit(0)).count() == 0


def _ids(texts, end):
    tokenizer = Tokenizer.from_str(tokens.tokenizer_json())
    return {i: tokenizer.encode(t or "", add_special_tokens=False).ids + [end]
            for i, t in texts.items()}


def _crc(ids) -> int:
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def test_stored_tokens_read_back(spark, documents, texts, empty):
    path = job_folder(spark, "tokens")
    token_store.write_tokens(documents, path, segment_tokens=3000)
    start, want = 0, set()
    for i, ids in sorted(_ids(texts, 2).items()):
        want.add((i, start, len(ids), _crc(ids)))
        start += len(ids)
    assert {tuple(r) for r in token_store.read_token_index(spark, path).collect()} == want
    nothing = job_folder(spark, "tokens")
    token_store.write_tokens(empty, nothing)
    assert token_store.read_token_index(spark, nothing).count() == 0


def test_any_token_is_found_without_its_neighbours():
    rng = np.random.default_rng(1)
    ids = rng.choice([3, 255, 256, 65_535, 65_536, 2**32 - 1], 3000).astype(np.uint32)
    codes = token_store.TokenCodes(token_store.encode_ids(ids))
    assert [codes[i] for i in range(len(ids))] == ids.tolist()
    assert codes.read(517, 2100).tolist() == ids[517:2100].tolist()
    assert len(token_store.TokenCodes(token_store.encode_ids(ids[:0]))) == 0


def test_other_tokenizers_encode_whole_texts():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    text = "Two  words,\nthen more"
    data = np.frombuffer(text.encode(), np.uint8)
    ids, counts = tokens.WordEncoder(tokens.tokenizer_json(path)).encode(data, np.array([0, len(data)]))
    assert ids.tolist() == Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids
    assert counts.tolist() == [len(ids)]


def test_word_parts_encode_as_in_their_text():
    # made-up texts of letters, signs, combining marks and special tokens in every order
    pieces = [*"abzAHJIK ''.!_-<=|\t\n\x01 09sStT", "\u00e9", "\u00c9", "\u00d7", "\u00df", "\u0130",
              "\u03a3", "\u201c", "\u4e2d", "\u0301", "\u0331", "\u0338", "\u00a0", "\u212a",
              "<|endoftext|>", "<|ENDOFTEXT|>", "'re", "'LL"]
    rng = np.random.default_rng(3)
    tokenizer = Tokenizer.from_str(tokens.tokenizer_json())
    encoder = tokens.WordEncoder(tokens.tokenizer_json())
    for n in range(4000):
        text = "".join(rng.choice(pieces[:-17] if n % 2 else pieces, rng.integers(0, 14)))
        data = np.frombuffer(text.encode(), np.uint8)
        ids, _ = encoder.encode(data, np.array([0, len(data)]))
        assert ids.tolist() == tokenizer.encode(text, add_special_tokens=False).ids, repr(text)


def test_packing_holds_every_piece_once(documents, texts, empty):
    want = {(i, p // 512, p, len(ids[p:p + 512]), _crc(ids[p:p + 512]))
            for i, ids in _ids(texts, 1).items() for p in range(0, len(ids), 512)}
    got = sequence_packing.pack_documents(documents, 512).collect()
    assert {tuple(r)[:5] for r in got} == want and len(got) == len(want)
    ends: dict[int, int] = {}
    for r in sorted(got, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= 512
    assert len(ends) <= 1.05 * sum(ends.values()) / 512 + 1
    assert sequence_packing.pack_documents(empty).count() == 0


def test_length_patterns_pack_a_large_histogram_tightly():
    rng = np.random.default_rng(3)
    lengths = np.minimum(rng.lognormal(6, 1, 200_000).astype(int) + 1, 4096)
    histogram = np.bincount(lengths, minlength=4097)
    plan = sequence_packing.packing_plan(histogram)
    used = np.zeros_like(histogram)
    for members, repeats in plan:
        assert sum(members) <= 4096
        np.add.at(used, members, repeats)
    assert (used == histogram).all()
    assert sum(n for _, n in plan) <= 1.005 * lengths.sum() / 4096 + 1


@pytest.mark.parametrize("scale", [1.0, 1e15])
def test_top_vectors_match_all_products(spark, scale):
    rng = random.Random(4)
    rows = [(i, [rng.choice([-1.0, 0.25, 0.5, 1.0]) * scale for _ in range(6)]) for i in range(1200)]
    odd = [(2000, None), (2001, [1.0, None]), (2002, [float("nan")]), (2003, [float("inf")])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    got = vector_search.top_k_inner_products(table, table.where("vec_id % 100 = 0"), 7).collect()
    exact = {i: [int(np.floor(64 * float(np.float32(x)))) for x in v] for i, v in rows}
    limit, want = (1 << 63) - 1, set()
    for q in range(0, 1200, 100):
        scored = sorted((-sum(a * b for a, b in zip(exact[q], v, strict=True)), i)
                        for i, v in exact.items() if i != q)
        want |= {(q, r, i, max(-limit, min(limit, -s)))
                 for r, (s, i) in enumerate(scored[:7], 1)}
    if scale == 1:
        assert {tuple(r) for r in got} == want
    else:  # saturated scores tie, so only the number of partners is fixed
        assert len(got) == len(want)


def test_main_text_of_marked_and_unmarked_pages():
    body = [f"Sentence {i} of the story, long enough to be read as prose by anyone." for i in range(6)]
    story = "".join(f"<p>{b}</p>" for b in body)
    menu = "<ul>" + "<li><a href=x>Item</a></li>" * 8 + "</ul>"
    marked = (f"<html><head><title>T</title></head><body><nav>{menu}</nav><article><h1>Head &amp; line</h1>"
              f"{story}<p>Ok.</p><div class='comments'><p>{body[0]}</p></div></article>"
              f"<aside>{story}</aside><footer>(c)</footer><script>var a='<p>x</p>'</script></body>")
    assert html_text.main_text(marked) == "\n".join(["Head & line", *body, "Ok."])
    assert html_text.main_text(f"<body>{menu}<div>{story}</div>{menu}") == "\n".join(body)
    for odd in (None, "", "<", "<![x", "<!--", "<p", "<script>", "</p></p>"):
        assert isinstance(html_text.main_text(odd), str)
    assert html_text.main_text("<p>a\n  b<br>c") == "a b c"


def test_text_around_asides_is_kept_on_unmarked_pages():
    body = [f"Sentence {i} of the story, long enough to be read as prose by anyone." for i in range(10)]
    story = [f"<p>{b}</p>" for b in body]
    menu = "<ul>" + "<li><a href=x>Item</a></li>" * 8 + "</ul>"
    advert = "<div class='ad'><p>Buy this</p><p>now</p></div>"
    page = f"<body>{menu}<div>{''.join(story[:9])}{advert}{story[9]}</div>{menu}"
    assert html_text.main_text(page) == "\n".join(body)
    page = f"<body>{menu}<div>{''.join(story[:9])}</div>{menu}<div>{story[9]}</div>"
    assert html_text.main_text(page) == "\n".join(body)
    steps = ["Salt", "Oil", "Rice", "Peas", "Leek", "Dill", "Lime", "Mint", "Corn", "Kale"]
    listed = "<ul>" + "".join(f"<li>{s}</li>" for s in steps) + "</ul>"
    page = f"<body>{menu}{''.join(story[:5])}{listed}{''.join(story[5:])}{menu}"
    assert html_text.main_text(page) == "\n".join([*body[:5], *steps, *body[5:]])


def test_nested_and_split_articles_are_whole():
    body = [f"Sentence {i} of the story, long enough to be read as prose by anyone." for i in range(6)]
    first, second = ("".join(f"<p>{b}</p>" for b in part) for part in (body[:3], body[3:]))
    whole = "\n".join(["Title", *body])
    teaser = "<article><a href=x>Another story</a></article>"
    for page in (f"<article><h1>Title</h1><div class='main-content'>{first}{second}</div></article>",
                 f"<main><h1>Title</h1>{first}<article>{second}</article></main>",
                 f"<article><h1>Title</h1>{first}</article><article>{second}</article>{teaser * 4}"):
        assert html_text.main_text(f"<body><nav>Menu</nav>{page}</body>") == whole
    menu = "<ul>" + "<li><a href=x>Item</a></li>" * 8 + "</ul>"
    page = f"<article>{''.join(f'<p>{b}</p>' for b in body[:5])}</article>{menu}<article><p>{body[5]}</p></article>{menu}"
    assert html_text.main_text(page) == "\n".join(body)


def test_asides_end_where_their_end_tag_is_omitted():
    for page in ("<p class=ad>Buy<p>One<div>Two</div>", "<p class=ad>Buy<div>One</div><p>Two",
                 "<ul><li class=ad>Buy<ul><li>now</ul>today<li>One<li>Two</ul>",
                 "<dl><dt class=ad>Buy<dd>One<dt>Two</dl>",
                 "<table><tr><td class=ad>Buy<p>now<td>One<tr><th>Two</table>",
                 "<table><tr class=ad><td>Buy<table><tr><td>now</table><tr><td>One<tbody><tr><td>Two</table>",
                 "<p class=ad>Buy <button>now</button> today<p>One<p>Two"):
        assert html_text.main_text(f"<article>{page}</article>") == "One\nTwo", page


def test_names_are_read_by_their_last_word():
    body = [f"Sentence {i} of the story, long enough to be read as prose by anyone." for i in range(4)]
    page = (f'<article><p class="share-price">{body[0]}</p><section id="related-work"><p>{body[1]}</p>'
            f'</section><h2 id="social">Policy</h2><p>{body[2]}</p><div class="adBox">Buy</div>'
            f'<div id="userComments"><p>{body[3]}</p></div><div class="siteFooter">(c)</div></article>')
    assert html_text.main_text(page) == "\n".join([*body[:2], "Policy", body[2]])


def test_a_name_alone_does_not_outweigh_the_text():
    body = [f"Sentence {i} of the story, long enough to be read as prose by anyone." for i in range(8)]
    story = "".join(f"<p>{b}</p>" for b in body)
    page = f"<body><div class=main><p>Hi there</p></div><div>{story}</div>"
    assert html_text.main_text(page).split("\n")[-8:] == body
    page = f"<body><div class=main-content><h1>Head</h1><article>{story}</article></div>"
    assert html_text.main_text(page) == "\n".join(["Head", *body])
    page = f"<body><div><p>Hi there</p></div><div class=main>{story}</div>"
    assert html_text.main_text(page) == "\n".join(body)


def test_menus_inside_an_article_go():
    body = [f"Sentence {i} of the story, long enough to be read as prose by anyone." for i in range(8)]
    menu = "<ul>" + "<li><a href=x>Item</a></li>" * 8 + "</ul>"
    story = [f"<p>{b}</p>" for b in body]
    page = f"<article>{menu}{''.join(story[:4])}<p><a href=x>Source</a></p>{''.join(story[4:])}{menu}</article>"
    assert html_text.main_text(page) == "\n".join([*body[:4], "Source", *body[4:]])


def test_page_texts_keep_every_row(spark):
    rows = [(1, "u", None, "x"), (1, "u", None, "x"), (2, None, "<p>é</p>", "x")]
    table = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    got = sorted(tuple(r) for r in html_text.extract_main_text(table).collect())
    assert got == [(1, "u", "", 0), (1, "u", "", 0), (2, None, "é", 1)]


def test_held_out_quality_and_language(spark, sf001):
    documents = spark.read.parquet(f"{sf001}/documents.parquet")
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    scored = quality.document_quality_job(spark, sf001).where("held_out").join(labels, "doc_id").collect()
    assert np.mean([r.predicted == r.quality for r in scored]) > 0.95
    found = language.document_languages_job(spark, sf001).where("held_out").join(
        documents.select("doc_id", "lang"), "doc_id").collect()
    assert np.mean([r.lang_pred == r.lang for r in found]) > 0.97


def test_odd_texts_get_a_score_and_a_language(documents, empty):
    labels = documents.selectExpr("doc_id", "cast(doc_id % 2 as int) label")
    assert quality.score_quality(documents, labels).where("score between 0 and 1").count() == 78
    assert quality.score_quality(documents, labels.limit(0)).where("score = 1").count() == 78
    assert quality.score_quality(empty, labels).count() == 0
    known = documents.selectExpr("text", "if(doc_id % 2 = 0, 'a', 'b') lang")
    got = {r.doc_id: r.lang_pred for r in language.identify_languages(documents, known).collect()}
    assert {i for i, name in got.items() if name == "und"} == {0, 1, 2} and len(got) == 78
    none = language.identify_languages(documents, known.limit(0)).select("lang_pred").distinct()
    assert [r.lang_pred for r in none.collect()] == ["und"]


def test_languages_are_learned_from_different_texts(spark):
    # made-up languages: each has five texts, copied many times, from an alphabet of its own
    rng = random.Random(3)
    rows = [(" ".join("".join(rng.choices(letters, k=5)) for _ in range(20)), letters)
            for letters in ("abcd", "efgh", "ijkl", "mnop", "qrst") for _ in range(5)]
    texts = spark.createDataFrame(rows, "text string, lang string")
    known = texts.crossJoin(spark.range(200).select())
    documents = texts.selectExpr("monotonically_increasing_id() doc_id", "text", "lang")
    found = language.identify_languages(documents, known, per_language=20)
    assert found.join(documents, "doc_id").where("lang_pred = lang").count() == len(rows)


def test_forward_backward_matches_all_paths():
    from itertools import product

    rng = np.random.default_rng(0)
    scores, step = rng.normal(size=(5, 3)), rng.normal(size=(3, 3))
    edges = np.array([0, 1, 1, 5])
    got, _ = language.forward_backward(scores, edges, step)
    for a, b in ((0, 1), (1, 5)):
        want = np.zeros((b - a, 3))
        for path in product(range(3), repeat=b - a):
            weight = np.exp(sum(scores[a + t, k] for t, k in enumerate(path))
                            + sum(step[i, j] for i, j in zip(path, path[1:], strict=False)))
            want[range(b - a), path] += weight
        assert np.allclose(got[a:b], want / want.sum(1, keepdims=True))


def test_long_texts_in_pieces_match_whole_ones():
    rng = np.random.default_rng(3)
    sizes = np.array([0, 1, 49, 50, 51, 0, 100, 1234, 0])
    edges = np.concatenate([[0], np.cumsum(sizes)])
    scores = rng.normal(size=(edges[-1], 4)) * 2
    transitions = np.eye(4) * 2
    whole, _ = language.forward_backward(scores, edges, transitions)
    cut = language.word_probabilities(scores, edges, transitions, piece=50, overlap=64)
    assert cut.shape == whole.shape and np.abs(cut - whole).max() < 1e-6


def test_packing_leaves_no_words_in_memory(spark, monkeypatch):
    class Task:
        def partitionId(self):
            return 0

    monkeypatch.setattr(sequence_packing.TaskContext, "get", Task)
    source = tokens.tokenizer_json()
    batch = pa.RecordBatch.from_pydict({"doc_id": [1, 2], "text": ["one two three", "two words"]})
    pieces = list(sequence_packing._pieces(source, 1, 4096)(iter([batch])))
    assert sum(p.num_rows for p in pieces) == 2
    assert not tokens.word_encoder(source)._index


def test_many_new_words_are_encoded_in_groups(monkeypatch):
    data = np.frombuffer(" ".join(f"word{i} x{i}y" for i in range(50)).encode(), np.uint8)
    edges = np.array([0, len(data)])
    whole, _ = tokens.WordEncoder(tokens.tokenizer_json()).encode(data, edges)
    monkeypatch.setattr(tokens, "LEARNT_WORDS", 7)
    groups, _ = tokens.WordEncoder(tokens.tokenizer_json()).encode(data, edges)
    assert groups.tolist() == whole.tolist()
