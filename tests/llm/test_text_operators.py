"""Corpus operators against plain-Python versions, on small made-up rows with odd ones among them."""

import hashlib
import os
import random
import re
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from coursecat.llm import (bpe, chat_format, components, decontaminate, embedding_dedup, html_text, line_dedup, pii, quality, simhash,
                           url_filter)

DOCS = "doc_id bigint, text string, n_lines string, id string, _extra int"
SHARED = "  This Line is Shared by many documents\t"


def frame(spark, texts):
    """Texts with ids, and with columns named like some that the operators use."""
    return spark.createDataFrame([(k, t, "x", "y", 1) for k, t in texts], DOCS)


def odd_texts():
    words = "alpha beta gamma delta epsilon zeta eta theta iota kappa".split()
    pick = random.Random(3)
    texts = [(k, "\n".join(" ".join(pick.choices(words, k=9)) for _ in range(4))) for k in range(12)]
    texts += [(20, None), (21, ""), (22, "\n\n"), (23, " \x0b\t"), (None, SHARED), (24, "É" * 30), (24, "É" * 30)]
    texts += [(k, f"own {k}\n{SHARED}\n{SHARED.lower()}") for k in (30, 31, 32)] + [(40, "word " * 60_000)]
    return texts


def test_line_dedup_equals_plain_version(spark):
    texts = odd_texts()
    key = lambda line: re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(line_dedup.WHITE))
    holders = {}
    for k, text in texts:
        for line in (text or "").split("\n"):
            if len(key(line)) >= 20 and k is not None:
                holders.setdefault(key(line), set()).add(k)
    want = []
    for k, text in texts:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(holders.get(key(x), ())) < 3 or max(holders[key(x)]) == k]
        want.append((k, "\n".join(kept), len(lines), len(lines) - len(kept)))
    out = line_dedup.drop_repeated_lines(frame(spark, texts))
    assert out.columns == ["doc_id", "text", "id", "_extra", "n_lines", "n_dropped"]
    got = [tuple(r) for r in out.select("doc_id", "text", "n_lines", "n_dropped").collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)


def test_simhash_links_equal_all_pairs(spark):
    pick = random.Random(5)
    base = [pick.getrandbits(64) for _ in range(40)]
    prints = {0, 1, 3, 7, *base}
    for value in base:
        for bits in (1, 2, 3):
            prints.add(value ^ sum(1 << b for b in pick.sample(range(64), bits)))
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    want = {(a, b) for a in signed for b in signed if a < b and ((a ^ b) & (1 << 64) - 1).bit_count() <= 2}
    got = simhash.near_fingerprints(spark.createDataFrame([(p,) for p in signed], "p bigint"))
    assert {tuple(r) for r in got.collect()} == want


def test_simhash_groups_and_kept_rows(spark):
    docs = frame(spark, odd_texts())
    rows = simhash.near_duplicates(docs).collect()
    assert len(rows) == docs.count()
    empty = {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in rows if r["doc_id"] in (20, 21, 22, 23)}
    assert set(empty.values()) == {("0" * 16, 20)}
    kept = simhash.keep_one_of_each_group(docs)
    assert kept.columns == docs.columns
    assert kept.where("doc_id between 20 and 24").count() == 2


def test_reordered_passages_are_found_and_others_are_not(spark):
    item = "one two three four five six seven eight nine ten eleven twelve"
    halves = "x Seven, eight nine ten eleven twelve y one two three four five six z"
    docs = frame(spark, [(1, f"before {item} after"), (2, halves), (3, "one two three four five six"), (4, None), (5, "")])
    items = spark.createDataFrame([(7, item), (8, None), (9, "one three"), (7, item)], "item_id bigint, text string")
    found = decontaminate.find_leaks(docs, items)
    assert {(r["doc_id"], r["item_id"], r["tiles"]) for r in found.collect()} == {(1, 7, 1), (2, 7, 2)}
    assert {tuple(r) for r in decontaminate.find_leaks(docs, items, block_chars=20).select("doc_id").collect()} == {(1,), (2,)}
    left = decontaminate.drop_contaminated(docs, items)
    assert left.columns == docs.columns and sorted(r[0] for r in left.collect()) == [3, 4, 5]


def test_short_items_and_scripts_without_spaces_are_found(spark):
    docs = frame(spark, [(1, "x One two, THREE four! y"), (2, "昨天他们在公园里看见一只白色的猫。然后回家了"), (3, "one two three, then four"),
                         (4, "在公园里有一只猫")])
    items = spark.createDataFrame([(1, "one two three four"), (2, "他们在公园里看见一只白色的猫"), (3, "")], "item_id bigint, text string")
    found = decontaminate.find_leaks(docs, items)
    assert sorted(tuple(r) for r in found.collect()) == [(1, 1, 1.0, 1), (2, 2, 1.0, 1)]


def naive_tiles(item, text, least):
    used_item, used_text, tiles = [False] * len(item), [False] * len(text), []
    while True:
        size, i, j = 0, 0, 0
        for a in range(len(item)):
            for b in range(len(text)):
                k = 0
                while a + k < len(item) and b + k < len(text) and item[a + k] == text[b + k] and not used_item[a + k] and not used_text[b + k]:
                    k += 1
                if k > size:
                    size, i, j = k, a, b
        if size < least:
            return tiles
        used_item[i:i + size] = used_text[j:j + size] = [True] * size
        tiles.append((i, j, size))


def test_tiles_equal_naive_search():
    pick = random.Random(1)
    for _ in range(300):
        item, text = (np.array([pick.randint(1, 4) for _ in range(pick.randint(1, 25))], dtype=np.uint64) for _ in range(2))
        least = pick.randint(1, 5)
        assert decontaminate.tile(item, text, least) == naive_tiles(item.tolist(), text.tolist(), least)


def test_one_word_repeated_thousands_of_times_is_tiled_quickly():
    index, start = decontaminate.PassageIndex(["ha " * 20_000], 5, 0.8), time.monotonic()
    assert index.leaks("ha " * 20_000) == [(0, 1.0, 1)]
    assert time.monotonic() - start < 5


@pytest.mark.parametrize("dropped", [1, 50_000])
def test_line_dedup_of_a_very_long_document(spark, dropped):
    """A text of 100,000 lines is split once, however many lines it loses."""
    lines = [f"a line of its own, number {k}" for k in range(100_000)]
    shared = "\n".join(lines[:dropped])
    docs = frame(spark, [(1, "\n".join(lines)), (2, shared), (3, shared)])
    start = time.monotonic()
    rows = {r["doc_id"]: r for r in line_dedup.drop_repeated_lines(docs).collect()}
    assert time.monotonic() - start < 40
    assert (rows[1]["text"], rows[2]["text"], rows[3]["text"]) == ("\n".join(lines[dropped:]), "", shared)
    assert (rows[1]["n_lines"], rows[1]["n_dropped"]) == (100_000, dropped)


def test_components_split_the_links_of_a_hub(spark, executed_plans):
    """Half of all links lead to one node; the rest form chains."""
    hub = spark.range(1, 40_000).selectExpr("0L a", "id b")
    chains = spark.range(50_000, 54_000).selectExpr("id a", "id + if(id % 4 = 3, 0, 1) b")
    with executed_plans(skew_from="20k") as plans:
        found = components.connected_components(hub.unionByName(chains))
        assert found.count() == 39_999 + 3_000
        assert found.where("component = 0").count() == 39_999
    assert any("skewed" in plan for plan in plans)


def test_tokens_equal_the_tokenizer_and_decode(spark):
    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    plain = Tokenizer.from_file(file)
    passage = " ".join(f"word{k} it's" for k in range(400))
    texts = [*odd_texts(), (50, passage), (51, "Before " + passage), (52, "<|endoftext|>x don't  ＡＢ 漢字 é İ ẞ 12"),
             (53, passage + " after"), (53, passage + " after")]
    got = bpe.encode_documents(frame(spark, texts), file, decode=True)
    want = []
    for k, text in texts:
        ids = plain.encode(text or "", add_special_tokens=False).ids
        want.append((k, ids, plain.decode(ids, skip_special_tokens=False)))
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(want, key=repr)
    again = bpe.decode_documents(got.select("doc_id", "token_ids"), file)
    assert sorted(map(tuple, again.collect()), key=repr) == sorted(want, key=repr)


def test_other_tokenizers_survive_chunk_joins(spark):
    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    passage = "\n ".join(f"Some  words {k}" for k in range(900))
    texts = [(k, f"{k}  start {passage}") for k in range(3)]
    got = dict(map(tuple, bpe.encode_documents(frame(spark, texts), file).collect()))
    assert got == {k: Tokenizer.from_file(file).encode(t, add_special_tokens=False).ids for k, t in texts}


def test_quality_model_tells_prose_from_junk(spark):
    pick = random.Random(9)
    words = [f"{a}{b}" for a in "ba lo mi ter an".split() for b in "sen dor ka li ne".split()]
    prose = lambda: "\n".join(" ".join(pick.choices(words, k=12)).capitalize() + "." for _ in range(5))
    junk = lambda: "\n".join(" | ".join(pick.choices(words, k=12)) for _ in range(5))
    docs = frame(spark, [(k, prose() if k % 2 else junk()) for k in range(200)])
    labels = spark.createDataFrame([(k, k % 2) for k in range(120)] + [(3, 0), (None, 1)], "doc_id bigint, quality int")
    model = quality.fit(docs, labels)
    scores = {r[0]: r[1] for r in docs.select("doc_id", quality.quality_score(F.col("text"), model)).collect()}
    assert np.mean([(scores[k] > 0.5) == bool(k % 2) for k in range(120, 200)]) > 0.95
    assert 0 <= model.quality(None) == model.quality("") <= 1
    for known in (labels.where("quality = 1"), labels.limit(0)):
        untaught = quality.fit(docs, known)
        assert untaught.quality(prose()) == untaught.quality(junk()) == untaught.quality(None) == 0.5


def test_main_text_drops_what_surrounds_it():
    page = """<!-- x --><html><head><title>T</title><style>p{}</style></head><body class="has-sidebar"><nav><a href=/>Home</a></nav>
      <div class="cookie-notice">We use cookies</div><article><header><h1>A &amp; B</h1></header><p>First&nbsp; <b>bold</b>
      text<br>goes on.<p>Short.</p><script>var t="</p>";</script><div id=comments><p>A reader says something</div></article>
      <footer>&copy; us</footer>"""
    assert html_text.main_text(page) == "A & B\n\nFirst bold text goes on.\n\nShort."
    long = "Plain words in a block without any marks. " * 4
    bare = f"<div><a href=a>Menu one</a> <a href=b>Menu two</a></div><h2>Head</h2><div>{long}</div><div class=ad>Buy</div>"
    assert html_text.main_text(bare) == f"Head\n\n{long.strip()}"
    assert html_text.main_text(None) == html_text.main_text("") == html_text.main_text("<p title='x") == ""


def test_main_text_keeps_links_within_the_article():
    long = "Plain words in a block without any marks. " * 4
    cited = "<a href=x>" + "A long title of a cited work. " * 8 + "</a>"
    plain = cited[10:-5].strip()
    assert html_text.main_text(f"<article><p>One.<p>{cited}<p>Two.</article>") == f"One.\n\n{plain}\n\nTwo."
    bare = f"<div>{long}</div><div>{cited}</div><div>Short end.</div>" + "<div><a href=y>Menu</a></div>" * 3
    assert html_text.main_text(bare) == f"{long.strip()}\n\n{plain}\n\nShort end."
    for anchor in ("<a name=top>", "<a href=x>Top"):
        assert long.strip() in html_text.main_text(f"<div>{anchor}</div><div>{long}</div>")


def test_conversations_read_back(spark):
    marks = ["<|im_end|>", "<\\|", "<\\\\n", "<", "|>", "\n", "plain", None, "<|im_next|>"]  # made up for the test
    rows = [(c, t, role, marks[(c + t) % len(marks)]) for c in range(9) for t, role in
            enumerate(["system", "user", "user", "assistant", "assistant", None, "a\nb<"])]
    rows += [(None, 0, "assistant", "hi"), (99, None, "user", "tie"), (99, None, "user", "tie")]
    out = chat_format.format_conversations(spark.createDataFrame(rows, "conv_id int, turn int, role string, text string"))
    got = {r[0]: (r[1], r[2]) for r in out.select("conv_id", chat_format.read_turns(F.col("formatted")),
                                                  chat_format.learned_text(F.col("segments"))).collect()}
    for c in {r[0] for r in rows}:
        turns = [(role or "", text or "") for k, _, role, text in rows if k == c]
        assert [tuple(t) for t in got[c][0]] == turns
        assert got[c][1] == "".join(text for role, text in turns if role == "assistant")


def test_vectors_link_like_all_pairs(spark):
    draw = np.random.default_rng(2)
    centres = draw.normal(size=(30, 16))
    vectors = [(int(k), (centres[k % 30] + 0.05 * draw.normal(size=16)).tolist(), int(k % 3)) for k in range(600)]
    vectors += [(1000 + k, vectors[0][1], 0) for k in range(5)]
    odd = [(2000, None, 0), (2001, [0.0] * 16, 0), (2002, [float("nan")] * 16, 0), (2003, vectors[0][1], None), (2004, [1.0], 0)]
    table = spark.createDataFrame(vectors + odd, "vec_id bigint, embedding array<double>, label int")
    got = {r["vec_id"]: r for r in embedding_dedup.near_duplicate_vectors(table, window=16).collect()}
    unit = embedding_dedup.unit_rows([v for _, v, _ in vectors])
    labels = np.array([label for _, _, label in vectors])
    near = (unit @ unit.T >= 0.93) & (labels[:, None] == labels)
    want, have = near.sum(1) - 1, np.array([got[k]["n_links"] for k, _, _ in vectors])
    assert (have <= want).all() and have.sum() >= 0.97 * want.sum()
    assert all(got[k]["n_links"] == 0 and got[k]["kept"] for k, _, _ in odd)
    assert got[1003]["component_id"] == got[0]["component_id"] == 0


def test_links_are_found_in_a_large_label(spark):
    draw = np.random.default_rng(6)
    unit = embedding_dedup.unit_rows(draw.normal(size=(20_000, 32)))
    aside = draw.normal(size=(2000, 32))
    aside -= (aside * unit[:2000]).sum(1, keepdims=True) * unit[:2000]
    twins = 0.935 * unit[:2000] + (1 - 0.935 ** 2) ** 0.5 * embedding_dedup.unit_rows(aside)
    rows = [(k, v, 0) for k, v in enumerate(np.concatenate([unit, twins]).tolist())]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, label int")
    found = embedding_dedup.near_duplicate_vectors(table, window=16).where("vec_id >= 20000 and n_links > 0").count()
    assert found >= 0.98 * 2000


def test_pairs_of_different_lengths_link_side_by_side(spark):
    rows = [(1, [1.0, 0.0]), (2, [1.0, 0.1]), (3, [1.0, 0.0, 0.0]), (4, [1.0, 0.1, 0.0])]
    table = spark.createDataFrame([(*row, 0) for row in rows], "vec_id bigint, embedding array<double>, label int")
    got = embedding_dedup.near_duplicate_vectors(table).select("vec_id", "n_links", "component_id").collect()
    assert {tuple(r) for r in got} == {(1, 1, 1), (2, 1, 1), (3, 1, 3), (4, 1, 3)}


def test_urls_follow_rules_and_links(spark):
    link = "<a href='http://{}/x'>y</a>".format
    pages = [(1, "http://a.EXAMPLE.org/es/1", ""), (2, "https://x.org/", link("good.net")), (3, "http://good.net/", ""),
             (4, "http://bad.net/p?q", link("b.com")), (5, "http://b.com/de/1#f", ""), (6, None, None), (7, "no address", ""),
             (8, "http://notorg/", "")]
    got = {r[0]: tuple(r)[1:] for r in url_filter.judge_urls(
        spark.createDataFrame(pages, "page_id int, url string, html string")).collect()}
    assert got == {1: ("a.example.org", "/es/1", "example.org/es/", "block"), 2: ("x.org", "/", "org/", "allow"),
                   3: ("good.net", "/", None, "allow"), 4: ("bad.net", "/p", None, "block"),
                   5: ("b.com", "/de/1", "com/de/", "block"), 6: ("", "", None, "allow"), 7: ("", "", None, "allow"),
                   8: ("notorg", "/", None, "allow")}


def test_base_spans_equal_the_patterns():
    patterns = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
                "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}
    digits = lambda s: re.sub("[^0-9]", "", s)
    good = {"email": lambda s: True, "ip": lambda s: all(int(p) <= 255 for p in s.split(".")),
            "card": lambda s: 16 <= len(digits(s)) <= 19 and pii.luhn(digits(s)), "phone": lambda s: 8 <= len(digits(s)) <= 15}
    pick = random.Random(1)
    for _ in range(3000):  # made-up fragments of personal data
        text = "".join(pick.choices(["a@b.c", "@", "_x", ".", "1.2.3.4", "300", " ", "-", "+1 (555) 010-0199", "4111111111111111",
                                     "é", "7", "(", "x"], k=12))
        want = [(k, *m.span()) for k, p in patterns.items() for m in re.finditer(p, text) if good[k](m.group())]
        assert pii.base_spans(text) == want, text


def test_personal_data_of_odd_rows(spark):
    key = hashlib.sha1(b"made up").hexdigest()
    texts = [(k, f'the token = "{key}" here') for k in range(30)] + [(90, None), (91, ""), (92, "version 123456789 of it")]
    got = {r[0]: r[1] for r in pii.find_personal_data(frame(spark, texts)).select("doc_id", pii.listed(F.col("spans"))).collect()}
    assert got[3] == "secret:13:53" and got[90] == got[91] == got[92] == ""


def test_common_keys_and_phone_numbers_are_found(spark):
    # All keys and numbers here are made up for the test.
    pick = random.Random(8)
    letters = "abcdefghijkmnpqrstuvwxyzABCDEFGHJKLMNPQRSTUVWXYZ"
    draw = lambda size: "".join(pick.choices(letters, k=size - 1)) + "7"
    personal = {}
    for k in range(0, 200, 5):
        number = f"{pick.randrange(1000, 9999)}"
        personal |= {k: f"ghp_{draw(36)}", k + 1: f"sk_live_{draw(24)}", k + 2: f"{draw(13)}/{draw(7)}/{draw(18)}",
                     k + 3: f"(555) 010-{number}", k + 4: f"555.010.{number}"}
    texts = [(k, f"the {'phone' if k % 5 > 2 else 'token'}: {v} here") for k, v in personal.items()]
    texts += [(k, f"see version /usr/lib/part{k}/some/long/path, of 12.03.2024 and 3.14159265358") for k in range(200, 300)]
    got = {r[0]: r["spans"] for r in pii.find_personal_data(frame(spark, texts)).collect()}
    for k, text in texts:
        assert [text[s["start"]:s["end"]] for s in got[k]] == ([personal[k]] if k in personal else []), text


def test_empty_tables_give_empty_results(spark):
    docs = frame(spark, [])
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    items = spark.createDataFrame([], "item_id bigint, text string")
    vectors = spark.createDataFrame([], "vec_id bigint, embedding array<float>, label int")
    pages = spark.createDataFrame([], "page_id bigint, url string, html string")
    chats = spark.createDataFrame([], "conv_id bigint, turn bigint, role string, text string")
    for out in (line_dedup.drop_repeated_lines(docs), simhash.near_duplicates(docs), decontaminate.find_leaks(docs, items),
                bpe.encode_documents(docs, file), pii.find_personal_data(docs), embedding_dedup.near_duplicate_vectors(vectors),
                url_filter.judge_urls(pages), chat_format.format_conversations(chats)):
        assert out.count() == 0
    model = quality.fit(docs, spark.createDataFrame([], "doc_id bigint, quality int"))
    assert docs.select(quality.quality_score(F.col("text"), model)).count() == 0
