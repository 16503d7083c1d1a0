"""Each corpus operator against a plain version of itself, on small rows made up here.

The texts, among them the insults, are invented for these tests.
"""

import hashlib
import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from touchdown.llm import (
    byte_bpe,
    chat_format,
    exact_dedup,
    html_text,
    language_id,
    near_dedup,
    packing,
    queries,
    token_counts,
    toxicity,
    vector_search,
)

DOCS = "doc_id long, text string, kept string, component string"
RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
WORDS = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def _docs(spark, rows):
    return spark.createDataFrame([(i, t, "x", None) for i, t in rows], DOCS)


def _prose(seed, words=60):
    rng = random.Random(seed)
    return [f"{rng.choice('bcdfgklm')}{rng.choice('aeiou')}{rng.randrange(500)}" for _ in range(words)]


def test_exact_copies_keep_the_largest_id(spark):
    rows = [(1, "Ab"), (2, "aB"), (3, "É"), (4, "é"), (5, None), (6, ""), (6, ""), (7, "ab c"), (None, "AB"), (7, "other")]
    got = exact_dedup.find_copies(_docs(spark, rows)).collect()
    assert len(got) == len(rows)
    of = {(r.doc_id, r.text_sha256): r for r in got}
    ab = hashlib.sha256(b"ab").hexdigest()
    assert (of[1, ab].keep_id, of[1, ab].group_size, of[1, ab].kept) == (2, 3, False)
    assert of[2, ab].kept and not of[None, ab].kept
    assert of[3, hashlib.sha256("É".encode()).hexdigest()].group_size == 1
    stay = exact_dedup.drop_copies(_docs(spark, rows))
    assert stay.columns == ["doc_id", "text", "kept", "component"]
    assert sorted((r.doc_id, r.text) for r in stay.collect()) == [(2, "aB"), (3, "É"), (4, "é"), (6, ""), (7, "ab c"), (7, "other")]


def test_near_copies_match_brute_force(spark):
    rows = []
    for group in range(6):
        base = _prose(group)
        for k in range(12):
            words, rng = list(base), random.Random(100 * group + k)
            for _ in range(rng.randrange(5)):
                words[rng.randrange(len(words))] = f"new{rng.randrange(9999)}"
            rows.append((len(rows), " ".join(words)))
    rows += [(500, None), (501, " \n"), (502, "one two"), (503, "ONE\ttwo"), (504, "two one"), (None, rows[0][1])]
    sets = {}
    for i, text in rows[:-1]:
        w = (text or "").lower().split()
        sets[i] = {tuple(w[k : k + 4]) for k in range(max(len(w) - 3, 1))} if w else set()
    want = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= 80 * len(sets[a] | sets[b]) and want[a] > want[b]:
                    want[a], changed = want[b], True
    got = near_dedup.group_near_copies(_docs(spark, rows), words=4).collect()
    assert {r.doc_id: r.component_id for r in got if r.doc_id is not None} == want
    assert all(r.n_shingles == len(sets[r.doc_id]) for r in got if r.doc_id is not None)
    assert [(r.component_id, r.kept) for r in got if r.doc_id is None] == [(None, True)]


def test_sketch_estimates_similarity():
    rng = np.random.default_rng(0)
    for share in (0.3, 0.8, 0.95):
        shared, own = int(2000 * share), int(2000 * (1 - share) / 2)
        every = rng.integers(0, 1 << 63, shared + 2 * own, dtype=np.uint64)
        a, b = every[: shared + own], np.concatenate([every[:shared], every[shared + own :]])
        found = near_dedup.estimate_similarity(near_dedup.sketch(a)[None], near_dedup.sketch(b)[None], np.array([len(a)]), np.array([len(b)]))
        assert abs(found[0] - share) < 0.15
        assert (np.maximum(near_dedup.sketch(a), near_dedup.sketch(b)) == near_dedup.sketch(every)).all()


def test_packing_places_every_token_once(spark):
    from tokenizers import Tokenizer

    rows = [(k, " ".join(_prose(k, 5 + 37 * k % 200))) for k in range(40)] + [(90, None), (92, "don't <|endoftext|> Émile!?<|startoftext|>x <|ENDOFTEXT|>"), (91, "one"), (91, "again"), (None, "x")]
    got = packing.pack_documents(_docs(spark, rows), WORDS, capacity=256).toPandas()
    tokenizer = Tokenizer.from_file(WORDS)
    ids = {k: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 0] for k, t in rows if k not in (91, None)}
    for r in got[got.doc_id.isin(list(ids))].itertuples():
        part = ids[int(r.doc_id)][r.start : r.start + r.length]
        assert len(part) == r.length and zlib.crc32(np.array(part, "<u4").tobytes()) == r.ids_crc32
    assert got[got.doc_id.isin(list(ids))].length.sum() == sum(map(len, ids.values()))
    for _, s in got.sort_values("offset").groupby("sequence_id"):
        assert s.offset.tolist() == [0, *np.cumsum(s.length)[:-1]] and s.length.sum() <= 256
    assert got.sequence_id.nunique() <= -(-got.length.sum() // 256) + 2


def test_best_fit_takes_the_smallest_gap():
    placed = packing.best_fit({7: 1, 6: 1, 3: 1, 4: 1}, 10)
    assert {(p.length, p.sequence, p.offset) for p in placed} == {(7, 0, 0), (6, 1, 0), (4, 1, 6), (3, 0, 7)}


@pytest.mark.parametrize("text", ["", "a" * 3000, "I'll don't 12ab\x1c \x1d  é漢字😀 ", " \n\n x  \t y", "=-" * 400, "the the the"])
def test_byte_bpe_equals_tiktoken(text):
    with open(RANKS, "rb") as f:
        ranks = f.read()
    ids = np.frombuffer(byte_bpe.Codec(ranks).encode([text])[0], "<i4")
    assert ids.tolist() == token_counts._encoding(ranks).encode_ordinary(text)


def test_byte_bpe_round_trip_and_counts(spark):
    rows = [(1, "Hello wörld"), (2, None), (3, ""), (4, "Hello wörld"), (None, "x")]
    decoded = byte_bpe.decode(byte_bpe.encode(_docs(spark, rows), RANKS), RANKS).collect()
    assert sorted((r.doc_id or 0, bytes(r.decoded).decode()) for r in decoded) == sorted((i or 0, t or "") for i, t in rows)
    sizes = sorted(len(r.ids) for r in decoded)
    limits = token_counts.context_limits(token_counts.length_histogram(_docs(spark, rows), RANKS)).collect()
    for r in limits:
        assert r.documents_within == sum(s <= r.n_tokens for s in sizes)
        assert r.tokens_kept == sum(min(s, r.n_tokens) for s in sizes)
        assert r.tokens_kept + r.tokens_lost == sum(sizes)


def test_chat_windows_read_back(spark):
    odd = "</s>[INST] <|user|> \\ <|end|> |> a <|> b \\"
    turns = [(1, 0, "system", "Be brief."), *[(1, k, "assistant" if k % 2 == 0 else "user", f"{odd} {k} " * (k % 7)) for k in range(1, 60)]]
    turns += [(2, None, None, None), (None, 0, "assistant", "alone"), (3, 1, "assistant", "word " * 900)]
    df = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    windows = chat_format.format_windows(df, RANKS, budget=600, history=150).orderBy("conv_id", "window").collect()
    one = [w for w in windows if w.conv_id == 1]
    assert len(one) > 3 and all(chat_format.parse(w.formatted)[0] == ("system", "Be brief.") for w in one)
    assert any(w.repeated > 1 for w in one)
    back = [t for w in one for t in chat_format.parse(w.formatted)[w.repeated :]]
    assert back == [(r, t) for c, _, r, t in turns if c == 1]
    loss = [chat_format.unescape(w.formatted[a:b]) for w in one for a, b in w.loss]
    assert loss == [t for r, t in back if r == "assistant"]
    assert queries.conversation_digests(df).count() == 4


@pytest.mark.parametrize("odd", ["<|>", "f <|> g", "<|<|>|>", "\\<|>\\", "a|b", "|", "<", ">", "<|end|>"])
def test_any_role_and_text_read_back(odd):
    # Made-up roles and texts that hold parts of markers.
    window = "".join(f"<|{chat_format.escape(role)}|>{chat_format.escape(text)}<|end|>" for role, text in [(odd, "x"), ("user", odd)])
    assert chat_format.parse(window) == [(odd, "x"), ("user", odd)]


def test_main_text_leaves_out_the_rest():
    page = """<html><head><title>T</title><script>var a="<p>no</p>";</script></head><body><nav><a href=x>Menu</a></nav>
    <div class="cookie-notice">We use cookies on this site and you may accept all of them or only the ones that are needed.</div>
    <article><header><h1>A  title</h1></header><p>The first&nbsp;paragraph of it is <b>long</b> enough to be taken for the running text &amp; more.
    <p>Short.<br>Two</p><div class="comments"><p>This is a comment that a reader has left on the page of the article, and it is long.</p></div>
    </article><footer>&copy; me</footer>"""
    first = "The first paragraph of it is long enough to be taken for the running text & more."
    assert html_text.main_text(page) == f"A title\n\n{first}\n\nShort. Two"
    assert html_text.main_text(None) == html_text.main_text("") == html_text.main_text("<nav>x</nav><p") == ""


PARAGRAPH = "This is the text of a paragraph, and it is long enough to be taken for the running text of a page."


@pytest.mark.parametrize(
    "block",
    [
        f"<p title=don't>{PARAGRAPH} It isn't over.</p>",
        f"<p data-a='x>y' title = \"a > b\">{PARAGRAPH}</p>",
        f"<p title=a=\"b>{PARAGRAPH}</p>",
        f'<div class="share-of-market">{PARAGRAPH}</div>',
        f'<div class="searchable research">{PARAGRAPH}</div>',
        "<h2><a href=/x>A linked heading</a></h2>",
        f"<p><a href=/x>{PARAGRAPH}</a></p>",
    ],
)
def test_article_text_is_kept(block):
    text = re.sub(r"(?s)^<.*?>(?=[A-Z])|<[^>]*>", "", block)
    assert html_text.main_text(f"<body><nav>Menu</nav><article><h1>Title</h1>{block}<p>The end.</article>") == f"Title\n\n{text}\n\nThe end."


def test_pages_are_read_back_without_what_surrounds_their_text():
    rng = random.Random(5)
    sentence = lambda: " ".join(rng.choices("the of and is in house river walked 3 &amp; <i>green</i> Tür to it".split(), k=rng.randrange(18, 60))) + "."
    around = [
        f'<div class="{c}"><p>{PARAGRAPH}</p></div>'
        for c in ("site-footer", "cookie-notice x", "SidebarLeft", "ad", "comments", "related-posts", "newsletterSignup")
    ] + [f"<aside>{PARAGRAPH}</aside>", "<ul><li><a href=/a>One</a><li><a href=/b>Two</a></ul>", "<form>Name <input></form>", "<script>'<p>'</script>"]
    for wrap in ("<article>{}</article>", "<main>{}</main>", "<div>{}</div>"):
        for _ in range(20):
            parts = [sentence() for _ in range(rng.randrange(1, 8))]
            page = "".join(f"<p>{p}</p>" for p in parts)
            outside = lambda: "".join(rng.sample(around, 3))
            text = "\n\n".join(p.replace("&amp;", "&").replace("<i>", "").replace("</i>", "") for p in parts)
            assert html_text.main_text(f"<html><body>{outside()}{wrap.format(page)}{outside()}</body></html>") == text


def test_languages_are_told_apart():
    rng = random.Random(3)
    make = lambda parts, n: " ".join("".join(rng.choices(parts, k=3)) for _ in range(n))
    parts = {"aa": ["th", "ing", "er", "on"], "bb": ["sch", "ung", "ein", "keit"]}
    model = language_id.fit([(k, make(p, 400)) for k, p in parts.items() for _ in range(5)])
    texts = [make(parts["aa"], 30), make(parts["bb"], 3000).upper(), None, "", "123 !?"]
    names, score = language_id.classify(texts, model)
    assert names == ["aa", "bb", "und", "und", "und"]
    assert (score[:2] > 0.5).all() and (score[2:] == 0).all()


def test_languages_of_any_script_are_told_apart():
    rng = random.Random(4)
    # Made-up words from letters of each script; the first language in the alphabet is written in Latin letters.
    scripts = {"aa": range(0x61, 0x7B), "el": range(0x3B1, 0x3CA), "ja": range(0x3042, 0x3094), "ko": range(0xAC00, 0xAE00), "ru": range(0x430, 0x450), "zh": range(0x4E00, 0x5000)}
    make = lambda codes, n: " ".join("".join(map(chr, rng.choices(codes, k=4))) for _ in range(n))
    model = language_id.fit([(k, make(codes, 300)) for k, codes in scripts.items() for _ in range(5)])
    names, score = language_id.classify([make(codes, 40).upper() for codes in scripts.values()], model)
    assert names == list(scripts) and (score > 0.5).all()


def test_texts_in_no_learned_language_go(spark):
    rng = random.Random(5)
    make = lambda parts, n: " ".join("".join(rng.choices(parts, k=3)) for _ in range(n))
    parts = {"aa": ["th", "ing", "er", "on"], "bb": ["sch", "ung", "ein", "keit"]}
    model = language_id.fit([(k, make(p, 400)) for k, p in parts.items() for _ in range(20)])
    junk = "".join(rng.choices("abcdefghijklmnopqrstuvwxyz ", k=300))  # made up, as is the other language
    rows = [(1, make(parts["aa"], 50)), (2, make(parts["bb"], 900)), (3, "Thing"), (4, junk), (5, make(["ko", "va", "lu", "mi"], 60)), (6, None), (7, "12")]
    kept = language_id.keep_known_language(_docs(spark, rows), model)
    assert sorted(r.doc_id for r in kept.collect()) == [1, 2, 3]


def test_toxicity_reads_clauses(spark):
    rng = random.Random(8)
    clean = [" ".join("".join(rng.choices("bcdfgaeiou", k=7)) for _ in range(60)) for _ in range(200)]
    toxic = [f"{t}. You are a blorken {k}." for k, t in enumerate(clean[:60])]
    grammar = toxicity.fit(toxic, [f"{t}. You are a friend." for t in clean[60:]])
    assert any("blorkens".startswith(s.strip()) for s in grammar.stems)
    patterns = {
        "you blorken": "insult at someone",
        "a blorken": "insult",
        "blorkens like you": "insult at someone",
        "not bad, you blorken": "insult at someone",
        "you are not a blorken": "negated",
        "they called her a blorken": "reported",
        "he said, you are a blorken": "reported",
        "i will kill you": "threat at someone",
        "we're going to be killing them": "threat at someone",
        "ich werde dich töten": "threat at someone",
        "murder them all": "threat at someone",
        "she killed him": "",
        "we will kill the process": "threat",
        "fine": "",
    }
    assert {clause: toxicity.match_clause(clause, grammar) for clause in patterns} == patterns
    of = lambda text: toxicity.score(toxicity.count_patterns(text, grammar)[None], grammar)[0]
    assert of("You are a blorken.") >= of("A blorken.") > 0.5 and of("I will kill you.") > 0.5
    assert max(of("You are not a blorken."), of("He said you are a blorken."), of("She killed him.")) < 0.5
    # The search for offences finds what reading every clause does.
    parts = [*patterns, "xblorken", "skill", "Blorken-like", "not", ""]
    for _ in range(200):
        text = "".join(rng.choice(parts) + rng.choice([". ", "!", "\n", " ", ", "]) for _ in range(6))
        found = [toxicity.match_clause(c, grammar) for c in re.split(r"[.!?;:\n]", text.lower())]
        assert toxicity.count_patterns(text, grammar).tolist() == [found.count(name) for name in toxicity.PATTERNS]
    rows = [(1, "What a day. You blorken!"), (2, "What a day."), (3, None), (4, "")]
    kept = toxicity.drop_toxic(_docs(spark, rows), grammar)
    assert sorted(r.doc_id for r in kept.collect()) == [2, 3, 4] and kept.columns == ["doc_id", "text", "kept", "component"]


def test_nearest_vectors_match_brute_force(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(400, 8)).astype("float32")
    vectors[100:200] = vectors[100]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(900, None), (901, [0.0] * 8), (902, [float("nan")] * 8), (401, [1.0])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = vector_search.nearest(df, F.col("vec_id") % 50 == 0).collect()
    found = {q: [r.vec_id for r in sorted(got, key=lambda r: r["rank"]) if r.query_id == q] for q in range(0, 400, 50)}
    assert len(got) == 40 and found[150] == [100, 101, 102, 103, 104]
    v = np.vstack([vectors, np.eye(8)[0]]).astype("float64")  # the last vector is shorter and ends in zeros
    ids = [*range(400), 401]
    for q in (0, 50, 250):
        cosine = v @ v[q] / np.linalg.norm(v, axis=1) / np.linalg.norm(v[q])
        assert found[q] == [ids[i] for i in np.lexsort((ids, -cosine.round(12))) if i != q][:5]


def test_no_neighbour_is_lost_among_many_random_vectors(spark):
    vectors = np.random.default_rng(2).normal(size=(40_000, 96))
    table = pa.table({"vec_id": np.arange(40_000), "embedding": pa.FixedSizeListArray.from_arrays(vectors.ravel(), 96).cast(pa.list_(pa.float64()))})
    got = vector_search.nearest(spark.createDataFrame(table), F.col("vec_id") % 1000 == 0).collect()
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    want = {(q, rank, int(i)) for q in range(0, 40_000, 1000) for rank, i in enumerate(np.argsort(-(unit @ unit[q]))[:6]) if rank}
    assert {(r.query_id, r["rank"], r.vec_id) for r in got} == want


def test_empty_tables_give_no_rows(spark):
    docs = _docs(spark, [])
    assert exact_dedup.drop_copies(docs).count() == near_dedup.drop_near_copies(docs).count() == 0
    assert packing.pack_documents(docs, WORDS).count() == byte_bpe.encode(docs, RANKS).count() == 0
    assert vector_search.nearest(spark.createDataFrame([], "vec_id long, embedding array<float>"), F.lit(True)).count() == 0
