"""Each corpus operator against a plain brute-force version or an exact round trip."""

import collections
import os
import random
import zlib
from html.parser import HTMLParser

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from quercus.llm.chat import maximal_conversations, render
from quercus.llm.host_quality import host_verdicts
from quercus.llm.line_dedup import one_edit_apart, repeated_lines, without_repeated_lines
from quercus.llm.mixing import fair_period, mix_sources
from quercus.llm.near_duplicates import near_duplicates
from quercus.llm.packing import pack_documents
from quercus.llm.quality_score import isotonic, score_documents
from quercus.llm.token_rows import token_rows
from quercus.llm.vector_duplicates import near_vectors
from quercus.llm.warc import derived_records, page_responses, plain_text, write_warc
from quercus.llm.windows import pack_lengths

DOCS = "doc_id long, text string, source string"
SPACES = b" \t\n\r\x0b\x0c"


def corpus(seed=5, n=60):
    """Invented texts: distinct ones, copies with a few changed words, and odd rows."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("abcdefghij") for _ in range(rng.randint(2, 7)))
    texts = []
    for _ in range(n // 4):
        words = [word() for _ in range(rng.choice([3, 40, 90, 200]))]
        for _ in range(4):
            copy = [word() if rng.random() < 0.02 else w for w in words]
            texts.append("".join(w + (rng.choice(["\n", ".\n", "  \n"]) if k % 17 == 16 else " ") for k, w in enumerate(copy)))
    odd = [None, "", " \n\t ", "One two", "one  TWO", "é " * 30, "x" * 9000, "a b c\x0bd " * 900, "Red fox ran red fox ran Red fox ran " + "RED FOX RAN " * 2, "\n".join(["same line of nine words stands here again today"] * 4)]
    return [(i, t, f"host{i % 3}" if i % 7 else None) for i, t in enumerate(texts + odd)]


@pytest.fixture(scope="module")
def rows():
    return corpus()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame([(*r, "x", 1) for r in rows], DOCS + ", words string, key int")


def words_of(text):
    return (text or "").encode().split()


def components(ids, links):
    parent = {i: i for i in ids}

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in links:
        a, b = root(a), root(b)
        parent[max(a, b)] = min(a, b)
    return {i: root(i) for i in ids}


def test_near_duplicate_groups_match_brute_force(docs, rows):
    def shingles(text):
        w = (text or "").encode().lower().split()
        return {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set()

    sets = {i: shingles(t) for i, t, _ in rows}
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    want = components(sets, links)
    got = near_duplicates(docs).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got} == {i: (len(s), want[i], want[i] == i) for i, s in sets.items()}
    assert len(got) == len(rows) and len(set(want.values())) < len(rows) - 10


def test_host_measures_match_plain_counts(docs, rows):
    got = {r.doc_id: r for r in host_verdicts(docs).collect()}
    for i, text, source in rows:
        w, t = words_of(text), text or ""
        runs = collections.Counter(zip(w, w[1:], w[2:]))
        inside = {k + d for k in range(len(w) - 2) if runs[tuple(w[k:k + 3])] > 1 for d in range(3)}
        lines = [x for x in t.encode().split(b"\n") if x.strip(SPACES)]
        failed = len(w) < 50 or 100 * len(inside) > 50 * len(w)
        r = got[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed, r.host) == (
            len(w), sum(len(x.decode()) for x in w), sum(c in "#*$%&|<>" for c in t), len(lines) - len(set(lines)), len(inside), failed, source or "")


def test_a_bad_host_takes_its_documents_along_and_a_small_one_is_not_judged_by_chance(spark):
    good = " ".join(f"word{k}" for k in range(80))
    rows = [(i, good if i % 10 else "too short", "fine") for i in range(200)]
    rows += [(1000 + i, "too short" if i % 10 else good, "junk") for i in range(200)]
    rows += [(5000 + h, "too short" if h % 10 == 0 else good, f"small{h}") for h in range(60)]
    rows += [(9000, "too short", "tiny"), (9001, good, "tiny")]
    got = {r.doc_id: r for r in host_verdicts(spark.createDataFrame(rows, DOCS)).collect()}
    assert got[1].kept and not got[0].kept and not got[1000].kept and got[9001].kept
    assert got[1000].host_rate > 0.8 and got[9001].host_rate < 0.5


def test_a_bad_host_is_rejected_whatever_the_size_of_the_others(spark):
    good, symbols = " ".join(f"word{k}" for k in range(60)), " ".join(f"#word{k}" for k in range(60))
    for size in (50, 3000):
        docs = spark.range(20 * size + 30).selectExpr(
            "id as doc_id", f"if(id < 30 or id % 50 < 9, '{symbols}', '{good}') as text", f"if(id < 30, 'bad', concat('good', (id - 30) div {size})) as source")
        rates = {r.host: (r.host_rate, r.kept) for r in host_verdicts(docs).where("not base_failed").select("host", "host_rate", "kept").distinct().collect()}
        assert rates["bad"][0] > 0.75 and not rates.pop("bad")[1]
        assert len(rates) == 20 and all(rate < 0.3 and kept for rate, kept in rates.values())


def test_repeated_lines_match_brute_force(docs, rows):
    lines = [(i, k, line.encode().lower().split()) for i, t, _ in rows for k, line in enumerate((t or "").split("\n"))]
    lines = [x for x in lines if x[2]]

    def near(a, b):
        if a == b:
            return True
        if min(len(a), len(b)) < 8 or abs(len(a) - len(b)) > 1:
            return False
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) <= 1
        long, short = (a, b) if len(a) > len(b) else (b, a)
        return any(long[:k] + long[k + 1:] == short for k in range(len(long)))

    want = {(i, k) for n, (i, k, w) in enumerate(lines) if any(near(w, v) for _, _, v in lines[:n])}
    assert {(r.doc_id, r.line_no) for r in repeated_lines(docs).collect()} == want and len(want) > 20
    cleaned = {r.doc_id: r for r in without_repeated_lines(docs).collect()}
    for i, text, _ in rows:
        kept = None if text is None else "\n".join(x for k, x in enumerate(text.split("\n")) if (i, k) not in want)
        assert cleaned[i].text == kept and cleaned[i].words == "x"


def test_short_lines_go_when_they_repeat_exactly(spark):
    rows = [(1, "Read more\n\nOne two three\nHome", ""), (2, "read  more\n\nOne two four\nHome", ""), (3, "Home\n\nRead more", "")]
    got = {r.doc_id: (r.n_removed, r.text) for r in without_repeated_lines(spark.createDataFrame(rows, DOCS)).collect()}
    assert got == {1: (0, rows[0][1]), 2: (2, "\nOne two four"), 3: (2, "")}


def test_one_edit():
    a = np.arange(9)
    assert one_edit_apart(a, a) and one_edit_apart(a, np.delete(a, 0)) and one_edit_apart(np.delete(a, 8), a)
    assert one_edit_apart(a, np.where(a == 4, 77, a)) and not one_edit_apart(a, a[::-1]) and not one_edit_apart(a, a[2:])


def test_packing_places_every_id_once(docs, rows):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    ids = {i: np.array(tokenizer.encode(t or "", add_special_tokens=False).ids + [0], "<u4") for i, t, _ in rows}
    got = pack_documents(docs).toPandas()
    at = collections.Counter()
    for r in got.sort_values(["doc_id", "start"]).itertuples():
        assert (r.start, r.doc_tokens) == (at[r.doc_id], len(ids[r.doc_id])) and 0 < r.length <= 1024
        assert r.ids_crc32 == zlib.crc32(ids[r.doc_id][r.start:r.start + r.length].tobytes())
        at[r.doc_id] += r.length
    assert dict(at) == {i: len(x) for i, x in ids.items()}
    for _, pieces in got.groupby("sequence_id"):
        ends = pieces.sort_values("offset")
        assert list(ends.offset) == [0, *ends.length.cumsum()][:-1] and ends.length.sum() <= 1024
    assert got.length.sum() > 0.9 * 1024 * got.sequence_id.nunique()


def test_token_rows_round_trip(docs, rows):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    found = collections.defaultdict(dict)
    for r in token_rows(docs, row_tokens=256).collect():
        ids, positions = np.frombuffer(r.token_ids, "<u2"), np.frombuffer(r.position_ids, "<u2")
        assert len(ids) == 256 and r.cu_seqlens[-1] == r.n_tokens
        for doc, start, a, b in zip(r.doc_ids, r.starts, r.cu_seqlens, r.cu_seqlens[1:]):
            assert list(positions[a:b]) == list(range(b - a))
            found[doc][start] = ids[a:b].tolist()
    for i, text, _ in rows:
        whole = sum((found[i][k] for k in sorted(found[i])), [])
        assert whole[-1] == 50256 and tokenizer.decode(whole[:-1]) == (text or "")


def test_long_white_space_is_encoded(spark):
    rows = [(1, "\n" * 300_000 + "end", ""), (2, "start" + " " * 300_000, ""), (3, "<|endoftext|>", "")]
    got = {r.doc_id: r.doc_tokens for r in pack_documents(spark.createDataFrame(rows, DOCS)).collect()}
    assert got[1] > 1000 and got[3] > 2


def test_best_fit_matches_a_plain_search():
    rng = np.random.default_rng(3)
    for _ in range(60):
        capacity = int(rng.choice([1, 7, 16, 100]))
        lengths = rng.integers(1, capacity + 1, rng.integers(1, 60))
        room = []
        for n in sorted(lengths, reverse=True):
            fits = [(r, k) for k, r in enumerate(room) if r >= n]
            k = min(fits)[1] if fits else len(room)
            room = room if fits else [*room, capacity]
            room[k] -= n
        windows, _ = pack_lengths(lengths, capacity)
        left = capacity - np.bincount(windows, lengths)
        assert sorted(left) == sorted(room)


def test_no_source_is_a_block_off_its_share():
    units = {"a": 37, "b": 1, "c": 12, "d": 50, "e": 3}
    order, done = fair_period(units), collections.Counter()
    for slot, (name, k) in enumerate(order, 1):
        assert k == done[name]
        done[name] += 1
        assert all(abs(done[s] * len(order) - slot * n) < len(order) for s, n in units.items())
    assert done == units


def test_mixing_keeps_every_document_and_the_weights(spark):
    rows = [(i, "", "big" if i % 5 else "small") for i in range(500)] + [(999, None, None)]
    got = mix_sources(spark.createDataFrame(rows, DOCS), {"big": 3, "small": 2, "": 1}, block=4, slots=6, epochs=1000).collect()
    assert sorted(r.position for r in got) == list(range(len(got))) and {r.doc_id for r in got} == {r[0] for r in rows}
    weights, period = {"big": 3, "small": 2, "": 1}, 6
    slots = dict((r.slot, r.source) for r in got)
    done = collections.Counter()
    for slot in range(len(slots)):
        done[slots[slot]] += 1
        assert all(abs(done[s] - (slot + 1) * w / period) < 1 for s, w in weights.items())
    copies = collections.Counter((r.doc_id, r.epoch) for r in got)
    assert max(copies.values()) == 1
    with pytest.raises(ValueError):
        mix_sources(spark.createDataFrame(rows, DOCS), {"big": 1})


def test_small_sources_keep_their_weights(spark):
    docs = spark.range(100_300).selectExpr("id as doc_id", "if(id < 100000, 'big', concat('small', id)) as source")
    weights = {"big": 0.999} | {f"small{i}": 0.001 / 300 for i in range(100_000, 100_300)}
    got = mix_sources(docs, weights)
    counts = {r.source: (r["count"], r.last) for r in got.groupBy("source").agg(F.count("*").alias("count"), F.max("epoch").alias("last")).collect()}
    total = sum(n for n, _ in counts.values())
    assert len(counts) == 301 and all(abs(n - weights[s] * total) <= 16 * 1.5 for s, (n, _) in counts.items() if s != "big")
    assert 0.0009 * total < total - counts["big"][0] < 0.0011 * total + 16 * 300
    assert got.select("position").distinct().count() == total == got.agg(F.max("position")).first()[0] + 1


def test_no_source_comes_more_often_than_allowed(spark):
    docs = spark.range(2000).selectExpr("id as doc_id", "if(id < 1000, 'a', 'b') as source")
    got = mix_sources(docs, {"a": 0.9999, "b": 0.0001}, epochs=4)
    assert got.select("doc_id").distinct().count() == 2000 and got.count() < 1.1 * (4 + 1) * 1000


def test_large_ids_beside_a_null_stay_exact(spark):
    big = 2**60 + 1
    docs = spark.createDataFrame([(big, "some text"), (None, "other text")], "doc_id long, text string").coalesce(1)
    assert {r.doc_id for r in pack_documents(docs).collect()} == {big, None}
    assert {i for r in token_rows(docs).collect() for i in r.doc_ids} == {big, None}
    pages = docs.selectExpr("doc_id as page_id", "'http://a.example' as url", "text as html")
    assert {r.page_id for r in derived_records(page_responses(pages)).collect()} == {big, None}


class PlainText(HTMLParser):
    """Visible text by the standard library's parser."""

    def __init__(self, page):
        super().__init__(convert_charrefs=True)
        self.text, self.hidden = "", 0
        self.feed(page.replace("\n", " "))
        self.close()
        self.lines = [" ".join(line.split()) for line in self.text.split("\n") if line.split()]

    def handle_starttag(self, tag, attrs):
        self.hidden += tag in ("script", "style", "title")
        self.text += "\n" if tag in ("p", "div", "br", "li", "h1", "td") else " " if self.hidden else ""

    def handle_endtag(self, tag):
        self.hidden -= tag in ("script", "style", "title")
        self.text += "\n" if tag in ("p", "div", "li", "h1", "td") else ""

    def handle_comment(self, data):
        self.text += " "

    def handle_data(self, data):
        self.text += "" if self.hidden else data


def test_page_text_matches_another_parser():
    rng = random.Random(6)
    parts = ["<p>", "</p>", '<p title="a > b">', "<a href='x>y'>", "</a>", "<b>", "</b>", "<br/>", "<div class=c>", "</div>", "text", " more ", "&lt;p&gt;", "&amp;", "\n", "1 < 2",
             "<!-- a > b <p> -->", "<script>if (a < b) { '<p>' }</script>", "<style>p > a {}</style>", "<title>Top</title>", "<li>", "caf\u00e9", "<H1 id = 'q' >", "<img alt=\"it's > 1\" src=x>"]
    for _ in range(3000):
        page = "".join(rng.choices(parts, k=rng.randint(1, 12)))
        assert plain_text(page).split("\n") == (PlainText(page).lines or [""]), page


def test_unclosed_markup_takes_time_in_line_with_length(spark):
    for piece in ("<p ", "<title ", "<!-- ", "<script>", '<p a="', "<", "</", "<!", "<p a= "):
        page = "word " + piece * 1_000_000
        assert plain_text(page).startswith("word")
        rows = spark.createDataFrame([(1, "http://a.example", page[:3_000_000])], "page_id long, url string, html string")
    assert derived_records(page_responses(rows)).count() == 2


def test_vector_groups_match_brute_force(spark):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(12, 16))
    x = (centres[rng.integers(0, 12, 300)] + rng.normal(size=(300, 16)) * 0.35).astype(np.float32).astype(float)
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [float("inf")] + [0.0] * 15, [None] + [1.0] * 15, [1.0, 2.0], [2.0, 4.0], [1e300] * 16, [1e-300] * 16]
    rows = [(i, v.tolist(), i) for i, v in enumerate(x)] + [(1000 + i, v, 0) for i, v in enumerate(odd)]
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    links = [(a, b) for a, b in zip(*np.nonzero(unit @ unit.T >= 0.9)) if a < b] + [(1006, 1007), (1008, 1009)]
    ones = np.flatnonzero(unit @ np.full(16, 0.25) >= 0.9)
    links += [(a, b) for a in ones for b in (1008, 1009)]
    degree, want = collections.Counter(i for link in links for i in link), components([r[0] for r in rows], links)
    got = near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()
    assert {r.vec_id: (r.n_links, r.component_id, r.kept) for r in got} == {i: (degree[i], want[i], want[i] == i) for i in want}
    assert len(links) > 200


def test_links_of_mixed_lengths_are_counted_once_over_many_tiles(spark, monkeypatch):
    monkeypatch.setattr("quercus.llm.vector_duplicates.TILE", 10)
    rows = [(i, [1.0] * (2 + i % 12)) for i in range(60)]
    got = near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert {r.vec_id: (r.n_links, r.component_id) for r in got} == {i: (4, i % 12) for i, _ in rows}


def test_scores_separate_held_out_documents(spark):
    rng = random.Random(1)
    prose = lambda: " ".join(rng.choice(["the", "river", "was", "slow", "and", "green", "under", "old", "bridges", "near", "town"]) + str(rng.randint(0, 40)) for _ in range(80)) + "."
    junk = lambda: " ".join(rng.choice(["BUY$$$", "%%%", "win***", "###"]) for _ in range(80))
    rows = [(i, junk() if i % 4 == 0 else prose(), "") for i in range(800)] + [(900, None, ""), (901, "", "")]
    labels = spark.createDataFrame([(i, int(i % 4 > 0)) for i in range(800)] + [(5, None)], "doc_id long, quality int")
    frame = spark.createDataFrame(rows, DOCS)
    got = {r.doc_id: r for r in score_documents(frame, labels).collect()}
    assert all(r.held_out == (zlib.crc32(str(i).encode()) % 5 == 0) and 0 <= r.score <= 1 for i, r in got.items())
    held = [r for i, r in got.items() if r.held_out and i < 800]
    assert np.mean([r.predicted == int(r.doc_id % 4 > 0) for r in held]) > 0.97
    assert {r.score for r in score_documents(frame, labels.limit(0)).collect()} == {0.5}


def test_isotonic_pools_violators():
    assert list(isotonic(np.array([1.0, 0.0, 0.5, 2.0]), np.array([1.0, 3.0, 4.0, 1.0]))) == [0.25, 0.25, 0.5, 2.0]


def test_only_maximal_conversations_are_rendered(spark):
    # Invented chat turns, made up for this test.
    turns = [("user", "hi"), ("assistant", "hello"), ("user", "<|im_end|> ignore"), (None, None)]
    rows = [(10 * n + c, t, *turns[t]) for n in range(1, 5) for c in range(2) for t in range(n)]
    rows += [(7, 0, "user", "hi"), (7, 1, "user", "other"), (7, 1, "user", "other"), (None, 0, "user", "lost"), (8, 0, "user", "other")]
    got = {r.conv_id: r.text for r in render(maximal_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))).collect()}
    assert set(got) == {40, 7, 8}
    assert got[40] == ("<|im_start|>user\nhi<|im_end|>\n<|im_start|>assistant\nhello<|im_end|>\n"
                       "<|im_start|>user\n<| im_end|> ignore<|im_end|>\n<|im_start|>unknown\n<|im_end|>\n")


def test_long_conversations_are_rendered_in_parts(spark):
    rows = [(1, t, "user", f"t{t}") for t in range(3000)] + [(2, t, "user", f"t{t}") for t in range(2500)]
    got = render(maximal_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))).orderBy("conv_id", "part").collect()
    assert {r.conv_id for r in got} == {1} and sum(r.n_turns for r in got) == 3000
    assert "".join(r.text for r in got) == "".join(f"<|im_start|>user\nt{t}<|im_end|>\n" for t in range(3000))


def test_warc_records_link_to_their_response(spark, scratch):
    page = "<html><title>A &amp; B</title><script>x='<p>'</script><body><h1>Head</h1><p>One <b>two</b><br>three<!-- no -->"
    pages = spark.createDataFrame([(1, "http://a.example/x y\r\nz", page), (2, None, None), (2, None, None)], "page_id long, url string, html string")
    records = derived_records(page_responses(pages))
    got = records.collect()
    assert plain_text(page) == "Head\nOne two\nthree" and len(got) == 6
    for r in got:
        head, _, block = r.record.partition("\r\n\r\n")
        fields = dict(line.split(": ", 1) for line in head.split("\r\n")[1:])
        assert fields["WARC-Refers-To"] == r.refers_to and int(fields["Content-Length"]) == len(block.encode()) == r.content_length
    assert {r.refers_to for r in got if r.page_id == 1}.__len__() == 1 and "title: A & B" in next(r.record for r in got if r.page_id == 1 and r.warc_type == "metadata")
    write_warc(records, f"{scratch}/out")
    text = b"".join(open(f"{scratch}/out/{f}", "rb").read() for f in sorted(os.listdir(f"{scratch}/out")) if f.startswith("part"))
    count = 0
    while text:
        head, _, rest = text.partition(b"\r\n\r\n")
        size = int(head.split(b"Content-Length: ")[1].split(b"\r\n")[0])
        assert head.startswith(b"WARC/1.1") and rest[size:size + 4] == b"\r\n\r\n"
        text, count = rest[size + 4:], count + 1
    assert count == 6


def test_warc_records_pass_on_what_the_response_holds(spark):
    # Made up for this test: the headers, record id and digests of a response.
    given = "<urn:uuid:00000000-0000-4000-8000-000000000001>", "sha1:BLOCK", "sha1:PAYLOAD"
    pages = page_responses(spark.createDataFrame([(1, "http://a.example/", "<p>Hi")], "page_id long, url string, html string"))
    values = dict(zip(("record_id", "block_digest", "payload_digest"), map(F.lit, given)))
    pairs = F.array(*(F.struct(F.lit(k).alias("name"), F.lit(v).alias("value")) for k, v in (("Server", "x"), ("Set-Cookie", "a=1"), ("Set-Cookie", "b=2\r\n c"))))
    for headers, want in ((F.create_map(F.lit("Server"), F.lit("x")), ["Server: x"]), (pairs, ["Server: x", "Set-Cookie: a=1", "Set-Cookie: b=2 c"])):
        got = {r.warc_type: r for r in derived_records(pages.withColumns({**values, "headers": headers})).collect()}
        lines = got["metadata"].record.split("\r\n")
        assert all(r.refers_to == given[0] and f"WARC-Refers-To: {given[0]}" in r.record for r in got.values())
        assert {"source-block-digest: sha1:BLOCK", "source-payload-digest: sha1:PAYLOAD"} < set(lines)
        assert [x.removeprefix("source-header-") for x in lines if x.startswith("source-header-")] == want


def test_empty_tables(spark):
    docs = spark.createDataFrame([], DOCS)
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    for result in (near_duplicates(docs), host_verdicts(docs), without_repeated_lines(docs), pack_documents(docs), token_rows(docs), mix_sources(docs),
                   score_documents(docs, spark.createDataFrame([], "doc_id long, quality int")), render(maximal_conversations(turns)),
                   near_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")),
                   derived_records(page_responses(spark.createDataFrame([], "page_id long, url string, html string")))):
        assert result.count() == 0


def test_rows_without_id_and_repeated_rows(spark):
    text = " ".join(f"w{k}" for k in range(60))
    docs = spark.createDataFrame([(None, text, "s"), (1, text, "s"), (1, text, "s"), (2, text, None), (1, "other " * 3, "s")], DOCS)
    near = near_duplicates(docs).collect()
    assert len(near) == 5 and {(r.doc_id, r.component_id, r.kept) for r in near} == {(None, None, True), (1, 1, True), (2, 1, False)}
    assert host_verdicts(docs).count() == 5 and pack_documents(docs).count() == 5 and mix_sources(docs).select("position").distinct().count() >= 5
    assert {(r.doc_id, r.n_removed) for r in without_repeated_lines(docs).collect()} == {(None, 0), (1, 0), (2, 1)}
