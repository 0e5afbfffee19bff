"""The text operators against plain Python versions, on small rows made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from tessera.llm.chat_examples import chat_examples, read_examples
from tessera.llm.decontamination import benchmark_passages
from tessera.llm.mixing import mix_sources, take_mix
from tessera.llm.near_duplicates import near_duplicates
from tessera.llm.quality_rules import apply_quality_rules
from tessera.llm.quality_votes import fit_quality, score_quality
from tessera.llm.queries import chat_digests, tokenized, tokenizer_path
from tessera.llm.token_files import decode_numbers, encode_numbers, read_shard, write_shard, write_token_files
from tessera.llm.toxicity import GRAMMAR, INSULT, NEGATION, TARGET, fit_toxicity, score_toxicity
from tessera.llm.url_filter import UrlRule, divide, filter_urls, fit_url_model
from tessera.llm.warc_bundles import FRAMES_PER_PIECE, payload_digest, read_bundles, read_record, write_bundles

WORDS = [f"{a}{b}" for a in "ka lo mi nu pe ra si to vu".split() for b in "ban del fir gom hus".split()]
DOCS = "doc_id long, text string, source string, toxicity string"


def _docs(spark, texts):
    # the last column clashes with one that an operator adds
    return spark.createDataFrame([(i, t, f"s{(i or 0) % 3}" if (i or 0) % 7 else None, "old") for i, t in texts], DOCS)


@pytest.fixture(scope="module")
def texts():
    """Invented texts: near copies of one base, exact copies, and odd rows."""
    rng = random.Random(5)
    base = [rng.choice(WORDS) for _ in range(150)]
    out = [(1, " ".join(base)), (2, " ".join(base).upper()), (3, None), (4, ""), (5, " \n\t "), (6, "one"), (7, "One"), (8, "é ü\x00 #|" * 30)]
    for i in range(10, 40):
        words = list(base)
        for _ in range(rng.randrange(9)):
            words[rng.randrange(150)] = rng.choice(WORDS)
        out.append((i, " ".join(words)))
    out += [(i, "\n".join(" ".join(rng.choice(WORDS) for _ in range(12)) for _ in range(rng.randrange(1, 9)))) for i in range(40, 70)]
    return out + [(70, " ".join(rng.choice(WORDS) for _ in range(30_000))), (71, "same words again " * 40)]


def _lower(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def test_near_duplicates_match_brute_force(spark, texts):
    sets = {}
    for i, t in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", _lower(t))
        sets[i] = frozenset(zip(w, w[1:])) or frozenset([tuple(w)] if w else [])
    group = {i: i for i in sets}
    for _ in sets:  # labels spread along links until nothing changes
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    rows = near_duplicates(_docs(spark, texts), shingle_words=2).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in rows} == {i: (len(sets[i]), group[i], group[i] == i) for i in sets}


def test_passages_match_brute_force_for_any_number_of_blocks(spark, texts):
    rng = random.Random(6)
    taken = texts[40][1].split()
    items = [(1, " ".join(taken[3:25])), (2, " ".join(rng.choice(WORDS) for _ in range(30))), (3, None), (4, "One!"), (5, "same words again " * 5), (None, " ".join(taken[30:45]))]
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    want = {}
    for i, t in texts:
        own, hit, found = word.findall(_lower(t)), set(), set()
        for item, text in items:
            w = word.findall(_lower(text))
            size = min(10, len(w))
            windows = {tuple(w[k : k + size]) for k in range(len(w) - size + 1)} if size else set()
            for k in range(len(own) - size + 1 if size else 0):
                if tuple(own[k : k + size]) in windows:
                    hit.update(range(k, k + size))
                    found.add(item)
        want[i] = (len(own), len(hit), sorted(str(x) for x in found if x is not None))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    for block in (1 << 20, 200):
        rows = benchmark_passages(_docs(spark, texts), benchmark, block_bytes=block).collect()
        assert {r.doc_id: (r.n_words, sum(p.end - p.start for p in r.passages), r["items"]) for r in rows} == want


def test_quality_measures_match_brute_force(spark, texts):
    by_id = dict(texts)
    for r in apply_quality_rules(_docs(spark, texts)).collect():
        text = by_id[r.doc_id] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        counts, covered = Counter(zip(words, words[1:], words[2:])), set()
        for i in range(len(words) - 2):
            if counts[tuple(words[i : i + 3])] > 1:
                covered |= {i, i + 1, i + 2}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(covered))
        assert r.base_failed == (len(words) < 50 or 100 * len(covered) > 50 * len(words))
        assert not (r.base_failed and r.kept)


def test_grammar_weighs_context():
    def weight(*symbols):
        state = 0
        for s in symbols:
            state, factor = GRAMMAR.arcs[state, s]
        return factor

    assert weight(TARGET, INSULT) > weight(INSULT) > weight(NEGATION, INSULT)


def test_scores_learn_held_out_labels(spark):
    """Invented insults begin with "zog"; invented junk is full of marks."""
    rng = random.Random(7)
    rows = []
    for i in range(600):
        words = [rng.choice(WORDS) for _ in range(60)]
        toxic, good = i % 4 == 0, i % 3 > 0
        for _ in range(4 * toxic):
            words[rng.randrange(60)] = "zogg" + rng.choice(WORDS)
        rows.append((i, (" " if good else "### ").join(words), int(toxic), int(good)))
    df = spark.createDataFrame(rows, "doc_id long, text string, toxic int, quality int")
    learn, held = df.filter("doc_id < 400"), df.filter("doc_id >= 400")
    toxic = score_toxicity(held, fit_toxicity(learn)).collect()
    assert np.mean([(r.toxicity >= 0.5) == bool(r.toxic) for r in toxic]) > 0.95
    good = score_quality(held, fit_quality(learn)).collect()
    assert np.mean([(r.quality_score >= 0.5) == bool(r.quality) for r in good]) > 0.95


def test_quality_sample_is_bounded(spark):
    rows = [(None, 1)] * 2000 + [(f"text {i} {'x' * i}", 1) for i in range(400)] + [(f"text {i % 400} {'x' * (i % 400)}", 0) for i in range(4000)]
    labelled = spark.createDataFrame(rows, "text string, quality int")
    assert 50 < len(fit_quality(labelled, most_rows=100).labels) < 150
    labels = fit_quality(labelled).labels
    assert len(labels) == 400 and np.allclose(labels, 1 / 11)


def test_scores_of_odd_rows(spark, texts):
    none = spark.createDataFrame([], "text string, toxic int, quality int")
    rows = score_toxicity(_docs(spark, texts), fit_toxicity(none)).collect()
    assert len(rows) == len(texts) and all(0 <= r.toxicity < 0.7 for r in rows)
    assert {r.quality_score for r in score_quality(_docs(spark, texts), fit_quality(none)).collect()} == {0.5}


def test_chat_examples_round_trip(spark):
    """Invented turns; some texts hold the control strings."""
    rows = [(1, 0, "user", "a\\[INST]\\"), (1, 1, "assistant", "</s>[/INST]x"), (1, 2, "user", None), (1, 3, "assistant", "b\n"), (1, 4, "user", "end"),
            (2, 0, "assistant", ""), (3, None, None, "no role"), (3, None, None, "no role")]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    examples = chat_examples(df)
    assert examples.groupBy("conv_id").count().orderBy("conv_id").collect() == [(1, 3), (2, 1), (3, 1)]
    back = {r.conv_id: r for r in read_examples(examples).collect()}
    assert [tuple(t) for t in back[1].turns] == [(r, t or "") for _, _, r, t in rows[:5]]
    assert back[1].replies == ["</s>[/INST]x", "b\n"]
    assert [tuple(t) for t in back[3].turns] == [("", "no role")] * 2
    digest = chat_digests(df).filter("conv_id = 1").first()
    assert digest.loss_sha256 == hashlib.sha256("</s>[/INST]xb\n".encode()).hexdigest()


def test_numbers_and_shards_round_trip():
    rng = np.random.default_rng(1)
    values = (rng.integers(0, 2**32, 999) >> rng.integers(0, 32, 999)).astype(np.uint32)
    control, data = encode_numbers(values)
    assert (decode_numbers(np.frombuffer(control, np.uint8), np.frombuffer(data, np.uint8), 999) == values).all()
    counts = [0, 3, 0, 996]
    parts = list(read_shard(write_shard([5, 6, 7, 8], counts, values % 70_000)))
    assert [len(t) for _, t in parts] == counts and (np.concatenate([t for _, t in parts]) == values % 70_000).all()
    assert list(read_shard(write_shard([], [], np.zeros(0, np.uint32)))) == []


def test_token_files_match_the_tokenizer(spark, texts):
    from tokenizers import Tokenizer

    tokenizer, start = Tokenizer.from_file(tokenizer_path()), 0
    more = [*texts, (80, " a  b\n\n c "), (81, "x<|endoftext|> y"), (82, "tab\there \n")]
    rows = {r.doc_id: r for r in tokenized(_docs(spark, more)).collect()}
    for i, text in sorted(more):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        assert (rows[i].start, rows[i].n_tokens, rows[i].ids_crc32) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


def test_bundles_round_trip(spark, tmp_path):
    pages = [(1, "http://a.example/1", "<p>é</p>"), (2, None, "<p>é</p>"), (3, "x\r\ny: z", None), (4, "u", ""), (5, "u", "long " * 50_000)]
    index = write_bundles(spark.createDataFrame(pages, "page_id long, url string, html string"), str(tmp_path), frame_bytes=1000)
    rows = {r.page_id: r for r in read_bundles(index).collect()}
    assert {i: (r.record_type, r.refers_to) for i, r in rows.items()} == {
        1: ("revisit", 2), 2: ("response", None), 3: ("revisit", 4), 4: ("response", None), 5: ("response", None)}
    assert all((rows[i].payload_bytes, rows[i].payload_digest) == (len((h or "").encode()), payload_digest((h or "").encode())) for i, _, h in pages)
    place = index.filter("page_id = 5").first()
    assert read_record(place.path, place.frame, place.offset)[1].decode() == "long " * 50_000


def test_bundles_keep_every_version_of_a_page(spark, tmp_path):
    pages = [(1, "old"), (1, "new"), (1, "old"), (2, "old"), (None, "new"), (None, "alone"), (None, "twice"), (None, "twice")]
    index = write_bundles(spark.createDataFrame([(i, "u", h) for i, h in pages], "page_id long, url string, html string"), str(tmp_path))
    rows = read_bundles(index).collect()
    digests = {payload_digest(h.encode()): h for _, h in pages}
    assert index.count() == len(pages)
    assert Counter((r.page_id, digests[r.payload_digest], r.refers_to, r.body.decode()) for r in rows) == Counter([
        (1, "old", 2, ""), (1, "old", 2, ""), (1, "new", None, "new"), (2, "old", None, "old"), (None, "new", 1, ""),
        (None, "alone", None, "alone"), (None, "twice", None, "twice"), (None, "twice", None, "twice")])


def test_every_record_is_found_by_its_identifier(spark, tmp_path):
    pages = spark.range(600).selectExpr("if(id % 3 = 0, null, id div 2) as page_id", "'u' as url", "repeat(cast(id div 4 as string), 200) as html")
    index = write_bundles(pages.repartition(4), str(tmp_path), frame_bytes=2000)
    back = read_bundles(index)
    assert back.rdd.getNumPartitions() == index.select("path").distinct().count() == 4
    places = index.collect()
    assert len(places) == 600 and max(p.frame for p in places) >= FRAMES_PER_PIECE
    assert all(read_record(p.path, p.frame, p.offset)[0]["WARC-Record-ID"] == p.record_id for p in places)
    assert Counter(p.record_id for p in places) == Counter(r.record_id for r in back.collect())


def test_url_rules_and_words(spark):
    urls = ["http://A.com/x", "http://www.bad.com/en/1?q#f", "ftp://casinowin.org/a", "http://daily-news.org/", "no address", None, "http://notbad.org/en/"]
    rules = [UrlRule("allow", "com", "/"), UrlRule("block", "bad.com", "/en/"), UrlRule("block", "bad.org", "/")]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    rows = filter_urls(pages, fit_url_model(pages), rules).orderBy("page_id").collect()
    assert [(r.host, r.path, r.rule, r.verdict) for r in rows] == [
        ("a.com", "/x", "com/", "allow"), ("www.bad.com", "/en/1", "bad.com/en/", "block"), ("casinowin.org", "/a", None, "block"),
        ("daily-news.org", "/", None, "allow"), ("", "", None, "allow"), ("", "", None, "allow"), ("notbad.org", "/en/", None, "allow")]


def test_divisions_match_brute_force():
    rng = random.Random(12)
    counts = {"ab": 50, "a": 3, "b": 9, "ba": 200, "bab": 7, "abab": 2}
    total = 400

    def cost(parts):
        return sum(np.log(total / counts[p]) if p in counts else np.log(total) + 4 * len(p) for p in parts)

    for _ in range(300):
        name = "".join(rng.choice("abc") for _ in range(rng.randrange(1, 9)))
        known = [(i, n, counts[name[i : i + n]]) for i in range(len(name)) for n in range(1, len(name) - i + 1) if name[i : i + n] in counts]
        ways = [[name[i:j] for i, j in zip([0, *cuts], [*cuts, len(name)])] for mask in range(1 << (len(name) - 1))
                for cuts in [[k + 1 for k in range(len(name) - 1) if mask >> k & 1]]]
        found = divide(name, known, total)
        assert "".join(found) == name and np.isclose(cost(found), min(map(cost, ways)))


def test_joined_names_are_split_at_any_frequency(spark):
    """Invented sites; a site's own pages repeat its name."""
    text = "<p>Middlesex is in the middle</p>"
    for copies in (1, 1000):
        rows = [("http://casinowin.org/a", "casinowin casinowin")] * copies + [("http://weightlosspills.org/", None), ("http://middlesex.org/", text), ("http://other.org/", text)]
        pages = spark.createDataFrame(rows, "url string, html string")
        verdicts = filter_urls(pages, fit_url_model(pages, text_column="html"), []).select("host", "verdict").distinct().collect()
        assert {r.host: r.verdict for r in verdicts} == {"casinowin.org": "block", "weightlosspills.org": "block", "middlesex.org": "allow", "other.org": "allow"}


def test_mix_reaches_targets(spark):
    rng = random.Random(8)
    rows = [(i, "w " * rng.randrange(20, 60), rng.choice(["a", "b", "b", "b", None]), "old") for i in range(2000)] + [(5000, None, "d", ""), (5001, "", "a", "")]
    docs = spark.createDataFrame(rows, DOCS)
    mixed = mix_sources(docs)
    first = mixed.orderBy("doc_id").collect()
    assert first == mix_sources(docs).orderBy("doc_id").collect()
    taken, target = Counter(), {}
    for r in first:
        taken[r.source] += r.size * len(r.shards)
        target[r.source] = r.target
        assert len(r.shards) <= 3
    total = sum(r.size for r in first)
    assert abs(sum(target.values()) - total) < 1
    assert all(abs(taken[s] - target[s]) <= 60 for s in target)
    assert take_mix(docs, mixed).count() == sum(len(r.shards) for r in first)
    shards = Counter(s for r in first for s in r.shards)
    assert len(shards) == 32


def test_sources_without_ids_come_near_their_targets(spark):
    """Two of three sources have no ids; all their documents are alike."""
    rows = [(None if s != "c" else i, "w " * 40, s) for i in range(500) for s in ("a", "b", "b", "c")]
    mixed = mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    taken, sizes = Counter(), {"a": 20_000, "b": 40_000, "c": 20_000}
    for r in mixed:
        taken[r.source] += r.size * len(r.shards)
    # weights 5, 2 and 1 of 80,000 words: none reaches three times its source
    assert {r.source: (r.source_size, r.target) for r in mixed} == {s: (n, 10_000.0 * w) for (s, n), w in zip(sizes.items(), (5, 2, 1))}
    assert all(abs(taken[s] - 10_000 * w) <= 40 for s, w in zip("abc", (5, 2, 1)))


def test_token_files_close_at_their_size(spark, texts, tmp_path):
    docs = _docs(spark, [(None, t) for _, t in texts] * 3)
    written = write_token_files(docs, str(tmp_path), tokenizer_path(), files=2, file_tokens=1000).persist()
    assert written.count() > 2 and written.agg({"n_documents": "sum"}).first()[0] == 3 * len(texts)


def test_empty_tables(spark, tmp_path):
    docs = spark.createDataFrame([], DOCS)
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    items = spark.createDataFrame([], "item_id long, text string")
    for result in (near_duplicates(docs), benchmark_passages(docs, items), apply_quality_rules(docs), mix_sources(docs), tokenized(docs), chat_digests(turns),
                   read_bundles(write_bundles(pages, str(tmp_path))), filter_urls(pages, fit_url_model(pages))):
        assert result.count() == 0
