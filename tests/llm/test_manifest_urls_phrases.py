"""Dataset manifest, URL lists and collocations against plain-Python versions."""

import hashlib
import random
import re
import zlib
from collections import Counter, defaultdict

import pytest

from questflow.llm import merkle, phrases, queries, url_filter


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def levels_of(nodes):
    levels = [nodes]
    while len(levels[-1]) > 1:
        below = levels[-1]
        levels.append([sha("".join(below[i : i + 2])) for i in range(0, len(below), 2)])
    return levels


def siblings_of(levels, index):
    out = []
    for level in levels[:-1]:
        run = index - index % 2
        out += [n for i, n in enumerate(level[run : run + 2], run) if i != index]
        index //= 2
    return out


def plain_leaf(doc_id, text, lang, source, n_chars):
    values = [None if v is None else str(v) for v in (doc_id, source, lang, n_chars, text)]
    return sha("".join("-" if v is None else f"{len(v.encode())}:{v}" for v in values))


def plain_root(leaf, index, levels):
    for level in levels[:-1]:
        run = index - index % 2
        leaf = sha("".join(leaf if i == index else n for i, n in enumerate(level[run : run + 2], run)))
        index //= 2
    return leaf


def plain_manifest(rows):
    """``{doc_id: row}`` for rows ``(doc_id, text, lang, source, n_chars)`` with different ids."""
    by_lang = defaultdict(list)
    for row in rows:
        by_lang[row[2]].append(row)
    langs = sorted(by_lang, key=lambda lang: (lang is not None, (lang or "").encode()))
    trees = {lang: levels_of([plain_leaf(*r) for r in sorted(by_lang[lang])]) for lang in langs}
    top = levels_of([trees[lang][-1][0] for lang in langs])
    root, out = top[-1][0], {}
    for place, lang in enumerate(langs):
        tree = trees[lang]
        for index, row in enumerate(sorted(by_lang[lang])):
            altered = zlib.crc32(str(row[0]).encode()) % 7 == 0 and row[4] is not None
            leaf = plain_leaf(*row[:4], row[4] + 1) if altered else tree[0][index]
            folded = plain_root(plain_root(leaf, index, tree), place, top)
            proof = sha("".join(siblings_of(tree, index) + siblings_of(top, place)))
            out[row[0]] = (row[0], tree[0][index], tree[-1][0], root, proof, folded, folded == root)
    return out


@pytest.mark.parametrize("leaves", [1, 2, 3, 4, 5, 6, 7, 8, 11, 12, 16, 23, 64, 65])
def test_nodes_lie_where_the_position_says(leaves):
    names = [sha(str(i)) for i in range(leaves)]
    levels = levels_of(names)
    log = merkle.append_log(names, len(levels) - 1)
    assert len(log) == sum(map(len, levels))
    assert [[log[merkle.log_position(h, i, leaves)] for i in range(len(level))] for h, level in enumerate(levels)] == levels


def test_manifest_equals_plain_trees(spark, tmp_path):
    # One language spans several blocks of the log; others have few documents, one or none.
    rows = [(i, f"text {i}", "en", "web", 6) for i in range(0, 18_000, 2)]
    rows += [(1, None, None, None, None), (3, "", "fr", "", 0), (5, "Grüße, 世界", "de", "news", 10), (7, "x", "de", None, None), (9, "y" * 100_000, "de", "a", 100_000)]
    random.Random(1).shuffle(rows)
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    found = queries.dataset_manifest(spark, str(tmp_path)).collect()
    expected = plain_manifest(rows)
    assert len(found) == len(rows)
    assert {tuple(r) for r in found} == set(expected.values())


def test_manifest_of_odd_rows(make_docs, odd_rows, spark, tmp_path):
    clashing = make_docs(odd_rows).selectExpr("*", "'x' as tree", "'y' as digest", "7 as index")
    clashing.write.parquet(f"{tmp_path}/documents.parquet")
    found = queries.dataset_manifest(spark, str(tmp_path)).collect()
    assert len(found) == len(odd_rows) and len({r["root"] for r in found}) == 1
    assert all(r["verified"] == (r["doc_id"] is None or zlib.crc32(str(r["doc_id"]).encode()) % 7 != 0) for r in found)


def test_manifest_of_nothing(make_docs, tmp_path, spark):
    make_docs([]).write.parquet(f"{tmp_path}/documents.parquet")
    assert queries.dataset_manifest(spark, str(tmp_path)).collect() == []


# Made-up addresses, odd ones included.
URLS = [
    None,
    "",
    "no scheme",
    "https://",
    "http://Shop.Example.ORG/es/1?x=1",
    "http://example.org/en/17#top",
    "http://example.org/en/27",
    "http://notexample.org/en/1",
    "http://a.b.c.example.org/en/1",
    "https://org",
    "https://org/?a",
    "https://site.com/fr/1",
    "https://site.com/de/1",
    "https://site.com/de",
    "https://site.com?/de/",
    "https://site.com/x://y.org/es/",
    "https://site.net/" + "long/" * 20_000,
    "ftp://" + "a." * 5_000 + "example.org/es/",
    "http://example.org/line\nbreak",
]


def plain_verdict(url):
    host = path = ""
    if url and "://" in url:
        rest = url.split("://", 1)[1]
        host = re.match(r"[^/?#]*", rest).group()
        path = re.match(r"[^?#]*", rest[len(host) :]).group()
        host = re.sub("[A-Z]", lambda m: m.group().lower(), host)
    fitting = [(len(h + p), h + p, v) for h, p, v in queries.URL_RULES if ("." + host).endswith("." + h) and path.startswith(p)]
    _, rule, verdict = max(fitting, default=(0, None, "allow"))
    return host, path, rule, verdict


def test_url_verdicts_equal_a_plain_search(spark, tmp_path):
    urls = URLS + [f"http://h{i % 300}.{d}/{lang}/{i}" for i in range(3000) for d in ("example.org", "x.com") for lang in ("en", "es", "fr", "de")][:9000]
    rows = [(i, u, "html", "clash", "clash") for i, u in enumerate(urls)]
    spark.createDataFrame(rows, "page_id long, url string, html string, host string, rule string").write.parquet(f"{tmp_path}/pages.parquet")
    found = queries.judged_pages(spark, str(tmp_path)).collect()
    assert sorted(tuple(r) for r in found) == [(i, *plain_verdict(u)) for i, u in enumerate(urls)]


def test_no_pages_and_no_rules(spark, tmp_path):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    pages.write.parquet(f"{tmp_path}/pages.parquet")
    assert queries.judged_pages(spark, str(tmp_path)).collect() == []
    rules = spark.createDataFrame([], "host string, path string, verdict string")
    judged = url_filter.judge(spark.createDataFrame([("http://a.org/",)], "url string"), "url", rules, unlisted="block").collect()
    assert [tuple(r) for r in judged] == [("http://a.org/", "a.org", "/", None, "block")]


def test_a_cascade_is_exact_for_every_key_of_its_universe(spark):
    universe = [f"key {i}" for i in range(20_000)]
    listed = universe[::7] + ["listed but never asked for"]
    as_keys = lambda names: spark.createDataFrame([(n,) for n in names], "key string")
    cascade = url_filter.build_cascade(as_keys(listed), as_keys(universe))
    assert len(cascade.levels) > 2
    assert cascade.holds(universe).tolist() == [n in set(listed) for n in universe]


def plain_collocations(rows, least=10, top=2000):
    counts, totals = defaultdict(Counter), Counter()
    for _, text, lang in rows:
        text = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0a-\x0d]", text):
            words = re.findall(r"[^ \t]+", piece)
            totals[lang or "und"] += len(words)
            for size in (1, 2, 3):
                counts[lang or "und"].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    out = set()
    for lang, f in counts.items():
        ranked = []
        for phrase, a in f.items():
            if a < least or len(phrase) == 1:
                continue
            longer = [n for other, n in f.items() if len(other) == 3 and n >= least and phrase in (other[:2], other[1:])]
            if any(100 * n >= 50 * a for n in longer):
                continue
            cuts = [(10**6 * a * a // (f[phrase[:k]] * f[phrase[k:]]), k) for k in range(1, len(phrase))]
            score, k = min(cuts)
            ranked.append((-score, -a, " ".join(phrase).encode(), f[phrase[:k]], f[phrase[k:]]))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(ranked)[:top], 1):
            out.add((lang, rank, phrase.decode(), -a, l, r, totals[lang], -score))
    return out


def invented_texts(documents, words, seed):
    """Made-up texts over few words, with odd spaces and punctuation."""
    draw = random.Random(seed)
    vocabulary = ["Ärger", "naïve", "\u00a0x", "世界", "A", "a", "\x1c"] + [f"w{i}" for i in range(60)]
    ends = [" "] * 12 + ["\t", "  ", ", ", ".", "\n", "\r\n", " ;", "\x0b"]
    for i in range(documents):
        text = "".join(draw.choice(vocabulary[: draw.choice((6, 20, 67))]) + draw.choice(ends) for _ in range(draw.randrange(words)))
        yield i, text, draw.choice(("en", "en", "en", "fr", None, "und"))


def test_collocations_equal_plain_counts(make_docs, odd_rows):
    rows = [*invented_texts(400, 120, 1), *odd_rows, *[(9000 + i, "one two three four. " * 3, "en") for i in range(5)]]
    found = phrases.collocations(make_docs(rows)).collect()
    assert {tuple(r) for r in found} == plain_collocations(rows)
    assert len(found) == len({tuple(r) for r in found}) > 200


def test_the_sample_changes_no_count(make_docs, monkeypatch):
    rows = list(invented_texts(200, 80, 2))
    expected = plain_collocations(rows, least=12, top=50)
    for share in (0.0, 1.0):
        monkeypatch.setattr(phrases, "SAMPLE_SHARE", share)
        assert {tuple(r) for r in phrases.collocations(make_docs(rows), least=12, top=50).collect()} == expected


def test_no_texts_have_no_collocations(make_docs):
    assert phrases.collocations(make_docs([])).collect() == []
    assert phrases.collocations(make_docs([(1, None, "en"), (2, "", None), (3, "...", "en")])).collect() == []
