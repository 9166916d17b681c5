"""Repeated passages, WARC archives and embedding neighbours against brute force."""

import hashlib
import random
from collections import Counter

import numpy as np
import pytest

from questflow.llm import neighbours, substrings, warc


def test_suffix_array_sorts_all_suffixes():
    for seed in range(100):
        draw = np.random.default_rng(seed)
        data = draw.integers(97, 97 + draw.integers(1, 4), draw.integers(1, 50)).astype(np.uint8)
        assert substrings.suffix_array(data).tolist() == sorted(range(len(data)), key=lambda k: data.tobytes()[k:])


def without_repeats(rows):
    """``(id, bytes, removed, spans, kept)`` by looking up every 50-byte string."""
    first, out = {}, []
    for i, text, _ in rows:
        data = (text or "").encode()
        for k in range(len(data) - 49 if i is not None else 0):
            first[data[k : k + 50]] = min(first.get(data[k : k + 50], i), i)
    for i, text, _ in rows:
        data = (text or "").encode()
        gone = np.zeros(len(data) + 1, bool)
        for k in range(len(data) - 49 if i is not None else 0):
            if first[data[k : k + 50]] < i:
                gone[k : k + 50] = True
        kept = bytes(b for b, g in zip(data, gone) if not g)
        out.append((i, len(data), int(gone.sum()), int((np.diff(gone.astype(int)) == 1).sum() + gone[0]), kept))
    return Counter(out)


def test_repeated_passages_match_brute_force(make_docs, odd_rows):
    draw = random.Random(2)
    letters = lambda n: "".join(draw.choices("abcde é\n", k=n))  # noise
    shared = [letters(n) for n in (49, 50, 51, 90, 300)]
    rows = [r for r in odd_rows if len(r[1] or "") < 10_000]
    for k in range(60):
        rows.append((100 + k, letters(draw.randint(0, 80)) + draw.choice(shared) + letters(30) + draw.choice(shared)[draw.randint(0, 20) :], "en"))
    rows += [(200 - k, rows[-1][1], "en") for k in range(3)]
    found = substrings.remove_repeats(make_docs(rows)).collect()
    assert Counter((*r[:4], bytes(r["kept"])) for r in found) == without_repeats(rows)
    assert substrings.remove_repeats(make_docs([])).count() == 0


@pytest.fixture
def pages(spark):
    """Made-up pages, with a payload that holds the mark-up of an archive itself."""
    long = "<p>é</p>" * 300_000
    rows = [(3, "http://a/é\r\nX: y", "x" * 100), (1, None, "x" * 100), (2, "b", "x" * 99), (4, "c", "x" * 99), (5, "d", None), (6, "e", ""), (7, "f", long), (8, "g", long), (None, "h", "x" * 100)]
    rows += [(9, "i", "\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\nabcde\r\n\r\n" * 4), (1, None, "x" * 100)]
    return rows, spark.createDataFrame([(*r, "more") for r in rows], "page_id long, url string, html string, digest string")


def test_warc_round_trip(spark, pages, tmp_path):
    rows, table = pages
    warc.write_archive(table, str(tmp_path / "warc"))
    chunks = warc.read_archive(spark, str(tmp_path / "warc")).collect()
    whole = {}
    for c in sorted((c for c in chunks if c["record_type"] == "response"), key=lambda c: c["chunk"]):
        if c["page_id"] != 1:
            whole[c["page_id"]] = whole.get(c["page_id"], b"") + bytes(c["payload"])
    assert whole == {i: (html or "").encode() for i, _, html in rows if i in (2, 4, 5, 6, 7, 9)}
    assert max(c["chunk"] for c in chunks) > 0
    refers = {3: 1, None: 1, 8: 7}
    found = Counter(tuple(r) for r in warc.records(warc.read_archive(spark, str(tmp_path / "warc"), payload=False)).collect())
    data = [(i, (html or "").encode()) for i, _, html in rows]
    assert found == Counter((i, len(d), hashlib.sha256(d).hexdigest(), "revisit" if i in refers else "response", refers.get(i)) for i, d in data)


def test_segments_and_revisits_name_the_records_they_belong_to():
    first, second = warc._records(5, None, "x" * (warc.CHUNK_CHARACTERS + 1), "", 0, None)
    assert "WARC-Record-ID: <urn:page:5>\r\n" in first and "WARC-Segment-Origin-ID" not in first
    assert "WARC-Record-ID: <urn:page:5:segment:2>\r\nWARC-" in second and "WARC-Segment-Origin-ID: <urn:page:5>\r\n" in second
    (revisit,) = warc._records(6, None, None, "ab", 200, 5)
    assert f"WARC-Profile: {warc.REVISIT_PROFILE}\r\n" in revisit and "WARC-Refers-To: <urn:page:5>\r\n" in revisit


def test_empty_archive(spark, pages, tmp_path):
    warc.write_archive(pages[1].limit(0), str(tmp_path / "warc"))
    assert warc.records(warc.read_archive(spark, str(tmp_path / "warc"))).count() == 0


def test_embedding_links_match_all_pairs(spark):
    draw = np.random.default_rng(4)
    centres = draw.standard_normal((150, 32))
    near = [centres[k % 150] + 0.25 * draw.standard_normal(32) for k in range(400)]
    crowd = [centres[0] + 0.12 * draw.standard_normal(32) for _ in range(200)]
    vectors = [v.astype(np.float32).tolist() for v in [*centres, *near, *crowd, *centres[:5]]]
    odd = [None, [], [0.0] * 32, [float("nan")] * 32, [None, 1.0], [float("inf")] * 32]
    rows = [(k, v, 0) for k, v in enumerate(vectors + odd)]
    found = {r["vec_id"]: r for r in neighbours.near_duplicates(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")).collect()}
    unit = np.array(vectors)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    true = (unit @ unit.T >= 0.9).sum(axis=1) - 1
    links = np.array([found[k]["n_links"] for k in range(len(vectors))])
    assert (links <= true).all() and links.sum() >= 0.98 * true.sum()
    assert all(found[k]["n_links"] == 0 and found[k]["kept"] for k in range(len(vectors), len(rows)))
    assert all(r["kept"] == (r["vec_id"] == r["component_id"]) for r in found.values())
    assert neighbours.near_duplicates(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0


def test_links_between_dense_groups_are_found(spark):
    """Members have a cosine of 0.97 within a group; the first two groups link at 0.91, the third with neither."""
    centres = np.zeros((3, 63))
    centres[0, 0] = centres[2, 2] = 1
    centres[1, :2] = 0.91 / 0.97, np.sqrt(1 - (0.91 / 0.97) ** 2)
    vectors = np.sqrt(0.97) * np.repeat(centres, 20, axis=0) + np.sqrt(0.03) * np.eye(60, 63, 3)
    rows = spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(vectors)], "vec_id long, embedding array<float>")
    found = {r["vec_id"]: (r["n_links"], r["component_id"]) for r in neighbours.near_duplicates(rows).collect()}
    assert found == {k: (39, 0) if k < 40 else (19, 40) for k in range(60)}
