"""Near copies, repeated lines and similar vectors against brute force."""

import random

import numpy as np
import pytest
import xxhash

from marketlens.llm.components import connected_components
from marketlens.llm.line_dedup import dedup_lines
from marketlens.llm.simhash import drop_near_duplicates, link_fingerprints, near_duplicates
from marketlens.llm.vectors import link_vectors


def components(nodes, links):
    root = {node: node for node in nodes}

    def find(node):
        while root[node] != node:
            node = root[node]
        return node

    for a, b in links:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {node: find(node) for node in nodes}


def test_components_of_a_chain_a_star_and_loops(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(7, 7), (3, 2)]
    found = {row.node: row.root for row in connected_components(
        spark.createDataFrame(links, "a long, b long")).collect()}
    linked = {node for a, b in links if a != b for node in (a, b)}
    assert found == components(linked, links)
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


@pytest.mark.parametrize("block_rows", [500, 3])
def test_fingerprint_links_connect_all_within_two_bits(spark, block_rows):
    chance = random.Random(1)
    values = {chance.getrandbits(64) for _ in range(30)}
    for value in list(values):
        for _ in range(6):
            flipped = value
            for bit in chance.sample(range(64), chance.randint(1, 4)):
                flipped ^= 1 << bit
            values.add(flipped)
    signed = [value - (1 << 64) if value >> 63 else value for value in values]
    links = link_fingerprints(spark.createDataFrame([(v,) for v in signed], "fingerprint long"),
                              block_rows).collect()
    near = [(a, b) for a in signed for b in signed
            if a < b and ((a ^ b) & (1 << 64) - 1).bit_count() <= 2]
    assert near and components(signed, links) == components(signed, near)


def test_near_duplicates_of_odd_documents(odd_docs):
    found = near_duplicates(odd_docs).collect()
    groups = {(row.doc_id, row.component_id) for row in found}
    assert len(found) == 11 and {(1, 1), (2, 1), (3, 1), (4, 4), (5, 4), (7, 4), (None, 4)} <= groups
    word = xxhash.xxh64_intdigest(b"a" * 100_000, 42)
    assert next(row.fingerprint for row in found if row.doc_id == 9) % (1 << 64) == word
    kept = drop_near_duplicates(odd_docs)
    assert kept.columns == odd_docs.columns
    assert sorted(row.doc_id or 0 for row in kept.collect()) == [1, 4, 4, 6, 8, 9]
    assert near_duplicates(odd_docs.where("doc_id > 99")).count() == 0


def test_lines_stay_in_the_smallest_document(make_docs):
    rows = [(1, "a line to keep\nshort\nA LINE to keep "), (2, " a line to KEEP\r\nshort\nown words here"),
            (3, "own words here\nÉTÉ was a line"), (4, "été was a line\n"), (5, None), (6, ""),
            (7, "later only once"), (None, "later only once\nshort"), (8, "own words here"),
            (8, "own words here")]
    for batches in (1, 4, 9):
        found = {row.doc.doc_id: (row.n_lines, row.n_dropped, row.doc.text, row.doc.kept)
                 for row in dedup_lines(make_docs(*rows), batches=batches).collect()}
        assert found == {
            1: (3, 0, rows[0][1], 7), 2: (3, 1, "short\nown words here", 7),
            3: (2, 1, "ÉTÉ was a line", 7), 4: (2, 0, "été was a line\n", 7), 5: (1, 0, None, 7),
            6: (1, 0, "", 7), 7: (1, 0, "later only once", 7), None: (2, 1, "short", 7),
            8: (1, 1, "", 7)}
    assert dedup_lines(make_docs(*rows).where("doc_id > 99")).count() == 0


def test_repeated_lines_against_brute_force(make_docs):
    # Invented lines; some differ only in blanks at their ends or in the case of ASCII letters.
    chance = random.Random(9)
    lines = ["", "short", "a first long line", "A FIRST long line\t", " another long line", "été ÉTÉ été",
             "ÉTÉ ÉTÉ été", "ten chars!", "\x0bten CHARS!", "nine char", *(f"line number {i}" for i in range(30))]
    docs = [(i, "\n".join(chance.choices(lines, k=chance.randint(1, 12)))) for i in range(200)]
    lower = {code: code + 32 for code in range(65, 91)}

    def key(line):
        return line.strip(" \t\n\x0b\x0c\r").translate(lower)

    holders = {}
    for doc_id, text in docs:
        for line in text.split("\n"):
            holders.setdefault(key(line), set()).add(doc_id)
    expected = {doc_id: "\n".join(line for line in text.split("\n") if len(key(line)) < 10
                                  or min(holders[key(line)]) == doc_id) for doc_id, text in docs}
    found = dedup_lines(make_docs(*docs)).collect()
    assert {row.doc.doc_id: row.doc.text for row in found} == expected
    assert all(row.n_lines - row.n_dropped == (expected[row.doc.doc_id].count("\n") + 1
                                               if expected[row.doc.doc_id] or row.n_dropped < row.n_lines
                                               else 0) for row in found)


def test_lines_of_documents_without_an_id(make_docs):
    found = dedup_lines(make_docs((None, "one shared line\nfirst words"), (None, "one shared line\nmore words"),
                                  (1, "first words\nx"))).collect()
    texts = sorted(row.doc.text for row in found)
    assert texts in (["first words\nx", "more words", "one shared line"],
                     ["", "first words\nx", "one shared line\nmore words"])


@pytest.mark.parametrize("tile_rows", [1000, 20])
def test_vector_links_match_brute_force(spark, tile_rows):
    chance = np.random.default_rng(2)
    vectors = chance.normal(size=(300, 32))
    for i in range(100, 300):  # some near copies, at the threshold and beyond
        vectors[i] = vectors[i % 40] + chance.normal(size=32) * (0.12 if i % 2 else 0.3)
    vectors[250:] = vectors[3]
    vectors = vectors.astype("f4")
    rows = [(i, vector.tolist(), i % 2 if i < 200 else 1) for i, vector in enumerate(vectors)]
    rows += [(900, None, 1), (901, [0.0] * 32, 1), (902, [None] * 32, 1), (903, rows[1][1], None),
             (904, [float("nan")] * 32, 1), (905, [1.0], 1), (906, [float("inf")] * 32, 1)]
    found = {row.vec_id: row for row in link_vectors(spark.createDataFrame(
        rows, "vec_id long, embedding array<float>, label int"), tile_rows=tile_rows).collect()}
    unit = vectors.astype("f8")
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    close = [(a, b) for a, b in zip(*np.nonzero(unit @ unit.T >= 0.93))
             if a < b and rows[a][2] == rows[b][2]]
    counts = np.bincount(np.array(close).ravel(), minlength=300)
    total = sum(row.n_links for row in found.values())
    assert len(found) == len(rows) and 0.95 * counts.sum() <= total <= counts.sum()
    assert all(found[i].n_links <= counts[i] for i in range(300))
    expected = components(range(300), close)
    assert np.mean([found[i].component_id == expected[i] for i in range(300)]) > 0.95
    assert all(found[i].n_links == 0 and found[i].kept for i in range(900, 907))


def test_every_length_has_its_own_links(spark):
    rows = [(i, [1.0, float(i), 0.5], 1) for i in range(40)] + [(100, [1.0, 2.0], 1), (101, [2.0, 4.0], 1),
                                                                (102, [1.0, 2.0, 0.0], 1), (103, [1.0], 1)]
    found = {row.vec_id: (row.n_links, row.component_id) for row in link_vectors(
        spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()}
    assert found[100] == found[101] == (1, 100) and found[103] == (0, 103)
    assert found[102][0] > 0 and len(found) == 44


def test_vectors_of_an_empty_table(spark):
    assert link_vectors(spark.createDataFrame(
        [], "vec_id long, embedding array<float>, label int")).count() == 0


@pytest.mark.parametrize("count", [1, 3, 8])
def test_few_vectors(spark, count):
    rows = [(i, [1.0 if k == i // 2 else 0.01 * (i % 2) for k in range(16)], 0) for i in range(count)]
    found = link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int"))
    assert {row.vec_id: (row.n_links, row.component_id) for row in found.collect()} == {
        i: (int(i ^ 1 < count), i - i % 2) for i in range(count)}
