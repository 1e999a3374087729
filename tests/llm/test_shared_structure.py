"""Prefix trees, licence scans and token alignment against brute force, on small made-up rows."""

import hashlib
import os
import re
import subprocess
import sys
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from cyclestat.llm import languages, license_scan, prefix_tree, token_alignment, words

TURNS = "conv_id long, turn long, role string, text string, depth string, node long"
TEXTS = "doc_id long, text string, label string, place string, words string"


def expected_tree(turns):
    """All nodes by brute force, from a list of turns for each conversation."""
    members, ends = defaultdict(list), defaultdict(list)
    for conv, own in turns.items():
        for depth in range(len(own) + 1):
            members[tuple(own[:depth])].append(conv)
        ends[tuple(own)].append(conv)
    children, leaves, saved = Counter(path[:-1] for path in members if path), Counter(), Counter()
    for path in members:
        for depth in range(len(path) + 1):
            leaves[path[:depth]] += not children[path]
            saved[path[:depth]] += (len(members[path]) - 1) * len(path[-1][1].split()) if path else 0
    digest = lambda ids: hashlib.sha256(",".join(map(str, sorted(ids))).encode()).hexdigest()
    return sorted((min(found), len(path), min(members[path[:-1]]) if path else -1, len(found), children[path], leaves[path],
                   saved[path], digest(ends[path])) for path, found in members.items())


@pytest.mark.parametrize("shard_turns", [1 << 19, 40])
def test_prefix_tree_matches_brute_force(spark, shard_turns):
    # Invented chats of few different turns, a large group of equal ones, and one without turns.
    rng = np.random.default_rng(4)
    turns = {conv: [("user" if at % 2 else "", " ".join("hi" for _ in range(rng.integers(4)))) for at in range(rng.integers(1, 6))] for conv in range(150)}
    turns |= {conv: [("user", "same words"), ("bot", "again")] for conv in range(200, 320)} | {500: []}
    rows = [(conv, None if not at else at, role or None, text or None, "clash", 1) for conv, own in turns.items() for at, (role, text) in enumerate(own)]
    table = spark.createDataFrame([*rows, (None, 1, "user", "of nobody", None, None)], TURNS).repartition(3)
    ids = spark.createDataFrame([(conv,) for conv in turns], "conv_id long")
    got = prefix_tree.prefix_tree(table, ids, shard_turns=shard_turns).collect()
    assert sorted((*row[:2], -1 if row[2] is None else row[2], *row[3:]) for row in got) == expected_tree(turns)


def test_prefix_tree_of_no_conversations(spark):
    assert prefix_tree.prefix_tree(spark.createDataFrame([], TURNS)).count() == 0


def test_licences_match_brute_force(spark):
    notice = next(iter(license_scan.TEXTS))
    texts = {
        1: "Released under the MIT License. under the mit-license, CC BY-NC 4.0", 2: "Apache License, Version 2.0 cc by nc cc by nc", 3: None, 4: "", 5: "mit",
        6: f"{notice} and no more", 7: notice.replace("modify", "alter").replace("copies", "some copies"), 8: " ".join(notice.split()[:30]),
        9: "under the éMIT license", 10: "GNU General Public License, version 3", 11: "gnu general public licence version 3",
    }
    table = spark.createDataFrame([(n, text, "clash", "x", None) for n, text in texts.items()], TEXTS)
    got = {row["doc_id"]: row for row in license_scan.licence_labels(*license_scan.find_licences(table)).collect()}
    for n, text in texts.items():
        own = re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", (text or "").lower())
        found = [(at, label) for phrase, label in license_scan.NAMES.items() for at in range(len(own)) if own[at:at + len(phrase.split())] == phrase.split()]
        places = [at for at, _ in found]
        assert (got[n]["n_words"], got[n]["n_base"], got[n]["first_word"], got[n]["last_word"]) == (len(own), len(found), min(places, default=None), max(places, default=None))
        assert got[n]["base_labels"] == ",".join(sorted({label for _, label in found}))
    assert {n: got[n]["labels"] for n in range(3, 12)} == {3: "", 4: "", 5: "", 6: "mit", 7: "mit", 8: "", 9: "", 10: "gpl-3", 11: ""}
    assert got[6]["score"] == 1 and 0.8 <= got[7]["score"] < 1 and got[8]["score"] == 0
    assert license_scan.licence_labels(*license_scan.find_licences(spark.createDataFrame([], TEXTS))).count() == 0


def expected_alignment(text, a, b, tokens_a, tokens_b):
    """Groups and links by walking along both token sequences of one text."""
    ids = a.encode(f" {text}", add_special_tokens=False).ids if text else [], b.encode(text) if text else []
    ends = [np.cumsum([len(tokens[i]) for i in own]).tolist() for own, tokens in zip(ids, (tokens_a, tokens_b), strict=True)]
    if any(b"".join(tokens[i] for i in own) != f" {text}".encode() for own, tokens in zip(ids, (tokens_a, tokens_b), strict=True)):
        return [], []
    links = [(x, y) for x, end_x, start_x in zip(ids[0], ends[0], [0, *ends[0]], strict=False)
             for y, end_y, start_y in zip(ids[1], ends[1], [0, *ends[1]], strict=False) if start_x < end_y and start_y < end_x]
    cuts = sorted(set(ends[0]) & set(ends[1]))
    groups = [[[i for i, end in zip(own, stops, strict=True) if low < end <= high] for own, stops in zip(ids, ends, strict=True)]
              for low, high in zip([0, *cuts], cuts, strict=False)]
    return groups, links


@pytest.mark.parametrize("frequent", [1 << 21, 8])
def test_alignment_matches_brute_force(spark, frequent):
    texts = {1: "Hello world, hello  world\n\tagain", 2: None, 3: "", 4: "naïve 日本語 text\r\n🚲🚲", 5: "has ▁ in it", 6: "<|endoftext|> <s> </s>",
             7: "x" * 300 + " yes", 8: " leading and trailing ", 9: "can't we'll \x1c   odd", 10: "Hello world", 11: "a\x00b"}
    table = spark.createDataFrame([(n, text, "clash", "x", None) for n, text in texts.items()], TEXTS)
    folder = Path(os.environ["TOKENIZER_DIR"])
    vocabulary, model = (folder / "byte_bpe_50k.json").read_text(encoding="utf-8"), (folder / "piece_bpe_32k.model").read_bytes()
    a, b = Tokenizer.from_str(vocabulary), sentencepiece.SentencePieceProcessor(model_proto=model)
    a.encode_special_tokens = True
    pieces = [b.id_to_piece(i) for i in range(b.get_piece_size())]
    tokens_b = [bytes([int(piece[3:5], 16)]) if b.is_byte(i) else piece.replace("▁", " ").encode() for i, piece in enumerate(pieces)]
    expected = {n: expected_alignment(text, a, b, token_alignment.byte_level_tokens(vocabulary), tokens_b) for n, text in texts.items()}
    count = Counter(link for _, links in expected.values() for link in links)
    best = {y: max(n for (_, other), n in count.items() if other == y) for _, y in count}

    aligned = token_alignment.align_documents(table, vocabulary, model).checkpoint()
    got = {row["doc_id"]: row for row in token_alignment.link_support(aligned, len(pieces), frequent).collect()}
    for n, (groups, links) in expected.items():
        assert got[n]["groups"] == ";".join("|".join(",".join(map(str, own)) for own in group) for group in groups)
        assert (got[n]["n_groups"], got[n]["n_links"], got[n]["n_shared"]) == (len(groups), len(links), sum(len(x) * len(y) for x, y in groups))
        assert (got[n]["n_best"], got[n]["count_sum"]) == (sum(count[link] == best[link[1]] for link in links), sum(count[link] for link in links))
    assert not expected[5][0] and expected[4][0]
    assert token_alignment.link_support(token_alignment.align_documents(spark.createDataFrame([], TEXTS), vocabulary, model), len(pieces)).count() == 0


def test_sparse_product_matches_dense():
    rng = np.random.default_rng(6)
    dense = rng.integers(0, 3, (7, 9)) * (rng.random((7, 9)) < 0.4), rng.integers(0, 3, (9, 5)) * (rng.random((9, 5)) < 0.4)
    sparse = [token_alignment.SparseRows(np.concatenate([[0], np.cumsum((m > 0).sum(axis=1))]), np.nonzero(m)[1], m[np.nonzero(m)]) for m in dense]
    product, result = sparse[0] @ sparse[1], np.zeros((7, 5), dtype=np.int64)
    result[np.repeat(np.arange(7), np.diff(product.starts)), product.columns] = product.values
    assert np.array_equal(result, dense[0] @ dense[1])


def test_long_words_are_hashed_in_blocks(monkeypatch):
    texts = [b"one " + b"x" * 50 + b" two", b"", b"y" * 33]
    whole = words.word_codes(texts, tail=3)
    monkeypatch.setattr(words, "_BLOCK", 7)
    assert all(np.array_equal(a, b) for a, b in zip(whole, words.word_codes(texts, tail=3), strict=True))


def test_operators_run_where_workers_lack_the_package(data_root, tmp_path):
    """A job started outside the repository: only the process that starts it can import the package."""
    job = tmp_path / "job.py"
    job.write_text(f"""
import sys
from pyspark.sql import SparkSession
spark = (SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").config("spark.sql.shuffle.partitions", "2")
         .config("spark.checkpoint.dir", {str(tmp_path / "shared")!r}).getOrCreate())
sys.path.insert(0, {str(Path(__file__).resolve().parents[2])!r})
from cyclestat.llm import languages, license_scan, token_alignment
for query in (languages.document_languages, license_scan.document_licences, token_alignment.token_alignments):
    assert query(spark, {data_root + "/sf0.001"!r}).count() > 0
""")
    clean = {name: value for name, value in os.environ.items() if name != "PYTHONPATH"}
    done = subprocess.run([sys.executable, str(job)], cwd=tmp_path, env=clean, capture_output=True, text=True, timeout=300)
    assert done.returncode == 0, done.stderr[-3000:]


def test_language_tags_name_one_language(spark):
    tags = spark.createDataFrame([("en",), ("EN",), (" en-US ",), ("en_gb",), ("no tag!",), ("",), (None,)], "tag string")
    assert [row[0] for row in tags.select(languages.language_of_tag("tag")).collect()] == ["en"] * 4 + [None] * 3
