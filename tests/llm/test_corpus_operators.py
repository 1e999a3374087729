"""Corpus operators against brute force, exact round trips and held-out texts, on small made-up rows."""

import math
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F

from cyclestat.llm import (
    class_model, embedding_links, exact_duplicates, languages, mixing, piece_encoding, repeated_passages, simhash, surrogates, url_models,
)

SCHEMA = "doc_id long, text string, lang string, source string, kept string, row string, place long"


@pytest.fixture(scope="module")
def texts():
    """Invented texts of random words: copies, shared passages, nearly equal texts, and odd ones."""
    rng = np.random.default_rng(5)
    word = lambda: "".join(rng.choice(list("abcdefgh"), 3))
    passage = " ".join(word() for _ in range(30))
    found = {n: " ".join(word() for _ in range(80)) for n in range(30)}
    found |= {30 + n: f"{word()} {word()}\t{passage}\n{' '.join(word() for _ in range(n))}" for n in range(8)}
    found |= {40: found[3], 41: found[3].upper(), 42: found[4] + " tail", 43: None, 44: "", 45: " \n ", 46: "a a a a " * 10, 47: "ééé\x0b日本"}
    return found


@pytest.fixture(scope="module")
def documents(spark, texts, tmp_path_factory):
    rows = [(n, text, None if n % 9 == 0 else "xy"[n % 2], None if n % 7 == 0 else f"s{n % 3}", "clash", None, 1) for n, text in texts.items()]
    table = spark.createDataFrame([*rows, (None, "no id at all", None, None, None, None, None)], SCHEMA)
    table.repartition(3).write.parquet(folder := f"{tmp_path_factory.mktemp('corpus')}/documents")
    return spark.read.parquet(folder)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def words(text):
    return (text or "").encode().split()


def by_id(df, key="doc_id"):
    return {row[key]: row for row in df.collect()}


def smallest_reachable(ids, linked):
    label = {n: n for n in ids}
    while any(changed := [(a, label[b]) for a in ids for b in ids if linked(a, b) and label[b] < label[a]]):
        for a, low in changed:
            label[a] = min(label[a], low)
    return label


def test_passages_match_brute_force(documents, texts, empty):
    got = by_id(repeated_passages.remove_repeated_passages(documents, cell_bytes=2000, bucket_bytes=4000))
    first = {}
    for n in sorted(texts):
        for at in range(len(words(texts[n])) - 12):
            first.setdefault(tuple(words(texts[n])[at:at + 13]), n)
    for n, text in texts.items():
        own = words(text)
        keep = [True] * len(own)
        for at in range(len(own) - 12):
            if first[tuple(own[at:at + 13])] < n:
                keep[at:at + 13] = [False] * 13
        kept = [word for word, flag in zip(own, keep, strict=True) if flag]
        assert (got[n]["n_words"], got[n]["n_removed"], got[n]["text"].encode()) == (len(own), len(own) - len(kept), b" ".join(kept))
    assert got[None]["text"] == "no id at all"
    assert repeated_passages.remove_repeated_passages(empty).count() == 0


def test_exact_duplicates_keep_the_largest_id(documents, texts, empty):
    groups = defaultdict(list)
    for n, text in texts.items():
        groups[(text or "").lower() if (text or "").isascii() else text].append(n)
    found = exact_duplicates.resolve_duplicates(documents).select("row.doc_id", "keep_id", "group_size", "kept")
    got = by_id(found)
    for ids in groups.values():
        assert all((got[n]["keep_id"], got[n]["group_size"], got[n]["kept"]) == (max(ids), len(ids), n == max(ids)) for n in ids)
    repeated = exact_duplicates.drop_exact_duplicates(documents.unionByName(documents))
    assert repeated.columns == documents.columns and repeated.count() == len(groups) + 1
    assert exact_duplicates.drop_exact_duplicates(empty).count() == 0


def test_simhash_groups_match_brute_force(documents, texts, empty):
    got = by_id(simhash.near_duplicates(documents))
    prints = {n: simhash.fingerprint((text or "").encode()) for n, text in texts.items()}
    label = smallest_reachable(list(texts), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 3)
    assert {n: got[n]["component_id"] for n in texts} == label
    assert prints[43] == prints[45] == 0 and label[45] == 43
    assert simhash.near_duplicates(empty).count() == 0


def test_trees_find_every_pair_in_a_dense_group():
    rng = np.random.default_rng(1)
    bit = lambda: np.uint64(1) << rng.integers(0, 64, 400, dtype=np.uint64)
    values = np.unique(np.concatenate([rng.integers(0, 2**63, 300, dtype=np.uint64), bit() ^ bit()]))
    found = sum(len(left) for left, _ in simhash.BKForest(values, np.zeros(len(values))).near(3))
    assert found == np.triu(np.bitwise_count(values[:, None] ^ values) <= 3, 1).sum()


def test_embedding_links_match_brute_force(spark):
    rng = np.random.default_rng(2)
    base = rng.normal(size=(40, 6))
    vectors = [*base.tolist(), *(base[:10] + 0.1 * rng.normal(size=(10, 6))).tolist(), base[0].tolist(), (2 * base[1]).tolist()]
    odd = [None, [0.0] * 6, [1.0, None, 0.0, 0.0, 0.0, 0.0], [float("nan")] + [1.0] * 5, [1.0, 2.0]]
    rows = list(enumerate(vectors + odd))
    got = by_id(embedding_links.link_embeddings(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), interval_rows=7), "vec_id")
    unit = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.9
    label = smallest_reachable(range(len(vectors)), lambda a, b: near[a, b])
    for n in range(len(rows)):
        expected = (int(near[n].sum()) - 1, label[n]) if n < len(vectors) else (0, n)
        assert (got[n]["n_links"], got[n]["component_id"], got[n]["kept"]) == (*expected, n == expected[1])
    assert embedding_links.link_embeddings(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0


def test_intervals_meet_once_without_a_shuffle(spark):
    intervals = spark.createDataFrame([(n, [float(n)], [n + 0.5]) for n in range(6)], "number long, low array<double>, high array<double>")
    pairs = embedding_links._pairs(intervals, 1, 2.0)
    assert "Exchange" not in pairs._jdf.queryExecution().executedPlan().toString()
    got = sorted(tuple(sorted(row)) for row in pairs.select("number_a", "number_b").collect())
    assert got == [(a, b) for a in range(6) for b in range(a, min(a + 3, 6))]


def test_vectors_of_every_length_are_compared(spark):
    rows = [(1, [1.0, 0.0, 0.0]), (2, [0.0, 1.0, 0.0]), (3, [0.0, 0.0, 1.0]), (4, [1.0, 2.0]), (5, [1.0, 2.0]), (6, [2.0, 4.1]), (7, [3.0]), (8, [1.0]), (9, [-1.0])]
    got = by_id(embedding_links.link_embeddings(spark.createDataFrame(rows, "vec_id long, embedding array<double>")), "vec_id")
    assert {n: (row["n_links"], row["component_id"]) for n, row in got.items()} == {
        1: (0, 1), 2: (0, 2), 3: (0, 3), 4: (2, 4), 5: (2, 4), 6: (2, 4), 7: (1, 7), 8: (1, 7), 9: (0, 9)}


def test_class_model_counts_and_predicts_held_out_texts(spark, empty):
    # Two invented languages whose words alternate between two kinds, so that the word before tells the next kind.
    rng = np.random.default_rng(3)
    rows = [(n, " ".join(f"{'ab'[n % 2]}{'xy'[at % 2]}{rng.integers(20)}" for at in range(40))) for n in range(120)] + [(500, None), (501, "")]
    held = lambda n: zlib.crc32(str(n).encode()) % 10 == 0
    got = by_id(class_model.score_texts(spark.createDataFrame(rows, "doc_id long, text string"), F.crc32(F.col("doc_id").cast("string")) % 10 == 0, classes=12))
    count = Counter(token for n, text in rows if not held(n) for token in [*words(text), None])
    total, distinct = sum(count.values()), len(count)
    for n, text in rows:
        tokens = [*words(text), None]
        base = sum(math.log10((count[token] + 0.1) / (total + 0.1 * (distinct + 1))) for token in tokens)
        assert abs(got[n]["base_score"] - base) < 1e-6 and got[n]["train_tokens"] == total
        assert (got[n]["n_tokens"], got[n]["n_known"]) == (len(tokens), sum(count[token] > 0 for token in tokens))
    mine = [got[n] for n, text in rows if held(n) and text]
    assert sum(row["score"] for row in mine) > sum(row["base_score"] for row in mine) + 0.3 * sum(row["n_tokens"] for row in mine)
    assert class_model.score_texts(empty, F.lit(False)).count() == 0


def test_class_model_scores_equal_a_plain_count(spark, documents, texts):
    # With two classes all words share one, and the end of a text has the other.
    got = by_id(class_model.score_texts(documents.where("doc_id IS NOT NULL"), F.col("doc_id") % 5 == 0, classes=2))
    lines = {n: [*(word.lower() for word in words(text)), None] for n, text in texts.items()}
    count = Counter(token for n, line in lines.items() if n % 5 for token in line)
    pairs = Counter((a is None, b is None) for n, line in lines.items() if n % 5 for a, b in zip([None, *line], line))
    size = {end: sum(pairs[before, end] for before in (False, True)) for end in (False, True)}
    distinct = {True: 1, False: len(count) - 1}

    def cost(before, token):
        end = token is None
        overall = (size[end] + 1) / (sum(size.values()) + 2)
        step = (pairs[before is None, end] + overall) / (pairs[before is None, False] + pairs[before is None, True] + 1)
        return math.log10(step * (count[token] + 0.1) / (size[end] + 0.1 * (distinct[end] + 1)))

    for n, line in lines.items():
        assert got[n]["score"] == pytest.approx(sum(cost(a, b) for a, b in zip([None, *line], line)), abs=1e-6)
    unlearned = class_model.score_texts(documents, F.lit(True)).collect()
    assert len(unlearned) == len(texts) + 1 and not any(row["n_known"] or row["train_tokens"] for row in unlearned)


def test_rare_words_join_the_class_of_their_neighbours(spark):
    # Made-up words of two kinds that take turns; their endings tell nothing, and only 120 of the 600 are laid out singly.
    rng = np.random.default_rng(8)
    rows = [(n, " ".join(f"{'xy'[at % 2]}{rng.integers(300)}same" for at in range(40))) for n in range(400)]
    scored = class_model.score_texts(spark.createDataFrame(rows, "doc_id long, text string"), F.col("doc_id") % 10 == 0, classes=8, frequent=120, endings=3)
    score, base, tokens = scored.where("held_out").agg(F.sum("score"), F.sum("base_score"), F.sum("n_tokens")).first()
    assert score > base + 0.2 * tokens


def test_mix_comes_near_its_targets(documents, texts, empty):
    rows = mixing.mix_sources(documents).select("row.doc_id", "row.source", "size", "target", "copies").collect()
    assert len(rows) == len(texts) + 1
    assert not [row for row in rows if not 0 <= row["copies"] <= 2]
    taken, target = Counter(), {}
    for row in rows:
        taken[row["source"]] += row["size"] * row["copies"]
        target[row["source"]] = row["target"]
    assert all(abs(taken[name] - target[name]) <= 45 for name in target)
    assert abs(sum(target.values()) - 1.5 * sum(row["size"] for row in rows)) < 1e-6
    assert mixing.targets({"a": 10, "b": 100, None: 100}, (5, 2, 1), 1.5, 2) == {"a": 20, "b": pytest.approx(590 / 3), None: pytest.approx(295 / 3)}
    assert mixing.repeat_by_mix(empty).count() == 0


def test_no_range_of_keys_gathers_texts_of_one_quality(spark):
    # Made-up texts without spaces, whose quality weight is low.
    long_words = spark.range(20000).select(F.col("id").alias("doc_id"), F.repeat(F.lit("x"), 600).alias("text"), F.lit("a").alias("source"))
    largest = mixing.measured(long_words).groupBy("part").count().agg(F.max("count")).first()[0]
    assert largest < 40


def test_encoding_equals_the_library_and_spans_cover_the_text(documents, texts, empty):
    model = piece_encoding.model_bytes()
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    got = by_id(piece_encoding.encode_documents(documents, model))
    for n, text in texts.items():
        ids = [*library.encode(text or ""), library.eos_id()]
        assert got[n]["ids"] == ids and got[n]["decoded"] == library.decode(ids)
        starts = got[n]["starts"]
        assert starts[0] == 0 and starts[-1] == len((text or "").encode()) and starts == sorted(starts) and len(starts) == len(ids) + 1
    assert piece_encoding.encode_documents(empty, model).count() == 0


@pytest.mark.parametrize("text", ["ﬁ Ａ  ①x", "  a  b ", "é ½ ㍿", "a\x07b​ c", "ｶﾞ x"])
def test_normaliser_agrees_with_the_compiled_map(text):
    library = sentencepiece.SentencePieceNormalizer(rule_name="nmt_nfkc")
    rules = piece_encoding.sentencepiece_model_pb2.ModelProto.FromString(library.serialized_model_proto()).normalizer_spec
    mine = piece_encoding.Normaliser(piece_encoding.CharacterMap(rules.precompiled_charsmap), rules.add_dummy_prefix,
                                     rules.remove_extra_whitespaces, rules.escape_whitespaces)
    assert mine(text.encode())[0].decode() == library.normalize(text)


def test_languages_of_held_out_texts_and_rejections(spark, empty):
    rng = np.random.default_rng(4)
    make = {"aa": lambda: "".join(rng.choice(list("kmtaou"), 5)), "bb": lambda: "".join(rng.choice(list("szrnei"), 5))}
    rows = [(n, " ".join(make[name]() for _ in range(20)), name if n < 40 else None, f"h{n % 3}") for n in range(60) for name in ["ab"[n % 2] * 2]]
    rows += [(100, None, "aa", "h1"), (101, "123 !!", None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    page = spark.createDataFrame([(1, "http://x.example.org/bb/7.html", '<html lang="bb">'), (2, None, None)], "page_id long, url string, html string")
    got = by_id(languages.identify_languages(docs, languages.page_evidence(page)))
    assert all(got[n]["language"] == "ab"[n % 2] * 2 and got[n]["accepted"] for n in range(60))
    assert not got[100]["accepted"] and got[100]["language"] is None and not got[101]["accepted"]
    assert languages.keep_identified(docs).count() == 60
    assert languages.identify_languages(empty).count() == 0


def test_every_declared_language_is_learned(spark):
    # 130 invented languages, each with three letters of its own; the last text of each declares nothing.
    rng = np.random.default_rng(6)
    rows = [(n * 10 + at, " ".join("".join(rng.choice([chr(0x4E00 + 3 * n + k) for k in range(3)], 4)) for _ in range(12)), f"l{n}" if at < 3 else None, "h")
            for n in range(130) for at in range(4)]
    got = by_id(languages.identify_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")))
    assert [row["doc_id"] for row in got.values() if row["language"] != f"l{row['doc_id'] // 10}" or not row["accepted"]] == []


def test_texts_in_no_declared_language_are_rejected(spark):
    # Made-up sentences of common words; the last ones are random letters and a language that nobody declares.
    rng = np.random.default_rng(7)
    stock = {"en": "the house and water with people from their school through every morning which would bring another summer",
             "de": "das Haus und Wasser mit Leuten aus ihrer Schule durch jeden Morgen welcher einen anderen Sommer bringen würde",
             "fi": "talo ja vesi ihmisten kanssa heidän koulustaan joka aamu joka toisi toisen kesän uudelleen takaisin"}
    say = lambda name: " ".join(rng.choice(stock[name].split(), 25))
    rows = [(n, say(name), name if n % 4 else None, "h") for n in range(80) for name in [("en", "de")[n % 2]]]
    rows += [(100 + n, " ".join("".join(rng.choice(list("abcdefghijklmnopqrstuvwxyz"), 6)) for _ in range(25)), None, "h") for n in range(10)]
    rows += [(200 + n, say("fi"), None, "h") for n in range(10)]
    got = by_id(languages.identify_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")))
    assert {n for n, row in got.items() if row["accepted"]} == set(range(80))


def test_urls_by_rule_and_by_model(spark):
    urls = {1: "http://A.Example.COM/en/x?q", 2: "https://www.example.com/en/", 3: "http://b.net/es/1", 4: "http://notcom/", 5: "http://x.com", 6: None, 7: "plain"}
    urls |= {100 + n: f"http://good{n}.com/story/{n}" for n in range(40)} | {200 + n: f"http://casino-win{n}.net/fr/{n}" for n in range(40)}
    urls |= {8: "http://good99.org/story/5", 9: "http://casino-win77.org/fr/3"}
    got = by_id(url_models.filter_urls(spark.createDataFrame(list(urls.items()), "page_id long, url string")), "page_id")
    told = {n: (got[n]["host"], got[n]["path"], got[n]["rule"]) for n in range(1, 8)}
    assert told == {1: ("a.example.com", "/en/x", "example.com/en/"), 2: ("www.example.com", "/en/", "www.example.com/en/"), 3: ("b.net", "/es/1", "net/es/"),
                    4: ("notcom", "/", None), 5: ("x.com", "", None), 6: ("", "", None), 7: ("", "", None)}
    assert [got[n]["verdict"] for n in (1, 2, 3, 8, 9)] == ["block", "allow", "block", "allow", "block"]


def test_surrogates_are_consistent_and_distinct(spark, empty):
    # Invented people, addresses and numbers.
    texts = {1: "Mary Keller, mary@mail.com, +1 (017) 555-7713 and 4111 1111 1111 1111.", 2: "MARY@MAIL.COM or 017-555-7713; Mr. Keller",
             3: "On 2014-01-02 12:30 version 3.1 was out.", 4: None, 5: " ".join(f"{letter}@b.com" for letter in "abcdefghijklmnopqrstuvwxyz")}
    got = by_id(surrogates.replace_personal_data(spark.createDataFrame(list(texts.items()), "doc_id long, text string"), b"test key"))
    assert got[3]["text"] == texts[3] and got[4]["text"] is None
    first, second = got[1]["text"], got[2]["text"]
    assert not any(part in first + second for part in ("Mary", "Keller", "mary@", "555-7713", "4111"))
    assert second.split(" ")[0].lower() == first.split(", ")[1] and second.split(" ")[2][4:11] == first.split("+1 (")[1].split(" and")[0][5:12]
    assert len(set(got[5]["text"].split())) == 26 and not set(got[5]["text"].split()) & set(texts[5].split())
    assert surrogates.replace_personal_data(empty, b"k").count() == 0


def test_numbers_end_where_they_end():
    # All numbers are made up for this test.
    numbers = {
        "+1 (826) 555-4081": "phone", "(843) 555-7672": "phone", "212-555-0147": "phone", "+33 6 12 34 56 78": "phone", "01 23 45 67 89": "phone",
        "+49 30 12345678": "phone", "190.137.223.204": "address", "123-45-6789": "social", "4111 1111 1111 1111": "card", "4111111111111111": "card",
        "0612345678": "phone", "5551234567": "phone", "030 12345678": "phone",
        "020 7946 0958": "phone", "612 345 678": "phone", "3782 822463 10005": "card", "4111-2222-3333-4444": "card", "2021": None, "12345": None, "1234567": None,
    }
    find = surrogates.Detector().find
    for one, first in numbers.items():
        for two, second in numbers.items():
            text = f"{one} {two}"
            expected = [(shown, kind) for shown, kind in ((one, first), (two, second)) if kind]
            assert [(text[x.start:x.end], x.kind) for x in find(text)] == expected, text


def test_other_long_numbers_are_no_cards():
    # Article numbers, times and checksums that are made up or in common use as examples.
    find = surrogates.Detector().find
    for number in ("9783161484100", "978-3-16-148410-0", "1609459200000", "123456789012345678", "42424242424243"):
        assert not find(f"see {number} there"), number
    assert [x.kind for x in find("pay 378282246310005 now")] == ["card"]


def test_accounts_and_long_network_addresses_keep_their_form():
    # Account numbers and addresses from public examples, in made-up sentences.
    find, source = surrogates.Detector().find, surrogates.Surrogates(b"test key")
    for shown, kind in (("DE89 3704 0044 0532 0130 00", "account"), ("GB82WEST12345698765432", "account"), ("FR14 2004 1010 0505 0001 3M02 606", "account"),
                        ("2001:db8::8a2e:370:7334", "address6"), ("2001:0db8:0000:0000:0000:8a2e:0370:7334", "address6")):
        for text in (f"to {shown}, please", f"to {shown} 2024 OVER"):
            entity, = find(text)
            assert (text[entity.start:entity.end], entity.kind) == (shown, kind)
            drawn = source.show(entity, shown, source.draw(kind, entity.value))
            again, = find(f"to {drawn}")
            assert again.kind == kind and drawn != shown and (kind == "address6" or [len(x) for x in drawn.split()] == [len(x) for x in shown.split()])
    assert find("2001:db8::8a2e:370:7334")[0].value == find("2001:0DB8:0:0:0:8A2E:370:7334")[0].value
    assert not find("at 12:30:45 std::abs face::add(1)")
    assert "account" not in [x.kind for x in find("DE88 3704 0044 0532 0130 00")]


def test_names_can_be_added():
    # Invented people.
    more = {("Latin", "female"): "Zsófia Mary", ("Latin", "male"): "Mary Zoltán"}
    shown = "Zsófia Nagy met Klaus Müller and Wei Chen"
    assert [shown[x.start:x.end] for x in surrogates.Detector(more).find(shown)] == ["Zsófia", "Nagy", "Klaus", "Müller", "Wei", "Chen"]
    given = surrogates.Surrogates(b"test key", more).given
    assert len(set(given.values())) == len(given) and not any(name == new for name, new in given.items())


def test_one_phone_number_in_several_layouts_is_one_value():
    # All numbers are made up for this test.
    find = surrogates.Detector().find
    for layouts in (["+33 6 12 34 56 78", "0612345678", "06.12.34.56.78", "0033612345678"], ["+34 612 345 678", "612345678", "612 34 56 78"],
                    ["+44 20 7946 0958", "020 7946 0958", "+44 (0)20 7946 0958"], ["+49 30 12345678", "030/12345678", "(030) 12345678"],
                    ["+1 826 555 4081", "8265554081", "1-826-555-4081", "(826) 555-4081"]):
        assert [[(x.kind, x.end - x.start) for x in find(shown)] for shown in layouts] == [[("phone", len(shown))] for shown in layouts]
        assert len({find(shown)[0].value for shown in layouts}) == 1, layouts


def test_names_are_found_with_all_their_parts():
    # Famous or invented names in made-up sentences.
    find = surrogates.Detector().find
    texts = {
        "Here Johann Sebastian Bach played.": ["Johann", "Sebastian", "Bach"], "María García López y su casa": ["María", "García", "López"],
        "by Mary Keller-Smith. Then": ["Mary", "Keller", "Smith"], "Herr von der Tann kam": ["Tann"], "John F. Kennedy said": ["John", "Kennedy"],
        "Mr. O'Brien and Paul went": ["Brien", "Paul"], "Carlos de la Fuente, Madrid": ["Carlos", "Fuente"], "Jean-Pierre le chat": ["Jean", "Pierre"],
    }
    assert {text: [text[x.start:x.end] for x in find(text)] for text in texts} == texts
