"""The corpus operators on small made-up rows, against plain versions of what they compute."""

import os

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from weighline.llm import embeddings, hmm, main_text, mixing, near_copies, packing, private_data, quality, toxicity, warc
from weighline.llm.components import components
from weighline.llm.words import Words

WORDS = [f"w{i}" for i in range(400)]
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, words string"


def prose(seed: int, length: int = 60) -> str:
    return " ".join(np.random.default_rng(seed).choice(WORDS, length)) + "."


@pytest.fixture(scope="module")
def documents(spark):
    """Made-up texts with odd rows: null, empty, white space, one word, a repeated row, a very long text, a clashing column."""
    texts = [prose(i) for i in range(30)]
    texts += [None, "", " \n\t", "One", texts[0], texts[1] + " more", "a b\na b\nc", "ß " * 30_000, "x" * 50_000]
    rows = [(i, t, None if i % 7 == 0 else "en", None if i % 5 == 0 else f"s{i % 3}", None, "clash") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[3]], SCHEMA)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_words_match_a_plain_split():
    texts = ["a b", None, "", "  x  ", "É\ta", "\n\x0bz"]
    words = Words(pa.array(texts))
    assert [words.word(i) for i in range(len(words.starts))] == [w for t in texts for w in (t or "").split()]
    assert words.counts.tolist() == [2, 0, 0, 1, 2, 1]
    assert words.hashes()[0] == words.hashes()[4]


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(50)] + [(100, i) for i in range(101, 140)] + [(7, 7)]
    found = {r.id: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == dict.fromkeys(range(51), 0) | dict.fromkeys(range(100, 140), 100)


def test_near_copies_match_all_pairs(spark, documents):
    texts = {r.doc_id: r.text or "" for r in documents.collect()}
    sets = {}
    for i, text in texts.items():
        words = text.encode().lower().split()
        sets[i] = set(zip(words, words[1:], strict=False)) or ({tuple(words)} if words else set())
    group = {i: i for i in sets}
    for i in sorted(sets):
        for j in sorted(sets):
            both = len(sets[i] & sets[j])
            if i < j and both and 100 * both >= 80 * len(sets[i] | sets[j]):
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = {k: new if g == old else g for k, g in group.items()}
    rows = near_copies.link_texts(documents).collect()
    assert len(rows) == documents.count()
    assert {(r.doc_id, r.n_shingles, r.component_id, r.kept) for r in rows} == {(i, len(sets[i]), g, g == i) for i, g in group.items()}


def test_toxicity_finds_words_of_labelled_texts(spark):
    # Invented insults mark the toxic texts.
    rows = [(i, prose(i) + (" zorgle blatnik" if i % 4 == 0 else ""), int(i % 4 == 0)) for i in range(400)]
    documents = spark.createDataFrame([(i, t) for i, t, _ in rows] + [(900, None), (901, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, x) for i, _, x in rows] + [(None, 1), (5, None)], "doc_id long, toxic int")
    found = {r.doc_id: r for r in toxicity.score(documents, labels).collect()}
    held = [(found[i].predicted, x) for i, _, x in rows if found[i].held_out]
    assert held
    assert all(guess == label for guess, label in held)
    assert found[900].score == found[901].score < 0.3
    assert {r.predicted for r in toxicity.score(documents, labels.limit(0)).collect()} == {0}


def test_contexts_hold_whole_words():
    long = "x" * 500
    text = f"the {long} tag: 12345,{' ' * 90}{long} end 7"
    at = text.index("12345")
    assert private_data._patterns(text, at, at + 5)[1] == "tag _ ,"
    assert private_data._two_before(text, at) == [long, "tag"]
    assert private_data._two_before(text, len(text) - 1) == [long, "end"]
    assert private_data._short(long) != private_data._short(long + "x")
    ranges, spans = [(0, 3), (4, 9), (12, 14), (20, 22)], [(1, 0, 2), (1, 1, 2), (1, 2, 2), (2, 0, 3), (2, 1, 3), (5, 0, 13), (6, 1, 7), (22, 0, 30)]
    free = [(a, b) for a, b in ranges if not any(s < b and a < e for s, _, e in spans)]
    assert list(private_data._free(ranges, spans)) == free == [(20, 22)]


def test_correlated_voters_share_one_vote():
    random = np.random.default_rng(2)
    labels = (np.arange(2000) < 400).astype(int)
    word = random.choice(400, 41, replace=False)
    # A word, two beginnings that it nearly shares all texts with, and 60 words that speak by themselves.
    spoken = [word, word[1:], np.append(word, 1999), *(random.choice(400, 41, replace=False) for _ in range(60))]
    votes = np.zeros((len(spoken), 2000))
    for i, texts in enumerate(spoken):
        votes[i, texts] = 1
    voter, owner = np.nonzero(votes)
    found = toxicity.company(toxicity.Ballots(np.ones(2000), owner, voter, len(spoken)), labels)
    for label in (0, 1):
        votes[:, labels == label] -= votes[:, labels == label].mean(axis=1, keepdims=True)
    exact = (np.corrcoef(votes) ** 2).sum(axis=1)
    assert found == pytest.approx(exact, abs=0.25)
    assert (found[:3] > 2.7).all() and (found[3:] < 1.6).all()


def test_forward_recursion_matches_a_plain_loop():
    random = np.random.default_rng(1)
    model = hmm.Model.from_counts(random.random(3), random.random((3, 3)), random.random((3, hmm.CLASSES)) * 9)
    tokens = hmm.Tokens(pa.array(["a b c", None, prose(1)]))
    for found, start, end in zip(hmm.log_likelihoods(model, tokens), tokens.first[:-1], tokens.first[1:], strict=True):
        weights = model.start * model.emit[:, tokens.classes[start]]
        for c in tokens.classes[start + 1 : end]:
            weights = (weights @ model.step) * model.emit[:, c]
        assert found == pytest.approx(np.log(weights.sum()), rel=1e-4)


def test_language_model_counts(spark, documents):
    rows = hmm.score(documents, held_out="doc_id >= 20").collect()
    tokens = {r.doc_id: [*(r.text or "").encode().lower().split(), None] for r in documents.collect()}
    trained = [t for r in documents.collect() if r.doc_id < 20 for t in tokens[r.doc_id]]
    assert len(rows) == documents.count()
    for r in rows:
        assert (r.n_tokens, r.train_tokens) == (len(tokens[r.doc_id]), len(trained))
        assert r.n_known == sum(t in set(trained) for t in tokens[r.doc_id])
        mass = len(trained) + 0.5 * (len(set(trained)) + 1)
        assert r.base_score == pytest.approx(sum(np.log10((trained.count(t) + 0.5) / mass) for t in tokens[r.doc_id][:200]), rel=1e-6) or r.n_tokens > 200
        assert np.isfinite(r.score)


def test_language_model_weighs_all_training_texts_alike(spark):
    texts = [prose(i) for i in range(12)]
    models = [hmm.train(spark.createDataFrame([(i + shift, t) for i, t in enumerate(texts)], "doc_id long, text string")) for shift in (0, 1000)]
    assert np.allclose(models[0].emit, models[1].emit, rtol=1e-3, atol=1e-9)


def test_private_data_by_form_and_by_context(spark):
    # Made-up phone numbers; the last one lacks its plus sign.
    rows = [(i, f"word{i} office phone +1 ({i + 200}) 555-{1000 + i} end") for i in range(20)]
    documents = spark.createDataFrame([*rows, (100, "the office phone 555-98765 end"), (101, None)], "doc_id long, text string")
    patterns = private_data.learn_patterns(documents)
    found = {r.doc_id: r for r in private_data.find(documents, patterns).collect()}
    assert (found[3].n_phone, found[100].n_phone, found[100].spans) == (1, 0, "phone:17:26")
    assert found[101].spans == ""
    texts = {r.doc_id: r.text for r in private_data.redact(documents, patterns).collect()}
    assert texts[3] == "word3 office phone <phone> end"
    assert private_data.known_forms("é a@b.cd 1.2.3.400 x 4111 1111 1111 1111") == [(2, 0, 8), (21, 2, 40)]


def test_private_data_in_groups_of_digits(spark):
    # Made-up phone numbers without a plus sign, written in groups.
    rows = [(i, f"word{i} office phone +1 ({i + 200}) 555-{1000 + i} end") for i in range(60)]
    grouped = ["555 123 4567", "(212) 555-1234", "212.555 1234", "555-98765"]
    rows += [(100 + i, f"the office phone {number}, then 3 4x") for i, number in enumerate(grouped)]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    texts = {r.doc_id: r.text for r in private_data.redact(documents, private_data.learn_patterns(documents)).collect()}
    assert [texts[100 + i] for i in range(len(grouped))] == ["the office phone <phone>, then 3 4x"] * len(grouped)


def test_quality_counts_and_verdicts(spark, documents):
    labels = spark.createDataFrame([(i, 1) for i in range(0, 20)] + [(None, 1)], "doc_id long, quality int")
    found = {r.doc_id: r for r in quality.judge(documents, quality.trigram_log_ratios(documents, labels)).collect()}
    assert all(found[i].kept for i in range(30))
    assert [found[i].kept for i in (30, 31, 32, 33, 37)] == [False] * 5
    assert (found[36].n_words, found[36].word_chars, found[36].n_dup_lines) == (5, 5, 1)
    assert found[37].n_repeat_words == 30_000


def test_private_data_keeps_every_good_pattern(spark):
    # Made-up phone numbers, each between words of its own.
    rows = [(i, f"a{i} b{i} +1 (200) 55{i:05} end") for i in range(10_500)]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    assert private_data.learn_patterns(documents, least_values=1).count() == 2 * len(rows)


def test_main_text_without_menus_and_comments(spark):
    article = "<article><h1>Title</h1><p>A story, told &amp; ended.<br>Twice.</p><p>Short</p></article>"
    pages = [(i, "u", f"<body><nav><a href=x>Menu</a></nav><div class=ad>Buy.</div>{article}<footer>Us</footer>") for i in range(20)]
    other = "<div id=content><p>Long text with a stop. And more of it.</p></div><div class=comments><p>Nice text. Thanks.</p></div>"
    table = spark.createDataFrame([*pages, (50, None, other), (51, None, None), (52, None, "")], "page_id long, url string, html string")
    found = {r.page_id: r.text for r in main_text.extract(table, main_text.train(table)).collect()}
    assert found[0] == "Title\nA story, told & ended. Twice.\nShort"
    assert (found[50], found[51], found[52]) == ("Long text with a stop. And more of it.", "", "")


def test_mix_meets_targets(spark, documents):
    assert mixing.source_targets([10, 100, 0], [5, 2, 1], 60) == [20, 40, 0]
    assert mixing.mix(documents).count() == documents.count()
    # Whole copies of one text that makes up most of its source can't come near the target.
    rows = mixing.mix(documents.where("doc_id != 37")).collect()
    for target in {r.target for r in rows}:
        same = [r for r in rows if r.target == target]
        assert sum(r.taken for r in same) == pytest.approx(target, abs=40)
        assert all(r.taken <= 2 * r.size for r in same)


def test_embedding_links_match_all_pairs(spark):
    random = np.random.default_rng(2)
    centres = random.standard_normal((20, 8))
    vectors = [(i, (centres[i % 20] + 0.12 * random.standard_normal(8)).tolist(), i % 2) for i in range(200)]
    odd = [(900, None, 1), (901, [0.0] * 8, 1), (902, [float("nan")] * 8, 1), (903, vectors[0][1], None), (904, [1.0], 1), vectors[5]]
    table = spark.createDataFrame(vectors + odd, "vec_id long, embedding array<double>, label int")
    units = {i: np.array(v) / np.linalg.norm(v) for i, v, _ in vectors}
    expected = {i: sum(units[i] @ units[j] >= 0.93 for j in units if j != i and i % 2 == j % 2) for i in units}
    found = {r.vec_id: r.n_links for r in embeddings.near_duplicates(table).collect()}
    assert found == expected | dict.fromkeys(range(900, 905), 0)


def test_embedding_links_in_a_large_dense_label(spark):
    # Made-up vectors that all lie close to one another, but only each one and its partner close enough to link.
    random = np.random.default_rng(3)
    apart = random.standard_normal((2500, 128)) / np.sqrt(128)
    nearby = apart + 0.6 * random.standard_normal(apart.shape) / np.sqrt(128)
    vectors = np.concatenate([apart, nearby / np.sqrt(1.36)]) * 0.4
    vectors[:, 0] += 0.9
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    expected = (units @ units.T >= 0.93).sum(axis=1) - 1
    assert 2000 < expected.sum() < 6000
    table = spark.createDataFrame([(i, v, 1) for i, v in enumerate(vectors.tolist())], "vec_id long, embedding array<double>, label int")
    found = {r.vec_id: r.n_links for r in embeddings.near_duplicates(table).collect()}
    assert sum(found[i] != n for i, n in enumerate(expected.tolist())) <= 2


def test_archives_round_trip(spark, scratch):
    pages = [(3, "http://a", "<p>é</p>"), (1, "http://b\n", "<p>é</p>"), (2, None, None), (4, "c", ""), (5, "d", "x" * 100_000)]
    table = spark.createDataFrame(pages, "page_id long, url string, html string").repartition(2)
    rows = warc.read_archives(warc.archive_pages(table, scratch), f"{scratch}/records").collect()
    sizes = {i: len((h or "").encode()) for i, _, h in pages}
    assert {(r.page_id, r.payload_bytes, r.record_type, r.refers_to) for r in rows} == {
        (i, sizes[i], *(("revisit", {3: 1, 4: 2}[i]) if i in (3, 4) else ("response", None))) for i in sizes
    }
    assert all(r.payload_digest == warc.digest((dict((i, h) for i, _, h in pages)[r.page_id] or "").encode()) for r in rows)


def test_packed_pieces_hold_every_token_once(spark, documents):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER))
    # Made-up texts with the tokenizer's special tokens, alone, within words and in other letters.
    special = ["a <|endoftext|> b", "x<|endoftext|>Y<|startoftext|><|endoftext|>", "é<|endoftext|>É", "<|ENDOFTEXT|> <| endoftext|>"]
    documents = documents.select("doc_id", "text").union(spark.createDataFrame(list(enumerate(special, 500)), "doc_id long, text string"))
    rows = packing.pack_documents(documents.dropDuplicates(["doc_id"]), with_ids=True).collect()
    for doc in documents.collect():
        pieces = sorted((r.start, r.ids) for r in rows if r.doc_id == doc.doc_id)
        assert [i for _, ids in pieces for i in ids] == [*tokenizer.encode(doc.text or "", add_special_tokens=False).ids, packing.END_ID]
    lengths: dict[int, int] = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == lengths.get(r.sequence_id, 0)
        lengths[r.sequence_id] = r.offset + r.length
    assert all(n <= 4096 and n & (n - 1) == 0 for n in lengths.values())


def test_letters_that_grow_in_lower_case_lose_no_text():
    page = "<article><p>First İİİİİİİİİİİİİİİİİİİİİİİİİİİİİİİİİİİİİİİİİİİİ</p><script>var x = 1;</SCRIPT><p>Second.</p><p>Third.</p></article>"
    text = " ".join(part for _, part in main_text.parse(page)[1])
    assert "Second." in text
    assert "Third." in text
    assert "var x" not in text


def test_empty_tables(spark, nothing):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert near_copies.link_texts(nothing).count() == 0
    assert toxicity.score(nothing, labels).count() == 0
    assert hmm.score(nothing).count() == 0
    assert private_data.find(nothing, private_data.learn_patterns(nothing)).count() == 0
    assert quality.judge(nothing, quality.trigram_log_ratios(nothing, labels)).count() == 0
    assert mixing.mix(nothing).count() == 0
    assert packing.pack_documents(nothing).count() == 0
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert main_text.extract(pages, main_text.train(pages)).count() == 0
    vectors = spark.createDataFrame([], "vec_id long, embedding array<double>, label int")
    assert embeddings.near_duplicates(vectors).count() == 0


def test_empty_archives(spark, scratch):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert warc.read_archives(warc.archive_pages(pages, scratch), f"{scratch}/records").collect() == []


def test_pipeline_over_odd_documents(spark, documents):
    import corpus_pipeline as pipeline

    # Columns that the stages might use themselves stay as they are.
    documents = documents.withColumns({c: F.lit(f"own {c}") for c in ("copy", "times", "mixed_id", "doc")})
    labels = [Row(doc_id=i, quality=1) for i in range(20)]
    scores = quality.trigram_log_ratios(documents, spark.createDataFrame(labels))
    kept = quality.keep_good(documents, scores)
    for stage in (pipeline.drop_near_copies, pipeline.replace_private_data, pipeline.mix_sources):
        kept = stage(spark, kept, "")
        assert kept.columns == documents.columns
    rows = kept.collect()
    assert {r.doc_id for r in rows} <= set(range(30))
    assert {(r.copy, r.times, r.mixed_id, r.doc) for r in rows} == {("own copy", "own times", "own mixed_id", "own doc")}
    pieces = pipeline.pack(spark, kept, "").collect()
    assert pieces
    assert all(len(r.ids) == r.length for r in pieces)
